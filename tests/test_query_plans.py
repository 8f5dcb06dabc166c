"""Tests for the physical plan properties that keep jobs efficient on large tables."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallywatch import as_transactions, keep_dates
from tallywatch.jobs import all_jobs
from tallywatch.sources.feed import parse_messages
from tallywatch.sources.warehouse import read_table
from tests.support import get_final_plan

JOBS = all_jobs()


@pytest.fixture(scope="module")
def verbose_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


def find_fact_scans(plan: str) -> list[str]:
    return re.findall(r"FileScan .*service_transactions.*", plan)


def test_detector_prunes_columns_and_aggregates_before_shuffle(
    verbose_spark, sample_dir
):
    plan = get_final_plan(JOBS["detect_anomalies"](verbose_spark, sample_dir))
    [scan] = find_fact_scans(plan)
    assert (
        "ReadSchema: struct<orderservice:bigint,transaction_timestamp:timestamp_ntz>"
        in scan
    )
    assert (plan.count("Exchange "), plan.count("Window ")) == (2, 1)
    assert plan.rindex("partial_count") > plan.rindex("Exchange ")


@pytest.mark.parametrize(
    "name",
    [
        "actor_anomalies",
        "annotate_daily",
        "anomaly_summary",
        "approx_report_preview",
        "channel_payment_anomalies",
        "clipped_anomalies",
        "cusum_alarms",
        "hourly_weekly_anomalies",
        "rescore_corrections",
        "review_sample",
        "saved_reports",
        "seasonal_trend_anomalies",
        "threshold_sweep",
        "workshop_scorecard",
    ],
)
def test_single_fact_scan_without_python_udfs_or_cross_joins(
    verbose_spark, sample_dir, name
):
    plan = get_final_plan(JOBS[name](verbose_spark, sample_dir))
    assert len(find_fact_scans(plan)) == 1
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize("name", ["top_anomalies", "chart_series", "list_orders"])
def test_limits_avoid_global_sort(spark, sample_dir, name):
    plan = get_final_plan(JOBS[name](spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize("name", ["riskiest_orders", "review_sample"])
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_final_plan(JOBS[name](spark, sample_dir))
    )


@pytest.mark.parametrize("kind", ["timestamp_ntz", "timestamp", "date"])
def test_date_filter_is_pushed_down_to_scan(verbose_spark, tmp_path, kind):
    path = str(tmp_path / "table")
    verbose_spark.range(1).withColumn(
        "at", F.lit("2024-02-02").cast(kind)
    ).write.parquet(path)
    transactions_df = as_transactions(verbose_spark.read.parquet(path), "id", "at")
    plan = get_final_plan(
        keep_dates(transactions_df, date(2024, 2, 1), date(2024, 5, 31))
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(at,2024-02-01.*LessThan", plan
    )


def test_strings_are_parsed_once_per_row(verbose_spark, sample_dir):
    valid_df = parse_messages(
        read_table(verbose_spark, sample_dir, "transaction_feed")
    ).filter("reason IS NULL")
    assert get_final_plan(valid_df).count("from_json(") == 1
    assert (
        get_final_plan(JOBS["list_entities"](verbose_spark, sample_dir)).count(
            "as timestamp_ntz)"
        )
        == 1
    )
