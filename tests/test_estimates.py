"""Tests that approximate results stay within their documented error bounds."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallywatch import as_transactions, score
from tallywatch.plain_sql import plain_sql
from tallywatch.plans.detection.daily import entity_baseline, read_order_days
from tallywatch.plans.estimates import samples, sketches
from tallywatch.storage.tables import SnapshotTable
from tests.support import assert_same_rows, query, collect_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_exact_daily_scores(data_dir: str):
    """Return the exact z-score, stratum and workshop for each non-null order and date."""
    sql = f"""
        SELECT orderservice, transaction_date, txn_count, days_observed, workshop_id,
               coalesce((txn_count - mean_count) / nullif(std_count, 0), 0) AS z,
               CASE WHEN days_observed < 10 OR round(abs(z), 9) < 3 THEN 'ordinary'
                    WHEN z > 0 THEN 'spike' ELSE 'dip' END AS stratum,
               date_trunc('month', transaction_date) AS month
        FROM ({plain_sql(entity_baseline)}) LEFT JOIN service_orders USING (orderservice)
        WHERE orderservice IS NOT NULL ORDER BY orderservice, transaction_date"""
    return query(data_dir, sql).to_pandas()


def test_active_order_and_card_counts_within_error_bounds(spark, data_dir, tmp_path):
    sql = """
        SELECT grain, CAST(min(if(grain = 'month', date_trunc('month', day), day)) AS DATE),
               count(*), count(DISTINCT orderservice), count(DISTINCT card_token)
        FROM (SELECT *, CAST(transaction_timestamp AS DATE) AS day FROM service_transactions),
             unnest(['day', 'month', 'all']) g(grain)
        WHERE day IS NOT NULL
        GROUP BY grain, date_trunc(if(grain = 'all', 'millennium', grain), day)"""
    exact = sorted(collect_rows(query(data_dir, sql)))
    estimated = sorted(
        collect_rows(sketches.approx_active_orders(spark, data_dir, str(tmp_path)))
    )
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3:] for row in estimated] == [
        pytest.approx(row[3:], rel=0.05, abs=2) for row in exact
    ]

    summaries_df = SnapshotTable(spark, str(tmp_path / "daily_summaries")).read()
    march = collect_rows(
        sketches.estimate_activity_between(
            summaries_df, date(2024, 3, 1), date(2024, 3, 31)
        )
    )
    assert march == [
        pytest.approx(row[2:], rel=0.05, abs=2)
        for row in exact
        if row[:2] == ("month", date(2024, 3, 1))
    ]


def test_score_quantiles_within_rank_error_bounds(spark, data_dir):
    daily_scores = get_exact_daily_scores(data_dir).query("days_observed >= 10")
    scores = {
        workshop: np.sort(np.abs(z))
        for workshop, z in daily_scores.groupby("workshop_id")["z"]
    }
    estimates = collect_rows(sketches.approx_score_quantiles(spark, data_dir))
    assert len(estimates) == 3 * len(scores)
    for workshop, quantile, size, estimate in estimates:
        assert size == len(scores[workshop])
        per_mille = int(quantile * 1000)
        min_rank = max(1, (per_mille - 1) * size // 1000)
        max_rank = min(size, math.ceil((per_mille + 1) * size / 1000))
        assert (
            scores[workshop][min_rank - 1] - 1e-9
            <= estimate
            <= scores[workshop][max_rank - 1] + 1e-9
        )


def assert_heavy_orders(estimated: list[tuple], exact: list[tuple]) -> None:
    monthly_totals = {}
    for month, _, count in exact:
        monthly_totals[month] = monthly_totals.get(month, 0) + count
    counts = {(month, order): count for month, order, count in exact}
    assert {row[:2] for row in estimated} >= {
        key for key, count in counts.items() if count * 1000 >= monthly_totals[key[0]]
    }
    assert len({row[:2] for row in estimated}) == len(estimated) > 0
    for month, order, month_txns, estimate in estimated:
        assert month_txns == monthly_totals[month]
        assert (
            counts[month, order] * 2000
            >= month_txns
            >= abs(estimate - counts[month, order]) * 2000
        )


def test_heavy_hitters_within_error_bounds(spark, data_dir):
    sql = """
        SELECT date_trunc('month', transaction_timestamp)::DATE AS month, orderservice, count(*)
        FROM service_transactions
        WHERE month IS NOT NULL AND orderservice IS NOT NULL GROUP BY ALL"""
    assert_heavy_orders(
        collect_rows(sketches.approx_heavy_orders(spark, data_dir)),
        collect_rows(query(data_dir, sql)),
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    position = F.col("id") % 1000
    order = (
        F.when(position < 300, -1)
        .when(position < 400, -position)
        .otherwise(F.col("id") % 200_003)
    )
    df = spark.range(0, 1_000_000, 1, 8).select(
        order.alias("order"), F.lit(date(2024, 1, 9)).alias("at")
    )
    exact = collect_rows(df.groupBy(F.trunc("at", "month"), "order").count())
    assert_heavy_orders(
        collect_rows(
            sketches.estimate_heavy_hitter_orders(as_transactions(df, "order", "at"))
        ),
        exact,
    )


def test_report_preview_within_error_bounds(spark, data_dir):
    daily_scores = get_exact_daily_scores(data_dir)
    is_anomaly = daily_scores["stratum"] != "ordinary"
    per_order = daily_scores.assign(
        one=1, days=is_anomaly * 1, txns=is_anomaly * daily_scores["txn_count"]
    ).groupby("orderservice")
    contributions = [
        per_order["one"].max(),
        per_order["days"].sum(),
        per_order["txns"].sum(),
    ]
    [(total, *estimates)] = collect_rows(samples.approx_report_preview(spark, data_dir))
    assert total == daily_scores["txn_count"].sum()
    for estimate, order_totals in zip(estimates, contributions, strict=True):
        assert estimate % 10 == 0
        assert abs(estimate - order_totals.sum()) <= 15 * math.sqrt(
            (order_totals**2).sum()
        )


def test_sample_is_unbiased_with_expected_sizes_and_weights(spark, data_dir):
    daily_scores = get_exact_daily_scores(data_dir)
    strata = daily_scores.groupby(["month", "stratum"])["z"]
    daily_scores = daily_scores.assign(
        size=strata.transform("size"), rank=strata.cumcount() + 1
    )
    sample = samples.review_sample(spark, data_dir).toPandas()
    joined = sample.merge(
        daily_scores,
        on=["orderservice", "transaction_date", "stratum", "txn_count"],
        validate="1:1",
    )
    assert len(joined) == len(sample)
    assert (
        joined.groupby(["month", "stratum"]).size().to_dict()
        == strata.size().clip(upper=50).to_dict()
    )
    np.testing.assert_allclose(
        joined["weight"], joined["size"] / joined["size"].clip(upper=50)
    )
    assert abs(
        ((joined["rank"] - 0.5) / joined["size"]).mean() - 0.5
    ) <= 1.5 / math.sqrt(len(joined))


def test_sample_does_not_depend_on_row_order(spark, harsh_spark, awkward_dir):
    repartitioned_df = score(
        read_order_days(harsh_spark, awkward_dir).dropna()
    ).repartition(5)
    assert_same_rows(
        samples.stratified_sample(repartitioned_df),
        samples.review_sample(spark, awkward_dir),
    )
