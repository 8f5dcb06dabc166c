"""Tests that extreme sentinel dates neither break jobs nor inflate their generated date ranges."""

from datetime import datetime

import pytest

from tallywatch.plans.baselines.market import compute_expected_counts
from tallywatch.plans.detection.daily import read_order_days
from tallywatch.plans.models.forecast import volume_forecast
from tallywatch.plans.upkeep.backfill import monthly_backfill
from tallywatch.streaming.bursts import stream_bursts
from tests.awkward import HOT_ORDER, write_warehouse
from tests.support import assert_matches_plain_sql, assert_same_rows, collect_rows

OUTLIER_TIMESTAMPS = [
    datetime(1, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59),
    datetime(9999, 12, 31),
]


@pytest.fixture(scope="module")
def stray_dir(spark, awkward, tmp_path_factory):
    fact_rows = awkward["service_transactions"]
    outlier_rows = [
        fact_rows[0] | {"orderservice": HOT_ORDER, "transaction_timestamp": timestamp}
        for timestamp in OUTLIER_TIMESTAMPS * 6
    ]
    tables = awkward | {"service_transactions": fact_rows + outlier_rows}
    return write_warehouse(tmp_path_factory.mktemp("stray"), tables)


@pytest.mark.parametrize("job", [monthly_backfill, stream_bursts])
def test_generated_date_filters_handle_outlier_dates(spark, stray_dir, job):
    assert_matches_plain_sql(job(spark, stray_dir), job, stray_dir)


def test_date_with_single_order_is_fitted_exactly(spark, stray_dir):
    fitted_df = compute_expected_counts(read_order_days(spark, stray_dir))
    outliers_df = fitted_df.filter("year(transaction_date) <> 2024").select(
        "expected_count"
    )
    assert collect_rows(outliers_df) == [(pytest.approx(6),)] * len(OUTLIER_TIMESTAMPS)


def test_forecast_ignores_outlier_dates(spark, awkward_dir, stray_dir):
    assert_same_rows(
        volume_forecast(spark, stray_dir), volume_forecast(spark, awkward_dir)
    )
