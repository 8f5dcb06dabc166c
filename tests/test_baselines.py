"""Tests for baselines with no SQL equivalent and exact ties the sample data may not cover."""

import numpy as np
import pytest

from tallywatch.columns import COUNTS_SCHEMA
from tallywatch.plans.baselines import market
from tallywatch.plans.baselines.calendars import detect_zero_filled
from tallywatch.plans.baselines.robust import (
    detect_with_modified_z_score,
    detect_with_sigma_clipping,
)
from tallywatch.plans.baselines.seasonal import decompose, seasonal_trend_anomalies
from tallywatch.plans.baselines.shifts import detect_level_shifts
from tallywatch.plans.detection.daily import read_order_days
from tests.support import assert_same_rows, make_counts_df, day, make_df, collect_rows


def rescaled_counts(daily_rows: list[tuple]) -> list[tuple]:
    """Compute expected counts by iterative proportional fitting to the order and date totals."""
    orders = [row[0] for row in daily_rows]
    eligible_rows = [
        row for row in daily_rows if row[0] is not None and orders.count(row[0]) >= 10
    ]
    counts = np.array([row[2] for row in eligible_rows], dtype=float)
    margin_indices = [
        np.unique([str(row[column]) for row in eligible_rows], return_inverse=True)[1]
        for column in (0, 1)
    ]
    expected = np.ones(len(eligible_rows))
    for index in margin_indices * 5000:
        expected *= (np.bincount(index, counts) / np.bincount(index, expected))[index]
    return [(*row, float(value)) for row, value in zip(eligible_rows, expected)]


@pytest.mark.parametrize("warehouse", ["sample_dir", "awkward_dir"])
def test_market_anomalies_match_iterative_proportional_fitting(
    harsh_spark, request, warehouse
):
    data_dir = request.getfixturevalue(warehouse)
    fitted = rescaled_counts(collect_rows(read_order_days(harsh_spark, data_dir)))
    residuals = [(*row, (row[2] - row[3]) / row[3] ** 0.5) for row in fitted]
    expected = [row for row in residuals if abs(row[-1]) >= 3]
    assert expected
    assert_same_rows(
        market.market_adjusted_anomalies(harsh_spark, data_dir),
        expected,
        tolerance=1e-8,
    )


def assert_margins_match(expected_counts_df) -> None:
    fitted = expected_counts_df.toPandas()
    for margin in ("orderservice", "transaction_date"):
        totals = fitted.groupby(margin)[["txn_count", "expected_count"]].sum()
        np.testing.assert_allclose(
            totals["expected_count"], totals["txn_count"], rtol=1e-6
        )


def test_market_fit_handles_disjoint_periods_and_skewed_counts(spark):
    series = {
        1: [10**9] * 11 + [3 * 10**10],
        2: [1, 2] * 6,
        3: [0] * 11 + [1] * 9 + [5000],
        4: [0] * 40 + [3] * 10,
        5: [0] * 45 + [1, 9] * 5,
    }
    assert_margins_match(market.compute_expected_counts(make_counts_df(spark, series)))


def test_market_fit_converges_quickly_on_long_chain_of_short_orders(spark, monkeypatch):
    rng = np.random.default_rng(0)
    original_measure = market._measure
    calls = []
    monkeypatch.setattr(
        market, "_measure", lambda *args: calls.append(1) or original_measure(*args)
    )
    rows = [
        (order, day(10 * order + offset), int(rng.integers(1, 30)))
        for order in range(250)
        for offset in range(20)
    ]
    assert_margins_match(
        market.compute_expected_counts(make_df(spark, COUNTS_SCHEMA, rows))
    )
    assert len(calls) <= 10


def test_decomposition_flags_only_injected_anomalies(spark):
    days = np.arange(168)
    trend = 200 + days
    seasonal = np.array([20, 10, 0, 10, 40, -30, -50])[days % 7] * (0.5 + days / 112)
    counts = np.random.default_rng(0).poisson(trend + seasonal)
    injected_deltas = {30: 2000, 90: -150, 125: 110}
    counts[list(injected_deltas)] += list(injected_deltas.values())
    counts[140] = 0
    series = {None: counts.tolist(), 2: [5] * 41, 3: [1, 0, 0] * 50, 4: [5] * 60}

    components = (
        decompose(make_counts_df(spark, series))
        .toPandas()
        .sort_values("transaction_date")
    )
    assert set(components["orderservice"].dropna()) == {3, 4}
    assert np.allclose(components[components["orderservice"] == 4]["remainder_z"], 0)
    components = components[components["orderservice"].isna()]
    np.testing.assert_allclose(
        components["trend"] + components["seasonal"] + components["remainder"],
        counts,
        atol=1e-9,
    )
    assert np.flatnonzero(components["remainder_z"].abs() >= 4).tolist() == [
        *injected_deltas,
        140,
    ]
    assert np.abs(components["trend"] - trend).mean() < 5
    assert np.abs(components["seasonal"] - seasonal).mean() < 6


def test_detects_spikes_in_orders_with_sparse_or_isolated_dates(spark):
    series = {
        1: [5, 0, 0] * 50,
        2: [20] + [0] * 364 + [20] * 181,
        3: ([3] + [0] * 39) * 45,
    }
    spike_offsets = {1: 60, 2: 400, 3: 800}
    for order, offset in spike_offsets.items():
        series[order][offset] *= 100
    components_df = decompose(make_counts_df(spark, series))
    flagged_df = components_df.where("abs(remainder_z) >= 4").select(
        "orderservice", "transaction_date"
    )
    assert_same_rows(
        flagged_df, [(order, day(offset)) for order, offset in spike_offsets.items()]
    )
    assert_same_rows(
        components_df.groupBy("orderservice").count(), [(1, 148), (2, 182), (3, 45)]
    )


def test_decomposition_is_finite_for_edge_case_orders(harsh_spark, awkward_dir):
    flagged = seasonal_trend_anomalies(harsh_spark, awkward_dir).toPandas()
    assert len(flagged) and np.isfinite(
        flagged[["trend", "seasonal", "remainder", "remainder_z"]]
    ).all(axis=None)


@pytest.mark.parametrize("scale", [1, 10**12 + 1])
def test_tied_gains_select_earliest_change_point(spark, scale):
    counts = [scale] * 30 + [9 * scale] * 30 + [scale] * 30
    shifts_df = detect_level_shifts(make_counts_df(spark, {1: counts}))
    assert [row[1:3] for row in sorted(collect_rows(shifts_df))] == [
        (day(30), 1),
        (day(60), 2),
    ]


def test_sigma_clipping_has_no_iteration_limit(spark):
    counts = [1] * 12 + [5**power for power in range(1, 19)]
    outliers = collect_rows(
        detect_with_sigma_clipping(make_counts_df(spark, {1: counts}))
    )
    assert sorted(row[2:4] for row in outliers) == [
        (iteration, 5 ** (19 - iteration)) for iteration in range(1, 19)
    ]


def test_flags_modified_z_score_exactly_at_threshold(spark):
    counts = [10_000 - 1349] * 5 + [10_000] + [10_000 + 1349] * 4 + [17_000]
    assert collect_rows(
        detect_with_modified_z_score(make_counts_df(spark, {1: counts}))
    ) == [
        (1, day(10), 17_000, 10_000, 1349, 3.5),
    ]


def test_flags_zero_filled_day_exactly_at_threshold(spark):
    flagged_df = detect_zero_filled(make_counts_df(spark, {1: [7] * 4 + [0] + [7] * 5}))
    assert collect_rows(flagged_df) == [(1, day(4), 0, 6.3, 2.1, 10, -3.0)]
