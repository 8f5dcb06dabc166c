"""Example-based and property-based tests for the anomaly detector."""

import math
import statistics
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallywatch import (
    Thresholds,
    as_transactions,
    count_daily,
    detect,
    flag,
    keep_dates,
    score,
)
from tallywatch.functions.moments import Moments, sum_moments
from tests.support import (
    SERIES,
    make_counts_df,
    day,
    make_df,
    noon,
    collect_rows,
    make_transactions_df,
)


@pytest.fixture(scope="module")
def transactions(spark):
    return make_transactions_df(spark, SERIES, "string")


def test_scores_last_day_of_each_series(transactions):
    last_day_stats = {
        row[0]: row[3:]
        for row in sorted(
            collect_rows(score(count_daily(transactions))), key=lambda r: r[1]
        )
    }
    assert last_day_stats == {
        "spike": pytest.approx((3, math.sqrt(19), 20, math.sqrt(19))),
        "dip": pytest.approx((20, math.sqrt(19), 20, -math.sqrt(19))),
        "edge": (1.1, 0.3, 10, 3.0),
        "short": pytest.approx((12, 31.112698, 9, math.sqrt(8))),
        "flat": (5, 0, 12, 0),
        "single": (7, 0, 1, 0),
        "gappy": (3, 0, 10, 0),
        None: (2, 4, 17, 4),
    }


@pytest.mark.parametrize(
    ("thresholds", "expected"),
    [
        (Thresholds(), {"spike", "dip", "edge", None}),
        (Thresholds(min_txn_count=2), {"spike", "edge", None}),
        (Thresholds(min_days=11), {"spike", "dip", None}),
        (Thresholds(z_threshold=4.0), {"spike", "dip", None}),
        (
            Thresholds(z_threshold=2.5, min_days=5),
            {"spike", "dip", "edge", "short", None},
        ),
    ],
)
def test_thresholds_are_inclusive_and_apply_after_scoring(
    transactions, thresholds, expected
):
    assert {
        row[0] for row in collect_rows(detect(transactions, thresholds))
    } == expected


def test_null_dates_count_as_extra_day_unless_filtered(spark):
    rows = [(1, noon(i)) for i in range(9)] + [(1, None)] * 4
    transactions_df = as_transactions(
        make_df(spark, "orderservice bigint, transaction_timestamp timestamp_ntz", rows)
    )
    assert [row[:3] for row in collect_rows(detect(transactions_df))] == [(1, None, 4)]
    assert collect_rows(detect(keep_dates(transactions_df))) == []


def test_flags_score_equal_to_threshold_at_any_volume(spark):
    volumes = [1, 3, 7, 49, 10**6 + 1, 3 * 10**9 + 7, 10**13 + 9]
    pairs = [
        (base, outlier)
        for base in volumes
        for outlier in [*volumes, base + 1]
        if outlier != base
    ]
    series = {
        order: [base] * 9 + [outlier] for order, (base, outlier) in enumerate(pairs)
    }
    anomalies = collect_rows(flag(score(make_counts_df(spark, series))))
    assert sorted((row[0], row[1], abs(row[-1])) for row in anomalies) == [
        (order, day(9), 3.0) for order in series
    ]


def test_does_not_flag_score_just_below_threshold(spark):
    series = {power: [1] * 8 + [2, 10**power] for power in range(2, 15)}
    assert collect_rows(flag(score(make_counts_df(spark, series)))) == []


def test_scores_are_invariant_to_duplicating_and_repartitioning_input(transactions):
    def collect_scores(df):
        return {
            (row[0], row[1]): row[-1] for row in collect_rows(score(count_daily(df)))
        }

    assert collect_scores(
        transactions.union(transactions).repartition(5)
    ) == collect_scores(transactions)


series_strategy = st.lists(
    st.lists(
        st.sampled_from([1, 1, 1, 1, 2, 3, 50, 4 * 10**9]), min_size=1, max_size=30
    ),
    min_size=20,
    max_size=40,
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(series_strategy, st.sampled_from([1.0, 1.5, 2.0, 3.0]))
def test_flags_match_exact_rational_arithmetic(spark, series, z_threshold):
    expected = set()
    for order, counts in enumerate(series):
        exact_counts = [Fraction(count) for count in counts]
        mean, variance = statistics.mean(exact_counts), statistics.pvariance(
            exact_counts
        )
        cutoff_sq = Fraction(z_threshold) ** 2 * variance
        expected |= {
            (order, day(i))
            for i, c in enumerate(exact_counts)
            if variance and (c - mean) ** 2 >= cutoff_sq
        }
    flagged_df = flag(
        score(make_counts_df(spark, dict(enumerate(series)))),
        Thresholds(z_threshold, min_days=1),
    )
    assert {row[:2] for row in collect_rows(flagged_df)} == expected


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(series_strategy)
def test_scores_sum_to_zero_and_are_bounded(spark, series):
    scored_rows = collect_rows(score(make_counts_df(spark, dict(enumerate(series)))))
    for order, counts in enumerate(series):
        scores = [row[-1] for row in scored_rows if row[0] == order]
        assert sum(scores) == pytest.approx(0, abs=1e-9)
        assert max(map(abs, scores)) <= math.sqrt(len(counts) - 1) + 1e-12


def test_computes_minimum_count_reaching_threshold(spark):
    series = {
        1: [1] * 9 + [2],
        2: [1, 3] * 5,
        3: [1, 2, 4],
        4: [10**12] * 9 + [10**12 + 10],
    }
    moments_df = (
        make_counts_df(spark, series)
        .groupBy("orderservice")
        .agg(sum_moments("txn_count").alias("sums"))
    )
    min_counts_df = moments_df.select(
        F.col("orderservice"), Moments.read("sums").first_reaching(3.0)
    )
    assert dict(collect_rows(min_counts_df)) == {1: 2, 2: 5, 3: 7, 4: 10**12 + 10}
