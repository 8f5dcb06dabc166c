"""Anomaly detection: aggregate daily counts, compute z-scores per series, and apply thresholds.

Transactions are aggregated first, using Spark's map-side partial aggregation. Each series then has
at most one row per calendar day regardless of volume, so window partitions stay small even when a
single order accounts for a third of the table.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.columns import COUNT_COL, DATE_COL, ORDER_COL
from tallywatch.functions.moments import Moments, sum_moments


@dataclass(frozen=True)
class Thresholds:
    """The three inclusive thresholds that a scored day must meet to be an anomaly.

    They apply after scoring, so a day below ``min_txn_count`` still contributes to its order's
    baseline. Each threshold may also be a column, to support per-row settings.
    """

    z_threshold: float | Column = 3.0
    min_days: int | Column = 10
    min_txn_count: int | Column = 1

    def passed(
        self,
        z_score: str = "z_score",
        days: str = "days_observed",
        count: str = COUNT_COL,
    ) -> Column:
        """Return the anomaly predicate for the given z-score, history length and count columns."""
        return (
            (F.col(days) >= self.min_days)
            & (F.col(count) >= self.min_txn_count)
            & (F.abs(z_score) >= self.z_threshold)
        )


def count_daily(
    transactions: DataFrame, series_keys: Sequence[str] = (ORDER_COL,)
) -> DataFrame:
    """Count rows per series and day, including duplicate rows and null keys."""
    return transactions.groupBy(*series_keys, DATE_COL).agg(
        F.count("*").alias(COUNT_COL)
    )


def aggregate_by_owner(order_days: DataFrame, owner_col: str) -> DataFrame:
    """Roll up daily order counts by ``owner_col``, with the number of orders as ``order_count``."""
    return order_days.groupBy(owner_col, DATE_COL).agg(
        F.sum(COUNT_COL).alias(COUNT_COL), F.count(ORDER_COL).alias("order_count")
    )


def baseline_columns(baseline: Moments) -> dict[str, Column]:
    """Return column expressions for the baseline statistics and the daily count's z-score."""
    return {
        "mean_count": baseline.mean,
        "std_count": baseline.std,
        "days_observed": baseline.size,
        "z_score": baseline.z_score(F.col(COUNT_COL)),
    }


def score(
    daily_counts: DataFrame, series_keys: Sequence[str] = (ORDER_COL,)
) -> DataFrame:
    """Add ``mean_count``, ``std_count``, ``days_observed`` and ``z_score`` to daily counts.

    The baseline covers all active days in the series, including the day being scored. It uses the
    population standard deviation, and a constant series has a z-score of 0.
    """
    return (
        daily_counts.withColumn(
            "baseline", sum_moments(COUNT_COL, Window.partitionBy(*series_keys))
        )
        .withColumns(baseline_columns(Moments.read("baseline")))
        .drop("baseline")
    )


def flag(scored: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Return the scored days that meet all three thresholds, including both dips and spikes."""
    return scored.filter(thresholds.passed())


def detect(
    transactions: DataFrame,
    thresholds: Thresholds = Thresholds(),
    series_keys: Sequence[str] = (ORDER_COL,),
) -> DataFrame:
    """Return the days with an anomalously high or low transaction count for each series.

    The input is not filtered: rows with a null date are grouped as one additional day. Apply
    ``scope.keep_dates`` first to exclude them.
    """
    return flag(score(count_daily(transactions, series_keys), series_keys), thresholds)


def summarize_orders(daily_counts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per order with its date range, baseline statistics and ``extra_aggs``."""
    baseline = Moments.read("baseline")
    return (
        daily_counts.groupBy(ORDER_COL)
        .agg(
            F.min(DATE_COL).alias("first_date"),
            F.max(DATE_COL).alias("last_date"),
            sum_moments(COUNT_COL).alias("baseline"),
            *extra_aggs,
        )
        .withColumns(
            {
                "days_observed": baseline.size,
                "total_txns": baseline.total,
                "mean_count": baseline.mean,
                "std_count": baseline.std,
            }
        )
        .drop("baseline")
    )


def collect_order_days(
    daily_counts: DataFrame, *value_cols: str, min_days: int = 1
) -> DataFrame:
    """Collect each order's dates and ``value_cols`` into a ``days`` array sorted by date.

    Intended for rules in which each day depends on the previous day's result. The input has one
    row per order and day, so the array size is bounded by the number of calendar days.
    """
    days = F.sort_array(F.collect_list(F.struct(DATE_COL, *value_cols)))
    return (
        daily_counts.groupBy(ORDER_COL)
        .agg(days.alias("days"))
        .filter(F.size("days") >= min_days)
    )
