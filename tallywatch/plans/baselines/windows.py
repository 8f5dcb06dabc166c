"""Trailing-window, point-in-time and leave-one-out baselines.

The moment sums used for z-scores can be subtracted from one another, so each variant costs one
window over the daily counts, like the standard detector.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywatch.columns import COUNT_COL, DATE_COL, ORDER_COL
from tallywatch.functions.moments import Moments, sum_moments
from tallywatch.operators.detect import Thresholds, baseline_columns, flag
from tallywatch.plans.detection.daily import read_order_days


def detect_with_trailing_window(
    daily: DataFrame, lookback_days: int = 28, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Detect anomalies against the active days in the preceding ``lookback_days`` calendar days."""
    date_window = Window.partitionBy(ORDER_COL).orderBy(F.unix_date(DATE_COL))

    def cumulative_moments(lag_days: int):
        return sum_moments(
            COUNT_COL, date_window.rangeBetween(Window.unboundedPreceding, -lag_days)
        )

    # Two expanding frames cost one addition per row each; a sliding frame is recomputed every row.
    trailing_baseline = Moments.read("earlier").without(Moments.read("expired"))
    scored = (
        daily.withColumns(
            {
                "earlier": cumulative_moments(1),
                "expired": cumulative_moments(lookback_days + 1),
            }
        )
        .withColumns(baseline_columns(trailing_baseline))
        .drop("earlier", "expired")
    )
    return flag(scored, thresholds)


def compare_point_in_time_to_hindsight(
    daily: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return days flagged by the point-in-time baseline, the full-history baseline, or both."""
    date_window = Window.partitionBy(ORDER_COL).orderBy(DATE_COL)
    frame_ends = {"then": Window.currentRow, "now": Window.unboundedFollowing}
    scored = daily.withColumns(
        {
            as_of: sum_moments(
                COUNT_COL, date_window.rowsBetween(Window.unboundedPreceding, frame_end)
            )
            for as_of, frame_end in frame_ends.items()
        }
    )
    for as_of in frame_ends:
        baseline = Moments.read(as_of)
        scored = scored.withColumns(
            {
                f"days_{as_of}": baseline.size,
                f"z_{as_of}": baseline.z_score(F.col(COUNT_COL)),
            }
        )
    flagged_then, flagged_now = (
        thresholds.passed(f"z_{as_of}", f"days_{as_of}") for as_of in frame_ends
    )
    outcome = (
        F.when(~flagged_now, "then_only")
        .when(~flagged_then, "now_only")
        .otherwise("both")
    )
    return (
        scored.filter(flagged_then | flagged_now)
        .withColumn("outcome", outcome)
        .drop(*frame_ends)
    )


def detect_leave_one_out(
    daily: DataFrame, z_threshold: float = 3.0, min_days: int = 10
) -> DataFrame:
    """Detect anomalies against an order baseline that excludes the day being scored.

    If the other days have zero variance, the z-score is null and any different count is an anomaly.
    """
    count = F.col(COUNT_COL)
    baseline = Moments.read("all_days").without(Moments.of_value(count))
    scored = (
        daily.withColumn(
            "all_days", sum_moments(COUNT_COL, Window.partitionBy(ORDER_COL))
        )
        .filter(F.col("all_days.size") >= min_days)
        .select(
            *daily.columns,
            baseline.mean.alias("mean_count"),
            baseline.std.alias("std_count"),
            baseline.size.alias("other_days"),
            baseline.z_or_null(count).alias("z_score"),
        )
    )
    return scored.filter(
        F.coalesce(F.abs("z_score") >= z_threshold, count != F.col("mean_count"))
    )


def trailing_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies against each order's previous four weeks, so baselines track recent volume."""
    return detect_with_trailing_window(read_order_days(spark, data_dir))


def point_in_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare anomalies detected as of each day with those detected using the full history."""
    return compare_point_in_time_to_hindsight(read_order_days(spark, data_dir))


def leave_one_out_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies against the order's other days, so that no day inflates its own baseline."""
    return detect_leave_one_out(read_order_days(spark, data_dir))
