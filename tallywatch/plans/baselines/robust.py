"""Baselines that are robust to outliers."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywatch.columns import COUNT_COL, DATE_COL, ORDER_COL
from tallywatch.functions.folds import empty_array, let, record
from tallywatch.functions.moments import Moments, array_moments
from tallywatch.operators.detect import collect_order_days
from tallywatch.plans.detection.daily import read_order_days

# For normal data the median absolute deviation (MAD) is 0.6745 standard deviations, and one standard
# deviation is 1.253314 mean absolute deviations. Both are scaled by 1e6 to keep ties exact.
_MAD_PER_STD = 674_500
_STD_PER_MEAN_DEVIATION = 1_253_314
_FIXED_POINT_SCALE = 1_000_000


def detect_with_modified_z_score(
    daily: DataFrame, z_threshold: float = 3.5, min_days: int = 10
) -> DataFrame:
    """Detect anomalies by modified z-score (Iglewicz and Hoaglin, 1993), using exact medians.

    Falls back to the mean absolute deviation when the MAD is 0, i.e. most daily counts are equal.
    """
    order_window = Window.partitionBy(ORDER_COL)
    deviation = F.col(COUNT_COL) - F.col("median_count")
    mad = F.col("mad")
    mad_z = _MAD_PER_STD * deviation / (_FIXED_POINT_SCALE * mad)
    fallback_z = (
        _FIXED_POINT_SCALE
        * deviation
        * F.col("days")
        / (_STD_PER_MEAN_DEVIATION * F.col("distance"))
    )
    robust_z = (
        F.when(mad > 0, mad_z).when(F.col("distance") > 0, fallback_z).otherwise(0.0)
    )
    return (
        daily.withColumns(
            {
                "days": F.count("*").over(order_window),
                "median_count": F.median(COUNT_COL).over(order_window),
            }
        )
        .filter(F.col("days") >= min_days)
        .withColumns(
            {
                "mad": F.median(F.abs(deviation)).over(order_window),
                "distance": F.sum(F.abs(deviation)).over(order_window),
            }
        )
        .select(
            ORDER_COL,
            DATE_COL,
            COUNT_COL,
            "median_count",
            "mad",
            robust_z.alias("robust_z"),
        )
        .filter(F.abs("robust_z") >= z_threshold)
    )


def detect_with_sigma_clipping(
    daily: DataFrame, z_threshold: float = 3.0, min_days: int = 10
) -> DataFrame:
    """Iteratively remove each order's outliers and rescore the remaining days until none are found.

    Returns the removed days with their round number and that round's statistics. Orders are
    independent, so all rounds for an order run within a single row and need no additional shuffle.
    """

    def remove_outliers(state: Column, round_no: Column, moments: Column) -> Column:
        baseline = Moments.read(moments)

        def build_outlier_record(day: Column) -> Column:
            return record(
                transaction_date=day[DATE_COL],
                round_no=round_no,
                txn_count=day[COUNT_COL],
                mean_count=baseline.mean,
                std_count=baseline.std,
                days_observed=baseline.size,
                z_score=baseline.z_score(day[COUNT_COL]),
            )

        def build_next_state(outlier_counts: Column) -> Column:
            inliers = F.filter(
                state["kept"],
                lambda day: ~F.array_contains(outlier_counts, day[COUNT_COL]),
            )
            outliers = F.filter(
                state["kept"],
                lambda day: F.array_contains(outlier_counts, day[COUNT_COL]),
            )
            return record(
                kept=F.when(F.size(outlier_counts) > 0, inliers),
                removed=F.concat(
                    state["removed"], F.transform(outliers, build_outlier_record)
                ),
            )

        distinct_counts = F.array_distinct(state["kept"][COUNT_COL])
        return let(
            F.filter(
                distinct_counts,
                lambda count: F.abs(baseline.z_score(count)) >= z_threshold,
            ),
            build_next_state,
        )

    def run_clipping_round(state: Column, round_no: Column) -> Column:
        moments = array_moments(state["kept"][COUNT_COL])
        should_continue = state["kept"].isNotNull() & (
            F.size(state["kept"]) >= min_days
        )
        return F.when(
            should_continue, let(moments, lambda m: remove_outliers(state, round_no, m))
        ).otherwise(state)

    initial_state = record(
        kept=F.col("days"),
        removed=empty_array(
            f"{DATE_COL} date, round_no int, {COUNT_COL} bigint, mean_count double, std_count double, "
            "days_observed bigint, z_score double"
        ),
    )
    # A round that finds outliers removes at least one day, so the day count bounds the rounds.
    rounds = F.sequence(F.lit(1), F.size("days"))
    order_series = collect_order_days(daily, COUNT_COL, min_days=min_days)
    return order_series.select(
        ORDER_COL,
        F.inline(F.aggregate(rounds, initial_state, run_clipping_round)["removed"]),
    )


def robust_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days far from the order's median count, measured in median absolute deviations."""
    return detect_with_modified_z_score(read_order_days(spark, data_dir))


def clipped_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies by sigma clipping, including those masked by larger outliers."""
    return detect_with_sigma_clipping(read_order_days(spark, data_dir))
