"""Decompose long-running orders into trend, weekly seasonality and remainder; score the remainder.

The method follows STL (Cleveland et al., Journal of Official Statistics 1990) with box kernels, so
every smoother is a window function over the order's dates. Trend and seasonality are smoothed in
turn. Between passes, days with a large remainder are downweighted so that a spike does not bias
the components it is scored against. All windows share one partitioning by order.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tallywatch.columns import COUNT_COL, DATE_COL, ORDER_COL
from tallywatch.plans.detection.daily import read_order_days

# At least six active days per weekday are needed to distinguish weekly seasonality from noise.
MIN_ACTIVE_DAYS = 42

_STD_PER_MAD = 1.4826
_OUTLIER_Z_CUTOFF = 4.685
_MIN_WEIGHT = 1e-6


def _weighted_mean(value: Column, window: WindowSpec) -> Column:
    return F.sum(F.col("weight") * value).over(window) / F.sum("weight").over(window)


def _fill_missing_dates(daily: DataFrame, min_days: int, longest_gap: int) -> DataFrame:
    """Keep orders with at least ``min_days`` active days and zero-fill their missing dates.

    Gaps of more than ``longest_gap`` days are treated as inactivity and left unfilled, so an
    isolated date years from the others adds only one row.
    """
    date_window = Window.partitionBy(ORDER_COL).orderBy(DATE_COL)
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gap_days = F.datediff(F.lead(DATE_COL).over(date_window), DATE_COL) - 1
    fill_end_date = F.date_add(
        DATE_COL, F.when(gap_days <= longest_gap, gap_days).otherwise(0)
    )
    return (
        daily.withColumns(
            {"active_days": F.count("*").over(full_window), "until": fill_end_date}
        )
        .filter(F.col("active_days") >= min_days)
        .withColumn("date", F.explode(F.sequence(DATE_COL, "until")))
        .select(
            ORDER_COL,
            F.col("date").alias(DATE_COL),
            F.when(F.col("date") == F.col(DATE_COL), F.col(COUNT_COL))
            .otherwise(0)
            .alias(COUNT_COL),
        )
    )


def decompose(
    daily: DataFrame,
    min_days: int = MIN_ACTIVE_DAYS,
    trend_weeks: int = 3,
    seasonal_weeks: int = 9,
    num_passes: int = 3,
) -> DataFrame:
    """Decompose daily counts into ``trend + seasonal + remainder`` and add ``remainder_z``.

    Every order with at least ``min_days`` active days is decomposed, however sparse. The trend is
    smoothed over ``trend_weeks`` and each weekday's effect over ``seasonal_weeks``. Missing dates
    are zero-filled, except in gaps longer than the seasonal window's half-width. The remainder is
    standardized by the largest of three scale estimates: the order's scaled median absolute
    remainder on all days, the same on active days, and the Poisson noise of the expected count.
    """
    order_window = Window.partitionBy(ORDER_COL)
    half_width = 7 * trend_weeks // 2
    trend_window = order_window.orderBy(DATE_COL).rowsBetween(-half_width, half_width)
    seasonal_window = (
        Window.partitionBy(ORDER_COL, F.weekday(DATE_COL))
        .orderBy(DATE_COL)
        .rowsBetween(-(seasonal_weeks // 2), seasonal_weeks // 2)
    )
    count = F.col(COUNT_COL)
    trend = F.col("trend")
    seasonal = F.col("seasonal")
    abs_remainders = F.abs("remainder"), F.when(count > 0, F.abs("remainder"))
    robust_std = _STD_PER_MAD * F.greatest(
        *(F.median(col).over(order_window) for col in abs_remainders)
    )
    poisson_std = F.sqrt(F.greatest(trend + seasonal, F.lit(1.0)))
    bisquare_base = F.greatest(
        1 - (F.col("remainder_z") / _OUTLIER_Z_CUTOFF) ** 2, F.lit(0.0)
    )

    # Initialize with medians: there are no robustness weights yet to keep spikes out of a mean.
    decomposed = (
        _fill_missing_dates(daily, min_days, longest_gap=7 * (seasonal_weeks // 2))
        .withColumn("trend", F.percentile(count, 0.5).over(trend_window))
        .withColumn("seasonal", F.percentile(count - trend, 0.5).over(seasonal_window))
    )
    for pass_no in range(1, num_passes + 1):
        decomposed = decomposed.withColumn("remainder", count - trend - seasonal)
        decomposed = decomposed.withColumn(
            "remainder_z", F.col("remainder") / F.greatest(robust_std, poisson_std)
        )
        if pass_no < num_passes:
            decomposed = (
                decomposed.withColumn(
                    "weight", F.greatest(bisquare_base**2, F.lit(_MIN_WEIGHT))
                )
                .withColumn("seasonal", _weighted_mean(count - trend, seasonal_window))
                .withColumn("seasonal", seasonal - F.avg(seasonal).over(trend_window))
                .withColumn("trend", _weighted_mean(count - seasonal, trend_window))
            )
    return decomposed.select(
        ORDER_COL, DATE_COL, COUNT_COL, "trend", "seasonal", "remainder", "remainder_z"
    )


def seasonal_trend_anomalies(
    spark: SparkSession,
    data_dir: str,
    z_threshold: float = 4.0,
    min_days: int = MIN_ACTIVE_DAYS,
) -> DataFrame:
    """Detect anomalies in long-running orders after removing trend and weekly seasonality.

    An order is long-running if it has at least ``min_days`` active days.
    """
    decomposed = decompose(read_order_days(spark, data_dir), min_days)
    return decomposed.filter(F.abs("remainder_z") >= z_threshold)
