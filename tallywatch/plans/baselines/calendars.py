"""Calendar variants of anomaly detection: zero-filled, per weekday, local time, hourly and weekly."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywatch.columns import COUNT_COL, DATE_COL, ORDER_COL, TIMESTAMP_COL
from tallywatch.functions.moments import Moments, sum_moments
from tallywatch.functions.times import iso_weekday, time_bucket_start
from tallywatch.operators.detect import (
    Thresholds,
    baseline_columns,
    count_daily,
    flag,
    score,
)
from tallywatch.operators.scope import keep_dates
from tallywatch.operators.skew import HotKeys, balanced_join, salted_join
from tallywatch.plans.detection.daily import read_order_days
from tallywatch.sources.transactions import read_transactions
from tallywatch.sources.warehouse import read_table
from tallywatch.storage.folders import materialize

# The geographic areas of the IANA time zone database.
_AREA_AND_CITY = r"^(Africa|America|Antarctica|Arctic|Asia|Atlantic|Australia|Europe|Indian|Pacific)/\S+\z"


def detect_zero_filled(
    daily_counts: DataFrame, z_threshold: float = 3.0, min_days: int = 10
) -> DataFrame:
    """Detect anomalies after zero-filling missing dates between each order's first and last day.

    Missing days only increase the baseline's sample size and all have the same z-score, so their
    rows are generated only for orders where a zero count is anomalous.
    """
    date_window = Window.partitionBy(ORDER_COL).orderBy(DATE_COL)
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    span_days = (
        F.datediff(
            F.max(DATE_COL).over(full_window), F.min(DATE_COL).over(full_window)
        ).cast("long")
        + 1
    )
    active_days = daily_counts.withColumns(
        {
            "baseline": sum_moments(COUNT_COL, full_window).withField(
                "size", span_days
            ),
            "empty_after": F.datediff(F.lead(DATE_COL).over(date_window), DATE_COL) - 1,
        }
    )
    baseline = Moments.read("baseline")
    gap_days = F.col("empty_after")
    offset = F.col("offset")
    is_anomalous_gap = (gap_days > 0) & (
        F.abs(baseline.z_score(F.lit(0))) >= z_threshold
    )
    last_offset = F.when(is_anomalous_gap, gap_days).otherwise(0)
    filled = active_days.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), last_offset))
    ).select(
        ORDER_COL,
        F.date_add(DATE_COL, offset).alias(DATE_COL),
        F.when(offset == 0, F.col(COUNT_COL)).otherwise(0).alias(COUNT_COL),
        "baseline",
    )
    scored = filled.withColumns(baseline_columns(baseline)).drop("baseline")
    return flag(scored, Thresholds(z_threshold, min_days, min_txn_count=0))


def detect_by_weekday(
    daily_counts: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Detect anomalies against a baseline per order and ``weekday`` (1 = Monday, 7 = Sunday)."""
    by_weekday = daily_counts.select(
        ORDER_COL, DATE_COL, iso_weekday(DATE_COL).alias("weekday"), COUNT_COL
    )
    return flag(score(by_weekday, [ORDER_COL, "weekday"]), thresholds)


def detect_by_hour_and_week(
    transactions: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Detect anomalous UTC hours and Monday-to-Sunday weeks; ``min_days`` counts periods here."""
    hourly_counts = (
        keep_dates(transactions)
        .select(ORDER_COL, time_bucket_start(TIMESTAMP_COL, 60).alias("period_start"))
        .groupBy(ORDER_COL, "period_start")
        .agg(F.count("*").alias(COUNT_COL))
    )
    day = F.col("period_start").cast("date")
    week_start = F.date_sub(day, F.weekday(day)).cast("timestamp_ntz")
    weekly_counts = hourly_counts.groupBy(
        ORDER_COL, week_start.alias("period_start")
    ).agg(F.sum(COUNT_COL).alias(COUNT_COL))

    def detect_at_grain(grain: str, counts: DataFrame) -> DataFrame:
        return flag(score(counts), thresholds).select(F.lit(grain).alias("grain"), "*")

    anomalies = detect_at_grain("hour", hourly_counts).unionByName(
        detect_at_grain("week", weekly_counts)
    )
    return anomalies.withColumnRenamed("days_observed", "periods_observed")


def _is_city_zone(zone: Column) -> Column:
    """Check whether a string exactly matches an Area/City name in the cluster's time zone database."""
    timestamp_parts = [F.lit(part) for part in (2000, 1, 1, 0, 0, 0)]
    return (
        zone.rlike(_AREA_AND_CITY)
        & F.try_make_timestamp_ltz(*timestamp_parts, zone).isNotNull()
    )


def detect_by_local_day(
    transactions: DataFrame,
    orders: DataFrame,
    workshops: DataFrame,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Detect daily anomalies in each order's workshop time zone, or UTC if it has no valid zone."""
    valid_zones = workshops.select("workshop_id", "time_zone").filter(
        _is_city_zone(F.col("time_zone"))
    )
    joined = salted_join(
        orders.select(ORDER_COL, "workshop_id"),
        valid_zones,
        HotKeys.every(["workshop_id"]),
    )
    order_zones = materialize(joined.drop("workshop_id"), "zones")
    zone = F.coalesce("time_zone", F.lit("UTC"))
    local_date = F.convert_timezone(F.lit("UTC"), zone, TIMESTAMP_COL).cast("date")
    localized_txns = balanced_join(
        keep_dates(transactions).select(ORDER_COL, TIMESTAMP_COL),
        order_zones,
        [ORDER_COL],
        "left",
    ).select(ORDER_COL, zone.alias("time_zone"), local_date.alias(DATE_COL))
    return flag(
        score(count_daily(localized_txns, [ORDER_COL, "time_zone"])), thresholds
    ).select(
        ORDER_COL,
        F.col(DATE_COL).alias("local_date"),
        "time_zone",
        COUNT_COL,
        "mean_count",
        "std_count",
        "days_observed",
        "z_score",
    )


def zero_filled_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in zero-filled daily counts, so days without transactions can be flagged."""
    return detect_zero_filled(read_order_days(spark, data_dir))


def weekday_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies per order and weekday to account for weekly seasonality."""
    return detect_by_weekday(read_order_days(spark, data_dir))


def hourly_weekly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly and weekly anomalies: short bursts and gradual surges that daily counts mask."""
    return detect_by_hour_and_week(read_transactions(spark, data_dir))


def local_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies by each workshop's local date instead of the UTC date."""
    return detect_by_local_day(
        read_transactions(spark, data_dir),
        read_table(spark, data_dir, "service_orders"),
        read_table(spark, data_dir, "workshops"),
    )
