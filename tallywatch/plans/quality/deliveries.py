"""Measure how duplicate and late-arriving records affect the daily counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywatch.columns import COUNT_COL, DATE_COL, ORDER_COL, ORDER_DAY_KEYS
from tallywatch.functions.moments import Moments, sum_moments
from tallywatch.functions.values import sum_or_zero
from tallywatch.operators.detect import Thresholds
from tallywatch.operators.scope import keep_dates
from tallywatch.sources.transactions import read_transactions


def compare_raw_and_deduplicated_anomalies(
    transactions: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the order-days flagged on raw counts, deduplicated counts, or both."""
    daily_counts = (
        keep_dates(transactions)
        .groupBy(*ORDER_DAY_KEYS)
        .agg(
            F.count("*").alias("raw_count"),
            F.countDistinct("transaction_id").alias("distinct_count"),
        )
    )
    measures = ("raw", "distinct")
    scored = daily_counts.withColumns(
        {
            measure: sum_moments(f"{measure}_count", Window.partitionBy(ORDER_COL))
            for measure in measures
        }
    ).withColumns(
        {
            f"{measure}_z": Moments.read(measure).z_score(F.col(f"{measure}_count"))
            for measure in measures
        }
    )
    raw_flagged, distinct_flagged = (
        thresholds.passed(f"{m}_z", f"{m}.size", f"{m}_count") for m in measures
    )
    effect = (
        F.when(~distinct_flagged, "caused_by_repeats")
        .when(~raw_flagged, "hidden_by_repeats")
        .otherwise("confirmed")
    )
    return (
        scored.filter(raw_flagged | distinct_flagged)
        .withColumn("effect", effect)
        .drop(*measures)
    )


def compute_arrival_lags(transactions: DataFrame) -> DataFrame:
    """Return each day's counts of late-arriving rows and orders, and its ingestion lag in days.

    The 99th percentile lag is computed exactly from each day's histogram of lags.
    """
    lag, row_count = F.col("lag"), F.col("rows")
    row_lags = keep_dates(transactions).select(
        ORDER_COL,
        DATE_COL,
        F.greatest(
            F.datediff(F.col("ingested_at").cast("date"), DATE_COL), F.lit(0)
        ).alias("lag"),
    )
    date_window = Window.partitionBy(DATE_COL)
    reaches_p99 = 100 * F.sum(row_count).over(date_window.orderBy(lag)) >= 99 * F.sum(
        row_count
    ).over(date_window)
    lag_stats = (
        row_lags.groupBy(DATE_COL, lag)
        .agg(F.count("*").alias("rows"))
        .withColumn("settled", reaches_p99)
        .groupBy(DATE_COL)
        .agg(
            F.sum(row_count).alias(COUNT_COL),
            sum_or_zero(F.when(lag > 0, row_count)).alias("late_txns"),
            F.min(F.when(F.col("settled"), lag)).alias("days_to_99"),
            F.max(lag).alias("max_lag_days"),
        )
    )
    late_order_counts = (
        row_lags.filter(lag > 0)
        .groupBy(DATE_COL)
        .agg(F.countDistinct(ORDER_COL).alias("late_orders"))
    )
    return (
        lag_stats.join(late_order_counts, DATE_COL, "left")
        .fillna({"late_orders": 0})
        .select(
            DATE_COL,
            COUNT_COL,
            "late_txns",
            "late_orders",
            "days_to_99",
            "max_lag_days",
        )
    )


def replay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify anomalies as confirmed, caused by duplicates, or hidden by duplicates."""
    return compare_raw_and_deduplicated_anomalies(read_transactions(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's ingestion lag, which shows when its counts and scores became stable."""
    return compute_arrival_lags(read_transactions(spark, data_dir))
