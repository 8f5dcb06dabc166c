"""Anomaly detection on daily billed amounts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywatch.columns import COUNT_COL, ORDER_COL, ORDER_DAY_KEYS
from tallywatch.functions.moments import Moments, sum_moments
from tallywatch.functions.values import sum_money
from tallywatch.operators.detect import Thresholds, flag
from tallywatch.operators.scope import keep_dates
from tallywatch.sources.transactions import read_transactions


def detect_by_daily_amount(
    transactions: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Detect order-days with an anomalous total amount, ignoring rows with a null amount.

    Totals are scored in integer cents, which keeps ties as exact as they are for counts.
    """
    daily = (
        keep_dates(transactions)
        .filter(F.col("amount").isNotNull())
        .groupBy(*ORDER_DAY_KEYS)
        .agg(F.count("*").alias(COUNT_COL), sum_money("amount").alias("total_amount"))
    )
    baseline = Moments.read("baseline")
    scored = (
        daily.withColumn("cents", (F.col("total_amount") * 100).cast("long"))
        .withColumn("baseline", sum_moments("cents", Window.partitionBy(ORDER_COL)))
        .select(
            *daily.columns,
            (baseline.mean / 100).alias("mean_amount"),
            (baseline.std / 100).alias("std_amount"),
            baseline.size.alias("days_observed"),
            baseline.z_score(F.col("cents")).alias("z_score"),
        )
    )
    return flag(scored, thresholds)


def amount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which an order's billed amount is far above or below its baseline."""
    return detect_by_daily_amount(read_transactions(spark, data_dir))
