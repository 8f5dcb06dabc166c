"""Entry points for each stage of daily-count anomaly detection on the fact table."""

from pyspark.sql import DataFrame, SparkSession

from tallywatch.columns import ORDER_DAY_KEYS
from tallywatch.operators.detect import (
    Thresholds,
    count_daily,
    summarize_orders,
    detect,
    score,
)
from tallywatch.operators.scope import keep_dates
from tallywatch.sources.transactions import read_transactions


def read_order_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read transactions with non-null dates and count them per order-day. Most jobs start here."""
    return count_daily(keep_dates(read_transactions(spark, data_dir)))


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per order and day; an order's null-date rows form a single group."""
    return count_daily(read_transactions(spark, data_dir))


def order_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each order's baseline daily volume and date range."""
    return summarize_orders(read_order_days(spark, data_dir))


def entity_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated order-day with its order's mean, standard deviation and active day count."""
    return score(read_order_days(spark, data_dir)).drop("z_score")


def score_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of every order-day, including unflagged days and null dates."""
    return score(count_daily(read_transactions(spark, data_dir)))


def flag_anomalies(
    spark: SparkSession,
    data_dir: str,
    z_threshold: float = 2.0,
    min_days: int = 27,
    min_txn_count: int = 6,
) -> DataFrame:
    """Flag milder anomalies on high-volume days of long-running orders, without a date filter."""
    thresholds = Thresholds(z_threshold, min_days, min_txn_count)
    return detect(read_transactions(spark, data_dir), thresholds)


def detect_anomalies(
    spark: SparkSession,
    data_dir: str,
    z_threshold: float = 3.0,
    min_days: int = 10,
    min_txn_count: int = 1,
) -> DataFrame:
    """Detect days on which an order's transaction count is far above or below its baseline."""
    thresholds = Thresholds(z_threshold, min_days, min_txn_count)
    return detect(keep_dates(read_transactions(spark, data_dir)), thresholds)


def anomaly_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order and date of each anomaly, for use as join keys."""
    return detect_anomalies(spark, data_dir).select(*ORDER_DAY_KEYS)
