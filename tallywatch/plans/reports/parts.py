"""Individual sections of the default report, for callers that need only one of them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.columns import ORDER_COL
from tallywatch.operators.detect import count_daily, score
from tallywatch.operators.results import (
    CHART_LIMIT,
    annotate_anomalies,
    select_chart_rows,
    headline,
    strongest,
)
from tallywatch.operators.scope import get_date_range, keep_dates, order_list
from tallywatch.plans.detection.daily import detect_anomalies, read_order_days
from tallywatch.sources.transactions import read_legacy_transactions, read_transactions


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's min and max dates, the widest range a report can cover."""
    return get_date_range(read_transactions(spark, data_dir))


def list_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 5,000 orders with a dated transaction, for analysts to select from."""
    return order_list(keep_dates(read_transactions(spark, data_dir)))


def list_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 5,000 string order IDs in the legacy table, without normalization."""
    return order_list(keep_dates(read_legacy_transactions(spark, data_dir)))


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total transactions, anomalous order-days, and their transaction count and share."""
    return headline(score(read_order_days(spark, data_dir)))


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1,000 anomalies across all orders, ranked by severity."""
    return strongest(detect_anomalies(spark, data_dir))


def annotate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's full daily series, annotated with anomaly flags and statistics."""
    return annotate_anomalies(score(read_order_days(spark, data_dir)))


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 5,000 points of the annotated daily series.

    These points span at most the first 5,000 orders, so only those orders are scored, each against
    its full history.
    """
    dated_txns = keep_dates(read_transactions(spark, data_dir))
    chart_orders = order_list(dated_txns, CHART_LIMIT).toDF("charted")
    chart_txns = dated_txns.join(
        F.broadcast(chart_orders),
        F.col(ORDER_COL).eqNullSafe(F.col("charted")),
        "left_semi",
    )
    return select_chart_rows(annotate_anomalies(score(count_daily(chart_txns))))
