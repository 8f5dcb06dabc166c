"""Anomaly detection by customer segment, as of each transaction's timestamp.

Segments rarely change, so the as-of join is done on daily counts: each is attributed to the
customer's start-of-day segment. Only customer-days with a segment change are processed at
transaction level, reassigning each transaction to the segment in effect at its timestamp.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywatch.columns import (
    COUNT_COL,
    DATE_COL,
    ORDER_COL,
    ORDER_DAY_KEYS,
    TIMESTAMP_COL,
)
from tallywatch.functions.values import UNKNOWN
from tallywatch.operators.detect import Thresholds, count_daily, flag, score
from tallywatch.operators.scope import keep_dates
from tallywatch.operators.skew import balanced_join
from tallywatch.sources.transactions import read_transactions
from tallywatch.sources.warehouse import read_table
from tallywatch.storage.folders import materialize

_CUSTOMER_DAY_KEYS = ["customer_id", DATE_COL]


def _deduplicate_changes(segment_history: DataFrame) -> DataFrame:
    """Keep the highest version per customer and ``valid_from``, and add the change date."""
    segment = F.coalesce(F.max_by("segment", "version_id"), F.lit(UNKNOWN))
    return (
        segment_history.groupBy("customer_id", "valid_from")
        .agg(segment.alias("segment"))
        .withColumn(DATE_COL, F.col("valid_from").cast("date"))
    )


def _get_start_of_day_segments(order_days: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each customer's daily count with the segment forward-filled from earlier days."""
    timeline = (
        order_days.unionByName(changes, allowMissingColumns=True)
        .groupBy(_CUSTOMER_DAY_KEYS)
        .agg(
            F.sum(COUNT_COL).alias(COUNT_COL),
            F.max_by("segment", "valid_from").alias("closing"),
        )
    )
    prior_days_window = (
        Window.partitionBy("customer_id")
        .orderBy(DATE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_segment = F.coalesce(
        F.last("closing", ignorenulls=True).over(prior_days_window), F.lit(UNKNOWN)
    )
    return timeline.select(
        *_CUSTOMER_DAY_KEYS, COUNT_COL, opening_segment.alias("opening")
    ).dropna(subset=[COUNT_COL])


def _count_intraday_reassignments(
    dated_txns: DataFrame, order_days: DataFrame, changes: DataFrame
) -> DataFrame:
    """Count transactions reassigned by an earlier same-day change, per customer, day and segment."""
    customer_day_window = Window.partitionBy(_CUSTOMER_DAY_KEYS).orderBy("valid_from")
    # Bin validity intervals by hour so the range join checks only a few intervals per row.
    hours = F.sequence(F.hour("valid_from"), F.coalesce(F.hour("valid_to"), F.lit(23)))
    intervals = changes.withColumn(
        "valid_to", F.lead("valid_from").over(customer_day_window)
    ).withColumn("hour", F.explode(hours))
    change_days = changes.select(_CUSTOMER_DAY_KEYS).distinct()
    affected_days = balanced_join(
        order_days.drop(COUNT_COL), change_days, _CUSTOMER_DAY_KEYS, "left_semi"
    )
    timestamp_counts = materialize(
        balanced_join(
            dated_txns.select(*ORDER_DAY_KEYS, TIMESTAMP_COL),
            materialize(affected_days, "affected"),
            ORDER_DAY_KEYS,
        )
        .groupBy(*_CUSTOMER_DAY_KEYS, TIMESTAMP_COL)
        .agg(F.count("*").alias(COUNT_COL))
        .withColumn("hour", F.hour(TIMESTAMP_COL)),
        "moments",
    )
    timestamp = F.col(TIMESTAMP_COL)
    valid_to = F.col("valid_to")
    return (
        balanced_join(timestamp_counts, intervals, [*_CUSTOMER_DAY_KEYS, "hour"])
        .filter(
            (timestamp >= F.col("valid_from"))
            & (valid_to.isNull() | (timestamp < valid_to))
        )
        .groupBy(*_CUSTOMER_DAY_KEYS, "segment")
        .agg(F.sum(COUNT_COL).alias("moved"))
    )


def count_by_segment(
    transactions: DataFrame, orders: DataFrame, segment_history: DataFrame
) -> DataFrame:
    """Count daily transactions per segment; use ``unknown`` if order, customer or segment is missing."""
    dated_txns = keep_dates(transactions)
    changes = _deduplicate_changes(segment_history)
    order_days = materialize(
        count_daily(dated_txns).join(
            orders.select(ORDER_COL, "customer_id"), ORDER_COL, "left"
        ),
        "order-days",
    )
    opening_segments = _get_start_of_day_segments(order_days, changes)
    reassigned_counts = _count_intraday_reassignments(dated_txns, order_days, changes)
    reassigned_totals = reassigned_counts.groupBy(_CUSTOMER_DAY_KEYS).agg(
        F.sum("moved").alias("moved")
    )
    remaining_counts = opening_segments.join(
        reassigned_totals, _CUSTOMER_DAY_KEYS, "left"
    ).select(
        F.col("opening").alias("segment"),
        DATE_COL,
        (F.col(COUNT_COL) - F.coalesce("moved", F.lit(0))).alias(COUNT_COL),
    )
    return (
        remaining_counts.unionByName(
            reassigned_counts.select(
                "segment", DATE_COL, F.col("moved").alias(COUNT_COL)
            )
        )
        .groupBy("segment", DATE_COL)
        .agg(F.sum(COUNT_COL).alias(COUNT_COL))
        .filter(F.col(COUNT_COL) > 0)
    )


def detect_by_segment(
    transactions: DataFrame,
    orders: DataFrame,
    segment_history: DataFrame,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Detect days on which a segment's transaction count is far above or below its baseline."""
    return flag(
        score(count_by_segment(transactions, orders, segment_history), ["segment"]),
        thresholds,
    )


def segment_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily anomalies per customer segment, using point-in-time segment membership."""
    return detect_by_segment(
        read_transactions(spark, data_dir),
        read_table(spark, data_dir, "service_orders"),
        read_table(spark, data_dir, "customer_segments"),
    )
