"""Peer-group baselines for orders with too little history for their own baseline."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywatch.columns import COUNT_COL, DATE_COL, ORDER_COL
from tallywatch.functions.moments import Moments, sum_moments
from tallywatch.operators.detect import Thresholds
from tallywatch.operators.skew import HotKeys, salted_join
from tallywatch.plans.detection.daily import read_order_days
from tallywatch.sources.warehouse import read_table
from tallywatch.storage.folders import materialize


def detect_against_workshop_peers(
    daily: DataFrame, orders: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Detect anomalies in orders with under ``min_days`` active days, pooled by workshop.

    A workshop's peer group grows with the data, so its moments are aggregated and joined back
    rather than computed over a window.
    """
    short_history_days = materialize(
        daily.withColumn("days", F.count("*").over(Window.partitionBy(ORDER_COL)))
        .filter(F.col("days") < thresholds.min_days)
        .join(orders.select(ORDER_COL, "workshop_id").dropna(), ORDER_COL)
        .select(ORDER_COL, DATE_COL, "workshop_id", COUNT_COL),
        "short-days",
    )
    workshop_moments = short_history_days.groupBy("workshop_id").agg(
        sum_moments(COUNT_COL).alias("peers")
    )
    peer_baseline = Moments.read("peers")
    scored = salted_join(
        short_history_days, workshop_moments, HotKeys.every(["workshop_id"])
    ).select(
        *short_history_days.columns,
        peer_baseline.size.alias("peer_days"),
        peer_baseline.mean.alias("peer_mean"),
        peer_baseline.std.alias("peer_std"),
        peer_baseline.z_score(F.col(COUNT_COL)).alias("z_score"),
    )
    return scored.filter(thresholds.passed(days="peer_days"))


def peer_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in short-history orders against all such orders in the same workshop."""
    orders = read_table(spark, data_dir, "service_orders")
    return detect_against_workshop_peers(read_order_days(spark, data_dir), orders)
