"""Anomaly detection by order family, so that follow-up orders share their root order's history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.columns import ORDER_COL
from tallywatch.operators.detect import Thresholds, flag, aggregate_by_owner, score
from tallywatch.operators.graph import find_chain_roots
from tallywatch.operators.skew import balanced_join
from tallywatch.plans.detection.daily import read_order_days
from tallywatch.sources.warehouse import read_table


def find_root_orders(orders: DataFrame) -> DataFrame:
    """Return the ``family_id`` of every order whose parent exists in ``orders``.

    The ID is the root of the parent chain or, if the chain has a cycle, the cycle's smallest order ID.
    """
    child_orders = (
        orders.select(ORDER_COL, "parent_order").dropna().toDF("node", "parent")
    )
    valid_parents = orders.select(F.col(ORDER_COL).alias("parent"))
    edges = balanced_join(child_orders, valid_parents, ["parent"], "left_semi")
    return find_chain_roots(edges).toDF(ORDER_COL, "family_id")


def detect_by_family(
    daily: DataFrame, orders: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Detect anomalies per order family. An order with no parent is the root of its own family."""
    family_order_days = (
        daily.filter(F.col(ORDER_COL).isNotNull())
        .join(find_root_orders(orders), ORDER_COL, "left")
        .withColumn("family_id", F.coalesce("family_id", ORDER_COL))
    )
    scored = score(aggregate_by_owner(family_order_days, "family_id"), ["family_id"])
    return flag(scored, thresholds).drop("mean_count", "std_count")


def order_family_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in the combined daily counts of each root order and all its descendants."""
    return detect_by_family(
        read_order_days(spark, data_dir), read_table(spark, data_dir, "service_orders")
    )
