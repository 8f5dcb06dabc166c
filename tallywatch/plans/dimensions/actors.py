"""Anomaly detection by actor: technician, card or customer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.columns import COUNT_COL, DATE_COL, ORDER_COL, ORDER_DAY_KEYS
from tallywatch.operators.detect import Thresholds, flag, score
from tallywatch.operators.scope import keep_dates
from tallywatch.sources.transactions import read_transactions
from tallywatch.sources.warehouse import read_table


def detect_actor_spikes(
    transactions: DataFrame, orders: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Detect spikes per technician, card and customer, with the number of orders each spans.

    One scan counts each order-day by technician, by card and in total. The totals are then
    attributed to the order's customer, and one window scores all three kinds of actor.
    """
    series_keys = ["actor_kind", "actor"]
    actor_cols = ["technician_id", "card_token"]
    actor_kind = (
        F.when(F.grouping("technician_id") == 0, "technician")
        .when(F.grouping("card_token") == 0, "card")
        .otherwise("customer")
    )
    is_customer = F.col("actor_kind") == "customer"
    grouping_sets = [
        *([actor_col, *ORDER_DAY_KEYS] for actor_col in actor_cols),
        list(ORDER_DAY_KEYS),
    ]
    actor_order_counts = (
        keep_dates(transactions)
        .groupingSets(grouping_sets, *actor_cols, *ORDER_DAY_KEYS)
        .agg(actor_kind.alias("actor_kind"), F.count("*").alias(COUNT_COL))
        .withColumn(
            "actor", F.coalesce(F.col("technician_id").cast("string"), "card_token")
        )
        .filter(is_customer | F.col("actor").isNotNull())
        # Non-customer rows get odd salts, which match no customer and spread hot orders across tasks.
        .withColumn(
            "lane", F.when(is_customer, 0).otherwise(F.hash("actor").bitwiseOR(1))
        )
    )
    order_customers = orders.select(
        ORDER_COL, "customer_id", F.explode(F.array(F.lit(0))).alias("lane")
    )
    daily = (
        actor_order_counts.join(order_customers, [ORDER_COL, "lane"], "left")
        .withColumn("actor", F.coalesce("actor", F.col("customer_id").cast("string")))
        .filter(F.col("actor").isNotNull())
        .groupBy(*series_keys, DATE_COL)
        .agg(F.sum(COUNT_COL).alias(COUNT_COL), F.count(ORDER_COL).alias("order_count"))
    )
    return (
        flag(score(daily, series_keys), thresholds)
        .filter(F.col("z_score") > 0)
        .select(
            *series_keys, DATE_COL, COUNT_COL, "order_count", "days_observed", "z_score"
        )
    )


def actor_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect technician, card and customer spikes, including those spread across several orders."""
    orders = read_table(spark, data_dir, "service_orders")
    return detect_actor_spikes(read_transactions(spark, data_dir), orders)
