"""Anomaly rollups and order rankings for workshop and district managers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywatch.columns import COUNT_COL, ORDER_COL, ORDER_DAY_KEYS
from tallywatch.functions.values import sum_money
from tallywatch.operators.detect import Thresholds, flag, score
from tallywatch.operators.results import summary_metric_rollups, summary_metric_aggs
from tallywatch.operators.scope import drop_null_order_or_date
from tallywatch.plans.detection.daily import read_order_days
from tallywatch.sources.transactions import read_transactions
from tallywatch.sources.warehouse import read_table


def roll_up(
    scored_df: DataFrame,
    orders: DataFrame,
    workshops: DataFrame,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Roll up summary metrics by workshop, district and overall; unknown keys form a null group."""
    workshop_metrics = (
        scored_df.groupBy(ORDER_COL)
        .agg(*summary_metric_aggs(thresholds))
        .join(orders.select(ORDER_COL, "workshop_id"), ORDER_COL, "left")
        .groupBy("workshop_id")
        .agg(*summary_metric_rollups())
        .join(workshops.select("workshop_id", "district"), "workshop_id", "left")
    )
    tier_metrics = workshop_metrics.withColumn(
        "tier", F.explode(F.lit(["workshop", "district", "all"]))
    )
    # A rollup of empty input has no grand total, so add a placeholder to guarantee that row.
    total_placeholder = scored_df.sparkSession.range(0, 1, 1, 1).select(
        F.lit("all").alias("tier")
    )
    tier = F.col("tier")
    return (
        tier_metrics.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy(
            tier,
            F.when(tier != "all", F.col("district")).alias("district"),
            F.when(tier == "workshop", F.col("workshop_id")).alias("workshop_id"),
        )
        .agg(*summary_metric_rollups())
    )


def rank_by_spike_amount(
    transactions: DataFrame,
    orders: DataFrame,
    top_n: int = 10,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return each workshop's ``top_n`` orders by total amount billed on spike days.

    Spark applies the rank limit within each task before the shuffle, so a skewed workshop does
    not send all of its orders to one task.
    """
    daily_totals = (
        drop_null_order_or_date(transactions)
        .groupBy(*ORDER_DAY_KEYS)
        .agg(F.count("*").alias(COUNT_COL), sum_money("amount").alias("amount"))
    )
    spike_metrics = (
        flag(score(daily_totals), thresholds)
        .filter(F.col("z_score") > 0)
        .groupBy(ORDER_COL)
        .agg(
            F.count("*").alias("spike_days"),
            sum_money("amount").alias("spike_amount"),
            F.max("z_score").alias("max_z"),
        )
    )
    rank_window = Window.partitionBy("workshop_id").orderBy(
        F.desc("spike_amount"), ORDER_COL
    )
    return (
        spike_metrics.join(orders.select(ORDER_COL, "workshop_id").dropna(), ORDER_COL)
        .select(
            "workshop_id",
            F.row_number().over(rank_window).alias("risk_rank"),
            *spike_metrics.columns
        )
        .filter(F.col("risk_rank") <= top_n)
    )


def workshop_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics by workshop, by district and overall."""
    return roll_up(
        score(read_order_days(spark, data_dir)),
        read_table(spark, data_dir, "service_orders"),
        read_table(spark, data_dir, "workshops"),
    )


def riskiest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workshop's top ten orders by total amount billed on spike days."""
    orders = read_table(spark, data_dir, "service_orders")
    return rank_by_spike_amount(read_transactions(spark, data_dir), orders)
