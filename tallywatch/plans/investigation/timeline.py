"""Build transaction-level timelines for anomalous order-days."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywatch.columns import (
    COUNT_COL,
    DATE_COL,
    MONEY_TOTAL_TYPE,
    ORDER_COL,
    ORDER_DAY_KEYS,
    TIMESTAMP_COL,
)
from tallywatch.functions.times import micros_between
from tallywatch.operators.detect import detect
from tallywatch.operators.scope import drop_null_order_or_date
from tallywatch.operators.sequence import add_sequence_columns
from tallywatch.operators.skew import HotKeys, salted_join
from tallywatch.sources.transactions import read_transactions
from tallywatch.storage.folders import materialize


def get_top_anomaly_per_order(anomalies: DataFrame) -> DataFrame:
    """Return each order's anomaly with the largest absolute z-score, the earliest on ties."""
    rank = F.row_number().over(
        Window.partitionBy(ORDER_COL).orderBy(F.abs("z_score").desc(), DATE_COL)
    )
    return anomalies.withColumn("rank", rank).filter(F.col("rank") == 1).drop("rank")


def build_timelines(transactions: DataFrame, order_days: DataFrame) -> DataFrame:
    """Return numbered transactions for the given order-days, with the order-day columns first.

    Each row includes the time since the previous transaction and the running amount. A spike can
    account for much of the table, so hot order-days are split across tasks for both the join and
    the numbering. Hot keys are identified by ``txn_count``, which is dropped from the result.
    """
    transaction_details = transactions.select(
        *ORDER_DAY_KEYS, "transaction_id", TIMESTAMP_COL, "amount"
    )
    hot_keys = HotKeys.from_counts(order_days, ORDER_DAY_KEYS, COUNT_COL)
    order_days = order_days.drop(COUNT_COL)
    amount = F.coalesce("amount", F.lit(0))
    sequenced = add_sequence_columns(
        salted_join(transaction_details, order_days, hot_keys),
        hot_keys,
        [TIMESTAMP_COL, "transaction_id", "amount"],
        amount,
    )
    return sequenced.select(
        *order_days.columns,
        F.col("position").alias("line_no"),
        "transaction_id",
        TIMESTAMP_COL,
        "amount",
        micros_between(F.col("previous")[TIMESTAMP_COL], F.col(TIMESTAMP_COL)).alias(
            "gap_micros"
        ),
        F.col("running_sum").cast(MONEY_TOTAL_TYPE).alias("running_amount"),
    )


def anomaly_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a transaction timeline for each order's strongest anomaly."""
    transactions = drop_null_order_or_date(read_transactions(spark, data_dir))
    top_anomalies = get_top_anomaly_per_order(detect(transactions)).select(
        *ORDER_DAY_KEYS, COUNT_COL, "z_score"
    )
    return build_timelines(transactions, materialize(top_anomalies, "strongest"))
