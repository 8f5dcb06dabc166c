"""Detect billing violations, such as transactions outside an order's lifetime and over-refunds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.columns import MONEY_TYPE, MONEY_TOTAL_TYPE, ORDER_COL, TIMESTAMP_COL
from tallywatch.operators.sequence import add_sequence_columns
from tallywatch.operators.skew import HotKeys, balanced_join, salted_join
from tallywatch.sources.transactions import read_transactions
from tallywatch.sources.warehouse import read_table
from tallywatch.storage.folders import materialize, make_unique_path
from tallywatch.storage.tables import KeyedTable

_TRANSACTION_COLUMNS = (TIMESTAMP_COL, ORDER_COL, "amount", "refund_of")
_FINDING_SCHEMA = (
    f"transaction_id bigint, finding string, {ORDER_COL} bigint, {TIMESTAMP_COL} timestamp_ntz, "
    f"amount {MONEY_TYPE}, excess_amount {MONEY_TOTAL_TYPE}"
)


def latest_deliveries(transactions: DataFrame) -> DataFrame:
    """Deduplicate by latest ingestion time, breaking ties by smallest values, nulls last."""
    age = F.lit("1970-01-01").cast("timestamp_ntz") - F.col("ingested_at")
    sort_key = F.struct(
        age,
        *(field for name in _TRANSACTION_COLUMNS for field in (F.isnull(name), name)),
    )
    latest_df = transactions.groupBy("transaction_id").agg(F.min(sort_key).alias("row"))
    return latest_df.select(
        "transaction_id", *(f"row.{name}" for name in _TRANSACTION_COLUMNS)
    )


def find_billing_violations(transactions: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per transaction and ``finding``, based on each transaction's latest record.

    ``unknown_order`` means the order is missing, and ``outside_order`` that the transaction falls
    outside its lifetime. An ``orphan_refund`` has no matching charge. ``over_refund`` means the
    running total of a charge's refunds, in time order, exceeds its amount by ``excess_amount``.
    """
    latest_df = materialize(latest_deliveries(transactions), "latest-deliveries")
    event_time = F.col(TIMESTAMP_COL)
    is_refund = F.col("refund_of").isNotNull()
    order_checks = balanced_join(
        latest_df.filter(F.col(ORDER_COL).isNotNull()),
        orders.select(
            ORDER_COL, "opened_at", "closed_at", F.lit(True).alias("is_known")
        ),
        [ORDER_COL],
        "left",
    ).withColumn(
        "finding",
        F.when(F.col("is_known").isNull(), "unknown_order").when(
            (event_time < F.col("opened_at")) | (event_time > F.col("closed_at")),
            "outside_order",
        ),
    )

    refunds = latest_df.filter(is_refund).withColumn("is_undated", event_time.isNull())
    charges = latest_df.filter(~is_refund).select(
        F.col("transaction_id").alias("refund_of"), F.struct("amount").alias("charge")
    )
    hot_keys = HotKeys.find(refunds, ["refund_of"])
    refund_amount = F.abs(F.coalesce("amount", F.lit(0)))
    excess = F.col("running_sum") - F.col("charge.amount")
    joined = salted_join(refunds, charges, hot_keys, "left")
    running_totals = add_sequence_columns(
        joined, hot_keys, ["is_undated", TIMESTAMP_COL, "transaction_id"], refund_amount
    )
    refund_checks = running_totals.withColumns(
        {
            "finding": F.when(F.isnull("charge"), "orphan_refund").when(
                excess > 0, "over_refund"
            ),
            "excess_amount": excess.cast(MONEY_TOTAL_TYPE),
        }
    )
    return (
        order_checks.unionByName(refund_checks, allowMissingColumns=True)
        .select(
            "transaction_id",
            "finding",
            ORDER_COL,
            TIMESTAMP_COL,
            "amount",
            "excess_amount",
        )
        .dropna(subset="finding")
    )


def billing_exceptions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the audit table of billing violations.

    A rerun upserts only the changed findings and deletes those that new rows have resolved.
    """
    base_dir = output_dir or make_unique_path(spark, "billing")
    audit_table = KeyedTable(
        spark, f"{base_dir}/findings", _FINDING_SCHEMA, ["transaction_id", "finding"]
    )
    orders = read_table(spark, data_dir, "service_orders")
    violations = find_billing_violations(read_transactions(spark, data_dir), orders)
    audit_table.replace(audit_table.next_batch(), audit_table.read(), violations)
    return audit_table.read()
