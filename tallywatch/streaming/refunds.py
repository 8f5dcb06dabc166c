"""Detect charges that are refunded shortly afterwards, which inflates their order's volume."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.columns import DATE_COL, MONEY_TYPE, ORDER_COL, TIMESTAMP_COL
from tallywatch.functions.times import add_minutes
from tallywatch.operators.incremental import append_new_rows, make_date_filter
from tallywatch.operators.scope import keep_dates
from tallywatch.operators.skew import balanced_join
from tallywatch.sources.transactions import FACT_TABLE, as_transactions
from tallywatch.sources.warehouse import Warehouse
from tallywatch.storage.folders import make_unique_path
from tallywatch.storage.tables import AppendTable
from tallywatch.streaming.inbox import ROWS_PER_BATCH
from tallywatch.streaming.runner import StreamJob, transaction_schema

_ENTRY_SCHEMA = (
    f"transaction_id bigint, refund_of bigint, {ORDER_COL} bigint, {TIMESTAMP_COL} timestamp_ntz, "
    f"amount {MONEY_TYPE}, {DATE_COL} date"
)
_MATCH_SCHEMA = (
    f"charge_id bigint, refund_id bigint, {ORDER_COL} bigint, charged_at timestamp_ntz, "
    f"refunded_at timestamp_ntz, charge_amount {MONEY_TYPE}, refund_amount {MONEY_TYPE}"
)


def _select_charges(entries: DataFrame) -> DataFrame:
    return (
        entries.filter(F.col("refund_of").isNull())
        .select("transaction_id", DATE_COL, ORDER_COL, TIMESTAMP_COL, "amount")
        .toDF("charge_id", "charge_day", ORDER_COL, "charged_at", "charge_amount")
    )


def _explode_refunds_by_charge_day(entries: DataFrame, lookback_days: int) -> DataFrame:
    """Return one row per refund and candidate charge date.

    Including the date in the join key stops a frequently reused ID from matching all its refunds.
    """
    charge_day = F.explode(F.sequence(F.date_sub(DATE_COL, lookback_days), DATE_COL))
    return (
        entries.filter(F.col("refund_of").isNotNull())
        .select("refund_of", charge_day, "transaction_id", TIMESTAMP_COL, "amount")
        .toDF("charge_id", "charge_day", "refund_id", "refunded_at", "refund_amount")
    )


def _join_charges_and_refunds(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Join on charge ID and date. ``new_df`` is the side that can be broadcast in small batches."""
    return balanced_join(stored_df, new_df, ["charge_id", "charge_day"])


class QuickRefunds(StreamJob):
    """Match each charge to the refunds issued within ``hours``, regardless of arrival order.

    Charges and refunds are deduplicated and stored. Each batch joins its new refunds to all charges
    and its new charges to previously stored refunds, so every match is written exactly once.
    """

    schema = transaction_schema("transaction_id", "refund_of", "amount")
    first_table = "entries"

    def __init__(self, spark: SparkSession, output_dir: str, hours: int = 24):
        super().__init__(spark, output_dir)
        self.hours = hours
        self.entries = AppendTable(spark, f"{output_dir}/entries", _ENTRY_SCHEMA)
        self.matches = AppendTable(spark, f"{output_dir}/matches", _MATCH_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Matches use the charge's order ID, so refunds that differ only in order ID are duplicates.
        charge_order_id = F.when(F.col("refund_of").isNull(), F.col(ORDER_COL))
        incoming_df = keep_dates(as_transactions(batch_df)).withColumn(
            ORDER_COL, charge_order_id
        )
        new_df = append_new_rows(self.entries, batch_id, incoming_df)
        lookback_days = math.ceil(self.hours / 24)
        existing_df = self.entries.read(
            batch_id, make_date_filter(new_df, margin=lookback_days)
        )

        pairs = _join_charges_and_refunds(
            _select_charges(new_df.union(existing_df)),
            _explode_refunds_by_charge_day(new_df, lookback_days),
        ).unionByName(
            _join_charges_and_refunds(
                _explode_refunds_by_charge_day(existing_df, lookback_days),
                _select_charges(new_df),
            )
        )
        charged_at = F.col("charged_at")
        in_refund_window = F.col("refunded_at").between(
            charged_at, add_minutes(charged_at, 60 * self.hours)
        )
        self.matches.write(batch_id, pairs.filter(in_refund_window))

    def result(self) -> DataFrame:
        return self.matches.read()


def stream_quick_refunds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows_per_batch: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Stream the fact table and return the charges that were refunded within a day."""
    job = QuickRefunds(spark, output_dir or make_unique_path(spark, "live-refunds"))
    return job.catch_up(Warehouse(spark, data_dir), FACT_TABLE, rows_per_batch)
