"""Streaming daily counts from transactions and raw terminal messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.columns import (
    COUNT_COL,
    COUNTS_SCHEMA,
    DATE_COL,
    MONEY_TOTAL_TYPE,
    ORDER_COL,
    ORDER_DAY_KEYS,
)
from tallywatch.functions.values import sum_money
from tallywatch.operators.detect import count_daily
from tallywatch.operators.incremental import upsert_aggregates, append_new_rows
from tallywatch.operators.scope import keep_dates
from tallywatch.sources.feed import (
    FEED_SCHEMA,
    FEED_TABLE,
    QUARANTINE_SCHEMA,
    parse_messages,
    rejected,
)
from tallywatch.sources.transactions import FACT_TABLE, as_transactions
from tallywatch.sources.warehouse import Warehouse
from tallywatch.storage.folders import cached, make_unique_path
from tallywatch.storage.tables import AppendTable, KeyedTable
from tallywatch.streaming.inbox import ROWS_PER_BATCH
from tallywatch.streaming.runner import StreamJob, transaction_schema


class StreamingDailyCounts(StreamJob):
    """Maintains count, amount and latest ingestion time per order-day, upserting changed rows."""

    schema = transaction_schema("amount", "ingested_at")
    first_table = "daily_counts"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        counts_schema = f"{COUNTS_SCHEMA}, total_amount {MONEY_TOTAL_TYPE}, last_ingested_at timestamp_ntz"
        self.counts = KeyedTable(
            spark, f"{output_dir}/daily_counts", counts_schema, ORDER_DAY_KEYS
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_df = (
            keep_dates(as_transactions(batch_df))
            .groupBy(*ORDER_DAY_KEYS)
            .agg(
                F.count("*").alias(COUNT_COL),
                sum_money("amount").alias("total_amount"),
                F.max("ingested_at").alias("last_ingested_at"),
            )
        )
        merge_funcs = {
            COUNT_COL: F.sum,
            "total_amount": sum_money,
            "last_ingested_at": F.max,
        }
        upsert_aggregates(self.counts, batch_id, counts_df, merge_funcs)

    def result(self) -> DataFrame:
        return self.counts.read()


class StreamingFeedCounts(StreamJob):
    """Counts distinct transactions per order-day, quarantining invalid terminal messages."""

    schema = FEED_SCHEMA
    first_table = "quarantine"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.quarantine = AppendTable(
            spark, f"{output_dir}/quarantine", QUARANTINE_SCHEMA
        )
        self.seen = AppendTable(
            spark,
            f"{output_dir}/seen",
            f"{ORDER_COL} bigint, {DATE_COL} date, transaction_id bigint",
        )
        self.counts = KeyedTable(
            spark, f"{output_dir}/daily_counts", COUNTS_SCHEMA, ORDER_DAY_KEYS
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(parse_messages(batch_df)) as parsed_df:
            self.quarantine.write(batch_id, rejected(parsed_df))
            deduplicated_df = append_new_rows(
                self.seen, batch_id, parsed_df.filter(F.col("reason").isNull())
            )
        upsert_aggregates(
            self.counts, batch_id, count_daily(deduplicated_df), {COUNT_COL: F.sum}
        )

    def result(self) -> DataFrame:
        return self.counts.read()


def stream_daily_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows_per_batch: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Stream the fact table into a table of daily counts and amounts, and return the result."""
    job = StreamingDailyCounts(
        spark, output_dir or make_unique_path(spark, "live-counts")
    )
    return job.catch_up(Warehouse(spark, data_dir), FACT_TABLE, rows_per_batch)


def stream_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows_per_batch: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Stream terminal messages into daily counts, deduplicating resent transactions."""
    job = StreamingFeedCounts(spark, output_dir or make_unique_path(spark, "live-feed"))
    return job.catch_up(Warehouse(spark, data_dir), FEED_TABLE, rows_per_batch)
