"""Ingest terminal messages into a date-partitioned transaction table and a quarantine table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.columns import DATE_COL, MONEY_TYPE, ORDER_COL, TIMESTAMP_COL
from tallywatch.operators.skew import balanced_join
from tallywatch.sources.feed import (
    FEED_TABLE,
    QUARANTINE_SCHEMA,
    parse_messages,
    rejected,
)
from tallywatch.sources.warehouse import read_table
from tallywatch.storage.folders import Scratch, cached, make_unique_path, read_or_empty

_TRANSACTION_COLUMNS = ("transaction_id", ORDER_COL, TIMESTAMP_COL, "amount")
_TRANSACTION_SCHEMA = (
    f"message_id bigint, transaction_id bigint, {ORDER_COL} bigint, {TIMESTAMP_COL} timestamp_ntz, "
    f"amount {MONEY_TYPE}, {DATE_COL} date"
)


class FeedStore:
    """Two plain Parquet tables in one directory that together store each message exactly once."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.transactions_path = f"{folder}/transactions"
        self.quarantine_path = f"{folder}/quarantine"

    def transactions(self) -> DataFrame:
        """Read the accepted transactions, which are partitioned by date."""
        return read_or_empty(self.spark, self.transactions_path, _TRANSACTION_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Read the rejected messages with their payloads and rejection reasons."""
        return read_or_empty(self.spark, self.quarantine_path, QUARANTINE_SCHEMA)

    def ingest(self, messages: DataFrame) -> None:
        """Ingest the messages that are not yet in either table.

        Reruns are idempotent, and an interrupted run is completed by the next one.
        """
        accepted = self.transactions()
        ingested_ids = accepted.select("message_id").union(
            self.quarantine().select("message_id")
        )
        new_messages = parse_messages(
            messages.join(ingested_ids, "message_id", "left_anti")
        )
        with Scratch(self.spark, "feed") as scratch:
            with cached(new_messages) as parsed:
                classified = scratch.keep(_mark_duplicates(parsed, accepted))
            new_transactions = classified.filter(F.col("reason").isNull()).select(
                "message_id", *_TRANSACTION_COLUMNS, DATE_COL
            )
            # Rebalance to avoid small files while still splitting very large days across tasks.
            new_transactions.hint("rebalance", DATE_COL).write.partitionBy(
                DATE_COL
            ).parquet(self.transactions_path, mode="append")
            rejected(classified).write.parquet(self.quarantine_path, mode="append")

    def outcomes(self) -> DataFrame:
        """Return each message's ingestion outcome, with its transaction if accepted."""
        accepted = self.transactions().select(
            "message_id", F.lit("accepted").alias("outcome"), *_TRANSACTION_COLUMNS
        )
        quarantined = self.quarantine().select(
            "message_id", F.col("reason").alias("outcome")
        )
        return accepted.unionByName(quarantined, allowMissingColumns=True)


def _mark_duplicates(parsed: DataFrame, accepted: DataFrame) -> DataFrame:
    """Set ``reason`` to ``duplicate`` on all but one valid message per transaction.

    A message accepted in an earlier run takes precedence, then the lowest ``message_id``.
    """
    is_valid = F.col("reason").isNull()
    candidates = (
        parsed.filter(is_valid)
        .select("transaction_id", "message_id")
        .unionByName(
            accepted.select("transaction_id", F.col("message_id").alias("accepted_id")),
            allowMissingColumns=True,
        )
    )
    duplicated_transactions = (
        candidates.groupBy("transaction_id")
        .agg(
            F.coalesce(F.min("accepted_id"), F.min("message_id")).alias("kept_id"),
            F.count("*").alias("claims"),
        )
        .filter(F.col("claims") > 1)
    )
    duplicate_reason = F.when(F.col("message_id") != F.col("kept_id"), "duplicate")
    return balanced_join(
        parsed, duplicated_transactions, ["transaction_id"], "left"
    ).withColumn("reason", F.coalesce("reason", duplicate_reason))


def ingest_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest or quarantine every terminal message and return the outcomes."""
    store = FeedStore(spark, output_dir or make_unique_path(spark, "feed"))
    store.ingest(read_table(spark, data_dir, FEED_TABLE))
    return store.outcomes()
