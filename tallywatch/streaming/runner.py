"""Base for streaming jobs: a file source with an explicit schema and exactly-once micro-batches."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallywatch.columns import MONEY_TYPE, ORDER_COL, TIMESTAMP_COL
from tallywatch.sources.transactions import require_columns
from tallywatch.sources.warehouse import Warehouse
from tallywatch.storage.folders import exists
from tallywatch.storage.tables import VersionedDirectories
from tallywatch.streaming.inbox import ROWS_PER_BATCH, Inbox

_TRANSACTION_TYPES = {
    "transaction_id": "bigint",
    ORDER_COL: "bigint",
    TIMESTAMP_COL: "timestamp_ntz",
    "amount": MONEY_TYPE,
    "refund_of": "bigint",
    "card_token": "string",
    "ingested_at": "timestamp_ntz",
}


def transaction_schema(*extra_columns: str) -> str:
    """Build the DDL schema of a transaction stream: order ID, timestamp and ``extra_columns``."""
    return ", ".join(
        f"{name} {_TRANSACTION_TYPES[name]}"
        for name in (ORDER_COL, TIMESTAMP_COL, *extra_columns)
    )


class StreamJob(ABC):
    """Base class for jobs that incrementally load Parquet files into the tables under ``folder``.

    On restart, Spark replays the unfinished micro-batch with the same batch ID and the same files.
    Table writes are idempotent per batch ID, so no row is lost or counted twice.
    """

    schema: str
    # The name of the table that each batch writes first.
    first_table: str

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = output_dir

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for all data processed so far."""

    def start(
        self,
        source_dir: str,
        files_per_batch: int = 1000,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start a streaming query on ``source_dir``.

        With a ``trigger_interval`` such as ``"5 minutes"``, the query keeps running. Otherwise it
        processes all available files and stops.
        """
        self._require_checkpoint()
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.spark.readStream.schema(self.schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(
        self,
        warehouse: Warehouse,
        table_name: str,
        rows_per_batch: int = ROWS_PER_BATCH,
    ) -> DataFrame:
        """Stream the unprocessed files of a warehouse table and return the job's result.

        The input is split into batches of at most ``rows_per_batch`` rows, regardless of the number
        or size of the files.
        """
        self._require_checkpoint()
        expected_columns = StructType.fromDDL(self.schema).names
        require_columns(warehouse.table(table_name), table_name, expected_columns)
        inbox = Inbox(self.spark, f"{self.folder}/inbox", self.schema, rows_per_batch)
        inbox.take_new_files(warehouse.path(table_name))
        if source := inbox.source():
            query = self.start(*source)
            try:
                query.awaitTermination()
            finally:
                query.stop()
        return self.result()

    def _require_checkpoint(self) -> None:
        """Raise if the checkpoint is missing the latest committed batch.

        Without the checkpoint, Spark would restart batch IDs at 0 and the tables would skip those
        batches as already written.
        """
        committed_batch_ids = VersionedDirectories(
            self.spark, f"{self.folder}/{self.first_table}", "batch"
        ).finished()
        if committed_batch_ids and not exists(
            self.spark, f"{self.folder}/checkpoint/offsets/{max(committed_batch_ids)}"
        ):
            raise ValueError(
                f"The checkpoint in {self.folder} does not know the stored batch {max(committed_batch_ids)}. "
                "Restore it, or start afresh in a new folder."
            )
