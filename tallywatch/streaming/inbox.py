"""Stage an append-only table for streaming in micro-batches of bounded size.

A Spark file stream cannot split a file across micro-batches. The required columns are therefore
copied from the table's new files into suitably sized staging files, which the stream reads.
"""

import math
import re

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallywatch.storage.folders import is_directory
from tallywatch.storage.tables import AppendTable, VersionedDirectories

ROWS_PER_BATCH = 100_000_000

_MIN_BATCHES = 3
_MAX_ROWS_PER_FILE = 1_000_000


class Inbox:
    """A staging area of numbered loads, each with a source file manifest and a copy of the rows.

    The manifest is written first, so an interrupted load is retried with the same files.
    """

    def __init__(
        self, spark: SparkSession, staging_dir: str, schema: str, rows_per_batch: int
    ):
        if rows_per_batch < 1:
            raise ValueError("A batch must be allowed at least one row.")
        self._spark = spark
        self._folder = staging_dir
        self._schema = schema
        self._rows_per_batch = rows_per_batch
        self._rows_per_file = min(rows_per_batch, _MAX_ROWS_PER_FILE)
        self._taken = AppendTable(
            spark, f"{staging_dir}/taken", "path string, length bigint"
        )
        self._copies = VersionedDirectories(spark, staging_dir, "copy")

    def take_new_files(self, table_path: str) -> None:
        """Stage the table's files that have not been ingested yet.

        The table may only grow by adding files. A changed or missing ingested file raises
        ValueError, because its rows may have moved to another file and would be double-counted.
        """
        self._copy_last_delivery(table_path)
        # Unless the content column is selected, binaryFile lists files without opening them.
        files_df = (
            self._spark.read.format("binaryFile")
            .load(table_path)
            .select("path", "length")
        )
        diff_df = (
            files_df.withColumn("is_new", F.lit(True))
            .union(self._taken.read().withColumn("is_new", F.lit(False)))
            .groupBy("path", "length")
            .agg(F.bool_and("is_new").alias("is_new"), F.count("*").alias("listings"))
            .filter(F.col("listings") == 1)
        )
        first_diff = diff_df.orderBy("is_new").first()
        if first_diff and not first_diff.is_new:
            raise ValueError(
                f"{first_diff.path} has changed or gone since it was streamed."
            )
        if first_diff:
            self._taken.write(self._taken.next_batch(), diff_df)
            self._copy_last_delivery(table_path)

    def source(self) -> tuple[str, int] | None:
        """Return a glob of committed loads and the files per batch, or None if there are none."""
        staged_paths = self._copies.finished()
        if not staged_paths:
            return None
        dir_names = ",".join(path.rpartition("/")[2] for path in staged_paths.values())
        latest_files = (
            self._spark.read.schema(self._schema)
            .parquet(staged_paths[max(staged_paths)])
            .inputFiles()
        )
        files_per_batch = min(
            len(latest_files) // _MIN_BATCHES,
            self._rows_per_batch // self._rows_per_file,
        )
        return f"{self._folder}/{{{dir_names}}}", max(1, files_per_batch)

    def _copy_last_delivery(self, table_path: str) -> None:
        load_id = self._taken.last_batch()
        if load_id is None or load_id in self._copies.finished():
            return
        files = [
            _escape_glob(row.path) for row in self._taken.written_by(load_id).collect()
        ]
        reader = self._spark.read.schema(self._schema)
        if is_directory(self._spark, table_path):
            # Set basePath so that partition columns are discovered from directory names.
            reader = reader.option("basePath", table_path)
        df = reader.parquet(*files)
        rows_per_file = min(self._rows_per_file, math.ceil(df.count() / _MIN_BATCHES))
        self._copies.save(load_id, df, maxRecordsPerFile=rows_per_file)


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
