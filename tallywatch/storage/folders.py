"""Utilities for the cluster's shared file system and for materializing intermediate results."""

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_COALESCE_CACHED = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_COALESCE_SHUFFLES = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTING_LOCK = threading.RLock()
_SOURCE_BYTES_PER_FILE = 16 << 20


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def write_temporary_file(
    spark: SparkSession, label: str, suffix: str, content: bytes
) -> str:
    """Write a small file to the shared directory and return its URI. It is deleted on exit."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, make_unique_path(spark, label) + suffix
    )
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    file_system.deleteOnExit(hadoop_path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallywatch-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/tallywatch/{label}-{uuid.uuid4().hex}"


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return create_empty_df(spark, schema)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins against it are eliminated."""
    return spark.createDataFrame([], schema).limit(0)


def _in_few_files(rows: DataFrame) -> DataFrame:
    """Repartition a small result to avoid small files, unless adaptive execution coalesces it.

    Every shuffle partition would otherwise become a file, however small. Each file costs requests
    to an object store or, on a mounted file system, several ``chmod`` processes.
    """
    spark = rows.sparkSession
    if all(spark.conf.get(setting) == "true" for setting in _COALESCE_SHUFFLES):
        return rows
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    source_bytes = sum(
        leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())
    )
    num_files = max(
        spark.sparkContext.defaultParallelism, source_bytes // _SOURCE_BYTES_PER_FILE
    )
    is_overpartitioned = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) > 4 * num_files
    )
    return rows.repartition(num_files) if is_overpartitioned else rows


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back to truncate its lineage.

    The copy survives executor loss and gives Spark accurate size statistics for choosing between
    broadcast and shuffle joins. It is deleted when the application exits.
    """
    spark = rows.sparkSession
    path = make_unique_path(spark, label)
    _in_few_files(rows).write.parquet(path)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


class Scratch:
    """Context manager for intermediate tables that are deleted when the ``with`` block exits.

    Tables are written under the shared directory, so they survive executor loss. Results used
    after the block must not depend on them: pass those through :func:`materialize`.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = make_unique_path(spark, label)
        self._tables = 0

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self._folder)
        file_system.delete(hadoop_path, True)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame, truncating its lineage and cleaning up its shuffle files."""
        self._tables += 1
        path = f"{self._folder}/{self._tables}"
        with _temporarily_enable_conf(self._spark, _DROP_SHUFFLE_FILES):
            _in_few_files(rows).write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _temporarily_enable_conf(spark: SparkSession, setting: str) -> Iterator[None]:
    with _SETTING_LOCK:
        was_disabled = spark.conf.get(setting) != "true"
        spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if was_disabled:
            with _SETTING_LOCK:
                spark.conf.set(setting, "false")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lost partitions are recomputed from lineage."""
    # By default, cached shuffle partitions are not coalesced. Each would become a separate file.
    with _SETTING_LOCK, _temporarily_enable_conf(rows.sparkSession, _COALESCE_CACHED):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
