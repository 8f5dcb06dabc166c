"""Parquet tables with atomic, idempotent writes for loads, scheduled runs and micro-batches.

Each batch is a plain Parquet write to its own directory, committed by Spark's ``_SUCCESS`` marker.
Partial batches are invisible to readers, committed batches are never written twice, and no files
are overwritten or deleted. Each table supports one writer at a time.
"""

import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywatch.columns import DATE_COL
from tallywatch.storage.folders import list_directory, exists, create_empty_df

DataFrameFilter = Callable[[DataFrame], DataFrame]


class VersionedDirectories:
    """Manages directories named ``<path>/<kind>-<version>-<attempt>``."""

    def __init__(self, spark: SparkSession, path: str, kind: str):
        self.spark = spark
        self.path = path
        self.kind = kind
        self._successful: set[str] = set()

    def finished(self, listing: Sequence[str] | None = None) -> dict[int, str]:
        """Return committed paths by version. Pass ``listing`` to reuse a directory listing."""
        committed = {}
        for name in (
            list_directory(self.spark, self.path) if listing is None else listing
        ):
            match = re.fullmatch(rf"{self.kind}-(\d+)-\w+", name)
            path = f"{self.path}/{name}"
            if match and (
                path in self._successful or exists(self.spark, f"{path}/_SUCCESS")
            ):
                self._successful.add(path)
                committed.setdefault(int(match[1]), path)
        return committed

    def save(self, version: int, rows: DataFrame, **options) -> None:
        """Write rows to a new directory for the given version."""
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.options(**options).parquet(
            f"{self.path}/{self.kind}-{version:010d}-{uuid.uuid4().hex}"
        )


def _scan(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_empty_df(spark, schema)
    )


class SnapshotTable:
    """A table that is fully replaced on each write. Readers see the latest committed snapshot."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._editions = VersionedDirectories(spark, path, "edition")

    def publish(self, rows: DataFrame) -> DataFrame:
        """Write rows as the next snapshot and return a DataFrame that reads from it."""
        version = max(self._editions.finished(), default=0) + 1
        self._editions.save(version, rows)
        return _scan(self.spark, [self._editions.finished()[version]], rows.schema)

    def read(self) -> DataFrame | None:
        """Return the latest snapshot, or None if none has been published."""
        snapshots = self._editions.finished()
        return self.spark.read.parquet(snapshots[max(snapshots)]) if snapshots else None


class AppendTable:
    """An append-only table with tiered compaction.

    Every ``merge_every`` batches are compacted into one directory that readers use instead, and
    compacted directories are merged into higher tiers in the same way. The number of directories
    read is therefore logarithmic in the number of batches. Files are sorted by ``sort_by``, if the
    table has that column, so that filters on it can use Parquet statistics for data skipping.
    """

    merge_every = 20

    def __init__(
        self, spark: SparkSession, path: str, schema: str, sort_by: str = DATE_COL
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.sort_by = sort_by
        self._stored_schema = f"{schema}, _withdrawn boolean, _batch bigint"
        self._batches = VersionedDirectories(spark, path, "batch")
        self._tiers = {0: self._batches}

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        batches, *compacted = self._finished_tiers()
        return batch_id in batches or any(
            batch_id <= end_id for tier in compacted for end_id in tier
        )

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or None if there is none."""
        return max(self._batches.finished(), default=None)

    def next_batch(self) -> int:
        """Return the next batch ID, for tables whose IDs are not assigned externally."""
        return (self.last_batch() or 0) + 1

    def is_new(self) -> bool:
        """Return True if no batch has been committed yet."""
        return self.last_batch() is None

    def read(
        self,
        before: int | None = None,
        narrow: DataFrameFilter | None = None,
        written_in: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the table's current state, or its state prior to batch ``before``.

        ``narrow`` filters the stored rows before any shuffle. If the batches that last wrote those
        rows are known, pass their IDs as ``written_in`` to scan only their directories.
        """
        active_dirs = self._current_folders(before)
        end_ids = sorted(active_dirs)
        if written_in is not None:
            end_ids = sorted(
                {end_ids[bisect_left(end_ids, batch_id)] for batch_id in written_in}
            )
        paths = [active_dirs[end_id][1] for end_id in end_ids]
        stored_df = _scan(self.spark, paths, self._stored_schema)
        if narrow and paths:
            stored_df = narrow(stored_df)
        return self._visible(
            self._latest_versions(stored_df) if len(paths) > 1 else stored_df
        )

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows inserted or updated by a committed batch."""
        path = self._batches.finished()[batch_id]
        return self._visible(_scan(self.spark, [path], self._stored_schema))

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Write rows as the given batch, unless it is already committed."""
        self._commit(batch_id, self._as_stored(rows, batch_id))

    def _as_stored(
        self, rows: DataFrame, batch_id: int, withdrawn: str = "false"
    ) -> DataFrame:
        cast_exprs = [
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self.schema
        ]
        return rows.selectExpr(
            *cast_exprs, f"{withdrawn} AS _withdrawn", f"BIGINT({batch_id}) AS _batch"
        )

    def _visible(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.filter("NOT _withdrawn").selectExpr(self.schema.names)

    def _latest_versions(self, stored_df: DataFrame) -> DataFrame:
        return stored_df

    def _commit(self, batch_id: int, stored_df: DataFrame) -> None:
        if self.has(batch_id):
            return
        last_id = self.last_batch()
        if last_id is not None and batch_id < last_id:
            raise ValueError(
                f"Batch {batch_id} is older than batch {last_id} of {self.path}."
            )
        for tier in count():
            paths = [
                path
                for dir_tier, path in self._current_folders().values()
                if dir_tier == tier
            ]
            if len(paths) < self.merge_every:
                break
            compacted_df = self._latest_versions(
                _scan(self.spark, paths, self._stored_schema)
            )
            self._save(
                tier + 1,
                last_id,
                self._as_stored(compacted_df, last_id, withdrawn="_withdrawn"),
            )
        self._save(0, batch_id, stored_df)

    def _save(self, tier: int, batch_id: int, stored_df: DataFrame) -> None:
        if self.sort_by in self.schema.names:
            stored_df = stored_df.sortWithinPartitions(self.sort_by)
        self._tier(tier).save(batch_id, stored_df)

    def _tier(self, tier: int) -> VersionedDirectories:
        kind = "merged" if tier == 1 else f"merged{tier}"
        return self._tiers.setdefault(
            tier, VersionedDirectories(self.spark, self.path, kind)
        )

    def _finished_tiers(self) -> list[dict[int, str]]:
        """Return the committed paths of each tier, from tier 0 up, keyed by their last batch ID."""
        names = list_directory(self.spark, self.path)
        matches = (re.match(r"merged(\d*)-", name) for name in names)
        max_tier = max((int(match[1] or 1) for match in matches if match), default=0)
        return [self._tier(tier).finished(names) for tier in range(max_tier + 1)]

    def _current_folders(self, before: int | None = None) -> dict[int, tuple[int, str]]:
        """Map last batch ID to (tier, path) for the fewest directories that cover all batches."""
        active_dirs = {}
        limit = float("inf") if before is None else before
        for tier, paths in reversed(list(enumerate(self._finished_tiers()))):
            start = max(active_dirs, default=-1)
            active_dirs |= {
                end_id: (tier, paths[end_id])
                for end_id in paths
                if start < end_id < limit
            }
        return active_dirs


class KeyedTable(AppendTable):
    """A merge-on-read table with one row per key, where :meth:`write` performs an upsert.

    Each batch stores only changed rows, and reads return the latest version of each key. A
    ``narrow`` filter that matches one version of a key must therefore match all later versions.
    Any filter on the key columns satisfies this.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        sort_by: str = DATE_COL,
    ):
        super().__init__(spark, path, schema, sort_by)
        self.keys = list(keys)
        self.values = [name for name in self.schema.names if name not in self.keys]

    def replace(self, batch_id: int, old_df: DataFrame, new_df: DataFrame) -> None:
        """Replace the stored rows ``old_df`` with ``new_df`` by writing upserts and tombstones."""
        if self.is_new():
            self.write(batch_id, new_df)
            return
        union_df = self._as_stored(old_df, batch_id - 1, withdrawn="true").union(
            self._as_stored(new_df, batch_id)
        )
        equality_exprs = [
            f"min_by({name}, _batch) <=> max_by({name}, _batch)" for name in self.values
        ]
        is_unchanged = F.expr(" AND ".join(["count(*) = 2", *equality_exprs])).alias(
            "_unchanged"
        )
        changes_df = self._latest_versions(union_df, is_unchanged).filter(
            "NOT _unchanged"
        )
        self._commit(
            batch_id, self._as_stored(changes_df, batch_id, withdrawn="_withdrawn")
        )

    def _latest_versions(self, stored_df: DataFrame, *extra_aggs: Column) -> DataFrame:
        latest_aggs = [
            F.expr(f"max_by({name}, _batch) AS {name}")
            for name in [*self.values, "_withdrawn"]
        ]
        return stored_df.groupBy(self.keys).agg(*latest_aggs, *extra_aggs)
