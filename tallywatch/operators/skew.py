"""Joins for skewed data, where a few hot keys account for a large share of the rows.

If a side is below the session's broadcast threshold, Spark broadcasts it and avoids the shuffle.
Otherwise, hot keys are salted. Adaptive query execution (AQE) is not sufficient: it splits a skewed
join only if both sides come directly from a shuffle whose partitioning is not required downstream.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOT_KEY_ROWS_CONF = "spark.tallywatch.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# Any key outside the top 1,000 holds less than 0.1% of the rows, as does each bucket of a key
# salted into 1,024 buckets.
MAX_HOT_KEYS = 1000
MAX_SALT_BUCKETS = 1024

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLE_ROWS_PER_HOT_KEY = 100
# Types whose values are deterministic on recomputation, unlike floating-point sums.
_EXACT_TYPES = ("bigint", "int", "date", "timestamp_ntz", "string")


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the session's minimum row count for splitting a key across multiple tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the optimizer's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a set of key columns and the number of salt buckets (``slices``) to use.

    Values are stored as hashes, and ``hashes=None`` marks every key as hot. They only affect
    partitioning: missing a hot key or salting a non-skewed key never changes the result.
    """

    columns: tuple[str, ...]
    hashes: tuple[int, ...] | None = ()
    slices: int = 1

    @classmethod
    def find(
        cls, rows: DataFrame, columns: Sequence[str], row_count: int | None = None
    ) -> "HotKeys":
        """Estimate hot keys by sampling the key columns in a single scan.

        The scan is skipped if ``row_count`` is provided and is below the hot key threshold.
        """
        threshold = get_hot_key_threshold(rows.sparkSession)
        if row_count is not None and row_count < threshold:
            return cls.none(columns)
        fraction = min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / threshold)
        key_counts = (
            rows.select(*columns)
            .sample(fraction=fraction, seed=1)
            .groupBy(F.xxhash64(*columns).alias("hash"))
            .agg((F.count("*") / fraction).alias("rows"))
        )
        return cls._largest(key_counts, columns)

    @classmethod
    def from_counts(
        cls, counts: DataFrame, columns: Sequence[str], count: str
    ) -> "HotKeys":
        """Identify hot keys from precomputed row counts."""
        key_counts = counts.select(F.xxhash64(*columns), count).toDF("hash", "rows")
        return cls._largest(key_counts, columns)

    @classmethod
    def _largest(cls, key_counts: DataFrame, columns: Sequence[str]) -> "HotKeys":
        threshold = get_hot_key_threshold(key_counts.sparkSession)
        hot_key_counts = key_counts.filter(F.col("rows") >= threshold)
        top_keys = hot_key_counts.orderBy(F.desc("rows"), "hash").take(MAX_HOT_KEYS)
        if not top_keys:
            return cls.none(columns)
        num_buckets = min(MAX_SALT_BUCKETS, math.ceil(4 * top_keys[0].rows / threshold))
        return cls(tuple(columns), tuple(key.hash for key in top_keys), num_buckets)

    @classmethod
    def none(cls, columns: Sequence[str]) -> "HotKeys":
        """Mark no keys as hot, for data known to be evenly distributed."""
        return cls(tuple(columns))

    @classmethod
    def every(cls, columns: Sequence[str], slices: int = 64) -> "HotKeys":
        """Mark every key as hot, for low-cardinality key columns."""
        return cls(tuple(columns), None, slices)

    def __bool__(self) -> bool:
        return self.hashes != ()

    def is_hot(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        if self.hashes is None:
            return F.lit(True)
        return F.xxhash64(*self.columns).isin(*self.hashes)


def _salt(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a salt that varies within a key but is deterministic across task retries.

    Hashes up to two non-key columns with the input partition ID, which also spreads duplicate rows.
    """
    salt_cols = [
        rows[index]
        for index, (name, dtype) in enumerate(rows.dtypes)
        if name not in keys and dtype in _EXACT_TYPES
    ]
    return F.hash(F.spark_partition_id(), *salt_cols[:2])


def align_join_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast the join keys of ``right`` to their types in ``left`` so equal keys have equal hashes.

    Values that change in a round-trip cast become null, so the number 7 matches the string ``"7"``
    but not ``"007"``, regardless of which side each is on.
    """
    for key in keys:
        target_type, source_type = (df.schema[key].dataType for df in (left, right))
        if target_type.simpleString() != source_type.simpleString():
            cast_key = F.col(key).try_cast(target_type)
            is_lossless = cast_key.try_cast(source_type) == F.col(key)
            right = right.withColumn(key, F.when(is_lossless, cast_key))
    return right


def salted_join(
    left: DataFrame, right: DataFrame, hot_keys: HotKeys, how: str = "inner"
) -> DataFrame:
    """Equi-join on ``hot_keys.columns``, salting the hot keys of ``left`` to spread them over tasks.

    Matching rows of ``right`` are replicated to every salt bucket.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would return the copies made of the right side."
        )
    keys = list(hot_keys.columns)
    right = align_join_key_types(left, right, keys)
    if not hot_keys or fits_broadcast(right):
        return left.join(right, keys, how)
    num_buckets = F.when(hot_keys.is_hot(), hot_keys.slices).otherwise(1)
    left = left.withColumn("_slice", F.pmod(_salt(left, keys), num_buckets))
    right = right.withColumn("_slice", F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    return left.join(right, [*keys, "_slice"], how).drop("_slice")


def balanced_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with skew handling, at the cost of an extra scan of ``left`` if ``right`` is large."""
    hot_keys = HotKeys.none(keys) if fits_broadcast(right) else HotKeys.find(left, keys)
    return salted_join(left, right, hot_keys, how)
