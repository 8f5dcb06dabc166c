"""Partitioning and work distribution helpers shared by several operators."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.llm.words import SLICE_BYTES, slices
from tallywatch.operators.skew import balanced_join
from tallywatch.shipping import ship_package
from tallywatch.storage.folders import Scratch

# monotonically_increasing_id() stores the row number in these low bits and the partition id above.
_ROW_BITS = 33
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

TILE_KEYS = ("group", "low", "high")
# Total load of a full block. Loads are integers so that their sums are deterministic.
BLOCK_CAPACITY = 1 << 19


def sanitize_text(column: str) -> Column:
    """Cast a column to string, converting nulls to empty strings and replacing invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def configure_text_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and limit the Arrow batch size for long rows.

    By default, a text batch takes tens of megabytes and is held in several off-heap copies. Unless
    the session already sets a limit, batches are capped at ``SLICE_BYTES`` from this call onward.
    """
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, SLICE_BYTES)


def map_texts(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    column: str,
) -> Column:
    """Apply ``func`` to a text column in batch slices, without splitting individual texts.

    ``func`` is broadcast along with the bounded-size model it references, so each worker
    deserializes it once and reuses anything it caches in later tasks.
    """
    configure_text_workers(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    @F.arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(broadcast_func.value, slices(batch))

    return process_batches(sanitize_text(column))


def deduplicate_by_id(df: DataFrame, id_column: str, order_by: Column) -> DataFrame:
    """Drop rows with a null id and keep the row with the lowest ``order_by`` value per id.

    Duplicates are rare, so the id column is checked on its own before shuffling full rows.
    """
    df = df.filter(F.col(id_column).isNotNull())
    id_counts = df.groupBy(F.col(id_column).alias("id")).count()
    if not id_counts.filter(F.col("count") > 1).count():
        return df
    first_row = F.min_by(F.struct("*"), F.struct(order_by))
    return (
        df.groupBy(F.col(id_column).alias("id"))
        .agg(first_row.alias("row"))
        .select("row.*")
    )


def add_global_index(
    df: DataFrame, order_by: list[str | Column], scratch: Scratch
) -> DataFrame:
    """Add ``place``, a contiguous zero-based row index in global sort order.

    Avoid sort keys with many ties, since rows with equal keys go to the same partition. The sorted
    data is materialized because range partition boundaries vary between executions. One row count
    per partition is collected to the driver.
    """
    sorted_df = scratch.keep(
        df.orderBy(*order_by).withColumn("place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("place", _ROW_BITS)
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets, preceding_rows = [], 0
    for partition in range(max(partition_sizes, default=0) + 1):
        offsets.append(preceding_rows - (partition << _ROW_BITS))
        preceding_rows += partition_sizes.get(partition, 0)
    offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[partition_id]
    return sorted_df.withColumn("place", F.col("place") + offset)


def assign_tiles(members: DataFrame) -> DataFrame:
    """Partition groups of any size into bounded-size tiles for pairwise comparison.

    ``members`` must have ``group``, ``node``, ``load`` (how much of ``BLOCK_CAPACITY`` the member
    uses) and a ``probe`` flag. Each member is assigned to one ``block`` of its group and replicated
    to the tiles ``(group, low, high)`` that pair this block with itself or another block. Every
    pair with at least one probe therefore appears in the tile of its two blocks. Other pairs may
    be skipped, which keeps the cost linear for a large group with few probes. A group that fits in
    one block produces a single tile.
    """
    probe = F.col("probe")
    load = F.col("load")
    block = F.col("block")
    fits_one_block = F.sum(load) <= BLOCK_CAPACITY
    probe_blocks, non_probe_blocks = (
        F.ceil(F.sum(F.when(condition, load).otherwise(0)) / BLOCK_CAPACITY)
        for condition in (probe, ~probe)
    )
    block_counts = members.groupBy("group").agg(
        F.when(fits_one_block, 1).otherwise(probe_blocks).alias("first_blocks"),
        F.when(fits_one_block, 0).otherwise(non_probe_blocks).alias("last_blocks"),
    )
    first_blocks = F.col("first_blocks")
    last_blocks = F.col("last_blocks")
    node_hash = F.xxhash64("node")
    assigned_block = F.when(
        probe | (last_blocks == 0), F.pmod(node_hash, first_blocks)
    ).otherwise(first_blocks + F.pmod(node_hash, last_blocks))
    num_partners = F.when(block < first_blocks, first_blocks + last_blocks).otherwise(
        first_blocks
    )
    return (
        balanced_join(members, block_counts.filter(first_blocks > 0), ["group"])
        .withColumn("block", assigned_block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .withColumns(
            {"low": F.least(block, "partner"), "high": F.greatest(block, "partner")}
        )
        .drop("first_blocks", "last_blocks", "partner", "load")
    )
