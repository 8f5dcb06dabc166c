"""Near-duplicate embedding detection using random projection LSH (Charikar, 2002).

Each pass hashes every vector to the sign bits of its random projections and sorts by that hash.
Similar vectors share long prefixes and sort close together, so each is compared only with a sliding
window of its successors. Pairs that meet the exact cosine threshold are unioned across passes.

Vectors that share a prefix form a bucket, and buckets larger than the window are compared
exhaustively. A pair is therefore found if it shares a bucket in any pass, however dense the bucket.

A cluster may be larger than any window, so links are then counted exactly within each component.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.distribute import (
    BLOCK_CAPACITY,
    TILE_KEYS,
    add_global_index,
    deduplicate_by_id,
    assign_tiles,
)
from tallywatch.llm.vectors import (
    l2_normalize,
    is_valid_vector,
    group_indices_by_length,
)
from tallywatch.operators.graph import connected_components, spanning_edges
from tallywatch.operators.skew import balanced_join
from tallywatch.shipping import ship_package
from tallywatch.storage.folders import Scratch, materialize

_KEY_BITS = 62
# Each pass shuffles every vector once, so limit how many passes use shuffle storage at a time.
_PASSES_PER_JOB = 3


@dataclass(frozen=True)
class ProjectionSearch:
    """Cosine similarity threshold and search parameters for near-duplicate detection.

    Unless ``passes`` is set, enough passes are run to miss a pair at the threshold with probability
    at most ``miss_chance``, regardless of how the other vectors are distributed. That number grows
    slowly with the size of the largest label group. ``block_rows`` only affects partitioning.
    """

    threshold: float = 0.98
    window: int = 256
    miss_chance: float = 1e-4
    passes: int | None = None
    block_rows: int = 2048

    def prefix_bits(self, num_vectors: int) -> int:
        """Return the prefix length giving buckets of at most a quarter window on uniform data."""
        return math.ceil(math.log2(max(num_vectors / self.window, 1))) + 2

    def passes_for(self, num_vectors: int) -> int:
        """Return the number of passes needed to search ``num_vectors`` vectors."""
        if self.passes:
            return self.passes
        if num_vectors <= self.window + 1:
            return 1
        pass_miss_rate = 1 - (
            1 - math.acos(self.threshold) / math.pi
        ) ** self.prefix_bits(num_vectors)
        return math.ceil(
            math.log(self.miss_chance) / math.log(max(pass_miss_rate, self.miss_chance))
        )


def embedding_classes(
    embeddings: DataFrame,
    search: ProjectionSearch = ProjectionSearch(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Returns one row per integer id with ``n_links``, ``component_id`` (the smallest id in the
    component) and ``kept`` (true for that smallest id).

    Only vectors of the same dimension are compared and, if ``label_column`` is set, only those with
    the same label. Rows with a null label have no links, nor do vectors that are null, zero or
    contain a null or non-finite value. Identical vectors are linked and searched only once. Rows
    with a null id are dropped, and duplicate ids resolve to the first row by label and vector.
    Other columns are ignored.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    label = F.col(label_column) if label_column else F.lit(0)
    df = embeddings.select(F.col(id_column).cast("long"), label, vector_column)
    df = deduplicate_by_id(
        df.toDF("id", "label", "vector"), "id", F.struct("label", "vector")
    )
    is_valid = F.col("label").isNotNull() & is_valid_vector("vector")
    digest = F.struct(*(F.xxhash64(F.lit(seed), "label", "vector") for seed in (1, 2)))

    with Scratch(spark, "embedding-classes") as scratch:
        distinct_vectors = scratch.keep(
            df.filter(is_valid)
            .groupBy("label", "vector")
            .agg(F.min("id").alias("node"), F.count("*").alias("copies"))
            .withColumns(
                {"digest": digest, "pool": F.xxhash64("label", F.size("vector"))}
            )
        )
        components = _find_components(distinct_vectors, search, scratch)
        link_counts = _count_links(components, distinct_vectors, search, scratch)
        clusters = distinct_vectors.join(link_counts, "node", "left").select(
            "digest",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("group", "node").alias("component"),
        )
        component = F.coalesce("component", "id")
        digests = df.select("id", digest.alias("digest"), is_valid.alias("takes_part"))
        clusters = clusters.withColumn("takes_part", F.lit(True))
        assignments = balanced_join(
            digests, clusters, ["digest", "takes_part"], "left"
        ).select(
            F.col("id").alias(id_column),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            (component == F.col("id")).alias("kept"),
        )
        return materialize(assignments, "embedding-classes")


def _find_components(
    vectors: DataFrame, search: ProjectionSearch, scratch: Scratch
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has a near duplicate."""
    max_pool_size = vectors.groupBy("pool").count().agg(F.max("count")).first()[0] or 0
    passes = range(search.passes_for(max_pool_size))
    jobs = (
        passes[start : start + _PASSES_PER_JOB] for start in passes[::_PASSES_PER_JOB]
    )
    key_dfs = [
        scratch.keep(_compute_sort_keys(vectors, job_passes)) for job_passes in jobs
    ]
    edge_dfs = [
        scratch.keep(_find_sorted_neighbourhood_edges(vectors, keys, search, scratch))
        for keys in key_dfs
    ]
    components = connected_components(reduce(DataFrame.union, edge_dfs))

    bucket_id = F.xxhash64(
        "pass",
        "pool",
        F.shiftright("key", _KEY_BITS - search.prefix_bits(max_pool_size)),
    )
    bucket_members = reduce(DataFrame.union, key_dfs).select(
        "node", "pool", bucket_id.alias("run")
    )
    bucket_sizes = bucket_members.groupBy("run").agg(F.count("*").alias("size"))
    dense_buckets = scratch.keep(bucket_sizes.filter(F.col("size") > search.window + 1))
    if dense_buckets.isEmpty():
        return components
    dense_members = scratch.keep(balanced_join(bucket_members, dense_buckets, ["run"]))
    extra_edges = scratch.keep(
        _compare_dense_buckets(dense_members, components, vectors, search, scratch)
    )
    if extra_edges.isEmpty():
        return components
    return connected_components(
        extra_edges.union(components.select("component", "node"))
    )


def _compute_sort_keys(vectors: DataFrame, passes: range) -> DataFrame:
    """Compute each node's sort ``key`` per ``pass`` from the sign bits of its projections."""

    @F.arrow_udf("array<bigint>")
    def hash_vectors(batch: pa.Array) -> pa.Array:
        keys = np.zeros((len(batch), len(passes)), np.int64)
        for indices in group_indices_by_length(batch):
            unit_vectors = l2_normalize(batch.take(indices))
            for pass_index, seed in enumerate(passes):
                hyperplanes = np.random.default_rng(seed).standard_normal(
                    (unit_vectors.shape[1], _KEY_BITS)
                )
                keys[indices, pass_index] = (unit_vectors @ hyperplanes > 0) @ (
                    1 << np.arange(_KEY_BITS)
                )
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(passes)
        return pa.ListArray.from_arrays(offsets, keys.ravel())

    return vectors.select(
        "node", "pool", F.posexplode(hash_vectors("vector")).alias("pass", "key")
    )


def _find_sorted_neighbourhood_edges(
    vectors: DataFrame, keys: DataFrame, search: ProjectionSearch, scratch: Scratch
) -> DataFrame:
    """Return edges connecting near duplicates that fall within one window in any pass."""
    indexed_keys = add_global_index(keys, ["pass", "pool", "key", "node"], scratch)
    # Replicate each block's first rows to the previous block so windows can cross the boundary.
    block_size = max(search.block_rows, search.window)
    row_index = F.col("place")
    blocks = F.sequence(
        F.floor((row_index - search.window) / block_size),
        F.floor(row_index / block_size),
    )
    return (
        indexed_keys.select("node", "place", F.explode(blocks).alias("block"))
        .filter(F.col("block") >= 0)
        .join(vectors.select("node", "pool", "vector"), "node")
        .groupBy("block")
        .applyInArrow(
            lambda block: _find_window_edges(search, block), "a bigint, b bigint"
        )
    )


def _find_window_edges(search: ProjectionSearch, block: pa.Table) -> pa.Table:
    block = block.sort_by("place")
    window = search.window
    edges = []
    for rows in map(block.take, group_indices_by_length(block["vector"])):
        unit_vectors = l2_normalize(rows["vector"])
        node = rows["node"].to_numpy()
        pool = rows["pool"].to_numpy()
        for start in range(0, len(unit_vectors), window):
            similarities = (
                unit_vectors[start : start + window]
                @ unit_vectors[start : start + 2 * window].T
            )
            a, b = start + np.argwhere(similarities >= search.threshold).T
            is_match = (a < b) & (b <= a + window) & (pool[a] == pool[b])
            edges.append(spanning_edges(node[a[is_match]], node[b[is_match]]))
    return pa.concat_tables(edges)


def _compare_dense_buckets(
    dense_members: DataFrame,
    components: DataFrame,
    vectors: DataFrame,
    search: ProjectionSearch,
    scratch: Scratch,
) -> DataFrame:
    """Return edges between components or isolated nodes with near duplicates in a dense bucket.

    A pool's overlapping buckets are merged into one group when that takes fewer comparisons.
    Members of a group's largest component are not compared with each other, so the cost is linear
    for a group that consists of a single cluster.
    """
    should_merge = F.sum("size") > F.pow(F.count_distinct("node"), 2)
    pools = scratch.keep(
        dense_members.groupBy("pool").agg(should_merge.alias("as_one"))
    )
    members = scratch.keep(
        balanced_join(dense_members, pools, ["pool"])
        .select(F.when(F.col("as_one"), F.col("pool")).otherwise(F.col("run")), "node")
        .toDF("group", "node")
        .distinct()
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    component_sizes = members.groupBy("group", "component").count()
    largest_components = scratch.keep(
        component_sizes.groupBy("group").agg(
            F.max(F.struct("count", "component")).alias("largest")
        )
    )
    members = scratch.keep(
        balanced_join(members, largest_components, ["group"])
        .withColumn("probe", F.col("component") != F.col("largest.component"))
        .drop("largest")
        .join(vectors.select("node", "vector"), "node")
    )
    return (
        assign_tiles(
            members.withColumn("load", F.lit(BLOCK_CAPACITY // search.block_rows))
        )
        .groupBy(*TILE_KEYS)
        .applyInArrow(lambda tile: _find_tile_edges(search, tile), "a bigint, b bigint")
    )


def _find_tile_edges(search: ProjectionSearch, tile: pa.Table) -> pa.Table:
    block, component = (tile[name].to_numpy() for name in ("block", "component"))
    in_low, in_high = (block == tile[side][0].as_py() for side in ("low", "high"))
    unit_vectors = l2_normalize(tile["vector"])
    is_cross_component = component[in_low, None] != component[in_high]
    a, b = np.nonzero(
        (unit_vectors[in_low] @ unit_vectors[in_high].T >= search.threshold)
        & is_cross_component
    )
    return spanning_edges(component[in_low][a], component[in_high][b])


def _count_links(
    components: DataFrame,
    vectors: DataFrame,
    search: ProjectionSearch,
    scratch: Scratch,
) -> DataFrame:
    """Count ``links`` from each ``node`` to the rows of other nodes in its component (``group``).

    Core members, those within half the threshold angle of the component's first node, are all
    linked to each other. Only pairs with a non-core member need comparing, so the cost is linear
    for a tight cluster of any size.
    """
    core_threshold = math.cos(math.acos(search.threshold) / 2) + 1e-9

    @F.arrow_udf("boolean")
    def is_outside_core(batch: pa.Array, centres: pa.Array) -> pa.Array:
        similarities = np.zeros(len(batch))
        for indices in group_indices_by_length(batch):
            similarities[indices] = (
                l2_normalize(batch.take(indices)) * l2_normalize(centres.take(indices))
            ).sum(1)
        return pa.array(similarities < core_threshold)

    centres = vectors.select("node", "vector").toDF("group", "centre")
    members = scratch.keep(
        balanced_join(
            components.withColumnRenamed("component", "group"), centres, ["group"]
        )
        .join(vectors, "node")
        .withColumn("probe", is_outside_core("vector", "centre"))
        .select("group", "node", "copies", "vector", "probe")
    )
    tile_links = (
        assign_tiles(
            members.withColumn("load", F.lit(BLOCK_CAPACITY // search.block_rows))
        )
        .groupBy(*TILE_KEYS)
        .applyInArrow(
            lambda tile: _count_tile_links(search, tile),
            "group long, node long, links long",
        )
    )
    core_members = members.filter(~F.col("probe")).drop("vector")
    core_row_counts = core_members.groupBy("group").agg(F.sum("copies").alias("rows"))
    core_links = balanced_join(core_members, core_row_counts, ["group"]).select(
        "group", "node", F.col("rows") - F.col("copies")
    )
    return (
        tile_links.union(core_links)
        .groupBy("group", "node")
        .agg(F.sum("links").alias("links"))
    )


def _count_tile_links(search: ProjectionSearch, tile: pa.Table) -> pa.Table:
    block, is_probe, copies = (
        tile[name].to_numpy() for name in ("block", "probe", "copies")
    )
    in_low, in_high = (block == tile[side][0].as_py() for side in ("low", "high"))
    unit_vectors = l2_normalize(tile["vector"])
    link_counts = np.zeros(len(tile), np.int64)
    adjacency = (unit_vectors[in_low] @ unit_vectors[in_high].T >= search.threshold) & (
        is_probe[in_low, None] | is_probe[in_high]
    )
    if (in_low & in_high).any():
        np.fill_diagonal(adjacency, False)
    link_counts[in_low], link_counts[in_high] = (
        adjacency @ copies[in_high],
        copies[in_low] @ adjacency,
    )
    return tile.select(["group", "node"]).append_column("links", [link_counts])
