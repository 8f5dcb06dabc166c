"""Approximate nearest neighbour search by inner product, merging results from sharded HNSW graphs.

Vectors are hash-partitioned by id, so shards stay balanced regardless of how the vectors cluster.
The index is a table with one row per node, so it can be persisted and reused.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.llm.distribute import deduplicate_by_id
from tallywatch.llm.hnsw import Graph
from tallywatch.llm.vectors import is_valid_vector, to_matrix
from tallywatch.llm.words import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    splitmix64,
)
from tallywatch.operators.skew import HotKeys, salted_join
from tallywatch.shipping import ship_package
from tallywatch.storage.folders import materialize

_QUERY_BATCH_SIZE = 512
_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


def build_index(
    embeddings: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_rows: int = 12_000,
    degree: int = 20,
    beam_width: int = 64,
) -> DataFrame:
    """Build an HNSW index of all valid vectors, in shards of up to roughly ``shard_rows`` rows.

    Each row is a ``node`` in one ``shard``'s graph, with its ``vector``, the ``ids`` in the shard
    that share that vector, and its ``neighbours`` across all layers as one flat array. Each vector
    dimension (``size``) is sharded separately. Null vectors, zero vectors, vectors with a null or
    non-finite component, and rows with a null id are dropped. Duplicate integer ids keep the first
    vector in sort order. Other columns are ignored.
    """
    if not 2 <= degree <= beam_width:
        raise ValueError(
            "The degree must be at least 2, and the beam at least the degree."
        )
    ship_package(embeddings.sparkSession)
    vectors = _filter_valid_vectors(embeddings, id_column, vector_column)
    shard_counts = vectors.groupBy("size").agg(
        F.ceil(F.count("*") / shard_rows).alias("shards")
    )
    schema = (
        f"size int, shard bigint, vector {vectors.schema['vector'].dataType.simpleString()}, "
        "degree int, node int, ids array<bigint>, neighbours array<int>"
    )
    index = (
        _with_shard_count(vectors, shard_counts)
        .select(
            "size", _hash_partition_id(F.col("shards")).alias("shard"), "vector", "id"
        )
        .groupBy("size", "shard")
        .applyInArrow(lambda shard: _build_shard(shard, degree, beam_width), schema)
    )
    return materialize(index, "graph-index")


def search_index(
    index: DataFrame,
    queries: DataFrame,
    count: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    beam_width: int = 128,
    exclude_self: bool = True,
    block_rows: int = 50_000,
) -> DataFrame:
    """Return each query's top ``count`` hits as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision inner product of the original vectors, with ties broken by the
    smaller id. A larger ``beam_width`` improves recall. Queries are filtered and deduplicated as in
    :func:`build_index`, then run against every shard of the same dimension in blocks of about
    ``block_rows``. A query with no candidates produces no rows.
    """
    ship_package(index.sparkSession)
    queries = materialize(
        _filter_valid_vectors(queries, id_column, vector_column), "queries"
    )
    num_blocks = max(1, math.ceil(queries.count() / block_rows))
    shard_counts = index.groupBy("size").agg((F.max("shard") + 1).alias("shards"))
    shard_queries = (
        _with_shard_count(queries, shard_counts)
        .withColumn("block", _hash_partition_id(F.lit(num_blocks)))
        .withColumn("shard", _explode_range(F.col("shards")))
    )
    cogroup_keys, beam_width = ("size", "shard", "block"), max(beam_width, count + 1)
    hits = (
        index.withColumn("block", _explode_range(F.lit(num_blocks)))
        .groupBy(*cogroup_keys)
        .cogroup(shard_queries.groupBy(*cogroup_keys))
        .applyInArrow(
            lambda shard, block: _search_shard(
                shard, block, count, beam_width, exclude_self
            ),
            "query_id bigint, vec_id bigint, score double",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = hits.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= count)


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = df.select(F.col(id_column).cast("long"), vector_column).toDF("id", "vector")
    df = deduplicate_by_id(df.filter(is_valid_vector("vector")), "id", F.col("vector"))
    return df.withColumn("size", F.size("vector"))


def _with_shard_count(df: DataFrame, shard_counts: DataFrame) -> DataFrame:
    return salted_join(
        df, materialize(shard_counts, "shard-counts"), HotKeys.every(["size"], 1024)
    )


def _hash_partition_id(num_partitions: Column) -> Column:
    return F.pmod(F.xxhash64("id"), num_partitions)


def _explode_range(end: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), end.cast("long") - 1))


def _build_shard(shard: pa.Table, degree: int, beam_width: int) -> pa.Table:
    shard = shard.sort_by("id")
    ids = shard["id"].to_numpy()
    vectors = to_matrix(shard["vector"])
    # Merge identical vectors into one node so they don't saturate neighbour lists and search beams.
    _, unique_idx, inverse = np.unique(
        vectors, axis=0, return_index=True, return_inverse=True
    )
    permutation = np.argsort(splitmix64(ids[unique_idx].view(np.uint64)))
    unique_idx, node_idx = unique_idx[permutation], np.argsort(permutation)[inverse]
    offsets, neighbours = Graph.build(vectors[unique_idx], degree, beam_width).flat()
    id_offsets = lengths_to_offsets(np.bincount(node_idx)).astype(np.int32)
    return pa.table(
        {name: shard[name].take(unique_idx) for name in ("size", "shard", "vector")}
        | {
            "degree": np.full(len(unique_idx), degree, np.int32),
            "node": np.arange(len(unique_idx), dtype=np.int32),
            "ids": pa.ListArray.from_arrays(
                id_offsets, ids[np.argsort(node_idx, kind="stable")]
            ),
            "neighbours": pa.ListArray.from_arrays(
                offsets.astype(np.int32), neighbours
            ),
        }
    )


def _search_shard(
    shard: pa.Table, queries: pa.Table, count: int, beam_width: int, exclude_self: bool
) -> pa.Table:
    hits = [_HITS_SCHEMA.empty_table()]
    if not len(shard):
        return hits[0]
    shard = shard.sort_by("node")
    queries = queries.sort_by("id")
    vectors = to_matrix(shard["vector"])
    id_lists = shard["ids"].combine_chunks()
    neighbours = shard["neighbours"].combine_chunks().flatten().to_numpy()
    graph = Graph.from_flat(vectors, shard["degree"][0].as_py(), neighbours)
    ids = id_lists.values.to_numpy()
    id_offsets = id_lists.offsets.to_numpy()
    # The top hits need at most count + 1 ids per node, allowing for one excluded self-match.
    id_counts = np.append(np.minimum(np.diff(id_offsets), count + 1), 0)

    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries.slice(start, _QUERY_BATCH_SIZE)
        query_ids, query_vectors = batch["id"].to_numpy(), to_matrix(batch["vector"])
        nodes = graph.search(query_vectors, beam_width)
        scores = np.column_stack(
            [(vectors[column] * query_vectors).sum(axis=1) for column in nodes.T]
        )
        hit_offsets = lengths_to_offsets(id_counts[nodes.ravel()])
        hit_idx = offsets_to_parent_indices(hit_offsets)
        query_idx = hit_idx // beam_width
        hit_scores = scores.take(hit_idx)
        vec_ids = ids[
            id_offsets[nodes.take(hit_idx)]
            + np.arange(len(hit_idx))
            - hit_offsets[hit_idx]
        ]

        order = np.lexsort((vec_ids, -hit_scores, query_idx))
        if exclude_self:
            order = order[vec_ids[order] != query_ids[query_idx[order]]]
        top_k = order[
            np.arange(len(order)) - query_idx[order].searchsorted(query_idx[order])
            < count
        ]
        hits.append(
            pa.table(
                [query_ids[query_idx[top_k]], vec_ids[top_k], hit_scores[top_k]],
                schema=_HITS_SCHEMA,
            )
        )
    return pa.concat_tables(hits)
