"""Graph algorithms built on iterative joins, with iterations logarithmic in the graph size."""

from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.operators.skew import (
    HotKeys,
    balanced_join,
    get_hot_key_threshold,
    salted_join,
)
from tallywatch.shipping import ship_package
from tallywatch.storage.folders import Scratch, materialize

# Maximum number of Arrow batches that a task merges at once: two million edges by default.
_MAX_BUFFERED_BATCHES = 200
# An edge is only two numbers, so the per-task edge limit is this multiple of the hot key threshold.
_EDGES_PER_ROW = 10


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each bigint ``node`` in the undirected edges ``(a, b)`` with its ``component``.

    Randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
    ICDE 2020): each node is merged into the node with the lowest hash among itself and its
    neighbours. This repeats on the contracted graph until the remaining edges fit in one task.
    A component's label is its minimum node ID. Self-loops are ignored.
    """
    spark = edges.sparkSession
    ship_package(spark)
    with Scratch(spark, "graph") as scratch:
        contractions = []
        edges = scratch.keep(_deduplicate_edges(edges))
        while (edge_count := edges.count()) > _EDGES_PER_ROW * get_hot_key_threshold(
            spark
        ):
            seed = len(contractions)
            edges = scratch.keep(_contract_to_stars(edges, seed))
            leaders = scratch.keep(
                edges.select(F.explode(F.array("a", "b")).alias("node"), "a")
                .groupBy("node")
                .agg(F.min_by("a", _random_rank("a", seed)).alias("leader"))
            )
            contractions.append((leaders, 2 * edge_count))
            for endpoint, hot_keys in [
                (key, HotKeys.find(edges, [key], edge_count)) for key in ("a", "b")
            ]:
                edges = salted_join(
                    edges, leaders.withColumnRenamed("node", endpoint), hot_keys
                )
                edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
            edges = scratch.keep(_deduplicate_edges(edges))

        labels = edges.coalesce(1).mapInArrow(
            _label_nodes, "node bigint, component bigint"
        )
        for leaders, max_node_count in reversed(contractions):
            hot_keys = HotKeys.find(leaders, ["leader"], max_node_count)
            labelled = salted_join(
                leaders, labels.withColumnRenamed("node", "leader"), hot_keys, "left"
            )
            labels = labelled.select(
                "node", F.coalesce("component", "leader").alias("component")
            )
        if contractions:
            labels = scratch.keep(labels.toDF("node", "leader"))
            min_nodes = labels.groupBy("leader").agg(F.min("node").alias("component"))
            labels = balanced_join(labels, min_nodes, ["leader"]).drop("leader")
        return materialize(labels, "components")


def find_local_components(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an in-memory graph's sorted nodes and the minimum node in each node's component."""
    nodes, endpoints = np.unique(np.append(a, b), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[root]


def spanning_edges(a: np.ndarray, b: np.ndarray) -> pa.Table:
    """Return the edges ``(a, b)`` of a forest with the same connectivity as the input."""
    nodes, roots = find_local_components(a, b)
    return pa.table({"a": roots[nodes != roots], "b": nodes[nodes != roots]})


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _label_nodes(batches):
    if batches := list(batches):
        a, b = (column.to_numpy() for column in pa.Table.from_batches(batches).columns)
        yield pa.record_batch(list(find_local_components(a, b)), ["node", "component"])


def _random_rank(node_col: str, seed: int) -> Column:
    """Return a pseudorandom node rank without ties: the hash is a permutation on a single bigint."""
    return F.xxhash64(F.lit(seed), node_col)


def _contract_to_stars(edges: DataFrame, seed: int) -> DataFrame:
    """Rewrite edges as stars with the same components, where ``a`` is the lower-ranked endpoint.

    As in a partial aggregation, each task merges its local edges, linking every node directly to
    the lowest-ranked node in its local component. This eliminates most of the iterations.
    """

    def contract_partition(batches):
        while chunk := list(islice(batches, _MAX_BUFFERED_BATCHES)):
            a, b, rank_a, rank_b = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            ranks, root_ranks = find_local_components(rank_a, rank_b)
            nodes = np.empty_like(ranks)
            nodes[ranks.searchsorted(np.append(rank_a, rank_b))] = np.append(a, b)
            is_leaf = ranks != root_ranks
            centres = nodes[ranks.searchsorted(root_ranks[is_leaf])]
            yield pa.record_batch({"a": centres, "b": nodes[is_leaf]})

    ranked = edges.withColumns(
        {"rank_a": _random_rank("a", seed), "rank_b": _random_rank("b", seed)}
    )
    return ranked.mapInArrow(contract_partition, "a bigint, b bigint")


def find_chain_roots(links: DataFrame) -> DataFrame:
    """Resolve ``(node, parent)`` links, returning one row per ``node`` with its ``root``.

    Each node has at most one parent. The root is the ancestor with no parent or, if the chain
    enters a cycle, the minimum node in that cycle.

    Uses pointer jumping: each unresolved node tracks a pointer (``ahead``) and the minimum node on
    the path to it, excluding itself (``lowest``). Each iteration doubles the pointer's distance.
    """
    parent = F.col("parent")
    paths = links.select(
        "node",
        parent.alias("ahead"),
        parent.alias("lowest"),
        F.when(parent == F.col("node"), parent).alias("root"),
    )
    while True:
        paths = materialize(paths, "chains")
        unresolved = paths.filter(F.col("root").isNull())
        unresolved_count = unresolved.count()
        if not unresolved_count:
            return paths.select("node", "root")
        resolved = paths.filter(F.col("root").isNotNull())
        paths = resolved.unionByName(
            _jump_pointers(unresolved, unresolved_count, paths)
        )


def _jump_pointers(
    unresolved: DataFrame, unresolved_count: int, paths: DataFrame
) -> DataFrame:
    pointer_lookup = paths.select(
        F.col("node").alias("ahead"), F.struct("*").alias("there")
    )
    # A pointer may never land on a cycle's minimum node, but ``lowest`` still records that node.
    root_lookup = paths.filter(F.col("root").isNotNull()).select(
        F.col("node").alias("lowest"), F.col("root").alias("root_of_lowest")
    )
    joined = unresolved
    for key, lookup in (("ahead", pointer_lookup), ("lowest", root_lookup)):
        joined = salted_join(
            joined, lookup, HotKeys.find(unresolved, [key], unresolved_count), "left"
        )

    min_node = F.least("lowest", "there.lowest")
    chain_end = F.when(F.col("there").isNull(), F.col("ahead"))
    cycle_root = F.when(min_node == F.col("node"), min_node)
    return joined.select(
        "node",
        F.col("there.ahead").alias("ahead"),
        min_node.alias("lowest"),
        F.coalesce(chain_end, "there.root", "root_of_lowest", cycle_root).alias("root"),
    )
