"""Near-duplicate detection using bottom-k MinHash sketches and exact Jaccard verification.

1. Sketch each document as the k smallest hashes of its word shingles, using one hash function.
   Documents with identical shingle sets are deduplicated up front.
2. Build an inverted index on the sketch hashes to find overlapping documents.
3. Estimate similarity from the bottom k of the union of two sketches. Pairs that may reach the
   threshold are connected into candidate groups.
4. Verify the matches within each candidate group against the full shingle sets.

Posting lists and candidate groups can be huge, so no step enumerates all their pairs. Members are
first compared with their group's hub, its most typical member. Only those still unconnected to it
are compared with all other members, in tiles, and a tile emits no more edges than it has members.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.distribute import (
    BLOCK_CAPACITY,
    TILE_KEYS,
    map_texts,
    deduplicate_by_id,
    sanitize_text,
    assign_tiles,
)
from tallywatch.llm.words import (
    Words,
    hashes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    splitmix64,
    slices,
)
from tallywatch.operators.graph import connected_components, spanning_edges
from tallywatch.operators.skew import balanced_join
from tallywatch.storage.folders import Scratch, materialize

_PAIR_BATCH_SIZE = 10_000
_VALUE_BATCH_SIZE = 4096
_EMPTY_SENTINEL = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    ``miss_chance`` bounds the sketch filter's false negative rate for a pair exactly at the
    threshold. ``block_rows`` only affects how the work is partitioned.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    sketch_size: int = 64
    miss_chance: float = 1e-7
    block_rows: int = 512

    @property
    def least_estimate(self) -> float:
        """Estimate cutoff that a pair at the threshold fails with probability <= ``miss_chance``."""
        k, t = self.sketch_size, self.threshold
        cdf = accumulate(
            math.comb(k, n) * t**n * (1 - t) ** (k - n) for n in range(k + 1)
        )
        return max(1, sum(prob <= self.miss_chance for prob in cdf)) / k

    def shingle_sets(self, texts: pa.LargeStringArray) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes."""
        words = Words.split(pc.ascii_lower(texts))
        word_hashes = hashes(words.distinct)[words.index]
        remaining = words.offsets[1:][
            offsets_to_parent_indices(words.offsets)
        ] - np.arange(len(word_hashes))
        shingles = word_hashes
        for shift in range(1, self.shingle_words):
            shingles = splitmix64(shingles) ^ np.roll(word_hashes, -shift) * (
                remaining > shift
            )
        shingles = splitmix64(shingles).view(np.int64)
        for start, end in pairwise(words.offsets):
            doc_hashes = np.sort(
                shingles[start:end][: max(1, end - start - self.shingle_words + 1)]
            )
            yield np.concatenate(
                [doc_hashes[:1], doc_hashes[1:][doc_hashes[1:] != doc_hashes[:-1]]]
            )

    def sketch(self, texts: pa.LargeStringArray) -> pa.StructArray:
        """Compute each text's shingle count, 128-bit shingle set digest and bottom-k sketch."""
        shingle_sets = list(self.shingle_sets(texts))
        columns = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            "sketch": pa.array(
                [s[: self.sketch_size] for s in shingle_sets], pa.list_(pa.int64())
            ),
        }
        return pa.StructArray.from_arrays(columns.values(), columns.keys())

    def likely_pairs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the candidate pairs ``(a, b)`` that pass the set size and sketch filters."""
        for pairs in batches:
            sizes = (pairs[f"n_shingles_{side}"].to_numpy() for side in "ab")
            sketches = (self._padded(pairs[f"sketch_{side}"]) for side in "ab")
            is_candidate = self._sizes_allow(*sizes) & (
                self._estimates(*sketches) >= self.least_estimate
            )
            yield pairs.select(["a", "b"]).filter(is_candidate)

    def link_sketches(self, tile: pa.Table) -> pa.Table:
        """Return spanning edges for a tile's candidate pairs that are in different components."""
        sketches = tile["sketch"].combine_chunks()
        lengths = sketches.value_lengths().to_numpy()
        padded = self._padded(sketches)
        component = tile["component"].to_numpy()
        sizes = tile["n_shingles"].to_numpy()
        overlap = _count_pairwise_intersections(sketches.flatten().to_numpy(), lengths)
        a, b = np.nonzero(
            (overlap >= self.least_estimate * np.maximum.outer(lengths, lengths))
            & (component[:, None] < component)
            & self._sizes_allow(sizes[:, None], sizes)
        )
        estimates = np.zeros(len(a))
        for start in range(0, len(a), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            estimates[batch] = self._estimates(padded[a[batch]], padded[b[batch]])
        is_candidate = estimates >= self.least_estimate
        return spanning_edges(component[a[is_candidate]], component[b[is_candidate]])

    def link_texts(self, tile: pa.Table) -> pa.Table:
        """Return spanning edges for a tile's pairs whose exact similarity meets the threshold."""
        shingle_sets = [
            s for texts in slices(tile["text"]) for s in self.shingle_sets(texts)
        ]
        sizes = np.array([len(s) for s in shingle_sets])
        component = tile["component"].to_numpy()
        overlap = _count_pairwise_intersections(np.concatenate(shingle_sets), sizes)
        a, b = np.nonzero(
            np.triu(self._reaches(overlap, sizes[:, None] + sizes - overlap), 1)
        )
        return spanning_edges(component[a], component[b])

    def _reaches(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        threshold = Fraction(self.threshold).limit_denominator()
        return numerator * threshold.denominator >= denominator * threshold.numerator

    def _sizes_allow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self._reaches(np.minimum(a, b), np.maximum(a, b))

    def _padded(self, sketches: pa.ListArray) -> np.ndarray:
        padded = np.full((len(sketches), self.sketch_size), _EMPTY_SENTINEL)
        is_valid = (
            np.arange(self.sketch_size) < sketches.value_lengths().to_numpy()[:, None]
        )
        padded[is_valid] = sketches.flatten().to_numpy()
        return padded

    def _estimates(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Estimate row-wise Jaccard as the fraction of the union's bottom k in both sketches."""
        merged = np.sort(np.hstack([a, b]), axis=1)
        is_valid = merged != _EMPTY_SENTINEL
        in_both = is_valid & np.pad(merged[:, 1:] == merged[:, :-1], [(0, 0), (1, 0)])
        rank = np.cumsum(is_valid & ~in_both, axis=1)
        sample_size = np.minimum(rank[:, -1], self.sketch_size)
        return (in_both & (rank <= self.sketch_size)).sum(axis=1) / sample_size


def cluster_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicate documents, returning one row per integer id.

    Each row has ``n_shingles``, ``component_id`` (the smallest id in the cluster) and ``kept``
    (true for that id). Text is split on ASCII whitespace and only A-Z are lowercased. A text
    shorter than the shingle size forms one shingle. A null text or one without words has no
    shingles and matches nothing. Rows with a null id are dropped, and duplicate ids keep the first
    text in sort order. Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).cast("long"), sanitize_text(text_column))
    texts = deduplicate_by_id(texts.toDF("node", "text"), "node", F.col("text"))
    sketch = map_texts(
        spark,
        config.sketch,
        "n_shingles bigint, digest binary, sketch array<bigint>",
        "text",
    )
    with Scratch(spark, "minhash") as scratch:
        sketches = scratch.keep(
            texts.select("node", sketch.alias("set")).select("node", "set.*")
        )
        unique_sketches = scratch.keep(
            sketches.groupBy("digest", "n_shingles", "sketch").agg(
                F.min("node").alias("node")
            )
        )
        candidate_groups = _find_candidate_groups(
            unique_sketches.drop("digest"), config, scratch
        )
        components = _verify_candidates(candidate_groups, texts, config, scratch)
        clusters = unique_sketches.join(components, "node", "left").select(
            "digest", F.coalesce("component", "node").alias("component")
        )
        component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(
            F.col("node")
        )
        assignments = balanced_join(
            sketches.drop("sketch"), clusters, ["digest"]
        ).select(
            F.col("node").alias(id_column),
            "n_shingles",
            component.alias("component_id"),
            (component == F.col("node")).alias("kept"),
        )
        return materialize(assignments, "near-duplicates")


def drop_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row per :func:`cluster_near_duplicates` cluster, plus all rows with a null id."""
    clusters = cluster_near_duplicates(documents, config, id_column, text_column)
    duplicate_ids = clusters.filter(~F.col("kept")).select(id_column)
    rows = deduplicate_by_id(documents, id_column, sanitize_text(text_column))
    deduplicated = rows.join(
        duplicate_ids, rows[id_column] == duplicate_ids[id_column], "left_anti"
    )
    return deduplicated.union(documents.filter(F.col(id_column).isNull()))


def _find_candidate_groups(
    sketches: DataFrame, config: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return the documents in candidate pairs, with their connected component as ``group``."""
    postings = scratch.keep(_build_inverted_index(sketches, config))
    pairs = _add_hub_component(postings.withColumn("component", F.col("node"))).select(
        "hub", "node"
    )
    pairs = pairs.toDF("a", "b").filter(F.col("a") != F.col("b")).distinct()
    pairs = scratch.keep(pairs)
    sketches_a, sketches_b = (
        sketches.select("node", "n_shingles", "sketch").toDF(
            side, f"n_shingles_{side}", f"sketch_{side}"
        )
        for side in "ab"
    )
    pairs = balanced_join(pairs, sketches_a, ["a"]).join(sketches_b, "b")
    groups = connected_components(
        pairs.mapInArrow(config.likely_pairs, "a bigint, b bigint")
    )

    members = postings.withColumn("load", F.lit(BLOCK_CAPACITY // config.block_rows))
    groups = _link_non_hub_members(
        members, groups, sketches, config.link_sketches, scratch
    )
    node_stats = postings.select("node", "n_shingles", "typicality").distinct()
    return groups.withColumnRenamed("component", "group").join(node_stats, "node")


def _build_inverted_index(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build posting lists, with one row per indexed sketch hash (``group``) and document.

    Uses prefix filtering: if a candidate pair shares n hashes, the rarest is not among either
    sketch's n - 1 most frequent. Those need not be indexed, which excludes most boilerplate.
    ``typicality`` increases with how often a document's hashes occur in other documents.
    """
    postings = sketches.select("node", "n_shingles", F.explode("sketch").alias("group"))
    shared_hashes = postings.groupBy("group").count().filter(F.col("count") > 1)
    sketch_length = F.least("n_shingles", F.lit(config.sketch_size))
    prefix_length = (
        F.size("values") - F.ceil(sketch_length * config.least_estimate).cast("int") + 1
    )
    return (
        balanced_join(postings, shared_hashes, ["group"])
        .groupBy("node", "n_shingles")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "group"))).alias("values"),
            F.sum("count").alias("typicality"),
        )
        .filter(prefix_length > 0)
        .withColumn("group", F.explode(F.slice("values.group", 1, prefix_length)))
        .drop("values")
    )


def _verify_candidates(
    candidate_groups: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Find connected components within candidate groups using exact Jaccard similarity."""
    min_load = F.lit(BLOCK_CAPACITY // config.block_rows)
    max_load = F.lit(BLOCK_CAPACITY)
    load = F.least(F.greatest("n_shingles", min_load), max_load)
    candidates = scratch.keep(
        candidate_groups.withColumn("load", load).join(texts, "node")
    )
    members = candidates.drop("text")
    texts = candidates.select("node", "text")

    singletons = _add_hub_component(members.withColumn("component", F.col("node")))
    with_probes = singletons.withColumn("probe", F.col("node") == F.col("hub"))
    components = connected_components(
        _compare_within_tiles(with_probes, texts, config.link_texts, scratch)
    )
    group_loads = members.groupBy("group").agg(F.sum("load").alias("load"))
    multi_block_groups = group_loads.filter(F.col("load") > BLOCK_CAPACITY)
    members = balanced_join(members, multi_block_groups, ["group"], "left_semi")
    return _link_non_hub_members(members, components, texts, config.link_texts, scratch)


def _add_hub_component(members: DataFrame) -> DataFrame:
    """Add ``hub``, the component of a group's most typical member. Drop single-component groups."""
    hubs = (
        members.groupBy("group")
        .agg(
            F.max_by("component", F.struct("typicality", "node")).alias("hub"),
            (F.min("component") < F.max("component")).alias("is_split"),
        )
        .filter("is_split")
    )
    return balanced_join(members, hubs.drop("is_split"), ["group"])


def _link_non_hub_members(
    members: DataFrame,
    components: DataFrame,
    payloads: DataFrame,
    link_fn: Callable[[pa.Table], pa.Table],
    scratch: Scratch,
) -> DataFrame:
    """Update components by comparing members outside the hub's component with their group."""
    assigned = members.join(components, "node", "left")
    assigned = scratch.keep(
        assigned.withColumn("component", F.coalesce("component", "node"))
    )
    with_probes = _add_hub_component(assigned).withColumn(
        "probe", F.col("component") != F.col("hub")
    )
    edges = scratch.keep(_compare_within_tiles(with_probes, payloads, link_fn, scratch))
    return (
        components if edges.isEmpty() else connected_components(edges.union(components))
    )


def _compare_within_tiles(
    members: DataFrame,
    payloads: DataFrame,
    link_fn: Callable[[pa.Table], pa.Table],
    scratch: Scratch,
) -> DataFrame:
    members = scratch.keep(
        members.select("group", "node", "component", "load", "probe")
    )
    tiles = (
        assign_tiles(members)
        .select(*TILE_KEYS, "node", "component")
        .join(payloads, "node")
    )
    return tiles.groupBy(*TILE_KEYS).applyInArrow(
        lambda tile: link_fn(tile), "a bigint, b bigint"
    )


def _count_pairwise_intersections(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the intersection size for each pair of the sets concatenated in ``values``."""
    order = np.argsort(values)
    values = values[order]
    set_idx = offsets_to_parent_indices(lengths_to_offsets(sizes))[order]
    is_repeat = np.append(False, values[1:] == values[:-1])
    is_shared = is_repeat | np.roll(is_repeat, -1)
    set_idx = set_idx[is_shared]
    value_idx = np.cumsum(~is_repeat[is_shared]) - 1
    overlap = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(
        0, value_idx[-1] + 1 if len(value_idx) else 0, _VALUE_BATCH_SIZE
    ):
        batch = slice(*value_idx.searchsorted([start, start + _VALUE_BATCH_SIZE]))
        incidence = np.zeros((len(sizes), value_idx[batch][-1] + 1 - start), np.float32)
        incidence[set_idx[batch], value_idx[batch] - start] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return overlap
