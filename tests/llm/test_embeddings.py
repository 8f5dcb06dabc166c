"""Test embedding deduplication and nearest-neighbour search against brute-force results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallywatch.llm.embedding_dedup import ProjectionSearch, embedding_classes
from tallywatch.llm.hnsw import Graph
from tallywatch.llm.jobs import nearest_neighbours
from tallywatch.llm.neighbours import build_index, search_index
from tests.llm.corpora import find_connected_components
from tests.support import assert_same_rows, make_df, query, collect_rows

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>, label int"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [float("nan"), 1.0],
    [1.0, float("-inf")],
]


def embeddings(spark, vectors, labels=None):
    labels = [0] * len(vectors) if labels is None else labels
    return make_df(
        spark,
        EMBEDDING_SCHEMA,
        list(zip(range(len(vectors)), map(list, vectors), labels)),
    )


def recall_at_k(retrieved_ids, scores: np.ndarray, k: int = 20) -> float:
    top_k_ids = np.argsort(-scores, axis=1)[:, :k]
    return np.mean(
        [
            len(set(expected) & set(actual)) / k
            for expected, actual in zip(top_k_ids, retrieved_ids)
        ]
    )


def test_dedup_handles_chains_exact_duplicates_and_clusters_larger_than_window(
    harsh_spark,
):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(200, 16))
    angles = np.arange(25)[:, None] * 0.15
    vectors = rng.permutation(
        [
            *base_vectors,
            *base_vectors[:60] + rng.normal(0, 0.2, (60, 16)),
            *base_vectors[0] + rng.normal(0, 0.11, (120, 16)),
            *base_vectors[1] + rng.normal(0, 0.01, (60, 16)),
            *[base_vectors[2]] * 200,
            *np.pad(np.hstack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 14)])
            * 1e3,
        ]
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, int(row.sum()) - 1, component_ids[i], component_ids[i] == i)
        for i, row in enumerate(adjacency)
    ]

    df = embeddings(harsh_spark, vectors, labels)
    search = ProjectionSearch(window=32, block_rows=32)
    actual = embedding_classes(df, search, label_column="label")
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(("centres", "window"), [(1, 16), (30, 2)])
def test_dedup_finds_pairs_in_dense_label_much_larger_than_window(
    harsh_spark, centres, window
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(centres, 64))
    vectors *= 8 / np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors = vectors.repeat(2400 // centres, axis=0) + rng.normal(0, 0.22, (2400, 64))
    vectors = rng.permutation(
        [*vectors, *vectors[::8] + rng.normal(0, 0.18, (300, 64))]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.98
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, int(row.sum()) - 1, component_ids[i], component_ids[i] == i)
        for i, row in enumerate(adjacency)
    ]

    search = ProjectionSearch(window=window, block_rows=512)
    assert_same_rows(
        embedding_classes(embeddings(harsh_spark, vectors), search), expected
    )


def test_dedup_handles_edge_cases(spark):
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(INVALID_EMBEDDINGS * 2)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0, 0.0], 1)]
    expected_singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (30, [1e300, 0.0], 1),
        *[(31, [1e-300, 0.0], 1)] * 2,
        (None, [1.0, 0.0], 1),
    ]
    edge_case_df = make_df(spark, EMBEDDING_SCHEMA, rows).withColumns(
        dict.fromkeys(["id", "kept"], F.lit("clash"))
    )
    expected_duplicates = [(30, 1, 30, True), (31, 1, 30, False)]
    assert_same_rows(
        embedding_classes(edge_case_df, label_column="label"),
        expected_singletons + expected_duplicates,
    )
    assert collect_rows(embedding_classes(embeddings(spark, []))) == []


@pytest.mark.parametrize("shape", ["even", "unequal lengths", "tight clusters"])
def test_deserialized_graph_finds_largest_inner_products(shape):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4000, 48))
    if shape == "unequal lengths":
        vectors *= rng.lognormal(0, 0.5, (4000, 1))
    elif shape == "tight clusters":
        vectors = (
            vectors[np.minimum(rng.integers(0, 60, 4000), 40)] + 0.1 * vectors[::-1]
        )
    graph = Graph.from_flat(vectors, 20, Graph.build(vectors, 20, 64).flat()[1])
    assert len(graph.layers) == 3
    assert (
        recall_at_k(graph.search(vectors[::20], 128), vectors[::20] @ vectors.T) >= 0.93
    )


def test_sample_neighbours_have_exact_scores_and_high_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    table = query(data_dir, "SELECT embedding FROM embeddings ORDER BY vec_id")
    vectors = np.array(table["embedding"].to_pylist())
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    hits = sorted(collect_rows(nearest_neighbours(spark, data_dir)))
    query_ids, ranks, neighbour_ids, actual_scores = map(np.array, zip(*hits))
    assert ranks.tolist() == list(range(1, 21)) * len(vectors[::20])
    np.testing.assert_allclose(
        actual_scores, scores[query_ids, neighbour_ids], atol=1e-12
    )
    assert recall_at_k(neighbour_ids.reshape(-1, 20), scores[::20]) >= 0.95


def test_search_merges_shards_and_query_blocks_breaking_ties_by_lowest_id(harsh_spark):
    rng = np.random.default_rng(1)
    random_vectors = rng.integers(1, 4, (200, 4)) * [1.0, -1, 1, -1]
    vectors = rng.permutation([*random_vectors, *[[3.0] * 4] * 100])
    expected = []
    for query_id, scores in enumerate(vectors @ vectors.T):
        top_k_ids = [
            int(i) for i in np.argsort(-scores, kind="stable") if i != query_id
        ][:5]
        expected += [
            (query_id, rank, i, float(scores[i])) for rank, i in enumerate(top_k_ids, 1)
        ]
    df = embeddings(harsh_spark, vectors)
    actual = search_index(build_index(df, shard_rows=70), df, count=5, block_rows=100)
    assert_same_rows(actual, expected)


def test_search_handles_edge_cases(spark):
    rows = [(vec_id, vector, None) for vec_id, vector in enumerate(INVALID_EMBEDDINGS)]
    rows += [(10, [1.0, 2.0], 1), *[(11, [-3.0, 0.0], 2)] * 2]
    rows += [(12, [1.0], 1), (None, [1.0, 1.0], 1)]
    edge_case_df = make_df(spark, EMBEDDING_SCHEMA, rows).withColumns(
        dict.fromkeys(["id", "size"], F.lit("clash"))
    )
    index = build_index(edge_case_df)
    empty_df = embeddings(spark, [])
    assert_same_rows(
        search_index(index, edge_case_df), [(10, 1, 11, -3.0), (11, 1, 10, -3.0)]
    )
    assert collect_rows(search_index(index, empty_df)) == []
    assert collect_rows(search_index(build_index(empty_df), edge_case_df)) == []
