"""Tests for MinHash near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from tallywatch.llm.jobs import minhash_dedup
from tallywatch.llm.minhash import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpora import DOCUMENT_SCHEMA, documents, find_connected_components
from tests.support import (
    assert_matches_plain_sql,
    assert_same_rows,
    make_df,
    collect_rows,
)


def brute_force_duplicate_clusters(rows) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    edges = (
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets.items(), 2)
        if (overlap := len(x & y)) and 100 * overlap >= 75 * (len(x) + len(y) - overlap)
    )
    cluster_ids = find_connected_components(shingle_sets, edges)
    return [
        (doc, len(shingles), cluster_ids[doc], cluster_ids[doc] == doc)
        for doc, shingles in shingle_sets.items()
    ]


def stretch(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def test_sample_documents_match_sql_reference(spark, sample_dir):
    clusters_df = minhash_dedup(spark, sample_dir)
    assert_matches_plain_sql(clusters_df, minhash_dedup, sample_dir)
    assert clusters_df.filter("NOT kept").count() > 50


def test_clusters_match_brute_force_when_groups_exceed_block_size(harsh_spark):
    rng = random.Random(0)

    def replace_random_words(text, n_edits):
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10**9)}"
        return " ".join(words)

    variants = [
        replace_random_words(stretch("a", 0, 100), rng.randrange(1, 6))
        for _ in range(70)
    ]
    texts = [
        *variants,
        *(replace_random_words(text, 1) for text in variants[:30]),
        *[stretch("copy", 0, 30)] * 150,
        *(stretch("chain", 4 * n, 4 * n + 40) for n in range(50)),
        *(
            stretch("notice", 0, 30) + " " + stretch(f"own{n}_", 0, n % 25)
            for n in range(70)
        ),
        *(stretch("tie", 0, n_words) for n_words in (7, 8)),
        *(stretch("near", 0, n_words) for n_words in (78, 104)),
    ]
    rng.shuffle(texts)
    clusters_df = cluster_near_duplicates(
        documents(harsh_spark, texts), SimilarityConfig(block_rows=8)
    )
    assert_same_rows(clusters_df, brute_force_duplicate_clusters(enumerate(texts)))


def test_edge_case_texts_match_brute_force(spark):
    long_text = stretch("w", 0, 200_000)
    same_prefix_text = stretch("w", 0, 150_000) + " " + stretch("v", 0, 50_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\x0bTWO ",
        "one two",
        "two one",
        "É",
        "é",
    ]
    texts += [long_text, long_text + " end", same_prefix_text, "a a a a a", "a " * 50]
    clusters_df = cluster_near_duplicates(documents(spark, texts))
    assert_same_rows(clusters_df, brute_force_duplicate_clusters(enumerate(texts)))


def test_keeps_one_row_per_cluster_and_preserves_extra_columns(spark):
    rows = [
        (2, "same"),
        (1, "same"),
        (1, "same"),
        (None, "same"),
        (3, "z"),
        (3, "y"),
        (4, None),
    ]
    colliding_cols = dict.fromkeys(
        ["node", "kept", "component_id", "row"], F.lit("clash")
    )
    deduplicated_df = drop_near_duplicates(
        make_df(spark, DOCUMENT_SCHEMA, rows).withColumns(colliding_cols)
    )
    expected = [(1, "same"), (None, "same"), (3, "y"), (4, None)]
    assert_same_rows(deduplicated_df, [(*row, *["clash"] * 4) for row in expected])


def test_empty_table(spark):
    assert collect_rows(cluster_near_duplicates(documents(spark, []))) == []
