"""Tests for word splitting, character models, and partitioning helpers."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallywatch.llm import words
from tallywatch.llm.addresses import extract_domain, extract_host, extract_tld
from tallywatch.llm.characters import BOUNDARY_SYMBOL, SYMBOL_BITS, CharacterModel
from tallywatch.llm.distribute import (
    BLOCK_CAPACITY,
    add_global_index,
    deduplicate_by_id,
    configure_text_workers,
    assign_tiles,
)
from tallywatch.llm.words import Words
from tallywatch.storage.folders import Scratch
from tests.llm.corpora import documents, generate_text
from tests.support import assert_same_rows, make_df, collect_rows

TEXTS_STRATEGY = st.lists(st.text(" \t\n\x0b\x1cab é😀", max_size=12), max_size=6)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_split_matches_bytes_split_and_cut_is_lossless(texts):
    array = pa.array(["unused", *texts], pa.large_string())[1:]
    split_words = Words.split(array)
    actual = (
        split_words.distinct.cast(pa.large_binary()).take(split_words.index).to_pylist()
    )
    assert [actual[a:b] for a, b in pairwise(split_words.offsets)] == [
        t.encode().split() for t in texts
    ]
    segments = Words.cut(array, words.is_ascii_whitespace(words.unpack(array)[0]))
    assert segments.replaced(segments.distinct).to_pylist() == texts
    assert words.from_code_points(*words.to_code_points(array)).to_pylist() == texts


def test_slices_preserve_text_boundaries_and_order(monkeypatch):
    monkeypatch.setattr(words, "SLICE_BYTES", 4)
    batches = words.slices(pa.array(["ab", None, "cd", "a long one", "", "e"]))
    assert [batch.to_pylist() for batch in batches] == [
        ["ab", "", "cd"],
        ["a long one"],
        ["", "e"],
    ]


def test_full_cache_still_converts_every_word():
    cache = words.WordCache(
        lambda misses: [word.upper().encode() for word in misses], capacity=1
    )
    for _ in range(2):
        assert cache(pa.array(["a", "b", "c" * 99])).to_pylist() == [
            b"A",
            b"B",
            b"C" * 99,
        ]


def test_extracts_host_domain_and_tld_from_urls(spark):
    expected = [
        ("HTTPS://me@News.Site.co.uk:80/a?b#c", "news.site.co.uk", "site.co.uk", "uk"),
        ("//blog.example.org./x@y", "blog.example.org", "example.org", "org"),
        ("src3", "src3", "src3", ""),
        ("/relative", None, None, None),
        (None, None, None, None),
    ]
    host = extract_host(F.col("url"))
    urls_df = make_df(spark, "url string", [row[:1] for row in expected])
    assert (
        collect_rows(
            urls_df.select("url", host, extract_domain(host), extract_tld(host))
        )
        == expected
    )


def test_character_probabilities_match_frequencies_and_sum_to_one(spark):
    text = generate_text(random.Random(0), 3000)
    model = CharacterModel.fit(documents(spark, [text, None, ""]), "text", F.lit("all"))
    symbols = [BOUNDARY_SYMBOL, *map(ord, sorted(set(text) - {" "}))]
    th_trigrams = (ord("t") << SYMBOL_BITS | ord("h")) << SYMBOL_BITS | np.array(
        symbols, np.uint64
    )
    probabilities = dict(zip(symbols, np.exp(model.log_probabilities(th_trigrams)[0])))
    counts = Counter(ord(word[2]) for word in text.split() if word.startswith("th"))
    assert sum(probabilities.values()) == pytest.approx(1, abs=1e-3)
    assert all(
        abs(probabilities[symbol] - n / counts.total()) < 0.02
        for symbol, n in counts.items()
    )


def test_global_index_is_contiguous_across_range_partitions(harsh_spark):
    with Scratch(harsh_spark, "test") as scratch:
        indexed_rows = collect_rows(
            add_global_index(harsh_spark.range(500), [F.desc("id")], scratch)
        )
    assert sorted(indexed_rows) == [(value, 499 - value) for value in range(500)]


def test_deduplicate_keeps_one_row_per_id(spark):
    rows = [(1, "b"), (1, "a"), (2, None), (2, None), (None, "")]
    df = make_df(spark, "id int, text string", rows)
    assert_same_rows(deduplicate_by_id(df, "id", F.col("text")), [(1, "a"), (2, None)])


def test_bounded_tiles_cover_all_probe_pairs_within_group(harsh_spark):
    members = [
        (node // 400, node, BLOCK_CAPACITY // 20, node % 50 == 0) for node in range(405)
    ]
    tiled_df = assign_tiles(
        make_df(harsh_spark, "group long, node long, load long, probe boolean", members)
    )
    nodes_by_tile = defaultdict(list)
    for *tile, node in collect_rows(tiled_df.select("group", "low", "high", "node")):
        nodes_by_tile[tuple(tile)].append(node)
    covered_pairs = {
        pair
        for tile in nodes_by_tile.values()
        for pair in combinations(sorted(tile), 2)
    }
    required_pairs = {
        (a[1], b[1])
        for a, b in combinations(members, 2)
        if a[0] == b[0] and (a[3] or b[3])
    }
    assert required_pairs <= covered_pairs
    assert max(map(len, nodes_by_tile.values())) < 50 and sum(
        map(len, nodes_by_tile.values())
    ) < 2 * len(members)


@pytest.mark.parametrize("own_limit", [None, 10_000_000])
def test_arrow_batch_size_is_bounded_for_large_rows(spark, own_limit):
    session, row_bytes = spark.newSession(), 100_000
    if own_limit:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", own_limit)
    configure_text_workers(session)
    texts_df = session.range(0, 200, 1, 1).select(F.repeat(F.lit("x"), row_bytes))
    batch_sizes_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"rows": [len(batch)]}) for batch in batches),
        "rows long",
    )
    [(total_rows, max_batch_rows)] = collect_rows(
        batch_sizes_df.agg(F.sum("rows"), F.max("rows"))
    )
    assert total_rows == 200
    assert max_batch_rows * row_bytes == pytest.approx(
        own_limit or words.SLICE_BYTES, abs=row_bytes
    )
