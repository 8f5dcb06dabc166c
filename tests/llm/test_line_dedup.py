"""Tests for the suffix array and line deduplication against brute-force references."""

import random
from collections import Counter
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from tallywatch.llm.line_dedup import remove_repeated_runs, find_repeated_runs
from tallywatch.llm.suffix_array import add_common_prefix_lengths, sort_suffixes
from tallywatch.storage.folders import Scratch
from tests.llm.corpora import DOCUMENT_SCHEMA, documents
from tests.support import assert_same_rows, make_df, collect_rows


def reference_line_dedup(texts: list[str], min_chars: int) -> list[tuple]:
    """Deduplicate lines by brute force.

    Starting at each line, remove the longest previously seen run of lines if it has at
    least `min_chars` characters or contains a non-blank line found in five or more documents.
    """
    doc_freq = Counter(
        line for text in texts for line in set(text.split("\n")) if line.strip()
    )
    seen_suffixes, results = [[]], []
    for doc_id, lines in enumerate(text.split("\n") for text in texts):
        removed_indices = set()
        for start in range(len(lines)):
            run = max(
                (commonprefix([lines[start:], suffix]) for suffix in seen_suffixes),
                key=len,
            )
            if len("\n".join(run)) >= min_chars or any(
                doc_freq[line] >= 5 for line in run
            ):
                removed_indices.update(range(start, start + len(run)))
            seen_suffixes.append(lines[start:])
        retained_lines = [
            line for i, line in enumerate(lines) if i not in removed_indices
        ]
        results.append((doc_id, "\n".join(retained_lines), len(removed_indices)))
    return results


def test_sorts_suffixes_and_computes_common_prefix_lengths(spark):
    rng = random.Random(0)
    base = rng.choices([-1, 2], k=90)
    sequences = [
        base,
        base,
        base[:50] + [7] + base[51:],
        [5] * 40,
        [5],
        [2, -1] * 9,
        base[30:],
    ]
    rows, suffixes = [], []
    for i, items in enumerate(sequences):
        doc_id, start = divmod(100 * i, 200)
        for offset, item in enumerate(items):
            rows.append((doc_id, start + offset, item, len(items), len(items) - offset))
            suffixes.append((items[offset:], doc_id, start + offset))
    suffixes.sort()
    expected = [
        (
            rank,
            doc_id,
            pos,
            len(commonprefix([items, suffixes[rank - 1][0] if rank else []])),
        )
        for rank, (items, doc_id, pos) in enumerate(suffixes)
    ]
    items = make_df(
        spark, "doc bigint, pos int, item bigint, length int, remaining int", rows
    )
    with Scratch(spark, "test") as scratch:
        lcp_df = add_common_prefix_lengths(
            sort_suffixes(items, scratch), items, scratch
        )
        assert_same_rows(lcp_df.select("place", "doc", "pos", "shared"), expected)


def test_skewed_random_corpus_matches_reference(harsh_spark):
    rng = random.Random(1)
    line_pool = [
        "",
        "a",
        "bb",
        "ccc ccc",
        "é" * 9,
        *["a line that a third of all rows hold"] * 3,
    ]
    texts = [
        "\n".join(rng.choices([*line_pool, f"only {n}"], k=rng.randrange(14)))
        for n in range(120)
    ]
    texts += texts[:10]
    deduplicated_df = remove_repeated_runs(documents(harsh_spark, texts), min_chars=12)
    assert_same_rows(deduplicated_df, reference_line_dedup(texts, 12))


def test_repeated_runs_are_maximal_and_include_source_position(spark):
    texts = ["x\none\ntwo\nthree\ny", "two", "one\ntwo\nthree\nz\ntwo\nthree"]
    runs_df = find_repeated_runs(documents(spark, texts), min_chars=7).drop("text_hash")
    assert_same_rows(runs_df, [(2, 0, 3, 0, 1), (2, 4, 2, 0, 2)])


def test_removes_frequent_short_lines_but_keeps_blank_and_rare_lines(spark):
    bodies = [f"a{n}\n\nb{n}\n \nc{n}" + f"\nYes.\nd{n}" * (n < 2) for n in range(8)]
    texts = [f"{text}\nAll rights reserved." for text in bodies]
    expected = [(0, texts[0], 0), *((n, bodies[n], 1) for n in range(1, 8))]
    assert_same_rows(remove_repeated_runs(documents(spark, texts)), expected)


def test_removes_longest_previously_seen_run(spark):
    line = "w" * 50
    texts = [f"{line}\nfirst", f"{line}\nshort\nend", f"{line}\nshort\nend\nown"]
    expected = [(0, texts[0], 0), (1, "short\nend", 1), (2, "own", 3)]
    assert_same_rows(remove_repeated_runs(documents(spark, texts)), expected)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    line, long_line = "w" * 50, "v" * 2_000_000
    cases = [
        (0, None, None, 0),
        (1, "", "", 0),
        (None, line, line, 0),
        (2, "\n".join([line] * 5000), line, 4999),
        *[(3, f"{long_line}\n{line}", long_line, 1)] * 2,
        (3, f"x\n{line}", f"x\n{line}", 0),
        (4, long_line, "", 1),
    ]
    colliding_cols = dict.fromkeys(
        ["lines_removed", "doc", "row", "cuts", "lines"], F.lit("clash")
    )
    edge_cases_df = make_df(
        spark, DOCUMENT_SCHEMA, [case[:2] for case in cases]
    ).withColumns(colliding_cols)
    assert_same_rows(
        remove_repeated_runs(edge_cases_df),
        [(case[0], *case[2:], *["clash"] * 4) for case in cases],
    )


@pytest.mark.parametrize("texts", [[], ["nothing\nrepeats"]])
def test_input_without_duplicates_is_unchanged(spark, texts):
    deduplicated_df = remove_repeated_runs(documents(spark, texts))
    assert collect_rows(deduplicated_df) == [(0, text, 0) for text in texts]
