"""Tests for sequence packing against sequential best-fit decreasing and the reference tokenizer."""

import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallywatch.llm.jobs import PACKING_VOCABULARY, best_fit_packing
from tallywatch.llm.packing import (
    best_fit_decreasing,
    chunk_documents,
    assemble_sequences,
    pack_chunks,
)
from tallywatch.llm.tokens import TokenEncoder, get_vocabulary_path
from tests.llm.corpora import DOCUMENT_SCHEMA, documents
from tests.support import assert_same_rows, make_df, query, collect_rows

FRAGMENTS = [
    *" \n\t\r\x1c\x85\u00a0\u2003aé1.'梦😀",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[PACKING_VOCABULARY, "word_bpe_49k.json"])
def both_tokenizers(request):
    path = get_vocabulary_path(request.param)
    return TokenEncoder(path), Tokenizer.from_file(path)


def compute_best_fit_lengths(lengths, capacity: int) -> list[int]:
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        if candidates := [load for load in bin_loads if load + length <= capacity]:
            bin_loads[bin_loads.index(max(candidates))] += length
        else:
            bin_loads.append(length)
    return sorted(bin_loads)


def validate_packed_lengths(placements) -> list[int]:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return sorted(sequence_lengths.values())


def expected_pieces(rows, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_vocabulary_path(PACKING_VOCABULARY))
    chunks = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, (start, end) in enumerate(
            pairwise([0, *range(len(ids), 0, -capacity)[::-1]])
        ):
            chunks.append(
                (doc_id, chunk_index, start, end - start, ids[start:end].tobytes())
            )
    return chunks


@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
@settings(deadline=None, max_examples=300)
def test_token_ids_match_reference_tokenizer(both_tokenizers, texts):
    encoder, tokenizer = both_tokenizers
    ids, offsets = encoder.encode(pa.array(texts, pa.large_string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@given(st.lists(st.integers(1, 16), max_size=80), st.integers(16, 40))
@settings(deadline=None, max_examples=300)
def test_batched_best_fit_matches_sequential_best_fit(lengths, capacity):
    steps = best_fit_decreasing(Counter(lengths), capacity).tolist()
    placements = []
    for (start, length, first_bin, per_bin, offset), (end, *_) in pairwise(
        [*steps, [len(lengths)]]
    ):
        indices = range(end - start)
        placements += [
            (first_bin + n // per_bin, offset + n % per_bin * length, length)
            for n in indices
        ]
    assert validate_packed_lengths(placements) == compute_best_fit_lengths(
        lengths, capacity
    )


def test_packs_sample_documents_without_token_loss(harsh_spark, sample_dir):
    packed_rows = collect_rows(best_fit_packing(harsh_spark, sample_dir))
    chunks = expected_pieces(
        collect_rows(query(sample_dir, "SELECT doc_id, text FROM documents")), 2048
    )
    assert_same_rows(
        [row[:5] for row in packed_rows], [(*c[:4], zlib.crc32(c[4])) for c in chunks]
    )
    sequence_lengths = validate_packed_lengths(
        (row[5], row[6], row[3]) for row in packed_rows
    )
    assert sequence_lengths == compute_best_fit_lengths(
        [chunk[3] for chunk in chunks], 2048
    )


def test_packs_edge_case_rows_into_sequences(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " a" * 63),
        (4, " a" * 64),
        (None, "long " * 50_000),
    ]
    rows += [(5, "twice")] * 2
    edge_cases_df = make_df(spark, DOCUMENT_SCHEMA, rows).withColumns(
        dict.fromkeys(["piece", "cut"], F.lit("clash"))
    )
    chunks_df = chunk_documents(
        edge_cases_df,
        TokenEncoder(get_vocabulary_path(PACKING_VOCABULARY)),
        capacity=64,
    )
    packed_df = pack_chunks(
        chunks_df.withColumns(dict.fromkeys(["key", "offset"], F.lit("clash"))), 64
    )
    assert_same_rows(packed_df.select(chunks_df.columns), expected_pieces(rows, 64))
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for chunk in packed_df.collect():
        sequence = sequences[chunk.sequence_id]
        assert chunk.offset in sequence.offsets and len(sequence.tokens) <= 4 * 64
        assert sequence.tokens[4 * chunk.offset :].startswith(chunk.tokens)


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    encoder = TokenEncoder(get_vocabulary_path(PACKING_VOCABULARY))
    assert (
        collect_rows(pack_chunks(chunk_documents(documents(spark, []), encoder))) == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_chunks(
            make_df(spark, "length int", [(None,), (0,), (8,), (9,)]), capacity=8
        )
