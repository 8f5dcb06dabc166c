"""Word vectors using random indexing (Sahlgren, "An Introduction to Random Indexing", 2005).

Every term has a fixed sparse index vector of random signs. Its context vector is the sum of the
index vectors of adjacent terms across the corpus. Because context vectors are additive, they can
be learned in one pass by summing the partial results of each task.

Each word maps to two terms: its lowercase stem and its word shape, which distinguishes ``The``
from ``THE!!``. Terms are hashed into a fixed-size table.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallywatch.llm.distribute import configure_text_workers, sanitize_text
from tallywatch.llm.words import Words, hashes, splitmix64, slices, unpack

DIMENSIONS = 64
_STEMS, _SHAPES = 28_672, 4096
_NUM_TERMS = _STEMS + _SHAPES
_SIGNS = (1, -1, 1, -1)
# Partial sums are shuffled in this many blocks, each aggregated by a single task.
_NUM_BLOCKS = 256
_WORDS_AT_ONCE = 50_000

# A mean vector and two repetition features per term type, plus the text length.
POOLED_WIDTH = 2 * (DIMENSIONS + 2) + 1


@dataclass(frozen=True)
class WordVectors:
    """An embedding table with one unit vector per term."""

    vectors: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame, text_column: str = "text") -> "WordVectors":
        """Fit word vectors on the full corpus. The table takes 8 MB regardless of corpus size."""
        configure_text_workers(documents.sparkSession)
        schema = "block int, sums binary"
        blocks = (
            documents.select(sanitize_text(text_column))
            .mapInArrow(_count_contexts, schema)
            .repartition("block")
            .mapInArrow(lambda batches: _serialize_blocks(_sum_blocks(batches)), schema)
        )
        sums = _sum_blocks(blocks.toArrow().to_batches()).reshape(
            _NUM_TERMS, DIMENSIONS
        )
        # Take the square root so that a few very frequent neighbours do not dominate.
        vectors = _l2_normalize(np.sign(sums) * np.sqrt(np.abs(sums)))
        # Add each term's own index vector to distinguish terms with identical contexts.
        for sign, positions in zip(_SIGNS, _build_index_positions()):
            vectors[np.arange(_NUM_TERMS), positions] += sign / np.sqrt(len(_SIGNS))
        return cls(_l2_normalize(vectors).astype(np.float32))

    def pool(self, texts: pa.LargeStringArray) -> np.ndarray:
        """Return one pooled feature row per text, all zeros for a text without words.

        Each row starts with the mean stem and shape vectors. Mean pooling does not capture
        repetition, so these are followed by the similarity of adjacent vectors and the distinct
        bigram ratio for each term type. The last feature is the log word count.
        """
        words = Words.split(texts)
        pooled = np.zeros((len(texts), POOLED_WIDTH), np.float32)
        pooled[:, -1] = np.log1p(np.diff(words.offsets))
        for term_type, terms in enumerate(_get_term_indices(words)):
            means = pooled[:, term_type * DIMENSIONS : (term_type + 1) * DIMENSIONS]
            similarity, distinct_ratio = (
                pooled[:, 2 * (DIMENSIONS + term_type) + i] for i in range(2)
            )
            for row, (start, end) in enumerate(pairwise(words.offsets)):
                for chunk_start in range(start, end, _WORDS_AT_ONCE):
                    vectors = self.vectors[
                        terms[chunk_start : min(chunk_start + _WORDS_AT_ONCE + 1, end)]
                    ]
                    means[row] += vectors[:_WORDS_AT_ONCE].sum(axis=0) / (end - start)
                    similarity[row] += np.vdot(vectors[1:], vectors[:-1]) / (
                        end - start
                    )
                if end > start:
                    bigrams = np.sort(
                        terms[start : end - 1] * _NUM_TERMS + terms[start + 1 : end]
                    )
                    distinct_ratio[row] = 1 - np.count_nonzero(
                        bigrams[1:] == bigrams[:-1]
                    ) / (end - start)
        return pooled


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


@cache
def _build_index_positions() -> np.ndarray:
    """Return the position of each sign in each term's sparse index vector."""
    random_values = splitmix64(
        np.arange(1, len(_SIGNS) * _NUM_TERMS + 1, dtype=np.uint64)
    )
    return (random_values % DIMENSIONS).astype(np.int8).reshape(len(_SIGNS), _NUM_TERMS)


@cache
def _build_byte_classes() -> np.ndarray:
    """Map bytes to class ids: one for uppercase, one for digits, one per punctuation mark, or 0."""
    byte_classes = np.zeros(256, np.uint64)
    for class_id, characters in enumerate(
        [string.ascii_uppercase, string.digits, *string.punctuation], 1
    ):
        byte_classes[list(characters.encode())] = class_id
    return byte_classes


def _get_term_indices(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding table indices of each word's stem and shape."""
    stems = (
        hashes(pc.utf8_lower(pc.ascii_trim(words.distinct, string.punctuation)))
        % _STEMS
    )
    data, offsets = unpack(words.distinct)
    byte_classes = _build_byte_classes()[data]
    first = offsets[:-1]
    last = offsets[1:] - 1
    # A shape encodes the character classes in a word, plus those of its first and last two bytes.
    shapes = np.bitwise_or.reduceat(np.uint64(1) << byte_classes, first)
    for positions in (first, np.maximum(last - 1, first), last):
        shapes = shapes << 6 | byte_classes[positions]
    shapes = _STEMS + splitmix64(shapes) % _SHAPES
    return stems.astype(np.int32)[words.index], shapes.astype(np.int32)[words.index]


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(_NUM_TERMS * DIMENSIONS, np.int64)
    for batch in batches:
        for words in map(Words.split, slices(batch[0])):
            has_left = np.ones(len(words.index) + 1, bool)
            has_left[words.offsets] = False
            for terms in _get_term_indices(words):
                left = terms[has_left[1:]]
                right = terms[has_left[:-1]]
                for sign, positions in zip(_SIGNS, _build_index_positions()):
                    # Reverse the index vector to distinguish right context from left context.
                    np.add.at(sums, right * DIMENSIONS + positions[left], sign)
                    np.add.at(
                        sums, (left + 1) * DIMENSIONS - 1 - positions[right], sign
                    )
    return _serialize_blocks(sums)


def _serialize_blocks(sums: np.ndarray) -> Iterator[pa.RecordBatch]:
    blocks = sums.reshape(_NUM_BLOCKS, -1)
    nonzero_ids = np.flatnonzero(blocks.any(axis=1)).astype(np.int32)
    compressed = [
        pa.compress(blocks[block_id], "zstd", asbytes=True) for block_id in nonzero_ids
    ]
    yield pa.record_batch(
        {"block": nonzero_ids, "sums": pa.array(compressed, pa.binary())}
    )


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    blocks = np.zeros((_NUM_BLOCKS, _NUM_TERMS * DIMENSIONS // _NUM_BLOCKS), np.int64)
    for batch in batches:
        for block_id, compressed in zip(
            batch["block"].to_pylist(), batch["sums"].to_pylist()
        ):
            sums = pa.decompress(compressed, blocks[block_id].nbytes, "zstd")
            blocks[block_id] += np.frombuffer(sums, np.int64)
    return blocks
