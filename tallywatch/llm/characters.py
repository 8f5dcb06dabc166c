"""Character n-gram language models that predict a letter from the previous three in its word.

The alphabet consists of lowercase letters plus a word boundary symbol. Each n-gram packs four
16-bit symbols into one integer, with the most recent in the lowest bits. Positions before the
start of the word are padded with boundary symbols.
"""

import unicodedata
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.distribute import configure_text_workers, sanitize_text
from tallywatch.llm.words import (
    Words,
    to_code_points,
    lengths_to_offsets,
    offsets_to_parent_indices,
    splitmix64,
    slices,
)

BOUNDARY_SYMBOL = 0
NGRAM_ORDER = 4
SYMBOL_BITS = 16
MAX_CLASSES = 256

# Alphabet size of the uniform base distribution, which gives unseen letters a nonzero probability.
_ALPHABET_SIZE = 1000
# A context's interpolation weight reaches half its maximum at this many occurrences.
_INTERPOLATION_SMOOTHING = 5.0
_MAX_INTERPOLATION_WEIGHT = 0.95
_TAG_SHIFT = SYMBOL_BITS * (NGRAM_ORDER - 1)


@cache
def _build_symbol_table() -> np.ndarray:
    chars = map(chr, range(1 << SYMBOL_BITS))
    symbols = [
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else BOUNDARY_SYMBOL
        for c in chars
    ]
    return np.array(symbols, np.uint16)


def to_symbols(code_points: np.ndarray) -> np.ndarray:
    """Map letters in the Unicode BMP to lowercase and everything else to the boundary symbol."""
    return _build_symbol_table().take(code_points, mode="clip")


def _extract_ngrams(words: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-grams of the words and the word index of each n-gram."""
    code_points, offsets = to_code_points(words)
    symbols = np.insert(to_symbols(code_points), offsets[1:], BOUNDARY_SYMBOL)
    keep_mask = (symbols != BOUNDARY_SYMBOL) | (np.roll(symbols, 1) != BOUNDARY_SYMBOL)
    symbols = symbols[keep_mask]
    ngrams = np.empty((len(symbols), NGRAM_ORDER), "<u2")
    ngrams[:, 0], in_word = symbols, True
    for lag in range(1, NGRAM_ORDER):
        lagged_symbols = np.roll(symbols, lag)
        in_word = in_word & (lagged_symbols != BOUNDARY_SYMBOL)
        ngrams[:, lag] = lagged_symbols * in_word
    return (
        ngrams.view("<u8").ravel(),
        offsets_to_parent_indices(offsets + np.arange(len(offsets)))[keep_mask],
    )


def _dictionary_encode(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(ngrams).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _hash_bucket_indices(ngrams: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return each n-gram's sketch buckets, indexed by order, kind (n-gram or context) and hash."""
    buckets = np.empty((NGRAM_ORDER, 2, 2, len(ngrams)), np.int64)
    for order in range(NGRAM_ORDER):
        suffix = ngrams & np.uint64((1 << SYMBOL_BITS * (order + 1)) - 1)
        for kind, key in enumerate((suffix, suffix >> SYMBOL_BITS)):
            hashes = splitmix64(splitmix64(key) + np.uint64(2 * order + kind))
            buckets[order, kind] = hashes % num_buckets, (hashes >> 32) % num_buckets
    return buckets


def _keys(ngrams: np.ndarray) -> np.ndarray:
    """Return each n-gram's collision-free keys, indexed by order and kind (n-gram or context)."""
    keys = np.empty((NGRAM_ORDER, 2, len(ngrams)), np.uint64)
    for order in range(NGRAM_ORDER):
        suffix = ngrams & np.uint64((1 << SYMBOL_BITS * (order + 1)) - 1)
        for kind, key in enumerate((suffix, suffix >> SYMBOL_BITS)):
            # Only full n-grams use the highest symbol, so other keys store a non-letter tag there.
            keys[order, kind] = key | np.uint64((2 * order + kind + 1) << _TAG_SHIFT)
    keys[-1, 0] = ngrams
    return keys.view(np.int64)


class _InterpolatedNgramModel(ABC):
    """Base class for per-class interpolated 4-gram models; subclasses store the counts."""

    classes: tuple[str, ...]

    @abstractmethod
    def _sightings(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the suffix and context counts for each order, indexed by n-gram and class."""

    def log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the log probability of the last symbol given its context, per class and n-gram."""
        unique_ngrams, inverse = _dictionary_encode(ngrams)
        return self._log_probabilities(unique_ngrams).take(inverse, axis=1)

    def log_likelihoods(
        self, texts: pa.LargeStringArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log likelihood per class and the number of symbols scored."""
        words = Words.split(texts)
        ngrams, word_indices = _extract_ngrams(words.distinct)
        unique_ngrams, inverse = _dictionary_encode(ngrams)
        likelihoods = np.empty((len(texts), len(self.classes)))
        for class_index, log_probs in enumerate(self._log_probabilities(unique_ngrams)):
            word_log_probs = np.bincount(
                word_indices, log_probs[inverse], len(words.distinct)
            )
            likelihoods[:, class_index] = words.totals(word_log_probs)
        return likelihoods, words.totals(
            np.bincount(word_indices, minlength=len(words.distinct))
        )

    def _log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        probability = 1 / _ALPHABET_SIZE
        for ngram_counts, context_counts in self._sightings(ngrams):
            weight = (
                _MAX_INTERPOLATION_WEIGHT
                * context_counts
                / (context_counts + _INTERPOLATION_SMOOTHING)
            )
            relative_freq = np.minimum(ngram_counts, context_counts) / np.maximum(
                context_counts, 1
            )
            probability = weight * relative_freq + (1 - weight) * probability
        return np.log(probability).T.copy()


@dataclass(frozen=True)
class CharacterModel(_InterpolatedNgramModel):
    """Interpolated 4-gram models backed by a count-min sketch with one column per class."""

    classes: tuple[str, ...]
    counts: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, text_column: str, class_expr: Column, cells: int = 1 << 19
    ) -> "CharacterModel":
        """Fit the model by counting the n-grams of every text with a non-null class.

        The sketch has ``cells`` counters per class regardless of corpus size. Raises ``ValueError``
        if there are more than ``MAX_CLASSES`` classes.
        """
        classes, texts = _index_classes(df, text_column, class_expr)

        def count_partition(batches):
            counts_by_class = defaultdict(int)
            for batch in batches:
                for class_name in batch["class"].unique().to_pylist():
                    class_texts = batch["text"].filter(
                        pc.equal(batch["class"], class_name)
                    )
                    counts_by_class[class_name] += _count(class_texts, cells)
            for class_name, counts in counts_by_class.items():
                nonzero_buckets = np.flatnonzero(counts)
                slots = nonzero_buckets * len(classes) + classes.index(class_name)
                yield pa.record_batch({"slot": slots, "count": counts[nonzero_buckets]})

        partial_counts = texts.mapInArrow(count_partition, "slot bigint, count bigint")
        slots, totals = (
            partial_counts.groupBy("slot").agg(F.sum("count")).toArrow().columns
        )
        counts = np.zeros((cells, len(classes)), np.float32)
        counts.flat[slots.to_numpy()] = totals.to_numpy()
        return cls(tuple(classes), counts)

    def _sightings(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        return (
            self.counts[buckets].min(axis=1)
            for buckets in _hash_bucket_indices(ngrams, len(self.counts))
        )


class ExactCharacterModel(_InterpolatedNgramModel):
    """A model backed by :func:`count_ngrams` output, or the subset needed to score given texts."""

    def __init__(self, classes: tuple[str, ...], counts: pa.Table):
        counts = counts.sort_by("key")
        self.classes = classes
        self._keys = counts["key"].to_numpy()
        self._columns = counts["class"].to_numpy()
        self._counts = counts["count"].to_numpy().astype(np.float32)

    def _sightings(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        for keys in _keys(ngrams):
            unique_keys, inverse = np.unique(keys, return_inverse=True)
            start, end = (
                self._keys.searchsorted(unique_keys, side) for side in ("left", "right")
            )
            offsets = lengths_to_offsets(end - start)
            key_indices = offsets_to_parent_indices(offsets)
            entry_indices = (
                start[key_indices] + np.arange(len(key_indices)) - offsets[key_indices]
            )
            counts = np.zeros((len(unique_keys), len(self.classes)), np.float32)
            counts[key_indices, self._columns[entry_indices]] = self._counts[
                entry_indices
            ]
            yield counts[inverse.reshape(keys.shape)]


def count_ngrams(
    df: DataFrame, text_column: str, class_expr: Column
) -> tuple[tuple[str, ...], DataFrame]:
    """Return the classes and the exact ``count`` per ``class`` index and n-gram/context ``key``."""
    classes, texts = _index_classes(df, text_column, class_expr)

    def count_partition(batches):
        for batch in batches:
            for class_name in batch["class"].unique().to_pylist():
                class_texts = batch["text"].filter(pc.equal(batch["class"], class_name))
                for ngrams, ngram_counts in map(
                    _count_batch_ngrams, slices(class_texts)
                ):
                    class_ids = np.full(
                        len(ngrams), classes.index(class_name), np.int16
                    )
                    yield pa.record_batch(
                        [ngrams.view(np.int64), class_ids, ngram_counts], columns
                    )

    def expand_ngram_keys(batches):
        for batch in batches:
            for keys in np.concatenate(_keys(batch["key"].to_numpy().view(np.uint64))):
                yield pa.record_batch([keys, batch["class"], batch["count"]], columns)

    columns, counts = ["key", "class", "count"], texts
    for map_func in (count_partition, expand_ngram_keys):
        counts = counts.mapInArrow(map_func, "key bigint, class smallint, count bigint")
        counts = counts.groupBy("key", "class").agg(F.sum("count").alias("count"))
    return tuple(classes), counts


def get_required_ngram_keys(texts: pa.ChunkedArray) -> np.ndarray:
    """Return the distinct :func:`count_ngrams` keys needed to score one or more texts."""
    return np.unique(
        np.concatenate(
            [_keys(_count_batch_ngrams(batch)[0]).ravel() for batch in slices(texts)]
        )
    )


def _index_classes(
    df: DataFrame, text_column: str, class_expr: Column
) -> tuple[list[str], DataFrame]:
    configure_text_workers(df.sparkSession)
    texts = df.select(
        class_expr.alias("class"), sanitize_text(text_column).alias("text")
    ).dropna()
    classes = sorted(
        name for (name,) in texts.select("class").distinct().take(MAX_CLASSES + 1)
    )
    if len(classes) > MAX_CLASSES:
        raise ValueError(f"A character model takes at most {MAX_CLASSES} classes.")
    return classes, texts


def _count_batch_ngrams(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in the texts and their occurrence counts."""
    words = Words.split(texts)
    ngrams, word_indices = _extract_ngrams(words.distinct)
    unique_ngrams, inverse = _dictionary_encode(ngrams)
    return unique_ngrams, np.bincount(
        inverse, np.bincount(words.index)[word_indices]
    ).astype(np.int64)


def _count(texts: pa.Array, num_buckets: int) -> np.ndarray:
    counts = np.zeros(num_buckets, np.int64)
    for ngrams, ngram_counts in map(_count_batch_ngrams, slices(texts)):
        for buckets in _hash_bucket_indices(ngrams, num_buckets).reshape(
            4 * NGRAM_ORDER, len(ngrams)
        ):
            np.add.at(counts, buckets, ngram_counts)
    return counts
