"""Vectorised word-level operations on Arrow string arrays.

Most words in a corpus repeat, so the text operators process each distinct word in a slice once
and map the results back to its occurrences with array operations.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 3 << 20


def slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[pa.LargeStringArray]:
    """Yield slices of a few megabytes without splitting any text. Nulls become empty strings."""
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        chunk = chunk.cast(pa.large_string()).fill_null("")
        slice_ids = unpack(chunk)[1][:-1] // SLICE_BYTES
        for start, end in pairwise(
            [*np.unique(slice_ids, return_index=True)[1], len(chunk)]
        ):
            yield chunk[start:end]


def unpack(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a large string or large binary array."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack(
    data: np.ndarray | bytes, offsets: np.ndarray, kind=pa.large_string()
) -> pa.Array:
    """Build an Arrow array from a data buffer and offsets. Inverse of :func:`unpack`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_code_points(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points and the offsets delimiting each text."""
    code_points = np.frombuffer(
        str(unpack(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    return code_points, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


def from_code_points(
    code_points: np.ndarray, offsets: np.ndarray
) -> pa.LargeStringArray:
    """Build a string array from code points and offsets. Inverse of :func:`to_code_points`."""
    data = np.frombuffer(str(code_points.astype("<u4"), "utf-32-le").encode(), np.uint8)
    return pack(
        data, np.append(np.flatnonzero(is_utf8_start_byte(data)), len(data))[offsets]
    )


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return (data & 0xC0) != 0x80


def is_ascii_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes or code points that are ASCII whitespace."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def hashes(words: pa.LargeStringArray) -> np.ndarray:
    """Compute a 64-bit hash of each word."""
    values = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom bijection on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``t`` is ``distinct[index[offsets[t]:offsets[t + 1]]]``."""

    distinct: pa.LargeStringArray
    index: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.LargeStringArray) -> "Words":
        """Split texts on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
        words = word_lists.flatten()
        offsets = word_lists.offsets.to_numpy().astype(np.int64)
        # Splitting a blank text produces one empty word, which must be filtered out.
        is_word = pc.binary_length(words).to_numpy() > 0
        if not is_word.all():
            words = words.filter(is_word)
            offsets = lengths_to_offsets(is_word)[offsets]
        return cls._of(words, offsets)

    @classmethod
    def cut(cls, texts: pa.LargeStringArray, before: np.ndarray) -> "Words":
        """Split texts before each byte marked in the ``before`` mask, preserving all bytes."""
        data, text_offsets = unpack(texts)
        before = np.append(before, True)
        before[text_offsets] = True
        word_offsets = np.flatnonzero(before)
        return cls._of(
            pack(data, word_offsets), word_offsets.searchsorted(text_offsets)
        )

    @classmethod
    def _of(cls, words: pa.LargeStringArray, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def replaced(self, replacements: pa.Array) -> pa.Array:
        """Rebuild each text by concatenating the string or binary replacements of its words."""
        data, word_offsets = unpack(replacements.take(self.index))
        return pack(data, word_offsets[self.offsets], replacements.type)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, given per distinct word, over the words of each text."""
        return np.bincount(
            offsets_to_parent_indices(self.offsets),
            values[self.index],
            len(self.offsets) - 1,
        )


class WordCache:
    """Caches the results of an expensive conversion for up to ``capacity`` short words.

    Entries are never evicted, since frequent words tend to appear early.
    """

    _LONGEST_WORD = 32

    def __init__(
        self, convert: Callable[[list[str]], list[bytes]], capacity: int = 340_000
    ):
        self._convert, self._capacity = convert, capacity
        self._known: dict[str, bytes] = {}

    def __call__(self, words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        words = words.to_numpy(zero_copy_only=False)
        results = pa.array(
            map(self._known.get, words), pa.large_binary(), size=len(words)
        )
        is_cache_miss = results.is_null()
        uncached_words = words[is_cache_miss.to_numpy(zero_copy_only=False)].tolist()
        converted = self._convert(uncached_words)
        cacheable = (
            pair
            for pair in zip(uncached_words, converted)
            if len(pair[0]) <= self._LONGEST_WORD
        )
        self._known.update(islice(cacheable, self._capacity - len(self._known)))
        return pc.replace_with_mask(
            results, is_cache_miss, pa.array(converted, pa.large_binary())
        )
