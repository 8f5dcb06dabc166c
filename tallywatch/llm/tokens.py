"""Token ids by a vocabulary file of the ``tokenizers`` library."""

import os
import re
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallywatch.llm.words import WordCache, Words, is_ascii_whitespace, unpack

ID_BYTES = 4


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary in a folder, by default the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(folder, name)


class TokenEncoder:
    """Encodes texts without adding special tokens. Executors need not see the file."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and the offsets that bound each text in them."""
        if self._merges_within_words:
            words = Words.cut(texts, _find_word_boundaries(unpack(texts)[0]))
            encoded = words.replaced(self._cache(words.distinct))
        else:
            encoded = pa.array(self._encode_each(texts.to_pylist()), pa.large_binary())
        data, offsets = unpack(encoded)
        return data.view(np.uint32), offsets // ID_BYTES

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merges_within_words(self) -> bool:
        """Whether a word with the white space before it has the same ids wherever it stands."""
        splitter = self._tokenizer.pre_tokenizer
        added = self._tokenizer.get_added_tokens_decoder().values()
        return (
            self._tokenizer.normalizer is None
            and isinstance(splitter, ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
            and not any(
                token.rstrip or re.search(r"\s", token.content) for token in added
            )
        )

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_each)

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        return [
            array("I", encoding.ids).tobytes()
            for first in range(0, len(texts), 1000)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[first : first + 1000], add_special_tokens=False
            )
        ]


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Where white space follows a character that is certainly none, not even outside ASCII."""
    last = np.roll(data, 1)
    before_last = np.roll(data, 2)
    # No white space lies from U+00C0 to U+07FF, whose two bytes start with C3 to DF.
    solid = ((last > 0x20) & (last < 0x7F)) | (
        (before_last >= 0xC3) & (before_last <= 0xDF)
    )
    return is_ascii_whitespace(data) & solid
