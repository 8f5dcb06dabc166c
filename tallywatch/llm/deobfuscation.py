"""Restore obfuscated words such as ``1d10t``, ``i d i o t`` and ``idiiiot``.

The input is modeled as plain text passed through a noisy channel. Each character has a few
candidate readings: keep it, substitute a lookalike letter, or delete it if it is a separator or a
repeat. The candidates form a lattice, and Viterbi decoding finds the most likely path under the
channel model combined with a character language model. Decoding is vectorized across words.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.characters import (
    BOUNDARY_SYMBOL,
    NGRAM_ORDER,
    SYMBOL_BITS,
    CharacterModel,
    to_symbols,
)
from tallywatch.llm.distribute import map_texts
from tallywatch.llm.words import (
    Words,
    to_code_points,
    from_code_points,
    is_ascii_whitespace,
    lengths_to_offsets,
    offsets_to_parent_indices,
    is_utf8_start_byte,
    unpack,
)

# Leetspeak characters and Cyrillic homoglyphs, mapped to the letters they can represent.
_LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
    "а": "a",
    "е": "e",
    "і": "i",
    "о": "o",
    "р": "p",
    "с": "c",
    "у": "y",
    "х": "x",
}
# Separators inserted between the letters of a word. The last five are invisible.
_SEPARATOR_CHARS = " *,-./_~·\u00ad\u200b\u200c\u200d\u2060"

# Candidate readings per character: unchanged, deleted, and up to five lookalike substitutions.
_ITSELF, _NOTHING, _READINGS = 0, 1, 7

# Channel costs, in nats. A character that is out of place in plain text is cheap to correct and
# expensive to keep. For any other character, only a correction has a cost.
_LIKELY_OBFUSCATION_COST = 1.0
_UNLIKELY_OBFUSCATION_COST = 6.0
_MISPLACED_CHAR_COST = 7.0

# Maximum characters per lattice; longer words are split across several lattices.
_MAX_LATTICE_LENGTH = 64
# A state's lattice id and context are packed into one 64-bit key.
_CONTEXT_BITS = SYMBOL_BITS * (NGRAM_ORDER - 1)
_LATTICE_BATCH_SIZE = 1 << 14


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of candidate symbols and separator flags, indexed by code point."""
    candidates = np.zeros((1 << SYMBOL_BITS, _READINGS), np.uint16)
    candidates[:, _ITSELF] = to_symbols(np.arange(len(candidates)))
    for char, letters in _LOOKALIKES.items():
        candidates[ord(char), _NOTHING + 1 : _NOTHING + 1 + len(letters)] = list(
            map(ord, letters)
        )
    return candidates, np.isin(
        np.arange(len(candidates)), list(map(ord, _SEPARATOR_CHARS))
    )


@dataclass(frozen=True)
class Deobfuscator:
    """Restores obfuscated words using a character language model fitted on the corpus."""

    characters: CharacterModel

    @classmethod
    def fit(cls, documents: DataFrame, text_column: str = "text") -> "Deobfuscator":
        """Fit a single-class character language model on all documents."""
        return cls(
            CharacterModel.fit(documents, text_column, F.lit("all"), cells=1 << 20)
        )

    def restore(self, texts: pa.LargeStringArray) -> pa.LargeStringArray:
        """Return the most likely plain texts. This is a no-op if the training corpus was empty."""
        if not self.characters.classes:
            return texts
        words = Words.cut(texts, _find_word_boundaries(unpack(texts)[0]))
        is_ambiguous = pa.array(_NoisyChannelModel(words.distinct).words_in_doubt())
        channel = _NoisyChannelModel(words.distinct.filter(is_ambiguous))

        pos_in_word = np.arange(len(channel.points)) - channel.offsets[channel.word]
        offsets = np.append(
            np.flatnonzero(pos_in_word % _MAX_LATTICE_LENGTH == 0), len(pos_in_word)
        )
        best_path = np.zeros(len(pos_in_word), np.int8)
        for batch_start in range(0, len(offsets) - 1, _LATTICE_BATCH_SIZE):
            batch_offsets = offsets[batch_start : batch_start + _LATTICE_BATCH_SIZE + 1]
            span = slice(batch_offsets[0], batch_offsets[-1])
            best_path[span] = self._viterbi(
                *channel.arcs(span), batch_offsets - batch_offsets[0]
            )
        return words.replaced(
            pc.replace_with_mask(words.distinct, is_ambiguous, channel.read(best_path))
        )

    def _viterbi(
        self, symbols: np.ndarray, costs: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return each character's candidate index on the best path through its lattice.

        A state consists of a lattice id and the last three decoded symbols. A trailing boundary
        symbol merges all paths of a lattice into a single final state.
        """
        final_costs = np.where(np.arange(_READINGS) == _ITSELF, 0, np.inf)
        symbols = np.insert(symbols, offsets[1:], BOUNDARY_SYMBOL, axis=0)
        costs = np.insert(costs, offsets[1:], final_costs, axis=0)
        offsets = offsets + np.arange(len(offsets))
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        is_allowed = np.isfinite(costs)

        lattice_ids = np.arange(len(starts))
        context = np.zeros(len(starts), np.uint64)
        score = np.zeros(len(starts))
        backpointers = []
        for step in range(lengths.max()):
            active = np.flatnonzero(lengths[lattice_ids] > step)
            prev_state, candidate = np.nonzero(
                is_allowed[starts[lattice_ids[active]] + step]
            )
            prev_state = active[prev_state]
            lattice_ids = lattice_ids[prev_state]
            context = context[prev_state]
            position = starts[lattice_ids] + step
            symbol = symbols[position, candidate]
            is_deleted = candidate == _NOTHING
            ngram = context << SYMBOL_BITS | symbol
            # A repeated boundary symbol does not start a new word, so it is not scored.
            log_prob = np.where(
                is_deleted | (ngram == 0),
                0,
                self.characters.log_probabilities(ngram)[0],
            )
            score = score[prev_state] + log_prob - costs[position, candidate]
            next_context = np.where(
                symbol == BOUNDARY_SYMBOL,
                0,
                ngram & np.uint64((1 << _CONTEXT_BITS) - 1),
            )
            context = np.where(is_deleted, context, next_context)
            best = _argmax_by_key(
                lattice_ids.astype(np.uint64) << _CONTEXT_BITS | context, score
            )
            lattice_ids = lattice_ids[best]
            context = context[best]
            score = score[best]
            backpointers.append((lattice_ids, prev_state[best], candidate[best]))

        best_path = np.zeros(len(symbols), np.int8)
        path_states = np.zeros(0, np.int64)
        for step, (lattice_ids, prev_state, candidate) in reversed(
            list(enumerate(backpointers))
        ):
            path_states = np.append(
                path_states, np.flatnonzero(lengths[lattice_ids] == step + 1)
            )
            best_path[starts[lattice_ids[path_states]] + step] = candidate[path_states]
            path_states = prev_state[path_states]
        return np.delete(best_path, offsets[1:] - 1)


def deobfuscate_text(
    documents: DataFrame, model: Deobfuscator, text_column: str = "text"
) -> DataFrame:
    """Add or overwrite the ``restored`` column with deobfuscated text. Null text becomes empty."""
    restored = map_texts(documents.sparkSession, model.restore, "string", text_column)
    return documents.withColumn("restored", restored)


def _argmax_by_key(keys: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return the index of the highest score for each key, breaking ties by first occurrence."""
    order = np.argsort(keys, kind="stable")
    keys, scores = keys[order], scores[order]
    is_new_key = np.append(True, keys[1:] != keys[:-1])
    max_scores = np.maximum.reduceat(scores, np.flatnonzero(is_new_key))[
        np.cumsum(is_new_key) - 1
    ]
    max_indices = np.flatnonzero(scores == max_scores)
    return order[
        max_indices[np.append(True, keys[max_indices[1:]] != keys[max_indices[:-1]])]
    ]


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a byte mask marking the start of the whitespace before each word.

    A run of three or more space-separated single characters is treated as one word.
    """
    is_start_byte = is_utf8_start_byte(data)
    start_bytes = np.pad(data[is_start_byte], 4, constant_values=0x20)
    is_whitespace = is_ascii_whitespace(start_bytes)
    is_word_char = (
        ((start_bytes | 0x20) - ord("a") < 26)
        | (start_bytes - ord("0") < 10)
        | (start_bytes > 127)
    )
    is_isolated = ~(is_whitespace[1:-1] | is_word_char[:-2] | is_word_char[2:])
    between_isolated = (start_bytes[2:-2] == 0x20) & is_isolated[:-2] & is_isolated[2:]
    is_intraword_space = between_isolated[2:-2] & (
        between_isolated[:-4] | between_isolated[4:]
    )
    is_boundary = np.zeros(len(data), bool)
    is_boundary[is_start_byte] = (
        is_whitespace[4:-4] & ~is_whitespace[3:-5] & ~is_intraword_space
    )
    return is_boundary


class _NoisyChannelModel:
    """Candidate readings and their channel costs for each character in a batch of words."""

    def __init__(self, words: pa.LargeStringArray):
        self.points, self.offsets = to_code_points(words)
        self.word = offsets_to_parent_indices(self.offsets)
        candidates, is_separator = _tables()
        symbols = to_symbols(self.points)
        self._is_letter = symbols != BOUNDARY_SYMBOL
        # Only substitute in words that contain a letter, so numbers and symbol runs are preserved.
        is_lookalike = (candidates[:, _NOTHING + 1] > 0).take(self.points, mode="clip")
        self._resembles = is_lookalike & self._any(self._is_letter)[self.word]
        is_letter_like = self._is_letter | (
            self._resembles & ~np.isin(self.points, list(b"!(*+|"))
        )

        letter_cumsum = lengths_to_offsets(is_letter_like)
        self._legible_before = (
            letter_cumsum[:-1] - letter_cumsum[self.offsets[:-1]][self.word]
        )
        self._precedes = letter_cumsum[self.offsets[1:]][self.word] > letter_cumsum[1:]
        self._inside = ~self._is_letter & (self._legible_before > 0) & self._precedes
        # Asterisks around a word are emphasis markup. Only those inside it can mask a letter.
        self._resembles &= self._inside | (self.points != ord("*"))
        self._pads = self._inside & is_separator.take(self.points, mode="clip")

        lowercased = np.where(self._is_letter, symbols, self.points)
        self._repeats = (self._is_letter | self._resembles) & (
            lowercased == np.roll(lowercased, 1)
        )
        self._repeats[self.offsets[:-1]] = False
        self._stretches = self._repeats & (
            np.roll(self._repeats, 1) | np.roll(self._repeats, -1)
        )

    def _any(self, mask: np.ndarray) -> np.ndarray:
        return np.logical_or.reduceat(mask, self.offsets[:-1])

    def words_in_doubt(self) -> np.ndarray:
        """Return a mask of the ambiguous words, whose lattices have more than one path."""
        return self._any(self._resembles | self._pads | self._repeats)

    def arcs(self, span: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate symbols and costs for ``span``; invalid ones have infinite cost."""
        code_points = self.points[span]
        is_interior = self._inside[span]
        is_repeat = self._repeats[span]
        symbols = _tables()[0].take(code_points, axis=0, mode="clip")
        is_punctuation = ~is_interior & np.where(
            self._precedes[span],
            code_points == ord("("),
            np.isin(code_points, list(b"!+|")),
        )
        is_misplaced = self._resembles[span] & ~self._is_letter[span] & ~is_punctuation
        padded = np.pad(code_points, 2)
        is_alternating = (code_points == padded[:-4]) | (code_points == padded[4:])
        is_letter_spacing = self._pads[span] & (is_alternating | (code_points > 127))

        substitution_cost = np.where(
            is_misplaced, _LIKELY_OBFUSCATION_COST, _UNLIKELY_OBFUSCATION_COST
        )
        costs = np.where(
            (symbols > 0) & self._resembles[span, None],
            substitution_cost[:, None],
            np.inf,
        )
        costs[:, _ITSELF] = (
            (is_misplaced & ~is_repeat) | is_letter_spacing
        ) * _MISPLACED_CHAR_COST
        # A one-letter word may directly precede a spaced-out word, as in "a l o s e r".
        costs[
            is_letter_spacing
            & (code_points == 0x20)
            & (self._legible_before[span] == 1),
            _ITSELF,
        ] /= 2
        costs[:, _NOTHING] = np.select(
            [self._stretches[span] | is_letter_spacing, self._pads[span] | is_repeat],
            [_LIKELY_OBFUSCATION_COST, _UNLIKELY_OBFUSCATION_COST],
            np.inf,
        )
        return symbols, costs

    def read(self, path: np.ndarray) -> pa.LargeStringArray:
        """Reconstruct the words from the candidate that ``path`` selects for each character."""
        code_points = self.points.copy()
        is_substituted = path > _NOTHING
        keep_mask = path != _NOTHING
        code_points[is_substituted] = _tables()[0][
            code_points[is_substituted], path[is_substituted]
        ]
        return from_code_points(
            code_points[keep_mask], lengths_to_offsets(keep_mask)[self.offsets]
        )
