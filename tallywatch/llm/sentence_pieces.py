"""SentencePiece encoding and decoding using Viterbi search over an Aho-Corasick automaton.

The automaton scans each text once. At each position, its output links enumerate the pieces that
end there, and each match is used to update that position's best score.

For a unigram model, an arc's score is its piece's log probability. A BPE model uses merge ranks
instead. Its segmentation is the only one in which no two adjacent pieces would merge differently
in isolation, so an arc scores 0 if it is compatible with the previous piece and is disallowed
otherwise. In both cases, the ids match those the model was trained to produce.
"""

import math
from array import array
from collections import deque
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import pairwise
from os.path import commonprefix
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tallywatch.llm.distribute import map_texts
from tallywatch.llm.tokens import ID_BYTES
from tallywatch.llm.words import (
    WordCache,
    Words,
    lengths_to_offsets,
    is_utf8_start_byte,
    unpack,
)
from tallywatch.shipping import ship_package

_SPACE_MARK = "▁"
# Score penalty for an unknown character, relative to the rarest piece of a unigram model.
_UNKNOWN_PENALTY = 10.0
_DECODE_BATCH_SIZE = 1000


class PieceModel:
    """A unigram or BPE SentencePiece model. Executors do not need access to the model file.

    The ``sentencepiece`` library is only used to parse the model and normalise text.
    """

    def __init__(self, path: str):
        self._serialized = Path(path).read_bytes()
        model = ModelProto.FromString(self._serialized)
        piece_type = ModelProto.SentencePiece
        trainer_spec = model.trainer_spec
        pieces = list(enumerate(model.pieces))
        if (
            trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
            or trainer_spec.treat_whitespace_as_suffix
            or any(
                piece.type in (piece_type.USER_DEFINED, piece_type.UNUSED)
                for _, piece in pieces
            )
        ):
            raise ValueError(f"{path} is not a plain unigram or BPE model.")
        self._by_merges = trainer_spec.model_type == TrainerSpec.BPE
        self._adds_space = model.normalizer_spec.add_dummy_prefix
        self._unknown_id = trainer_spec.unk_id
        self._byte_ids = {
            int(p.piece[1:-1], 16): i for i, p in pieces if p.type == piece_type.BYTE
        }
        self._ids = {
            p.piece.replace(_SPACE_MARK, " "): i
            for i, p in pieces
            if p.type == piece_type.NORMAL
        }
        self._scores = {text: model.pieces[i].score for text, i in self._ids.items()}
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        surfaces = (
            {i: text.encode() for text, i in self._ids.items()}
            | {i: bytes([value]) for value, i in self._byte_ids.items()}
            | {self._unknown_id: trainer_spec.unk_surface.encode()}
        )
        self._surfaces = pa.array(
            [surfaces.get(i, b"") for i, _ in pieces], pa.large_binary()
        )

    def encode(self, texts: pa.LargeStringArray) -> pa.ListArray:
        """Encode each text as a list of piece ids."""
        normalized = (self._normalizer.normalize(text) for text in texts.to_pylist())
        texts = pa.array(
            [text.replace(_SPACE_MARK, " ") for text in normalized], pa.large_string()
        )
        data = unpack(texts)[0]
        words = Words.cut(texts, self._borders[np.roll(data, 1), data])
        ids, offsets = unpack(words.replaced(self._cache(words.distinct)))
        return pa.ListArray.from_arrays(
            (offsets // ID_BYTES).astype(np.int32), ids.view(np.int32)
        )

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of piece ids to bytes."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        texts = Words(self._surfaces, ids, offsets).replaced(self._surfaces)
        if self._adds_space:
            texts = pc.if_else(
                pc.starts_with(texts, " "), pc.binary_slice(texts, 1, 2**31), texts
            )
        return texts.cast(pa.binary())

    def round_trip(self, texts: pa.LargeStringArray) -> pa.StructArray:
        """Return each text's piece ids and whether they decode back to the exact input."""
        ids = self.encode(texts)
        is_exact = pc.equal(self.decode(ids), texts.cast(pa.large_binary()))
        return pa.StructArray.from_arrays([ids, is_exact], ["ids", "is_exact"])

    def segment(self, texts: Iterable[str]) -> Iterator[list[str]]:
        """Yield the best segmentation of each normalised text.

        A character not covered by any piece becomes its own segment. The search state is reused
        for the prefix shared with the previous text, so sorted input is fastest.
        """
        states = [0]
        best_scores = [0.0]
        last_pieces = [""]
        prev_text = ""
        for text in texts:
            prefix_len = len(commonprefix((text, prev_text)))
            prev_text = text
            del (
                states[prefix_len + 1 :],
                best_scores[prefix_len + 1 :],
                last_pieces[prefix_len + 1 :],
            )
            self._advance(text[prefix_len:], states, best_scores, last_pieces)
            pieces, end = [], len(text)
            while end:
                pieces.append(last_pieces[end])
                end -= len(last_pieces[end])
            yield pieces[::-1]

    def _advance(
        self,
        text: str,
        states: list[int],
        best_scores: list[float],
        last_pieces: list[str],
    ) -> None:
        """Run the forward pass, appending each position's state, best score and last piece."""
        transitions, failure_links, state_pieces, output_links = self._automaton
        arc_score = self._arc_score
        piece_scores = self._scores
        state = states[-1]
        for character in text:
            while state and character not in transitions[state]:
                state = failure_links[state]
            state = transitions[state].get(character, 0)

            best_score, best_piece = -math.inf, character
            match = output_links[state]
            # Scores never exceed 0, so stop searching this position once an arc reaches 0.
            while match and best_score < 0:
                piece = state_pieces[match]
                start = -len(piece)
                if (
                    score := best_scores[start] + arc_score(last_pieces[start], piece)
                ) > best_score:
                    best_score, best_piece = score, piece
                match = output_links[failure_links[match]]
            if character not in piece_scores:
                if (
                    score := best_scores[-1] + arc_score(last_pieces[-1], character)
                ) > best_score:
                    best_score, best_piece = score, character
            states.append(state)
            best_scores.append(best_score)
            last_pieces.append(best_piece)

    @cached_property
    def _borders(self) -> np.ndarray:
        """Mask of byte pairs that no piece spans, where each side can be segmented separately."""
        can_split_before = is_utf8_start_byte(np.arange(256))
        if not self._byte_ids:
            # Consecutive unknown characters map to a single id, so they must not be split.
            can_split_before &= [
                byte < 0x80 and chr(byte) in self._ids for byte in range(256)
            ]
        is_boundary = np.tile(can_split_before, (256, 1))
        for pair in {pair for piece in self._ids for pair in pairwise(piece.encode())}:
            is_boundary[pair] = False
        return is_boundary

    @cached_property
    def _normalizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialized)

    @cached_property
    def _automaton(self):
        return build_automaton(self._ids)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    @cached_property
    def _arc_score(self):
        if self._by_merges:
            return lru_cache(maxsize=1 << 18)(self._merge_score)
        return lambda prev_piece, piece: self._scores.get(piece, self._unknown_score)

    def _merge_score(self, prev_piece: str, piece: str) -> float:
        """Return 0 if BPE splits the concatenated pieces into the same two pieces, else -inf."""
        parts = list(prev_piece + piece)
        boundary = len(prev_piece)
        get_score = self._scores.get
        merge_scores = [
            get_score(left + right, -math.inf) for left, right in pairwise(parts)
        ]
        while merge_scores and (best_score := max(merge_scores)) > -math.inf:
            merge_index = merge_scores.index(best_score)
            if merge_index == boundary - 1:
                return -math.inf
            boundary -= merge_index < boundary
            parts[merge_index] += parts.pop(merge_index + 1)
            del merge_scores[merge_index]
            for i in range(
                max(merge_index - 1, 0), min(merge_index + 1, len(merge_scores))
            ):
                merge_scores[i] = get_score(parts[i] + parts[i + 1], -math.inf)
        return 0.0 if parts[-1] == piece else -math.inf

    def _encode_words(self, words: list[str]) -> list[bytes]:
        order = sorted(range(len(words)), key=words.__getitem__)
        encoded = [b""] * len(words)
        for index, pieces in zip(order, self.segment(map(words.__getitem__, order))):
            encoded[index] = array("i", self._ids_of(pieces)).tobytes()
        return encoded

    def _ids_of(self, pieces: list[str]) -> Iterator[int]:
        follows_unknown = False
        for piece in pieces:
            if piece in self._ids:
                yield self._ids[piece]
            elif self._byte_ids:
                yield from map(self._byte_ids.get, piece.encode())
            elif not follows_unknown:
                yield self._unknown_id
            follows_unknown = piece not in self._ids


def build_automaton(
    pieces: Iterable[str],
) -> tuple[list[dict[str, int]], list[int], list[str], list[int]]:
    """Build an Aho-Corasick automaton for the pieces, as four lists indexed by state.

    The lists hold each state's transitions by character, its failure link (the state of its longest
    proper suffix), the piece it matches if any, and its output link (the longest suffix, including
    itself, that matches a piece). State 0 is the root; an output link of 0 means no match.
    """
    transitions, state_pieces = [{}], [""]
    for piece in pieces:
        state = 0
        for character in piece:
            state = transitions[state].setdefault(character, len(transitions))
            if state == len(transitions):
                transitions.append({})
                state_pieces.append("")
        state_pieces[state] = piece

    failure_links = [0] * len(transitions)
    output_links = [0] * len(transitions)
    queue = deque(transitions[0].values())
    while queue:
        state = queue.popleft()
        output_links[state] = (
            state if state_pieces[state] else output_links[failure_links[state]]
        )
        for character, next_state in transitions[state].items():
            suffix_state = failure_links[state]
            while suffix_state and character not in transitions[suffix_state]:
                suffix_state = failure_links[suffix_state]
            failure_links[next_state] = transitions[suffix_state].get(character, 0)
            queue.append(next_state)
    return transitions, failure_links, state_pieces, output_links


def encode_pieces(
    documents: DataFrame, model: PieceModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``piece_ids``, the encoding of the full text (empty for null or empty text).

    Out-of-vocabulary characters use byte fallback if the model has byte pieces, and the unknown id
    otherwise. Ties favour the longer final piece. Rows are encoded independently, with no shuffle.
    """
    ids = map_texts(documents.sparkSession, model.encode, "array<int>", text_column)
    return documents.withColumn("piece_ids", ids)


def encode_and_verify(
    documents: DataFrame, model: PieceModel, text_column: str = "text"
) -> DataFrame:
    """Like :func:`encode_pieces`, but also add or replace ``round_trip`` (true if lossless).

    Encoding and decoding run in one Python worker. Null text is treated as empty, so it passes.
    """
    schema = "ids array<int>, is_exact boolean"
    result = map_texts(documents.sparkSession, model.round_trip, schema, text_column)
    return documents.withColumns(
        {"piece_ids": result["ids"], "round_trip": result["is_exact"]}
    )


def decode_pieces(
    df: DataFrame, model: PieceModel, ids_column: str = "piece_ids"
) -> DataFrame:
    """Add or replace ``decoded``, the text decoded from the ids (empty for a null list).

    With byte fallback this recovers the normalised input, except that a literal ``▁`` becomes
    a space. Control ids are dropped, null and unknown ids decode to `` ⁇ ``, and invalid UTF-8
    bytes become the replacement character.
    """
    ship_package(df.sparkSession)
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                yield broadcast_model.value.decode(
                    batch.slice(start, _DECODE_BATCH_SIZE)
                )

    return df.withColumn(
        "decoded", F.make_valid_utf8(decode(ids_column).cast("string"))
    )
