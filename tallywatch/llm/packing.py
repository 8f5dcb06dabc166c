"""Pack tokenised documents into training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", ICML 2024). Spark tokenises the documents and sorts the chunks by decreasing length.
Chunks of equal length are interchangeable, as are sequences with equal remaining capacity, so the
packing plan depends only on the histogram of chunk lengths. The driver computes the plan in bulk
from that histogram, and tasks then look up each chunk's slot. The result matches a single
best-fit-decreasing run over the whole corpus, so sharding costs no packing efficiency.
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.distribute import map_texts, add_global_index
from tallywatch.llm.tokens import ID_BYTES, TokenEncoder
from tallywatch.llm.words import lengths_to_offsets, offsets_to_parent_indices, pack
from tallywatch.storage.folders import Scratch, materialize


def chunk_documents(
    documents: DataFrame,
    encoder: TokenEncoder,
    capacity: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split into chunks of up to ``capacity`` tokens.

    Only a document's first chunk can be partial. Each row has the document id, the zero-based chunk
    index ``piece``, its ``start`` token offset in the document, its ``length``, and its ``tokens``
    as little-endian 32-bit integers. A null or empty text yields one chunk with only ``end_id``.
    Every input row is a document, even if its id is null or duplicated. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    chunks = map_texts(
        documents.sparkSession,
        partial(_chunk_texts, encoder, capacity, end_id),
        "array<struct<start: bigint, length: bigint, tokens: binary>>",
        text_column,
    )
    return documents.select(
        id_column, F.posexplode(chunks).alias("piece", "cut")
    ).select(id_column, "piece", "cut.*")


def pack_chunks(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add or replace each chunk's ``sequence_id`` and ``offset`` in that sequence, both zero-based.

    Raises ``ValueError`` unless every chunk has a ``length`` from 1 to ``capacity``. Chunks of
    equal length are assigned in input order. Empty input produces an empty result.
    """
    spark = chunks.sparkSession
    keyed_chunks = materialize(
        chunks.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("key")
        ),
        "pieces",
    )
    lengths = keyed_chunks.select("key", F.col("row.length").alias("length"))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(lengths.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces do not have a length from 1 to {capacity}."
        )
    plan = spark.sparkContext.broadcast(best_fit_decreasing(length_counts, capacity))

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def look_up_slots(positions: pa.Array) -> pa.Array:
        steps = plan.value
        positions = positions.to_numpy()
        step = steps[steps[:, 0].searchsorted(positions, "right") - 1]
        first_position, length, first_sequence, per_sequence, base_offset = step.T
        sequence_idx, slot_idx = np.divmod(positions - first_position, per_sequence)
        columns = [first_sequence + sequence_idx, base_offset + slot_idx * length]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    with Scratch(spark, "packing") as scratch:
        ordered = add_global_index(lengths, [F.desc("length"), "key"], scratch)
        slots = materialize(
            ordered.select("key", look_up_slots("place").alias("slot")), "slots"
        )
    row = F.col("row")
    for name in ("sequence_id", "offset"):
        row = row.withField(name, F.col("slot")[name])
    return keyed_chunks.join(slots, "key").select(row.alias("row")).select("row.*")


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``tokens`` and chunk ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "tokens")))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.tokens", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("tokens"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def best_fit_decreasing(length_counts: Mapping[int, int], capacity: int) -> np.ndarray:
    """Compute a best-fit decreasing packing plan from a histogram of chunk lengths.

    Each step is ``(first_position, length, first_sequence, per_sequence, base_offset)``. Starting
    at that position, chunks are assigned ``per_sequence`` at a time to consecutive sequences that
    already hold ``base_offset`` tokens. Each length splits at most two ranges of sequences, so the
    capacity bounds the number of steps.
    """
    bins = _OpenSequences(capacity)
    steps = []
    position = 0
    num_bins = 0
    for length, remaining in sorted(length_counts.items(), reverse=True):
        while remaining:
            if best_fit := bins.take_tightest(length):
                free_space, sequence_ids = best_fit
            else:
                free_space = capacity
                sequence_ids = range(
                    num_bins, num_bins - (-remaining // (capacity // length))
                )
                num_bins = sequence_ids.stop
            # Adding a chunk only reduces free space, so a sequence stays the best fit until no more fit.
            per_sequence = min(free_space // length, remaining)
            num_used = min(len(sequence_ids), remaining // per_sequence)
            steps.append(
                (
                    position,
                    length,
                    sequence_ids.start,
                    per_sequence,
                    capacity - free_space,
                )
            )
            bins.add(free_space - per_sequence * length, sequence_ids[:num_used])
            bins.add(free_space, sequence_ids[num_used:])
            position = position + num_used * per_sequence
            remaining = remaining - num_used * per_sequence
    return np.array(steps, np.int64).reshape(-1, 5)


class _OpenSequences:
    """Ranges of open sequence ids, indexed by free space in a segment tree.

    Leaf ``c`` holds ``c`` if some sequence has that much free space, and each internal node holds
    the maximum of its children. A best-fit lookup or an update traverses one root-to-leaf path.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._runs: list[list[range]] = [[] for _ in range(capacity + 1)]

    def add(self, free_space: int, sequence_ids: range) -> None:
        if free_space and sequence_ids:
            self._runs[free_space].append(sequence_ids)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fit ``(free_space, sequence_ids)`` for ``length``, or None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        free_space = node - self._leaves
        sequence_ids = self._runs[free_space].pop()
        self._update(free_space)
        return free_space, sequence_ids

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._runs[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def _chunk_texts(
    encoder: TokenEncoder, capacity: int, end_id: int, texts: pa.LargeStringArray
) -> pa.ListArray:
    token_ids, doc_offsets = encoder.encode(texts)
    token_ids = np.insert(token_ids, doc_offsets[1:], end_id).astype("<u4")
    doc_lengths = np.diff(doc_offsets) + 1
    chunk_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
    lengths = np.full(chunk_offsets[-1], capacity)
    lengths[chunk_offsets[:-1]] = (doc_lengths - 1) % capacity + 1
    token_offsets = lengths_to_offsets(lengths)
    starts = (
        token_offsets[:-1]
        - token_offsets[chunk_offsets[offsets_to_parent_indices(chunk_offsets)]]
    )
    tokens = pack(token_ids, token_offsets * ID_BYTES, pa.large_binary()).cast(
        pa.binary()
    )
    chunks = pa.StructArray.from_arrays(
        [starts, lengths, tokens], ["start", "length", "tokens"]
    )
    return pa.ListArray.from_arrays(chunk_offsets.astype(np.int32), chunks)
