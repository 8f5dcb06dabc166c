"""A toxicity classifier that is robust to obfuscated spellings.

Texts are first deobfuscated by noisy-channel decoding, then scored with logistic regression. The
features (``cues``) are words and word prefixes associated with toxic examples. Term frequencies
saturate, so each repetition of a feature contributes less than the previous one.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.characters import BOUNDARY_SYMBOL, to_symbols
from tallywatch.llm.deobfuscation import Deobfuscator, deobfuscate_text
from tallywatch.llm.distribute import map_texts
from tallywatch.llm.examples import (
    optimize_with_adam,
    sample_labelled_documents,
    sigmoid,
)
from tallywatch.llm.words import (
    Words,
    to_code_points,
    from_code_points,
    lengths_to_offsets,
    offsets_to_parent_indices,
    slices,
)
from tallywatch.storage.folders import Scratch

# Prefixes of these lengths act as stems for all longer words that share them, e.g. ``idiot-``.
_STEM_LENGTHS = (4, 5, 7)
# Minimum z-score: standard errors by which a feature's toxic count must exceed chance.
_MIN_SIGNIFICANCE = 4.0
# Upper bound on a repeated feature's contribution, as a multiple of a single occurrence.
_SATURATION = 3
# L1 and L2 regularisation strengths, relative to the log loss summed over examples.
_LASSO, _RIDGE = 0.1, 0.03
_STEPS, _RATE = 600, 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model whose log odds are ``bias`` plus the ``weights`` of the matched ``cues``."""

    deobfuscator: Deobfuscator
    cues: pa.LargeStringArray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_column: str = "toxic",
        id_column: str = "doc_id",
        text_column: str = "text",
        max_examples: int = 30_000,
        max_features: int = 5000,
    ) -> "ToxicityModel":
        """Fit the deobfuscator on all documents and the classifier on a labelled sample.

        Uses at most ``max_examples`` examples and ``max_features`` features. Feature counts, not
        texts, are collected to the driver. Without toxic examples, every score is below 0.5.
        """
        spark = documents.sparkSession
        deobfuscator = Deobfuscator.fit(documents, text_column)
        sample = sample_labelled_documents(
            documents, labels, label_column, max_examples, id_column, text_column
        )
        with Scratch(spark, "toxicity") as scratch:
            sample = scratch.keep(deobfuscate_text(sample, deobfuscator).drop("text"))
            features = _select_features(sample, max_features)
            counts_schema = "array<struct<cue: bigint, uses: bigint>>"
            feature_counts = map_texts(
                spark,
                partial(_extract_feature_counts, features),
                counts_schema,
                "restored",
            )
            examples = (
                sample.select("draw", "label", feature_counts.alias("cues"))
                .toArrow()
                .sort_by("draw")
            )
        feature_lists = examples["cues"].combine_chunks()
        feature_indices, counts = (
            field.to_numpy() for field in feature_lists.flatten().flatten()
        )
        weights, bias = _fit_weights(
            pc.list_parent_indices(feature_lists).to_numpy(),
            feature_indices,
            _saturate_term_frequency(counts),
            examples["label"].to_numpy(),
            len(features),
        )
        return cls(
            deobfuscator, features.filter(weights > 0), weights[weights > 0], bias
        )

    def probabilities(self, texts: pa.LargeStringArray) -> pa.DoubleArray:
        """Return the probability that each text is toxic."""
        text_indices, feature_indices, counts = _Terms(
            self.deobfuscator.restore(texts)
        ).find(self.cues)
        weighted_sums = np.bincount(
            text_indices,
            self.weights[feature_indices] * _saturate_term_frequency(counts),
            len(texts),
        )
        return pa.array(sigmoid(self.bias + weighted_sums))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``toxicity``, the probability that the text is toxic.

    The full text is scored, and clean text around an insult does not lower the score. The score
    depends only on the text, so duplicate rows get the same score. Null and empty texts get the
    minimum score, like any text with no matching features. No shuffle is required.
    """
    score = map_texts(
        documents.sparkSession, model.probabilities, "double", text_column
    )
    return documents.withColumn("toxicity", score)


class _Terms:
    """Lowercase words and word prefixes extracted from a batch of texts."""

    def __init__(self, texts: pa.LargeStringArray):
        code_points, offsets = to_code_points(texts)
        symbols = to_symbols(code_points)
        symbols[symbols == BOUNDARY_SYMBOL] = ord(" ")
        self._words = Words.split(from_code_points(symbols, offsets))
        distinct_words = self._words.distinct
        self._forms = [distinct_words]
        for length in _STEM_LENGTHS:
            stems = pc.utf8_replace_slice(
                distinct_words, length, np.iinfo(np.int32).max, "-"
            )
            self._forms.append(
                pc.if_else(
                    pc.greater(pc.utf8_length(distinct_words), length), stems, None
                )
            )

    def distinct(self) -> pa.LargeStringArray:
        return pa.concat_arrays(self._forms).drop_null().unique()

    def find(
        self, cues: pa.LargeStringArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text indices, feature indices and counts of all matches, sorted by text."""
        text_indices = offsets_to_parent_indices(self._words.offsets)
        pairs = []
        for form in self._forms:
            feature_indices = (
                pc.index_in(form, cues).fill_null(-1).to_numpy()[self._words.index]
            )
            pairs.append(
                text_indices[feature_indices >= 0] << 32
                | feature_indices[feature_indices >= 0]
            )
        pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _saturate_term_frequency(counts: np.ndarray) -> np.ndarray:
    return _SATURATION * counts / (counts + _SATURATION - 1)


def _extract_feature_counts(
    cues: pa.LargeStringArray, texts: pa.LargeStringArray
) -> pa.ListArray:
    text_indices, feature_indices, counts = _Terms(texts).find(cues)
    offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    feature_counts = pa.StructArray.from_arrays(
        [feature_indices, counts], ["cue", "uses"]
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), feature_counts)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch["label"].to_numpy()
        for texts in slices(batch["restored"]):
            terms = _Terms(texts)
            features = terms.distinct()
            text_indices, feature_indices, _ = terms.find(features)
            doc_counts = np.bincount(feature_indices), np.bincount(
                feature_indices, labels[text_indices]
            ).astype(np.int64)
            yield pa.record_batch(
                [features.cast(pa.string()), *doc_counts], ["cue", "texts", "toxic"]
            )
            labels = labels[len(texts) :]


def _select_features(sample: DataFrame, max_features: int) -> pa.LargeStringArray:
    """Select the terms most significantly associated with toxic examples."""
    num_examples, num_toxic = sample.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    base_rate = (num_toxic + 1) / (num_examples + 2)
    doc_count = F.sum("texts")
    excess_toxic = F.sum("toxic") - base_rate * F.sum("texts")
    features = (
        sample.mapInArrow(_count_terms, "cue string, texts bigint, toxic bigint")
        .groupBy("cue")
        .agg(
            (excess_toxic / F.sqrt(doc_count * base_rate * (1 - base_rate))).alias(
                "significance"
            ),
            (excess_toxic / (doc_count * (1 - base_rate))).alias("strength"),
        )
        # A feature's toxic rate must be at least halfway between the base rate and 1.
        .filter(
            (F.col("significance") >= _MIN_SIGNIFICANCE) & (F.col("strength") >= 0.5)
        )
        .orderBy(F.desc("significance"), "cue")
        .limit(max_features)
    )
    return pa.array([row.cue for row in features.collect()], pa.large_string())


def _fit_weights(
    text_indices: np.ndarray,
    feature_indices: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    num_features: int,
) -> tuple[np.ndarray, float]:
    """Fit an elastic-net logistic regression with non-negative feature weights."""
    # Add an empty text as one extra non-toxic example.
    labels = np.append(labels, 0)
    weights = np.zeros(num_features)
    bias = np.zeros(1)

    def compute_gradients():
        error = (
            sigmoid(
                bias
                + np.bincount(
                    text_indices, weights[feature_indices] * values, len(labels)
                )
            )
            - labels
        )
        loss_gradient = np.bincount(
            feature_indices, error[text_indices] * values, num_features
        )
        return loss_gradient + _LASSO + _RIDGE * weights, error.sum()

    optimize_with_adam([weights, bias], compute_gradients, _STEPS, _RATE, floor=0)
    return weights, float(bias[0])
