"""A quality classifier: pooled word vectors, a two-layer network, and calibrated probabilities."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallywatch.llm.distribute import map_texts
from tallywatch.llm.examples import (
    optimize_with_adam,
    sample_labelled_documents,
    sigmoid,
)
from tallywatch.llm.word_vectors import DIMENSIONS, POOLED_WIDTH, WordVectors

_HIDDEN_UNITS = 32
_STEPS, _BATCH_ROWS, _RATE = 3000, 256, 0.01
# Clipping bound in standard deviations, so an outlier text length cannot dominate other features.
_INPUT_RANGE = 5.0
# L2 regularisation strength, expressed as an equivalent number of training examples.
_WEIGHT_PRIOR = 0.5
# Hold out every fifth example for calibration and train the network on the rest.
_CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class Network:
    """A feed-forward network with standardised inputs, one ReLU hidden layer and one output."""

    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "Network":
        """Train on mini-batches to minimise log loss, using a fixed random seed."""
        rng = np.random.default_rng(0)
        num_features = features.shape[1]
        params = [
            rng.normal(0, num_features**-0.5, (num_features, _HIDDEN_UNITS)),
            np.zeros(_HIDDEN_UNITS),
            np.zeros(_HIDDEN_UNITS),
            np.zeros(1),
        ]
        if not len(labels):
            return cls(np.zeros(num_features), np.ones(num_features), params)
        scale = features.std(axis=0, dtype=np.float64) + 1e-3
        # Each mean vector is one logical feature; downweight its dimensions so they don't dominate.
        scale[: 2 * DIMENSIONS] *= DIMENSIONS**0.25
        network = cls(features.mean(axis=0, dtype=np.float64), scale, params)
        weight_decay = _WEIGHT_PRIOR / len(labels)

        def compute_gradients():
            batch_idx = rng.integers(len(labels), size=_BATCH_ROWS)
            inputs, hidden, logits = network._forward(features[batch_idx])
            error = (sigmoid(logits) - labels[batch_idx]) / _BATCH_ROWS
            hidden_error = np.outer(error, params[2]) * (hidden > 0)
            grads = (
                inputs.T @ hidden_error,
                hidden_error.sum(axis=0),
                error @ hidden,
                error.sum(),
            )
            return [grad + weight_decay * param for grad, param in zip(grads, params)]

        optimize_with_adam(params, compute_gradients, _STEPS, _RATE)
        return network

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated log odds for each row."""
        return self._forward(features)[-1]

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, weights, bias = self.layers
        inputs = np.clip(
            (features - self.centre) / self.spread, -_INPUT_RANGE, _INPUT_RANGE
        )
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return inputs, hidden, hidden @ weights + bias


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the logit scaling temperature that minimises log loss (Guo et al., ICML 2017).

    Labels are smoothed with Platt's rule to avoid overconfidence on a small, perfectly classified
    calibration set.
    """
    positives = labels.sum()
    negatives = (1 - labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        return (
            np.sum(np.logaddexp(0, scaled) - targets * scaled)
            + 0.1 * np.log(temperature) ** 2
        )

    return float(min(np.geomspace(1 / 16, 16, 161), key=loss))


@dataclass(frozen=True)
class QualityModel:
    """A binary text quality classifier trained on labelled examples."""

    words: WordVectors
    network: Network
    temperature: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        id_column: str = "doc_id",
        text_column: str = "text",
        max_examples: int = 50_000,
    ) -> "QualityModel":
        """Fit word vectors on all documents and train the network on a labelled sample.

        At most ``max_examples`` are collected to the driver, at about 0.5 KB each. With no
        examples, the model scores every text 0.5.
        """
        words = WordVectors.fit(documents, text_column)
        sample = sample_labelled_documents(
            documents, labels, label_column, max_examples, id_column, text_column
        )
        pooled = map_texts(
            sample.sparkSession,
            partial(_serialize_pooled_features, words),
            "binary",
            "text",
        )
        examples = (
            sample.select("draw", "label", pooled.alias("pooled"))
            .toArrow()
            .sort_by("draw")
        )
        features = np.frombuffer(b"".join(examples["pooled"].to_pylist()), np.float32)
        features = features.reshape(-1, POOLED_WIDTH)
        targets = examples["label"].to_numpy()

        is_holdout = np.arange(1, len(targets) + 1) % _CALIBRATION_STRIDE == 0
        network = Network.fit(features[~is_holdout], targets[~is_holdout])
        return cls(
            words,
            network,
            fit_temperature(network.logits(features[is_holdout]), targets[is_holdout]),
        )

    def probabilities(self, texts: pa.LargeStringArray) -> pa.DoubleArray:
        """Return the calibrated probability that each text is high quality."""
        return pa.array(
            sigmoid(self.network.logits(self.words.pool(texts)) / self.temperature)
        )


def _serialize_pooled_features(
    words: WordVectors, texts: pa.LargeStringArray
) -> pa.BinaryArray:
    return pa.array([row.tobytes() for row in words.pool(texts)], pa.binary())


def score_quality(
    documents: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``quality``, the probability that the full text is high quality.

    The score depends only on the text, so duplicates get the same score. Null text is treated as
    empty, and all texts without words share one score between 0 and 1. No shuffle is required.
    """
    score = map_texts(
        documents.sparkSession, model.probabilities, "double", text_column
    )
    return documents.withColumn("quality", score)
