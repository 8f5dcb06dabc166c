"""Labelled example sampling and training helpers for the classifiers."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.distribute import sanitize_text


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_examples: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Sample up to ``max_examples`` documents as ``draw``, ``label`` (0 or 1) and ``text``.

    ``draw`` is a hash of the id. The smallest hashes are selected, so the sample is deterministic.
    Rows with a null id, label or text are excluded. For duplicate ids, the highest label and the
    first text in sort order are used. Identical texts are deduplicated, since every word of a
    repeated text would otherwise appear correlated with its label.
    """
    texts = documents.filter(F.col(text_column).isNotNull()).select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    sampled_labels = (
        labels.select(
            F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
        )
        .dropna()
        .groupBy("id")
        .agg((F.max("label") > 0).cast("int").alias("label"))
        .withColumn("draw", F.xxhash64("id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    return (
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy("draw", "label")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(F.min("draw").alias("draw"), F.max("label").alias("label"))
        .select("draw", "label", "text")
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def optimize_with_adam(
    parameters: list[np.ndarray],
    gradient_fn,
    steps: int,
    learning_rate: float,
    floor=None,
) -> None:
    """Update parameters in place with Adam (Kingma and Ba, 2015) and linear learning rate decay.

    ``gradient_fn()`` returns one array per parameter. ``floor`` is an optional lower bound on the
    first parameter.
    """
    first_moments, second_moments = (
        [np.zeros_like(p) for p in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for parameter, gradient, m, v in zip(
            parameters, gradient_fn(), first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-9)
        if floor is not None:
            np.maximum(parameters[0], floor, out=parameters[0])
