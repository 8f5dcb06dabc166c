"""Tests for the quality classifier and its word vectors."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallywatch.llm import word_vectors
from tallywatch.llm.examples import sample_labelled_documents, sigmoid
from tallywatch.llm.jobs import quality_scores
from tallywatch.llm.quality import QualityModel, fit_temperature, score_quality
from tallywatch.llm.word_vectors import DIMENSIONS, WordVectors
from tests.llm.corpora import DOCUMENT_SCHEMA, documents, generate_text
from tests.support import assert_same_rows, make_df, query, collect_rows

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_predicts_held_out_labels_with_calibrated_scores(spark, sample_dir):
    scores = quality_scores(spark, sample_dir).toPandas()
    held_out = scores[scores["held_out"]].merge(
        query(sample_dir, "FROM labels").to_pandas()
    )
    assert len(scores) == 1000 and held_out["quality"].nunique() == 2
    assert (held_out["predicted"] == held_out["quality"]).mean() >= 0.97
    assert ((held_out["score"] - held_out["quality"]) ** 2).mean() < 0.03


def test_words_with_same_context_have_similar_vectors(spark, monkeypatch):
    texts = [
        "a hungry cat sleeps",
        "a hungry dog sleeps",
        "seven green bottles fell",
        None,
    ] * 5
    vectors = WordVectors.fit(documents(spark, texts).repartition(3))
    assert (
        vectors.vectors == WordVectors.fit(documents(spark, texts).coalesce(1)).vectors
    ).all()
    query_texts = pa.array(["cat", "Dog!", "bottles", texts[2]], pa.large_string())
    pooled = vectors.pool(query_texts)
    cat, dog, bottles, _ = pooled[:, :DIMENSIONS]
    assert cat @ dog > cat @ bottles + 0.2
    monkeypatch.setattr(word_vectors, "_WORDS_AT_ONCE", 3)
    np.testing.assert_allclose(vectors.pool(query_texts), pooled, atol=1e-6)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_sampling_respects_size_limit_and_skips_nulls(spark):
    rows = [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (5, "d"), (None, "e")]
    docs_df = make_df(spark, DOCUMENT_SCHEMA, rows)
    labels_df = make_df(
        spark,
        LABEL_SCHEMA,
        [(1, 0), (1, 1), (2, 1), (3, None), (4, 0), (5, 0), (None, 1)],
    )
    sample_df = sample_labelled_documents(docs_df, labels_df, "quality", 9)
    assert_same_rows(sample_df.drop("draw"), [(1, "a"), (0, "d")])
    assert sample_labelled_documents(docs_df, labels_df, "quality", 1).count() <= 1


def test_edge_case_scores_depend_only_on_full_text(spark):
    rng = random.Random(0)
    texts = [
        generate_text(rng, 10 << n // 10).replace(" ", " " if n % 2 else "!!! ")
        for n in range(100)
    ]
    labels_df = make_df(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(100)])
    model = QualityModel.fit(documents(spark, texts), labels_df)

    junk_with_good_prefix = texts[99] + generate_text(rng, 200_000).replace(" ", "!!! ")
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, texts[1]),
        (4, texts[1]),
        (None, junk_with_good_prefix),
    ]
    edge_cases_df = make_df(spark, DOCUMENT_SCHEMA, rows).withColumn(
        "quality", F.lit("clash")
    )
    null, empty, blank, good, duplicate, junk = (
        row[2] for row in collect_rows(score_quality(edge_cases_df, model))
    )
    assert 0 <= null == empty == blank <= 1
    assert good == duplicate > 0.5 > junk


def test_empty_tables(spark):
    model = QualityModel.fit(documents(spark, []), make_df(spark, LABEL_SCHEMA, []))
    assert collect_rows(score_quality(documents(spark, []), model)) == []
    assert collect_rows(score_quality(documents(spark, ["word"]), model)) == [
        (0, "word", 0.5)
    ]
