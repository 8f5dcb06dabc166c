"""Tests for the corpus pipeline on a small corpus with synthetic toxic, duplicate and junk text."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallywatch.storage.folders import materialize
from tests.llm.corpora import generate_text
from tests.support import arrow_table, collect_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CLEAN_DOC_IDS = set(range(20, 200))


def collect_doc_ids(df) -> set:
    return {doc_id for (doc_id,) in collect_rows(df.select("doc_id"))}


def write_corpus(output_dir, rows, labels) -> str:
    pq.write_table(arrow_table(DOCUMENT_SCHEMA, rows), output_dir / "documents.parquet")
    pq.write_table(
        arrow_table("doc_id bigint, toxic int", labels), output_dir / "labels.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    rng = random.Random(0)
    languages = ["en", "de"] * 100
    texts = [
        generate_text(rng, 60, lang) + " idiot" * (n < 20)
        for n, lang in enumerate(languages)
    ]
    rows = [
        (n, text, languages[n], f"site{n % 3}", len(text))
        for n, text in enumerate(texts)
    ]
    edge_cases = {
        200: generate_text(rng, 60) + " 1d10t",
        201: None,
        202: "",
        203: "これは日本語です",
        204: texts[20],
        205: texts[21] + " und",
        206: generate_text(rng, 30_000) + "\n" + texts[22],
        None: generate_text(rng, 60),
    }
    rows += [(n, text, None, None, None) for n, text in edge_cases.items()] + [rows[30]]
    labels = [(n, int(n < 20)) for n in range(200)] + [(200, None)]
    return write_corpus(tmp_path_factory.mktemp("corpus"), rows, labels)


def test_each_stage_drops_expected_rows_and_preserves_extra_columns(spark, corpus_dir):
    colliding_cols = ["toxicity", "kept", "row", "document", "lines_removed", "piece"]
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    docs_df = docs_df.withColumns(dict.fromkeys(colliding_cols, F.lit("clash")))
    *cleaning_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        cleaning_stages, [{*range(20), 200}, {201, 202, 203}, {204}, {205}]
    ):
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, corpus_dir), "stage")
        assert docs_df.dtypes == input_df.dtypes
        assert collect_doc_ids(input_df) - collect_doc_ids(docs_df) == dropped_ids
    assert collect_rows(docs_df.select(colliding_cols).distinct()) == [
        ("clash",) * len(colliding_cols)
    ]
    assert docs_df.filter(
        "NOT n_chars <=> length(text) OR contains(text, '\n')"
    ).isEmpty()
    assert (
        pack_stage(spark, docs_df, corpus_dir).filter("piece = 0").count()
        == len(CLEAN_DOC_IDS) + 2
    )


def test_run_packs_cleaned_documents(spark, corpus_dir):
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    assert collect_doc_ids(packed_df) == CLEAN_DOC_IDS | {206, None}
    assert packed_df.filter(
        "length(tokens) <> 4 * length OR offset + length > 2048"
    ).isEmpty()


def test_empty_corpus(spark, tmp_path):
    assert (
        collect_rows(corpus_pipeline.run(spark, write_corpus(tmp_path, [], []))) == []
    )
