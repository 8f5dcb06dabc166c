"""Tests that results are unchanged when shuffle output is lost during every materialization."""

import random

import numpy as np
import pytest

from tallywatch.llm.embedding_dedup import ProjectionSearch, embedding_classes
from tallywatch.llm.line_dedup import remove_repeated_runs
from tallywatch.llm.minhash import SimilarityConfig, cluster_near_duplicates
from tallywatch.llm.packing import pack_chunks
from tallywatch.storage import folders
from tests.llm.corpora import documents, generate_text
from tests.support import assert_same_rows, make_df, collect_rows


def across_a_shuffle_loss(rows):
    """Simulate executor loss: compute one partition, drop all shuffle output, then compute the rest."""
    spark, rdd = rows.sparkSession, rows.rdd
    spark_env, collected_rows = spark._jvm.org.apache.spark.SparkEnv.get(), []
    partition_ids = list(range(rdd.getNumPartitions()))
    for partition_batch in filter(None, (partition_ids[:1], partition_ids[1:])):
        collected_rows += spark.sparkContext.runJob(rdd, list, partition_batch)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    return make_df(
        spark,
        rows.schema.toDDL(),
        [row.asDict(recursive=True) for row in collected_rows],
    )


def line_runs(spark):
    rng = random.Random(0)
    lines = [generate_text(rng, 6) for _ in range(3)]
    texts = ["\n".join(rng.choices(lines, k=4)) for _ in range(40)]
    return remove_repeated_runs(documents(spark, texts))


def text_classes(spark):
    rng = random.Random(0)
    originals = [generate_text(rng, 60) for _ in range(3)]
    texts = [
        f"{rng.choice(originals)} {generate_text(rng, rng.randrange(30))}"
        for _ in range(40)
    ]
    return cluster_near_duplicates(
        documents(spark, texts), SimilarityConfig(block_rows=8)
    )


def vector_classes(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4, 8)).repeat(15, axis=0) + rng.normal(0, 0.15, (60, 8))
    embeddings_df = make_df(
        spark, "vec_id bigint, embedding array<double>", enumerate(vectors.tolist())
    )
    return embedding_classes(
        embeddings_df, ProjectionSearch(window=4, passes=2, block_rows=8)
    )


def packed_lengths(spark):
    lengths = random.Random(0).choices(range(1, 17), k=200)
    return pack_chunks(make_df(spark, "length bigint", zip(lengths)), capacity=16)


@pytest.mark.parametrize(
    "job", [line_runs, text_classes, vector_classes, packed_lengths]
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, harsh_spark, monkeypatch, job
):
    expected = collect_rows(job(spark))
    monkeypatch.setattr(folders, "_in_few_files", across_a_shuffle_loss)
    assert_same_rows(job(harsh_spark), expected)
