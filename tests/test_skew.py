"""Tests that skew handling redistributes hot keys without changing results."""

import random

import pytest
from pyspark.sql import functions as F

from tallywatch.operators import skew
from tallywatch.operators.sequence import add_sequence_columns
from tallywatch.operators.skew import HotKeys, balanced_join, salted_join
from tests.support import assert_same_rows, get_final_plan, make_df, collect_rows


def make_skewed_df(spark, num_rows: int):
    """Return a DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    return spark.range(0, num_rows, 1, 1).withColumn("key", key)


def test_only_high_volume_key_is_detected_as_hot(spark):
    skewed_df = make_skewed_df(spark, 600_000)
    hot_keys = HotKeys.find(skewed_df, ["key"])
    assert collect_rows(
        skewed_df.filter(hot_keys.is_hot()).select("key").distinct()
    ) == [(0,)]
    assert not HotKeys.find(make_skewed_df(spark, 6000), ["key"])


def test_hot_key_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    joined_df = balanced_join(
        make_skewed_df(session, 600_000), session.range(1000).toDF("key"), ["key"]
    )
    partition_sizes = [
        count
        for _, count in collect_rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 600_000
    assert max(partition_sizes) < 75_000


def test_small_table_is_broadcast_without_salting(spark):
    plan = get_final_plan(
        salted_join(
            make_skewed_df(spark, 6000),
            spark.range(9).toDF("key"),
            HotKeys.every(["key"]),
        )
    )
    assert "BroadcastHashJoin" in plan and "_slice" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(harsh_spark, how):
    left_df = make_df(
        harsh_spark,
        "key bigint, n int",
        [(key, n % 7) for key in (None, 1, 2) for n in range(40)] + [(3, 0)],
    )
    right_df = make_df(
        harsh_spark,
        "key int, label string",
        [(None, "x"), (1, "a"), (1, "b"), (3, "c"), (4, "d")],
    )
    assert_same_rows(
        balanced_join(left_df, right_df, ["key"], how),
        left_df.join(right_df, ["key"], how),
    )


@pytest.mark.parametrize("session_name", ["spark", "harsh_spark"])
def test_mixed_join_key_types_match_consistently_with_and_without_broadcast(
    request, session_name
):
    session = request.getfixturevalue(session_name)
    string_keys_df = make_df(session, "key string", [("007",), ("8",), ("N/A",)] * 20)
    bigint_keys_df = make_df(session, "key bigint", [(7,), (8,)] * 20)
    assert (
        collect_rows(
            balanced_join(string_keys_df, bigint_keys_df, ["key"], "left_semi")
        )
        == [("8",)] * 20
    )
    assert (
        collect_rows(
            balanced_join(bigint_keys_df, string_keys_df, ["key"], "left_semi")
        )
        == [(8,)] * 20
    )


def test_hot_keys_can_be_built_from_precomputed_counts(spark):
    skewed_df = make_skewed_df(spark, 600_000)
    hot_keys = HotKeys.from_counts(skewed_df.groupBy("key").count(), ["key"], "count")
    assert hot_keys.hashes == HotKeys.find(skewed_df, ["key"]).hashes


def collect_joined_ids_with_shuffle_loss(spark) -> list[int]:
    """Return a salted join's sorted IDs, dropping all shuffle output after the first partition."""
    nondeterministic_sort_key = F.expr("reflect('java.lang.Math', 'random')")
    skewed_df = make_skewed_df(spark, 3000).sortWithinPartitions(
        nondeterministic_sort_key
    )
    joined_rdd = salted_join(
        skewed_df, spark.range(1000).toDF("key"), HotKeys.every(["key"])
    ).rdd
    first_partition, *remaining_partitions = range(joined_rdd.getNumPartitions())
    rows = spark.sparkContext.runJob(joined_rdd, list, [first_partition])
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    rows += spark.sparkContext.runJob(joined_rdd, list, remaining_partitions)
    return sorted(row.id for row in rows)


def test_salt_is_deterministic_when_shuffle_is_recomputed(harsh_spark, monkeypatch):
    assert collect_joined_ids_with_shuffle_loss(harsh_spark) == list(range(3000))

    # Negative control: a salt that depends on row order must give wrong results after shuffle loss.
    monkeypatch.setattr(skew, "_salt", lambda df, keys: F.monotonically_increasing_id())
    assert collect_joined_ids_with_shuffle_loss(harsh_spark) != list(range(3000))


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full join"):
        salted_join(spark.range(1), spark.range(1), HotKeys.every(["id"]), "full")


def test_sequence_columns_are_correct_for_hot_and_regular_keys(harsh_spark):
    rng = random.Random(0)
    rows = [
        (group, rng.choice([None, 5, 5, 5, rng.randrange(50)]))
        for group in [1] * 300 + [2] * 40 + [3] * 4
    ]
    expected = []
    for group in (1, 2, 3):
        values = sorted(
            (v for g, v in rows if g == group), key=lambda v: -1 if v is None else v
        )
        for i, value in enumerate(values):
            previous = {"value": values[i - 1]} if i else None
            expected.append(
                (group, value, i + 1, previous, sum(v or 0 for v in values[: i + 1]))
            )

    source_df = make_df(harsh_spark, "group bigint, value bigint", rows).repartition(4)
    hot_keys = HotKeys.find(source_df, ["group"])
    assert len(hot_keys.hashes) == 2
    assert_same_rows(
        add_sequence_columns(
            source_df, hot_keys, ["value"], F.coalesce("value", F.lit(0))
        ),
        expected,
    )
