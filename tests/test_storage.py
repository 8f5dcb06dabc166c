"""Tests for table storage: idempotent batch writes, failure recovery and the shared directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallywatch.storage.folders import Scratch, exists, materialize, get_shared_dir
from tallywatch.storage.tables import AppendTable, SnapshotTable, KeyedTable
from tests.support import assert_same_rows, make_df, collect_rows

SCHEMA = "id bigint, label string"


def make_failing_df(spark):
    """Return a DataFrame that raises in its last partition to simulate a partial write."""
    label = F.when(F.col("id") == 99, F.raise_error("disk gone")).otherwise("half")
    return spark.range(0, 100, 1, 4).withColumn("label", label)


def test_batch_writes_are_idempotent_and_atomic(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert collect_rows(table.read()) == []
    table.write(1, make_df(spark, SCHEMA, [(1, "a")]))
    table.write(1, make_df(spark, SCHEMA, [(1, "again")]))
    with pytest.raises(Exception, match="disk gone"):
        table.write(3, make_failing_df(spark))
    assert collect_rows(table.read()) == [(1, "a")]

    table.write(3, make_df(spark, SCHEMA, [(1, "b")]))
    assert_same_rows(table.read(), [(1, "a"), (1, "b")])
    with pytest.raises(ValueError, match="Batch 2 is older than batch 3"):
        table.write(2, make_df(spark, SCHEMA, []))


def test_batch_without_success_marker_is_ignored(spark, tmp_path):
    writer = make_df(spark, SCHEMA, [(1, "a")]).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(str(tmp_path / "batch-0000000001-abc"))
    assert AppendTable(spark, str(tmp_path), SCHEMA).is_new()


def test_replace_writes_only_changed_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    old_rows = [(None, "kept"), (1, "updated"), (2, "withdrawn"), (3, None)]
    new_rows = [(None, "kept"), (1, None), (3, None), (4, "added")]
    table.write(0, make_df(spark, SCHEMA, old_rows))
    table.replace(1, table.read(), make_df(spark, SCHEMA, new_rows))
    assert_same_rows(table.read(), new_rows)
    assert_same_rows(table.read(before=1), old_rows)
    assert_same_rows(table.written_by(1), [(1, None), (4, "added")])


def test_compaction_preserves_table_contents(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.merge_every = 2
    for batch_id in range(5):
        table.replace(
            batch_id,
            table.read(),
            make_df(
                spark, SCHEMA, [(-1, "kept"), (9, str(batch_id)), (batch_id, "brief")]
            ),
        )
    assert_same_rows(table.read(), [(-1, "kept"), (9, "4"), (4, "brief")])
    assert_same_rows(table.read(before=3), [(-1, "kept"), (9, "2"), (2, "brief")])
    dir_prefixes = {
        file.split("/")[-2].split("-")[0] for file in table.read().inputFiles()
    }
    assert dir_prefixes == {"merged2", "batch"}
    assert_same_rows(table.read(written_in=[0]), [(-1, "kept"), (9, "3"), (3, "brief")])


def test_failed_publish_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    assert table.read() is None
    table.publish(make_df(spark, SCHEMA, [(1, "a")]))
    with pytest.raises(Exception, match="disk gone"):
        table.publish(make_failing_df(spark))
    assert collect_rows(table.read()) == [(1, "a")]
    table.publish(make_df(spark, SCHEMA, []))
    assert collect_rows(table.read()) == []


def test_materialize_writes_to_shared_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        get_shared_dir(spark).removeprefix("file:") in file for file in files
    )


def test_small_table_writes_few_files_without_aqe(spark):
    session = spark.newSession()
    parallelism = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", 8 * parallelism)
    materialized_df = materialize(session.range(1000).repartition("id"), "numbers")
    assert (
        len(materialized_df.inputFiles()) <= parallelism
        and materialized_df.distinct().count() == 1000
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with Scratch(spark, "numbers") as scratch:
        scratch_df = scratch.keep(spark.range(3))
        result_df = materialize(scratch_df, "result")
        files = scratch_df.inputFiles()
        assert files and all(exists(spark, file) for file in files)
    assert not any(exists(spark, file) for file in files)
    assert_same_rows(result_df, [(0,), (1,), (2,)])


def test_cluster_requires_configured_shared_dir():
    def make_cluster_session_stub(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_dir(
            make_cluster_session_stub({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session_stub({}))
