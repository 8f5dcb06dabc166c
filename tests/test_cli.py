"""Tests for the command-line interface."""

from datetime import datetime

import pytest

from tallywatch.cli import main
from tallywatch.plans.upkeep.audit_log import anomaly_audit_log
from tallywatch.plans.upkeep.ledger import incremental_refresh
from tallywatch.plans.upkeep.outbox import alert_outbox
from tallywatch.storage.tables import SnapshotTable
from tests.awkward import write_warehouse
from tests.support import assert_matches_plain_sql

pytestmark = pytest.mark.usefixtures("spark")


def test_list_shows_job_descriptions(capsys):
    assert main(["list"]) == 0
    assert "detect_anomalies           The days on which" in capsys.readouterr().out


def test_run_writes_output_and_persists_state(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    state_dir = tmp_path / "state"
    assert (
        main(
            [
                "run",
                "alert_outbox",
                "--data",
                awkward_dir,
                "--output",
                output_dir,
                "--state",
                str(state_dir),
            ]
        )
        == 0
    )
    assert_matches_plain_sql(spark.read.parquet(output_dir), alert_outbox, awkward_dir)
    assert (state_dir / "outbox").is_dir()


@pytest.mark.parametrize(
    ("job", "setting", "last_cutoff"),
    [
        (incremental_refresh, "cutoffs=2024-05-01", datetime(2024, 6, 24)),
        (anomaly_audit_log, "run_dates=2024-04-01,2024-05-01", datetime(2024, 6, 1)),
    ],
)
def test_second_run_ingests_new_rows(
    spark, awkward, awkward_dir, tmp_path, job, setting, last_cutoff
):
    initial_rows = [
        row
        for row in awkward["service_transactions"]
        if row["ingested_at"] < last_cutoff
    ]
    initial_dir = write_warehouse(
        tmp_path / "earlier", {"service_transactions": initial_rows}
    )
    command = ["run", job.__name__, "--state", str(tmp_path / "state")]
    assert main([*command, "--data", initial_dir, "--set", setting]) == 0
    assert (
        main([*command, "--data", awkward_dir, "--output", str(tmp_path / "result")])
        == 0
    )
    assert_matches_plain_sql(
        spark.read.parquet(str(tmp_path / "result")), job, awkward_dir
    )


def test_report_supports_custom_source_table(spark, awkward_dir, tmp_path):
    source_args = [
        "no.such.table",
        "lineitem",
        "--entity-column",
        "l_suppkey",
        "--time-column",
        "l_shipdate",
    ]
    filter_args = ["--orders", "7", "--start", "2024-03-01", "--z-threshold", "2"]
    assert (
        main(
            [
                "report",
                *source_args,
                *filter_args,
                "--data",
                awkward_dir,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    top_anomalies_df = SnapshotTable(spark, str(tmp_path / "top_anomalies")).read()
    assert {row.orderservice for row in top_anomalies_df.collect()} == {7}


def test_audit_fails_if_no_table_is_usable(awkward_dir):
    assert (
        main(["audit", "service_orders", "legacy_transactions", "--data", awkward_dir])
        == 0
    )
    assert main(["audit", "service_orders", "gone", "--data", awkward_dir]) == 1


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["run", "nonsense"], "no job named nonsense"),
        (["run", "daily_counts", "--state", "x"], "keeps no tables"),
        (["run", "input_drift", "--set", "since=2024-05-01"], "it has: watch_from"),
        (["report", "gone"], "Tried: gone"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    awkward_dir, capsys, arguments, complaint
):
    with pytest.raises(SystemExit, match="2"):
        main([*arguments, "--data", awkward_dir])
    assert complaint in capsys.readouterr().err


def test_reports_job_failure_without_traceback(awkward_dir, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["report", "legacy_transactions", "--data", awkward_dir])
    assert (
        "Unparsable transaction_timestamp in legacy_transactions"
        in capsys.readouterr().err
    )
