"""Jobs that maintain stored tables are idempotent and can resume after an interruption."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallywatch import detect
from tallywatch.plans.detection.daily import detect_anomalies
from tallywatch.plans.loading import ingest
from tallywatch.plans.loading.corrections import apply_corrections, merge_changes
from tallywatch.plans.quality.billing import billing_exceptions
from tallywatch.plans.upkeep.audit_log import AuditLog, anomaly_audit_log
from tallywatch.plans.upkeep.backfill import MonthlyReports
from tallywatch.plans.upkeep.cases import CaseStore, case_queue
from tallywatch.plans.upkeep.ledger import IncrementalOrderStore, incremental_refresh
from tallywatch.plans.upkeep.outbox import Outbox, alert_outbox, generate_alerts
from tallywatch.sources.transactions import read_transactions
from tallywatch.sources.warehouse import read_table
from tests.awkward import write_warehouse
from tests.support import (
    assert_matches_plain_sql,
    assert_same_rows,
    day,
    make_df,
    noon,
    collect_rows,
    make_transactions_df,
)


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def test_audit_log_resumes_after_interruption_and_is_idempotent(
    spark, awkward_dir, tmp_path, stop_before_write
):
    stop_before_write("audit_log", 3)
    with pytest.raises(InterruptedError):
        anomaly_audit_log(spark, awkward_dir, str(tmp_path))
    assert (
        AuditLog(spark, str(tmp_path)).entries.read().agg(F.max("last_run")).first()[0]
        == 2
    )

    assert_matches_plain_sql(
        anomaly_audit_log(spark, awkward_dir, str(tmp_path)),
        anomaly_audit_log,
        awkward_dir,
    )
    files_before_rerun = list_parquet_files(tmp_path)
    anomaly_audit_log(spark, awkward_dir, str(tmp_path))
    assert list_parquet_files(tmp_path) == files_before_rerun


def test_cleared_anomaly_can_reopen(spark, tmp_path):
    audit_log = AuditLog(spark, str(tmp_path))
    for run_id, counts in enumerate([[1] * 9 + [2], [2] * 10, [2] * 9 + [5]], start=1):
        audit_log.record(run_id, detect(make_transactions_df(spark, {None: counts})))
    assert collect_rows(audit_log.entries.read(before=3)) == [
        (None, day(9), 1, 1, 1, 2, 3.0, "cleared")
    ]
    assert collect_rows(audit_log.entries.read()) == [
        (None, day(9), 1, 3, 2, 5, 3.0, "open")
    ]


def test_incremental_refresh_resumes_unfinished_load(
    spark, awkward_dir, tmp_path, stop_before_write
):
    store = IncrementalOrderStore(spark, str(tmp_path))
    stop_before_write("baselines", 2)
    with pytest.raises(InterruptedError):
        incremental_refresh(spark, awkward_dir, str(tmp_path))
    with pytest.raises(ValueError, match="Load 2 is unfinished"):
        store.merge(3, read_transactions(spark, awkward_dir))

    state_df = incremental_refresh(spark, awkward_dir, str(tmp_path))
    assert_matches_plain_sql(state_df, incremental_refresh, awkward_dir)
    assert_matches_plain_sql(store.anomalies.read(), detect_anomalies, awkward_dir)
    files_before_rerun = list_parquet_files(tmp_path)
    store.merge(2, read_transactions(spark, awkward_dir))
    assert list_parquet_files(tmp_path) == files_before_rerun


def test_suppressed_anomalies_do_not_extend_suppression_window(spark):
    schema = (
        "orderservice bigint, transaction_date date, txn_count bigint, z_score double"
    )
    anomalies_df = make_df(
        spark, schema, [(1, day(offset), 9, 4.0) for offset in (0, 1, 7, 8, 15, 16)]
    )
    alerts_df = generate_alerts(
        anomalies_df, make_df(spark, "orderservice bigint, workshop_id bigint", [])
    )
    assert [(row[1], row[-1]) for row in collect_rows(alerts_df)] == [
        (day(0), 2),
        (day(8), 1),
        (day(16), 0),
    ]


def test_outbox_rerun_does_not_duplicate_alerts(spark, awkward_dir, tmp_path):
    alert_outbox(spark, awkward_dir, str(tmp_path))
    assert_matches_plain_sql(
        alert_outbox(spark, awkward_dir, str(tmp_path)), alert_outbox, awkward_dir
    )


def test_outbox_preserves_suppression_windows_when_anomalies_change(spark, tmp_path):
    schema = (
        "orderservice bigint, transaction_date date, txn_count bigint, z_score double"
    )
    orders_df = make_df(spark, "orderservice bigint, workshop_id bigint", [])
    outbox = Outbox(spark, str(tmp_path))

    def post_anomalies(*offsets):
        new_alerts_df = outbox.post(
            make_df(spark, schema, [(1, day(n), 9, 4.0) for n in offsets]), orders_df
        )
        stored_alerts_df = outbox.alerts.read().select("transaction_date", "suppressed")
        return sorted(row[1] for row in collect_rows(new_alerts_df)), dict(
            collect_rows(stored_alerts_df)
        )

    assert post_anomalies(10) == ([day(10)], {day(10): 0})
    assert post_anomalies(10, 12) == ([], {day(10): 1})
    assert post_anomalies(12) == ([], {day(10): 1})
    assert post_anomalies(1, 8, 9, 10, 18) == (
        [day(1), day(18)],
        {day(1): 1, day(10): 1, day(18): 0},
    )


def test_case_queue_evidence_and_billing_exceptions_reflect_new_rows_and_reviews(
    spark, awkward, awkward_dir, tmp_path
):
    partial_tables = {
        name: awkward[name][::2] for name in ("service_transactions", "service_orders")
    }
    earlier_dir = write_warehouse(
        tmp_path / "earlier", awkward | partial_tables | {"case_reviews": []}
    )
    for job in (case_queue, billing_exceptions):
        job(spark, earlier_dir, str(tmp_path))
        assert_matches_plain_sql(
            job(spark, awkward_dir, str(tmp_path)), job, awkward_dir
        )

    store = CaseStore(spark, str(tmp_path))
    case_keys = ["orderservice", "transaction_date"]
    evidence_counts_df = store.evidence.read().groupBy(case_keys).count()
    assert_same_rows(
        evidence_counts_df, store.queue.read().select(*case_keys, "txn_count")
    )


def test_merge_changes_is_idempotent(spark, awkward_dir, tmp_path):
    corrected_df = apply_corrections(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        merge_changes(
            corrected_df, read_table(spark, awkward_dir, "transaction_changes")
        ),
        corrected_df,
    )


def test_backfill_resumes_and_rebuild_overwrites_one_month(
    spark, tmp_path, monkeypatch
):
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    transactions_df = make_transactions_df(spark, {1: [1] * 30 + [9] + [1] * 28 + [7]})
    reports = MonthlyReports(spark, str(tmp_path))
    original_write = reports._write

    def interrupt_second_figures_write(table, run, df):
        if table == "figures" and (tmp_path / "figures").exists():
            raise InterruptedError
        original_write(table, run, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(reports, "_write", interrupt_second_figures_write)
        reports.backfill(transactions_df, months_per_step=1)
    assert collect_rows(reports.anomalies().select("transaction_date")) == [(day(30),)]
    assert reports.backfill(transactions_df) == [february]
    assert_same_rows(
        reports.anomalies().select("transaction_date"), [(day(30),), (day(59),)]
    )

    reports.rebuild(make_transactions_df(spark, {1: [2] * 60}), [day(5)])
    assert collect_rows(reports.anomalies().select("transaction_date")) == [(day(59),)]
    assert_same_rows(
        reports.figures(), [(january, 62, 0, 0, 0.0), (february, 35, 1, 7, 0.2)]
    )
    assert reports.backfill(transactions_df) == []


def test_feed_is_ingested_exactly_once_across_interruptions_reruns_and_later_loads(
    spark, tmp_path, monkeypatch
):
    def make_messages_df(*id_pairs):
        template = '{{"transaction_id":{},"orderservice":1,"transaction_timestamp":"2024-01-0{}"}}'
        rows = [
            (message_id, noon(0), template.format(txn_id, txn_id))
            for message_id, txn_id in id_pairs
        ]
        return make_df(
            spark, "message_id bigint, received_at timestamp_ntz, payload string", rows
        )

    def interrupt(_):
        raise InterruptedError

    store = ingest.FeedStore(spark, str(tmp_path))
    first_load_df = make_messages_df((12, 1), (11, 1), (13, 2), (14, 0))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ingest, "rejected", interrupt)
        store.ingest(first_load_df)
    store.ingest(first_load_df)
    store.ingest(first_load_df.union(make_messages_df((5, 2), (6, 3), (7, 3))))

    expected_outcomes = {
        5: "duplicate",
        6: "accepted",
        7: "duplicate",
        11: "accepted",
        12: "duplicate",
        13: "accepted",
    }
    assert_same_rows(
        store.outcomes().select("message_id", "outcome"),
        [*expected_outcomes.items(), (14, "bad_time")],
    )
    assert store.quarantine().filter("payload IS NULL").isEmpty()
    partitions = {
        file.parent.name for file in list_parquet_files(tmp_path / "transactions")
    }
    assert partitions == {f"transaction_date={day(offset)}" for offset in range(3)}
