"""Tests that streaming results are independent of batching, restarts and arrival order."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallywatch.streaming.anomalies import (
    BaselineAlerts,
    StreamingAnomalies,
    stream_anomalies,
    stream_baseline_alerts,
)
from tallywatch.streaming.bursts import StreamingBursts, stream_bursts
from tallywatch.streaming.counts import (
    StreamingDailyCounts,
    StreamingFeedCounts,
    stream_daily_counts,
    stream_feed_ingest,
)
from tallywatch.streaming.refunds import QuickRefunds, stream_quick_refunds
from tallywatch.streaming.silences import InactivityGaps, stream_silences
from tallywatch.streaming.velocity import stream_card_velocity, compute_updated_windows
from tests.awkward import SCHEMAS
from tests.support import (
    arrow_table,
    assert_same_rows,
    day,
    get_final_plan,
    make_df,
    noon,
    collect_rows,
    measure_rows_scanned,
    make_transactions_df,
)

LAST_TABLE_BY_JOB = {
    stream_daily_counts: "daily_counts",
    stream_feed_ingest: "daily_counts",
    stream_anomalies: "anomalies",
    stream_baseline_alerts: "alerts",
    stream_bursts: "runs",
    stream_card_velocity: "busy_windows",
    stream_quick_refunds: "matches",
    stream_silences: "silences",
}


@pytest.fixture
def deliver(tmp_path):
    """Provide a helper that writes rows to one landing file, runs a job and returns its result."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_process(job, rows):
        pq.write_table(
            arrow_table(job.schema, rows),
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
        )
        job.start(str(landing_dir)).awaitTermination()
        return sorted(collect_rows(job.result()))

    return write_and_process


def test_replayed_batch_is_counted_once(spark, tmp_path):
    job = StreamingDailyCounts(spark, str(tmp_path))
    batch_df = make_df(spark, job.schema, [(None, noon(0), None, noon(1))])
    for batch_id in (0, 0, 1, 1):
        job.process(batch_df, batch_id)
    assert collect_rows(job.result()) == [(None, day(0), 2, Decimal(0), noon(1))]


def add_files(warehouse_dir: Path, tables: dict, parts: range) -> None:
    """Split each streamed table into four parts and write the given parts, one file each."""
    for name in ("service_transactions", "transaction_feed"):
        (warehouse_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        for part in parts:
            part_table = arrow_table(SCHEMAS[name], tables[name][part::4])
            pq.write_table(
                part_table, warehouse_dir / f"{name}.parquet" / f"part [{part}].parquet"
            )
    for name in ("service_orders", "legacy_transactions"):
        pq.write_table(
            arrow_table(SCHEMAS[name], tables[name]), warehouse_dir / f"{name}.parquet"
        )


def test_reads_partition_columns_from_directory_names(spark, tmp_path):
    source_df = make_df(
        spark, StreamingDailyCounts.schema, [(7, noon(0), None, noon(1))]
    )
    source_df.write.partitionBy("orderservice").parquet(
        str(tmp_path / "service_transactions.parquet")
    )
    counts_df = stream_daily_counts(spark, str(tmp_path), str(tmp_path / "state"))
    assert collect_rows(counts_df) == [(7, day(0), 1, Decimal(0), noon(1))]


def test_limits_batch_size_and_rejects_modified_source_or_missing_checkpoint(
    spark, awkward, tmp_path
):
    def run_stream():
        return stream_daily_counts(
            spark, str(tmp_path), str(state_dir), rows_per_batch=10
        )

    state_dir = tmp_path / "state"
    source_path = tmp_path / "service_transactions.parquet"
    timestamped_rows = [
        row for row in awkward["service_transactions"] if row["transaction_timestamp"]
    ]
    pq.write_table(
        arrow_table(SCHEMAS["service_transactions"], timestamped_rows[:45]), source_path
    )
    assert run_stream().agg(F.sum("txn_count")).first()[0] == 45
    assert len(list((state_dir / "daily_counts").glob("batch-*"))) == 5

    pq.write_table(
        arrow_table(SCHEMAS["service_transactions"], timestamped_rows[:90]), source_path
    )
    with pytest.raises(ValueError, match="has changed or gone"):
        run_stream()
    (state_dir / "checkpoint").rename(tmp_path / "mislaid")
    with pytest.raises(ValueError, match="does not know the stored batch 4"):
        run_stream()


@pytest.mark.parametrize("kind", [StreamingAnomalies, InactivityGaps, StreamingBursts])
def test_small_batch_does_not_scan_history_of_other_orders(spark, tmp_path, kind):
    orders_df = make_df(spark, "orderservice bigint, closed_at timestamp_ntz", [])
    job = kind(spark, str(tmp_path), *[orders_df] * (kind is InactivityGaps))

    def make_batch_df(order_days):
        records = [
            {"orderservice": order, "transaction_timestamp": noon(offset)}
            for order, offset in order_days
        ]
        return make_df(spark, job.schema, records)

    job.process(
        make_batch_df(
            (order, offset) for order in range(0, 100, 2) for offset in range(200)
        ),
        0,
    )
    job.process(make_batch_df([(51, 300)]), 1)
    late_and_new_df = make_batch_df([(51, -30), (51, 301)])
    assert (
        0 < measure_rows_scanned(spark, lambda: job.process(late_and_new_df, 2)) < 200
    )


def test_invalid_messages_are_quarantined_with_payload_and_reason(
    spark, tmp_path, deliver
):
    job = StreamingFeedCounts(spark, str(tmp_path))
    assert deliver(job, [(1, noon(0), "PING")]) == []
    assert collect_rows(job.quarantine.read()) == [(1, noon(0), "PING", "malformed")]


def test_anomaly_is_retracted_when_late_data_invalidates_it(spark, tmp_path, deliver):
    job = StreamingAnomalies(spark, str(tmp_path))
    history = [(order, noon(offset)) for order in (1, 2) for offset in [*range(10), 9]]
    assert [row[:2] for row in deliver(job, history)] == [(1, day(9)), (2, day(9))]
    assert [row[:2] for row in deliver(job, [(1, noon(0))])] == [(2, day(9))]


def test_alert_is_written_in_batch_that_reaches_threshold(spark, tmp_path, deliver):
    job = BaselineAlerts(spark, str(tmp_path), watch_from=day(10))
    job.freeze(make_transactions_df(spark, {1: [1] * 9 + [2, 50]}))
    for _ in range(3):
        result = deliver(job, [(1, noon(20))])
    assert [job.alerts.written_by(batch_id).count() for batch_id in range(3)] == [
        0,
        1,
        0,
    ]
    assert [row[:4] for row in result] == [(1, day(20), 2, 3)]


def test_late_row_merges_two_bursts(spark, tmp_path, deliver):
    def make_timestamp(minutes):
        return noon(0) + timedelta(hours=11, minutes=minutes)

    job = StreamingBursts(spark, str(tmp_path), min_rows=2)
    assert (
        len(
            deliver(
                job,
                [
                    (1, make_timestamp(minutes), Decimal(1))
                    for minutes in (40, 50, 70, 80)
                ],
            )
        )
        == 2
    )
    assert deliver(job, [(1, make_timestamp(60), None)]) == [
        (1, make_timestamp(40), make_timestamp(80), 5, Decimal(4))
    ]


def test_card_windows_are_exact_without_aggregation_after_explode(harsh_spark):
    # Events span midnight, the Unix epoch and the session time zone's daylight saving gap.
    rng = random.Random(1)
    events_by_is_new = {True: [], False: []}
    events_by_window = defaultdict(list)
    for _ in range(600):
        card, is_new = f"card {rng.randrange(30)}", rng.random() < 0.3
        bucket_start = rng.choice(
            [datetime(1969, 12, 31, 21), datetime(2024, 3, 9, 22)]
        )
        bucket_start += timedelta(minutes=15 * rng.randrange(28))
        event_time = bucket_start + timedelta(
            microseconds=rng.choice([0, 1, 15 * 60 * 10**6 - 1])
        )
        events_by_is_new[is_new].append((card, event_time))
        for offset in (0, 15, 30, 45):
            events_by_window[card, bucket_start - timedelta(minutes=offset)].append(
                (event_time, is_new)
            )
    expected = [
        (*window, len(events), min(events)[0], max(events)[0])
        for window, events in events_by_window.items()
        if any(is_new for _, is_new in events)
    ]

    schema = "card_token string, transaction_timestamp timestamp_ntz"
    windows_df = compute_updated_windows(
        *(make_df(harsh_spark, schema, rows) for rows in events_by_is_new.values())
    )
    assert_same_rows(windows_df, expected)
    plan_after_explode = get_final_plan(windows_df).split("Generate")[0]
    assert not any(
        node in plan_after_explode for node in ("Aggregate", "Sort", "Exchange")
    )


def test_matches_refund_that_arrives_before_its_charge(spark, tmp_path, deliver):
    job = QuickRefunds(spark, str(tmp_path))
    after_window_end = noon(1) + timedelta(microseconds=1)
    assert (
        deliver(job, [(8, noon(1), 2, 1, None), (8, after_window_end, 3, 1, None)])
        == []
    )
    expected = [(1, 2, 7, noon(0), noon(1), None, None)]
    assert (
        deliver(job, [(7, noon(0), 1, None, None), (9, noon(1), 2, 1, None)])
        == expected
    )


def test_inactivity_gaps_open_as_event_time_advances_and_shrink_with_late_data(
    spark, tmp_path, deliver
):
    job = InactivityGaps(
        spark,
        str(tmp_path),
        make_df(spark, "orderservice bigint, closed_at timestamp_ntz", []),
    )
    assert deliver(job, [(1, noon(offset)) for offset in range(10)]) == []
    assert deliver(job, [(None, noon(19))]) == [(1, day(9), None, 10)]
    assert deliver(job, [(1, noon(17))]) == [(1, day(9), day(17), 7)]
    assert deliver(job, [(1, noon(13))]) == []
