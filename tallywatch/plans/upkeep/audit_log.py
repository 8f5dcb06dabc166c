"""Maintain a persistent audit log of every anomaly flagged by a scheduled run."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.columns import COUNT_COL, DATE_COL, ORDER_COL, ORDER_DAY_KEYS
from tallywatch.operators.detect import count_daily, flag, score
from tallywatch.operators.scope import keep_dates
from tallywatch.plans.upkeep.arrivals import arrival_marks, arrived_after
from tallywatch.sources.transactions import read_transactions
from tallywatch.storage.folders import cached, make_unique_path
from tallywatch.storage.tables import KeyedTable

RUN_DATES = (date(2024, 4, 1), date(2024, 5, 1), date(2024, 6, 1))

_AUDIT_LOG_SCHEMA = (
    f"{ORDER_COL} bigint, {DATE_COL} date, first_run int, last_run int, runs_flagged int, {COUNT_COL} bigint, "
    "z_score double, status string"
)


class AuditLog:
    """One entry per order-day ever flagged: ``open`` while still flagged, then ``cleared``."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.entries = KeyedTable(
            spark, f"{base_path}/audit_log", _AUDIT_LOG_SCHEMA, ORDER_DAY_KEYS
        )

    def record(self, run_id: int, anomalies: DataFrame) -> None:
        """Upsert a run's anomalies and mark open entries that it no longer flags as cleared.

        The write is atomic and idempotent.
        """
        run_entries = anomalies.select(
            *ORDER_DAY_KEYS, COUNT_COL, "z_score"
        ).withColumns(
            {
                "first_run": F.lit(run_id),
                "last_run": F.lit(run_id),
                "runs_flagged": F.lit(1),
                "status": F.lit("open"),
            }
        )
        upserts = (
            self.entries.read(before=run_id)
            .unionByName(run_entries)
            .groupBy(*ORDER_DAY_KEYS)
            .agg(
                F.min("first_run").alias("first_run"),
                F.max("last_run").alias("last_run"),
                F.sum("runs_flagged").alias("runs_flagged"),
                F.max_by(COUNT_COL, "last_run").alias(COUNT_COL),
                F.max_by("z_score", "last_run").alias("z_score"),
                F.bool_or(F.col("status") == "open").alias("was_or_is_open"),
            )
            .filter("was_or_is_open")
            .withColumn(
                "status",
                F.when(F.col("last_run") == run_id, "open").otherwise("cleared"),
            )
        )
        self.entries.write(run_id, upserts)


def record_runs(
    audit_log: AuditLog, transactions: DataFrame, watermarks: Sequence[datetime]
) -> None:
    """Record the pending runs, one per watermark, each on the rows ingested up to that watermark.

    Transactions are aggregated once, grouped by the first pending run that includes them.
    """
    next_run_id = audit_log.entries.next_batch()
    if next_run_id > len(watermarks):
        return
    after_watermark_flags = (
        arrived_after(watermark).cast("int")
        for watermark in watermarks[next_run_id - 1 :]
    )
    dated_txns = keep_dates(transactions).withColumn(
        "first_seen", sum(after_watermark_flags, F.lit(next_run_id))
    )
    with cached(
        count_daily(dated_txns, [ORDER_COL, "first_seen"]).repartition(ORDER_COL)
    ) as daily_counts:
        for run_id in range(next_run_id, len(watermarks) + 1):
            counts_as_of_run = daily_counts.filter(F.col("first_seen") <= run_id)
            audit_log.record(
                run_id,
                flag(
                    score(
                        counts_as_of_run.groupBy(*ORDER_DAY_KEYS).agg(
                            F.sum(COUNT_COL).alias(COUNT_COL)
                        )
                    )
                ),
            )


def anomaly_audit_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dates: Sequence[date] = RUN_DATES,
) -> DataFrame:
    """Return the audit log, including cleared anomalies, after three monthly runs and a final run.

    Rerunning with the same ``output_dir`` records an additional run if new rows have arrived.
    """
    base_path = output_dir or make_unique_path(spark, "audit")
    audit_log = AuditLog(spark, base_path)
    transactions = read_transactions(spark, data_dir)
    record_runs(
        audit_log, transactions, arrival_marks(transactions, base_path, run_dates)
    )
    return audit_log.entries.read()
