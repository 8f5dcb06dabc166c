"""Backfill a report for each calendar month, scored against that month's data only."""

import calendar
import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywatch.columns import ANOMALY_SCHEMA, DATE_COL, ORDER_COL
from tallywatch.functions.times import date_literal
from tallywatch.operators.detect import Thresholds, count_daily, flag, score
from tallywatch.operators.results import SUMMARY_METRICS, summary_metric_aggs
from tallywatch.operators.scope import keep_dates
from tallywatch.sources.transactions import read_transactions
from tallywatch.storage.folders import cached, make_unique_path, read_or_empty

MONTH = "month_start"

_PARTITION_SCHEMA = f"{MONTH} date, run string"
_METRICS_SCHEMA = (
    "total_txns bigint, anomaly_days bigint, anomaly_txns bigint, anomaly_share double"
)


class MonthlyReports:
    """The ``anomalies`` and ``figures`` (metrics) Parquet tables, partitioned by month and run.

    Metrics are written last and act as the commit marker: each month is read from its latest run
    with metrics. A rerun therefore replaces a month atomically, even with an empty result, and
    leaves other months unchanged.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, thresholds: Thresholds = Thresholds()
    ):
        self.spark = spark
        self.folder = base_path
        self.thresholds = thresholds

    def figures(self) -> DataFrame:
        """Return the summary metrics for every stored month that has transactions."""
        non_empty_months = self._current().filter(F.col("total_txns") > 0)
        return non_empty_months.select(MONTH, *SUMMARY_METRICS, "anomaly_share")

    def anomalies(self) -> DataFrame:
        """Return the anomalies from each month's latest committed run."""
        stored_df = read_or_empty(
            self.spark,
            f"{self.folder}/anomalies",
            f"{ANOMALY_SCHEMA}, {_PARTITION_SCHEMA}",
        )
        return stored_df.join(self._current(), [MONTH, "run"], "left_semi").drop("run")

    def backfill(self, transactions: DataFrame, months_per_step: int = 3) -> list[date]:
        """Build reports for the missing months and return those months.

        Each step reads only its own months. An interruption loses at most the step in progress.
        """
        months_df = (
            keep_dates(transactions)
            .select(F.trunc(DATE_COL, "month").alias(MONTH))
            .distinct()
        )
        pending_months = sorted(
            {row[MONTH] for row in months_df.collect()} - self._runs().keys()
        )
        for offset in range(0, len(pending_months), months_per_step):
            self.rebuild(
                transactions, pending_months[offset : offset + months_per_step]
            )
        return pending_months

    def rebuild(self, transactions: DataFrame, months: Sequence[date]) -> None:
        """Recompute the months containing the given dates and replace their stored results."""
        months = sorted({month.replace(day=1) for month in months})
        last_day = months[-1].replace(
            day=calendar.monthrange(months[-1].year, months[-1].month)[1]
        )
        month_starts = [date_literal(month) for month in months]
        month_txns = (
            keep_dates(transactions, months[0], last_day)
            .withColumn(MONTH, F.trunc(DATE_COL, "month"))
            .filter(F.col(MONTH).isin(month_starts))
        )
        month_spine = self.spark.range(0, 1, 1, 1).select(
            F.explode(F.array(month_starts)).alias(MONTH)
        )

        last_run_number = max(
            (int(run_id.split("-")[0]) for run_id in self._runs().values()), default=0
        )
        run_id = f"{last_run_number + 1:08d}-{uuid.uuid4().hex}"
        with cached(
            score(count_daily(month_txns, [ORDER_COL, MONTH]), [ORDER_COL, MONTH])
        ) as scored_df:
            self._write(
                "anomalies",
                run_id,
                flag(scored_df, self.thresholds).hint("rebalance", MONTH),
            )
            padded_df = scored_df.unionByName(month_spine, allowMissingColumns=True)
            self._write(
                "figures",
                run_id,
                padded_df.groupBy(MONTH).agg(*summary_metric_aggs(self.thresholds)),
            )

    def _write(self, table_name: str, run_id: str, df: DataFrame) -> None:
        writer = df.withColumn("run", F.lit(run_id)).write.partitionBy(MONTH, "run")
        writer.parquet(f"{self.folder}/{table_name}", mode="append")

    def _current(self) -> DataFrame:
        stored_df = read_or_empty(
            self.spark,
            f"{self.folder}/figures",
            f"{_METRICS_SCHEMA}, {_PARTITION_SCHEMA}",
        )
        is_latest = F.col("run") == F.max("run").over(Window.partitionBy(MONTH))
        return (
            stored_df.withColumn("is_latest", is_latest)
            .filter("is_latest")
            .drop("is_latest")
        )

    def _runs(self) -> dict[date, str]:
        return {row[MONTH]: row["run"] for row in self._current().collect()}


def monthly_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    redo: Sequence[date] = (),
) -> DataFrame:
    """Backfill missing monthly reports and return the summary metrics for all months.

    Stored months are not recomputed, even for late-arriving rows, unless listed in ``redo``.
    """
    reports = MonthlyReports(spark, output_dir or make_unique_path(spark, "monthly"))
    transactions = read_transactions(spark, data_dir)
    if redo:
        reports.rebuild(transactions, redo)
    reports.backfill(transactions)
    return reports.figures()
