"""Streaming anomaly detection against continuously updated or precomputed baselines."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.columns import (
    COUNT_COL,
    COUNTS_SCHEMA,
    DATE_COL,
    ORDER_COL,
    ORDER_DAY_KEYS,
)
from tallywatch.functions.moments import Moments, sum_moments
from tallywatch.operators.detect import Thresholds, count_daily
from tallywatch.operators.incremental import upsert_aggregates, append_new_rows
from tallywatch.operators.scope import drop_null_order_or_date, keep_dates
from tallywatch.plans.upkeep.ledger import IncrementalOrderStore
from tallywatch.sources.transactions import (
    FACT_TABLE,
    as_transactions,
    read_transactions,
)
from tallywatch.sources.warehouse import Warehouse
from tallywatch.storage.folders import make_unique_path
from tallywatch.storage.tables import AppendTable, KeyedTable
from tallywatch.streaming.inbox import ROWS_PER_BATCH
from tallywatch.streaming.runner import StreamJob, transaction_schema

MONITORING_START_DATE = date(2024, 5, 1)

_THRESHOLD_SCHEMA = (
    f"{ORDER_COL} bigint, trigger_count bigint, mean_count double, std_count double"
)
_ALERT_SCHEMA = f"{ORDER_COL} bigint, {DATE_COL} date, trigger_count bigint"


class StreamingAnomalies(StreamJob):
    """Maintains the anomaly table. Each micro-batch can insert, update and delete anomalies."""

    schema = transaction_schema()
    first_table = "daily_counts"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        thresholds: Thresholds = Thresholds(),
    ):
        super().__init__(spark, output_dir)
        self.ledger = IncrementalOrderStore(spark, output_dir, thresholds)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.ledger.merge(batch_id, as_transactions(batch_df))

    def result(self) -> DataFrame:
        return self.ledger.anomalies.read()


class BaselineAlerts(StreamJob):
    """Emits one alert per order-day, in the micro-batch where its count reaches the threshold."""

    schema = transaction_schema()
    first_table = "daily_counts"

    def __init__(self, spark: SparkSession, output_dir: str, watch_from: date):
        super().__init__(spark, output_dir)
        self.watch_from = watch_from
        self.baselines = AppendTable(
            spark, f"{output_dir}/baselines", _THRESHOLD_SCHEMA
        )
        self.counts = KeyedTable(
            spark, f"{output_dir}/daily_counts", COUNTS_SCHEMA, ORDER_DAY_KEYS
        )
        self.alerts = AppendTable(spark, f"{output_dir}/alerts", _ALERT_SCHEMA)

    def freeze(
        self, history_df: DataFrame, z_threshold: float = 3.0, min_days: int = 10
    ) -> None:
        """Store per-order thresholds from the days before ``watch_from``, unless already stored.

        Orders with fewer than ``min_days`` days or zero variance in daily counts get no threshold.
        """
        prior_df = keep_dates(
            drop_null_order_or_date(history_df), end=self.watch_from - timedelta(days=1)
        )
        baseline = Moments.read("baseline")
        thresholds_df = (
            count_daily(prior_df)
            .groupBy(ORDER_COL)
            .agg(sum_moments(COUNT_COL).alias("baseline"))
            .filter((baseline.size >= min_days) & (baseline.scatter > 0))
            .select(
                ORDER_COL,
                baseline.first_reaching(z_threshold).alias("trigger_count"),
                baseline.mean.alias("mean_count"),
                baseline.std.alias("std_count"),
            )
        )
        self.baselines.write(0, thresholds_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.baselines.is_new():
            raise ValueError("Freeze the baselines before starting the stream.")
        thresholds_df = self.baselines.read()
        counts_df = count_daily(
            keep_dates(as_transactions(batch_df), start=self.watch_from)
        )
        upsert_aggregates(
            self.counts,
            batch_id,
            counts_df.join(thresholds_df, ORDER_COL, "left_semi"),
            {COUNT_COL: F.sum},
        )
        totals_df = self.counts.written_by(batch_id).join(thresholds_df, ORDER_COL)
        append_new_rows(
            self.alerts,
            batch_id,
            totals_df.filter(F.col(COUNT_COL) >= F.col("trigger_count")),
        )

    def result(self) -> DataFrame:
        z_score = (F.col(COUNT_COL) - F.col("mean_count")) / F.col("std_count")
        return (
            self.counts.read()
            .join(self.alerts.read(), list(ORDER_DAY_KEYS), "left_semi")
            .join(self.baselines.read(), ORDER_COL)
            .select(
                *ORDER_DAY_KEYS,
                "trigger_count",
                COUNT_COL,
                "mean_count",
                "std_count",
                z_score.alias("z_score"),
            )
        )


def stream_anomalies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows_per_batch: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Stream the fact table into an anomaly table and return its final state."""
    job = StreamingAnomalies(
        spark, output_dir or make_unique_path(spark, "live-anomalies")
    )
    return job.catch_up(Warehouse(spark, data_dir), FACT_TABLE, rows_per_batch)


def stream_baseline_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    watch_from: date = MONITORING_START_DATE,
    rows_per_batch: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Precompute the baselines, stream the fact table, and return the alerts with final counts."""
    job = BaselineAlerts(
        spark, output_dir or make_unique_path(spark, "live-alerts"), watch_from
    )
    job.freeze(read_transactions(spark, data_dir))
    return job.catch_up(Warehouse(spark, data_dir), FACT_TABLE, rows_per_batch)
