"""Incrementally update counts, baselines and anomalies without rereading earlier batches."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.columns import ANOMALY_SCHEMA, COUNTS_SCHEMA, ORDER_COL, ORDER_DAY_KEYS
from tallywatch.operators.detect import (
    Thresholds,
    count_daily,
    summarize_orders,
    flag,
    score,
)
from tallywatch.operators.incremental import extend_series, make_order_filter
from tallywatch.operators.scope import keep_dates
from tallywatch.plans.upkeep.arrivals import arrival_marks, arrived_after
from tallywatch.sources.transactions import read_transactions
from tallywatch.storage.folders import cached, make_unique_path
from tallywatch.storage.tables import KeyedTable

LOAD_CUTOFFS = (date(2024, 5, 1), date(2024, 6, 24))

_BASELINE_SCHEMA = (
    f"{ORDER_COL} bigint, total_txns bigint, days_observed bigint, mean_count double, "
    "std_count double, anomaly_days bigint, last_load int"
)


class IncrementalOrderStore:
    """Count, anomaly and baseline tables that match a full recomputation over merged batches."""

    def __init__(
        self, spark: SparkSession, base_path: str, thresholds: Thresholds = Thresholds()
    ):
        self.thresholds = thresholds
        self.counts = KeyedTable(
            spark, f"{base_path}/daily_counts", COUNTS_SCHEMA, ORDER_DAY_KEYS, ORDER_COL
        )
        self.anomalies = KeyedTable(
            spark, f"{base_path}/anomalies", ANOMALY_SCHEMA, ORDER_DAY_KEYS, ORDER_COL
        )
        self.baselines = KeyedTable(
            spark, f"{base_path}/baselines", _BASELINE_SCHEMA, [ORDER_COL], ORDER_COL
        )

    def merge(self, batch_id: int, transactions: DataFrame) -> None:
        """Merge a batch, including late-arriving rows, and rescore the affected orders.

        A completed batch is skipped. An interrupted batch resumes at the first table that has not
        committed it, and must complete before a later batch is accepted.
        """
        if self.baselines.has(batch_id):
            return
        last_started_batch = self.counts.last_batch()
        if last_started_batch not in (self.baselines.last_batch(), batch_id):
            raise ValueError(
                f"Load {last_started_batch} is unfinished and must be merged again before load {batch_id}."
            )

        daily_counts = count_daily(keep_dates(transactions))
        history = extend_series(self.counts, self.baselines, batch_id, daily_counts)
        order_filter = make_order_filter(history)
        with cached(score(history)) as scored_df:
            self.anomalies.replace(
                batch_id,
                self.anomalies.read(batch_id, order_filter),
                flag(scored_df, self.thresholds),
            )
            baselines = summarize_orders(
                scored_df, F.count_if(self.thresholds.passed()).alias("anomaly_days")
            )
            self.baselines.write(
                batch_id, baselines.withColumn("last_load", F.lit(batch_id))
            )


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = LOAD_CUTOFFS,
) -> DataFrame:
    """Merge the fact table into the incremental store in batches and return the stored baselines.

    Batches are split by ``ingested_at`` at the ``cutoffs``. Rerunning with the same ``output_dir``
    merges any newly ingested rows as an additional batch.
    """
    base_path = output_dir or make_unique_path(spark, "ledger")
    store = IncrementalOrderStore(spark, base_path)
    transactions = read_transactions(spark, data_dir)
    watermarks = arrival_marks(transactions, base_path, cutoffs)
    for batch_id, (start, end) in enumerate(pairwise([None, *watermarks]), start=1):
        store.merge(
            batch_id, transactions.filter(arrived_after(start) & ~arrived_after(end))
        )
    return store.baselines.read()
