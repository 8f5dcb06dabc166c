"""Detect bursts of transactions per order using gap-based sessionization."""

import math
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywatch.columns import COUNT_COL, MONEY_TOTAL_TYPE, ORDER_COL, TIMESTAMP_COL
from tallywatch.functions.times import add_minutes, time_bucket_start
from tallywatch.functions.values import sum_money
from tallywatch.operators.scope import drop_null_order_or_date
from tallywatch.sources.transactions import FACT_TABLE, as_transactions
from tallywatch.sources.warehouse import Warehouse
from tallywatch.storage.folders import cached, make_unique_path
from tallywatch.storage.tables import KeyedTable
from tallywatch.streaming.inbox import ROWS_PER_BATCH
from tallywatch.streaming.runner import StreamJob, transaction_schema

START, END = "burst_start", "burst_end"

_SESSION_SCHEMA = (
    f"{ORDER_COL} bigint, {START} timestamp_ntz, {END} timestamp_ntz, {COUNT_COL} bigint, "
    f"total_amount {MONEY_TOTAL_TYPE}, first_day date, last_day date"
)
# Spark pushes date predicates down to Parquet, but not timestamp_ntz predicates.
_DATE_SOURCE_COLUMNS = {"first_day": START, "last_day": END}


def _with_date_columns(sessions_df: DataFrame) -> DataFrame:
    return sessions_df.withColumns(
        {
            name: F.col(source).cast("date")
            for name, source in _DATE_SOURCE_COLUMNS.items()
        }
    )


def build_partial_sessions(transactions_df: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate rows into one partial session per order and ``gap_minutes`` time bucket.

    Rows in the same bucket always belong to the same session. This limits skew: an order's input
    to downstream tasks is bounded by the number of buckets rather than its transaction count.
    """
    return (
        drop_null_order_or_date(transactions_df)
        .withColumn("slot", time_bucket_start(TIMESTAMP_COL, gap_minutes))
        .groupBy(ORDER_COL, "slot")
        .agg(
            F.min(TIMESTAMP_COL).alias(START),
            F.max(TIMESTAMP_COL).alias(END),
            F.count("*").alias(COUNT_COL),
            sum_money("amount").alias("total_amount"),
        )
        .drop("slot")
    )


def merge_sessions(sessions_df: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each order's sessions that overlap or are at most ``gap_minutes`` apart."""
    window = Window.partitionBy(ORDER_COL).orderBy(START, END)
    max_previous_end = F.max(END).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn(
            "after_gap", F.col(START) > add_minutes(max_previous_end, gap_minutes)
        )
        .withColumn("run", F.count_if("after_gap").over(window))
        .groupBy(ORDER_COL, "run")
        .agg(
            F.min(START).alias(START),
            F.max(END).alias(END),
            F.sum(COUNT_COL).alias(COUNT_COL),
            sum_money("total_amount").alias("total_amount"),
        )
        .drop("run")
    )


class StreamingBursts(StreamJob):
    """Sessionizes transactions and reports sessions of at least ``min_rows`` rows as bursts.

    Consecutive rows in a session are at most ``gap_minutes`` apart. Smaller sessions are also
    stored, since late data can extend or merge them.
    """

    schema = transaction_schema("amount")
    first_table = "runs"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        gap_minutes: int = 10,
        min_rows: int = 6,
    ):
        super().__init__(spark, output_dir)
        self.gap_minutes = gap_minutes
        self.min_rows = min_rows
        self.runs = KeyedTable(
            spark, f"{output_dir}/runs", _SESSION_SCHEMA, [ORDER_COL, START], START
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            build_partial_sessions(as_transactions(batch_df), self.gap_minutes)
        ) as partial_df:
            nearby_df = self._within_reach(partial_df, batch_id)
            merged_df = merge_sessions(
                nearby_df.drop(*_DATE_SOURCE_COLUMNS).unionByName(partial_df),
                self.gap_minutes,
            )
            self.runs.replace(batch_id, nearby_df, _with_date_columns(merged_df))

    def _within_reach(self, partial_df: DataFrame, batch_id: int) -> DataFrame:
        """Read the stored sessions that could merge with the batch's partial sessions.

        Nearby dates, a small set regardless of row count, are pushed down as a scan filter. A late
        row therefore reads only sessions around its own date, not all later ones. A session's end
        never decreases, so the filter cannot keep a stale version while dropping the latest.
        """
        margin_days = math.ceil(self.gap_minutes / (24 * 60))
        ranges_df = (
            _with_date_columns(partial_df)
            .select(*map(F.unix_date, _DATE_SOURCE_COLUMNS))
            .distinct()
        )
        days = {
            day
            for start, end in ranges_df.collect()
            for day in range(start - margin_days, end + margin_days + 1)
        }
        overlap_predicates = ["false"]
        for _, group in groupby(
            enumerate(sorted(days)), lambda pair: pair[1] - pair[0]
        ):
            consecutive_days = [day for _, day in group]
            overlap_predicates.append(
                f"last_day >= date_from_unix_date({consecutive_days[0]}) "
                f"AND first_day <= date_from_unix_date({consecutive_days[-1]})"
            )
        bounds_df = partial_df.groupBy(ORDER_COL).agg(
            add_minutes(F.min(START), -self.gap_minutes).alias("earliest"),
            add_minutes(F.max(END), self.gap_minutes).alias("latest"),
        )

        def filter_nearby_sessions(stored_df: DataFrame) -> DataFrame:
            joined_df = stored_df.filter(" OR ".join(overlap_predicates)).join(
                bounds_df, ORDER_COL
            )
            return joined_df.filter(
                (F.col(END) >= F.col("earliest")) & (F.col(START) <= F.col("latest"))
            )

        return self.runs.read(batch_id, filter_nearby_sessions)

    def result(self) -> DataFrame:
        # A session's count never decreases, so it is safe to filter before deduplicating versions.
        bursts_df = self.runs.read(
            narrow=lambda df: df.filter(F.col(COUNT_COL) >= self.min_rows)
        )
        return bursts_df.drop(*_DATE_SOURCE_COLUMNS)


def stream_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows_per_batch: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Stream the fact table and return sessions of six or more rows at most ten minutes apart."""
    job = StreamingBursts(spark, output_dir or make_unique_path(spark, "live-bursts"))
    return job.catch_up(Warehouse(spark, data_dir), FACT_TABLE, rows_per_batch)
