"""Detect inactivity gaps in established orders, which a detector based on active days misses."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywatch.columns import COUNTS_SCHEMA, DATE_COL, ORDER_COL, ORDER_DAY_KEYS
from tallywatch.operators.detect import count_daily
from tallywatch.operators.incremental import extend_series, make_order_filter
from tallywatch.operators.scope import keep_dates
from tallywatch.sources.transactions import FACT_TABLE, as_transactions
from tallywatch.sources.warehouse import Warehouse
from tallywatch.storage.folders import make_unique_path
from tallywatch.storage.tables import KeyedTable
from tallywatch.streaming.inbox import ROWS_PER_BATCH
from tallywatch.streaming.runner import StreamJob, transaction_schema

_KEYS = [ORDER_COL, "last_active"]
_ORDER_SCHEMA = f"{ORDER_COL} bigint, last_load bigint, last_active date"
_GAP_SCHEMA = f"{ORDER_COL} bigint, last_active date, resumed_on date"


class InactivityGaps(StreamJob):
    """Find gaps of at least ``min_silent_days`` after an order has ``min_active_days`` active days.

    The as-of date is the latest event date seen in any row. The ``silences`` table stores each
    established order's long gaps and its open-ended trailing gap, and is updated only when that
    order has new rows. The length of an open gap is computed at read time, so inactive orders add
    no work to a batch.
    """

    schema = transaction_schema()
    first_table = "daily_counts"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        orders: DataFrame,
        min_silent_days: int = 7,
        min_active_days: int = 10,
    ):
        super().__init__(spark, output_dir)
        self.closings = orders.select(
            ORDER_COL, F.col("closed_at").cast("date").alias("closed_on")
        )
        self.min_silent_days = min_silent_days
        self.min_active_days = min_active_days
        self.counts = KeyedTable(
            spark,
            f"{output_dir}/daily_counts",
            COUNTS_SCHEMA,
            ORDER_DAY_KEYS,
            ORDER_COL,
        )
        self.orders = KeyedTable(
            spark, f"{output_dir}/orders", _ORDER_SCHEMA, [ORDER_COL], ORDER_COL
        )
        self.silences = KeyedTable(
            spark, f"{output_dir}/silences", _GAP_SCHEMA, _KEYS, ORDER_COL
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_counts = count_daily(keep_dates(as_transactions(batch_df)))
        history = extend_series(self.counts, self.orders, batch_id, daily_counts)
        last_active_dates = history.groupBy(ORDER_COL).agg(
            F.max(DATE_COL).alias("last_active")
        )
        self.orders.write(
            batch_id, last_active_dates.withColumn("last_load", F.lit(batch_id))
        )
        existing_gaps = self.silences.read(batch_id, make_order_filter(history))
        self.silences.replace(batch_id, existing_gaps, self._gaps(history))

    def result(self) -> DataFrame:
        orders = self.orders.read(before=self.silences.next_batch())
        return self._silences(
            self.silences.read(), orders.agg(F.max("last_active")).scalar()
        )

    def _gaps(self, active_days: DataFrame) -> DataFrame:
        order_window = Window.partitionBy(ORDER_COL).orderBy(DATE_COL)
        is_long_gap = F.datediff("resumed_on", "last_active") > self.min_silent_days
        return (
            active_days.filter(F.col(ORDER_COL).isNotNull())
            .select(
                ORDER_COL,
                F.col(DATE_COL).alias("last_active"),
                F.lead(DATE_COL).over(order_window).alias("resumed_on"),
                (F.row_number().over(order_window) >= self.min_active_days).alias(
                    "established"
                ),
            )
            .filter(F.col("established") & (F.col("resumed_on").isNull() | is_long_gap))
        )

    def _silences(self, gaps: DataFrame, as_of_date: Column) -> DataFrame:
        """Return the gaps that reached ``min_silent_days``, unless the order was closed by then."""
        gap_end_date = F.coalesce(F.date_sub("resumed_on", 1), as_of_date)
        closed_by_threshold = F.col("closed_on") <= F.date_add(
            "last_active", self.min_silent_days
        )
        return (
            gaps.withColumn("silent_days", F.datediff(gap_end_date, "last_active"))
            .filter(F.col("silent_days") >= self.min_silent_days)
            .join(self.closings, ORDER_COL, "left")
            .filter(~closed_by_threshold.eqNullSafe(True))
            .drop("closed_on")
        )


def stream_silences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows_per_batch: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Stream the fact table and return gaps of a week or more in established, open orders."""
    warehouse = Warehouse(spark, data_dir)
    job_dir = output_dir or make_unique_path(spark, "live-silences")
    job = InactivityGaps(spark, job_dir, warehouse.table("service_orders"))
    return job.catch_up(warehouse, FACT_TABLE, rows_per_batch)
