"""Card velocity check: detect cards that are used many times within one hour."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywatch.columns import DATE_COL, TIMESTAMP_COL
from tallywatch.functions.times import add_minutes, epoch_minute, time_bucket_start
from tallywatch.operators.incremental import append_new_rows, make_date_filter
from tallywatch.operators.scope import keep_dates
from tallywatch.sources.transactions import FACT_TABLE, as_transactions
from tallywatch.sources.warehouse import Warehouse
from tallywatch.storage.folders import make_unique_path
from tallywatch.storage.tables import AppendTable, KeyedTable
from tallywatch.streaming.inbox import ROWS_PER_BATCH
from tallywatch.streaming.runner import StreamJob, transaction_schema

WINDOW_MINUTES = 60
STEP_MINUTES = 15

_CARD_USE_SCHEMA = f"card_token string, transaction_id bigint, {TIMESTAMP_COL} timestamp_ntz, {DATE_COL} date"
_WINDOW_SCHEMA = (
    "card_token string, window_start timestamp_ntz, use_count bigint, "
    "first_use timestamp_ntz, last_use timestamp_ntz"
)


def _aggregate_by_step(card_uses: DataFrame, is_new: bool) -> DataFrame:
    return (
        card_uses.withColumn("step", time_bucket_start(TIMESTAMP_COL, STEP_MINUTES))
        .groupBy("card_token", "step")
        .agg(
            F.count("*").alias("uses"),
            F.min(TIMESTAMP_COL).alias("first_use"),
            F.max(TIMESTAMP_COL).alias("last_use"),
        )
        .withColumn("is_new", F.lit(is_new))
    )


def _build_candidate_window(offset_minutes: int) -> Column:
    """Aggregate the sliding window that starts ``offset_minutes`` before the current time bucket.

    The result is null unless this is the window's first non-empty bucket and the window contains a
    new card use.
    """
    card_window = Window.partitionBy("card_token").orderBy("minute")
    window_frame = card_window.rangeBetween(0, WINDOW_MINUTES - offset_minutes - 1)
    gap_minutes = F.col("minute") - F.lag("minute").over(card_window)
    return F.when(
        (gap_minutes.isNull() | (gap_minutes > offset_minutes))
        & F.bool_or("is_new").over(window_frame),
        F.struct(
            add_minutes(F.col("step"), -offset_minutes).alias("window_start"),
            F.sum("uses").over(window_frame).alias("use_count"),
            F.min("first_use").over(window_frame).alias("first_use"),
            F.max("last_use").over(window_frame).alias("last_use"),
        ),
    )


def compute_updated_windows(new_uses: DataFrame, existing_uses: DataFrame) -> DataFrame:
    """Recompute the sliding windows that contain a new card use, counting new and existing uses.

    Uses are pre-aggregated into time buckets, so a card's rows in a task are bounded by the time
    range. Each card's buckets are then scanned in order. Every window is complete when emitted, so
    a task never has to buffer its windows, which outnumber its buckets several times over.
    """
    affected_cards = new_uses.select("card_token").distinct()
    existing_buckets = _aggregate_by_step(existing_uses, is_new=False).join(
        affected_cards, "card_token", "left_semi"
    )
    buckets = _aggregate_by_step(new_uses, is_new=True).unionByName(existing_buckets)
    windows = [
        _build_candidate_window(offset)
        for offset in range(0, WINDOW_MINUTES, STEP_MINUTES)
    ]
    return (
        buckets.withColumn("minute", epoch_minute(F.col("step")))
        .select("card_token", F.array(*windows).alias("windows"))
        .select("card_token", F.inline_outer("windows"))
        .dropna(subset="window_start")
    )


class CardVelocity(StreamJob):
    """Find one-hour windows in which a card has at least ``min_uses`` uses after deduplication."""

    schema = transaction_schema("transaction_id", "card_token")
    first_table = "uses"

    def __init__(self, spark: SparkSession, output_dir: str, min_uses: int = 5):
        super().__init__(spark, output_dir)
        self.min_uses = min_uses
        self.uses = AppendTable(spark, f"{output_dir}/uses", _CARD_USE_SCHEMA)
        self.busy = KeyedTable(
            spark,
            f"{output_dir}/busy_windows",
            _WINDOW_SCHEMA,
            ["card_token", "window_start"],
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        card_transactions = keep_dates(as_transactions(batch_df)).filter(
            F.col("card_token").isNotNull()
        )
        new_uses = append_new_rows(self.uses, batch_id, card_transactions)
        existing_uses = self.uses.read(batch_id, make_date_filter(new_uses, margin=1))
        windows = compute_updated_windows(new_uses, existing_uses)
        self.busy.write(batch_id, windows.filter(F.col("use_count") >= self.min_uses))

    def result(self) -> DataFrame:
        return self.busy.read()


def stream_card_velocity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows_per_batch: int = ROWS_PER_BATCH,
) -> DataFrame:
    """Stream the fact table and return the one-hour windows with five or more uses of a card."""
    job = CardVelocity(spark, output_dir or make_unique_path(spark, "live-velocity"))
    return job.catch_up(Warehouse(spark, data_dir), FACT_TABLE, rows_per_batch)
