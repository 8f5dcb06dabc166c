"""Split a growing table into numbered batches using ingestion-time watermarks."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.storage.tables import AppendTable


def _timestamp_literal(moment: datetime) -> Column:
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def arrived_after(watermark: datetime | None) -> Column:
    """Return a predicate for rows ingested after ``watermark``, or for all rows if it is None."""
    return (
        F.lit(True)
        if watermark is None
        else F.col("ingested_at") > _timestamp_literal(watermark)
    )


def arrival_marks(
    df: DataFrame, base_path: str, cutoffs: Sequence[date]
) -> list[datetime]:
    """Return each batch's inclusive ``ingested_at`` high watermark, in ascending order.

    The first call creates one batch ending before each cutoff and a final batch ending at the
    latest row. Watermarks are persisted under ``base_path``, so later calls return the same
    batches, plus one more if rows have arrived since. New rows must therefore not have a backdated
    ingestion time.
    """
    table = AppendTable(
        df.sparkSession, f"{base_path}/arrival_marks", "mark timestamp_ntz"
    )
    watermarks = sorted(watermark for (watermark,) in table.read().collect())
    last_watermark = max(watermarks, default=None)
    max_ingested_at = (
        df.filter(arrived_after(last_watermark)).agg(F.max("ingested_at")).first()[0]
    )
    if max_ingested_at is None:
        return watermarks
    batch_ends = (
        datetime.combine(cutoff, time()) - timedelta(microseconds=1)
        for cutoff in cutoffs
    )
    new_watermarks = (
        [max_ingested_at]
        if watermarks
        else [*sorted(min(end, max_ingested_at) for end in batch_ends), max_ingested_at]
    )
    watermark_col = F.explode(F.array(*map(_timestamp_literal, new_watermarks))).alias(
        "mark"
    )
    table.write(
        table.next_batch(), df.sparkSession.range(0, 1, 1, 1).select(watermark_col)
    )
    return watermarks + new_watermarks
