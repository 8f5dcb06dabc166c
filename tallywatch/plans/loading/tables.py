"""Load source tables by name and normalize them to the detector's input schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.columns import DATE_COL, TIMESTAMP_COL
from tallywatch.sources.transactions import (
    ARCHIVE_TABLE,
    FACT_TABLE,
    LEGACY_TABLE,
    as_transactions,
    open_transactions,
)
from tallywatch.sources.warehouse import Warehouse, read_table


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive table, falling back to the fact table if it is unreadable."""
    _, df = Warehouse(spark, data_dir).open_first([ARCHIVE_TABLE, FACT_TABLE])
    return df


def load_transactions(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Load the archive table, or the legacy table as a fallback, with UTC timestamps and dates.

    An unparsable timestamp becomes null, or fails the job if ``strict`` is set.
    """
    warehouse = Warehouse(spark, data_dir)
    _, transactions = open_transactions(
        warehouse, [ARCHIVE_TABLE, LEGACY_TABLE], strict=strict
    )
    return transactions


def normalize_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw legacy timestamp alongside its parsed UTC timestamp and date."""
    legacy = read_table(spark, data_dir, LEGACY_TABLE).withColumn(
        "written_time", F.col(TIMESTAMP_COL)
    )
    transactions = as_transactions(legacy, name=LEGACY_TABLE, strict=False)
    return transactions.select(
        "transaction_id", "written_time", TIMESTAMP_COL, DATE_COL
    )
