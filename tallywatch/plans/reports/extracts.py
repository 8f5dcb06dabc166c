"""Transaction-level extracts for reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallywatch.columns import (
    COUNT_COL,
    DATE_COL,
    ORDER_COL,
    ORDER_DAY_KEYS,
    TIMESTAMP_COL,
)
from tallywatch.operators.detect import detect
from tallywatch.operators.results import filter_transactions_by_order_days
from tallywatch.operators.scope import (
    drop_null_order_or_date,
    keep_dates,
    keep_orders,
    get_watchlist,
)
from tallywatch.sources.transactions import read_transactions
from tallywatch.sources.warehouse import read_table
from tallywatch.storage.folders import materialize

SPRING_START = date(2024, 2, 1)
SPRING_END = date(2024, 5, 31)

_EXTRACT_COLUMNS = ("transaction_id", ORDER_COL, TIMESTAMP_COL, DATE_COL, "amount")


def filter_date_range(
    spark: SparkSession,
    data_dir: str,
    start: date | None = SPRING_START,
    end: date | None = SPRING_END,
) -> DataFrame:
    """Return the transactions dated from ``start`` to ``end``, inclusive."""
    return keep_dates(read_transactions(spark, data_dir), start, end).select(
        *_EXTRACT_COLUMNS
    )


def filter_entities(
    spark: SparkSession, data_dir: str, list_name: str = "disputed"
) -> DataFrame:
    """Return all transactions for the orders on a watchlist, including those with a null date."""
    watchlist = get_watchlist(read_table(spark, data_dir, "watchlists"), list_name)
    return keep_orders(
        read_transactions(spark, data_dir).select(*_EXTRACT_COLUMNS), watchlist
    )


def filter_transactions(
    spark: SparkSession,
    data_dir: str,
    start: date | None = SPRING_START,
    end: date | None = SPRING_END,
    list_name: str = "warranty",
) -> DataFrame:
    """Return the transactions in a date range for the orders on a watchlist."""
    watchlist = get_watchlist(read_table(spark, data_dir, "watchlists"), list_name)
    return keep_orders(filter_date_range(spark, data_dir, start, end), watchlist)


def anomalous_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction that falls on an anomalous order-day."""
    transactions = drop_null_order_or_date(read_transactions(spark, data_dir))
    anomalies = materialize(
        detect(transactions).select(*ORDER_DAY_KEYS, COUNT_COL), "anomalies"
    )
    extract = transactions.select(
        *_EXTRACT_COLUMNS, "channel", "payment_method", "note"
    )
    return filter_transactions_by_order_days(extract, anomalies)
