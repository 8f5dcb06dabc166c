"""Incrementally merge a batch into a stored table, reading only the affected rows."""

from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.columns import COUNT_COL, DATE_COL, ORDER_COL, ORDER_DAY_KEYS
from tallywatch.storage.folders import cached
from tallywatch.storage.tables import AppendTable, KeyedTable, DataFrameFilter

# Maximum number of order IDs worth pushing down to a scan as an IN filter.
_MAX_PUSHDOWN_ORDERS = 1000


def make_date_filter(updates: DataFrame, margin: int = 0) -> DataFrameFilter:
    """Build a filter for stored rows within ``margin`` days of any date in ``updates``.

    The dates are inlined as literals; their number is bounded by the calendar. Files are sorted by
    date, so the scan can use Parquet statistics to skip files and pages with no matching dates.
    """
    date_rows = updates.select(F.unix_date(DATE_COL)).distinct().collect()
    days = sorted(
        {day + offset for (day,) in date_rows for offset in range(-margin, margin + 1)}
    )
    dates_sql = ", ".join(f"date_from_unix_date({day})" for day in days)
    return lambda df: df.filter(f"{DATE_COL} IN ({dates_sql})" if days else "false")


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = right.select(*[F.col(key).alias(f"_other_{key}") for key in keys])
    return left.join(
        right_keys, [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys], how
    )


def make_order_filter(updates: DataFrame) -> DataFrameFilter:
    """Build a null-safe filter for stored rows whose order appears in ``updates``.

    Small sets of order IDs are inlined as literals, so the scan can use Parquet statistics for
    data skipping. Larger sets use a semi join.
    """
    orders = updates.select(ORDER_COL).distinct()
    get_order_ids = cache(
        lambda: [order for (order,) in orders.take(_MAX_PUSHDOWN_ORDERS + 1)]
    )

    def filter_orders(df: DataFrame) -> DataFrame:
        if len(get_order_ids()) > _MAX_PUSHDOWN_ORDERS:
            return _null_safe_join(df, orders, [ORDER_COL], "left_semi")
        matches_order = F.col(ORDER_COL).isin(
            [order for order in get_order_ids() if order is not None]
        )
        return df.filter(
            matches_order | (F.col(ORDER_COL).isNull() & F.lit(None in get_order_ids()))
        )

    return filter_orders


def extend_series(
    series: KeyedTable, index: KeyedTable, batch_id: int, daily_counts: DataFrame
) -> DataFrame:
    """Merge a batch's daily counts and return the full history of the affected orders.

    Each batch writes the full series for those orders. The caller then records the batch ID as
    their ``last_load`` in ``index``, which has one row per order. Later batches therefore read only
    the directories where their orders were last written and never load inactive orders' history.
    """
    if series.has(batch_id) or series.is_new():
        series.write(batch_id, daily_counts)
        return series.written_by(batch_id)
    with cached(daily_counts):
        order_filter = make_order_filter(daily_counts)
        last_loads = (
            index.read(batch_id, order_filter).select("last_load").distinct().collect()
        )
        combined = series.read(
            batch_id, order_filter, [load for (load,) in last_loads]
        ).unionByName(daily_counts)
        series.write(
            batch_id,
            combined.groupBy(*ORDER_DAY_KEYS).agg(F.sum(COUNT_COL).alias(COUNT_COL)),
        )
    return series.written_by(batch_id)


def _read_existing_rows(
    table: AppendTable, batch_id: int, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Read rows from earlier batches matching ``updates`` on ``keys``, which must include the date."""
    date_filter = make_date_filter(updates)
    return table.read(
        batch_id,
        lambda df: _null_safe_join(date_filter(df), updates, keys, "left_semi"),
    )


def upsert_aggregates(
    table: KeyedTable,
    batch_id: int,
    updates: DataFrame,
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> None:
    """Upsert one row per key into a date-keyed table, merging each column with its aggregate function."""
    if table.has(batch_id) or table.is_new():
        table.write(batch_id, updates)
        return
    with cached(updates):
        combined = _read_existing_rows(
            table, batch_id, updates, table.keys
        ).unionByName(updates)
        agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
        table.write(batch_id, combined.groupBy(table.keys).agg(*agg_exprs))


def append_new_rows(table: AppendTable, batch_id: int, df: DataFrame) -> DataFrame:
    """Deduplicate dated rows, append those not already in the table, and return the appended rows."""
    columns = table.schema.names
    incoming = df.select(columns).distinct()
    if table.has(batch_id) or table.is_new():
        table.write(batch_id, incoming)
    else:
        with cached(incoming):
            existing = _read_existing_rows(table, batch_id, incoming, columns)
            table.write(
                batch_id, _null_safe_join(incoming, existing, columns, "left_anti")
            )
    return table.written_by(batch_id)
