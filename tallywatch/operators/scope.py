"""Date and order filters that define a report's scope.

Filtering by date changes the baselines and therefore the scores. Filtering by order does not affect
the scores of the remaining orders.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.columns import DATE_COL, ORDER_COL, TIMESTAMP_COL
from tallywatch.functions.times import date_literal
from tallywatch.operators.skew import balanced_join, align_join_key_types

ORDER_LIST_LIMIT = 5000

Selection = DataFrame | Collection | None


def keep_dates(
    df: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Filter to dates from ``start`` to ``end`` inclusive. Null dates are always dropped."""
    df = df.filter(
        F.col(TIMESTAMP_COL if TIMESTAMP_COL in df.columns else DATE_COL).isNotNull()
    )
    if start is not None:
        df = df.filter(F.col(DATE_COL) >= date_literal(start))
    if end is not None:
        df = df.filter(F.col(DATE_COL) <= date_literal(end))
    return df


def drop_null_order_or_date(df: DataFrame) -> DataFrame:
    """Drop rows with a null date or order ID."""
    return keep_dates(df).filter(F.col(ORDER_COL).isNotNull())


def keep_orders(
    df: DataFrame, orders: Selection, *, aggregated: bool = False
) -> DataFrame:
    """Filter to the selected orders, given as a collection or a DataFrame of any size.

    An empty selection keeps every row. Null entries match nothing, and duplicates have no effect.
    Set ``aggregated`` to skip skew handling for inputs without hot keys, such as daily counts.
    """
    if not isinstance(orders, DataFrame):
        return df.filter(F.col(ORDER_COL).isin(*orders)) if orders else df
    if orders.isEmpty():
        return df
    join = DataFrame.join if aggregated else balanced_join
    selected = align_join_key_types(
        df, orders.select(ORDER_COL), [ORDER_COL]
    ).distinct()
    return join(df, selected, [ORDER_COL], "left_semi").to(df.schema)


def get_watchlist(watchlists: DataFrame, list_name: str) -> DataFrame:
    """Return the order IDs in the named watchlist, as a selection for :func:`keep_orders`."""
    return watchlists.filter(F.col("list_name") == list_name).select(ORDER_COL)


def get_date_range(df: DataFrame) -> DataFrame:
    """Return one row with ``min_date`` and ``max_date``; both are null if no row has a date."""
    return df.agg(F.min(DATE_COL).alias("min_date"), F.max(DATE_COL).alias("max_date"))


def order_list(df: DataFrame, limit: int = ORDER_LIST_LIMIT) -> DataFrame:
    """Return the first distinct order IDs (ascending, nulls first) for an analyst to select from."""
    return df.select(ORDER_COL).distinct().orderBy(ORDER_COL).limit(limit)
