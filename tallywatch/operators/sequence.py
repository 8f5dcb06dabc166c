"""Skew-tolerant row numbers, lag values and running sums within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.operators.skew import HotKeys
from tallywatch.storage.folders import materialize


def add_sequence_columns(
    df: DataFrame,
    hot_keys: HotKeys,
    sort_cols: Sequence[str],
    value: Column | None = None,
) -> DataFrame:
    """Add window columns per ``hot_keys.columns`` group, sorted by ``sort_cols`` ascending, nulls first.

    Adds ``position`` (1-based), ``previous`` (a struct of the preceding row's sort columns, null on
    the first row) and ``running_sum`` (of the non-null expression ``value``). Group keys must not
    be null. Regular groups use a single window; hot groups are range-partitioned, processed in
    parallel and then combined using per-range offsets.
    """
    keys = list(hot_keys.columns)
    value = F.lit(0) if value is None else value
    if not hot_keys:
        return _apply_sequence_window(df, keys, sort_cols, value)
    non_skewed = _apply_sequence_window(
        df.filter(~hot_keys.is_hot()), keys, sort_cols, value
    )
    return non_skewed.unionByName(
        _apply_sequence_window_by_range(
            df.filter(hot_keys.is_hot()), keys, sort_cols, value
        )
    )


def _apply_sequence_window(
    df: DataFrame, keys: list[str], sort_cols: Sequence[str], value: Column
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*sort_cols)
    return df.withColumns(
        {
            "position": F.row_number().over(window).cast("long"),
            "previous": F.lag(F.struct(*sort_cols)).over(window),
            "running_sum": F.sum(value).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    )


def _apply_sequence_window_by_range(
    df: DataFrame, keys: list[str], sort_cols: Sequence[str], value: Column
) -> DataFrame:
    # Using the input partition ID as the last sort key lets duplicate rows span multiple ranges.
    # Range boundaries are nondeterministic, so materialize the result to keep them stable.
    partitioned = materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*keys, *sort_cols, "_origin")
        .withColumn("_range", F.spark_partition_id())
        .drop("_origin"),
        "ranges",
    )
    range_keys = [*keys, "_range"]
    range_window = Window.partitionBy(*keys).orderBy("_range")
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        partitioned.groupBy(range_keys)
        .agg(
            F.count("*").alias("rows"),
            F.sum(value).alias("subtotal"),
            F.max(F.struct(*sort_cols)).alias("last_row"),
        )
        .select(
            *range_keys,
            F.coalesce(F.sum("rows").over(preceding_window), F.lit(0)).alias(
                "_rows_before"
            ),
            F.coalesce(F.sum("subtotal").over(preceding_window), F.lit(0)).alias(
                "_sum_before"
            ),
            F.lag("last_row").over(range_window).alias("_row_before"),
        )
    )
    return _apply_sequence_window(
        partitioned.join(offsets, range_keys), range_keys, sort_cols, value
    ).select(
        *df.columns,
        (F.col("_rows_before") + F.col("position")).alias("position"),
        F.coalesce("previous", "_row_before").alias("previous"),
        (F.col("_sum_before") + F.col("running_sum")).alias("running_sum"),
    )
