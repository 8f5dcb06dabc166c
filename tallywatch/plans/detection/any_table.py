"""Anomaly detection for any table with an entity column and a time column."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.columns import ORDER_COL
from tallywatch.operators.detect import Thresholds, detect
from tallywatch.operators.scope import keep_dates
from tallywatch.sources.transactions import open_transactions
from tallywatch.sources.warehouse import Warehouse


class TableBinding(NamedTuple):
    """A table to monitor, with its entity and time columns and a label for its results."""

    name: str
    table: str
    entity_column: str
    time_column: str


TABLE_BINDINGS = (
    TableBinding("supplier", "lineitem", "l_suppkey", "l_shipdate"),
    TableBinding("user", "events", "user_id", "ts"),
    TableBinding("type", "events", "event_type", "ts"),
    TableBinding("customer", "orders", "o_custkey", "o_orderdate"),
)


def detect_for_bindings(
    warehouse: Warehouse,
    bindings: Sequence[TableBinding],
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Union the anomalies of all bindings. Entity keys are cast to string only after grouping."""

    def detect_for_binding(binding: TableBinding) -> DataFrame:
        _, transactions = open_transactions(
            warehouse, [binding.table], binding.entity_column, binding.time_column
        )
        anomalies = detect(keep_dates(transactions), thresholds)
        label_cols = [
            F.lit(binding.name).alias("binding"),
            F.col(ORDER_COL).cast("string").alias("entity"),
        ]
        return anomalies.select(*label_cols, "*").drop(ORDER_COL)

    return reduce(DataFrame.unionByName, map(detect_for_binding, bindings))


def detect_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily anomalies for suppliers, users, event types and customers in their source tables."""
    return detect_for_bindings(Warehouse(spark, data_dir), TABLE_BINDINGS)
