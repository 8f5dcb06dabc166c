"""Audit the schema and data quality of source tables before a report depends on them."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.columns import ORDER_COL, TIMESTAMP_COL
from tallywatch.functions.times import to_utc_time
from tallywatch.sources.feed import FEED_TABLE
from tallywatch.sources.transactions import ARCHIVE_TABLE, FACT_TABLE, LEGACY_TABLE
from tallywatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CANDIDATE_TABLES = (
    FACT_TABLE,
    LEGACY_TABLE,
    "transaction_changes",
    "service_orders",
    FEED_TABLE,
    ARCHIVE_TABLE,
)

_COUNT_COLUMNS = ("row_count", "null_entities", "null_timestamps", "bad_timestamps")


@dataclass(frozen=True)
class SourceAudit:
    """Audit result: one ``findings`` row per candidate, and the tables found alongside them."""

    findings: DataFrame
    existing_tables: list[str]


def audit_tables(
    warehouse: Warehouse,
    candidates: Sequence[str] = (),
    entity_column: str = ORDER_COL,
    time_column: str = TIMESTAMP_COL,
) -> SourceAudit:
    """Audit the candidate tables, or every table in the default namespace if none are given.

    A table that has both columns is scanned once, reading only those columns, to count its rows
    and its null or unparsable values. For any other table the counts are null.
    """
    existing_tables = warehouse.tables_near(candidates)
    log.info("Existing tables: %s", ", ".join(existing_tables) or "none")
    table_names = dict.fromkeys(candidates or existing_tables)
    if not table_names:
        raise ValueError("There are no tables to audit.")
    findings = [
        _audit_table(warehouse, name, entity_column, time_column)
        for name in table_names
    ]
    return SourceAudit(reduce(DataFrame.unionByName, findings), existing_tables)


def _audit_table(
    warehouse: Warehouse, table_name: str, entity_column: str, time_column: str
) -> DataFrame:
    table = warehouse.find(table_name)
    columns = [] if table is None else table.columns
    if entity_column in columns and time_column in columns:
        raw_timestamp = table[time_column]
        parsed_timestamp = to_utc_time(
            raw_timestamp, table.schema[time_column].dataType
        )
        counts = table.agg(
            F.count("*"),
            F.count_if(table[entity_column].isNull()),
            F.count_if(raw_timestamp.isNull()),
            F.count_if(raw_timestamp.isNotNull() & parsed_timestamp.isNull()),
        )
    else:
        counts = warehouse.spark.range(0, 1, 1, 1).select(
            [F.lit(None).cast("long")] * len(_COUNT_COLUMNS)
        )
    return counts.toDF(*_COUNT_COLUMNS).select(
        F.lit(table_name).alias("table_name"),
        F.lit(table is not None).alias("table_exists"),
        F.lit(entity_column in columns).alias("has_entity"),
        F.lit(time_column in columns).alias("has_timestamp"),
        *_COUNT_COLUMNS,
    )


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each candidate source exists, has the required columns and has valid values."""
    return audit_tables(Warehouse(spark, data_dir), CANDIDATE_TABLES).findings
