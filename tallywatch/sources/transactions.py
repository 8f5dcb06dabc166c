"""Normalize any table with an entity column and a time column to the transaction schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from tallywatch.columns import DATE_COL, ORDER_COL, TIMESTAMP_COL
from tallywatch.functions.times import instant_to_utc, to_utc_time
from tallywatch.sources.warehouse import Warehouse, read_table

FACT_TABLE = "service_transactions"
LEGACY_TABLE = "legacy_transactions"
ARCHIVE_TABLE = "archive.facts.transactions"


def require_columns(df: DataFrame, name: str, columns: Sequence[str]) -> None:
    """Raise ValueError if a required column is missing. Matching is case-sensitive."""
    for column in columns:
        if column not in df.columns:
            raise ValueError(f"Table {name} has no column named '{column}'.")


def as_transactions(
    source_df: DataFrame,
    entity_column: str = ORDER_COL,
    time_column: str = TIMESTAMP_COL,
    *,
    name: str = "<DataFrame>",
    strict: bool = True,
    iso_only: bool = True,
    day_zone: str = "UTC",
) -> DataFrame:
    """Validate a source and normalize it to the standard entity, timestamp and date columns.

    The entity column is renamed to ``orderservice`` and keeps its type. The time column becomes
    ``transaction_timestamp`` in UTC, followed by ``transaction_date``, its date in ``day_zone``.
    All rows and all other columns pass through, except source columns that collide with one of
    these three names.

    Strings must be ISO dates or timestamps. If ``iso_only`` is False, any value that Spark can cast
    to a timestamp is accepted and parsed in the session time zone. Unparsable values fail the job
    if ``strict``, and become null otherwise. ``name`` identifies the source in error messages.
    """
    require_columns(source_df, name, [time_column, entity_column])
    source_time = _column(time_column)
    source_type = source_df.schema[time_column].dataType
    if isinstance(source_type, (TimestampType, DateType)):
        timestamp = to_utc_time(source_time, source_type).alias(TIMESTAMP_COL)
    else:
        timestamp = _column(time_column, TIMESTAMP_COL)
        if not isinstance(source_type, TimestampNTZType):
            source_df = _parse_in_place(source_df, time_column, name, strict, iso_only)

    # Cast the source column directly where possible, so date filters are pushed down to the scan.
    session_zone = source_df.sparkSession.conf.get(
        "spark.sql.session.timeZone"
    ).removeprefix("Etc/")
    cast_zone = session_zone if isinstance(source_type, TimestampType) else "UTC"
    if isinstance(source_type, DateType) or day_zone == cast_zone:
        date = source_time.cast("date")
    else:
        date = F.convert_timezone(F.lit("UTC"), F.lit(day_zone), timestamp).cast("date")

    columns = []
    for column in source_df.columns:
        if column == entity_column:
            columns.append(_column(column, ORDER_COL))
        elif column == time_column:
            columns += [timestamp, date.alias(DATE_COL)]
        elif column.lower() not in (ORDER_COL, TIMESTAMP_COL, DATE_COL):
            columns.append(_column(column))
    return source_df.select(columns)


def _parse_in_place(
    source_df: DataFrame, time_column: str, name: str, strict: bool, iso_only: bool
) -> DataFrame:
    raw = _column(time_column)
    if iso_only:
        parsed = to_utc_time(raw, source_df.schema[time_column].dataType)
    else:
        parsed = instant_to_utc(raw.try_cast("timestamp"))
    if strict:
        error_message = F.concat(
            F.lit(f"Unparsable {time_column} in {name}: "), raw.cast("string")
        )
        parsed = F.when(
            raw.isNotNull(), F.coalesce(parsed, F.raise_error(error_message))
        )
    # The generator stops the optimizer from repeating the parse in every filter on this column.
    return source_df.withColumn(time_column, F.explode(F.array(parsed)))


def _column(name: str, alias: str | None = None) -> Column:
    """Reference a column by literal name, skipping redundant aliases that prevent shuffle reuse."""
    column = F.col("`{}`".format(name.replace("`", "``")))
    return column if alias in (None, name) else column.alias(alias)


def open_transactions(
    warehouse: Warehouse,
    candidates: Sequence[str],
    entity_column: str = ORDER_COL,
    time_column: str = TIMESTAMP_COL,
    **options,
) -> tuple[str, DataFrame]:
    """Return the first readable table's name and rows, normalized by :func:`as_transactions`."""
    name, source_df = warehouse.open_first(candidates)
    return name, as_transactions(
        source_df, entity_column, time_column, name=name, **options
    )


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table from a warehouse directory and add the transaction date."""
    return as_transactions(read_table(spark, data_dir, FACT_TABLE), name=FACT_TABLE)


def read_legacy_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the legacy table from a warehouse directory; unparsable timestamps become null."""
    return as_transactions(
        read_table(spark, data_dir, LEGACY_TABLE), name=LEGACY_TABLE, strict=False
    )
