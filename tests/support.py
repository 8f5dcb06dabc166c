"""Helpers for building small tables and comparing results."""

import math
import uuid
from collections.abc import Callable
from datetime import date, datetime, time, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tallywatch.columns import COUNTS_SCHEMA
from tallywatch.plain_sql import plain_sql
from tallywatch.sources.transactions import as_transactions

FIRST_DAY = date(2024, 1, 1)

# Daily count series, each covering one detection rule.
SERIES = {
    "spike": [2] * 19 + [22],
    "dip": [21] * 19 + [1],
    "edge": [1] * 9 + [2],
    "short": [1] * 8 + [100],
    "flat": [5] * 12,
    "single": [7],
    "gappy": [3, 0, 0] * 10,
    None: [1] * 16 + [18],
}


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(days=offset)


def noon(offset: int) -> datetime:
    return datetime.combine(day(offset), time(12))


def arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from a DDL schema and tuple or dict rows. Dicts may omit columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def make_counts_df(spark: SparkSession, series: dict) -> DataFrame:
    """Build a DataFrame from each order's consecutive daily counts, omitting zero-count days."""
    rows = [
        (order, day(i), n)
        for order, counts in series.items()
        for i, n in enumerate(counts)
        if n
    ]
    return make_df(spark, COUNTS_SCHEMA, rows)


def make_transactions_df(
    spark: SparkSession, series: dict, order_type: str = "bigint"
) -> DataFrame:
    """Build transactions, timestamped at noon, that aggregate to the given daily counts."""
    rows = [
        (order, noon(i))
        for order, counts in series.items()
        for i, n in enumerate(counts)
        for _ in range(n)
    ]
    return as_transactions(
        make_df(
            spark,
            f"orderservice {order_type}, transaction_timestamp timestamp_ntz",
            rows,
        )
    )


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[column.to_pylist() for column in table.columns]))


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan chosen by AQE."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    try:
        action()
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def measure_rows_scanned(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of rows its tasks read from files and caches."""
    return sum(stage.inputRecords() for stage in _collect_stage_metrics(spark, action))


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return its total shuffle write size in bytes."""
    return sum(
        stage.shuffleWriteBytes() for stage in _collect_stage_metrics(spark, action)
    )


def query(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB over the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match as multisets: floats within the tolerance, other values exactly."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_rows(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row), f"{row} != {expected_row}"
        assert all(
            _values_match(a, b, tolerance) for a, b in zip(row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_plain_sql(result_df: DataFrame, job, data_dir: str) -> int:
    """Assert that the schema and rows match the job's reference SQL, and return the row count."""
    expected = query(data_dir, plain_sql(job))
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert result_df.schema.simpleString() == expected_schema.simpleString(), (
        result_df.schema,
        expected_schema,
    )
    assert_same_rows(result_df, expected)
    return expected.num_rows
