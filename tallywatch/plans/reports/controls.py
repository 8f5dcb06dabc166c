"""Build the filter options for each saved report: available date range and selectable orders."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywatch.columns import COUNT_COL, DATE_COL, ORDER_COL
from tallywatch.functions.values import sum_or_zero
from tallywatch.operators.scope import ORDER_LIST_LIMIT, get_date_range
from tallywatch.operators.skew import HotKeys, salted_join
from tallywatch.plans.detection.daily import read_order_days
from tallywatch.sources.warehouse import read_table
from tallywatch.storage.folders import Scratch, make_unique_path
from tallywatch.storage.tables import SnapshotTable

_RANGE_COLUMNS = ["range_start", "range_end"]
# The order list limit is applied within this many hash buckets first, then across the whole range.
_NUM_BUCKETS = 256


class ReportControls:
    """Snapshot tables for report filters: ``controls`` (one row per request) and ``order_lists``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.controls = SnapshotTable(spark, f"{base_dir}/controls")
        self.order_lists = SnapshotTable(spark, f"{base_dir}/order_lists")

    def publish(
        self,
        daily_counts: DataFrame,
        requests: DataFrame,
        list_limit: int = ORDER_LIST_LIMIT,
    ) -> DataFrame:
        """Rebuild both tables from the daily counts of all dated rows, and return the controls.

        Null start and end dates default to the first and last date in the data. A request's order
        list holds the ``list_limit`` lowest order ids in its range, nulls first. Each distinct
        range is computed only once.
        """
        with Scratch(self.spark, "controls") as scratch:
            daily_counts = scratch.keep(daily_counts)
            date_totals = scratch.keep(
                daily_counts.groupBy(DATE_COL).agg(F.sum(COUNT_COL).alias(COUNT_COL))
            )
            bounds = get_date_range(date_totals).select(F.struct("*")).scalar()
            request_ranges = scratch.keep(
                requests.select(
                    "request_id",
                    *(bounds[name].alias(name) for name in ("min_date", "max_date")),
                    F.coalesce("start_date", bounds["min_date"]).alias("range_start"),
                    F.coalesce("end_date", bounds["max_date"]).alias("range_end"),
                )
            )
            range_orders = scratch.keep(
                _find_orders_in_ranges(
                    daily_counts, date_totals, request_ranges, scratch
                )
            )
            order_lists = _limit_order_lists(range_orders, list_limit).join(
                request_ranges, _RANGE_COLUMNS
            )
            self.order_lists.publish(
                order_lists.select("request_id", "position", ORDER_COL)
            )

            order_counts = range_orders.groupBy(_RANGE_COLUMNS).agg(
                F.count("*").alias("orders")
            )
            start, end = map(F.col, _RANGE_COLUMNS)
            is_valid = (
                (F.col("min_date") <= start)
                & (start <= end)
                & (end <= F.col("max_date"))
            )
            controls = _with_out_of_range_counts(request_ranges, date_totals).join(
                order_counts, _RANGE_COLUMNS, "left"
            )
            return self.controls.publish(
                controls.select(
                    *request_ranges.columns,
                    is_valid.eqNullSafe(True).alias("range_valid"),
                    *(
                        F.coalesce(n, F.lit(0)).alias(n)
                        for n in ("txns_before", "txns_after")
                    ),
                    F.coalesce("orders", F.lit(0)).alias("range_orders"),
                )
            )


def _with_out_of_range_counts(
    request_ranges: DataFrame, date_totals: DataFrame
) -> DataFrame:
    """Add the row counts before and after each range, using running sums over one row per date."""
    endpoints = request_ranges.select(
        F.explode(F.array(*_RANGE_COLUMNS)).alias(DATE_COL)
    )
    dates = date_totals.unionByName(endpoints, allowMissingColumns=True)
    dates = dates.groupBy(DATE_COL).agg(sum_or_zero(COUNT_COL).alias(COUNT_COL))
    for bound_col, output_col, sort_order in zip(
        _RANGE_COLUMNS,
        ("txns_before", "txns_after"),
        (F.asc(DATE_COL), F.desc(DATE_COL)),
    ):
        outside_count = F.sum(COUNT_COL).over(Window.orderBy(sort_order)) - F.col(
            COUNT_COL
        )
        request_ranges = request_ranges.join(
            dates.select(DATE_COL, outside_count).toDF(bound_col, output_col),
            bound_col,
            "left",
        )
    return request_ranges


def _find_orders_in_ranges(
    daily_counts: DataFrame,
    date_totals: DataFrame,
    request_ranges: DataFrame,
    scratch: Scratch,
) -> DataFrame:
    """Return the distinct (range, order) pairs, joining on year to avoid a cross join."""
    start, end = map(F.col, _RANGE_COLUMNS)
    range_years = (
        request_ranges.filter(start <= end)
        .select(_RANGE_COLUMNS)
        .distinct()
        .withColumn("year", F.explode(F.sequence(F.year(start), F.year(end))))
        .join(date_totals.select(F.year(DATE_COL).alias("year")), "year", "left_semi")
    )
    order_years = daily_counts.groupBy(ORDER_COL, F.year(DATE_COL).alias("year")).agg(
        F.collect_list(DATE_COL).alias("days")
    )
    return (
        salted_join(order_years, scratch.keep(range_years), HotKeys.every(["year"]))
        .filter(F.exists("days", lambda day: day.between(start, end)))
        .select(*_RANGE_COLUMNS, ORDER_COL)
        .distinct()
    )


def _limit_order_lists(range_orders: DataFrame, limit: int) -> DataFrame:
    for partition_cols in (
        [*_RANGE_COLUMNS, F.pmod(F.hash(ORDER_COL), _NUM_BUCKETS)],
        _RANGE_COLUMNS,
    ):
        position = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(ORDER_COL)
        )
        range_orders = range_orders.withColumn("position", position).filter(
            F.col("position") <= limit
        )
    return range_orders


def report_controls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each saved report's requested and available date ranges and its selectable orders."""
    controls = ReportControls(spark, output_dir or make_unique_path(spark, "controls"))
    requests = read_table(spark, data_dir, "report_requests")
    return controls.publish(read_order_days(spark, data_dir), requests)
