"""Refresh the full report: summary metrics, order list, top anomalies and chart series."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.columns import DATE_COL
from tallywatch.operators.detect import Thresholds, count_daily, flag, score
from tallywatch.operators.results import (
    SUMMARY_METRICS,
    annotate_anomalies,
    select_chart_rows,
    summary_metric_aggs,
    strongest,
)
from tallywatch.operators.scope import (
    Selection,
    get_date_range,
    keep_dates,
    keep_orders,
    order_list,
    get_watchlist,
)
from tallywatch.sources.transactions import (
    ARCHIVE_TABLE,
    FACT_TABLE,
    LEGACY_TABLE,
    open_transactions,
)
from tallywatch.sources.warehouse import Warehouse
from tallywatch.storage.folders import cached, make_unique_path
from tallywatch.storage.tables import SnapshotTable


@dataclass(frozen=True)
class Report:
    """A report's source table name and its four sections, as read back from storage."""

    source_table: str
    headline: DataFrame
    orders: DataFrame
    top_anomalies: DataFrame
    chart_series: DataFrame


def refresh_report(
    warehouse: Warehouse,
    candidate_tables: Sequence[str],
    *,
    start: date | None = None,
    end: date | None = None,
    orders: Selection = None,
    thresholds: Thresholds = Thresholds(),
    output_dir: str | None = None,
    **read_options,
) -> Report:
    """Build the report from the first readable candidate table and publish it to ``output_dir``.

    Transactions are scored once and the scores are reused for every section. The summary is
    published last and also includes the source table name, the number of listed orders, the
    report's date range, and the full table's date range, which is the widest an analyst can select.
    Only a filtered report rescans the source, for the table's date range and the selectable orders.

    ``read_options``, such as ``entity_column`` or ``strict``, are passed to ``as_transactions``.
    """
    spark = warehouse.spark
    source_table, transactions = open_transactions(
        warehouse, candidate_tables, **read_options
    )
    base_path = output_dir or make_unique_path(spark, "report")

    def publish(section: str, df: DataFrame) -> DataFrame:
        return SnapshotTable(spark, f"{base_path}/{section}").publish(df)

    in_range_txns = keep_dates(transactions, start, end)
    daily_counts = keep_orders(count_daily(in_range_txns), orders, aggregated=True)
    with cached(score(daily_counts)) as scored_df:
        orders_df = publish(
            "orders", order_list(scored_df if orders is None else in_range_txns)
        )
        top_anomalies_df = publish(
            "top_anomalies", strongest(flag(scored_df, thresholds))
        )
        chart_df = publish(
            "chart_series", select_chart_rows(annotate_anomalies(scored_df, thresholds))
        )
        metrics_df = scored_df.agg(
            F.min(DATE_COL).alias("min_date"),
            F.max(DATE_COL).alias("max_date"),
            *summary_metric_aggs(thresholds),
        )
        metadata_cols = {
            "source_table": F.lit(source_table),
            "listed_orders": orders_df.agg(F.count("*")).scalar(),
        }
        is_filtered = not (start is None and end is None and orders is None)
        table_date_range = get_date_range(transactions).select(F.struct("*")).scalar()
        for name in ("min_date", "max_date"):
            metadata_cols[f"table_{name}"] = (
                table_date_range[name] if is_filtered else F.col(name)
            )
        summary_df = publish("headline", metrics_df.withColumns(metadata_cols))
    return Report(source_table, summary_df, orders_df, top_anomalies_df, chart_df)


def anomaly_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the unfiltered report and return its date range and summary metrics."""
    warehouse = Warehouse(spark, data_dir)
    report = refresh_report(
        warehouse, [ARCHIVE_TABLE, FACT_TABLE], output_dir=output_dir
    )
    return report.headline.select(
        "min_date", "max_date", *SUMMARY_METRICS, "anomaly_share"
    )


def anomaly_report_scoped(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a more sensitive report on the priority orders from February to May 2024."""
    warehouse = Warehouse(spark, data_dir)
    report = refresh_report(
        warehouse,
        [FACT_TABLE],
        start=date(2024, 2, 1),
        end=date(2024, 5, 31),
        orders=get_watchlist(warehouse.table("watchlists"), "priority"),
        thresholds=Thresholds(z_threshold=2.5, min_days=14, min_txn_count=2),
        output_dir=output_dir,
    )
    return report.headline.select("listed_orders", *SUMMARY_METRICS, "anomaly_share")


def anomaly_report_fallback(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish from the archive, falling back to the legacy table, and return the top anomalies."""
    warehouse = Warehouse(spark, data_dir)
    report = refresh_report(
        warehouse, [ARCHIVE_TABLE, LEGACY_TABLE], strict=False, output_dir=output_dir
    )
    return report.top_anomalies.drop("anomaly_rank")
