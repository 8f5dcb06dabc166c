"""Compute summary metrics for all saved report requests in one pass over the transactions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywatch.columns import COUNT_COL, DATE_COL, ORDER_COL
from tallywatch.functions.moments import Moments, sum_moments
from tallywatch.operators.detect import Thresholds, baseline_columns, count_daily
from tallywatch.operators.results import summary_metric_rollups, summary_metric_aggs
from tallywatch.operators.scope import keep_dates
from tallywatch.operators.skew import HotKeys, salted_join
from tallywatch.sources.transactions import read_transactions
from tallywatch.sources.warehouse import read_table

MAX_BROADCAST_REQUESTS = 50_000

_ALL_ORDERS = "all"


def _watchlist_scope_key() -> Column:
    return F.concat(F.lit("list:"), "list_name")


def compute_request_metrics(
    transactions: DataFrame, requests: DataFrame, watchlists: DataFrame
) -> DataFrame:
    """Return one row of summary metrics per request, using its own dates, orders and thresholds.

    A request's scope (the ``audience`` column) is the orders on its watchlist, or all orders if the
    watchlist is empty. Each daily count is joined to every request whose scope includes its order,
    then scored against the days in that request's date range. Null settings use the defaults.
    """
    can_broadcast = requests.count() <= MAX_BROADCAST_REQUESTS

    def join_requests(
        df: DataFrame, requests_df: DataFrame, join_key: str, how: str
    ) -> DataFrame:
        if can_broadcast:
            return df.join(F.broadcast(requests_df), join_key, how)
        return salted_join(df, requests_df, HotKeys.every([join_key]), how)

    watchlist_entries = join_requests(
        watchlists, requests.select("list_name"), "list_name", "left_semi"
    )
    scope_counts = _expand_counts_by_scope(
        count_daily(keep_dates(transactions)), watchlist_entries
    )
    joined_df = join_requests(
        scope_counts, _with_request_scope(requests, watchlists), "audience", "inner"
    )

    in_range = F.col(DATE_COL).between(
        F.coalesce("start_date", DATE_COL), F.coalesce("end_date", DATE_COL)
    )
    threshold_cols = {
        name: F.coalesce(name, F.lit(value))
        for name, value in vars(Thresholds()).items()
    }
    # Within an order, days with equal counts have equal scores, so score them as one weighted row.
    num_days = F.col("days")
    metrics_df = (
        joined_df.filter(in_range)
        .groupBy(ORDER_COL, "request_id", COUNT_COL, *threshold_cols)
        .agg(F.count("*").alias("days"))
        .withColumn(
            "baseline",
            sum_moments(
                COUNT_COL, Window.partitionBy(ORDER_COL, "request_id"), num_days
            ),
        )
        .withColumns(baseline_columns(Moments.read("baseline")))
        .groupBy("request_id")
        .agg(*summary_metric_aggs(Thresholds(**threshold_cols), num_days))
    )
    padded_df = requests.select("request_id").unionByName(
        metrics_df, allowMissingColumns=True
    )
    return padded_df.groupBy("request_id").agg(*summary_metric_rollups())


def _with_request_scope(requests: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Add each request's scope key as the ``audience`` column."""
    watchlist_scopes = (
        watchlists.select("list_name")
        .distinct()
        .withColumn("audience", _watchlist_scope_key())
    )
    return requests.join(watchlist_scopes, "list_name", "left").fillna(
        {"audience": _ALL_ORDERS}
    )


def _expand_counts_by_scope(
    daily_counts: DataFrame, watchlist_entries: DataFrame
) -> DataFrame:
    """Explode each daily count into one all-orders row and one per watchlist containing its order.

    Repartition by order first so that the exploded rows can be scored without another shuffle.
    """
    memberships = (
        watchlist_entries.filter(F.col(ORDER_COL).isNotNull())
        .groupBy(ORDER_COL)
        .agg(F.collect_set(_watchlist_scope_key()).alias("lists"))
    )
    scope_keys = F.array_append(F.coalesce("lists", F.array()), _ALL_ORDERS)
    return (
        daily_counts.repartition(ORDER_COL)
        .join(memberships, ORDER_COL, "left")
        .select(ORDER_COL, DATE_COL, COUNT_COL, F.explode(scope_keys).alias("audience"))
    )


def saved_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary metrics for every saved report request."""
    return compute_request_metrics(
        read_transactions(spark, data_dir),
        read_table(spark, data_dir, "report_requests"),
        read_table(spark, data_dir, "watchlists"),
    )
