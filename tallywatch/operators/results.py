"""Report outputs derived from scored days with non-null dates, without rereading transactions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.columns import COUNT_COL, ORDER_COL, ORDER_DAY_KEYS
from tallywatch.functions.values import divide_or_zero, sum_or_zero
from tallywatch.operators.detect import Thresholds
from tallywatch.operators.skew import HotKeys, salted_join, align_join_key_types

TOP_LIMIT = 1000
CHART_LIMIT = 5000

SUMMARY_METRICS = ("total_txns", "anomaly_days", "anomaly_txns")


def summary_metric_aggs(
    thresholds: Thresholds = Thresholds(), day_count: Column | int = 1
) -> list[Column]:
    """Return summary metric aggregates over scored rows, weighting each row by ``day_count``.

    An anomaly with a null order ID counts towards ``anomaly_days``, but its transactions do not
    count towards ``anomaly_txns`` or ``anomaly_share``.
    """
    is_anomaly = thresholds.passed()
    txns = F.col(COUNT_COL) * day_count
    total_txns = sum_or_zero(txns)
    anomaly_txns = sum_or_zero(F.when(is_anomaly & F.col(ORDER_COL).isNotNull(), txns))
    return [
        total_txns.alias("total_txns"),
        sum_or_zero(F.when(is_anomaly, day_count)).alias("anomaly_days"),
        anomaly_txns.alias("anomaly_txns"),
        divide_or_zero(anomaly_txns, total_txns).alias("anomaly_share"),
    ]


def summary_metric_rollups() -> list[Column]:
    """Return aggregates that roll up finer-grained summary metrics."""
    return [
        *[sum_or_zero(metric).alias(metric) for metric in SUMMARY_METRICS],
        divide_or_zero(F.sum("anomaly_txns"), F.sum("total_txns")).alias(
            "anomaly_share"
        ),
    ]


def headline(scored: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Return one row of summary metrics, all 0 if the input is empty."""
    return scored.agg(*summary_metric_aggs(thresholds))


def strongest(anomalies: DataFrame, limit: int = TOP_LIMIT) -> DataFrame:
    """Return the top anomalies by absolute z-score, numbered by ``anomaly_rank``.

    Scores are rounded to nine decimals so that ties are broken by order and date rather than by
    floating-point error. The limit is applied first to keep the single-partition window small.
    """
    sort_keys = [F.round(F.abs("z_score"), 9).desc(), *ORDER_DAY_KEYS]
    rank = F.row_number().over(Window.orderBy(*sort_keys))
    return (
        anomalies.orderBy(*sort_keys)
        .limit(limit)
        .select(rank.alias("anomaly_rank"), "*")
    )


def annotate_anomalies(
    scored: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return every day with an ``is_anomaly`` flag, populating statistics only for anomalies.

    Rows with a null order ID are never flagged, since they cannot be joined to transactions.
    """
    is_anomaly = thresholds.passed() & F.col(ORDER_COL).isNotNull()
    stat_cols = [
        F.when(is_anomaly, F.col(name)).alias(name)
        for name in ("z_score", "mean_count", "std_count")
    ]
    return scored.select(
        *ORDER_DAY_KEYS, COUNT_COL, *stat_cols, is_anomaly.alias("is_anomaly")
    )


def select_chart_rows(series: DataFrame, limit: int = CHART_LIMIT) -> DataFrame:
    """Return the first ``limit`` rows of an annotated series by order and date, for charting."""
    return series.orderBy(*ORDER_DAY_KEYS).limit(limit)


def filter_transactions_by_order_days(
    transactions: DataFrame, anomalies: DataFrame
) -> DataFrame:
    """Return the transactions on the given order-days, preserving duplicates.

    Hot keys are identified from the existing daily counts, so transactions are scanned only once.
    """
    order_days = align_join_key_types(transactions, anomalies, ORDER_DAY_KEYS)
    hot_keys = HotKeys.from_counts(order_days, ORDER_DAY_KEYS, COUNT_COL)
    matched = salted_join(
        transactions, order_days.select(*ORDER_DAY_KEYS), hot_keys, "left_semi"
    )
    return matched.to(transactions.schema)
