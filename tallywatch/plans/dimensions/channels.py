"""Anomaly detection by sales channel and payment method."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.columns import COUNT_COL, DATE_COL
from tallywatch.functions.values import normalize_label
from tallywatch.operators.detect import Thresholds, count_daily, flag, score
from tallywatch.operators.scope import keep_dates
from tallywatch.sources.transactions import read_transactions

_LABEL_COLUMNS = ("channel", "payment_method")


def detect_by_channel_and_method(
    transactions: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Detect anomalies at four aggregation levels: ``channel``, ``method``, ``pair`` and ``all``.

    Rows are pre-aggregated by their raw labels, so label normalization and the four grouping sets
    run on the much smaller aggregate.
    """
    label_counts = count_daily(keep_dates(transactions), _LABEL_COLUMNS).withColumns(
        {label: normalize_label(label) for label in _LABEL_COLUMNS}
    )
    by_channel, by_method = (F.grouping(label) == 0 for label in _LABEL_COLUMNS)
    breakdown = (
        F.when(by_channel & by_method, "pair")
        .when(by_channel, "channel")
        .when(by_method, "method")
        .otherwise("all")
    )
    grouping_sets = [
        [*_LABEL_COLUMNS, DATE_COL],
        ["channel", DATE_COL],
        ["payment_method", DATE_COL],
        [DATE_COL],
    ]
    daily = (
        label_counts.groupingSets(grouping_sets, *_LABEL_COLUMNS, DATE_COL)
        .agg(breakdown.alias("breakdown"), F.sum(COUNT_COL).alias(COUNT_COL))
        .select("breakdown", *_LABEL_COLUMNS, DATE_COL, COUNT_COL)
    )
    return flag(score(daily, ["breakdown", *_LABEL_COLUMNS]), thresholds)


def channel_payment_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily anomalies per channel, per payment method, per channel-method pair and overall."""
    return detect_by_channel_and_method(read_transactions(spark, data_dir))
