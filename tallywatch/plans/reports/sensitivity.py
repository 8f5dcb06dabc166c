"""Threshold tuning: anomaly volume per setting, and precision and recall against analyst labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.columns import COUNT_COL, ORDER_COL, ORDER_DAY_KEYS
from tallywatch.functions.values import divide_or_zero, sum_or_zero
from tallywatch.operators.detect import Thresholds, count_daily, score
from tallywatch.operators.scope import drop_null_order_or_date
from tallywatch.plans.detection.daily import read_order_days
from tallywatch.sources.transactions import read_transactions
from tallywatch.sources.verdicts import get_labeled_cases
from tallywatch.sources.warehouse import read_table

Z_THRESHOLDS = (1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
MIN_DAYS = (5, 10, 30, 90)
MIN_TXN_COUNTS = (1, 5, 20, 100)

_PARAMETER_COLUMNS = ("z_threshold", "min_days", "min_txn_count")


def _explode_thresholds(
    df: DataFrame, col_name: str, values: Sequence, metric: Column | None = None
) -> DataFrame:
    """Explode each row by threshold value, keeping only values up to ``metric`` if it is given."""
    df = df.withColumn(col_name, F.explode(F.lit(sorted(set(values)))))
    return df if metric is None else df.filter(metric >= F.col(col_name))


def sweep_thresholds(
    scored_df: DataFrame,
    z_thresholds: Sequence[float] = Z_THRESHOLDS,
    min_days: Sequence[int] = MIN_DAYS,
    min_txn_counts: Sequence[int] = MIN_TXN_COUNTS,
) -> DataFrame:
    """Count anomalous days, orders and transactions for each combination of the three thresholds.

    Each day is replicated only for the thresholds it meets, then aggregated per order while the
    data is still partitioned by order. This avoids a distinct aggregation when counting orders.
    """
    flagged_days = _explode_thresholds(
        scored_df, "z_threshold", z_thresholds, F.abs("z_score")
    )
    flagged_days = _explode_thresholds(
        flagged_days, "min_txn_count", min_txn_counts, F.col(COUNT_COL)
    )
    order_metrics = flagged_days.groupBy(
        ORDER_COL, "days_observed", "z_threshold", "min_txn_count"
    ).agg(F.count("*").alias("days"), F.sum(COUNT_COL).alias("txns"))
    order_metrics = _explode_thresholds(
        order_metrics, "min_days", min_days, F.col("days_observed")
    )

    param_grid = scored_df.agg(F.sum(COUNT_COL).alias("total_txns"))
    for col_name, values in zip(
        _PARAMETER_COLUMNS, (z_thresholds, min_days, min_txn_counts)
    ):
        param_grid = _explode_thresholds(param_grid, col_name, values)

    anomaly_txns = sum_or_zero(F.when(F.col(ORDER_COL).isNotNull(), F.col("txns")))
    return (
        order_metrics.unionByName(param_grid, allowMissingColumns=True)
        .groupBy(*_PARAMETER_COLUMNS)
        .agg(
            sum_or_zero("days").alias("anomaly_days"),
            F.count(ORDER_COL).alias("anomaly_orders"),
            anomaly_txns.alias("anomaly_txns"),
            divide_or_zero(anomaly_txns, F.max("total_txns")).alias("anomaly_share"),
        )
    )


def compute_precision_by_threshold(
    scored_df: DataFrame,
    labeled_cases: DataFrame,
    z_thresholds: Sequence[float] = Z_THRESHOLDS,
    min_days: int = 10,
) -> DataFrame:
    """Compute the confusion matrix, precision and recall per threshold on the labeled cases."""
    scored_cases = labeled_cases.join(scored_df, list(ORDER_DAY_KEYS), "left")
    # Add an unlabeled row so that every threshold appears even when there are no labeled cases.
    placeholder = labeled_cases.sparkSession.range(0, 1, 1, 1).select()
    scored_cases = scored_cases.unionByName(placeholder, allowMissingColumns=True)

    is_flagged = Thresholds(F.col("z_threshold"), min_days).passed().eqNullSafe(True)
    is_fraud = F.col("is_fraud")
    true_pos = F.col("true_pos")
    return (
        _explode_thresholds(scored_cases, "z_threshold", z_thresholds)
        .groupBy("z_threshold")
        .agg(
            F.count_if(is_flagged & is_fraud).alias("true_pos"),
            F.count_if(is_flagged & ~is_fraud).alias("false_pos"),
            F.count_if(~is_flagged & is_fraud).alias("false_neg"),
            F.count_if(~is_flagged & ~is_fraud).alias("true_neg"),
        )
        .withColumns(
            {
                "precision_rate": F.try_divide(true_pos, true_pos + F.col("false_pos")),
                "recall_rate": F.try_divide(true_pos, true_pos + F.col("false_neg")),
            }
        )
    )


def _with_decimal_threshold(df: DataFrame) -> DataFrame:
    return df.withColumn("z_threshold", F.col("z_threshold").cast("decimal(2,1)"))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days, orders and transactions flagged by each of 144 threshold combinations."""
    scored_df = score(read_order_days(spark, data_dir))
    return _with_decimal_threshold(sweep_thresholds(scored_df))


def detector_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall for each z-score threshold, using analyst verdicts as labels."""
    scored_df = score(
        count_daily(drop_null_order_or_date(read_transactions(spark, data_dir)))
    )
    labeled_cases = get_labeled_cases(read_table(spark, data_dir, "case_reviews"))
    return _with_decimal_threshold(
        compute_precision_by_threshold(scored_df, labeled_cases)
    )
