"""Distinct counts, quantiles and heavy hitters from mergeable sketches of bounded size.

Each task pre-aggregates its rows, so these aggregations shuffle sketches instead of raw rows.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.columns import COUNT_COL, DATE_COL, ORDER_COL
from tallywatch.functions.values import sum_or_zero
from tallywatch.operators.detect import score
from tallywatch.operators.scope import drop_null_order_or_date, keep_dates
from tallywatch.plans.detection.daily import read_order_days
from tallywatch.sources.transactions import read_transactions
from tallywatch.sources.warehouse import read_table
from tallywatch.storage.folders import make_unique_path
from tallywatch.storage.tables import SnapshotTable

# 2^14 HyperLogLog registers take at most 16 KB and have a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 5000
# A frequent-items sketch with m counters has an error of at most 3.5 / m of the row count.
_COUNTERS_PER_ERROR = 3.5
_MERGE_BUCKETS = 64


def summarize_days(transactions: DataFrame) -> DataFrame:
    """Return one row per day with the exact row count and HLL sketches of orders and cards."""

    def build_hll_sketch(column: str) -> Column:
        # Hash first to support any data type and to count empty strings, which the sketch skips.
        return F.hll_sketch_agg(
            F.when(F.col(column).isNotNull(), F.xxhash64(column)), _REGISTER_BITS
        )

    return (
        keep_dates(transactions)
        .groupBy(DATE_COL)
        .agg(
            F.count("*").alias(COUNT_COL),
            build_hll_sketch(ORDER_COL).alias("orders"),
            build_hll_sketch("card_token").alias("cards"),
        )
    )


def _activity_aggs() -> list[Column]:
    return [
        sum_or_zero(COUNT_COL).alias(COUNT_COL),
        F.hll_sketch_estimate(F.hll_union_agg("orders", True)).alias("order_estimate"),
        F.hll_sketch_estimate(F.hll_union_agg("cards", True)).alias("card_estimate"),
    ]


def estimate_activity_between(
    summaries: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Count transactions and estimate distinct orders and cards for a date range."""
    return keep_dates(summaries, start, end).agg(*_activity_aggs())


def estimate_activity_by_period(summaries: DataFrame) -> DataFrame:
    """Count transactions and estimate distinct orders and cards per day, per month and overall."""
    grain = F.col("grain")
    period = F.when(grain == "day", F.col(DATE_COL)).when(
        grain == "month", F.trunc(DATE_COL, "month")
    )
    return (
        summaries.withColumn("grain", F.explode(F.lit(["day", "month", "all"])))
        .withColumn("period", period)
        .groupBy(grain, "period")
        .agg(
            F.min(F.coalesce("period", DATE_COL)).alias("period_start"),
            *_activity_aggs(),
        )
        .drop("period")
    )


def estimate_score_quantiles(
    scored: DataFrame,
    orders: DataFrame,
    quantiles: Sequence[float] = (0.9, 0.99, 0.999),
    min_days: int = 10,
) -> DataFrame:
    """Estimate quantiles of the absolute z-score over each workshop's order-days."""
    estimates = F.percentile_approx(F.abs("z_score"), list(quantiles), _RANK_ACCURACY)
    return (
        scored.filter(F.col("days_observed") >= min_days)
        .join(orders.select(ORDER_COL, "workshop_id").dropna(), ORDER_COL)
        .groupBy("workshop_id")
        .agg(F.count("*").alias("order_days"), estimates.alias("estimates"))
        .select("*", F.posexplode("estimates").alias("index", "z_estimate"))
        .select(
            "workshop_id",
            F.get(F.lit(list(quantiles)), "index")
            .cast("decimal(4,3)")
            .alias("quantile"),
            "order_days",
            "z_estimate",
        )
    )


def estimate_heavy_hitter_orders(
    transactions: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find the orders that account for at least ``min_share`` of a month's rows.

    False positives are possible, but never below ``min_share / 2``: the count error is at most
    ``min_share / 4`` of the month's rows, and the cutoff is midway between the two bounds. Sketches
    are merged in two stages so that no single task has to merge all of a month's sketches.
    """
    max_error = min_share / 4
    num_counters = math.ceil(_COUNTERS_PER_ERROR / max_error)
    max_orders = math.ceil(2 / min_share)
    partial_sketches = (
        drop_null_order_or_date(transactions)
        .select(
            ORDER_COL,
            F.trunc(DATE_COL, "month").alias("month_start"),
            (F.spark_partition_id() % _MERGE_BUCKETS).alias("lane"),
        )
        .groupBy("month_start", "lane")
        .agg(
            F.count("*").alias("rows"),
            F.call_function(
                "approx_top_k_accumulate", F.col(ORDER_COL), F.lit(num_counters)
            ).alias("sketch"),
        )
    )
    monthly_sketches = partial_sketches.groupBy("month_start").agg(
        F.sum("rows").alias("month_txns"),
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(num_counters)
        ).alias("sketch"),
    )
    top_orders = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(max_orders)
    )
    return (
        monthly_sketches.select(
            "month_start",
            "month_txns",
            F.inline(top_orders).alias(ORDER_COL, "txn_estimate"),
        )
        .filter(F.col("txn_estimate") >= (min_share - max_error) * F.col("month_txns"))
        .select("month_start", ORDER_COL, "month_txns", "txn_estimate")
    )


def approx_active_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store daily sketches and estimate active orders and cards per day, per month and overall."""
    base_dir = output_dir or make_unique_path(spark, "activity")
    summary_table = SnapshotTable(spark, f"{base_dir}/daily_summaries")
    return estimate_activity_by_period(
        summary_table.publish(summarize_days(read_transactions(spark, data_dir)))
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the thresholds that would flag 10%, 1% and 0.1% of each workshop's order-days."""
    orders = read_table(spark, data_dir, "service_orders")
    return estimate_score_quantiles(score(read_order_days(spark, data_dir)), orders)


def approx_heavy_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimated counts for orders that account for at least 0.1% of a month's rows."""
    return estimate_heavy_hitter_orders(read_transactions(spark, data_dir))
