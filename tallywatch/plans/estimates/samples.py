"""Hash-based random samples that are reproducible regardless of row order or partitioning."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywatch.columns import COUNT_COL, DATE_COL, ORDER_COL, ORDER_DAY_KEYS
from tallywatch.functions.values import sum_or_zero
from tallywatch.operators.detect import Thresholds, count_daily, score
from tallywatch.operators.scope import drop_null_order_or_date
from tallywatch.sources.transactions import read_transactions


def estimate_summary_metrics(
    transactions: DataFrame,
    sampling_factor: int = 10,
    thresholds: Thresholds = Thresholds(),
    seed: int = 0,
) -> DataFrame:
    """Return the exact transaction count and other metrics extrapolated from sampled orders.

    About one in ``sampling_factor`` orders is sampled. A sampled order keeps its full history, so
    its anomalies are exact. All other rows are aggregated under a null key before the shuffle and
    contribute only to the total count.
    """
    is_sampled = F.pmod(F.xxhash64(F.lit(seed), ORDER_COL), sampling_factor) == 0
    masked_keys = drop_null_order_or_date(transactions).select(
        *[F.when(is_sampled, F.col(key)).alias(key) for key in ORDER_DAY_KEYS]
    )
    is_anomaly = thresholds.passed() & F.col(ORDER_COL).isNotNull()
    order_metrics = (
        score(count_daily(masked_keys))
        .groupBy(ORDER_COL)
        .agg(
            F.sum(COUNT_COL).alias("txns"),
            F.count_if(is_anomaly).alias("anomaly_days"),
            F.sum(F.when(is_anomaly, F.col(COUNT_COL))).alias("anomaly_txns"),
        )
    )
    return order_metrics.agg(
        sum_or_zero("txns").alias("total_txns"),
        (sampling_factor * F.count(ORDER_COL)).alias("order_estimate"),
        (sampling_factor * sum_or_zero("anomaly_days")).alias("anomaly_days_estimate"),
        (sampling_factor * sum_or_zero("anomaly_txns")).alias("anomaly_txns_estimate"),
    )


def stratified_sample(
    scored: DataFrame,
    samples_per_stratum: int = 50,
    thresholds: Thresholds = Thresholds(),
    seed: int = 0,
) -> DataFrame:
    """Uniformly sample up to ``samples_per_stratum`` order-days per month and stratum.

    The strata are spikes, dips and ordinary days. ``weight`` is the number of order-days a sampled
    row represents. The rows with the lowest hashes are selected, and each task applies the limit
    before the shuffle, so no task receives a large group in full.
    """
    stratum = (
        F.when(~thresholds.passed(), "ordinary")
        .when(F.col("z_score") > 0, "spike")
        .otherwise("dip")
    )
    order_days = scored.select(
        *ORDER_DAY_KEYS,
        stratum.alias("stratum"),
        COUNT_COL,
        F.trunc(DATE_COL, "month").alias("month")
    )
    group_keys = ["month", "stratum"]
    sample_window = Window.partitionBy(group_keys).orderBy(
        F.xxhash64(F.lit(seed), *ORDER_DAY_KEYS), *ORDER_DAY_KEYS
    )
    sampled = order_days.withColumn("draw", F.row_number().over(sample_window)).filter(
        F.col("draw") <= samples_per_stratum
    )
    group_size = F.count("*")
    weights = order_days.groupBy(group_keys).agg(
        (group_size / F.least(group_size, F.lit(samples_per_stratum))).alias("weight")
    )
    return sampled.join(weights, group_keys).select(
        *ORDER_DAY_KEYS, "stratum", COUNT_COL, "weight"
    )


def approx_report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the report's summary metrics from a 10% sample of orders."""
    return estimate_summary_metrics(read_transactions(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of flagged and unflagged order-days for analyst review."""
    return stratified_sample(
        score(count_daily(drop_null_order_or_date(read_transactions(spark, data_dir))))
    )
