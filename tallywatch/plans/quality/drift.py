"""Measure monthly data drift against the period used to fit the baselines and models."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.columns import COUNT_COL, DATE_COL, ORDER_COL, TIMESTAMP_COL
from tallywatch.functions.times import date_literal
from tallywatch.functions.values import sum_or_zero
from tallywatch.operators.scope import keep_dates
from tallywatch.operators.sequence import add_sequence_columns
from tallywatch.operators.skew import HotKeys, balanced_join
from tallywatch.sources.transactions import read_transactions
from tallywatch.sources.warehouse import read_table
from tallywatch.storage.folders import materialize

MONITORING_START_DATE = date(2024, 5, 1)

_AMOUNT_BINS = 10


def compute_decile_edges(df: DataFrame) -> list[Decimal]:
    """Return the nine exact deciles of the non-null amounts, or an empty list if there are none.

    Rows are aggregated by amount first, so only distinct values are sorted.
    """
    amount_counts = (
        df.dropna(subset="amount").groupBy("amount").agg(F.count("*").alias(COUNT_COL))
    )
    amount_counts = materialize(amount_counts, "amounts")
    total = amount_counts.agg(sum_or_zero(COUNT_COL)).first()[0]
    ranks = [-(-decile * total // _AMOUNT_BINS) for decile in range(1, _AMOUNT_BINS)]
    cumulative_counts = add_sequence_columns(
        amount_counts, HotKeys.every([]), ["amount"], F.col(COUNT_COL)
    )
    edge_exprs = [
        F.min(F.when(F.col("running_sum") >= rank, F.col("amount"))) for rank in ranks
    ]
    return [
        edge
        for edge in cumulative_counts.select(edge_exprs).first()
        if edge is not None
    ]


def _build_bin_columns(edges: list[Decimal]) -> dict[str, Column]:
    def normalize_category(name: str) -> Column:
        return F.nullif(F.lower(F.trim(name)), F.lit(""))

    amount_bin = sum(((F.col("amount") > edge).cast("int") for edge in edges), F.lit(0))
    return {
        "hour": F.hour(TIMESTAMP_COL),
        "service": F.col("service_code"),
        "channel": normalize_category("channel"),
        "method": normalize_category("payment_method"),
        "amount": F.when(F.col("amount").isNotNull(), amount_bin),
    }


def _compute_histograms(
    transactions: DataFrame, orders: DataFrame, start_date: date
) -> DataFrame:
    """Count rows per workshop (null for all), feature, month (null for the baseline) and bin."""
    dated_df = keep_dates(transactions)
    is_monitored = F.col(DATE_COL) >= date_literal(start_date)
    bins = _build_bin_columns(compute_decile_edges(dated_df.filter(~is_monitored)))
    binned_df = dated_df.select(
        ORDER_COL,
        F.when(is_monitored, F.trunc(DATE_COL, "month")).alias("month_start"),
        *(value.cast("string").alias(feature) for feature, value in bins.items()),
    )
    bin_keys = ["feature", "month_start", "bin"]
    rollup_groups = F.array_distinct(F.array(F.lit(None), "workshop_id"))
    return (
        binned_df.unpivot([ORDER_COL, "month_start"], list(bins), "feature", "bin")
        .groupBy(ORDER_COL, *bin_keys)
        .agg(F.count("*").alias(COUNT_COL))
        .join(orders.select(ORDER_COL, "workshop_id"), ORDER_COL, "left")
        .withColumn("workshop_id", F.explode(rollup_groups))
        .groupBy(F.struct("workshop_id").alias("group"), *bin_keys)
        .agg(F.sum(COUNT_COL).alias(COUNT_COL))
    )


def compute_drift_scores(
    transactions: DataFrame, orders: DataFrame, start_date: date = MONITORING_START_DATE
) -> DataFrame:
    """Compute the population stability index (PSI) per feature and month from ``start_date`` on.

    Each month is compared with all rows before ``start_date``, per workshop and overall (null
    ``workshop_id``). Counts are smoothed by adding 0.5 to every bin present in either period.
    """
    histograms = materialize(
        _compute_histograms(transactions, orders, start_date), "histograms"
    )
    series_keys = ["group", "feature"]
    is_baseline = F.col("month_start").isNull()
    monitored_df = histograms.filter(~is_baseline).withColumnRenamed(COUNT_COL, "now")
    baseline_df = histograms.filter(is_baseline).select(
        *series_keys, "bin", F.col(COUNT_COL).alias("then")
    )
    months = monitored_df.select(*series_keys, "month_start").distinct()
    actual = F.col("now") + 0.5
    expected = F.col("then") + 0.5
    # Both periods' shares sum to 1, so their totals cancel out of the log term.
    log_ratio = F.log(actual / expected)
    psi = F.sum(actual * log_ratio) / F.sum(actual) - F.sum(
        expected * log_ratio
    ) / F.sum(expected)
    return (
        balanced_join(baseline_df, months, series_keys)
        .unionByName(monitored_df, allowMissingColumns=True)
        .groupBy(*series_keys, "month_start", "bin")
        .agg(*(sum_or_zero(period).alias(period) for period in ("then", "now")))
        .groupBy("group.workshop_id", "month_start", "feature")
        .agg(
            F.sum("then").alias("base_txns"),
            F.sum("now").alias("month_txns"),
            F.greatest(psi, F.lit(0.0)).alias("drift_score"),
        )
        .filter(F.col("base_txns") > 0)
    )


def input_drift(
    spark: SparkSession, data_dir: str, start_date: date = MONITORING_START_DATE
) -> DataFrame:
    """Report monthly drift in amount, hour, service, channel and payment method."""
    orders = read_table(spark, data_dir, "service_orders")
    return compute_drift_scores(read_transactions(spark, data_dir), orders, start_date)
