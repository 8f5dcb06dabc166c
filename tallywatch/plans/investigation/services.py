"""Identify the billed service that contributes most to each anomaly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.columns import COUNT_COL, ORDER_COL, ORDER_DAY_KEYS
from tallywatch.operators.detect import Thresholds, count_daily, flag, score
from tallywatch.operators.scope import drop_null_order_or_date
from tallywatch.operators.sequence import add_sequence_columns
from tallywatch.operators.skew import HotKeys, salted_join
from tallywatch.sources.transactions import read_transactions
from tallywatch.storage.folders import materialize

_ANOMALY_COLUMNS = (*ORDER_DAY_KEYS, COUNT_COL, "days_observed", "is_spike")


def _get_dip_candidate_services(
    anomalies: DataFrame, service_totals: DataFrame
) -> DataFrame:
    """Return the order's n + 1 most billed services for each dip with n distinct services.

    These always include the most billed service missing on that day, if any. Spikes are skipped
    because a missing service cannot be their top contributor.
    """
    ranked_services = add_sequence_columns(
        service_totals.withColumn("descending", -F.col("all_time")),
        HotKeys.find(service_totals, [ORDER_COL]),
        ["descending", "service"],
    )
    candidate_ranks = F.explode(F.sequence(F.lit(1), F.col("services") + 1))
    dips = anomalies.filter(~F.col("is_spike")).withColumn("position", candidate_ranks)
    return dips.join(ranked_services, [ORDER_COL, "position"])


def find_top_contributing_services(
    transactions: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Find the service whose count deviates most from its daily mean for each anomaly.

    This is the largest increase for a spike and the largest decrease for a dip, including services
    not billed on that day. Ties are broken by ascending service code, nulls first.
    """
    # Wrap the service code in a struct to make the join key null-safe.
    keyed_transactions = drop_null_order_or_date(transactions).withColumn(
        "service", F.struct("service_code")
    )
    service_counts = materialize(
        count_daily(keyed_transactions, [ORDER_COL, "service"]), "services"
    )
    daily_counts = service_counts.groupBy(*ORDER_DAY_KEYS).agg(
        F.sum(COUNT_COL).alias(COUNT_COL), F.count("*").alias("services")
    )
    anomalies = materialize(
        flag(score(daily_counts), thresholds)
        .withColumn("is_spike", F.col("z_score") > 0)
        .select(*_ANOMALY_COLUMNS, "services"),
        "anomalies",
    )
    service_totals = materialize(
        service_counts.groupBy(ORDER_COL, "service").agg(
            F.sum(COUNT_COL).alias("all_time")
        ),
        "service-totals",
    )
    billed_services = salted_join(
        service_counts.withColumnRenamed(COUNT_COL, "actual_count"),
        anomalies,
        HotKeys.from_counts(anomalies, ORDER_DAY_KEYS, "services"),
    ).join(service_totals, [ORDER_COL, "service"])
    candidates = (
        billed_services.unionByName(
            _get_dip_candidate_services(anomalies, service_totals),
            allowMissingColumns=True,
        )
        .groupBy(*_ANOMALY_COLUMNS, "service.service_code", "all_time")
        .agg(F.coalesce(F.max("actual_count"), F.lit(0)).alias("actual_count"))
    )
    # Scale the deviation by the number of days to keep it an integer, so ties compare exactly.
    scaled_deviation = F.col("actual_count") * F.col("days_observed") - F.col(
        "all_time"
    )
    sort_key = F.struct(
        F.when(F.col("is_spike"), -scaled_deviation).otherwise(scaled_deviation),
        "service_code",
        "actual_count",
        (F.col("all_time") / F.col("days_observed")).alias("usual_count"),
    )
    return (
        candidates.groupBy(*ORDER_DAY_KEYS, COUNT_COL)
        .agg(F.min(sort_key).alias("leader"))
        .select(
            *ORDER_DAY_KEYS,
            COUNT_COL,
            "leader.service_code",
            "leader.actual_count",
            "leader.usual_count"
        )
    )


def anomaly_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each anomaly with its top contributing service."""
    return find_top_contributing_services(read_transactions(spark, data_dir))
