"""Apply a change feed to the transactions, or preview its effect on the anomalies."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywatch.columns import DATE_COL, ORDER_COL, ORDER_DAY_KEYS, TIMESTAMP_COL
from tallywatch.functions.moments import Moments, sum_moments
from tallywatch.operators.detect import Thresholds
from tallywatch.operators.scope import keep_dates
from tallywatch.operators.skew import balanced_join
from tallywatch.sources.transactions import as_transactions, read_transactions
from tallywatch.sources.warehouse import read_table
from tallywatch.storage.folders import make_unique_path
from tallywatch.storage.tables import SnapshotTable

CHANGES_TABLE = "transaction_changes"


def _deduplicate_transactions(df: DataFrame, *order_by) -> DataFrame:
    """Keep the first row per transaction ID, as sorted by ``order_by``.

    Spark selects each task's top row before the shuffle, so heavily duplicated IDs stay cheap.
    """
    rank = F.row_number().over(Window.partitionBy("transaction_id").orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") == 1).drop("rank")


def _exclude_deleted(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("change_kind").eqNullSafe("delete"))


def merge_changes(transactions: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes, returning one current row per transaction.

    The highest ``change_id`` takes precedence, then the latest ``ingested_at``. ``transactions``
    may be raw records or the output of an earlier merge; reapplying the same changes is idempotent.
    Records and changes are deduplicated together in a single shuffle.
    """
    if "ingested_at" not in transactions.columns:
        transactions = transactions.withColumn(
            "ingested_at", F.lit(None).cast("timestamp_ntz")
        )
    latest_records = _deduplicate_transactions(
        transactions.unionByName(changes, allowMissingColumns=True),
        F.desc_nulls_last("change_id"),
        F.desc_nulls_last("ingested_at"),
        *map(F.asc_nulls_last, (TIMESTAMP_COL, ORDER_COL, "amount")),
    )
    return _exclude_deleted(latest_records).select(
        "transaction_id", ORDER_COL, TIMESTAMP_COL, "amount", "change_id"
    )


def find_anomalies_changed_by_corrections(
    transactions: DataFrame, changes: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Find order-days that are anomalous either before or after the changes, but not both.

    Only changed transactions are deduplicated, so any difference is caused by a change.
    Both versions are counted in a single pass over the transactions.
    """
    latest_changes = _deduplicate_transactions(changes, F.desc("change_id"))
    changed_ids = latest_changes.select("transaction_id", F.lit(True).alias("changed"))
    dated_transactions = keep_dates(transactions).select(
        "transaction_id", *ORDER_DAY_KEYS
    )
    existing = balanced_join(
        dated_transactions, changed_ids, ["transaction_id"], "left"
    ).select(
        *ORDER_DAY_KEYS,
        F.lit(True).alias("before"),
        F.col("changed").isNull().alias("after"),
    )
    upserts = keep_dates(_exclude_deleted(latest_changes)).select(
        *ORDER_DAY_KEYS, F.lit(False).alias("before"), F.lit(True).alias("after")
    )
    versions = ("before", "after")
    order_days = (
        existing.unionByName(upserts)
        .groupBy(*ORDER_DAY_KEYS)
        .agg(*[F.count_if(version).alias(f"count_{version}") for version in versions])
    )

    nonzero_counts = {
        v: F.when(F.col(f"count_{v}") > 0, F.col(f"count_{v}")) for v in versions
    }
    order_days = order_days.withColumns(
        {
            v: sum_moments(nonzero_counts[v], Window.partitionBy(ORDER_COL))
            for v in versions
        }
    )
    is_anomaly = {}
    for version, count in nonzero_counts.items():
        baseline = Moments.read(version)
        z_score = F.when(count.isNotNull(), baseline.z_score(count))
        order_days = order_days.withColumns(
            {f"z_{version}": z_score, f"days_{version}": baseline.size}
        )
        meets_thresholds = thresholds.passed(
            f"z_{version}", f"days_{version}", f"count_{version}"
        )
        is_anomaly[version] = meets_thresholds.eqNullSafe(True)

    effect = F.when(is_anomaly["after"], "raised").otherwise("cleared")
    return order_days.filter(is_anomaly["before"] != is_anomaly["after"]).select(
        ORDER_COL,
        DATE_COL,
        effect.alias("effect"),
        "count_before",
        "count_after",
        "z_before",
        "z_after",
    )


def _read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_transactions(
        read_table(spark, data_dir, CHANGES_TABLE), name=CHANGES_TABLE
    )


def apply_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a corrected copy of the fact table, with one current row per transaction."""
    base_dir = output_dir or make_unique_path(spark, "corrections")
    corrected = merge_changes(
        read_transactions(spark, data_dir), _read_changes(spark, data_dir)
    )
    return SnapshotTable(spark, f"{base_dir}/corrected_transactions").publish(corrected)


def rescore_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomalies that the pending corrections would raise or clear."""
    return find_anomalies_changed_by_corrections(
        read_transactions(spark, data_dir), _read_changes(spark, data_dir)
    )
