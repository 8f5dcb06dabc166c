"""Reconcile transactions between the legacy table and the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.columns import DATE_COL
from tallywatch.sources.transactions import read_legacy_transactions, read_transactions


def find_mismatches(legacy_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Return legacy transactions that are missing from the fact table or differ in date or amount.

    Each side is first aggregated to its earliest date and smallest amount per id, so duplicates
    neither affect the result nor fan out in the join. Comparisons are null-safe.
    """

    def aggregate_by_id(df: DataFrame, prefix: str) -> DataFrame:
        return (
            df.filter(F.col("transaction_id").isNotNull())
            .groupBy("transaction_id")
            .agg(
                F.min(DATE_COL).alias(f"{prefix}_date"),
                F.min("amount").alias(f"{prefix}_amount"),
            )
        )

    finding = (
        F.when(F.col("in_facts").isNull(), "missing")
        .when(~F.col("legacy_date").eqNullSafe(F.col("fact_date")), "day_differs")
        .when(
            ~F.col("legacy_amount").eqNullSafe(F.col("fact_amount")), "amount_differs"
        )
    )
    return (
        aggregate_by_id(legacy_df, "legacy")
        .join(
            aggregate_by_id(fact_df, "fact").withColumn("in_facts", F.lit(True)),
            "transaction_id",
            "left",
        )
        .select(
            "transaction_id",
            finding.alias("finding"),
            "legacy_date",
            "fact_date",
            "legacy_amount",
            "fact_amount",
        )
        .filter(F.col("finding").isNotNull())
    )


def reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between the legacy and fact tables before substituting one for the other."""
    return find_mismatches(
        read_legacy_transactions(spark, data_dir), read_transactions(spark, data_dir)
    )
