"""Maintain each workshop's queue of anomalies awaiting review, with supporting transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.columns import COUNT_COL, DATE_COL, ORDER_COL, ORDER_DAY_KEYS
from tallywatch.functions.values import sum_money
from tallywatch.operators.detect import detect
from tallywatch.operators.results import filter_transactions_by_order_days
from tallywatch.operators.scope import drop_null_order_or_date
from tallywatch.operators.sequence import add_sequence_columns
from tallywatch.operators.skew import HotKeys, salted_join
from tallywatch.sources.transactions import read_transactions
from tallywatch.sources.warehouse import read_table
from tallywatch.storage.folders import Scratch, make_unique_path
from tallywatch.storage.tables import SnapshotTable


class CaseStore:
    """Snapshot tables of open cases (``queue``) and their transactions (``evidence``)."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.queue = SnapshotTable(spark, f"{base_path}/queue")
        self.evidence = SnapshotTable(spark, f"{base_path}/evidence")

    def refresh(
        self, transactions: DataFrame, reviews: DataFrame, orders: DataFrame
    ) -> DataFrame:
        """Overwrite the evidence table, then the queue, and return the queue.

        An anomaly is ``new`` if it has no review, ``undecided`` if its latest review has no clear
        verdict, and ``reopened`` if rows were ingested after that review. Otherwise it is resolved.
        """
        valid_txns = drop_null_order_or_date(transactions)
        latest_review_agg = F.max_by(
            F.struct("review_id", "verdict", "reviewed_at"), "review_id"
        )
        latest_reviews = reviews.groupBy(
            ORDER_COL, F.col("case_date").alias(DATE_COL)
        ).agg(latest_review_agg.alias("review"))
        with Scratch(self.spark, "cases") as scratch:
            anomalies = (
                detect(valid_txns)
                .select(*ORDER_DAY_KEYS, COUNT_COL)
                .join(latest_reviews, list(ORDER_DAY_KEYS), "left")
            )
            anomalies = scratch.keep(anomalies)
            hot_keys = HotKeys.from_counts(anomalies, ORDER_DAY_KEYS, COUNT_COL)
            flagged_txns = scratch.keep(
                salted_join(valid_txns, anomalies.drop(COUNT_COL), hot_keys)
            )
            cases = scratch.keep(
                _build_open_cases(flagged_txns).join(
                    orders.select(ORDER_COL, "workshop_id"), ORDER_COL, "left"
                )
            )
            self.evidence.publish(
                filter_transactions_by_order_days(flagged_txns.drop("review"), cases)
            )
            return self.queue.publish(_rank_cases(cases))


def _build_open_cases(flagged_txns: DataFrame) -> DataFrame:
    has_no_review = F.col("review").isNull()
    status = (
        F.when(has_no_review, "new")
        .when(
            ~F.col("review.verdict").isin("fraud", "legitimate").eqNullSafe(True),
            "undecided",
        )
        .when(F.col("unseen_txns") > 0, "reopened")
    )
    is_unreviewed_txn = has_no_review | (
        F.col("ingested_at") > F.col("review.reviewed_at")
    )
    return (
        flagged_txns.groupBy(*ORDER_DAY_KEYS, "review")
        .agg(
            F.count("*").alias(COUNT_COL),
            F.count_if(is_unreviewed_txn).alias("unseen_txns"),
            sum_money("amount").alias("total_amount"),
        )
        .withColumn("status", status)
        .dropna(subset="status")
    )


def _rank_cases(cases: DataFrame) -> DataFrame:
    """Rank each workshop's cases by descending amount; null workshop IDs form one group."""
    keyed_df = cases.withColumns(
        {"workshop": F.struct("workshop_id"), "descending": -F.col("total_amount")}
    )
    return add_sequence_columns(
        keyed_df, HotKeys.find(keyed_df, ["workshop"]), ["descending", *ORDER_DAY_KEYS]
    ).select(
        *ORDER_DAY_KEYS,
        "workshop_id",
        F.col("position").alias("queue_rank"),
        "status",
        "review.review_id",
        COUNT_COL,
        "unseen_txns",
        "total_amount",
    )


def case_queue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each workshop's ranked queue of unresolved anomalies and their transactions."""
    return CaseStore(spark, output_dir or make_unique_path(spark, "cases")).refresh(
        read_transactions(spark, data_dir),
        read_table(spark, data_dir, "case_reviews"),
        read_table(spark, data_dir, "service_orders"),
    )
