"""Derive order-day fraud labels from analyst verdicts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.columns import DATE_COL, ORDER_COL


def get_labeled_cases(case_reviews: DataFrame) -> DataFrame:
    """Return order-days whose latest verdict is ``fraud`` or ``legitimate``, with ``is_fraud``.

    A later unclear or pending review supersedes an earlier verdict and leaves the case unlabeled.
    """
    verdict = F.col("verdict")
    is_fraud = F.when(verdict.isin("fraud", "legitimate"), verdict == "fraud")
    return (
        case_reviews.groupBy(ORDER_COL, F.col("case_date").alias(DATE_COL))
        .agg(F.max_by(is_fraud, "review_id").alias("is_fraud"))
        .filter(F.col("is_fraud").isNotNull())
    )
