"""Train an order-day fraud classifier on analyst-labelled cases."""

import math
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.columns import COUNT_COL, DATE_COL, ORDER_DAY_KEYS
from tallywatch.plans.models.features import TRANSACTION_FEATURES, build_daily_features
from tallywatch.sources.transactions import read_transactions
from tallywatch.sources.verdicts import get_labeled_cases
from tallywatch.sources.warehouse import read_table
from tallywatch.storage.folders import list_directory, materialize, make_unique_path

SCORING_START_DATE = date(2024, 5, 1)

FEATURES = (
    "z_score",
    "log_count",
    "count_shift",
    "one_technician",
    "one_card",
    "log_gap",
    *TRANSACTION_FEATURES,
    *[f"{feature}_shift" for feature in TRANSACTION_FEATURES],
)

_EXAMPLES_PER_TASK = 20_000


def fit_fraud_model(
    daily_features: DataFrame, cases: DataFrame, num_trees: int = 60, seed: int = 0
) -> PipelineModel:
    """Fit a random forest on the order-days that have a labelled case.

    Fraud follows several distinct patterns, which trees can separate and a linear model cannot.
    Unless the training data contains both classes, a constant model is returned.
    """
    label = F.col("is_fraud").cast("double").alias("label")
    train_df = materialize(
        daily_features.join(cases, list(ORDER_DAY_KEYS)).select(
            *ORDER_DAY_KEYS, *FEATURES, label
        ),
        "labelled",
    )
    num_examples, fraud_rate = train_df.agg(
        F.count("*"), F.zeroifnull(F.avg("label"))
    ).first()
    if fraud_rate in (0.0, 1.0):
        constant_sql = (
            f"SELECT *, DOUBLE({fraud_rate}) AS fraud_probability FROM __THIS__"
        )
        return PipelineModel([SQLTransformer(statement=constant_sql)])
    # The forest samples by row position, so fix the partitioning and order for a reproducible fit.
    num_partitions = math.ceil(num_examples / _EXAMPLES_PER_TASK)
    sorted_df = train_df.repartition(
        num_partitions, *ORDER_DAY_KEYS
    ).sortWithinPartitions(*ORDER_DAY_KEYS)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(
        numTrees=num_trees, maxDepth=7, minInstancesPerNode=3, seed=seed
    )
    return Pipeline(stages=[assembler, forest]).fit(sorted_df)


def score_fraud(daily_features: DataFrame, model_path: str) -> DataFrame:
    """Load a saved model and predict the ``fraud_probability`` of each order-day."""
    scored = PipelineModel.load(model_path).transform(daily_features)
    if "probability" in scored.columns:
        scored = scored.withColumn(
            "fraud_probability", vector_to_array("probability")[1]
        )
    return scored.select(*ORDER_DAY_KEYS, COUNT_COL, "fraud_probability")


def fraud_day_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_date: date = SCORING_START_DATE,
) -> DataFrame:
    """Train on the cases before ``start_date`` and score every order-day from that date on.

    Each run saves a new model version under ``models/1``, ``models/2`` and so on.
    """
    daily_features = materialize(
        build_daily_features(read_transactions(spark, data_dir)), "described-days"
    )
    cases = get_labeled_cases(
        read_table(spark, data_dir, "case_reviews").filter(
            F.col("case_date") < start_date
        )
    )
    models_dir = f"{output_dir or make_unique_path(spark, 'fraud')}/models"
    versions = [
        int(name) for name in list_directory(spark, models_dir) if name.isdigit()
    ]
    model_path = f"{models_dir}/{max(versions, default=0) + 1}"
    fit_fraud_model(daily_features, cases).save(model_path)
    return score_fraud(daily_features.filter(F.col(DATE_COL) >= start_date), model_path)
