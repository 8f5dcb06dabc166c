"""Rank order-days with unsupervised multivariate outlier detection.

A day's features are its shifts from a baseline estimated on the order's other days. The fewer days
an order has, the more its baseline shrinks towards the global mean, so single-day orders are scored
too. Normal days are modelled by the mean and covariance of the shifts, and a day's score is its
Mahalanobis distance. The model is refitted without the most distant days, so that outliers do not
inflate the covariance.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywatch.columns import COUNT_COL, ORDER_COL, ORDER_DAY_KEYS
from tallywatch.functions.values import normalize_label
from tallywatch.operators.scope import drop_null_order_or_date
from tallywatch.operators.sequence import add_sequence_columns
from tallywatch.operators.skew import HotKeys
from tallywatch.plans.models.features import build_transaction_features
from tallywatch.sources.transactions import read_transactions
from tallywatch.storage.folders import materialize

_NUMERIC_FEATURES = ("log_amount", "round_amounts", "refunds", "at_night")
_CATEGORICAL_FEATURES = {"channel_mix": "channel", "payment_mix": "payment_method"}
FEATURE_GROUPS = ("volume", *_NUMERIC_FEATURES, *_CATEGORICAL_FEATURES)

FULL_WEIGHT_ROWS = 25
NUM_TOP_CATEGORIES = 8

# Rare categories are hashed into this many buckets per feature.
_RARE_CATEGORY_BUCKETS = 4
# Added to each variance to keep the covariance invertible when a feature is constant.
_RIDGE = 1e-6
# Blend in part of the untrimmed covariance. Otherwise a feature that varies only on outlier days
# would lose all its variance and dominate the score.
_UNTRIMMED_SHARE = 0.1


def _build_category_indicators(
    df: DataFrame, common_labels: int
) -> dict[str, list[Column]]:
    """Build each categorical feature's indicators for its top categories and hashed rare ones."""
    feature_map = F.create_map(
        *(
            item
            for feature, name in _CATEGORICAL_FEATURES.items()
            for item in (F.lit(feature), name)
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("key").orderBy(F.desc("count"), "label")
    )
    top_categories = (
        df.groupBy(*_CATEGORICAL_FEATURES.values())
        .count()
        .select(F.explode(feature_map), "count")
        .groupBy("key", normalize_label("value").alias("label"))
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", rank)
        .filter(F.col("rank") <= common_labels + 1)
        .collect()
    )
    indicators = {}
    for feature, name in _CATEGORICAL_FEATURES.items():
        label = normalize_label(name)
        top_labels = [
            row.label
            for row in sorted(top_categories, key=lambda row: row.rank)
            if row.key == feature
        ]
        indicators[feature] = [label == value for value in top_labels[:common_labels]]
        if len(top_labels) > common_labels:
            bucket = F.when(
                ~label.isin(top_labels[:common_labels]),
                F.pmod(F.hash(label), _RARE_CATEGORY_BUCKETS),
            )
            indicators[feature] += [
                bucket.eqNullSafe(i) for i in range(_RARE_CATEGORY_BUCKETS)
            ]
    return indicators


def _compute_residuals(
    daily_features: DataFrame, feature_cols: list[str]
) -> dict[str, Column]:
    """Return each feature's residual from the order's leave-one-out mean, with shrinkage.

    The global mean acts as a prior whose weight in days is the ratio of within-order to
    between-order variance. Residuals are scaled down for the uncertainty of a mean over few days.
    """
    num_days = F.col("order_days")
    degrees_of_freedom = F.sum(1 - 1 / num_days)
    summaries = [
        F.struct(
            F.avg(name),
            F.var_pop(name),
            F.try_divide(
                F.sum((F.col(name) - F.col(f"{name}_sum") / num_days) ** 2),
                degrees_of_freedom,
            ),
        )
        for name in feature_cols
    ]
    residuals = {}
    for name, summary in zip(feature_cols, daily_features.select(summaries).first()):
        # Round away floating-point noise, which depends on row order.
        mean, variance, within_var = (round(value or 0.0, 9) for value in summary)
        prior_days = (within_var + _RIDGE) / max(
            variance - within_var, (within_var + _RIDGE) / 20
        )
        effective_days = num_days - 1 + prior_days
        expected = (
            F.col(f"{name}_sum") - F.col(name) + prior_days * mean
        ) / effective_days
        residuals[name] = (F.col(name) - expected) / F.sqrt(
            1 + 1 / F.greatest(effective_days, F.lit(0.25))
        )
    return residuals


def _compute_feature_shifts(
    transactions: DataFrame, full_evidence_rows: int, common_labels: int
) -> DataFrame:
    valid_df = drop_null_order_or_date(transactions)
    indicators = _build_category_indicators(valid_df, common_labels)
    feature_exprs = {
        feature: build_transaction_features()[feature] for feature in _NUMERIC_FEATURES
    } | {
        f"{feature}_{i}": indicator.cast("double")
        for feature in _CATEGORICAL_FEATURES
        for i, indicator in enumerate(indicators[feature])
    }
    count = F.count("*")
    means = (
        F.round(F.coalesce(F.avg(v), F.lit(0.0)), 6).alias(name)
        for name, v in feature_exprs.items()
    )
    feature_cols = ["volume", *feature_exprs]
    order_window = Window.partitionBy(ORDER_COL)
    daily_features = materialize(
        valid_df.groupBy(*ORDER_DAY_KEYS)
        .agg(count.alias(COUNT_COL), F.log(count).alias("volume"), *means)
        .withColumn("order_days", count.over(order_window))
        .withColumns(
            {f"{name}_sum": F.sum(name).over(order_window) for name in feature_cols}
        ),
        "days",
    )
    residuals = _compute_residuals(daily_features, feature_cols)
    for feature in _CATEGORICAL_FEATURES:
        squares = (
            residuals[f"{feature}_{i}"] ** 2 for i in range(len(indicators[feature]))
        )
        residuals[feature] = F.sqrt(sum(squares, F.lit(0.0)))
    count_weight = F.sqrt(F.least(COUNT_COL, F.lit(full_evidence_rows)))
    shifts = (
        F.round(
            residuals[feature] * (1 if feature == "volume" else count_weight), 6
        ).alias(feature)
        for feature in FEATURE_GROUPS
    )
    return daily_features.select(*ORDER_DAY_KEYS, COUNT_COL, *shifts)


@dataclass(frozen=True)
class NormalDays:
    """Mean and covariance of the ``FEATURE_GROUPS`` columns."""

    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(cls, shifts: DataFrame) -> "NormalDays":
        """Estimate the mean and covariance in a single aggregation."""
        num_features = len(FEATURE_GROUPS)
        pairs = np.triu_indices(num_features)
        products = [
            f"{FEATURE_GROUPS[i]} * {FEATURE_GROUPS[j]}" for i, j in zip(*pairs)
        ]
        # Sums sharing one count need half the aggregation buffers of avg(), so they stay in codegen.
        agg_exprs = [
            f"coalesce(try_divide(sum({term}), count(*)), 0)"
            for term in (*FEATURE_GROUPS, *products)
        ]
        averages = shifts.selectExpr(agg_exprs).first()
        mean = np.array(averages[:num_features])
        second_moments = np.zeros((num_features, num_features))
        second_moments[pairs] = second_moments.T[pairs] = averages[num_features:]
        return cls(
            mean, second_moments - np.outer(mean, mean) + _RIDGE * np.eye(num_features)
        )

    def distance(self) -> Column:
        """Return the Mahalanobis distance, computed as the L2 norm of the whitened shifts."""
        whitening = np.linalg.inv(np.linalg.cholesky(self.covariance))
        centred = [
            F.col(feature) - float(mean)
            for feature, mean in zip(FEATURE_GROUPS, self.mean)
        ]
        components = [
            sum(float(w) * shift for w, shift in zip(row[: i + 1], centred))
            for i, row in enumerate(whitening)
        ]
        return F.sqrt(sum(component**2 for component in components))

    def main_aspect(self) -> Column:
        """Return the name of the feature group with the largest absolute z-score."""
        stds = np.sqrt(np.diag(self.covariance))
        abs_z_scores = [
            F.struct(
                F.abs((F.col(feature) - float(mean)) / float(std)),
                F.lit(feature).alias("aspect"),
            )
            for feature, mean, std in zip(FEATURE_GROUPS, self.mean, stds)
        ]
        return F.greatest(*abs_z_scores)["aspect"]


def rank_outliers(
    transactions: DataFrame,
    max_refit_distance: float = 6.0,
    full_evidence_rows: int = FULL_WEIGHT_ROWS,
    common_labels: int = NUM_TOP_CATEGORIES,
) -> DataFrame:
    """Return every order-day with ``outlier_rank`` (from 1), ``outlier_score`` and ``main_aspect``.

    Shifts in amounts, timing and category shares gain weight with the day's row count, up to
    ``full_evidence_rows``; beyond that, day-to-day variation exceeds sampling noise. For each
    categorical feature, the ``common_labels`` most frequent categories are tracked individually
    and the rest are hashed into four buckets.
    """
    shifts = materialize(
        _compute_feature_shifts(transactions, full_evidence_rows, common_labels),
        "shifts",
    )
    initial_fit = NormalDays.fit(shifts)
    trimmed_fit = NormalDays.fit(
        shifts.filter(initial_fit.distance() <= max_refit_distance)
    )
    blended_cov = trimmed_fit.covariance + _UNTRIMMED_SHARE * (
        initial_fit.covariance - trimmed_fit.covariance
    )
    model = NormalDays(trimmed_fit.mean, blended_cov)
    scored = shifts.select(
        *ORDER_DAY_KEYS,
        COUNT_COL,
        model.distance().alias("outlier_score"),
        model.main_aspect().alias("main_aspect"),
    )
    ranked = add_sequence_columns(
        scored.withColumn("descending", -F.col("outlier_score")),
        HotKeys.every([]),
        ["descending", *ORDER_DAY_KEYS],
    )
    return ranked.select(F.col("position").alias("outlier_rank"), *scored.columns)


def multivariate_outliers(
    spark: SparkSession, data_dir: str, full_evidence_rows: int = FULL_WEIGHT_ROWS
) -> DataFrame:
    """Rank all order-days by a joint outlier score over volume, amounts, timing and categories."""
    return rank_outliers(
        read_transactions(spark, data_dir), full_evidence_rows=full_evidence_rows
    )
