"""Tests for ML jobs: holdout accuracy, data leakage, and handling of edge-case rows."""

from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from tallywatch import as_transactions
from tallywatch.plans.models.clusters import (
    build_activity_profiles,
    cluster_profiles,
    order_clusters,
)
from tallywatch.plans.models.features import build_daily_features
from tallywatch.plans.models.forecast import forecast_volumes, volume_forecast
from tallywatch.plans.models.fraud import (
    SCORING_START_DATE,
    fraud_day_classifier,
    score_fraud,
)
from tallywatch.plans.models.outliers import multivariate_outliers, rank_outliers
from tallywatch.plans.models.prices import expected_amounts
from tallywatch.sources.transactions import read_transactions
from tests.awkward import SCHEMAS, write_warehouse
from tests.support import (
    assert_same_rows,
    make_counts_df,
    day,
    make_df,
    noon,
    query,
    collect_rows,
)

HOLDOUT_DAYS_SQL = """
    SELECT orderservice, CAST(transaction_timestamp AS DATE) AS day, count(*)
    FROM service_transactions
    WHERE orderservice IS NOT NULL AND day >= DATE '2024-05-01' GROUP BY ALL"""


def compute_roc_auc(scores, score_column: str, data_dir: str) -> float:
    sql = """
        SELECT orderservice, case_date AS transaction_date, verdict = 'fraud' AS fraud
        FROM case_reviews
        QUALIFY review_id = max(review_id) OVER (PARTITION BY orderservice, case_date)
            AND verdict IN ('fraud', 'legitimate')"""
    cases = scores.merge(query(data_dir, sql).to_pandas())
    n_positive = cases["fraud"].sum()
    n_negative = (~cases["fraud"]).sum()
    return (
        cases[score_column].rank()[cases["fraud"]].sum()
        - n_positive * (n_positive + 1) / 2
    ) / (n_positive * n_negative)


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.75), ("sf0.1", 0.82)])
def test_fraud_model_meets_min_auc_on_holdout(
    spark, data_root, tmp_path, scale, least_area
):
    data_dir = str(data_root / scale)
    scores_df = fraud_day_classifier(spark, data_dir, str(tmp_path))
    assert_same_rows(
        scores_df.drop("fraud_probability"), query(data_dir, HOLDOUT_DAYS_SQL)
    )
    assert (
        compute_roc_auc(scores_df.toPandas(), "fraud_probability", data_dir)
        >= least_area
    )


def test_fraud_scores_ignore_holdout_labels_and_match_saved_model(
    spark, awkward, awkward_dir, tmp_path
):
    scores = collect_rows(fraud_day_classifier(spark, awkward_dir, str(tmp_path)))
    assert (
        all(0 <= row[-1] <= 1 for row in scores)
        and len({row[-1] for row in scores}) > 1
    )

    train_cases = [
        case
        for case in reversed(awkward["case_reviews"])
        if case[2] < SCORING_START_DATE
    ]
    fraud_day_classifier(
        spark,
        write_warehouse(tmp_path / "data", awkward | {"case_reviews": train_cases}),
        str(tmp_path),
    )
    holdout_df = build_daily_features(read_transactions(spark, awkward_dir)).where(
        f"transaction_date >= '{SCORING_START_DATE}'"
    )
    assert_same_rows(score_fraud(holdout_df, str(tmp_path / "models" / "2")), scores)


def test_fraud_score_is_constant_with_single_class_labels(spark, awkward, tmp_path):
    all_fraud = [(*case[:3], "fraud", case[4]) for case in awkward["case_reviews"]]
    data_dir = write_warehouse(tmp_path, awkward | {"case_reviews": all_fraud})
    assert {
        row[-1]
        for row in collect_rows(fraud_day_classifier(spark, data_dir, str(tmp_path)))
    } == {1.0}


def test_expected_amounts_halve_median_baseline_error(spark, sample_dir):
    charges_sql = "FROM service_transactions LEFT JOIN service_orders USING (orderservice) WHERE amount > 0"
    input_columns = "transaction_id, workshop_id, service_code, quantity, amount"
    predictions_df = expected_amounts(spark, sample_dir)
    holdout = query(
        sample_dir,
        f"SELECT {input_columns} {charges_sql} AND transaction_timestamp >= '2024-05-01'",
    )
    assert_same_rows(predictions_df.drop("expected_amount"), holdout)

    [(median,)] = collect_rows(
        query(
            sample_dir,
            f"SELECT median(amount) {charges_sql} AND transaction_timestamp < '2024-05-01'",
        )
    )
    actual, predicted = np.array(
        collect_rows(predictions_df.select("amount", "expected_amount")), dtype=float
    ).T
    assert (
        np.median(np.abs(np.log(predicted / actual)))
        <= np.median(np.abs(np.log(float(median) / actual))) / 2
    )


def modify_transactions_since(tables: dict, since: datetime, transform) -> dict:
    rows = []
    for row in reversed(tables["service_transactions"]):
        rows += (
            transform(row)
            if (row["transaction_timestamp"] or datetime.min) >= since
            else [row]
        )
    return tables | {"service_transactions": rows}


def test_expected_amounts_depend_only_on_features_and_training_amounts(
    spark, harsh_spark, awkward, awkward_dir, tmp_path
):
    def change_amount_and_add_unseen_features(row):
        return [
            row | {"amount": Decimal(77)},
            row | {"amount": Decimal(1), "service_code": "new", "quantity": 2**31 - 1},
        ]

    modified_dir = write_warehouse(
        tmp_path,
        modify_transactions_since(
            awkward, datetime(2024, 5, 1), change_amount_and_add_unseen_features
        ),
    )
    before = {
        (*row[1:4], row[5])
        for row in collect_rows(expected_amounts(spark, awkward_dir))
    }
    after = {
        (*row[1:4], row[5])
        for row in collect_rows(expected_amounts(harsh_spark, modified_dir))
    }
    assert before < after
    assert len({row[:3] for row in after}) == len(after)
    assert all(0 < row[3] < np.inf for row in after)


@pytest.mark.parametrize(("scale", "most_error"), [("sf0.01", 1.0), ("sf0.1", 0.95)])
def test_forecast_beats_four_week_mean_baseline(spark, data_root, scale, most_error):
    data_dir = str(data_root / scale)
    sql = """
        SELECT workshop_id, CAST(target AS DATE) AS transaction_date,
               count(*) FILTER (day = target) AS txn_count,
               count(*) FILTER (day BETWEEN '2024-05-20' AND '2024-06-16') / 28 AS recent_mean
        FROM (SELECT workshop_id, CAST(transaction_timestamp AS DATE) AS day
              FROM service_transactions JOIN service_orders USING (orderservice)
              WHERE workshop_id IS NOT NULL),
             generate_series(DATE '2024-06-17', DATE '2024-06-30', INTERVAL 1 DAY) t(target)
        GROUP BY ALL HAVING min(day) < '2024-06-17'"""
    actual = query(data_dir, sql).to_pandas()
    forecast = volume_forecast(spark, data_dir).toPandas()
    joined = forecast.merge(actual)
    assert len(joined) == len(actual) == len(forecast)
    errors = (
        joined[["forecast_count", "recent_mean"]]
        .sub(joined["txn_count"], axis=0)
        .abs()
        .sum()
    )
    assert errors["forecast_count"] < most_error * errors["recent_mean"]


def test_forecast_ignores_data_in_forecast_horizon(
    spark, awkward, awkward_dir, tmp_path
):
    tripled_dir = write_warehouse(
        tmp_path,
        modify_transactions_since(
            awkward, datetime(2024, 6, 17), lambda row: [row] * 3
        ),
    )
    forecasts = collect_rows(volume_forecast(spark, awkward_dir).drop("txn_count"))
    assert forecasts and all(0 <= row[-1] < np.inf for row in forecasts)
    assert_same_rows(volume_forecast(spark, tripled_dir).drop("txn_count"), forecasts)


def test_forecast_uses_full_history_tracks_level_shift_and_downweights_outlier(spark):
    def forecast_next_week(counts: list[int]) -> list[float]:
        orders_df = make_df(spark, "orderservice bigint, workshop_id bigint", [(1, 1)])
        forecast_df = forecast_volumes(
            make_counts_df(spark, {1: counts}), orders_df, day(len(counts)), days=7
        )
        return [row[-1] for row in sorted(collect_rows(forecast_df))]

    with_past_monday_peaks = forecast_next_week([400, *[100] * 6] * 20 + [100] * 7 * 32)
    assert with_past_monday_peaks[0] > 1.3 * with_past_monday_peaks[1]
    assert forecast_next_week([100] * 343 + [300] * 21) == pytest.approx(
        [300] * 7, rel=0.1
    )
    assert forecast_next_week([100] * 361 + [500, 100, 100]) == pytest.approx(
        [100] * 7, rel=0.01
    )


def test_clusters_are_compact_and_assign_orders_to_nearest_centroid(spark, sample_dir):
    sql = """
        SELECT orderservice, avg(n), stddev_pop(n) / avg(n), count(*) / (max(day) - min(day) + 1),
               coalesce(sum(n) FILTER (isodow(day) > 5), 0) / sum(n)
        FROM (SELECT orderservice, CAST(transaction_timestamp AS DATE) AS day, count(*) AS n
              FROM service_transactions
              WHERE orderservice IS NOT NULL AND day IS NOT NULL GROUP BY ALL)
        GROUP BY orderservice HAVING count(*) >= 10"""
    clustered = collect_rows(order_clusters(spark, sample_dir))
    assert_same_rows([row[:-1] for row in clustered], query(sample_dir, sql))

    points = np.array([(np.log(row[1]), *row[2:5]) for row in clustered])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row[-1] for row in clustered])
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(6)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert distances[np.arange(len(labels)), labels].sum() <= 0.45 * (points**2).sum()


@pytest.mark.parametrize("order_count", [1, 3])
def test_fewer_distinct_orders_than_clusters(spark, order_count):
    counts_df = make_counts_df(
        spark, {order: [3] * 10 for order in [None, *range(order_count)]}
    )
    assert [
        row[-1]
        for row in collect_rows(cluster_profiles(build_activity_profiles(counts_df)))
    ] == [0] * order_count


def test_injected_outliers_rank_first_with_top_contributing_feature(spark):
    rng = np.random.default_rng(0)
    outlier_overrides = {
        (1, 5): {"amount": Decimal("90001.37")},
        (2, 9): {"transaction_timestamp": noon(9) - timedelta(hours=9)},
        (3, 2): {"refund_of": 1},
    }
    rows = [
        {
            "orderservice": order,
            "transaction_timestamp": noon(offset),
            "amount": Decimal(int(rng.integers(40, 60))) + Decimal("0.37"),
            "channel": rng.choice(["web", "counter", None]),
            "payment_method": rng.choice(["card", "cash", ""]),
        }
        | outlier_overrides.get((order, offset), {})
        for order in range(12)
        for offset in range(30)
        for _ in range(rng.integers(4, 9))
    ]
    transactions_df = as_transactions(
        make_df(spark, SCHEMAS["service_transactions"], rows)
    )
    top_outliers = sorted(collect_rows(rank_outliers(transactions_df)))[:3]
    actual = {(order, date, feature) for _, order, date, _, _, feature in top_outliers}
    assert actual == {
        (1, day(5), "log_amount"),
        (2, day(9), "at_night"),
        (3, day(2), "refunds"),
    }


def test_single_day_order_and_category_change_rank_in_top_one_percent(spark):
    rng = np.random.default_rng(0)
    category_pairs = [("field", "invoice"), ("dealer", "voucher"), ("kiosk", "barter")]

    def make_rows(order, timestamp, count, categories, amount=None):
        row = {"orderservice": order, "transaction_timestamp": timestamp}
        row |= dict(zip(("channel", "payment_method"), categories))
        return [
            row | {"amount": Decimal(amount or int(n))}
            for n in rng.integers(41, 50, count)
        ]

    rows = make_rows(99, noon(3) - timedelta(hours=9), 2000, category_pairs[0], 90_000)
    for order in range(13):
        for offset in range(30):
            categories = (
                category_pairs[1]
                if (order, offset) == (0, 7)
                else category_pairs[order % 3]
            )
            rows += make_rows(order, noon(offset), rng.integers(4, 9), categories)
    transactions_df = as_transactions(
        make_df(spark, SCHEMAS["service_transactions"], rows)
    )
    top_outliers = sorted(
        collect_rows(rank_outliers(transactions_df, common_labels=2))
    )[:3]
    assert top_outliers[0][1:3] == (99, day(3))
    assert (0, day(7)) in {row[1:3] for row in top_outliers}


def test_outlier_ranks_are_contiguous_and_agree_with_analyst_labels(
    harsh_spark, sample_dir
):
    ranked = (
        multivariate_outliers(harsh_spark, sample_dir)
        .toPandas()
        .sort_values("outlier_rank")
    )
    assert ranked["outlier_rank"].tolist() == list(range(1, len(ranked) + 1))
    assert ranked["outlier_score"].is_monotonic_decreasing
    assert compute_roc_auc(ranked, "outlier_score", sample_dir) >= 0.75
