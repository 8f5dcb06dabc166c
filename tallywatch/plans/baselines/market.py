"""Separate order-level spikes from market-wide changes in daily volume.

The expected count of an active order-day is an order factor times a date factor, chosen so that
expected and actual counts have the same sum for every order and for every date. That is the
maximum-likelihood fit of a Poisson model.

Given the date factors, each order's factor has a closed form, so only the date factors (one per
calendar day) are fitted iteratively. Each iteration aggregates the log-likelihood and its
derivatives over all orders on the cluster and takes one Newton step. Iterative proportional fitting
would reach the same fit, but in dozens or thousands of iterations instead of about five.

Two dates are coupled only if some order is active on both. The Hessian is therefore stored as a
block-sparse matrix of square tiles, and empty tiles are never allocated.
"""

from collections import defaultdict
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.columns import COUNT_COL, DATE_COL, ORDER_COL
from tallywatch.operators.detect import collect_order_days
from tallywatch.plans.detection.daily import read_order_days
from tallywatch.shipping import ship_package
from tallywatch.storage.folders import materialize

_TILE_SIZE = 64
_TOLERANCE = 1e-10
_MAX_ITERATIONS = 200
_MAX_LOG_STEP = 3.0
# Keeps the Hessian invertible: factors are identifiable only up to scale per connected set of dates.
_RIDGE = 1e-11

# Upper triangle of a symmetric block-sparse matrix: one {column index: tile} dict per tile row.
_Tiles = list[dict[int, np.ndarray]]


@dataclass(frozen=True)
class _FitStats:
    """Fit statistics for a set of date factors, aggregated in one pass over the orders."""

    loss: float
    fitted: np.ndarray
    coupling: _Tiles


def _compute_day_shares(
    days: pa.ListArray, dates: np.ndarray, factors: np.ndarray
) -> tuple:
    """Compute each day's share of its order, in proportion to the date factors.

    Returns each order's exposure (sum of date factors) and, per order-day, the order index, the
    date index and the share.
    """
    order_index = np.repeat(np.arange(len(days)), days.value_lengths().to_numpy())
    date_index = np.searchsorted(dates, days.flatten().cast(pa.int32()).to_numpy())
    exposure = np.bincount(order_index, factors[date_index])
    return (
        exposure,
        order_index,
        date_index,
        factors[date_index] / exposure[order_index],
    )


def _compute_gram_tiles(
    order_index: np.ndarray, date_index: np.ndarray, values: np.ndarray
):
    """Yield the non-empty tiles of the Gram matrix A'A for a sparse order-by-date matrix A."""
    column_blocks = {}
    for tile_index in np.unique(date_index // _TILE_SIZE):
        in_tile = date_index // _TILE_SIZE == tile_index
        orders, row = np.unique(order_index[in_tile], return_inverse=True)
        column_blocks[tile_index] = orders, np.zeros((len(orders), _TILE_SIZE))
        column_blocks[tile_index][1][row, date_index[in_tile] % _TILE_SIZE] = values[
            in_tile
        ]
    for row, column in combinations_with_replacement(column_blocks, 2):
        (orders, left), (other_orders, right) = (
            column_blocks[row],
            column_blocks[column],
        )
        _, left_rows, right_rows = np.intersect1d(
            orders, other_orders, assume_unique=True, return_indices=True
        )
        if len(left_rows):
            yield (row, column), (left[left_rows].T @ right[right_rows]).ravel()


def _measure(
    orders: DataFrame, dates: np.ndarray, actual: np.ndarray, log_factors: np.ndarray
) -> _FitStats:
    """Aggregate the negative log-likelihood, expected count per date and date coupling matrix."""
    # Store the loss and expected counts under a sentinel tile key to reuse the same aggregation.
    margins_key = (-1, -1)
    factors = np.exp(log_factors)

    def compute_partial_sums(batches):
        sums = defaultdict(float)
        for days, totals in (batch.columns for batch in batches):
            totals = totals.to_numpy().astype(float)
            exposure, order_index, date_index, shares = _compute_day_shares(
                days, dates, factors
            )
            fitted = np.bincount(date_index, totals[order_index] * shares, len(dates))
            sums[margins_key] += np.append(totals @ np.log(exposure), fitted)
            weighted_shares = np.sqrt(totals)[order_index] * shares
            for tile_key, tile in _compute_gram_tiles(
                order_index, date_index, weighted_shares
            ):
                sums[tile_key] += tile
        for (row, column), values in sums.items():
            yield pa.record_batch({"row": [row], "column": [column], "sums": [values]})

    tile_sums = (
        orders.select(DATE_COL, "total")
        .mapInArrow(
            compute_partial_sums, "row bigint, column bigint, sums array<double>"
        )
        .groupBy("row", "column")
        .agg(Summarizer.sum(array_to_vector("sums")))
    )
    sums = {
        (row, column): values.toArray() for row, column, values in tile_sums.collect()
    }
    loss, *fitted = sums.pop(margins_key)
    coupling = [{} for _ in range(0, len(dates), _TILE_SIZE)]
    for (row, column), values in sums.items():
        coupling[row][column] = values.reshape(_TILE_SIZE, _TILE_SIZE)
    return _FitStats(loss - actual @ log_factors, np.array(fitted), coupling)


def _solve(matrix: _Tiles, rhs: np.ndarray) -> np.ndarray:
    """Solve in place by block Gaussian elimination. ``rhs`` has one row per tile row."""
    for row, tiles in enumerate(matrix):
        for target_row in sorted(tiles)[1:]:
            factor = np.linalg.solve(tiles[row], tiles[target_row]).T
            rhs[target_row] -= factor @ rhs[row]
            for column in (column for column in tiles if column >= target_row):
                matrix[target_row][column] = (
                    matrix[target_row].get(column, 0) - factor @ tiles[column]
                )
    for row, tiles in reversed(list(enumerate(matrix))):
        solved_terms = sum(tiles[column] @ rhs[column] for column in sorted(tiles)[1:])
        rhs[row] = np.linalg.solve(tiles[row], rhs[row] - solved_terms)
    return rhs


def _compute_update_step(fit: _FitStats, actual: np.ndarray) -> np.ndarray:
    """Compute the next candidate update to the log date factors."""
    scaling_step = np.log(actual / fit.fitted)
    if not _TOLERANCE / 100 < np.abs(scaling_step).max() <= 1:
        return scaling_step
    padding = 0, -len(actual) % _TILE_SIZE
    scale = np.pad(np.sqrt(fit.fitted), padding, constant_values=1).reshape(
        -1, _TILE_SIZE
    )
    hessian = [
        {
            column: -tile / np.outer(scale[row], scale[column])
            for column, tile in tiles.items()
        }
        for row, tiles in enumerate(fit.coupling)
    ]
    for row, tiles in enumerate(hessian):
        tiles[row] += (1 + _RIDGE) * np.eye(_TILE_SIZE)
    neg_gradient = np.pad(actual - fit.fitted, padding).reshape(-1, _TILE_SIZE) / scale
    step = (_solve(hessian, neg_gradient) / scale).ravel()[: len(actual)]
    # Cap adjacent differences: only relative factors matter, and they may accumulate across dates.
    return step * _MAX_LOG_STEP / np.abs(np.diff(step)).max(initial=_MAX_LOG_STEP)


def _fit_date_factors(
    orders: DataFrame, dates: np.ndarray, actual: np.ndarray, baseline: np.ndarray
) -> np.ndarray:
    log_factors = np.log(actual / baseline)
    fit = _measure(orders, dates, actual, log_factors)
    step = _compute_update_step(fit, actual)
    for _ in range(_MAX_ITERATIONS):
        # Quadratic convergence: the error after a small Newton step is about the step squared.
        if np.abs(step).max() ** 2 <= _TOLERANCE:
            return np.exp(log_factors + step)
        trial_fit = _measure(orders, dates, actual, log_factors + step)
        if trial_fit.loss <= fit.loss + 1e-12 * actual.sum():
            log_factors, fit = log_factors + step, trial_fit
            step = _compute_update_step(fit, actual)
        else:
            step = step / 2
    raise RuntimeError(
        f"The date factors did not settle within {_MAX_ITERATIONS} passes."
    )


def compute_expected_counts(daily: DataFrame, min_days: int = 10) -> DataFrame:
    """Compute the daily ``expected_count`` of non-null orders with at least ``min_days`` active days."""
    ship_package(daily.sparkSession)
    days = F.col("days")
    total = F.aggregate(
        days[COUNT_COL], F.lit(0).cast("long"), lambda acc, count: acc + count
    )
    order_series = collect_order_days(
        daily.filter(F.col(ORDER_COL).isNotNull()), COUNT_COL, min_days=min_days
    )
    orders = materialize(
        order_series.select(ORDER_COL, days[DATE_COL], days[COUNT_COL], total).toDF(
            ORDER_COL, DATE_COL, COUNT_COL, "total"
        ),
        "orders",
    )
    date_totals = (
        orders.select(
            (F.col("total") / F.size(DATE_COL)).alias("mean"),
            F.inline(F.arrays_zip(DATE_COL, COUNT_COL)),
        )
        .groupBy(F.unix_date(DATE_COL).alias("date"))
        .agg(
            F.sum(COUNT_COL).cast("double").alias("actual"),
            F.sum("mean").alias("level"),
        )
        .toArrow()
        .sort_by("date")
    )
    dates, actual, baseline = (column.to_numpy() for column in date_totals.columns)
    factors = (
        _fit_date_factors(orders, dates, actual, baseline)
        if len(dates)
        else np.empty(0)
    )

    def allocate_order_totals(batches):
        for batch in batches:
            _, order_index, _, shares = _compute_day_shares(
                batch[DATE_COL], dates, factors
            )
            yield pa.record_batch(
                {
                    ORDER_COL: batch[ORDER_COL].take(order_index),
                    DATE_COL: batch[DATE_COL].flatten(),
                    COUNT_COL: batch[COUNT_COL].flatten(),
                    "expected_count": batch["total"].to_numpy()[order_index] * shares,
                }
            )

    output_template = daily.select(
        ORDER_COL,
        DATE_COL,
        COUNT_COL,
        F.lit(None).cast("double").alias("expected_count"),
    )
    return orders.mapInArrow(allocate_order_totals, output_template.schema)


def detect_market_adjusted(
    daily: DataFrame, limit: float = 3.0, min_days: int = 10
) -> DataFrame:
    """Return order-days whose absolute Pearson ``residual`` is at least ``limit``."""
    residual = (F.col(COUNT_COL) - F.col("expected_count")) / F.sqrt("expected_count")
    return (
        compute_expected_counts(daily, min_days)
        .withColumn("residual", residual)
        .filter(F.abs("residual") >= limit)
    )


def market_adjusted_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous order-days after adjusting for market-wide daily volume."""
    return detect_market_adjusted(read_order_days(spark, data_dir))
