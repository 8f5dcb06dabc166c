"""Detect level shifts in an order's daily volume using binary segmentation."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywatch.columns import COUNT_COL, DATE_COL, ORDER_COL
from tallywatch.operators.detect import collect_order_days
from tallywatch.plans.detection.daily import read_order_days
from tallywatch.shipping import ship_package

# Splits within this tolerance of the best score, relative to the segment total, are compared exactly.
_ROUNDING_TOLERANCE = 1e-12


def _find_best_splits(
    prefix_sums: np.ndarray, start: np.ndarray, end: np.ndarray, min_segment_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's earliest best split and its exact gain times the segment length.

    All candidate splits are scored in one vectorized floating-point pass. Only those near the best
    are rescored with arbitrary-precision integers, so that ties are exact at any volume.
    """
    num_candidates = end - start - 2 * min_segment_days + 1
    offsets = np.cumsum(num_candidates) - num_candidates
    segment = np.repeat(np.arange(len(start)), num_candidates)
    left_size = np.arange(len(segment)) - offsets[segment] + min_segment_days
    split = start[segment] + left_size
    size, total = (end - start)[segment], (prefix_sums[end] - prefix_sums[start])[
        segment
    ]
    left_sum, weight = prefix_sums[split] - prefix_sums[start][segment], left_size * (
        size - left_size
    )
    scores = np.abs(
        size * left_sum.astype(float) - left_size * total.astype(float)
    ) / np.sqrt(weight)
    is_near_best = (
        scores
        >= np.maximum.reduceat(scores, offsets)[segment] - _ROUNDING_TOLERANCE * total
    )

    size, left_sum, left_size, total, weight = (
        values[is_near_best].astype(object)
        for values in (size, left_sum, left_size, total, weight)
    )
    gains = np.frompyfunc(Fraction, 2, 1)(
        (size * left_sum - left_size * total) ** 2, weight
    )
    segment = segment[is_near_best]
    split = split[is_near_best]
    best_gains = np.maximum.reduceat(gains, np.unique(segment, return_index=True)[1])
    is_best = gains == best_gains[segment]
    return split[is_best][np.unique(segment[is_best], return_index=True)[1]], best_gains


def _find_change_points(batch: pa.RecordBatch, min_segment_days: int, penalty: float):
    """Yield the accepted change points for a batch of orders, one record batch per depth."""
    counts = batch[COUNT_COL].flatten().to_numpy()
    lengths = batch[COUNT_COL].value_lengths().to_numpy()
    prefix_sums, prefix_squares = (
        np.append(0, np.cumsum(v)) for v in (counts, counts.astype(object) ** 2)
    )
    order_ends = np.cumsum(lengths)
    start, end, depth = order_ends - lengths, order_ends, 1
    while True:
        size, total = (end - start).astype(object), (
            prefix_sums[end] - prefix_sums[start]
        ).astype(object)
        scaled_variance = (
            size * (prefix_squares[end] - prefix_squares[start]) - total**2
        )
        can_split = (size >= 2 * min_segment_days) & (scaled_variance > 0)
        if not can_split.any():
            return
        start, end, size, scaled_variance = (
            values[can_split] for values in (start, end, size, scaled_variance)
        )
        split, gain = _find_best_splits(prefix_sums, start, end, min_segment_days)
        is_accepted = gain * size > Fraction(penalty) * scaled_variance
        start, split, end = start[is_accepted], split[is_accepted], end[is_accepted]
        yield pa.record_batch(
            {
                ORDER_COL: batch[ORDER_COL].take(order_ends.searchsorted(split)),
                "shift_date": batch[DATE_COL].flatten().take(split),
                "depth": np.full(len(split), depth, np.int32),
                "mean_before": (prefix_sums[split] - prefix_sums[start])
                / (split - start),
                "mean_after": (prefix_sums[end] - prefix_sums[split]) / (end - split),
            }
        )
        start, end, depth = np.append(start, split), np.append(split, end), depth + 1


def detect_level_shifts(
    daily: DataFrame, min_segment_days: int = 7, penalty: float = 12
) -> DataFrame:
    """Find the dates that split each order's active days into segments with different means.

    A split into L and R days gains L*R/(L+R) times the squared difference of their means. The best
    split, the earliest on ties, is accepted if its gain exceeds ``penalty`` times the variance of
    the segment. Both subsegments are then searched in the same way at the next ``depth``.
    """
    ship_package(daily.sparkSession)

    def segment_batches(batches):
        for batch in batches:
            yield from _find_change_points(batch, min_segment_days, penalty)

    schema = (
        f"{ORDER_COL} {daily.schema[ORDER_COL].dataType.simpleString()}, shift_date date, depth int, "
        "mean_before double, mean_after double"
    )
    order_series = collect_order_days(daily, COUNT_COL, min_days=2 * min_segment_days)
    columns = (F.col("days")[name].alias(name) for name in (DATE_COL, COUNT_COL))
    return order_series.select(ORDER_COL, *columns).mapInArrow(segment_batches, schema)


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates of sustained changes in each order's mean daily volume."""
    return detect_level_shifts(read_order_days(spark, data_dir))
