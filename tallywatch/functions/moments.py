"""Means, population standard deviations and z-scores of integers, computed from exact sums.

With ten days of history the maximum z-score is exactly 3, the default threshold, so ties are
common. With ``stddev_pop`` their outcome would depend on rounding error and therefore on row order.
Here the count n, the sum S and the sum of squares Q stay exact, and

    z = (n * value - S) / sqrt(n * Q - S * S)

rounds only in the final square root and division. Both are correctly rounded, so a score that
equals a threshold mathematically also equals it as a double. With very large values a score can be
below a threshold by less than double precision can resolve; such scores are rounded towards zero
so that they stay below it.
"""

from dataclasses import dataclass

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

_SAFE_EXCESS = 100_000
_JUST_UNDER_ONE = 1 - 2**-50


def _widen(value: Column) -> Column:
    """Cast to decimal before multiplying: three billion squared is already near the bigint limit."""
    return value.cast("decimal(19,0)")


def sum_moments(
    value: Column | str, window: WindowSpec | None = None, weight: Column | None = None
) -> Column:
    """Aggregate the count, sum and sum of squares into a struct, over a group or window.

    ``weight`` is an optional frequency weight: the number of occurrences each row represents.
    """
    value = F.col(value) if isinstance(value, str) else value
    weighted_value = value if weight is None else value * weight
    sums = {
        "size": F.count(value) if weight is None else F.sum(weight),
        "total": F.sum(weighted_value),
        "squares": F.sum(_widen(weighted_value) * _widen(value)),
    }
    return F.struct(
        *[(s.over(window) if window else s).alias(name) for name, s in sums.items()]
    )


def array_moments(values: Column) -> Column:
    """Compute the :func:`sum_moments` struct over the elements of an array."""
    decimal_zero = F.lit(0).cast("decimal(38,0)")
    return F.struct(
        F.size(values).cast("long").alias("size"),
        F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "total"
        ),
        F.aggregate(
            values, decimal_zero, lambda acc, x: acc + _widen(x) * _widen(x)
        ).alias("squares"),
    )


@dataclass(frozen=True)
class Moments:
    """Statistics derived from the :func:`sum_moments` aggregates."""

    size: Column
    total: Column
    squares: Column

    @classmethod
    def read(cls, column: Column | str) -> "Moments":
        """Read the moments from a struct column."""
        sums = F.col(column) if isinstance(column, str) else column
        return cls(sums["size"], sums["total"], sums["squares"])

    @classmethod
    def of_value(cls, value: Column) -> "Moments":
        """Return the moments of a single value."""
        return cls(F.lit(1), value, _widen(value) * _widen(value))

    def without(self, subset: "Moments") -> "Moments":
        """Return the moments excluding a subset of the values, which may be empty."""
        return Moments(
            self.size - subset.size,
            self.total - F.coalesce(subset.total, F.lit(0)),
            self.squares - F.coalesce(subset.squares, F.lit(0)),
        )

    @property
    def scatter(self) -> Column:
        """The variance multiplied by the squared count, as an exact integer."""
        return self.size * self.squares - _widen(self.total) * _widen(self.total)

    @property
    def mean(self) -> Column:
        return F.try_divide(self.total, self.size)

    @property
    def std(self) -> Column:
        return F.try_divide(F.sqrt(self.scatter), self.size)

    def z_or_null(self, value: Column) -> Column:
        """Return the z-score of ``value``, or null if the variance is zero."""
        numerator = self.size.cast("double") * value - self.total
        scatter = self.scatter
        # A z-score can be an exact multiple of 0.01 only if the scatter divides this value squared.
        scaled_numerator = _widen(
            F.try_multiply(numerator.try_cast("long"), F.lit(100))
        )
        has_remainder = F.try_mod(scaled_numerator * scaled_numerator, scatter) != 0
        may_round_up = (F.abs(numerator) >= _SAFE_EXCESS) & has_remainder
        return F.try_divide(numerator, F.sqrt(scatter)) * F.when(
            may_round_up, _JUST_UNDER_ONE
        ).otherwise(1)

    def z_score(self, value: Column) -> Column:
        """Return the z-score of ``value``, or 0 if the variance is zero."""
        return F.coalesce(self.z_or_null(value), F.lit(0.0))

    def first_reaching(self, z_threshold: float) -> Column:
        """Return the smallest integer whose z-score is at least ``z_threshold``."""
        nearest = F.round(self.mean + z_threshold * self.std).cast("long")
        return F.when(self.z_score(nearest) >= z_threshold, nearest).otherwise(
            nearest + 1
        )
