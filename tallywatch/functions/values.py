"""Column helpers for ratios, monetary amounts and labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywatch.columns import MONEY_TOTAL_TYPE

UNKNOWN = "unknown"


def divide_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_money(amount: Column | str) -> Column:
    """Sum monetary amounts exactly, treating nulls as 0."""
    return sum_or_zero(amount).cast(MONEY_TOTAL_TYPE)


def normalize_label(text: Column | str) -> Column:
    """Trim and lowercase a free-text label, returning ``unknown`` if it is null or empty."""
    label = F.lower(F.trim(text))
    return F.when(label != "", label).otherwise(UNKNOWN)
