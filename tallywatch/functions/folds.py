"""Helpers for folding over an order's array of daily values, evaluated in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def record(**fields: Column | float | None) -> Column:
    """Build a struct from the given field names and values."""
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def empty_array(fields_ddl: str) -> Column:
    """Return an empty array of structs with the given DDL fields."""
    return F.array().cast(f"array<struct<{fields_ddl}>>")


def append_if(array: Column, condition: Column, element: Column) -> Column:
    """Append ``element`` to ``array`` when ``condition`` is true."""
    return F.when(condition, F.concat(array, F.array(element))).otherwise(array)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside a lambda, so an expensive expression
    would otherwise be re-evaluated at every reference.
    """
    return F.transform(F.array(value), func)[0]
