"""Small expression builders shared by all jobs."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def all_present(columns: Sequence[str]) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this supports predicate pushdown."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def or_zero(column: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(column, F.lit(0))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return or_zero(F.sum(column))


def divide_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def population_stddev(column: Column | str) -> Column:
    """Compute the population standard deviation, avoiding rounding error for constant input."""
    return F.when(F.min(column) == F.max(column), 0.0).otherwise(F.stddev_pop(column))


def literal_array(values: Sequence[float] | Sequence[str]) -> Column:
    """Build an array as a single literal, which keeps plans small regardless of its length."""
    return F.lit(np.asarray(values))


def quoted(name: str) -> str:
    """Quote a column name as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
