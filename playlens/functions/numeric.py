"""Numeric expressions that return null instead of NaN, infinity or an ANSI error."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    covar_pop,
    isnotnull,
    lit,
    signum,
    stddev_pop,
    try_divide,
    when,
)

MS_PER_MINUTE = 60_000
COMPARED_DECIMALS = 9


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def total(terms: Iterable[Column]) -> Column:
    """Sum the column expressions from left to right."""
    return reduce(operator.add, terms)


def is_finite(value: Column | str) -> Column:
    """Return false for infinities and for NaN, which Spark orders above every number."""
    return F.abs(value) < math.inf


def all_finite(columns: Iterable[str]) -> Column:
    """Check whether all the given columns are finite."""
    return reduce(operator.and_, map(is_finite, columns))


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(value), _column(value))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def holds(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))


def round_for_comparison(value: Column | str) -> Column:
    """Round off floating-point error that depends on summation order.

    Used for rankings and threshold checks so that partitioning cannot change their results.
    """
    return F.round(value, COMPARED_DECIMALS)


def cap_at_one(value: Column) -> Column:
    """Cap the value at 1. Unlike `least`, this preserves null."""
    return when(value > 1, 1.0).otherwise(value)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null on division by zero."""
    return try_divide(100.0 * _column(numerator), _column(denominator))


def true_fraction(flag: Column | str) -> Column:
    """Compute the fraction of a group's non-null flags that are true."""
    return avg(_column(flag).cast("double"))


def has_variation(value: Column | str) -> Column:
    """Check whether a group has more than one distinct value.

    Compares min and max, because merging partial variances may not give exactly 0 for a constant.
    """
    return F.min(value) < F.max(value)


def correlation(x_col: str, y_col: str) -> Column:
    """Compute the Pearson correlation over non-null pairs; null if either column is constant."""
    both_present = isnotnull(x_col) & isnotnull(y_col)
    x = when(both_present, col(x_col))
    y = when(both_present, col(y_col))
    corr = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        has_variation(x) & has_variation(y), signum(corr) * cap_at_one(F.abs(corr))
    )
