"""Numeric expressions that return null, rather than an error or NaN, when the result is undefined."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, stddev_pop, try_divide, var_pop, when


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def is_positive(value: Column) -> Column:
    """Check whether the value is finite and positive. Returns null for null input."""
    return (value > 0) & (value < math.inf)


def positive_or_default(value: Column, default: float) -> Column:
    """Return the value if it is finite and positive, otherwise ``default``."""
    return when(is_positive(value), value).otherwise(default)


def truncate_to_long(value: Column) -> Column:
    """Truncate the value to a 64-bit integer, returning null if it doesn't fit."""
    return value.try_cast("bigint")


def percent_change(value: Column, base: Column) -> Column:
    """Return the percentage change from ``base`` to ``value``, or null if ``base`` is zero."""
    return 100 * (try_divide(value, base) - 1)


def clip(value: Column, limit: float) -> Column:
    """Clip the value to ``[-limit, limit]``, preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def has_multiple_values(value: Column | str) -> Column:
    """Check whether a group has at least two distinct values. Unlike a variance check, this is exact."""
    return F.min(value) < F.max(value)


def slope(y: Column | str, x: Column | str) -> Column:
    """Compute a group's least-squares slope of ``y`` on ``x``, or null if ``x`` is constant."""
    return when(has_multiple_values(x), try_divide(covar_pop(y, x), var_pop(x)))


def correlation(y: Column | str, x: Column | str) -> Column:
    """Compute a group's Pearson correlation, or null if either column is constant."""
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(y, x), stddev_pop(x) * stddev_pop(y)),
    )
