"""Numeric expressions that are deterministic regardless of partitioning."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from panelscore.functions.columns import column

DECIMALS = 9


def to_double(value: Column | str) -> Column:
    """Cast to double.

    Integer sums are exact as doubles up to 2**53, in any order. Unlike longs, they do not
    overflow on extreme values, such as a phone number entered as a score.
    """
    return column(value).cast("double")


def offset_from_group_min(value: str, *keys: str) -> Column:
    """Subtract the group minimum from an integer column.

    The shift preserves variance and avoids catastrophic cancellation in sums of squares.
    """
    return to_double(
        F.col(value).cast("decimal(20)") - F.min(value).over(Window.partitionBy(*keys))
    )


def round_stable(value: Column | str) -> Column:
    """Round a floating-point sum to remove trailing digits that depend on summation order."""
    return F.round(value, DECIMALS)


def clamp(value: Column | str, lower: Column | float, upper: Column | float) -> Column:
    """Clamp a non-null value to the range ``[lower, upper]``."""
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Return the weighted mean, or null if the weights sum to zero.

    With integer values and weights, dividing only once maps equal fractions to identical doubles.
    """
    return F.try_divide(F.sum(to_double(value) * column(weight)), F.sum(weight))


def total(value: Column | str) -> Column:
    """Return the sum, defaulting to 0 for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    stddev_product = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when(both_vary, F.try_divide(F.covar_pop(x, y), stddev_product))
