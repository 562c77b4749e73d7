"""Correlation and regression aggregates. Results that zero variance leaves undefined are null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, covar_pop, stddev_pop, try_divide, var_pop, when

from fluvane.functions.numbers import clamp, remove_float_noise


def has_variance(value: Column) -> Column:
    """Check whether the group's values differ by more than floating-point noise."""
    return remove_float_noise(F.max(value) - F.min(value)) > 0


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation coefficient of x and y within the group."""
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(has_variance(x) & has_variance(y), clamp(coefficient, -1.0, 1.0))


def slope(x: Column, y: Column) -> Column:
    """Return the slope of the least-squares regression of y on x."""
    return when(has_variance(x), try_divide(covar_pop(x, y), var_pop(x)))


def intercept(x: Column, y: Column) -> Column:
    """Return the intercept of the least-squares regression of y on x."""
    return avg(y) - slope(x, y) * avg(x)
