"""Numeric expressions that handle nulls, non-finite values and numeric strings."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, covar_pop, lit, stddev_pop, try_divide, when

_NUMBER = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"

RANKING_DECIMALS = 9
THRESHOLD_DECIMALS = 6


def is_finite(number: Column) -> Column:
    """Return false for infinities and NaN, which Spark sorts above them. Null input returns null."""
    return F.abs(number) <= sys.float_info.max


def is_non_negative(number: Column) -> Column:
    """Check that ``number`` is finite and at least 0. Null input returns null."""
    return number.between(0, sys.float_info.max)


def finite(number: Column) -> Column:
    """Replace non-finite values with null so that a single NaN cannot propagate into an aggregate."""
    return when(is_finite(number), number)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, or return null. A plain cast would also accept ``NaN``, ``5f`` and ``0x1p3``."""
    return finite(when(text.rlike(_NUMBER), text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer, or return null. ``7.0`` is accepted; fractional values are rejected, not truncated."""
    number = when(text.rlike(_NUMBER), text.try_cast("double"))
    return when(number % 1 == 0, number.try_cast("int"))


def total(column: Column | str) -> Column:
    """Aggregate function: return the sum, treating nulls as 0."""
    return coalesce(F.sum(column), lit(0))


def has_multiple_values(column: Column | str) -> Column:
    """Aggregate function: check for at least two distinct values. Unlike testing for variance > 0, this is exact."""
    return F.min(column) < F.max(column)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Aggregate function: return the Pearson correlation, or null if either input is constant (``corr`` raises)."""
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        has_multiple_values(x) & has_multiple_values(y), clamp(coefficient, -1.0, 1.0)
    )


def clamp(number: Column, min_value: float, max_value: float) -> Column:
    return (
        when(number < min_value, min_value)
        .when(number > max_value, max_value)
        .otherwise(number)
    )


def round_for_ranking(mean: Column | str) -> Column:
    """Round a mean so that floating-point error, which depends on summation order, does not affect ranking."""
    return F.round(mean, RANKING_DECIMALS)


def round_for_threshold(mean: Column | str) -> Column:
    """Round away floating-point error so that a mean exactly at a threshold compares deterministically."""
    return F.round(mean, THRESHOLD_DECIMALS)
