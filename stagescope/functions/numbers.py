"""Ratios and rounding that behave the same with and without ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(
    numerator: Column | str, denominator: Column | str, if_zero: float = 0.0
) -> Column:
    """Divide as doubles, returning ``if_zero`` when the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(if_zero))


def vs_uniform(share: Column, num_parts: Column | str) -> Column:
    """Return the ratio of ``share`` to the uniform share, ``1 / num_parts``.

    Multiplying by ``num_parts`` instead can differ in the last bit, which changes results exactly at a threshold.
    """
    return share / F.try_divide(F.lit(1.0), num_parts)


def round_half_even(value: Column | str, decimals: int) -> Column:
    """Round to ``decimals`` decimal places, with ties to even. Infinity and null pass through."""
    scale = float(10**decimals)
    return F.rint(F.try_multiply(value, F.lit(scale))) / scale


def is_finite(value: Column) -> Column:
    """Return false for positive or negative infinity, and for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def positive_or_null(value: Column) -> Column:
    """Return the value if it is a valid measurement (positive and finite), otherwise null."""
    return F.when((value > 0) & is_finite(value), value)


def lowest_id_tiebreaker(id_col: Column | str) -> Column:
    """Reverse the sort order of an integer id so that ``max`` breaks ties in favor of the lowest id."""
    return F.bitwise_not(id_col)


def power_of_two_floor(column: str) -> Column:
    """Round an integer column down to a power of two, or return 0 if it is below 1. Exact for all 64-bit values."""
    return F.expr(f"if({column} < 1, 0L, shiftleft(1L, length(bin({column})) - 1))")


def interpolate(index: Column, lower: Column, upper: Column) -> Column:
    """Linearly interpolate at a fractional ``index``, given the values at its floor and ceiling."""
    lower_idx = F.floor(index)
    lower = lower.cast("double")
    upper = upper.cast("double")
    return F.when(lower == upper, lower).otherwise(
        (lower_idx + 1 - index) * lower + (index - lower_idx) * upper
    )


def sorted_quantile(values: Column, quantile: float) -> Column:
    """Return the linearly interpolated quantile of a sorted array, or null if the array is empty."""
    index = (F.size(values) - 1) * quantile
    return interpolate(
        index,
        F.get(values, F.floor(index).cast("int")),
        F.get(values, F.ceil(index).cast("int")),
    )
