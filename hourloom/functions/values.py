"""Numeric expressions for missing-value handling, validation, parsing and formatting."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnan,
    lit,
    nanvl,
    regexp_replace,
    sequence,
    when,
)

# The value sensors report for a missing reading.
MISSING_VALUE_SENTINEL = -999


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark would otherwise sort it above every number."""
    return nanvl(value, lit(None))


def is_valid_concentration(column: str = "value") -> Column:
    """Return true for a non-negative, non-NaN concentration; false or null otherwise."""
    return (col(column) >= 0) & ~isnan(column)


def parse_number(text: Column) -> Column:
    """Parse a double, returning null for empty strings, 'NaN' and non-numeric text."""
    # The cast alone would also accept Java literals such as '12f' and '0x1p3'.
    is_java_literal = text.rlike(r"[\d.][dDfFxX]")
    return when(~is_java_literal, nan_to_null(text.try_cast("double")))


def parse_id(column: str) -> Column:
    """Parse an integer, including float-formatted exports like '2539.0'; return null if invalid."""
    without_zero_fraction = regexp_replace(column, r"\.0*\z", "")
    return coalesce(
        col(column).try_cast("bigint"), without_zero_fraction.try_cast("bigint")
    )


def format_decimal(value: Column, decimals: int) -> Column:
    """Format a number with exactly `decimals` decimal places, preserving nulls."""
    value = value.cast("double")
    overflow_fallback = when(value.isNotNull(), format_string(f"%.{decimals}f", value))
    return coalesce(
        value.try_cast(f"decimal(38, {decimals})").cast("string"), overflow_fallback
    )


def integers(start: Column, end: Column) -> Column:
    """Return an array of integers from `start` to `end` inclusive, or null if `end < start`."""
    return when(start <= end, sequence(start, end))


def piecewise_linear(x: Column, points: Sequence[tuple[float, float]]) -> Column:
    """Interpolate linearly between `points`, clamping to the endpoints outside their range."""
    curve = when(x <= points[0][0], float(points[0][1]))
    for (x0, y0), (x1, y1) in zip(points, points[1:]):
        curve = curve.when(x <= x1, y0 + (x - x0) * (y1 - y0) / (x1 - x0))
    return curve.when(x.isNotNull(), float(points[-1][1]))
