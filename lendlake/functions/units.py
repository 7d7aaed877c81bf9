"""Conversions to standard units: USD as doubles, rates as percentages (0 to 100), shares of a total as fractions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

from lendlake.functions import ColumnOrName, as_column

# On-chain prices and ratios are fixed-point numbers with 18 decimals.
FIXED_POINT_SCALE = 1e18


def to_percent(fraction: ColumnOrName) -> Column:
    """Convert a fraction to a percentage."""
    return as_column(fraction) * 100


def normalize_to_percent(value: ColumnOrName, basis_points: bool = True) -> Column:
    """Convert a ratio to a percentage, treating values <= 1 as fractions and, if enabled, > 100 as basis points."""
    value = as_column(value)
    normalized = when(value <= 1, value * 100)
    if basis_points:
        normalized = normalized.when(value > 100, value / 100)
    return normalized.otherwise(value)


def from_base_units(base_units: ColumnOrName, decimals: ColumnOrName) -> Column:
    """Convert base units to tokens. Uses doubles because dividing two wide decimals keeps only six decimal places."""
    return try_divide(
        as_column(base_units).cast("double"), F.pow(10.0, as_column(decimals))
    )


def from_fixed_point(value: ColumnOrName) -> Column:
    """Convert an 18-decimal fixed-point number to a double."""
    return as_column(value).cast("double") / FIXED_POINT_SCALE
