"""Ratios and related aggregates, with explicit handling of undefined results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit, try_divide, when, zeroifnull

from lendlake.functions import ColumnOrName, as_column


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator`, or null if the denominator is not positive."""
    denominator = as_column(denominator)
    return try_divide(numerator, when(denominator > 0, denominator))


def relative_change(value: ColumnOrName, base: ColumnOrName) -> Column:
    """Return `(value - base) / base`, or null if the base is not positive."""
    return ratio(as_column(value) - as_column(base), base)


def capped_share_pct(
    part: ColumnOrName, total: ColumnOrName, undefined: float | None = 100.0
) -> Column:
    """Return `part` as a percentage of `total`, capped at 100, or `undefined` if the ratio is null."""
    share_pct = ratio(part, total) * 100
    return when(share_pct.isNotNull(), least(share_pct, lit(100.0))).otherwise(
        undefined
    )


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Return a weighted mean aggregate. Rows with a null value still add their weight to the denominator."""
    return try_divide(F.sum(as_column(weight) * as_column(value)), F.sum(weight))


def sum_or_zero(amount: ColumnOrName, condition: Column | None = None) -> Column:
    """Sum `amount` over the rows matching `condition`, returning 0 if there are no non-null values."""
    return zeroifnull(
        F.sum(amount if condition is None else when(condition, as_column(amount)))
    )
