"""UTC date, hour and age helpers for timestamp columns. All are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, unix_micros

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of `day`."""
    return datetime.combine(day, time.min, UTC)


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(
        f"date_from_unix_date(CAST(floor(unix_seconds({timestamp_col}) / {SECONDS_PER_DAY}) AS INT))"
    )


def utc_hour(timestamp_col: str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return expr(
        f"pmod(unix_seconds({timestamp_col}), {SECONDS_PER_DAY}) DIV {SECONDS_PER_HOUR}"
    )


def age_hours(timestamp_col: str, now: datetime) -> Column:
    """Return the fractional hours from a timestamp to `now`, negative if the timestamp is after `now`."""
    return (unix_micros(lit(now)) - unix_micros(timestamp_col)) / MICROS_PER_HOUR
