"""Extract typed columns from a parsed response, where numbers may be quoted, empty, malformed or out of range.

Each function takes keyword arguments mapping output names to field paths: `parse_doubles(fee="item.state.fee")`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Epoch microseconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59, the range of a SQL timestamp.
FIRST_INSTANT = -62_135_596_800_000_000
LAST_INSTANT = 253_402_300_799_000_000
# Larger epochs are treated as milliseconds: as seconds they would fall after the year 5000.
EPOCH_MILLIS_THRESHOLD = 1e11

# A plain cast would also accept "NaN", "1d" and "0x1p3" as doubles, and round "1.5" to an integer.
_NUMBER_SQL = "try_cast({0} AS DOUBLE)"
_FINITE_DOUBLE_SQL = f"IF(abs({_NUMBER_SQL}) < double('inf') AND {{0}} NOT RLIKE '[dDfFxX]', {_NUMBER_SQL}, NULL)"
_BASE_UNITS_SQL = "IF({0} NOT RLIKE '[.eE]', try_cast({0} AS DECIMAL(38, 0)), NULL)"


def alias_fields(**paths: str) -> list[Column]:
    """Alias the fields without casting."""
    return _build_columns("{0}", paths)


def parse_doubles(**paths: str) -> list[Column]:
    """Parse decimal strings as finite doubles. Invalid values become null."""
    return _build_columns(_FINITE_DOUBLE_SQL, paths)


def parse_base_units(**paths: str) -> list[Column]:
    """Parse integers of up to 38 digits as exact decimals. Invalid values become null."""
    return _build_columns(_BASE_UNITS_SQL, paths)


def parse_ints(**paths: str) -> list[Column]:
    """Parse 32-bit integers. Invalid or out-of-range values become null."""
    return _build_columns("try_cast({0} AS INT)", paths)


def parse_bigints(**paths: str) -> list[Column]:
    """Parse 64-bit integers. Invalid or out-of-range values become null."""
    return _build_columns("try_cast({0} AS BIGINT)", paths)


def parse_epoch_seconds(**paths: str) -> list[Column]:
    """Parse epoch seconds as timestamps. Sources send 0 for "never", which becomes null."""
    return _build_columns(_timestamp_sql(f"nullifzero({_NUMBER_SQL}) * 1e6"), paths)


def parse_epochs(**paths: str) -> list[Column]:
    """Parse epochs as timestamps, inferring seconds or milliseconds from their magnitude."""
    return _build_columns(
        _timestamp_sql(
            f"{_NUMBER_SQL} * IF({_NUMBER_SQL} > {EPOCH_MILLIS_THRESHOLD}, 1e3, 1e6)"
        ),
        paths,
    )


def _timestamp_sql(micros: str) -> str:
    in_range = f"{micros} BETWEEN {FIRST_INSTANT} AND {LAST_INSTANT}"
    return f"IF({in_range}, timestamp_micros(try_cast(rint({micros}) AS BIGINT)), NULL)"


def _build_columns(template: str, paths: dict[str, str]) -> list[Column]:
    return [expr(f"{template.format(path)} AS {name}") for name, path in paths.items()]
