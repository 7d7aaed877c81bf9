"""Decode ABI-encoded smart-contract call results: `0x` followed by zero-indexed 256-bit words of 64 hex digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

WORD_DIGITS = 64
ADDRESS_DIGITS = 40
# `conv` is exact up to 64 bits, and two 64-bit limbs cover every number of up to 38 decimal digits.
LIMB_DIGITS = 16


def hex_digits(result: str) -> Column:
    """Extract the hex digits after `0x`, or null if empty or invalid. The other functions take this column as input."""
    return expr(rf"IF({result} RLIKE r'^0x[0-9a-fA-F]+\z', substr({result}, 3), NULL)")


def hex_word(digits: str, word_index: int) -> Column:
    """Extract the word at `word_index`, or null if it is missing or truncated."""
    return expr(_word_sql(digits, word_index))


def hex_number(digits: str, word_index: int | None = None) -> Column:
    """Decode the whole hex string, or a single word, as an exact decimal. Null if it exceeds 38 decimal digits."""
    return expr(
        _number_sql(digits if word_index is None else _word_sql(digits, word_index))
    )


def hex_text(digits: str) -> Column:
    """Decode an ABI string: byte length in word 1, then UTF-8. Invalid bytes become U+FFFD. Null if truncated."""
    return expr(
        f"make_valid_utf8(CAST(unhex({_payload_sql(digits, digits_per_item=2)}) AS STRING))"
    )


def hex_addresses(digits: str) -> Column:
    """Decode an ABI address array: length in word 1, then one address per word. Null if truncated."""
    address_pattern = f".{{{WORD_DIGITS - ADDRESS_DIGITS}}}(.{{{ADDRESS_DIGITS}}})"
    addresses = (
        f"regexp_extract_all({_payload_sql(digits, WORD_DIGITS)}, '{address_pattern}')"
    )
    return expr(f"transform({addresses}, address -> '0x' || address)")


def bit_positions(bitmap: str) -> Column:
    """Return the bit positions from 0 through at least the highest set bit in a word."""
    return expr(f"sequence(0, 4 * length(trim(LEADING '0' FROM {bitmap})))")


def bit_is_set(bitmap: str, position: str) -> Column:
    """Check whether a bit is set (0 is least significant). Only its hex digit is converted, so any position works."""
    digit = f"substr('0' || {bitmap}, -1 - {position} DIV 4, 1)"
    return expr(f"bit_get(try_cast(conv({digit}, 16, 10) AS INT), {position} % 4) = 1")


def _word_sql(digits: str, word_index: int) -> str:
    start = word_index * WORD_DIGITS
    return f"IF(octet_length({digits}) >= {start + WORD_DIGITS}, substr({digits}, {start + 1}, {WORD_DIGITS}), NULL)"


def _number_sql(digits: str) -> str:
    significant_digits = f"trim(LEADING '0' FROM {digits})"
    limbs = f"lpad({significant_digits}, {2 * LIMB_DIGITS}, '0')"
    high, low = (
        f"CAST(conv({half}({limbs}, {LIMB_DIGITS}), 16, 10) AS DECIMAL(20, 0))"
        for half in ("left", "right")
    )
    value = f"try_add(try_multiply({high}, {16**LIMB_DIGITS}BD), {low})"
    return f"IF(octet_length({significant_digits}) <= {2 * LIMB_DIGITS}, {value}, NULL)"


def _payload_sql(digits: str, digits_per_item: int) -> str:
    """Build SQL to extract the payload using the item count in word 1. Counts over 32 bits are invalid and yield null."""
    count_hex = (
        f"regexp_extract({digits}, '^.{{{WORD_DIGITS}}}0{{{WORD_DIGITS - 8}}}(.{{8}})')"
    )
    payload_length = (
        f"try_cast(conv({count_hex}, 16, 10) AS BIGINT) * {digits_per_item}"
    )
    header_length = 2 * WORD_DIGITS
    return f"IF({payload_length} <= octet_length({digits}) - {header_length}, substr({digits}, {header_length + 1}, {payload_length}), NULL)"
