from __future__ import annotations

from datetime import UTC, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_max

from lendlake.functions import fields, hexwords
from lendlake.functions.ratios import capped_share_pct, relative_change, weighted_mean
from lendlake.functions.times import age_hours, utc_day, utc_hour
from lendlake.functions.units import normalize_to_percent
from lendlake.sources.literals import create_literal_df
from tests.support import at, abi_encode_string, abi_encode_numbers, make_date


@pytest.fixture(scope="module")
def evaluate(spark):
    def evaluate(column, schema, rows):
        tuples = [row if isinstance(row, tuple) else (row,) for row in rows]
        return (
            create_literal_df(spark, tuples, schema)
            .select(column)
            .toArrow()
            .column(0)
            .to_pylist()
        )

    return evaluate


def test_time_functions_use_utc(evaluate):
    non_utc_ts = datetime(2026, 9, 1, 23, 30, tzinfo=timezone(timedelta(hours=-2)))
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    timestamps = [non_utc_ts, at(2) - timedelta(microseconds=1), before_epoch, None]
    assert evaluate(utc_day("t"), "t TIMESTAMP", timestamps) == [
        make_date(2),
        make_date(1),
        before_epoch.date(),
        None,
    ]
    assert evaluate(utc_hour("t"), "t TIMESTAMP", timestamps) == [1, 23, 23, None]
    assert evaluate(
        age_hours("t", at(2)), "t TIMESTAMP", [at(1, 22, 30), non_utc_ts]
    ) == [1.5, -1.5]


def test_parse_doubles_accepts_only_finite_decimal_strings(evaluate):
    valid = {"1.5": 1.5, " -2 ": -2.0, "1e3": 1000.0, ".5": 0.5, "1.0E18": 1e18}
    invalid = [
        "",
        "n/a",
        "1,204.5",
        "NaN",
        "Infinity",
        "-inf",
        "1e400",
        "1d",
        "2f",
        "0x10p0",
        "true",
        "{}",
        None,
    ]
    parsed = evaluate(fields.parse_doubles(n="text"), "text STRING", [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_parse_base_units_returns_exact_value_or_null(evaluate):
    inputs = ["9" * 38, "-7", "007", "1" + "0" * 38, "1.5", "1e3", "", "n/a", None]
    assert evaluate(fields.parse_base_units(n="text"), "text STRING", inputs) == [
        Decimal("9" * 38),
        -7,
        7,
        *[None] * 6,
    ]


def test_epoch_parsing_handles_seconds_and_milliseconds(evaluate):
    seconds = int(at(5).timestamp())
    inputs = [str(seconds), f"{seconds}123", "0", "", "soon", "9" * 30, "NaN", None]
    unix_epoch = datetime(1970, 1, 1, tzinfo=UTC)
    expected = [at(5), at(5) + timedelta(milliseconds=123), unix_epoch, *[None] * 5]
    assert evaluate(fields.parse_epochs(t="text"), "text STRING", inputs) == expected
    assert evaluate(fields.parse_epoch_seconds(t="text"), "text STRING", inputs) == [
        at(5),
        *[None] * 7,
    ]


def test_normalize_to_percent_infers_unit(evaluate):
    ratios = [7500.0, 75.0, 0.75, 1.0, 100.0, 0.0, None]
    assert evaluate(normalize_to_percent("r"), "r DOUBLE", ratios) == [
        75,
        75,
        75,
        100,
        100,
        0,
        None,
    ]
    assert evaluate(
        normalize_to_percent("r", basis_points=False), "r DOUBLE", ratios[:3]
    ) == [7500, 75, 75]


def test_ratios_handle_nulls_and_non_positive_denominators(evaluate):
    schema = "part DOUBLE, whole DOUBLE"
    pairs = [
        (25.0, 100.0),
        (110.0, 100.0),
        (5.0, 0.0),
        (5.0, -1.0),
        (5.0, None),
        (None, 100.0),
    ]
    assert evaluate(capped_share_pct("part", "whole"), schema, pairs) == [
        25,
        100,
        100,
        100,
        100,
        100,
    ]
    assert evaluate(
        capped_share_pct("part", "whole", undefined=None), schema, pairs
    ) == [25, 100, *[None] * 4]
    assert evaluate(relative_change("part", "whole"), schema, pairs) == [
        -0.75,
        0.1,
        *[None] * 4,
    ]


def test_weighted_mean_includes_weights_of_null_values(evaluate):
    schema = "rate DOUBLE, usd DOUBLE"
    assert evaluate(
        weighted_mean("rate", "usd"), schema, [(4.0, 100.0), (None, 100.0)]
    ) == [2.0]
    assert evaluate(weighted_mean("rate", "usd"), schema, [(4.0, 0.0)]) == [None]


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(st.integers(0, 2**256 - 1) | st.integers(0, 2 * 10**38), max_size=40))
def test_hex_word_decoding_matches_python_integers(evaluate, numbers):
    numbers = [0, 2**63, 2**64, 10**38 - 1, 10**38, 2**128, 2**255, *numbers]
    words = [f"{number:064x}" for number in numbers]
    assert evaluate(hexwords.hex_number("w"), "w STRING", words) == [
        n if n < 10**38 else None for n in numbers
    ]

    bit_cases = [
        (word, bit) for word in words for bit in (0, 3, 4, 63, 64, 130, 255, 256)
    ]
    expected = [bool(int(word, 16) >> bit & 1) for word, bit in bit_cases]
    assert (
        evaluate(hexwords.bit_is_set("w", "bit"), "w STRING, bit INT", bit_cases)
        == expected
    )
    max_positions = evaluate(array_max(hexwords.bit_positions("w")), "w STRING", words)
    assert all(
        number.bit_length() <= position <= 256
        for number, position in zip(numbers, max_positions)
    )


def test_abi_strings_and_arrays_decode_unless_truncated(evaluate):
    long_text = "crédit " * 10
    encoded_strings = [
        abi_encode_string(long_text),
        abi_encode_string(""),
        abi_encode_string(b"A\xff"),
        abi_encode_string(long_text)[:-64],
        abi_encode_numbers(32, 2**200),
    ]
    decoded = evaluate(
        hexwords.hex_text("d"),
        "d STRING",
        [encoded[2:] for encoded in encoded_strings] + ["00", None],
    )
    assert decoded == [long_text, "", "A�", None, None, None, None]

    encoded_arrays = [
        abi_encode_numbers(32, 2, 0xA, 0xB, 0xC),
        abi_encode_numbers(32, 0),
        abi_encode_numbers(32, 2, 0xA),
    ]
    decoded = evaluate(
        hexwords.hex_addresses("d"),
        "d STRING",
        [encoded[2:] for encoded in encoded_arrays],
    )
    assert decoded == [[f"0x{0xA:040x}", f"0x{0xB:040x}"], [], None]
    assert evaluate(
        hexwords.hex_digits("r"), "r STRING", ["0xaF", "0x", "aF", "0xag", "0xa\n"]
    ) == ["aF", *[None] * 4]
