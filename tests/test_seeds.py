from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendlake.sources.seeds import (
    load_seeds,
    read_seeds,
    flag_duplicate_keys,
    write_seeds,
)
from tests.support import assert_same_rows, raw_rows, collect_rows, collect_values

HEADER = "entry_id,kind,ticker,asset_id,asset_name,asset_class,issuer,is_stablecoin,aum_scope,chain_id,address,decimals"
HEADER += ",evidence"
EDGE_CASE_STRINGS = ['a, "b"', "back\\slash\\", '\\"', '"', '""', "#", "null", "Ünï ✓"]
EDGE_CASE_STRINGS += ["one\ntwo", "one\r\ntwo\r", "  outer  ", " ", '\x00"']


@settings(max_examples=3, deadline=None, derandomize=True)
@given(st.lists(st.text(min_size=1), max_size=30))
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, texts):
    seed_dir = str(tmp_path_factory.mktemp("seeds") / "csv")
    entries = [
        {"ticker": text, "evidence": text}
        for text in [*EDGE_CASE_STRINGS, *texts, None]
    ]
    registry_df = raw_rows(
        spark, "asset_registry", [*entries, {"kind": "a/b=c"}], kind="asset"
    )
    write_seeds(registry_df, seed_dir)
    assert_same_rows(read_seeds(spark, seed_dir), registry_df)


@pytest.mark.parametrize(
    "lines",
    [
        [HEADER, "2,asset,too few"],
        [HEADER, "2,asset,B,,,,,,,not a number,,,"],
        [HEADER.replace("ticker,asset_id", "asset_id,ticker"), "2,asset,B,,,,,,,,,,"],
    ],
)
def test_malformed_csv_raises_and_leaves_registry_unchanged(lake, tmp_path, lines):
    csv_path = tmp_path / "assets.csv"
    csv_path.write_text(f'{HEADER}\n1,asset,A,"",,,,,,,,,\n')
    assert collect_rows(load_seeds(lake, str(csv_path)), "ticker", "asset_id") == [
        ("A", None)
    ]
    csv_path.write_text("\n".join(lines))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_seeds(lake, str(csv_path))
    assert collect_values(lake.raw("asset_registry"), "ticker") == ["A"]


def test_duplicate_detection_uses_kind_specific_keys(spark):
    entries = [
        ("asset", "A", 1, "x", True),
        ("asset", "A", 2, "y", True),
        ("deployment", "A", 1, "x", False),
        ("deployment", "A", 2, "x", False),
        ("vault_asset", "A", 1, None, True),
        ("vault_asset", "B", 1, None, True),
        ("market_collateral", "A", 1, None, False),
    ]
    columns = ("kind", "ticker", "chain_id", "address")
    registry_df = raw_rows(
        spark, "asset_registry", [dict(zip(columns, entry)) for entry in entries]
    )
    flags = collect_rows(flag_duplicate_keys(registry_df), "entry_id", "repeated_key")
    assert [flag for _, flag in flags] == [entry[-1] for entry in entries]
