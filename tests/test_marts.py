"""Test marts against small synthetic datasets with hand-calculated results, including incremental builds."""

from __future__ import annotations

import re
from functools import partial

import pytest
from pyspark.sql.functions import col

from lendlake import Lake
from lendlake.marts import funds, lending, pools, rwa, staging
from lendlake.marts.build import (
    backfill_mart,
    build_mart,
    build_marts,
    compute,
    create_views,
    repair_mart,
)
from lendlake.marts.catalog import MARTS, STAGES, VIEWS, WriteMode
from lendlake.monitoring.audits import summarize_mart_days
from lendlake.session import run_concurrently
from lendlake.sources.literals import create_literal_df
from lendlake.statements import build_statement
from tests.support import (
    assert_matches_sql,
    at,
    list_data_files,
    make_date,
    make_page_body,
    raw_rows,
    make_response,
    collect_rows,
    collect_values,
)


@pytest.fixture
def rows(spark):
    return partial(raw_rows, spark)


def test_curators_are_credited_with_vaults_listed_at_daily_close(rows):
    fee_fields = {
        "total_assets_usd": 1000.0,
        "apy": 0.05,
        "fee": 0.1,
        "management_fee": 0.01,
        "vault_version": 2,
    }
    snapshots = [
        {"vault_address": "a", "curator_names": ["Ada", "other"], **fee_fields},
        {
            "vault_address": "B",
            "curator_names": ["Ada"],
            "total_assets_usd": 5.0,
            "fetched_at": at(30, 9),
        },
        {
            "vault_address": "b",
            "curator_names": ["Ada"],
            "listed": False,
            "fetched_at": at(30, 23),
        },
        {"vault_address": "c", "curator_names": [], "total_assets_usd": 3000.0},
        {"vault_address": "d", "curator_names": [None, "Ada"], "chain_id": 2},
        {"vault_address": "e"},
    ]
    vaults_df = lending.vault_daily(
        staging.vaults(rows("vault_snapshots", snapshots, listed=True))
    )
    assert collect_rows(lending.curator_daily(vaults_df).drop("day")) == [
        ("Ada", 1, 1, 1, 1000, 0.25, pytest.approx(15)),
        ("UNATTRIBUTED", 3, 0, 2, 3000, 0.75, 0),
    ]
    assert collect_rows(summarize_mart_days({"vault_daily": vaults_df})) == [
        ("vault_daily", make_date(30), 5, 4000, at(30, 23))
    ]


def test_health_bands_include_their_lower_bound(rows):
    health_factors = [1.04, 1.05, 1.25, 1.5, 2.0, None]
    loans = [
        {"user_address": str(factor), "health_factor": factor, "borrow_assets_usd": 1.0}
        for factor in health_factors
    ]
    repaid_loan = {
        "user_address": "repaid",
        "health_factor": 0.1,
        "borrow_assets_usd": 0.0,
    }
    suppliers = [
        {
            "side": "supply",
            "user_address": str(shares),
            "supply_shares": shares,
            "supply_assets_usd": usd,
        }
        for shares, usd in [
            (9, None),
            (8, 1.0),
            (7, 1.0),
            (6, 1.0),
            (5, 1.0),
            (4, 1.0),
            (None, 45.0),
        ]
    ]
    defaults = {
        "market_id": "m",
        "side": "borrow",
        "collateral_usd": 10.0,
        "market_supply_usd": 100.0,
    }
    staged_df = staging.positions(
        rows("position_snapshots", [*loans, repaid_loan, *suppliers], **defaults)
    )
    columns = (
        "collateral_tracked_usd",
        "min_health_factor",
        "borrow_coverage_pct",
        "top5_supply_share_pct",
    )
    for positions_df in (
        lending.closing_positions(staged_df),
        lending.position_daily(staged_df),
    ):
        health_df = lending.market_health_daily(positions_df)
        assert collect_rows(health_df, *lending.HEALTH_BANDS, *columns) == [
            (10, 10, 10, 10, 10, 60, 1.04, 100, 5)
        ]


def test_position_ranks_match_sql_for_skewed_markets(spark, small_data_dir, tiny_tasks):
    ranked_df = compute(
        Lake.scratch(spark, small_data_dir), MARTS["position_daily"].model
    )
    assert_matches_sql(ranked_df, build_statement("position_daily"), small_data_dir)


def test_pool_staging_derives_utilization_and_lending_flag(rows):
    cases = [("PSM-X", None, 200.0), ("psm-X", None, 0.0), ("BKT-X", 10.0, 200.0)]
    columns = "symbol", "utilization", "total_supply_usd"
    staged_df = staging.pools(
        rows(
            "pool_snapshots",
            [dict(zip(columns, case)) for case in cases],
            total_borrows_usd=50.0,
        )
    )
    expected = [("BKT-X", 10, True), ("PSM-X", 25, False), ("psm-X", None, True)]
    assert (
        collect_rows(staged_df, "symbol", "utilization", "is_lending_pool") == expected
    )


def test_protocol_tvl_uses_configured_method(rows):
    balances = {"symbol": "S", "total_supply_usd": 150.0, "total_borrows_usd": 40.0}
    snapshots_df = rows(
        "pool_snapshots",
        [{"protocol": name} for name in ("Own", "trusted", "untracked")],
        **balances,
    )
    tvl_records = [
        {"slug": slug, "tvl_date": make_date(day)}
        for slug in ("own", "Trusted")
        for day in (29, 30)
    ]
    remote_tvl_df = pools.pool_remote_tvl(
        rows("tvl_versions", tvl_records, chain="c", tvl_usd=100.0), "c"
    )
    methods = {"own": "net", "trusted": "remote"}
    tvl_df = pools.pool_protocol_tvl_daily(
        pools.pool_daily(staging.pools(snapshots_df)), remote_tvl_df, methods
    )
    assert collect_rows(
        tvl_df, "protocol", "day", "tvl_net_usd", "tvl_gross_usd", "divergence"
    ) == [
        ("own", make_date(30), 110, 150, 0.1),
        ("trusted", make_date(29), 100, None, None),
        ("trusted", make_date(30), 100, None, 0.1),
    ]


def test_snapshot_takes_precedence_over_later_history_even_with_null_values(rows):
    readings = [
        {"kind": "snapshot", "ts": at(2, 1), "decimals": 2, "total_issuance": None},
        {"kind": "api_history", "ts": at(2, 23)},
        {"kind": "api_history", "ts": at(1)},
        {"kind": "api_history", "ts": at(1), "token_id": "never polled"},
    ]
    defaults = {"token_id": "t", "total_issuance": 500, "token_price": 10**18}
    tokens_df = funds.fund_token_daily(rows("token_readings", readings, **defaults))
    assert collect_rows(tokens_df, "day", "basis", "tvl_usd") == [
        (make_date(1), "api_history", 5),
        (make_date(2), "snapshot", None),
    ]


def test_supply_is_forward_filled_but_nav_is_not(spark, rows):
    supplies = [(at(2, 1), 99.0), (at(2, 9), 10.0), (at(2, 9), 5.0), (at(5), 1.0)]
    supply_rows = [(ts.date(), ts, "T", total_supply) for ts, total_supply in supplies]
    token_supply_df = create_literal_df(
        spark,
        supply_rows,
        "day DATE, fetched_at TIMESTAMP, ticker STRING, total_supply DOUBLE",
    )
    aum_records = [
        {"series": "aum", "entity": "id", "ts": at(day), "aum": 7.0}
        for day in (1, 3, 4, 5)
    ]
    reserve = {"series": "reserve", "entity": "r", "symbol": "T"}
    nav_records = [
        reserve | {"ts": at(3, 1), "nav": 2.0},
        reserve | {"ts": at(3, 2), "nav": 0.0},
    ]
    history_df = rows("legacy_history", aum_records + nav_records)

    daily_supply_df = rwa.supply_asof_daily(history_df, token_supply_df)
    expected_supply = [
        (make_date(3), 15, at(2, 9)),
        (make_date(4), 15, at(2, 9)),
        (make_date(5), 1, at(5)),
    ]
    assert collect_rows(daily_supply_df, "day", "supply", "as_of") == expected_supply

    registry_df = rows(
        "asset_registry", [{"kind": "asset", "asset_id": "id", "ticker": "T"}] * 2
    )
    fund_df = funds.fund_token_daily(
        rows(
            "token_readings",
            [{"ts": at(3)}, {"ts": at(5)}],
            kind="snapshot",
            token_id="t",
            symbol="T",
        )
    )
    assets_df = rwa.rwa_asset_aum_daily(
        history_df, registry_df, daily_supply_df, fund_df, ["T"]
    )
    assert collect_rows(assets_df, "day", "aum_usd", "aum_scope", "chains") == [
        (make_date(1), 7, "home_chain", None),
        (make_date(3), 30, "all_chains", 2),
        (make_date(4), 7, "home_chain", None),
        (make_date(5), None, "all_chains", None),
    ]


def test_legacy_markets_fill_only_days_without_platform_markets(rows):
    history_df = rows(
        "legacy_history",
        [{"ts": at(day)} for day in (4, 5, 6, 7)],
        series="market",
        entity="old",
    )
    platform_snapshots = [
        {"market_id": "before the cutover", "fetched_at": at(4)},
        {"market_id": "no rwa", "fetched_at": at(6), "collateral_address": "0xother"},
        {"market_id": "listed", "listed": True, "borrow_assets_usd": 9.0},
        {"market_id": "implausible", "borrow_assets_usd": 9.0},
        {"market_id": "empty", "listed": False},
    ]
    markets_df = staging.markets(
        rows(
            "market_snapshots",
            platform_snapshots,
            collateral_address="0xRWA",
            fetched_at=at(7),
        )
    )
    registry_df = rows(
        "asset_registry", [{"kind": "market_collateral", "address": "0xrwa"}]
    )
    combined_df = rwa.rwa_market_daily(
        history_df, lending.market_daily(markets_df), registry_df, cutover=make_date(5)
    )
    assert collect_rows(combined_df, "day", "market_id") == [
        (make_date(4), "old"),
        (make_date(5), "old"),
        (make_date(7), "empty"),
        (make_date(7), "listed"),
    ]


def test_cutover_repair_drops_superseded_rows(spark, lake):
    stored_rows = [
        (make_date(4), None, None),
        (make_date(5), None, None),
        (make_date(5), 1, "legacy_worker"),
        (make_date(5), 2, "platform"),
    ]
    mart = MARTS["rwa_market_daily"]
    table = lake.table(mart.table)
    table.append(
        create_literal_df(
            spark,
            [*stored_rows, (make_date(6), 1, None)],
            "day DATE, chain_id BIGINT, origin STRING",
        )
    )
    assert repair_mart(lake, mart) == {make_date(4), make_date(5)}
    assert collect_rows(table.read(), "day", "chain_id", "origin") == [
        (make_date(4), 1, None),
        stored_rows[-1],
        (make_date(6), 1, None),
    ]


def test_stored_totals_reflect_asset_mart_backfill(lake, rows):
    mart_names = ["rwa_asset_aum_daily", "rwa_totals_daily"]
    asset = {"kind": "asset", "asset_id": "a", "ticker": "T", "is_stablecoin": False}
    totals = {
        "series": "totals",
        "entity": "all",
        "rwa_aum": 1.0,
        "aum": 3.0,
        "holders": 0,
    }
    columns = "rwa_aum_usd", "total_aum_usd", "rwa_assets", "holders"
    lake.add_raw("asset_registry", rows("asset_registry", [asset]))
    lake.add_raw("legacy_history", rows("legacy_history", [totals], ts=at(1)))
    assert collect_rows(build_marts(lake, mart_names)[mart_names[1]], *columns) == [
        (1, 3, None, None)
    ]

    lake.add_raw(
        "legacy_history",
        rows(
            "legacy_history", [{"series": "aum", "entity": "a", "aum": 8.0}], ts=at(1)
        ),
    )
    build_mart(lake, MARTS[mart_names[0]], since=make_date(1))
    assert collect_rows(build_mart(lake, MARTS[mart_names[1]]), *columns) == [
        (8, 3, 1, None)
    ]


def test_late_arriving_rows_require_backfill(lake, rows):
    def add_snapshots(*timestamps):
        snapshots = [{"market_id": "m", "fetched_at": ts} for ts in timestamps]
        lake.add_raw("market_snapshots", rows("market_snapshots", snapshots))

    mart = MARTS["market_daily"]
    add_snapshots(at(1), at(26), at(27))
    build_mart(lake, mart)
    oldest_partition_files = list_data_files(
        lake.table(mart.table).partition_folder(make_date(1))
    )

    add_snapshots(at(1, 9), at(25), at(26, 9), at(27, 9))
    assert collect_values(build_mart(lake, mart), "as_of") == [at(1), at(26), at(27, 9)]
    effects = collect_rows(backfill_mart(lake, mart, make_date(20)), "as_of", "effect")
    assert effects == [
        (at(1), "unchanged"),
        (at(25), "added"),
        (at(26, 9), "corrected"),
        (at(27, 9), "unchanged"),
    ]
    assert (
        list_data_files(lake.table(mart.table).partition_folder(make_date(1)))
        == oldest_partition_files
    )

    create_views(lake, ["market_daily"])
    assert lake.spark.sql("SELECT count(*) FROM market_daily").first()[0] == 4


def test_merge_retains_stale_holders_until_full_rebuild(lake, rows):
    mart = MARTS["position_daily"]
    for wallet, hour in [("morning", 0), ("noon", 12)]:
        holder = {
            "market_id": "m",
            "side": "supply",
            "user_address": wallet,
            "fetched_at": at(30, hour),
        }
        lake.add_raw("position_snapshots", rows("position_snapshots", [holder]))
        stored_df = build_mart(lake, mart)
    assert collect_values(stored_df, "user_address") == ["morning", "noon"]
    assert collect_values(build_mart(lake, mart, full=True), "user_address") == ["noon"]


def test_incremental_build_matches_full_build_for_recent_days(spark, small_data_dir):
    lake = Lake.scratch(spark, small_data_dir)

    def assert_matches_full_build(mart):
        expected_sql = f"SELECT * FROM ({build_statement(mart.name)}) WHERE day >= '{make_date(27)}'"
        assert_matches_sql(
            compute(lake, mart.model, since=make_date(27)), expected_sql, small_data_dir
        )

    run_concurrently(
        spark,
        [
            partial(assert_matches_full_build, mart)
            for mart in MARTS.values()
            if mart.write is not WriteMode.REBUILD
        ],
    )


def test_incremental_build_prunes_partitions_and_columns(
    spark, small_data_dir, rows, capsys
):
    lake = Lake.scratch(spark, small_data_dir)
    lake.add_raw("market_snapshots", rows("market_snapshots", [{"market_id": "m"}]))
    compute(lake, MARTS["market_daily"].model, since=make_date(27)).filter(
        col("listed")
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: .*>= 2026-09-27", plan)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(fetched_at", plan)
    assert re.search(r"row_number\(\), 1, Partial", plan)
    assert "payload" not in plan


def test_fund_marts_can_be_built_from_saved_responses_alone(lake, rows):
    token = {
        "id": "t",
        "decimals": 2,
        "totalIssuance": "500",
        "tokenPrice": str(10**18),
    }
    pool = {
        "id": "p",
        "name": "Pool",
        "isActive": True,
        "tokens": {"items": [token | {"totalIssuance": "1"}, token]},
    }
    history_record = token | {
        "timestamp": str(int(at(1).timestamp())),
        "totalIssuance": "300",
    }
    responses = [
        make_response("fund_pools", make_page_body("pools", [pool])),
        make_response(
            "fund_history", make_page_body("tokenSnapshots", [history_record])
        ),
    ]
    lake.add_raw("api_responses", rows("api_responses", responses, subject="t"))
    mart_df = build_mart(
        lake.with_settings(loaded_feeds=["token_readings"]), MARTS["fund_pool_daily"]
    )
    assert collect_rows(mart_df, "day", "pool_name", "tvl_usd") == [
        (make_date(1), "Pool", 3),
        (make_date(30), "Pool", 5),
    ]


def test_marts_depend_only_on_earlier_stages():
    def iter_upstream_marts(model):
        for name in model.inputs:
            yield from (
                iter_upstream_marts(VIEWS[name])
                if name in VIEWS
                else {name} & set(MARTS)
            )

    built_marts = set()
    for stage in STAGES:
        assert all(
            set(iter_upstream_marts(mart.model)) <= built_marts for mart in stage
        )
        built_marts |= {mart.name for mart in stage}
