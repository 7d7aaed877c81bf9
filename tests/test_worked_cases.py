"""Tests for marts and reports using small synthetic datasets and hand-calculated expected values."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

import pytest
from pytest import approx

from lendlake.analytics import exposure, holders, liquidations, rates, returns
from lendlake.marts import clusters, funds, lending, pools, rwa, staging, tvl
from lendlake.marts.build import build_marts, read_model
from lendlake.marts.newest import store_latest_records
from lendlake.monitoring import audits
from lendlake.sources.literals import create_literal_df
from tests.support import (
    at,
    counted_jobs,
    make_date,
    make_page_body,
    raw_rows,
    make_response,
    collect_rows,
    count_shuffled_rows,
)


@pytest.fixture
def rows(spark):
    return partial(raw_rows, spark)


def build_closing_positions(make_raw_df, positions, **common_fields):
    return lending.closing_positions(
        staging.positions(make_raw_df("position_snapshots", positions, **common_fields))
    )


def test_market_health_refresh_counts_only_latest_snapshot(lake, rows):
    loan = {"market_id": "m", "side": "borrow", "borrow_assets_usd": 10.0}
    for hour, wallets in (0, ["left", "stays"]), (12, ["stays"]):
        snapshots = [
            {"user_address": wallet, "fetched_at": at(30, hour)} for wallet in wallets
        ]
        lake.add_raw(
            "position_snapshots", rows("position_snapshots", snapshots, **loan)
        )
        marts = build_marts(lake, ["position_daily", "market_health_daily"])
    assert marts["position_daily"].count() == 2
    assert collect_rows(
        marts["market_health_daily"], "as_of", "borrowers_tracked", "borrow_tracked_usd"
    ) == [(at(30, 12), 1, 10)]


def test_incremental_refresh_shuffle_stays_constant_when_history_grows_tenfold(
    spark, lake, rows
):
    def ingest_batch(day, record_ids):
        events = [
            {"event_id": str(record_id), "ts": at(day)} for record_id in record_ids
        ]
        lake.add_raw(
            "liquidation_events", rows("liquidation_events", events, protocol="p")
        )
        positions = [
            {"user_address": str(record_id), "fetched_at": at(day)}
            for record_id in record_ids
        ]
        lake.add_raw(
            "position_snapshots",
            rows("position_snapshots", positions, market_id="m", side="supply"),
        )

    def measure_refresh_shuffle():
        with counted_jobs(spark) as jobs:
            build_marts(
                lake, ["liquidation_facts", "position_daily", "market_health_daily"]
            )
        return count_shuffled_rows(spark, jobs)

    ingest_batch(30, range(5))
    ingest_batch(1, range(5, 105))
    measure_refresh_shuffle()
    baseline_count = measure_refresh_shuffle()
    ingest_batch(2, range(105, 1005))
    # Allow one extra shuffled row for the partial count from the task that scans the new file.
    assert 0 < baseline_count <= measure_refresh_shuffle() <= baseline_count + 1


def test_fund_descriptors_combine_stored_latest_records_with_late_arrivals(lake, rows):
    def ingest_snapshots(*snapshots):
        readings = [
            {"token_id": token_id, "pool_id": pool_id, "ts": at(day)}
            for token_id, pool_id, day in snapshots
        ]
        lake.add_raw(
            "token_readings", rows("token_readings", readings, kind="snapshot")
        )

    ingest_snapshots(
        ("t", "left", 1), ("t", "left", 2), ("t", "joined", 3), ("t", "joined", 4)
    )
    store_latest_records(lake)
    ingest_snapshots(("late", "left", 1))
    actual = set(
        collect_rows(read_model(lake, "fund_descriptors"), "token_id", "pool_id", "ts")
    )
    assert actual == {
        ("t", "left", at(2)),
        ("t", "joined", at(4)),
        ("late", "left", at(1)),
    }


def test_lending_pairs_include_only_rwa_pairs_from_latest_snapshot(rows):
    def make_collaterals(*vaults):
        return [
            {"collateral_vault": vault, "borrow_ltv": 0.7, "liquidation_ltv": 0.8}
            for vault in vaults
        ]

    snapshots = [
        {
            "vault": "gone",
            "asset_address": "0xr",
            "collaterals": make_collaterals("cash"),
            "fetched_at": at(30, 1),
        },
        {
            "vault": "cash",
            "asset_address": "0xc",
            "collaterals": make_collaterals("BOND", "unknown", None),
            "supply_usd": 9.0,
        },
        {
            "vault": "Bond",
            "asset_address": "0xR",
            "collaterals": make_collaterals("unknown", "cash"),
            "supply_usd": 5.0,
        },
        {"vault": "bond", "asset_address": "0xr", "supply_usd": 6.0},
    ]
    snapshots = rows("cluster_vaults", snapshots, fetched_at=at(30, 2))
    registry_df = rows(
        "asset_registry",
        [{"kind": "vault_asset", "address": "0xr", "asset_class": "treasury"}],
    )
    vaults_df = clusters.cluster_vault_daily(snapshots, registry_df)
    assert collect_rows(vaults_df, "vault", "asset_class") == [
        ("bond", "treasury"),
        ("bond", "treasury"),
        ("cash", None),
    ]
    columns = (
        "borrow_vault",
        "item_no",
        "collateral_vault",
        "collateral_vault_supply_usd",
        "debt_backed_usd",
    )
    assert collect_rows(
        clusters.cluster_pair_daily(vaults_df, snapshots), *columns
    ) == [
        ("bond", 1, "unknown", None, 0),
        ("bond", 2, "cash", 9, 0),
        ("cash", 1, "bond", 5, 0),
    ]


def test_reserve_uses_highest_ltv_emode_from_latest_run_per_day(spark, rows):
    emode_rows = [
        (1, 9, 99.0, "0xa", "A", "collateral"),
        (2, 1, 80.0, "0xa", "A", "collateral"),
    ]
    emode_rows += [
        (2, 2, 90.0, "0xA", "A", "collateral"),
        *[(2, 2, 90.0, f"0x{s}", s, "borrowable") for s in "cb"],
    ]
    emodes_df = create_literal_df(
        spark,
        [
            (make_date(1), at(1, hour), "pool", *rest, "label", 95.0, 2.0)
            for hour, *rest in emode_rows
        ],
        """day DATE, fetched_at TIMESTAMP, pool STRING, category INT, ltv_pct DOUBLE, reserve STRING, symbol STRING,
        reserve_role STRING, label STRING, liquidation_threshold_pct DOUBLE, liquidation_bonus_pct DOUBLE""",
    )
    readings = [
        ("0xa", at(1, 1), 1.0),
        ("0xA", at(1, 5), 2.0),
        ("0xb", at(1), 3.0),
        ("0xa", at(2), 4.0),
    ]
    history_df = rows(
        "legacy_history",
        [dict(zip(["entity", "ts", "nav"], row)) for row in readings],
        series="reserve",
    )
    assert collect_rows(
        rwa.rwa_reserve_daily(history_df, emodes_df),
        "nav",
        "reserve",
        "emode_ltv",
        "emode_borrowable",
    ) == [
        (2, "0xa", 90, "b, c"),
        (3, "0xb", None, None),
        (4, "0xa", None, None),
    ]


def test_reserve_market_sums_closing_supply_and_computes_weighted_apy(lake, rows):
    def make_market_response(hour, market_size, *reserves):
        reserve_payloads = [
            {
                "underlyingToken": {"address": address},
                "size": {"usd": usd},
                "supplyInfo": {"apy": {"value": apy}},
            }
            for address, usd, apy in reserves
        ]
        market = {
            "address": "0xM",
            "totalMarketSize": market_size,
            "chain": {"chainId": 1},
            "reserves": reserve_payloads,
        }
        return make_response(
            "reserves_v3", {"data": {"markets": [market]}}, fetched_at=at(30, hour)
        )

    responses = [
        make_market_response(1, 7, ("a", 999, 0.5), ("b", 300, 0.02)),
        make_market_response(2, 8, ("A", 100, 0.06), ("", 5000, 0.9)),
    ]
    lake.add_raw("api_responses", rows("api_responses", responses))
    assert collect_rows(
        read_model(lake, "reserve_daily"), "underlying_address", "supply_apy"
    ) == [("a", 6), ("b", 2)]
    [market] = read_model(lake, "reserve_market_daily").collect()
    assert (market.reserves, market.supply_usd, market.supply_apy_weighted) == (
        2,
        400,
        approx(3),
    )


def test_fund_flows_deduplicate_transactions(lake, rows):
    def make_transaction(tx_hash, tx_type, token_amount):
        fields = {
            "tokenAmount": str(token_amount * 100),
            "tokenPrice": str(2 * 10**18),
            "createdAt": at(1).timestamp(),
        }
        return {"createdAtTxHash": tx_hash, "type": tx_type, "tokenId": "t"} | fields

    transactions = [
        make_transaction(1, "SYNC_DEPOSIT", 5),
        make_transaction(2, "REDEEM_CLAIMED", 1),
        make_transaction(3, "TRANSFER", 99),
    ]
    lake.add_raw(
        "api_responses",
        rows(
            "api_responses",
            [
                make_response(
                    "fund_transactions",
                    make_page_body("investorTransactions", transactions),
                )
            ]
            * 2,
        ),
    )
    lake.add_raw(
        "token_readings",
        rows(
            "token_readings",
            [{"kind": "snapshot", "token_id": "t", "ts": at(9), "decimals": 2}],
        ),
    )
    columns = "day", "deposits_usd", "redemptions_usd", "net_flow_usd", "transactions"
    assert collect_rows(read_model(lake, "fund_flows_daily"), *columns) == [
        (make_date(1), 10, 2, 8, 2)
    ]


def test_third_party_tvl_uses_latest_version_of_tracked_protocols(spark, rows):
    tvl_rows = [
        ("a", 1, 99.0, 99.0),
        ("a", 2, 30.0, 10.0),
        ("b", 1, 10.0, None),
        ("untracked", 1, 60.0, None),
    ]
    versions = [
        dict(zip(["slug", "run_id", "tvl_usd", "borrowed_usd"], row))
        for row in tvl_rows
    ]
    latest_tvl_df = staging.newest_tvl(
        rows("tvl_versions", versions, chain="c", tvl_date=make_date(1))
    )
    assert collect_rows(
        tvl.protocol_tvl_daily(latest_tvl_df, ["a", "b"]),
        "tvl_net_usd",
        "tvl_gross_usd",
    ) == [(10, 10), (30, 40)]
    assert collect_rows(
        tvl.lending_tvl_share_daily(latest_tvl_df, ["a", "b"]),
        "share_of_tracked_lending",
    ) == [(0.25,), (0.75,)]
    tokens_df = create_literal_df(
        spark,
        [(make_date(1), 33.0, at(1)), (make_date(2), 1.0, at(2))],
        "day DATE, tvl_usd DOUBLE, as_of TIMESTAMP",
    )
    reconciled_df = funds.fund_protocol_tvl_daily(tokens_df, latest_tvl_df, "a")
    assert collect_rows(reconciled_df, "day", "remote_tvl_usd", "divergence") == [
        (make_date(1), 30, approx(0.1)),
        (make_date(2), None, None),
    ]


def test_liquidator_ranking_uses_earliest_record_per_event(rows):
    events = [
        {
            "event_id": "1",
            "liquidator": "a",
            "collateral_usd": 30.0,
            "debt_usd": 20.0,
            "gas_usd": 1.0,
        },
        {
            "event_id": "1",
            "liquidator": "a",
            "collateral_usd": 99.0,
            "debt_usd": 20.0,
            "fetched_at": at(30, 1),
        },
        {"event_id": "2", "liquidator": "b", "collateral_usd": 10.0, "protocol": "p"},
        {"event_id": "3", "collateral_usd": 60.0},
    ]
    events = rows("liquidation_events", events, protocol="P", ts=at(1))
    assert collect_rows(
        pools.liquidation_facts(events), "event_id", "gross_margin_usd"
    ) == [("1", 10), ("2", None), ("3", None)]
    ranking_df = liquidations.rank_liquidators(pools.deduplicate_liquidations(events))
    assert collect_rows(
        ranking_df, "liquidator", "share_of_seized", "net_margin_usd"
    ) == [("a", 0.75, 9), ("b", 0.25, None)]


def test_liquidation_cascade_ends_when_gap_exceeds_30_minutes(rows):
    timestamps = [
        at(1, 23, 10),
        at(1, 23, 10),
        at(1, 23, 40),
        at(2, 0, 10),
        at(2, 0, 40) + timedelta(microseconds=1),
    ]
    events = [
        {"ts": ts, "borrower": "ab"[index % 2], "debt_usd": 1.0}
        for index, ts in enumerate(timestamps)
    ]
    events.append({"ts": at(2, 0, 30), "collateral_asset": "other"})
    cascades_df = liquidations.detect_liquidation_cascades(
        rows("liquidation_events", events, protocol="p")
    )
    assert collect_rows(
        cascades_df,
        "collateral_asset",
        "started_at",
        "ended_at",
        "events",
        "borrowers",
        "debt_usd",
    ) == [
        (None, timestamps[0], timestamps[3], 4, 2, 4),
        (None, timestamps[4], timestamps[4], 1, 1, 1),
        ("other", at(2, 0, 30), at(2, 0, 30), 1, 0, None),
    ]


def test_yield_window_start_falls_back_to_last_valid_closing_price(rows):
    closing_rows = [
        (1, 1.0, 0.9),
        (2, 0.0, 0.02),
        (5, 1.5, None),
        (11, 1.01, 0.04),
        (12, None, 0.5),
    ]
    snapshots = [
        {"fetched_at": at(day), "share_price_usd": price, "net_apy_excl_rewards": apy}
        for day, price, apy in closing_rows
    ]
    vaults_df = lending.vault_daily(
        staging.vaults(rows("vault_snapshots", snapshots, vault_address="v"))
    )
    columns = (
        "day",
        "window_days",
        "start_day",
        "realized_apy",
        "reported_apy",
        "reported_days",
    )
    expected = (
        make_date(11),
        7,
        make_date(1),
        approx(100 * (1.01**36.5 - 1)),
        approx(3),
        2,
    )
    assert collect_rows(returns.compute_vault_realized_yield(vaults_df), *columns) == [
        expected
    ]


def test_fund_tvl_change_is_attributed_to_issuance_and_price(spark):
    closing_rows = [
        ("t", make_date(2), 10.0, 1.0, 10.0),
        ("t", make_date(3), None, 5.0, None),
        ("t", make_date(5), 14.0, 2.0, 28.0),
    ]
    tokens_df = create_literal_df(
        spark,
        closing_rows,
        "token_id STRING, day DATE, supply DOUBLE, price_usd DOUBLE, tvl_usd DOUBLE",
    )
    net_flows = [(2, 50.0), (3, 1.0), (5, 2.0), (5, 4.0), (6, 60.0), (None, 70.0)]
    flow_rows = [("t", day and make_date(day), usd, 1) for day, usd in net_flows]
    flows_df = create_literal_df(
        spark,
        flow_rows,
        "token_id STRING, day DATE, net_flow_usd DOUBLE, transactions BIGINT",
    )
    assert collect_rows(returns.compute_fund_tvl_attribution(tokens_df, flows_df)) == [
        ("t", make_date(5), make_date(2), 28, 10, 8, 10, 7, 3, 1)
    ]


def test_legacy_market_reconciliation_uses_lowest_platform_chain_id(rows):
    history_df = rows(
        "legacy_history",
        [{"ts": at(day), "borrowed_usd": 10.0} for day in (1, 2)],
        series="market",
        entity="m",
    )
    platform_rows = [
        ("m", 2, 5, 12.0),
        ("m", 2, 9, 99.0),
        ("m", 3, 9, 1.0),
        ("never legacy", 2, 1, 1.0),
    ]
    platform_rows = [
        {"market_id": m, "fetched_at": at(day), "chain_id": c, "borrow_assets_usd": usd}
        for m, day, c, usd in platform_rows
    ]
    reconciled_df = rwa.reconcile_legacy_markets(
        history_df,
        lending.market_daily(staging.markets(rows("market_snapshots", platform_rows))),
    )
    assert collect_rows(
        reconciled_df, "day", "presence", "chain_id", "borrow_divergence"
    ) == [
        (make_date(1), "legacy_only", None, None),
        (make_date(2), "both", 5, approx(0.2)),
        (make_date(3), "platform_only", 9, None),
    ]


def test_turnover_compares_exact_shares_with_previous_market_close(rows):
    large_balance = 10**30
    holdings_by_day = {
        1: {"left": 1, "emptied": 1, "Grew": large_balance, "shrank": 2, "same": 3},
        5: {"grew": large_balance + 1, "emptied": 0},
    }
    holdings_by_day[5] |= {"shrank": 1, "same": 3, "new": 1}
    holdings_by_day[6] = {"same": None}
    positions = [
        {"fetched_at": at(day), "user_address": wallet, "supply_shares": shares}
        for day, shares_by_wallet in holdings_by_day.items()
        for wallet, shares in shares_by_wallet.items()
    ]
    turnover_df = holders.compute_position_turnover_daily(
        build_closing_positions(rows, positions, market_id="m", side="supply")
    )
    assert collect_rows(
        turnover_df,
        "day",
        "previous_day",
        "entered",
        "exited",
        "increased",
        "decreased",
        "unchanged",
    ) == [
        (make_date(5), make_date(1), 1, 2, 1, 1, 1),
        (make_date(6), make_date(5), 0, 4, 0, 0, 0),
    ]


def test_computes_borrower_exposure_and_liquidatable_debt_under_price_shocks(rows):
    loans = [
        (1, "0xA", 10.0, 1.04),
        (2, "0xa", 20.0, 1.25),
        (3, "0xa", 40.0, None),
        (4, "0xa", 0.0, 0.5),
    ]
    loans = [
        dict(
            zip(
                ["chain_id", "user_address", "borrow_assets_usd", "health_factor"], loan
            )
        )
        for loan in loans
    ]
    closing_positions_df = build_closing_positions(
        rows, loans, market_id="m", side="borrow"
    )
    assert collect_rows(
        exposure.compute_borrower_exposure_daily(closing_positions_df)
    ) == [(make_date(30), "0xa", 3, 3, 70, 0, 1.04, 10)]
    shocks_df = exposure.compute_price_shock_exposure(
        closing_positions_df, rows("market_snapshots", [{"market_id": "m"}])
    )
    assert collect_rows(
        shocks_df, "drop_pct", "collateral_symbol", "debt_usd", "liquidatable_debt_usd"
    ) == [
        (drop_pct, "UNKNOWN", 30, usd)
        for drop_pct, usd in [(5, 10), (10, 10), (20, 10), (50, 30)]
    ]


def test_issuer_debt_to_aum_ratio_excludes_stablecoins(spark):
    def make_daily_df(schema, *records):
        return create_literal_df(
            spark, [(make_date(1), *row) for row in records], f"day DATE, {schema}"
        )

    assets_df = make_daily_df(
        "issuer STRING, aum_usd DOUBLE, is_stablecoin BOOLEAN",
        ("A", 100.0, False),
        ("A", 900.0, True),
    )
    markets_df = make_daily_df(
        "issuer STRING, borrow_usd DOUBLE", ("A", 10.0), ("B", 5.0), (None, 7.0)
    )
    pairs_df = make_daily_df(
        "collateral_issuer STRING, debt_backed_usd DOUBLE", ("A", 15.0)
    )
    expected = [
        (make_date(1), "A", 100, 10, 15, 0.25),
        (make_date(1), "B", None, 5, 0, None),
    ]
    assert (
        collect_rows(
            exposure.compute_issuer_exposure_daily(assets_df, markets_df, pairs_df)
        )
        == expected
    )


def test_cross_venue_rates_use_percent_and_treat_null_apy_as_zero(lake, rows):
    markets = [("a", True, 0.08), ("b", True, None), ("unlisted", False, 0.9)]
    markets = [
        dict(zip(["market_id", "listed", "supply_apy"], market)) for market in markets
    ]
    lake.add_raw(
        "market_snapshots",
        rows("market_snapshots", markets, loan_symbol="USD", supply_assets_usd=50.0),
    )
    pool = {
        "protocol": "p",
        "symbol": "USD",
        "total_supply_usd": 10.0,
        "supply_apy": 3.0,
    }
    lake.add_raw("pool_snapshots", rows("pool_snapshots", [pool]))
    marts = [
        read_model(lake, name)
        for name in (
            "market_daily",
            "pool_daily",
            "reserve_daily",
            "cluster_vault_daily",
        )
    ]
    actual = collect_rows(
        rates.compute_cross_venue_rates_daily(*marts),
        "venue",
        "entries",
        "supply_usd",
        "supply_apy_weighted",
    )
    assert actual == [("market", 2, 100, 4), ("pool", 1, 10, 3)]


def test_gap_days_count_as_outage_only_when_no_market_has_snapshots(rows):
    snapshots = [
        {"market_id": market_id, "fetched_at": at(day)}
        for market_id, day in [("a", 1), ("b", 3), ("a", 5), ("a", 6)]
    ]
    assert collect_rows(
        audits.market_day_gaps(rows("market_snapshots", snapshots))
    ) == [(1, "a", make_date(2), make_date(4), 3, 2)]


def test_reverting_to_earlier_tvl_value_counts_as_restatement(rows):
    versions = [
        {"run_id": day, "fetched_at": at(day), "tvl_usd": usd}
        for day, usd in enumerate([4.0, 5.0, 4.0, 5.0, 5.0], 1)
    ]
    audit_df = audits.tvl_restatements(
        rows("tvl_versions", versions, slug="s", chain="c", tvl_date=make_date(1))
    )
    assert collect_rows(
        audit_df, "versions", "restatements", "revision", "last_restated_at"
    ) == [(5, 3, 0.25, at(4))]


def test_partial_runs_audit_counts_closing_rows_from_failed_or_unknown_runs(
    spark, rows
):
    run_market_pairs = [(1, "a"), (1, "b"), (2, "a"), (3, "c")]
    snapshots = [
        {"run_id": run_id, "fetched_at": at(1, run_id), "market_id": market_id}
        for run_id, market_id in run_market_pairs
    ]
    run_status_df = create_literal_df(
        spark, [(1, "error"), (2, "ok")], "run_id BIGINT, status STRING"
    )
    audit_df = audits.partial_runs(
        {"market_snapshots": rows("market_snapshots", snapshots)}, run_status_df
    )
    assert collect_rows(
        audit_df, "run_id", "run_status", "raw_rows", "closing_rows"
    ) == [(1, "error", 2, 1), (3, "unknown", 1, 1)]
