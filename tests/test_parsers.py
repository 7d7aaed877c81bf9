"""Parser tests for edge-case API responses. All response bodies, including the malformed ones, are synthetic."""

from __future__ import annotations

import hashlib
import json

import pytest

from lendlake.ingest import calls, clusters, funds, lending, reserves, tvl
from lendlake.ingest.positions import sample_positions
from lendlake.sources.responses import validate_responses
from tests.support import (
    at,
    abi_encode_string,
    abi_encode_numbers,
    make_date,
    make_page_body,
    raw_rows,
    make_response,
    collect_rows,
    collect_values,
)


@pytest.fixture
def saved(spark):
    return lambda *responses, **defaults: raw_rows(
        spark, "api_responses", responses, **defaults
    )


def test_validation_classifies_responses(saved):
    cases = [
        (make_response("markets", {}, http_status=None), "no_answer"),
        (make_response("markets", {"data": 1}, http_status=503), "http_error"),
        *[
            (make_response("markets", body), "bad_json")
            for body in (
                None,
                "",
                "null",
                "7",
                "[{}]",
                '{"a":[1',
                "{} x",
                "{}{}",
                "{},{}",
                "{}]}",
                "{'a':1}",
                "<p>",
            )
        ],
        (make_response("markets", {"data": {}, "errors": None}), "api_error"),
        (make_response("emode_label", {"errors": []}), "api_error"),
        *[
            (make_response("markets", '{}],"%s":[{}' % key), "bad_json")
            for key in ("x", "list")
        ],
        (make_response("markets", '{"errors":{"a":1,"a":2}}'), "api_error"),
        (make_response("markets", r'{"\u0065rrors":0}'), "api_error"),
        (make_response("emode_label", {"result": None}), "no_result"),
        (make_response("token_supply", {"Result": "0x"}), "no_result"),
        (make_response("token_supply", {"result": {}}), "good"),
        (make_response("emodes", {}), "good"),
        (
            make_response(
                "markets", ' \n{"Errors": 1, "data": {"errors": 2}, "data": 3}\n'
            ),
            "good",
        ),
    ]
    verdicts = collect_rows(
        validate_responses(saved(*[response for response, _ in cases])),
        "response_id",
        "body",
        "verdict",
    )
    assert [row[1:] for row in verdicts] == [
        (response["body"], verdict) for response, verdict in cases
    ]


def test_malformed_values_do_not_drop_row_or_page(saved):
    state = {"fee": "n/a", "utilization": "0.5"}
    items = [
        None,
        7,
        {"listed": True},
        {
            "marketId": "a",
            "listed": True,
            "lltv": "9" * 39,
            "badDebt": 5,
            "state": state,
        },
        {
            "marketId": "b",
            "listed": True,
            "lltv": 86,
            "state": {"timestamp": 0, "fee": 0.1},
        },
    ]
    markets_df = lending.parse_markets(
        saved(make_response("markets", make_page_body("markets", items)))
    )
    assert collect_rows(
        markets_df,
        "item_no",
        "market_id",
        "lltv",
        "fee",
        "utilization",
        "bad_debt_usd",
        "state_timestamp",
    ) == [
        (4, "a", None, None, 0.5, None, None),
        (5, "b", 86, 0.1, None, None, None),
    ]
    assert [
        json.loads(payload)
        for _, payload in collect_rows(markets_df, "item_no", "payload")
    ] == items[3:]


def test_malformed_nested_element_does_not_drop_siblings(saved):
    reserve_items = [
        {"underlyingToken": {"symbol": "A"}},
        7,
        {"underlyingToken": {"symbol": "B"}},
    ]
    pool = {
        "id": "p",
        "isActive": True,
        "tokens": {"items": [{"id": "t"}, "x", {"id": "u"}]},
    }
    responses_df = saved(
        make_response(
            "reserves_v3",
            {
                "data": {
                    "markets": [{"chain": {"chainId": 1}, "reserves": reserve_items}]
                }
            },
        ),
        make_response("fund_pools", make_page_body("pools", [pool])),
        make_response(
            "vaults_v1",
            make_page_body(
                "vaults",
                [{"address": "0xA", "state": {"curators": [{"name": "C"}, "x"]}}],
            ),
        ),
        make_response(
            "vaults_v2",
            make_page_body(
                "vaultV2s",
                [{"address": "0xB", "curators": {"items": [[], {"name": "D"}]}}],
            ),
        ),
    )
    assert collect_rows(
        reserves.parse_v3_reserves(responses_df), "reserve_no", "symbol"
    ) == [(1, "A"), (2, None), (3, "B")]
    assert collect_values(reserves.parse_v3_markets(responses_df), "reserve_count") == [
        3
    ]
    assert collect_rows(funds.parse_tokens(responses_df), "token_no", "token_id") == [
        (1, "t"),
        (3, "u"),
    ]
    assert collect_values(funds.parse_pools(responses_df), "token_count") == [3]
    assert collect_values(lending.parse_vaults(responses_df), "curator_names") == [
        [None, "D"],
        ["C", None],
    ]


def test_v3_reserve_fields_map_to_columns(saved):
    reserve = {
        "underlyingToken": {"address": "0xAB", "symbol": "S", "decimals": "6"},
        "size": {"usdPerToken": 1, "usd": "2"},
        "supplyInfo": {
            "total": {"value": 3},
            "apy": {"value": 4},
            "liquidationThreshold": {"value": 5},
        },
        "borrowInfo": {
            "total": {"amount": {"value": 6}, "usd": 7},
            "apy": {"value": 8},
            "utilizationRate": {"value": 9},
        },
    }
    market = {
        "name": "Main",
        "address": "0xCD",
        "totalMarketSize": "10",
        "chain": {"chainId": "271", "name": "North"},
    }
    markets = [
        {"reserves": [reserve]},
        market | {"reserves": [reserve]},
        {"chain": {"chainId": 1}},
    ]
    responses_df = saved(make_response("reserves_v3", {"data": {"markets": markets}}))
    [row] = reserves.parse_v3_reserves(responses_df).collect()
    assert (row.market_no, row.chain_id, row.chain_name, row.market_address) == (
        2,
        271,
        "North",
        "0xcd",
    )
    assert (row.underlying_address, row.decimals, row.price_usd, row.supply_usd) == (
        "0xab",
        6,
        1,
        2,
    )
    assert (row.supply_amount, row.supply_apy, row.liquidation_threshold) == (3, 4, 5)
    assert (row.borrow_amount, row.borrow_usd, row.borrow_apy, row.utilization) == (
        6,
        7,
        8,
        9,
    )
    sizes = collect_rows(
        reserves.parse_v3_markets(responses_df),
        "market_address",
        "total_market_size_usd",
        "reserve_count",
    )
    assert sizes == [("", None, 0), ("0xcd", 10, 1)]


def test_unlisted_markets_and_payloads_are_kept_only_in_full_snapshots(saved):
    body = make_page_body(
        "markets",
        [
            {"marketId": "listed", "listed": True},
            {"marketId": "unlisted", "listed": None},
        ],
    )
    responses_df = saved(
        *[
            make_response("markets", body, fetched_at=at(1, hour, 59), run_id=hour)
            for hour in (0, 1)
        ]
    )
    full_snapshot = [(0, "listed", True), (0, "unlisted", False)]
    columns = "run_id", "market_id", "has_payload"
    assert collect_rows(lending.parse_markets(responses_df), *columns) == [
        *full_snapshot,
        (1, "listed", False),
    ]
    assert collect_rows(lending.parse_markets(responses_df, True), *columns) == [
        *full_snapshot,
        *[(1, *row[1:]) for row in full_snapshot],
    ]


def test_vault_versions_share_a_schema(saved):
    state = {"fee": 0.1, "curators": [{"id": "c"}, None]}
    responses_df = saved(
        make_response(
            "vaults_v1", make_page_body("vaults", [{"address": "0xA", "state": state}])
        ),
        make_response(
            "vaults_v2",
            make_page_body(
                "vaultV2s",
                [{"address": "0xB", "performanceFee": "0.2", "managementFee": 0.01}],
            ),
        ),
    )
    rows = collect_rows(
        lending.parse_vaults(responses_df),
        "vault_version",
        "fee",
        "management_fee",
        "curator_ids",
    )
    assert rows == [(1, 0.1, None, ["c", None]), (2, 0.2, 0.01, [])]


def test_spoke_address_is_decoded_from_reserve_id(saved):
    reserve_ids = ["MTo6MHhBQjo6Mw==", "!!!", "bm8gZmllbGRz", "/zo6/w==", None]
    summary = {"supplied": {"amount": {"value": "0"}, "exchange": {"value": "5"}}}
    body = {
        "data": {
            "reserves": [
                {"id": reserve_id, "summary": summary} for reserve_id in reserve_ids
            ]
        }
    }
    reserves_df = reserves.parse_v4_reserves(saved(make_response("reserves_v4", body)))
    assert collect_rows(
        reserves_df, "reserve_no", "market_address", "underlying_address", "price_usd"
    ) == [
        (
            reserve_no,
            "0xab" if reserve_no == 1 else None,
            (reserve_id or "").lower(),
            None,
        )
        for reserve_no, reserve_id in enumerate(reserve_ids, 1)
    ]


def test_tvl_parser_drops_non_chain_totals_old_points_and_last_point(saved):
    def make_series(*points):
        return {
            "tvl": [
                {"date": int(ts.timestamp()), "totalLiquidityUSD": usd}
                for ts, usd in points
            ]
        }

    default_series = make_series((at(1), 1), (at(2), 2), (at(3), 3))
    chain_tvls = {
        "North": make_series(
            (at(2), 20),
            (at(2, 5), 21),
            (at(1), 10),
            (at(3), 30),
            (at(1).replace(year=2024), 0),
        ),
        "North-borrowed": make_series((at(1), 4), (at(2, 5), 9), (at(1), 5)),
        "north": make_series((at(1), 99), (at(9), 0)),
        "Single": make_series((at(1), 1)),
        "Staking": default_series,
        "North-pool2": default_series,
        "South-Staking": make_series((at(1), None), (at(2), 2)),
        "Broken": 7,
    }
    tvl_df = tvl.parse_chain_tvl(
        saved(make_response("chain_tvl", {"chainTvls": chain_tvls}, subject="slug"))
    )
    assert collect_rows(tvl_df, "chain", "tvl_date", "tvl_usd", "borrowed_usd") == [
        ("north", make_date(1), 10, 5),
        ("north", make_date(2), 20, None),
        ("south-staking", make_date(1), None, None),
    ]


def test_fund_history_keeps_first_duplicate_across_timestamp_units(saved):
    epoch_seconds = int(at(5).timestamp())
    later_items = [
        {"timestamp": f"{epoch_seconds}000", "tokenPrice": "2"},
        {"timestamp": "", "tokenPrice": "3"},
    ]
    responses_df = saved(
        make_response(
            "fund_history",
            make_page_body("tokenSnapshots", later_items),
            fetched_at=at(7),
        ),
        make_response(
            "fund_history",
            make_page_body("tokenSnapshots", [{"timestamp": str(epoch_seconds)}]),
            fetched_at=at(6),
        ),
        subject="token",
    )
    assert collect_rows(
        funds.parse_history(responses_df), "ts", "token_price", "fetched_at"
    ) == [(at(5), None, at(6))]


def test_event_key_hashes_raw_field_values(saved):
    deposit = {
        "type": "SYNC_DEPOSIT",
        "account": "0xAb",
        "tokenAmount": "007",
        "currencyAmount": "",
    }
    body = make_page_body(
        "investorTransactions",
        [deposit, deposit | {"poolId": "ignored"}, deposit | {"type": "TRANSFER_IN"}],
    )
    expected_key = hashlib.md5(b"None|SYNC_DEPOSIT|0xAb|None|007||None").hexdigest()
    transactions_df = funds.parse_transactions(
        saved(make_response("fund_transactions", body))
    )
    assert collect_rows(
        transactions_df, "event_key", "token_amount", "pool_id", "day"
    ) == [(expected_key, 7, None, None)]


def make_emode_calls(run_id, omitted_call=None):
    """Build e-mode call responses for a pool of 70 reserves, optionally omitting one call.

    Category 1 is in use. Category 2 is unused and ends the list, so category 3 is ignored.
    """
    results = {("reserve_list", "pool", None): abi_encode_numbers(32, 70, *range(70))}
    results |= {
        ("reserve_symbol", f"0x{index:040x}", None): abi_encode_string(f"S{index}")
        for index in range(70)
    }
    for category, risk_params, label in [
        (1, (9000, 9300, 10500), "Gilts"),
        (2, (0, 0, 0), ""),
        (3, (1, 1, 1), "Ignored"),
    ]:
        results["emode_config", "pool", category] = abi_encode_numbers(*risk_params)
        results["emode_label", "pool", category] = abi_encode_string(label)
    for category in (1, 3):
        results["emode_collateral", "pool", category] = abi_encode_numbers(0b101)
        results["emode_borrowable", "pool", category] = abi_encode_numbers(
            1 << 69 | 1 << 200
        )
    return [
        make_response(
            endpoint,
            {"result": result},
            subject=subject,
            category=category,
            run_id=run_id,
        )
        for (endpoint, subject, category), result in results.items()
        if (endpoint, subject, category) != omitted_call
    ]


def test_emode_categories_are_parsed_only_from_complete_runs(saved):
    missing_calls = {
        2: (("reserve_list", "pool", None), "no reserve list"),
        3: (
            ("reserve_symbol", f"0x{5:040x}", None),
            f"no symbol for reserve 0x{5:040x}",
        ),
        4: (("emode_label", "pool", 2), "the categories do not end"),
        5: (("emode_borrowable", "pool", 1), "a category is incomplete"),
    }
    incomplete_runs = [
        call
        for run_id, (omitted_call, _) in missing_calls.items()
        for call in make_emode_calls(run_id, omitted_call)
    ]
    emodes_df = calls.parse_emodes(
        saved(*make_emode_calls(1), *make_emode_calls(1), *incomplete_runs)
    )

    members_df = emodes_df.filter("fault IS NULL")
    columns = (
        "run_id",
        "category",
        "label",
        "ltv_pct",
        "liquidation_threshold_pct",
        "liquidation_bonus_pct",
    )
    assert set(collect_rows(members_df, *columns)) == {(1, 1, "Gilts", 90, 93, 5)}
    expected_roles = [("S0", "collateral"), ("S2", "collateral"), ("S69", "borrowable")]
    assert collect_rows(members_df, "symbol", "reserve_role") == expected_roles
    errors = collect_rows(emodes_df.filter("fault IS NOT NULL"), "run_id", "fault")
    assert set(errors) == {
        (run_id, f"pool pool: {error}") for run_id, (_, error) in missing_calls.items()
    }


def test_failed_supply_read_rejects_entire_run(spark, saved):
    deployments = [
        {"entry_id": 1, "address": "0xa", "decimals": 2},
        {"entry_id": 2, "address": "Mint"},
    ]
    registry_df = raw_rows(
        spark, "asset_registry", deployments, kind="deployment", ticker="T"
    )
    scaled_supply = {"value": {"uiAmountString": "1.5"}}
    reads = [
        (1, "0xa", "0x01F4"),
        (1, "0xa", "0xffff"),
        (1, "Mint", scaled_supply),
        (1, "unregistered", "0x"),
    ]
    reads += [
        (2, "0xa", "0x"),
        (2, "Mint", scaled_supply),
        (3, "0xa", hex(10**38)),
        (3, "Mint", scaled_supply),
    ]
    reads += [(4, "0xa", "0x1"), (4, "mint", scaled_supply)]
    responses = [
        make_response(
            "token_supply", {"result": result}, run_id=run_id, subject=address
        )
        for run_id, address, result in reads
    ]
    assert collect_rows(
        calls.parse_token_supply(saved(*responses), registry_df),
        "run_id",
        "total_supply",
        "fault",
    ) == [
        (1, 1.5, None),
        (1, 5.0, None),
        (2, None, "no supply of T on chain 1 (entry 1)"),
        (3, None, "no supply of T on chain 1 (entry 1)"),
        (4, None, "no supply of T on chain 1 (entry 2)"),
    ]


def test_clusters_include_vaults_one_hop_from_registered_asset(spark, saved):
    names = ["A", "B", "C", "Named", "Retired"]
    vaults = [
        {"address": name, "asset": "0xRWA" if name in ("A", "Retired") else "0xother"}
        for name in names
    ]
    vaults[1] |= {
        "asset": {"address": "0xnew", "name": "A Tokenized Note"},
        "totalSupplyUsd": "1000",
    }
    labels = [
        {
            "chainId": 1,
            "address": name,
            "productId": name,
            "isDeprecated": name == "Retired",
        }
        for name in names
    ]
    products = [
        {"chainId": 1, "id": name, "name": name, "entityId": ["e", "other"]}
        for name in names
    ]
    products.append({"chainId": 1, "id": "Named", "name": "Forward", "entityId": []})
    collateral_terms = [{"collateral": "C"}, {"collateral": "A", "borrowLTV": "8000"}]
    responses_df = saved(
        make_response("chains", {"data": [{"id": 1}, {"id": 2, "status": "sunset"}]}),
        make_response("vault_list", {"data": vaults}),
        make_response("vault_list", {"data": vaults}, chain_id=2),
        make_response("vault_labels", {"data": labels}),
        make_response("products", {"data": products}),
        make_response("entities", {"data": [{"id": "e", "name": "Curator"}]}),
        make_response(
            "open_interest",
            {"data": {"B": {"A": 1, "a": "2"}, "C": {"B": 5}, "A": None}},
        ),
        make_response("collaterals", {"data": []}, subject="B"),
        make_response("collaterals", {"data": collateral_terms}, subject="B"),
        make_response("collaterals", {"data": collateral_terms}, subject="C"),
    )
    registry_df = raw_rows(
        spark, "asset_registry", [{"kind": "vault_asset", "address": "0xrwa"}] * 2
    )

    assert collect_rows(
        clusters.parse_cluster_vaults(responses_df, registry_df),
        "vault",
        "vault_role",
        "curator",
    ) == [
        ("a", "collateral", "Curator"),
        ("b", "borrowable", "Curator"),
        ("b", "candidate", "Curator"),
        ("named", "borrowable", None),
    ]
    collaterals_df = clusters.parse_cluster_collaterals(responses_df, registry_df)
    columns = (
        "borrow_vault",
        "item_no",
        "collateral_vault",
        "borrow_ltv",
        "liquidation_ltv",
        "debt_backed_usd",
    )
    assert collect_rows(collaterals_df, *columns) == [("b", 2, "a", 0.8, 0, 2)]
    coverage_df = clusters.chain_coverage(responses_df, [1, 2, 3])
    assert collect_rows(coverage_df, "chain_id", "served") == [
        (1, True),
        (2, False),
        (3, False),
    ]


def test_sample_selects_top_holders_of_top_markets(spark):
    snapshots = [
        ("day old", at(1, 12), True, 5.0),
        ("small", at(2, 12), True, 1.0),
        ("too old", at(1, 11, 59), True, 9.0),
        ("too new", at(2, 12, 1), True, 9.0),
        ("delisted", at(2, 1), True, 9.0),
        ("delisted", at(2, 2), False, 9.0),
    ]
    columns = "market_id", "fetched_at", "listed", "supply_assets_usd"
    markets_df = raw_rows(
        spark,
        "market_snapshots",
        [dict(zip(columns, snapshot)) for snapshot in snapshots],
    )
    holders = [
        ("0xA", 10**37),
        ("0xb", 10**30),
        ("0xc", 10**30 + 1),
        ("0xd", 10**30),
        ("0xa", 0),
    ]
    positions = [
        {
            "market_id": market_id,
            "side": side,
            "user_address": wallet,
            f"{side}_shares": shares,
        }
        for market_id in {snapshot[0] for snapshot in snapshots}
        for side in ("supply", "borrow")
        for wallet, shares in holders
    ]
    positions_df = raw_rows(
        spark, "position_snapshots", positions, fetched_at=at(2, 12)
    )
    sample_df = sample_positions(
        positions_df, markets_df, markets=1, suppliers=1, borrowers=2
    )
    assert set(collect_values(sample_df, "market_id")) == {"day old"}
    ranks = collect_rows(sample_df, "side", "holder_rank", "user_address")
    assert ranks == [("borrow", 1, "0xc"), ("borrow", 2, "0xb"), ("supply", 1, "0xc")]
