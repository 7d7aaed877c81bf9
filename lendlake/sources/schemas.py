"""Explicit schemas for the raw tables delivered by source feeds. Schemas are never inferred."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from lendlake.sources.table import TableSpec


@dataclass(frozen=True)
class RawTable:
    """A raw table definition. Rows with the same `spec.keys` are duplicates, and `day` is the UTC date of `time`."""

    spec: TableSpec
    schema: str
    time: str | None = "fetched_at"
    json_columns: Sequence[str] = ()
    # Registries are manually maintained and loaded by full refresh, so the lake's copy overrides the input copy.
    is_registry: bool = False


_SNAPSHOT_BASE_SCHEMA = (
    "snapshot_id BIGINT, run_id BIGINT, source_id STRING, fetched_at TIMESTAMP"
)

API_RESPONSES = RawTable(
    TableSpec("api_responses", ["response_id"]),
    """response_id BIGINT, run_id BIGINT, source_id STRING, fetched_at TIMESTAMP, endpoint STRING, chain_id BIGINT,
    subject STRING, category INT, http_status INT, body STRING""",
)

API_REQUESTS = RawTable(
    TableSpec("api_requests", ["response_id"], partition=None),
    "response_id BIGINT, page_no BIGINT",
    time=None,
)

MARKET_SNAPSHOTS = RawTable(
    TableSpec("market_snapshots", ["snapshot_id"]),
    f"""{_SNAPSHOT_BASE_SCHEMA}, chain_id BIGINT, market_id STRING, listed BOOLEAN, collateral_symbol STRING,
    collateral_address STRING, loan_symbol STRING, loan_address STRING, loan_decimals INT, lltv DECIMAL(38, 0),
    supply_assets_usd DOUBLE, borrow_assets_usd DOUBLE, collateral_assets_usd DOUBLE, liquidity_assets_usd DOUBLE,
    utilization DOUBLE, supply_apy DOUBLE, borrow_apy DOUBLE, net_supply_apy DOUBLE, fee DOUBLE, bad_debt_usd DOUBLE,
    state_timestamp TIMESTAMP, payload STRING""",
    json_columns=["payload"],
)

VAULT_SNAPSHOTS = RawTable(
    TableSpec("vault_snapshots", ["snapshot_id"], defaults={"vault_version": 1}),
    f"""{_SNAPSHOT_BASE_SCHEMA}, chain_id BIGINT, vault_address STRING, vault_name STRING, symbol STRING, listed BOOLEAN,
    asset_symbol STRING, asset_address STRING, total_assets_usd DOUBLE, apy DOUBLE, net_apy DOUBLE,
    net_apy_excl_rewards DOUBLE, fee DOUBLE, share_price_usd DOUBLE, curator_address STRING, curator_ids ARRAY<STRING>,
    curator_names ARRAY<STRING>, state_timestamp TIMESTAMP, payload STRING, vault_version SMALLINT,
    management_fee DOUBLE, idle_assets_usd DOUBLE""",
    json_columns=["payload"],
)

POSITION_SNAPSHOTS = RawTable(
    TableSpec("position_snapshots", ["snapshot_id"]),
    f"""{_SNAPSHOT_BASE_SCHEMA}, chain_id BIGINT, market_id STRING, user_address STRING, side STRING, supply_assets_usd DOUBLE,
    borrow_assets_usd DOUBLE, collateral_usd DOUBLE, supply_shares DECIMAL(38, 0), borrow_shares DECIMAL(38, 0),
    health_factor DOUBLE, price_to_liquidation DOUBLE, market_supply_usd DOUBLE, market_borrow_usd DOUBLE,
    state_timestamp TIMESTAMP""",
)

TOKEN_READINGS = RawTable(
    TableSpec("token_readings", ["reading_id"]),
    """reading_id BIGINT, run_id BIGINT, kind STRING, fetched_at TIMESTAMP, ts TIMESTAMP, token_id STRING,
    pool_id STRING, pool_name STRING, pool_decimals INT, symbol STRING, token_name STRING, decimals INT,
    is_active BOOLEAN, total_issuance DECIMAL(38, 0), token_price DECIMAL(38, 0), instances STRING""",
    json_columns=["instances"],
)

POOL_SNAPSHOTS = RawTable(
    TableSpec("pool_snapshots", ["snapshot_id"]),
    f"""{_SNAPSHOT_BASE_SCHEMA}, protocol STRING, symbol STRING, coin_type STRING, decimals INT, total_supply DOUBLE,
    total_supply_usd DOUBLE, total_borrows DOUBLE, total_borrows_usd DOUBLE, available_liquidity DOUBLE,
    available_liquidity_usd DOUBLE, supply_apy DOUBLE, borrow_apy DOUBLE, incentive_supply_apy DOUBLE,
    incentive_borrow_apy DOUBLE, utilization DOUBLE, ltv DOUBLE, liquidation_threshold DOUBLE, price_usd DOUBLE,
    irm STRING, payload STRING""",
    json_columns=["irm", "payload"],
)

LIQUIDATION_EVENTS = RawTable(
    TableSpec("liquidation_events", ["event_id", "fetched_at", "source_id"]),
    """event_id STRING, run_id BIGINT, source_id STRING, fetched_at TIMESTAMP, protocol STRING, tx_digest STRING,
    ts TIMESTAMP, liquidator STRING, borrower STRING, collateral_asset STRING, collateral_amount DOUBLE,
    collateral_price DOUBLE, collateral_usd DOUBLE, debt_asset STRING, debt_amount DOUBLE, debt_price DOUBLE,
    debt_usd DOUBLE, treasury_amount DOUBLE, gas_used_mist DECIMAL(38, 0), gas_usd DOUBLE, checkpoint_no BIGINT,
    payload STRING""",
    time="ts",
    json_columns=["payload"],
)

TVL_VERSIONS = RawTable(
    TableSpec("tvl_versions", ["slug", "chain", "tvl_date", "run_id"]),
    """slug STRING, chain STRING, tvl_date DATE, tvl_usd DOUBLE, borrowed_usd DOUBLE, fetched_at TIMESTAMP,
    run_id BIGINT, source_id STRING""",
)

LEGACY_HISTORY = RawTable(
    TableSpec("legacy_history", ["series", "entity", "ts"]),
    """series STRING, entity STRING, ts TIMESTAMP, written_at TIMESTAMP, symbol STRING, loan_symbol STRING,
    asset_class STRING, aum DOUBLE, aum_source STRING, supplied_usd DOUBLE, borrowed_usd DOUBLE, collateral_usd DOUBLE,
    supply_apy DOUBLE, borrow_apy DOUBLE, utilization DOUBLE, ltv DOUBLE, liquidation_threshold DOUBLE,
    oracle_price DOUBLE, nav DOUBLE, rwa_aum DOUBLE, stablecoin_aum DOUBLE, holders INT, active_addresses INT,
    actions INT, issuers INT""",
    time="ts",
)

CLUSTER_VAULTS = RawTable(
    TableSpec("cluster_vaults", ["row_id"]),
    """row_id BIGINT, run_id BIGINT, source_id STRING, fetched_at TIMESTAMP, chain_id BIGINT, vault STRING,
    asset_address STRING, asset_symbol STRING, asset_decimals INT, total_assets DECIMAL(38, 0),
    total_borrows DECIMAL(38, 0), supply_usd DOUBLE, borrow_usd DOUBLE, utilization DOUBLE, supply_apy DOUBLE,
    borrow_apy DOUBLE, cluster_name STRING, curator STRING, vault_role STRING, discovered BOOLEAN,
    collaterals ARRAY<STRUCT<collateral_vault: STRING, borrow_ltv: DOUBLE, liquidation_ltv: DOUBLE,
                             debt_backed_usd: DOUBLE>>""",
)

ASSET_REGISTRY = RawTable(
    TableSpec("asset_registry", ["entry_id"], partition=None),
    """entry_id BIGINT, kind STRING, ticker STRING, asset_id STRING, asset_name STRING, asset_class STRING,
    issuer STRING, is_stablecoin BOOLEAN, aum_scope STRING, chain_id BIGINT, address STRING, decimals INT,
    evidence STRING""",
    time=None,
    is_registry=True,
)

RUN_EVENTS = RawTable(
    TableSpec("run_events", ["event_id"]),
    """event_id BIGINT, run_id BIGINT, job STRING, product STRING, source_id STRING, expected_hours DOUBLE,
    phase STRING, logged_at TIMESTAMP, outcome STRING, rows_written INT, error_text STRING, runner STRING""",
    time="logged_at",
)

RAW_TABLES = {
    table.spec.name: table
    for table in (
        API_RESPONSES,
        API_REQUESTS,
        MARKET_SNAPSHOTS,
        VAULT_SNAPSHOTS,
        POSITION_SNAPSHOTS,
        TOKEN_READINGS,
        POOL_SNAPSHOTS,
        LIQUIDATION_EVENTS,
        TVL_VERSIONS,
        LEGACY_HISTORY,
        CLUSTER_VAULTS,
        ASSET_REGISTRY,
        RUN_EVENTS,
    )
}

# Snapshot tables written by the loaders, subject to retention like the feeds. Their parsers define their schemas.
RESERVE_V3_SNAPSHOTS = TableSpec(
    "reserve_v3_snapshots", ["response_id", "market_no", "reserve_no"]
)
RESERVE_V4_SNAPSHOTS = TableSpec("reserve_v4_snapshots", ["response_id", "reserve_no"])
FUND_TOKEN_SNAPSHOTS = TableSpec(
    "fund_token_snapshots", ["response_id", "pool_no", "token_no"]
)
POSITION_SAMPLES = TableSpec("position_samples", ["fetched_at"])

LOADED_SNAPSHOTS = {
    spec.name: spec
    for spec in (
        RESERVE_V3_SNAPSHOTS,
        RESERVE_V4_SNAPSHOTS,
        FUND_TOKEN_SNAPSHOTS,
        POSITION_SAMPLES,
    )
}
