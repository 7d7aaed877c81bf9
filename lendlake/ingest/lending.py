"""Parse paginated API responses for isolated lending markets, the vaults that supply them and vault curators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    json_array_length,
    lit,
    zeroifnull,
)

from lendlake.functions.fields import (
    parse_base_units,
    alias_fields,
    parse_doubles,
    parse_epoch_seconds,
    parse_ints,
)
from lendlake.functions.times import utc_hour
from lendlake.operators.joins import union_all
from lendlake.operators.latest import latest_per_key
from lendlake.sources.responses import (
    PROVENANCE_COLUMNS,
    get_valid_responses,
    parse_json_objects,
    explode_json_array,
)

# Unlisted markets and vaults far outnumber the listed ones, so only the run in this UTC hour stores them.
FULL_SWEEP_HOUR = 0

CURATOR_RECENCY_ORDER = ("fetched_at", "response_id", "item_no")

_PAGE_ITEM_COLUMNS = ("response_id", "item_no", *PROVENANCE_COLUMNS, "chain_id")

MARKET_SCHEMA = """
    marketId STRING, lltv STRING, listed BOOLEAN, badDebt STRUCT<usd: STRING>,
    collateralAsset STRUCT<symbol: STRING, address: STRING>,
    loanAsset STRUCT<symbol: STRING, address: STRING, decimals: STRING>,
    state STRUCT<
        supplyAssetsUsd: STRING, borrowAssetsUsd: STRING, collateralAssetsUsd: STRING, liquidityAssetsUsd: STRING,
        utilization: STRING, supplyApy: STRING, borrowApy: STRING, netSupplyApy: STRING, fee: STRING, timestamp: STRING>
"""
_VAULT_BASE_SCHEMA = "address STRING, name STRING, symbol STRING, listed BOOLEAN, asset STRUCT<symbol: STRING, address: STRING>"
VAULT_CURATOR_SCHEMA = "id STRING, name STRING"
VAULT_V1_SCHEMA = f"""
    {_VAULT_BASE_SCHEMA},
    state STRUCT<
        totalAssetsUsd: STRING, apy: STRING, netApy: STRING, netApyExcludingRewards: STRING, fee: STRING,
        sharePriceUsd: STRING, timestamp: STRING, curator: STRING, curators: ARRAY<STRING>>
"""
VAULT_V2_SCHEMA = f"""
    {_VAULT_BASE_SCHEMA}, totalAssetsUsd STRING, apy STRING, netApy STRING, netApyExcludingRewards STRING, idleAssetsUsd STRING,
    sharePrice STRING, performanceFee STRING, managementFee STRING, curator STRUCT<address: STRING>,
    curators STRUCT<items: ARRAY<STRING>>
"""
CURATOR_SCHEMA = "id STRING, name STRING, verified BOOLEAN, addresses STRING, state STRUCT<aum: STRING>"


def parse_markets(responses: DataFrame, full_sweep: bool = False) -> DataFrame:
    """Return one row per market per page. `full_sweep` treats every run as the daily full sweep."""
    items_df = _extract_eligible_items(
        get_valid_responses(responses, "markets"),
        "data.markets.items",
        MARKET_SCHEMA,
        "marketId",
        full_sweep,
    )
    return items_df.select(
        *_PAGE_ITEM_COLUMNS,
        *alias_fields(
            market_id="item.marketId",
            listed="item.listed",
            collateral_symbol="item.collateralAsset.symbol",
            collateral_address="item.collateralAsset.address",
            loan_symbol="item.loanAsset.symbol",
            loan_address="item.loanAsset.address",
        ),
        *parse_ints(loan_decimals="item.loanAsset.decimals"),
        *parse_base_units(lltv="item.lltv"),
        *parse_doubles(
            supply_assets_usd="item.state.supplyAssetsUsd",
            borrow_assets_usd="item.state.borrowAssetsUsd",
            collateral_assets_usd="item.state.collateralAssetsUsd",
            liquidity_assets_usd="item.state.liquidityAssetsUsd",
            utilization="item.state.utilization",
            supply_apy="item.state.supplyApy",
            borrow_apy="item.state.borrowApy",
            net_supply_apy="item.state.netSupplyApy",
            fee="item.state.fee",
            bad_debt_usd="item.badDebt.usd",
        ),
        *parse_epoch_seconds(state_timestamp="item.state.timestamp"),
        col("payload").isNotNull().alias("has_payload"),
        "payload",
    )


def parse_vaults(responses: DataFrame, full_sweep: bool = False) -> DataFrame:
    """Return one row per vault per page for both API versions. Fields missing from a version are null."""
    items_df = _extract_eligible_items(
        get_valid_responses(responses, "vaults_v1"),
        "data.vaults.items",
        VAULT_V1_SCHEMA,
        "address",
        full_sweep,
    )
    v1_df = items_df.select(
        *_vault_metadata_columns(version=1),
        *parse_doubles(
            total_assets_usd="item.state.totalAssetsUsd",
            apy="item.state.apy",
            net_apy="item.state.netApy",
            net_apy_excl_rewards="item.state.netApyExcludingRewards",
            fee="item.state.fee",
            share_price_usd="item.state.sharePriceUsd",
        ),
        *_vault_curator_columns("item.state.curator", "item.state.curators"),
        *parse_epoch_seconds(state_timestamp="item.state.timestamp"),
    )
    items_df = _extract_eligible_items(
        get_valid_responses(responses, "vaults_v2"),
        "data.vaultV2s.items",
        VAULT_V2_SCHEMA,
        "address",
        full_sweep,
    )
    v2_df = items_df.select(
        *_vault_metadata_columns(version=2),
        *parse_doubles(
            total_assets_usd="item.totalAssetsUsd",
            apy="item.apy",
            net_apy="item.netApy",
            net_apy_excl_rewards="item.netApyExcludingRewards",
            fee="item.performanceFee",
            share_price_usd="item.sharePrice",
            management_fee="item.managementFee",
            idle_assets_usd="item.idleAssetsUsd",
        ),
        *_vault_curator_columns("item.curator.address", "item.curators.items"),
    )
    return union_all([v2_df, v1_df])


def parse_curators(responses: DataFrame) -> DataFrame:
    """Return the latest record for each curator."""
    curators_df = (
        explode_json_array(
            get_valid_responses(responses, "curators"),
            "data.curators.items",
            CURATOR_SCHEMA,
        )
        .filter("item.id IS NOT NULL")
        .select(
            *alias_fields(curator_id="item.id", curator_name="item.name"),
            "item.verified",
            "item.addresses",
            zeroifnull(json_array_length("item.addresses")).alias("address_count"),
            *parse_doubles(aum="item.state.aum"),
            "fetched_at",
            "run_id",
            "response_id",
            "item_no",
        )
    )
    return latest_per_key(curators_df, ["curator_id"], CURATOR_RECENCY_ORDER)


def _extract_eligible_items(
    pages_df: DataFrame, path: str, schema: str, key: str, full_sweep: bool
) -> DataFrame:
    """Extract items with a non-null key. Only a full sweep includes unlisted items and the `payload` of listed ones."""
    is_full_sweep = lit(full_sweep) | (utc_hour("fetched_at") == FULL_SWEEP_HOUR)
    items_df = explode_json_array(
        pages_df.withColumn("sweep", is_full_sweep),
        path,
        schema,
        keep_json=col("sweep"),
    )
    eligible_df = items_df.filter(f"item.{key} IS NOT NULL AND (sweep OR item.listed)")
    return eligible_df.selectExpr("*", "IF(item.listed, item_json, NULL) AS payload")


def _vault_metadata_columns(version: int) -> list[Column | str]:
    return [
        *_PAGE_ITEM_COLUMNS,
        lit(version).cast("smallint").alias("vault_version"),
        *alias_fields(
            vault_address="item.address",
            vault_name="item.name",
            symbol="item.symbol",
            listed="item.listed",
            asset_symbol="item.asset.symbol",
            asset_address="item.asset.address",
        ),
        "payload",
    ]


def _vault_curator_columns(address_col: str, curators_col: str) -> list[Column]:
    curators = parse_json_objects(coalesce(curators_col, array()), VAULT_CURATOR_SCHEMA)
    return [
        *alias_fields(curator_address=address_col),
        curators["id"].alias("curator_ids"),
        curators["name"].alias("curator_names"),
    ]
