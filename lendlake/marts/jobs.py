"""Standalone job for each model. Jobs read `data_dir`; marts are written to a new scratch lake and read back."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendlake.ingest.loaders import CLUSTER_COLLATERALS, CLUSTER_VAULTS
from lendlake.marts import lending
from lendlake.marts.build import build_mart, build_marts, read_model, store_mart
from lendlake.marts.catalog import MARTS
from lendlake.session import run_concurrently
from lendlake.settings import DEFAULTS, Settings
from lendlake.sources.lake import Lake


def market_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily close of every isolated lending market."""
    return _build_scratch_mart(spark, data_dir, "market_daily")


def vault_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily close of every managed vault, with its curator."""
    return _build_scratch_mart(spark, data_dir, "vault_daily")


def curator_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each curator's daily share of listed vault TVL and estimated annual fee revenue."""
    return _build_scratch_mart(spark, data_dir, "curator_daily")


def position_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank and market share of every position in each market's last poll of the day."""
    return _build_scratch_mart(spark, data_dir, "position_daily")


def market_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's daily health bands, coverage and supplier concentration."""
    lake = Lake.scratch(spark, data_dir)
    positions = lending.closing_positions(
        read_model(lake, "position_snapshots_normalized")
    )
    return store_mart(
        lake, MARTS["market_health_daily"], lending.market_health_daily(positions)
    )


def lending_tvl_share_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each tracked lending protocol's third-party TVL and TVL share per chain and day."""
    return _build_scratch_mart(spark, data_dir, "lending_tvl_share_daily", settings)


def reserve_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily close of every pooled-lending reserve directly from the saved responses."""
    return _build_scratch_mart(spark, data_dir, "reserve_daily")


def reserve_market_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pooled market's daily totals and weighted rates."""
    return _build_scratch_mart(spark, data_dir, "reserve_market_daily")


def reserve_protocol_tvl_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the pooled-lending protocol's third-party TVL per version, chain and day."""
    return _build_scratch_mart(spark, data_dir, "reserve_protocol_tvl_daily", settings)


def pool_snapshots_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pool snapshot's balances and risk parameters in normalized units."""
    return _read_view(spark, data_dir, "pool_snapshots_normalized").select(
        "snapshot_id",
        "fetched_at",
        "day",
        "protocol",
        "symbol",
        "total_supply_usd",
        "total_borrows_usd",
        "utilization",
        "ltv",
        "liquidation_threshold",
        "is_lending_pool",
    )


def pool_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pool dimension with the latest attributes of every pool ever seen."""
    return _build_scratch_mart(spark, data_dir, "pool_dimension")


def pool_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily close of every pool."""
    return _build_scratch_mart(spark, data_dir, "pool_daily")


def liquidation_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the liquidation fact table, with one row per event."""
    return _build_scratch_mart(spark, data_dir, "liquidation_facts")


def pool_protocol_tvl_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each pool protocol's daily TVL using its configured method."""
    return _build_scratch_mart(spark, data_dir, "pool_protocol_tvl_daily", settings)


def fund_token_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund token's daily supply, price and TVL."""
    return _build_scratch_mart(spark, data_dir, "fund_token_daily")


def fund_pool_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund pool's daily token count and TVL."""
    return _build_scratch_mart(spark, data_dir, "fund_pool_daily")


def investor_transactions_valued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every investor transaction with its direction and USD value."""
    return _read_view(spark, data_dir, "investor_transactions_valued")


def fund_flows_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily deposits, redemptions and net flow per fund token."""
    return _build_scratch_mart(spark, data_dir, "fund_flows_daily")


def fund_protocol_tvl_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the fund protocol's daily TVL and reconcile it with third-party TVL."""
    return _build_scratch_mart(spark, data_dir, "fund_protocol_tvl_daily", settings)


def cluster_vault_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cluster vaults from each day's last poll, with asset class and issuer."""
    return _build_scratch_mart(spark, data_dir, "cluster_vault_daily")


def cluster_pair_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily lending pairs that involve a real-world asset."""
    return _build_scratch_mart(spark, data_dir, "cluster_pair_daily")


def rwa_reserve_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily close of each permissioned-pool reserve, with its highest-LTV efficiency-mode terms."""
    return _build_scratch_mart(spark, data_dir, "rwa_reserve_daily")


def supply_asof_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's token supply across all chains, forward-filled to every reporting day."""
    return _read_view(spark, data_dir, "supply_asof_daily")


def rwa_asset_aum_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each tokenized asset's daily assets under management."""
    return _build_scratch_mart(spark, data_dir, "rwa_asset_aum_daily", settings)


def rwa_market_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the daily close of lending markets with real-world collateral, spanning the legacy series cutover."""
    return _build_scratch_mart(spark, data_dir, "rwa_market_daily", settings)


def rwa_totals_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the daily summary totals for tokenized assets, reconciled with the per-asset mart."""
    return _build_scratch_mart(spark, data_dir, "rwa_totals_daily", settings)


def market_snapshots_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every market snapshot in normalized units."""
    return _read_view(spark, data_dir, "market_snapshots_normalized").drop(
        "payload", "lltv_units"
    )


def vault_snapshots_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every vault snapshot in normalized units, with its curator."""
    return _read_view(spark, data_dir, "vault_snapshots_normalized").drop("payload")


def position_snapshots_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every position snapshot with a lowercased wallet address and the shares for its side."""
    return _read_view(spark, data_dir, "position_snapshots_normalized")


def reserve_snapshots_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keyed reserve snapshots for both versions in normalized units, directly from the saved responses."""
    return _read_view(spark, data_dir, "reserve_snapshots_normalized").drop("source_id")


def token_readings_valued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every snapshot and history point of a known fund token, with its supply, price and TVL."""
    return _read_view(spark, data_dir, "token_readings_valued").select(
        "reading_id",
        "kind",
        "ts",
        "day",
        "token_id",
        "pool_id",
        "symbol",
        "supply",
        "price_usd",
        "tvl_usd",
    )


def cluster_collateral_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms of each accepted collateral per cluster vault and poll."""
    return _read_view(spark, data_dir, "cluster_collateral_terms").selectExpr(
        "row_id",
        "item_no",
        "fetched_at",
        "day",
        "chain_id",
        "vault AS borrow_vault",
        "collateral_vault",
        "borrow_ltv",
        "liquidation_ltv",
        "debt_backed_usd",
    )


def asset_aum_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every legacy assets-under-management reading, with the asset's ticker and issuer."""
    return _read_view(spark, data_dir, "asset_aum_readings")


def newest_tvl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest third-party net and gross TVL per protocol, chain and day."""
    return _read_view(spark, data_dir, "newest_tvl")


def loaded_token_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fund token snapshots and history from the saved responses, in the fund marts' input schema."""
    return _read_view(spark, data_dir, "loaded_token_readings").drop(
        "reading_id", "day"
    )


def loaded_cluster_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build daily lending pairs that involve a real-world asset from saved responses instead of the cluster feed."""
    lake = Lake.scratch(spark, data_dir, settings).with_settings(
        loaded_feeds=["cluster_vaults"]
    )
    run_concurrently(
        spark,
        [partial(loader.run, lake) for loader in (CLUSTER_VAULTS, CLUSTER_COLLATERALS)],
    )
    return build_marts(lake, ["cluster_vault_daily", "cluster_pair_daily"])[
        "cluster_pair_daily"
    ].select(
        "day",
        "chain_id",
        "cluster_name",
        "borrow_vault",
        "borrow_class",
        "collateral_vault",
        "collateral_class",
        "collateral_issuer",
        "borrow_ltv",
        "liquidation_ltv",
        "debt_backed_usd",
    )


def _read_view(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_model(Lake.scratch(spark, data_dir), name)


def _build_scratch_mart(
    spark: SparkSession, data_dir: str, name: str, settings: Settings = DEFAULTS
) -> DataFrame:
    return build_mart(Lake.scratch(spark, data_dir, settings), MARTS[name])
