"""Daily marts for real-world asset (RWA) cluster vaults and the lending pairs between them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendlake.marts import staging
from lendlake.operators.joins import salted_join_dimension
from lendlake.operators.latest import first_per_key, last_poll
from lendlake.sources.seeds import deduplicate_entries


def cluster_vault_daily(polled_vaults: DataFrame, registry: DataFrame) -> DataFrame:
    """Return all rows from each day's last poll, enriched with asset class and issuer for registered RWAs."""
    assets = deduplicate_entries(registry, "vault_asset").selectExpr(
        "chain_id", "address AS asset_address", "asset_class", "issuer"
    )
    vaults = staging.cluster_vaults(last_poll(polled_vaults))
    return vaults.join(assets, ["chain_id", "asset_address"], "left").select(
        "row_id",
        "day",
        "as_of",
        "chain_id",
        "vault",
        "asset_address",
        "asset_symbol",
        "asset_class",
        "issuer",
        "cluster_name",
        "curator",
        "vault_role",
        "supply_usd",
        "borrow_usd",
        "utilization",
        "supply_apy",
        "borrow_apy",
    )


def cluster_pair_daily(vaults: DataFrame, polled_vaults: DataFrame) -> DataFrame:
    """Return the daily borrow/collateral vault pairs where at least one side is a real-world asset."""
    collateral_lists = polled_vaults.select("day", "row_id", "collaterals")
    collateral_terms = staging.collateral_terms(
        vaults.join(collateral_lists, ["day", "row_id"])
    )
    vault_dim = first_per_key(
        vaults, ["day", "chain_id", "vault"], ["row_id"]
    ).selectExpr(
        "day",
        "chain_id",
        "vault AS collateral_vault",
        "asset_symbol AS collateral_symbol",
        "asset_class AS collateral_class",
        "issuer AS collateral_issuer",
        "supply_usd AS collateral_vault_supply_usd",
    )
    return (
        salted_join_dimension(
            collateral_terms,
            vault_dim,
            ["day", "chain_id", "collateral_vault"],
            spread_by="row_id",
        )
        .filter("asset_class IS NOT NULL OR collateral_class IS NOT NULL")
        .selectExpr(
            "row_id",
            "item_no",
            "day",
            "as_of",
            "chain_id",
            "cluster_name",
            "curator",
            "vault AS borrow_vault",
            "asset_symbol AS borrow_symbol",
            "collateral_vault",
            "collateral_symbol",
            "collateral_class",
            "collateral_issuer",
            "asset_class AS borrow_class",
            "borrow_ltv",
            "liquidation_ltv",
            "zeroifnull(debt_backed_usd) AS debt_backed_usd",
            "collateral_vault_supply_usd",
        )
    )
