"""Comparison of supply and borrow rates across the four lending venue types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from lendlake.functions.ratios import weighted_mean
from lendlake.operators.joins import union_all


def compute_cross_venue_rates_daily(
    markets: DataFrame, pools: DataFrame, reserves: DataFrame, cluster_vaults: DataFrame
) -> DataFrame:
    """Aggregate the four daily marts into supply, debt and USD-weighted rates per day, loan asset and venue type."""
    venue_rates = union_all(
        [
            _normalize_venue_columns(
                markets.filter("listed"),
                "market",
                "loan_symbol",
                "supply_assets_usd",
                "borrow_assets_usd",
            ),
            _normalize_venue_columns(
                pools.filter("is_lending_pool"),
                "pool",
                "symbol",
                "total_supply_usd",
                "total_borrows_usd",
            ),
            _normalize_venue_columns(reserves, "reserve", "symbol"),
            _normalize_venue_columns(
                cluster_vaults.filter("vault_role = 'borrowable'"),
                "cluster",
                "asset_symbol",
            ),
        ]
    )
    return (
        venue_rates.filter("symbol IS NOT NULL")
        .groupBy("day", "symbol", "venue")
        .agg(
            count("*").alias("entries"),
            F.sum("supply").alias("supply_usd"),
            F.sum("debt").alias("borrow_usd"),
            weighted_mean("supply_apy", "supply").alias("supply_apy_weighted"),
            weighted_mean("borrow_apy", "debt").alias("borrow_apy_weighted"),
        )
    )


def _normalize_venue_columns(
    mart: DataFrame,
    venue: str,
    symbol_col: str,
    supply_col: str = "supply_usd",
    debt_col: str = "borrow_usd",
) -> DataFrame:
    select_exprs = (
        f"{symbol_col} AS symbol",
        f"'{venue}' AS venue",
        f"{supply_col} AS supply",
        f"{debt_col} AS debt",
    )
    return mart.selectExpr("day", *select_exprs, "supply_apy", "borrow_apy")
