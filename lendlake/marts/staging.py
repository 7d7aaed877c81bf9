"""Staging views: raw rows at their source grain, with standardized units and lowercase addresses.

Columns keep their names unless their meaning changes. Spark prunes columns that are unused downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, get, lit, lower, max_by, struct

from lendlake.functions.ratios import ratio
from lendlake.functions.times import utc_day
from lendlake.functions.units import (
    from_fixed_point,
    normalize_to_percent,
    to_percent,
    from_base_units,
)
from lendlake.operators.joins import join_dimension, union_all
from lendlake.operators.latest import latest_per_key
from lendlake.operators.versions import VERSION_ORDER

NO_CURATOR = "UNATTRIBUTED"

# Symbol prefixes of peg, savings and retired pools, which the adapters report like lending pools.
NON_LENDING_PREFIXES = (
    "PSM-",
    "V1-",
    "V1PSM-",
    "BKT-PSM-",
    "BKT-SAVE-",
    "BKT-SCOIN-",
    "BKT-AF-",
    "BKT-KRIYA-",
    "SAVING-",
)


def markets(snapshots: DataFrame) -> DataFrame:
    """Return market snapshots with rates in percent and the liquidation loan-to-value (LTV) as a fraction.

    A double cannot distinguish a limit just above 1 from 1, so `lltv_units` keeps the exact value.
    """
    return snapshots.withColumns(
        {
            **_lowercase_columns("collateral_address", "loan_address"),
            **_percent_columns(
                "utilization", "supply_apy", "borrow_apy", "net_supply_apy", "fee"
            ),
            "lltv_units": col("lltv"),
            "lltv": from_fixed_point("lltv"),
        }
    ).withColumnRenamed("fee", "fee_pct")


def vaults(snapshots: DataFrame) -> DataFrame:
    """Return vault snapshots with rates in percent. A vault's first curator is treated as its manager."""
    return snapshots.withColumns(
        {
            **_lowercase_columns("vault_address", "asset_address", "curator_address"),
            **_percent_columns(
                "apy", "net_apy", "net_apy_excl_rewards", "fee", "management_fee"
            ),
            "vault_version": col("vault_version").cast("int"),
            "curator": coalesce(get("curator_names", 0), lit(NO_CURATOR)),
        }
    ).withColumnsRenamed({"fee": "fee_pct", "management_fee": "management_fee_pct"})


def positions(snapshots: DataFrame) -> DataFrame:
    """Return position snapshots with `shares` set to the supply or borrow shares, depending on `side`."""
    shares = expr("IF(side = 'supply', supply_shares, borrow_shares)")
    return snapshots.withColumns(
        {**_lowercase_columns("user_address"), "shares": shares}
    )


def reserves(version_3: DataFrame, version_4: DataFrame) -> DataFrame:
    """Union the v3 and v4 reserve snapshots that have an asset and market address, with rates in percent."""
    return (
        union_all([version_3, version_4])
        .filter("underlying_address <> '' AND market_address IS NOT NULL")
        .withColumnRenamed("market_address", "market_key")
        .withColumns(
            _percent_columns(
                "supply_apy", "borrow_apy", "liquidation_threshold", "utilization"
            )
        )
    )


def pools(snapshots: DataFrame) -> DataFrame:
    """Normalize pool snapshot units across adapters and flag non-lending pools."""
    non_lending_predicate = " OR ".join(
        f"startswith(symbol, '{prefix}')" for prefix in NON_LENDING_PREFIXES
    )
    return snapshots.withColumns(
        {
            **_lowercase_columns("protocol"),
            "utilization": coalesce(
                "utilization",
                ratio(to_percent("total_borrows_usd"), "total_supply_usd"),
            ),
            "ltv": normalize_to_percent("ltv"),
            "liquidation_threshold": normalize_to_percent("liquidation_threshold"),
            "is_lending_pool": expr(f"({non_lending_predicate}) IS NOT TRUE"),
        }
    )


def fund_tokens(readings: DataFrame, descriptors: DataFrame | None = None) -> DataFrame:
    """Return fund token readings with their supply, price, TVL and event date (`day`).

    History rows have no descriptors, so they are enriched from the token's latest snapshot in `descriptors` (default:
    `readings`). Rows without a matching snapshot are dropped.
    """
    descriptor_cols = ["pool_id", "symbol", "decimals"]
    latest = latest_snapshots(
        readings if descriptors is None else descriptors, "token_id", *descriptor_cols
    )
    supply = from_base_units("total_issuance", "decimals")
    price = from_fixed_point("token_price")
    return (
        join_dimension(
            readings,
            latest.select("token_id", struct(*descriptor_cols).alias("newest")),
            ["token_id"],
            "inner",
        )
        .filter("kind IN ('snapshot', 'api_history')")
        .withColumns(
            {
                name: expr(f"IF(kind = 'snapshot', {name}, newest.{name})")
                for name in descriptor_cols
            }
        )
        .withColumns(
            {
                "day": utc_day("ts"),
                "supply": supply,
                "price_usd": price,
                "tvl_usd": supply * price,
            }
        )
        .drop("newest")
    )


def latest_snapshots(readings: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return `columns` from the latest reading of kind `snapshot` for each fund token or pool."""
    latest = max_by(struct(*columns), struct("ts", "reading_id")).alias("newest")
    return (
        readings.filter("kind = 'snapshot'")
        .groupBy(key)
        .agg(latest)
        .select(key, "newest.*")
    )


def cluster_vaults(polled: DataFrame) -> DataFrame:
    """Return polled cluster vaults. Rates stay in source units: utilization as a fraction, yields in percent."""
    return polled.withColumns(_lowercase_columns("vault", "asset_address"))


def collateral_terms(vault_rows: DataFrame) -> DataFrame:
    """Explode each cluster vault row into one row per accepted collateral, with a 1-based `item_no`."""
    return (
        vault_rows.selectExpr(
            "* EXCEPT (collaterals)", "posexplode(collaterals) AS (index, terms)"
        )
        .selectExpr("* EXCEPT (index, terms)", "index + 1 AS item_no", "terms.*")
        .filter("collateral_vault IS NOT NULL")
        .withColumns(_lowercase_columns("collateral_vault"))
    )


def newest_tvl(versions: DataFrame) -> DataFrame:
    """Return the latest version of each third-party TVL record, even if its amounts are null.

    Net TVL is supply minus debt, and gross TVL adds the debt back.
    """
    return latest_per_key(
        versions, ["slug", "chain", "tvl_date"], VERSION_ORDER
    ).selectExpr(
        "slug",
        "chain",
        "tvl_date AS day",
        "tvl_usd AS tvl_net_usd",
        "tvl_usd + zeroifnull(borrowed_usd) AS tvl_gross_usd",
        "borrowed_usd",
        "fetched_at AS as_of",
    )


def _lowercase_columns(*names: str) -> dict[str, Column]:
    return {name: lower(name) for name in names}


def _percent_columns(*names: str) -> dict[str, Column]:
    return {name: to_percent(name) for name in names}
