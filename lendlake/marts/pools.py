"""Marts for the lending pools of several protocols on one chain, and their liquidations."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    create_map,
    lit,
    lower,
    try_element_at,
)

from lendlake.functions.ratios import relative_change
from lendlake.operators.latest import daily_close, first_per_key, latest_per_key
from lendlake.operators.versions import VERSION_ORDER
from lendlake.settings import DEFAULTS

POOL_KEY = ("protocol", "symbol")


def pool_dimension(pools: DataFrame) -> DataFrame:
    """Return one row per pool, with the attributes from its latest staged snapshot."""
    latest_snapshots = latest_per_key(pools, POOL_KEY, ["fetched_at", "snapshot_id"])
    return latest_snapshots.selectExpr(
        *POOL_KEY,
        "coin_type",
        "decimals",
        "is_lending_pool",
        "fetched_at AS last_seen_at",
    )


def pool_daily(pools: DataFrame) -> DataFrame:
    """Return the daily close of every pool from staged snapshots."""
    return daily_close(pools, POOL_KEY).select(
        *POOL_KEY,
        "day",
        "is_lending_pool",
        "total_supply",
        "total_supply_usd",
        "total_borrows",
        "total_borrows_usd",
        "available_liquidity_usd",
        "supply_apy",
        "borrow_apy",
        "incentive_supply_apy",
        "incentive_borrow_apy",
        "utilization",
        "ltv",
        "liquidation_threshold",
        "price_usd",
        "as_of",
        "run_id",
    )


def deduplicate_liquidations(deliveries: DataFrame) -> DataFrame:
    """Keep the first delivery of each liquidation event. Feeds redeliver events, sometimes with different prices."""
    first_deliveries = first_per_key(
        deliveries, ["event_id"], ["fetched_at", "source_id"]
    )
    return first_deliveries.withColumn("protocol", lower("protocol"))


def liquidation_facts(deliveries: DataFrame) -> DataFrame:
    """Return one fact row per liquidation, dated by event time, with the liquidator's margin before gas.

    Deliveries of the same event may have different dates, so the input must include all of them.
    """
    return deduplicate_liquidations(deliveries).selectExpr(
        "event_id",
        "protocol",
        "tx_digest",
        "ts",
        "day",
        "liquidator",
        "borrower",
        "collateral_asset",
        "collateral_amount",
        "collateral_price",
        "collateral_usd",
        "debt_asset",
        "debt_amount",
        "debt_price",
        "debt_usd",
        "treasury_amount",
        "CAST(gas_used_mist AS DOUBLE) AS gas_used_mist",
        "gas_usd",
        "collateral_usd - debt_usd AS gross_margin_usd",
        "fetched_at AS as_of",
    )


def pool_remote_tvl(
    versions: DataFrame, chain_name: str = DEFAULTS.pool_chain
) -> DataFrame:
    """Return the latest third-party TVL per protocol (case-insensitive) and day on the pools' chain."""
    chain_versions = versions.filter(col("chain") == chain_name).withColumn(
        "protocol", lower("slug")
    )
    latest_versions = latest_per_key(
        chain_versions, ["protocol", "tvl_date"], [*VERSION_ORDER, "slug"]
    )
    return latest_versions.selectExpr(
        "protocol", "tvl_date AS day", "tvl_usd AS remote_tvl_usd", "fetched_at"
    )


def pool_protocol_tvl_daily(
    pools: DataFrame,
    remote: DataFrame,
    methods: Mapping[str, str] = DEFAULTS.pool_tvl_methods,
) -> DataFrame:
    """Compute each protocol's daily TVL by its method: `net` aggregates lending pools, `remote` uses third-party TVL.

    The divergence between the two is reported for either method.
    """
    keys = ["protocol", "day"]
    pool_totals = (
        pools.filter("is_lending_pool")
        .groupBy(*keys)
        .agg(
            F.sum("total_supply_usd").alias("gross"),
            F.sum("total_borrows_usd").alias("borrows"),
            F.max("as_of").alias("own_as_of"),
        )
        .withColumn("net", col("gross") - col("borrows"))
    )
    method_map = create_map(*map(lit, chain.from_iterable(methods.items())))
    return (
        pool_totals.join(remote, keys, "full")
        .withColumns(
            {
                "method": try_element_at(method_map, "protocol"),
                "divergence": relative_change("net", "remote_tvl_usd"),
            }
        )
        .selectExpr(
            *keys,
            "method",
            "CASE method WHEN 'net' THEN net WHEN 'remote' THEN remote_tvl_usd END AS tvl_net_usd",
            "IF(method = 'net', gross, NULL) AS tvl_gross_usd",
            "IF(method = 'net', borrows, NULL) AS borrows_usd",
            "remote_tvl_usd",
            "divergence",
            "coalesce(own_as_of, fetched_at) AS as_of",
        )
        .filter("tvl_net_usd IS NOT NULL")
    )


def pool_retention(tiered_snapshots: DataFrame) -> DataFrame:
    """Summarize each pool's first and last seen times and archival status from snapshots with storage tier flags."""
    return tiered_snapshots.groupBy(lower("protocol").alias("protocol"), "symbol").agg(
        F.min("fetched_at").alias("first_seen_at"),
        F.max("fetched_at").alias("last_seen_at"),
        count("*").alias("snapshots"),
        count_if("in_archive").alias("archived_snapshots"),
        (~bool_or("in_hot")).alias("cold_only"),
    )
