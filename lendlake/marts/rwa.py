"""Marts for tokenized real-world assets (RWA): assets under management (AUM) and use as collateral."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    lower,
    nullifzero,
    rank,
    sort_array,
)

from lendlake.functions.ratios import relative_change
from lendlake.operators.joins import (
    join_dimension,
    deduplicate_by_source_priority,
    apply_corrections,
    union_all,
)
from lendlake.operators.latest import (
    daily_close,
    distinct_days,
    first_per_key,
    last_poll,
    latest_per_key,
)
from lendlake.session import checkpoint_df
from lendlake.settings import DEFAULTS
from lendlake.sources.seeds import deduplicate_entries

# The legacy market series covered a single chain and did not record its id.
LEGACY_CHAIN_ID = 1
LEGACY_ORIGIN = "legacy_worker"
PLATFORM_ORIGIN = "platform"

_RECENCY_COLUMNS = ["ts", "entity"]


def legacy_closes(history: DataFrame) -> DataFrame:
    """Return the daily close of every entity in every legacy series."""
    return daily_close(history, ["series", "entity"], ["ts"])


def registered_assets(registry: DataFrame) -> DataFrame:
    """Deduplicate the asset registry, keeping the oldest entry per asset id and per ticker."""
    assets = deduplicate_entries(
        registry.dropna(subset=["asset_id", "ticker"]), "asset", ["asset_id"]
    )
    return first_per_key(assets, ["ticker"], ["entry_id"])


def asset_aum_readings(history: DataFrame, registry: DataFrame) -> DataFrame:
    """Return every legacy AUM reading, with the ticker, name and issuer for registered assets."""
    readings = history.filter("series = 'aum'").selectExpr("*", "entity AS asset_id")
    return readings.join(registered_assets(registry), "asset_id", "left").selectExpr(
        "ts",
        "day",
        "asset_id",
        "ticker",
        "asset_name",
        "issuer",
        "aum AS aum_usd",
        "aum_source",
    )


def rwa_reserve_daily(history: DataFrame, emodes: DataFrame) -> DataFrame:
    """Return the daily close of each permissioned-pool reserve, with its best efficiency-mode terms that day.

    The terms come from the highest-LTV category that accepts the reserve as collateral in the day's last e-mode run.
    """
    readings = history.filter("series = 'reserve'").withColumn(
        "reserve", lower("entity")
    )
    members = last_poll(emodes).withColumn("reserve", lower("reserve"))
    category_keys = ["day", "pool", "category"]
    # The collected list is bounded: a category has at most one member per bit of its bitmap.
    borrowable = (
        members.filter("reserve_role = 'borrowable'")
        .groupBy(*category_keys)
        .agg(
            array_join(sort_array(collect_list("symbol")), ", ").alias(
                "emode_borrowable"
            )
        )
    )
    collateral_members = members.filter("reserve_role = 'collateral'")
    best_categories = first_per_key(
        collateral_members, ["day", "reserve"], [desc("ltv_pct"), "category", "pool"]
    )
    terms = best_categories.join(borrowable, category_keys, "left").selectExpr(
        "day",
        "reserve",
        "category AS emode_category",
        "label AS emode_label",
        "ltv_pct AS emode_ltv",
        "liquidation_threshold_pct AS emode_liquidation_threshold",
        "liquidation_bonus_pct AS emode_liquidation_bonus",
        "emode_borrowable",
    )
    closes = daily_close(readings, ["reserve"], _RECENCY_COLUMNS).select(
        "day",
        "as_of",
        "reserve",
        "symbol",
        "supplied_usd",
        "borrowed_usd",
        "supply_apy",
        "borrow_apy",
        "utilization",
        "ltv",
        "liquidation_threshold",
        "oracle_price",
        "nav",
    )
    return closes.join(terms, ["day", "reserve"], "left").select(
        *closes.columns, *terms.columns[2:]
    )


def supply_asof_daily(history: DataFrame, token_supply: DataFrame) -> DataFrame:
    """Return each ticker's supply across chains from the latest complete run as of each day with an AUM reading."""
    # Spark also applies this rank limit before the shuffle, so a day's earlier runs are dropped in the scan stage.
    run_rank = rank().over(Window.partitionBy("day").orderBy(desc("fetched_at")))
    closing_runs = token_supply.withColumn("place", run_rank).filter("place = 1")
    daily_supply = checkpoint_df(
        closing_runs.groupBy("day", col("fetched_at").alias("as_of"), "ticker").agg(
            F.sum("total_supply").alias("supply"), count("*").alias("chains")
        )
    )
    # Forward-fill only the run timestamp over the calendar, which has one row per day regardless of table size.
    days = union_all(
        [
            daily_supply.select("day", "as_of"),
            history.filter("series = 'aum'").selectExpr("day", "1 AS wanted"),
        ]
    )
    filled_as_of = F.max(F.max("as_of")).over(Window.orderBy("day")).alias("as_of")
    calendar = (
        days.groupBy("day")
        .agg(filled_as_of, F.max("wanted").alias("wanted"))
        .filter("wanted = 1")
    )
    return (
        daily_supply.drop("day")
        .join(broadcast(calendar), "as_of")
        .select("day", "ticker", "supply", "chains", "as_of")
    )


def rwa_asset_aum_daily(
    history: DataFrame,
    registry: DataFrame,
    supply: DataFrame,
    fund_tokens: DataFrame,
    fund_tickers: Sequence[str] = DEFAULTS.fund_valued_tickers,
) -> DataFrame:
    """Compute each asset's daily AUM from the highest-priority source available.

    In priority order: supply across all chains times the day's net asset value (NAV); the fund protocol's TVL, for
    `fund_tickers` only; then the legacy value, which covers only the home chain unless the issuer reported it.
    """
    assets = registered_assets(registry)
    nav_readings = history.filter("series = 'reserve' AND nav > 0").withColumnRenamed(
        "symbol", "ticker"
    )
    navs = latest_per_key(nav_readings, ["day", "ticker"], _RECENCY_COLUMNS).select(
        "day", "ticker", "nav"
    )
    supply_aum = supply.join(navs, ["day", "ticker"]).selectExpr(
        "day",
        "ticker",
        "as_of",
        "supply * nav AS aum_usd",
        "'chain_rpc_x_nav' AS aum_source",
        "chains",
    )
    fund_aum = fund_tokens.filter(col("symbol").isin(*fund_tickers)).selectExpr(
        "day",
        "symbol AS ticker",
        "as_of",
        "tvl_usd AS aum_usd",
        "'fund_api' AS aum_source",
        "token_id",
    )
    asset_ids = assets.selectExpr("ticker", "asset_id", "true AS all_chains")
    overrides = [
        source.join(asset_ids, "ticker").drop("ticker")
        for source in (supply_aum, fund_aum)
    ]
    legacy_aum = history.filter("series = 'aum'").selectExpr(
        "day", "entity AS asset_id", "ts AS as_of", "aum AS aum_usd", "aum_source"
    )

    preferred_aum = deduplicate_by_source_priority(
        [*overrides, legacy_aum], ["day", "asset_id"], ["token_id", desc("as_of")]
    )
    return preferred_aum.join(assets, "asset_id", "left").selectExpr(
        "day",
        "as_of",
        "asset_id",
        "ticker",
        "asset_name",
        "issuer",
        "aum_usd",
        "aum_source",
        "asset_class",
        "is_stablecoin",
        """CASE WHEN all_chains THEN 'all_chains' WHEN aum_scope = 'issuer_api' THEN aum_scope ELSE 'home_chain'
        END AS aum_scope""",
        "chains",
    )


def platform_rwa_markets(
    markets: DataFrame, registry: DataFrame, cutover: date = DEFAULTS.market_cutover
) -> DataFrame:
    """Return market closes with registered RWA collateral on or after the cutover, with rates as fractions.

    Anyone can open an unlisted market with a broken price feed, so unlisted markets with more debt than collateral
    are excluded.
    """
    collateral = deduplicate_entries(registry, "market_collateral").selectExpr(
        "chain_id", "address AS collateral_address", "asset_class", "issuer"
    )
    return (
        markets.filter(col("day") >= cutover)
        .filter(
            "listed OR zeroifnull(borrow_assets_usd) <= zeroifnull(collateral_assets_usd)"
        )
        .join(collateral, ["chain_id", "collateral_address"])
        .selectExpr(
            "day",
            "as_of",
            "chain_id",
            "market_id",
            "listed",
            "collateral_symbol",
            "collateral_address",
            "loan_symbol",
            "asset_class",
            "issuer",
            "lltv",
            "collateral_assets_usd AS collateral_usd",
            "borrow_assets_usd AS borrow_usd",
            "supply_assets_usd AS supply_usd",
            "utilization / 100 AS utilization",
            "borrow_apy / 100 AS borrow_apy",
            f"'{PLATFORM_ORIGIN}' AS origin",
        )
    )


def legacy_rwa_markets(history: DataFrame) -> DataFrame:
    """Map the daily closes of the legacy market series to the RWA market mart columns they can populate."""
    return legacy_closes(history.filter("series = 'market'")).selectExpr(
        "day",
        "as_of",
        f"{LEGACY_CHAIN_ID}L AS chain_id",
        "entity AS market_id",
        "true AS listed",
        "symbol AS collateral_symbol",
        "loan_symbol",
        "asset_class",
        "ltv AS lltv",
        "collateral_usd",
        "borrowed_usd AS borrow_usd",
        "utilization",
        "borrow_apy",
        f"'{LEGACY_ORIGIN}' AS origin",
    )


def rwa_market_daily(
    history: DataFrame,
    markets: DataFrame,
    registry: DataFrame,
    cutover: date = DEFAULTS.market_cutover,
) -> DataFrame:
    """Markets with RWA collateral: the legacy series before the cutover, our own from then on.

    The legacy series also fills any later day on which we have no market data at all.
    """
    covered_days = distinct_days(markets.filter(col("day") >= cutover))
    legacy = legacy_rwa_markets(history).join(covered_days, "day", "left_anti")
    return union_all([platform_rwa_markets(markets, registry, cutover), legacy])


def repair_market_cutover(
    stored: DataFrame, cutover: date = DEFAULTS.market_cutover
) -> DataFrame:
    """Bring rows stored before the cutover in line: give them their chain, and drop those that our own supersede.

    Rows without an origin date from before that column, and so are legacy rows.
    """
    platform_rows = stored.filter(
        (col("day") >= cutover) & (col("origin") == PLATFORM_ORIGIN)
    )
    is_superseded = (col("day") == col("own_day")) & (
        coalesce("origin", lit(LEGACY_ORIGIN)) == LEGACY_ORIGIN
    )
    retained_rows = stored.join(
        distinct_days(platform_rows).toDF("own_day"), is_superseded, "left_anti"
    )
    return retained_rows.fillna({"chain_id": LEGACY_CHAIN_ID})


def reconcile_legacy_markets(history: DataFrame, markets: DataFrame) -> DataFrame:
    """Compare legacy and platform daily closes for every market that appears in the legacy series.

    The legacy series has no chain id, so when platform closes share a market id, the lowest chain id is used.
    """
    keys = ["day", "market_id"]
    legacy = legacy_rwa_markets(history).selectExpr(
        *keys,
        "as_of AS legacy_as_of",
        "borrow_usd AS legacy_borrow_usd",
        "collateral_usd AS legacy_collateral_usd",
    )
    legacy_ids = (
        history.filter("series = 'market'").selectExpr("entity AS market_id").distinct()
    )
    platform = first_per_key(
        join_dimension(markets, legacy_ids, ["market_id"], "left_semi"),
        keys,
        ["chain_id"],
    ).selectExpr(
        *keys,
        "chain_id",
        "as_of AS platform_as_of",
        "borrow_assets_usd AS platform_borrow_usd",
        "collateral_assets_usd AS platform_collateral_usd",
    )
    presence_expr = "IF(platform_as_of IS NULL, 'legacy_only', IF(legacy_as_of IS NULL, 'platform_only', 'both'))"
    divergences = [
        relative_change(f"platform_{metric}_usd", f"legacy_{metric}_usd").alias(
            f"{metric}_divergence"
        )
        for metric in ("borrow", "collateral")
    ]
    joined = legacy.join(platform, keys, "full").withColumn(
        "presence", expr(presence_expr)
    )
    return joined.select(
        *keys,
        "presence",
        "chain_id",
        *legacy.columns[2:],
        *platform.columns[3:],
        *divergences,
    )


def rwa_totals_daily(history: DataFrame, assets: DataFrame) -> DataFrame:
    """Return the daily summary totals, restated from the per-asset mart."""
    closes = daily_close(
        history.filter("series = 'totals'"), [], _RECENCY_COLUMNS
    ).selectExpr(
        "day",
        "as_of",
        "rwa_aum AS rwa_aum_usd",
        "stablecoin_aum AS stablecoin_aum_usd",
        "aum AS total_aum_usd",
        "supplied_usd",
        "holders",
        "active_addresses",
        "actions",
        "issuers",
        "CAST(NULL AS BIGINT) AS rwa_assets",
        "CAST(NULL AS BIGINT) AS rwa_issuers",
    )
    return restate_totals(closes, assets)


def restate_totals(totals: DataFrame, assets: DataFrame) -> DataFrame:
    """Recompute the RWA metrics from the per-asset mart for every day it covers. The grand total stays as reported.

    The source reports an unknown holder count as 0, which is converted to null.
    """
    daily_totals = (
        assets.filter("NOT is_stablecoin")
        .groupBy("day")
        .agg(
            F.sum("aum_usd").alias("rwa_aum_usd"),
            count("*").alias("rwa_assets"),
            count_distinct("issuer").alias("rwa_issuers"),
        )
    )
    return apply_corrections(totals, daily_totals, ["day"]).withColumn(
        "holders", nullifzero("holders")
    )
