"""Marts for isolated lending markets, their positions, the vaults that supply them, and vault curators.

Snapshots come from the staging views.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    when,
    zeroifnull,
)

from lendlake.functions.ratios import capped_share_pct, sum_or_zero
from lendlake.operators.joins import broadcast_if_small, with_share_of_total
from lendlake.operators.latest import (
    daily_close,
    last_poll,
    latest_per_key,
    top_per_key,
)
from lendlake.operators.ordered import (
    apply_with_skew_isolation,
    has_hot_group,
    with_rank,
)
from lendlake.session import checkpoint_df

MARKET_KEY = ("chain_id", "market_id")
MARKET_DAY_KEY = ("day", *MARKET_KEY)
SIDE_KEY = (*MARKET_DAY_KEY, "side")
# Sorting is fastest when the leading key has high cardinality.
_SIDE_SORT_KEY = ("market_id", "day", "chain_id", "side")

TOP_SUPPLIERS = 5

# A loan is liquidated below a health factor of 1. These are the band boundaries; lower bounds are inclusive.
HEALTH_FACTOR_THRESHOLDS = (1.05, 1.25, 1.5, 2.0)
HEALTH_BANDS = (
    "hf_below_1_05_usd",
    "hf_1_05_to_1_25_usd",
    "hf_1_25_to_1_5_usd",
    "hf_1_5_to_2_usd",
    "hf_above_2_usd",
)
AT_RISK_THRESHOLD = HEALTH_FACTOR_THRESHOLDS[0]

IS_LOAN = "side = 'borrow' AND borrow_assets_usd > 0"
IS_DEPOSIT = "side = 'supply' AND supply_assets_usd > 0"


def market_daily(snapshots: DataFrame, evidence: Sequence[str] = ()) -> DataFrame:
    """Return the daily close of every market, listed or not, plus any staging columns named in `evidence`."""
    return daily_close(snapshots, MARKET_KEY).select(
        "day",
        "as_of",
        *MARKET_KEY,
        "listed",
        "collateral_symbol",
        "collateral_address",
        "loan_symbol",
        "loan_address",
        "lltv",
        "supply_assets_usd",
        "borrow_assets_usd",
        "collateral_assets_usd",
        "liquidity_assets_usd",
        "utilization",
        "supply_apy",
        "borrow_apy",
        "net_supply_apy",
        "fee_pct",
        "bad_debt_usd",
        *evidence,
    )


def vault_daily(snapshots: DataFrame) -> DataFrame:
    """Return the daily close of every vault of either version, listed or not."""
    return daily_close(snapshots, ["chain_id", "vault_address"]).select(
        "day",
        "as_of",
        "chain_id",
        "vault_address",
        "vault_version",
        "vault_name",
        "symbol",
        "listed",
        "asset_symbol",
        "total_assets_usd",
        "apy",
        "net_apy",
        "net_apy_excl_rewards",
        "fee_pct",
        "management_fee_pct",
        "idle_assets_usd",
        "share_price_usd",
        "curator",
        "curator_ids",
        "curator_names",
    )


def curator_daily(vaults: DataFrame) -> DataFrame:
    """Compute each curator's TVL share and estimated annual fee revenue from vaults listed at the daily close."""
    annual_fee_rate = "(zeroifnull(fee_pct) / 100 * zeroifnull(apy) + zeroifnull(management_fee_pct)) / 100"
    curators = (
        vaults.filter("listed")
        .groupBy("day", "curator")
        .agg(
            count("*").alias("vaults"),
            count_if(col("vault_version") == 2).alias("v2_vaults"),
            count_distinct("chain_id").alias("chains"),
            F.sum("total_assets_usd").alias("tvl_usd"),
            expr(f"sum(total_assets_usd * {annual_fee_rate})").alias(
                "est_annual_fee_revenue_usd"
            ),
        )
    )
    return with_share_of_total(
        curators, ["day"], "tvl_usd", "share_of_vault_tvl"
    ).select(
        "day",
        "curator",
        "vaults",
        "v2_vaults",
        "chains",
        "tvl_usd",
        "share_of_vault_tvl",
        "est_annual_fee_revenue_usd",
    )


def closing_positions(
    snapshots: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per side and wallet from each market's last poll of the day.

    Callers that then group by a subset of those keys can pass it as `group_keys` to save a shuffle, unless the keys
    are skewed.
    """
    latest_polls = _last_market_polls(snapshots)
    if group_keys and not has_hot_group(snapshots, group_keys):
        latest_polls = latest_polls.repartition(*group_keys)
    return _deduplicate_positions(latest_polls)


def position_daily(snapshots: DataFrame) -> DataFrame:
    """Return every closing position with its rank by shares and its percentage of its side of the market."""

    def rank_positions(df: DataFrame, is_skewed: bool) -> DataFrame:
        latest_polls = _last_market_polls(df)
        # When a market side fits in one task, deduplication and ranking share a single shuffle.
        holders = _deduplicate_positions(
            latest_polls if is_skewed else latest_polls.repartition(*SIDE_KEY)
        )
        return with_rank(
            holders, _SIDE_SORT_KEY, _order_by_shares_desc(), "holder_rank", is_skewed
        )

    ranked = apply_with_skew_isolation(
        snapshots, MARKET_DAY_KEY, rank_positions, within=["side", "fetched_at"]
    )
    amount = expr(
        "CASE side WHEN 'supply' THEN supply_assets_usd WHEN 'borrow' THEN borrow_assets_usd END"
    )
    total = expr("IF(side = 'supply', market_supply_usd, market_borrow_usd)")
    return ranked.select(
        "day",
        "as_of",
        *MARKET_KEY,
        "side",
        "holder_rank",
        "user_address",
        "supply_assets_usd",
        "borrow_assets_usd",
        "collateral_usd",
        "health_factor",
        "price_to_liquidation",
        capped_share_pct(amount, total).alias("share_of_market_pct"),
        "market_supply_usd",
        "market_borrow_usd",
    )


def market_health_daily(positions: DataFrame) -> DataFrame:
    """Compute collateral by health band, position coverage and supplier concentration per market and day.

    `positions` is either the position mart or the closing positions, which need no full ranking. A refreshed position
    mart retains holders from earlier polls, so only each market's last poll of the day is used.
    """
    is_loan = expr(IS_LOAN)
    is_deposit = expr(IS_DEPOSIT)
    health_factor = col("health_factor")
    in_band = [health_factor < HEALTH_FACTOR_THRESHOLDS[0]]
    in_band += [
        (health_factor >= low) & (health_factor < high)
        for low, high in pairwise(HEALTH_FACTOR_THRESHOLDS)
    ]
    in_band += [health_factor >= HEALTH_FACTOR_THRESHOLDS[-1]]
    poll_keys = [*MARKET_DAY_KEY, "as_of"]
    poll_metrics = positions.groupBy(*poll_keys).agg(
        F.max("market_supply_usd").alias("market_supply_usd"),
        F.max("market_borrow_usd").alias("market_borrow_usd"),
        count_if(is_loan).alias("borrowers_tracked"),
        sum_or_zero("borrow_assets_usd", is_loan).alias("borrow_tracked_usd"),
        sum_or_zero("collateral_usd", is_loan).alias("collateral_tracked_usd"),
        *[
            sum_or_zero("collateral_usd", is_loan & band).alias(name)
            for name, band in zip(HEALTH_BANDS, in_band)
        ],
        F.min(when(is_loan, health_factor)).alias("min_health_factor"),
        count_if(is_deposit).alias("suppliers_tracked"),
        sum_or_zero("supply_assets_usd", is_deposit).alias("supply_tracked_usd"),
    )
    order_by = (
        ["holder_rank", "user_address"]
        if "holder_rank" in positions.columns
        else _order_by_shares_desc()
    )
    top_suppliers = (
        top_per_key(positions.filter(is_deposit), poll_keys, order_by, TOP_SUPPLIERS)
        .groupBy(*poll_keys)
        .agg(F.sum("supply_assets_usd").alias("top_supply_usd"))
    )
    markets = latest_per_key(poll_metrics, MARKET_DAY_KEY, ["as_of"])
    return markets.join(top_suppliers, poll_keys, "left").select(
        "day",
        "as_of",
        *MARKET_KEY,
        "market_supply_usd",
        "market_borrow_usd",
        "borrowers_tracked",
        "borrow_tracked_usd",
        capped_share_pct("borrow_tracked_usd", "market_borrow_usd").alias(
            "borrow_coverage_pct"
        ),
        "collateral_tracked_usd",
        *HEALTH_BANDS,
        "min_health_factor",
        "suppliers_tracked",
        "supply_tracked_usd",
        capped_share_pct("supply_tracked_usd", "market_supply_usd").alias(
            "supply_coverage_pct"
        ),
        capped_share_pct(zeroifnull("top_supply_usd"), "market_supply_usd").alias(
            "top5_supply_share_pct"
        ),
    )


def _last_market_polls(snapshots: DataFrame) -> DataFrame:
    """Return all rows from each market's last poll of the day.

    For most markets this is the day's last poll overall. Only markets missing from that poll are joined, so positions
    are not shuffled as long as that set is small enough to broadcast.
    """
    valid_snapshots = snapshots.dropna(subset=list(MARKET_KEY))
    latest_by_market, latest_by_day = (
        valid_snapshots.groupBy(*keys).agg(F.max("fetched_at").alias("fetched_at"))
        for keys in (MARKET_DAY_KEY, ["day"])
    )
    missing_markets = checkpoint_df(
        latest_by_market.join(
            broadcast(latest_by_day), latest_by_day.columns, "left_anti"
        )
    )
    earlier_polls = valid_snapshots.join(
        broadcast_if_small(missing_markets), missing_markets.columns, "left_semi"
    )
    return last_poll(valid_snapshots).unionByName(
        earlier_polls.withColumn("as_of", col("fetched_at"))
    )


def _deduplicate_positions(positions: DataFrame) -> DataFrame:
    return latest_per_key(positions, [*_SIDE_SORT_KEY, "user_address"], ["snapshot_id"])


def _order_by_shares_desc() -> list[Column]:
    return [desc("shares"), col("user_address")]
