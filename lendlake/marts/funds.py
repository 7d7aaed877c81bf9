"""Tokenized funds: token supply and value, pools, investor flows, and the protocol's TVL."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from lendlake.functions.ratios import relative_change
from lendlake.functions.times import start_of_day, utc_day
from lendlake.functions.units import from_fixed_point, from_base_units
from lendlake.ingest.funds import DEPOSIT_TYPES
from lendlake.marts import staging
from lendlake.marts.tvl import protocol_tvl_daily
from lendlake.operators.joins import join_dimension
from lendlake.operators.latest import latest_per_key
from lendlake.settings import DEFAULTS

# Defaults used when the decimals of a token or a pool's currency are unknown.
TOKEN_DECIMALS = 18
CURRENCY_DECIMALS = 6


def fund_token_daily(
    readings: DataFrame, descriptors: DataFrame | None = None, since: date | None = None
) -> DataFrame:
    """Return each token's daily closing supply, price and TVL from our snapshots, falling back to API history."""
    filtered_readings = (
        readings.filter(col("ts") >= start_of_day(since)) if since else readings
    )
    dated_readings = filtered_readings.filter(
        "kind IN ('snapshot', 'api_history')"
    ).withColumns({"day": utc_day("ts"), "is_snapshot": col("kind") == "snapshot"})
    # Deduplicate to daily closes first so that only those rows are joined with the descriptors.
    daily_closes = latest_per_key(
        dated_readings, ["day", "token_id"], ["is_snapshot", "ts", "reading_id"]
    )
    return staging.fund_tokens(
        daily_closes, readings if descriptors is None else descriptors
    ).selectExpr(
        "day",
        "token_id",
        "pool_id",
        "symbol",
        "ts AS as_of",
        "supply",
        "price_usd",
        "tvl_usd",
        "kind AS basis",
    )


def fund_pool_daily(tokens: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each pool's daily token count and TVL, labeled with its latest name."""
    pools = tokens.groupBy("day", "pool_id").agg(
        count("*").alias("tokens"),
        F.sum("tvl_usd").alias("tvl_usd"),
        F.max("as_of").alias("as_of"),
    )
    pool_names = staging.latest_snapshots(readings, "pool_id", "pool_name")
    return pools.join(pool_names, "pool_id", "left").select(
        "day", "pool_id", "pool_name", "tokens", "tvl_usd", "as_of"
    )


def value_transactions(transactions: DataFrame, readings: DataFrame) -> DataFrame:
    """Enrich each investor transaction with its direction, decimal-adjusted amounts and USD value."""
    tokens = staging.latest_snapshots(readings, "token_id", "symbol", "decimals")
    pools = staging.latest_snapshots(readings, "pool_id", "pool_decimals")
    token_amount = from_base_units(
        "token_amount", coalesce("decimals", lit(TOKEN_DECIMALS))
    )
    currency_amount = from_base_units(
        "currency_amount", coalesce("pool_decimals", lit(CURRENCY_DECIMALS))
    )
    price = from_fixed_point("token_price")
    return join_dimension(
        join_dimension(transactions, tokens, ["token_id"]), pools, ["pool_id"]
    ).select(
        "event_key",
        "tx_type",
        "account",
        "pool_id",
        "token_id",
        "symbol",
        "created_at",
        "day",
        when(col("tx_type").isin(*DEPOSIT_TYPES), "deposit")
        .otherwise("redemption")
        .alias("direction"),
        token_amount.alias("token_amount"),
        currency_amount.alias("currency_amount"),
        price.alias("price_usd"),
        (token_amount * price).alias("value_usd"),
    )


def sum_flows(transactions: DataFrame) -> DataFrame:
    """Count transactions and sum deposit and redemption values (base units * price) per day, token and pool."""
    value = col("token_amount").cast("double") * from_fixed_point("token_price")
    is_deposit = col("tx_type").isin(*DEPOSIT_TYPES).eqNullSafe(True)
    return transactions.groupBy("day", "token_id", "pool_id").agg(
        F.sum(when(is_deposit, value)).alias("deposits"),
        F.sum(when(~is_deposit, value)).alias("redemptions"),
        count("*").alias("transactions"),
    )


def fund_flows_daily(flow_sums: DataFrame, readings: DataFrame) -> DataFrame:
    """Return deposits, redemptions and net flow per day and token. A side with no valued transactions is null."""
    tokens = staging.latest_snapshots(readings, "token_id", "symbol", "decimals")
    decimals = coalesce("decimals", lit(TOKEN_DECIMALS))
    usd_cols = [
        from_base_units(side, decimals).alias(f"{side}_usd")
        for side in ("deposits", "redemptions")
    ]
    enriched_sums = join_dimension(flow_sums, tokens, ["token_id"])
    flows = enriched_sums.select(
        "day", "token_id", "symbol", "pool_id", *usd_cols, "transactions"
    )
    return flows.selectExpr(
        "* EXCEPT (transactions)",
        "zeroifnull(deposits_usd) - zeroifnull(redemptions_usd) AS net_flow_usd",
        "transactions",
    )


def fund_protocol_tvl_daily(
    tokens: DataFrame, newest_tvl: DataFrame, slug: str = DEFAULTS.fund_slug
) -> DataFrame:
    """Compare our own TVL with third-party TVL summed across chains, for every day present in either source."""
    own_tvl = tokens.groupBy("day").agg(
        F.sum("tvl_usd").alias("own_tvl_usd"), F.max("as_of").alias("as_of")
    )
    remote_tvl = (
        protocol_tvl_daily(newest_tvl, [slug])
        .groupBy("day")
        .agg(F.sum("tvl_net_usd").alias("remote_tvl_usd"))
    )
    divergence = relative_change("own_tvl_usd", "remote_tvl_usd").alias("divergence")
    return own_tvl.join(remote_tvl, "day", "full").select(
        "day", "own_tvl_usd", "remote_tvl_usd", divergence, "as_of"
    )
