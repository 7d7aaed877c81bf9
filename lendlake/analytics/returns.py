"""Realized fund and vault returns. Window partitions have at most two rows per day, so the date range bounds them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    inline,
    lag,
    last,
    lit,
    struct,
    try_divide,
    unix_date,
    unix_micros,
    when,
    zeroifnull,
)

from lendlake.functions.ratios import sum_or_zero
from lendlake.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY
from lendlake.operators.joins import union_all

YIELD_WINDOWS = (7, 30)
DAYS_PER_YEAR = 365


def compute_fund_tvl_attribution(tokens: DataFrame, flows: DataFrame) -> DataFrame:
    """Decompose each token's TVL change since its previous valuation into issuance and price effects.

    Also report net investor flows over the same period and the residual issuance they do not explain.
    """
    close_struct = struct("day", "supply", "price_usd", "tvl_usd").alias("close")
    closes = tokens.dropna(subset=["supply", "price_usd"]).select(
        "token_id", "day", close_struct
    )
    daily_flows = (
        flows.dropna(subset=["token_id", "day"])
        .groupBy("token_id", "day")
        .agg(
            F.sum("net_flow_usd").alias("net_flow_usd"),
            F.sum("transactions").alias("transactions"),
        )
    )
    token_window = Window.partitionBy("token_id")
    periods = (
        union_all([closes, daily_flows])
        .withColumn("day", F.min("close.day").over(token_window.orderBy(desc("day"))))
        .groupBy("token_id", "day")
        .agg(
            F.max("close").alias("close"),
            *[sum_or_zero(name).alias(name) for name in daily_flows.columns[2:]],
        )
        .withColumn("previous", lag("close").over(token_window.orderBy("day")))
    )
    return periods.filter("previous IS NOT NULL").selectExpr(
        "token_id",
        "day",
        "previous.day AS previous_day",
        "close.tvl_usd",
        "previous.tvl_usd AS previous_tvl_usd",
        "(close.supply - previous.supply) * close.price_usd AS issuance_usd",
        "(close.price_usd - previous.price_usd) * previous.supply AS price_effect_usd",
        "net_flow_usd",
        "transactions",
        "issuance_usd - net_flow_usd AS unexplained_usd",
    )


def compute_vault_realized_yield(
    vaults: DataFrame, lookback_days: Sequence[int] = YIELD_WINDOWS
) -> DataFrame:
    """Compute each vault's annualized share price growth, in percent, and its mean reported APY.

    An N-day lookback starts at the vault's latest priced close at least N days earlier, with no limit on its age.
    """
    vault_keys = ["chain_id", "vault_address"]
    reported_apy = col("net_apy_excl_rewards")
    vault_window = Window.partitionBy(*vault_keys).orderBy(unix_date("day"))
    has_price = col("share_price_usd") > 0
    priced_close = when(has_price, struct("day", "as_of", "share_price_usd"))
    closes = vaults.withColumn(
        "start", last(priced_close, ignorenulls=True).over(vault_window)
    )

    # The mean reported APY covers the unpriced closes right after the start close, plus the days in the lookback.
    gap_window = Window.partitionBy(*vault_keys, "start.day").orderBy("day")
    unpriced_apy = when(priced_close.isNull(), reported_apy)
    gap_totals = [
        F.sum(unpriced_apy).over(gap_window).alias("rates"),
        count(unpriced_apy).over(gap_window).alias("days"),
    ]
    closes = closes.withColumn("state", struct("start", *gap_totals))

    def build_lookback_struct(days: int):
        boundary_state = last("state").over(
            vault_window.rangeBetween(Window.unboundedPreceding, -days)
        )
        trailing_window = vault_window.rangeBetween(1 - days, 0)
        return struct(
            lit(days).alias("window_days"),
            boundary_state["start"].alias("first"),
            (
                zeroifnull(boundary_state["rates"])
                + zeroifnull(F.sum(reported_apy).over(trailing_window))
            ).alias("rates"),
            (boundary_state["days"] + count(reported_apy).over(trailing_window)).alias(
                "reported_days"
            ),
        )

    periods = (
        closes.withColumn("spans", array(*map(build_lookback_struct, lookback_days)))
        .filter(has_price)
        .select("*", inline("spans"))
    )
    elapsed_days = (unix_micros("as_of") - unix_micros("first.as_of")) / (
        SECONDS_PER_DAY * MICROS_PER_SECOND
    )
    growth_factor = try_divide("share_price_usd", "first.share_price_usd")
    realized_apy = 100 * (
        F.pow(growth_factor, try_divide(lit(DAYS_PER_YEAR), elapsed_days)) - 1
    )
    return periods.filter("first IS NOT NULL").select(
        "day",
        *vault_keys,
        "window_days",
        col("first.day").alias("start_day"),
        "curator",
        "listed",
        when(F.abs(realized_apy) < float("inf"), realized_apy).alias("realized_apy"),
        try_divide("rates", "reported_days").alias("reported_apy"),
        "reported_days",
    )
