"""Marts for pooled-lending reserves (versions 3 and 4) and their markets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from lendlake.functions.ratios import weighted_mean
from lendlake.operators.latest import daily_close

MARKET_KEY = ("version", "chain_id", "market_key")


def reserve_daily(snapshots: DataFrame) -> DataFrame:
    """Return the daily close of every reserve from staged snapshots."""
    recency_columns = ["fetched_at", "response_id", "market_no", "reserve_no"]
    return daily_close(
        snapshots, [*MARKET_KEY, "underlying_address"], recency_columns
    ).select(
        "day",
        "as_of",
        "version",
        "chain_id",
        "chain_name",
        "market_name",
        "market_key",
        "underlying_address",
        "symbol",
        "decimals",
        "price_usd",
        "supply_amount",
        "supply_usd",
        "supply_apy",
        "liquidation_threshold",
        "borrow_amount",
        "borrow_usd",
        "borrow_apy",
        "utilization",
    )


def reserve_market_daily(reserves: DataFrame, market_snapshots: DataFrame) -> DataFrame:
    """Compute each market's daily totals and USD-weighted rates, with the day's maximum source-reported size."""
    totals = reserves.groupBy("day", *MARKET_KEY, "chain_name", "market_name").agg(
        F.max("as_of").alias("as_of"),
        count("*").alias("reserves"),
        F.sum("supply_usd").alias("supply_usd"),
        F.sum("borrow_usd").alias("borrow_usd"),
        weighted_mean("supply_apy", "supply_usd").alias("supply_apy_weighted"),
        weighted_mean("borrow_apy", "borrow_usd").alias("borrow_apy_weighted"),
    )
    reported_sizes = (
        market_snapshots.withColumnRenamed("market_address", "market_key")
        .groupBy("day", *MARKET_KEY)
        .agg(F.max("total_market_size_usd").alias("api_total_market_size_usd"))
    )
    return totals.join(reported_sizes, ["day", *MARKET_KEY], "left").selectExpr(
        "day",
        "as_of",
        "version",
        "chain_id",
        "chain_name",
        "market_name",
        "market_key",
        "reserves",
        "supply_usd",
        "borrow_usd",
        "supply_usd - borrow_usd AS net_usd",
        "supply_apy_weighted",
        "borrow_apy_weighted",
        "api_total_market_size_usd",
    )
