"""Parse pooled lending markets, which hold one reserve per asset. V3 and v4 reserves load into the same columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    from_json,
    get,
    lit,
    lower,
    nullif,
    split,
    try_divide,
    try_to_binary,
    try_validate_utf8,
    zeroifnull,
)

from lendlake.functions.fields import (
    parse_bigints,
    alias_fields,
    parse_doubles,
    parse_ints,
)
from lendlake.sources.responses import (
    PROVENANCE_COLUMNS,
    get_valid_responses,
    explode_json_array,
)

# Version 4 has no named markets; a reserve belongs to a spoke.
V4_MARKET_NAME = "V4Spoke"

_MARKET_COLUMNS = (
    *PROVENANCE_COLUMNS,
    "version",
    "chain_id",
    "chain_name",
    "market_name",
    "market_address",
)

_VALUE_TYPE = "STRUCT<value: STRING>"
MARKET_V3_SCHEMA = """
    name STRING, address STRING, totalMarketSize STRING, chain STRUCT<name: STRING, chainId: STRING>,
    reserves ARRAY<STRING>
"""
RESERVE_V3_SCHEMA = f"""
    underlyingToken STRUCT<address: STRING, symbol: STRING, decimals: STRING>,
    size STRUCT<usdPerToken: STRING, usd: STRING>,
    supplyInfo STRUCT<apy: {_VALUE_TYPE}, total: {_VALUE_TYPE}, liquidationThreshold: {_VALUE_TYPE}>,
    borrowInfo STRUCT<apy: {_VALUE_TYPE}, total: STRUCT<amount: {_VALUE_TYPE}, usd: STRING>, utilizationRate: {_VALUE_TYPE}>
"""
_BALANCE_TYPE = f"STRUCT<amount: {_VALUE_TYPE}, exchange: {_VALUE_TYPE}>"
RESERVE_V4_SCHEMA = f"""
    id STRING, chain STRUCT<name: STRING>,
    asset STRUCT<underlying: STRUCT<address: STRING, info: STRUCT<symbol: STRING, decimals: STRING>>>,
    summary STRUCT<supplied: {_BALANCE_TYPE}, borrowed: {_BALANCE_TYPE}, supplyApy: {_VALUE_TYPE}, borrowApy: {_VALUE_TYPE}>
"""


def parse_v3_markets(responses: DataFrame) -> DataFrame:
    """Return one row per v3 market with its source-reported size, including markets without reserves."""
    return _extract_v3_market_items(responses).select(
        "response_id",
        "market_no",
        *_MARKET_COLUMNS,
        *parse_doubles(total_market_size_usd="item.totalMarketSize"),
        zeroifnull(array_size("item.reserves")).alias("reserve_count"),
    )


def parse_v3_reserves(responses: DataFrame) -> DataFrame:
    """Return one row per reserve of each v3 market."""
    reserves = _extract_v3_market_items(responses).selectExpr(
        "* EXCEPT (item)", "posexplode(item.reserves) AS (index, reserve)"
    )
    return reserves.withColumn(
        "reserve", from_json("reserve", RESERVE_V3_SCHEMA)
    ).select(
        "response_id",
        "market_no",
        (col("index") + 1).alias("reserve_no"),
        *_MARKET_COLUMNS,
        _coalesce_address("reserve.underlyingToken.address").alias(
            "underlying_address"
        ),
        "reserve.underlyingToken.symbol",
        *parse_ints(decimals="reserve.underlyingToken.decimals"),
        *parse_doubles(
            price_usd="reserve.size.usdPerToken",
            supply_amount="reserve.supplyInfo.total.value",
            supply_usd="reserve.size.usd",
            supply_apy="reserve.supplyInfo.apy.value",
            liquidation_threshold="reserve.supplyInfo.liquidationThreshold.value",
            borrow_amount="reserve.borrowInfo.total.amount.value",
            borrow_usd="reserve.borrowInfo.total.usd",
            borrow_apy="reserve.borrowInfo.apy.value",
            utilization="reserve.borrowInfo.utilizationRate.value",
        ),
    )


def parse_v4_reserves(responses: DataFrame) -> DataFrame:
    """Return one row per v4 reserve. Its market is the spoke, parsed from the second `::` field of its base64 id."""
    id_fields = split(
        try_validate_utf8(try_to_binary("item.id", lit("base64")).cast("string")), "::"
    )
    reserves = explode_json_array(
        get_valid_responses(responses, "reserves_v4"),
        "data.reserves",
        RESERVE_V4_SCHEMA,
    ).select(
        "*",
        *parse_doubles(
            supply_amount="item.summary.supplied.amount.value",
            supply_usd="item.summary.supplied.exchange.value",
            supply_apy="item.summary.supplyApy.value",
            borrow_amount="item.summary.borrowed.amount.value",
            borrow_usd="item.summary.borrowed.exchange.value",
            borrow_apy="item.summary.borrowApy.value",
        ),
    )
    null_double = lit(None).cast("double")
    return reserves.select(
        "response_id",
        col("item_no").alias("reserve_no"),
        *PROVENANCE_COLUMNS,
        lit("v4").alias("version"),
        "chain_id",
        *alias_fields(chain_name="item.chain.name"),
        lit(V4_MARKET_NAME).alias("market_name"),
        lower(get(id_fields, 1)).alias("market_address"),
        _coalesce_address("item.asset.underlying.address", "item.id").alias(
            "underlying_address"
        ),
        "item.asset.underlying.info.symbol",
        *parse_ints(decimals="item.asset.underlying.info.decimals"),
        try_divide("supply_usd", "supply_amount").alias("price_usd"),
        "supply_amount",
        "supply_usd",
        "supply_apy",
        null_double.alias("liquidation_threshold"),
        "borrow_amount",
        "borrow_usd",
        "borrow_apy",
        null_double.alias("utilization"),
    )


def _extract_v3_market_items(responses: DataFrame) -> DataFrame:
    """Return the v3 markets with a non-null chain id, with their metadata columns and the full `item` struct."""
    markets = explode_json_array(
        get_valid_responses(responses, "reserves_v3"), "data.markets", MARKET_V3_SCHEMA
    ).select(
        "response_id",
        *PROVENANCE_COLUMNS,
        lit("v3").alias("version"),
        *parse_bigints(chain_id="item.chain.chainId"),
        *alias_fields(
            market_no="item_no", chain_name="item.chain.name", market_name="item.name"
        ),
        _coalesce_address("item.address").alias("market_address"),
        "item",
    )
    return markets.filter("chain_id IS NOT NULL")


def _coalesce_address(*columns: str) -> Column:
    """Return the first non-empty value among `columns` in lowercase, or an empty string if there is none."""
    empty = lit("")
    return lower(coalesce(*[nullif(col(column), empty) for column in columns], empty))
