"""Parse tokenized fund data: pools, tokens, token history and investor transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    json_array_length,
    lit,
    md5,
    posexplode,
    zeroifnull,
)

from lendlake.functions.fields import (
    parse_base_units,
    parse_bigints,
    alias_fields,
    parse_epochs,
    parse_ints,
)
from lendlake.functions.times import utc_day
from lendlake.operators.latest import first_per_key
from lendlake.sources.responses import (
    PROVENANCE_COLUMNS,
    get_valid_responses,
    parse_json_objects,
    explode_json_array,
)

# Transaction types that represent cash flows. Unexecuted requests and transfers are not loaded.
DEPOSIT_TYPES = ("SYNC_DEPOSIT", "DEPOSIT_CLAIMED", "DEPOSIT_REQUEST_EXECUTED")
REDEMPTION_TYPES = ("SYNC_REDEEM", "REDEEM_CLAIMED", "REDEEM_REQUEST_EXECUTED")

# The source has no transaction ID, so the event key hashes these raw fields, using MISSING_FIELD in place of nulls.
EVENT_KEY_FIELDS = (
    "createdAtTxHash",
    "type",
    "account",
    "tokenId",
    "tokenAmount",
    "currencyAmount",
    "createdAt",
)
MISSING_FIELD = "None"

# Polls overlap, so history points and transactions are deduplicated, keeping the first occurrence.
FIRST_OCCURRENCE_ORDER = ("fetched_at", "response_id", "item_no")

POOL_SCHEMA = """
    id STRING, name STRING, isActive BOOLEAN, currency STRING, decimals STRING, metadata STRING,
    tokens STRUCT<items: ARRAY<STRING>>
"""
TOKEN_SCHEMA = """
    id STRING, symbol STRING, name STRING, decimals STRING, isActive BOOLEAN, totalIssuance STRING, tokenPrice STRING,
    tokenInstances STRUCT<items: STRING>
"""
HISTORY_POINT_SCHEMA = "timestamp STRING, totalIssuance STRING, tokenPrice STRING"
TRANSACTION_SCHEMA = """
    createdAtTxHash STRING, poolId STRING, tokenId STRING, type STRING, account STRING, currencyAmount STRING,
    tokenAmount STRING, tokenPrice STRING, createdAt STRING, blockchain STRUCT<name: STRING, chainId: STRING>
"""


def parse_pools(responses: DataFrame) -> DataFrame:
    """Return one row per active pool on each response page."""
    return _parse_active_pools(responses).select(
        "response_id",
        "pool_no",
        *PROVENANCE_COLUMNS,
        *alias_fields(
            pool_id="item.id", pool_name="item.name", currency="item.currency"
        ),
        *parse_ints(decimals="item.decimals"),
        "item.metadata",
        zeroifnull(array_size("item.tokens.items")).alias("token_count"),
    )


def parse_tokens(responses: DataFrame) -> DataFrame:
    """Return one row per token of each active pool, with issuance and price in exact base units."""
    exploded_tokens = posexplode(
        parse_json_objects("item.tokens.items", TOKEN_SCHEMA)
    ).alias("index", "token")
    tokens = _parse_active_pools(responses).select("*", exploded_tokens)
    return tokens.filter("token.id IS NOT NULL").select(
        "response_id",
        "pool_no",
        (col("index") + 1).alias("token_no"),
        *PROVENANCE_COLUMNS,
        *alias_fields(
            pool_id="item.id",
            token_id="token.id",
            symbol="token.symbol",
            token_name="token.name",
        ),
        *parse_ints(decimals="token.decimals"),
        *alias_fields(is_active="token.isActive"),
        *parse_base_units(
            total_issuance="token.totalIssuance", token_price="token.tokenPrice"
        ),
        *alias_fields(instances="token.tokenInstances.items"),
        zeroifnull(json_array_length("token.tokenInstances.items")).alias(
            "instance_count"
        ),
    )


def parse_history(responses: DataFrame) -> DataFrame:
    """Return the first occurrence per token and timestamp. `day` is the UTC date of `ts`, not the fetch date."""
    points = explode_json_array(
        get_valid_responses(responses, "fund_history"),
        "data.tokenSnapshots.items",
        HISTORY_POINT_SCHEMA,
    ).select(
        col("subject").alias("token_id"),
        *parse_epochs(ts="item.timestamp"),
        *parse_base_units(
            total_issuance="item.totalIssuance", token_price="item.tokenPrice"
        ),
        *FIRST_OCCURRENCE_ORDER,
        "run_id",
        "source_id",
    )
    keys = ["token_id", "ts"]
    deduplicated = first_per_key(
        points.dropna(subset=keys), keys, FIRST_OCCURRENCE_ORDER
    )
    return deduplicated.drop("response_id", "item_no").withColumn("day", utc_day("ts"))


def parse_transactions(responses: DataFrame) -> DataFrame:
    """Return the first occurrence of each deposit or redemption. `day` is the UTC creation date, if known."""
    return first_per_key(
        parse_transaction_occurrences(responses), ["event_key"], FIRST_OCCURRENCE_ORDER
    ).drop("response_id", "item_no")


def parse_transaction_occurrences(responses: DataFrame) -> DataFrame:
    """Return every deposit and redemption on each response page, including duplicates."""
    key_fields = [
        coalesce(f"item.{name}", lit(MISSING_FIELD)) for name in EVENT_KEY_FIELDS
    ]
    occurrences = (
        explode_json_array(
            get_valid_responses(responses, "fund_transactions"),
            "data.investorTransactions.items",
            TRANSACTION_SCHEMA,
        )
        .filter(col("item.type").isin(*DEPOSIT_TYPES, *REDEMPTION_TYPES))
        .select(
            md5(concat_ws("|", *key_fields)).alias("event_key"),
            "run_id",
            "source_id",
            *FIRST_OCCURRENCE_ORDER,
            *alias_fields(
                tx_hash="item.createdAtTxHash",
                tx_type="item.type",
                account="item.account",
                pool_id="item.poolId",
                token_id="item.tokenId",
            ),
            *parse_bigints(chain_id="item.blockchain.chainId"),
            *alias_fields(chain_name="item.blockchain.name"),
            *parse_base_units(
                currency_amount="item.currencyAmount",
                token_amount="item.tokenAmount",
                token_price="item.tokenPrice",
            ),
            *parse_epochs(created_at="item.createdAt"),
        )
    )
    return occurrences.withColumn("day", utc_day("created_at"))


def _parse_active_pools(responses: DataFrame) -> DataFrame:
    pools = explode_json_array(
        get_valid_responses(responses, "fund_pools"), "data.pools.items", POOL_SCHEMA
    )
    return pools.filter("item.id IS NOT NULL AND item.isActive").withColumnRenamed(
        "item_no", "pool_no"
    )
