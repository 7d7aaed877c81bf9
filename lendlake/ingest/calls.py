"""Parse saved smart-contract calls for token supplies and lending pool efficiency-mode (e-mode) categories.

A value derived from several calls is misleading if one is missing, so both loaders are all-or-nothing per run or pool.
Complete groups return their data rows with a null `fault`; incomplete groups return only error rows with `fault` set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    format_string,
    when,
)

from lendlake.functions.fields import parse_doubles
from lendlake.functions.hexwords import (
    bit_is_set,
    bit_positions,
    hex_addresses,
    hex_digits,
    hex_number,
    hex_text,
    hex_word,
)
from lendlake.functions.times import utc_day
from lendlake.functions.units import from_base_units
from lendlake.operators.joins import union_all
from lendlake.operators.latest import first_per_key
from lendlake.operators.ordered import with_rank
from lendlake.session import checkpoint_df
from lendlake.sources.responses import (
    PROVENANCE_COLUMNS,
    get_valid_responses,
    parse_json_path,
)
from lendlake.sources.seeds import get_registry_entries

CATEGORY_ENDPOINTS = (
    "emode_config",
    "emode_label",
    "emode_collateral",
    "emode_borrowable",
)
EMODE_ENDPOINTS = ("reserve_list", "reserve_symbol", *CATEGORY_ENDPOINTS)

# Risk parameters are in basis points. The liquidation bonus includes the debt itself: 10500 means 5 percent.
BONUS_AT_PAR = 10_000

_POOL_KEYS = ["run_id", "pool"]


def parse_token_supply(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one supply row per run and registered deployment. Runs missing a supply return only fault rows."""
    deployments = get_registry_entries(registry, "deployment")
    results = get_valid_responses(responses, "token_supply").select(
        "response_id",
        *PROVENANCE_COLUMNS,
        "chain_id",
        col("subject").alias("address"),
        parse_json_path("body", "result", "STRING").alias("result"),
        parse_json_path("body", "result.value.uiAmountString", "STRING").alias(
            "amount_text"
        ),
    )
    supply = coalesce(
        from_base_units(hex_number("digits"), "decimals"), "amount"
    ).alias("total_supply")
    supplies = (
        first_per_key(results, ["run_id", "chain_id", "address"], ["response_id"])
        .select(
            "*",
            hex_digits("result").alias("digits"),
            *parse_doubles(amount="amount_text"),
        )
        .join(deployments, ["chain_id", "address"])
        .select(
            "run_id",
            "entry_id",
            "source_id",
            "fetched_at",
            "ticker",
            "chain_id",
            "address",
            supply,
        )
        .filter("total_supply IS NOT NULL")
    )

    # A run has at most one row per deployment, so the row count is enough to check completeness.
    expected_count = deployments.agg(count("*").cast("int")).scalar()
    run_window = Window.partitionBy("run_id")
    with_counts = supplies.withColumns(
        {
            "reads": count("*").over(run_window),
            "fetched_at": F.max("fetched_at").over(run_window),
        }
    )
    complete = (
        with_counts.filter(col("reads") == expected_count)
        .drop("reads")
        .withColumn("day", utc_day("fetched_at"))
    )

    incomplete_runs = (
        results.select("run_id").distinct().join(complete, "run_id", "left_anti")
    )
    expected_rows = incomplete_runs.withColumn("count", expected_count).selectExpr(
        "run_id", "explode(sequence(1, count)) AS number"
    )
    expected_deployments = expected_rows.join(
        with_rank(deployments, ["kind"], ["entry_id"], "number", hot=False), "number"
    )
    fault = format_string(
        "no supply of %s on chain %s (entry %s)", "ticker", "chain_id", "entry_id"
    ).alias("fault")
    return union_all(
        [
            complete,
            expected_deployments.join(
                supplies, ["run_id", "entry_id"], "left_anti"
            ).select("run_id", fault),
        ]
    )


def parse_emodes(responses: DataFrame) -> DataFrame:
    """Return one row per run, pool, category, reserve and role (collateral or borrowable)."""
    calls = checkpoint_df(_get_first_valid_results(responses))
    # Calls are already deduplicated, so each window partition has one row per reserve and category of a pool.
    validated = checkpoint_df(
        _with_fault(union_all([_decode_reserves(calls), _decode_categories(calls)]))
    )
    complete = validated.filter("fault IS NULL")

    reserves = complete.filter("reserve IS NOT NULL").select(
        *PROVENANCE_COLUMNS, "pool", "reserve_no", "reserve", "symbol"
    )
    category_reserves = (
        complete.filter("category < ending")
        .selectExpr(
            *_POOL_KEYS,
            "category",
            "label",
            "ltv / 100 AS ltv_pct",
            "threshold / 100 AS liquidation_threshold_pct",
            f"(nullifzero(bonus) - {BONUS_AT_PAR}) / 100 AS liquidation_bonus_pct",
            "stack(2, 'collateral', collateral, 'borrowable', borrowable) AS (reserve_role, bitmap)",
        )
        .withColumn("reserve_no", explode(bit_positions("bitmap")))
        .filter(bit_is_set("bitmap", "reserve_no"))
        .join(reserves, [*_POOL_KEYS, "reserve_no"])
        .select(
            *PROVENANCE_COLUMNS,
            "pool",
            "category",
            "label",
            "ltv_pct",
            "liquidation_threshold_pct",
            "liquidation_bonus_pct",
            "reserve_no",
            "reserve",
            "symbol",
            "reserve_role",
        )
    )
    return union_all(
        [
            category_reserves,
            validated.filter("fault IS NOT NULL").select("run_id", "fault"),
        ]
    )


def _get_first_valid_results(responses: DataFrame) -> DataFrame:
    """Return the hex digits of the first valid response to each call."""
    results = get_valid_responses(
        responses.filter("subject IS NOT NULL"), *EMODE_ENDPOINTS
    ).select(
        "response_id",
        *PROVENANCE_COLUMNS,
        "endpoint",
        "subject",
        when(col("endpoint").isin(*CATEGORY_ENDPOINTS), col("category")).alias(
            "category"
        ),
        parse_json_path("body", "result", "STRING").alias("result"),
    )
    deduplicated = first_per_key(
        results, ["run_id", "endpoint", "subject", "category"], ["response_id"]
    )
    return deduplicated.withColumn("digits", hex_digits("result")).drop("result")


def _decode_reserves(calls: DataFrame) -> DataFrame:
    """Return one row per pool and reserve with its symbol. An empty or malformed reserve list yields a single row."""
    symbols = calls.filter("endpoint = 'reserve_symbol'").select(
        "run_id", col("subject").alias("reserve"), hex_text("digits").alias("symbol")
    )
    return (
        calls.filter("endpoint = 'reserve_list'")
        .withColumn("reserves", hex_addresses("digits"))
        .selectExpr(
            *PROVENANCE_COLUMNS,
            "subject AS pool",
            "reserves IS NOT NULL AS has_list",
            "reserves",
        )
        .selectExpr(
            "* EXCEPT (reserves)", "posexplode_outer(reserves) AS (reserve_no, reserve)"
        )
        .join(symbols, ["run_id", "reserve"], "left")
    )


def _decode_categories(calls: DataFrame) -> DataFrame:
    """Decode the four category calls into one row per pool and category. Missing or malformed results are null."""
    by_category = (
        calls.filter("category >= 1")
        .groupBy("run_id", col("subject").alias("pool"), "category")
        .agg(
            *[
                expr(f"max(digits) FILTER (WHERE endpoint = '{name}') AS {name}")
                for name in CATEGORY_ENDPOINTS
            ]
        )
    )
    risk_params = ("ltv", "threshold", "bonus")
    return by_category.select(
        *_POOL_KEYS,
        "category",
        *[
            hex_number("emode_config", word_index).cast("double").alias(name)
            for word_index, name in enumerate(risk_params)
        ],
        hex_text("emode_label").alias("label"),
        hex_word("emode_collateral", 0).alias("collateral"),
        hex_word("emode_borrowable", 0).alias("borrowable"),
    )


def _with_fault(df: DataFrame) -> DataFrame:
    """Add each pool's first unused category as `ending`, and a `fault` describing missing data up to that category."""
    pool_window = Window.partitionBy(*_POOL_KEYS)
    has_metadata = "ltv + threshold + bonus IS NOT NULL AND label IS NOT NULL"
    is_unused = expr(f"{has_metadata} AND ltv = 0 AND threshold = 0 AND label = ''")
    is_complete = expr(
        f"{has_metadata} AND category < ending AND collateral IS NOT NULL AND borrowable IS NOT NULL"
    )
    fault_sql = """'pool ' || pool || ': ' || CASE
        WHEN lists = 0 THEN 'no reserve list'
        WHEN unnamed IS NOT NULL THEN 'no symbol for reserve ' || unnamed
        WHEN ending IS NULL THEN 'the categories do not end'
        WHEN answered < ending - 1 THEN 'a category is incomplete'
    END"""
    return (
        df.withColumn(
            "ending", F.min(when(is_unused, col("category"))).over(pool_window)
        )
        .withColumns(
            {
                "lists": count_if("has_list").over(pool_window),
                "unnamed": F.min(expr("IF(symbol IS NULL, reserve, NULL)")).over(
                    pool_window
                ),
                "answered": count_if(is_complete).over(pool_window),
            }
        )
        .selectExpr(*df.columns, "ending", f"{fault_sql} AS fault")
    )
