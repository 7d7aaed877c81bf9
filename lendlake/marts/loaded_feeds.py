"""Convert the fund and cluster loader tables to the feed schemas that the marts read.

A deployment without a `token_readings` or `cluster_vaults` feed lists it in `Settings.loaded_feeds`, and the
dependent marts are then built from saved responses only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

from lendlake.functions.times import utc_day
from lendlake.operators.joins import union_all


def token_readings(
    tokens: DataFrame, pools: DataFrame, history: DataFrame
) -> DataFrame:
    """Enrich token snapshots with pool attributes and union them with history points.

    `reading_id` is only used as a tiebreaker, so here it is the token's position in the saved response.
    """
    pool_keys = ["response_id", "pool_no"]
    pool_attributes = pools.selectExpr(
        *pool_keys, "pool_name", "decimals AS pool_decimals"
    )
    snapshots = tokens.join(pool_attributes, pool_keys, "left").selectExpr(
        "struct(response_id, pool_no, token_no) AS reading_id",
        "'snapshot' AS kind",
        "fetched_at AS ts",
        "* EXCEPT (response_id, pool_no, token_no, instance_count)",
    )
    history_points = history.withColumns(
        {"kind": lit("api_history"), "day": utc_day("fetched_at")}
    )
    return union_all([snapshots, history_points]).drop("source_id")


def cluster_vaults(members: DataFrame, collaterals: DataFrame) -> DataFrame:
    """Return cluster members and candidates, with an array of accepted `collaterals` for each member."""
    vault_keys = ["run_id", "chain_id", "vault", "discovered"]
    # Each vault's collaterals come from a single response, so the collected list is bounded in size.
    terms_expr = "struct(item_no, struct(collateral_vault, borrow_ltv, liquidation_ltv, debt_backed_usd) AS terms)"
    collateral_lists = (
        collaterals.selectExpr("*", "borrow_vault AS vault", "false AS discovered")
        .groupBy(*vault_keys)
        .agg(expr(f"sort_array(collect_list({terms_expr})).terms AS collaterals"))
    )
    return (
        members.join(collateral_lists, vault_keys, "left")
        .withColumn("row_id", xxhash64(*vault_keys))
        .drop("vault_type")
    )
