"""Liquidator statistics, pool context and cascade detection. All `events` inputs must already be deduplicated."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lag,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from lendlake.functions.ratios import ratio, sum_or_zero
from lendlake.operators.asof import asof_join
from lendlake.operators.joins import join_dimension, with_share_of_total

CASCADE_GAP = timedelta(minutes=30)


def rank_liquidators(events: DataFrame) -> DataFrame:
    """Compute seized collateral, share of the protocol total and margin net of gas per protocol and liquidator."""
    liquidator_stats = (
        events.filter("liquidator IS NOT NULL")
        .groupBy("protocol", "liquidator")
        .agg(
            count("*").alias("events"),
            count_distinct("borrower").alias("borrowers"),
            sum_or_zero("collateral_usd").alias("seized_usd"),
            expr(
                "sum(collateral_usd - debt_usd - zeroifnull(gas_usd)) AS net_margin_usd"
            ),
            F.min("ts").alias("first_at"),
            F.max("ts").alias("last_at"),
        )
    )
    stats_with_share = with_share_of_total(
        liquidator_stats, ["protocol"], "seized_usd", "share_of_seized"
    )
    return stats_with_share.selectExpr(
        "* EXCEPT (first_at, last_at)", "first_at", "last_at"
    )


def join_liquidation_pool_context(
    events: DataFrame, pool_snapshots: DataFrame
) -> DataFrame:
    """As-of join each liquidation to its collateral pool snapshot and compute the share of pool supply seized."""
    pool_states = pool_snapshots.selectExpr(
        "lower(protocol) AS protocol",
        "symbol AS collateral_asset",
        "snapshot_id",
        "fetched_at AS snapshot_at",
        "total_supply_usd AS pool_supply_usd",
        "price_usd AS pool_price_usd",
    )
    liquidations = events.select(
        "event_id", "protocol", "ts", "collateral_asset", "collateral_usd"
    )
    enriched = asof_join(
        liquidations,
        pool_states,
        ["protocol", "collateral_asset"],
        "ts",
        ["snapshot_at", "snapshot_id"],
    )
    return enriched.withColumn(
        "share_of_pool", ratio("collateral_usd", "pool_supply_usd")
    ).drop("collateral_usd")


def detect_liquidation_cascades(
    events: DataFrame, max_gap: timedelta = CASCADE_GAP
) -> DataFrame:
    """Sessionize each collateral's liquidations into cascades whose consecutive events are at most `max_gap` apart.

    Events are assigned to time buckets of width `max_gap`. All events in a bucket belong to the same cascade, so only
    buckets need sorting. This limits skew: the window processes one row per bucket, even for a hot collateral key.
    """
    gap_micros = max_gap // timedelta(microseconds=1)
    group_keys = ["protocol", "collateral_asset"]
    event_micros = unix_micros("ts")
    bucketed_events = events.withColumn(
        "slot",
        struct(
            *group_keys,
            (event_micros - pmod(event_micros, lit(gap_micros))).alias("start"),
        ),
    )
    bucket_bounds = bucketed_events.groupBy("slot").agg(
        F.min(event_micros).alias("first"), F.max(event_micros).alias("last")
    )
    bucket_window = Window.partitionBy(
        *[f"slot.{name}" for name in group_keys]
    ).orderBy("first")
    is_within_gap = col("first") - lag("last").over(bucket_window) <= gap_micros
    flagged_buckets = bucket_bounds.withColumn(
        "start", when(is_within_gap, None).otherwise(col("first"))
    )
    cascade_starts = flagged_buckets.select(
        "slot", timestamp_micros(F.max("start").over(bucket_window)).alias("started_at")
    )
    return (
        join_dimension(bucketed_events, cascade_starts, ["slot"], "inner")
        .groupBy(*group_keys, "started_at")
        .agg(
            F.max("ts").alias("ended_at"),
            count("*").alias("events"),
            count_distinct("tx_digest").alias("transactions"),
            count_distinct("borrower").alias("borrowers"),
            count_distinct("liquidator").alias("liquidators"),
            F.sum("collateral_usd").alias("collateral_usd"),
            F.sum("debt_usd").alias("debt_usd"),
        )
    )
