"""Audits of stored data: partial runs, missing days, restatements and mart summaries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    expr,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from lendlake.functions.ratios import relative_change
from lendlake.ingest.tvl import TVL_AMOUNT_COLUMNS, TVL_KEYS
from lendlake.marts.lending import MARKET_KEY
from lendlake.operators.joins import union_all
from lendlake.operators.latest import distinct_days
from lendlake.operators.versions import VERSION_ORDER, with_changed_flag
from lendlake.sources.literals import create_empty_df

# Entity key of each snapshot table. An entity has one closing snapshot per day.
SNAPSHOT_ENTITY_KEYS = {
    "market_snapshots": ("chain_id", "market_id"),
    "vault_snapshots": ("chain_id", "lower(vault_address)"),
    "pool_snapshots": ("lower(protocol)", "symbol"),
}
# The USD column that `summarize_mart_days` sums for each supported mart.
PRIMARY_AMOUNT_COLUMNS = {
    "market_daily": "supply_assets_usd",
    "vault_daily": "total_assets_usd",
    "curator_daily": "tvl_usd",
    "pool_daily": "total_supply_usd",
}


def partial_runs(snapshots: Mapping[str, DataFrame], ledger: DataFrame) -> DataFrame:
    """Count raw rows and daily closing rows per snapshot table for each run whose status is not `ok`."""
    tagged_dfs = []
    for name, df in snapshots.items():
        closing_run = max_by("run_id", struct("fetched_at", "snapshot_id")).alias(
            "run_id"
        )
        daily_closes = df.groupBy("day", *map(expr, SNAPSHOT_ENTITY_KEYS[name])).agg(
            closing_run
        )
        tagged_dfs += [
            df.selectExpr(f"'{name}' AS table_name", "run_id", "1 AS raw"),
            daily_closes.selectExpr(
                f"'{name}' AS table_name", "run_id", "1 AS closing"
            ),
        ]
    return (
        union_all(tagged_dfs)
        .groupBy("table_name", "run_id")
        .agg(count("raw").alias("raw_rows"), count("closing").alias("closing_rows"))
        .join(ledger, "run_id", "left")
        .selectExpr(
            "table_name",
            "run_id",
            "coalesce(status, 'unknown') AS run_status",
            "raw_rows",
            "closing_rows",
        )
        .filter("run_status <> 'ok'")
    )


def market_day_gaps(snapshots: DataFrame) -> DataFrame:
    """Find missing date ranges per market and count their outage days, on which no market has a snapshot."""
    market_days = snapshots.select(*MARKET_KEY, "day").distinct()
    prev_day = lag("day").over(Window.partitionBy(*MARKET_KEY).orderBy("day"))
    gaps = market_days.select(
        *MARKET_KEY,
        date_add(prev_day, 1).alias("gap_start"),
        date_sub("day", 1).alias("gap_end"),
    )
    polled_days = distinct_days(snapshots).withColumn("polled", lit(True))
    return (
        gaps.filter("gap_start <= gap_end")
        .withColumn("day", explode(expr("sequence(gap_start, gap_end)")))
        .join(polled_days, "day", "left")
        .groupBy(*gaps.columns)
        .agg(
            count("*").cast("int").alias("missing_days"),
            count_if(col("polled").isNull()).cast("int").alias("outage_days"),
        )
    )


def tvl_restatements(versions: DataFrame) -> DataFrame:
    """Return restated third-party TVL records with their restatement count, last restatement time and net change."""
    version_order = struct(*VERSION_ORDER)
    return (
        with_changed_flag(versions, TVL_KEYS, TVL_AMOUNT_COLUMNS)
        .groupBy("slug", "chain", col("tvl_date").alias("day"))
        .agg(
            count("*").alias("versions"),
            count_if("changed").alias("restatements"),
            min_by("tvl_usd", version_order).alias("first_tvl_usd"),
            max_by("tvl_usd", version_order).alias("latest_tvl_usd"),
            relative_change(
                max_by("tvl_usd", version_order), min_by("tvl_usd", version_order)
            ).alias("revision"),
            F.max(when(col("changed"), col("fetched_at"))).alias("last_restated_at"),
        )
        .filter("restatements > 0")
    )


def tvl_provenance(versions: DataFrame) -> DataFrame:
    """Return the latest version of each third-party TVL record with its source and version count."""
    version = struct("tvl_usd", "source_id", col("fetched_at").alias("as_of"))
    return (
        versions.groupBy("slug", "chain", col("tvl_date").alias("day"))
        .agg(
            max_by(version, struct(*VERSION_ORDER)).alias("newest"),
            count("*").alias("versions"),
        )
        .select("slug", "chain", "day", "newest.*", "versions")
    )


def summarize_mart_days(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize build output per mart and day: row count, total of the primary amount and latest `as_of`."""
    dfs = [
        mart.selectExpr(
            "*", f"'{name}' AS mart", f"{PRIMARY_AMOUNT_COLUMNS[name]} AS usd"
        )
        for name, mart in marts.items()
    ]
    return (
        union_all([*dfs, create_empty_df(dfs[0].sparkSession, "as_of TIMESTAMP")])
        .groupBy("mart", "day")
        .agg(
            count("*").alias("row_count"),
            F.sum("usd").alias("total_usd"),
            F.max("as_of").alias("as_of"),
        )
    )


def redeliveries(deliveries: DataFrame) -> DataFrame:
    """Find liquidations delivered more than once and flag changes to their timestamp or amounts."""
    amounts = struct("collateral_usd", "debt_usd")
    events = deliveries.groupBy("event_id").agg(
        count("*").alias("deliveries"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        (F.min("ts") != F.max("ts")).alias("retimed"),
        (F.min(amounts) != F.max(amounts)).alias("repriced"),
    )
    return events.filter("deliveries > 1")
