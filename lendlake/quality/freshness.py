"""Source freshness checks that find each source's latest timestamp without a full table scan.

Parquet footers of delivered files and the lake's day partition names give an estimate of a table's maximum timestamp.
Each rule scans from that hint onward and widens the lookback only if it finds no rows, so an inaccurate hint affects
performance but not the result.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, unix_micros, when

from lendlake.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    age_hours,
    start_of_day,
    utc_day,
)
from lendlake.ingest.loaders import LOADERS
from lendlake.operators.joins import union_all
from lendlake.session import run_concurrently
from lendlake.sources.footers import read_footer_max
from lendlake.sources.lake import Lake
from lendlake.sources.literals import create_literal_df, create_empty_df
from lendlake.sources.schemas import RAW_TABLES

logger = logging.getLogger(__name__)

# Lookback windows from the table's maximum timestamp, tried in order before falling back to a full scan.
LOOKBACK_HOURS = (0, 24, 24 * 16)

_TABLE_SPECS = {loader.table.name: loader.table for loader in LOADERS} | {
    name: raw.spec for name, raw in RAW_TABLES.items()
}


@dataclass(frozen=True)
class FreshnessRule:
    """Warning and optional error thresholds, in hours, for the age of the latest value in a source's `time` column."""

    source_name: str
    table: str
    warn_hours: float
    error_hours: float | None = None
    time: str = "fetched_at"
    where: str = "true"


FEED_RULES = (
    FreshnessRule("market_snapshots", "market_snapshots", 3, 12),
    FreshnessRule("vault_snapshots", "vault_snapshots", 3),
    FreshnessRule("position_snapshots", "position_snapshots", 14, 30),
    FreshnessRule("token_readings", "token_readings", 3, 12, where="kind = 'snapshot'"),
    FreshnessRule("pool_snapshots", "pool_snapshots", 26, 50),
    FreshnessRule("liquidation_events", "liquidation_events", 26),
    FreshnessRule("tvl_versions", "tvl_versions", 36),
    FreshnessRule("cluster_vaults", "cluster_vaults", 3),
    FreshnessRule(
        "legacy_totals", "legacy_history", 3, 12, time="ts", where="series = 'totals'"
    ),
    FreshnessRule(
        "legacy_reserve", "legacy_history", 3, time="ts", where="series = 'reserve'"
    ),
    FreshnessRule(
        "legacy_market", "legacy_history", 3, time="ts", where="series = 'market'"
    ),
)
LOADER_RULES = (
    FreshnessRule("reserve_v3_snapshots", "reserve_v3_snapshots", 3, 12),
    FreshnessRule("fund_pool_snapshots", "fund_pool_snapshots", 3, 12),
    FreshnessRule("emode_members", "emode_members", 3),
    FreshnessRule("token_supply", "token_supply", 3),
)


def check_freshness(
    read_table: Callable[[str], DataFrame],
    rules: Sequence[FreshnessRule],
    now: datetime,
    max_timestamp_hints: Mapping[tuple[str, str], int | None] | None = None,
) -> DataFrame:
    """Return one row per rule with its `status`: pass, warn or error. An empty source gets its rule's highest severity.

    `max_timestamp_hints` maps (table, time column) to the estimated maximum timestamp in epoch microseconds.
    """
    tables = {name: read_table(name) for name in {rule.table for rule in rules}}
    latest_timestamps = _get_latest_timestamps(tables, rules, max_timestamp_hints or {})
    sources_df = create_literal_df(
        next(iter(tables.values())).sparkSession,
        [
            (
                rule.source_name,
                latest_timestamps.get(rule.source_name),
                rule.warn_hours,
                rule.error_hours,
            )
            for rule in rules
        ],
        "source_name STRING, newest_at TIMESTAMP, warn_hours DOUBLE, error_hours DOUBLE",
    )
    age = coalesce("age_hours", lit(float("inf")))
    status = (
        when(age > col("error_hours"), "error")
        .when(age > col("warn_hours"), "warn")
        .otherwise("pass")
    )
    with_age_df = sources_df.withColumn("age_hours", age_hours("newest_at", now))
    return with_age_df.select(
        "source_name", "newest_at", "age_hours", status.alias("status")
    )


def check_lake_freshness(
    lake: Lake, rules: Sequence[FreshnessRule] = FEED_RULES + LOADER_RULES
) -> DataFrame:
    """Check the freshness of the feeds and loader tables. A table that was never loaded is treated as empty."""

    def read_table(name: str) -> DataFrame:
        if name in RAW_TABLES:
            return lake.raw(name)
        table = lake.table(_TABLE_SPECS[name])
        return (
            table.read()
            if table.exists()
            else create_empty_df(lake.spark, "fetched_at TIMESTAMP")
        )

    rules = [rule for rule in rules if rule.table not in lake.settings.loaded_feeds]
    time_columns = sorted({(rule.table, rule.time) for rule in rules})
    max_timestamps = run_concurrently(
        lake.spark,
        [partial(_get_table_max_timestamp, lake, *column) for column in time_columns],
    )
    return check_freshness(
        read_table, rules, lake.settings.now, dict(zip(time_columns, max_timestamps))
    )


def _get_table_max_timestamp(lake: Lake, name: str, time: str) -> int | None:
    timestamps = [
        int(start_of_day(day).timestamp()) * MICROS_PER_SECOND
        for day in lake.table(_TABLE_SPECS[name]).days()[-1:]
    ]
    if name in RAW_TABLES and lake.is_delivered(name):
        try:
            timestamps += read_footer_max(
                lake.spark,
                f"{lake.data_dir}/{name}.parquet",
                RAW_TABLES[name].schema,
                time,
            ).first()
        except (Py4JJavaError, PySparkException):
            logger.info("the files of %s have no usable statistics for %s", name, time)
    return max((ts for ts in timestamps if ts is not None), default=None)


def _get_latest_timestamps(
    tables: Mapping[str, DataFrame],
    rules: Sequence[FreshnessRule],
    max_timestamp_hints: Mapping[tuple[str, str], int | None],
) -> dict[str, int]:
    def select_timestamps(rule: FreshnessRule, lookback_hours: int | None) -> DataFrame:
        df = tables[rule.table].filter(rule.where)
        if lookback_hours is not None:
            start_expr = f"timestamp_micros({max_timestamp_hints[rule.table, rule.time] - lookback_hours * MICROS_PER_HOUR})"
            df = df.filter(f"{rule.time} >= {start_expr}")
            if rule.time == (
                RAW_TABLES[rule.table].time
                if rule.table in RAW_TABLES
                else "fetched_at"
            ):
                df = df.filter(col("day") >= utc_day(start_expr))
        return df.select(
            lit(rule.source_name).alias("source_name"),
            unix_micros(rule.time).alias("at"),
        )

    latest_timestamps = {}
    hinted_rules = [
        rule
        for rule in rules
        if max_timestamp_hints.get((rule.table, rule.time)) is not None
    ]
    for hours in (*LOOKBACK_HOURS, None):
        if pending_rules := [
            rule
            for rule in (rules if hours is None else hinted_rules)
            if rule.source_name not in latest_timestamps
        ]:
            latest_timestamps.update(
                union_all(select_timestamps(rule, hours) for rule in pending_rules)
                .groupBy("source_name")
                .max("at")
                .collect()
            )
    return latest_timestamps
