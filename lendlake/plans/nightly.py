"""The nightly pipeline: archive old daily raw partitions, verify them, write receipts, and only then purge them."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from lendlake.archive import archiver
from lendlake.archive.archiver import PURGED, PURGING, VERIFIED, ArchiveMismatch
from lendlake.archive.segments import archive_late_rows
from lendlake.archive.tiers import ARCHIVED_TABLES, get_archive_table, get_hot_table
from lendlake.ingest.loaders import (
    FUND_TOKENS,
    POSITION_SAMPLE,
    RESERVES_V3,
    RESERVES_V4,
)
from lendlake.ingest.loading import Loader, ResponseLoader
from lendlake.marts.build import build_mart
from lendlake.marts.catalog import MARTS
from lendlake.operators.joins import union_all
from lendlake.session import run_concurrently
from lendlake.settings import DEFAULTS, Settings
from lendlake.sources.lake import Lake, read_input

logger = logging.getLogger(__name__)

SNAPSHOT_LOADERS = (RESERVES_V3, RESERVES_V4, FUND_TOKENS, POSITION_SAMPLE)
# A run time by which all days before the default date are past the hot tier's retention period.
TWO_MONTHS_LATER_SETTINGS = replace(DEFAULTS, now=datetime(2026, 11, 29, 3, tzinfo=UTC))


def run_nightly(
    lake: Lake,
    tables: Sequence[str] = ARCHIVED_TABLES,
    dry_run: bool = False,
    clock: Callable[[], datetime] | None = None,
    late_rows: bool = False,
) -> DataFrame:
    """Archive eligible partitions and return all receipts. A dry run exports and verifies, but purges nothing.

    The run is safe to restart at any point: a day's purge begins only after it is recorded in the receipt, and its
    archive is never rewritten after that. `clock` timestamps the receipts and defaults to `settings.now`. Late-arriving
    rows for a purged day are logged or, with `late_rows`, archived as an additional segment of that day.
    """
    clock = clock or (lambda: lake.settings.now)
    receipts = archiver.load_receipts(lake)
    existing = [name for name in tables if get_hot_table(lake, name).exists()]
    exports = run_concurrently(
        lake.spark,
        [
            partial(archiver.export_table, lake, name, receipts, clock)
            for name in existing
        ],
    )

    verified = [receipt for export in exports for receipt in export.verified]
    failed_days = {
        export.table_name: export.failed_days
        for export in exports
        if export.failed_days
    }
    newly_verified = [receipt for receipt in verified if receipt.state == VERIFIED]
    archiver.write_receipts(
        lake, newly_verified, VERIFIED if dry_run or failed_days else PURGING
    )
    if failed_days:
        raise ArchiveMismatch(failed_days)
    if not dry_run:
        run_concurrently(
            lake.spark, [partial(archiver.purge, lake, export) for export in exports]
        )
        abandoned = [receipt for export in exports for receipt in export.abandoned]
        archiver.write_receipts(lake, verified + abandoned, PURGED, purged_at=clock())

    for name in existing:
        closed_days = archiver.get_closed_days(name, receipts)
        if closed_days and late_rows and not dry_run:
            archive_late_rows(lake, name, closed_days, clock)
        if closed_days and (
            late_row_days := sorted(
                closed_days.intersection(get_hot_table(lake, name).days())
            )
        ):
            logger.warning(
                "%s has rows stranded on purged days: %s",
                name,
                ", ".join(map(str, late_row_days)),
            )
    return archiver.read_receipts(lake)


def copy_inputs(
    lake: Lake, data_dir: str, tables: Sequence[str] = ARCHIVED_TABLES
) -> None:
    """Copy raw tables from `data_dir` into the lake, partitioned by day. Only rows in the lake can be archived."""
    if existing := [name for name in tables if get_hot_table(lake, name).exists()]:
        raise FileExistsError(f"the lake already holds {', '.join(existing)}")
    copy_tasks = [
        partial(lake.add_raw, name, read_input(lake.spark, data_dir, name))
        for name in tables
    ]
    run_concurrently(lake.spark, copy_tasks)


def nightly_archive(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    dry_run: bool = False,
) -> DataFrame:
    """Archive a scratch copy of `data_dir`; return a receipt per table and day, with the remaining hot row count."""
    lake = Lake.scratch(spark, settings=settings)
    copy_inputs(lake, data_dir)
    receipts = run_nightly(lake, dry_run=dry_run)

    def read_hot_rows(name: str) -> DataFrame:
        return get_hot_table(lake, name).read().select(lit(name).alias("table_name"))

    hot_rows = union_all(
        run_concurrently(
            spark, [partial(read_hot_rows, name) for name in ARCHIVED_TABLES]
        )
    )
    return receipts.join(
        hot_rows.groupBy("table_name").count(), "table_name", "left"
    ).selectExpr(
        "table_name",
        "day",
        "row_count",
        "archived_rows",
        "true AS verified",
        f"state = '{PURGED}' AS purged",
        "zeroifnull(count) AS hot_rows_left",
        "checksum",
        "object_path",
    )


def loader_table_archive(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = TWO_MONTHS_LATER_SETTINGS,
    loaders: Sequence[Loader] = SNAPSHOT_LOADERS,
    dry_run: bool = False,
) -> DataFrame:
    """Archive saved responses and loaded snapshots, reload, rebuild the reserve mart, and count rows by day and tier.

    Tables are reported by loader name. Reserve tables also include the rebuilt mart's totals for their version.
    """
    lake = Lake.scratch(spark, settings=settings)
    copy_inputs(lake, data_dir, ["api_responses"])

    def run_loader(loader: Loader) -> None:
        loader.run(
            (
                lake
                if isinstance(loader, ResponseLoader)
                else replace(lake, data_dir=data_dir)
            ),
            reload=True,
        )

    def read_tiers(table_name: str, label: str) -> DataFrame:
        tiers = {
            "hot": get_hot_table(lake, table_name),
            "archived": get_archive_table(lake, table_name),
        }
        dfs = [
            table.read().select("day", lit(tier).alias("tier"))
            for tier, table in tiers.items()
            if table.exists()
        ]
        return union_all(dfs).withColumn("table_name", lit(label))

    labels = {"api_responses": "api_responses"} | {
        loader.table.name: loader.name for loader in loaders
    }
    run_concurrently(spark, [partial(run_loader, loader) for loader in loaders])
    run_nightly(lake, list(labels), dry_run)
    run_concurrently(spark, [partial(run_loader, loader) for loader in loaders])

    loader_name = (
        when(col("version") == "v3", RESERVES_V3.name)
        .otherwise(RESERVES_V4.name)
        .alias("table_name")
    )
    closes = build_mart(lake, MARTS["reserve_daily"]).groupBy(loader_name, "day")
    mart_totals = closes.agg(
        count("*").alias("rebuilt_closes"),
        F.sum("supply_usd").alias("rebuilt_supply_usd"),
    )
    counts = [
        count_if(col("tier") == tier).alias(f"{tier}_rows")
        for tier in ("archived", "hot")
    ]
    daily_counts = (
        union_all(read_tiers(*pair) for pair in labels.items())
        .groupBy("table_name", "day")
        .agg(*counts)
    )
    is_reserve_table = col("table_name").isin(RESERVES_V3.name, RESERVES_V4.name)
    report = daily_counts.join(mart_totals, ["table_name", "day"], "left")
    return report.withColumn(
        "rebuilt_closes", when(is_reserve_table, zeroifnull("rebuilt_closes"))
    )
