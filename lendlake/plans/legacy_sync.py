"""Sync the legacy RWA database as a logged job, so that health checks detect failures, lag and recovery."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_if, expr, lit, max_by, row_number, struct

from lendlake.archive.tiers import read_all_tiers
from lendlake.functions.times import age_hours
from lendlake.ingest import legacy
from lendlake.ingest.loading import Source
from lendlake.monitoring.health import check_health
from lendlake.monitoring.ledger import SOURCE_STATUS, refresh_source_status, run_ledger
from lendlake.monitoring.run_log import IDS_PER_SECOND, RunLog
from lendlake.session import checkpoint_df
from lendlake.sources.lake import Lake, read_input

logger = logging.getLogger(__name__)

SYNC_JOB = "rwa.import_legacy"
LEGACY_DB_SOURCE = Source(legacy.LEGACY_SOURCE, 2.0)


@dataclass(frozen=True)
class OldDatabase:
    """The legacy history tables, the series to sync from them, and the asset registry."""

    history: legacy.Tables
    series: Sequence[str]
    registry: legacy.Tables

    @classmethod
    def exported_to(cls, spark: SparkSession, export_dir: str) -> OldDatabase:
        """Read the `legacy_history` and `asset_registry` tables from an export directory."""
        history = read_input(spark, export_dir, "legacy_history")
        return cls(
            history,
            legacy.list_history_series(history),
            read_input(spark, export_dir, "asset_registry"),
        )

    def sync(
        self, lake: Lake, run_id: int, full: bool = False
    ) -> list[legacy.ImportReceipt]:
        """Sync the history tables, then refresh the dimensions, and return an import receipt for each table."""
        history_receipts = legacy.sync_history(
            lake, self.history, self.series, run_id, full
        )
        return history_receipts + legacy.sync_dimensions(lake, self.registry, run_id)


def run_legacy_sync(
    lake: Lake,
    connect: Callable[[], OldDatabase],
    clock: Callable[[], datetime] | None = None,
) -> tuple[int, str | None]:
    """Sync incrementally, log the run and source status, and return the number of history rows written and any error.

    Connection failures and per-table failures are both returned as error text rather than raised.
    """
    run_log = RunLog(lake, [SYNC_JOB], clock, first_number=IDS_PER_SECOND - 1)
    prior_rows_written = run_log.rows_of_earlier_attempts().get(SYNC_JOB, 0)
    run_log.start(SYNC_JOB)
    run_log.flush()
    try:
        receipts = connect().sync(lake, run_log.run_id(SYNC_JOB))
    except Exception as error:
        logger.exception("could not sync the old database")
        receipts = [
            legacy.ImportReceipt(
                "database", error_text=f"{type(error).__name__}: {error}"
            )
        ]
    rows_written = sum(
        receipt.rows_written
        for receipt in receipts
        if receipt.table_kind == legacy.HISTORY
    )
    errors = [
        f"{receipt.source_table}: {receipt.error_text}"
        for receipt in receipts
        if receipt.error_text is not None
    ]
    error_text = "; ".join(errors) or None
    run_log.finish(
        SYNC_JOB, prior_rows_written + rows_written, error_text, LEGACY_DB_SOURCE
    )
    run_log.flush()
    refresh_source_status(lake, LEGACY_DB_SOURCE.source_id)
    return rows_written, error_text


def read_sync_audit_log(lake: Lake) -> DataFrame:
    """Return the import receipt for each logged sync and table, with the run's number, status and rows written."""
    # The window has one row per run.
    run_no = (
        row_number().over(Window.partitionBy("job").orderBy("run_id")).alias("run_no")
    )
    syncs = run_ledger(lake.raw("run_events")).filter(col("job") == SYNC_JOB)
    runs = syncs.select(
        "run_id",
        run_no,
        *[col(name).alias(f"run_{name}") for name in ("status", "rows_written")],
    )
    return runs.join(lake.table(legacy.RECEIPTS).read(), "run_id").selectExpr(
        "run_no",
        "table_kind",
        "source_table AS table_name",
        "status",
        "rows_read",
        "rows_written",
        "target_rows",
        "run_status",
        "run_rows_written",
    )


def get_sync_health(lake: Lake) -> DataFrame:
    """Return a one-row summary of the latest logged sync run and the health check findings at `settings.now`."""
    runs = run_ledger(lake.raw("run_events"))
    sources = lake.table(SOURCE_STATUS).read()
    findings = check_health(runs, sources, lake.settings, require_build=False).findings
    latest_run = runs.filter(col("job") == SYNC_JOB).agg(
        max_by(struct("status", "rows_written"), "run_id")
    )
    is_legacy_db = (col("product") == SYNC_JOB.partition(".")[0]) & (
        col("source_id") == LEGACY_DB_SOURCE.source_id
    )
    summary = findings.agg(
        count_if(col("finding") == "failed_job").alias("failed_jobs"),
        count_if(col("finding") == "stale_source").alias("stale_sources"),
    ).withColumns(
        {
            "run": latest_run.scalar(),
            "source": sources.filter(is_legacy_db).select(struct("*")).scalar(),
        }
    )
    report = summary.select(
        lit(lake.settings.now).alias("checked_at"),
        col("run.status").alias("run_status"),
        col("source.last_status").alias("source_status"),
        "run.rows_written",
        lit(read_all_tiers(lake, "legacy_history").count())
        .cast("bigint")
        .alias("target_rows"),
        age_hours("source.last_seen_at", lake.settings.now).alias("age_hours"),
        "failed_jobs",
        "stale_sources",
        expr("failed_jobs + stale_sources = 0 AS healthy"),
    )
    return checkpoint_df(report)
