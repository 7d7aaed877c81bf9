"""Archival steps for a single table: plan, export, verify and purge, with one receipt per day.

Only days and their digests are collected to the driver, so planning cost does not grow with the row count.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lendlake.archive.tiers import get_archive_table, get_hot_table
from lendlake.operators.digest import content_digest
from lendlake.operators.joins import union_all
from lendlake.sources.lake import Lake
from lendlake.sources.literals import create_literal_df, create_empty_df
from lendlake.sources.schemas import RAW_TABLES
from lendlake.sources.table import TableSpec

logger = logging.getLogger(__name__)

RECEIPTS = TableSpec(
    "archive_receipts", ["table_name", "day"], partition=None, layer="ops"
)

# Receipt states. From PURGING onward the archive partition may be the only copy, so it is never overwritten.
VERIFIED = "verified"
PURGING = "purging"
PURGED = "purged"


class ArchiveMismatch(RuntimeError):
    """Raised when archived days fail read-back verification. No rows from those days have been purged."""

    def __init__(self, failed_days: Mapping[str, Sequence[date]]) -> None:
        super().__init__(
            "; ".join(
                f"{name}: {', '.join(map(str, days))}"
                for name, days in failed_days.items()
            )
        )
        self.failed_days = failed_days


class ArchiveReceipt(NamedTuple):
    """Audit record that an archived day was verified against the hot table, with a timestamp for each step."""

    table_name: str
    day: date
    row_count: int
    archived_rows: int
    checksum: str
    object_path: str
    archived_on: date
    state: str = VERIFIED
    size_bytes: int | None = None
    exported_at: datetime | None = None
    verified_at: datetime | None = None
    purged_at: datetime | None = None


_RECEIPT_SCHEMA = """
    table_name STRING, day DATE, row_count BIGINT, archived_rows BIGINT, checksum STRING, object_path STRING,
    archived_on DATE, state STRING, size_bytes BIGINT, exported_at TIMESTAMP, verified_at TIMESTAMP, purged_at TIMESTAMP
"""


class TierComparison(NamedTuple):
    """Result of comparing one day across both tiers, with the checksum of its hot rows."""

    day: date
    hot_rows: int
    archived_rows: int
    verified: bool
    checksum: str


_COMPARISON_SCHEMA = (
    "day DATE, hot_rows BIGINT, archived_rows BIGINT, verified BOOLEAN, checksum STRING"
)


@dataclass(frozen=True)
class TableExport:
    """Result of exporting and verifying one table, before the purge."""

    table_name: str
    # Snapshot of the hot files that were compared. The purge removes only these files.
    snapshot: DataFrame
    verified: Sequence[ArchiveReceipt] = ()
    failed_days: Sequence[date] = ()
    # Days with an interrupted purge that no longer match the archive. Their late-arriving rows stay in the hot tier.
    abandoned: Sequence[ArchiveReceipt] = ()


def read_receipts(lake: Lake) -> DataFrame:
    """Return all receipts, or an empty DataFrame before the first nightly run."""
    table = lake.table(RECEIPTS)
    return (
        table.read() if table.exists() else create_empty_df(lake.spark, _RECEIPT_SCHEMA)
    )


def load_receipts(lake: Lake) -> list[ArchiveReceipt]:
    """Recover any interrupted receipt write, then collect all receipts, one per table and archived day."""
    table = lake.table(RECEIPTS)
    table.recover()
    return (
        [ArchiveReceipt(**row) for row in table.read().toArrow().to_pylist()]
        if table.exists()
        else []
    )


def get_closed_days(name: str, receipts: Sequence[ArchiveReceipt]) -> set[date]:
    """Return the days of a table whose purge has started or completed."""
    return {
        receipt.day
        for receipt in receipts
        if receipt.table_name == name and receipt.state != VERIFIED
    }


def write_receipts(
    lake: Lake,
    receipts: Sequence[ArchiveReceipt],
    state: str,
    purged_at: datetime | None = None,
) -> None:
    """Upsert receipts in the given state."""
    if receipts:
        rows = [
            receipt._replace(state=state, purged_at=purged_at) for receipt in receipts
        ]
        lake.table(RECEIPTS).merge(create_literal_df(lake.spark, rows, _RECEIPT_SCHEMA))


def compare_days(
    hot: DataFrame, archived: DataFrame, json_columns: Collection[str] = ()
) -> list[TierComparison]:
    """Check, for each day in `hot`, whether `archived` contains the same rows, including duplicates.

    JSON key order and whitespace are ignored. Parsing is expensive, so it only runs for days whose raw checksums differ.
    """
    combined_df = union_all(
        [
            hot.withColumn("_tier", lit("hot")),
            archived.select(*hot.columns, lit("archive").alias("_tier")),
        ]
    )
    comparisons = _compare_tiers(combined_df, json_columns=())
    recheck_days = [
        day
        for day, result in comparisons.items()
        if not result.verified and result.hot_rows == result.archived_rows
    ]
    if recheck_days and json_columns:
        for day, result in _compare_tiers(
            combined_df.filter(col("day").isin(recheck_days)), json_columns
        ).items():
            comparisons[day] = comparisons[day]._replace(verified=result.verified)
    return sorted(comparisons.values())


def get_json_columns(name: str) -> Sequence[str]:
    return RAW_TABLES[name].json_columns if name in RAW_TABLES else ()


def get_days_to_archive(
    lake: Lake, name: str, receipts: Sequence[ArchiveReceipt]
) -> list[date]:
    """Return the oldest days past hot retention whose purge has not started, up to `max_archive_days`."""
    closed_days = get_closed_days(name, receipts)
    eligible_days = [
        day
        for day in get_hot_table(lake, name).days()
        if day < lake.settings.first_hot_day and day not in closed_days
    ]
    return eligible_days[: lake.settings.max_archive_days]


def export_table(
    lake: Lake,
    name: str,
    receipts: Sequence[ArchiveReceipt],
    clock: Callable[[], datetime],
) -> TableExport:
    """Export the planned days to the archive, then verify them and any day whose purge was interrupted."""
    planned_days = get_days_to_archive(lake, name, receipts)
    interrupted = {
        receipt.day: receipt
        for receipt in receipts
        if receipt.table_name == name and receipt.state == PURGING
    }
    days = [*planned_days, *interrupted]
    snapshot_df = get_hot_table(lake, name).snapshot(days)
    archive = get_archive_table(lake, name)
    if not days:
        return TableExport(name, snapshot_df)

    hot_df = snapshot_df.drop("_file")
    if planned_days:
        archive.replace_partitions(
            hot_df.filter(col("day").isin(planned_days)) if interrupted else hot_df
        )
    exported_at = clock()
    comparisons = compare_days(hot_df, archive.read(days), get_json_columns(name))
    timestamps = exported_at, clock()
    verified_receipts = {
        row.day: interrupted.get(row.day)
        or _build_receipt(lake, name, row, *timestamps)
        for row in comparisons
        if row.verified
    }
    return TableExport(
        name,
        snapshot_df,
        verified=list(verified_receipts.values()),
        failed_days=sorted(
            row.day
            for row in comparisons
            if not row.verified and row.day not in interrupted
        ),
        abandoned=[
            receipt
            for day, receipt in interrupted.items()
            if day not in verified_receipts
        ],
    )


def purge(lake: Lake, export: TableExport) -> None:
    """Remove an export's verified days from the hot table."""
    get_hot_table(lake, export.table_name).purge(
        export.snapshot, [receipt.day for receipt in export.verified]
    )
    if days := [receipt.day for receipt in export.abandoned]:
        finish_purge(
            lake,
            export.table_name,
            get_archive_table(lake, export.table_name).read(days),
            days,
        )


def finish_purge(
    lake: Lake, name: str, archived: DataFrame, days: Collection[date]
) -> None:
    """Resume an interrupted purge of the archived rows, keeping any late-arriving rows in the hot table.

    Each day is purged atomically, so a day is still pending if the hot table contains all of its archived rows.
    """
    hot_table = get_hot_table(lake, name)
    hot_df = hot_table.read(days)
    archived = union_all([archived, hot_df.limit(0)]).select(*hot_df.columns)
    purged_days = {
        row.day for row in archived.exceptAll(hot_df).select("day").distinct().collect()
    }
    if pending_days := set(days) - purged_days:
        with hot_table.write_aside(
            hot_table.read(pending_days).exceptAll(archived)
        ) as staging_dir:
            hot_table.swap(
                staging_dir, f"late-{uuid.uuid4().hex}", hot_table.files(pending_days)
            )


def verify_archive(
    lake: Lake, name: str, days: Sequence[date] | None = None
) -> DataFrame:
    """Compare all or selected days of a raw table with its archive and write receipts for matches, without purging."""
    hot_df = (
        lake.raw(name) if days is None else lake.raw(name).filter(col("day").isin(days))
    )
    comparisons = compare_days(
        hot_df, get_archive_table(lake, name).read(days), get_json_columns(name)
    )
    receipts = load_receipts(lake)
    closed_days = get_closed_days(name, receipts)
    open_comparisons = [
        result for result in comparisons if result.day not in closed_days
    ]
    export_times = {
        receipt.day: receipt.exported_at
        for receipt in receipts
        if receipt.table_name == name
    }
    verified_receipts = [
        _build_receipt(
            lake, name, result, export_times.get(result.day), lake.settings.now
        )
        for result in open_comparisons
        if result.verified
    ]
    write_receipts(lake, verified_receipts, VERIFIED)
    if failed_days := [
        str(result.day) for result in open_comparisons if not result.verified
    ]:
        logger.warning(
            "the archive of %s differs on %d days: %s",
            name,
            len(failed_days),
            ", ".join(failed_days),
        )
    return create_literal_df(
        lake.spark, open_comparisons, _COMPARISON_SCHEMA
    ).selectExpr(
        "day",
        "hot_rows",
        "archived_rows",
        "hot_rows = archived_rows AS counts_match",
        "verified",
    )


def stranded_rows(lake: Lake, name: str) -> DataFrame:
    """Return each purged day's archived row count and `stranded_rows`, the count of late rows still in the hot tier."""
    purged_df = read_receipts(lake).filter(
        (col("table_name") == name) & (col("state") == PURGED)
    )
    expired_df = (
        get_hot_table(lake, name)
        .read()
        .filter(col("day") < lake.settings.first_hot_day)
    )
    return purged_df.join(expired_df.groupBy("day").count(), "day", "left").selectExpr(
        "day", "archived_on", "archived_rows", "zeroifnull(count) AS stranded_rows"
    )


def _compare_tiers(
    combined_df: DataFrame, json_columns: Collection[str]
) -> dict[date, TierComparison]:
    digests = content_digest(combined_df, ["day", "_tier"], json_columns).collect()
    archive_digests = {
        day: (row_count, checksum)
        for day, tier, row_count, checksum in digests
        if tier == "archive"
    }
    return {
        day: TierComparison(
            day,
            row_count,
            archive_digests.get(day, [0])[0],
            archive_digests.get(day) == (row_count, checksum),
            checksum,
        )
        for day, tier, row_count, checksum in digests
        if tier == "hot"
    }


def _build_receipt(
    lake: Lake,
    name: str,
    comparison: TierComparison,
    exported_at: datetime | None,
    verified_at: datetime,
) -> ArchiveReceipt:
    folder = get_archive_table(lake, name).partition_folder(comparison.day)
    audit_fields = (
        comparison.hot_rows,
        comparison.archived_rows,
        comparison.checksum,
        folder.path,
    )
    return ArchiveReceipt(
        name,
        comparison.day,
        *audit_fields,
        lake.settings.today,
        VERIFIED,
        folder.size(),
        exported_at,
        verified_at,
    )
