"""Archive late-arriving rows for days that have already been purged.

A day's initial export is segment 1 and is never overwritten. Each later nightly run that finds hot rows for that day
appends a segment: additional files in the same partition folder, so they are visible to every archive reader.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from lendlake.archive import archiver
from lendlake.archive.archiver import PURGED, PURGING
from lendlake.archive.tiers import get_archive_table, get_hot_table
from lendlake.operators.joins import union_all
from lendlake.sources.lake import Lake
from lendlake.sources.literals import create_literal_df
from lendlake.sources.table import TableSpec, rebalance_by_partition

LATE_SEGMENTS = TableSpec(
    "archive_segments", ["table_name", "day", "segment_no"], partition=None, layer="ops"
)


class Segment(NamedTuple):
    """Receipt for one day's late-arriving rows archived in a single run. Its file names are prefixed with `label`."""

    table_name: str
    day: date
    segment_no: int
    row_count: int
    checksum: str
    label: str
    object_path: str
    archived_on: date
    verified_at: datetime
    state: str = PURGING
    purged_at: datetime | None = None


_SEGMENT_SCHEMA = """
    table_name STRING, day DATE, segment_no INT, row_count BIGINT, checksum STRING, label STRING, object_path STRING,
    archived_on DATE, verified_at TIMESTAMP, state STRING, purged_at TIMESTAMP
"""


def archive_late_rows(
    lake: Lake, name: str, purged_days: Collection[date], clock: Callable[[], datetime]
) -> None:
    """Move hot rows for purged days past retention into one new segment per day, preserving duplicates.

    Segments are verified in staging, and a mismatch raises `ArchiveMismatch` with both tiers unchanged.
    Receipts are written before the files are committed, so the next run can recover from an interruption.
    """
    hot_table = get_hot_table(lake, name)
    archive = get_archive_table(lake, name)
    settings = lake.settings
    last_segment_by_day = {
        segment.day: segment.segment_no
        for segment in sorted(_recover_segments(lake, name, clock))
    }
    eligible_days = [
        day
        for day in hot_table.days()
        if day in purged_days and day < settings.first_hot_day
    ]
    if not (files := hot_table.files(eligible_days[: settings.max_archive_days])):
        return
    late_df = hot_table.read_files(files)
    label = f"segment-{uuid.uuid4().hex}"

    def build_segment(comparison: archiver.TierComparison) -> Segment:
        day = comparison.day
        audit_fields = (
            comparison.archived_rows,
            comparison.checksum,
            label,
            f"{archive.partition_folder(day).path}/{label}-*",
        )
        return Segment(
            name,
            day,
            last_segment_by_day.get(day, 1) + 1,
            *audit_fields,
            settings.today,
            clock(),
        )

    with archive.write_aside(rebalance_by_partition(late_df, "day")) as staging_dir:
        comparisons = archiver.compare_days(
            late_df, lake.spark.read.schema(late_df.schema).parquet(staging_dir.path)
        )
        if failed_days := [result.day for result in comparisons if not result.verified]:
            raise archiver.ArchiveMismatch({name: failed_days})
        segments = list(map(build_segment, comparisons))
        _upsert_segments(lake, segments)
        archive.swap(staging_dir, label)
    hot_table.retire(files)
    _upsert_segments(lake, segments, state=PURGED, purged_at=clock())


def read_segment_receipts(lake: Lake, name: str) -> DataFrame:
    """Return a table's receipts, one per day and segment, with the day's total archived row count as `day_rows`."""
    first_segments_df = archiver.read_receipts(lake).withColumns(
        {
            "segment_no": lit(1),
            "row_count": col("archived_rows"),
            "object_path": expr("object_path || '/part-*'"),
        }
    )
    late_segments = lake.table(LATE_SEGMENTS)
    receipts_df = union_all(
        [first_segments_df, late_segments.read()]
        if late_segments.exists()
        else [first_segments_df]
    ).filter(col("table_name") == name)
    daily_counts_df = (
        get_archive_table(lake, name)
        .read()
        .groupBy("day")
        .agg(count("*").alias("day_rows"))
    )
    return receipts_df.join(daily_counts_df, "day", "left").select(
        "day",
        "segment_no",
        "archived_on",
        "row_count",
        "day_rows",
        "checksum",
        "object_path",
    )


def _recover_segments(
    lake: Lake, name: str, clock: Callable[[], datetime]
) -> list[Segment]:
    """Complete any interrupted purges and return the late segments committed to the archive.

    A receipt whose files were never committed is omitted, so it is overwritten when its day is reprocessed.
    """
    table = lake.table(LATE_SEGMENTS)
    archive = get_archive_table(lake, name)
    table.recover()
    if not table.exists():
        return []
    segments = [
        Segment(**row)
        for row in table.read().filter(col("table_name") == name).toArrow().to_pylist()
    ]
    interrupted = [segment for segment in segments if segment.state == PURGING]
    active_files = archive.files([segment.day for segment in interrupted])
    files_by_segment = {
        segment: files
        for segment in interrupted
        if (
            files := [
                file
                for file in active_files
                if f"{segment.day}/{segment.label}" in file
            ]
        )
    }
    if files_by_segment:
        archived_df = archive.read_files(
            [file for files in files_by_segment.values() for file in files]
        )
        archiver.finish_purge(
            lake, name, archived_df, [segment.day for segment in files_by_segment]
        )
        _upsert_segments(lake, list(files_by_segment), state=PURGED, purged_at=clock())
    return [
        segment
        for segment in segments
        if segment.state == PURGED or segment in files_by_segment
    ]


def _upsert_segments(lake: Lake, segments: Sequence[Segment], **updates) -> None:
    lake.table(LATE_SEGMENTS).merge(
        create_literal_df(
            lake.spark,
            [segment._replace(**updates) for segment in segments],
            _SEGMENT_SCHEMA,
        )
    )
