"""Incremental reads of raw tables: find newly arrived files without rescanning processed data."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from lendlake.functions.times import utc_day
from lendlake.sources.lake import Lake
from lendlake.sources.schemas import RAW_TABLES


class FileCursor:
    """Tracks which files of a raw table a consumer has processed.

    The cursor stores the latest processed file modification time and a digest of the files up to that time. It tracks
    files rather than rows, so late-arriving rows are always found. Any change to the older files, such as a file moved
    in with an old modification time, invalidates the cursor and requires a full scan.
    """

    def __init__(self, lake: Lake, table: str, consumer: str) -> None:
        self._lake = lake
        self._table = RAW_TABLES[table]
        self._note = f"arrivals-{table}-{consumer}"
        self._before, self._now = None, None
        if (files := lake.raw_files(table)) is not None:
            previous = lake.note(self._note)
            mtime = unix_micros("modificationTime")
            file_hash = xxhash64("path", "length", mtime)
            seen_hash = when(mtime <= lit(previous and previous["time"]), file_hash)
            max_mtime, digest, seen_digest = files.agg(
                F.max(mtime), bit_xor(file_hash), bit_xor(seen_hash)
            ).first()
            self._now = {"time": max_mtime, "digest": digest}
            self._before = (
                previous
                if seen_digest is not None and seen_digest == previous["digest"]
                else None
            )

    @property
    def is_known(self) -> bool:
        """Whether a valid cursor exists. Without one, any row may be new."""
        return self._before is not None

    @property
    def is_idle(self) -> bool:
        """Whether the files are unchanged since the cursor was last advanced."""
        return self.is_known and self._before["digest"] == self._now["digest"]

    @property
    def remembered(self) -> Any:
        """The consumer state saved with the cursor. Requires a valid cursor."""
        return self._before["remembered"]

    def rows(self) -> DataFrame:
        """Read the files modified after the cursor. Requires a valid cursor."""
        reader = self._lake.spark.read.schema(self._table.schema).option(
            "recursiveFileLookup", True
        )
        is_new = col("_metadata.file_modification_time") > timestamp_micros(
            lit(self._before["time"])
        )
        paths = [
            folder.path for folder in self._lake.raw_folders(self._table.spec.name)
        ]
        return (
            reader.parquet(*paths)
            .filter(is_new)
            .withColumn("day", utc_day(self._table.time))
        )

    def advance(self, remembered: Any = None) -> None:
        """Advance the cursor past the files listed at construction. Call this after they have been processed."""
        if self._now:
            self._lake.set_note(self._note, self._now | {"remembered": remembered})

    def forget(self) -> None:
        """Invalidate the stored cursor until the next `advance`. Call this before rewriting data that depends on it."""
        self._lake.set_note(self._note, None)
