"""Telling which days of a stored table have changed, from the names of its files alone.

Data files never change and no name is used twice. So whatever was worked out from a day's rows holds for as long as
that day has the same files, whichever job appends, merges, compacts, retires or archives.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from lendlake.sources.folder import list_input_files
from lendlake.sources.lake import Lake
from lendlake.sources.table import NULL_PARTITION, folder_of

# Stands for the day of all files of a table that is not partitioned by day.
_UNPARTITIONED_KEY = "all"
_UNDATED_PARTITIONS = {_UNPARTITIONED_KEY, NULL_PARTITION}


def day_partition_value() -> Column:
    """A row's day as the name of its folder has it."""
    return coalesce(col("day").cast("string"), lit(NULL_PARTITION))


def group_files_by_day(files: Iterable[str]) -> dict[str, list[str]]:
    """Files by the name of their day. A day may have some in each tier."""
    days = defaultdict(list)
    for file in files:
        column, _, value = folder_of(file).partition("=")
        days[value if column == "day" else _UNPARTITIONED_KEY].append(file)
    return dict(days)


def hash_file_paths(files: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(files).encode()).hexdigest()


def compute_day_digests(stored: DataFrame) -> dict[str, str]:
    """A digest of each day's files among those that some rows are read from. This runs no job."""
    return {
        day: hash_file_paths(files)
        for day, files in group_files_by_day(list_input_files(stored)).items()
    }


def find_first_changed_day(
    before: Mapping[str, str] | None, now: Mapping[str, str]
) -> date | None:
    """The first day that was added, rewritten or lost, or `date.max`. None if no day can bound the change."""
    if before is None or _UNDATED_PARTITIONS & {*before, *now}:
        return None
    return min(
        (date.fromisoformat(day) for day, _ in before.items() ^ now.items()),
        default=date.max,
    )


@dataclass(frozen=True)
class RowCounts:
    """The rows of a table, by the name of their day."""

    by_day: Mapping[str, int]

    def total(self, since: date | None = None) -> int:
        """The rows from day `since` on, or all of them, with those that have no day."""
        if since is None:
            return sum(self.by_day.values())
        return sum(
            rows
            for day, rows in self.by_day.items()
            if day not in _UNDATED_PARTITIONS and _is_on_or_after(day, since)
        )


def count_rows(lake: Lake, name: str, stored: DataFrame) -> RowCounts:
    """Count a stored table, or a fixed filter of one, reading only the days that changed since the last such count."""
    note = f"row-counts-{name}"
    digests = compute_day_digests(stored)
    counts = {
        day: rows
        for day, digest, rows in lake.note(note) or ()
        if digests.get(day) == digest
    }
    if changed := sorted(digests.keys() - counts.keys()):
        if _UNPARTITIONED_KEY in digests:
            found = {_UNPARTITIONED_KEY: stored.count()}
        else:
            found = dict(
                stored.filter(day_partition_value().isin(changed))
                .groupBy(day_partition_value())
                .count()
                .collect()
            )
        counts |= {day: found.get(day, 0) for day in changed}
        lake.set_note(note, [(day, digests[day], rows) for day, rows in counts.items()])
    return RowCounts(counts)


def _is_on_or_after(day: str, since: date) -> bool:
    # Names sort like their days, except that a year after 9999 starts with a plus sign.
    return day.startswith("+") or day >= since.isoformat()
