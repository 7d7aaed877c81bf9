"""Find row-level mismatches between an archive and its hot table, and repair the affected partitions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from lendlake.archive import archiver
from lendlake.archive.tiers import get_archive_table
from lendlake.operators.joins import broadcast_if_small, semi_join, union_all
from lendlake.operators.reconcile import IS_COPY, diff_by_key, find_mismatch_candidates
from lendlake.session import checkpoint_df
from lendlake.sources.lake import Lake
from lendlake.sources.table import TableSpec


def get_mismatch_table_spec(name: str) -> TableSpec:
    """Return the spec of the table that stores full mismatched rows with their `tier` and `found_at` timestamp."""
    return TableSpec(
        name, ["found_at", "day"], partition=None, layer="ops/archive_differences"
    )


def find_mismatched_days(lake: Lake, name: str, before: date = date.max) -> list[date]:
    """Return the days on which the tiers differ. Purged days are skipped, as they have no hot copy to compare."""
    closed_days = sorted(archiver.get_closed_days(name, archiver.load_receipts(lake)))
    is_open = ~col("day").isin(closed_days) & (col("day") < before)
    tier_dfs = (
        df.filter(is_open)
        for df in (lake.raw(name), get_archive_table(lake, name).read())
    )
    return [
        result.day
        for result in archiver.compare_days(*tier_dfs, archiver.get_json_columns(name))
        if not result.verified
    ]


def diff_archive(lake: Lake, name: str, days: Sequence[date]) -> DataFrame:
    """Return one diff row per mismatched day and key, and persist the underlying rows for auditing."""
    archive = get_archive_table(lake, name)
    json_columns = archiver.get_json_columns(name)
    keys = ["day", *archive.spec.keys]
    candidates_df = find_mismatch_candidates(
        lake.raw(name).filter(col("day").isin(days)),
        archive.read(days),
        keys,
        json_columns,
    )
    diff_df = checkpoint_df(diff_by_key(candidates_df, keys, json_columns))
    if days:
        audit_columns = {
            "tier": when(col(IS_COPY), "archive").otherwise("hot"),
            "found_at": lit(lake.settings.now),
        }
        lake.table(get_mismatch_table_spec(name)).merge(
            semi_join(candidates_df, diff_df, keys)
            .withColumns(audit_columns)
            .drop(IS_COPY)
        )
    return diff_df.withColumnsRenamed(
        {"original_rows": "hot_rows", "copy_rows": "archived_rows"}
    )


def repair_archive(lake: Lake, name: str, before: date = date.max) -> DataFrame:
    """Rewrite only the mismatched partitions from the hot table, verify them and write their receipts.

    Returns the differences found, each with `repaired_rows`, the archive's row count for that key after the repair.
    """
    archive = get_archive_table(lake, name)
    days = find_mismatched_days(lake, name, before)
    keys = ["day", *archive.spec.keys]
    diff_df = diff_archive(lake, name, days)
    if days:
        archive.replace_partitions(lake.raw(name).filter(col("day").isin(days)))
        if (
            failures := archiver.verify_archive(lake, name, days)
            .filter("NOT verified")
            .collect()
        ):
            raise archiver.ArchiveMismatch({name: [row.day for row in failures]})
    repaired_df = semi_join(
        archive.read(days), broadcast_if_small(diff_df.select(*keys)), keys
    )
    diff_aggs = [
        F.max(column).alias(column) for column in diff_df.columns if column not in keys
    ]
    combined_df = union_all(
        [diff_df, repaired_df.select(*keys, lit(1).alias("repaired"))]
    )
    return combined_df.groupBy(*keys).agg(
        *diff_aggs, count("repaired").alias("repaired_rows")
    )
