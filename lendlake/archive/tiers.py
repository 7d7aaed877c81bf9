"""Unified reads across the hot and archive tiers of a raw table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lendlake.functions.times import utc_day
from lendlake.operators.joins import broadcast_if_small, semi_join, anti_join, union_all
from lendlake.sources.folder import list_input_files
from lendlake.sources.key_index import KeyIndex
from lendlake.sources.lake import Lake, filter_since_day
from lendlake.sources.schemas import LOADED_SNAPSHOTS, RAW_TABLES
from lendlake.sources.table import Table

# The feeds that age out of the hot tier. Marts are never archived.
ARCHIVED_TABLES = (
    "position_snapshots",
    "market_snapshots",
    "vault_snapshots",
    "token_readings",
    "pool_snapshots",
    "tvl_versions",
    "liquidation_events",
    "legacy_history",
)
# Stored API responses and the snapshots loaded from them can also be archived.
LOADER_TABLES = ("api_responses", *LOADED_SNAPSHOTS)

_SPECS = {name: table.spec for name, table in RAW_TABLES.items()} | LOADED_SNAPSHOTS


def get_hot_table(lake: Lake, name: str) -> Table:
    """Return the lake-managed hot tier of a raw table. The input folder is never archived."""
    return lake.table(_SPECS[name])


def get_archive_table(lake: Lake, name: str) -> Table:
    """Return the archive tier of a raw table: zstd-compressed Parquet, partitioned by day."""
    return lake.table(replace(_SPECS[name], layer="archive", compression="zstd"))


def has_archive(lake: Lake, name: str) -> bool:
    return name in _SPECS and get_archive_table(lake, name).exists()


def exclude_archived_rows(
    lake: Lake, name: str, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose key is already archived for their day, so reloading old input does not restore purged rows."""
    if not has_archive(lake, name):
        return df
    archived_df = get_archive_table(lake, name).read_partitions_of(df)
    return (
        anti_join(df, archived_df, keys)
        if set(keys) <= set(archived_df.columns)
        else df
    )


def read_all_tiers(lake: Lake, name: str, since: date | None = None) -> DataFrame:
    """Read a raw table across both tiers from day `since` onward, so a full rebuild includes archived rows."""
    if not has_archive(lake, name):
        return _read_hot_rows(lake, name, since)
    return read_with_tier_flags(lake, name, since).drop("in_hot", "in_archive")


def read_by_key(lake: Lake, name: str, keys_df: DataFrame) -> DataFrame:
    """Look up a raw table's rows by key across all days and tiers, using the key index to prune files.

    A row that has been exported but not yet purged is returned once from each tier.
    """
    df = read_all_tiers(lake, name)
    table_def = RAW_TABLES[name]
    if lake.raw_folders(name):
        files = KeyIndex(lake.root, name, keys_df.columns).files_holding(
            list_input_files(df), keys_df
        )
        pruned_df = (
            lake.spark.read.schema(table_def.schema).parquet(*files)
            if files
            else df.limit(0)
        )
        df = pruned_df.withColumn("day", utc_day(table_def.time))
    return semi_join(df, broadcast_if_small(keys_df), keys_df.columns)


def read_with_tier_flags(lake: Lake, name: str, since: date | None = None) -> DataFrame:
    """Read a raw table across both tiers, adding `in_hot` and `in_archive` flags.

    A day exists in both tiers between export and purge. Only those days are joined, to avoid double-counting rows.
    """
    hot_df = _read_hot_rows(lake, name, since)
    archive = get_archive_table(lake, name)
    archived_days = {day for day in archive.days() if since is None or day >= since}
    overlap_days = archived_days & set(get_hot_table(lake, name).days())
    is_overlap = col("day").isin(list(overlap_days))

    dfs = [_with_flags(hot_df.filter(~is_overlap), in_hot=True, in_archive=False)]
    if archived_days - overlap_days:
        dfs.append(
            _with_flags(
                archive.read(archived_days - overlap_days),
                in_hot=False,
                in_archive=True,
            )
        )
    if overlap_days:
        keys = list(archive.spec.keys)
        exported_df = archive.read(overlap_days)
        unpurged_df = hot_df.filter(is_overlap)
        hot_keys_df = unpurged_df.groupBy(*keys).agg(lit(True).alias("in_hot"))
        flagged_df = (
            exported_df.join(hot_keys_df, keys, "left")
            .fillna({"in_hot": False})
            .withColumn("in_archive", lit(True))
        )
        dfs += [
            flagged_df,
            _with_flags(
                unpurged_df.join(exported_df, keys, "left_anti"),
                in_hot=True,
                in_archive=False,
            ),
        ]
    return union_all(dfs)


def _read_hot_rows(lake: Lake, name: str, since: date | None) -> DataFrame:
    return (
        lake.raw(name, since)
        if name in RAW_TABLES
        else filter_since_day(get_hot_table(lake, name).read(), since)
    )


def _with_flags(df: DataFrame, **flags: bool) -> DataFrame:
    return df.withColumns({name: lit(value) for name, value in flags.items()})
