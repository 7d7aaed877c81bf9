"""Standalone archive jobs. The nightly run itself is in `lendlake.plans.nightly`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from lendlake.archive.tiers import ARCHIVED_TABLES
from lendlake.operators.digest import sorted_md5_digest
from lendlake.operators.joins import union_all
from lendlake.operators.latest import top_per_key
from lendlake.settings import DEFAULTS, Settings
from lendlake.sources.lake import read_input

# Position columns that serialize identically across systems. Doubles are excluded because their formatting varies.
_PORTABLE_FIELDS = (
    "snapshot_id",
    "run_id",
    "unix_micros(fetched_at)",
    "chain_id",
    "market_id",
    "user_address",
    "side",
    "supply_shares",
    "borrow_shares",
)


def partition_checksum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily checksums of the position snapshots for reconciliation with another system."""
    return compute_position_checksums(read_input(spark, data_dir, "position_snapshots"))


def compute_position_checksums(positions: DataFrame) -> DataFrame:
    """Return the daily `row_count` and portable `checksum` for position snapshots from any source."""
    fields = ", ".join(
        f"coalesce(CAST({field} AS STRING), '')" for field in _PORTABLE_FIELDS
    )
    return sorted_md5_digest(positions, "day", expr(f"concat_ws('|', {fields})"))


def archive_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the days that a first nightly run would archive from each table, with their row counts."""
    days_df = union_all(
        read_input(spark, data_dir, name).select(lit(name).alias("table_name"), "day")
        for name in ARCHIVED_TABLES
    )
    eligible_df = (
        days_df.filter(col("day") < settings.first_hot_day)
        .groupBy(*days_df.columns)
        .agg(count("*").alias("row_count"))
    )
    return top_per_key(
        eligible_df, ["table_name"], ["day"], settings.max_archive_days
    ).drop("rank")
