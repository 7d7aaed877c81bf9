"""Compaction of the small files from hourly loads into a few sorted files per closed day partition."""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from lendlake.operators.digest import content_digest
from lendlake.session import estimate_source_bytes
from lendlake.sources.lake import Lake
from lendlake.sources.literals import create_literal_df
from lendlake.sources.schemas import RAW_TABLES
from lendlake.sources.table import NULL_PARTITION, Table, folder_of

# Compacted partitions are sorted by entity, then time, so Parquet statistics allow data skipping on entity lookups.
CLUSTERING_COLUMNS = {
    "position_snapshots": ("chain_id", "market_id", "fetched_at"),
    "market_snapshots": ("chain_id", "market_id", "fetched_at"),
    "vault_snapshots": ("chain_id", "vault_address", "fetched_at"),
    "token_readings": ("token_id", "ts"),
    "pool_snapshots": ("protocol", "symbol", "fetched_at"),
    "liquidation_events": ("protocol", "ts"),
    "tvl_versions": ("slug", "chain", "tvl_date", "fetched_at"),
    "legacy_history": ("series", "entity", "ts"),
    "cluster_vaults": ("chain_id", "vault", "fetched_at"),
    "api_responses": ("endpoint", "run_id"),
}
ROW_GROUPS_PER_FILE = 16
# Sorting can cluster large rows. If a file exceeds the target size by this ratio, all are rewritten with fewer rows.
MAX_FILE_SIZE_RATIO = 1.5

_COMPACTED_FILE_PREFIX = "compacted"


class CompactionMismatchError(RuntimeError):
    """Raised when the compacted data differs from the original for some days. The table is left unchanged."""


def compact_table(lake: Lake, table_name: str) -> DataFrame:
    """Compact a lake-managed raw table's partitions before today and return the file counts for every day.

    Only partitions with an uncompacted file are rewritten. The old files are retired rather than deleted, and only
    after the new files have been read back and verified to contain the same rows. An interrupted run is safe to retry.
    """
    table = lake.table(RAW_TABLES[table_name].spec)
    settings = lake.settings
    table.recover()
    before = after = _files_by_day(table)
    pending = [
        files
        for day, files in before.items()
        if day < settings.today and not all(map(_is_compacted, files))
    ]
    if pending:
        # Including the table keys lets range partitioning split an entity of any size across multiple files.
        sort_columns = list(
            dict.fromkeys([*CLUSTERING_COLUMNS[table_name], *table.spec.keys])
        )
        _rewrite_files(
            table,
            [file for files in pending for file in files],
            sort_columns,
            settings.compacted_file_bytes,
        )
        after = _files_by_day(table)
    summary = [
        (day, all(map(_is_compacted, files)), len(before[day]), len(files))
        for day, files in after.items()
    ]
    return create_literal_df(
        lake.spark,
        summary,
        "day DATE, compacted BOOLEAN, files_before BIGINT, files_after BIGINT",
    )


def _rewrite_files(
    table: Table, files: Sequence[str], sort_columns: Sequence[str], target_bytes: int
) -> None:
    df = table.read_files(files)
    expected = _compute_day_checksums(df)
    counts = {day: count for day, (count, _) in expected.items()}
    rows_per_file = max(
        1, sum(counts.values()) * target_bytes // estimate_source_bytes(df)
    )
    while True:
        options = {
            "maxRecordsPerFile": rows_per_file,
            "parquet.block.size": max(1, target_bytes // ROW_GROUPS_PER_FILE),
        }
        with table.write_aside(
            _repartition_and_sort(df, counts, sort_columns, rows_per_file), options
        ) as staging:
            max_file_bytes = (
                table.spark.read.format("binaryFile")
                .load(staging.path)
                .agg(F.max("length"))
                .first()[0]
            )
            if (
                max_file_bytes <= MAX_FILE_SIZE_RATIO * target_bytes
                or rows_per_file == 1
            ):
                actual = _compute_day_checksums(
                    table.spark.read.schema(df.schema).parquet(staging.path)
                )
                if mismatched_days := sorted(
                    day
                    for day in expected | actual
                    if expected.get(day) != actual.get(day)
                ):
                    raise CompactionMismatchError(
                        f"{table.spec.name}: {', '.join(map(str, mismatched_days))}"
                    )
                table.swap(
                    staging, f"{_COMPACTED_FILE_PREFIX}-{uuid.uuid4().hex}", files
                )
                return
        rows_per_file = max(1, rows_per_file * target_bytes // max_file_bytes)


def _repartition_and_sort(
    df: DataFrame,
    counts: Mapping[date, int],
    sort_columns: Sequence[str],
    rows_per_file: int,
) -> DataFrame:
    """Range-partition and sort by day, splitting a day on the sort columns only if it does not fit in one file."""
    is_large = col("day").isin(
        [day for day, count in counts.items() if count > rows_per_file]
    )
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(sum(counts.values()) / rows_per_file), min(len(counts), parallelism)
    )
    return df.repartitionByRange(
        num_partitions, "day", when(is_large, struct(*sort_columns))
    ).sortWithinPartitions("day", *sort_columns)


def _compute_day_checksums(df: DataFrame) -> dict[date, tuple[int, str]]:
    return {
        day: (count, checksum)
        for day, count, checksum in content_digest(df, ["day"]).collect()
    }


def _files_by_day(table: Table) -> dict[date, list[str]]:
    partition_files = defaultdict(list)
    for file in table.files():
        partition_files[folder_of(file).removeprefix("day=")].append(file)
    return {
        date.fromisoformat(day): files
        for day, files in partition_files.items()
        if day != NULL_PARTITION
    }


def _is_compacted(file: str) -> bool:
    return file.rpartition("/")[2].startswith(_COMPACTED_FILE_PREFIX)
