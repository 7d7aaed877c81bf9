"""Daily aggregates of investor transactions, cached so that rebuilding the flows mart reads only changed partitions.

Sums are kept in base units, so changes to a token's symbol or decimals still apply to its full history. Each row stores
a hash of its day partition's file paths and is valid only while that set of files is unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lendlake.ingest.loaders import INVESTOR_TRANSACTIONS
from lendlake.marts.funds import sum_flows
from lendlake.sources.day_files import (
    day_partition_value,
    hash_file_paths,
    group_files_by_day,
)
from lendlake.sources.lake import Lake
from lendlake.sources.literals import create_literal_df
from lendlake.sources.table import TableSpec

FLOW_SUMS = TableSpec("investor_flow_sums", partition=None, layer="ops")


def read_flow_sums(lake: Lake) -> DataFrame:
    """Return daily sums for all transactions, reusing valid cached sums and computing new or changed days."""
    source_table = lake.table(INVESTOR_TRANSACTIONS.table)
    cache = lake.table(FLOW_SUMS)
    if not source_table.is_complete():
        return sum_flows(INVESTOR_TRANSACTIONS.view(lake))
    files_by_day = group_files_by_day(source_table.files())
    digests = {day: hash_file_paths(files) for day, files in files_by_day.items()}
    cached_digests = (
        {row.files for row in cache.read().select("files").distinct().collect()}
        if cache.exists()
        else set()
    )
    changed_digests = {
        day: digest for day, digest in digests.items() if digest not in cached_digests
    }

    new_sums = (
        sum_flows(
            source_table.read_files(
                [file for day in changed_digests for file in files_by_day[day]]
            )
        )
        .withColumn("folder", day_partition_value())
        .join(
            create_literal_df(
                lake.spark, changed_digests.items(), "folder STRING, files STRING"
            ),
            "folder",
        )
        .drop("folder")
    )
    return (
        new_sums.unionByName(
            cache.read().filter(col("files").isin(list(digests.values())))
        )
        if cached_digests
        else new_sums
    )


def store_flow_sums(lake: Lake) -> None:
    """Refresh the cached sums. This speeds up later reads without changing their results."""
    if lake.table(INVESTOR_TRANSACTIONS.table).is_complete():
        table = lake.table(FLOW_SUMS)
        table.recover()
        table.overwrite(read_flow_sums(lake))
