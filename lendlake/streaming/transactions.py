"""Ingest each investor transaction exactly once from an unbounded stream of overlapping pages.

Nearly all duplicates arrive within the next few polls and are dropped using Spark's state store. Keys expire by
arrival time rather than fetch time, so a first delivery never falls behind the watermark, however old it is. Later
duplicates are dropped by the sink, which scans only the files for that day whose Bloom filter may contain the key.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, current_timestamp, lit

from lendlake.functions.times import SECONDS_PER_HOUR
from lendlake.ingest.funds import parse_transaction_occurrences
from lendlake.ingest.loaders import INVESTOR_TRANSACTIONS
from lendlake.operators.joins import anti_join
from lendlake.sources.lake import Lake
from lendlake.sources.schemas import API_RESPONSES
from lendlake.streaming.runner import (
    ROCKSDB_STATE_CONF,
    Stream,
    computed_once,
    log_batch,
)

# Shared with the hourly loader, so that neither duplicates rows written by the other.
TRANSACTIONS = replace(INVESTOR_TRANSACTIONS.table, indexed=True)


def _deduplicate_within_watermark(lake: Lake, responses: DataFrame) -> DataFrame:
    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(
                    batch["event_key"].dictionary_encode().indices, return_index=True
                )[1]
            )

    occurrences_df = parse_transaction_occurrences(responses).drop(
        "response_id", "item_no"
    )
    watermark_delay = f"{max(1, round(lake.settings.recent_key_hours * SECONDS_PER_HOUR * 1000))} milliseconds"
    # Stateful deduplication has no map-side combine, so drop repeats of hot keys in each Arrow batch before the shuffle.
    arrivals_df = occurrences_df.mapInArrow(
        deduplicate_arrow_batches, occurrences_df.schema
    ).withColumn("arrived_at", current_timestamp())
    return (
        arrivals_df.withWatermark("arrived_at", watermark_delay)
        .dropDuplicatesWithinWatermark(["event_key"])
        .drop("arrived_at")
    )


def _append_new_transactions(lake: Lake, batch: DataFrame, batch_id: int) -> None:
    """Log the batch's row counts, then append its new transactions. A retry keeps the first attempt's counts."""
    table = lake.table(TRANSACTIONS)
    log_table = lake.table(TRANSACTION_INGEST.log)
    table.recover()
    with computed_once(lake, batch) as incoming_df:
        unmatched_df = (
            anti_join(incoming_df, table.read_holding(incoming_df), TRANSACTIONS.keys)
            if table.exists()
            else incoming_df
        )
        with computed_once(lake, unmatched_df) as new_df:
            if not log_table.partition_folder(batch_id).exists():
                rows_read = lit(incoming_df.count()).cast("bigint").alias("rows_read")
                log_batch(
                    log_table,
                    new_df.agg(rows_read, count("*").alias("rows_written")),
                    batch_id,
                )
            table.append(new_df)


TRANSACTION_INGEST = Stream(
    "transaction_ingest",
    API_RESPONSES,
    _append_new_transactions,
    _deduplicate_within_watermark,
    ROCKSDB_STATE_CONF,
)
