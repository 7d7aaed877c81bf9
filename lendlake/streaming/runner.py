"""Run streaming queries over a landing folder and replay stored rows through them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from lendlake.functions.times import utc_day
from lendlake.operators.joins import anti_join, union_all
from lendlake.session import clone_session, repartition_if_small
from lendlake.sources.folder import Folder
from lendlake.sources.lake import Lake
from lendlake.sources.schemas import RawTable
from lendlake.sources.table import Table, TableSpec

REPLAY_DELIVERIES = 3

_STATE_STORE = "spark.sql.streaming.stateStore"
# Use RocksDB for state that may exceed memory, with changelog checkpointing so each batch saves only its changes.
# No output here waits on a watermark, so evicting expired state can be deferred to the next non-empty batch.
ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@dataclass(frozen=True)
class Stream:
    """A streaming job that reads incoming Parquet files with the `source` schema and passes each batch to `sink`.

    `stateful` is an optional stateful transformation before the sink. `conf` holds per-stream Spark settings.
    """

    name: str
    source: RawTable
    sink: Callable[[Lake, DataFrame, int], None]
    stateful: Callable[[Lake, DataFrame], DataFrame] | None = None
    conf: Mapping[str, str] | None = None
    # Number of times `stateful` scans a batch. Spark's progress metrics count each row once per scan.
    scans: int = 1

    @property
    def log(self) -> TableSpec:
        """The log table in which a raw-table sink records each batch's `rows_read` and `rows_written`."""
        return batch_log_table(f"{self.name}_batches")

    def start(
        self,
        lake: Lake,
        landing: str,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Resume from the checkpoint. `every` is the trigger interval; if unset, process available files and stop."""
        spark = clone_session(lake.spark, self.conf) if self.conf else lake.spark
        reader = spark.readStream.schema(self.source.schema).option(
            "recursiveFileLookup", True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        source_df = reader.parquet(landing).withColumn("day", utc_day(self.source.time))
        return (
            (self.stateful(lake, source_df) if self.stateful else source_df)
            .writeStream.outputMode("update")
            .option(
                "checkpointLocation",
                (lake.root / "streams" / "_checkpoints" / self.name).path,
            )
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(lambda batch, batch_id: self.sink(lake, batch, batch_id))
            .start()
        )

    def replay(
        self,
        lake: Lake,
        df: DataFrame,
        num_deliveries: int = REPLAY_DELIVERIES,
        by: str = "unix_seconds(fetched_at)",
    ) -> None:
        """Backfill a new lake from stored rows, split into deliveries ordered by `by`. The query stops after each."""
        arrival_order = expr(by)
        quantiles = [(index + 1) / num_deliveries for index in range(num_deliveries)]
        bounds = df.agg(percentile_approx(arrival_order, quantiles, 100)).first()[0]
        with Folder.scratch(lake.spark, "replay") as temp_dir:
            staging_dir = temp_dir / "outbox"
            landing = temp_dir / "landing"
            if bounds:
                delivery_id = sum(
                    ((arrival_order > bound).cast("int") for bound in bounds[:-1]),
                    lit(0),
                )
                deliveries_df = repartition_if_small(
                    df, self.source.spec.keys
                ).withColumn("delivery", delivery_id)
                deliveries_df.write.partitionBy("delivery").parquet(staging_dir.path)
            else:
                df.write.parquet((staging_dir / "delivery=0").path)
            for index in range(num_deliveries):
                partition_dir = staging_dir / f"delivery={index}"
                if partition_dir.exists():
                    partition_dir.move_to(landing / str(index))
                    self.start(lake, landing.path).awaitTermination()


@contextmanager
def computed_once(lake: Lake, batch: DataFrame) -> Iterator[DataFrame]:
    """Materialize a batch for the duration of a block. Recomputing a stateful batch would repeat its state update."""
    with Folder.scratch(lake.spark, "batch") as temp_dir:
        yield temp_dir.store(batch)


def begin_batch(lake: Lake, stream: Stream, batch_id: int) -> bool:
    """Record that a sink has started a batch, and return whether an earlier attempt may have written data."""
    marker_key = f"begun-{stream.name}"
    last_started_id = lake.note(marker_key)
    lake.set_note(marker_key, batch_id)
    return last_started_id != (batch_id - 1 if batch_id else None)


def batch_log_table(name: str) -> TableSpec:
    """Return the spec for a stream's log table, partitioned by batch ID."""
    return TableSpec(name, partition="batch_id", layer="streams", rebalance=False)


def log_batch(log_table: Table, df: DataFrame, batch_id: int) -> DataFrame:
    """Write a batch to its log partition, overwriting any earlier attempt, and return the written rows."""
    log_table.replace_partitions(
        df.withColumn("batch_id", lit(batch_id).cast("bigint"))
    )
    return log_table.read([batch_id])


def merge_aggregates(
    table: Table, df: DataFrame, batch_id: int, agg_exprs: Sequence[Column]
) -> None:
    """Merge a batch into a table of running aggregates, exactly once.

    `df` has the table's columns, and `agg_exprs` reduces it to one row per key. Each stored row tracks the last
    batch ID merged into it, which makes retries idempotent.
    """
    keys = table.spec.keys

    def merge_batch(existing_df: DataFrame, batch: DataFrame) -> DataFrame:
        unapplied_df = anti_join(
            batch, existing_df.filter(col("batch_id") >= batch_id), keys
        )
        return (
            union_all([existing_df, unapplied_df])
            .groupBy(*keys)
            .agg(*agg_exprs, F.max("batch_id").alias("batch_id"))
        )

    table.merge(
        df.groupBy(*keys).agg(
            *agg_exprs, lit(batch_id).cast("bigint").alias("batch_id")
        ),
        merge_batch,
    )
