"""Spark session setup, reliable checkpointing and parallelism helpers."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Spark's default timestamp encoding has no statistics, which prevents row group pruning on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let AQE coalesce a small cached batch into a few partitions, as it does for uncached ones.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A run repeats several hundred small query stages, more than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# On a local disk, listing directories on the driver is faster than launching a Spark job to do it.
LOCAL_DEFAULTS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "1000"}

CONCURRENT_JOBS = 8

# Up to this size, the overhead of task startup and file creation exceeds the processing time.
SMALL_SOURCE_BYTES = 4 * 2**20
ROW_GROUP_BYTES = 128 * 2**20


def get_spark(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, the one passed to spark-submit is used."""
    options = dict(SESSION_DEFAULTS)
    if master:
        options |= {
            "spark.master": master,
            **(LOCAL_DEFAULTS if _is_local(master) else {}),
        }
    return (
        SparkSession.builder.appName("lendlake")
        .config(map={**options, **(conf or {})})
        .getOrCreate()
    )


def clone_session(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Create a session with the same config plus `conf` overrides, so they do not affect other threads' queries."""
    new_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **conf,
    }.items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder shared by all executors, from `spark.checkpoint.dir`.

    Only a local session, whose executors share one disk, may leave it unset and get a temporary folder.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if not _is_local(sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lendlake-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the checkpoint directory and truncate the lineage. The result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    already_cached = rows.is_cached
    try:
        yield rows if already_cached else rows.persist()
    finally:
        if not already_cached:
            rows.unpersist()


def estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the total input size of `rows` from logical plan statistics, without running a job."""
    leaf_nodes = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )


def repartition_if_small(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition across all cores before expensive per-row work if the source may have fewer row groups than cores.

    A scan cannot split a Parquet row group, and a single row group of highly compressed text can take minutes to process.
    """
    if rows.isStreaming:
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores, *keys)
        if SMALL_SOURCE_BYTES
        < estimate_source_bytes(rows)
        < num_cores * ROW_GROUP_BYTES
        else rows
    )


def run_concurrently[T](
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent jobs concurrently to improve cluster utilization, and return their results in input order.

    All jobs run to completion before the first failure is raised.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def _is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"
