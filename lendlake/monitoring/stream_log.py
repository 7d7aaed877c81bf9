"""Run logging for streams, so that the health gate can detect failed or stalled queries.

Each stream has its own log table, because streams run concurrently and a table allows only one writer at a time.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from contextlib import suppress
from datetime import datetime
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from lendlake.functions.times import age_hours
from lendlake.monitoring.run_log import IDS_PER_SECOND
from lendlake.operators.joins import union_all
from lendlake.sources.lake import Lake
from lendlake.sources.literals import create_literal_df, create_empty_df
from lendlake.sources.table import TableSpec
from lendlake.streaming.runner import Stream

logger = logging.getLogger(__name__)

PRODUCT = "stream"
EXPECTED_HOURS = 3.0
# How often a running stream logs its progress.
REPORT_INTERVAL_SECONDS = 60

_LAYER = "ops/stream_runs"


class StreamRun(NamedTuple):
    """A single stream run. `progress_at` is when it last read rows; `progress` is Spark's latest progress report."""

    job: str
    run_id: int
    expected_hours: float
    started_at: datetime
    last_batch: int
    status: str = "running"
    finished_at: datetime | None = None
    error_text: str | None = None
    rows_read: int = 0
    rows_written: int = 0
    progress_at: datetime | None = None
    progress: str | None = None


_SCHEMA = """
    job STRING, run_id BIGINT, expected_hours DOUBLE, started_at TIMESTAMP, last_batch BIGINT, status STRING,
    finished_at TIMESTAMP, error_text STRING, rows_read BIGINT, rows_written BIGINT, progress_at TIMESTAMP,
    progress STRING
"""


def run_stream(
    lake: Lake,
    stream: Stream,
    landing: str,
    expected_hours: float = EXPECTED_HOURS,
    clock: Callable[[], datetime] | None = None,
    **options,
) -> StreamRun:
    """Run a stream until it catches up, is stopped or fails, and log its progress. Stream errors are not raised.

    `clock` supplies log timestamps and defaults to `settings.now`. The run ID derives from `settings.now`, so a rerun
    overwrites its log entry. `options` are passed to `Stream.start`.
    """
    clock = clock or (lambda: lake.settings.now)
    log = lake.table(_log_table_spec(stream.name))
    run_id = int(lake.settings.now.timestamp()) * IDS_PER_SECOND
    log.recover()
    previous_runs = (
        log.read().filter(col("run_id") < run_id)
        if log.exists()
        else create_empty_df(lake.spark, _SCHEMA)
    )
    last_batch = previous_runs.agg(coalesce(F.max("last_batch"), lit(-1))).first()[0]

    def save_run(run: StreamRun) -> StreamRun:
        log.merge(create_literal_df(lake.spark, [run], _SCHEMA))
        return run

    def finish_run(run: StreamRun, error: Exception | None) -> StreamRun:
        error_text = error and f"{type(error).__name__}: {error}"
        return save_run(
            run._replace(
                status="error" if error else "ok",
                finished_at=clock(),
                error_text=error_text,
            )
        )

    run = save_run(
        StreamRun(
            f"{PRODUCT}.{stream.name}", run_id, expected_hours, clock(), last_batch
        )
    )
    try:
        query = stream.start(lake, landing, **options)
    except Exception as error:
        logger.exception("could not start the stream %s", stream.name)
        return finish_run(run, error)
    while True:
        with suppress(StreamingQueryException):
            if not query.awaitTermination(REPORT_INTERVAL_SECONDS):
                run = save_run(_with_progress(lake, stream, run, query, clock))
                continue
        return finish_run(
            _with_progress(lake, stream, run, query, clock), query.exception()
        )


def read_stream_runs(lake: Lake) -> DataFrame:
    """Return the logged runs of all streams."""
    logs = [lake.table(_log_table_spec(name)) for name in (lake.root / _LAYER).names()]
    return union_all(
        [
            create_empty_df(lake.spark, _SCHEMA),
            *(log.read() for log in logs if log.exists()),
        ]
    )


def stream_health(runs: DataFrame, now: datetime) -> DataFrame:
    """Return each stream's latest run with its `health`: failed, stalled (no input within `expected_hours`) or ok."""
    latest_run = max_by(struct(*runs.columns), "run_id").alias("run")
    streams = runs.groupBy("job").agg(
        latest_run, F.max("progress_at").alias("last_progress_at")
    )
    is_fresh = age_hours("last_progress_at", now) <= col("run.expected_hours")
    health = (
        when(col("run.status") == "error", "failed")
        .when(is_fresh, "ok")
        .otherwise("stalled")
    )
    return streams.select("run.*", "last_progress_at", health.alias("health"))


def _log_table_spec(name: str) -> TableSpec:
    return TableSpec(name, ["run_id"], partition=None, layer=_LAYER)


def _with_progress(
    lake: Lake,
    stream: Stream,
    run: StreamRun,
    query: StreamingQuery,
    clock: Callable[[], datetime],
) -> StreamRun:
    """Return `run` updated with metrics from the micro-batches committed after `run.last_batch`.

    Spark recounts input rows each time a sink scans them, so the sink's own batch log takes precedence.
    """
    committed = [
        p
        for p in query.recentProgress
        if p.batchId > run.last_batch and "addBatch" in p.durationMs
    ]
    if not committed:
        return run
    rows_read = sum(p.numInputRows for p in committed) // stream.scans
    rows_written = 0
    last_batch = committed[-1].batchId
    if (log := lake.table(stream.log)).exists():
        batches = log.read(range(run.last_batch + 1, last_batch + 1))
        rows_read, rows_written = batches.agg(
            *[zeroifnull(F.sum(name)) for name in ("rows_read", "rows_written")]
        ).first()
    return run._replace(
        last_batch=last_batch,
        rows_read=run.rows_read + rows_read,
        rows_written=run.rows_written + rows_written,
        progress_at=clock() if rows_read else run.progress_at,
        progress=committed[-1].json,
    )
