"""Writer for the run log's start and finish events."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql.functions import col

from lendlake.functions.times import utc_day
from lendlake.ingest.loading import Source
from lendlake.sources.lake import Lake
from lendlake.sources.literals import create_literal_df
from lendlake.sources.schemas import RUN_EVENTS

RUNNER = "lendlake"
# Upstream logs store row counts as 32-bit integers, which an initial load can overflow.
EVENT_SCHEMA = RUN_EVENTS.schema.replace("rows_written INT", "rows_written BIGINT")
# run_id = epoch seconds of `settings.now` * IDS_PER_SECOND + job number.
IDS_PER_SECOND = 100


class RunLog:
    """Event log for a group of jobs that run together, buffered until `flush`.

    IDs derive from `settings.now`, so they increase across runs and a rerun overwrites its own events. Jobs that also
    run standalone are numbered from `first_number` to avoid ID collisions.
    """

    def __init__(
        self,
        lake: Lake,
        jobs: Sequence[str],
        clock: Callable[[], datetime] | None = None,
        first_number: int = 0,
    ) -> None:
        first_id = int(lake.settings.now.timestamp()) * IDS_PER_SECOND + first_number
        self._lake = lake
        self._clock = clock or (lambda: lake.settings.now)
        self._run_ids = {job: first_id + offset for offset, job in enumerate(jobs)}
        self._events: list[tuple] = []

    def run_id(self, job: str) -> int:
        return self._run_ids[job]

    def rows_of_earlier_attempts(self) -> dict[str, int]:
        """Return the logged row count of each job that finished in a previous attempt of this run."""
        table = self._lake.table(RUN_EVENTS.spec)
        table.recover()
        if not table.exists():
            return {}
        finish_events = table.read().filter(
            col("run_id").isin(*self._run_ids.values()) & (col("phase") == "finish")
        )
        return dict(finish_events.select("job", "rows_written").collect())

    def start(self, job: str) -> None:
        self._add(job, "start")

    def finish(
        self,
        job: str,
        rows_written: int,
        error: str | None = None,
        source: Source | None = None,
    ) -> None:
        """Record a job's finish event. If `source` is given, it also counts as that source's latest attempt."""
        self._add(
            job, "finish", source, "error" if error else "ok", rows_written, error
        )

    def flush(self) -> None:
        """Write the buffered events."""
        events, self._events = self._events, []
        events_df = create_literal_df(self._lake.spark, events, EVENT_SCHEMA)
        self._lake.table(RUN_EVENTS.spec).merge(
            events_df.withColumn("day", utc_day(RUN_EVENTS.time))
        )

    def _add(
        self,
        job: str,
        phase: str,
        source: Source | None = None,
        outcome: str | None = None,
        rows_written: int | None = None,
        error: str | None = None,
    ) -> None:
        run_id = self._run_ids[job]
        event_id = 2 * run_id + (phase == "finish")
        product = job.partition(".")[0]
        source_fields = (
            (source.source_id, source.expected_hours) if source else (None, None)
        )
        event = (
            event_id,
            run_id,
            job,
            product,
            *source_fields,
            phase,
            self._clock(),
            outcome,
            rows_written,
            error,
            RUNNER,
        )
        self._events.append(event)
