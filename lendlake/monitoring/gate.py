"""The lake-wide health gate, covering the run log, source responses and streams."""

from __future__ import annotations

from lendlake.monitoring.health import HealthReport, check_health
from lendlake.monitoring.ledger import run_ledger, source_status
from lendlake.monitoring.silence import SILENCE_ALARMS, monitor_sources
from lendlake.monitoring.stream_log import PRODUCT, read_stream_runs, stream_health
from lendlake.operators.joins import union_all
from lendlake.sources.lake import Lake


def check_lake_health(
    lake: Lake, require_build: bool = True, require_answers: bool = False
) -> HealthReport:
    """Run the health gate. Silent sources and failed or stalled streams are reported as stale sources.

    Freshness monitoring of loader sources stays enabled once `require_answers` has been set, as in every hourly run.
    """
    events = lake.raw("run_events")
    stream_runs = read_stream_runs(lake)
    sources = (
        monitor_sources(lake)
        if require_answers or lake.table(SILENCE_ALARMS).exists()
        else source_status(events)
    )
    streams = stream_health(stream_runs, lake.settings.now).selectExpr(
        f"'{PRODUCT}' AS product",
        "substring_index(job, '.', -1) AS source_id",
        "expected_hours",
        "last_progress_at AS last_seen_at",
        "health AS last_status",
    )
    runs = union_all([run_ledger(events), stream_runs])
    return check_health(
        runs, union_all([sources, streams]), lake.settings, require_build
    )
