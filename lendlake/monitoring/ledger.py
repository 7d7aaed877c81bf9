"""Run and source statuses aggregated from the run log, an append-only list of start and finish events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct, when

from lendlake.operators.latest import latest_per_key
from lendlake.sources.lake import Lake
from lendlake.sources.table import TableSpec

SOURCE_STATUS = TableSpec(
    "source_status", ["product", "source_id"], partition=None, layer="ops"
)


def run_ledger(events: DataFrame) -> DataFrame:
    """Return one row per run, with the status of its latest finish event, or `running` if it has none."""
    finish_order = when(col("phase") == "finish", struct("logged_at", "event_id"))
    runs = events.groupBy("run_id").agg(
        min_by(struct("job", "product"), "event_id").alias("first"),
        F.min("logged_at").alias("started_at"),
        max_by(
            struct("logged_at", "outcome", "rows_written", "error_text"), finish_order
        ).alias("finish"),
    )
    return runs.selectExpr(
        "run_id",
        "first.job",
        "first.product",
        "started_at",
        "finish.logged_at AS finished_at",
        """CASE
            WHEN finish IS NULL THEN 'running'
            WHEN finish.outcome = 'success' THEN 'ok'
            WHEN finish.outcome = 'failure' THEN 'error'
            WHEN finish.outcome = 'cancelled' THEN 'skipped'
            ELSE finish.outcome
        END AS status""",
        "finish.rows_written",
        "finish.error_text",
    )


def source_status(events: DataFrame) -> DataFrame:
    """Return each source's latest attempt as `ok` or `broken`. Failed attempts also update `last_seen_at`."""
    attempts = events.filter("phase = 'finish'").dropna(subset=list(SOURCE_STATUS.keys))
    return latest_per_key(
        attempts, SOURCE_STATUS.keys, ["logged_at", "event_id"]
    ).selectExpr(
        *SOURCE_STATUS.keys,
        "expected_hours",
        "logged_at AS last_seen_at",
        "IF(outcome IN ('ok', 'success'), 'ok', 'broken') AS last_status",
    )


def refresh_source_status(lake: Lake, source_id: str | None = None) -> DataFrame:
    """Upsert the status of every source in the run log, or only `source_id`, and return the status table."""
    table = lake.table(SOURCE_STATUS)
    events = lake.raw("run_events")
    table.merge(
        source_status(
            events.filter(col("source_id") == source_id) if source_id else events
        )
    )
    return table.read()
