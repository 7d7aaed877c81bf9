"""Freshness alarms for sources that return no valid response for longer than expected.

A loader succeeds even without new data, so the run log cannot distinguish an idle source from an outage. These alarms
use response timestamps instead, which are stored so that only newly arrived files need to be validated.
"""

from __future__ import annotations

import zlib
from collections.abc import Collection, Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
)

from lendlake.archive.tiers import read_all_tiers
from lendlake.functions.times import MICROS_PER_HOUR
from lendlake.ingest.loaders import LOADERS
from lendlake.ingest.loading import Loader, read_saved_responses
from lendlake.monitoring.ledger import SOURCE_STATUS, source_status
from lendlake.operators.joins import deduplicate_by_source_priority, union_all
from lendlake.operators.ordered import apply_with_skew_isolation, with_neighbours
from lendlake.sources.arrivals import FileCursor
from lendlake.sources.lake import Lake
from lendlake.sources.literals import create_literal_df
from lendlake.sources.responses import VALID_VERDICT, validate_responses
from lendlake.sources.table import TableSpec

SOURCE_RESPONSES = TableSpec(
    "source_answers", ["source_id", "fetched_at"], partition=None, layer="ops"
)
SILENCE_ALARMS = TableSpec(
    "silence_alarms", ["source_id", "last_answer_at"], partition=None, layer="ops"
)

EXPECTED_HOURS = {
    loader.source.source_id: loader.source.expected_hours for loader in LOADERS
}


def record_source_responses(lake: Lake, sources: Collection[str]) -> DataFrame:
    """Store and return the distinct timestamps of valid responses and position snapshots from `sources`."""
    table = lake.table(SOURCE_RESPONSES)
    reader = f"{SOURCE_RESPONSES.name}-{zlib.crc32(repr(sorted(sources)).encode())}"
    cursors = {
        name: FileCursor(lake, name, reader)
        for name in ("api_responses", "position_snapshots")
    }

    def read_new(name: str) -> DataFrame:
        if cursors[name].is_known and table.exists():
            df = cursors[name].rows()
        else:
            df = (
                read_saved_responses(lake)
                if name == "api_responses"
                else read_all_tiers(lake, name)
            )
        return df.filter(col("source_id").isin(list(sources)))

    valid_dfs = [
        validate_responses(read_new("api_responses")).filter(
            col("verdict") == VALID_VERDICT
        ),
        read_new("position_snapshots"),
    ]
    table.merge(
        union_all(df.select(*SOURCE_RESPONSES.keys) for df in valid_dfs).distinct()
    )
    for cursor in cursors.values():
        cursor.advance()
    return table.read()


def detect_silence_gaps(
    responses: DataFrame, expected_hours: Mapping[str, float], now: datetime
) -> DataFrame:
    """Return each gap longer than `expected_hours` between a source's responses, or from its last response to `now`.

    A source that has never responded gets one open alarm with null timestamps.
    """
    thresholds = create_literal_df(
        responses.sparkSession,
        expected_hours.items(),
        "source_id STRING, expected_hours DOUBLE",
    )
    response_times = (
        responses.filter(col("fetched_at") <= now)
        .select(*SOURCE_RESPONSES.keys)
        .distinct()
    )

    def with_next(df: DataFrame, is_hot: bool) -> DataFrame:
        return with_neighbours(
            df, ["source_id"], ["fetched_at"], col("fetched_at"), is_hot
        )

    start = unix_micros("fetched_at")
    max_gap = F.round(col("expected_hours") * MICROS_PER_HOUR).cast("bigint")
    duration = unix_micros(coalesce("next", lit(now))) - start
    gaps = thresholds.join(
        apply_with_skew_isolation(response_times, ["source_id"], with_next),
        "source_id",
        "left",
    )
    return gaps.filter(start.isNull() | (duration > max_gap)).select(
        "source_id",
        col("fetched_at").alias("last_answer_at"),
        "expected_hours",
        timestamp_micros(start + max_gap).alias("raised_at"),
        col("next").alias("cleared_at"),
        (duration / MICROS_PER_HOUR).alias("silent_hours"),
        col("next").isNull().alias("is_open"),
    )


def refresh_alarms(
    lake: Lake, expected_hours: Mapping[str, float] = EXPECTED_HOURS
) -> DataFrame:
    """Store and return all alarms as of `settings.now`. A late-arriving response shortens or removes its alarm."""
    table = lake.table(SILENCE_ALARMS)
    table.overwrite(
        detect_silence_gaps(
            record_source_responses(lake, expected_hours),
            expected_hours,
            lake.settings.now,
        )
    )
    return table.read()


def monitor_sources(lake: Lake, loaders: Iterable[Loader] = LOADERS) -> DataFrame:
    """Refresh the alarms and source status table, using each loader source's latest response as `last_seen_at`.

    Returns the source statuses, with `silent` in place of `ok` for sources that have an open alarm.
    """
    sources = sorted(
        {
            (loader.product, loader.source.source_id, loader.source.expected_hours)
            for loader in loaders
        }
    )
    alarms = refresh_alarms(lake, {source_id: hours for _, source_id, hours in sources})
    responses = (
        lake.table(SOURCE_RESPONSES)
        .read()
        .filter(col("fetched_at") <= lake.settings.now)
    )
    table = lake.table(SOURCE_STATUS)
    keys = list(SOURCE_STATUS.keys)
    attempts = source_status(lake.raw("run_events"))
    monitored = (
        create_literal_df(
            lake.spark,
            sources,
            "product STRING, source_id STRING, expected_hours DOUBLE",
        )
        .join(
            responses.groupBy("source_id").agg(
                F.max("fetched_at").alias("last_seen_at")
            ),
            "source_id",
            "left",
        )
        .join(attempts.select(*keys, "last_status"), keys, "left")
    )
    table.merge(
        deduplicate_by_source_priority(
            [monitored.fillna("ok", "last_status"), attempts], keys
        )
    )
    flagged = table.read().join(
        alarms.filter("is_open").select("source_id", "is_open"), "source_id", "left"
    )
    status = expr("IF(is_open AND last_status = 'ok', 'silent', last_status)")
    return flagged.withColumn("last_status", status).drop("is_open")
