"""Route market snapshots that arrive after their day is finalized to a separate table for backfill.

Snapshots arrive in id order. A day is finalized by the first snapshot of any day that follows it by more than the
allowed lateness. The only state needed is therefore the first id of each day, and a snapshot's classification does not
depend on batch boundaries.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, when

from lendlake.marts.lending import MARKET_DAY_KEY
from lendlake.operators.joins import broadcast_if_small
from lendlake.session import run_concurrently
from lendlake.sources.lake import Lake
from lendlake.sources.literals import create_literal_df
from lendlake.sources.schemas import MARKET_SNAPSHOTS
from lendlake.sources.table import TableSpec
from lendlake.streaming.runner import (
    Stream,
    merge_aggregates,
    batch_log_table,
    log_batch,
)

FIRST_IDS = TableSpec(
    "first_market_snapshots", ["day"], partition=None, layer="streams"
)
VERDICTS = TableSpec("market_snapshot_verdicts", MARKET_DAY_KEY, layer="streams")
# The ignored snapshots themselves, with all their columns.
LATE_SNAPSHOT_LOG = batch_log_table("late_market_snapshots")


def _route_late_snapshots(lake: Lake, batch: DataFrame, batch_id: int) -> None:
    first_ids = lake.table(FIRST_IDS)
    merge_aggregates(
        first_ids,
        batch.select("day", "snapshot_id"),
        batch_id,
        [F.min("snapshot_id").alias("snapshot_id")],
    )
    first_id_by_day = dict(first_ids.read().drop("batch_id").collect())
    allowed_lateness = timedelta(days=lake.settings.lookback_days)
    cutoffs = [
        (
            day,
            min(
                (
                    first_id_by_day[later]
                    for later in first_id_by_day
                    if later > day + allowed_lateness
                ),
                default=None,
            ),
        )
        for day in first_id_by_day
    ]
    cutoffs_df = broadcast_if_small(
        create_literal_df(batch.sparkSession, cutoffs, "day DATE, final_from BIGINT"),
        len(cutoffs),
    )
    is_ignored = expr("(snapshot_id > final_from) IS TRUE")
    with_cutoffs = batch.join(cutoffs_df, "day")

    metrics, aggregations, recency = [], [], struct("fetched_at", "snapshot_id")
    for status, condition in {"ignored": is_ignored, "accepted": ~is_ignored}.items():
        count_col = f"{status}_snapshots"
        last_col = f"last_{status}"
        metrics += [
            condition.cast("int").alias(count_col),
            when(condition, recency).alias(last_col),
        ]
        aggregations += [
            F.sum(count_col).alias(count_col),
            F.max(last_col).alias(last_col),
        ]
    run_concurrently(
        lake.spark,
        [
            lambda: log_batch(
                lake.table(LATE_SNAPSHOT_LOG),
                with_cutoffs.filter(is_ignored).select(*batch.columns),
                batch_id,
            ),
            lambda: merge_aggregates(
                lake.table(VERDICTS),
                with_cutoffs.select(*MARKET_DAY_KEY, *metrics),
                batch_id,
                aggregations,
            ),
        ],
    )


LATE_MARKET_SNAPSHOTS = Stream(
    "late_market_snapshots", MARKET_SNAPSHOTS, _route_late_snapshots
)


def read_ignored_market_days(lake: Lake) -> DataFrame:
    """Return each market and day with ignored snapshots. `needs_backfill` is true if one of them is the true close."""
    status_summary = lake.table(VERDICTS).read()
    return status_summary.filter("ignored_snapshots > 0").selectExpr(
        *MARKET_DAY_KEY,
        "ignored_snapshots",
        "accepted_snapshots",
        "last_ignored.fetched_at AS ignored_as_of",
        "last_accepted.fetched_at AS accepted_as_of",
        "(last_ignored > last_accepted) IS NOT FALSE AS needs_backfill",
    )
