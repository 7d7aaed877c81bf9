"""Daily liquidation totals per protocol, updated incrementally from a feed with duplicate and late events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, datediff

from lendlake.functions.ratios import sum_or_zero
from lendlake.functions.times import utc_day
from lendlake.marts.pools import deduplicate_liquidations
from lendlake.operators.joins import broadcast_if_small, union_all
from lendlake.session import checkpoint_df, run_concurrently
from lendlake.sources.lake import Lake
from lendlake.sources.schemas import LIQUIDATION_EVENTS
from lendlake.sources.table import TableSpec
from lendlake.streaming.runner import Stream

# The first delivery of each event. Later duplicates are dropped.
EVENTS = TableSpec(
    "liquidation_events",
    ["event_id"],
    layer="streams",
    key_fixes_partition=False,
    indexed=True,
)
TOTALS = TableSpec("liquidation_totals", ["day", "protocol"], layer="streams")
# Events that arrived outside the hourly build's lookback window and need a backfill.
LATE_EVENTS = TableSpec("late_liquidations", ["event_id"], layer="streams")


def _update_totals(lake: Lake, batch: DataFrame, batch_id: int) -> None:
    """Recompute totals for the days affected by the batch, using only those days' stored events.

    Duplicates of an event may have different days, so the key index locates the files that contain its id. Events are
    written last, so a retried batch either finds the same affected days or has nothing left to do.
    """
    table, deliveries = lake.table(EVENTS), batch
    table.recover()
    affected_days_df = batch.select("day")
    if table.exists():
        existing = table.read_holding(batch).join(
            broadcast_if_small(batch.select("event_id")), "event_id", "left_semi"
        )
        affected_days_df = affected_days_df.union(existing.select("day"))
    affected_days_df = checkpoint_df(affected_days_df.distinct())
    days = [row.day for row in affected_days_df.collect()]
    if table.exists():
        deliveries = union_all([batch, table.read(days)])

    events = checkpoint_df(deduplicate_liquidations(deliveries))
    is_late = datediff(utc_day("fetched_at"), "day") > lake.settings.lookback_days
    totals = events.groupBy(*TOTALS.keys).agg(
        count_if(~is_late).alias("events"),
        count_if(is_late).alias("late_events"),
        sum_or_zero("collateral_usd", ~is_late).alias("collateral_usd"),
        sum_or_zero("debt_usd", ~is_late).alias("debt_usd"),
    )
    run_concurrently(
        lake.spark,
        [
            lambda: lake.table(TOTALS).replace_partitions(totals, also=days),
            lambda: lake.table(LATE_EVENTS).replace_partitions(
                events.filter(is_late), also=days
            ),
        ],
    )
    table.replace_groups(affected_days_df, events)


LIQUIDATION_TOTALS = Stream("liquidation_totals", LIQUIDATION_EVENTS, _update_totals)


def read_totals(lake: Lake) -> DataFrame:
    """Return the count and amounts of on-time events, and the count of late events, per day and protocol."""
    return lake.table(TOTALS).read().selectExpr("day", "* EXCEPT (day)")
