"""Streaming alerts for loans that fall into the lowest health band, based on the position feed.

An alert depends on the loan's previous reading, however old. The state store keeps that reading, so in-order readings
are evaluated without reading any table. A late reading can raise or retract later alerts. Only then are the loan's
alerts recomputed, scanning only as many days of stored readings as are needed to find the preceding one.

Full readings bypass the stateful operator. Each task pre-aggregates them to a loan's earliest timestamp and latest
reading, which avoids skew when one loan dominates a batch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import date, timedelta

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when
from pyspark.sql.streaming.state import GroupStateTimeout

from lendlake.analytics.holders import (
    LOAN_KEYS,
    detect_health_alerts,
    get_health_readings,
)
from lendlake.functions.times import utc_day
from lendlake.operators.joins import broadcast_if_small, semi_join, anti_join, union_all
from lendlake.sources.lake import Lake
from lendlake.sources.schemas import POSITION_SNAPSHOTS
from lendlake.sources.table import Table, TableSpec
from lendlake.streaming.runner import (
    ROCKSDB_STATE_CONF,
    Stream,
    begin_batch,
    computed_once,
)

READINGS = TableSpec("loan_readings_by_day", ["snapshot_id"], layer="streams")
ALERTS = TableSpec("health_alerts", [*LOAN_KEYS, "fetched_at"], layer="streams")

_READING_COLUMNS = [
    *LOAN_KEYS,
    "day",
    "fetched_at",
    "snapshot_id",
    "health_factor",
    "borrow_assets_usd",
]
# Per-loan state: the earliest timestamp and the latest reading. Timestamps are in microseconds.
_STATE_FIELDS = {
    "first_at": "BIGINT",
    "fetched_at": "BIGINT",
    "snapshot_id": "BIGINT",
    "health_factor": "DOUBLE",
}
# The lookback window grows by this factor with each search for earlier readings.
_LOOKBACK_GROWTH_FACTOR = 4


def _with_last_readings(lake: Lake, snapshots: DataFrame) -> DataFrame:
    """Return the batch's readings, flagged `is_new`, plus the previous reading of each of its loans already in state.

    The previous reading also carries the loan's `first_day` and `has_late`, true if the batch has late readings for it.
    """
    fields = list(_STATE_FIELDS)

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aggregations = [("first_at", "min"), *((name, "last") for name in fields[1:])]
        for batch in batches:
            sorted_readings = pa.table(batch).sort_by(
                [(name, "ascending") for name in fields[1:]]
            )
            loans = sorted_readings.group_by(
                list(LOAN_KEYS), use_threads=False
            ).aggregate(aggregations)
            yield from loans.select(
                [*LOAN_KEYS, *map("_".join, aggregations)]
            ).rename_columns([*LOAN_KEYS, *fields]).to_batches()

    def update_state(loan_key, pdfs, state):
        previous_state = state.getOption
        earliest = math.inf
        latest = tuple(previous_state[1:]) if previous_state else ()
        for pdf in pdfs:
            earliest = min(earliest, *pdf.first_at.tolist())
            latest = max(latest, *zip(*(pdf[name].tolist() for name in fields[1:])))
        state.update(
            (min(earliest, previous_state[0]) if previous_state else earliest, *latest)
        )
        if previous_state:
            yield pd.DataFrame(
                [(*loan_key, *previous_state, earliest <= previous_state[1])],
                columns=[*LOAN_KEYS, *fields, "has_late"],
            )

    readings = get_health_readings(snapshots).select(
        *_READING_COLUMNS, lit(True).alias("is_new")
    )
    micros_cols = {
        name: unix_micros("fetched_at") for name in ("first_at", "fetched_at")
    }
    state_input = readings.withColumns(micros_cols).select(*LOAN_KEYS, *fields)
    state_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _STATE_FIELDS.items()
    )
    by_loan = state_input.mapInArrow(pre_aggregate, state_input.schema).groupBy(
        *LOAN_KEYS
    )
    previous = by_loan.applyInPandasWithState(
        update_state,
        f"{state_input.schema.toDDL()}, has_late BOOLEAN",
        state_schema,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    # Health factors are never null, but the conversion from pandas turns NaN into null.
    with_timestamps = previous.fillna(math.nan, "health_factor").withColumns(
        {name: timestamp_micros(name) for name in micros_cols}
    )
    with_days = with_timestamps.withColumns(
        {
            "day": utc_day("fetched_at"),
            "first_day": utc_day("first_at"),
            "is_new": lit(False),
        }
    )
    return union_all([readings, with_days.drop("first_at")])


def _update_alerts(lake: Lake, batch: DataFrame, batch_id: int) -> None:
    # An earlier attempt may already have written alerts, so a retry recomputes every loan in the batch.
    needs_recompute = col("has_late") | lit(begin_batch(lake, HEALTH_ALERTS, batch_id))
    is_new = col("is_new")
    with computed_once(lake, batch) as readings:
        # A reading appended twice is deduplicated like any other duplicate within a poll.
        lake.table(READINGS).append(readings.where(is_new).select(*_READING_COLUMNS))
        loans = readings.where(needs_recompute).select(*LOAN_KEYS).distinct()
        loans_to_recompute = broadcast_if_small(loans, loan_count := loans.count())
        in_order = (
            anti_join(readings, loans_to_recompute, LOAN_KEYS)
            if loan_count
            else readings
        )
        # Previous readings have already been evaluated. Null out their debt so their alerts can be filtered out.
        alert_input = in_order.withColumn(
            "borrow_assets_usd", when(is_new, col("borrow_assets_usd"))
        )
        lake.table(ALERTS).append(
            detect_health_alerts(alert_input.select(*_READING_COLUMNS)).where(
                "borrow_assets_usd IS NOT NULL"
            )
        )
        if loan_count:
            _recompute_alerts(
                lake,
                semi_join(readings, loans_to_recompute, LOAN_KEYS),
                loans_to_recompute,
            )


def _recompute_alerts(lake: Lake, batch_readings: DataFrame, loans: DataFrame) -> None:
    """Recompute the given loans' alerts, starting from the day of the earliest new reading in `batch_readings`."""
    start_day = batch_readings.where("is_new").agg(F.min("day")).first()[0]
    loans_with_history = batch_readings.where(
        ~col("is_new") & (col("first_day") < start_day)
    ).select(*LOAN_KEYS)
    readings = lake.table(READINGS)
    alerts = lake.table(ALERTS)
    history = semi_join(
        _read_day_range(
            readings, _find_lookback_start(readings, loans_with_history, start_day)
        ),
        loans,
        LOAN_KEYS,
    )
    with computed_once(
        lake, detect_health_alerts(history).where(col("day") >= start_day)
    ) as recomputed:
        affected = semi_join(
            _read_day_range(alerts, start_day), loans, LOAN_KEYS
        ).unionByName(recomputed)
        alerts.replace_groups(affected.select(*LOAN_KEYS, "day").distinct(), recomputed)


def _find_lookback_start(readings: Table, loans: DataFrame, end_day: date) -> date:
    """Return the start of a lookback window, ending just before `end_day`, that contains a reading for every loan."""
    day = end_day
    lookback_days = 1
    oldest = min(readings.days())
    while (
        day > oldest
        and not anti_join(
            loans, _read_day_range(readings, day, end_day), LOAN_KEYS
        ).isEmpty()
    ):
        day = end_day - timedelta(days=min(lookback_days, (end_day - oldest).days))
        lookback_days = lookback_days * _LOOKBACK_GROWTH_FACTOR
    return day


def _read_day_range(
    table: Table, start_day: date, end_day: date = date.max
) -> DataFrame:
    return table.read([day for day in table.days() if start_day <= day < end_day])


HEALTH_ALERTS = Stream(
    "health_alerts",
    POSITION_SNAPSHOTS,
    _update_alerts,
    _with_last_readings,
    ROCKSDB_STATE_CONF,
    scans=2,
)


def read_alerts(lake: Lake) -> DataFrame:
    """Return the alerts as of the latest processed batch."""
    return lake.table(ALERTS).read().drop("day")
