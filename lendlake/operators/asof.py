"""Backward as-of join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from lendlake.operators.joins import union_all
from lendlake.operators.ordered import apply_with_skew_isolation, forward_fill


def asof_join(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    event_time: str,
    state_order: Sequence[str],
) -> DataFrame:
    """Join each event to the latest state for its key at or before the event time, with no lookback limit.

    `state_order` lists the state timestamp column, then any tie-breakers. Unmatched events, including those with a null
    key or timestamp, are kept with null state columns. Events and states are unioned and the state is forward-filled,
    which avoids a many-to-many join.
    """
    state_time, *tie_breakers = state_order
    state = struct(*[name for name in states.columns if name not in keys]).alias(
        "_state"
    )
    timeline = union_all(
        [
            states.dropna(subset=[*keys, state_time]).select(
                *keys, col(state_time).alias("_time"), state
            ),
            events.select(
                *keys,
                col(event_time).alias("_time"),
                struct(*events.columns).alias("_event"),
            ),
        ]
    )
    # Nulls sort first, so states (null `_event`) precede events with the same timestamp.
    order = ["_time", "_event", *[f"_state.{name}" for name in tie_breakers]]
    filled = apply_with_skew_isolation(
        timeline,
        keys,
        lambda df, is_hot: forward_fill(df, keys, order, "_state", is_hot),
    )
    return filled.filter("_event IS NOT NULL").select("_event.*", "_state.*")
