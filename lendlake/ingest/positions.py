"""Sample the top positions by shares in the largest markets at each poll."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    desc,
    explode,
    floor,
    least,
    sequence,
    unix_micros,
    when,
    zeroifnull,
)

from lendlake.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
)
from lendlake.marts import staging
from lendlake.operators.joins import broadcast_if_small, join_dimension, union_all
from lendlake.operators.latest import latest_per_key, top_per_key
from lendlake.operators.ordered import apply_with_skew_isolation, with_neighbours
from lendlake.settings import DEFAULTS

_MARKET_KEYS = ["chain_id", "market_id"]
_POLL_MARKET_KEYS = ["fetched_at", *_MARKET_KEYS]
# Maximum age of a market snapshot before it is considered stale.
_SNAPSHOT_TTL_MICROS = SECONDS_PER_DAY * MICROS_PER_SECOND


def sample_positions(
    positions: DataFrame,
    market_snapshots: DataFrame,
    markets: int = DEFAULTS.sampled_markets,
    suppliers: int = DEFAULTS.sampled_suppliers,
    borrowers: int = DEFAULTS.sampled_borrowers,
    polls: DataFrame | None = None,
) -> DataFrame:
    """Return the top suppliers and borrowers, ranked by shares, in each of the largest listed markets per poll.

    `polls` holds the `fetched_at` of each poll to sample. By default, all polls are sampled.
    """
    polls = positions.select("fetched_at").distinct() if polls is None else polls
    poll_count = polls.count()
    top_markets = select_largest_markets(
        broadcast_if_small(polls, poll_count), market_snapshots, markets
    )
    top_market_positions = join_dimension(
        positions,
        broadcast_if_small(top_markets, poll_count * markets),
        _POLL_MARKET_KEYS,
        "left_semi",
    )
    holders = staging.positions(top_market_positions).filter(
        "side IN ('supply', 'borrow')"
    )
    side_keys = [*_POLL_MARKET_KEYS, "side"]
    holders = latest_per_key(
        holders, [*side_keys, "user_address"], ["snapshot_id"]
    ).filter("shares > 0")
    ranked = top_per_key(
        holders,
        side_keys,
        [desc("shares"), "user_address"],
        max(suppliers, borrowers),
        "holder_rank",
    )
    max_rank = when(col("side") == "supply", suppliers).otherwise(borrowers)
    return ranked.filter(col("holder_rank") <= max_rank).select(
        *side_keys,
        "user_address",
        "holder_rank",
        "shares",
        "supply_assets_usd",
        "borrow_assets_usd",
        "collateral_usd",
        "health_factor",
        "price_to_liquidation",
        "market_supply_usd",
        "market_borrow_usd",
        "run_id",
        "source_id",
        "day",
    )


def summarize_poll_inputs(
    positions: DataFrame, market_snapshots: DataFrame
) -> DataFrame:
    """Count the input rows of each poll's sample: its `positions` and the `market_rows` of the preceding 24 hours."""
    row_counts = [
        df.groupBy("fetched_at", "day").agg(count("*").alias(name))
        for df, name in ((positions, "positions"), (market_snapshots, "market_rows"))
    ]
    # The lookback window extends into the previous day, so replicate each row into the next day's partition.
    timeline = union_all(row_counts).withColumn(
        "window_day", explode(array("day", date_add("day", 1)))
    )
    window = (
        Window.partitionBy("window_day")
        .orderBy(unix_micros("fetched_at"))
        .rangeBetween(-_SNAPSHOT_TTL_MICROS, 0)
    )
    rolling_counts = timeline.withColumn(
        "market_rows", zeroifnull(F.sum("market_rows").over(window))
    )
    return rolling_counts.filter("positions IS NOT NULL AND day = window_day").drop(
        "window_day"
    )


def select_largest_markets(
    polls: DataFrame, market_snapshots: DataFrame, limit: int
) -> DataFrame:
    """Return each poll's top listed markets by supply, using their latest snapshot in the preceding 24 hours.

    A snapshot is valid until it expires or is superseded by the market's next one. Validity intervals are matched to
    polls with a range join bucketed by hour.
    """
    snapshots = market_snapshots.select(
        *_MARKET_KEYS,
        "snapshot_id",
        "listed",
        "supply_assets_usd",
        unix_micros("fetched_at").alias("first"),
    )
    order_by = ["first", "snapshot_id"]
    intervals = apply_with_skew_isolation(
        snapshots,
        _MARKET_KEYS,
        lambda df, hot: with_neighbours(df, _MARKET_KEYS, order_by, col("first"), hot),
    )
    intervals = intervals.withColumn(
        "last", least(col("next") - 1, col("first") + _SNAPSHOT_TTL_MICROS)
    )
    hour_buckets = explode(
        sequence(_hour_bucket(col("first")), _hour_bucket(col("last")))
    )
    polled_at = unix_micros("fetched_at")
    snapshots_at_poll = (
        intervals.filter("listed AND first <= last")
        .withColumn("hour", hour_buckets)
        .join(polls.select("fetched_at", _hour_bucket(polled_at).alias("hour")), "hour")
        .filter(polled_at.between(col("first"), col("last")))
    )
    supply_order = [desc("supply_assets_usd"), *_MARKET_KEYS]
    return top_per_key(snapshots_at_poll, ["fetched_at"], supply_order, limit).select(
        *_POLL_MARKET_KEYS
    )


def _hour_bucket(micros: Column) -> Column:
    return floor(micros / (SECONDS_PER_HOUR * MICROS_PER_SECOND))
