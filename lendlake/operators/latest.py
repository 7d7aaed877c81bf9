"""Row selection per key: the first row, the latest row, the top N, or all rows of the latest poll.

The ranking operators filter on `row_number` right after computing it. Spark then also applies the limit before the
shuffle, so each task emits at most the requested number of rows per key, however skewed the key is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc

from lendlake.functions import ColumnOrName


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the first `limit` rows per key in the given order, numbered from 1 in `rank_column`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key. `order_by` should break all ties between distinct rows."""
    return top_per_key(df, keys, order_by, 1, "_position").drop("_position")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], recency_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordering by `recency_columns` descending."""
    return first_per_key(df, keys, [desc(name) for name in recency_columns])


def daily_close(
    df: DataFrame,
    entity_keys: Sequence[str],
    recency_columns: Sequence[str] = ("fetched_at", "snapshot_id"),
) -> DataFrame:
    """Return the latest row per entity and `day`, with its timestamp as `as_of`. Missing days are not filled."""
    return latest_per_key(df, ["day", *entity_keys], recency_columns).withColumn(
        "as_of", col(recency_columns[0])
    )


def last_poll(df: DataFrame, scope: Sequence[str] = ("day",)) -> DataFrame:
    """Return all rows of the latest poll in each scope, with its timestamp as `as_of`.

    Unlike in `daily_close`, an entity missing from the latest poll has no row.
    """
    latest_polls = df.groupBy(*scope).agg(F.max("fetched_at").alias("fetched_at"))
    if list(scope) == ["day"]:
        latest_polls = _broadcast_daily(latest_polls)
    return df.join(latest_polls, [*scope, "fetched_at"], "left_semi").withColumn(
        "as_of", col("fetched_at")
    )


def distinct_days(df: DataFrame) -> DataFrame:
    """Return the distinct days with a broadcast hint, so joining them does not shuffle the other side."""
    return _broadcast_daily(df.select("day").distinct())


def _broadcast_daily(daily_df: DataFrame) -> DataFrame:
    """Broadcast a DataFrame with one narrow, fixed-width row per day. Its size is bounded by the number of days."""
    return broadcast(daily_df)
