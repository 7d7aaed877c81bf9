"""Joins and unions with the null handling that keyed tables need.

A join side is only broadcast after a size check. Otherwise it is shuffled, and Spark splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
)

from lendlake.functions import ColumnOrName
from lendlake.operators.latest import first_per_key
from lendlake.operators.ordered import hot_group_condition
from lendlake.session import checkpoint_df

# Tens of megabytes, assuming a few short key columns per row.
MAX_BROADCAST_ROWS = 200_000
# Number of salt buckets per hot key. The key's dimension row is replicated to each bucket.
HUB_PARTS = 512


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Broadcast a narrow DataFrame if it has few rows. Runs a count unless `row_count` gives an upper bound.

    Intended for joins on a low-cardinality key, such as a run or a chain. Spark would only detect the small side
    after shuffling the large one into as few partitions as there are distinct key values.
    """
    return (
        broadcast(df)
        if (df.count() if row_count is None else row_count) <= MAX_BROADCAST_ROWS
        else df
    )


def join_dimension(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed facts to a dimension with one row per key. Null keys never match.

    Spark splits a skewed join partition only if both sides come straight from a shuffle, and a dimension that was just
    aggregated by its key needs none. Wrapping the join key in a struct forces that small side to be shuffled again.
    """
    join_key = struct(*keys).alias("_key")
    keyed = dimension.dropna(subset=list(keys)).select(
        join_key, *[c for c in dimension.columns if c not in keys]
    )
    return facts.select("*", join_key).join(keyed, "_key", how).drop("_key")


def salted_join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join like `join_dimension`, salting hot keys with a hash of the `spread_by` column. Other keys are not salted.

    Spark detects skew by compressed size, so it misses a hot key whose narrow rows all repeat one long key value.
    """
    is_hot_key = hot_group_condition(facts, keys)
    if is_hot_key is None:
        return join_dimension(facts, dimension, keys, how)
    salt_buckets = when(is_hot_key, HUB_PARTS).otherwise(1)
    salted_facts = facts.withColumn("_part", pmod(F.hash(spread_by), salt_buckets))
    replicated_dimension = dimension.withColumn(
        "_part", explode(sequence(lit(0), salt_buckets - 1))
    )
    return join_dimension(
        salted_facts, replicated_dimension, [*keys, "_part"], how
    ).drop("_part")


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in `other`, using null-safe equality."""
    return _filter_by_key(df, other, keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in `other`, using null-safe equality."""
    return _filter_by_key(df, other, keys, "left_anti")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def deduplicate_by_source_priority(
    sources: Sequence[DataFrame],
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Keep one row per key from the first source that has it, even if its values are null; `order_by` breaks ties."""
    tagged = union_all(
        source.withColumn("_source", lit(priority))
        for priority, source in enumerate(sources)
    )
    return first_per_key(tagged, keys, ["_source", *order_by]).drop("_source")


def apply_corrections(
    df: DataFrame, corrections: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update matching rows with the values in `corrections`, including nulls. Unmatched rows are unchanged."""
    value_columns = [name for name in corrections.columns if name not in keys]
    joined = df.join(
        corrections.select(*keys, struct(*value_columns).alias("_new")),
        list(keys),
        "left",
    )
    has_correction = col("_new").isNotNull()
    updates = {
        name: when(has_correction, col("_new")[name]).otherwise(col(name))
        for name in value_columns
    }
    return joined.withColumns(updates).select(*df.columns)


def with_share_of_total(
    df: DataFrame, scope: Sequence[str], amount_column: str, output_column: str
) -> DataFrame:
    """Add each amount's fraction of its scope's total, or null if the total is 0.

    The totals are joined back because a window would pull a whole scope into one task.
    """
    df = checkpoint_df(df)
    totals = df.groupBy(*scope).agg(F.sum(amount_column).alias("_total"))
    with_totals = join_dimension(df, broadcast_if_small(totals), scope)
    return with_totals.withColumn(
        output_column, try_divide(amount_column, "_total")
    ).drop("_total")


def _filter_by_key(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys = other.selectExpr(*[f"`{key}` AS `_other_{key}`" for key in keys])
    return df.join(
        other_keys,
        expr(" AND ".join(f"`{key}` <=> `_other_{key}`" for key in keys)),
        how,
    )
