"""Skew-tolerant rank, lag/lead and forward fill within groups of any size.

A window sorts a whole group in one task. These operators therefore detect hot (skewed) groups first, range-partition
only their rows into sorted slices, and exchange one summary row per group and slice. The sort order must break all
ties between distinct rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    last,
    lead,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from lendlake.functions import ColumnOrName
from lendlake.operators import task_rows
from lendlake.session import checkpoint_df, estimate_source_bytes

# Expected sample count for a group at the per-task row limit, with a sampling error of about 10%.
_SAMPLES_PER_TASK = 100
# Approximate minimum size of a compressed raw row, used to skip sampling on small inputs.
_MIN_ROW_BYTES = 16
# Groups beyond the largest N hold too small a share of the rows to cause straggler tasks.
_MAX_HOT_GROUPS = 10_000
_SLICE_KEY = ["_group", "_slice"]


def hot_group_condition(
    df: DataFrame, keys: Sequence[ColumnOrName], within: Sequence[str] = ()
) -> Column | None:
    """Return a predicate matching the keys that exceed the per-task row limit, or None if there are none.

    Rows are counted per key and `within` columns. The result is an estimate and only affects the choice of plan.
    """
    max_rows = task_rows(df.sparkSession)
    if estimate_source_bytes(df) < max_rows * _MIN_ROW_BYTES:
        return None
    fraction = min(1.0, _SAMPLES_PER_TASK / max_rows)
    sampled = df.select(xxhash64(*keys).alias("key"), *within).sample(fraction, seed=0)
    hot_groups = (
        sampled.groupBy("key", *within)
        .count()
        .filter(col("count") > max_rows * fraction)
    )
    hot_key_hashes = {
        row.key
        for row in hot_groups.orderBy(desc("count")).select("key").take(_MAX_HOT_GROUPS)
    }
    return xxhash64(*keys).isin(sorted(hot_key_hashes)) if hot_key_hashes else None


def has_hot_group(df: DataFrame, keys: Sequence[ColumnOrName]) -> bool:
    """Return whether any key is estimated to exceed the per-task row limit."""
    return hot_group_condition(df, keys) is not None


def apply_with_skew_isolation(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, bool], DataFrame],
    within: Sequence[str] = (),
) -> DataFrame:
    """Apply `transform(df, hot)` separately to hot groups and the rest, so only hot groups incur the splitting cost."""
    is_hot_key = hot_group_condition(df, keys, within)
    if is_hot_key is None:
        return transform(df, False)
    return transform(df.filter(~is_hot_key), False).unionByName(
        transform(df.filter(is_hot_key), True)
    )


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    name: str,
    hot: bool,
) -> DataFrame:
    """Add the 1-based row number within each group. Set `hot` if a group may be too large for one task."""
    if not hot:
        return df.withColumn(
            name, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    sliced = _sort_into_slices(df, keys, order_by)
    slice_stats = sliced.groupBy(*_SLICE_KEY).agg(
        count("*").alias("_rows"), F.max("_id").alias("_last_id")
    )
    cumulative_count = F.sum("_rows").over(_cross_slice_window())
    offsets = slice_stats.select(
        *_SLICE_KEY, (cumulative_count - col("_last_id")).alias("_offset")
    )
    return sliced.join(offsets, _SLICE_KEY).select(
        *df.columns, expr("CAST(_id + _offset AS INT)").alias(name)
    )


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value: Column,
    hot: bool,
) -> DataFrame:
    """Add `previous` and `next`, the lag and lead of `value` within each group; null at the group boundaries."""
    if not hot:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumns(
            {"previous": lag(value).over(window), "next": lead(value).over(window)}
        )
    # Wrap the value in a struct to distinguish a null value from a missing neighbour at a slice boundary.
    sliced = _sort_into_slices(df, keys, order_by).withColumn(
        "_value", struct(value.alias("value"))
    )
    boundary_values = sliced.groupBy(*_SLICE_KEY).agg(
        lag(max_by("_value", "_id")).over(_cross_slice_window()).alias("_before"),
        lead(min_by("_value", "_id")).over(_cross_slice_window()).alias("_after"),
    )
    return sliced.join(boundary_values, _SLICE_KEY).select(
        *df.columns,
        coalesce(lag("_value").over(_within_slice_window()), "_before")["value"].alias(
            "previous"
        ),
        coalesce(lead("_value").over(_within_slice_window()), "_after")["value"].alias(
            "next"
        ),
    )


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    column: str,
    hot: bool,
) -> DataFrame:
    """Fill each null in `column` with the last preceding non-null value in its group."""

    def last_non_null(
        value: ColumnOrName, window: WindowSpec, end: int = Window.currentRow
    ) -> Column:
        return last(value, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, end)
        )

    if not hot:
        return df.withColumn(
            column, last_non_null(column, Window.partitionBy(*keys).orderBy(*order_by))
        )
    sliced = _sort_into_slices(df, keys, order_by)
    last_value = max_by(column, when(col(column).isNotNull(), col("_id")))
    carried = sliced.groupBy(*_SLICE_KEY).agg(
        last_non_null(last_value, _cross_slice_window(), end=-1).alias("_carried")
    )
    filled = coalesce(last_non_null(column, _within_slice_window()), "_carried")
    return (
        sliced.join(carried, _SLICE_KEY).withColumn(column, filled).select(*df.columns)
    )


def with_increasing_id(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str, after: int = 0
) -> DataFrame:
    """Add unique IDs above `after` in sort order, consecutive within a partition but with gaps between partitions.

    Because the order is total, a retried task assigns the same IDs.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn(name, monotonically_increasing_id() + (after + 1))


def _sort_into_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition and sort the rows, then checkpoint, since recomputing could change the slice boundaries."""
    with_ids = with_increasing_id(df, [*keys, *order_by], "_id")
    return checkpoint_df(
        with_ids.withColumns({"_group": struct(*keys), "_slice": spark_partition_id()})
    )


def _within_slice_window() -> WindowSpec:
    return Window.partitionBy(*_SLICE_KEY).orderBy("_id")


def _cross_slice_window() -> WindowSpec:
    return Window.partitionBy("_group").orderBy("_slice")
