"""Versioned series, in which later runs restate earlier values. A key has at most one version per run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from lendlake.functions import ColumnOrName
from lendlake.operators.joins import semi_join, anti_join, union_all
from lendlake.operators.ordered import (
    apply_with_skew_isolation,
    forward_fill,
    with_neighbours,
    with_rank,
)

VERSION_ORDER = ("fetched_at", "run_id")


def with_changed_flag(
    versions: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    order_by: Sequence[ColumnOrName] = VERSION_ORDER,
) -> DataFrame:
    """Add `changed`: whether the values differ from the previous version, or null for a key's first version.

    The comparison is null-safe, and reverting to an older value counts as a change.
    """
    current = struct(*value_columns)
    lagged = apply_with_skew_isolation(
        versions,
        keys,
        lambda df, hot: with_neighbours(df, keys, order_by, current, hot),
    )
    return lagged.select(
        *versions.columns, (col("previous") != current).alias("changed")
    )


def filter_changed_versions(
    versions: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    known: Column | None = None,
) -> DataFrame:
    """Return each key's first version and every version that differs from the previous one.

    Versions matching `known` are only a baseline for comparison; neither they nor their duplicates are returned.
    """
    order_by = VERSION_ORDER if known is None else [*VERSION_ORDER, ~known]
    changes = (
        with_changed_flag(versions, keys, value_columns, order_by)
        .filter("changed IS NOT FALSE")
        .drop("changed")
    )
    return changes if known is None else changes.filter(~known)


def get_versions_to_append(
    history: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Return the versions in `batch` that are not in `history` and differ from the previous version across both."""
    existing = semi_join(history, batch, keys).select(
        *keys, *VERSION_ORDER, *value_columns
    )
    unseen = anti_join(batch, existing, [*keys, "run_id"]).withColumn(
        "_unseen", lit(True)
    )
    return (
        filter_changed_versions(union_all([unseen, existing]), keys, value_columns)
        .filter("_unseen")
        .drop("_unseen")
    )


def build_scd2_history(
    readings: DataFrame,
    keys: Sequence[str],
    time_column: str,
    value_columns: Sequence[str],
) -> DataFrame:
    """Build an SCD Type 2 history by collapsing consecutive equal readings. Expects one reading per key and time.

    Each version has a 1-based `version_no`, a count of `readings` and the times of its first and last reading,
    `valid_from` and `last_seen_at`. `valid_to` is the start of the next version. The comparison is null-safe.
    """
    current = struct(*value_columns)

    def build_versions(df: DataFrame, hot: bool) -> DataFrame:
        lagged = with_neighbours(df, keys, [time_column], current, hot)
        with_starts = lagged.withColumn(
            "valid_from", when(~col("previous").eqNullSafe(current), col(time_column))
        )
        filled = forward_fill(
            with_starts.drop("previous", "next"), keys, [time_column], "valid_from", hot
        )
        versions = filled.groupBy(*keys, "valid_from", *value_columns).agg(
            F.max(time_column).alias("last_seen_at"), count("*").alias("readings")
        )
        ranked = with_rank(versions, keys, ["valid_from"], "version_no", hot)
        return with_neighbours(
            ranked, keys, ["valid_from"], col("valid_from"), hot
        ).selectExpr(
            *keys,
            "version_no",
            "valid_from",
            "next AS valid_to",
            "last_seen_at",
            "readings",
            *value_columns,
        )

    return apply_with_skew_isolation(
        readings.select(*keys, time_column, *value_columns), keys, build_versions
    )
