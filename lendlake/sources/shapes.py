"""Schemaless JSON profiling: every path in a set of documents, at any depth, with its observed value types.

Each document is parsed once into a variant and exploded level by level. Paths start with `$`, followed by `.key` for an
object field and `[]` for an array element. Counts are partially aggregated, so each task shuffles only distinct paths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, when

from lendlake.operators.joins import union_all
from lendlake.session import checkpoint_df

ROOT_PATH = "$"
# Required to parse documents with duplicate keys. The last value of a duplicate key is kept.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}
# Nesting levels exploded per pass. Deeper values are deferred to the next pass.
LEVELS_PER_PASS = 12

# The casts inspect only a container's top level, whereas inferring its schema would traverse all nested values.
_VALUE_TYPE_SQL = """CASE
    WHEN try_cast(value AS STRUCT<_: BOOLEAN>) IS NOT NULL THEN 'object'
    WHEN try_cast(value AS ARRAY<BOOLEAN>) IS NOT NULL THEN 'array'
    ELSE nullif(coalesce(
        try_element_at(map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', ''), schema_of_variant(value)), 'number'
    ), '')
END"""
_EMPTY_VISITED_SQL = (
    "CAST(array() AS ARRAY<STRUCT<path: STRING, type: STRING, json: STRING>>)"
)


def profile_json_paths(
    df: DataFrame, group_cols: Sequence[str], json_col: str, has_dynamic_keys: Column
) -> DataFrame:
    """Return `occurrences` and sorted, comma-separated `value_types` for each group and `path` in a JSON column.

    A null counts as an occurrence but has no type, and invalid JSON yields no paths. `has_dynamic_keys` is a condition
    on the group columns and an object's `path`; the keys of matching objects are replaced with `*`.
    """
    pending = df.select(
        *group_cols,
        lit(ROOT_PATH).alias("path"),
        col(json_col).alias("json"),
        lit(1).alias("times"),
    )
    passes = []
    while not passes or not pending.isEmpty():
        nodes = pending.selectExpr(
            *group_cols,
            "times",
            "path",
            "try_parse_json(json) AS value",
            f"{_EMPTY_VISITED_SQL} AS seen",
        )
        for _ in range(LEVELS_PER_PASS):
            nodes = _explode_children(nodes, group_cols, has_dynamic_keys)
        flattened = nodes.selectExpr(
            *group_cols,
            "times",
            f"inline({_append_visited_sql('NULL', 'to_json(value)')})",
        )
        passes.append(
            checkpoint_df(
                flattened.groupBy(*group_cols, "path", "type", "json").agg(
                    F.sum("times").alias("times")
                )
            )
        )
        pending = passes[-1].filter("json IS NOT NULL")
    types = expr(
        "nullif(array_join(sort_array(collect_set(type)), ','), '') AS value_types"
    )
    return (
        union_all(passes)
        .filter("json IS NULL")
        .groupBy(*group_cols, "path")
        .agg(F.sum("times").alias("occurrences"), types)
    )


def _explode_children(
    nodes: DataFrame, group_cols: Sequence[str], has_dynamic_keys: Column
) -> DataFrame:
    """Explode each value into its children. Only the first child inherits the visited nodes in `seen`."""
    parents = nodes.selectExpr(
        *group_cols,
        "times",
        "path",
        "value AS parent",
        f"{_append_visited_sql(_VALUE_TYPE_SQL, 'NULL')} AS seen",
    )
    children = parents.lateralJoin(
        nodes.sparkSession.tvf.variant_explode_outer(col("parent").outer())
    )
    segment = (
        when(col("key").isNull(), "[]")
        .when(has_dynamic_keys, ".*")
        .otherwise(concat(lit("."), "key"))
    )
    path = when(col("pos").isNotNull(), concat("path", segment)).alias("path")
    return children.select(
        *group_cols,
        "times",
        path,
        "value",
        expr(f"IF(pos > 0, {_EMPTY_VISITED_SQL}, seen) AS seen"),
    )


def _append_visited_sql(type_sql: str, json_sql: str) -> str:
    entry = f"struct(path, string({type_sql}) AS type, string({json_sql}) AS json)"
    return f"IF(value IS NULL, seen, seen || array({entry}))"
