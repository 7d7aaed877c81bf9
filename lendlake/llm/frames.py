"""DataFrame helpers shared by the operators: text handling, collision-free joins and intermediate table storage."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, make_valid_utf8, struct

from lendlake.functions import ColumnOrName
from lendlake.sources.folder import Folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(column: ColumnOrName = "text") -> Column:
    """Return the text with nulls as empty strings and invalid UTF-8 as the Unicode replacement character."""
    return coalesce(make_valid_utf8(column), lit(""))


def identified_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` for documents with a non-null id."""
    return docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )


def literal_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame whose rows are literals in the query plan."""
    values = array(*[struct(*map(lit, row)).cast(f"STRUCT<{schema}>") for row in rows])
    return spark.tvf.inline(values)


def left_join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Mapping[str, Column]
) -> DataFrame:
    """Add the non-key columns of a lookup table with a null-safe left join. The table must have one row per key.

    `on` maps each key column of `lookup_df` to an expression over `df`. Both sides are shuffled on a single struct
    key, which lets Spark split skewed partitions.
    """
    key_col = unique_column_name(df, "key")
    payload_col = unique_column_name(df, "found")
    value_cols = [name for name in lookup_df.columns if name not in on]
    key_exprs = [
        expr.cast(lookup_df.schema[name].dataType).alias(name)
        for name, expr in on.items()
    ]
    keyed_lookup = lookup_df.select(
        struct(*on).alias(key_col), struct(*value_cols).alias(payload_col)
    )
    joined = df.withColumn(key_col, struct(*key_exprs)).join(
        keyed_lookup, key_col, "left"
    )
    return joined.withColumns(
        {name: col(payload_col)[name] for name in value_cols}
    ).drop(key_col, payload_col)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


@contextmanager
def stored_steps(spark: SparkSession, label: str) -> Iterator[Folder]:
    """Yield a new shared scratch folder for an operator's intermediate tables, and delete it on exit.

    A step's shuffle files are never read once its table is stored, so eager shuffle cleanup is enabled inside the
    context. This keeps only one step's shuffle files on disk at a time.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with Folder.scratch(spark, label) as scratch:
            yield scratch
    finally:
        if previous_setting != "true":
            spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
