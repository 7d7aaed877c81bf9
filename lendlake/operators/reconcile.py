"""Find the rows that differ between two large copies of a table, without joining the copies.

Key hash prefixes form a tree of buckets. A bucket's digest is the sum of its row hashes, added for one copy and
subtracted for the other, so it is zero where they match. Sums are partially aggregated before the shuffle, and only
mismatched buckets are subdivided. Full rows are shuffled and compared exactly only for the small leaf buckets.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    expr,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lendlake.operators.digest import canonical_values, row_hashes
from lendlake.operators.joins import broadcast_if_small, union_all
from lendlake.session import checkpoint_df

IS_COPY = "is_copy"
# A bucket has 256 children, and is not subdivided once it holds about LEAF_ROWS rows.
BITS_PER_LEVEL, LEAF_ROWS = 8, 16


def find_mismatch_candidates(
    original: DataFrame,
    copy: DataFrame,
    keys: Sequence[str],
    json_columns: Collection[str] = (),
) -> DataFrame:
    """Return both sides' rows in mismatched buckets, flagged by `is_copy`. These include every mismatched key."""
    columns = original.columns
    combined = union_all(
        [original.withColumn(IS_COPY, lit(False)), copy.withColumn(IS_COPY, lit(True))]
    )
    combined = combined.select(*columns, IS_COPY, xxhash64(*keys).alias("_key"))
    sign = when(col(IS_COPY), -1).otherwise(1)
    terms = {
        f"term_{index}": sign * term
        for index, term in enumerate([lit(1), *row_hashes(columns)])
    }
    canonical = combined.select(
        "_key", IS_COPY, *canonical_values(combined, columns, json_columns)
    )
    hashed = candidates = checkpoint_df(
        canonical.select("_key", *[term.alias(name) for name, term in terms.items()])
    )
    is_mismatch = expr(" OR ".join(f"sum({name}) <> 0" for name in terms)).alias(
        "differs"
    )

    for prefix_bits in range(BITS_PER_LEVEL, 64, BITS_PER_LEVEL):
        bucket = shiftrightunsigned("_key", 64 - prefix_bits)
        digests = candidates.groupBy(bucket.alias("_bucket")).agg(
            count("*").alias("rows"), is_mismatch
        )
        mismatched = checkpoint_df(digests.filter("differs"))
        bucket_count, row_count = mismatched.agg(
            count("*"), zeroifnull(F.sum("rows"))
        ).first()
        join_args = (
            broadcast_if_small(mismatched.select("_bucket"), bucket_count),
            bucket == col("_bucket"),
            "left_semi",
        )
        if row_count <= bucket_count * LEAF_ROWS:
            break
        candidates = hashed.join(*join_args)
    return checkpoint_df(combined.join(*join_args).drop("_key"))


def diff_by_key(
    candidates: DataFrame, keys: Sequence[str], json_columns: Collection[str] = ()
) -> DataFrame:
    """Return one row per key whose rows or duplicate counts differ between the two sides, using null-safe equality.

    `difference` is the first that applies: `missing` from the copy, `unexpected` in it, `changed` if it has a row that
    the original lacks, else `doubled`. `changed_columns` lists the columns that differ for a changed key.
    """
    value_columns = sorted(set(candidates.columns) - {*keys, IS_COPY})
    row_counts = candidates.groupBy(
        *keys, *canonical_values(candidates, value_columns, json_columns)
    ).agg(count_if(~col(IS_COPY)).alias("_original"), count_if(IS_COPY).alias("_copy"))

    def name_if_changed(name: str) -> Column:
        return when(F.min(struct(name)) != F.max(struct(name)), name)

    diff = row_counts.groupBy(*keys).agg(
        expr("""CASE
                WHEN sum(_copy) = 0 THEN 'missing'
                WHEN sum(_original) = 0 THEN 'unexpected'
                WHEN min(_original) = 0 THEN 'changed'
                WHEN bool_or(_original <> _copy) THEN 'doubled'
            END AS difference"""),
        F.sum("_original").alias("original_rows"),
        F.sum("_copy").alias("copy_rows"),
        concat_ws(",", *map(name_if_changed, value_columns)).alias("changed_columns"),
    )
    changed_columns = expr("IF(difference = 'changed', changed_columns, NULL)")
    return diff.filter("difference IS NOT NULL").withColumn(
        "changed_columns", changed_columns
    )
