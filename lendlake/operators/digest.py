"""Checksums for verifying that two copies of a table match, regardless of row order and file layout."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    concat_ws,
    count,
    expr,
    md5,
    sort_array,
    struct,
    substring,
)
from pyspark.sql.types import AtomicType, StructField

from lendlake.operators.ordered import has_hot_group


def content_digest(
    df: DataFrame, keys: Sequence[str], json_columns: Collection[str] = ()
) -> DataFrame:
    """Compute `row_count` and a `checksum` of all non-key columns for each group.

    The checksum is based on the exact sums of two 64-bit hashes per row. Sums need no sort, are partially aggregated
    before the shuffle, and change if a row is missing, duplicated or modified. Null differs from an empty string; key
    order and whitespace in `json_columns` are ignored.
    """
    columns = sorted(name for name in df.columns if name not in keys)
    canonical = df.select(*keys, *canonical_values(df, columns, json_columns))
    sums = [F.sum(row_hash).cast("string") for row_hash in row_hashes(columns)]
    return canonical.groupBy(*keys).agg(
        count("*").alias("row_count"), md5(concat_ws(":", *sums)).alias("checksum")
    )


def canonical_values(
    df: DataFrame, columns: Sequence[str], json_columns: Collection[str] = ()
) -> list[Column]:
    """Canonicalize `columns` to scalar values that are equal if and only if the originals are equivalent."""
    return [
        expr(_canonical_expr(df.schema[name], json_columns)).alias(name)
        for name in columns
    ]


def row_hashes(columns: Sequence[str]) -> list[Column]:
    """Return two 64-bit hashes of the canonical `columns`, as decimals that can be summed without overflow."""
    # xxhash64 skips nulls, so prefix each value with a null flag to preserve its column position.
    hash_args = ", ".join(f"`{name}` IS NULL, `{name}`" for name in columns)
    return [
        expr(f"CAST(xxhash64({seed}, {hash_args}) AS DECIMAL(20, 0))")
        for seed in (1, 2)
    ]


def sorted_md5_digest(df: DataFrame, key: str, text: Column) -> DataFrame:
    """Compute `row_count` and a `checksum` per group, reproducible in any system that supports MD5 and sorting.

    Each row's `text` is hashed and bucketed by the first two hex digits. The sorted hashes in each bucket are hashed
    together, and the resulting bucket hashes are then hashed in bucket order.
    """
    hashes = df.select(key, md5(text).alias("hash")).withColumn(
        "bucket", substring("hash", 1, 2)
    )
    if has_hot_group(df, [key]):
        buckets = _hash_buckets_streaming(hashes, key)
    else:
        buckets = hashes.groupBy(key, "bucket").agg(
            count("*").alias("row_count"),
            md5(array_join(sort_array(collect_list("hash")), "")).alias("hash"),
        )
    bucket_hashes = sort_array(collect_list(struct("bucket", "hash")))["hash"]
    return buckets.groupBy(key).agg(
        F.sum("row_count").alias("row_count"),
        md5(array_join(bucket_hashes, "")).alias("checksum"),
    )


def _canonical_expr(field: StructField, json_columns: Collection[str]) -> str:
    name = f"`{field.name}`"
    if field.name in json_columns:
        # VARIANT sorts object keys. Wrapping in brackets makes trailing text a parse error instead of being ignored.
        return f"coalesce('json' || to_json(try_parse_json('[' || nullif(trim({name}), '') || ']')), 'text' || {name})"
    if isinstance(field.dataType, AtomicType):
        return name
    return f"to_json({name}, map('timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS', 'timeZone', 'UTC'))"


def _hash_buckets_streaming(hashes: DataFrame, key: str) -> DataFrame:
    """Compute MD5 incrementally for buckets too large for `collect_list`. Spark sorts them, spilling if needed."""

    def hash_sorted_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        digests, counts, key_type = {}, {}, None
        for batch in batches:
            key_type = batch.schema.field(key).type
            chunks = (
                pa.table(batch)
                .group_by([key, "bucket"], use_threads=False)
                .aggregate([("hash", "list")])
            )
            for group, bucket, chunk in zip(
                *(chunks[name].to_pylist() for name in (key, "bucket", "hash_list"))
            ):
                digests.setdefault(
                    (group, bucket), hashlib.md5(usedforsecurity=False)
                ).update("".join(chunk).encode())
                counts[group, bucket] = counts.get((group, bucket), 0) + len(chunk)
        if digests:
            yield pa.record_batch(
                {
                    key: pa.array([group for group, _ in digests], key_type),
                    "bucket": [bucket for _, bucket in digests],
                    "row_count": list(counts.values()),
                    "hash": [digest.hexdigest() for digest in digests.values()],
                }
            )

    schema = f"`{key}` {hashes.schema[key].dataType.simpleString()}, bucket STRING, row_count BIGINT, hash STRING"
    return (
        hashes.repartition(key, "bucket")
        .sortWithinPartitions(key, "hash")
        .mapInArrow(hash_sorted_batches, schema)
    )
