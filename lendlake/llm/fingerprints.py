"""Document fingerprints from closed syncmers (Edgar, "Syncmers are more sensitive than minimizers", 2021).

A k-mer of the UTF-8 text is an anchor if its first or last s-mer has the minimum hash among its s-mers. Selection
depends only on the k-mer, so a passage has the same anchors regardless of its position. About 2 in every k - s + 1
k-mers are anchors, and every passage of 2k - s - 1 bytes contains at least one.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrays_zip,
    col,
    count_distinct,
    expr,
    format_string,
    inline,
    lit,
    size,
    xxhash64,
)

from lendlake.llm.blocks import with_computed_columns
from lendlake.llm.frames import text_or_empty
from lendlake.llm.words import (
    GOLDEN_RATIO_64,
    to_list_array,
    sliding_uint64_view,
    concat_utf8,
    mix64,
    counts_to_offsets,
)

KMER_BYTES = 16
SMER_BYTES = 4
ANCHORS_TYPE = "STRUCT<positions: ARRAY<INT>, hashes: ARRAY<BIGINT>>"


def with_fingerprints(
    docs: DataFrame,
    column_mapping: Mapping[str, str] | None = None,
    k: int = KMER_BYTES,
    s: int = SMER_BYTES,
) -> DataFrame:
    """Replace `text` with `anchors`: the byte `positions` and `hashes` of its closed syncmers, in order.

    `column_mapping` overrides the default by mapping text columns to output columns. A text with no syncmer (e.g. null,
    empty or very short) is hashed whole as a single anchor at position 0. If s-mers tie for the minimum hash, every
    tied position counts. Rows, including duplicates, are processed independently without a shuffle. Empty input
    produces empty output.
    """
    if not (1 <= s <= 8 <= k and s < k):
        raise ValueError(
            "s must be from 1 to 8 bytes, and k at least 8 and more than s"
        )
    column_mapping = column_mapping or {"text": "anchors"}
    added_schema = ", ".join(
        f"`{name}` {ANCHORS_TYPE}" for name in column_mapping.values()
    )

    def compute_anchors(*columns):
        return [find_closed_syncmers(texts, k, s) for texts in columns]

    return with_computed_columns(
        docs,
        [text_or_empty(column) for column in column_mapping],
        compute_anchors,
        added_schema,
        list(column_mapping),
    )


def jaccard_similarity(left_col: str, right_col: str) -> Column:
    """Return the Jaccard similarity of two fingerprints' anchor sets, from 0 to 1. Identical texts score 1."""
    left_hashes = col(left_col)["hashes"]
    right_hashes = col(right_col)["hashes"]
    return size(array_intersect(left_hashes, right_hashes)) / size(
        array_union(left_hashes, right_hashes)
    )


def fingerprint_digest(anchors_col: str) -> Column:
    """Return a short hex digest of a fingerprint's anchor sequence."""
    return format_string(
        "%016x%016x",
        *[xxhash64(lit(seed), col(anchors_col)["hashes"]) for seed in (1, 2)],
    )


def find_aligned_passages(pairs: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Find the passages shared by each document pair (`doc_id`, `other_id`).

    Returns one row per pair and `shift` (the passage's byte position in the other document minus that in the first),
    with the number of matching `anchors` and their `first_position` and `last_position` in the first document. An
    anchor repeated in the other document matches its first occurrence there. Pairs are deduplicated, and unknown ids
    match nothing.
    """
    anchors = fingerprints.select(
        "doc_id", inline(arrays_zip("anchors.positions", "anchors.hashes"))
    )
    anchors = anchors.toDF("doc_id", "position", "hash")
    first_positions = anchors.groupBy(col("doc_id").alias("other_id"), "hash").agg(
        F.min("position").alias("other_position")
    )
    matches = (
        pairs.select("doc_id", "other_id")
        .distinct()
        .join(anchors, "doc_id")
        .join(first_positions, ["other_id", "hash"])
    )
    return matches.groupBy(
        "doc_id", "other_id", expr("other_position - position").alias("shift")
    ).agg(
        count_distinct("position").alias("anchors"),
        F.min("position").alias("first_position"),
        F.max("position").alias("last_position"),
    )


def hash_smers(smers: np.ndarray) -> np.ndarray:
    """Compute the hashes used to order s-mers, which are given as little-endian integers."""
    return ((smers * GOLDEN_RATIO_64) >> np.uint64(32)).astype(np.uint32)


def find_closed_syncmers(texts: pa.Array, k: int, s: int) -> pa.StructArray:
    """Return the anchors of each text, falling back to a full-text hash if it has no syncmer."""
    syncmers = _closed_syncmers(texts, k, s)
    unanchored = np.flatnonzero(np.bincount(syncmers[0], minlength=len(texts)) == 0)
    fallback_hashes = [
        xxhash.xxh3_64_intdigest(text)
        for text in texts.take(unanchored).cast(pa.large_binary()).to_pylist()
    ]
    text_indices, positions, hashes = map(
        np.concatenate,
        zip(
            syncmers,
            (
                unanchored,
                np.zeros_like(unanchored),
                np.array(fallback_hashes, np.uint64),
            ),
        ),
    )
    order = np.argsort(text_indices, kind="stable")
    offsets = counts_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    fields = {"positions": positions.astype(np.int32), "hashes": hashes.view(np.int64)}
    return pa.StructArray.from_arrays(
        [to_list_array(offsets, values[order]) for values in fields.values()],
        list(fields),
    )


def _closed_syncmers(texts: pa.Array, k: int, s: int) -> tuple[np.ndarray, ...]:
    """Return the text index, byte position and hash of each closed syncmer."""
    data, text_starts = concat_utf8(texts)
    byte_windows = sliding_uint64_view(data + bytes(k))
    smer_hashes = hash_smers(byte_windows & np.uint64(2 ** (8 * s) - 1))
    min_hashes = _sliding_minimum(smer_hashes, k - s + 1)
    starts = np.flatnonzero(
        min_hashes == np.minimum(smer_hashes[: s - k], smer_hashes[k - s :])
    )
    text_indices = np.searchsorted(text_starts[1:-1], starts, "right")
    in_bounds = (starts >= text_starts[text_indices]) & (
        starts + k < text_starts[text_indices + 1]
    )
    starts = starts[in_bounds]
    text_indices = text_indices[in_bounds]

    hashes = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, k - 8, 8), k - 8]:
        hashes = mix64(hashes + byte_windows[starts + offset])
    return text_indices, starts - text_starts[text_indices], hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    if width == 1:
        return values
    half_window_mins = _sliding_minimum(values, (width + 1) // 2)
    shift = width // 2
    return np.minimum(half_window_mins[:-shift], half_window_mins[shift:])
