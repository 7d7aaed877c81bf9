"""Remove passages duplicated from an earlier document, using difference-cover anchors to find candidates.

A difference cover modulo a period is a set of residues such that every residue is the difference of two members. For
any offset between two copies of a passage, each period therefore contains a word whose position is in the cover in both
copies (Burkhardt and Kaerkkaeinen, "Fast lightweight suffix array construction and checking", 2003).

1. Hash anchors (`window - period + 1` words) at cover positions only, about a fifth of positions for 50-word windows.
2. Extend each anchor shared by two documents to the windows that contain it, and compare those windows.
3. Remove the windows that also occur in an earlier document.

Document pairs are never materialized. Each block of rows resolves its own duplicates map-side and shuffles one row per
distinct hash, so a passage shared by most documents costs one row per block. If that is still too many rows for one
task, the hot key is salted and aggregated in two stages, with only each bucket's first document reaching the second.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    lit,
    pmod,
    sort_array,
    when,
)

from lendlake.llm.blocks import map_blocks, with_computed_columns
from lendlake.llm.frames import (
    left_join_lookup,
    identified_texts,
    stored_steps,
    text_or_empty,
    unique_column_name,
)
from lendlake.llm.words import (
    Words,
    to_list_array,
    expand_counts,
    mix64,
    run_starts,
    window_hashes,
)
from lendlake.operators import task_rows
from lendlake.operators.joins import HUB_PARTS, broadcast_if_small
from lendlake.session import checkpoint_df, estimate_source_bytes

WINDOW_WORDS = 50

# Perfect difference sets, which are the minimal covers for their periods.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

_BLOCK_BYTES = 4 * 2**20
# Stored text rarely exceeds this compression ratio.
_COMPRESSION = 8
# Expected sample count for a hash whose text count is exactly at the per-task row limit.
_SAMPLES_PER_TASK = 100
# `key` and `check` together form the hash. A null `check` marks occurrences already resolved within their block.
# `version` distinguishes different texts that share a `doc_id`.
_OCCURRENCE_SCHEMA = (
    "key BIGINT, check INT, doc_id BIGINT, version INT, starts ARRAY<INT>"
)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove from `text` every word covered by a window that also occurs in a document with a smaller `doc_id`.

    A window is `window` consecutive words of the original input, compared by a 96-bit hash without normalization. Adds
    `n_words` (input word count), `n_removed`, and `removed` (word spans from `start` to `end`, exclusive). Retained
    words keep their trailing whitespace, and texts with nothing to remove, including nulls, are unchanged.

    Duplicates within a document or among rows that share an id are retained, and each such row is evaluated on its own
    text. Rows with a null id are neither modified nor matched against. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    period = max(
        period for period in DIFFERENCE_COVERS if period <= max(1, 2 * window // 3)
    )
    texts = identified_texts(docs).withColumn("version", F.hash("text"))
    with stored_steps(docs.sparkSession, "substrings") as steps:
        anchors = steps.store(_shared_anchors(texts, window, period))
        anchored_texts = steps.store(texts.join(anchors, ["doc_id", "version"]))
        duplicates = checkpoint_df(
            steps.store(_repeated_windows(anchored_texts, window, period))
        )

    starts_col = unique_column_name(docs, "starts")
    join_keys = {"doc_id": col("doc_id"), "version": F.hash(text_or_empty())}
    joined = left_join_lookup(
        docs, duplicates.withColumnRenamed("starts", starts_col), join_keys
    )
    output_schema = "text STRING, n_words BIGINT, n_removed BIGINT, removed ARRAY<STRUCT<start: INT, end: INT>>"
    inputs = [when(col("text").isNotNull(), text_or_empty()), col(starts_col)]
    return with_computed_columns(
        joined,
        inputs,
        lambda *block: _remove_windows(*block, window),
        output_schema,
        [starts_col],
    )


def _shared_anchors(texts: DataFrame, window: int, period: int) -> DataFrame:
    """Return the `starts` of each document's anchors that also occur in another document."""
    anchor_width = window - period + 1
    in_cover = np.isin(np.arange(period), DIFFERENCE_COVERS[period])

    def hash_anchors(blocks):
        for block in blocks:
            words = Words(block["text"])
            rows, starts = expand_counts(words.counts)
            last_start = np.where(
                words.counts >= window, words.counts - anchor_width, -1
            )
            selected = np.flatnonzero(
                in_cover[starts % period] & (starts <= last_start[rows])
            )
            keys = window_hashes(words.hashes(), anchor_width)[selected]
            checks = np.zeros(len(keys), np.int32)
            yield from _combine_occurrences(
                keys, checks, block, rows[selected], starts[selected], settle_first=True
            )

    # An occurrence's shuffle key depends on its block, so sort to make blocks deterministic across task retries.
    return _find_duplicate_starts(
        texts.sortWithinPartitions("doc_id", "text"), hash_anchors, F.max("doc_id").over
    )


def _repeated_windows(anchored_texts: DataFrame, window: int, period: int) -> DataFrame:
    """Return the `starts` of each document's windows that also occur in an earlier document."""

    def extend_anchors(blocks):
        for block in blocks:
            words = Words(block["text"])
            rows, starts = expand_counts(words.counts)
            full_windows = np.flatnonzero(starts + window <= words.counts[rows])
            # A window contains an anchor if the anchor starts within the window's first period.
            after_anchor = words.covered(
                _to_block_word_indices(words, block["starts"], 1), period
            )
            selected = full_windows[after_anchor[full_windows + period - 1]]
            hashes = words.hashes()
            keys, checks = (
                window_hashes(values, window)[selected]
                for values in (hashes, mix64(~hashes))
            )
            yield from _combine_occurrences(
                keys,
                checks.astype(np.int32),
                block,
                rows[selected],
                starts[selected],
                settle_first=False,
            )

    return _find_duplicate_starts(
        anchored_texts, extend_anchors, lambda hash_window: col("doc_id")
    )


def _combine_occurrences(
    keys: np.ndarray,
    checks: np.ndarray,
    block: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    settle_first: bool,
) -> Iterator[tuple]:
    """Yield each hash's occurrences in its first document within the block, then the resolved duplicates by document.

    Occurrences in later documents are resolved as duplicates map-side. With `settle_first`, occurrences in the first
    document are resolved too, provided the hash also appears in a later one.
    """
    if not len(keys):
        return
    doc_ids, versions = (block[name].to_numpy()[rows] for name in ("doc_id", "version"))
    starts = starts.astype(np.int32)
    order = np.argsort(keys)
    run_offsets = run_starts(keys[order], checks[order])
    sorted_ids = doc_ids[order]
    run_heads = run_offsets[:-1]
    run_lengths = np.diff(run_offsets)
    first_ids = np.minimum.reduceat(sorted_ids, run_heads)
    in_first_doc = sorted_ids == np.repeat(first_ids, run_lengths)
    first_doc_idx = order[in_first_doc]
    hash_offsets = run_starts(
        keys[first_doc_idx], checks[first_doc_idx], versions[first_doc_idx]
    )
    head_idx = first_doc_idx[hash_offsets[:-1]]
    yield keys[head_idx].view(np.int64), checks[head_idx], doc_ids[head_idx], versions[
        head_idx
    ], to_list_array(hash_offsets, starts[first_doc_idx])

    is_resolved = (
        np.repeat(np.maximum.reduceat(sorted_ids, run_heads) > first_ids, run_lengths)
        if settle_first
        else ~in_first_doc
    )
    resolved_idx = np.sort(order[is_resolved])
    text_offsets = run_starts(doc_ids[resolved_idx], versions[resolved_idx])
    ids, text_versions = (
        column[resolved_idx[text_offsets[:-1]]] for column in (doc_ids, versions)
    )
    yield ids, pa.nulls(len(ids), pa.int32()), ids, text_versions, to_list_array(
        text_offsets, starts[resolved_idx]
    )


def _find_duplicate_starts(
    texts: DataFrame,
    find_occurrences: Callable,
    doc_id_bound: Callable[[WindowSpec], Column],
) -> DataFrame:
    """Return each text's `starts` for the occurrences whose hash has a minimum `doc_id` below `doc_id_bound`."""

    def flag_duplicates(df: DataFrame, *salt_cols: Column) -> DataFrame:
        hash_window = Window.partitionBy("key", "check", *salt_cols)
        first_doc_id = F.min("doc_id").over(hash_window)
        return df.withColumns(
            {
                "found": col("found") | (first_doc_id < doc_id_bound(hash_window)),
                "first": first_doc_id,
            }
        )

    occurrences = map_blocks(
        texts, find_occurrences, _OCCURRENCE_SCHEMA, _BLOCK_BYTES
    ).withColumn("found", col("check").isNull())
    if (hot_keys := _estimate_hot_keys(texts, find_occurrences)) is not None:
        salted = flag_duplicates(
            occurrences.join(hot_keys, "key", "left"),
            when(col("hot"), pmod(F.hash("doc_id"), HUB_PARTS)),
        )
        needs_merge = (
            col("hot") & col("check").isNotNull() & (col("doc_id") == col("first"))
        )
        key = when(needs_merge, col("key")).otherwise(col("doc_id"))
        occurrences = salted.filter(col("found") | needs_merge).withColumns(
            {"key": key, "check": when(needs_merge, salted.check)}
        )
    duplicates = flag_duplicates(occurrences).filter("found")
    return duplicates.groupBy("doc_id", "version").agg(
        sort_array(flatten(collect_list("starts"))).alias("starts")
    )


def _estimate_hot_keys(
    texts: DataFrame, find_occurrences: Callable
) -> DataFrame | None:
    """Return the keys likely to exceed the per-task row limit, or None. The estimate only affects the query plan."""
    row_limit = task_rows(texts.sparkSession)
    if estimate_source_bytes(texts) * _COMPRESSION < row_limit * _BLOCK_BYTES:
        return None
    fraction = min(1.0, _SAMPLES_PER_TASK / row_limit)
    per_text_occurrences = map_blocks(
        texts.sample(fraction, seed=0),
        find_occurrences,
        _OCCURRENCE_SCHEMA,
        block_bytes=1,
    )
    counts = per_text_occurrences.filter("check IS NOT NULL").groupBy("key").count()
    hot_keys = checkpoint_df(
        counts.filter(col("count") > row_limit * fraction).select(
            "key", lit(True).alias("hot")
        )
    )
    return broadcast_if_small(hot_keys, count) if (count := hot_keys.count()) else None


def _to_block_word_indices(
    words: Words, starts: pa.ListArray, width: int
) -> np.ndarray:
    """Convert per-text positions to block-level word indices, dropping those with fewer than `width` words left."""
    rows = np.repeat(
        np.arange(len(starts)), starts.value_lengths().fill_null(0).to_numpy()
    )
    positions = starts.flatten().to_numpy()
    return (words.bounds[rows] + positions)[positions + width <= words.counts[rows]]


def _remove_windows(texts: pa.Array, starts: pa.ListArray, window: int) -> list:
    words = Words(texts.fill_null(""))
    covered = words.covered(_to_block_word_indices(words, starts, window), window)
    n_removed = words.sum_per_text(covered)
    output_texts = texts.cast(pa.large_binary()).to_pylist()
    removed_spans = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(n_removed):
        word_start, word_end = words.bounds[row : row + 2]
        spans = np.flatnonzero(
            np.diff(covered[word_start:word_end], prepend=False, append=False)
        )
        removed_spans[row] = [
            {"start": start, "end": end} for start, end in spans.reshape(-1, 2).tolist()
        ]
        offsets = np.append(
            words.starts[word_start:word_end] - words.text_starts[row],
            len(output_texts[row]),
        )
        boundaries = [0, *offsets[spans].tolist(), len(output_texts[row])]
        retained = b"".join(
            output_texts[row][start:end]
            for start, end in zip(boundaries[0::2], boundaries[1::2])
        )
        output_texts[row] = retained.rstrip() if covered[word_end - 1] else retained
    return [output_texts, words.counts, n_removed, removed_spans]
