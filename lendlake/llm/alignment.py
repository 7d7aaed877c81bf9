"""Align the tokens of two tokenizers, A and B, and count co-occurrences of their ids.

Each text is split into groups at the byte offsets where both tokenizers end a token, and every A token in a group is
linked to every B token in it. Most groups are an exact match: one A token and the B token with the same bytes (see
`twins`). These links are identified by the A id alone, so they are counted and looked up in dense vectors the size of
A's vocabulary. Only the remaining links are shuffled as pairs, pre-aggregated per block of texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    from_json,
    get,
    inline,
    lit,
    posexplode,
    struct,
)
from pyspark.sql.types import StructType

from lendlake.llm.blocks import map_blocks, with_computed_columns
from lendlake.llm.chunks import LOOKUP_BLOCK_BYTES
from lendlake.llm.frames import text_or_empty
from lendlake.llm.token_groups import (
    B_TOKEN,
    LAST_B_TOKEN,
    ROLE_BITS,
    ROLE_MASK,
    TokenizerPair,
)
from lendlake.llm.words import (
    to_list_array,
    expand_counts,
    counts_to_offsets,
    run_starts,
)
from lendlake.sources.folder import Folder

# A text's distinct links and their frequencies. Pairs are encoded as `a_id * b_size + b_id`.
_LINK_FIELD_TYPES = {
    "twins": "INT",
    "twin_times": "BIGINT",
    "pairs": "BIGINT",
    "pair_times": "BIGINT",
}
_ALIGNMENT_SCHEMA = f"""
    n_a BIGINT, n_b BIGINT, n_groups BIGINT, n_links BIGINT, groups STRING,
    links STRUCT<block: BIGINT, {", ".join(f"{name}: ARRAY<{kind}>" for name, kind in _LINK_FIELD_TYPES.items())}>
"""
_PARTIAL_COUNTS_SCHEMA = "block BIGINT, pairs ARRAY<BIGINT>, documents ARRAY<BIGINT>"
# Separator written after each id in the `groups` string, indexed by token role.
_SEPARATORS = ",|,;"


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Replace `text` with `groups` (formatted as `a1,a2|b1;a3|b2,b3`), `links` and four counts, without a shuffle.

    A space is prepended to the text for A; B adds that space itself. Special token strings are treated as plain text.
    Texts that are null, empty or fail a byte-exact round trip in either tokenizer have no tokens: `n_a`, `n_b`,
    `n_groups` and `n_links` are 0 and `groups` is empty. Each row, including duplicates, is aligned independently and
    in full. Empty input produces empty output.
    """
    task_state = {}

    def align_block(texts):
        if not task_state:
            token_ids = range(max(tokenizers.a_size, tokenizers.b_size))
            task_state["spellings"] = pa.array(
                [f"{token_id}{sep}" for token_id in token_ids for sep in _SEPARATORS]
            )
            task_state["group"] = tokenizers.grouper()
            task_state["block"] = TaskContext.get().partitionId() << 32
        task_state["block"] += 1
        codes = task_state["group"](texts)
        group_strings = pc.binary_join(
            to_list_array(
                np.asarray(codes.offsets), task_state["spellings"].take(codes.values)
            ),
            "",
        )
        counts, links = _compute_links(
            np.asarray(codes.values), np.asarray(codes.offsets), tokenizers
        )
        block_ids = np.full(len(texts), task_state["block"])
        return [
            *counts,
            pc.ascii_rtrim(group_strings, ";"),
            pa.StructArray.from_arrays(
                [block_ids, *links], ["block", *_LINK_FIELD_TYPES]
            ),
        ]

    return with_computed_columns(
        docs,
        [text_or_empty()],
        align_block,
        _ALIGNMENT_SCHEMA,
        ["text"],
        LOOKUP_BLOCK_BYTES,
    )


class LinkCounts:
    """Document frequencies of linked id pairs, over the output of a single `align_tokens` call.

    Duplicate rows count as separate documents. The input is materialized, so drop unneeded columns beforehand.
    """

    def __init__(self, aligned: DataFrame, tokenizers: TokenizerPair):
        self._tokenizers = tokenizers
        scratch = Folder.scratch(aligned.sparkSession, "token-links")
        passthrough = struct("*").withField("links", lit(0))
        self._rows = scratch.store(
            aligned.select(passthrough.alias("others"), "links.*")
        )
        partial_counts = scratch.store(
            _compute_partial_counts(self._rows, tokenizers.a_size)
        )

        exact_counts = partial_counts.filter("block IS NULL").select(
            posexplode("documents").alias("a_id", "documents")
        )
        total_docs = F.sum("documents").alias("documents")
        self._twins = scratch.store(
            exact_counts.filter("documents > 0").groupBy("a_id").agg(total_docs)
        )
        exploded_pairs = inline(arrays_zip("pairs", "documents")).alias(
            "pair", "documents"
        )
        self._block_pairs = partial_counts.filter("block IS NOT NULL").select(
            "block", exploded_pairs
        )
        self._pairs = scratch.store(self._block_pairs.groupBy("pair").agg(total_docs))

    def table(self) -> DataFrame:
        """Return `a_id`, `b_id` and the number of `documents` for every linked pair."""
        b_size = self._tokenizers.b_size
        exact_b_id = get(
            from_json(lit(str(self._tokenizers.twins.tolist())), "ARRAY<INT>"), "a_id"
        )
        id_exprs = [
            f"CAST(pair DIV {b_size} AS INT) AS a_id",
            f"CAST(pair % {b_size} AS INT) AS b_id",
        ]
        return self._pairs.selectExpr(*id_exprs, "documents").union(
            self._twins.select("a_id", exact_b_id, "documents")
        )

    def per_document(self) -> DataFrame:
        """Return the input rows with `links` replaced by `n_best` and `count_sum`, both 0 for rows without links.

        `n_best` counts the links whose pair has the highest document frequency for its A id, including ties.
        `count_sum` sums the document frequencies of all links. Each block of rows is cogrouped with the counts of only
        its own pairs, which avoids broadcasting the pair table.
        """
        a_size = self._tokenizers.a_size
        exact_counts = _collect_vector(self._twins, a_size)
        max_counts = _collect_vector(
            self.table().groupBy("a_id").agg(F.max("documents")), a_size
        )
        b_size = self._tokenizers.b_size

        def score_block(rows: pa.Table, lookup: pa.Table) -> pa.Table:
            lookup = lookup.sort_by("pair")
            exact_ids, pairs = (
                pc.list_flatten(rows[name]).to_numpy() for name in ("twins", "pairs")
            )
            pair_counts = lookup["documents"].to_numpy()[
                np.searchsorted(lookup["pair"].to_numpy(), pairs)
            ]
            exact_support = _compute_link_support(
                rows["twin_times"], exact_counts[exact_ids], max_counts[exact_ids]
            )
            pair_support = _compute_link_support(
                rows["pair_times"], pair_counts, max_counts[pairs // b_size]
            )
            return pa.table(
                [rows["others"], *(exact_support + pair_support)],
                ["others", "n_best", "count_sum"],
            )

        block_lookups = self._block_pairs.drop("documents").join(self._pairs, "pair")
        schema = (
            StructType([self._rows.schema["others"]])
            .add("n_best", "long")
            .add("count_sum", "long")
        )
        scored = (
            self._rows.groupBy("block")
            .cogroup(block_lookups.groupBy("block"))
            .applyInArrow(score_block, schema)
        )
        row = (
            col("others")
            .withField("n_best", col("n_best"))
            .withField("count_sum", col("count_sum"))
        )
        return scored.select(row.dropFields("links").alias("row")).select("row.*")


def _compute_links(
    codes: np.ndarray, offsets: np.ndarray, tokenizers: TokenizerPair
) -> tuple[list, list]:
    """Compute the four counts and the four `_LINK_FIELD_TYPES` arrays for texts whose codes start at `offsets`."""
    a_size = tokenizers.a_size
    b_size = tokenizers.b_size
    exact_b_ids = tokenizers.twins
    group_offsets = np.append(0, np.flatnonzero(codes & ROLE_MASK == LAST_B_TOKEN) + 1)
    starts = group_offsets[:-1]
    sizes = np.diff(group_offsets)
    n_groups = np.diff(np.searchsorted(starts, offsets))
    group_text_ids = np.repeat(np.arange(len(n_groups)), n_groups)
    first_ids = codes[starts] >> ROLE_BITS
    is_exact_group = (sizes == 2) & (
        exact_b_ids[first_ids] == codes[starts + 1] >> ROLE_BITS
    )

    inexact_groups = np.flatnonzero(~is_exact_group)
    group_idx, a_ids, b_ids, counts = _count_id_pairs(
        codes, starts[inexact_groups], sizes[inexact_groups], max(a_size, b_size)
    )
    # Inexact groups can also contain exact-match links. Merge them so each text counts only once per pair.
    text_ids = group_text_ids[inexact_groups[group_idx]]
    is_exact_link = exact_b_ids[a_ids] == b_ids
    exact_group_keys, exact_group_counts = np.unique(
        group_text_ids[is_exact_group] * a_size + first_ids[is_exact_group],
        return_counts=True,
    )
    exact_keys = np.append(
        exact_group_keys, text_ids[is_exact_link] * a_size + a_ids[is_exact_link]
    )
    pair_keys = (
        text_ids[~is_exact_link] * a_size + a_ids[~is_exact_link]
    ) * b_size + b_ids[~is_exact_link]
    links = [
        *_aggregate_per_text(
            exact_keys,
            np.append(exact_group_counts, counts[is_exact_link]),
            a_size,
            len(n_groups),
            np.int32,
        ),
        *_aggregate_per_text(
            pair_keys, counts[~is_exact_link], a_size * b_size, len(n_groups), np.int64
        ),
    ]
    n_a = np.diff(counts_to_offsets(codes & ROLE_MASK < B_TOKEN)[offsets])
    n_links = sum(
        np.diff(counts_to_offsets(np.asarray(link_counts.values))[link_counts.offsets])
        for link_counts in links[1::2]
    )
    return [n_a, np.diff(offsets) - n_a, n_groups, n_links], links


def _count_id_pairs(
    codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, id_limit: int
) -> tuple[np.ndarray, ...]:
    """Return group index, A id, B id and link count. Ids are deduplicated first so long repeated runs stay cheap."""
    group_idx, positions = expand_counts(sizes)
    group_codes = codes[starts[group_idx] + positions]
    keys = group_idx * id_limit + (group_codes >> ROLE_BITS)
    is_a = group_codes & ROLE_MASK < B_TOKEN
    (a_keys, a_counts), (b_keys, b_counts) = (
        np.unique(keys[mask], return_counts=True) for mask in (is_a, ~is_a)
    )
    (a_groups, a_ids), (b_groups, b_ids) = np.divmod(a_keys, id_limit), np.divmod(
        b_keys, id_limit
    )
    b_group_sizes = np.bincount(b_groups, minlength=len(sizes))
    a_idx, positions = expand_counts(b_group_sizes[a_groups])
    b_idx = counts_to_offsets(b_group_sizes)[a_groups[a_idx]] + positions
    return (
        a_groups[a_idx],
        a_ids[a_idx],
        b_ids[b_idx],
        a_counts[a_idx] * b_counts[b_idx],
    )


def _aggregate_per_text(
    keys: np.ndarray, counts: np.ndarray, stride: int, n_texts: int, dtype: type
) -> list[pa.Array]:
    """Return each text's distinct values and their summed `counts`. Keys are encoded as `text_id * stride + value`."""
    order = np.argsort(keys)
    run_offsets = run_starts(keys[order])
    text_ids, values = np.divmod(keys[order[run_offsets[:-1]]], stride)
    offsets = np.searchsorted(text_ids, np.arange(n_texts + 1))
    return [
        to_list_array(offsets, values.astype(dtype)),
        to_list_array(offsets, np.diff(counts_to_offsets(counts[order])[run_offsets])),
    ]


def _compute_partial_counts(df: DataFrame, a_size: int) -> DataFrame:
    """Pre-aggregate document counts: pairs per block, plus an exact-match vector per task with a null `block`."""

    def count_partition(batches):
        exact_counts = np.zeros(a_size, np.int64)
        for batch in batches:
            exact_counts += np.bincount(batch["twins"].flatten(), minlength=a_size)
            block_ids = batch["block"].to_numpy()
            run_offsets = run_starts(block_ids)
            for start, end in zip(run_offsets, run_offsets[1:]):
                pairs, doc_counts = np.unique(
                    batch["pairs"][start:end].flatten(), return_counts=True
                )
                yield [block_ids[start : start + 1], [pairs], [doc_counts]]
        if exact_counts.any():
            yield [[None], [None], [exact_counts]]

    return map_blocks(
        df.select("block", "twins", "pairs"), count_partition, _PARTIAL_COUNTS_SCHEMA
    )


def _collect_vector(df: DataFrame, size: int) -> np.ndarray:
    """Collect one value per A id into a dense vector. The row count is bounded by the vocabulary size."""
    vector, (ids, values) = np.zeros(size, np.int64), df.toArrow().columns
    vector[ids.to_numpy()] = values.to_numpy()
    return vector


def _compute_link_support(
    link_counts: pa.ChunkedArray, doc_counts: np.ndarray, max_counts: np.ndarray
) -> np.ndarray:
    """Return, per row, the number of links with the maximum document count and the sum of all links' counts."""
    offsets = counts_to_offsets(pc.list_value_length(link_counts).to_numpy())
    flat_counts = pc.list_flatten(link_counts).to_numpy()
    return np.array(
        [
            np.diff(counts_to_offsets(flat_counts * weight)[offsets])
            for weight in (doc_counts == max_counts, doc_counts)
        ]
    )
