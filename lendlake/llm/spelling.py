"""Find spelling variants (words at edit distance 1) by traversing a trie stored as a table.

The trie is a table of edges `(node, label, child)` and the frontier a table of states `(word, position, node, edits)`.
Each level joins the two. A state that reaches a leaf with exactly one edit has found a neighbour. Three optimizations
limit the frontier size and the number of levels:

- Every word length has a forward and a backward trie, and a word is edited only in the half traversed last (Mihov
  and Schulz, "Fast approximate search in large dictionaries", 2004). This avoids branching near a root.
- An insertion is found as a deletion from the other word, and a substitution is only tried from the smaller letter.
- After its edit, a state's path is deterministic, so it follows edges of 1, 2, 4 and more letters, one width per level.
  The number of levels is logarithmic in the length of the longest word.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    get,
    length,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from lendlake.llm.blocks import map_blocks
from lendlake.llm.frames import left_join_lookup, stored_steps, text_or_empty
from lendlake.llm.words import (
    GOLDEN_RATIO_64,
    to_list_array,
    expand_counts,
    mix64,
    counts_to_offsets,
)
from lendlake.sources.folder import Folder

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"

# One row per position on a word's trie path. `letter` leads from `node` to `child`, and the `width` letters hashed
# into `label` lead to `descendant`. `shorter` is the node for the same prefix in the trie of words one letter shorter,
# and `route` holds the edge labels for the `remaining` letters after this one.
_PATH_SCHEMA = """
    word BIGINT, position INT, node BIGINT, letter INT, child BIGINT, width INT, label BIGINT, descendant BIGINT,
    shorter BIGINT, remaining INT, route ARRAY<BIGINT>
"""
# Sentinel that terminates every word. Its edge leads to the word's id.
_END_OF_WORD = -1
_WORD_BLOCK_BYTES = 2**18


def extract_letter_runs(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return `doc_id` and `word` for every maximal run of at least `min_length` Latin-1 letters, lowercasing only A-Z.

    Null and empty texts produce no rows, and duplicate input rows are not deduplicated.
    """
    runs = regexp_extract_all(
        text_or_empty(), lit(f"{LETTER_PATTERN}{{{max(min_length, 1)},}}"), 0
    )
    run = col("run")
    ascii_lowercased = translate(run, ascii_uppercase, ascii_lowercase)
    lowercased = when(octet_length(run) == length(run), lower(run)).otherwise(
        ascii_lowercased
    )
    return docs.select("doc_id", explode(runs).alias("run")).select(
        "doc_id", lowercased.alias("word")
    )


def group_variants(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2
) -> DataFrame:
    """Return one row per distinct `word` that meets `min_length` and `min_count`, with its canonical spelling.

    `n` is the word's row count, including duplicates, and `n_near` is the number of words that differ from it by
    exactly one inserted, deleted or substituted code point. `form` is the most frequent of those, with ties broken by
    code point order, if its count `form_n` is at least `ratio` times `n`; otherwise both are null. `root` is the word
    reached by following `form` transitively. Null words and all other columns are ignored, there is no maximum word
    length, and empty input produces empty output.
    """
    if ratio <= 1:
        raise ValueError(
            "a form has to be commoner than its variant, or forms could lead in a circle"
        )
    eligible = occurrences.select(make_valid_utf8("word").alias("word")).filter(
        length("word") >= min_length
    )
    counts = (
        eligible.groupBy("word")
        .agg(count("*").alias("n"))
        .filter(col("n") >= min_count)
    )
    with stored_steps(occurrences.sparkSession, "spelling") as scratch:
        words = scratch.store(counts.withColumn("id", monotonically_increasing_id()))
        forms = scratch.store(
            _with_canonical_forms(words, _find_single_edit_pairs(words, scratch), ratio)
        )
        with_roots = forms.join(_resolve_roots(forms, scratch), "word", "left")
        variants = with_roots.selectExpr(
            "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
        )
        return Folder.scratch(occurrences.sparkSession, "spelling-variants").store(
            variants
        )


def _find_single_edit_pairs(words: DataFrame, scratch: Folder) -> DataFrame:
    """Return the ids (`one`, `other`) of words at edit distance 1, with one row per pair."""
    paths = scratch.store(
        map_blocks(
            words.select("id", "word"),
            _bidirectional_paths,
            _PATH_SCHEMA,
            _WORD_BLOCK_BYTES,
        )
    )
    # Every word is in the trie, so its zero-edit states lie along its own path.
    unedited = paths.filter(col("letter") != _END_OF_WORD).withColumn("edits", lit(0))
    letter_edges = unedited.selectExpr(
        "node AS parent", "letter AS other_letter", "child AS reached"
    ).distinct()
    substitutions = unedited.join(
        letter_edges, expr("node = parent AND letter < other_letter")
    )
    deletions = unedited.filter("shorter IS NOT NULL").withColumn(
        "reached", col("shorter")
    )

    def advance_states(
        states: DataFrame, n_letters: int, n_edits: int, route_expr: str
    ) -> DataFrame:
        return states.selectExpr(
            "word",
            f"position + {n_letters} AS position",
            "reached AS node",
            f"edits + {n_edits} AS edits",
            f"remaining - {n_letters - n_edits} AS remaining",
            f"{route_expr} AS route",
        )

    frontier = scratch.store(advance_states(substitutions, 1, 1, "route")).union(
        advance_states(deletions, 1, 1, "route")
    )
    for level in range((paths.agg(F.max("remaining")).first()[0] or 0).bit_length()):
        width = 2**level
        edges = (
            paths.filter(col("width") == width)
            .selectExpr("node", "label", "descendant AS reached")
            .distinct()
        )
        should_advance = expr(f"remaining & {width} <> 0")
        matched = (
            frontier.filter(should_advance)
            .withColumn("label", get("route", 0))
            .join(edges, ["node", "label"])
        )
        frontier = frontier.filter(~should_advance).union(
            scratch.store(
                advance_states(matched, width, 0, "slice(route, 2, size(route))")
            )
        )
    return frontier.filter("remaining = 0 AND edits = 1").selectExpr(
        "word AS one", "node AS other"
    )


def _with_canonical_forms(words: DataFrame, pairs: DataFrame, ratio: int) -> DataFrame:
    """Count each word's neighbours and pick its form. Pairs are verified first, as node and label hashes can collide."""
    for id_col in ("one", "other"):
        word_lookup = words.select(
            col("id").alias(id_col), struct("word", "n").alias(f"{id_col}_word")
        )
        pairs = pairs.join(word_lookup, id_col)
    symmetric_pairs = expr(
        "inline(array((one_word AS own, other_word AS near), (other_word AS own, one_word AS near)))"
    )
    neighbours = pairs.filter(
        "levenshtein(one_word.word, other_word.word, 1) = 1"
    ).select(symmetric_pairs)
    ranked = neighbours.selectExpr(
        "own.*", "struct(-near.n AS rank, near.word) AS near"
    )
    by_word = ranked.unionByName(words.drop("id"), allowMissingColumns=True).groupBy(
        "word", "n"
    )
    meets_ratio = -col("best.rank") >= ratio * col("n")
    return by_word.agg(
        count("near").alias("n_near"), F.min("near").alias("best")
    ).select(
        "word",
        "n",
        "n_near",
        when(meets_ratio, col("best.word")).alias("form"),
        when(meets_ratio, -col("best.rank")).alias("form_n"),
    )


def _resolve_roots(forms: DataFrame, scratch: Folder) -> DataFrame:
    """Find the `root` of each word with a form by pointer jumping. Counts increase along a chain, so it cannot cycle."""
    pointers = forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_pointers = pointers.selectExpr("word AS via", "root AS onward")
        updated = left_join_lookup(pointers, next_pointers, {"via": col("root")})
        updated = scratch.store(
            updated.selectExpr(
                "word", "coalesce(onward, root) AS root", "onward IS NOT NULL AS moved"
            )
        )
        pointers = updated.drop("moved")
        if updated.filter("moved").isEmpty():
            return pointers


def _bidirectional_paths(blocks):
    for block in blocks:
        for backward in (False, True):
            yield _path(block["id"].to_numpy(), block["word"].to_pylist(), backward)


def _path(ids: np.ndarray, words: list[str], backward: bool) -> list:
    """Build the `_PATH_SCHEMA` columns for the second half of each word in the given direction, in linear time."""
    lengths = np.array([len(word) for word in words])
    word_idx, position = expand_counts(lengths + 1)
    word_length = lengths[word_idx]
    remaining = word_length - position
    concatenated = "".join(f"{word[::-1] if backward else word} " for word in words)
    letters = np.where(
        remaining > 0,
        np.frombuffer(concatenated.encode("utf-32-le"), "<i4"),
        _END_OF_WORD,
    )

    # A substring's hash is a sum over its letters, keyed by position for prefixes and by distance to the end for labels.
    prefix_sums, label_sums = (
        _prefix_hashes(letters, positions) for positions in (position, remaining)
    )

    def get_node_ids(
        idx: np.ndarray, offset: np.ndarray | int = 0, n_deleted: int = 0
    ) -> np.ndarray:
        root_ids = mix64(
            (2 * (word_length[idx] - n_deleted) + backward).astype(np.uint64)
            * GOLDEN_RATIO_64
        ).view(np.int64)
        internal_ids = (
            root_ids + prefix_sums[idx + offset] - prefix_sums[idx - position[idx]]
        )
        return np.where(offset > remaining[idx], ids[word_idx[idx]], internal_ids)

    suffix_idx = np.flatnonzero(position >= (word_length + backward) // 2)
    widths = (remaining + 1) & -(remaining + 1)
    labels = label_sums[np.arange(len(letters)) + widths] - label_sums[:-1]

    # Split the remaining letters into edges whose widths are the set bits of their count, narrowest first.
    state_idx, bit = np.nonzero(
        remaining[suffix_idx, None] >> np.arange(int(lengths.max()).bit_length()) & 1
    )
    route_labels = labels[
        suffix_idx[state_idx] + 1 + (remaining[suffix_idx[state_idx]] & (1 << bit) - 1)
    ]
    # Deleting any letter in a run of identical letters gives the same word, so only the first is deleted.
    is_repeat = letters == np.roll(letters, -1 if backward else 1)
    return [
        ids[word_idx[suffix_idx]],
        position[suffix_idx],
        get_node_ids(suffix_idx),
        letters[suffix_idx],
        get_node_ids(suffix_idx, 1),
        widths[suffix_idx],
        labels[suffix_idx],
        get_node_ids(suffix_idx, widths[suffix_idx]),
        pa.array(get_node_ids(suffix_idx, n_deleted=1), mask=is_repeat[suffix_idx]),
        remaining[suffix_idx],
        to_list_array(
            counts_to_offsets(np.bitwise_count(remaining[suffix_idx])), route_labels
        ),
    ]


def _prefix_hashes(letters: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return counts_to_offsets(
        mix64(((positions << 32) + letters).view(np.uint64) + GOLDEN_RATIO_64).view(
            np.int64
        )
    )
