"""A positional inverted index of a corpus, stored as Parquet, with exact phrase and proximity search.

The corpus is split into segments of a few megabytes, and each index row holds the posting list of one term in one
segment. Indexing therefore needs no shuffle, and even the most frequent term's postings stay distributed. A phrase is
routed only to the segments that contain its rarest term. Within each segment, the posting lists of its terms are
shifted back by each term's offset in the phrase and intersected, shortest first.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrays_zip,
    col,
    explode,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    split,
    struct,
    translate,
)

from lendlake.functions import ColumnOrName
from lendlake.llm.blocks import map_blocks
from lendlake.llm.frames import text_or_empty
from lendlake.llm.words import (
    to_list_array,
    expand_counts,
    concat_utf8,
    counts_to_offsets,
    run_starts,
)
from lendlake.operators.joins import broadcast_if_small
from lendlake.sources.folder import Folder

# A term is a run of digits, letters and non-ASCII characters, with A-Z lowercased.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SEGMENT_BYTES = 8 * 2**20
# A task holds one segment's posting lists and up to roughly this many phrases.
PHRASES_PER_BATCH = 200_000

# The empty term is a sentinel at the position before each document. Its row also lists the segment's documents.
_BOUNDARY_TERM = ""
_SCHEMA = "segment BIGINT, term STRING, n INT, gaps BINARY, doc_ids ARRAY<BIGINT>, n_words ARRAY<BIGINT>"
_MATCH_SCHEMA = "phrase STRING, segment BIGINT, ordinal BIGINT, doc_id BIGINT, start BIGINT, end BIGINT"
_NORMALIZATION_TABLE = bytes(
    value if value > 127 or chr(value).isalnum() else ord(" ") for value in range(256)
).lower()
_POSITION_BITS = 32
_STARTS_PER_BATCH = 2**19


def extract_terms(text: ColumnOrName) -> Column:
    """Tokenize a text into an ordered array of index terms. A null text yields an empty array."""
    lowercased = translate(text_or_empty(text), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(TERM_PATTERN), 0)


def write_index(
    docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
) -> PositionalIndex:
    """Index every term of every text and write the result to `path`, which must not exist yet.

    Each row is a separate document, even if its `doc_id` is null or duplicated. Null and empty texts have no terms,
    long texts are never split, other columns are ignored, and empty input produces an empty index.
    """

    def build_segments(blocks):
        for block_idx, block in enumerate(blocks):
            yield _segment(
                TaskContext.get().partitionId() << 32 | block_idx,
                block["doc_id"],
                block["text"],
            )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    # Terms are unique within a segment, so Parquet dictionary encoding would only add overhead.
    options = {"compression": "zstd", "parquet.enable.dictionary": "false"}
    map_blocks(texts, build_segments, _SCHEMA, segment_bytes).write.options(
        **options
    ).parquet(path)
    return PositionalIndex(docs.sparkSession, path)


@dataclass(frozen=True)
class PositionalIndex:
    """A stored positional index. `segment` and `ordinal` uniquely identify a document, even if its id is duplicated."""

    spark: SparkSession
    path: str

    def documents(self) -> DataFrame:
        """Return the `segment`, `ordinal`, `doc_id` and `n_words` of every document."""
        exploded = posexplode(
            arrays_zip(col("doc_ids").alias("doc_id"), "n_words")
        ).alias("ordinal", "document")
        return (
            self._boundaries()
            .select("segment", exploded)
            .select("segment", "ordinal", "document.*")
        )

    def search(
        self,
        queries: DataFrame,
        slop: int = 0,
        phrases_per_batch: int = PHRASES_PER_BATCH,
    ) -> DataFrame:
        """Return every match of the queries in column `phrase`, with its document and word span [`start`, `end`).

        A match contains the phrase's terms in order with at most `slop` other words among them, and is the shortest
        such span from its start. Positions are zero-based. Phrases are normalized to their space-joined terms, then
        deduplicated and reported in that form. A phrase without terms matches nothing.
        """
        scratch = Folder.scratch(self.spark, "phrases")
        normalized = queries.select(
            array_join(extract_terms("phrase"), " ").alias("phrase")
        )
        phrases = scratch.store(normalized.filter("phrase <> ''").distinct())
        n_phrases = phrases.count()
        n_batches = max(1, math.ceil(n_phrases / phrases_per_batch))
        batch = pmod(F.hash("phrase"), lit(n_batches)).alias("batch")
        terms = phrases.select(
            "phrase", batch, explode(array_distinct(split("phrase", " "))).alias("term")
        )

        query_terms = scratch.store(terms.select("batch", "term").distinct())
        postings = self._rows().join(broadcast_if_small(query_terms), "term")
        frequencies = scratch.store(
            postings.groupBy("batch", "term").agg(F.sum("n").alias("frequency"))
        )
        # A term missing from the corpus has a null frequency, which sorts first, so its phrase probes no segments.
        rarest_term = F.min(struct("frequency", "term"))["term"].alias("term")
        anchors = (
            terms.join(frequencies, ["batch", "term"], "left")
            .groupBy("batch", "phrase")
            .agg(rarest_term)
        )
        probes = (
            self._rows()
            .select("segment", "term")
            .join(broadcast_if_small(anchors, n_phrases), "term")
        )

        boundaries = self._boundaries().withColumn(
            "batch", explode(sequence(lit(0), lit(n_batches - 1)))
        )
        grouped = [
            df.groupBy("segment", "batch")
            for df in (postings.unionByName(boundaries), probes.drop("term"))
        ]
        return (
            grouped[0]
            .cogroup(grouped[1])
            .applyInArrow(
                lambda index_rows, probe_rows: _match_phrases(
                    index_rows, probe_rows, slop
                ),
                _MATCH_SCHEMA,
            )
        )

    def _rows(self) -> DataFrame:
        return self.spark.read.schema(_SCHEMA).parquet(self.path)

    def _boundaries(self) -> DataFrame:
        return self._rows().filter(col("term") == _BOUNDARY_TERM)


def _segment(segment_id: int, doc_ids: pa.Array, texts: pa.Array) -> list:
    """Build one segment's index rows: each term with its positions, delta-encoded as 32-bit integers."""
    data, text_starts = concat_utf8(texts)
    normalized = data.translate(_NORMALIZATION_TABLE)
    is_space = np.frombuffer(normalized, np.uint8) == ord(" ")
    token_edges = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    doc_offsets = np.searchsorted(token_edges[0::2], text_starts)
    lengths = np.insert(
        token_edges[1::2] - token_edges[0::2], doc_offsets[:-1], len(_BOUNDARY_TERM)
    )
    encoded = pc.dictionary_encode(
        _split_buffer(normalized.translate(None, b" "), lengths, pa.string())
    )

    term_ids = encoded.indices.to_numpy().astype(np.int64)
    counts = np.bincount(term_ids)
    positions = np.sort(term_ids << _POSITION_BITS | np.arange(len(term_ids))).astype(
        "<u4"
    )
    gaps = np.diff(positions, prepend=positions[:1])
    posting_starts = counts_to_offsets(counts)[:-1]
    gaps[posting_starts] = positions[posting_starts]
    # Term ids follow order of first appearance, so the first row is the boundary term's and gets the document lists.
    list_offsets = np.append(0, np.full(len(counts), len(texts)))
    return [
        np.full(len(counts), segment_id),
        encoded.dictionary,
        counts,
        _split_buffer(gaps, counts * gaps.itemsize, pa.binary()),
        to_list_array(list_offsets, doc_ids),
        to_list_array(list_offsets, np.diff(doc_offsets)),
    ]


def _split_buffer(
    data: bytes | np.ndarray, lengths: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    offsets = counts_to_offsets(lengths).astype(np.int32)
    return pa.Array.from_buffers(
        data_type, len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


class _PostingLists:
    """A subset of one segment's posting lists, packed into a sorted array of `term_id << 32 | position`."""

    def __init__(self, index_rows: pa.Table):
        self.terms = index_rows["term"].combine_chunks()
        self.sizes = index_rows["n"].to_numpy().astype(np.int64)
        self._firsts = counts_to_offsets(self.sizes)[:-1]
        prefix_sums = counts_to_offsets(
            np.frombuffer(b"".join(index_rows["gaps"].to_pylist()), "<u4")
        )
        bases = (np.arange(len(self.sizes)) << _POSITION_BITS) - prefix_sums[
            self._firsts
        ]
        self._keys = np.append(
            prefix_sums[1:] + np.repeat(bases, self.sizes),
            len(self.sizes) + 1 << _POSITION_BITS,
        )

    def positions(self, term_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into `term_ids` and the position of every occurrence of the given terms."""
        term_idx, posting_idx = expand_counts(self.sizes[term_ids])
        return term_idx, self._keys[self._firsts[term_ids[term_idx]] + posting_idx] - (
            term_ids[term_idx] << _POSITION_BITS
        )

    def next_position(
        self, term_ids: np.ndarray, min_positions: np.ndarray
    ) -> np.ndarray:
        """Return each term's first position at or after `min_positions`, or a value past the segment's end if none."""
        bases = term_ids << _POSITION_BITS
        return self._keys[np.searchsorted(self._keys, bases + min_positions)] - bases


def _match_phrases(index_rows: pa.Table, probes: pa.Table, slop: int) -> pa.Table:
    """Find phrase matches in one segment, given the index rows of the phrases' terms and of the boundary term."""
    postings = _PostingLists(index_rows)
    tokens = pc.split_pattern(probes["phrase"].combine_chunks(), " ")
    term_ids = (
        pc.index_in(tokens.values, value_set=postings.terms)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    lengths = tokens.value_lengths().to_numpy()
    phrase_starts, (phrase_ids, offsets) = counts_to_offsets(lengths)[
        :-1
    ], expand_counts(lengths)
    frequencies = np.where(term_ids < 0, 0, postings.sizes[term_ids])
    rarest_first = np.lexsort((frequencies, phrase_ids))

    def intersect_postings(phrases: np.ndarray) -> np.ndarray:
        anchors = rarest_first[phrase_starts[phrases]]
        anchor_idx, positions = postings.positions(term_ids[anchors])
        starts = (positions - offsets[anchors[anchor_idx]])[:, None] - np.arange(
            slop + 1
        )
        keys = np.sort(
            (phrases[anchor_idx, None] << _POSITION_BITS | starts)[starts > 0]
        )
        phrase, start = np.divmod(keys[run_starts(keys)[:-1]], 1 << _POSITION_BITS)
        for rank in range(1, lengths[phrases].max(initial=0)):
            token_idx = rarest_first[
                phrase_starts[phrase] + np.minimum(rank, lengths[phrase] - 1)
            ]
            within_slop = (
                postings.next_position(term_ids[token_idx], start + offsets[token_idx])
                <= start + offsets[token_idx] + slop
            )
            phrase = phrase[within_slop]
            start = start[within_slop]
        # Each term is within `slop` of its expected position. Now verify term order, which also finds the match's end.
        end = start
        for offset in range(lengths[phrase].max(initial=0)):
            has_token = offset < lengths[phrase]
            token_idx = phrase_starts[phrase] + np.minimum(offset, lengths[phrase] - 1)
            end = np.where(
                has_token, postings.next_position(term_ids[token_idx], end) + 1, end
            )
            within_slop = end - start <= offset + 1 + (slop if offset else 0)
            phrase = phrase[within_slop]
            start = start[within_slop]
            end = end[within_slop]
        return np.array([phrase, start, end])

    candidate_counts = frequencies[rarest_first[phrase_starts]] * (slop + 1)
    candidate_phrases = np.flatnonzero(candidate_counts)
    batches = np.split(
        candidate_phrases,
        run_starts(np.cumsum(candidate_counts[candidate_phrases]) // _STARTS_PER_BATCH)[
            1:-1
        ],
    )
    phrase, start, end = np.hstack([intersect_postings(batch) for batch in batches])

    boundary_id = postings.terms.index(_BOUNDARY_TERM).as_py()
    text_starts = np.append(
        postings.positions(np.array([boundary_id]))[1] + 1, 1 << _POSITION_BITS
    )
    ordinal = np.searchsorted(text_starts, start, "right") - 1
    matches = {
        "phrase": probes["phrase"].take(phrase),
        "segment": probes["segment"].take(phrase),
        "ordinal": ordinal,
        "doc_id": index_rows["doc_ids"][boundary_id].values.take(ordinal),
        "start": start - text_starts[ordinal],
        "end": end - text_starts[ordinal],
    }
    return pa.table(matches).filter(end < text_starts[ordinal + 1])
