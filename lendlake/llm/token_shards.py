"""Store a tokenized corpus as wavelet matrix shards that support decoding, counting and search.

    <path>/shards/   one zstd file per shard, containing document ids and lengths, the alphabet and the bit planes
    <path>/parts/    the start position of each part (the consecutive shards written by one task)

Each shard is a single-row Parquet file. This lets Spark's commit protocol discard partial writes from a lost executor,
works on any file system Spark supports, and allows reading a shard's metadata without its bit planes. `parts` is
written last and marks the corpus as complete.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from lendlake.llm.blocks import BLOCK_BYTES, map_blocks
from lendlake.llm.chunks import LOOKUP_BLOCK_BYTES
from lendlake.llm.frames import text_or_empty
from lendlake.llm.tokenizing import text_encoder, word_encoder
from lendlake.llm.wavelet import WaveletMatrix, build_planes
from lendlake.llm.words import counts_to_offsets
from lendlake.operators.joins import broadcast_if_small
from lendlake.session import estimate_source_bytes

SHARD_TOKENS = 2**21
# Approximate compressed input size needed to amortize a task's word cache.
PART_BYTES = 64 * 2**20
# Spark reports exabytes for a source of unknown size.
_UNKNOWN_BYTES = 2**56

SHARD_SCHEMA = (
    "part INT, offset BIGINT, n_tokens BIGINT, doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>, "
    "alphabet ARRAY<INT>, planes BINARY"
)


@dataclass(frozen=True)
class _Shard:
    """A shard loaded in a task. Document i spans positions `bounds[i]` to `bounds[i + 1]` (exclusive)."""

    start: int
    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix


@dataclass(frozen=True)
class TokenShards:
    """Reader for a corpus written by `write_token_shards`. Positions are zero-based, corpus-wide token offsets."""

    spark: SparkSession
    path: str

    def documents(self) -> DataFrame:
        """Return each `doc_id` with its `start` position, `n_tokens`, and `ids` packed as little-endian uint32."""

        def decode_documents(shard):
            ids_per_doc = np.split(
                shard.matrix.tokens().astype("<i4", copy=False), shard.bounds[1:-1]
            )
            yield shard.doc_ids, shard.start + shard.bounds[:-1], np.diff(
                shard.bounds
            ), [ids.tobytes() for ids in ids_per_doc]

        return _map_shards(
            self._shards(),
            decode_documents,
            "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY",
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return the `token` at each `position` in `[start, end)`, decoding only those positions."""

        def decode_range(shard):
            local_positions = np.arange(
                max(start - shard.start, 0), min(end - shard.start, shard.matrix.length)
            )
            for positions in np.array_split(
                local_positions, len(local_positions) // 2**16 + 1
            ):
                yield shard.start + positions, shard.matrix.access(positions)

        parts = self._parts().filter(
            (col("part_start") < end) & (col("part_end") > start)
        )
        first_part, last_part = parts.agg(F.min("part"), F.max("part")).first()
        overlaps_range = (col("start") < end) & (col("start") + col("n_tokens") > start)
        shards = self._shards().filter(
            col("part").between(first_part, last_part) & overlaps_range
        )
        return _map_shards(shards, decode_range, "position BIGINT, token INT")

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return the nonzero `occurrences` per `token` and `doc_id`, using rank queries at document boundaries."""

        def count_tokens(shard):
            for token in set(tokens):
                counts = np.diff(shard.matrix.rank(token, shard.bounds))
                doc_idx = np.flatnonzero(counts)
                yield np.full(len(doc_idx), token), shard.doc_ids.take(doc_idx), counts[
                    doc_idx
                ]

        return _map_shards(
            self._shards(), count_tokens, "token INT, doc_id BIGINT, occurrences BIGINT"
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return every `position` of a token, with its `doc_id` and its `offset` in that document."""

        def find_occurrences(shard):
            positions = shard.matrix.occurrences(token)
            doc_idx = np.searchsorted(shard.bounds, positions, "right") - 1
            yield shard.start + positions, shard.doc_ids.take(
                doc_idx
            ), positions - shard.bounds[doc_idx]

        return _map_shards(
            self._shards(),
            find_occurrences,
            "position BIGINT, doc_id BIGINT, offset BIGINT",
        )

    def _parts(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/parts")

    def _shards(self) -> DataFrame:
        shards = self.spark.read.schema(SHARD_SCHEMA).parquet(f"{self.path}/shards")
        return shards.join(broadcast_if_small(self._parts()), "part").withColumn(
            "start", expr("part_start + offset")
        )


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenShards:
    """Tokenize every text without special tokens, append `end_id`, and write the token ids ordered by `doc_id`.

    `path` must be a new location. Documents are never split: a shard ends with the document that brings it to at least
    `shard_tokens` tokens. A null or empty text produces only `end_id`. Every row is written, including duplicates; null
    ids sort first and ties are broken by text. Other columns are ignored. Empty input produces a corpus with no shards.

    Set `by_word` if `tokenizing.word_encoder` supports the tokenizer. Each task then tokenizes each distinct word once.
    """
    spark = docs.sparkSession
    encode = (word_encoder if by_word else text_encoder)(tokenizer_file)

    def build_shards(blocks):
        encoded = (
            pa.table({"doc_id": block["doc_id"], "ids": encode(block["text"])})
            for block in blocks
        )
        offset = 0
        for shard in _split_into_shards(encoded, shard_tokens):
            lengths = pc.list_value_length(shard["ids"]).to_numpy()
            tokens = np.insert(
                pc.list_flatten(shard["ids"]).to_numpy(), np.cumsum(lengths), end_id
            )
            metadata = (
                TaskContext.get().partitionId(),
                offset,
                len(tokens),
                shard["doc_id"].to_pylist(),
                lengths + 1,
            )
            yield [[value] for value in (*metadata, *build_planes(tokens))]
            offset += len(tokens)

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    sorted_texts = texts.repartitionByRange(
        _choose_partition_count(docs), "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    shards = map_blocks(
        sorted_texts,
        build_shards,
        SHARD_SCHEMA,
        LOOKUP_BLOCK_BYTES if by_word else BLOCK_BYTES,
    )
    shards.write.option("maxRecordsPerFile", 1).parquet(
        f"{path}/shards", compression="zstd"
    )

    written_shards = spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards")
    part_end = F.sum(F.sum("n_tokens")).over(Window.orderBy("part"))
    parts = written_shards.groupBy("part").agg(
        (part_end - F.sum("n_tokens")).alias("part_start"), part_end.alias("part_end")
    )
    parts.write.parquet(f"{path}/parts")
    return TokenShards(spark, path)


def _choose_partition_count(docs: DataFrame) -> int:
    """Choose a partition count from core count and input size, or use the shuffle setting if the size is unknown."""
    spark = docs.sparkSession
    size_bytes = estimate_source_bytes(docs)
    if size_bytes >= _UNKNOWN_BYTES:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(size_bytes / PART_BYTES)
    )


def _split_into_shards(
    encoded: Iterable[pa.Table], shard_tokens: int
) -> Iterator[pa.Table]:
    buffer = None
    for table in encoded:
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while True:
            doc_ends = np.cumsum(pc.list_value_length(buffer["ids"]).to_numpy() + 1)
            last_row = int(np.searchsorted(doc_ends, shard_tokens))
            if last_row == len(doc_ends):
                break
            yield buffer[: last_row + 1]
            buffer = buffer[last_row + 1 :]
    if buffer:
        yield buffer


def _map_shards(
    shards: DataFrame, shard_fn: Callable[[_Shard], Iterable[Sequence]], schema: str
) -> DataFrame:
    def process_blocks(blocks):
        for block in blocks:
            for start, doc_ids, lengths, alphabet, planes in zip(*block.columns):
                bounds = counts_to_offsets(lengths.values.to_numpy())
                matrix = WaveletMatrix(
                    int(bounds[-1]), alphabet.values.to_numpy(), planes.as_py()
                )
                yield from shard_fn(
                    _Shard(start.as_py(), doc_ids.values, bounds, matrix)
                )

    return map_blocks(
        shards.select("start", "doc_ids", "lengths", "alphabet", "planes"),
        process_blocks,
        schema,
    )
