"""SentencePiece encoding, backed by a cache of distinct chunks, and decoding.

If a model's pieces contain the whitespace marker only as a prefix, it never merges across the start of a marker run.
Normalized text can therefore be split there into marker-prefixed words, and each distinct word is segmented only once.
Each task keeps its own cache: a cluster-wide lookup table would shuffle one row per word, several times the size of
the corpus.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce
from sentencepiece import SentencePieceProcessor

from lendlake.llm.blocks import with_computed_columns
from lendlake.llm.chunks import LOOKUP_BLOCK_BYTES, ChunkCache, split_into_chunks
from lendlake.llm.frames import text_or_empty

WHITESPACE_MARKER = "▁"

# Appending this protobuf field to a model overrides its normalizer, disabling the character map, the dummy prefix and
# extra whitespace removal. All three have already been applied to the chunks.
_NO_NORMALISER = bytes.fromhex("1a06 1200 1800 2000")


def encode_pieces(docs: DataFrame, model_file: str, decode: bool = False) -> DataFrame:
    """Replace `text` with token `ids` identical to SentencePiece's `encode` output, without BOS/EOS ids or sampling.

    If `decode` is set, the ids are also decoded into `decoded` in the same pass. Rows, including duplicates, are
    encoded independently. Null or empty text yields no ids, and empty input produces empty output. `model_file` is
    read only on the driver. Raises ValueError if the model has pieces that span words.
    """
    model_proto = Path(model_file).read_bytes()
    processor = SentencePieceProcessor(model_proto=model_proto)
    segmenter = build_word_segmenter(model_proto)
    cache = ChunkCache(
        lambda chunks: pa.array(
            segmenter.encode(chunks, num_threads=1), pa.list_(pa.int32())
        )
    )

    def encode_batch(texts):
        ids = cache.encode(
            split_at_markers(
                [processor.normalize(text).encode() for text in texts.to_pylist()]
            )
        )
        return [ids, _decode_ids(processor, ids)] if decode else [ids]

    added_schema = "ids ARRAY<INT>, decoded STRING" if decode else "ids ARRAY<INT>"
    return with_computed_columns(
        docs,
        [text_or_empty()],
        encode_batch,
        added_schema,
        ["text"],
        LOOKUP_BLOCK_BYTES,
    )


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's `ids` into a new `decoded` column. Null ids are skipped, and a null array counts as empty."""
    processor = SentencePieceProcessor(model_proto=Path(model_file).read_bytes())
    ids = coalesce(array_compact("ids"), array()).cast("array<int>")
    return with_computed_columns(
        df, [ids], lambda id_lists: [_decode_ids(processor, id_lists)], "decoded STRING"
    )


def build_word_segmenter(model_proto: bytes) -> SentencePieceProcessor:
    """Load the model with normalization disabled, to segment already normalized words. Pieces must not span words."""
    segmenter = SentencePieceProcessor(model_proto=model_proto + _NO_NORMALISER)
    _require_pieces_within_words(segmenter)
    return segmenter


def split_at_markers(normalized_texts: list[bytes]) -> pa.ListArray:
    """Split each text before every run of whitespace markers."""

    def is_chunk_start(values):
        is_marker = np.zeros(len(values), bool)
        marker = WHITESPACE_MARKER.encode()
        is_marker[:-2] = (
            (values[:-2] == marker[0])
            & (values[1:-1] == marker[1])
            & (values[2:] == marker[2])
        )
        is_marker[3:] &= ~is_marker[:-3]
        return is_marker

    return split_into_chunks(normalized_texts, is_chunk_start)


def _decode_ids(processor: SentencePieceProcessor, ids: pa.ListArray) -> list[str]:
    values = np.asarray(ids.values)
    offsets = ids.offsets.to_pylist()
    return [
        processor.decode(values[start:end].tolist()) if end > start else ""
        for start, end in zip(offsets, offsets[1:])
    ]


def _require_pieces_within_words(processor: SentencePieceProcessor) -> None:
    pieces = processor.id_to_piece(list(range(processor.vocab_size())))
    if WHITESPACE_MARKER not in pieces or any(
        WHITESPACE_MARKER in piece.lstrip(WHITESPACE_MARKER) for piece in pieces
    ):
        raise ValueError(
            "this model's pieces can cross whitespace markers, so its words cannot be segmented apart"
        )
