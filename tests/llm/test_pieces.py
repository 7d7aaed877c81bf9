from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from lendlake.llm import jobs
from lendlake.llm.chunks import ChunkCache
from lendlake.llm.pieces import decode_pieces, encode_pieces, split_at_markers
from lendlake.sources.literals import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    collect_by_id,
    documents,
    random_words,
    sha256,
    table,
    with_extra_columns,
)
from tests.support import collect_rows


@pytest.fixture(scope="module")
def model_file():
    return jobs.resolve_tokenizer_path(jobs.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=model_file)


def test_splits_text_before_each_run_of_markers():
    texts = [text.encode() for text in ("▁a▁▁b\nc▁", "", "▁d", "e▁f")]
    assert split_at_markers(texts).to_pylist() == [
        ["▁a", "▁▁b\nc", "▁"],
        [],
        ["▁d"],
        ["e", "▁f"],
    ]


@pytest.mark.parametrize(
    ("max_bytes", "segmented"),
    [(10_000, ["a", "bb", "c"]), (0, ["a", "bb", "bb", "c", "a"])],
)
def test_cached_chunk_is_segmented_once_unless_evicted(max_bytes, segmented):
    seen = []

    def segment(chunks):
        seen.extend(chunks)
        return pa.array(
            [list(chunk.encode()) for chunk in chunks], pa.list_(pa.int32())
        )

    cache = ChunkCache(segment, max_bytes)
    assert cache.encode(pa.array([["a", "bb", "a"], []])).to_pylist() == [
        list(b"abba"),
        [],
    ]
    assert cache.encode(pa.array([["bb"], ["c", "a"]])).to_pylist() == [
        list(b"bb"),
        list(b"ca"),
    ]
    assert seen == segmented


def test_encode_and_decode_match_sentencepiece(spark, model_file, library):
    rng = random.Random(1)
    fragments = [
        " ",
        " ",
        "   ",
        "▁",
        "\n",
        "\t",
        "the",
        "in",
        "g",
        "é",
        "🙂",
        "\u0378",
        "1",
        ".",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(random_words(1, 100_000)),
        *("".join(rng.choices(fragments, k=12)) for _ in range(2000)),
    ]
    encoded_df = encode_pieces(documents(spark, texts), model_file, decode=True)
    expected = [
        (doc_id, ids, library.decode(ids) or "")
        for doc_id, ids in enumerate(library.encode(texts[1:]), 1)
    ]
    assert collect_rows(encoded_df, "doc_id", "ids", "decoded") == [
        (0, [], ""),
        *expected,
    ]
    assert (
        collect_rows(decode_pieces(encoded_df, model_file), "doc_id", "ids", "decoded")[
            1:
        ]
        == expected
    )


def test_handles_edge_case_rows_and_empty_input(spark, model_file, library):
    encoded_df = encode_pieces(
        with_extra_columns(documents(spark, ["a b"] * 2, [None] * 2), "ids"), model_file
    )
    assert (
        collect_rows(encoded_df, "doc_id", "ids") == [(None, library.encode("a b"))] * 2
    )
    assert_extra_columns_preserved(encoded_df)
    assert collect_rows(encode_pieces(documents(spark, [None]), model_file), "ids") == [
        ([],)
    ]
    null_ids_df = create_literal_df(
        spark, [[None], [[None, *library.encode("a")]]], "ids ARRAY<INT>"
    )
    assert collect_rows(decode_pieces(null_ids_df, model_file), "decoded") == [
        ("",),
        ("a",),
    ]
    assert encode_pieces(documents(spark, []), model_file).isEmpty()


def test_rejects_model_with_pieces_spanning_whitespace(spark, model_file, tmp_path):
    # Append a synthetic piece to the model as a serialized protobuf field.
    piece = "▁of▁the".encode()
    (tmp_path / "model").write_bytes(
        Path(model_file).read_bytes()
        + bytes([10, len(piece) + 2, 10, len(piece)])
        + piece
    )
    with pytest.raises(ValueError, match="cross whitespace"):
        encode_pieces(documents(spark, []), str(tmp_path / "model"))


def test_job_matches_sentencepiece(spark, data_dir, library):
    actual = collect_by_id(jobs.piece_round_trips(spark, data_dir))
    for doc in table(data_dir, "documents"):
        ids = library.encode(doc["text"] or "")
        digests = sha256(",".join(map(str, ids))), sha256(library.decode(ids))
        assert tuple(actual[doc["doc_id"]].values()) == (
            doc["doc_id"],
            len(ids),
            *digests,
        )
