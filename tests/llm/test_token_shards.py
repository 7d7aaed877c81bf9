from __future__ import annotations

import random
import zlib
from collections import Counter
from pathlib import Path
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from lendlake.llm import jobs, token_shards
from lendlake.llm.token_shards import write_token_shards
from lendlake.llm.tokenizing import word_encoder
from lendlake.llm.wavelet import WaveletMatrix, build_planes
from lendlake.session import estimate_source_bytes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_words,
    table,
    with_extra_columns,
)
from tests.support import collect_rows

EOS_TOKEN_ID = 1


def reference_token_ids(texts, tokenizer_name=jobs.WORD_TOKENIZER):
    tokenizer = Tokenizer.from_file(jobs.resolve_tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, EOS_TOKEN_ID]
        for text in texts
    ]


def decode_shards(shards):
    rows = collect_rows(shards.documents(), "start", "doc_id", "ids")
    return [
        (start, doc_id, np.frombuffer(ids, "<u4").tolist())
        for start, doc_id, ids in rows
    ]


@settings(deadline=None, max_examples=60)
@given(
    st.sampled_from([1, 63, 511, 512, 513, 2**16, 150_000]),
    st.sampled_from([1, 2, 3, 256, 257, 70_000]),
    st.integers(0, 99),
)
def test_wavelet_access_rank_and_select_match_numpy(length, vocab_size, seed):
    tokens = np.random.default_rng(seed).integers(0, vocab_size, length)
    matrix = WaveletMatrix(length, *build_planes(tokens))
    assert np.array_equal(matrix.tokens(), tokens)
    assert np.array_equal(matrix.access(np.arange(length)), tokens)
    for token in [*tokens[:3], tokens[-1], vocab_size]:
        assert np.array_equal(
            matrix.rank(token, np.arange(length + 1)),
            np.append(0, np.cumsum(tokens == token)),
        )
        assert np.array_equal(
            matrix.occurrences(token), np.flatnonzero(tokens == token)
        )


def test_word_encoder_matches_full_text_tokenization():
    rng = random.Random(1)
    fragments = [
        *"  \t\n\x0b.,~'aAsSÉé1Σ\u0301\u00a0",
        "'S",
        "The",
        "<|endoftext|>",
        "<|EndOfText|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(15))) for _ in range(20_000)
    ]
    encoded = word_encoder(jobs.resolve_tokenizer_path(jobs.WORD_TOKENIZER))(
        pa.array(texts)
    )
    assert [[*ids, EOS_TOKEN_ID] for ids in encoded.to_pylist()] == reference_token_ids(
        texts
    )


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    """Write edge-case, long, duplicate and null-ID documents to small shards; return the shards and expected rows."""
    texts = [
        "no id",
        *EDGE_CASE_TEXTS,
        " ".join(random_words(1, 30_000)),
        "same id, first",
        "same id, second",
        "same id, second",
    ]
    doc_ids = [None, *range(-3, len(EDGE_CASE_TEXTS) - 2), 2**62, 2**62, 2**62]
    docs = with_extra_columns(
        documents(spark, texts[::-1], doc_ids[::-1]), "ids", "start", "part"
    )
    path = str(tmp_path_factory.mktemp("shards") / "corpus")
    shards = write_token_shards(
        docs,
        path,
        jobs.resolve_tokenizer_path(jobs.WORD_TOKENIZER),
        EOS_TOKEN_ID,
        by_word=True,
        shard_tokens=20,
    )
    expected, start = [], 0
    for doc_id, token_ids in zip(doc_ids, reference_token_ids(texts), strict=True):
        expected.append((start, doc_id, token_ids))
        start += len(token_ids)
    return shards, expected


def test_stored_documents_match_reference_tokenizer(spark, written):
    shards, expected = written
    assert decode_shards(shards) == expected
    assert (
        len(list(Path(shards.path, "shards").glob("*.parquet")))
        == spark.read.parquet(f"{shards.path}/shards").count()
    )


def test_reads_token_range_across_shards(written):
    shards, expected = written
    tokens = list(
        enumerate(token for _, _, token_ids in expected for token in token_ids)
    )
    for start, end in [
        (2, 400),
        (len(tokens) - 30, len(tokens) + 5),
        (len(tokens), len(tokens) + 1),
    ]:
        assert collect_rows(shards.tokens_between(start, end)) == tokens[start:end]


def test_returns_token_counts_and_positions(written):
    shards, expected = written
    query_token = expected[-1][2][0]
    expected_counts = Counter(
        (token, doc_id)
        for _, doc_id, ids in expected
        for token in ids
        if token in (query_token, EOS_TOKEN_ID)
    )
    counts_df = (
        shards.counts([query_token, EOS_TOKEN_ID, 10**6])
        .groupBy("token", "doc_id")
        .sum("occurrences")
    )
    assert {
        (token, doc_id): count for token, doc_id, count in counts_df.collect()
    } == expected_counts
    assert collect_rows(shards.occurrences(query_token)) == [
        (start + offset, doc_id, offset)
        for start, doc_id, ids in expected
        for offset, token in enumerate(ids)
        if token == query_token
    ]


def test_whitespace_preserving_tokenizer_requires_full_text_encoding(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_TEXTS)
    tokenizer_name = "byte_bpe_50k.json"
    with pytest.raises(ValueError, match="keeps whitespace"):
        write_token_shards(
            docs,
            str(tmp_path / "corpus"),
            jobs.resolve_tokenizer_path(tokenizer_name),
            EOS_TOKEN_ID,
            by_word=True,
        )
    shards = write_token_shards(
        docs,
        str(tmp_path / "corpus"),
        jobs.resolve_tokenizer_path(tokenizer_name),
        EOS_TOKEN_ID,
    )
    assert [ids for _, _, ids in decode_shards(shards)] == reference_token_ids(
        EDGE_CASE_TEXTS, tokenizer_name
    )


def test_writes_empty_corpus_and_rejects_overwrite(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path / "corpus"),
        jobs.resolve_tokenizer_path(jobs.WORD_TOKENIZER),
        EOS_TOKEN_ID,
    )
    assert write_token_shards(*args).documents().isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_shards(*args)


def test_job_matches_reference_tokenizer(spark, data_dir):
    docs = sorted(table(data_dir, "documents"), key=lambda row: row["doc_id"])
    actual = collect_by_id(jobs.token_shard_contents(spark, data_dir))
    start = 0
    for doc, ids in zip(docs, reference_token_ids(doc["text"] for doc in docs)):
        checksum = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert tuple(actual[doc["doc_id"]].values()) == (
            doc["doc_id"],
            start,
            len(ids),
            checksum,
        )
        start += len(ids)


def test_word_encoder_matches_reference_for_uppercase_with_combining_marks():
    texts = [
        f"{letter}{chr(mark)}avad Came."
        for letter in ascii_uppercase
        for mark in range(0x300, 0x370)
    ]
    encoded = word_encoder(jobs.resolve_tokenizer_path(jobs.WORD_TOKENIZER))(
        pa.array(texts)
    )
    assert [[*ids, EOS_TOKEN_ID] for ids in encoded.to_pylist()] == reference_token_ids(
        texts
    )


def test_partition_count_depends_on_input_size_not_shuffle_config(
    spark, tmp_path, monkeypatch
):
    docs = documents(spark, ["a few words"] * 200)
    monkeypatch.setattr(token_shards, "PART_BYTES", estimate_source_bytes(docs) // 12)
    write_token_shards(
        docs,
        str(tmp_path / "out"),
        jobs.resolve_tokenizer_path(jobs.WORD_TOKENIZER),
        EOS_TOKEN_ID,
    )
    assert spark.read.parquet(str(tmp_path / "out" / "parts")).count() >= 12
