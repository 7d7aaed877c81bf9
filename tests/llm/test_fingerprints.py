from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendlake.llm import jobs
from lendlake.llm.fingerprints import (
    KMER_BYTES,
    SMER_BYTES,
    find_aligned_passages,
    find_closed_syncmers,
    hash_smers,
    with_fingerprints,
)
from lendlake.sources.literals import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    collect_by_id,
    documents,
    random_words,
    sha256,
    with_extra_columns,
)
from tests.support import collect_rows


def brute_force_syncmers(text: bytes, k: int, s: int) -> list[int]:
    smers = [
        int.from_bytes(text[start : start + s], "little")
        for start in range(len(text) - s + 1)
    ]
    smer_hashes = hash_smers(np.array(smers, np.uint64)).tolist()
    hashes_by_start = {
        start: smer_hashes[start : start + k - s + 1]
        for start in range(len(text) - k + 1)
    }
    return [
        start
        for start, hashes in hashes_by_start.items()
        if min(hashes) in (hashes[0], hashes[-1])
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("ab é\n", max_size=70), min_size=1, max_size=5),
    st.sampled_from([(32, 8), (9, 3), (13, 8)]),
)
def test_anchors_are_closed_syncmers_with_content_based_hashes(texts, sizes):
    k, s = sizes
    kmer_hashes = set()
    for text, anchors in zip(
        texts, find_closed_syncmers(pa.array(texts), k, s).to_pylist()
    ):
        expected = brute_force_syncmers(text.encode(), k, s)
        assert anchors["positions"] == (expected or [0])
        kmer_hashes |= {
            (text.encode()[start : start + k], value)
            for start, value in zip(expected, anchors["hashes"])
        }
    assert (
        len(kmer_hashes)
        == len(dict(kmer_hashes))
        == len({value for _, value in kmer_hashes})
    )


def test_anchors_cover_long_text_at_expected_density():
    text = " ".join(random_words(1, 300_000))
    positions = find_closed_syncmers(pa.array([text]), 32, 8)[0]["positions"].as_py()
    assert np.diff([-1, *positions, len(text) - 31]).max() <= 24
    assert len(positions) / len(text) == pytest.approx(2 / 25, rel=0.05)


def test_finds_offset_of_shifted_passage(spark):
    passage = " ".join(random_words(1, 300))
    prefix = " ".join(random_words(2, 50)) + " "
    fingerprints = with_fingerprints(
        documents(spark, [passage, prefix + passage, random_words(3, 300)])
    )
    pairs = create_literal_df(
        spark,
        [(0, 1), (0, 1), (0, 2), (0, 9), (None, 1)],
        "doc_id BIGINT, other_id BIGINT",
    )
    [alignment] = find_aligned_passages(pairs, fingerprints).collect()
    assert (alignment.other_id, alignment.shift) == (1, len(prefix))
    assert alignment.first_position < 24 and alignment.last_position > len(passage) - 56


def test_similarity_reflects_text_overlap(spark):
    words = random_words(1, 3000)
    rows = [
        (
            0,
            " ".join(words),
            " ".join(words[:2000] + random_words(2, 1000)),
            " ".join(random_words(3, 3000)),
        ),
        (1, None, "", "é"),
    ]
    results = collect_by_id(
        jobs.fingerprint_similarity(
            create_literal_df(
                spark, rows, "doc_id BIGINT, text STRING, edited STRING, next STRING"
            )
        )
    )
    assert (
        results[0]["near_edited"] == pytest.approx(0.5, abs=0.03)
        and results[0]["near_next"] == 0
    )
    assert results[0]["fingerprint"] != results[0]["edited_fingerprint"]
    assert results[0]["edited_sha256"] == sha256(rows[0][2])
    assert (
        results[1]["n_chars"],
        results[1]["near_edited"],
        results[1]["near_next"],
    ) == (0, 1, 0)
    assert results[1]["fingerprint"] == results[1]["edited_fingerprint"]


def test_similarity_matches_brute_force_jaccard_across_text_lengths(spark):
    def extract_anchors(text):
        starts = brute_force_syncmers(text.encode(), KMER_BYTES, SMER_BYTES)
        return {text[start : start + KMER_BYTES] for start in starts} or {(text,)}

    texts = [
        " ".join(random_words(seed, 40))[:size]
        for size in range(150)
        for seed in range(3)
    ]
    rows = [
        (text, text[: 2 * len(text) // 3].ljust(len(text), "?"), texts[index - 3])
        for index, text in enumerate(texts)
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    result_df = jobs.fingerprint_similarity(
        create_literal_df(
            spark, rows, "doc_id BIGINT, text STRING, edited STRING, next STRING"
        )
    )
    assert collect_rows(result_df, "doc_id", "near_edited", "near_next") == [
        (
            doc_id,
            *(
                len(extract_anchors(text) & extract_anchors(other))
                / len(extract_anchors(text) | extract_anchors(other))
                for other in other_texts
            ),
        )
        for doc_id, text, *other_texts in rows
    ]
    assert result_df.filter(
        f"2 * n_chars DIV 3 >= {2 * KMER_BYTES - SMER_BYTES - 1} AND near_edited = 0"
    ).isEmpty()


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = with_extra_columns(
        documents(spark, EDGE_CASE_TEXTS, [None, *range(1, len(EDGE_CASE_TEXTS))]),
        "anchors",
    )
    result_df = with_fingerprints(docs.union(docs))
    assert_extra_columns_preserved(result_df)
    rows = collect_rows(result_df, "doc_id", "anchors.hashes")
    assert rows[0::2] == rows[1::2] and all(hashes for _, hashes in rows)
    assert rows[0][1] == rows[2][1]
    assert with_fingerprints(documents(spark, [])).isEmpty()
