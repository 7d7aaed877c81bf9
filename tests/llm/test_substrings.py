from __future__ import annotations

import random

import pytest

from lendlake.llm import jobs, substrings
from lendlake.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages
from lendlake.sources.folder import Folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    assert_matches_statement,
    collect_by_id,
    documents,
    get_physical_plan,
    random_words,
    with_extra_columns,
    split_words,
)
from tests.support import collect_rows


def brute_force_deduplicate(texts: list[list[str]], window: int) -> list[list[str]]:
    seen, deduplicated_texts = set(), []
    for words in texts:
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        deduplicated_texts.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
        seen.update(ngrams)
    return deduplicated_texts


def assert_matches_brute_force(spark, texts, window, num_partitions):
    actual = collect_by_id(
        remove_repeated_passages(
            documents(spark, texts).repartition(num_partitions), window
        )
    )
    for doc_id, expected_words in enumerate(brute_force_deduplicate(texts, window)):
        row = actual[doc_id]
        assert (split_words(row["text"]), row["n_words"]) == (
            expected_words,
            len(texts[doc_id]),
        ), doc_id
        assert (
            row["n_removed"]
            == row["n_words"] - len(expected_words)
            == sum(span["end"] - span["start"] for span in row["removed"])
        )
    return actual


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_every_offset(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(first - second) % period for first in cover for second in cover} == set(
        range(period)
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_minimum_match_length_is_fifty_words_at_every_alignment(spark, partitions):
    texts = []
    for i in range(31 * 31 + 100):
        passage = random_words(i, 50 if i < 31 * 31 else 49)
        texts += [["a"] * (i % 31) + passage + ["b"], ["c"] * (i // 31) + passage]
    actual = assert_matches_brute_force(spark, texts, 50, partitions)
    assert sum(row["n_removed"] for row in actual.values()) == 31 * 31 * 50


@pytest.mark.parametrize("window", [1, 6, 12, 50])
def test_overlapping_and_periodic_passages(spark, window):
    rng = random.Random(window)
    pool = random_words(1, 6 * window, vocabulary=40) + ["x", "y"] * window

    def sample_excerpt():
        start = rng.randrange(len(pool))
        return pool[start : start + rng.randrange(2 * window + 1)]

    assert_matches_brute_force(
        spark,
        [sample_excerpt() + sample_excerpt() + sample_excerpt() for _ in range(120)],
        window,
        5,
    )


def test_finds_match_when_first_document_with_anchor_matches_only_partially(spark):
    passage = random_words(1, 50)
    actual = assert_matches_brute_force(
        spark, [passage[:49] + ["x"] + passage[1:], passage, passage], 50, 3
    )
    assert [actual[doc_id]["n_removed"] for doc_id in range(3)] == [0, 0, 50]


@pytest.mark.parametrize("parts", [3, 40])
def test_skewed_passage_is_salted_across_tasks(spark, tiny_tasks, monkeypatch, parts):
    plans, original_store = [], Folder.store
    monkeypatch.setattr(
        Folder,
        "store",
        lambda folder, df: plans.append(get_physical_plan(df))
        or original_store(folder, df),
    )
    monkeypatch.setattr(substrings, "_BLOCK_BYTES", 1)
    monkeypatch.setattr(substrings, "HUB_PARTS", parts)
    common_passage = random_words(1, 55)
    rare_passage = random_words(2, 50)
    texts = [
        random_words(i + 3, i % 37) + (common_passage if i % 20 else rare_passage)
        for i in range(60)
    ]
    assert_matches_brute_force(spark, texts, 50, 4)
    assert sum("pmod(hash(doc_id" in plan for plan in plans) == 2


def test_preserves_whitespace_of_remaining_words(spark):
    docs = documents(spark, ["b c d", " a\n\nb  c\td é\n\nf b c d\n", "b c d\nrest "])
    assert collect_rows(remove_repeated_passages(docs, 3), "doc_id", "text")[1:] == [
        (1, " a\n\né\n\nf"),
        (2, "rest "),
    ]


def test_handles_edge_case_rows(spark):
    long_doc = random_words(1, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_doc,
        long_doc,
        long_doc[-60:],
        long_doc[-60:],
        long_doc[-60:],
        long_doc[-10:],
    ]
    docs = with_extra_columns(
        documents(
            spark, texts, [*range(len(EDGE_CASE_TEXTS)), 50, 50, None, 51, 51, 51]
        ),
        "starts",
        "n_words",
    )
    deduplicated_df = remove_repeated_passages(docs)
    assert_extra_columns_preserved(deduplicated_df, "starts")
    assert (
        collect_rows(
            deduplicated_df.filter("n_removed > 0"), "doc_id", "text", "n_removed"
        )
        == [(51, "", 60)] * 2
    )
    assert collect_rows(
        deduplicated_df.filter("doc_id < 50"), "doc_id", "text", "n_words"
    ) == [
        (doc_id, text, len(split_words(text or "")))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert deduplicated_df.count() == len(texts)


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_job_matches_reference_query(spark, data_dir):
    assert_matches_statement(
        jobs.repeated_passages(spark, data_dir), "repeated_passages", data_dir
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_distinct_texts_with_same_id_are_deduplicated_independently(spark, partitions):
    copied = random_words(1, 60)
    shared = random_words(2, 60)
    docs = documents(
        spark, [copied, copied, shared, ["and", *shared], shared], [1, 2, 2, 2, 3]
    ).repartition(partitions)
    actual = collect_rows(
        remove_repeated_passages(docs), "doc_id", "n_words", "n_removed"
    )
    assert actual == [(1, 60, 0), (2, 60, 0), (2, 60, 60), (2, 61, 0), (3, 60, 60)]
