"""Test the positional index and benchmark search against a brute-force scan. Short texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from string import ascii_lowercase, ascii_uppercase

import pytest

from lendlake.llm import jobs
from lendlake.llm.contamination import find_contamination
from lendlake.llm.postings import PositionalIndex, write_index
from lendlake.sources.literals import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_words,
    sha256,
    table,
    with_extra_columns,
)
from tests.support import collect_rows

ASCII_LOWERCASE_MAP = str.maketrans(ascii_uppercase, ascii_lowercase)


def extract_terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )


def find_phrase_matches(words: list[str], phrase: list[str], slop: int):
    for start in (position for position, word in enumerate(words) if word == phrase[0]):
        remaining_terms = list(phrase)
        for end, word in enumerate(
            words[start : start + len(phrase) + slop], start + 1
        ):
            remaining_terms = remaining_terms[word == remaining_terms[0] :]
            if not remaining_terms:
                yield start, end
                break


def items(spark, rows):
    texts = [
        (item_id, text if text is None or isinstance(text, str) else " ".join(text))
        for item_id, text in rows
    ]
    return with_extra_columns(
        create_literal_df(spark, texts, "item_id BIGINT, text STRING"),
        "phrase",
        "terms",
        "doc_id",
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_search_matches_brute_force_across_segments_and_batches(spark, tmp_path, slop):
    rng = random.Random(slop)

    def generate_text(word_limit):
        return " ".join(
            rng.choices(
                ["a", "B,", "é", "É", "7x"],
                [9, 5, 3, 1, 1],
                k=rng.randrange(word_limit),
            )
        )

    texts = [*EDGE_CASE_TEXTS, *(generate_text(40) for _ in range(120))]
    phrases = [*EDGE_CASE_TEXTS, "a absent", *(generate_text(8) for _ in range(90))]
    write_index(
        with_extra_columns(documents(spark, texts), "term", "segment").repartition(3),
        str(tmp_path / "index"),
        500,
    )
    queries = create_literal_df(
        spark, [(phrase,) for phrase in phrases], "phrase STRING"
    )
    matches_df = PositionalIndex(spark, str(tmp_path / "index")).search(
        queries, slop, phrases_per_batch=30
    )
    assert collect_rows(matches_df, "phrase", "doc_id", "start", "end") == sorted(
        (phrase, doc_id, *span)
        for phrase in {" ".join(extract_terms(phrase)) for phrase in phrases} - {""}
        for doc_id, text in enumerate(texts)
        for span in find_phrase_matches(extract_terms(text), phrase.split(" "), slop)
    )


def test_handles_windows_short_items_and_null_or_duplicate_ids(spark, tmp_path):
    item = random_words(1, 15)
    other_item = random_words(2, 10)
    filler = random_words(3, 5)
    texts = [
        [*filler, *item[2:14], *filler, *other_item],
        ", ".join(item).upper(),
        item[:9],
        item[9:],
        ["short", "one", "short", "one"],
        [*item[:5], "extra", *item[5:10]],
        None,
        other_item,
    ]
    index = write_index(
        documents(spark, texts, [0, 1, 2, 3, 4, 5, None, 0]).coalesce(1),
        str(tmp_path / "index"),
    )
    benchmark = items(
        spark,
        [
            (10, item),
            (10, item),
            (9, item[:10]),
            (None, other_item),
            (3, "Short one!"),
            (4, None),
        ],
    )
    result_df = find_contamination(index, benchmark)
    assert collect_rows(
        result_df,
        "doc_id",
        "n_words",
        "n_hit",
        "spans.start",
        "spans.end",
        "items",
        "contaminated",
    ) == [
        (None, 0, 0, [], [], [], False),
        (0, 10, 10, [0], [10], [], True),
        (0, 32, 22, [5, 22], [17, 32], [10], True),
        (1, 15, 15, [0], [15], [9, 10], True),
        (2, 9, 0, [], [], [], False),
        (3, 6, 0, [], [], [], False),
        (4, 4, 4, [0], [4], [3], True),
        (5, 11, 0, [], [], [], False),
    ]
    slop_result_df = find_contamination(index, benchmark, slop=1)
    assert collect_rows(slop_result_df.filter("doc_id = 5"), "n_hit", "items") == [
        (11, [9, 10])
    ]


def test_long_text_of_one_repeated_word_is_fully_matched(spark, tmp_path):
    index = write_index(documents(spark, [["la"] * 600_000]), str(tmp_path / "index"))
    result_df = find_contamination(index, items(spark, [(1, ["la"] * 5000), (2, "la")]))
    assert collect_rows(result_df, "n_hit", "size(spans)", "items") == [
        (600_000, 1, [1, 2])
    ]


@pytest.mark.parametrize(
    ("texts", "rows"), [([], [(1, "a")]), (["a"], []), ([None], [(1, None)])]
)
def test_empty_corpus_or_benchmark_has_no_contamination(spark, tmp_path, texts, rows):
    result_df = find_contamination(
        write_index(documents(spark, texts), str(tmp_path / "index")),
        items(spark, rows),
    )
    assert collect_rows(result_df, "n_hit", "contaminated") == [(0, False)] * len(texts)


def test_job_matches_brute_force(spark, data_dir):
    item_ids_by_ngram, expected = defaultdict(set), {}
    for item in table(data_dir, "benchmark"):
        words = extract_terms(item["text"])
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(
                str(item["item_id"])
            )
    widths = set(map(len, item_ids_by_ngram))
    for doc in table(data_dir, "documents"):
        words = extract_terms(doc["text"])
        matched_positions = set()
        matched_ids = set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + width])
                ):
                    matched_positions.update(range(start, start + width))
                    matched_ids |= item_ids
        counts = {
            "doc_id": doc["doc_id"],
            "n_words": len(words),
            "n_hit": len(matched_positions),
            "n_items": len(matched_ids),
        }
        expected[doc["doc_id"]] = counts | {
            "items_sha256": sha256(",".join(sorted(matched_ids))),
            "contaminated": bool(matched_positions),
        }
    assert collect_by_id(jobs.benchmark_contamination(spark, data_dir)) == expected
    assert any(row["contaminated"] for row in expected.values())
