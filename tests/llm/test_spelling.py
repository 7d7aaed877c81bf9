"""Compare spelling variant grouping with a brute-force search of all single edits. The words here are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase

import pytest

from lendlake.llm.jobs import read_documents
from lendlake.llm.spelling import group_variants, extract_letter_runs
from lendlake.sources.literals import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    table,
    with_extra_columns,
)
from tests.support import counted_jobs

ASCII_LOWERCASE_MAP = str.maketrans(ascii_uppercase, ascii_lowercase)


def extract_words(text: str | None) -> list[str]:
    return re.findall("[A-Za-zÀ-ÿ]+", (text or "").translate(ASCII_LOWERCASE_MAP))


def brute_force(words, min_length=5, min_count=3) -> dict[str, dict]:
    counts = {
        word: n
        for word, n in Counter(words).items()
        if len(word) >= min_length and n >= min_count
    }
    alphabet = set("".join(counts))
    neighbours = defaultdict(set)
    for word in counts:
        candidates = {
            word[:i] + replacement + word[i + 1 :]
            for i in range(len(word))
            for replacement in ("", *alphabet)
        }
        for other in (candidates - {word}) & counts.keys():
            neighbours[word].add(other)
            neighbours[other].add(word)
    top_neighbours = {
        word: min(neighbours[word], key=lambda other: (-counts[other], other))
        for word in neighbours
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbours.items()
        if counts[form] >= 2 * counts[word]
    }

    def build_row(word):
        root, form = word, preferred_forms.get(word)
        while root in preferred_forms:
            root = preferred_forms[root]
        stats = {
            "n": counts[word],
            "n_near": len(neighbours[word]),
            "form_n": counts.get(form),
        }
        return {"word": word, "form": form, "root": root} | stats

    return {word: build_row(word) for word in counts}


def collect_variants(spark, words, **options) -> dict[str, dict]:
    words_df = create_literal_df(spark, [(word,) for word in words], "word STRING")
    return collect_by_id(
        group_variants(
            with_extra_columns(words_df, "n", "id", "form", "node"), **options
        ),
        "word",
    )


def test_variants_resolve_to_root_by_frequency_with_alphabetical_tiebreak(spark):
    counts = {
        "colour": 24,
        "color": 12,
        "kolor": 6,
        "kolors": 3,
        "dolor": 12,
        "molar": 3,
        "solar": 5,
        "polar": 2,
    }
    actual = collect_variants(spark, Counter(counts).elements())
    assert {
        word: (row["form"], row["root"], row["n_near"]) for word, row in actual.items()
    } == {
        "colour": (None, "colour", 1),
        "color": ("colour", "colour", 3),
        "dolor": (None, "dolor", 2),
        "kolor": ("color", "colour", 3),
        "kolors": ("kolor", "colour", 1),
        "molar": (None, "molar", 1),
        "solar": (None, "solar", 1),
    }


def test_dense_mixed_length_vocabulary_matches_brute_force(spark):
    rng = random.Random(1)
    words = [
        "".join(rng.choices("aé🙂\x00", [6, 3, 1, 1], k=rng.randrange(19)))
        for _ in range(12_000)
    ]
    assert collect_variants(
        spark, [*words, None], min_length=0, min_count=1
    ) == brute_force(words, 0, 1)


def test_spark_job_count_is_bounded_for_very_long_words(spark):
    long_word = "".join(random.Random(2).choices("acgt", k=20_000))
    variants = [
        long_word[1:],
        long_word[:-1],
        long_word[:9_999] + "x" + long_word[10_000:],
        long_word[:10_001] + "y" + long_word[10_001:],
    ]
    with counted_jobs(spark) as jobs:
        actual = collect_variants(
            spark,
            [
                long_word,
                long_word,
                *variants,
                "z" + long_word + "z",
                "x" * 5000,
                "x" * 4999,
            ],
            min_count=1,
        )
    assert [actual[word]["form"] == long_word for word in variants] == [True] * 4
    assert [
        actual[word]["n_near"]
        for word in (long_word, "z" + long_word + "z", "x" * 5000, "x" * 4999)
    ] == [4, 0, 1, 1]
    assert len(jobs) < 120


def test_extract_letter_runs_lowercases_only_ascii_and_handles_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, "ÉCOLE×Über-ALL9x naïve", "ÉCOLE×Über-ALL9x naïve"]
    words_df = extract_letter_runs(
        with_extra_columns(documents(spark, texts, [None] * len(texts)), "word", "run")
    )
    assert Counter(row.word for row in words_df.collect()) == Counter(
        word for text in texts for word in extract_words(text)
    )


def test_handles_empty_input_and_rejects_invalid_ratio(spark):
    assert collect_variants(spark, []) == {}
    with pytest.raises(ValueError, match="circle"):
        collect_variants(spark, [], ratio=1)


def test_corpus_variants_match_brute_force(spark, small_data_dir):
    words = [
        word
        for row in table(small_data_dir, "documents")
        for word in extract_words(row["text"])
    ]
    assert collect_by_id(
        group_variants(extract_letter_runs(read_documents(spark, small_data_dir))),
        "word",
    ) == brute_force(words)
