"""Tests for quality filtering. The languages and low-quality texts defined here are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from lendlake.llm import jobs, quality
from lendlake.llm.quality import (
    CHARACTER_CLASSES,
    QualityThresholds,
    character_class,
    build_language_references,
    with_quality,
)
from lendlake.sources.literals import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    assert_matches_statement,
    collect_by_id,
    documents,
    table,
    with_extra_columns,
    split_words,
)
from tests.support import collect_rows, collect_values

COMMON_WORDS = {"en": ["the", "of", "and", "a"], "ru": ["и", "в", "не", "на"]}


def generate_words(lang: str, seed: int, length: int = 200) -> list[str]:
    rng = random.Random(seed)
    letters = "".join(COMMON_WORDS[lang])
    rare_words = ["".join(rng.choices(letters, k=7)) for _ in range(length)]
    return [
        rng.choice(COMMON_WORDS[lang]) if rng.random() < 0.35 else word
        for word in rare_words
    ]


def jensen_shannon_distance(counts: list[float], reference: list[float]) -> float:
    pairs = [
        (count / sum(counts), reference_prob)
        for count, reference_prob in zip(counts, reference, strict=True)
    ]
    return math.sqrt(
        sum(
            prob * math.log2(2 * prob / sum(pair))
            for pair in pairs
            for prob in pair
            if prob
        )
        / 2
    )


def top_word_frequencies(words: list[str]) -> dict[str, float]:
    ranked = sorted(Counter(words).items(), key=lambda item: (-item[1], item[0]))
    return {word: count / len(words) for word, count in ranked[:24]}


@pytest.fixture(scope="module")
def references(spark):
    rows = [
        (lang, " ".join(generate_words(lang, seed)))
        for lang in COMMON_WORDS
        for seed in range(30)
    ]
    rows += [("en", "### ".join(generate_words("en", 99)))] * 15 + [
        ("rare", rows[0][1]),
        ("en", None),
    ]
    rows += [(None, text) for _, text in rows]
    return build_language_references(
        create_literal_df(spark, rows, "lang STRING, text STRING").repartition(3)
    )


def test_references_contain_top_words_per_language_and_ignore_low_quality_text(
    references,
):
    references = references.orderBy("lang").collect()
    assert [reference.lang for reference in references] == ["en", "rare", "ru"]
    frequencies = dict(zip(references[-1].words, references[-1].word_shares))
    assert frequencies == top_word_frequencies(
        [word for seed in range(30) for word in generate_words("ru", seed)]
    )
    assert sum(frequencies[word] for word in COMMON_WORDS["ru"]) == pytest.approx(
        0.35, abs=0.02
    )
    assert references[0].class_shares[CHARACTER_CLASSES.index("symbol")] == 0


def test_long_common_words_distinguish_prose_from_keyword_list(spark):
    texts = [
        [
            word * 8 if word in COMMON_WORDS["en"] else word
            for word in generate_words("en", seed)
        ]
        for seed in range(30)
    ]
    references = build_language_references(documents(spark, texts).repartition(3))
    [reference] = references.collect()
    assert dict(zip(reference.words, reference.word_shares)) == top_word_frequencies(
        [word for text in texts for word in text]
    )
    keywords = [word for word in texts[0] if len(word) == 7]
    scored_df = with_quality(documents(spark, [texts[0], keywords]), references)
    assert collect_rows(scored_df, "doc_id", "base_failed", "kept") == [
        (0, False, True),
        (1, False, False),
    ]


def test_references_cover_many_languages_and_mislabelled_texts(spark):
    def generate_text(lang, seed):
        return " ".join(word + lang for word in generate_words("en", seed))

    langs = [f"l{i:03}" for i in range(300)]
    rows = [
        (lang, lang, generate_text(lang, seed)) for lang in langs for seed in range(5)
    ]
    rows += [
        (langs[-1], label, generate_text(langs[-1], 5)) for label in (None, langs[0])
    ]
    docs = create_literal_df(spark, rows, "written_in STRING, lang STRING, text STRING")
    references = build_language_references(docs)
    assert collect_values(references, "lang") == langs
    assert collect_rows(
        with_quality(docs, references), "nearest_lang = written_in", "kept"
    ) == [(True, True)] * len(rows)


def test_rare_language_is_kept_and_low_quality_reference_does_not_affect_other_labels(
    spark,
):
    rows = [
        ("clean", "en", " ".join(generate_words("en", seed))) for seed in range(200)
    ]
    rows += [("small", "ru", " ".join(generate_words("ru", seed))) for seed in range(4)]
    rows += [
        ("junk", lang, "%%% ".join(generate_words("en", seed)))
        for seed in range(5)
        for lang in ("xx", "en", None)
    ]
    docs = create_literal_df(spark, rows, "kind STRING, lang STRING, text STRING")
    scored_df = with_quality(docs, build_language_references(docs)).filter(
        "lang IS DISTINCT FROM 'xx'"
    )
    assert set(collect_rows(scored_df, "kind", "kept")) == {
        ("clean", True),
        ("small", True),
        ("junk", False),
    }


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_references_below_min_share_are_joined_on_language(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(quality, "_BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (lang, " ".join(word + lang for word in generate_words("en", seed)))
        for lang in "wxyz"
        for seed in range(5)
    ]
    references = build_language_references(
        create_literal_df(spark, rows, "lang STRING, text STRING")
    )
    rows += [("w", rows[0][1].upper()), (None, rows[0][1]), ("new", rows[0][1])]
    docs = with_extra_columns(
        create_literal_df(spark, rows, "lang STRING, text STRING"), "reference"
    )
    scored_df = with_quality(docs, references, QualityThresholds(min_share=0.5))
    expected_matched = {(lang, lang, True): 5 for lang in "wxyz"} | {
        ("w", "w", False): 1
    }
    expected_unmatched = {(None, None, True): 1, ("new", None, True): 1}
    assert (
        Counter(collect_rows(scored_df, "lang", "nearest_lang", "kept"))
        == expected_matched | expected_unmatched
    )
    assert_extra_columns_preserved(scored_df, "reference")


def test_base_counts_match_brute_force(spark, references):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b\n \n \na b\na b \n\na b",
        "x y z q x y z #*$%&|<> é",
        "a a a",
        "a a a a",
    ]
    repeated_words = [str(i) for i in range(25)]
    texts += [
        " ".join(repeated_words * 2 + [f"u{i}" for i in range(num_unique)])
        for num_unique in (50, 49)
    ]
    actual = collect_by_id(with_quality(documents(spark, texts), references))
    for doc_id, text in enumerate(text or "" for text in texts):
        words = split_words(text)
        lines = [line for line in text.split("\n") if split_words(line)]
        trigrams = list(zip(words, words[1:], words[2:]))
        num_repeated = len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if trigrams.count(trigram) > 1
                for offset in range(3)
            }
        )
        expected = {
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": sum(character in "#*$%&|<>" for character in text),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": num_repeated,
            "base_failed": len(words) < 50 or 2 * num_repeated > len(words),
        }
        assert expected.items() <= actual[doc_id].items(), text


def test_computes_jensen_shannon_distances_to_nearest_language(spark, references):
    words = [*generate_words("ru", 500), "Да,", "42"]
    ru_reference = references.filter("lang = 'ru'").first()
    [row] = with_quality(documents(spark, [words]), references).collect()
    class_counts = Counter(map(character_class, " ".join(words)))
    word_counts = [words.count(word) for word in ru_reference.words]
    character_distance = jensen_shannon_distance(
        [class_counts[name] for name in CHARACTER_CLASSES], ru_reference.class_shares
    )
    word_distance = jensen_shannon_distance(
        [*word_counts, len(words) - sum(word_counts)],
        [*ru_reference.word_shares, 1 - sum(ru_reference.word_shares)],
    )
    assert (row.nearest_lang, row.kept) == ("ru", True)
    assert (row.character_distance, row.word_distance) == pytest.approx(
        (character_distance, word_distance)
    )


def test_rejects_low_quality_text_and_keeps_clean_text_meeting_min_length(
    spark, references
):
    words = generate_words("en", 500, 300)
    low_quality_texts = [
        "%%% ".join(words),
        " ".join(words).upper(),
        [word for word in words if word not in COMMON_WORDS["en"]],
    ]
    clean_texts = [words[:50], words, generate_words("en", 501, 200_000)]
    scored_df = with_quality(
        documents(spark, [*low_quality_texts, *clean_texts, words[:49]]), references
    )
    quality_flags = [
        row[1:]
        for row in collect_rows(
            scored_df, "doc_id", "base_failed", "kept", "word_distance IS NULL"
        )
    ]
    assert quality_flags == [(False, False, False)] * 3 + [(False, True, False)] * 3 + [
        (True, False, True)
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = with_extra_columns(
        documents(spark, [generate_words("en", 1)] * 2, [None] * 2),
        "kept",
        "n_words",
        "n",
        "kind",
    )
    assert collect_rows(build_language_references(docs), "n_texts", "n_words") == [
        (2, 400)
    ]
    empty_references = build_language_references(documents(spark, []))
    assert empty_references.isEmpty()
    scored_df = with_quality(docs, empty_references)
    assert (
        collect_rows(scored_df, "n_words", "kept", "nearest_lang")
        == [(200, True, None)] * 2
    )
    assert_extra_columns_preserved(scored_df, "n", "kind")
    assert with_quality(documents(spark, []), empty_references).isEmpty()


def test_builds_reference_from_corpus_without_language_labels_or_short_words(spark):
    rows = [
        (None, " ".join(word for word in generate_words("en", seed) if len(word) > 5))
        for seed in range(6)
    ]
    docs = create_literal_df(spark, rows, "lang STRING, text STRING")
    scored_rows = with_quality(docs, build_language_references(docs)).collect()
    assert [row.kept for row in scored_rows] == [True] * 6
    frequencies = top_word_frequencies(
        [word for _, text in rows for word in split_words(text)]
    )
    for row in scored_rows:
        words = split_words(row.text)
        word_counts = [words.count(word) for word in frequencies]
        expected = jensen_shannon_distance(
            [*word_counts, len(words) - sum(word_counts)],
            [*frequencies.values(), 1 - sum(frequencies.values())],
        )
        assert row.word_distance == pytest.approx(expected)


def test_job_matches_expected_counts_and_labels(spark, data_dir):
    scored_df = jobs.quality_verdicts(spark, data_dir)
    assert_matches_statement(scored_df, "quality_base_counts", data_dir)
    actual = collect_by_id(scored_df)
    labelled_rows = [
        (row["quality"], actual[row["doc_id"]]) for row in table(data_dir, "labels")
    ]
    confusion_matrix = Counter(
        (label, row["kept"]) for label, row in labelled_rows if not row["base_failed"]
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )
