"""Toxicity scoring tests. All insults and obfuscated spellings are synthetic test data."""

from __future__ import annotations

import random
from fnmatch import fnmatchcase

import pytest

from lendlake.llm import jobs
from lendlake.llm.lexicon_fit import fit_lexicon
from lendlake.llm.toxicity import (
    PRIOR_WORDS,
    STARTER_LEXICON,
    Lexicon,
    normalize_text,
    with_toxicity,
)
from lendlake.sources.literals import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    collect_by_id,
    documents,
    table,
    with_extra_columns,
)
from tests.support import collect_rows

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def random_filler_words(seed: int, length: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefg", k=3)) for _ in range(length)]


@pytest.mark.parametrize(
    ("text", "folded"),
    [
        ("You IDIOT!!", "you idiot"),
        ("1d10t, 1055", "idiot 1055"),
        (
            "іdіоt ｉｄｉｏｔ 𝐢𝐝𝐢𝐨𝐭 id\u0336iot id\u200biot",
            "idiot idiot idiot idiot idiot",
        ),
        ("$tupid tr@sh id!ot @name cash$$$", "stupid trash idiot name cash"),
        ("AÑO an\u0303o नमस्ते", "año año नमस्ते"),
        (" \n", ""),
    ],
)
def test_normalizes_obfuscated_text(text, folded):
    assert normalize_text(text) == folded


def test_applies_weights_word_boundaries_stems_and_exceptions(spark):
    lexicon = Lexicon(
        {"trash": 0.5, "loser": 1, "idiot*": 1, "idiots": 2, "shut up": 1},
        ["trash can", "no loser"],
    )
    expected_weights = {
        "trash trash, 1oser": 2,
        "closer trashy unidiotic": 0,
        "idiotic IDIOTS": 3,
        "shut\n up": 1,
        "a trash can is no loser": 0,
        "trash trash can trash cannot": 1,
    }
    results = collect_by_id(
        with_toxicity(documents(spark, expected_weights), lexicon), "text"
    )
    for text, weight in expected_weights.items():
        assert results[text]["density"] == pytest.approx(
            weight / (len(text.split()) + PRIOR_WORDS)
        ), text


def test_digit_1_matches_i_or_l_but_letters_are_not_interchangeable(spark):
    lexicon = Lexicon(
        {"kill yourself": 1, "lout": 1, "fall": 2, "fail": 4, "ill": 1}, ["ill will"]
    )
    expected_weights = {
        "ki11 yourself, k1l1 yourse1f, ki1l yourself": 3,
        "1out": 1,
        "iout kiii yourseif": 0,
        "fall fal1": 4,
        "fa11": 4,
        "111 |ll": 0,
        "i11 wi1l, 1ll": 1,
    }
    results = collect_by_id(
        with_toxicity(documents(spark, expected_weights), lexicon), "text"
    )
    for text, weight in expected_weights.items():
        assert results[text]["density"] == pytest.approx(
            weight / (len(text.split()) + PRIOR_WORDS)
        ), text


def test_score_is_length_normalized_and_long_text_is_not_truncated(spark):
    texts = [
        ["idiot", *random_filler_words(1, 20)],
        ["idiot", *random_filler_words(1, 2000)],
        random_filler_words(1, 400_000) + ["idiot"] * 5000,
    ]
    assert collect_rows(
        with_toxicity(documents(spark, texts)), "doc_id", "predicted"
    ) == [(0, 1), (1, 0), (2, 1)]


def test_handles_edge_case_rows_and_empty_inputs(spark):
    docs_df = with_extra_columns(
        documents(spark, EDGE_CASE_TEXTS, [None] * len(EDGE_CASE_TEXTS)),
        "score",
        "density",
    )
    scored_df = with_toxicity(docs_df.union(docs_df))
    assert collect_rows(scored_df, "score", "predicted") == [(0, 0)] * 2 * len(
        EDGE_CASE_TEXTS
    )
    assert_extra_columns_preserved(scored_df)
    assert collect_rows(
        with_toxicity(documents(spark, ["idiot"]), Lexicon({})), "score"
    ) == [(0,)]
    assert with_toxicity(documents(spark, [])).isEmpty()


def test_fit_learns_words_and_stems_and_counts_duplicate_texts_once(spark):
    toxic_texts = [
        [
            *random_filler_words(seed, 30),
            "blarg",
            *random_filler_words(-seed, 30),
            "snork" + random_filler_words(seed, 1)[0],
        ]
        for seed in range(1, 31)
    ]
    duplicate_texts = [[*toxic_texts[0], "teapot"]] * 50
    clean_texts = [random_filler_words(seed, 60) for seed in range(100, 400)]
    docs_df = documents(spark, [*toxic_texts, *duplicate_texts, *clean_texts, None])
    labels = [(doc_id, int(doc_id < 80)) for doc_id in range(381)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    lexicon = fit_lexicon(
        with_extra_columns(docs_df, "toxic"),
        create_literal_df(spark, labels, LABELS_SCHEMA),
        Lexicon({}),
    )
    assert set(lexicon.weights) == {"blarg", "snor*"}
    unseen_df = documents(
        spark,
        [
            [*random_filler_words(500, 40), "snorkzzz", "BL4RG"],
            [*random_filler_words(501, 40), "teapot"],
        ],
    )
    assert collect_rows(with_toxicity(unseen_df, lexicon), "doc_id", "predicted") == [
        (0, 1),
        (1, 0),
    ]


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 1), (1, 0)]])
def test_uninformative_labels_leave_lexicon_unchanged(spark, labels):
    assert (
        fit_lexicon(
            documents(spark, [None, ""]),
            create_literal_df(spark, labels, LABELS_SCHEMA),
        )
        == STARTER_LEXICON
    )


def test_job_uses_only_terms_learned_from_labels(spark, tmp_path):
    texts = [
        [
            *random_filler_words(seed, 30),
            *["blarg"] * (seed < 40),
            *random_filler_words(-seed, 30),
        ]
        for seed in range(400)
    ]
    labels_df = create_literal_df(
        spark, [(doc_id, int(doc_id < 40)) for doc_id in range(400)], LABELS_SCHEMA
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert set(jobs.train_lexicon(documents(spark, texts), str(tmp_path)).weights) == {
        "blarg"
    }
    assert jobs.train_lexicon(documents(spark, []), str(tmp_path)).weights == {}


def test_held_out_precision_and_recall(spark, data_dir):
    large_data_dir = data_dir.replace("sf0.01", "sf0.1")
    scores = collect_by_id(jobs.toxicity_scores(spark, large_data_dir))
    held_out = [
        row
        for row in table(large_data_dir, "labels")
        if scores[row["doc_id"]]["held_out"]
    ]
    toxic_ids = {row["doc_id"] for row in held_out if row["toxic"]}
    flagged_ids = {
        row["doc_id"] for row in held_out if scores[row["doc_id"]]["predicted"]
    }
    assert len(toxic_ids & flagged_ids) >= 0.9 * len(toxic_ids) and len(
        toxic_ids & flagged_ids
    ) >= 0.95 * len(flagged_ids)


def test_held_out_labels_do_not_leak_into_training(spark, small_data_dir, tmp_path):
    labels_df = spark.read.parquet(f"{small_data_dir}/labels.parquet")
    flipped_df = labels_df.withColumn(
        "toxic", (labels_df.toxic + jobs.is_held_out().cast("int")) % 2
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = jobs.read_documents(spark, small_data_dir)
    assert jobs.train_lexicon(docs_df, str(tmp_path)) == jobs.train_lexicon(
        docs_df, small_data_dir
    )


def test_match_counts_and_scores_equal_brute_force_scan(spark):
    lexicon = Lexicon(
        {"oaf": 1.0, "oa*": 0.25, "oaf lout": 2.0, "lout": 0.5, "to oaf": 0.75},
        ["oaf to", "a lout oaf"],
    )
    spelling_variants = {
        "oaf": ["OAF", "04f,", "оаf"],
        "oak": ["oak"],
        "lout": ["1ou7", "lout!"],
        "to": ["to"],
        "a": ["A"],
    }
    rng = random.Random(4)
    plain_texts = [
        rng.choices(list(spelling_variants), k=rng.randrange(25)) for _ in range(400)
    ]
    obfuscated_texts = [
        [rng.choice(spelling_variants[word]) for word in words] for words in plain_texts
    ]
    results = collect_by_id(with_toxicity(documents(spark, obfuscated_texts), lexicon))

    def find_spans(words, phrase):
        phrase_length = len(phrase.split())
        starts = range(len(words) - phrase_length + 1)
        return [
            (i, i + phrase_length)
            for i in starts
            if fnmatchcase(" ".join(words[i : i + phrase_length]), phrase)
        ]

    for doc_id, words in enumerate(plain_texts):
        exception_spans, max_weight_by_start = [
            span for phrase in lexicon.exceptions for span in find_spans(words, phrase)
        ], {}
        for term, weight in lexicon.weights.items():
            for start, end in find_spans(words, term):
                if not any(
                    span_start <= start and end <= span_end
                    for span_start, span_end in exception_spans
                ):
                    max_weight_by_start[start] = max(
                        weight, max_weight_by_start.get(start, 0)
                    )
        density = sum(max_weight_by_start.values()) / (len(words) + PRIOR_WORDS)
        expected = len(max_weight_by_start), density / (density + lexicon.threshold)
        assert (results[doc_id]["matches"], results[doc_id]["score"]) == pytest.approx(
            expected
        )
