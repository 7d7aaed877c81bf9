"""Tests for the corpus pipeline. The documents defined here are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from lendlake.llm import jobs
from lendlake.session import checkpoint_df
from lendlake.sources.literals import create_literal_df
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_extra_columns_preserved,
    documents,
    random_words,
    with_extra_columns,
    split_words,
)
from tests.support import collect_rows, collect_values

PASSAGE = random_words(1, 60)
CLEAN = random_words(2, 200)
LONG = random_words(3, 100_000)
SYNTHETIC_DOCS = {
    -1: None,
    -2: "",
    -3: " ".join(LONG),
    -4: "you stupid idiot " + " ".join(random_words(4, 20)),
    -5: " ".join(CLEAN[:-1]),
    -6: " ".join(CLEAN),
    -7: " ".join(PASSAGE),
    -8: " ".join(random_words(5, 100) + PASSAGE),
    -9: " ".join(PASSAGE + random_words(6, 100)),
}
TOXIC_DOCS = {
    doc_id: " stupid ".join(random_words(doc_id, 2)) for doc_id in range(100, 140)
}
LABELLED_DOC_IDS = [*TOXIC_DOCS, -3, -5, -6, -8, -9]


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    labels_dir = tmp_path_factory.mktemp("labels")
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in LABELLED_DOC_IDS]
    create_literal_df(spark, labels, "doc_id BIGINT, toxic INT").write.parquet(
        str(labels_dir / "labels.parquet")
    )
    rows = [
        (doc_id, text, None, "big" if doc_id == -3 else None, None)
        for doc_id, text in SYNTHETIC_DOCS.items()
    ]
    rows += [(doc_id, text, None, None, None) for doc_id, text in TOXIC_DOCS.items()]
    docs = create_literal_df(
        spark, [*rows, rows[5], (None, "no id", None, None, None)], DOCUMENTS_SCHEMA
    )
    docs = with_extra_columns(
        docs,
        "score",
        "class_id",
        "n_removed",
        "copies",
        "epoch",
        "version",
        "decoded",
        "n_tokens",
    )
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = checkpoint_df(stage(spark, docs, str(labels_dir)))
    return results


def test_toxicity_stage_drops_toxic_documents(stages):
    dropped_ids = Counter(collect_values(stages["input"], "doc_id")) - Counter(
        collect_values(stages["toxicity"], "doc_id")
    )
    assert dropped_ids == Counter([-4, *TOXIC_DOCS])


def test_near_dedup_keeps_one_row_per_cluster(stages):
    assert collect_values(stages["near_dedup"], "doc_id") == [
        None,
        -9,
        -8,
        -7,
        -6,
        -3,
        -2,
    ]


def test_substring_dedup_removes_only_repeated_passages(stages):
    remaining_text = " ".join(random_words(5, 100))
    unchanged_rows = [(doc_id, SYNTHETIC_DOCS[doc_id], None) for doc_id in (-6, -3, -2)]
    expected = [
        (None, "no id", None),
        (-9, SYNTHETIC_DOCS[-9], None),
        (-8, remaining_text, len(remaining_text)),
        *unchanged_rows,
    ]
    assert (
        collect_rows(stages["substring_dedup"], "doc_id", "text", "n_chars") == expected
    )


def test_substring_dedup_handles_missing_n_chars_column(spark, small_data_dir):
    docs = documents(spark, [PASSAGE, [*PASSAGE, "more"]]).drop("n_chars")
    deduplicated_df = corpus_pipeline.cut_repeated_passages(spark, docs, small_data_dir)
    assert collect_values(deduplicated_df, "text") == ["more", SYNTHETIC_DOCS[-7]]


def test_mixing_upsamples_small_source_to_its_cap(stages):
    assert Counter(collect_values(stages["mixing"], "doc_id")) == {
        None: 3,
        -9: 3,
        -8: 3,
        -6: 3,
        -2: 3,
        -3: 1,
    }


def test_sentencepiece_stage_encodes_every_mixed_row(stages):
    tokenizer = SentencePieceProcessor(
        model_file=jobs.resolve_tokenizer_path(jobs.PIECE_MODEL)
    )
    expected = [
        (doc_id, tokenizer.encode(text), text)
        for doc_id, text in collect_rows(stages["mixing"], "doc_id", "text")
    ]
    assert collect_rows(stages["sentencepiece"], "doc_id", "ids", "decoded") == expected


def test_stages_preserve_input_columns(stages):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert stages[name].dtypes == stages["input"].dtypes
        assert_extra_columns_preserved(
            stages[name], "score", "class_id", "n_removed", "copies", "epoch"
        )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_empty_input(spark, small_data_dir, stage):
    assert stage(spark, documents(spark, []), small_data_dir).isEmpty()


def test_full_pipeline_deduplicates_and_caps_upsampling(spark, small_data_dir):
    row_counts = Counter(
        collect_rows(corpus_pipeline.run(spark, small_data_dir), "doc_id", "decoded")
    )
    texts = [tuple(split_words(text)) for _, text in row_counts]
    assert len(set(texts)) == len(texts) > 100 and set(row_counts.values()) == {1, 2, 3}
