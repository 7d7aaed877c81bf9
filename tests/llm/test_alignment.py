"""Test cross-tokenizer alignment against both tokenizer libraries run on whole texts. Short texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import accumulate, product

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lendlake.llm import jobs
from lendlake.llm.alignment import LinkCounts, align_tokens
from lendlake.llm.token_groups import NO_EQUIVALENT_ID, TokenizerPair
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    collect_by_id,
    documents,
    sha256,
    table,
    with_extra_columns,
)
from tests.support import collect_rows

A_FILE = jobs.resolve_tokenizer_path(jobs.BYTE_TOKENIZER)
B_FILE = jobs.resolve_tokenizer_path(jobs.PIECE_MODEL)
A = Tokenizer.from_file(A_FILE)
B = SentencePieceProcessor(model_file=B_FILE)
A.encode_special_tokens = True


@pytest.fixture(scope="module")
def tokenizers():
    return TokenizerPair(A_FILE, B_FILE)


def parse_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
    def piece_to_bytes(token_id):
        piece = B.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if B.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    b_ids = B.encode(text or "")
    if not text or b"".join(map(piece_to_bytes, b_ids)) != f" {text}".encode():
        return []
    a_encoding = A.encode(f" {text}", add_special_tokens=False)
    a_ids_by_end = dict(zip(accumulate(map(len, a_encoding.tokens)), a_encoding.ids))
    b_ids_by_end = dict(
        zip(accumulate(len(piece_to_bytes(token_id)) for token_id in b_ids), b_ids)
    )
    groups = [([], [])]
    for end in sorted(a_ids_by_end | b_ids_by_end):
        for token_ids, ids_by_end in zip(groups[-1], (a_ids_by_end, b_ids_by_end)):
            token_ids += [ids_by_end[end]] if end in ids_by_end else []
        if end in a_ids_by_end and end in b_ids_by_end:
            groups.append(([], []))
    return groups[:-1]


def brute_force(texts) -> tuple[list[dict], Counter]:
    groups_per_doc = [parse_groups(text) for text in texts]
    links_per_doc = [
        [pair for group in groups for pair in product(*group)]
        for groups in groups_per_doc
    ]
    counts = Counter(pair for links in links_per_doc for pair in set(links))
    max_counts = defaultdict(int)
    for (a_id, _), n in counts.items():
        max_counts[a_id] = max(max_counts[a_id], n)
    rows = [
        {
            "n_a": sum(len(a_ids) for a_ids, _ in groups),
            "n_b": sum(len(b_ids) for _, b_ids in groups),
            "n_groups": len(groups),
            "n_links": len(links),
            "n_best": sum(counts[pair] == max_counts[pair[0]] for pair in links),
            "count_sum": sum(counts[pair] for pair in links),
            "groups": ";".join(
                "|".join(",".join(map(str, token_ids)) for token_ids in group)
                for group in groups
            ),
        }
        for groups, links in zip(groups_per_doc, links_per_doc)
    ]
    return rows, counts


def test_edge_case_and_random_texts_match_brute_force(spark, tokenizers):
    rng = random.Random(3)
    fragments = [
        *"   \n\t\u00a0\u2003\u3000\u180e\x85\x1c.'é漢🙂1",
        "'s",
        "'ll",
        "th",
        "e",
        "ha",
        "ing",
        "<|endoftext|>",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)
    ]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ha" * 700, "=" * 999, *random_texts]
    aligned_df = align_tokens(
        documents(spark, texts).select("doc_id", "text").repartition(3), tokenizers
    )
    link_counts, (expected, expected_counts) = LinkCounts(
        aligned_df, tokenizers
    ), brute_force(texts)
    assert collect_by_id(link_counts.per_document()) == {
        doc_id: row | {"doc_id": doc_id} for doc_id, row in enumerate(expected)
    }
    assert collect_rows(link_counts.table()) == sorted(
        (*pair, n) for pair, n in expected_counts.items()
    )


def test_only_non_equivalent_token_groups_produce_pairs(spark, tokenizers):
    assert tokenizers.twins[A.token_to_id("a")] == B.piece_to_id("a")
    assert tokenizers.twins[A.token_to_id("Ċ")] == B.piece_to_id("<0x0A>")
    assert tokenizers.twins[A.token_to_id("Ġ2015")] == NO_EQUIVALENT_ID
    rows = collect_by_id(
        align_tokens(
            documents(spark, ["the cat and the dog\n", "the 2015"]), tokenizers
        )
    )
    assert (sorted(rows[0]["links"]["twin_times"]), rows[0]["links"]["pairs"]) == (
        [1, 1, 1, 1, 2],
        [],
    )
    assert (rows[1]["links"]["twin_times"], rows[1]["links"]["pair_times"]) == (
        [1],
        [1] * 5,
    )


def test_counts_null_and_duplicate_ids_separately_and_preserves_columns(
    spark, tokenizers
):
    docs = with_extra_columns(
        documents(spark, ["the"] * 3, [None, 7, 7]),
        "block",
        "others",
        "row",
        "links",
        "n_best",
    )
    scored_df = LinkCounts(align_tokens(docs, tokenizers), tokenizers).per_document()
    assert collect_rows(scored_df, "doc_id", "n_best", "count_sum") == [
        (None, 1, 3),
        (7, 1, 3),
        (7, 1, 3),
    ]
    assert_extra_columns_preserved(scored_df, "block", "others", "row")


@pytest.mark.parametrize("texts", [[], [None, "", "▁"]])
def test_corpus_without_tokens_has_no_links(spark, tokenizers, texts):
    link_counts = LinkCounts(
        align_tokens(documents(spark, texts), tokenizers), tokenizers
    )
    assert collect_rows(
        link_counts.per_document(), "n_a", "n_links", "n_best", "groups"
    ) == [(0, 0, 0, "")] * len(texts)
    assert link_counts.table().isEmpty()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerPair(jobs.resolve_tokenizer_path(jobs.WORD_TOKENIZER), B_FILE)


def test_job_matches_brute_force(spark, small_data_dir):
    docs = table(small_data_dir, "documents")
    expected, _ = brute_force([doc["text"] for doc in docs])
    for doc, row in zip(docs, expected):
        groups = row.pop("groups")
        row |= {"doc_id": doc["doc_id"], "groups_sha256": groups and sha256(groups)}
    assert collect_by_id(jobs.tokenizer_alignment(spark, small_data_dir)) == {
        row["doc_id"]: row for row in expected
    }
