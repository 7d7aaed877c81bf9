from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lendlake.llm import jobs, near_duplicates
from lendlake.llm.classes import find_connected_components
from lendlake.llm.darts import compute_dart_signatures
from lendlake.llm.frames import stored_steps
from lendlake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from lendlake.llm.shingles import similarities
from lendlake.llm.words import Words
from lendlake.sources.literals import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    random_words,
    table,
    with_extra_columns,
    split_words,
)
from tests.support import collect_rows, collect_values


def count_shingles(words: list[str]) -> Counter:
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )


def jaccard(left: Counter, right: Counter) -> float:
    return (
        0
        if left.keys().isdisjoint(right)
        else (left & right).total() / (left | right).total()
    )


def brute_force_clusters(texts: list[list[str]]) -> list[int]:
    shingles, cluster_ids = [count_shingles(words) for words in texts], list(
        range(len(texts))
    )
    for i, j in combinations(range(len(texts)), 2):
        if (
            cluster_ids[i] != cluster_ids[j]
            and jaccard(shingles[i], shingles[j]) >= 0.8
        ):
            target_id, source_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                target_id if cluster_id == source_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


def assert_matches_brute_force(clusters_df, texts):
    expected = brute_force_clusters(texts)
    cluster_sizes = Counter(expected)
    assert collect_rows(clusters_df, "doc_id", "class_id", "class_size") == [
        (doc_id, cluster_id, cluster_sizes[cluster_id])
        for doc_id, cluster_id in enumerate(expected)
    ]


def apply_random_edits(words: list[str], num_edits: int, seed: int) -> list[str]:
    edit_positions = random.Random(seed).sample(range(len(words)), num_edits)
    return [
        f"edit{seed}" if position in edit_positions else word
        for position, word in enumerate(words)
    ]


@pytest.mark.parametrize(
    ("elements", "scale"), [(1, 1), (3, 0.05), (40, 1), (40, 300), (20_000, 2)]
)
def test_signature_collision_rate_approximates_weighted_jaccard(elements, scale):
    weights = np.random.default_rng(elements).exponential(scale, (2, elements))
    element_ids = np.tile(np.arange(elements, dtype=np.uint64), 2)
    signatures = compute_dart_signatures(
        np.repeat([0, 2], elements), element_ids, weights.ravel(), 3, 4096
    )
    expected = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert np.mean(signatures[0] == signatures[2]) == pytest.approx(expected, abs=0.03)
    assert signatures[0].all() and not signatures[1].any()
    assert np.array_equal(
        compute_dart_signatures(
            np.zeros(elements, int), element_ids[:elements], weights[0], 1, 4096
        ),
        signatures[:1],
    )


def test_tile_similarities_match_exact_jaccard():
    long_doc = random_words(1, 9000)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "again " * 150,
        " ".join(long_doc),
        " ".join(apply_random_edits(long_doc, 99, 1)),
    ]
    shingles = [count_shingles(split_words(text)) for text in texts]
    assert similarities(Words(pa.array(texts)), 5).tolist() == [
        [jaccard(left, right) for right in shingles] for left in shingles
    ]


def test_similarity_threshold_is_inclusive_lower_bound(spark):
    texts = [
        random_words(seed, 104)[:length]
        for seed in range(60)
        for length in (104, 84 if seed % 2 else 83)
    ]
    clusters_df = cluster_near_duplicates(documents(spark, texts))
    assert_matches_brute_force(clusters_df, texts)
    assert clusters_df.filter("class_size = 2").count() == 60


@pytest.mark.parametrize(
    "likeness",
    [
        SimilarityConfig(),
        SimilarityConfig(tile_texts=2),
        SimilarityConfig(tile_shingles=500),
    ],
)
def test_clusters_match_brute_force_with_skewed_buckets(spark, likeness):
    base = random_words(1, 140)
    boilerplate = random_words(2, 90)
    texts = [apply_random_edits(base, 2 + seed % 3, seed) for seed in range(90)]
    texts += [
        boilerplate + random_words(seed, 8 + seed % 30) for seed in range(100, 160)
    ]
    chain = [random_words(3, 100)]
    for seed in range(25):
        chain.append(apply_random_edits(chain[-1], 2, seed))
    texts += chain + [texts[0]] * 40
    random.Random(1).shuffle(texts)
    assert_matches_brute_force(
        cluster_near_duplicates(documents(spark, texts), likeness), texts
    )


def test_duplicate_rows_and_ids_do_not_inflate_tile_size(spark, monkeypatch):
    def similarities_with_size_check(words, width):
        assert len(words.counts) <= 20, f"a tile of {len(words.counts)} texts"
        return similarities(words, width)

    monkeypatch.setattr(near_duplicates, "similarities", similarities_with_size_check)
    texts = [random_words(seed, 100) for seed in range(300)]
    docs = documents(
        spark,
        [
            *texts,
            apply_random_edits(texts[0], 1, 0),
            apply_random_edits(random_words(1000, 100), 1, 0),
        ],
    )
    revised_docs = documents(
        spark, [apply_random_edits(words, 1, 1) for words in texts[:50]]
    )
    same_id_docs = documents(
        spark,
        [texts[0]] * 50 + [random_words(seed, 100) for seed in range(1000, 1050)],
        [0] * 100,
    )
    clusters_df = cluster_near_duplicates(
        docs.union(docs).union(revised_docs).union(same_id_docs)
    )
    singletons = [(doc_id, doc_id, 1) for doc_id in range(1, 300)]
    assert collect_rows(clusters_df, "doc_id", "class_id", "class_size") == [
        (0, 0, 3),
        *singletons,
        (300, 0, 3),
        (301, 0, 3),
    ]


def test_finds_connected_components_in_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (999, leaf) for leaf in range(500, 900)
    ]
    with stored_steps(spark, "test") as steps:
        actual = collect_rows(
            find_connected_components(
                create_literal_df(spark, edges * 2, "doc_id BIGINT, class_id BIGINT"),
                steps,
            )
        )
    assert actual == [(node, 0) for node in range(1, 200)] + [
        (node, 500) for node in [*range(501, 900), 999]
    ]


def test_handles_edge_case_rows(spark):
    long_doc = random_words(1, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_doc,
        long_doc,
        apply_random_edits(long_doc, 500, 1),
        "a",
        "a",
        "a b",
    ]
    docs = documents(
        spark, texts, [*range(len(EDGE_CASE_TEXTS)), 50, 50, 51, None, None, 52]
    )
    deduplicated_df = drop_near_duplicates(
        with_extra_columns(docs, "class_id", "row", "size")
    )
    assert collect_values(deduplicated_df, "doc_id") == [
        None,
        None,
        0,
        *range(4, len(EDGE_CASE_TEXTS)),
        50,
        52,
    ]
    assert_extra_columns_preserved(deduplicated_df, "class_id", "row", "size")


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, data_dir):
    docs = sorted(table(data_dir, "documents"), key=lambda row: row["doc_id"])
    cluster_ids = brute_force_clusters([split_words(doc["text"]) for doc in docs])
    assert collect_rows(jobs.near_duplicates(spark, data_dir)) == [
        (i, cluster_id, i == cluster_id) for i, cluster_id in enumerate(cluster_ids)
    ]
