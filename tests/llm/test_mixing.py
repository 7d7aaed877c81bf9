from __future__ import annotations

import random
from collections import Counter

import pytest

from lendlake.llm import jobs
from lendlake.llm.mixing import (
    round_robin_weights,
    document_sizes,
    mix_sources,
    named_weights,
    plan_mix,
    with_copy_counts,
)
from lendlake.sources.literals import create_literal_df
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    assert_matches_statement,
    documents,
    random_words,
    with_extra_columns,
    split_words,
)
from tests.support import collect_rows

SIZES_SCHEMA = "doc_id BIGINT, source STRING, size BIGINT"


def get_mix_targets(spark, sizes, weights, **options):
    sizes_df = create_literal_df(
        spark,
        [(doc_id, *pair) for doc_id, pair in enumerate(sizes.items())],
        SIZES_SCHEMA,
    )
    return dict(
        collect_rows(plan_mix(sizes_df, weights, **options), "source", "target")
    )


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # Redistributing the excess from a pushes b over its cap, so the targets for c and d depend on capping both.
    weights = named_weights({"a": 4, "b": 1, "c": 1, "d": 2, "negative": -1})
    targets = get_mix_targets(
        spark,
        {"a": 10, "b": 50, "c": 400, "d": 400, "negative": 70, "unnamed": 60},
        weights,
    )
    assert targets == pytest.approx(
        {"a": 30, "b": 150, "c": 270, "d": 540, "negative": 0, "unnamed": 0}
    )


def test_budget_above_total_capacity_caps_every_source(spark):
    assert get_mix_targets(
        spark, {"a": 10, "b": 0}, round_robin_weights([1]), budget=9, max_epochs=2.5
    ) == {"a": 25, "b": 0}


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    targets = get_mix_targets(
        spark,
        dict.fromkeys([None, "🙂", "\uffff", "a", "B"], 90),
        round_robin_weights([1, 2, 3]),
    )
    assert targets == pytest.approx(
        {"B": 50, "a": 100, "\uffff": 150, "🙂": 50, None: 100}
    )


def test_sampling_is_within_half_a_document_of_target_and_deterministic_per_seed(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, rng.choice([*"aaaaaabbc", None]), rng.randrange(200))
        for doc_id in range(20_000)
    ]
    sizes_df = create_literal_df(spark, rows, SIZES_SCHEMA)
    weights = round_robin_weights([1, 2, 3])

    def collect_sample(df, seed):
        return collect_rows(
            with_copy_counts(df, plan_mix(df, weights, seed=seed)),
            *df.columns,
            "target",
            "copies",
        )

    baseline = collect_sample(sizes_df, 1)
    sampled_words = Counter()
    copy_counts = {}
    for _, source, size, target, count in baseline:
        sampled_words[source, target] += size * count
        copy_counts.setdefault(source, set()).add(count)
    assert all(
        abs(word_count - target) <= 100
        for (_, target), word_count in sampled_words.items()
    )
    assert copy_counts == {"a": {0, 1}, "b": {1, 2}, "c": {3}, None: {1, 2}}
    assert (
        collect_sample(sizes_df.repartition(3), 1)
        == baseline
        != collect_sample(sizes_df, 2)
    )


def test_document_sizes_are_full_text_word_counts(spark):
    texts = [*EDGE_CASE_TEXTS, " ".join(random_words(1, 200_000))]
    expected = [
        (doc_id, len(split_words(text or ""))) for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_rows(document_sizes(documents(spark, texts)), "doc_id", "size")
        == expected
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        *[(None, "a", None, None, None)] * 2,
        (1, "b c d e", "en", "dropped", 7),
        (2, None, "en", "empty", 0),
    ]
    docs = with_extra_columns(
        create_literal_df(spark, rows, DOCUMENTS_SCHEMA),
        "size",
        "terms",
        "copies",
        "epoch",
    )
    mixed_df = mix_sources(docs, named_weights({None: 1, "empty": 1}))
    assert collect_rows(mixed_df, "epoch", "text") == [
        (epoch, "a") for epoch in (0, 0, 1, 1, 2, 2)
    ]
    assert_extra_columns_preserved(mixed_df, "size", "terms")
    assert mix_sources(documents(spark, []), jobs.SOURCE_WEIGHTS).isEmpty()


def test_job_targets_match_reference_sql(spark, data_dir):
    mix_df = jobs.source_mix(spark, data_dir)
    assert_matches_statement(mix_df, "source_targets", data_dir)
    by_source_df = mix_df.groupBy("source", "target").agg(
        {"taken": "sum", "size": "max"}
    )
    assert by_source_df.filter("abs(`sum(taken)` - target) > `max(size)` / 2").isEmpty()
    assert mix_df.filter("taken > 3 * size").isEmpty()


def test_targets_and_copies_match_bisection_and_cumulative_sum_reference(spark):
    rng = random.Random(5)
    weights = {f"s{index}": rng.uniform(0.1, 5) for index in range(12)}
    sources = rng.choices(list(weights), [1.6**index for index in range(12)], k=3000)
    sizes_df = create_literal_df(
        spark,
        [
            (doc_id, source, rng.randrange(1, 90))
            for doc_id, source in enumerate(sources)
        ],
        SIZES_SCHEMA,
    )
    planned_df = with_copy_counts(
        sizes_df, plan_mix(sizes_df, named_weights(weights), seed=9)
    )
    rows = collect_rows(
        planned_df, "source", "xxhash64(9L, doc_id)", "size", "target", "copies"
    )
    totals = {
        source: sum(row[2] for row in rows if row[0] == source)
        for source in set(sources)
    }

    def compute_targets(scale):
        return {
            source: min(3 * total, scale * weights[source])
            for source, total in totals.items()
        }

    low, high = 0.0, 1e9
    for _ in range(100):
        scale = (low + high) / 2
        low, high = (
            (scale, high)
            if sum(compute_targets(scale).values()) < sum(totals.values())
            else (low, scale)
        )
    expected_targets = compute_targets(high)
    cumulative_sizes = Counter()
    for source, _, size, target, copies in rows:
        epochs, remainder = divmod(expected_targets[source], totals[source])
        assert (target, copies) == pytest.approx(
            (
                expected_targets[source],
                epochs + (cumulative_sizes[source] + size / 2 < remainder),
            )
        )
        cumulative_sizes[source] += size
