"""Test operators against brute-force results on skewed data, where one key accounts for a third of the rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from lendlake.operators import TASK_ROWS_SETTING
from lendlake.operators.asof import asof_join
from lendlake.operators.digest import content_digest, sorted_md5_digest
from lendlake.operators.graph import connected_components, hops_to_nearest
from lendlake.operators.joins import (
    join_dimension,
    salted_join_dimension,
    semi_join,
    anti_join,
    deduplicate_by_source_priority,
    apply_corrections,
    with_share_of_total,
)
from lendlake.operators.latest import daily_close, last_poll
from lendlake.operators.ordered import (
    apply_with_skew_isolation,
    has_hot_group,
    with_neighbours,
    with_rank,
    with_increasing_id,
)
from lendlake.operators.versions import filter_changed_versions, get_versions_to_append
from lendlake.sources.folder import Folder
from lendlake.sources.literals import create_literal_df
from tests.support import (
    at,
    configured,
    counted_jobs,
    raw_rows,
    collect_rows,
    collect_values,
)


@pytest.fixture(params=["whole groups", "split groups"])
def either_plan(request):
    if request.param == "split groups":
        request.getfixturevalue("tiny_tasks")


@pytest.fixture(scope="module")
def skewed():
    """Return skewed (key, id, value) rows with many tied and null values, and a null key."""
    choose = random.Random(1).choice
    keys = [None, *"abcdefghijklmnopqrstuvwxyz"]
    return [
        ("hot" if row_id % 3 == 0 else choose(keys), row_id, choose([None, 0, 1, 2]))
        for row_id in range(180)
    ]


def group_sorted_rows(rows, sort_key):
    sorted_rows = sorted(rows, key=lambda row: (row[0] or "", sort_key(row)))
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


def test_daily_close_keeps_entities_missing_from_last_poll(spark):
    polls = [
        ("A", at(1, 10), 1.0),
        ("B", at(1, 10), 2.0),
        ("A", at(1, 11), 3.0),
        ("A", at(1, 11), None),
    ]
    df = raw_rows(
        spark,
        "market_snapshots",
        [
            {"market_id": market_id, "fetched_at": ts, "fee": fee}
            for market_id, ts, fee in polls
        ],
    )
    assert collect_rows(daily_close(df, ["market_id"]), "market_id", "fee") == [
        ("A", None),
        ("B", 2.0),
    ]
    assert collect_rows(last_poll(df), "market_id", "fee") == [("A", None), ("A", 3.0)]


def test_detects_hot_groups(spark, skewed, tiny_tasks):
    df = create_literal_df(spark, skewed, "key STRING, id INT, value INT")
    assert has_hot_group(df, ["key"])
    assert not has_hot_group(df, ["key", "id"])


def test_detects_hot_groups_from_sample(spark):
    df = spark.range(1_500_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 1000) AS skewed", "id % 1000 AS even"
    )
    assert has_hot_group(df, ["skewed"])
    assert not has_hot_group(df, ["even"])


@pytest.mark.parametrize("hot", [False, True])
def test_with_rank_matches_brute_force(spark, skewed, tiny_tasks, hot):
    df = create_literal_df(spark, skewed, "key STRING, id INT, value INT")
    groups = group_sorted_rows(
        skewed, lambda row: (row[2] is None, -(row[2] or 0), row[1])
    )
    expected = sorted(
        (row[1], rank) for group in groups for rank, row in enumerate(group, 1)
    )
    assert (
        collect_rows(
            with_rank(df, ["key"], [desc("value"), "id"], "rank", hot), "id", "rank"
        )
        == expected
    )


def test_hot_group_ranking_is_split_across_tasks(spark, skewed, tiny_tasks):
    df = create_literal_df(spark, skewed, "key STRING, id INT, value INT")
    ranked_df = with_rank(df, ["key"], ["id"], "rank", hot=True).withColumn(
        "task", spark_partition_id()
    )
    assert (
        max(Counter(collect_values(ranked_df.filter("key = 'hot'"), "task")).values())
        < 30
    )


@pytest.mark.parametrize("hot", [False, True])
def test_with_neighbours_adds_lag_and_lead_values(spark, skewed, tiny_tasks, hot):
    df = create_literal_df(spark, skewed, "key STRING, id INT, value INT")
    expected = []
    for group in group_sorted_rows(skewed, lambda row: row[1]):
        values = [None, *[row[2] for row in group], None]
        expected += [
            (row[1], values[index], values[index + 2])
            for index, row in enumerate(group)
        ]
    result_df = with_neighbours(df, ["key"], ["id"], col("value"), hot)
    assert collect_rows(result_df, "id", "previous", "next") == sorted(expected)


def test_increasing_ids_follow_sort_order(spark, tiny_tasks):
    df = spark.range(500).repartition(5)
    ids = [
        new_id
        for _, new_id in collect_rows(
            with_increasing_id(df, ["id"], "new", after=1000).repartition(3),
            "id",
            "new",
        )
    ]
    assert ids == sorted(set(ids)) and ids[0] == 1001


def test_reverted_value_counts_as_change(spark, either_plan):
    values = [None, None, 1, 1, 2, 1, None] * 4
    schema = "key STRING, run_id INT, fetched_at TIMESTAMP, value INT"
    versions_df = create_literal_df(
        spark,
        [("k", run_id, at(1), value) for run_id, value in enumerate(values)],
        schema,
    )
    expected = [
        run_id
        for run_id, value in enumerate(values)
        if run_id == 0 or value != values[run_id - 1]
    ]
    history_df = filter_changed_versions(versions_df, ["key"], ["value"])
    assert collect_values(history_df, "run_id") == expected
    new_versions_df = get_versions_to_append(
        history_df.filter("run_id <= 2"), versions_df, ["key"], ["value"]
    )
    assert collect_values(new_versions_df, "run_id") == expected[2:]


def test_asof_join_matches_latest_state_regardless_of_age(spark, either_plan):
    rng = random.Random(2)

    def random_timestamp():
        return at(1) + timedelta(hours=rng.randrange(24 * 20))

    states = {
        (rng.choice(["hot", "a", None]), random_timestamp()): rng.choice([None, n])
        for n in range(40)
    }
    events = [
        (n, rng.choice(["hot", "hot", "a", "unpolled", None]), random_timestamp())
        for n in range(200)
    ]
    events += [(200 + n, *state_key) for n, state_key in enumerate(states)] + [
        (999, "hot", None)
    ]

    def get_state_asof(key, event_ts):
        poll_times = [
            poll_ts
            for poll_key, poll_ts in states
            if key and event_ts and poll_key == key and poll_ts <= event_ts
        ]
        return (
            (max(poll_times), states[key, max(poll_times)])
            if poll_times
            else (None, None)
        )

    joined_df = asof_join(
        create_literal_df(spark, events, "id INT, key STRING, ts TIMESTAMP"),
        create_literal_df(
            spark,
            [(*key, states[key]) for key in states],
            "key STRING, polled TIMESTAMP, value INT",
        ),
        ["key"],
        "ts",
        ["polled"],
    )
    assert collect_rows(joined_df, "id", "polled", "value") == [
        (n, *get_state_asof(key, event_ts)) for n, key, event_ts in events
    ]


def test_joins_handle_nulls(spark):
    stored_df = create_literal_df(
        spark, [("a", 7), ("b", 7), (None, 7)], "key STRING, value INT"
    )
    incoming_df = create_literal_df(
        spark, [("a", None), (None, 1)], "key STRING, value INT"
    )
    assert collect_values(semi_join(stored_df, incoming_df, ["key"]), "key") == [
        None,
        "a",
    ]
    assert collect_values(anti_join(stored_df, incoming_df, ["key"]), "key") == ["b"]
    assert collect_rows(
        deduplicate_by_source_priority([incoming_df, stored_df], ["key"])
    ) == [(None, 1), ("a", None), ("b", 7)]
    assert collect_rows(
        join_dimension(stored_df, incoming_df, ["key"], "left_anti")
    ) == [(None, 7), ("b", 7)]
    assert collect_rows(apply_corrections(stored_df, incoming_df, ["key"])) == [
        (None, 7),
        ("a", None),
        ("b", 7),
    ]


def test_dimension_join_allows_aqe_to_split_hot_key(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    facts_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(hex(id)) AS fact"
    )
    dimension_df = facts_df.groupBy("key").count()
    with configured(spark, conf):
        joined_rows = collect_rows(
            join_dimension(facts_df, dimension_df, ["key"]),
            "spark_partition_id()",
            "count",
            "fact",
        )
    hot_rows_per_partition = Counter(
        partition_id for partition_id, count, _ in joined_rows if count == 10_000
    )
    assert (
        hot_rows_per_partition.total() == 10_000
        and max(hot_rows_per_partition.values()) < 5_000
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, tiny_tasks):
    facts_df = spark.range(3000).selectExpr(
        "id", "IF(id % 3 = 0, -1, nullif(id, 1)) AS key"
    )
    dimension_df = spark.range(-1, 2000).selectExpr("id AS key", "-id AS value")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_rows = collect_rows(
            salted_join_dimension(facts_df, dimension_df, ["key"], "id"),
            "id",
            "value",
            "spark_partition_id()",
        )
    assert [row[:2] for row in joined_rows] == collect_rows(
        facts_df.join(dimension_df, "key", "left"), "id", "value"
    )
    assert (
        max(Counter(partition_id for *_, partition_id in joined_rows).values())
        < 3000 / 5
    )


def test_only_hot_groups_use_split_plan(spark, skewed, tiny_tasks):
    df = create_literal_df(spark, skewed, "key STRING, id INT, value INT")
    result_df = apply_with_skew_isolation(
        df, ["key"], lambda subset_df, hot: subset_df.withColumn("split", lit(hot))
    )
    assert collect_rows(result_df, "id", "split") == [
        (row_id, key == "hot") for key, row_id, _ in skewed
    ]


def test_sorted_digest_keeps_null_group(spark, either_plan):
    df = spark.range(200).selectExpr(
        "nullif(id DIV 50, 0) AS day", "CAST(id % 50 AS STRING) AS text"
    )
    digests = collect_rows(sorted_md5_digest(df, "day", col("text")))
    assert digests == [(day, 50, digests[-1][2]) for day in (None, 1, 2, 3)]


def test_share_of_zero_total_is_null(spark):
    df = create_literal_df(
        spark, [(1, 1.0), (1, 3.0), (1, None), (2, 0.0)], "day INT, usd DOUBLE"
    )
    shares_df = with_share_of_total(df, ["day"], "usd", "share")
    assert collect_rows(shares_df, "day", "share") == [
        (1, None),
        (1, 0.25),
        (1, 0.75),
        (2, None),
    ]


def test_digest_detects_content_changes(spark):
    first = ("x", None, ["a", None], '{"a": 1, "b": [2]}')
    second = ("y", "", [], None)
    equivalent_cases = {
        "original": [first, second],
        "reordered": [second, (*first[:3], '{ "b":[2],"a":1 }')],
    }
    changed_cases = {
        "lost": [first],
        "doubled": [first, first, second],
        "one for another": [first, first],
        "null moved": [(None, "x", *first[2:]), second],
        "null as empty text": [("x", "", *first[2:]), second],
        "list reordered": [(*first[:2], [None, "a"], first[3]), second],
        "json value": [(*first[:3], '{"a": 1, "b": [3]}'), second],
        "text after json": [(*first[:3], first[3] + " x"), second],
        "values swapped": [("y", *first[1:]), ("x", *second[1:])],
    }
    rows = [
        (name, *row)
        for name, case_rows in (equivalent_cases | changed_cases).items()
        for row in case_rows
    ]
    df = create_literal_df(
        spark,
        rows,
        "copy STRING, a STRING, b STRING, list ARRAY<STRING>, payload STRING",
    )
    checksums = dict(
        collect_rows(content_digest(df, ["copy"], ["payload"]), "copy", "checksum")
    )
    assert {
        name
        for name, checksum in checksums.items()
        if checksum == checksums["original"]
    } == set(equivalent_cases)


def test_sorted_digest_can_be_reproduced_without_spark(spark, either_plan):
    def md5(texts):
        return hashlib.md5("".join(texts).encode()).hexdigest()

    texts_by_day = {1: [f"é{number % 2900}" for number in range(3000)], 2: [""]}
    expected = []
    for day, day_texts in texts_by_day.items():
        buckets = groupby(sorted(map(md5, day_texts)), key=lambda digest: digest[:2])
        expected.append(
            (day, len(day_texts), md5(md5(bucket) for _, bucket in buckets))
        )
    df = create_literal_df(
        spark,
        [(day, text) for day in texts_by_day for text in texts_by_day[day]],
        "day INT, text STRING",
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        assert collect_rows(sorted_md5_digest(df, "day", col("text"))) == expected


@pytest.fixture(scope="module")
def edges():
    """Return two graphs sharing node names: a hub with a chain and a cycle, and random edges with loops and duplicates."""
    rng = random.Random(3)
    hub_graph = [(f"n{n:02}", "hub") for n in range(20)] + [
        (f"l{n + 1:02}", f"l{n:02}") for n in range(9)
    ]
    hub_graph += [
        ("l00", "n07"),
        ("x", "y"),
        ("y", "x"),
        ("alone", None),
        ("é", "z"),
        ("z", "hub"),
    ]
    random_graph = [
        (f"n{rng.randrange(30):02}", f"n{rng.randrange(30):02}") for _ in range(28)
    ]
    return [(1, *edge) for edge in hub_graph] + [
        (2, *edge) for edge in random_graph * 2
    ]


def test_connected_components_matches_brute_force(spark, edges, either_plan):
    component_by_node = {
        (graph, endpoint): {endpoint}
        for graph, *endpoints in edges
        for endpoint in endpoints
        if endpoint
    }
    for graph, node, target in edges:
        merged = (
            component_by_node[graph, node] | component_by_node[graph, target or node]
        )
        component_by_node |= {(graph, member): merged for member in merged}
    components_df = connected_components(
        create_literal_df(spark, edges, "graph INT, node STRING, target STRING"),
        ["graph"],
    )
    expected = sorted(
        (*node, min(members), len(members))
        for node, members in component_by_node.items()
    )
    assert (
        collect_rows(components_df, "graph", "node", "component", "component_size")
        == expected
    )


def test_hops_to_nearest_matches_brute_force(spark, edges, either_plan):
    sources = [
        (1, "hub"),
        (1, "n07"),
        (1, "unlisted"),
        (2, "n03"),
        (2, "n08"),
        (2, "n08"),
        (2, "n19"),
    ]
    nearest = {source: (0, source[1]) for source in sources}
    for graph, node, target in edges * len(edges):
        if target_route := nearest.get((graph, target)):
            route = target_route[0] + 1, target_route[1]
            nearest[graph, node] = min(route, nearest.get((graph, node), route))
    hops_df = hops_to_nearest(
        create_literal_df(spark, edges, "graph INT, node STRING, target STRING"),
        create_literal_df(spark, sources, "graph INT, node STRING"),
        ["graph"],
    )
    assert collect_rows(hops_df, "graph", "node", "hops", "source") == sorted(
        node + route for node, route in nearest.items()
    )


def test_only_large_graphs_use_distributed_iterations(spark, tiny_tasks, monkeypatch):
    spokes = [f"n{number:02}" for number in range(30)]
    rows = [(1, spoke, "a") for spoke in spokes] + [
        (2, "c", "b"),
        (2, "b", "a"),
        (2, "z", None),
    ]
    edges_df = create_literal_df(spark, rows, "graph INT, node STRING, target STRING")
    sources_df = create_literal_df(
        spark, [(1, "a"), (2, "a")], "graph INT, node STRING"
    )
    stored_graph_ids = set()
    original_store = Folder.store

    def store_spy(folder, df):
        stored_df = original_store(folder, df)
        stored_graph_ids.update(collect_values(stored_df, "graph"))
        return stored_df

    monkeypatch.setattr(Folder, "store", store_spy)
    components = collect_rows(
        connected_components(edges_df, ["graph"]),
        "graph",
        "node",
        "component",
        "component_size",
    )
    hops = collect_rows(
        hops_to_nearest(edges_df, sources_df, ["graph"]), "graph", "node", "hops"
    )
    assert components[:31] == [(1, node, "a", 31) for node in ["a", *spokes]]
    assert components[31:] == [*((2, node, "a", 3) for node in "abc"), (2, "z", "z", 1)]
    assert hops == [
        (1, "a", 0),
        *((1, spoke, 1) for spoke in spokes),
        (2, "a", 0),
        (2, "b", 1),
        (2, "c", 2),
    ]
    assert stored_graph_ids == {1}


def test_long_chains_in_large_graph_avoid_shuffle_per_hop(spark):
    chain_edges = [
        (1, f"{chain}{step + 1}", f"{chain}{step}")
        for chain in "abcd"
        for step in range(400)
    ]
    edges_df = create_literal_df(
        spark, chain_edges, "graph INT, node STRING, target STRING"
    )
    sources_df = create_literal_df(
        spark, [(1, "a0"), (1, "b0")], "graph INT, node STRING"
    )
    with configured(spark, {TASK_ROWS_SETTING: "500"}), counted_jobs(spark) as jobs:
        actual = collect_rows(
            hops_to_nearest(edges_df, sources_df, ["graph"]), "node", "hops", "source"
        )
    assert actual == sorted(
        (f"{chain}{step}", step, f"{chain}0") for chain in "ab" for step in range(401)
    )
    assert 0 < len(jobs) < 400


def test_search_with_many_distributed_iterations_completes(spark):
    chain_df = spark.range(32).selectExpr(
        "1 AS graph", "'n' || (id + 1) AS node", "'n' || id AS target"
    )
    with configured(spark, {TASK_ROWS_SETTING: "3"}):
        hops_df = hops_to_nearest(
            chain_df,
            create_literal_df(spark, [(1, "n0")], "graph INT, node STRING"),
            ["graph"],
        )
    assert collect_values(hops_df, "hops") == list(range(33))
