"""All conversations defined here are synthetic, including the texts that imitate chat template control strings."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, sha2

from lendlake.llm import jobs
from lendlake.llm.chat_template import (
    CONTROL_STRINGS,
    escape,
    format_turns,
    parse_turns,
    extract_loss_text,
    unescape,
)
from lendlake.llm.reply_trees import format_best_paths
from lendlake.operators import TASK_ROWS_SETTING
from lendlake.sources.folder import Folder
from lendlake.sources.literals import create_literal_df
from tests.llm.corpus import (
    CROSS_JOIN_IN_PLAN,
    EDGE_CASE_TEXTS,
    PYTHON_IN_PLAN,
    collect_by_id,
    get_physical_plan,
    sha256,
    with_extra_columns,
)
from tests.support import configured, collect_rows

MESSAGES_SCHEMA = "tree_id BIGINT, message_id BIGINT, parent_id BIGINT, role STRING, text STRING, score DOUBLE"
TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def generate_adversarial_texts(count: int) -> list[str]:
    rng = random.Random(1)
    fragments = [
        *CONTROL_STRINGS,
        *(control[1:] for control in CONTROL_STRINGS),
        *"<[\\\\\\\n$🙂",
        "[\\",
        "<\\",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(count)]


def collect_selected_paths(spark, rows, paths_per_tree=1):
    """Return the tree ID, rank and message texts of each selected path."""
    messages_df = with_extra_columns(
        create_literal_df(spark, rows, MESSAGES_SCHEMA),
        "node",
        "up",
        "rank",
        "position",
    )
    paths_df = format_best_paths(messages_df, paths_per_tree)
    return collect_rows(
        paths_df.select("tree_id", "rank", parse_turns(col("formatted")).text)
    )


def test_escaping_leaves_no_control_strings_and_is_reversible(spark):
    df = create_literal_df(
        spark, [[text] for text in generate_adversarial_texts(3000)], "text STRING"
    )
    for text, escaped, restored in df.select(
        "text", escape(df.text), unescape(escape(df.text))
    ).collect():
        assert restored == text and not any(
            control in escaped for control in CONTROL_STRINGS
        )


def test_format_turns_applies_template_and_computes_loss_spans(spark):
    rows = [
        (1, 3, "assistant", "🙂</s>"),
        (1, 1, "system", "a[0]<b>"),
        (1, 2, "user", None),
        (1, 4, "tool", "t"),
    ]
    [row] = format_turns(
        create_literal_df(spark, rows, TURNS_SCHEMA).withColumnRenamed(
            "turn", "position"
        ),
        ["conv_id"],
    ).collect()
    assert (
        row.formatted
        == r"<s>[SYS]a[0]<b>[/SYS][INST][/INST][ANS]🙂<\/s></s>[ROLE]tool[SAYS]t[/ROLE]"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == [r"🙂<\/s>"]


def test_arbitrary_roles_and_texts_round_trip(spark):
    texts = [
        *generate_adversarial_texts(600),
        *EDGE_CASE_TEXTS[1:],
        *["\ufeffmarked", "\ufffe"] * 10,
        "long\n" * 200_000,
    ]
    rng = random.Random(2)
    roles = ["user", "assistant", "assistant", "system", "", "[SAYS]\\"]
    rows = [(i % 40, i, rng.choice(roles), text) for i, text in enumerate(texts)]
    formatted_df = format_turns(
        create_literal_df(spark, rows, TURNS_SCHEMA).withColumnRenamed(
            "turn", "position"
        ),
        ["conv_id"],
    )
    parsed_df = formatted_df.select(
        "conv_id",
        parse_turns(col("formatted")),
        extract_loss_text("formatted", "loss_spans"),
    )
    for conv_id, turns, loss_text in parsed_df.collect():
        expected = [
            (role, text)
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        assert turns == expected and loss_text == "".join(
            text for role, text in expected if role == "assistant"
        )


def test_extracts_loss_text_from_very_long_conversation(spark):
    turns_df = spark.range(100_000).selectExpr(
        "0 AS conv_id",
        "id AS position",
        "IF(id % 2 = 1, 'assistant', 'user') AS role",
        "'é🙂 ' || id AS text",
    )
    loss_digest_df = format_turns(turns_df, ["conv_id"]).select(
        sha2(extract_loss_text("formatted", "loss_spans"), 256)
    )
    assert collect_rows(loss_digest_df) == [
        (sha256("".join(f"é🙂 {turn}" for turn in range(1, 100_000, 2))),)
    ]


@pytest.mark.parametrize("task_rows", ["250000", "55"])
def test_best_paths_match_brute_force_for_small_and_large_trees(spark, task_rows):
    rng, rows, expected = random.Random(1), [], []
    for tree_id in range(12):
        nodes = range(60 if tree_id % 2 else 50)
        parents = {
            node: rng.randrange(max(0, node - 4), node) if node > 1 else None
            for node in nodes
        }
        scores = {node: rng.randrange(3) for node in parents}
        rows += [
            (tree_id, node, parent, "user", str(node), scores[node])
            for node, parent in parents.items()
        ]
        paths = [[leaf] for leaf in parents.keys() - parents.values()]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda path: (
                -sum(map(scores.get, path)) / len(path),
                -len(path),
                path[-1],
            )
        )
        expected += [
            (tree_id, rank, list(map(str, path)))
            for rank, path in enumerate(paths[:5], 1)
        ]
    with configured(spark, {TASK_ROWS_SETTING: task_rows}):
        assert collect_selected_paths(spark, rows, 5) == expected


def test_numbering_and_formatting_flat_conversations_shuffles_text_once(
    spark, data_dir
):
    result_df = jobs.conversation_round_trips(
        spark.read.parquet(f"{data_dir}/conversations.parquet")
    )
    # One exchange shuffles the message texts; the other shuffles the selected paths.
    assert get_physical_plan(result_df).count("Exchange") == 2


def test_handles_orphans_cycles_duplicates_ties_and_nulls(spark):
    rows = [(1, node, node - 1, "user", f"orphan {node}", None) for node in range(1, 5)]
    rows += [
        (2, 1, 2, "user", "cycle", 9),
        (2, 2, 1, "user", "cycle", 9),
        (2, 3, 2, "user", "below", 9),
    ]
    rows += [(2, 4, 4, "user", "loop", 9), (2, 5, None, "user", "root", float("nan"))]
    rows += [(None, 1, None, None, None, 0)] * 2 + [
        (None, 3, 1, "user", "tied", 1),
        (None, 2, 1, "user", "first", 1),
    ]
    rows += [
        (None, 2, 1, "user", "a worse version", 0),
        (3, None, None, "user", "no id", 0),
    ]
    assert collect_selected_paths(spark, rows) == [
        (None, 1, ["", "first"]),
        (1, 1, [f"orphan {node}" for node in range(1, 5)]),
        (2, 1, ["root"]),
        (3, 1, ["no id"]),
    ]
    assert collect_selected_paths(spark, []) == []


def test_flat_conversations_preserve_all_rows_without_python_udfs(
    spark, tiny_tasks, monkeypatch
):
    long_conversation = [
        ("assistant" if turn % 2 else "user", f"turn {turn}") for turn in range(300)
    ]
    rows = [(1, 10 * turn, *message) for turn, message in enumerate(long_conversation)][
        ::-1
    ]
    rows += [
        (2, None, "user", "last"),
        (2, 0, None, None),
        *[(2, 1, "assistant", "é")] * 2,
    ]
    edge_case_conversation = [
        ("", ""),
        ("assistant", "é"),
        ("assistant", "é"),
        ("user", "last"),
    ]
    plans, original_store = [], Folder.store
    monkeypatch.setattr(
        Folder,
        "store",
        lambda folder, df: plans.append(get_physical_plan(df))
        or original_store(folder, df),
    )
    result_df = jobs.conversation_round_trips(
        create_literal_df(spark, rows, TURNS_SCHEMA)
    )
    actual = collect_by_id(result_df, "conv_id")
    for conv_id, turns in {1: long_conversation, 2: edge_case_conversation}.items():
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digest = sha256("".join(f"{role}\n{text}\n" for role, text in turns))
        assert tuple(actual[conv_id].values())[:5] == (
            conv_id,
            len(turns),
            digest,
            len(loss_text),
            sha256(loss_text),
        )
    assert not any(
        PYTHON_IN_PLAN.search(plan) or CROSS_JOIN_IN_PLAN.search(plan)
        for plan in [*plans, get_physical_plan(result_df)]
    )
