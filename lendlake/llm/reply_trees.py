"""Convert reply trees into training conversations using only built-in Spark functions.

A message has `tree_id`, `message_id`, `parent_id`, `role`, `text` and `score`. Ancestors are resolved by pointer
jumping, so a depth of n takes log n self-joins, which carry no arrays or texts. All joins are keyed by message, so they
tolerate skew where one tree holds most of the table. Texts are shuffled once, to the task that formats their tree; for
a very large tree, only the texts on its selected paths are sent to that task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    first,
    lit,
    nanvl,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from lendlake.llm.chat_template import format_turns
from lendlake.llm.frames import stored_steps
from lendlake.operators.joins import union_all
from lendlake.operators.latest import first_per_key, top_per_key
from lendlake.operators.ordered import has_hot_group, hot_group_condition, with_rank
from lendlake.session import checkpoint_df
from lendlake.sources.folder import Folder

_PATH_COLUMNS = ["tree_id", "leaf_id", "rank", "score", "n_turns"]


def format_best_paths(messages: DataFrame, paths_per_tree: int = 1) -> DataFrame:
    """Select the best root-to-leaf paths per `tree_id` and format each as a conversation in the chat template.

    `rank` orders paths by highest `score` (the mean of their messages' scores), then highest `n_turns`, then lowest
    `leaf_id`. `formatted` and `loss_spans` come from `chat_template.format_turns`.

    A message whose parent is null or missing is a root. Null and NaN scores count as 0, and null ids are treated as
    ordinary values. Duplicate ids within a tree are deduplicated by highest score, with ties broken by the remaining
    message fields. Messages on or below a cycle have no root and are excluded. Other columns are ignored, and empty
    input produces empty output.
    """
    # Use nullable fields to match the schema read back from storage. A mismatch would cost the join an extra shuffle.
    node_type = StructType().add("tree_id", messages.schema["tree_id"].dataType)
    node_type = node_type.add("id", messages.schema["message_id"].dataType)
    keyed = messages.select(
        "tree_id",
        struct("tree_id", "message_id").cast(node_type).alias("node"),
        when(
            col("parent_id").isNotNull(), struct("tree_id", "parent_id").cast(node_type)
        ).alias("up"),
        zeroifnull(nanvl(col("score").cast("double"), lit(0.0))).alias("total"),
        "role",
        "text",
    )
    score_order = [desc("total"), "up"]
    with stored_steps(messages.sparkSession, "reply-trees") as scratch:
        nodes = scratch.store(
            first_per_key(keyed.select("node", "up", "total"), ["node"], score_order)
        )
        root_paths, jumps = _build_ancestor_jumps(
            nodes.withColumn("n_turns", lit(1).cast("long")), scratch
        )

        # Avoid an anti join: Spark would push it down into the union of levels and re-sort all parents for each level.
        parents = nodes.selectExpr("up AS node", "true AS has_reply").distinct()
        leaves = root_paths.join(parents, "node", "left").filter("has_reply IS NULL")
        scored = leaves.selectExpr(
            "node.tree_id",
            "node.id AS leaf_id",
            "total / n_turns AS score",
            "n_turns",
            "node",
        )
        best_paths = top_per_key(
            scored,
            ["tree_id"],
            [desc("score"), desc("n_turns"), "leaf_id"],
            paths_per_tree,
        )
        path_nodes = checkpoint_df(_expand_paths(best_paths, jumps, scratch))
        in_large_tree = hot_group_condition(nodes, ["node.tree_id"])

    dedup_order = [*score_order, "role", "text"]
    if in_large_tree is not None:
        path_messages = first_per_key(
            keyed.filter(in_large_tree), ["node"], dedup_order
        ).join(path_nodes, "node", "left_semi")
        keyed = keyed.filter(~in_large_tree).unionByName(path_messages)
    # A join would shuffle by message. Instead, partition by tree, union, and sort each message's best version ahead of
    # the path rows that reference it.
    combined = union_all(df.repartition("tree_id") for df in (keyed, path_nodes))
    message_window = Window.partitionBy("tree_id", "node").orderBy(
        asc_nulls_first("rank"), *dedup_order
    )
    turns = combined.withColumns(
        {name: first(name).over(message_window) for name in ("role", "text")}
    )
    return format_turns(
        turns.filter("rank IS NOT NULL"),
        ["tree_id", "rank"],
        ["leaf_id", "score", "n_turns"],
    )


def to_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert flat conversations (`conv_id`, `turn`, `role`, `text`) to messages, each replying to the previous row.

    Every row becomes a message, including duplicates. Null turns sort last, and ties are broken by role and text.
    """
    turns = turns.select(
        "conv_id",
        "turn",
        *[coalesce(name, lit("")).alias(name) for name in ("role", "text")],
    )
    order = [asc_nulls_last("turn"), "role", "text"]
    ranked = with_rank(
        turns, ["conv_id"], order, "message_id", hot=has_hot_group(turns, ["conv_id"])
    )
    return ranked.selectExpr(
        "conv_id AS tree_id",
        "message_id",
        "nullif(message_id - 1, 0) AS parent_id",
        "role",
        "text",
        "0D AS score",
    )


def _build_ancestor_jumps(
    paths: DataFrame, scratch: Folder
) -> tuple[DataFrame, list[DataFrame]]:
    """Return `n_turns` and `total` for each message's path to its root, and a table of 2^k-th ancestors for each k."""
    resolved, jumps, previous_count = [], [], None
    while True:
        resolved.append(paths.filter("up IS NULL"))
        unresolved = paths.filter("up IS NOT NULL")
        # Each iteration resolves at least one path while any can still reach a root, so no progress implies a cycle.
        if (unresolved_count := unresolved.count()) in (0, previous_count):
            return union_all(resolved), jumps
        jumps.append(unresolved.select("node", "up"))
        ancestors = union_all([unresolved, *resolved]).select(
            col("node").alias("up"), struct("*").alias("above")
        )
        extended = unresolved.join(ancestors, "up", "left").selectExpr(
            "node",
            "above.up",
            "n_turns + zeroifnull(above.n_turns) AS n_turns",
            "total + zeroifnull(above.total) AS total",
        )
        paths = scratch.store(extended)
        previous_count = unresolved_count


def _expand_paths(
    leaves: DataFrame, jumps: list[DataFrame], scratch: Folder
) -> DataFrame:
    """Return every `node` on the path to each leaf, with its `position`.

    Jumps are applied longest first, halving the gaps each time. Each level joins only the messages deep enough for its
    jump, and materializes only the ancestors that it adds.
    """
    path_nodes = scratch.store(
        leaves.select(*_PATH_COLUMNS, "node", col("n_turns").alias("position"))
    )
    for level, jump_table in reversed(list(enumerate(jumps))):
        descendants = path_nodes.filter(col("position") > 2**level).join(
            jump_table, "node"
        )
        ancestors = descendants.select(
            *_PATH_COLUMNS,
            col("up").alias("node"),
            (col("position") - 2**level).alias("position"),
        )
        path_nodes = path_nodes.union(scratch.store(ancestors))
    return path_nodes
