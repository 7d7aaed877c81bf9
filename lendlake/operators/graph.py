"""Connected components and shortest paths over many independent graphs, one per scope (grouping key).

Both operators use joins to iteratively reduce only the graphs that are too large for one task. Once each remaining
graph is known to fit in one task it is solved in memory, so long paths do not cost one shuffle per iteration.
Edges have the scope columns, which are never null, and the string columns `node` and `target`.

Each iteration is materialized as a table. A checkpoint would keep the size estimates of its upstream joins, and those
multiply across iterations until query planning takes longer than execution.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from lendlake.operators import task_rows
from lendlake.operators.joins import (
    broadcast_if_small,
    join_dimension,
    salted_join_dimension,
    union_all,
)
from lendlake.session import checkpoint_df
from lendlake.sources.folder import Folder

# A search still running after this many iterations is following long paths. The remaining graph is then split into
# connected components, most of which fit in one task.
STEPS_BETWEEN_SPLITS = 10


def connected_components(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return every `node` with its `component` (the smallest node ID in it) and the `component_size`.

    Edges are treated as undirected. An edge with a null target only declares its node.
    """
    edges = checkpoint_df(
        edges.select(*scope, "node", coalesce("target", "node").alias("target"))
    )
    if _all_scopes_fit_in_task(edges, scope):
        return _components_in_task(edges, scope)

    small_graphs, edges = _split_graphs_by_size(edges, scope)
    with Folder.scratch(edges.sparkSession, "components") as scratch:
        node_roots, edges = _contract_graph(edges, scope, scratch, seed=0)
        for seed in count(1):
            if _all_scopes_fit_in_task(edges, scope):
                break
            root_mapping, edges = _contract_graph(edges, scope, scratch, seed)
            node_roots = scratch.store(_follow(node_roots, root_mapping, scope))
        final_roots = _components_in_task(edges, scope).withColumnRenamed(
            "component", "root"
        )
        node_roots = scratch.store(_follow(node_roots, final_roots, scope))
        components = node_roots.groupBy(*scope, "root").agg(
            F.min("node").alias("component"), F.count("*").alias("component_size")
        )
        large_graph_components = checkpoint_df(
            join_dimension(node_roots, components, [*scope, "root"]).drop("root")
        )
    return union_all([_components_in_task(small_graphs, scope), large_graph_components])


def hops_to_nearest(
    edges: DataFrame, sources: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return every `node` that can reach a source, with its nearest `source` and the distance in `hops`.

    Ties go to the smallest source. `sources` has the scope columns and `node`.
    """
    # The search state holds both edges (non-null target) and frontier nodes (non-null source).
    frontier = sources.select(*scope, "node", col("node").alias("source")).distinct()
    state = checkpoint_df(
        union_all(
            [
                edges.filter("target IS NOT NULL").select(*scope, "node", "target"),
                frontier,
            ]
        )
    )
    if _all_scopes_fit_in_task(state, scope):
        return _bfs_in_task(state, scope, depth=0)

    small_graphs, state = _split_graphs_by_size(state, scope)
    with Folder.scratch(edges.sparkSession, "hops") as scratch:
        results = [_bfs_in_task(small_graphs, scope, depth=0)]
        for depth in count():
            if depth and depth % STEPS_BETWEEN_SPLITS == 0:
                small_components, state = _split_components_by_size(
                    state, scope, scratch
                )
                results.append(
                    _bfs_in_task(small_components, [*scope, "component"], depth).drop(
                        "component"
                    )
                )
            results.append(
                state.filter("source IS NOT NULL")
                .drop("target")
                .withColumn("hops", lit(depth))
            )
            state = scratch.store(_advance_frontier(state, scope))
            if _all_scopes_fit_in_task(state, scope):
                return checkpoint_df(
                    union_all([_bfs_in_task(state, scope, depth + 1), *results])
                )


def _large_scopes(df: DataFrame, scope: Sequence[str]) -> DataFrame:
    return (
        df.groupBy(*scope)
        .count()
        .filter(col("count") > task_rows(df.sparkSession))
        .drop("count")
    )


def _all_scopes_fit_in_task(df: DataFrame, scope: Sequence[str]) -> bool:
    return _large_scopes(df, scope).isEmpty()


def _split_graphs_by_size(
    df: DataFrame, scope: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into graphs that fit in one task and graphs that do not."""
    large_scopes = broadcast_if_small(checkpoint_df(_large_scopes(df, scope)))
    return join_dimension(df, large_scopes, scope, "left_anti"), join_dimension(
        df, large_scopes, scope, "left_semi"
    )


def _advance_frontier(state: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Advance the frontier one hop, dropping the outgoing edges of visited nodes and graphs with an empty frontier."""
    frontier = state.filter("source IS NOT NULL").drop("target")
    edges = (
        state.filter("target IS NOT NULL")
        .drop("source")
        .join(frontier, [*scope, "node"], "left_anti")
    )
    edges = join_dimension(
        edges,
        broadcast_if_small(frontier.select(*scope).distinct()),
        scope,
        "left_semi",
    )
    reached = salted_join_dimension(
        edges,
        frontier.withColumnRenamed("node", "target"),
        [*scope, "target"],
        "node",
        "inner",
    )
    return union_all(
        [edges, reached.groupBy(*scope, "node").agg(F.min("source").alias("source"))]
    )


def _split_components_by_size(
    state: DataFrame, scope: Sequence[str], scratch: Folder
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into components that fit in one task, labelled with `component`, and components that do not.

    Components without a frontier node are unreachable and are dropped.
    """
    component_keys = [*scope, "component"]
    components = connected_components(state, scope).drop("component_size")
    labelled = scratch.store(join_dimension(state, components, [*scope, "node"]))
    sizes = labelled.groupBy(*component_keys).agg(
        F.count("*").alias("rows"), F.count("source").alias("frontier")
    )
    with_sizes = scratch.store(
        join_dimension(labelled, sizes.filter("frontier > 0"), component_keys, "inner")
    )
    fits_in_task = col("rows") <= task_rows(state.sparkSession)
    return with_sizes.filter(fits_in_task), with_sizes.filter(~fits_in_task).select(
        *state.columns
    )


def _contract_graph(
    edges: DataFrame, scope: Sequence[str], scratch: Folder, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Merge each node into its lowest-hash neighbour (itself included); return the mapping and the remaining edges.

    Reseeding the hash at each iteration removes at least a quarter of the nodes on average, for any graph topology
    (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    undirected = union_all(
        [edges, edges.selectExpr(*scope, "target AS node", "node AS target")]
    )
    ends = [
        struct(xxhash64(lit(seed), end).alias("hash"), col(end).alias("id"))
        for end in ("node", "target")
    ]
    root_mapping = scratch.store(
        undirected.groupBy(*scope, "node").agg(F.min(least(*ends))["id"].alias("root"))
    )
    for end, other_end in ("target", "node"), ("node", "target"):
        edges = salted_join_dimension(
            edges,
            root_mapping.withColumnRenamed("node", end),
            [*scope, end],
            other_end,
            "inner",
        )
        edges = edges.drop(end).withColumnRenamed("root", end)
    contracted_edges = edges.filter("node <> target").selectExpr(
        *scope, "least(node, target) AS node", "greatest(node, target) AS target"
    )
    return root_mapping, scratch.store(contracted_edges.distinct())


def _follow(
    node_roots: DataFrame, root_mapping: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Update each node's root from `root_mapping`, leaving unmapped roots unchanged."""
    new_roots = root_mapping.selectExpr(*scope, "node AS root", "root AS onward")
    return join_dimension(node_roots, new_roots, [*scope, "root"]).selectExpr(
        *scope, "node", "coalesce(onward, root) AS root"
    )


def _components_in_task(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    def union_find(graph: pa.Table) -> dict[str, pa.Array]:
        parent = {}

        def find_root(node: str) -> str:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for edge in zip(graph["node"].to_pylist(), graph["target"].to_pylist()):
            smaller, larger = sorted(map(find_root, edge))
            parent[larger] = smaller
        roots = [find_root(node) for node in parent]
        sizes = Counter(roots)
        return {
            "node": pa.array(list(parent), pa.string()),
            "component": pa.array(roots, pa.string()),
            "component_size": pa.array(
                [sizes[component] for component in roots], pa.int64()
            ),
        }

    return _apply_per_graph(
        edges, scope, union_find, "node STRING, component STRING, component_size BIGINT"
    )


def _bfs_in_task(state: DataFrame, scope: Sequence[str], depth: int) -> DataFrame:
    def breadth_first_search(graph: pa.Table) -> dict[str, pa.Array]:
        frontier, predecessors = {}, defaultdict(list)
        for node, target, source in zip(
            *(graph[name].to_pylist() for name in ("node", "target", "source"))
        ):
            if target is None:
                frontier[node] = source
            else:
                predecessors[target].append(node)
        nearest_source, hops, distance = {}, [], depth
        while frontier:
            nearest_source |= frontier
            hops += [distance] * len(frontier)
            next_frontier = {}
            for target, source in frontier.items():
                for node in predecessors[target]:
                    if node not in nearest_source:
                        next_frontier[node] = min(
                            source, next_frontier.get(node, source)
                        )
            frontier, distance = next_frontier, distance + 1
        return {
            "node": pa.array(list(nearest_source), pa.string()),
            "hops": pa.array(hops, pa.int32()),
            "source": pa.array(list(nearest_source.values()), pa.string()),
        }

    return _apply_per_graph(
        state, scope, breadth_first_search, "node STRING, hops INT, source STRING"
    )


def _apply_per_graph(
    df: DataFrame, scope: Sequence[str], func: Callable, result_schema: str
) -> DataFrame:
    """Apply `func` to each scope's rows. As a closure it is pickled by value, so executors do not need this package."""

    def apply_to_graph(graph):
        result = func(graph)
        row_count = len(result["node"])
        return pa.table(
            {name: pa.repeat(graph[name][0], row_count) for name in scope} | result
        )

    scope_schema = ", ".join(
        f"`{name}` {df.schema[name].dataType.simpleString()}" for name in scope
    )
    return df.groupBy(*scope).applyInArrow(
        apply_to_graph, f"{scope_schema}, {result_schema}"
    )
