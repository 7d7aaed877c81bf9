"""Find the connected components of a document graph using only DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, when

from lendlake.llm.frames import left_join_lookup
from lendlake.sources.folder import Folder


def find_connected_components(edges: DataFrame, checkpoints: Folder) -> DataFrame:
    """Label each non-root `doc_id` with its component's root, the smallest id, as `class_id`.

    `edges` has the same two columns, with the larger id in `doc_id`. Large-star and small-star operations alternate
    until every component is a star (Kiveris et al., "Connected components in MapReduce and beyond", 2014). To limit
    skew, a high-degree node's edges are only grouped in a min with map-side combine and in a join that Spark can split.
    """
    while True:
        # Large star: if an edge's target has smaller neighbours, redirect the edge to the smallest one.
        with_target_min = left_join_lookup(
            edges, _get_min_neighbours(edges), {"doc_id": col("class_id")}
        )
        grouped_edges = with_target_min.groupBy(
            "doc_id", coalesce("smallest", "class_id").alias("class_id")
        )
        edges = checkpoints.store(grouped_edges.agg(count("smallest").alias("moved")))
        if (
            edges.groupBy("doc_id")
            .agg(expr("count(*) > 1 OR sum(moved) > 0 AS open"))
            .filter("open")
            .isEmpty()
        ):
            return edges.drop("moved")

        # Small star: connect each node and its smaller neighbours to the smallest of them.
        with_source_min = left_join_lookup(
            edges, _get_min_neighbours(edges), {"doc_id": col("doc_id")}
        )
        larger_id = when(col("class_id") == col("smallest"), col("doc_id")).otherwise(
            col("class_id")
        )
        edges = with_source_min.select(
            larger_id.alias("doc_id"), col("smallest").alias("class_id")
        )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("doc_id").agg(F.min("class_id").alias("smallest"))
