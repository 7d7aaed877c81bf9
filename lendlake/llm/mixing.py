"""Mix sources to target weights using capped water-filling, then sample full and fractional epochs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    regexp_count,
    sequence,
    shiftright,
    struct,
    try_divide,
    try_subtract,
    when,
    xxhash64,
    zeroifnull,
)

from lendlake.llm.frames import left_join_lookup, stored_steps, unique_column_name
from lendlake.llm.words import WORD_PATTERN
from lendlake.operators.joins import broadcast_if_small
from lendlake.operators.ordered import with_rank
from lendlake.session import checkpoint_df
from lendlake.sources.literals import create_literal_df

MAX_EPOCHS = 3.0

# Each source is range-partitioned by sampling hash into 2 ** _SLICE_BITS slices, so no task sorts an entire source.
_SLICE_BITS = 10

type Weights = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> Weights:
    """Assign weights by source name. Unlisted sources have weight 0 and are excluded from the mix."""

    def assign_weights(sources):
        weights_df = create_literal_df(
            sources.sparkSession, weights.items(), "source STRING, weight DOUBLE"
        )
        return left_join_lookup(sources, weights_df, {"source": col("source")})

    return assign_weights


def round_robin_weights(weight_cycle: Sequence[float]) -> Weights:
    """Assign weights round-robin to the sources, sorted in code point order with nulls last."""

    def assign_weights(sources):
        ranked = with_rank(
            sources.withColumn("all", lit(0)),
            ["all"],
            [asc_nulls_last("source")],
            "rank",
            hot=True,
        )
        weight = lit([float(weight) for weight in weight_cycle])[
            (col("rank") - 1) % len(weight_cycle)
        ]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `source` and `size` in words. Null or empty text has size 0."""
    size = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long")
    return docs.select("doc_id", "source", size.alias("size"))


def plan_mix(
    sizes: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return one row per `source`: `source_size`, `weight`, `target` and sampling parameters for `with_copy_counts`.

    A total of `budget` times the corpus size is allocated by weight. Each target is capped at `max_epochs` times its
    source size; the excess is redistributed by weight, and goes unused only if all sources are capped. A null source
    is treated as a regular source, null or negative weights count as 0, and empty input produces an empty plan.

    Each document is included once per full epoch of its source. For the fractional epoch, documents are ordered by a
    seeded hash and included once more as long as that moves the total closer to the target, so the total ends up
    within half a document of it.
    """
    if budget < 0 or max_epochs < 0:
        raise ValueError("the budget and the maximum epochs cannot be negative")
    source_key = {"source": col("source")}
    with stored_steps(sizes.sparkSession, "mix") as scratch:
        hashed = sizes.groupBy("source", _sampling_hash(lit(seed)).alias("draw")).agg(
            zeroifnull(F.sum("size")).alias("size")
        )
        hashed = scratch.store(
            hashed.withColumn("slice", shiftright("draw", 64 - _SLICE_BITS))
        )
        slices = scratch.store(
            hashed.groupBy("source", "slice").agg(F.sum("size").alias("size"))
        )
        sources = scratch.store(
            weights(slices.groupBy("source").agg(F.sum("size").alias("source_size")))
        )
        sources = _water_fill(sources, budget, max_epochs)
        sources = sources.withColumn(
            "epochs", zeroifnull(floor(try_divide("target", "source_size")))
        )

        # Compute the quota remaining at the start of each slice. Only the slice that exhausts it needs sorting.
        remaining = expr("target - epochs * source_size") - _preceding_size_sum(
            "slice", ["source"]
        )
        slice_quotas = left_join_lookup(slices, sources, source_key).select(
            "source", "slice", "size", remaining.alias("wanted")
        )
        cutoff_slices = slice_quotas.filter("wanted > 0 AND wanted <= size").drop(
            "size"
        )
        candidates = left_join_lookup(
            hashed, cutoff_slices, source_key | {"slice": col("slice")}
        ).filter("wanted IS NOT NULL")
        is_closer_to_target = _preceding_size_sum("draw", ["source", "slice"]) + col(
            "size"
        ) / 2 < col("wanted")
        cutoffs = (
            candidates.withColumn("nearer", is_closer_to_target)
            .groupBy("source")
            .agg(
                coalesce(
                    F.max(when(col("nearer"), col("draw"))),
                    try_subtract(F.min("draw"), lit(1)),
                )
            )
        )
        plan = left_join_lookup(
            sources, cutoffs.toDF("source", "last_draw"), source_key
        )
        return checkpoint_df(plan.withColumn("seed", lit(seed)))


def with_copy_counts(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each row's number of `copies` in the mix, along with its source's `source_size` and `target`.

    Sampling depends only on the seed, `doc_id` and `source`, so it is deterministic regardless of partitioning. Within
    a source, rows with equal or null ids are sampled together. Sources missing from the plan get zero copies.
    """
    params_col = unique_column_name(docs, "terms")
    source_params = plan.select("source", struct("*").alias(params_col))
    joined = left_join_lookup(
        docs, broadcast_if_small(source_params), {"source": col("source")}
    )
    params = col(params_col)
    copies = zeroifnull(params["epochs"]) + when(
        _sampling_hash(params["seed"]) <= params["last_draw"], 1
    ).otherwise(0)
    new_columns = {
        "source_size": params["source_size"],
        "target": params["target"],
        "copies": copies,
    }
    return joined.withColumns(new_columns).drop(params_col)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Build the mixed corpus defined by `plan_mix`, with one row per copy, numbered from 0 in `epoch`."""
    docs_with_counts = with_copy_counts(
        docs, plan_mix(document_sizes(docs), weights, budget, max_epochs, seed)
    )
    return docs_with_counts.filter("copies > 0").withColumn(
        "epoch", explode(sequence(lit(0), col("copies") - 1))
    )


def _water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Compute targets by raising the size per unit of weight until no more sources reach their cap.

    Only aggregates are collected to the driver.
    """
    sources = sources.withColumn(
        "weight", greatest(nanvl("weight", lit(0.0)), lit(0.0))
    )
    capacity = col("source_size") * float(max_epochs)
    level = 0.0
    prev_capped_count = -1
    while True:
        is_capped = capacity <= col("weight") * level
        capped_count, total_size, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(when(~is_capped, col("weight").cast("decimal(38, 18)"))),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return sources.withColumn("target", least(capacity, col("weight") * level))
        level = max(
            level,
            (budget * total_size - max_epochs * capped_size) / float(uncapped_weight),
        )
        prev_capped_count = capped_count


def _sampling_hash(seed: Column) -> Column:
    return xxhash64(seed.cast("long"), col("doc_id").cast("long"))


def _preceding_size_sum(order_col: str, partition_cols: Sequence[str]) -> Column:
    return F.sum("size").over(
        Window.partitionBy(*partition_cols).orderBy(order_col)
    ) - col("size")
