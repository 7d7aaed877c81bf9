"""Near-duplicate clustering with LSH over DartMinHash signatures. Every edge is verified against the texts.

Similarity is the weighted Jaccard index of two texts' word shingles, weighted by occurrence count.

1. Compute a signature for each text. Texts with identical shingles are deduplicated, so copies add no further cost.
2. Group texts that match in a band into a bucket, and split each bucket into tiles of bounded size. A task finds all
   edges in a tile and returns only enough to preserve connectivity. Most buckets fit in one tile and end here.
3. Hot (multi-tile) buckets may still be missing edges between clusters. A text that overlaps too little with all other
   clusters combined cannot have such an edge, which prunes the buckets caused by boilerplate. The remaining texts
   outside a bucket's largest cluster are compared with the entire bucket, tile by tile.

Buckets are therefore never capped or sampled, and candidate pairs are never materialized. The cost of step 3 is
proportional to the bucket size times the number of texts that could reach the threshold but have no edge yet.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from lendlake.llm.blocks import map_blocks
from lendlake.llm.classes import find_connected_components
from lendlake.llm.darts import compute_dart_signatures
from lendlake.llm.frames import left_join_lookup, identified_texts, stored_steps
from lendlake.llm.shingles import shingle_bags, shingle_occurrences, similarities
from lendlake.llm.words import Words, to_list_array, window_hashes
from lendlake.operators.joins import join_dimension
from lendlake.session import checkpoint_df
from lendlake.sources.folder import Folder

# Short texts need as many darts as long ones, so each block's signatures are computed in batches of this many texts.
_TEXTS_PER_BATCH = 128
# Maximum number of hot buckets processed per text in step 2, largest first. Step 3 covers all of them.
_INITIAL_HOT_BUCKETS = 3
# Rows with the same id can have different texts, so the key includes `version`, a hash of the text.
_TEXT_KEY = ["doc_id", "version"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two texts with similarity s share no bucket with probability (1 - s ** band_size) ** bands. With the defaults, that
    is three in a million at 0.8 and far lower above it. Tile size, in texts or shingles, never affects the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5
    tile_texts: int = 256
    tile_shingles: int = 500_000


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per `doc_id` with its `class_id` (the smallest id in its connected component) and `class_size`.

    Words are compared without normalization. A text shorter than one shingle matches only texts with the same words,
    so all null, empty and blank texts form one cluster. Rows with the same id count as one document. Rows with a null
    id are dropped, other columns are ignored, and empty input produces empty output.
    """
    texts = identified_texts(docs).withColumn("version", xxhash64("text"))
    with stored_steps(docs.sparkSession, "near-duplicates") as scratch:
        signatures = scratch.store(_compute_signatures(texts, config))
        canonical_ids = signatures.groupBy("digest").agg(
            F.min("doc_id").alias("class_id")
        )
        duplicates = left_join_lookup(
            signatures.select("doc_id", "digest"), canonical_ids, _join_key("digest")
        )
        duplicates = scratch.store(duplicates.filter("doc_id > class_id"))
        distinct_signatures = signatures.dropDuplicates(["doc_id", "digest"])
        canonical_signatures = distinct_signatures.join(
            _without_broadcast(duplicates), ["doc_id", "digest"], "left_anti"
        )
        members = scratch.store(_bucket_members(canonical_signatures, config))
        candidates = scratch.store(
            texts.dropDuplicates(_TEXT_KEY).join(
                _without_broadcast(members), _TEXT_KEY, "left_semi"
            )
        )

        clusters = find_connected_components(
            scratch.store(
                _link_within_tiles(_initial_tiles(members), candidates, config)
            ),
            scratch,
        )
        edges = clusters.union(duplicates.select("doc_id", "class_id"))
        if not (hot_members := members.filter("tiles > 1")).isEmpty():
            tiles = _cross_cluster_tiles(
                hot_members, candidates, clusters, config, scratch
            )
            edges = edges.union(
                scratch.store(_link_within_tiles(tiles, candidates, config))
            )

        clustered = _with_class_id(
            signatures.select("doc_id").distinct(),
            find_connected_components(edges, scratch),
        )
        cluster_sizes = clustered.groupBy("class_id").agg(
            count("*").alias("class_size")
        )
        return checkpoint_df(
            left_join_lookup(clustered, cluster_sizes, _join_key("class_id"))
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster, the one with the smallest id, with all columns. Rows with a null id are all kept."""
    canonical_ids = (
        cluster_near_duplicates(docs, config)
        .filter("doc_id = class_id")
        .select("doc_id")
    )
    deduplicated = (
        docs.join(canonical_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(min_by(struct("*"), struct("text")))
    )
    return docs.filter("doc_id IS NULL").unionByName(
        deduplicated.toDF("doc_id", "row").select("row.*")
    )


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each text's `size` in shingles, a `digest` of its shingle bag, and its LSH bucket for each band."""
    width = config.shingle_words
    bands = config.bands
    band_size = config.band_size

    def process_batch(batch):
        text_indices, shingles, counts = shingle_bags(Words(batch["text"]), width)
        offsets = np.searchsorted(text_indices, np.arange(len(batch) + 1))
        bags = np.split(
            np.column_stack([shingles, counts.view(np.uint64)]), offsets[1:-1]
        )
        signatures = compute_dart_signatures(
            text_indices, shingles, counts, len(batch), bands * band_size
        )
        buckets = window_hashes(signatures.ravel(), band_size)[::band_size].astype(
            np.int64
        )
        digests = [xxhash.xxh3_128_digest(bag.tobytes()) for bag in bags]
        sizes = np.add.reduceat(counts, offsets[:-1])
        return (
            batch["doc_id"],
            batch["version"],
            sizes,
            digests,
            to_list_array(bands * np.arange(len(batch) + 1), buckets),
        )

    def process_blocks(blocks):
        for block in blocks:
            yield from (
                process_batch(block.slice(start, _TEXTS_PER_BATCH))
                for start in range(0, len(block), _TEXTS_PER_BATCH)
            )

    return map_blocks(
        texts,
        process_blocks,
        "doc_id BIGINT, version BIGINT, size BIGINT, digest BINARY, buckets ARRAY<BIGINT>",
    )


def _bucket_members(signatures: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the members and number of `tiles` of each non-singleton bucket, merging buckets with identical members.

    Input texts must be unique: the bucket id is an XOR of member hashes, so duplicates would cancel out.
    """
    entries = signatures.select(*_TEXT_KEY, "size", explode("buckets").alias("band"))
    buckets = entries.groupBy("band").agg(
        count("*").alias("texts"),
        bit_xor(xxhash64(*_TEXT_KEY)).alias("bucket"),
        _blocks(count("*"), F.sum("size"), config).alias("tiles"),
    )
    return (
        join_dimension(entries, buckets.filter("texts > 1"), ["band"], "inner")
        .drop("band", "texts")
        .distinct()
    )


def _initial_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles for all single-tile buckets, and just enough of the hot buckets to form their large clusters."""
    bucket_rank = row_number().over(
        Window.partitionBy(*_TEXT_KEY).orderBy(desc("tiles"), "bucket")
    )
    selected = members.withColumn(
        "sent", (col("tiles") == 1) | (bucket_rank <= _INITIAL_HOT_BUCKETS)
    ).filter("sent")
    return selected.withColumn("tile", _assign_block(col("tiles")))


def _link_within_tiles(
    tiles: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Link each document to the smallest id in its connected component within each tile."""
    width = config.shingle_words
    threshold = config.threshold

    def find_tile_edges(tile):
        tile = tile.sort_by("doc_id").combine_chunks()
        adjacency = similarities(Words(tile["text"].chunk(0)), width) >= threshold
        roots, next_roots = None, np.arange(len(tile))
        while not np.array_equal(roots, next_roots):
            roots = next_roots
            next_roots = roots[np.where(adjacency, roots, len(tile)).min(axis=1)]
        ids = tile["doc_id"].to_numpy()
        is_non_root = ids[roots] < ids
        return pa.table(
            {"doc_id": ids[is_non_root], "class_id": ids[roots[is_non_root]]}
        )

    tiled_texts = tiles.select("bucket", "tile", *_TEXT_KEY).join(
        _without_broadcast(texts), _TEXT_KEY
    )
    return (
        tiled_texts.groupBy("bucket", "tile")
        .applyInArrow(find_tile_edges, "doc_id BIGINT, class_id BIGINT")
        .distinct()
    )


def _cross_cluster_tiles(
    members: DataFrame,
    texts: DataFrame,
    clusters: DataFrame,
    config: SimilarityConfig,
    scratch: Folder,
) -> DataFrame:
    """Build tiles that cover every pair of bucket members that are in different clusters and could still match."""
    members = scratch.store(_with_class_id(members.drop("tiles"), clusters))
    bucket_flags = members.groupBy("bucket").agg(
        (F.min("class_id") < F.max("class_id")).alias("mixed")
    )
    members = scratch.store(
        left_join_lookup(members, bucket_flags, _join_key("bucket"))
        .filter("mixed")
        .drop("mixed")
    )
    candidate_texts = texts.join(
        members.select(*_TEXT_KEY, "class_id").distinct(), _TEXT_KEY
    )
    members = scratch.store(
        members.join(_max_candidate_sizes(candidate_texts, config, scratch), "doc_id")
    )

    size_bounds = members.groupBy("bucket").agg(
        F.min("size").alias("smallest"), F.max("partner_size").alias("largest")
    )
    members = left_join_lookup(members, size_bounds, _join_key("bucket")).filter(
        "smallest <= partner_size AND size <= largest"
    )
    members = scratch.store(members.select("bucket", *_TEXT_KEY, "class_id", "size"))

    cluster_stats = members.groupBy("bucket", "class_id").agg(
        count("*").alias("texts"), F.sum("size").alias("size")
    )
    largest_cluster = F.max(struct("texts", "size", "class_id"))
    layout = cluster_stats.groupBy("bucket").agg(
        largest_cluster["class_id"].alias("main_class"),
        _blocks(
            F.sum("texts") - largest_cluster["texts"],
            F.sum("size") - largest_cluster["size"],
            config,
        ).alias("rows"),
        _blocks(F.sum("texts"), F.sum("size"), config).alias("columns"),
    )
    # Hash all members to grid columns, and those outside the largest cluster to grid rows too. Each cell is a tile.
    n_rows, n_cols = col("rows"), col("columns")
    column_tiles = transform(
        sequence(lit(0), n_rows - 1), lambda row: row * n_cols + _assign_block(n_cols)
    )
    row_tiles = sequence(
        _assign_block(n_rows) * n_cols, (_assign_block(n_rows) + 1) * n_cols - 1
    )
    tiles = when(col("class_id") == col("main_class"), column_tiles).otherwise(
        array_union(column_tiles, row_tiles)
    )
    return (
        left_join_lookup(members, layout, _join_key("bucket"))
        .filter(n_rows > 0)
        .withColumn("tile", explode(tiles))
    )


def _max_candidate_sizes(
    texts: DataFrame, config: SimilarityConfig, scratch: Folder
) -> DataFrame:
    """Return the documents that could match another cluster, with the maximum size of a match as `partner_size`.

    For threshold t, texts of sizes a and b need an overlap of (a + b) * t / (1 + t), and at least t * a. The overlap
    is bounded by the number of shingles a text shares with all other clusters combined.
    """
    width = config.shingle_words
    threshold = config.threshold

    def explode_shingles(blocks):
        for block in blocks:
            text_indices, occurrences = shingle_occurrences(Words(block["text"]), width)
            sizes = np.bincount(text_indices)[text_indices]
            yield block["doc_id"].take(text_indices), block["class_id"].take(
                text_indices
            ), sizes, occurrences.view(np.int64)

    shingles = scratch.store(
        map_blocks(
            texts,
            explode_shingles,
            "doc_id BIGINT, class_id BIGINT, size BIGINT, unit BIGINT",
        )
    )
    shared_shingles = (
        shingles.groupBy("unit")
        .agg((F.min("class_id") < F.max("class_id")).alias("spread"))
        .filter("spread")
    )
    shared_by_doc = (
        left_join_lookup(shingles, shared_shingles, _join_key("unit"))
        .filter("spread")
        .groupBy("doc_id")
    )
    # Add 0.5 so that rounding error cannot exclude a text that is exactly at the threshold.
    bounds = shared_by_doc.agg(
        (count("*") + 0.5).alias("overlap"), F.min("size").alias("size")
    )
    max_partner_size = col("overlap") * (1 + 1 / threshold) - col("size")
    candidates = bounds.filter(col("overlap") >= threshold * col("size"))
    return candidates.select("doc_id", max_partner_size.alias("partner_size"))


def _without_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so a table that grows with the corpus is never broadcast and the plan stays stable."""
    return df.hint("merge")


def _with_class_id(df: DataFrame, clusters: DataFrame) -> DataFrame:
    return df.join(clusters, "doc_id", "left").withColumn(
        "class_id", coalesce("class_id", "doc_id")
    )


def _blocks(n_texts: Column, n_shingles: Column, config: SimilarityConfig) -> Column:
    return least(
        n_texts,
        ceil(greatest(n_texts / config.tile_texts, n_shingles / config.tile_shingles)),
    )


def _assign_block(n_blocks: Column) -> Column:
    """Hash each member to a block, salted by bucket so a large cluster gets connected across its buckets' tiles."""
    return pmod(xxhash64("bucket", *_TEXT_KEY), n_blocks)


def _join_key(name: str) -> dict[str, Column]:
    return {name: col(name)}
