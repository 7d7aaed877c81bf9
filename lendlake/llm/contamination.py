"""Detect benchmark contamination in documents using phrase search over a positional index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    sort_array,
    struct,
)

from lendlake.llm.postings import PositionalIndex, extract_terms
from lendlake.sources.folder import Folder

WINDOW_WORDS = 10

_DOCUMENT_KEYS = ["segment", "ordinal"]


def extract_benchmark_ngrams(
    benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return the distinct n-grams of each `item_id` as `phrase`. Items shorter than `ngram_size` yield one phrase."""
    items = benchmark.select("item_id", extract_terms("text").alias("terms")).filter(
        "size(terms) > 0"
    )
    ngram_starts = items.withColumn(
        "first",
        expr(f"explode(sequence(1, greatest(size(terms) - {ngram_size} + 1, 1)))"),
    )
    return ngram_starts.selectExpr(
        "item_id", f"array_join(slice(terms, first, {ngram_size}), ' ') AS phrase"
    ).distinct()


def find_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Return one row per indexed document with `doc_id`, `n_words`, `n_hit`, `spans`, `items` and `contaminated`.

    `n_hit` counts the words covered by a match of any benchmark n-gram, allowing up to `slop` intervening words.
    `spans` holds the maximal runs of those words as zero-based [`start`, `end`) intervals, and `items` holds the sorted
    distinct ids of the matched items. Both are empty for a clean document.

    Null and empty texts have no words, in both the corpus and the benchmark. Rows sharing an `item_id` are treated as
    one item. Items with a null id still match but are omitted from `items`. Other columns are ignored. An empty
    benchmark leaves all documents clean, and an empty index returns no rows.
    """
    scratch = Folder.scratch(index.spark, "contamination")
    ngrams = scratch.store(extract_benchmark_ngrams(benchmark, ngram_size))
    matches = scratch.store(index.search(ngrams, slop))
    item_matches = (
        matches.select(*_DOCUMENT_KEYS, "phrase").distinct().join(ngrams, "phrase")
    )
    items = item_matches.groupBy(*_DOCUMENT_KEYS).agg(
        sort_array(collect_set("item_id")).alias("items")
    )
    annotated_docs = (
        index.documents()
        .join(_merge_match_spans(matches), _DOCUMENT_KEYS, "left")
        .join(items, _DOCUMENT_KEYS, "left")
    )
    return annotated_docs.selectExpr(
        "doc_id",
        "n_words",
        "zeroifnull(n_hit) AS n_hit",
        "coalesce(spans, array()) AS spans",
        "coalesce(items, array()) AS items",
        "n_hit IS NOT NULL AS contaminated",
    )


def _merge_match_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches per document. The span count is bounded by the document's length."""
    window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("start")
    longest_matches = matches.groupBy(*_DOCUMENT_KEYS, "start").agg(
        F.max("end").alias("end")
    )
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    with_gap_flags = longest_matches.withColumn(
        "after_gap", col("start") > prev_max_end
    )
    with_span_ids = with_gap_flags.withColumn(
        "span", count_if("after_gap").over(window)
    )
    spans = with_span_ids.groupBy(*_DOCUMENT_KEYS, "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy(*_DOCUMENT_KEYS).agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
    )
