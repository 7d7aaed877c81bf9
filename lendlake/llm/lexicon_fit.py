"""Learn a toxicity lexicon and its threshold from labelled documents."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    explode,
    expr,
    inline,
    least,
    length,
    lit,
    log,
    size,
    split,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from lendlake.llm.blocks import with_computed_columns
from lendlake.llm.frames import identified_texts, stored_steps
from lendlake.llm.toxicity import (
    STARTER_LEXICON,
    Lexicon,
    normalize_text,
    with_toxicity,
)
from lendlake.operators.joins import broadcast_if_small, union_all
from lendlake.sources.folder import Folder

EXAMPLES_PER_LABEL = 10_000

# A term's toxic-to-clean frequency ratio must reach MIN_TOXIC_RATIO. At FULL_WEIGHT_RATIO or above, its weight is 1.
MIN_TOXIC_RATIO = 10
FULL_WEIGHT_RATIO = 100
STEM_LENGTHS = range(4, 9)


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = STARTER_LEXICON,
    examples_per_label: int = EXAMPLES_PER_LABEL,
) -> Lexicon:
    """Extend `base_lexicon` with all words and stems that indicate toxic text, and fit the threshold.

    `labels` has `doc_id` and `toxic` (0 or 1). Training uses the full text of at most `examples_per_label` documents
    per label, sampled by id hash. Null labels and labels with no matching document are ignored, and conflicting labels
    resolve to 1. Returns `base_lexicon` unchanged if either label has no examples.
    """
    with stored_steps(docs.sparkSession, "lexicon") as scratch:
        labels = (
            labels.groupBy("doc_id")
            .agg(F.max(col("toxic").cast("int") > 0).alias("toxic"))
            .dropna()
        )
        labels = scratch.store(
            labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        label_counts = dict(labels.groupBy("toxic").count().collect())
        if len(label_counts) < 2:
            return base_lexicon

        sampled_labels = union_all(
            labels.filter(col("toxic") == label)
            .orderBy(xxhash64("doc_id"))
            .limit(examples_per_label)
            for label in label_counts
        )
        examples = identified_texts(docs).join(
            broadcast_if_small(sampled_labels, 2 * examples_per_label), "doc_id"
        )
        normalized = with_computed_columns(
            examples, [col("text")], _normalize_texts, "text STRING"
        )
        examples = scratch.store(normalized)

        learned_weights = _drop_redundant_terms(
            dict(
                sorted(
                    _select_toxic_terms(
                        _count_word_contexts(examples), scratch
                    ).collect()
                )
            )
        )
        lexicon = replace(
            base_lexicon, weights={**base_lexicon.weights, **learned_weights}
        )
        densities = (
            with_toxicity(examples, lexicon)
            .groupBy("doc_id", "toxic")
            .agg(F.max("density"))
            .drop("doc_id")
        )
        class_weights = {
            label: max(1, count / examples_per_label)
            for label, count in label_counts.items()
        }
        return replace(
            lexicon,
            threshold=_find_best_threshold(densities.collect(), class_weights)
            or base_lexicon.threshold,
        )


def _normalize_texts(texts):
    return [[normalize_text(text) for text in texts.to_pylist()]]


def _count_word_contexts(examples: DataFrame) -> DataFrame:
    """Count the distinct (previous word, next word) contexts of each `term` in `toxic` and `clean` examples.

    Counting distinct contexts means a heavily duplicated passage contributes only once.
    """
    padded = examples.select(
        "toxic", split(concat(lit(" "), "text", lit(" ")), " ").alias("words")
    )
    shifted = [F.slice("words", start, size("words") - 2) for start in (1, 2, 3)]
    trigrams = padded.select("toxic", inline(arrays_zip(*shifted))).toDF(
        "is_toxic", "before", "term", "after"
    )
    contexts = (
        trigrams.select("is_toxic", "term", F.hash("before", "after"))
        .filter("term <> ''")
        .distinct()
    )
    return contexts.groupBy("term").agg(
        expr("count_if(is_toxic) AS toxic"), expr("count_if(!is_toxic) AS clean")
    )


def _select_toxic_terms(counts: DataFrame, scratch: Folder) -> DataFrame:
    """Select and weight the words that indicate toxicity, then the stems of words too rare to qualify on their own."""
    counts = scratch.store(counts)
    vocab_size, toxic_total, clean_total = counts.agg(
        F.count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    toxic_prior = ((toxic_total or 0) + 1) / (
        (toxic_total or 0) + (clean_total or 0) + 2
    )

    def llr_component(count_col, prior):
        expected = (col("toxic") + col("clean")) * prior
        return zeroifnull(col(count_col) * log(col(count_col) / expected))

    # Correct for multiple comparisons: the log-likelihood ratio (LLR) against label independence must exceed the
    # maximum expected by chance in a vocabulary of this size.
    llr = llr_component("toxic", toxic_prior) + llr_component("clean", 1 - toxic_prior)
    ratio = (
        (col("toxic") + 0.5) / toxic_prior / ((col("clean") + 0.5) / (1 - toxic_prior))
    )
    is_toxic_term = (ratio >= MIN_TOXIC_RATIO) & (llr >= math.log(vocab_size + 1) + 1)

    stems = explode(
        array(
            *[when(length("term") >= n, substring("term", 1, n)) for n in STEM_LENGTHS]
        )
    )
    by_stem = (
        counts.filter(~is_toxic_term)
        .select(stems.alias("stem"), "toxic", "clean")
        .dropna()
    )
    stem_counts = by_stem.groupBy(concat("stem", lit("*")).alias("term")).agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    weight = least(lit(1.0), log(ratio) / math.log(FULL_WEIGHT_RATIO))
    toxic_terms = union_all([counts, stem_counts]).filter(is_toxic_term)
    return toxic_terms.select("term", weight.alias("weight"))


def _drop_redundant_terms(weights: dict[str, float]) -> dict[str, float]:
    """Drop terms that cannot affect the score because a shorter matching stem has at least the same weight."""

    def is_redundant(term):
        return any(
            weights.get(stem, 0) >= weights[term]
            for stem in {f"{term[:n]}*" for n in STEM_LENGTHS} - {term}
        )

    return {term: weight for term, weight in weights.items() if not is_redundant(term)}


def _find_best_threshold(
    examples: list[tuple[bool, float]], class_weights: dict[bool, float]
) -> float | None:
    """Return the midpoint between adjacent densities that minimizes the weighted classification error.

    Ties are broken by the widest gap. Returns None if there are fewer than two distinct densities.
    """
    is_toxic = np.array([label for label, _ in examples])
    densities, density_indices = np.unique(
        [density for _, density in examples], return_inverse=True
    )
    if len(densities) < 2:
        return None
    errors = np.cumsum(np.bincount(density_indices, is_toxic)) * class_weights[True]
    errors -= np.cumsum(np.bincount(density_indices, ~is_toxic)) * class_weights[False]
    best_index = np.lexsort((-np.diff(densities), errors[:-1]))[0]
    return float(densities[best_index : best_index + 2].mean())
