"""Text quality filters based on simple counts and on distance from per-language reference distributions.

Each text is described by two histograms: characters by class, and words by which of a language's common words they
match, if any. Each is compared with a language's reference by Jensen-Shannon distance, from 0 to 1. Symbol-heavy text,
all-caps text and tables increase the character distance; keyword lists and gibberish increase the word distance.
"""

from __future__ import annotations

import json
import math
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    expr,
    lit,
    octet_length,
    percentile,
    struct,
    to_json,
)

from lendlake.llm.blocks import map_blocks, with_computed_columns
from lendlake.llm.frames import (
    left_join_lookup,
    stored_steps,
    text_or_empty,
    unique_column_name,
)
from lendlake.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    expand_counts,
    run_starts,
    window_hashes,
)
from lendlake.operators.joins import union_all
from lendlake.operators.latest import top_per_key
from lendlake.session import checkpoint_df

SYMBOLS = "#*$%&|<>"
CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "punctuation",
    "symbol",
    "other",
)
NUM_COMMON_WORDS = 24

_BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_REPEAT_NGRAM_SIZE = 3
_SHARE_BINS = 1000
_COUNTING_BLOCK_BYTES = 4 * 2**20
_BROADCAST_BYTES = 16 * 2**20


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a text.

    The two maximum distances are the semi-axes of an ellipse that a text must fall within, so each can be reached only
    when the other distance is 0. Both are widened to allow for sampling noise in short texts and small references.

    A text is compared with its own language's reference. To handle missing and wrong labels, a reference is also shared
    with all texts if it has at least `min_support` times the largest reference's text count and `min_share` of the
    total. A few junk texts with their own label therefore cannot loosen the filter for other texts, and at most
    1 / `min_share` references are shared.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.30
    max_word_distance: float = 0.33
    min_support: float = 0.05
    min_share: float = 0.001


@dataclass(frozen=True)
class LanguageReference:
    """A language's reference distributions: the relative frequency of each character class and of its common `words`."""

    lang: str | None
    class_shares: Sequence[float]
    words: Sequence[str]
    word_shares: Sequence[float]
    n_texts: int
    n_words: int


def build_language_references(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Build and checkpoint one `LanguageReference` row per `lang`, from all of its texts that pass the base rules.

    Class shares are medians over the texts, which makes them robust to junk in the corpus. Word frequency ties are
    broken by code point order. Texts with a null `lang` mix languages, so they form a reference only if no other exists.
    """

    def count_by_language(blocks):
        for block in blocks:
            passing = block.filter(
                ~_check_base_rules(Words(block["text"]), thresholds)[0]
            )
            langs = pc.dictionary_encode(passing["lang"], null_encoding="encode")
            for lang_idx, lang in enumerate(langs.dictionary):
                yield from _language_counts(
                    lang, passing["text"].filter(pc.equal(langs.indices, lang_idx))
                )

    texts = docs.select(col("lang").cast("string"), text_or_empty().alias("text"))
    partial_counts = map_blocks(
        texts,
        count_by_language,
        "lang STRING, kind STRING, value STRING, n BIGINT",
        _COUNTING_BLOCK_BYTES,
    )
    with stored_steps(docs.sparkSession, "references") as scratch:
        counts = scratch.store(
            partial_counts.groupBy("lang", "kind", "value").agg(F.sum("n").alias("n"))
        )
        by_class = counts.filter(col("kind").isin(*CHARACTER_CLASSES)).groupBy(
            "lang", "kind"
        )
        medians = by_class.agg(
            percentile(col("value").try_cast("int"), 0.5, col("n")).alias("median")
        )
        common_words = top_per_key(
            counts.filter("kind = 'word'"),
            ["lang"],
            [desc("n"), "value"],
            NUM_COMMON_WORDS,
        )
        stats = union_all(
            [counts.filter("kind IN ('texts', 'words')"), medians, common_words]
        )
        language_stats = stats.groupBy("lang").agg(
            array(
                [
                    expr(f"max(IF(kind = '{kind}', median, NULL))")
                    for kind in CHARACTER_CLASSES
                ]
            ).alias("typical"),
            expr("greatest(sum(median), 1) AS whole"),
            expr(
                "sort_array(collect_list(IF(kind = 'word', struct(value, n), NULL))) AS common"
            ),
            *[
                expr(f"max(IF(kind = '{kind}', n, NULL)) AS n_{kind}")
                for kind in ("texts", "words")
            ],
        )
        references = checkpoint_df(
            language_stats.selectExpr(
                "lang",
                "transform(typical, part -> part / whole) AS class_shares",
                "common.value AS words",
                "transform(common.n, part -> part / n_words) AS word_shares",
                "n_texts",
                "n_words",
            )
        )
    labelled = references.filter("lang IS NOT NULL")
    return references if labelled.isEmpty() else labelled


def with_quality(
    docs: DataFrame,
    references: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add each text's base counts, its distances from the nearest reference, and a `kept` flag.

    - `n_words` and `word_chars`: the number of words, and of code points in them.
    - `n_symbols`: characters that are in `SYMBOLS`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by a trigram that occurs more than once in the text.
    - `base_failed`: the text has too few words, or too many repeated ones.
    - `nearest_lang`, `character_distance` and `word_distance`: taken from the nearest reference that is eligible for
      the row's `lang`, if any (see `QualityThresholds`), with ties going to the first. They are null if the text is too
      short to estimate a distribution or no reference is eligible; only the base rules apply in that case.

    A null or empty text has counts of 0 and fails. Rows are evaluated independently, including duplicates, and empty
    input produces empty output.
    """
    reference_col = unique_column_name(docs, "reference")
    shared_refs, docs = _distribute_references(
        references, docs, reference_col, thresholds
    )

    def compute_metrics(texts, reference_json):
        words = Words(texts)
        base_failed, n_repeat_words = _check_base_rules(words, thresholds)
        class_counts = count_character_classes(texts)
        n_whitespace = (
            np.diff(words.text_starts)
            - 1
            - words.sum_per_text(words.ends - words.starts)
        )
        encoded = texts.cast(pa.large_binary()).to_pylist()
        n_symbols = [
            len(text) - len(text.translate(None, SYMBOLS.encode())) for text in encoded
        ]
        counts = (
            words.counts,
            class_counts.sum(axis=1) - n_whitespace,
            n_symbols,
            list(map(_count_duplicate_lines, encoded)),
            n_repeat_words,
        )
        *nearest_columns, within_thresholds = _compare_to_references(
            words, class_counts, shared_refs, reference_json, thresholds
        )
        return [
            *counts,
            base_failed,
            ~base_failed & within_thresholds,
            *nearest_columns,
        ]

    metrics_schema = ", ".join(f"{name} BIGINT" for name in _BASE_COUNTS)
    metrics_schema += ", base_failed BOOLEAN, kept BOOLEAN, nearest_lang STRING, character_distance DOUBLE, word_distance DOUBLE"
    return with_computed_columns(
        docs,
        [text_or_empty(), col(reference_col)],
        compute_metrics,
        metrics_schema,
        drop=[reference_col],
    )


def js_distance(shares: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Compute the base-2 Jensen-Shannon distance between each row of `shares` and a reference distribution."""
    mixture = np.maximum((shares + reference) / 2, 1e-300)
    divergence = (
        sum(
            probs * np.log2(np.maximum(probs, 1e-300) / mixture)
            for probs in (shares, reference)
        ).sum(axis=1)
        / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def character_class(character: str) -> str:
    category = unicodedata.category(character)
    if character.isspace():
        return "space"
    if character in SYMBOLS:
        return "symbol"
    if category in ("Lu", "Lt"):
        return "capital"
    return {
        "L": "letter",
        "M": "letter",
        "N": "digit",
        "P": "punctuation",
        "S": "symbol",
    }.get(category[0], "other")


def count_character_classes(texts: pa.Array) -> np.ndarray:
    """Count each text's characters by class."""
    code_points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<u4")
    class_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    class_lookup[code_points] = 1
    distinct_codes = np.flatnonzero(class_lookup)
    class_lookup[distinct_codes] = [
        CHARACTER_CLASSES.index(character_class(chr(code))) for code in distinct_codes
    ]
    classes_by_text = np.split(
        class_lookup[code_points], np.cumsum(pc.utf8_length(texts).to_numpy())[:-1]
    )
    return np.array(
        [
            np.bincount(classes, minlength=len(CHARACTER_CLASSES))
            for classes in classes_by_text
        ]
    )


def _distribute_references(
    references: DataFrame, docs: DataFrame, own: str, thresholds: QualityThresholds
) -> tuple[list[LanguageReference], DataFrame]:
    """Collect the few references shared by all texts, and join the rest to `docs` on `lang` as JSON in column `own`."""
    max_texts, total_texts = references.selectExpr(
        "zeroifnull(max(n_texts))", "zeroifnull(sum(n_texts))"
    ).first()
    is_shared = col("n_texts") >= max(
        thresholds.min_support * max_texts, thresholds.min_share * total_texts
    )
    shared_refs = [
        LanguageReference(**row.asDict())
        for row in references.filter(is_shared).collect()
    ]
    if (
        "lang" not in docs.columns
        or sum(reference.n_texts for reference in shared_refs) == total_texts
    ):
        return shared_refs, docs.withColumn(own, lit(None).cast("string"))
    unshared_refs = references.filter(~is_shared).select(
        "lang", to_json(struct("*"), {"ignoreNullFields": "false"})
    )
    unshared_refs = unshared_refs.toDF("lang", own)
    can_broadcast = (
        unshared_refs.agg(F.sum(octet_length(own))).first()[0] <= _BROADCAST_BYTES
    )
    return shared_refs, left_join_lookup(
        docs,
        broadcast(unshared_refs) if can_broadcast else unshared_refs,
        {"lang": col("lang")},
    )


def _check_base_rules(
    words: Words, thresholds: QualityThresholds
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each text fails the base rules, and its number of repeated words."""
    text_ids, positions = expand_counts(words.counts)
    ngram_starts = np.flatnonzero(
        positions + _REPEAT_NGRAM_SIZE <= words.counts[text_ids]
    )
    keys = (
        window_hashes(words.hashes(), _REPEAT_NGRAM_SIZE)[ngram_starts]
        + text_ids[ngram_starts].view(np.uint64) * GOLDEN_RATIO_64
    )
    order = np.argsort(keys)
    ngram_counts = np.diff(run_starts(keys[order]))
    repeated_starts = ngram_starts[order[np.repeat(ngram_counts > 1, ngram_counts)]]
    n_repeat_words = words.sum_per_text(
        words.covered(repeated_starts, _REPEAT_NGRAM_SIZE)
    )
    too_short = words.counts < max(thresholds.min_words, 1)
    return (
        too_short
        | (100 * n_repeat_words > thresholds.max_repeat_percent * words.counts),
        n_repeat_words,
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _language_counts(lang: pa.Scalar, texts: pa.Array):
    """Yield one block's counts for a language: text and word totals, word frequencies and class share histograms."""

    def build_rows(kind, values, counts):
        return (
            pa.repeat(lang, len(counts)),
            pa.repeat(kind, len(counts)),
            values,
            counts,
        )

    words = pc.ascii_split_whitespace(texts).values
    lengths = pc.binary_length(words).to_numpy()
    yield build_rows("texts", [None], [len(texts)])
    yield build_rows("words", [None], [np.count_nonzero(lengths)])
    yield build_rows("word", *pc.value_counts(words.filter(lengths > 0)).flatten())
    for kind, shares in zip(
        CHARACTER_CLASSES, _shares(count_character_classes(texts)).T
    ):
        bins, counts = np.unique(
            np.rint(shares * _SHARE_BINS).astype(int), return_counts=True
        )
        yield build_rows(kind, bins.astype(str), counts)


def _compare_to_references(
    words: Words,
    class_counts: np.ndarray,
    shared_refs: Sequence[LanguageReference],
    reference_json: pa.Array,
    thresholds: QualityThresholds,
) -> list:
    """Return each text's nearest reference language, both distances from it, and whether they meet the thresholds."""
    reference_json = reference_json.dictionary_encode()
    unshared_refs = [
        LanguageReference(**json.loads(payload))
        for payload in reference_json.dictionary.to_pylist()
    ]
    references = sorted(
        [*shared_refs, *unshared_refs], key=lambda reference: reference.lang or ""
    )
    if not references:
        return [*[pa.nulls(len(class_counts))] * 3, np.ones(len(class_counts), bool)]
    code_by_lang = {
        reference.lang: code for code, reference in enumerate(unshared_refs)
    }
    codes = reference_json.indices.fill_null(-1)
    vocabulary = sorted({word for reference in references for word in reference.words})
    vocab_ids = pc.index_in(
        words.hashes(), pa.array(Words(pa.array(vocabulary, pa.string())).hashes())
    )
    text_ids = expand_counts(words.counts)[0][np.asarray(vocab_ids.is_valid())]
    vocab_ids = vocab_ids.drop_null().to_numpy()
    end_offsets = np.cumsum(np.bincount(vocab_ids, minlength=len(vocabulary)))
    text_ids_by_word = dict(
        zip(vocabulary, np.split(text_ids[np.argsort(vocab_ids)], end_offsets[:-1]))
    )

    # Track only the nearest reference so far, to avoid allocating a texts-by-languages array.
    nearest_idx = np.zeros(len(class_counts), int)
    min_distance = np.full(len(class_counts), np.inf)
    nearest_distances = np.zeros((2, len(class_counts)))
    for ref_idx, reference in enumerate(references):
        is_eligible = (
            reference.lang not in code_by_lang
            or codes.to_numpy() == code_by_lang[reference.lang]
        )
        word_counts = [
            np.bincount(text_ids_by_word[word], minlength=len(class_counts))
            for word in reference.words
        ]
        word_histogram = np.column_stack(
            [*word_counts, words.counts - sum(word_counts)]
        )
        expected_shares = np.append(
            reference.word_shares, max(0, 1 - sum(reference.word_shares))
        )
        distances = js_distance(
            _shares(class_counts), np.array(reference.class_shares)
        ), js_distance(_shares(word_histogram), expected_shares)
        histograms = (class_counts, thresholds.max_character_distance), (
            word_histogram,
            thresholds.max_word_distance,
        )
        scaled_distance = np.hypot(
            *np.divide(
                distances,
                [
                    _adjust_distance_threshold(*histogram, reference.n_words)
                    for histogram in histograms
                ],
            )
        )
        is_nearer = (scaled_distance < min_distance) & is_eligible
        (
            nearest_idx[is_nearer],
            min_distance[is_nearer],
            nearest_distances[:, is_nearer],
        ) = (ref_idx, scaled_distance[is_nearer], np.array(distances)[:, is_nearer])

    is_unscored = (words.counts < max(thresholds.min_words, 1)) | np.isinf(min_distance)
    langs = pa.array([reference.lang for reference in references], pa.string()).take(
        pa.array(nearest_idx, mask=is_unscored)
    )
    return [
        langs,
        *(pa.array(distance, mask=is_unscored) for distance in nearest_distances),
        is_unscored | (min_distance <= 1),
    ]


def _adjust_distance_threshold(
    counts: np.ndarray, threshold: float, reference_size: int
) -> np.ndarray:
    """Widen a distance threshold by the expected divergence between two same-language samples of these sizes."""
    noise = 1 / np.maximum(counts.sum(axis=1), 1) + 1 / reference_size
    return np.sqrt(threshold**2 + (counts.shape[1] - 1) * noise / (8 * math.log(2)))


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
