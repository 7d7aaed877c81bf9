"""Score toxicity with a weighted lexicon, using Aho-Corasick matching on text normalized to undo obfuscation.

A text's density is the total weight of its matches divided by its length in words. The lexicon can be written by hand,
learned from labelled documents with `lexicon_fit.fit_lexicon`, or both.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lendlake.llm.blocks import with_computed_columns
from lendlake.llm.frames import text_or_empty

# Lowercase Cyrillic and Greek letters that resemble Latin letters in either their lowercase or uppercase form.
HOMOGLYPHS = dict(
    zip(
        "авекмнорстухіјѕԁӏαβεζηικμνορτυχı",
        "abekmhopctyxijsdlabezhikmnoptuxi",
        strict=True,
    )
)
# Placeholder for the digit 1, which can match either i or l. Normalization removes any other use of this symbol.
_I_OR_L = "|"
# Leetspeak digits and symbols that replace letters.
SUBSTITUTIONS = str.maketrans("0134578@$!", f"o{_I_OR_L}eastbasi")

# Smoothing term added to every word count, so one match in a short text does not outweigh many in a long one.
PRIOR_WORDS = 100

_SYMBOL_AS_LETTER = re.compile(r"[@!$](?:(?<=\w.)|(?<=\$))(?=\$?\w)")
_DIGIT = re.compile("[0134578]")
_DIACRITIC = re.compile(r"[\u0300-\u036f]")


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, exception phrases that suppress matches inside them, and the density that scores 0.5.

    A term is a word or a phrase. A trailing `*` makes it a prefix that matches any word starting with it.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    threshold: float = 0.005


# Common English insults. Words that also have a harmless meaning get lower weights, with exceptions for benign phrases.
STARTER_LEXICON = Lexicon(
    dict.fromkeys(
        [
            "asshole*",
            "bastard*",
            "bitch*",
            "cretin*",
            "dumbass*",
            "fuck*",
            "go to hell",
            "idiot*",
        ],
        1.0,
    )
    | dict.fromkeys(
        [
            "imbecile*",
            "kill yourself",
            "moron*",
            "piece of shit",
            "scum",
            "scumbag*",
            "stupid",
        ],
        1.0,
    )
    | dict.fromkeys(
        [
            "clown",
            "disgusting",
            "dumb",
            "jerk",
            "loser",
            "pathetic",
            "shut up",
            "trash",
            "worthless",
        ],
        0.5,
    ),
    [
        "circus clown",
        "clown fish",
        "idiot proof",
        "knee jerk",
        "pond scum",
        "soap scum",
        "trash bag",
        "trash can",
    ],
)


def with_toxicity(docs: DataFrame, lexicon: Lexicon = STARTER_LEXICON) -> DataFrame:
    """Add each text's `matches`, their `density`, a `score` from 0 to 1, and `predicted` (1 if `score` >= 0.5).

    Only `text` is read, and null or empty text scores 0. If several terms start at the same word, the highest weight
    counts. Rows, including duplicates, are scored independently without a shuffle. Empty input produces empty output.
    """
    if not lexicon.threshold > 0:
        raise ValueError("a lexicon's threshold must be positive")
    automaton = _build_automaton(lexicon)

    def score_texts(texts):
        return list(
            zip(
                *(
                    _count_and_score_matches(
                        automaton, _normalize_keeping_ambiguity(text)
                    )
                    for text in texts.to_pylist()
                )
            )
        )

    with_density = with_computed_columns(
        docs, [text_or_empty()], score_texts, "matches BIGINT, density DOUBLE"
    )
    score = col("density") / (col("density") + lexicon.threshold)
    return with_density.withColumns(
        {"score": score, "predicted": (score >= 0.5).cast("int")}
    )


def normalize_text(text: str) -> str:
    """Normalize text to lowercase words separated by single spaces.

    Removes invisible characters and uncomposed diacritics, maps homoglyphs to Latin letters and splits on punctuation.
    Accented letters are preserved because they distinguish words. Digits and symbols become letters only within words,
    so numbers and trailing exclamation marks are not read as letters. The digit 1 becomes i here, but also matches l
    during lexicon matching.
    """
    return _normalize_keeping_ambiguity(text).replace(_I_OR_L, "i")


def _normalize_keeping_ambiguity(text: str) -> str:
    text = _SYMBOL_AS_LETTER.sub(
        lambda match: match[0].translate(SUBSTITUTIONS),
        unicodedata.normalize("NFC", text),
    )
    text = text.translate(_NORMALIZATION_TABLE)
    words = text.split()
    if _DIGIT.search(text):
        words = [
            word if word.isalpha() or word.isdigit() else word.translate(SUBSTITUTIONS)
            for word in words
        ]
    return " ".join(words)


class _LazyTranslationTable(dict):
    """A translation table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code_point: int) -> str:
        chars = _DIACRITIC.sub(
            "", unicodedata.normalize("NFKC", chr(code_point)).casefold()
        )
        visible_chars = [
            HOMOGLYPHS.get(char, char)
            for char in chars
            if unicodedata.category(char) != "Cf"
        ]
        self[code_point] = "".join(
            char if unicodedata.category(char)[0] in "LMN" else " "
            for char in visible_chars
        )
        return self[code_point]


_NORMALIZATION_TABLE = _LazyTranslationTable()


def _build_automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    """Build an automaton from match keys to pattern weights (None for exceptions). Spaces mark word boundaries."""
    automaton = ahocorasick.Automaton()
    patterns_by_key = {}
    sorted_terms = sorted(lexicon.weights.items(), key=lambda entry: entry[1])
    for term, weight in [
        *sorted_terms,
        *((phrase, None) for phrase in lexicon.exceptions),
    ]:
        if normalized := normalize_text(term):
            pattern = f" {normalized}" if term.endswith("*") else f" {normalized} "
            patterns_by_key.setdefault(_to_match_key(pattern), {})[pattern] = weight
    for match_key, patterns in patterns_by_key.items():
        automaton.add_word(match_key, patterns)
    automaton.make_automaton()
    return automaton


def _to_match_key(normalized: str) -> str:
    """Collapse i, l and their placeholder to one character, so all variants of a term share one automaton entry."""
    return normalized.replace("l", "i").replace(_I_OR_L, "i")


def _matches_pattern(pattern: str, text: str, end: int) -> bool:
    return all(
        actual in (expected, _I_OR_L)
        for actual, expected in zip(text[end + 1 - len(pattern) : end + 1], pattern)
    )


def _count_and_score_matches(
    automaton: ahocorasick.Automaton, normalized: str
) -> tuple[int, float]:
    padded = f" {normalized} "
    candidates = list(automaton.iter(_to_match_key(padded))) if len(automaton) else []
    if not candidates:
        return 0, 0.0
    # Sort by start position with exceptions first, so a term is suppressed if an exception extends to its end.
    spans = sorted(
        (end - len(pattern), weight is not None, end, weight)
        for end, patterns in candidates
        for pattern, weight in patterns.items()
        if _matches_pattern(pattern, padded, end)
    )
    max_weight_by_start, exception_end = {}, -1
    for start, is_term, end, weight in spans:
        if not is_term:
            exception_end = max(exception_end, end)
        elif end > exception_end and weight > max_weight_by_start.get(start, 0):
            max_weight_by_start[start] = weight
    return len(max_weight_by_start), sum(max_weight_by_start.values()) / (
        normalized.count(" ") + 1 + PRIOR_WORDS
    )
