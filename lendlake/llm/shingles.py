"""Bags of word shingles for a block of texts, and their exact weighted Jaccard similarity."""

from __future__ import annotations

import numpy as np

from lendlake.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    expand_counts,
    mix64,
    counts_to_offsets,
    run_starts,
    window_hashes,
)

_COLUMNS_PER_PRODUCT = 4096


def shingle_bags(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and count of each distinct shingle per text, sorted by text and hash.

    A text with fewer than `width` words, including an empty one, is padded to a single shingle.
    """
    hashes = words.hashes()
    n_shingles = np.maximum(words.counts - width + 1, 1)
    text_ids, positions = expand_counts(n_shingles)
    starts = words.bounds
    if (padding := np.maximum(width - words.counts, 0)).any():
        hashes = np.insert(hashes, np.repeat(starts[1:], padding), GOLDEN_RATIO_64)
        starts = starts + counts_to_offsets(padding)
    shingles = window_hashes(hashes, width)[starts[text_ids] + positions]
    offsets = counts_to_offsets(n_shingles).tolist()
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    run_offsets = run_starts(text_ids, shingles)
    return text_ids[run_offsets[:-1]], shingles[run_offsets[:-1]], np.diff(run_offsets)


def shingle_occurrences(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and a hash for each shingle occurrence. Their set overlap equals the bags' overlap."""
    text_ids, shingles, counts = shingle_bags(words, width)
    shingle_idx, occurrence_idx = expand_counts(counts)
    return text_ids[shingle_idx], shingles[shingle_idx] + mix64(
        occurrence_idx.view(np.uint64)
    )


def similarities(words: Words, width: int) -> np.ndarray:
    """Compute the pairwise weighted Jaccard similarity matrix. Intended for up to a few hundred texts."""
    text_ids, hashes = shingle_occurrences(words, width)
    order = np.argsort(hashes)
    doc_freqs = np.diff(run_starts(hashes[order]))
    rows = text_ids[order][np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    columns = np.repeat(np.arange(len(doc_freqs)), doc_freqs)
    offsets = counts_to_offsets(doc_freqs)
    n_texts = len(words.counts)

    intersections = np.zeros((n_texts, n_texts))
    for start in range(0, len(doc_freqs), _COLUMNS_PER_PRODUCT):
        end = min(start + _COLUMNS_PER_PRODUCT, len(doc_freqs))
        incidence = np.zeros((n_texts, end - start), np.float32)
        entries = slice(offsets[start], offsets[end])
        incidence[rows[entries], columns[entries] - start] = 1
        intersections += incidence @ incidence.T
    bag_sizes = np.bincount(text_ids)
    np.fill_diagonal(intersections, bag_sizes)
    return intersections / (bag_sizes[:, None] + bag_sizes - intersections)
