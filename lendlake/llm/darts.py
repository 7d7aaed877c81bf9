"""Weighted MinHash signatures using DartMinHash (Christiani, "DartMinHash: fast sketching for weighted sets", 2020).

Each element's hash seeds a unit-rate Poisson process of points ("darts") in the weight-rank plane. A dart hits a set if
it lies below that element's weight in the set. Each dart is hashed to one signature coordinate, which keeps its
minimum-rank hit. Two sets agree in a coordinate with probability equal to their weighted Jaccard similarity. A
signature of length k costs about k log k darts plus one pass over the elements.

The plane is partitioned into regions at 2^n - 1 on both axes, and each region into unit-area cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np

from lendlake.llm.words import GOLDEN_RATIO_64, expand_counts, mix64

# Map the top 16 bits of a cell's hash to its dart count, using the inverse CDF of the Poisson distribution with mean 1.
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(12)])
_DART_COUNT_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)
_LOW_HALF = np.uint64(2**32 - 1)
_HALF = np.uint64(32)


def compute_dart_signatures(
    set_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    n_sets: int,
    n_hashes: int,
) -> np.ndarray:
    """Return a signature of length `n_hashes` for each of `n_sets` weighted sets. Empty sets get all zeros.

    Inputs are parallel arrays: `set_ids` gives the set index of each 64-bit element and `weights` its positive weight.
    Darts are generated in order of increasing rank region, and a set is skipped once all its coordinates are filled.
    """
    signatures = np.zeros(n_sets * n_hashes, np.uint64)
    min_ranks = np.full(n_sets * n_hashes, np.inf)
    for rank_level in count():
        is_empty = np.isinf(min_ranks)
        is_active = is_empty.reshape(n_sets, n_hashes).any(axis=1)[set_ids] & (
            weights > 0
        )
        set_ids = set_ids[is_active]
        elements = elements[is_active]
        weights = weights[is_active]
        if not len(set_ids):
            return signatures.reshape(n_sets, n_hashes)
        for slots, darts, ranks in _iter_dart_hits(
            set_ids, elements, weights, rank_level, is_empty, n_hashes
        ):
            np.minimum.at(min_ranks, slots, ranks)
            min_idx = np.flatnonzero(ranks == min_ranks[slots])
            signatures[slots[min_idx]] = darts[min_idx]


def _iter_dart_hits(
    set_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    rank_level: int,
    is_empty: np.ndarray,
    n_hashes: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (slots, darts, ranks) for the hits at `rank_level` that land in empty slots, one weight region at a time."""
    for weight_level in count():
        active_idx = np.flatnonzero(weights > 2**weight_level - 1)
        if not len(active_idx):
            return
        # The region has 2^rank_level columns along the weight axis, each with 2^weight_level cells along the rank axis.
        covered_columns = np.minimum(
            (weights[active_idx] - (2**weight_level - 1))
            * 2.0 ** (rank_level - weight_level),
            2**rank_level,
        )
        element_idx, cell_pos = expand_counts(
            np.ceil(covered_columns).astype(np.int64) << weight_level
        )
        region_hashes = mix64(
            elements[active_idx]
            ^ mix64(np.array([1 + (rank_level << 8 | weight_level)], np.uint64))
        )
        cell_hashes = mix64(
            region_hashes[element_idx] + cell_pos.view(np.uint64) * GOLDEN_RATIO_64
        )

        cell_idx, dart_pos = expand_counts(
            _DART_COUNT_LOOKUP[(cell_hashes >> np.uint64(48)).view(np.int64)]
        )
        darts = mix64(
            cell_hashes[cell_idx] + dart_pos.view(np.uint64) * GOLDEN_RATIO_64
        )
        coordinates = ((darts >> _HALF) * np.uint64(n_hashes)) >> _HALF
        slots = (set_ids[active_idx] * n_hashes)[
            element_idx[cell_idx]
        ] + coordinates.view(np.int64)
        candidate_idx = np.flatnonzero(is_empty[slots])
        cell_idx = cell_idx[candidate_idx]
        darts = darts[candidate_idx]
        slots = slots[candidate_idx]

        offset_bits = mix64(darts)
        is_hit = (cell_pos[cell_idx] >> weight_level) + (
            offset_bits >> _HALF
        ) / 2**32 < covered_columns[element_idx[cell_idx]]
        ranks = (
            2**rank_level
            - 1
            + (
                (cell_pos[cell_idx] & (2**weight_level - 1))
                + (offset_bits & _LOW_HALF) / 2**32
            )
            * 2.0 ** (rank_level - weight_level)
        )
        yield slots[is_hit], darts[is_hit], ranks[is_hit]
