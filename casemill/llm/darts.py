"""Weighted MinHash signatures using the DartMinHash algorithm (Christiani, "DartMinHash", 2020).

Each possible element maps to a strip of the plane with a weight axis and a rank axis. Darts are pseudorandom points
on these strips, determined only by hashes. A weighted set covers each strip up to that element's weight, and the
lowest-ranked dart in the union of two sets lies in both with probability equal to their weighted Jaccard similarity.

Strips are split into regions of doubling width, and regions into cells with one expected dart each, so only cells near
the origin are visited. A signature of length `k` costs about `k * log(k)` darts plus one per element.
"""

import math

import numpy as np

from casemill.llm.words import GOLDEN_GAMMA, mix64

# CDF of the Poisson distribution with mean 1, scaled to the range of 53-bit hashes.
_POISSON_CDF = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(17)]) * 2**53
).astype(np.uint64)


def dart_minhash(
    set_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    n_sets: int,
    size: int,
) -> np.ndarray:
    """Compute a signature of length `size` per set. Set `set_ids[i]` holds hash `elements[i]` with `weights[i]` > 0.

    Each dart is hashed to one signature slot, which keeps its lowest-ranked dart. A set's rank limit doubles until all
    its slots are filled. The narrowest region has width 1, so much smaller weights waste darts and should be scaled up.
    """
    signatures = np.zeros(n_sets * size, np.uint64)
    min_ranks = np.full(n_sets * size, np.inf)
    rank_limits = (
        size * (math.log(size) + 2) / np.bincount(set_ids, weights, n_sets)[set_ids]
    )
    while len(set_ids):
        element_idx, ranks, darts = _generate_darts(elements, weights, rank_limits)
        slots = set_ids[element_idx] * size + ((darts >> 32) * size >> 32).view(
            np.int64
        )
        np.minimum.at(min_ranks, slots, ranks)
        min_idx = np.flatnonzero(ranks == min_ranks[slots])
        signatures[slots[min_idx]] = darts[min_idx]

        retry = np.isinf(min_ranks).reshape(n_sets, size).any(axis=1)[set_ids]
        set_ids = set_ids[retry]
        elements = elements[retry]
        weights = weights[retry]
        rank_limits = 2 * rank_limits[retry]
    return signatures.reshape(n_sets, size)


def expand_hashes(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Derive `counts[i]` child hashes from `hashes[i]`. Return each child's parent index, 0-based ordinal and hash."""
    parents = np.repeat(np.arange(len(counts)), counts)
    ordinals = np.arange(len(parents)) - (np.cumsum(counts) - counts)[parents]
    return (
        parents,
        ordinals,
        mix64(hashes[parents] + (ordinals + 1).view(np.uint64) * GOLDEN_GAMMA),
    )


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the element index, rank and fingerprint of every dart within its element's weight and rank limit."""
    element_idx, level, regions = expand_hashes(
        elements, np.ceil(np.log2(1 + weights)).astype(np.int64)
    )
    widths = np.exp2(level)
    region_idx, cell_ranks, cells = expand_hashes(
        regions, np.ceil(rank_limits[element_idx] * widths).astype(np.int64)
    )
    cell_idx, _, dart_hashes = expand_hashes(
        cells, np.searchsorted(_POISSON_CDF, cells >> 11, side="right")
    )

    region_idx = region_idx[cell_idx]
    element_idx = element_idx[region_idx]
    width = widths[region_idx]
    ranks = (cell_ranks[cell_idx] + (dart_hashes >> 32).view(np.int64) / 2**32) / width
    dart_weights = width * (1 + (dart_hashes & 0xFFFFFFFF).view(np.int64) / 2**32) - 1
    hits = np.flatnonzero(
        (ranks < rank_limits[element_idx]) & (dart_weights < weights[element_idx])
    )
    return element_idx[hits], ranks[hits], mix64(dart_hashes[hits])
