"""Weighted MinHash signatures based on Christiani, "DartMinHash: Fast Sketching for Weighted Sets" (2020).

Each element defines a unit-rate Poisson process over the (weight, rank) quadrant. Its points, called darts in the
paper, are generated deterministically by hashing the element and grid cell. A dart hits a set if it lies below the
element's weight, and the probability that two sets share their lowest-ranked hit equals their weighted Jaccard
similarity. Each dart also hashes to one of the signature's k buckets, so about k log k darts fill them all. The cost is
O(k log k + n) for a set of size n, rather than O(kn).
"""

import math

import numpy as np

from tracklore.llm.arrays import HASH_MULTIPLIER, mix64
from tracklore.operators.batches import expand_ranges

_FRACTION_BITS = 16
# Inverse CDF of the Poisson distribution with mean 1, mapping a 16-bit hash to a dart count.
_DART_COUNT_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(1 << _FRACTION_BITS) + 0.5) / (1 << _FRACTION_BITS),
).astype(np.uint8)


def dart_signatures(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute one signature row per set: the fingerprint of the lowest-ranked dart in each of ``num_hashes`` buckets.

    Set ``i`` consists of the distinct hashes ``elements[offsets[i]:offsets[i + 1]]``, with positive ``weights``. Empty
    sets get an all-zero signature.
    """
    num_sets = len(offsets) - 1
    set_ids = np.repeat(np.arange(num_sets), np.diff(offsets))
    total_weights = np.bincount(set_ids, weights, num_sets)
    signatures = np.zeros((num_sets, num_hashes), np.uint64)
    min_ranks = np.full((num_sets, num_hashes), np.inf)
    num_darts = num_hashes * (math.log(num_hashes) + 2)
    while len(set_ids):
        elem_idx, ranks, fingerprints = _generate_darts(
            elements, weights, num_darts / total_weights[set_ids]
        )
        buckets = (fingerprints >> np.uint64(32)).view(np.int64) * num_hashes >> 32
        flat_idx = set_ids[elem_idx] * num_hashes + buckets
        np.minimum.at(min_ranks.reshape(-1), flat_idx, ranks)
        is_min = ranks == min_ranks.reshape(-1)[flat_idx]
        signatures.reshape(-1)[flat_idx[is_min]] = fingerprints[is_min]

        pending = np.isinf(min_ranks).any(axis=1)[set_ids]
        elements = elements[pending]
        weights = weights[pending]
        set_ids = set_ids[pending]
        num_darts = 1.5 * num_darts
    return signatures


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the element index, rank and fingerprint of every dart below its element's weight and rank limit."""
    weight_bin, elem_idx = _expand_counts(np.ceil(weights))
    bin_hashes = mix64(elements[elem_idx] + weight_bin.view(np.uint64))
    rank_floor, bin_idx = _expand_counts(np.ceil(rank_limits)[elem_idx])
    cell_hashes = mix64(bin_hashes[bin_idx] + rank_floor.view(np.uint64))
    dart_idx, cell_idx = _expand_counts(
        _DART_COUNT_LOOKUP[
            (cell_hashes >> np.uint64(64 - _FRACTION_BITS)).view(np.int64)
        ]
    )
    dart_hashes = mix64(cell_hashes[cell_idx] + dart_idx.view(np.uint64))
    bin_idx = bin_idx[cell_idx]

    cell_coords = dart_hashes.view(np.uint32).reshape(-1, 2) * 2.0**-32
    ranks = rank_floor[cell_idx] + cell_coords[:, 0]
    hits = np.flatnonzero(
        (ranks < rank_limits[elem_idx][bin_idx])
        & (cell_coords[:, 1] < (weights[elem_idx] - weight_bin)[bin_idx])
    )
    return (
        elem_idx[bin_idx[hits]],
        ranks[hits],
        mix64(dart_hashes[hits] ^ HASH_MULTIPLIER),
    )


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return expand_ranges(np.zeros(len(counts), np.int64), counts.astype(np.int64))
