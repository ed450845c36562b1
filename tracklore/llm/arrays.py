"""NumPy helpers for hashing and index ranges, shared by executor-side code."""

import numpy as np

# Fibonacci hashing multiplier: 2^64 divided by the golden ratio, which is odd and has well-mixed bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with a bijective bit mixer."""
    values = values * HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= HASH_MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def extend_window_hashes(
    hashes: np.ndarray, target_size: int, current_size: int = 1
) -> np.ndarray:
    """Extend sliding-window hashes from windows of ``current_size`` elements to windows of ``target_size``."""
    while current_size < target_size:
        step = min(current_size, target_size - current_size)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        current_size += step
    return mix64(hashes)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous ranges to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def range_indexes(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the concatenated indexes of all ranges."""
    offsets = lengths_to_bounds(ends - starts)
    return np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])


def range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the indexes covered by any range. Ranges may overlap."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.subtract.at(deltas, ends, 1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def true_ranges(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of true values, split at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def find_containing_range(indexes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Map each index to the ID of its containing range, where ranges are delimited by ``offsets``."""
    return np.searchsorted(offsets, indexes, side="right") - 1


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Flag the first entry and every entry that differs from the previous one in any key."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting runs of consecutive entries that are equal in all keys."""
    return np.append(np.flatnonzero(is_run_start(*keys)), len(keys[0]))


class HashLookup:
    """Match large hash arrays against a small known set. A bitmap prefilter rejects most misses before searching."""

    def __init__(self, known: np.ndarray):
        self.known = np.unique(known)
        bits = len(self.known).bit_length() + 4
        self._shift = np.uint64(64 - bits)
        self._occupied = np.zeros(1 << bits, bool)
        self._occupied[self.known >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of matches in ``hashes`` and their indexes in the sorted ``known`` array."""
        positions = np.flatnonzero(
            self._occupied[(hashes >> self._shift).view(np.int64)]
        )
        known_idx = np.minimum(
            np.searchsorted(self.known, hashes[positions]), len(self.known) - 1
        )
        is_match = self.known[known_idx] == hashes[positions]
        return positions[is_match], known_idx[is_match]
