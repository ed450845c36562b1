"""Batched Smith-Waterman local alignment of word sequence pairs."""

from typing import NamedTuple

import numpy as np

from tracklore.llm.arrays import lengths_to_bounds
from tracklore.operators.batches import expand_ranges

MATCH, MISMATCH, GAP = 2, -1, -1


class Ranges(NamedTuple):
    """A batch of non-empty sequences, where pair ``i`` uses ``values[starts[i]:ends[i]]``."""

    values: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def align_locally(
    queries: Ranges, passages: Ranges
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each pair's best local alignment as a score and start and end offsets into ``passages.values``.

    Ties are broken by earliest end, then latest start. The scoring matrices of all pairs are concatenated horizontally
    and filled one row (query word) at a time. Each cell is encoded as ``score * scale + start_column``, so a single
    maximum propagates both values.
    """
    order = np.argsort(queries.starts - queries.ends, kind="stable")
    heights = (queries.ends - queries.starts)[order]
    widths = (passages.ends - passages.starts)[order]
    positions, pair_ids = expand_ranges(passages.starts[order], widths)
    offsets = lengths_to_bounds(widths)
    scale = int(widths.max()) + 1
    columns = np.arange(len(positions)) - offsets[pair_ids]
    words = passages.values[positions]
    query_starts = queries.starts[order][pair_ids]
    # This bias reduces horizontal gap scoring to a cumulative maximum. A per-pair offset stops it from crossing pairs.
    bias = (
        np.arange(len(positions)) * -GAP
        + lengths_to_bounds(heights * MATCH + 1)[pair_ids]
    ) * scale

    row, best = columns + 1, columns + 1
    for i in range(int(heights[0])):
        num_active = np.searchsorted(-heights, -i)
        cells = slice(0, offsets[num_active])
        diagonal = np.roll(row[cells], 1)
        diagonal[offsets[:num_active]] = 0
        diagonal += np.where(
            words[cells] == queries.values[query_starts[cells] + i],
            MATCH * scale,
            MISMATCH * scale,
        )
        candidates = np.maximum(
            np.maximum(diagonal, row[cells] + GAP * scale), columns[cells] + 1
        )
        row = np.maximum.accumulate(candidates + bias[cells]) - bias[cells]
        np.maximum(best[cells], row, out=best[cells])

    scores = np.maximum.reduceat(best // scale, offsets[:-1])
    best_idx = np.flatnonzero(best // scale == scores[pair_ids])
    best_idx = best_idx[np.searchsorted(best_idx, offsets[:-1])]
    inverse = np.argsort(order)
    return (
        scores[inverse],
        passages.starts + (best[best_idx] % scale)[inverse],
        (positions[best_idx] + 1)[inverse],
    )
