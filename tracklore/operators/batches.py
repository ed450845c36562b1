"""Vectorized NumPy processing of many small groups per batch."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[pd.DataFrame, np.ndarray], pd.DataFrame],
    schema: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Apply ``func(pdf, bounds)`` to sorted batches of complete groups. The caller must bound the group size.

    Group ``i`` of a batch spans the rows ``bounds[i]:bounds[i + 1]``. ``applyInPandas`` would make one Python
    call per group, and that overhead dominates when groups have only a few dozen rows.

    Input that is already partitioned by ``keys`` into ``num_partitions`` partitions is not shuffled again.
    """
    keys = list(keys)

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending_group = None
        for pdf in batches:
            if pending_group is not None:
                pdf = pd.concat([pending_group, pdf], ignore_index=True)
            starts = _find_group_starts(pdf, keys)
            if len(starts) > 1:
                yield func(pdf.iloc[: starts[-1]], starts)
            pending_group = pdf.iloc[starts[-1] :].reset_index(drop=True)
        if pending_group is not None:
            yield func(pending_group, np.array([0, len(pending_group)]))

    partitioned = (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )
    return partitioned.sortWithinPartitions(*keys, *order_by).mapInPandas(
        process_partition, schema
    )


def get_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group id of each row in a batch."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated indexes of the given ranges and the range id of each index."""
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    offsets = np.cumsum(lengths) - lengths
    return starts[range_ids] + np.arange(len(range_ids)) - offsets[range_ids], range_ids


def argmin_per_group(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the index of each group's first minimum. Group ids must be sorted and consecutive from 0."""
    starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
    min_indexes = np.flatnonzero(
        values == np.minimum.reduceat(values, starts)[group_ids]
    )
    return min_indexes[np.diff(group_ids[min_indexes], prepend=-1) > 0]


def _find_group_starts(pdf: pd.DataFrame, keys: list[str]) -> np.ndarray:
    is_group_start = np.zeros(len(pdf), dtype=bool)
    is_group_start[0] = True
    for key in keys:
        values = pdf[key].to_numpy()
        is_group_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_group_start)
