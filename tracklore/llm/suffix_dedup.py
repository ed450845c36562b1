"""Exact substring deduplication using suffix arrays built by bucket-pointer refinement.

Only candidate duplicate suffixes are sorted, and only up to the minimum match length: ``repeats`` partitions them
so that suffixes with the same prefix go to the same shard. The sort follows Schürmann and Stoye, "An incomplex
algorithm for fast suffix array construction" (2007), but refines all unresolved buckets of a shard in one step.
"""

import numpy as np
from pyspark.sql import DataFrame

from tracklore.llm.arrays import is_run_start, range_indexes, run_bounds
from tracklore.llm.repeats import RepeatSearch, ShardingConfig
from tracklore.llm.texts import Texts, window_start_mask


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start offset. They may overlap, never span documents, and are
    matched against the original input. Returns one row per document with ``doc_id``, ``n_bytes``, ``removed``
    (maximal byte ranges, end exclusive) and ``kept`` (binary, since a removal may split a multi-byte character).

    Null text is treated as empty, and texts are never truncated. Rows with a null ID cannot be ordered and are
    dropped. Rows with the same ID are deduplicated, keeping the lexicographically greatest text. Other columns are
    ignored, and empty input produces an empty result.
    """
    search = RepeatSearch(
        min_bytes,
        max(1, min(32, min_bytes // 3)),
        lambda texts: texts,
        later_occurrences,
        sharding,
    )
    return search.remove_from(docs).withColumnRenamed("length", "n_bytes")


def later_occurrences(texts: Texts, length: int) -> np.ndarray:
    """Return a mask of positions whose next ``length`` bytes, within one text, also occur at an earlier position."""
    encoded = texts.arrow().dictionary_encode()
    distinct = Texts.of(encoded.dictionary)
    text_ids = encoded.indices.to_numpy()
    # Identical texts have identical suffixes, so compute buckets once per distinct text.
    buckets = compute_bucket_pointers(distinct, length)[
        range_indexes(distinct.bounds[text_ids], distinct.bounds[text_ids + 1])
    ]
    suffixes = np.flatnonzero(window_start_mask(texts.bounds, length))
    buckets = buckets[suffixes]
    first_positions = np.full(len(distinct.data), len(texts.data))
    np.minimum.at(first_positions, buckets, suffixes)
    is_duplicate = np.zeros(len(texts.data), bool)
    is_duplicate[suffixes] = first_positions[buckets] < suffixes
    return is_duplicate


def compute_bucket_pointers(texts: Texts, depth: int) -> np.ndarray:
    """Return the start of each suffix's bucket in a suffix array sorted on the first ``depth`` bytes.

    Suffixes are first bucketed by up to eight leading bytes. A bucket with ``prefix_len`` bytes in common is then
    sorted on the pointers up to ``prefix_len`` bytes ahead. Those were just refined too, so the sorted depth doubles.
    """
    size, prefix_len = len(texts.data), min(8, depth)
    pointers = np.full(size + depth, -1, np.int64)
    pointers[:size] = 0
    suffixes = _split_buckets(
        pointers, np.arange(size), texts.octets(">") >> np.uint64(64 - 8 * prefix_len)
    )
    while prefix_len < depth and len(suffixes):
        offset = min(prefix_len, depth - prefix_len)
        suffixes = _split_buckets(
            pointers,
            suffixes,
            pointers[suffixes] * (size + 1) + pointers[suffixes + offset],
        )
        prefix_len += offset
    return pointers[:size]


def _split_buckets(
    pointers: np.ndarray, suffixes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Split whole buckets by order-preserving keys, update ``pointers`` in place, and return suffixes still tied."""
    order = np.argsort(keys)
    suffixes = suffixes[order]
    bounds = run_bounds(keys[order])
    starts, sizes = bounds[:-1], np.diff(bounds)
    parents = pointers[suffixes[starts]]
    parent_starts = np.maximum.accumulate(np.where(is_run_start(parents), starts, 0))
    pointers[suffixes] = np.repeat(parents + starts - parent_starts, sizes)
    return suffixes[np.repeat(sizes > 1, sizes)]
