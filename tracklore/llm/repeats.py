"""Find duplicate windows across a corpus without shuffling a row or a hash per window.

A window's *anchor* is its minimizer: the smallest hash of the n-grams it contains (Roberts et al. 2004). Identical
windows have the same anchor, and adjacent windows usually do too, so a text splits into a small number of window
*ranges* with one anchor each. The job runs as a single Spark plan:

1. Hash-partition the documents into blocks of a few megabytes. This is the only shuffle of full texts.
2. Aggregate the distinct anchors of each block to find those that occur in multiple blocks.
3. Deduplicate within each block, then route the remaining ranges with shared anchors to their anchor's shard.
   An anchor with too many distinct contexts is a hot key (``crowded``), so its windows are routed individually.
4. Find the remaining duplicates in each shard and remove them from the blocks.

Hashes are used only for routing. The operator's ``find`` function checks equality on the text itself.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tracklore.llm.arrays import (
    is_run_start,
    find_containing_range,
    range_indexes,
    range_mask,
    run_bounds,
    true_ranges,
)
from tracklore.llm.tables import select_id_and_text, get_shuffle_partitions
from tracklore.llm.texts import Texts, Words, build_list_array, window_start_mask

Units = Texts | Words

# An anchor is the upper 48 bits of a hash, leaving the lower 16 for a position or a fingerprint.
_LOW_BITS = np.uint64(0xFFFF)
_WINDOWS_PER_CHUNK = 1 << 15

# Blocks emit few anchors, so one count shard can handle many blocks. Their ranges overlap and need more shards.
_BLOCKS_PER_COUNT_SHARD = 16
_SEARCH_SHARDS_PER_BLOCK = 3

# A range of windows in one document: either a candidate with its text, or a confirmed duplicate with null text.
_RANGES_SCHEMA = (
    "route bigint, doc_id bigint, start bigint, windows bigint, text binary"
)
_RESULT_SCHEMA = "doc_id bigint, length bigint, removed array<struct<start:bigint,end:bigint>>, kept binary"


@dataclass(frozen=True)
class ShardingConfig:
    """Settings that control how much data each task processes. They do not affect the result.

    An anchor with more than ``max_variants`` distinct ranges is a hot key. With more than ``fan_in`` blocks, ranges
    are first deduplicated in salted shards, so no shard receives a copy from every block. Each task processes about
    ``groups_per_task`` blocks or shards, so a larger corpus gets more tasks rather than larger ones.
    """

    block_bytes: int = 2 << 20
    max_variants: int = 2_000
    fan_in: int = 16_384
    groups_per_task: int = 16

    def grouped(self, df: DataFrame, key: str, num_groups: int) -> GroupedData:
        """Repartition and group by a key with ``num_groups`` values. Inputs with equal counts are co-partitioned."""
        num_partitions = max(
            get_shuffle_partitions(df), math.ceil(num_groups / self.groups_per_task)
        )
        return df.repartition(num_partitions, key).groupBy(key)


@dataclass(frozen=True)
class RepeatSearch:
    """A search for duplicate windows of ``window`` units (bytes or words), anchored on n-grams of ``gram`` units.

    ``cut`` splits texts into units. ``find`` takes the units of texts in corpus order and the window length, and
    returns a mask of the start positions of windows that also occur earlier.
    """

    window: int
    gram: int
    cut: Callable[[Texts], Units]
    find: Callable[[Units, int], np.ndarray]
    sharding: ShardingConfig

    def remove_from(self, docs: DataFrame) -> DataFrame:
        """Remove duplicates, returning ``length`` in units, maximal ``removed`` ranges and ``kept`` text per doc."""
        if not 2 <= self.window <= _WINDOWS_PER_CHUNK:
            raise ValueError(
                f"a window has 2 to {_WINDOWS_PER_CHUNK} units, not {self.window}"
            )
        docs = select_id_and_text(docs).filter("doc_id IS NOT NULL")
        total_bytes = docs.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
        partitions = get_shuffle_partitions(docs)
        min_blocks = math.ceil(total_bytes / self.sharding.block_bytes)
        num_blocks = max(partitions, min_blocks)
        count_shards = max(partitions, min_blocks // _BLOCKS_PER_COUNT_SHARD)
        search_shards = max(partitions, min_blocks * _SEARCH_SHARDS_PER_BLOCK)
        grouped = self.sharding.grouped

        def group_by_block(df: DataFrame) -> GroupedData:
            return grouped(
                df.withColumn("block", _hash_bucket(num_blocks, "doc_id")),
                "block",
                num_blocks,
            )

        anchor_stats = group_by_block(docs).applyInArrow(
            lambda block: self._report_anchors(block, count_shards),
            "shard bigint, block bigint, keys array<bigint>, other_variants array<int>",
        )
        shared_anchors = grouped(anchor_stats, "shard", count_shards).applyInArrow(
            lambda shard: self._take_census(shard),
            "block bigint, anchors array<bigint>, crowded array<boolean>",
        )
        ranges = (
            group_by_block(select_id_and_text(docs))
            .cogroup(grouped(shared_anchors, "block", num_blocks))
            .applyInArrow(
                lambda block, anchors: self._search_block(block, anchors),
                _RANGES_SCHEMA,
            )
        )
        for num_salts in _salts_by_level(num_blocks, self.sharding.fan_in):
            shard = _hash_bucket(
                search_shards, "route", _hash_bucket(num_salts, "doc_id")
            )
            shards = grouped(ranges.withColumn("shard", shard), "shard", search_shards)
            ranges = shards.applyInArrow(
                lambda table: self._search_shard(table), _RANGES_SCHEMA
            )
        duplicates = ranges.filter("text IS NULL").select("doc_id", "start", "windows")
        cogrouped = group_by_block(select_id_and_text(docs)).cogroup(
            group_by_block(duplicates)
        )
        return cogrouped.applyInArrow(
            lambda block, matches: self._cut_out(block, matches), _RESULT_SCHEMA
        )

    def _open(self, block: pa.Table) -> tuple[np.ndarray, Units]:
        """Return a block's sorted distinct IDs and the units of the lexicographically greatest text for each."""
        order = pc.sort_indices(
            block, [("doc_id", "ascending"), ("text", "descending")]
        ).to_numpy()
        ids = block["doc_id"].to_numpy()[order]
        return ids[is_run_start(ids)], self.cut(
            Texts.of(block["text"].take(order[is_run_start(ids)]))
        )

    def _report_anchors(self, block: pa.Table, num_shards: int) -> pa.Table:
        """Emit each distinct anchor with the fingerprint of one of its ranges and the count of other variants."""
        ranges = _MinimizerRanges(self._open(block)[1], self.window, self.gram)
        variants = np.sort(
            ranges.anchors | ranges.fingerprints(ranges.starts, ranges.ends) & _LOW_BITS
        )
        variants = variants[is_run_start(variants)]
        bounds = run_bounds(variants & ~_LOW_BITS)
        keys = variants[bounds[:-1]]
        other_variants = (np.diff(bounds) - 1).astype(np.int32)
        shard_ids = (keys >> np.uint64(16)).view(np.int64) % num_shards
        stats = _group_into_lists(
            "shard", shard_ids, keys=keys.view(np.int64), other_variants=other_variants
        )
        return stats.add_column(1, "block", pa.repeat(block["block"][0], len(stats)))

    def _take_census(self, stats: pa.Table) -> pa.Table:
        """Return the anchors that each block shares with other blocks, flagging hot keys as ``crowded``."""
        keys = pc.list_flatten(stats["keys"]).to_numpy().view(np.uint64)
        order = np.argsort(keys)
        keys = keys[order]
        other_variants = pc.list_flatten(stats["other_variants"]).to_numpy()[order]
        blocks = np.repeat(
            stats["block"].to_numpy(), pc.list_value_length(stats["keys"]).to_numpy()
        )[order]
        anchors = keys & ~_LOW_BITS
        anchor_idx = np.cumsum(is_run_start(anchors)) - 1
        is_shared = np.bincount(anchor_idx)[anchor_idx] > 1
        is_hot = (
            np.bincount(anchor_idx, is_run_start(keys) + other_variants)[anchor_idx]
            > self.sharding.max_variants
        )
        return _group_into_lists(
            "block",
            blocks[is_shared],
            anchors=anchors[is_shared].view(np.int64),
            crowded=is_hot[is_shared],
        )

    def _search_block(self, block: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        """Return the duplicates within a block, plus candidate ranges that may also occur in other blocks."""
        ids, units = self._open(block)
        ranges = _MinimizerRanges(units, self.window, self.gram)
        starts, ends = true_ranges(
            ranges.windows_of(ranges.recurring_anchors()), units.bounds
        )
        is_duplicate = np.zeros(units.bounds[-1], bool)
        candidates = self.cut(units.excerpts(starts, ends + self.window - 1))
        is_duplicate[
            range_indexes(starts, ends + self.window - 1)[
                self.find(candidates, self.window)
            ]
        ] = True

        anchors = pc.list_flatten(shared_anchors["anchors"]).to_numpy().view(np.uint64)
        is_hot = ranges.windows_of(
            anchors[pc.list_flatten(shared_anchors["crowded"]).to_numpy()]
        )
        split_points = np.concatenate([ranges.starts, np.flatnonzero(is_hot)])
        starts, ends = true_ranges(
            ranges.windows_of(anchors) & ~is_duplicate, split_points
        )
        range_anchors = ranges.anchors[find_containing_range(starts, ranges.starts)]
        routes = np.where(
            is_hot[starts], ranges.fingerprints(starts, ends), range_anchors
        ).view(np.int64)
        text = units.excerpts(starts, ends + self.window - 1).arrow()
        doc_idx = find_containing_range(starts, units.bounds)
        outgoing = _build_ranges_table(
            routes, ids[doc_idx], starts - units.bounds[doc_idx], ends - starts, text
        )
        return pa.concat_tables(
            [
                outgoing,
                _build_repeated_ranges(is_duplicate, units, ids, np.zeros_like(ids)),
            ]
        )

    def _search_shard(self, ranges: pa.Table) -> pa.Table:
        """Return known and newly found duplicates, plus candidates that still contain a window's first occurrence."""
        ranges = ranges.drop_columns("shard")
        corpus_order = [("doc_id", "ascending"), ("start", "ascending")]
        candidates = ranges.filter(pc.is_valid(ranges["text"])).sort_by(corpus_order)
        units = self.cut(Texts.of(candidates["text"]))
        is_duplicate = self.find(units, self.window)
        first_starts, _ = true_ranges(
            window_start_mask(units.bounds, self.window) & ~is_duplicate, units.bounds
        )
        unresolved = candidates.take(
            np.unique(find_containing_range(first_starts, units.bounds))
        )
        duplicates = _build_repeated_ranges(
            is_duplicate,
            units,
            candidates["doc_id"].to_numpy(),
            candidates["start"].to_numpy(),
        )
        return pa.concat_tables(
            [
                ranges.filter(pc.is_null(ranges["text"])),
                duplicates.cast(ranges.schema),
                unresolved,
            ]
        )

    def _cut_out(self, block: pa.Table, duplicates: pa.Table) -> pa.Table:
        ids, units = self._open(block)
        starts = (
            units.bounds[np.searchsorted(ids, duplicates["doc_id"].to_numpy())]
            + duplicates["start"].to_numpy()
        )
        is_removed = range_mask(
            starts,
            starts + duplicates["windows"].to_numpy() + self.window - 1,
            units.bounds[-1],
        )
        starts, ends = true_ranges(is_removed, units.bounds)
        doc_starts = units.bounds[find_containing_range(starts, units.bounds)]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": ids,
                "length": np.diff(units.bounds),
                "removed": build_list_array(
                    np.searchsorted(starts, units.bounds), spans
                ),
                "kept": units.keeping(~is_removed).arrow(),
            }
        )


class _MinimizerRanges:
    """Ranges of consecutive window starts whose anchor comes from the same n-gram.

    Ties go to the leftmost n-gram, so a range never contains two identical windows.
    """

    def __init__(self, units: Units, window_size: int, ngram_size: int):
        hashes = units.gram_hashes(ngram_size)
        self._grams = window_size - ngram_size + 1
        self._size = units.bounds[-1]
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes, out=self._sums[1:])
        chunk_starts = np.arange(0, self._size - window_size + 1, _WINDOWS_PER_CHUNK)
        for start in chunk_starts:
            chunk = hashes[start : start + _WINDOWS_PER_CHUNK + self._grams - 1]
            minimizers = _sliding_minimum(
                chunk & ~_LOW_BITS | np.arange(len(chunk), dtype=np.uint64), self._grams
            )
            hashes[start : start + len(minimizers)] = minimizers
        split_points = np.concatenate([run_bounds(hashes), chunk_starts])
        self.starts, self.ends = true_ranges(
            window_start_mask(units.bounds, window_size), split_points
        )
        self.anchors = hashes[self.starts] & ~_LOW_BITS

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the text covered by each range of windows."""
        return self._sums[ends + self._grams - 1] - self._sums[starts]

    def recurring_anchors(self) -> np.ndarray:
        anchors = np.sort(self.anchors)
        return anchors[~is_run_start(anchors)]

    def windows_of(self, anchors: np.ndarray) -> np.ndarray:
        """Return a mask of the start positions of windows with any of the given anchors."""
        is_selected = np.isin(self.anchors, anchors)
        return range_mask(self.starts[is_selected], self.ends[is_selected], self._size)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _hash_bucket(num_buckets: int, *keys: Column | str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets))


def _salts_by_level(num_blocks: int, fan_in: int) -> list[int]:
    salt_counts = [math.ceil(num_blocks / fan_in)]
    while salt_counts[-1] > 1:
        salt_counts.append(math.ceil(salt_counts[-1] / fan_in))
    return salt_counts


def _group_into_lists(
    key_name: str, group_keys: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Collect values into lists with one row per key, which is much cheaper to shuffle than one row per value."""
    order = np.argsort(group_keys)
    bounds = run_bounds(group_keys[order])
    lists = {
        column: build_list_array(bounds, values[order])
        for column, values in columns.items()
    }
    return pa.table({key_name: group_keys[order[bounds[:-1]]], **lists})


def _build_ranges_table(
    routes: np.ndarray,
    ids: np.ndarray,
    starts: np.ndarray,
    windows: np.ndarray,
    text: pa.Array,
) -> pa.Table:
    return pa.table(
        {
            "route": routes,
            "doc_id": ids,
            "start": starts,
            "windows": windows,
            "text": text,
        }
    )


def _build_repeated_ranges(
    is_duplicate: np.ndarray, units: Units, ids: np.ndarray, text_offsets: np.ndarray
) -> pa.Table:
    """Convert a mask of duplicate windows to ranges, given each text's document ID and offset in that document."""
    starts, ends = true_ranges(is_duplicate, units.bounds)
    text_idx = find_containing_range(starts, units.bounds)
    offsets = starts - units.bounds[text_idx] + text_offsets[text_idx]
    return _build_ranges_table(
        ids[text_idx],
        ids[text_idx],
        offsets,
        ends - starts,
        pa.nulls(len(starts), pa.binary()),
    )
