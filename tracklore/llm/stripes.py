"""Build stripes of next-word counts within a task, serialize them for the shuffle, and merge them.

Based on Lin, "Scalable Language Processing Algorithms for the Masses" (2008). Each stripe is keyed by a *prefix*: a
group key and a sequence of words, separated by single spaces. It counts each word that follows the prefix, using the
empty word when nothing follows, so its total equals the count of the prefix itself.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from tracklore.llm.arrays import (
    lengths_to_bounds,
    is_run_start,
    find_containing_range,
    run_bounds,
)
from tracklore.llm.texts import Texts
from tracklore.operators.batches import expand_ranges

PACKED_FIELDS = ("prefixes", "sizes", "words", "counts")

# Byte lookup tables for delimiters, which phrases never cross, and for word characters.
_DELIMITERS = b".,;:!?\n\v\f\r"
_IS_DELIMITER = bytes(byte in _DELIMITERS for byte in range(256))
_IS_WORD_BYTE = bytes(byte not in _DELIMITERS + b" \t" for byte in range(256))

# Prefixes and words never contain a line feed, so it is a safe terminator for serialized values.
_LINE_TERMINATOR = b"\n"
_SIZE, _COUNT = np.dtype("<u4"), np.dtype("<u4")
_MAX_COUNT = np.iinfo(_COUNT).max


@dataclass(frozen=True)
class Stripes:
    """Stripe ``i`` has key ``prefixes[i]`` and the ``words`` and ``counts`` at ``bounds[i]:bounds[i + 1]``."""

    prefixes: pa.Array
    bounds: np.ndarray
    words: pa.Array
    counts: np.ndarray

    @classmethod
    def unpack(cls, batch: pa.RecordBatch) -> "Stripes":
        """Deserialize rows produced by ``pack`` without merging their stripes."""
        decompress = zstandard.ZstdDecompressor().decompress
        prefixes, sizes, words, counts = (
            b"".join(map(decompress, batch[name].to_pylist())) for name in PACKED_FIELDS
        )
        bounds = lengths_to_bounds(np.frombuffer(sizes, _SIZE))
        return cls(
            _split_lines(prefixes),
            bounds,
            _split_lines(words),
            np.frombuffer(counts, _COUNT).astype(np.int64),
        )

    @classmethod
    def chain(cls, parts: Sequence["Stripes"]) -> "Stripes":
        return cls(
            pa.concat_arrays([part.prefixes for part in parts]),
            lengths_to_bounds(np.concatenate([part.sizes() for part in parts])),
            pa.concat_arrays([part.words for part in parts]),
            np.concatenate([part.counts for part in parts]),
        )

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def totals(self) -> np.ndarray:
        return np.diff(lengths_to_bounds(self.counts)[self.bounds])

    def merged(self) -> "Stripes":
        """Merge stripes with the same prefix by summing their counts per word."""
        prefixes = self.prefixes.dictionary_encode()
        words = self.words.dictionary_encode()
        vocab_size = len(words.dictionary)
        keys = np.repeat(
            prefixes.indices.to_numpy().astype(np.int64) * vocab_size, self.sizes()
        )
        keys += words.indices.to_numpy()
        order = np.argsort(keys)
        keys = keys[order]
        run_starts = np.flatnonzero(is_run_start(keys))
        counts = np.add.reduceat(self.counts[order], run_starts)
        return _stripes_from_keys(
            keys[run_starts], counts, prefixes.dictionary, words.dictionary
        )

    def pack(self, shards: np.ndarray) -> pa.RecordBatch:
        """Serialize to one compressed row per ``shard``, containing the stripe entries assigned to that shard.

        Most stripes have a single entry, so a row per stripe would be several times larger than its payload.
        """
        order = np.argsort(shards * len(shards) + np.arange(len(shards)))
        order, counts = _split_oversized_counts(order, self.counts[order])
        shards = shards[order]
        stripe_idx = np.repeat(np.arange(len(self.prefixes)), self.sizes())[order]
        entry_bounds = run_bounds(shards)
        stripe_bounds = run_bounds(shards, stripe_idx)
        shard_stripe_bounds = np.searchsorted(stripe_bounds, entry_bounds)
        columns = [
            _compress_lines(
                self.prefixes.take(stripe_idx[stripe_bounds[:-1]]), shard_stripe_bounds
            ),
            _compress(np.diff(stripe_bounds).astype(_SIZE), shard_stripe_bounds),
            _compress_lines(self.words.take(order), entry_bounds),
            _compress(counts.astype(_COUNT), entry_bounds),
        ]
        return pa.record_batch(
            [shards[entry_bounds[:-1]], *columns], ["shard", *PACKED_FIELDS]
        )


def count_stripes(
    group_keys: pa.Array, texts: pa.Array, max_length: int
) -> Iterator[Stripes]:
    """Yield the stripes for each prefix length from 1 to ``max_length`` words.

    ASCII letters are lowercased. Group keys must not contain spaces or line feeds.
    """
    words = Texts.of(pc.ascii_lower(texts)).words(_IS_WORD_BYTE)
    delimiter_offsets = np.flatnonzero(
        np.frombuffer(words.texts.data.tobytes().translate(_IS_DELIMITER), bool)
    )
    is_segment_start = np.zeros(len(words.starts) + 1, bool)
    is_segment_start[np.searchsorted(words.starts, delimiter_offsets)] = (
        is_segment_start[words.bounds]
    ) = True

    tokens = words.spelled().dictionary_encode()
    groups = group_keys.cast(pa.binary()).dictionary_encode()
    vocab = pa.concat_arrays([tokens.dictionary, pa.array([b""])])
    empty_id = len(tokens.dictionary)
    successor_ids = np.where(
        is_segment_start[1:], empty_id, np.roll(tokens.indices.to_numpy(), -1)
    )

    # For each occurrence of a prefix, track the prefix ID and the next word's ID and position.
    prefixes = groups.dictionary
    prefix_ids = np.repeat(
        groups.indices.to_numpy().astype(np.int64), np.diff(words.bounds)
    )
    next_ids = tokens.indices.to_numpy()
    positions = np.arange(len(words.starts))
    for length in range(max_length + 1):
        keys, inverse, counts = np.unique(
            prefix_ids * len(vocab) + next_ids, return_inverse=True, return_counts=True
        )
        stripes = _stripes_from_keys(keys, counts, prefixes, vocab)
        if length:
            yield stripes
        if length < max_length:
            prefixes = pc.binary_join_element_wise(
                prefixes.take(keys // len(vocab)), stripes.words, b" "
            )
            prefix_ids = inverse[next_ids != empty_id]
            positions = positions[next_ids != empty_id]
            next_ids = successor_ids[positions]
            positions = positions + 1


def filter_frequent_stripes(
    stripes: Stripes, min_count: int, partial: np.ndarray
) -> pa.RecordBatch:
    """Return ``prefix``, ``total`` and the ``next_words`` map, dropping stripes and words below ``min_count``.

    A ``partial`` stripe is one of several segments, so it is returned regardless of its total.
    """
    totals = stripes.totals()
    stripe_idx = np.flatnonzero((totals >= min_count) | partial)
    entries = np.flatnonzero(
        (stripes.counts >= min_count) & (pc.binary_length(stripes.words).to_numpy() > 0)
    )
    offsets = np.append(
        np.searchsorted(find_containing_range(entries, stripes.bounds), stripe_idx),
        len(entries),
    ).astype(np.int32)
    next_words = pa.MapArray.from_arrays(
        offsets, stripes.words.take(entries), stripes.counts[entries]
    )
    return pa.record_batch(
        {
            "prefix": stripes.prefixes.take(stripe_idx),
            "total": totals[stripe_idx],
            "next_words": next_words,
        }
    )


def build_group_stripes(stripes: Stripes) -> Stripes:
    """Sum the totals of the given unigram stripes into one stripe per group, keyed by the group key alone."""
    unigrams = np.flatnonzero(pc.count_substring(stripes.prefixes, " ").to_numpy() == 1)
    keys = pc.list_element(pc.split_pattern(stripes.prefixes.take(unigrams), " "), 0)
    return Stripes(
        keys,
        np.arange(len(unigrams) + 1),
        pa.repeat(b"", len(unigrams)),
        stripes.totals()[unigrams],
    ).merged()


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a non-negative hash of each prefix or word."""
    lines = Texts.of(pc.binary_join_element_wise(values, b"", _LINE_TERMINATOR))
    return (
        lines.span_hashes(lines.bounds[:-1], lines.bounds[1:]) >> np.uint64(2)
    ).view(np.int64)


def _stripes_from_keys(
    keys: np.ndarray, counts: np.ndarray, prefixes: pa.Array, words: pa.Array
) -> Stripes:
    """Build stripes from sorted distinct keys encoded as ``prefix_id * len(words) + word_id``."""
    prefix_ids, word_ids = np.divmod(keys, max(1, len(words)))
    bounds = run_bounds(prefix_ids)
    return Stripes(
        prefixes.take(prefix_ids[bounds[:-1]]), bounds, words.take(word_ids), counts
    )


def _split_oversized_counts(
    entries: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split counts that would overflow the packed type into multiple entries, which the next merge sums again."""
    if counts.max(initial=0) <= _MAX_COUNT:
        return entries, counts
    chunk_idx, entry_idx = expand_ranges(
        np.zeros_like(counts), -(-counts // _MAX_COUNT)
    )
    return entries[entry_idx], np.minimum(
        counts[entry_idx] - chunk_idx * _MAX_COUNT, _MAX_COUNT
    )


def _compress(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(
        [compress(values[start:end]) for start, end in pairwise(bounds.tolist())],
        pa.binary(),
    )


def _compress_lines(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    lines = Texts.of(pc.binary_join_element_wise(values, b"", _LINE_TERMINATOR))
    return _compress(lines.data, lines.bounds[bounds])


def _split_lines(data: bytes) -> pa.Array:
    return pc.split_pattern(pa.array([data]), _LINE_TERMINATOR).values[:-1]
