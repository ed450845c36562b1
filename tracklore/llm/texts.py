"""Flat array views of the bytes and words in an Arrow text column, avoiding a Python object per word."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tracklore.llm.arrays import (
    lengths_to_bounds,
    extend_window_hashes,
    range_indexes,
    run_bounds,
    mix64,
    true_ranges,
)

# Lookup tables for word bytes. All non-ASCII bytes count as part of a word.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
LETTER_OR_DIGIT = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# Tasks process rows in slices of about this size to bound memory usage.
SLICE_BYTES = 1 << 20

_LONG_SPAN = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch],
    slice_bytes: int = SLICE_BYTES,
    row_bytes: int = 0,
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into slices of about ``slice_bytes``, counting ``text`` plus ``row_bytes`` per row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + row_bytes
        for start, end in pairwise(
            run_bounds(lengths_to_bounds(sizes)[1:] // slice_bytes)
        ):
            yield batch.slice(start, end - start)


def build_list_array(bounds: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


@dataclass(frozen=True)
class Texts:
    """Texts stored in a contiguous UTF-8 buffer: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a view of a string or binary column, which must not contain nulls."""
        array = column.cast(pa.large_binary())
        array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
        if not len(array):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.bounds) - 1, buffers
        ).cast(pa.binary())

    def words(self, word_bytes: bytes = NOT_SPACE) -> "Words":
        starts, ends = true_ranges(
            np.frombuffer(self.data.tobytes().translate(word_bytes), bool), self.bounds
        )
        return Words(self, starts, ends, np.searchsorted(starts, self.bounds))

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Extract each byte range as a separate text."""
        return Texts(
            self.data[range_indexes(starts, ends)], lengths_to_bounds(ends - starts)
        )

    def keeping(self, mask: np.ndarray) -> "Texts":
        """Filter each text to the bytes selected by ``mask``."""
        byte_idx = np.flatnonzero(mask)
        return Texts(self.data[byte_idx], np.searchsorted(byte_idx, self.bounds))

    def octets(self, byte_order: str = "<") -> np.ndarray:
        """Read the eight bytes at each position as a uint64, zero-padding past the end of the buffer."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), f"{byte_order}u8", padded, strides=(1,))

    def gram_hashes(self, length: int) -> np.ndarray:
        """Hash every n-gram of ``length`` bytes, including those that cross text boundaries."""
        prefix_len = min(length, 8)
        prefixes = (
            self.octets()[: max(0, len(self.data) - prefix_len + 1)]
            & _LOW_BYTE_MASKS[prefix_len]
        )
        return extend_window_hashes(prefixes, length, prefix_len)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range. Ranges must be non-empty."""
        octets, lengths = self.octets(), ends - starts
        hashes = mix64(
            octets[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_SPAN, 8):
            remaining = lengths[pending] - offset
            chunks = (
                octets[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending]) + chunks
            pending = pending[remaining > 8]
        for span in pending:
            hashes[span] = xxhash.xxh3_64_intdigest(
                self.data[starts[span] : ends[span]]
            )
        return mix64(hashes)


@dataclass(frozen=True)
class Words:
    """Words stored as byte ranges into ``texts``. The words of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return self.texts.span_hashes(self.starts, self.ends)

    def gram_hashes(self, length: int) -> np.ndarray:
        """Hash every n-gram of ``length`` words, including those that cross text boundaries."""
        return extend_window_hashes(self.hashes(), length)

    def spelled(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return self.texts.excerpts(self.starts, self.ends).arrow()

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Extract each word range as a separate text, with one space after each word."""
        return self._spaced(
            range_indexes(starts, ends), lengths_to_bounds(ends - starts)
        )

    def keeping(self, mask: np.ndarray) -> Texts:
        """Filter each text to the words selected by ``mask``, with one space after each word."""
        word_idx = np.flatnonzero(mask)
        return self._spaced(word_idx, np.searchsorted(word_idx, self.bounds))

    def _spaced(self, word_idx: np.ndarray, bounds: np.ndarray) -> Texts:
        starts = self.starts[word_idx]
        ends = self.ends[word_idx] + 1
        data = self.texts.data.take(range_indexes(starts, ends), mode="clip")
        offsets = lengths_to_bounds(ends - starts)
        data[offsets[1:] - 1] = ord(" ")
        return Texts(data, offsets[bounds])


def tokenize_lowercase(
    column: pa.Array | pa.ChunkedArray, word_bytes: bytes = LETTER_OR_DIGIT
) -> Words:
    """Lowercase a string column and split it into words, dropping ASCII punctuation by default."""
    return Texts.of(pc.utf8_lower(column)).words(word_bytes)


def window_start_mask(bounds: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the start positions where a window of ``length`` units fits within a single text."""
    mask = np.ones(bounds[-1], bool)
    mask[
        range_indexes(np.maximum(bounds[1:] - length + 1, bounds[:-1]), bounds[1:])
    ] = False
    return mask
