"""Tokenize documents and pack them into training sequences with sum-of-squares bin packing.

The algorithm (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006) counts open sequences by
remaining capacity (gap) and places each chunk so as to minimize the sum of the squared counts. This keeps gaps of
all sizes available, so later chunks find exact fits. With a finite corpus those gaps would end up unused, so this
variant packs chunks longest first and opens a new sequence only when a chunk fits in no existing one. The state is
one count per gap, so chunks stream through each task and the tokens are shuffled only once.
"""

import math
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracklore.llm.arrays import lengths_to_bounds
from tracklore.llm.encoding import Encoder
from tracklore.llm.sharing import releasing_memory, share
from tracklore.llm.tables import select_id_and_text
from tracklore.llm.texts import Texts, slice_text_batches
from tracklore.operators.batches import expand_ranges

DEFAULT_TOKENIZER = "word_bpe_49k.json"
TOKEN_TYPE = np.dtype("<u4")

# Each shard leaves about one sequence partly empty, and is sorted by one task.
DOCS_PER_SHARD = 16_384

_SLICE_BYTES = 2 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_tokens: int = 4096,
    eos_token_id: int = 1,
) -> DataFrame:
    """Run ``tokenize_and_chunk`` and ``pack_chunks``, returning each chunk with its tokens, sequence and offset."""
    return pack_chunks(
        tokenize_and_chunk(docs, tokenizer_path, max_tokens, eos_token_id),
        max_tokens,
        compute_shard_count(docs),
    )


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_tokens: int = 4096,
    eos_token_id: int = 1,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split the result into chunks if it exceeds ``max_tokens``.

    The tokenizer is loaded from a ``tokenizers`` library file, by default in ``$TOKENIZER_DIR``. Returns ``doc_id``,
    ``piece`` (zero-based chunk index), ``start`` (token offset), ``length`` and ``ids`` (little-endian 32-bit).

    A null or empty text produces one chunk containing only the EOS token. Rows with a null or duplicate id are
    chunked independently, other columns are ignored, and empty input returns an empty result.
    """
    tokenizer_json = Path(
        tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    encoder = share(docs.sparkSession, Encoder(tokenizer_json))

    @releasing_memory
    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            token_ids, bounds = encoder.value.encode(batch["text"])
            token_ids = np.insert(token_ids, bounds[1:], eos_token_id)
            doc_lengths = np.diff(bounds) + 1
            chunk_idx, doc_idx = expand_ranges(
                np.zeros_like(doc_lengths), -(-doc_lengths // max_tokens)
            )
            chunk_starts = chunk_idx * max_tokens
            chunk_lengths = np.minimum(doc_lengths[doc_idx] - chunk_starts, max_tokens)
            chunk_bytes = Texts(
                token_ids.astype(TOKEN_TYPE).view(np.uint8),
                lengths_to_bounds(chunk_lengths) * TOKEN_TYPE.itemsize,
            ).arrow()
            columns = [
                batch["doc_id"].take(doc_idx),
                chunk_idx.astype(np.int32),
                chunk_starts,
                chunk_lengths,
                chunk_bytes,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "piece", "start", "length", "ids"]
            )

    return select_id_and_text(docs).mapInArrow(
        chunk_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def compute_shard_count(docs: DataFrame) -> int:
    return max(1, math.ceil(docs.count() / DOCS_PER_SHARD))


def pack_chunks(chunks: DataFrame, max_tokens: int, shards: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and a contiguous ``offset``. Its ``length`` must be 1 to ``max_tokens``.

    Chunks are hash-partitioned into ``shards`` by ``doc_id`` and ``piece``, then packed longest first. Ties between
    sequences go to the smallest gap, and chunks of equal length are ordered by their other columns, so task retries
    are deterministic. All columns are preserved, except that any existing ``sequence_id`` or ``offset`` is replaced.
    """
    chunks = chunks.drop("sequence_id", "offset")
    shard_id = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards))
    partitioned = chunks.withColumn("sequence_id", shard_id).repartitionById(
        shards, F.col("sequence_id").cast("int")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(max_tokens)
        for batch in batches:
            local_ids, offsets = np.array(
                [packer.place(length) for length in batch["length"].to_pylist()],
                np.int64,
            ).T
            sequence_ids = pa.array(
                local_ids * shards + batch["sequence_id"].to_numpy()
            )
            packed_batch = batch.drop_columns("sequence_id").append_column(
                "sequence_id", sequence_ids
            )
            yield packed_batch.append_column("offset", pa.array(offsets))

    schema = (
        StructType([*chunks.schema]).add("sequence_id", "long").add("offset", "long")
    )
    return partitioned.sortWithinPartitions(
        F.desc("length"), *chunks.columns
    ).mapInArrow(pack_partition, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` and the ``offsets`` where attention should reset.

    Expects the output of ``pack_documents``, which for any input has no nulls in these columns and no duplicate
    offsets within a sequence. Other columns are ignored, and empty input returns an empty result.
    """
    grouped = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    return grouped.select(
        "sequence_id", token_ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


class SumOfSquaresPacker:
    """Online bin packer that assigns chunks one at a time to fixed-capacity sequences."""

    def __init__(self, capacity: int):
        self._capacity, self._opened = capacity, 0
        self._by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
        # Change in the sum of squares when a sequence leaves or enters a gap bucket. Full sequences are excluded.
        self._leaving = np.full(capacity + 1, np.inf)
        self._entering = np.ones(capacity + 1)
        self._entering[0] = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a chunk and return its sequence index and its offset within that sequence."""
        if not 1 <= length <= self._capacity:
            raise ValueError(f"a piece has 1 to {self._capacity} tokens, not {length}")
        gap = length + int((self._leaving[length:] + self._entering[:-length]).argmin())
        if self._by_gap[gap]:
            sequence_idx = self._by_gap[gap].pop()
            self._recount(gap)
        else:
            gap, sequence_idx, self._opened = (
                self._capacity,
                self._opened,
                self._opened + 1,
            )
        if remaining := gap - length:
            self._by_gap[remaining].append(sequence_idx)
            self._recount(remaining)
        return sequence_idx, self._capacity - gap

    def _recount(self, gap: int) -> None:
        count = len(self._by_gap[gap])
        self._leaving[gap], self._entering[gap] = (
            1 - 2 * count if count else np.inf
        ), 2 * count + 1
