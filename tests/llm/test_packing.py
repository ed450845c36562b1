"""Tests that sequence packing round-trips token ids exactly and that chunk placement matches brute force."""

import math
import os
import random
import zlib
from collections import Counter
from itertools import accumulate, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import records, run_sql
from tracklore.llm.encoding import Encoder
from tracklore.llm.packing import (
    DEFAULT_TOKENIZER,
    TOKEN_TYPE,
    SumOfSquaresPacker,
    assemble_sequences,
    tokenize_and_chunk,
    pack_documents,
    pack_chunks,
)
from tracklore.llm.queries import sequence_packing


def read_tokenizer_json(tokenizer_name: str = DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], tokenizer_name).read_text("utf-8")


def encode_texts(texts, tokenizer_name: str = DEFAULT_TOKENIZER) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(read_tokenizer_json(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def sequence_count(chunks: list[dict], capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and fits within ``capacity``."""
    sorted_chunks = sorted(
        chunks, key=lambda chunk: (chunk["sequence_id"], chunk["offset"])
    )
    sequences = [
        list(group)
        for _, group in groupby(sorted_chunks, lambda chunk: chunk["sequence_id"])
    ]
    for sequence in sequences:
        *offsets, total = accumulate((chunk["length"] for chunk in sequence), initial=0)
        assert [chunk["offset"] for chunk in sequence] == offsets and total <= capacity
    return len(sequences)


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_chunk_placement_minimizes_sum_of_squares(lengths):
    packer, gaps = SumOfSquaresPacker(12), []

    def compute_cost(sequence_id: int, length: int) -> tuple[int, int]:
        gap_counts = Counter(
            gap - length * (i == sequence_id) for i, gap in enumerate(gaps)
        )
        return (
            sum(count**2 for gap, count in gap_counts.items() if gap),
            gaps[sequence_id],
        )

    for length in lengths:
        candidates = [i for i, gap in enumerate(gaps) if gap >= length]
        sequence_id, offset = packer.place(length)
        if candidates:
            assert compute_cost(sequence_id, length) == min(
                compute_cost(i, length) for i in candidates
            )
        else:
            gaps.append(12)
        assert offset == 12 - gaps[sequence_id] and gaps[sequence_id] >= length
        gaps[sequence_id] -= length


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(name):
    fragments = [*"aB'.,<7 \t\n\x0b\x1c\x00  ̸́ΣİßЖ語🙂", "'s", "<|endoftext|>", "word"]
    rng = random.Random(0)
    encoder = Encoder(read_tokenizer_json(name))
    for size in (0, 3, 30, 30):
        texts = ["".join(rng.choices(fragments, k=size)) for _ in range(200)]
        ids, bounds = encoder.encode(pa.array(["sliced off", *texts])[1:])
        assert [
            token_ids.tolist() for token_ids in np.split(ids, bounds[1:-1])
        ] == encode_texts(texts, name)


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        None,
        "",
        "a " * 63,
        "a " * 64,
        random_text(50_000, 0),
        *(random_text(count, count) for count in range(40)),
    ]
    chunks_df = tokenize_and_chunk(
        with_clashing_columns(documents(spark, texts)), max_tokens=64
    )
    packed_df = pack_chunks(chunks_df, 64, shards=3)
    packed_chunks = records(packed_df, "doc_id", "piece")
    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], TOKEN_TYPE)
        for row in records(assemble_sequences(packed_df))
    }
    unpacked = [[] for _ in texts]
    for chunk in packed_chunks:
        assert chunk["start"] == len(unpacked[chunk["doc_id"]]) == 64 * chunk["piece"]
        unpacked[chunk["doc_id"]] += sequences[chunk["sequence_id"]][chunk["offset"] :][
            : chunk["length"]
        ].tolist()
    assert unpacked == [[*ids, 1] for ids in encode_texts(texts)]
    assert sequence_count(packed_chunks, 64) == len(sequences)
    assert (
        records(pack_chunks(packed_df.repartition(5), 64, shards=3), "doc_id", "piece")
        == packed_chunks
    )


def test_handles_null_ids_duplicate_ids_and_empty_table(spark):
    packed_chunks = records(
        pack_documents(make_documents(spark, [(1, "a"), (1, "a"), (None, "b")])),
        "offset",
    )
    assert [(row["doc_id"], row["offset"]) for row in packed_chunks] == [
        (None, 0),
        (1, 2),
        (1, 4),
    ]
    assert pack_documents(documents(spark, [])).count() == 0


def test_sequence_count_is_near_optimal_on_sample(spark, sample):
    docs = run_sql("FROM documents", sample).to_pydict()
    tokens_by_doc = {
        doc_id: [*ids, 1]
        for doc_id, ids in zip(docs["doc_id"], encode_texts(docs["text"]))
    }
    chunks = records(sequence_packing(spark, sample))
    for chunk in chunks:
        ids = np.array(
            tokens_by_doc[chunk["doc_id"]][chunk["start"] :][:4096], TOKEN_TYPE
        )
        assert (chunk["length"], chunk["ids_crc32"]) == (len(ids), zlib.crc32(ids))
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert sum(chunk["length"] for chunk in chunks) == total_tokens
    assert sequence_count(chunks, 4096) <= math.ceil(total_tokens / 4096) + 1
