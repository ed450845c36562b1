"""Tests for byte-level and word-level substring deduplication against a brute-force sliding-window reference."""

import math
import random
import re
from collections.abc import Sequence
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    make_documents,
    random_words,
    random_text,
    with_clashing_columns,
)
from tests.support import records, run_sql
from tracklore.llm import phrase_dedup, queries, suffix_dedup
from tracklore.llm.phrase_dedup import remove_repeated_passages
from tracklore.llm.repeats import ShardingConfig
from tracklore.llm.suffix_dedup import compute_bucket_pointers, remove_repeated_bytes
from tracklore.llm.texts import Texts
from tracklore.sources.scratch import materialize

SHARDINGS = [
    ShardingConfig(),
    ShardingConfig(block_bytes=2_000, max_variants=2, fan_in=4),
]


def mark_duplicate_windows(
    texts: Sequence[Sequence], window_size: int
) -> list[list[bool]]:
    seen, masks = set(), []
    for text in texts:
        masks.append([False] * len(text))
        for start in range(len(text) - window_size + 1):
            window = tuple(text[start : start + window_size])
            masks[-1][start] = window in seen
            seen.add(window)
    return masks


def brute_force_dedup(
    texts: Sequence[Sequence], window_size: int
) -> list[tuple[list[dict], list]]:
    """Return the removed ranges and retained tokens (bytes or words) for each text."""
    results = []
    for text, mask in zip(texts, mark_duplicate_windows(texts, window_size)):
        removal_mask = [
            any(mask[max(0, pos - window_size + 1) : pos + 1])
            for pos in range(len(text))
        ]
        runs = [
            list(run)
            for removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if removed
        ]
        retained = [token for token, removed in zip(text, removal_mask) if not removed]
        results.append(
            ([{"start": run[0], "end": run[-1] + 1} for run in runs], retained)
        )
    return results


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Return exact duplicates, a passage in many contexts, periodic texts, and a passage split across two documents."""
    rng = random.Random(1)
    passage = random_words(70, 0)
    excerpts = [
        " ".join(passage[rng.randrange(25) : rng.randrange(35, 71)]) for _ in range(25)
    ]
    rows = [
        f"{random_text(rng.randrange(30), n)} {excerpt}\n{random_text(9, -n)}"
        for n, excerpt in enumerate(excerpts, 1)
    ]
    rows += [random_text(60, 100)] * 6 + [
        None,
        "",
        " \n",
        "é" * 300,
        "ab " * 90,
        "\t\r\n".join(passage),
        "\0" * 150,
    ]
    rng.shuffle(rows)
    split_passage = random_words(24, 200)
    return [
        *rows,
        " ".join(split_passage[:12]) + " ",
        " ".join(split_passage[12:]),
        " ".join(split_passage),
    ]


@pytest.mark.parametrize("sharding", SHARDINGS)
def test_repeated_bytes_match_brute_force(spark, texts, sharding):
    result = records(
        remove_repeated_bytes(
            with_clashing_columns(documents(spark, texts)), 100, sharding
        ),
        "doc_id",
    )
    encoded = [(text or "").encode() for text in texts]
    assert [(row["removed"], list(row["kept"])) for row in result] == brute_force_dedup(
        encoded, 100
    )
    assert [row["n_bytes"] for row in result] == list(map(len, encoded))


@pytest.mark.parametrize("sharding", SHARDINGS)
def test_repeated_passages_match_brute_force(spark, texts, sharding):
    result = records(
        remove_repeated_passages(
            with_clashing_columns(documents(spark, texts)), 20, sharding
        ),
        "doc_id",
    )
    words = [(text or "").split() for text in texts]
    expected = [
        (removed, " ".join(retained))
        for removed, retained in brute_force_dedup(words, 20)
    ]
    assert [(row["removed"], row["text"]) for row in result] == expected
    assert [row["n_words"] for row in result] == list(map(len, words))


def test_partition_count_scales_with_corpus_size_and_text_shuffle_is_reused(
    spark, texts
):
    sharding = ShardingConfig(block_bytes=500, groups_per_task=2)
    result = remove_repeated_bytes(materialize(documents(spark, texts)), 100, sharding)
    rows = sorted(result.collect())
    encoded = [(text or "").encode() for text in texts]
    assert [list(row["kept"]) for row in rows] == [
        retained for _, retained in brute_force_dedup(encoded, 100)
    ]

    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    shuffles = re.findall(
        r"- Exchange hashpartitioning\((block|shard)#\w+, (\d+)\)", plan
    )
    n_partitions = math.ceil(sum(len(text) + 8 for text in encoded) / 1_000)
    assert (
        n_partitions > 8
        and [int(count) for key, count in shuffles if key == "block"]
        == [n_partitions] * 3
    )
    assert (
        max(int(count) for key, count in shuffles if key == "shard") > 2 * n_partitions
    )
    assert plan.count("ReusedExchange") == 2


def test_detects_duplicate_at_end_of_very_long_text(spark):
    suffix = random_text(30, 1)
    docs = documents(spark, [suffix, f"{random_text(150_000, 2)} {suffix}"])
    assert records(remove_repeated_passages(docs), "doc_id")[1]["removed"] == [
        {"start": 150_000, "end": 150_030}
    ]
    assert (
        records(remove_repeated_bytes(docs), "doc_id")[1]["kept"]
        == f"{random_text(150_000, 2)} ".encode()
    )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_handles_null_ids_duplicate_ids_and_empty_input(spark, remove):
    text = random_text(40, 1)
    result = records(
        remove(make_documents(spark, [(None, text), (5, text), (5, text), (5, None)]))
    )
    assert [(row["doc_id"], row["removed"]) for row in result] == [(5, [])]
    assert remove(documents(spark, [])).count() == 0


@settings(deadline=None)
@given(st.text("ab\0", max_size=60), st.integers(1, 30))
def test_bucket_pointers_order_suffixes_lexicographically(text, depth):
    pointers = compute_bucket_pointers(Texts.of(pa.array([text])), depth)
    starts = range(len(text) - depth + 1)
    for first in starts:
        for second in starts:
            sorts_before = text[first : first + depth] < text[second : second + depth]
            assert (pointers[first] < pointers[second]) == sorts_before


@settings(deadline=None)
@given(
    st.lists(st.text("ab", max_size=150), min_size=1, max_size=6), st.integers(2, 12)
)
def test_suffix_and_phrase_dedup_mark_later_occurrences(rows, window_size):
    expected = np.concatenate(mark_duplicate_windows(rows, window_size)).tolist()
    assert (
        suffix_dedup.later_occurrences(Texts.of(pa.array(rows)), window_size).tolist()
        == expected
    )
    words = Texts.of(
        pa.array(["".join(f"{letter} " for letter in row) for row in rows])
    ).words()
    assert phrase_dedup.later_occurrences(words, window_size).tolist() == expected


def test_query_counts_and_digests_match_brute_force_on_sample(spark, small_sample):
    texts = [
        row["text"].encode()
        for row in records(run_sql("FROM documents", small_sample), "doc_id")
    ]
    for query, sequences, window_size, to_bytes in (
        (queries.suffix_array_dedup, texts, 100, bytes),
        (queries.substring_dedup, [text.split() for text in texts], 20, b" ".join),
    ):
        actual = records(query(spark, small_sample), "doc_id")
        for row, text, (removed, retained) in zip(
            actual, sequences, brute_force_dedup(sequences, window_size), strict=True
        ):
            assert row.pop("n_spans", len(removed)) == len(removed)
            assert list(row.values())[1:] == [
                len(text),
                len(text) - len(retained),
                sha256(to_bytes(retained)).hexdigest(),
            ]
        assert any(row["n_removed"] for row in actual)
