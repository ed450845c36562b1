"""Tests that compare collocation mining with brute-force phrase counts in Python and with reference SQL."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import random_words, with_clashing_columns
from tests.support import (
    assert_same_rows,
    make_dataframe,
    force_large_table_joins,
    run_named_sql,
    written_plans,
)
from tracklore.llm import collocations
from tracklore.llm.collocations import (
    PhraseMiningConfig,
    StripeShardingConfig,
    merge_stripes,
    mine_collocations,
)
from tracklore.llm.queries import phrase_collocations
from tracklore.llm.stripes import Stripes, count_stripes
from tracklore.llm.tables import DOCUMENTS

TINY_SHARDS = StripeShardingConfig(
    slice_bytes=2_000, fan_out=8, shard_entries=100, shards_per_task=64, sample_step=2
)


def make_corpus(spark, rows):
    return make_dataframe(
        spark, DOCUMENTS, ({"lang": lang, "text": text} for lang, text in rows)
    )


def collect_collocations(docs_df, *configs):
    return sorted(map(tuple, mine_collocations(docs_df, *configs).collect()))


def brute_force_collocations(rows, config):
    counts = {}
    for lang, text in rows:
        for words in map(
            bytes.split, re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower())
        ):
            ngrams_by_size = (
                zip(*(words[shift:] for shift in range(size)))
                for size in range(1, config.max_words + 1)
            )
            counts.setdefault("und" if lang is None else lang, Counter()).update(
                g for ngrams in ngrams_by_size for g in ngrams
            )
    return [
        (lang, *row)
        for lang in sorted(counts)
        for row in rank_top_phrases(counts[lang], config)
    ]


def rank_top_phrases(counts, config):
    candidates = [
        phrase
        for phrase, count in counts.items()
        if len(phrase) > 1 and count >= config.min_count
    ]
    subsumed = {
        subphrase
        for phrase in candidates
        for subphrase in (
            phrase[start:end] for end in range(len(phrase) + 1) for start in range(end)
        )
        if subphrase != phrase
        and 100 * counts[phrase] >= config.subsumed_percent * counts[subphrase]
    }
    total_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
    scored = []
    for phrase in set(candidates) - subsumed:
        splits = [
            (split, counts[phrase[:split]], counts[phrase[split:]])
            for split in range(1, len(phrase))
        ]
        score, _, *split_counts = min(
            (10**6 * counts[phrase] ** 2 // (a * b), split, a, b)
            for split, a, b in splits
        )
        scored.append(
            (
                b" ".join(phrase).decode(),
                counts[phrase],
                *split_counts,
                total_words,
                score,
            )
        )
    scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
    return [(rank, *row) for rank, row in enumerate(scored[: config.top], start=1)]


def as_counters(stripes: Stripes) -> dict:
    entries = list(zip(stripes.words.to_pylist(), stripes.counts.tolist()))
    prefix_ranges = zip(
        stripes.prefixes.to_pylist(), stripes.bounds, stripes.bounds[1:]
    )
    return {prefix: dict(entries[start:end]) for prefix, start, end in prefix_ranges}


def test_stripes_count_next_words_and_end_markers_and_merge_elementwise():
    unigrams, bigrams = count_stripes(
        pa.array(["x", "x", "y"]), pa.array(["A b a. b", "a\tb", "a"]), 2
    )
    assert as_counters(unigrams) == {
        b"x a": {b"b": 2, b"": 1},
        b"x b": {b"a": 1, b"": 2},
        b"y a": {b"": 1},
    }
    assert as_counters(bigrams) == {b"x a b": {b"a": 1, b"": 1}, b"x b a": {b"": 1}}
    shuffled = Stripes.unpack(bigrams.pack(np.array([2, 0, 2])))
    assert as_counters(Stripes.chain([bigrams, shuffled]).merged()) == {
        b"x a b": {b"a": 2, b"": 2},
        b"x b a": {b"": 2},
    }


def test_serialization_preserves_counts_beyond_32_bits():
    counts = np.array([1, 2**32 - 1, 2**32, 2 * (2**32 - 1), 10**12 + 7])
    words = pa.array([b"a", b"b", b"c", b"a", b""])
    original = Stripes(
        pa.array([b"x of", b"x of the"]), np.array([0, 3, 5]), words, counts
    )
    deserialized = Stripes.unpack(original.pack(np.array([1, 0, 1, 1, 0]))).merged()
    assert as_counters(deserialized) == as_counters(original)


@pytest.mark.parametrize(
    ("mining", "sharding"),
    [
        (PhraseMiningConfig(), StripeShardingConfig()),
        (PhraseMiningConfig(min_count=3, top=2), TINY_SHARDS),
        (PhraseMiningConfig(max_words=2, min_count=1), TINY_SHARDS),
        (
            PhraseMiningConfig(max_words=5, min_count=2, subsumed_percent=30),
            TINY_SHARDS,
        ),
    ],
)
def test_collocations_match_brute_force_regardless_of_sharding(spark, mining, sharding):
    rng, tokens = random.Random(0), [
        "the",
        "The",
        "ÜB üb",
        "of a kind",
        "\uffee",
        "\U0001f600",
        ",",
        "\n",
        "x.",
    ]
    tokens += random_words(60, 0)
    weights = [1 / rank for rank in range(2, len(tokens) + 2)]
    rows = [
        (
            rng.choice(["en", "en", "de", None]),
            " ".join(rng.choices(tokens, weights, k=40)),
        )
        for _ in range(150)
    ]
    assert (
        collect_collocations(make_corpus(spark, rows), mining, sharding)
        == brute_force_collocations(rows, mining)
        != []
    )


def test_subsumption_at_exact_threshold_and_split_tie_breaking(spark):
    rows = [
        ("en", "a b c. " * 10 + "a b. " * 10 + "b c. " * 11),
        ("de", "x y z. " * 10 + "x. " * 30 + "z. " * 30),
    ]
    assert collect_collocations(make_corpus(spark, rows)) == [
        ("de", 1, "x y z", 10, 40, 10, 90, 250_000),
        ("en", 1, "b c", 21, 31, 21, 72, 677_419),
        ("en", 2, "a b c", 10, 20, 21, 72, 238_095),
    ]


def test_hot_prefix_stripe_is_split_across_shards(spark):
    rows = [("en", " ".join(f"of the w{i}_{j}" for j in range(20))) for i in range(100)]
    segments = (
        merge_stripes(make_corpus(spark, rows), sharding=TINY_SHARDS)
        .filter("endswith(prefix, ' of the')")
        .collect()
    )
    assert sum(row.total for row in segments) == 2_000
    assert max(row.total for row in segments) < TINY_SHARDS.shard_entries


def test_scores_stay_exact_beyond_64_bits(spark):
    counts = [
        (3 * 10**13 + 1, 3 * 10**13 + 2, 3 * 10**13 + 1),
        (10**15, 10**15, 10**15),
        (10**10, 7 * 10**11, 10**12),
    ]
    scores_df = spark.createDataFrame(counts, "a bigint, l bigint, r bigint").select(
        collocations._score("a", "l", "r")
    )
    assert [row[0] for row in scores_df.collect()] == [
        10**6 * joint**2 // (left * right) for joint, left, right in counts
    ]


def test_handles_null_empty_and_very_long_inputs(spark):
    rows = [
        (None, None),
        ("en", ""),
        ("fr", "..."),
        ("a b\n", "la " * 1_500_000),
        *[(None, "so be it")] * 5,
    ]
    rows += [*[("und", "so be it")] * 5, ("", "no no. " * 10)]
    actual = collect_collocations(with_clashing_columns(make_corpus(spark, rows)))
    assert actual == brute_force_collocations(rows, PhraseMiningConfig()) and [
        row[0] for row in actual
    ] == ["", "a b\n", "und"]
    assert (
        collect_collocations(make_corpus(spark, []))
        == collect_collocations(make_corpus(spark, rows[:3]))
        == []
    )


def test_query_matches_reference_sql(spark, sample):
    expected = run_named_sql("phrase_collocations", sample)
    assert expected.num_rows > 100
    assert_same_rows(phrase_collocations(spark, sample), expected)


def test_phrases_are_split_once_when_subphrases_exceed_broadcast_limit(spark):
    rows = [("en", "so be it")] * 10
    with force_large_table_joins(spark), written_plans() as plans:
        assert (
            collect_collocations(make_corpus(spark, rows))
            == brute_force_collocations(rows, PhraseMiningConfig())
            != []
        )
    assert "".join(plans).count("Arguments: explode(sequence(") == 1
