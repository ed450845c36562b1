"""Tests that check DartMinHash estimates and near-duplicate clusters against exact weighted Jaccard similarity."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    make_documents,
    random_words,
    random_text,
    with_clashing_columns,
)
from tests.support import override_hot_key_threshold, records, run_sql
from tracklore.llm.arrays import mix64
from tracklore.llm.darts import dart_signatures
from tracklore.llm.near_duplicates import (
    NearDuplicateConfig,
    classify_near_duplicates,
    drop_near_duplicates,
    prefix_candidates,
    shingle_sets,
)
from tracklore.llm.queries import near_duplicates
from tracklore.llm.tables import select_id_and_text


def brute_force_classes(texts: list[str | None]) -> list[int]:
    words = [(text or "").lower().split() for text in texts]
    shingles = [Counter(zip(*(row[shift:] for shift in range(5)))) for row in words]
    class_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        intersection = (shingles[a] & shingles[b]).total()
        union = (shingles[a] | shingles[b]).total()
        if words[a] == words[b] or 0 < 4 * union <= 5 * intersection:
            min_id, max_id = sorted([class_ids[a], class_ids[b]])
            class_ids = [
                min_id if class_id == max_id else class_id for class_id in class_ids
            ]
    return class_ids


def changed(words: list[str], num_edits: int, rng: random.Random) -> list[str]:
    edit_positions = set(rng.sample(range(len(words)), num_edits))
    return [
        f"x{rng.randrange(3)}" if i in edit_positions else word
        for i, word in enumerate(words)
    ]


@pytest.mark.parametrize(
    ("size", "scale"), [(1, 1.0), (6, 0.3), (50, 4.0), (5_000, 1.0)]
)
def test_signatures_estimate_weighted_jaccard_similarity(size, scale):
    weights = np.random.default_rng(size).uniform(0.1, 1, (2, size)) * scale
    elements = np.tile(mix64(np.arange(1, size + 1, dtype=np.uint64)), 2)
    sig_a, empty_sig, sig_b = dart_signatures(
        elements, weights.ravel(), np.array([0, size, size, 2 * size]), 4_096
    )
    assert (sig_a == sig_b).mean() == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )
    assert sig_a.all() and not empty_sig.any()


def test_clusters_match_brute_force(spark):
    rng = random.Random(0)
    original = random_words(150, 0)
    boilerplate = random_text(110, 1)
    variants = [changed(original, rng.randrange(6), rng) for _ in range(70)]
    edit_chain = [random_words(150, 2)]
    for _ in range(25):
        edit_chain.append(changed(edit_chain[-1], rng.randint(1, 4), rng))
    texts = list(map(" ".join, variants + edit_chain))
    texts += [
        f"{boilerplate} {random_text(rng.randrange(8, 40), seed)}"
        for seed in range(3, 60)
    ]
    texts += [
        None,
        "",
        " ",
        "two words",
        "Two\nWORDS",
        "other words",
        "la " * 50,
        "la " * 55,
        "la " * 90,
    ]
    texts += [
        random_text(length, seed)
        for seed, lengths in ((70, (84, 104)), (71, (83, 104)))
        for length in lengths
    ]
    rng.shuffle(texts)
    with override_hot_key_threshold(spark, 60):
        actual = records(
            classify_near_duplicates(with_clashing_columns(documents(spark, texts))),
            "doc_id",
        )
    assert [row["class_id"] for row in actual] == brute_force_classes(texts)


def test_shared_boilerplate_produces_no_candidate_pairs(spark):
    docs_df = documents(
        spark,
        [f"{random_text(170, 0)} {random_text(30, seed)}" for seed in range(1, 400)],
    )
    shingles_df = shingle_sets(
        select_id_and_text(docs_df), NearDuplicateConfig()
    ).withColumn("class_id", F.col("doc_id"))
    assert prefix_candidates(shingles_df, 0.8).count() == 0


def test_deduplication_keeps_one_row_per_cluster(spark):
    rng = random.Random(0)
    base_words = random_words(200, 1)
    long_text = random_text(120_000, 2)
    rows = [
        (1, long_text),
        (2, f"{long_text} the end"),
        (3, f"{long_text[: len(long_text) // 2]} {random_text(60_000, 3)}"),
    ]
    rows += [(4, "twice"), (4, "twice"), (5, "twice"), (5, "twice"), (None, "twice")]
    rows += [
        (doc_id, " ".join(changed(base_words, doc_id % 2, rng)))
        for doc_id in range(10, 900)
    ]
    docs_df = with_clashing_columns(make_documents(spark, rows)).withColumn(
        "id", F.lit(3)
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and [
        row["doc_id"] for row in records(deduped_df, "doc_id")
    ] == [1, 3, 4, 10, None]


def test_handles_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_brute_force_on_sample(spark, small_sample):
    docs = records(run_sql("FROM documents", small_sample), "doc_id")
    expected = [
        docs[index]["doc_id"]
        for index in brute_force_classes([row["text"] for row in docs])
    ]
    assert [
        row["class_id"]
        for row in records(near_duplicates(spark, small_sample), "doc_id")
    ] == expected
    assert len(set(expected)) < len(docs)
