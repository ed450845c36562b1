"""Tests for block-max search against brute force, and toxicity scores on held-out data. The insults are made up."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import make_dataframe, records, run_sql, sample_data_dir
from tracklore.llm.arrays import lengths_to_bounds
from tracklore.llm.block_max import NOT_FOUND, BlockMaxIndex, Vectors
from tracklore.llm.queries import toxicity_scores
from tracklore.llm.tables import LABELS
from tracklore.llm.toxicity import KnnConfig, fit_platt_scaling, score_toxicity
from tracklore.llm.word_weights import deduplicate_examples

INSULTS = ["grumpkin", "snorfle", "blatherskite", "dunderpate"]


def make_labels(spark, rows):
    return make_dataframe(
        spark, LABELS, ({"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in rows)
    )


def to_sparse_vectors(matrix):
    return Vectors(
        matrix.nonzero()[1],
        matrix[matrix > 0],
        lengths_to_bounds((matrix > 0).sum(axis=1)),
    )


def matches_exact_search(index, vectors, queries, k):
    """Yield, for each query, whether the top-k results equal those of a brute-force inner product search."""
    for query, neighbor_ids, scores in zip(
        queries, *index.search(to_sparse_vectors(queries), k), strict=True
    ):
        products = vectors @ query
        top_ids = np.argsort(-products, kind="stable")[
            : min(k, np.count_nonzero(products))
        ]
        padding = k - len(top_ids)
        yield (neighbor_ids.tolist(), scores.tolist()) == (
            [*top_ids, *[NOT_FOUND] * padding],
            [*products[top_ids], *[0] * padding],
        )


@pytest.mark.parametrize(("count", "block"), [(1, 4), (10, 4), (10, 64), (1_000, 16)])
def test_search_matches_brute_force_including_ties(count, block):
    rng = np.random.default_rng(0)
    vectors, queries = (
        rng.integers(1, 4, (n_rows, 30)) * (rng.random((n_rows, 30)) < 0.1) / 4
        for n_rows in (700, 100)
    )
    assert all(
        matches_exact_search(
            BlockMaxIndex(to_sparse_vectors(vectors), 30, block),
            vectors,
            queries,
            count,
        )
    )


@pytest.mark.parametrize("bound", ["_maxima", "_norms"])
def test_block_pruning_on_zipfian_terms_is_exact_only_with_valid_upper_bounds(bound):
    rng = np.random.default_rng(0)
    term_probs = 2 / np.arange(3, 503)
    vectors, queries = (
        rng.integers(1, 65, (n, 500)) * (rng.random((n, 500)) < term_probs) / 64
        for n in (3_000, 200)
    )
    index = BlockMaxIndex(to_sparse_vectors(vectors), 500, block=8)
    assert all(matches_exact_search(index, vectors, queries, 10))
    getattr(index, bound)[:] *= 0.5
    assert not all(matches_exact_search(index, vectors, queries, 10))


def test_platt_scaling_recovers_true_coefficients():
    rng = np.random.default_rng(0)
    votes = rng.random(50_000)
    labels = rng.random(50_000) < 1 / (1 + np.exp(3 - 5 * votes))
    assert fit_platt_scaling(
        votes, labels.astype(float), np.ones(50_000)
    ) == pytest.approx([5, -3], abs=0.15)


def test_deduplication_drops_near_duplicates_but_keeps_texts_with_shared_footer(spark):
    texts = [
        f"{random_text(200, seed)} {random_text(12, 99)}" for seed in range(20)
    ] + ["", "rude"]
    texts += [f"{texts[0]} copy {i}" for i in range(50)]
    assert sorted(
        row.doc_id for row in deduplicate_examples(documents(spark, texts)).collect()
    ) == list(range(22))


def test_scores_and_evidence_for_edge_case_rows(spark):
    rng = random.Random(0)
    rows = [
        (n, " ".join([random_text(40, n), *rng.sample(INSULTS, 2 * (n % 4 == 0))]))
        for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    toxic_text = f"{random_text(40, 300)} SNORFLE, grumpkin!"
    rows += [
        (300, toxic_text),
        (300, toxic_text),
        (None, toxic_text),
        (301, None),
        (302, ""),
        (303, random_text(100_000, 303)),
    ]
    rows += [(304, " ".join([random_text(100_000, 304), *INSULTS * 500]))]
    docs = with_clashing_columns(make_documents(spark, rows))
    labels = with_clashing_columns(make_labels(spark, labels))
    first, second, null_text, empty_text, long_clean, long_toxic, null_id = records(
        score_toxicity(docs, labels), "doc_id"
    )[200:]
    assert first == second == null_id | {"doc_id": 300}
    assert min(first["score"], long_toxic["score"]) > 0.9
    assert null_text["score"] == empty_text["score"] < 0.1 and long_clean["score"] < 0.1
    assert [neighbor["example_id"] % 4 for neighbor in first["evidence"]] == [
        0,
        0,
        0,
    ] and null_text["evidence"] == []


def test_rare_toxic_terms_contribute_to_score(spark):
    texts = [
        (
            f"{random_text(30, n)} rude{n} rude{n + 4}"
            if n % 4 == 0
            else random_text(30, n)
        )
        for n in range(200)
    ]
    texts += [
        f"{random_text(5, 300)} {' '.join(f'rude{n}' for n in range(4, 200, 12))}"
    ]
    texts += [random_text(20, seed) for seed in range(301, 321)]
    labels = make_labels(spark, [(n, int(n % 4 == 0)) for n in range(200)])
    toxic_row, *clean_rows = records(
        score_toxicity(documents(spark, texts), labels), "doc_id"
    )[200:]
    clean_scores = [row["score"] for row in clean_rows]
    assert toxic_row["score"] > max(0.9, *clean_scores) and np.mean(clean_scores) < 0.3
    assert [neighbor["toxic_share"] for neighbor in toxic_row["evidence"]] == [1, 1, 1]


@pytest.mark.parametrize(
    "voting", [KnnConfig(), KnnConfig(shard_bytes=20_000, broadcast_words=100)]
)
def test_evidence_and_votes_match_full_vocabulary_cosine_similarity(spark, voting):
    texts = [
        f"{random_text(60, n)} {'and ' * (n % 3)}{random_text(3, n)}"
        for n in range(140)
    ]
    toxic = np.arange(100) % 5 == 0
    bags_of_words = [Counter(text.split()) for text in texts]
    vocabulary = sorted(set().union(*bags_of_words))
    counts = np.array([[bag[word] for word in vocabulary] for bag in bags_of_words])
    has_term = counts > 0
    base_rate = (20 + 1) / (100 + 2)
    toxic_freq = has_term[:100][toxic].sum(axis=0)
    clean_freq = has_term[:100][~toxic].sum(axis=0)
    cue_rate = 20 / (19 + 1 / base_rate)
    odds = (
        0.01
        * (cue_rate / base_rate) ** toxic_freq
        * ((1 - cue_rate) / (1 - base_rate)) ** clean_freq
    )
    weights = (1 + np.log(141 / (1 + has_term.sum(axis=0)))) * np.sqrt(
        (1 + 20 * odds) / (1 + odds)
    )
    vectors = has_term * (1 + np.log(np.maximum(counts, 1))) * weights
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    scored_df = score_toxicity(
        documents(spark, texts), make_labels(spark, enumerate(map(int, toxic))), voting
    )
    calibration_rows = []
    for row, cosines in zip(
        records(scored_df, "doc_id"), vectors @ vectors[:100].T, strict=True
    ):
        nearest = np.argsort(-cosines)[:15]
        assert [neighbor["example_id"] for neighbor in row["evidence"]] == nearest[
            :3
        ].tolist()
        assert [
            neighbor["similarity"] for neighbor in row["evidence"]
        ] == pytest.approx(cosines[nearest[:3]], rel=1e-5)
        vote = np.average(toxic[nearest], weights=1 / (1.05 - cosines[nearest]))
        clean_cosines = cosines[nearest] * ~toxic[nearest]
        calibration_rows.append(
            [
                np.log(1 / row["score"] - 1),
                1,
                vote,
                clean_cosines.mean(),
                clean_cosines.max(),
            ]
        )
    log_odds, features = np.hsplit(np.array(calibration_rows), [1])
    assert log_odds.std() > 0.1 and features @ np.linalg.lstsq(features, log_odds)[
        0
    ] == pytest.approx(log_odds, abs=1e-3)


def test_index_balances_bytes_across_classes_and_all_texts_are_scored(spark):
    texts = [
        f"{random_text(60, n)} {INSULTS[0] * (n % 10 == 0)}" for n in range(200)
    ] + [f"{random_text(9_000, 0)} {INSULTS[0]}"]
    labels = [(n, int(n % 10 == 0)) for n in range(201)]
    config = KnnConfig(index_bytes=12_000, evidence=15)
    scored = records(
        score_toxicity(documents(spark, texts), make_labels(spark, labels), config),
        "doc_id",
    )
    class_counts = Counter(
        n % 10 == 0
        for n in {
            neighbor["example_id"] for row in scored for neighbor in row["evidence"]
        }
    )
    assert 10 <= min(class_counts.values()) <= max(class_counts.values()) <= 13
    assert min(row["score"] for row in scored[:200:10]) > np.median(
        [row["score"] for row in scored]
    )


@pytest.mark.parametrize(
    ("texts", "labels"),
    [([], []), ([], [(1, 1)]), (["a", None], []), (["a", None], [(0, 0)])],
)
def test_scores_are_zero_without_toxic_training_examples(spark, texts, labels):
    scored = records(
        score_toxicity(documents(spark, texts), make_labels(spark, labels))
    )
    assert [row["score"] for row in scored] == [0] * len(texts)


def test_held_out_scores_are_accurate_and_calibrated(spark):
    sql = """
        SELECT avg(predicted) FILTER (toxic = 1) AS recall, avg(toxic) FILTER (predicted = 1) AS precision,
            avg(score - toxic) AS bias
        FROM scored JOIN labels USING (doc_id) WHERE held_out
    """
    (metrics,) = run_sql(
        sql,
        sample_data_dir("sf0.1"),
        scored=toxicity_scores(spark, sample_data_dir("sf0.1")).toArrow(),
    ).to_pylist()
    assert (
        metrics["recall"] > 0.9
        and metrics["precision"] > 0.95
        and abs(metrics["bias"]) < 0.02
    )
