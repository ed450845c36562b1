"""Tests for periodic run detection against a brute-force search over all periods and word positions."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    make_documents,
    random_words,
    with_clashing_columns,
)
from tests.support import records
from tracklore.llm.arrays import lengths_to_bounds
from tracklore.llm.periodic_runs import (
    RunRules,
    collapse_periodic_runs,
    find_runs,
    remove_periodic_runs,
)


def brute_force_runs(
    words: list, rules: RunRules = RunRules()
) -> list[tuple[int, int, int]]:
    word_to_id = {word: i for i, word in enumerate(words)}
    word_ids = np.array([word_to_id[word] for word in words])
    min_periods = {}
    for period in range(1, len(words) // rules.min_exponent + 1):
        matches = np.concatenate(
            [[False], word_ids[period:] == word_ids[:-period], [False]]
        )
        for start, end in np.flatnonzero(np.diff(matches)).reshape(-1, 2).tolist():
            if end - start + period >= max(
                rules.min_words, rules.min_exponent * period
            ):
                min_periods.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_runs(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return b" ".join(word for pos, word in enumerate(words) if pos not in dropped)


def nested_repeats(rng: random.Random, depth: int) -> list[str]:
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 2))
    return [
        word
        for _ in range(2)
        for word in nested_repeats(rng, depth - 1) * rng.randint(1, 5)
    ]


def outcome(row: dict) -> tuple:
    return [tuple(run.values()) for run in row["runs"]], row["text"]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.integers(0, 1), max_size=60), max_size=4),
    st.integers(1, 8),
    st.integers(3, 5),
)
def test_find_runs_reports_each_run_once_within_text_boundaries(
    texts, min_words, min_exponent
):
    rules = RunRules(min_words, min_exponent)
    bounds = lengths_to_bounds(np.array(list(map(len, texts)), np.int64))
    word_ids = np.unique(
        [word for text in texts for word in text], return_inverse=True
    )[1]
    expected = [
        [offset + pos, *rest]
        for offset, text in zip(bounds, texts)
        for pos, *rest in brute_force_runs(text, rules)
    ]
    assert find_runs(word_ids, bounds, rules).T.tolist() == expected


def test_collapsing_nested_and_overlapping_runs_matches_brute_force(spark):
    texts = [
        " ".join(nested_repeats(random.Random(seed), 1 + seed % 4))
        for seed in range(120)
    ]
    actual = records(collapse_periodic_runs(documents(spark, texts)), "doc_id")
    for row, words in zip(
        actual, (text.encode().split() for text in texts), strict=True
    ):
        runs = brute_force_runs(words)
        assert (row["n_words"], *outcome(row)) == (
            len(words),
            runs,
            collapse_runs(words, runs).decode(),
        )
    assert max(run["period"] for row in actual for run in row["runs"]) > 256


def test_run_detection_boundary_cases(spark):
    cases = {
        "x x x x x": ([], "x x x x x"),
        "x\tx\nx  x\rx\fx y": ([(0, 6, 1)], "x y"),
        "x x x X x x x": ([], "x x x X x x x"),
        "a b a b a b a": ([], "a b a b a b a"),
        "ü a b a b a b a b a ñ\u00a0": ([(1, 9, 2)], "ü a b ñ\u00a0"),
        "a a a a a a b a b a b a b": ([(0, 6, 1), (5, 8, 2)], "a b"),
    }
    actual = records(collapse_periodic_runs(documents(spark, cases)), "doc_id")
    assert list(map(outcome, actual)) == list(cases.values())


def test_collapse_handles_edge_case_rows(spark):
    long_unit = [f"{word}{i}" for i, word in enumerate(random_words(70_000, 0))]
    repeated_text = "la " * 300_000
    rows = [
        (1, None),
        (2, " \n"),
        (3, repeated_text),
        (3, repeated_text),
        (4, " ".join(long_unit * 4 + long_unit[:5])),
        (None, "no " * 6),
    ]
    actual = records(
        collapse_periodic_runs(with_clashing_columns(make_documents(spark, rows))),
        "doc_id",
    )
    assert [row["doc_id"] for row in actual] == [doc_id for doc_id, _ in rows]
    assert list(map(outcome, actual)) == [
        *[([], "")] * 2,
        *[([(0, 300_000, 1)], "la")] * 2,
        ([(0, 280_005, 70_000)], " ".join(long_unit)),
        ([(0, 6, 1)], "no"),
    ]
    assert collapse_periodic_runs(documents(spark, [])).isEmpty()


def test_removal_preserves_whitespace_before_retained_words(spark):
    texts, expected = [], []
    for rng in map(random.Random, range(60)):
        words = nested_repeats(rng, rng.randint(0, 3))
        padded_words = [
            rng.choice([" ", "\n", "\r\n\t", "   "]) + word for word in words
        ]
        dropped = {
            pos
            for start, length, period in brute_force_runs(words)
            for pos in range(start + period, start + length)
        }
        texts.append("".join(padded_words) + "\n")
        expected.append(
            "".join(word for pos, word in enumerate(padded_words) if pos not in dropped)
            + "\n"
        )
    assert [
        row["text"]
        for row in records(remove_periodic_runs(documents(spark, texts)), "doc_id")
    ] == expected
    assert (
        0 < sum(before == after for before, after in zip(texts, expected)) < len(texts)
    )


def test_removal_preserves_edge_case_rows_and_all_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        *[(4, "lä " * 600_000)] * 2,
        (None, "Title\n\n" + "  go on\n" * 9 + "end"),
    ]
    docs = with_clashing_columns(make_documents(spark, rows)).coalesce(1)
    texts = [None, "", " \n", "lä ", "lä ", "Title\n\n  go on\nend"]
    expected = [
        row | {"text": text}
        for row, text in zip(records(docs, "doc_id"), texts, strict=True)
    ]
    assert records(remove_periodic_runs(docs), "doc_id") == expected
    assert remove_periodic_runs(docs.limit(0)).isEmpty()


def test_rejects_min_exponent_below_three():
    with pytest.raises(ValueError, match="at least 3"):
        RunRules(min_exponent=2)
