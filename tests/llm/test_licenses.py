"""Tests that compare the filtered containment join with a brute-force scan of all (block, template) pairs."""

import random

import pytest

from tests.llm.corpus import (
    documents,
    make_documents,
    random_text,
    uses_python_execution,
    with_clashing_columns,
)
from tests.support import records, run_sql
from tracklore.llm.licenses import PHRASES, scan_licenses, tokenize_words
from tracklore.llm.queries import license_scan


def brute_force_phrase_matches(text: str | None) -> list[tuple[int, str]]:
    words = tokenize_words(text or "")
    phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    return [
        (i, label)
        for i in range(len(words))
        for phrase, label in phrases
        if words[i : i + len(phrase)] == phrase
    ]


def best_containment(block: list[str], template: list[str], threshold: float) -> float:
    window_size = int(len(template) / threshold + 1e-9)
    return max(
        (len({*block[i : i + window_size]} & {*template}) for i in range(len(block))),
        default=0,
    ) / len(template)


@pytest.mark.parametrize("threshold", [0.3, 0.6, 0.8, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(25)]
    stride = 10
    templates = [
        (f"t{i}", " ".join(rng.sample(vocabulary, rng.randint(1, stride))))
        for i in range(12)
    ]
    texts = [
        rng.choices(vocabulary, range(1, 26), k=rng.randrange(70)) for _ in range(60)
    ]
    result_df = scan_licenses(
        documents(spark, map(" ".join, texts)), templates, {}, threshold, stride
    )
    for row, words in zip(records(result_df, "doc_id"), texts, strict=True):
        pairs = [
            (
                start,
                template_id,
                label,
                best_containment(
                    words[start : start + 2 * stride], text.split(), threshold
                ),
            )
            for start in range(0, max(1, len(words) - stride), stride)
            for template_id, (label, text) in enumerate(templates)
        ]
        assert [tuple(match.values()) for match in row["matches"]] == [
            pair for pair in pairs if pair[3] >= threshold
        ]


def test_detects_phrases_and_edited_notices(spark):
    # The MIT notice, deliberately line-wrapped and with two words changed.
    edited_notice = """Permission is hereby given, free of charge, to any person obtaining
    a copy of this software and related documentation files, to deal
    in the Software without restriction"""
    texts = [
        None,
        "",
        "CC-BY, cc by; All\nRights  Reserved",
        "écc by, cc byé, general publİc license, cc",
    ]
    texts += [
        f"{random_text(90, 1)}\n{edited_notice}\n{random_text(9, 2)}",
        f"{random_text(200_000, 3)} Licensed under CC BY-NC",
    ]
    result_df = scan_licenses(with_clashing_columns(documents(spark, texts)))
    columns = ("n_base", "first_word", "last_word", "base_labels", "labels", "score")
    assert [
        tuple(row[column] for column in columns) for row in records(result_df, "doc_id")
    ] == [
        (0, None, None, [], [], 0),
        (0, None, None, [], [], 0),
        (3, 0, 4, ["cc-by", "reserved"], ["cc-by", "reserved"], 1),
        (0, None, None, [], [], 0),
        (0, None, None, [], ["mit"], 22 / 24),
        (1, 200_002, 200_002, ["cc-by"], ["cc-by", "cc-by-nc"], 1),
    ]
    assert not uses_python_execution(result_df)


def test_scattered_words_do_not_match_short_notice(spark):
    expected = {
        "The police released the MIT student, who was under 21 and had no driving license.": [],
        "Licensed under CC BY. Avec sa permission.": ["cc-by"],
        "The police released the code. It is released under the MIT license.": ["mit"],
    }
    assert [
        row["labels"]
        for row in records(scan_licenses(documents(spark, expected)), "doc_id")
    ] == [*expected.values()]


def test_handles_null_ids_duplicate_ids_and_empty_table(spark):
    notice = "Released under the MIT License."
    rows = records(
        scan_licenses(
            make_documents(
                spark, [(1, notice), (1, notice), (1, "none"), (None, notice)]
            )
        )
    )
    assert sorted((row["doc_id"] or 0, row["labels"]) for row in rows) == [
        (0, ["mit"]),
        (1, []),
        *[(1, ["mit"])] * 2,
    ]
    assert scan_licenses(documents(spark, [])).count() == 0


def test_query_matches_brute_force_on_sample(spark, sample):
    rows = run_sql(
        "FROM found JOIN documents USING (doc_id)",
        sample,
        found=license_scan(spark, sample).toArrow(),
    )
    for row in rows.to_pylist():
        matches = brute_force_phrase_matches(row["text"])
        assert (row["n_words"], row["n_base"]) == (
            len(tokenize_words(row["text"])),
            len(matches),
        )
        assert (row["first_word"], row["last_word"]) == (
            (matches[0][0], matches[-1][0]) if matches else (None, None)
        )
        assert row["base_labels"] == ",".join(sorted({label for _, label in matches}))
        assert ("apache-2.0" in row["labels"]) == ("Apache License" in row["text"])
