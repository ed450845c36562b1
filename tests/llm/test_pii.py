"""Tests for PII patterns against reference regexes, and the skip-chain CRF against enumeration and held-out examples.

All names, addresses, numbers and secrets here are fictitious.
"""

import random
import re
from collections import Counter
from dataclasses import replace
from hashlib import sha256
from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    make_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import records, run_sql
from tracklore.llm.arrays import HashLookup, mix64
from tracklore.llm.pii import (
    PATTERN_KINDS,
    bootstrap_tagger,
    find_personal_data,
    redact_personal_data,
)
from tracklore.llm.pii_examples import inject_mentions
from tracklore.llm.queries import personal_data
from tracklore.llm.skip_chain import SkipChainModel, TokenGraph
from tracklore.llm.tables import DOCUMENTS
from tracklore.sources.tables import read_table


def digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def passes_luhn(match: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + pos % 2), 10))
            for pos, digit in enumerate(digits(match)[::-1])
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 12 <= len(digits(match)) <= 19 and passes_luhn(match),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(digits(match)) <= 15,
    ),
}


def spans_by_brute_force(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in RULES.items()
        for m in re.finditer(pattern, text or "")
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(spark, texts, tagger) -> list[list[tuple[str, int, int]]]:
    rows = records(
        find_personal_data(with_clashing_columns(documents(spark, texts)), tagger),
        "doc_id",
    )
    return [[tuple(span.values()) for span in row["spans"]] for row in rows]


@pytest.fixture(scope="module")
def tagger(spark, sample) -> SkipChainModel:
    return bootstrap_tagger(read_table(spark, sample, DOCUMENTS))


def test_patterns_match_brute_force(spark, tagger):
    rng = random.Random(0)
    fragments = [
        *"0129.. -+(@a_é🙂\n",
        "255",
        "256",
        "4111111111111111",
        "a@b.c",
        "1.2.3",
        "+49 30",
    ]
    texts = [None, "", "1.2.3.4@b.c", "a@b.c_d@e.f", "0000255.1.1.1", "999.1.1.1.1"]
    texts += ["".join(rng.choices(fragments, k=25)) for _ in range(600)]
    actual = [
        [span for span in spans if span[0] in PATTERN_KINDS]
        for spans in collect_spans(spark, texts, tagger)
    ]
    assert actual == list(map(spans_by_brute_force, texts))
    assert {kind for spans in actual for kind, _, _ in spans} == set(PATTERN_KINDS)


def test_handles_very_long_texts_and_character_runs(spark, tagger):
    texts = [
        f"{prefix} a@b.example"
        for prefix in (
            random_text(200_000, 0),
            "a" * 1_000_000,
            "1" * 300_000 + ".1.1.1",
        )
    ]
    for text, spans in zip(texts, collect_spans(spark, texts, tagger), strict=True):
        assert spans == [("email", len(text) - 11, len(text))]
    redacted = records(redact_personal_data(documents(spark, texts), tagger), "doc_id")
    assert [row["text"] for row in redacted] == [
        text.replace("a@b.example", "[EMAIL]") for text in texts
    ]


@pytest.mark.parametrize(
    ("skip", "tolerance"), [([[0], [3]], 1e-9), ([[0, 1], [3, 4]], 0.02)]
)
def test_belief_propagation_is_exact_on_tree_and_approximate_on_loopy_graph(
    skip, tolerance
):
    rng = np.random.default_rng(0)
    features = np.sort(mix64(np.arange(1, 6, dtype=np.uint64)))
    model = SkipChainModel(
        HashLookup(features),
        rng.normal(size=(3, 5)),
        rng.normal(size=(3, 3)),
        np.eye(3),
    )
    graph = TokenGraph(
        np.zeros(5, int),
        features[None],
        np.array([[0, 1, 3], [1, 2, 4]]),
        np.array(skip),
    )
    exact = np.zeros((3, 5))
    for labels in map(np.array, product(range(3), repeat=5)):
        pairwise_score = (
            model.chain[*labels[graph.chain]].sum()
            + model.skip[*labels[graph.skip]].sum()
        )
        exact[labels, range(5)] += np.exp(
            model.weights[labels, range(5)].sum() + pairwise_score
        )
    assert model.marginals(graph) == pytest.approx(
        exact / exact.sum(axis=0), abs=tolerance
    )


def test_skip_edges_propagate_labels_to_distant_mentions_within_document(spark, tagger):
    uncued_text = (
        f"{random_text(500, 1)} Okafor {random_text(5, 2)} Lisbon {random_text(5, 3)}"
    )
    texts = [f"we met Dr. Amara Okafor there {uncued_text}", uncued_text]
    cued_spans, uncued_spans = collect_spans(spark, texts, tagger)
    assert [(kind, texts[0][start:end]) for kind, start, end in cued_spans] == [
        ("name", "Amara Okafor"),
        ("name", "Okafor"),
    ]
    assert uncued_spans == []
    assert (
        cued_spans[1]
        not in collect_spans(
            spark, texts, replace(tagger, skip=np.zeros_like(tagger.skip))
        )[0]
    )


def test_tags_uncapitalized_mentions_after_cue_or_when_repeated(spark, tagger):
    expected = {
        "my name is john": [("name", "john")],
        "password: correcthorse": [("secret", "correcthorse")],
        "my name is أمارا": [("name", "أمارا")],
        f"we met Dr. Okafor there {random_text(50, 1)} with okafor": [
            ("name", "Okafor"),
            ("name", "okafor"),
        ],
        f"we met Dr. Émile there {random_text(50, 1)} with émile": [
            ("name", "Émile"),
            ("name", "émile"),
        ],
        "my name is not okafor and the phone rang": [],
    }
    texts = [f"{random_text(9, 2)} {text} {random_text(9, 3)}" for text in expected]
    tagged = zip(texts, collect_spans(spark, texts, tagger))
    assert [
        [(kind, text[start:end]) for kind, start, end in spans]
        for text, spans in tagged
    ] == [*expected.values()]


def test_tags_uncued_mentions_by_shape_and_ignores_generic_greeting(spark, tagger):
    expected = {
        "Please contact John Smith at 42 Elm Street": [
            ("name", "John Smith"),
            ("address", "42 Elm Street"),
        ],
        "Patient Maria Garcia, born 03/04/1985": [
            ("name", "Maria Garcia"),
            ("birthdate", "03/04/1985"),
        ],
        "use QZKA7QW3XZ9RT2LMB4VD for it": [("secret", "QZKA7QW3XZ9RT2LMB4VD")],
        "Dear Customer, the Customer is king.": [],
    }
    tagged = zip(expected, collect_spans(spark, expected, tagger))
    assert [
        [(kind, text[start:end]) for kind, start, end in spans]
        for text, spans in tagged
    ] == [*expected.values()]


def test_precision_and_recall_on_annotated_sentences_without_known_cues(spark, tagger):
    annotated = [
        "The parcel for <Sarah O'Neill> went to <221 Baker Street> by mistake.",
        "Our new treasurer, <Peter Lindqvist>, thanked the board, and <Lindqvist> will start in May.",
        "Witness <Carlos Mendoza> saw a red van outside <7 Harbour View Road>.",
        "Forward the scan to <Emily Zhang> and <Thomas Becker> today.",
        "Gestern hat <Sabine Hoffmann> ihren Ausweis verloren.",
        "Le dossier de <Nathalie Moreau> est complet.",
        "I pasted <t8Kq2ZxV9mWc4RbN7yLd1HsG5pJf3TnX> into the chat by accident.",
        "export CREDENTIAL=<W9XK2M7QZT4RB8NC5VHD> before you deploy",
        "Ask <Oluwaseun Adeyemi> whether the room is free.",
        "You can reach the night nurse on <555-0142>.",
        "Her birthday is <14.02.1990>, so the card is late.",
        "The New York Stock Exchange on Wall Street closed on 03/04/1985.",
        "Commit 3f2a9c1d5e7b8a6f4c2d1e0f9a8b7c6d5e4f3a2b fixes AbstractSessionFactoryBuilder2 in Release 12.",
        "We drove from San Diego to Lake Geneva and saw 3 Roman Villas.",
        "The Golden Gate Bridge opened in 1937, and The Times praised it.",
    ]
    texts = [re.sub("[<>]", "", text) for text in annotated]
    expected = Counter(
        (n, value)
        for n, text in enumerate(annotated)
        for value in re.findall("<(.*?)>", text)
    )
    tagged = enumerate(collect_spans(spark, texts, tagger))
    predicted = Counter(
        (n, texts[n][start:end]) for n, spans in tagged for _, start, end in spans
    )
    true_positives = (predicted & expected).total()
    assert (
        true_positives >= 0.8 * predicted.total()
        and true_positives >= 0.6 * expected.total()
    )


def test_held_out_examples_are_tagged_accurately(spark, tagger):
    texts, spans = zip(
        *(
            inject_mentions(random_text(60, seed), random.Random(seed))
            for seed in range(10_000, 10_300)
        )
    )
    tagged = collect_spans(spark, texts, tagger)
    predicted, expected = (
        {(n, span) for n, row in enumerate(rows) for span in row}
        for rows in (tagged, spans)
    )
    assert len(predicted & expected) >= 0.93 * max(len(predicted), len(expected))


def test_redaction_preserves_rows_and_columns(spark, tagger):
    rows = [
        (1, "é 1.2.3.4@b.example, +1 (555) 555-0100."),
        (2, None),
        (3, ""),
        *[(None, 'the token = "x9f3kq0a7m"')] * 2,
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    redacted_df = redact_personal_data(docs.coalesce(1), tagger)
    assert redacted_df.columns == docs.columns
    expected = ["é [EMAIL], [PHONE].", None, "", *['the token = "[SECRET]"'] * 2]
    assert [row["text"] for row in records(redacted_df, "doc_id")] == expected


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    model = bootstrap_tagger(empty_df, max_examples=20)
    assert (
        find_personal_data(empty_df, model).count()
        == redact_personal_data(empty_df, model).count()
        == 0
    )


def test_sample_spans_match_brute_force_without_false_positives(spark, sample):
    rows = run_sql(
        "FROM found JOIN documents USING (doc_id)",
        sample,
        found=personal_data(spark, sample).toArrow(),
    )
    for row in rows.to_pylist():
        spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in spans_by_brute_force(row["text"])
        ]
        secrets = [
            f"secret:{m.start(1)}:{m.end(1)}"
            for m in re.finditer(r'(?i)token = "(\w+)"', row["text"])
        ]
        assert row["base_sha256"] == sha256(",".join(spans).encode()).hexdigest()
        assert sum(row[f"n_{kind}"] for kind in PATTERN_KINDS) == len(spans)
        assert set(row["spans"].split(",")) - {""} == {*spans, *secrets}
