"""Tests for feature counts against brute force, sketches against exact quantiles, and outlier fences on synthetic text."""

import random
import re
from collections import Counter
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    make_documents,
    random_words,
    random_text,
    uses_python_execution,
    with_clashing_columns,
)
from tests.support import make_dataframe, records, run_sql
from tracklore.llm.quality import (
    COUNTS,
    SIGNALS,
    count_text_features,
    drop_low_quality,
    evaluate_quality,
)
from tracklore.llm.queries import quality_rules
from tracklore.llm.sketches import (
    RELATIVE_ERROR,
    build_sketches,
    merge_sketches,
    sketch_quantiles,
)
from tracklore.llm.tables import DOCUMENTS
from tracklore.sources.tables import read_table


def counts_by_brute_force(text: str | None) -> list[int]:
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    frequencies = Counter(trigrams)
    covered = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if frequencies[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return [
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(covered),
    ]


def test_counts_match_brute_force_on_edge_case_texts(spark):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \n \n",
        "a",
        "a a",
        "a a a",
        "a a a a",
        "ab c d a bc d",
        "x\r\nx\nx\n",
        "a b 🙂 #",
    ]
    texts += ["".join(rng.choices("ab é#|\n\n\t\x0b\r  ", k=80)) for _ in range(100)]
    texts += [f"{random_text(100_000, 1)} {'la ' * 100_000}"]
    counts_df = count_text_features(with_clashing_columns(documents(spark, texts)))
    actual = [[row[name] for name in COUNTS] for row in records(counts_df, "doc_id")]
    assert actual == list(map(counts_by_brute_force, texts))
    assert not uses_python_execution(counts_df)


def test_merged_sketches_are_accurate_and_match_single_sketch(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 2, 4_000), np.zeros(1_000))
    df = spark.createDataFrame(
        pa.table({"part": np.arange(5_000) % 7, "value": values})
    ).withColumn("all", F.lit(0))
    quantiles = {"tenth": 0.1, "median": 0.5, "high": 0.99}
    merged_df = merge_sketches(
        build_sketches(df, ["all", "part"], F.col("value")), ["all"]
    )
    (actual,) = records(sketch_quantiles(merged_df, ["all"], quantiles))
    assert [actual] == records(
        sketch_quantiles(
            build_sketches(df, ["all"], F.col("value")), ["all"], quantiles
        )
    )
    exact = np.quantile(values, list(quantiles.values()), method="inverted_cdf")
    assert [actual[name] for name in quantiles] == pytest.approx(
        exact, rel=RELATIVE_ERROR, abs=2e-6
    )


def test_outlier_fences_adapt_to_language_and_source(spark):
    def make_table_row(seed: int) -> str:
        return " | ".join(random_words(60, seed))

    rows = [("en", "news", random_text(80, seed)) for seed in range(150)]
    rows += [("de", "tables", make_table_row(seed)) for seed in range(20)]
    probe_origins = [
        ("en", "news"),
        ("de", "tables"),
        ("en", "rare"),
        ("de", "rare"),
        (None, None),
    ]
    rows += [(*origin, make_table_row(0)) for origin in probe_origins]
    docs = make_dataframe(
        spark,
        DOCUMENTS,
        (
            dict(zip(("lang", "source", "text"), row), doc_id=n)
            for n, row in enumerate(rows)
        ),
    )
    quality_df = evaluate_quality(docs)
    assert [row["kept"] for row in records(quality_df, "doc_id")] == [True] * 170 + [
        False,
        True,
        False,
        True,
        False,
    ]
    assert not uses_python_execution(quality_df)


def test_outlier_fence_uses_tail_quantile_when_iqr_is_zero(spark):
    def make_text(n_repeats: int, seed: int) -> str:
        return "\n".join(
            [random_text(12, 100 * seed + line) for line in range(19 - n_repeats)]
            + ["lame"] * (n_repeats + 1)
        )

    rows = [("news", make_text(0, seed)) for seed in range(300)]
    rows += [("songs", make_text(8 * (seed % 10 == 0), seed)) for seed in range(300)]
    rows += [
        ("news", make_text(10, 300)),
        ("songs", make_text(10, 300)),
        ("news", make_text(1, 300)),
    ]
    docs = make_dataframe(
        spark,
        DOCUMENTS,
        (dict(zip(("source", "text"), row), doc_id=n) for n, row in enumerate(rows)),
    )
    actual = records(evaluate_quality(docs), "doc_id")
    assert [row["doc_id"] for row in actual if not row["kept"]] == [600]
    assert "repeated_lines" in actual[600]["outlying"]


def test_outlier_flags_match_exact_quantile_reference(spark, sample):
    docs = read_table(spark, sample, DOCUMENTS)
    quality_df = evaluate_quality(docs).select("doc_id", "base_failed", "outlying")
    rows = (
        count_text_features(docs)
        .join(quality_df, "doc_id")
        .where("NOT base_failed")
        .select("*", "origin.*")
        .toPandas()
    )
    exact_quantile = partial(np.quantile, method="inverted_cdf")

    def blend_with_prior(values, row):
        prior = []
        for selector in (
            rows.index,
            rows.lang == row.lang,
            (rows.lang == row.lang) & (rows.source == row.source),
        ):
            pooled = np.append(values[selector], prior)
            prior = exact_quantile(pooled, np.arange(0.5, 50) / 50)
        return pooled

    n_outliers = 0
    for signal, (_, group) in product(SIGNALS, rows.groupby(["lang", "source"])):
        values = rows[signal.count] / rows[signal.per]
        resolutions = signal.step / rows[signal.per] ** (0.5 if signal.is_mean else 1)
        q1, q3 = exact_quantile(
            baseline := blend_with_prior(values, group.iloc[0]), [0.25, 0.75]
        )
        min_spread = max(
            q3 - q1, exact_quantile(blend_with_prior(resolutions, group.iloc[0]), 0.5)
        )
        spread = max(
            min_spread,
            exact_quantile(baseline[baseline <= q3 + 9 * min_spread], 0.99) - q3,
        )
        for value, resolution, outlying in zip(
            values[group.index], resolutions[group.index], group.outlying
        ):
            outlier_score = max(value - q3, (q1 - value) * signal.is_mean) / (
                3 * max(spread, resolution)
            )
            # Approximate and exact quantiles may disagree only for values very close to the outlier fence.
            assert (signal.name in outlying) == (
                outlier_score > 1
            ) or outlier_score == pytest.approx(1, abs=0.1)
            n_outliers += outlier_score > 1
    assert n_outliers > 50


def test_base_rules_at_thresholds_and_with_null_or_duplicate_ids(spark):
    def make_half_repeated_text(n_filler_words: int) -> str:
        return " ".join(
            [random_text(15, 1), random_text(n_filler_words, 2), random_text(15, 1)]
        )

    quality_df = evaluate_quality(
        documents(
            spark,
            [
                random_text(49, 0),
                random_text(50, 0),
                make_half_repeated_text(29),
                make_half_repeated_text(30),
            ],
        )
    )
    assert [row["base_failed"] for row in records(quality_df, "doc_id")] == [
        True,
        False,
        True,
        False,
    ]

    valid_text = random_text(60, 3)
    docs = with_clashing_columns(
        make_documents(
            spark,
            [
                (1, valid_text),
                (1, valid_text),
                (1, "short"),
                (None, valid_text),
                (None, None),
            ],
        )
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert [(row["doc_id"], row["text"]) for row in records(filtered_df, "doc_id")] == [
        (1, valid_text),
        (1, valid_text),
        (None, valid_text),
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_input_without_usable_text(spark, texts):
    assert [
        row["kept"] for row in records(evaluate_quality(documents(spark, texts)))
    ] == [False] * len(texts)


def test_sample_quality_results_match_labels(spark, sample):
    quality_table = quality_rules(spark, sample).toArrow()
    rows = run_sql(
        "FROM judged JOIN documents USING (doc_id) LEFT JOIN labels USING (doc_id)",
        sample,
        judged=quality_table,
    )
    for row in rows.to_pylist():
        assert [row[name] for name in COUNTS] == counts_by_brute_force(row["text"])
        assert row["quality"] is None or row["kept"] == (
            row["quality"] == 1 and not row["base_failed"]
        )
