"""Tests that the packed sequences reflect every pipeline stage. The texts and email address are synthetic."""

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    make_documents,
    random_words,
    random_text,
    with_clashing_columns,
)
from tests.llm.test_packing import encode_texts
from tests.support import make_dataframe, records
from tracklore.llm.packing import TOKEN_TYPE
from tracklore.llm.tables import BENCHMARK, DOCUMENTS
from tracklore.sources.tables import table_path


def test_packs_only_clean_deduplicated_and_redacted_texts(spark, tmp_path):
    clean = [random_text(120, seed) for seed in range(12)]
    question = random_text(25, 100)
    low_quality = [None, "", "too short", " | ".join(random_words(80, 101))]
    duplicates = [clean[0], f"{clean[1]} and more"]
    contaminated = f"{random_text(80, 102)} {question}"
    texts = [
        *clean,
        f"{random_text(80, 103)} someone@mail.example",
        *low_quality,
        *duplicates,
        contaminated,
    ]
    documents(spark, texts).write.parquet(table_path(str(tmp_path), DOCUMENTS))
    make_dataframe(spark, BENCHMARK, [{"item_id": 0, "text": question}]).write.parquet(
        table_path(str(tmp_path), BENCHMARK)
    )

    pieces = records(corpus_pipeline.run(spark, str(tmp_path)), "doc_id")
    assert [piece["doc_id"] for piece in pieces] == list(range(13))
    expected = [
        [*ids, 1] for ids in encode_texts([*clean, f"{random_text(80, 103)} [EMAIL]"])
    ]
    assert [
        np.frombuffer(piece["ids"], TOKEN_TYPE).tolist() for piece in pieces
    ] == expected


@pytest.mark.parametrize(
    ("stage", "kept_ids"),
    [
        ("quality_rules", [3, 3, 4, None]),
        ("near_dedup", [1, 3, 4, None]),
        ("decontamination", [1, 2, 3, 3, 4, None]),
        ("pii_redaction", [1, 2, 3, 3, 4, None]),
        ("packing", [1, 2, 3, 3, 4, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, small_sample, stage, kept_ids
):
    rows = [
        (1, None),
        (2, ""),
        *[(3, random_text(90, 3))] * 2,
        (4, random_text(60_000, 4)),
        (None, random_text(90, 5)),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    run_stage = dict(corpus_pipeline.STAGES)[stage]
    result = run_stage(spark, docs, small_sample)
    assert result.columns == docs.columns or stage == "packing"
    assert [
        row["doc_id"] for row in records(result, "doc_id") if not row.get("piece")
    ] == kept_ids
    assert run_stage(spark, docs.limit(0), small_sample).isEmpty()
