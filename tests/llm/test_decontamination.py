"""Tests that compare seeded alignment with all-pairs Smith-Waterman. Benchmark items and their edits are synthetic."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    make_documents,
    random_words,
    random_text,
    with_clashing_columns,
)
from tests.support import (
    assert_same_rows,
    make_dataframe,
    override_hot_key_threshold,
    records,
    run_sql,
)
from tracklore.llm.alignment import GAP, MATCH, MISMATCH, Ranges, align_locally
from tracklore.llm.arrays import lengths_to_bounds
from tracklore.llm.decontamination import (
    LeakSearchConfig,
    SeedIndex,
    drop_contaminated,
    find_leaks,
    report_contamination,
)
from tracklore.llm.queries import benchmark_decontamination
from tracklore.llm.sieve import BloomFilter
from tracklore.llm.tables import BENCHMARK
from tracklore.llm.texts import tokenize_lowercase


def smith_waterman(item: list, passage: list) -> int:
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for column, word in enumerate(passage):
            diagonal = prev_row[column] + (MATCH if word == item_word else MISMATCH)
            row.append(max(0, diagonal, prev_row[column + 1] + GAP, row[-1] + GAP))
        best_score, prev_row = max(best_score, *row), row
    return best_score


def items(spark, texts):
    return make_dataframe(
        spark,
        BENCHMARK,
        ({"item_id": item_id, "text": text} for item_id, text in enumerate(texts)),
    )


def apply_random_edits(
    words: list[str], edit_rate: float, rng: random.Random
) -> list[str]:
    choices = (
        [[], ["other"], [word, "more"]] if rng.random() < edit_rate else [[word]]
        for word in words
    )
    return [word for options in choices for word in rng.choice(options)]


sequences = st.lists(st.integers(0, 3), min_size=1, max_size=14)


@settings(deadline=None)
@given(st.lists(st.tuples(sequences, sequences), min_size=1, max_size=6))
def test_batched_alignments_match_individual_alignments(pairs):
    def to_ranges(token_lists) -> Ranges:
        bounds = lengths_to_bounds(np.array(list(map(len, token_lists))))
        return Ranges(np.concatenate(token_lists), bounds[:-1], bounds[1:])

    item_ranges, passage_ranges = map(to_ranges, zip(*pairs))
    for (item, passage), score, start, end in zip(
        pairs, *align_locally(item_ranges, passage_ranges)
    ):
        assert (
            score
            == smith_waterman(item, passage)
            == smith_waterman(item, passage_ranges.values[start:end])
        )


def test_edited_copy_detection_matches_all_pairs_alignment(spark):
    rng = random.Random(0)
    questions = [random_words(12 + 6 * i, i) for i in range(6)]
    copies = [
        apply_random_edits(rng.choice(questions), rng.uniform(0, 0.45), rng)
        for _ in range(80)
    ]
    texts = [
        random_words(i, 100 + i) + copy + random_words(9, 99)
        for i, copy in enumerate(copies)
    ]
    scores = {
        (doc_id, item_id): smith_waterman(question, text) / (MATCH * len(question))
        for doc_id, text in enumerate(texts)
        for item_id, question in enumerate(questions)
    }
    expected = {pair: score for pair, score in scores.items() if score >= 0.5}
    assert 60 < len(expected) < 80
    expected |= {
        pair: score
        for pair, score in scores.items()
        if score >= 13 / len(questions[pair[1]])
    }
    for config in (LeakSearchConfig(), LeakSearchConfig(block_bytes=500)):
        leaks_df = find_leaks(
            documents(spark, map(" ".join, texts)),
            items(spark, map(" ".join, questions)),
            config,
        )
        assert {
            (row["doc_id"], row["item_id"]): row["score"] for row in records(leaks_df)
        } == expected


def test_long_match_is_flagged_regardless_of_item_coverage(spark):
    question = random_words(200, 1)
    passages = [
        question[50:140],
        question[187:],
        question[:12],
        [*question[:10], *["other"] * 14, *question[10:20]],
    ]
    docs_df = documents(
        spark,
        (
            f"{random_text(30, 2)} {' '.join(passage)} {random_text(30, 3)}"
            for passage in passages
        ),
    )
    leaks = records(find_leaks(docs_df, items(spark, [" ".join(question)])), "doc_id")
    actual = [
        (row["doc_id"], row["score"], row["first_word"], row["end_word"])
        for row in leaks
    ]
    assert actual == [
        (0, 90 / 200, 30, 120),
        (1, 13 / 200, 30, 43),
        (3, 13 / 200, 30, 64),
    ]


def test_short_items_are_flagged_only_when_rare(spark):
    rare_phrase = random_text(6, 1)
    common_phrase = "which of these is true"
    canary = "c0ffee" * 5 + "42"
    clean_texts = [
        f"{random_text(2, 1)} other",
        "lonely",
        *(f"{random_text(10, seed)} {common_phrase}" for seed in range(10, 310)),
    ]
    leaks = [
        f"{random_text(30, 2)} {rare_phrase}",
        f"{random_text(5, 1)} other",
        *[f"{random_text(5, 3)} ({canary})"] * 50,
    ]
    clean_df = drop_contaminated(
        documents(spark, [*leaks, *clean_texts]),
        items(spark, [rare_phrase, common_phrase, canary, "lonely"]),
    )
    assert [row["text"] for row in records(clean_df, "doc_id")] == clean_texts


def test_prefix_shared_by_many_items_does_not_seed_alignments(monkeypatch):
    prefix = "which of the following"
    aligned_starts = []
    questions = tokenize_lowercase(
        pa.array(
            [f"{prefix} {' '.join(f'q{n}x{k}' for k in range(12))}" for n in range(500)]
        )
    )
    surprisals = np.full(len(questions.starts), 6.0)
    index = SeedIndex(
        pa.array(range(500)),
        questions.hashes(),
        questions.bounds,
        surprisals,
        LeakSearchConfig(),
    )
    texts = [
        f"{random_text(20, seed)} {prefix} {random_text(20, -seed)}"
        for seed in range(300)
    ]
    texts.append(f"{prefix} q7x0 other {' '.join(f'q7x{k}' for k in range(2, 12))}")

    def align_spy(item_ranges, passage_ranges):
        aligned_starts.extend(item_ranges.starts)
        return align_locally(item_ranges, passage_ranges)

    monkeypatch.setattr("tracklore.llm.decontamination.align_locally", align_spy)
    (result,) = index.alignments(
        pa.record_batch({"doc_id": range(301), "text_key": range(301), "text": texts})
    )
    assert [
        (row["doc_id"], row["item_id"], row["first_word"]) for row in result.to_pylist()
    ] == [(300, 7, 0)]
    assert len(aligned_starts) == 1


def test_handles_edge_case_rows_and_widely_leaked_item(spark):
    question = random_text(20, 1)
    benchmark_df = with_clashing_columns(
        items(spark, [None, "", random_text(3, 2), question, question])
    )
    rows = [
        (0, None),
        (1, ""),
        (2, random_text(40, 2)),
        (3, f"{random_text(200_000, 3)} {question.upper().replace(' ', ', ')}"),
    ]
    rows += [(doc_id, f"{question} {question}") for doc_id in range(4, 500)]
    report = records(
        report_contamination(
            with_clashing_columns(make_documents(spark, rows)), benchmark_df
        ),
        "doc_id",
    )
    assert [tuple(row.values())[1:] for row in report] == [
        *[(False, 0, None, 0.0, None, None)] * 3,
        (True, 2, 3, 1.0, 200_000, 200_020),
        *[(True, 2, 3, 1.0, 0, 20)] * 496,
    ]

    docs_df = with_clashing_columns(
        make_documents(
            spark, [(1, question), (1, question), (1, "fine"), (None, question)]
        )
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and [
        row["text"] for row in records(clean_df)
    ] == ["fine"]


def test_multi_block_benchmark_uses_three_scans_and_finds_same_leaks(spark):
    rng = random.Random(2)
    questions = [random_words(10 + i, i) for i in range(40)]
    rows = [
        (
            n,
            f"{random_text(n % 7, -n)} {' '.join(apply_random_edits(rng.choice(questions), 0.2, rng))}",
        )
        for n in range(100)
    ]
    rows += [(n, " ".join(questions[5])) for n in (*range(100, 200), 100, None, None)]
    rows += [
        (200, None),
        (201, ""),
        (201, " ".join(word for question in questions * 2 for word in question)),
    ]
    texts = [*map(" ".join, questions), " ".join(questions[5]), None, "", "c0ffee" * 6]
    benchmark_df = items(spark, texts).union(
        make_dataframe(spark, BENCHMARK, [{"text": texts[7]}])
    )
    docs_df = make_documents(spark, [*rows, (202, f"see {texts[-1]}")])
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    with override_hot_key_threshold(spark, 80):
        actual = find_leaks(
            docs_df.mapInArrow(count_rows, docs_df.schema),
            benchmark_df,
            LeakSearchConfig(block_bytes=700),
        ).toArrow()
    assert rows_read.value == 3 * (len(rows) + 1) and len(actual) > 300
    assert_same_rows(actual, find_leaks(docs_df, benchmark_df))


def test_multi_block_benchmark_finds_no_leaks_in_empty_corpus(spark):
    benchmark_df = items(spark, [random_text(20, 1), None, "", "." * 200, "?" * 200])
    assert (
        find_leaks(
            documents(spark, []), benchmark_df, LeakSearchConfig(block_bytes=100)
        ).count()
        == 0
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(5_000).selectExpr("xxhash64(id) AS hashed")
    bloom_filter = BloomFilter(hashes_df, "hashed")
    hashes = hashes_df.toArrow()["hashed"].to_numpy().view(np.uint64)
    assert len(bloom_filter.passing(hashes)) == len(hashes)
    assert (
        len(
            bloom_filter.passing(
                np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
            )
        )
        < 100
    )


def test_handles_empty_tables(spark):
    assert (
        find_leaks(documents(spark, []), items(spark, [random_text(20, 1)])).count()
        == 0
    )
    assert (
        drop_contaminated(
            documents(spark, [random_text(20, 1), None]), items(spark, [])
        ).count()
        == 2
    )


def test_flags_all_verbatim_copies_and_few_other_documents_in_sample(spark, sample):
    sql = "SELECT contaminated, score, EXISTS (FROM benchmark b WHERE contains(d.text, b.text)) AS verbatim"
    report = benchmark_decontamination(spark, sample).toArrow()
    rows = run_sql(
        f"{sql} FROM found JOIN documents d USING (doc_id)", sample, found=report
    ).to_pylist()
    assert all(row["score"] == 1 for row in rows if row["verbatim"])
    assert (
        0
        < sum(row["contaminated"] for row in rows)
        <= 1.2 * sum(row["verbatim"] for row in rows)
    )
