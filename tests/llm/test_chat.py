"""Tests for prefix-target expansion and round-trip parsing. All conversations are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import uses_python_execution, with_clashing_columns
from tests.support import make_dataframe, records
from tracklore.llm.chat import (
    TARGETS_PER_TASK,
    ChatTemplate,
    audit_examples,
    expand_conversations,
    masked_text,
)
from tracklore.llm.tables import CONVERSATIONS


def conversations(spark, *rows):
    return make_dataframe(
        spark, CONVERSATIONS, (dict(zip(CONVERSATIONS.columns, row)) for row in rows)
    )


def parse_examples(examples_df, template=ChatTemplate()):
    parsed_cols = {
        "turns": template.parse(F.col("text")),
        "masked": masked_text(),
        "reply": template.unescape(masked_text()),
    }
    rows = records(examples_df.withColumns(parsed_cols), "conv_id", "n_turns")
    return [
        row | {"turns": [(turn["role"], turn["text"]) for turn in row["turns"]]}
        for row in rows
    ]


def test_expands_each_reply_into_example_with_all_prior_turns(spark):
    messages = [
        ("system", "be brief"),
        ("user", "hi"),
        ("assistant", "hello"),
        ("user", "2+2?"),
        ("assistant", "4 🙂"),
    ]
    turns_df = conversations(
        spark,
        *((7, i, *turn) for i, turn in enumerate([*messages, ("user", "thanks")])),
    )
    examples_df = expand_conversations(with_clashing_columns(turns_df))
    first, second = parse_examples(examples_df)
    assert (first["turns"], first["masked"]) == (messages[:3], "hello</s>")
    assert (second["turns"], second["masked"]) == (messages, "4 🙂</s>")
    assert second["text"].startswith(first["text"]) and first["text"].endswith(
        "<s>[ROLE]assistant[/ROLE]hello</s>"
    )
    assert not uses_python_execution(examples_df)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|says|>\n", "<|end|>", ())]
)
def test_escaping_prevents_control_token_injection(spark, template):
    control_tokens = [
        template.opening,
        template.separator,
        template.closing,
        *template.reserved,
    ]
    rng = random.Random(0)
    fragments = [
        *control_tokens,
        "\\",
        "\\\\",
        "<",
        "[",
        "/s>",
        "$1",
        "\n",
        "é",
        " ",
        "x",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(200)]
    rows = [
        (conv_id, turn, role, text)
        for conv_id, text in enumerate(texts)
        for turn, role in enumerate([text, "assistant"])
    ]
    examples = parse_examples(
        expand_conversations(
            conversations(spark, *rows), template, learn_to_stop=False
        ),
        template,
    )
    assert [example["turns"] for example in examples] == [
        [(text, text), ("assistant", text)] for text in texts
    ]
    assert [example["reply"] for example in examples] == texts
    assert not any(
        token in example["masked"] for example in examples for token in control_tokens
    )


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (None, 0, None, None),
    ]
    turns_df = conversations(spark, *rows, *[(1, 1, "assistant", None)] * 2)
    examples = parse_examples(
        expand_conversations(turns_df, learn_to_stop=False, keep_unanswered=True)
    )
    assert [(row["conv_id"], row["n_turns"]) for row in examples] == [
        (1, 3),
        (1, 4),
        (1, 5),
        (None, 1),
    ]
    assert examples[2]["turns"] == [
        ("user", "a"),
        ("user", "b"),
        *[("assistant", "")] * 2,
        ("user", "last"),
    ]
    assert examples[3]["turns"] == [("", "")] and not any(
        row["masked"] for row in examples
    )
    assert expand_conversations(conversations(spark)).count() == 0


def test_long_conversation_is_expanded_across_partitions(spark):
    num_replies = 8 * TARGETS_PER_TASK
    rows = [(1, turn, "assistant", "ok") for turn in range(num_replies)] + [
        (2, 0, "assistant", "x" * 2_000_000)
    ]
    examples_df = expand_conversations(conversations(spark, *rows), learn_to_stop=False)
    assignments = (
        examples_df.select("conv_id", "n_turns", F.spark_partition_id().alias("task"))
        .filter("conv_id = 1")
        .collect()
    )
    assert sorted(row.n_turns for row in assignments) == list(range(1, num_replies + 1))
    assert len({row.task for row in assignments}) > 2
    audit = records(audit_examples(examples_df), "conv_id")
    assert [(row["n_turns"], row["loss_chars"]) for row in audit] == [
        (num_replies, 2 * num_replies),
        (1, 2_000_000),
    ]


@pytest.mark.parametrize("closing", ["\n", "###", "a\\b"])
def test_rejects_templates_that_cannot_be_escaped(closing):
    with pytest.raises(ValueError):
        ChatTemplate(closing=closing)
