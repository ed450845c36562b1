"""Chat formatting by prefix-target expansion: one training example per assistant turn.

An example holds the conversation up to and including that turn, and only that reply lies under its loss mask. Each
turn is escaped and rendered once, and the examples are slices of the rendered turns, all in built-in expressions.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklore.llm.tables import get_shuffle_partitions, text_or_empty

ESCAPE = "\\"

# The examples of a conversation grow with the square of its length, so longer ones are expanded by several tasks.
TARGETS_PER_TASK = 32


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as ``opening``, role, ``separator``, text, ``closing``.

    Within roles and texts, a backslash is doubled, and one is put after the first character of each of these marks
    and of the further ``reserved`` control strings. No text can so open or close a turn, and escaping is reversible.
    """

    opening: str = "<s>[ROLE]"
    separator: str = "[/ROLE]"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[ROLE]", "[INST]", "[/INST]")

    def __post_init__(self):
        marks = (self.opening, self.separator, self.closing)
        if any(
            len(control) < 2 or ESCAPE in control
            for control in (*marks, *self.reserved)
        ):
            raise ValueError(
                "a control string has two characters or more, and no backslash"
            )
        if any(
            other.startswith(mark[cut:])
            for mark in marks
            for other in marks
            for cut in range(1, len(mark))
        ):
            raise ValueError(
                "no mark may end with the beginning of a mark, or a text could complete it"
            )

    def escape(self, text: Column) -> Column:
        controls = "|".join(
            map(
                re.escape,
                (ESCAPE, self.opening, self.separator, self.closing, *self.reserved),
            )
        )
        return F.regexp_replace(text, f"(?s)(?={controls}).", f"$0{re.escape(ESCAPE)}")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, f"(?s){re.escape(ESCAPE)}(.)", "$1")

    def header(self, role: Column) -> Column:
        return F.concat(F.lit(self.opening), self.escape(role), F.lit(self.separator))

    def parse(self, formatted: Column) -> Column:
        """The ``role`` and ``text`` of each turn of a formatted conversation, as they were before escaping."""

        def read(turn: Column) -> Column:
            parts = F.split(
                F.substr(turn, F.lit(len(self.opening) + 1)),
                re.escape(self.separator),
                2,
            )
            return F.struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.closing)), ""), read
        )


def expand_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    learn_to_stop: bool = True,
    keep_unanswered: bool = False,
) -> DataFrame:
    """One example per turn of the ``target_role``: ``conv_id``, ``n_turns``, ``text``, ``loss_start``, ``loss_end``.

    The loss mask is that range of code points, end exclusive: the escaped reply, and with ``learn_to_stop`` its
    closing mark. With ``keep_unanswered``, a conversation that ends in another role gets a last example with all its
    turns and an empty mask, so that no turn is lost.

    Turns go by ``turn``, nulls last, then by role and text; repeated rows are repeated turns. A null role or text is
    empty, a text of any length is kept whole, and rows without a ``conv_id`` are one conversation. Other columns are
    ignored, and an empty table gives an empty result. As an example is one value, a conversation has at most 2 GB.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    text = template.escape(text_or_empty())
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        F.col("turn").cast("bigint").alias("turn"),
        role.alias("role"),
        text.alias("text"),
    )
    ordered = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )

    def ending(turn: Column, index: Column) -> Column:
        """The number of turns of the example that ends here, if one does, and the length of its reply."""
        is_target = turn["role"] == target_role
        example = F.struct(
            (index + 1).alias("n_turns"),
            F.when(is_target, F.length(turn["text"])).alias("reply"),
        )
        return F.when(
            is_target | F.lit(keep_unanswered) & (index == F.size("turns") - 1), example
        )

    rendered = F.transform(
        "turns",
        lambda t: F.concat(
            template.header(t["role"]), t["text"], F.lit(template.closing)
        ),
    )
    endings = F.array_compact(F.transform("turns", ending))
    portions = _partition_targets(
        ordered.select("conv_id", rendered.alias("rendered"), endings.alias("endings"))
    )
    examples = portions.select("conv_id", "rendered", F.inline("endings"))
    examples = examples.withColumn(
        "text", F.array_join(F.slice("rendered", 1, F.col("n_turns")), "")
    )

    length = F.length("text").cast("bigint")
    reply_end = length - len(template.closing)
    return examples.select(
        "conv_id",
        F.col("n_turns").cast("bigint"),
        "text",
        F.coalesce(reply_end - F.col("reply"), length).alias("loss_start"),
        F.when(F.col("reply").isNull() | F.lit(learn_to_stop), length)
        .otherwise(reply_end)
        .alias("loss_end"),
    )


def masked_text() -> Column:
    """The part of an example's text that lies under its loss mask."""
    return F.substr(
        "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
    )


def audit_examples(
    examples: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Per conversation, digests of what its examples say, to be compared with those of its source.

    ``n_turns`` and ``turns_sha256`` (role and text, each followed by a line feed) are parsed from the longest example.
    ``loss_chars`` and ``loss_sha256`` cover all masked text in order, unescaped. ``formatted_chars`` sums all examples.

    The input is that of ``expand_conversations``, which has settled null texts, ties and repeated turns. A conversation
    of any length is read whole, other columns are ignored, and an empty table gives an empty result.
    """
    reply = F.struct("n_turns", template.unescape(masked_text()).alias("text"))
    gathered = examples.groupBy("conv_id").agg(
        F.max_by("text", "n_turns").alias("longest"),
        F.array_join(F.sort_array(F.collect_list(reply))["text"], "").alias("trained"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return gathered.withColumn("turns", template.parse(F.col("longest"))).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _partition_targets(conversations: DataFrame) -> DataFrame:
    """Deal the ``endings`` out to tasks in portions, each with only the ``rendered`` turns that it needs."""
    firsts = F.sequence(
        F.lit(1), F.greatest(F.size("endings"), F.lit(1)), F.lit(TARGETS_PER_TASK)
    )
    portions = conversations.withColumn("first", F.explode(firsts))
    portions = portions.withColumn(
        "endings", F.slice("endings", F.col("first"), TARGETS_PER_TASK)
    )
    needed = F.slice(
        "rendered", 1, F.coalesce(F.array_max("endings.n_turns"), F.lit(0))
    )
    return portions.withColumn("rendered", needed).repartition(
        get_shuffle_partitions(portions), "conv_id", "first"
    )
