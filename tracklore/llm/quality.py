"""Quality rules with adaptive thresholds per language and source, using only built-in Spark expressions.

A single scan computes a few counts per text. Quantile sketches of the resulting signals give outlier fences for each
language and source, which are joined back to the documents. Fences lie a multiple of the spread beyond a quartile
rather than at a percentile, so a clean source loses no documents and up to 25% low-quality data barely shifts them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklore.llm.sketches import (
    bucket_value,
    build_sketches,
    merge_sketches,
    sketch_quantiles,
    downsample_sketches,
)
from tracklore.llm.tables import text_key, text_or_empty, exclude_documents
from tracklore.operators.joins import join_with_hot_keys
from tracklore.sources.scratch import materialize

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_QUARTILES = {"lower": 0.25, "median": 0.5, "upper": 0.75}
_TAIL = {"tail": 0.99}


@dataclass(frozen=True)
class Signal:
    """A quality signal defined as the ratio ``count / per``, where one occurrence adds ``step`` to the numerator.

    Rates only have an upper bound. Signals with ``is_mean`` set also have a lower bound.
    """

    name: str
    count: str
    per: str
    is_mean: bool = False
    step: int = 1

    def value(self) -> Column:
        return F.try_divide(self.count, self.per)

    def grain(self) -> Column:
        """Return the sampling noise: the effect of one occurrence for a rate, or the standard error for a mean."""
        return F.try_divide(
            F.lit(self.step), F.sqrt(self.per) if self.is_mean else F.col(self.per)
        )


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", is_mean=True),
    Signal("symbols", "n_symbols", "n_words"),
    Signal("repeated_lines", "n_dup_lines", "n_lines"),
    Signal("repeated_words", "n_repeat_words", "n_words", step=6),
)


@dataclass(frozen=True)
class QualityRules:
    """Settings for two fixed base rules and for fences ``spreads`` times the spread beyond each signal's quartiles.

    The spread is the interquartile range, or the median sampling noise (``grain``) if larger. It is then widened to the
    sketch's upper tail, excluding values beyond ``far_spreads`` so that extreme outliers cannot inflate the fence.

    Each source's sketch is blended with its language's as a prior weighted as ``prior_docs`` documents, and each
    language's with the corpus's. The more documents a source has, the more its own distribution sets its thresholds.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    signals: Sequence[Signal] = SIGNALS
    spreads: float = 3.0
    far_spreads: float = 9.0
    prior_docs: int = 50


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, ``text_key``, the ``COUNTS``, ``base_failed``, the ``outlying`` signals and ``kept`` per row.

    The sketches cover all documents that pass the base rules. Fences are inclusive. A null or empty text has no
    words and fails the base rules; long texts are never truncated. A null language or source is treated like any
    other value. Rows with a null or duplicate ID are evaluated independently, other columns are ignored, and
    empty input gives an empty result.
    """
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )
    counts_df = materialize(
        count_text_features(docs).withColumn("base_failed", base_failed)
    )
    joined_df = join_with_hot_keys(
        counts_df, materialize(adaptive_fences(counts_df, rules)), "origin", "n_docs"
    )

    def name_if_outlier(signal: Signal) -> Column:
        low, high = _fence_bounds(F.col("norms")[signal.name], signal, rules.spreads)
        return F.when(~signal.value().between(low, high), F.lit(signal.name))

    outlier_signals = F.array_compact(
        F.array(*map(name_if_outlier, rules.signals))
    ).alias("outlying")
    evaluated_df = joined_df.select(
        "doc_id", "text_key", *COUNTS, "base_failed", outlier_signals
    )
    return evaluated_df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("outlying") == 0)
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their columns."""
    return exclude_documents(docs, evaluate_quality(docs, rules).filter("NOT kept"))


def count_text_features(docs: DataFrame) -> DataFrame:
    """Compute each row's keys, ``origin`` (language and source), ``COUNTS`` and ``n_lines`` without a shuffle."""
    tokenized_df = docs.select(
        F.col("doc_id").cast("bigint"),
        text_key().alias("text_key"),
        F.struct(
            *(F.col(name).cast("string").alias(name) for name in ("lang", "source"))
        ).alias("origin"),
        F.regexp_extract_all(text_or_empty(), F.lit(WORD), 0).alias("words"),
        F.filter(F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD)).alias(
            "lines"
        ),
        F.regexp_count(text_or_empty(), F.lit(SYMBOL)).alias("symbols"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.col("symbols"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
        "n_lines": F.size("lines"),
    }
    trigrams_df = tokenized_df.withColumn("windows", _sorted_windows(F.col("words")))
    count_cols = (count.cast("bigint").alias(name) for name, count in counts.items())
    return trigrams_df.select("doc_id", "text_key", "origin", *count_cols)


def adaptive_fences(counts_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Return ``n_docs`` and ``norms`` (each signal's ``lower``/``upper`` quartiles and ``spread``) per ``origin``."""
    keys = ["origin", "signal"]
    sketches = materialize(_blend_sketches_with_priors(counts_df, rules))
    lower, upper = (
        F.max(F.when(~F.col("is_grain"), F.col(name))) for name in ("lower", "upper")
    )
    base_spread = F.greatest(
        upper - lower, F.max(F.when(F.col("is_grain"), F.col("median")))
    )
    quartiles = sketch_quantiles(
        sketches.repartition(*keys), [*keys, "is_grain"], _QUARTILES
    ).groupBy(keys)
    base_stats = quartiles.agg(
        lower.alias("lower"), upper.alias("upper"), base_spread.alias("narrow")
    )

    within_outer_fence = bucket_value() <= F.col("upper") + rules.far_spreads * F.col(
        "narrow"
    )
    trimmed = (
        sketches.filter("NOT is_grain")
        .join(base_stats.hint("merge"), keys)
        .filter(within_outer_fence)
    )
    stats = F.struct(
        "lower",
        "upper",
        F.greatest("narrow", F.col("tail") - F.col("upper")).alias("spread"),
    )
    stats_by_signal = F.map_from_entries(
        F.collect_list(F.struct("signal", stats))
    ).alias("norms")
    origin_stats = (
        sketch_quantiles(trimmed, base_stats.columns, _TAIL)
        .groupBy("origin")
        .agg(stats_by_signal)
    )
    return (
        counts_df.groupBy("origin")
        .agg(F.count("*").alias("n_docs"))
        .join(origin_stats, "origin", "left")
    )


def _blend_sketches_with_priors(counts_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Build value and sampling-noise sketches per ``origin`` and ``signal``, each blended with its prior."""
    signal_keys = ["signal", "is_grain"]
    measures = [
        F.struct(
            F.lit(signal.name).alias("signal"),
            F.lit(is_grain).alias("is_grain"),
            value.alias("value"),
        )
        for signal in rules.signals
        for is_grain, value in ((False, signal.value()), (True, signal.grain()))
    ]
    observations = counts_df.filter("NOT base_failed").select(
        "origin", F.inline(F.array(*measures))
    )
    sketches = build_sketches(observations, ["origin", *signal_keys], F.col("value"))
    sketches = materialize(sketches.withColumn("language", F.struct("origin.lang")))
    blended = merge_sketches(sketches, signal_keys)
    keys = signal_keys
    for level in (["language", *signal_keys], ["origin", "language", *signal_keys]):
        priors = (
            sketches.select(level)
            .distinct()
            .join(downsample_sketches(blended, keys, rules.prior_docs), keys)
        )
        blended = merge_sketches(
            sketches.unionByName(priors, allowMissingColumns=True), level
        )
        keys = level
    return blended.drop("language")


def _fence_bounds(
    stats: Column, signal: Signal, multiplier: float
) -> tuple[Column, Column]:
    """Return the lower and upper fences, widened for short texts whose sampling noise exceeds the spread."""
    margin = multiplier * F.greatest(stats["spread"], signal.grain())
    return stats["lower"] - margin if signal.is_mean else F.lit(0.0), stats[
        "upper"
    ] + margin


def _sorted_windows(words: Column) -> Column:
    """Return the ``hash`` and ``start`` of every word trigram, sorted so that duplicates are adjacent."""

    def build_trigram(word: Column, start: Column) -> Column:
        return F.struct(
            F.xxhash64(word, words[start + 1], words[start + 2]).alias("hash"),
            start.alias("start"),
        )

    return F.sort_array(
        F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), build_trigram
        )
    )


def _count_repeated_words(trigrams: Column) -> Column:
    def is_duplicate(trigram: Column, index: Column) -> Column:
        return trigram["hash"].isin(
            F.get(trigrams, index - 1)["hash"], F.get(trigrams, index + 1)["hash"]
        )

    indexes = F.transform(
        F.filter(trigrams, is_duplicate)["start"],
        lambda start: F.array(start, start + 1, start + 2),
    )
    return F.size(F.array_distinct(F.flatten(indexes)))
