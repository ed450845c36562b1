"""Mine collocations, phrases whose words occur together far more often than apart, using the stripes pattern.

Each task counts the words following every prefix in its texts (see ``stripes``). The stripes are then shuffled by
prefix and summed elementwise. A merged stripe provides three statistics: its entries count the phrases that extend the
prefix, its sum counts the prefix, and its maximum determines whether a longer phrase subsumes the prefix. Anything
below the minimum count is pruned before the scoring joins.

Hot prefixes would skew shard sizes, so they are detected from a sample and their stripes are salted into segments by
next word. Sampling only affects partitioning; all counts are exact and cover the full input. When the shard count
exceeds the fan-out limit, stripes are shuffled in multiple stages and merged at each one, which avoids tiny shuffle
blocks.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklore.llm.arrays import HashLookup
from tracklore.llm.sharing import share
from tracklore.llm.stripes import (
    PACKED_FIELDS,
    Stripes,
    count_stripes,
    filter_frequent_stripes,
    build_group_stripes,
    hash_values,
)
from tracklore.llm.tables import get_shuffle_partitions, text_or_empty
from tracklore.llm.texts import slice_text_batches
from tracklore.operators.joins import join_with_hot_keys
from tracklore.operators.picks import top_n_per_group
from tracklore.sources.scratch import materialize

UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1_000_000

_BUNDLE_SCHEMA = ", ".join(
    ["shard bigint", *(f"{name} binary" for name in PACKED_FIELDS)]
)
_MERGED_STRIPE_SCHEMA = "prefix binary, total bigint, next_words map<binary,bigint>"

# Sampling only reports stripes with at least this many entries in a slice, which keeps its output small.
_LONG_STRIPE_THRESHOLD = 8
# An odd stride between the shards of consecutive segments spreads them across all shard blocks.
_SEGMENT_STRIDE = 1_327_217_885
# Maximum number of partial top-N results merged by one ranking task.
_RANKING_FAN_IN = 64


@dataclass(frozen=True)
class PhraseMiningConfig:
    """Settings for selecting the ``top`` phrases with 2 to ``max_words`` words and at least ``min_count`` occurrences.

    A phrase is subsumed if a longer phrase containing it has at least ``subsumed_percent`` percent of its count.
    """

    max_words: int = 3
    min_count: int = 10
    subsumed_percent: int = 50
    top: int = 2_000

    def __post_init__(self):
        if self.max_words < 2 or self.min_count < 1 or self.top < 1:
            raise ValueError(
                "max_words must be at least 2, and min_count and top at least 1"
            )


@dataclass(frozen=True)
class StripeShardingConfig:
    """Partitioning settings, which never affect results.

    Each task processes ``slice_bytes`` of text at a time and writes to at most ``fan_out`` shards (a power of two). A
    shard holds up to roughly ``shard_entries`` stripe entries, and a task merges ``shards_per_task`` shards
    sequentially. One in ``sample_step`` texts is sampled to detect hot prefixes.
    """

    slice_bytes: int = 4 << 20
    fan_out: int = 512
    shard_entries: int = 2 << 20
    shards_per_task: int = 8
    sample_step: int = 32

    def __post_init__(self):
        if self.fan_out < 2 or self.fan_out.bit_count() != 1:
            raise ValueError(
                f"fan_out must be 2, 4, 8 or a higher power of two, not {self.fan_out}"
            )


def mine_collocations(
    docs: DataFrame,
    config: PhraseMiningConfig = PhraseMiningConfig(),
    sharding: StripeShardingConfig = StripeShardingConfig(),
) -> DataFrame:
    """Return the top ``score_phrases`` results per language, with a ``rank`` by score, count, then UTF-8 order."""
    phrases = materialize(score_phrases(docs, config, sharding))
    order = [F.desc("score"), F.desc("count"), "phrase"]
    num_buckets = math.ceil(phrases.count() / config.top)
    while (num_buckets := math.ceil(num_buckets / _RANKING_FAN_IN)) > 1:
        salted = phrases.withColumn(
            "part", F.pmod(F.xxhash64("phrase"), F.lit(num_buckets))
        )
        phrases = top_n_per_group(salted, ["lang", "part"], order, config.top).select(
            phrases.columns
        )
    ranked = top_n_per_group(phrases, ["lang"], order, config.top)
    return ranked.select(
        "lang",
        F.col("rank_no").cast("bigint").alias("rank"),
        *phrases.drop("lang").columns,
    )


def score_phrases(
    docs: DataFrame,
    config: PhraseMiningConfig = PhraseMiningConfig(),
    sharding: StripeShardingConfig = StripeShardingConfig(),
) -> DataFrame:
    """Return each frequent, non-subsumed ``phrase`` per ``lang``, with its ``count`` and lowest-scoring split.

    ASCII letters are lowercased. Texts are segmented on ``.,;:!?`` and line breaks, then tokenized on spaces and tabs;
    occurrences may overlap. A split divides a phrase into two parts with frequencies ``left_count`` and
    ``right_count``. Its ``score`` is ``count ** 2 / (left_count * right_count)``, in millionths and rounded down. Ties
    are broken by earliest split. ``n_words`` is the total word count for the language.

    A null language defaults to ``und``. Null or empty texts contribute no words, and texts are never truncated. Rows
    are not deduplicated, extra columns are ignored, and empty input gives an empty result.
    """
    stripes = merge_stripes(docs, config, sharding)
    extensions = stripes.select(
        "prefix", F.explode("next_words").alias("word", "count")
    )
    candidates = extensions.select(
        F.concat_ws(" ", "prefix", "word").alias("phrase"), "count"
    )
    totals = materialize(stripes.groupBy("prefix").agg(F.sum("total").alias("total")))

    tokens = F.split("phrase", " ")
    split_positions = F.explode(F.sequence(F.lit(1), F.size(tokens) - 2))
    splits = _drop_subsumed_phrases(candidates, stripes, config).withColumn(
        "cut", split_positions
    )
    join_keys = {
        "left_count": F.array_join(F.slice(tokens, 1, F.col("cut") + 1), " "),
        "right_count": _drop_leading_words(tokens, F.col("cut")),
        "n_words": tokens[0],
    }
    # Materialize because the join reads this side twice when the totals are too large to broadcast.
    lookups = materialize(
        splits.select(
            "*", F.posexplode(F.array(*join_keys.values())).alias("side", "prefix")
        )
    )
    pivot_aggs = (
        F.max(F.when(F.col("side") == i, F.col("total"))).alias(name)
        for i, name in enumerate(join_keys)
    )
    split_counts = (
        join_with_hot_keys(lookups, totals, "prefix", "total")
        .repartition("phrase")
        .groupBy(splits.columns)
        .agg(*pivot_aggs)
    )

    scored_split = F.struct(
        _score("count", "left_count", "right_count").alias("score"), "cut", *join_keys
    )
    return (
        split_counts.groupBy("phrase", "count")
        .agg(F.min(scored_split).alias("weakest"))
        .select(
            F.unhex(tokens[0]).cast("string").alias("lang"),
            F.split("phrase", " ", 2)[1].alias("phrase"),
            "count",
            *(f"weakest.{name}" for name in (*join_keys, "score")),
        )
    )


def merge_stripes(
    docs: DataFrame,
    config: PhraseMiningConfig = PhraseMiningConfig(),
    sharding: StripeShardingConfig = StripeShardingConfig(),
) -> DataFrame:
    """Return each frequent ``prefix`` with its ``total`` and a map of frequent ``next_words`` to their counts.

    Prefixes start with the hex-encoded language, and the language-only prefix counts all words. A salted stripe
    produces multiple rows for its prefix, with additive totals and disjoint map keys.
    """
    language = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts = docs.select(F.hex(language).alias("group"), text_or_empty().alias("text"))
    max_prefix_len = config.max_words - 1
    routing = _Routing.plan(texts, max_prefix_len, sharding)
    routing_bc = share(docs.sparkSession, routing)
    num_partitions = max(
        get_shuffle_partitions(docs),
        math.ceil(routing.shards / sharding.shards_per_task),
    )
    first_span, *later_spans = routing.spans(sharding.fan_out)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stripes in _count_stripes_by_slice(batches, max_prefix_len, sharding):
            yield routing_bc.value.send(
                stripes, TaskContext.get().partitionId(), first_span
            )

    def make_combiner(span: int) -> Callable:
        def combine(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            yield routing_bc.value.send(
                _merge_bundles(batches, sharding), key[0].as_py(), span
            )

        return combine

    def merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = _merge_bundles(batches, sharding)
        yield filter_frequent_stripes(
            merged,
            config.min_count,
            routing_bc.value.segments_of(hash_values(merged.prefixes)) > 1,
        )
        yield filter_frequent_stripes(
            build_group_stripes(merged), config.min_count, partial=np.True_
        )

    bundles = texts.mapInArrow(count_partition, _BUNDLE_SCHEMA)
    for span in later_spans:
        bundles = (
            bundles.repartition(num_partitions, "shard")
            .groupBy("shard")
            .applyInArrow(make_combiner(span), _BUNDLE_SCHEMA)
        )
    merged = (
        bundles.repartition(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(merge_shard, _MERGED_STRIPE_SCHEMA)
    )
    stripes = materialize(
        merged.selectExpr(
            "string(prefix)", "total", "CAST(next_words AS map<string,bigint>)"
        )
    )
    routing_bc.destroy()
    return stripes


class _Routing:
    """Skew-aware partitioner that assigns stripe entries to ``shards`` by prefix, salting the few hot prefixes."""

    def __init__(self, shards: int, hot_prefixes: pa.Table):
        self.shards = shards
        hashes = hot_prefixes["prefix"].to_numpy().view(np.uint64)
        self._common = HashLookup(hashes)
        self._segments = hot_prefixes["segments"].to_numpy()[np.argsort(hashes)]

    @classmethod
    def plan(
        cls, texts: DataFrame, max_prefix_len: int, sharding: StripeShardingConfig
    ) -> "_Routing":
        """Assign each prefix one segment per quarter shard of entries, so at most ``4 * shards`` prefixes are salted."""

        def get_stripe_sizes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for stripes in _count_stripes_by_slice(batches, max_prefix_len, sharding):
                long_idx = np.flatnonzero(stripes.sizes() >= _LONG_STRIPE_THRESHOLD)
                yield pa.record_batch(
                    {
                        "prefix": hash_values(stripes.prefixes.take(long_idx)),
                        "size": stripes.sizes()[long_idx],
                    }
                )

        # A word and its space average about six bytes, and each word produces one entry per prefix length.
        est_entries = (
            (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
            * max_prefix_len
            / 6
        )
        shards = 2 ** math.ceil(
            math.log2(
                max(
                    2 * get_shuffle_partitions(texts),
                    est_entries / sharding.shard_entries,
                )
            )
        )
        sample = texts.sample(1 / sharding.sample_step, seed=0).mapInArrow(
            get_stripe_sizes, "prefix bigint, size bigint"
        )
        segments = F.ceil(
            F.sum("size") * (4 * sharding.sample_step * shards / max(1, est_entries))
        ).alias("segments")
        hot_prefixes = sample.groupBy("prefix").agg(segments).filter("segments > 1")
        return cls(
            shards,
            hot_prefixes.orderBy(F.desc("segments"), "prefix")
            .limit(4 * shards)
            .toArrow(),
        )

    def segments_of(self, hashes: np.ndarray) -> np.ndarray:
        segments, (positions, hot_idx) = np.ones(
            len(hashes), np.int64
        ), self._common.find(hashes.view(np.uint64))
        segments[positions] = self._segments[hot_idx]
        return segments

    def spans(self, fan_out: int) -> list[int]:
        """Return, per shuffle stage, the size of the shard block that holds an entry and its target. The last is 1."""
        spans = [max(1, self.shards // fan_out)]
        while spans[-1] > 1:
            spans.append(max(1, spans[-1] // fan_out))
        return spans

    def send(self, stripes: Stripes, source_id: int, span: int) -> pa.RecordBatch:
        """Serialize stripes for one shuffle stage. ``source_id`` selects the shard within each target block."""
        hashes = hash_values(stripes.prefixes)
        shards, segments = (
            np.repeat(values, stripes.sizes())
            for values in (hashes, self.segments_of(hashes))
        )
        salted_idx = np.flatnonzero(segments > 1)
        shards[salted_idx] += (
            hash_values(stripes.words.take(salted_idx))
            % segments[salted_idx]
            * _SEGMENT_STRIDE
        )
        return stripes.pack(shards % self.shards // span * span + source_id % span)


def _count_stripes_by_slice(
    batches: Iterator[pa.RecordBatch],
    max_prefix_len: int,
    sharding: StripeShardingConfig,
) -> Iterator[Stripes]:
    for batch in slice_text_batches(batches, sharding.slice_bytes):
        yield from count_stripes(batch["group"], batch["text"], max_prefix_len)


def _merge_bundles(
    bundles: Iterator[pa.RecordBatch], sharding: StripeShardingConfig
) -> Stripes:
    """Merge stripes incrementally, so task memory scales with a shard's distinct entries rather than its input size."""
    buffer = []
    num_entries = 0
    merge_threshold = 2 * sharding.shard_entries
    for stripes in map(Stripes.unpack, bundles):
        buffer.append(stripes)
        num_entries += len(stripes.counts)
        if num_entries > merge_threshold:
            buffer = [Stripes.chain(buffer).merged()]
            num_entries = len(buffer[0].counts)
            merge_threshold = max(merge_threshold, 2 * num_entries)
    return Stripes.chain(buffer).merged()


def _drop_subsumed_phrases(
    candidates: DataFrame, stripes: DataFrame, config: PhraseMiningConfig
) -> DataFrame:
    """Drop subsumed phrases. Checking one-word extensions is enough, since longer ones are never more frequent."""
    tokens = F.split("phrase", " ")
    by_next_word = stripes.select(
        F.col("prefix").alias("phrase"), F.array_max(F.map_values("next_words"))
    )
    by_previous_word = candidates.select(_drop_leading_words(tokens, F.lit(1)), "count")
    extensions = (
        by_next_word.union(by_previous_word)
        .toDF("phrase", "longer")
        .filter(F.size(tokens) > 2)
        .dropna()
    )
    grouped = candidates.unionByName(extensions, allowMissingColumns=True).groupBy(
        "phrase"
    )
    counts = grouped.agg(
        F.max("count").alias("count"), F.zeroifnull(F.max("longer")).alias("longer")
    )
    not_subsumed = (F.col("longer") == 0) | (
        100 * F.col("longer") < config.subsumed_percent * F.col("count")
    )
    return counts.filter(F.isnotnull("count") & not_subsumed).drop("longer")


def _drop_leading_words(tokens: Column, num_words: Column) -> Column:
    """Join tokens into a phrase, keeping the leading group key and dropping the first ``num_words`` words."""
    return F.concat_ws(" ", tokens[0], F.slice(tokens, num_words + 2, F.size(tokens)))


def _score(*count_cols: str) -> Column:
    """Compute a split's score, using decimals to keep the products exact well beyond 64 bits."""
    joint, left, right = (f"CAST({name} AS decimal(19,0))" for name in count_cols)
    return F.expr(f"{SCORE_SCALE} * {joint} * {joint} div ({left} * {right})")
