"""k-nearest-neighbour toxicity scoring using exact TF-IDF cosine similarity to labelled examples.

Each word is a separate dimension; see ``word_weights``. Tasks build block-max indexes over shards of the examples.
The indexes are bounded in size, so they are broadcast and searched map-side. A text's vector norm depends on all of
its words: weights of the most frequent words are also broadcast, and the remaining weights are joined in.

Platt scaling converts the neighbours' distance-weighted votes to a probability. It is fitted leave-one-out on labelled
texts: each text is excluded from its own vote, and its label is excluded from its words' weights.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklore.llm.arrays import lengths_to_bounds, range_indexes
from tracklore.llm.block_max import BlockMaxIndex, Vectors
from tracklore.llm.sharing import share
from tracklore.llm.tables import bounded_sample, select_id_and_text
from tracklore.llm.texts import build_list_array, slice_text_batches
from tracklore.llm.word_weights import (
    AS_LEARNED,
    WITHOUT_A_CLEAN_TEXT,
    WITHOUT_A_TOXIC_TEXT,
    Bags,
    Vocabulary,
    get_most_frequent_words,
    deduplicate_examples,
    count_document_frequencies,
    compute_word_weights,
)
from tracklore.sources.scratch import materialize

_NEIGHBOUR_FIELDS = ("example_id", "product", "toxic_share")
_MATCHES_SCHEMA = (
    "doc_id bigint, own_label bigint, nearest array<struct<example_id:bigint,product:float,toxic_share:float>>, "
    "squares double, rare array<struct<word:bigint,count:int>>"
)

# Vote weight is 1 / (distance + _MIN_DISTANCE), so an exact match gets a large but finite weight.
_MIN_DISTANCE = 0.05
# Index overhead per example, excluding its words.
_EXAMPLE_BYTES = 512
_NO_LABEL = -1


@dataclass(frozen=True)
class KnnConfig:
    """Classifier settings and size limits for the labelled samples. All samples are drawn by hashing the id.

    Word weights are learned from at most ``max_examples`` labelled documents; see ``compute_word_weights`` for
    ``cue_odds`` and ``cue_odds_ratio``. Up to ``index_bytes`` of text per class is indexed, originals before
    duplicates, in shards of about ``shard_bytes``. Platt scaling uses at most ``calibration_examples`` in total.

    The ``neighbours`` nearest distinct example vectors vote, and the top ``evidence`` of them are reported. Weights
    are broadcast for at most ``broadcast_words`` words; this limit does not affect the results.
    """

    max_examples: int = 100_000
    index_bytes: int = 8 << 20
    calibration_examples: int = 5_000
    cue_odds: float = 0.01
    cue_odds_ratio: float = 20.0
    neighbours: int = 15
    evidence: int = 3
    shard_bytes: int = 8 << 20
    broadcast_words: int = 500_000


def score_toxicity(
    docs: DataFrame, labels: DataFrame, config: KnnConfig = KnnConfig()
) -> DataFrame:
    """Return ``doc_id``, ``score`` (the probability of ``toxic`` = 1) and ``evidence`` (nearest examples) per row.

    The score depends only on the text. Examples with identical vectors cast one vote, using their toxic fraction, and
    are reported under their smallest id, which also breaks ties. A text that is null, empty or shares no word with any
    example has no neighbours and is scored with zero votes. Texts are never truncated. Null labels and labels without
    a matching document are ignored; if an id has conflicting labels, toxic takes precedence. If there are no toxic
    examples, all scores are 0. Rows with null or duplicate ids are scored independently, extra columns are ignored,
    and empty input produces empty output.
    """
    texts = select_id_and_text(docs)
    examples = _sample_examples(texts, labels, config)
    training_labels = F.broadcast(
        examples.filter("is_original").select("doc_id", "toxic")
    )
    doc_frequencies = materialize(
        count_document_frequencies(texts.join(training_labels, "doc_id", "left"))
    )
    words = compute_word_weights(
        doc_frequencies, config.cue_odds, config.cue_odds_ratio
    )

    holdout_variant = F.when(F.col("toxic") == 1, WITHOUT_A_TOXIC_TEXT).otherwise(
        WITHOUT_A_CLEAN_TEXT
    )
    calibration = bounded_sample(
        examples, "doc_id", config.calibration_examples
    ).select(
        "doc_id",
        F.col("toxic").alias("own_label"),
        F.when(F.col("is_original"), holdout_variant).alias("variant"),
    )
    queries = texts.unionByName(
        texts.join(F.broadcast(calibration), "doc_id"), allowMissingColumns=True
    )
    queries = queries.fillna({"own_label": _NO_LABEL, "variant": AS_LEARNED})
    votes_df = _compute_votes(
        _find_nearest_examples(
            queries, _build_shards(texts, examples, words, config), words, config
        ),
        config,
    )

    labelled_votes = (
        votes_df.filter(F.col("own_label") != _NO_LABEL)
        .groupBy("doc_id", "own_label")
        .agg(F.min("votes"))
    )
    _, y_true, votes = (
        np.array(column.to_pylist())
        for column in labelled_votes.toArrow().sort_by("doc_id").columns
    )
    *slopes, intercept = (
        fit_platt_scaling(votes, y_true, np.ones(len(votes))).tolist()
        if y_true.any()
        else [-math.inf]
    )
    score = 1 / (
        1
        + F.exp(
            -sum(
                (slope * F.col("votes")[i] for i, slope in enumerate(slopes)),
                F.lit(intercept),
            )
        )
    )
    return votes_df.filter(F.col("own_label") == _NO_LABEL).select(
        "doc_id", score.alias("score"), "evidence"
    )


def fit_platt_scaling(
    votes: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression on the votes and return its slopes and intercept, kept finite by Platt's smoothing."""
    positives = weights @ labels
    negatives = weights @ (1 - labels)
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    features = np.column_stack([votes, np.ones(len(votes))])
    coefs = np.zeros(features.shape[1])
    for _ in range(100):
        probs = np.exp(-np.logaddexp(0, -features @ coefs))
        hessian = features.T * (
            weights * probs * (1 - probs)
        ) @ features + 1e-6 * np.eye(len(coefs))
        step = np.linalg.solve(hessian, features.T @ (weights * (targets - probs)))
        coefs += step / max(1, np.abs(step).max())
    return coefs


class ExampleShard:
    """Index of examples (``doc_id``, ``toxic``, ``text``, ``bag``), keeping the smallest id per distinct vector."""

    def __init__(self, examples: pa.Table, words: pa.Table):
        examples = examples.sort_by([("doc_id", "ascending"), ("bag", "ascending")])
        vector_ids = (
            examples["bag"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        unique_examples = examples.take(np.unique(vector_ids, return_index=True)[1])
        self._ids = unique_examples["doc_id"].to_numpy()
        self._bags = unique_examples["bag"].to_numpy()
        self._sizes = np.bincount(vector_ids)
        self._toxic = np.bincount(vector_ids, examples["toxic"].to_numpy())
        self._members = examples["doc_id"].to_numpy()
        self._vocabulary = Vocabulary(words)

        bags = Bags.of(unique_examples["text"])
        _, terms, weights = self._vocabulary.weigh(
            bags, np.full(len(unique_examples), AS_LEARNED)
        )
        weights /= np.sqrt(np.bincount(bags.rows, weights**2))[bags.rows]
        bounds = np.searchsorted(bags.rows, np.arange(len(unique_examples) + 1))
        self._index = BlockMaxIndex(Vectors(terms, weights, bounds), len(words))

    def nearest(
        self, batch: pa.RecordBatch, bags: Bags, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's neighbour ids, dot products and toxic fractions. Rows are padded with zero products."""
        variants = batch["variant"].to_numpy()
        labels = batch["own_label"].to_numpy()[:, None]
        entries, terms, weights = self._vocabulary.weigh(bags, variants)
        # Indexed vectors use the AS_LEARNED weights, so rescale the query weights to compensate.
        by_variant = self._vocabulary.weights
        weights *= (
            by_variant[terms, variants[bags.rows[entries]]]
            / by_variant[terms, AS_LEARNED]
        )
        bounds = np.searchsorted(bags.rows[entries], np.arange(len(batch) + 1))
        hits, products = self._index.search(Vectors(terms, weights, bounds), k + 1)

        is_self = (labels != _NO_LABEL) & np.isin(
            batch["doc_id"].fill_null(0).to_numpy(), self._members
        )[:, None]
        if is_self.any():
            is_self = is_self & (
                self._bags[hits] == _compute_fingerprints(bags, len(batch))[:, None]
            )
        counts = self._sizes[hits] - is_self
        return (
            self._ids[hits],
            products * (counts > 0),
            (self._toxic[hits] - labels * is_self) / np.maximum(counts, 1),
        )


def _sample_examples(
    texts: DataFrame, labels: DataFrame, config: KnnConfig
) -> DataFrame:
    """Sample up to ``max_examples`` rows of ``doc_id``, ``toxic``, ``is_original`` and estimated index ``bytes``."""
    valid_labels = labels.select(
        F.col("doc_id").cast("bigint"), (F.col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("bigint").alias("toxic")
    )
    labelled = texts.join(
        F.broadcast(
            materialize(bounded_sample(doc_labels, "doc_id", config.max_examples))
        ),
        "doc_id",
    )
    sizes = labelled.groupBy("doc_id", "toxic").agg(
        F.sum(F.octet_length("text") + _EXAMPLE_BYTES).alias("bytes")
    )
    originals = deduplicate_examples(labelled).withColumn("is_original", F.lit(True))
    return materialize(
        sizes.join(originals, "doc_id", "left").fillna({"is_original": False})
    )


def _build_shards(
    texts: DataFrame, examples: DataFrame, words: DataFrame, config: KnnConfig
) -> list[bytes]:
    """Build pickled ``ExampleShard`` objects, which are only deserialized on executors."""
    class_window = Window.partitionBy("toxic").orderBy(
        F.desc("is_original"), F.xxhash64("doc_id", F.lit(1)), "doc_id"
    )
    candidates = examples.filter(F.col("bytes") <= config.index_bytes).withColumn(
        "taken", F.sum("bytes").over(class_window)
    )
    selected = materialize(candidates.filter(F.col("taken") <= config.index_bytes))
    num_shards = max(
        1,
        math.ceil((selected.agg(F.sum("bytes")).first()[0] or 0) / config.shard_bytes),
    )

    def add_bag_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            bags = Bags.of(batch["text"])
            doc_words = build_list_array(
                np.searchsorted(bags.rows, np.arange(len(batch) + 1)),
                bags.words.view(np.int64),
            )
            yield batch.append_column(
                "bag", pa.array(_compute_fingerprints(bags, len(batch)))
            ).append_column("words", doc_words)

    def build_shard(shard_examples: pa.Table, shard_words: pa.Table) -> pa.Table:
        return pa.table(
            {"shard": [cloudpickle.dumps(ExampleShard(shard_examples, shard_words))]}
        )

    indexed = texts.join(F.broadcast(selected.select("doc_id", "toxic")), "doc_id")
    indexed = indexed.mapInArrow(
        add_bag_columns,
        "doc_id bigint, text string, toxic bigint, bag bigint, words array<bigint>",
    )
    indexed = materialize(indexed.withColumn("shard", F.pmod("bag", F.lit(num_shards))))
    vocabularies = indexed.select(
        F.col("shard").alias("of_shard"), F.explode("words").alias("word")
    ).distinct()
    cogrouped = (
        indexed.drop("words")
        .groupBy("shard")
        .cogroup(vocabularies.join(words, "word").groupBy("of_shard"))
    )
    return (
        cogrouped.applyInArrow(build_shard, "shard binary")
        .toArrow()["shard"]
        .to_pylist()
    )


def _find_nearest_examples(
    queries: DataFrame, shards: list[bytes], words: DataFrame, config: KnnConfig
) -> DataFrame:
    """Return each row's ``doc_id``, ``own_label``, ``nearest`` examples with dot products, and L2 norm (``length``)."""
    frequent_words = get_most_frequent_words(words, config.broadcast_words)
    model = share(
        queries.sparkSession,
        (shards, Vocabulary(frequent_words.select("word", "weights").toArrow())),
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_shards = list(map(pickle.loads, model.value[0]))
        vocabulary = model.value[1]
        for batch in slice_text_batches(batches):
            bags = Bags.of(batch["text"])
            frequent_idx, _, weights = vocabulary.weigh(
                bags, batch["variant"].to_numpy()
            )
            rare_idx = np.delete(np.arange(len(bags.words)), frequent_idx)
            rare = pa.StructArray.from_arrays(
                [bags.words[rare_idx].view(np.int64), bags.counts[rare_idx]],
                ["word", "count"],
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "own_label": batch["own_label"],
                    "nearest": _top_k_neighbours(
                        loaded_shards, batch, bags, config.neighbours
                    ),
                    "squares": np.bincount(
                        bags.rows[frequent_idx], weights**2, len(batch)
                    ).astype(np.float64),
                    "rare": build_list_array(
                        np.searchsorted(bags.rows[rare_idx], np.arange(len(batch) + 1)),
                        rare,
                    ),
                }
            )

    matches = materialize(
        queries.mapInArrow(search_partition, _MATCHES_SCHEMA).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    model.destroy()
    # Only rare words are joined and row ids are unique, so neither join key is skewed.
    # Summing decimals makes the result independent of row order.
    rare_words = words.select("word", F.col("weights")[AS_LEARNED].alias("weight"))
    squared_weight = (((1 + F.ln("count")) * F.col("weight")) ** 2).cast(
        "decimal(18,9)"
    )
    per_row = (
        matches.select("row", F.inline("rare"))
        .join(rare_words.hint("merge"), "word")
        .groupBy("row")
    )
    joined = matches.drop("rare").join(
        per_row.agg(F.sum(squared_weight).cast("double").alias("rest")), "row", "left"
    )
    norm = F.sqrt(F.col("squares") + F.zeroifnull("rest")).alias("length")
    return joined.select("doc_id", "own_label", "nearest", norm)


def _top_k_neighbours(
    shards: list[ExampleShard], batch: pa.RecordBatch, bags: Bags, k: int
) -> pa.ListArray:
    empty = tuple(
        np.zeros((len(batch), 0), dtype) for dtype in (np.int64, float, float)
    )
    ids, products, toxic_shares = map(
        np.hstack, zip(empty, *(shard.nearest(batch, bags, k) for shard in shards))
    )
    order = np.lexsort([ids, -products])
    sizes = np.minimum((products > 0).sum(axis=1), k)
    row_idx = np.repeat(np.arange(len(batch)), sizes)
    top_k = row_idx, order[row_idx, range_indexes(np.zeros_like(sizes), sizes)]
    fields = [
        ids[top_k],
        products[top_k].astype(np.float32),
        toxic_shares[top_k].astype(np.float32),
    ]
    return build_list_array(
        lengths_to_bounds(sizes), pa.StructArray.from_arrays(fields, _NEIGHBOUR_FIELDS)
    )


def _compute_votes(matches: DataFrame, config: KnnConfig) -> DataFrame:
    """Replace the ``nearest`` column with ``evidence`` and three ``votes`` features.

    The features are the distance-weighted toxic fraction, and the mean and maximum similarity of clean neighbours.
    """

    def to_evidence(neighbour: Column) -> Column:
        similarity = F.least(neighbour["product"] / F.col("length"), F.lit(1.0)).alias(
            "similarity"
        )
        toxic_share = neighbour["toxic_share"].cast("double").alias("toxic_share")
        return F.struct(
            neighbour["example_id"].alias("example_id"), similarity, toxic_share
        )

    def map_neighbours(func: Callable[[Column], Column]) -> Column:
        return F.transform("nearest", func)

    def array_sum(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    def vote_weight(neighbour: Column) -> Column:
        return 1 / (1 - neighbour["similarity"] + _MIN_DISTANCE)

    toxic = map_neighbours(
        lambda neighbour: vote_weight(neighbour) * neighbour["toxic_share"]
    )
    clean = map_neighbours(
        lambda neighbour: neighbour["similarity"] * (1 - neighbour["toxic_share"])
    )
    votes = (
        F.try_divide(array_sum(toxic), array_sum(map_neighbours(vote_weight))),
        array_sum(clean) / config.neighbours,
        F.array_max(clean),
    )
    with_similarity = matches.withColumn("nearest", F.transform("nearest", to_evidence))
    evidence = F.slice("nearest", 1, config.evidence).alias("evidence")
    votes_df = with_similarity.withColumn("votes", F.array(*map(F.zeroifnull, votes)))
    return materialize(votes_df.select("doc_id", "own_label", "votes", evidence))


def _compute_fingerprints(bags: Bags, num_rows: int) -> np.ndarray:
    """Hash each text's bag of words to a fingerprint that identifies its vector."""
    entries_by_row = np.split(
        bags.words + bags.counts.astype(np.uint64),
        np.searchsorted(bags.rows, np.arange(1, num_rows)),
    )
    return np.array(
        [xxhash.xxh3_64_intdigest(entries) for entries in entries_by_row], np.uint64
    ).view(np.int64)
