"""TF-IDF weights for all words in a corpus, boosted for words associated with toxic labels.

With plain TF-IDF, a text's nearest neighbours would share its topic rather than its tone. Each shared word's
contribution is therefore scaled by its toxicity odds ratio. Spark counts document frequencies over the whole corpus.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklore.llm.arrays import HashLookup, lengths_to_bounds, run_bounds, mix64
from tracklore.llm.texts import (
    tokenize_lowercase,
    slice_text_batches,
    window_start_mask,
)

# Each word has three weight variants: learned from all labels, or leaving out one clean or toxic text containing it.
AS_LEARNED, WITHOUT_A_CLEAN_TEXT, WITHOUT_A_TOXIC_TEXT = range(3)

_TALLY_BYTES = 8 << 20
# Number of MinHash functions, and number of words per shingle.
_SAMPLED_SHINGLES, _SHINGLE_WORDS = 8, 4


class Bags(NamedTuple):
    """Bags of words: each text's distinct hashed ``words`` with ``counts`` and ``rows``, sorted by row and hash."""

    rows: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Bags":
        tokens = tokenize_lowercase(texts)
        words = tokens.hashes()
        rows = np.repeat(np.arange(len(texts)), np.diff(tokens.bounds))
        for start, end in pairwise(tokens.bounds):
            words[start:end].sort()
        runs = run_bounds(words, rows)
        return cls(rows[runs[:-1]], words[runs[:-1]], np.diff(runs).astype(np.int32))


class Vocabulary:
    """Lookup table over rows from ``compute_word_weights``, with term ids assigned in hash order."""

    def __init__(self, words: pa.Table):
        hashes = words["word"].to_numpy().view(np.uint64)
        weights = words["weights"].combine_chunks().flatten()
        self._lookup = HashLookup(hashes)
        self.weights = weights.to_numpy().reshape(-1, 3)[np.argsort(hashes)]

    def weigh(
        self, bags: Bags, variants: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indexes, term ids and TF-IDF of in-vocabulary bag entries, using each row's weight variant."""
        entries, terms = self._lookup.find(bags.words)
        return (
            entries,
            terms,
            (1 + np.log(bags.counts[entries]))
            * self.weights[terms, variants[bags.rows[entries]]],
        )


def deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Return the ``doc_id`` of each example that has the smallest id for a majority of its MinHash values.

    The rest are near-duplicates. Counting them would inflate the weight of every word in a widely copied toxic text.
    """

    def compute_minhashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            tokens = tokenize_lowercase(batch["text"])
            ids = batch["doc_id"].to_numpy()
            shingles = tokens.gram_hashes(_SHINGLE_WORDS)[
                np.flatnonzero(window_start_mask(tokens.bounds, _SHINGLE_WORDS))
            ]
            starts = lengths_to_bounds(
                np.maximum(np.diff(tokens.bounds) - _SHINGLE_WORDS + 1, 0)
            )[:-1]
            # Add the hashed id as an extra shingle, so even very short texts have at least one.
            shingles, starts = np.insert(
                shingles, starts, mix64(ids.view(np.uint64))
            ), starts + np.arange(len(ids))
            minhashes = [
                np.minimum.reduceat(mix64(shingles + seed), starts)
                for seed in range(_SAMPLED_SHINGLES)
            ]
            yield pa.record_batch(
                {
                    "doc_id": np.tile(ids, len(minhashes)),
                    "shingle": np.hstack(minhashes).view(np.int64),
                }
            )

    signatures = examples.select("doc_id", "text").mapInArrow(
        compute_minhashes, "doc_id bigint, shingle bigint"
    )
    first_occurrences = signatures.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id")
    )
    return (
        first_occurrences.groupBy("doc_id")
        .count()
        .filter(2 * F.col("count") > _SAMPLED_SHINGLES)
        .select("doc_id")
    )


def count_document_frequencies(texts: DataFrame) -> DataFrame:
    """Count the documents containing each ``word``: total (``texts``), labelled (``n``) and ``toxic`` = 1 (``k``).

    The row with a null word holds the corpus totals.
    """
    flags = {"texts": F.lit(1), "n": F.isnotnull("toxic"), "k": F.zeroifnull("toxic")}
    count_cols = list(flags)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _TALLY_BYTES):
            occurrences = [
                batch.select(count_cols).append_column(
                    "word", pa.nulls(len(batch), pa.int64())
                )
            ]
            for chunk in slice_text_batches([batch]):
                row_idx, words, _ = Bags.of(chunk["text"])
                occurrences.append(
                    chunk.select(count_cols)
                    .take(row_idx)
                    .append_column("word", pa.array(words.view(np.int64)))
                )
            per_word = pa.Table.from_batches(occurrences).group_by(
                "word", use_threads=False
            )
            sums = per_word.aggregate([(name, "sum") for name in count_cols])
            yield from pa.table(
                {"word": sums["word"]}
                | {name: sums[f"{name}_sum"] for name in count_cols}
            ).to_batches()

    flagged = texts.select(
        "text", *(flag.cast("tinyint").alias(name) for name, flag in flags.items())
    )
    partial_counts = flagged.mapInArrow(
        count_partition, ", ".join(f"{name} bigint" for name in ["word", *count_cols])
    )
    return partial_counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def compute_word_weights(
    doc_frequencies: DataFrame, cue_odds: float, cue_odds_ratio: float
) -> DataFrame:
    """Return each ``word`` with its document frequency (``texts``) and three ``weights``, each at least its IDF.

    A word is modelled as either neutral or, with prior odds ``cue_odds``, a cue that multiplies the odds of toxicity
    by ``cue_odds_ratio``. The labels determine the posterior, so spurious correlations in rare words add little. The
    IDF is scaled by the square root of the expected odds ratio, since both vectors in a dot product carry the factor.
    """
    _, num_texts, num_labelled, num_toxic = doc_frequencies.filter(
        "word IS NULL"
    ).first() or (None, 0, 0, 0)
    idf = 1 + F.ln((1 + num_texts) / (1 + F.col("texts")))
    toxic_share = (num_toxic + 1) / (num_labelled + 2)

    def compute_weight(n: Column, k: Column) -> Column:
        log_likelihood_ratio = k * math.log(cue_odds_ratio) - n * math.log1p(
            toxic_share * (cue_odds_ratio - 1)
        )
        return (
            idf
            * F.sqrt(
                1 + (cue_odds_ratio - 1) / (1 + F.exp(-log_likelihood_ratio) / cue_odds)
            )
        ).cast("float")

    n, k = F.col("n"), F.col("k")
    weights = F.array(
        compute_weight(n, k), compute_weight(n - 1, k), compute_weight(n - 1, k - 1)
    ).alias("weights")
    return doc_frequencies.filter("word IS NOT NULL").select("word", "texts", weights)


def get_most_frequent_words(words: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` words with the highest document frequency, dropping ties that span the cutoff."""
    # The histogram is small enough to collect: there are at most sqrt(2 * sum of frequencies) distinct frequencies.
    histogram = (
        words.groupBy("texts").count().toArrow().sort_by([("texts", "descending")])
    )
    excluded_frequencies = histogram["texts"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > limit
    ]
    return words.filter(F.col("texts") > int(excluded_frequencies.max(initial=0)))
