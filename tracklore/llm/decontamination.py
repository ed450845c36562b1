"""Detect benchmark contamination in a corpus, including near matches with substituted, inserted or deleted words.

The search uses seed-and-extend alignment. A *seed* is the shortest n-gram of a benchmark item that is too rare to
occur by chance. Its probability is the product of its words' corpus frequencies rather than the n-gram's own count,
so an item that has leaked a million times keeps its seeds. Boilerplate shared by many items (a *stem*) is not used
for seeding unless it is enough for a match on its own. Only the passage around a seed hit is aligned with the item.

A benchmark whose measured size is small is broadcast and joined to the texts map-side. A larger one stays
distributed: hits are matched to seeds with a salted join, and the candidate items are then joined to the texts.
Either way, the corpus is scanned at most three times, and a frequently copied item does not create a hot key.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tracklore.llm.alignment import GAP, MATCH, Ranges, align_locally
from tracklore.llm.arrays import (
    HashLookup,
    lengths_to_bounds,
    extend_window_hashes,
    find_containing_range,
    range_mask,
    run_bounds,
)
from tracklore.llm.sharing import share
from tracklore.llm.sieve import BloomFilter
from tracklore.llm.tables import (
    select_id_and_text,
    text_key,
    text_or_empty,
    exclude_documents,
)
from tracklore.llm.texts import (
    Words,
    tokenize_lowercase,
    build_list_array,
    slice_text_batches,
    window_start_mask,
)
from tracklore.operators.batches import expand_ranges
from tracklore.operators.joins import join_salted, broadcast_if_small
from tracklore.sources.scratch import materialize

_ALIGNMENT_SCHEMA = "doc_id bigint, text_key bigint, item_id bigint, score double, first_word bigint, end_word bigint"
_SEEDED_ITEM_SCHEMA = "item_id bigint, words array<bigint>, min_points double, seeds array<struct<seed:bigint,place:bigint>>"
_TEXT_KEY_COLUMNS = ["doc_id", "text_key"]

# Smoothing term added to the corpus word count. Without it, every word in a small corpus would look common.
_UNSEEN_WORDS = 100_000
# Counts understate the rarity of long words such as canary strings, so each byte beyond this length multiplies the
# word's probability by this factor.
_ORDINARY_WORD_BYTES = 16
_FURTHER_BYTE_CHANCE = 1 / 8
# Number of seed hits, or cells in one row of the alignment matrices, that a task holds in memory at once.
_CHUNK_SIZE = 1 << 18


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match thresholds and seed selection settings.

    A match must reach ``min_score`` times the alignment score of an exact copy; at 0.5, a third of the words may be
    substituted. For long items, the threshold is capped at the score of ``min_run_words`` verbatim words. It is never
    lower than the score of enough words to bring the per-position probability of a random match down to
    ``copy_chance``. A single rare word can therefore match, while a common phrase cannot.

    A seed is the shortest n-gram, up to ``max_seed_words`` words, with a probability of at most ``seed_chance``. Seeds
    shared by more than ``max_seed_items`` items in a block are treated as boilerplate. Seeds are selected in blocks of
    about ``block_bytes``, and the benchmark is broadcast only if it fits in a single block.
    """

    min_score: float = 0.5
    min_run_words: int = 13
    copy_chance: float = 1e-15
    max_seed_words: int = 6
    seed_chance: float = 1e-7
    max_seed_items: int = 8
    block_bytes: int = 8 << 20

    def min_points(self, lengths: np.ndarray, surprisals: np.ndarray) -> np.ndarray:
        """Return each item's minimum alignment score, given its length and surprisal (negative log probability)."""
        min_significant_words = (
            -math.log(self.copy_chance)
            * lengths
            / np.maximum(surprisals, np.finfo(float).eps)
        )
        return MATCH * np.maximum(
            np.minimum(self.min_score * lengths, self.min_run_words),
            min_significant_words,
        )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return one row per document (``doc_id``, ``text_key``) and matching benchmark item (``item_id``).

    A document matches if it contains a copy of the item or a long passage from it, ignoring case and ASCII
    punctuation. ``score`` (at most 1), ``first_word`` and ``end_word`` (exclusive) describe the best match. Ties go to
    the earliest match.

    Null and empty texts on either side never match, and long texts are not truncated. Null ids are preserved, and
    rows with the same id and text are deduplicated. Other columns are ignored. If either input is empty, so is the
    result.
    """
    texts = select_id_and_text(docs).withColumn("text_key", text_key())
    items = benchmark.select(
        F.col("item_id").cast("bigint"), text_or_empty().alias("text")
    )
    num_blocks = max(
        1,
        math.ceil(
            (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
            / search.block_bytes
        ),
    )
    if num_blocks == 1:
        alignments = _align_map_side(texts, items.toArrow(), search)
    else:
        alignments = _align_joined(
            texts,
            _find_candidate_items(
                texts, _build_seeded_items(texts, items, num_blocks, search), search
            ),
        )
    best = F.min(
        F.struct((-F.col("score")).alias("loss"), "first_word", "end_word")
    ).alias("best")
    leaks = alignments.groupBy(*_TEXT_KEY_COLUMNS, "item_id").agg(best)
    return leaks.selectExpr(
        "doc_id",
        "text_key",
        "item_id",
        "-best.loss AS score",
        "best.first_word",
        "best.end_word",
    )


def report_contamination(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return each input row's ``doc_id``, ``contaminated`` flag, number of matched items and best match.

    Results cover all texts with the same id. The best match is chosen as in ``find_leaks``, with ties going to the
    smallest ``item_id``. The score is 0 if there is no match.
    """
    match = F.struct("item_id", "score", "first_word", "end_word")
    sort_key = F.struct(-F.col("score"), "item_id", "first_word", "end_word")
    leaks_by_id = find_leaks(docs, benchmark, search).groupBy(
        F.col("doc_id").alias("leaked_id")
    )
    leaks = leaks_by_id.agg(
        F.count("*").alias("n_items"), F.min_by(match, sort_key).alias("best")
    )
    ids = select_id_and_text(docs).select("doc_id")
    joined = ids.join(leaks, F.col("doc_id").eqNullSafe(F.col("leaked_id")), "left")
    report = joined.select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        "n_items",
        "best.*",
    )
    return report.fillna(0, ["n_items", "score"])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows flagged by ``find_leaks``, preserving all columns."""
    return exclude_documents(docs, find_leaks(docs, benchmark, search))


def _align_map_side(
    texts: DataFrame, items: pa.Table, search: LeakSearchConfig
) -> DataFrame:
    words = tokenize_lowercase(items["text"])
    seed_index = SeedIndex.of(
        items["item_id"], words, *_word_counts(texts, words.hashes()), search
    )
    broadcast_index = share(texts.sparkSession, seed_index)

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield from broadcast_index.value.alignments(batch)

    alignments = materialize(texts.mapInArrow(align_batches, _ALIGNMENT_SCHEMA))
    broadcast_index.destroy()
    return alignments


def _word_counts(texts: DataFrame, hashes: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the corpus count of each given word hash, and the total number of words in the corpus."""
    vocabulary = HashLookup(hashes)
    broadcast_vocab = share(texts.sparkSession, vocabulary)
    vocab_size = len(vocabulary.known)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield counts by vocabulary index, with the total word count at index ``vocab_size``."""
        counts = np.zeros(vocab_size + 1, np.int64)
        for batch in slice_text_batches(batches):
            words = tokenize_lowercase(batch["text"]).hashes()
            np.add.at(counts, broadcast_vocab.value.find(words)[1], 1)
            counts[vocab_size] += len(words)
        yield pa.record_batch(
            {"word": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_words, "word bigint, count bigint"
    )
    totals = partial_counts.groupBy("word").agg(F.sum("count").alias("count")).toArrow()
    broadcast_vocab.destroy()
    counts = np.zeros(vocab_size + 1, np.int64)
    counts[totals["word"].to_numpy()] = totals["count"].to_numpy()
    return counts[np.searchsorted(vocabulary.known, hashes)], counts[vocab_size]


def _build_seeded_items(
    texts: DataFrame, items: DataFrame, num_blocks: int, search: LeakSearchConfig
) -> DataFrame:
    """Return each item with its words, seeds and a surrogate key, ``item``. All blocks share one corpus word count."""

    def group_by_block(df: DataFrame) -> GroupedData:
        return df.repartition(num_blocks, "block").groupBy("block")

    def build_vocabulary(block: pa.Table) -> pa.Table:
        words = np.unique(tokenize_lowercase(block["text"]).hashes())
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(words)),
                "word": words.view(np.int64),
            }
        )

    item_blocks = group_by_block(
        items.withColumn(
            "block", F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
        )
    )
    vocabulary = materialize(
        item_blocks.applyInArrow(build_vocabulary, "block bigint, word bigint")
    )
    counts = _filtered_word_counts(texts, BloomFilter(vocabulary, "word"))
    total_words = counts.filter("word IS NULL").agg(F.sum("count")).first()[0] or 0

    def select_seeds(block: pa.Table, vocab_counts: pa.Table) -> pa.Table:
        words = tokenize_lowercase(block["text"])
        word_counts = vocab_counts["count"].take(
            pc.index_in(
                words.hashes().view(np.int64), vocab_counts["word"].combine_chunks()
            )
        )
        return SeedIndex.of(
            block["item_id"],
            words,
            word_counts.fill_null(0).to_numpy(),
            total_words,
            search,
        ).seeded_items()

    seeded_items = item_blocks.cogroup(
        group_by_block(vocabulary.join(counts, "word"))
    ).applyInArrow(select_seeds, _SEEDED_ITEM_SCHEMA)
    return materialize(seeded_items.withColumn("item", F.monotonically_increasing_id()))


def _filtered_word_counts(texts: DataFrame, bloom_filter: BloomFilter) -> DataFrame:
    """Count each ``word`` that passes the Bloom filter. The row with a null ``word`` holds the total word count."""
    broadcast_filter = share(texts.sparkSession, bloom_filter)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            hashes = tokenize_lowercase(batch["text"]).hashes()
            words, counts = np.unique(
                hashes[broadcast_filter.value.passing(hashes)], return_counts=True
            )
            yield pa.record_batch({"word": words.view(np.int64), "count": counts})
            yield pa.record_batch(
                {"word": pa.nulls(1, pa.int64()), "count": [len(hashes)]}
            )

    partial_counts = texts.select("text").mapInArrow(
        count_words, "word bigint, count bigint"
    )
    totals = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    broadcast_filter.destroy()
    return totals


def _find_candidate_items(
    texts: DataFrame, items: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    """Return (text key, item) pairs that share a seed. ``origins`` holds the item start offsets implied by the hits."""
    seeds = items.select("item", F.inline("seeds"))
    broadcast_filter = share(texts.sparkSession, BloomFilter(seeds, "seed"))

    def find_seed_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            tokenized = tokenize_lowercase(batch["text"])
            words = tokenized.hashes()
            for length in range(1, search.max_seed_words + 1):
                ngram_hashes = extend_window_hashes(words, length)
                positions = broadcast_filter.value.passing(ngram_hashes)
                positions = positions[
                    window_start_mask(tokenized.bounds, length)[positions]
                ]
                text_idx = find_containing_range(positions, tokenized.bounds)
                hits = {
                    "seed": ngram_hashes[positions].view(np.int64),
                    "position": positions - tokenized.bounds[text_idx],
                }
                yield pa.record_batch(
                    {name: batch[name].take(text_idx) for name in _TEXT_KEY_COLUMNS}
                    | hits
                )

    hits = materialize(
        texts.mapInArrow(
            find_seed_hits,
            "doc_id bigint, text_key bigint, seed bigint, position bigint",
        )
    )
    broadcast_filter.destroy()
    origins = F.collect_set(F.col("position") - F.col("place")).alias("origins")
    pairs = materialize(
        join_salted(hits, seeds, "seed")
        .groupBy(*_TEXT_KEY_COLUMNS, "item")
        .agg(origins)
    )
    return join_salted(pairs, items.drop("seeds"), "item")


def _align_joined(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join each text to its candidate items and align them. Large candidate lists are split across several rows."""
    chunk_id = F.floor(
        F.sum(F.size("words")).over(
            Window.partitionBy(_TEXT_KEY_COLUMNS).orderBy("item")
        )
        / _CHUNK_SIZE
    )
    items = F.collect_list(F.struct("item_id", "words", "min_points", "origins")).alias(
        "items"
    )
    item_chunks = (
        pairs.withColumn("portion", chunk_id)
        .groupBy(*_TEXT_KEY_COLUMNS, "portion")
        .agg(items)
    )
    # A struct join key makes the join null-safe: null ids compare equal inside a struct.
    item_chunks = materialize(
        item_chunks.select(F.struct(_TEXT_KEY_COLUMNS).alias("key"), "items")
    )
    candidate_texts = texts.withColumn("key", F.struct(_TEXT_KEY_COLUMNS)).join(
        broadcast_if_small(item_chunks.select("key")), "key", "left_semi"
    )

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            tokenized, (ids, words, min_points, origins) = (
                tokenize_lowercase(batch["text"]),
                batch["items"].flatten().flatten(),
            )
            hashes = words.flatten().to_numpy().view(np.uint64)
            bounds = lengths_to_bounds(words.value_lengths().to_numpy())
            item_idx = pc.list_parent_indices(origins).to_numpy()
            text_idx = pc.list_parent_indices(batch["items"]).to_numpy()[item_idx]
            hits = _SeedHits(
                text_idx,
                item_idx,
                origins.flatten().to_numpy() + tokenized.bounds[text_idx],
            )
            candidate_items = _BenchmarkItems(
                ids, hashes, bounds, min_points.to_numpy()
            )
            yield from candidate_items.align(
                batch, tokenized.hashes(), tokenized.bounds, hits
            )

    return (
        candidate_texts.join(item_chunks.hint("merge"), "key")
        .drop("key")
        .mapInArrow(align_batches, _ALIGNMENT_SCHEMA)
    )


class _SeedHits(NamedTuple):
    """Each seed hit's text index, item index, and the word offset in the batch where an exact copy would start."""

    text: np.ndarray
    item: np.ndarray
    origin: np.ndarray


@dataclass(frozen=True)
class _BenchmarkItems:
    """Benchmark items stored as word hashes delimited by ``bounds``, with each item's minimum alignment score."""

    ids: pa.Array
    words: np.ndarray
    bounds: np.ndarray
    min_points: np.ndarray

    def align(
        self,
        batch: pa.RecordBatch,
        words: np.ndarray,
        bounds: np.ndarray,
        hits: _SeedHits,
    ) -> Iterator[pa.RecordBatch]:
        """Yield the best alignment in each candidate passage of the batch's ``words``, if it meets the threshold."""
        text_idx, item_idx, start, end = self._passages(bounds, hits)
        for chunk in _chunk_slices(end - start):
            item_ranges = Ranges(
                self.words,
                self.bounds[item_idx[chunk]],
                self.bounds[item_idx[chunk] + 1],
            )
            raw_scores, match_start, match_end = align_locally(
                item_ranges, Ranges(words, start[chunk], end[chunk])
            )
            scores = raw_scores / (MATCH * (item_ranges.ends - item_ranges.starts))
            is_match = raw_scores >= self.min_points[item_idx[chunk]]
            matched_text_idx = text_idx[chunk][is_match]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(matched_text_idx),
                    "text_key": batch["text_key"].take(matched_text_idx),
                    "item_id": self.ids.take(item_idx[chunk][is_match]),
                    "score": scores[is_match],
                    "first_word": match_start[is_match] - bounds[matched_text_idx],
                    "end_word": match_end[is_match] - bounds[matched_text_idx],
                }
            )

    def _passages(self, bounds: np.ndarray, hits: _SeedHits) -> tuple[np.ndarray, ...]:
        """Return passages (text, item, start, end) that cover every qualifying alignment through a seed hit."""
        item_length = self.bounds[hits.item + 1] - self.bounds[hits.item]
        max_insertions = np.ceil(
            (item_length * MATCH - self.min_points[hits.item]) / -GAP
        ).astype(np.int64)
        start = np.maximum(hits.origin - max_insertions, bounds[hits.text])
        end = np.minimum(
            hits.origin + item_length + max_insertions, bounds[hits.text + 1]
        )

        order = np.lexsort([end, start, hits.item])
        item_idx = hits.item[order]
        text_idx = hits.text[order]
        start = start[order]
        end = end[order]
        group_starts = np.flatnonzero(
            np.append(True, (item_idx[1:] != item_idx[:-1]) | (start[1:] >= end[:-1]))
        )
        return (
            text_idx[group_starts],
            item_idx[group_starts],
            start[group_starts],
            np.maximum.reduceat(end, group_starts),
        )


class SeedIndex:
    """Inverted index from each seed to its start offsets in a block of benchmark items.

    Items are stored as word hashes delimited by ``bounds``. A word's surprisal is its negative log probability.
    """

    def __init__(
        self,
        ids: pa.Array,
        words: np.ndarray,
        bounds: np.ndarray,
        surprisals: np.ndarray,
        search: LeakSearchConfig,
    ):
        self._ids = ids
        self._words = words
        self._bounds = bounds
        cum_surprisal = np.concatenate([[0], np.cumsum(surprisals)])
        self._min_points = search.min_points(
            np.diff(bounds), np.diff(cum_surprisal[bounds])
        )
        offsets, lengths = self._shortest_rare_runs(cum_surprisal, search)
        self._seed_lengths = np.unique(lengths).tolist()
        seeds = np.zeros(len(offsets), np.uint64)
        for length in self._seed_lengths:
            seeds[lengths == length] = extend_window_hashes(words, length)[
                offsets[lengths == length]
            ]
        non_stem_idx = np.flatnonzero(~self._is_stem(seeds, offsets, lengths, search))
        order = non_stem_idx[np.argsort(seeds[non_stem_idx])]
        self._seeds = HashLookup(seeds[non_stem_idx])
        self._places = offsets[order]
        self._place_bounds = run_bounds(seeds[order])

    @classmethod
    def of(
        cls,
        ids: pa.ChunkedArray,
        words: Words,
        counts: np.ndarray,
        total_words: int,
        search: LeakSearchConfig,
    ) -> "SeedIndex":
        """Build an index for items whose words have the given ``counts`` in a corpus of ``total_words`` words."""
        frequencies = (counts + 1) / (total_words + 1 + _UNSEEN_WORDS)
        extra_bytes = np.maximum(words.ends - words.starts - _ORDINARY_WORD_BYTES, 0)
        surprisals = -np.log(frequencies) - extra_bytes * math.log(_FURTHER_BYTE_CHANCE)
        return cls(
            ids.combine_chunks(), words.hashes(), words.bounds, surprisals, search
        )

    def alignments(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the best alignment in each candidate passage of the batch's texts, if it meets the threshold."""
        tokenized = tokenize_lowercase(batch["text"])
        items = _BenchmarkItems(self._ids, self._words, self._bounds, self._min_points)
        words = tokenized.hashes()
        positions, seed_idx = self._hits(words, tokenized.bounds)
        counts = np.diff(self._place_bounds)[seed_idx]
        for chunk in _chunk_slices(counts):
            posting_idx, hit_idx = expand_ranges(
                self._place_bounds[seed_idx[chunk]], counts[chunk]
            )
            seed_offset = self._places[posting_idx]
            position = positions[chunk][hit_idx]
            item_idx = find_containing_range(seed_offset, self._bounds)
            hits = _SeedHits(
                find_containing_range(position, tokenized.bounds),
                item_idx,
                position - (seed_offset - self._bounds[item_idx]),
            )
            yield from items.align(batch, words, tokenized.bounds, hits)

    def seeded_items(self) -> pa.Table:
        """Return one row per item, listing each ``seed`` and its word offset within the item (``place``)."""
        order = np.argsort(self._places)
        offsets = self._places[order]
        seeds = np.repeat(self._seeds.known, np.diff(self._place_bounds))[order]
        relative_offsets = (
            offsets - self._bounds[find_containing_range(offsets, self._bounds)]
        )
        seed_structs = pa.StructArray.from_arrays(
            [seeds.view(np.int64), relative_offsets], ["seed", "place"]
        )
        return pa.table(
            {
                "item_id": self._ids,
                "words": build_list_array(self._bounds, self._words.view(np.int64)),
                "min_points": self._min_points,
                "seeds": build_list_array(
                    np.searchsorted(offsets, self._bounds), seed_structs
                ),
            }
        )

    def _shortest_rare_runs(
        self, cum_surprisal: np.ndarray, search: LeakSearchConfig
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and lengths of the shortest rare n-grams.

        An item that has none but can still reach its score threshold falls back to all of its maximum-length n-grams.
        """
        offsets = np.flatnonzero(
            np.repeat(
                self._min_points <= MATCH * np.diff(self._bounds), np.diff(self._bounds)
            )
        )
        item_idx = find_containing_range(offsets, self._bounds)
        ends = np.searchsorted(
            cum_surprisal, cum_surprisal[offsets] - np.log(search.seed_chance)
        )
        is_rare = ends <= np.minimum(
            offsets + search.max_seed_words, self._bounds[item_idx + 1]
        )
        is_seed = (
            is_rare
            | ~np.isin(item_idx, item_idx[is_rare])
            & window_start_mask(self._bounds, search.max_seed_words)[offsets]
        )
        return (
            offsets[is_seed],
            np.minimum(ends - offsets, search.max_seed_words)[is_seed],
        )

    def _is_stem(
        self,
        seeds: np.ndarray,
        offsets: np.ndarray,
        lengths: np.ndarray,
        search: LeakSearchConfig,
    ) -> np.ndarray:
        """Flag seeds shared by too many items, unless such seeds cover enough of the item to match on their own."""
        item_idx = find_containing_range(offsets, self._bounds)
        seed_idx = np.unique(seeds, return_inverse=True)[1]
        items_per_seed = np.bincount(
            np.unique(seed_idx * len(self._bounds) + item_idx) // len(self._bounds)
        )
        is_common = items_per_seed[seed_idx] > search.max_seed_items
        stem_mask = range_mask(
            offsets[is_common], (offsets + lengths)[is_common], len(self._words)
        )
        return (
            is_common
            & (
                MATCH * np.diff(lengths_to_bounds(stem_mask)[self._bounds])
                < self._min_points
            )[item_idx]
        )

    def _hits(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the start position and seed index of each seed hit, sorted by position."""
        hits = [np.zeros((2, 0), np.int64)]
        for length in self._seed_lengths:
            positions, seed_idx = self._seeds.find(extend_window_hashes(words, length))
            hits.append(
                np.stack([positions, seed_idx])[
                    :,
                    positions + length
                    <= bounds[find_containing_range(positions, bounds) + 1],
                ]
            )
        hits = np.concatenate(hits, axis=1)
        return hits[:, np.argsort(hits[0])]


def _chunk_slices(sizes: np.ndarray) -> Iterator[slice]:
    return (
        slice(*bounds)
        for bounds in pairwise(run_bounds(lengths_to_bounds(sizes)[1:] // _CHUNK_SIZE))
    )
