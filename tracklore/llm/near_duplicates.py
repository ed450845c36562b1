"""Near-duplicate detection with DartMinHash LSH, based on the weighted Jaccard similarity of word shingles.

1. Compute a digest and LSH band hashes for each text in one pass. Exact duplicates are reduced to one document.
2. Bucket documents by band hash and compare each with its bucket's *hub*, the most central member. This resolves
   a cluster of near duplicates with about one comparison per document.
3. If a bucket's non-hub members still span several classes, some matches may be missing. An exact prefix filter
   over their shingles generates the candidate pairs that can meet the threshold, avoiding an all-pairs comparison.
4. Verify every candidate pair against its shingles. The classes are the connected components of the match graph.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklore.llm.arrays import (
    lengths_to_bounds,
    extend_window_hashes,
    is_run_start,
    mix64,
)
from tracklore.llm.darts import dart_signatures
from tracklore.llm.tables import select_id_and_text
from tracklore.llm.texts import (
    NOT_SPACE,
    tokenize_lowercase,
    build_list_array,
    slice_text_batches,
    window_start_mask,
)
from tracklore.operators.batches import expand_ranges
from tracklore.operators.components import connected_components
from tracklore.operators.joins import join_with_hot_keys, broadcast_if_small
from tracklore.session import get_max_broadcast_rows
from tracklore.sources.scratch import materialize

# Approximate maximum number of pairs per salt value. Salting spreads a hub's pairs across tasks.
_PAIRS_PER_SALT = 2_000
# Floating-point tolerance so that a similarity exactly at the threshold is not rejected due to rounding.
_EPSILON = 1e-12


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Shingling and LSH settings. Texts match at a similarity of ``threshold`` or more, weighting shingles by count.

    With the default bands, the false negative rate is three in a million at a similarity of 0.8 and negligible at 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 5


def classify_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id`` (smallest id in its connected component) and ``is_duplicate`` flag.

    Words are split on ASCII whitespace and lowercased. Texts shorter than one shingle match only if their words are
    identical, so all null and empty texts form one class. Long texts are not truncated. Rows with a null id are
    dropped. Rows that share an id are treated as one document, which matches anything that one of its texts matches.
    Other columns are ignored, and empty input returns an empty result.
    """
    texts = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    signatures = materialize(compute_signatures(texts, config))
    originals = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("copies")
    )
    exact_duplicates = join_with_hot_keys(
        signatures.drop("bands"),
        materialize(originals.filter("copies > 1")),
        "digest",
        "copies",
    )
    exact_duplicates = broadcast_if_small(
        materialize(
            exact_duplicates.filter("doc_id != original").select(
                "doc_id", "digest", "original"
            )
        )
    )

    members = _bucket_members(
        signatures.join(exact_duplicates, ["doc_id", "digest"], "left_anti")
    )
    candidate_ids = broadcast_if_small(materialize(members.select("doc_id").distinct()))
    shingles = materialize(
        shingle_sets(texts.join(candidate_ids, "doc_id", "left_semi"), config)
    )
    hub_pairs = members.filter("doc_id != hub").selectExpr("doc_id AS a", "hub AS b")
    classes = _build_classes(
        _verify_pairs(hub_pairs, shingles, config.threshold).union(
            exact_duplicates.select("doc_id", "original")
        )
    )

    unresolved = _find_unresolved_docs(members, classes)
    if not unresolved.isEmpty():
        candidate_pairs = prefix_candidates(
            shingles.join(broadcast_if_small(unresolved), "doc_id"), config.threshold
        )
        missed_pairs = materialize(
            _verify_pairs(candidate_pairs, shingles, config.threshold)
        )
        classes = (
            classes
            if missed_pairs.isEmpty()
            else _build_classes(missed_pairs.union(classes))
        )
    classified = _with_class_id(signatures.select("doc_id").distinct(), classes)
    return classified.withColumn("is_duplicate", F.col("class_id") != F.col("doc_id"))


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each ``classify_near_duplicates`` class, preserving all columns.

    If several rows have that id, one with the greatest text is kept. Rows with a null id have no class and are kept.
    """
    doc_id = docs["doc_id"].cast("bigint")
    near_duplicate_ids = materialize(
        classify_near_duplicates(docs, config)
        .filter("is_duplicate")
        .selectExpr("doc_id AS id")
    )
    non_unique_ids = (
        docs.groupBy(doc_id.alias("id"))
        .count()
        .filter("count > 1 AND id IS NOT NULL")
        .select("id")
    )
    non_unique_ids = materialize(non_unique_ids.subtract(near_duplicate_ids))
    excluded_ids = materialize(near_duplicate_ids.union(non_unique_ids))
    unique_docs = docs.join(
        broadcast_if_small(excluded_ids), doc_id == excluded_ids["id"], "left_anti"
    )
    if non_unique_ids.isEmpty():
        return unique_docs
    non_unique_docs = docs.join(
        broadcast_if_small(non_unique_ids), doc_id == non_unique_ids["id"], "left_semi"
    )
    deduplicated = non_unique_docs.groupBy("doc_id").agg(
        F.max_by(F.struct("*"), F.struct("text")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def compute_signatures(texts: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Return each row's ``doc_id``, a ``digest`` of its words and its LSH ``bands`` (empty if it has no shingles)."""
    signature_size = config.bands * config.band_size

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(
            batches, slice_bytes=1 << 18, row_bytes=20 * signature_size
        ):
            words = tokenize_lowercase(batch["text"], NOT_SPACE)
            word_hashes = words.hashes()
            shingles, counts, bounds = _count_shingles(
                word_hashes, words.bounds, config.shingle_words
            )
            has_shingles = np.diff(bounds) > 0
            # Each dart belongs to one signature coordinate, so a sum of fingerprints also identifies its band.
            bands = (
                dart_signatures(shingles, counts, bounds, signature_size)[has_shingles]
                .reshape(-1, config.band_size)
                .sum(axis=1)
            )
            digests = [
                xxhash.xxh3_128_digest(word_hashes[start:end])
                for start, end in pairwise(words.bounds)
            ]
            band_lists = build_list_array(
                lengths_to_bounds(has_shingles * config.bands), bands.view(np.int64)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": pa.array(digests),
                    "bands": band_lists,
                }
            )

    return texts.mapInArrow(
        hash_batches, "doc_id bigint, digest binary, bands array<bigint>"
    )


def shingle_sets(texts: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Return each row's ``shingles`` with one distinct element per occurrence, reducing weighted to set Jaccard."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = tokenize_lowercase(batch["text"], NOT_SPACE)
            shingles, counts, bounds = _count_shingles(
                words.hashes(), words.bounds, config.shingle_words
            )
            occurrence_idx, shingle_idx = expand_ranges(np.zeros_like(counts), counts)
            elements = mix64(
                shingles[shingle_idx] + occurrence_idx.view(np.uint64)
            ).view(np.int64)
            shingle_lists = build_list_array(
                lengths_to_bounds(counts)[bounds], elements
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "shingles": shingle_lists}
            )

    return texts.mapInArrow(shingle_batches, "doc_id bigint, shingles array<bigint>")


def _count_shingles(
    word_hashes: np.ndarray, bounds: np.ndarray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingles, their counts, and the per-text bounds into both arrays."""
    shingles = extend_window_hashes(word_hashes, shingle_words)[
        np.flatnonzero(window_start_mask(bounds, shingle_words))
    ]
    bounds = lengths_to_bounds(np.maximum(np.diff(bounds) - shingle_words + 1, 0))
    for start, end in pairwise(bounds):
        shingles[start:end].sort()
    run_starts = np.flatnonzero(
        is_run_start(shingles, np.repeat(bounds[:-1], np.diff(bounds)))
    )
    return (
        shingles[run_starts],
        np.diff(run_starts, append=len(shingles)),
        np.searchsorted(run_starts, bounds),
    )


def _bucket_members(signatures: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with every LSH ``bucket`` it shares, plus the bucket's ``size`` and ``hub``.

    The hub is the member whose buckets have the largest total size. It is usually the text the others were copied
    from and the same in every band, so the bands generate the same few candidate pairs.
    """
    entries = signatures.select("doc_id", F.explode("bands").alias("bucket"))
    shared_buckets = materialize(
        entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    members = join_with_hot_keys(entries, shared_buckets, "bucket", "size")
    members = materialize(
        members.withColumn("company", F.sum("size").over(Window.partitionBy("doc_id")))
    )
    hubs = members.groupBy("bucket", "size").agg(
        F.max_by("doc_id", F.struct("company", -F.col("doc_id"))).alias("hub")
    )
    return join_with_hot_keys(
        members.select("doc_id", "bucket"), materialize(hubs), "bucket", "size"
    )


def _verify_pairs(pairs: DataFrame, shingles: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct pairs (``a``, ``b``) that meet the threshold. The join is salted as ``b`` can be skewed."""
    pairs = materialize(pairs.distinct())
    if not (pair_count := pairs.count()):
        return pairs
    join_hint = (
        "broadcast"
        if pair_count <= get_max_broadcast_rows(pairs.sparkSession)
        else "merge"
    )
    degrees = materialize(pairs.groupBy("b").count())
    num_salts = F.ceil(F.col("count") / _PAIRS_PER_SALT)
    salted = join_with_hot_keys(pairs, degrees, "b", "count").select(
        "a", "b", F.pmod(F.xxhash64("a"), num_salts).alias("salt")
    )
    left = shingles.toDF("a", "of_a").join(salted.hint(join_hint), "a")
    right = (
        shingles.toDF("b", "of_b")
        .join(degrees.hint(join_hint), "b")
        .withColumn("salt", _explode_salts(num_salts))
    )
    joined = left.join(right.hint("merge"), ["b", "salt"])
    overlap = F.size(F.array_intersect("of_a", "of_b"))
    return joined.filter(
        _meets_jaccard_threshold(overlap, F.size("of_a"), F.size("of_b"), threshold)
    ).select("a", "b")


def _explode_salts(num_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_salts - 1))


def _meets_jaccard_threshold(
    overlap: Column, size: Column, other_size: Column, threshold: float
) -> Column:
    return overlap >= (threshold - _EPSILON) * (
        size.cast("bigint") + other_size - overlap
    )


def _build_classes(pairs: DataFrame) -> DataFrame:
    edges = pairs.toDF("a", "b").withColumn("graph", F.lit(0))
    components = connected_components(edges, "graph")
    return broadcast_if_small(
        materialize(components.selectExpr("node AS doc_id", "component AS class_id"))
    )


def _with_class_id(df: DataFrame, classes: DataFrame) -> DataFrame:
    return df.join(classes, "doc_id", "left").withColumn(
        "class_id", F.coalesce("class_id", "doc_id")
    )


def _find_unresolved_docs(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the id and class of non-hub members that share a bucket with a non-hub member of another class."""
    non_hubs = _with_class_id(members.filter("doc_id != hub AND size > 2"), classes)
    mixed_buckets = (
        non_hubs.groupBy("bucket", "size")
        .agg((F.min("class_id") < F.max("class_id")).alias("mixed"))
        .filter("mixed")
    )
    unresolved = join_with_hot_keys(
        non_hubs.drop("size"), materialize(mixed_buckets), "bucket", "size"
    )
    return materialize(unresolved.select("doc_id", "class_id").distinct())


def prefix_candidates(shingles: DataFrame, threshold: float) -> DataFrame:
    """Return all cross-class pairs that may meet the threshold, by prefix filtering on their rarest shared shingle.

    With each set sorted by ascending frequency, ``rest`` is the suffix length from a given shingle, an upper bound on
    any overlap starting there. Pairs that share only boilerplate are pruned because that suffix is too short.
    """
    size, suffix_length = F.col("size"), F.col("rest")
    # The hash distinguishes texts that share an id.
    sized_sets = shingles.select(
        "*", F.size("shingles").alias("size"), F.hash("shingles").alias("variant")
    )
    entries = sized_sets.withColumn("shingle", F.explode("shingles")).drop("shingles")
    shared_shingles = materialize(
        entries.groupBy("shingle").count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("doc_id", "variant").orderBy(
        F.desc("count"), "shingle"
    )
    ranked = join_with_hot_keys(
        entries, shared_shingles, "shingle", "count"
    ).withColumn("rest", F.dense_rank().over(frequency_window))
    prefixes = materialize(
        ranked.filter(
            _meets_jaccard_threshold(suffix_length, size, suffix_length, threshold)
        ).drop("variant", "count")
    )

    class_stats = prefixes.groupBy("shingle", "class_id").agg(
        F.count("*").alias("n"), F.min("size").alias("smallest")
    )
    shingle_stats = class_stats.groupBy("shingle").agg(
        F.count("*").alias("classes"),
        F.sum("n").alias("holders"),
        F.min("smallest").alias("smallest"),
        F.max_by("class_id", F.struct("n", "class_id")).alias("main_class"),
    )
    postings = join_with_hot_keys(
        prefixes, materialize(shingle_stats.filter("classes > 1")), "shingle", "holders"
    )
    postings = postings.filter(
        _meets_jaccard_threshold(suffix_length, size, F.col("smallest"), threshold)
    )

    # Every pair has a member outside the shingle's largest class, so that class is never joined with itself.
    num_salts = F.ceil(F.col("holders") / _PAIRS_PER_SALT)
    minority_postings = (
        postings.filter("class_id != main_class")
        .withColumn("salt", _explode_salts(num_salts))
        .alias("stray")
    )
    salted_postings = postings.withColumn(
        "salt", F.pmod(F.xxhash64("doc_id"), num_salts)
    ).alias("holder")
    is_canonical_order = F.expr(
        "holder.class_id = holder.main_class OR holder.class_id < stray.class_id"
    )
    can_meet_threshold = _meets_jaccard_threshold(
        F.least("stray.rest", "holder.rest"),
        F.col("stray.size"),
        F.col("holder.size"),
        threshold,
    )
    pairs = salted_postings.join(
        minority_postings.hint("merge"), ["shingle", "salt"]
    ).filter(is_canonical_order & can_meet_threshold)
    return pairs.selectExpr("holder.doc_id AS a", "stray.doc_id AS b")
