"""Queries that run the corpus operators on a directory of exported tables, replacing long texts with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklore.llm.collocations import mine_collocations
from tracklore.llm.decontamination import report_contamination
from tracklore.llm.licenses import scan_licenses
from tracklore.llm.near_duplicates import classify_near_duplicates
from tracklore.llm.packing import tokenize_and_chunk, pack_chunks, compute_shard_count
from tracklore.llm.phrase_dedup import remove_repeated_passages
from tracklore.llm.pii import PATTERN_KINDS, bootstrap_tagger, find_personal_data
from tracklore.llm.quality import COUNTS, evaluate_quality
from tracklore.llm.suffix_dedup import remove_repeated_bytes
from tracklore.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from tracklore.llm.toxicity import score_toxicity
from tracklore.llm.url_filter import ALLOW, BLOCK, SiteRule, UrlPolicy, classify_urls
from tracklore.sources.tables import read_table, read_tables

SEQUENCE_TOKENS = 4096
TOXICITY_THRESHOLD = 0.3
SITE_RULES = (
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-matched spans."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    counts = (
        F.size(_filter_spans_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
        for kind in PATTERN_KINDS
    )
    digest = F.sha2(_format_spans(_filter_spans_by_kind(*PATTERN_KINDS)), 256).alias(
        "base_sha256"
    )
    pii_df = find_personal_data(docs, bootstrap_tagger(docs))
    span_cols = _format_spans(F.col("spans")).alias("spans"), F.size("spans").cast(
        "bigint"
    ).alias("n_spans")
    return pii_df.select("doc_id", *counts, digest, *span_cols)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for license phrases and notices."""
    licenses_df = scan_licenses(read_table(spark, data_dir, DOCUMENTS))
    formatted_df = licenses_df.withColumns(
        {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    )
    return formatted_df.withColumn("n_matches", F.size("matches").cast("bigint")).drop(
        "matches"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a verbatim or edited copy of a benchmark item, and its best match."""
    return report_contamination(*read_tables(spark, data_dir, DOCUMENTS, BENCHMARK))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of a 75% training split."""
    docs, labels = read_tables(spark, data_dir, DOCUMENTS, LABELS)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored_df = score_toxicity(docs, labels.filter(~held_out)).withColumn(
        "evidence", F.to_json("evidence")
    )
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "evidence"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence, and return removal statistics per document."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, DOCUMENTS), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        _total_length("removed").alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    chunks = (
        tokenize_and_chunk(docs, max_tokens=SEQUENCE_TOKENS)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return pack_chunks(chunks, SEQUENCE_TOKENS, compute_shard_count(docs))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return classify_near_duplicates(read_table(spark, data_dir, DOCUMENTS))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping the first occurrence, and return removal statistics per document."""
    return remove_repeated_passages(
        read_table(spark, data_dir, DOCUMENTS), min_words=20
    ).select(
        "doc_id",
        "n_words",
        _total_length("removed").alias("n_removed"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it meets the thresholds for its language and source."""
    evaluated_df = evaluate_quality(read_table(spark, data_dir, DOCUMENTS))
    return evaluated_df.select(
        "doc_id",
        *COUNTS,
        "base_failed",
        "kept",
        F.array_join("outlying", ",").alias("outlying"),
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the longest matching site rule, falling back to its canonical URL."""
    return classify_urls(read_table(spark, data_dir, PAGES), UrlPolicy(SITE_RULES))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, with phrase count ``a``, part counts and total word count."""
    return mine_collocations(read_table(spark, data_dir, DOCUMENTS)).selectExpr(
        "lang",
        "rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "n_words AS n",
        "score",
    )


def _total_length(spans_col: str) -> Column:
    return F.aggregate(
        spans_col,
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")
