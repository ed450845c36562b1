"""Corpus table schemas and shared helpers for selecting and filtering their rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklore.operators.joins import broadcast_if_small
from tracklore.schemas import Table
from tracklore.sources.scratch import materialize

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
BENCHMARK = Table("benchmark", {"item_id": "bigint", "text": "string"})
PAGES = Table("pages", {"page_id": "bigint", "url": "string", "html": "string"})
LABELS = Table("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})
CONVERSATIONS = Table(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with columns added by an operator."""
    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def text_key() -> Column:
    """Return a text hash that, combined with ``doc_id``, distinguishes rows with null or duplicate IDs."""
    return F.xxhash64(text_or_empty())


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_df`` on ``doc_id`` and ``text_key``, preserving all columns."""
    keys = materialize(
        excluded_df.select(F.struct("doc_id", "text_key").alias("key")).distinct()
    )
    join_key = F.struct(
        docs["doc_id"].cast("bigint").alias("doc_id"), text_key().alias("text_key")
    )
    return docs.join(broadcast_if_small(keys), join_key == keys["key"], "left_anti")


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` training rows by lowest hash of ``key``, independently of partitioning."""
    scaled_hash = F.pmod(F.xxhash64(key), F.lit(1 << 52)) / (1 << 52)
    # Pre-filter so the top-k does not collect ``max_rows`` rows from every partition.
    return (
        df.filter(scaled_hash * df.count() < 2 * max_rows + 100)
        .orderBy(scaled_hash, *df.columns)
        .limit(max_rows)
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
