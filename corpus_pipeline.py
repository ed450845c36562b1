"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the full output of the previous stage, and the directory of the exported tables.
Its output is written as Parquet to the shared checkpoint directory and read back, so executor loss only retries tasks.

Every stage handles texts of any length without truncation and returns an empty DataFrame for empty input. All but the
last pass extra columns through unchanged, regardless of their names. Stages that run Python on executors each set the
session's Arrow batch size limit, so that the limit also applies when a stage is run on its own.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklore.llm.decontamination import drop_contaminated
from tracklore.llm.near_duplicates import drop_near_duplicates
from tracklore.llm.packing import pack_documents
from tracklore.llm.pii import bootstrap_tagger, redact_personal_data
from tracklore.llm.quality import drop_low_quality
from tracklore.llm.sharing import use_small_batches
from tracklore.llm.tables import BENCHMARK, DOCUMENTS
from tracklore.sources.scratch import materialize
from tracklore.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or are outliers for their language and source.

    Null and empty texts are dropped. A null language or source is treated as a regular grouping value. Duplicate rows
    are either all kept or all dropped.
    """
    return drop_low_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster.

    Null and empty texts count as duplicates of each other. Only one row is kept per id; rows with a null id are all kept.
    """
    use_small_batches(spark)
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a verbatim or edited copy of a benchmark item.

    Null and empty texts are kept. Rows with a null or duplicate id are checked independently, each on its own text.
    """
    use_small_batches(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, BENCHMARK))


def pii_redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``.

    All rows are kept, including duplicates. A null text stays null and has a null length.
    """
    use_small_batches(spark)
    return redact_personal_data(docs, bootstrap_tagger(docs)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, assign each chunk a sequence and offset, and add a CRC32 checksum of its token ids.

    A null or empty text yields a single EOS token. Each row is chunked separately, regardless of its id. Extra columns
    are dropped.
    """
    use_small_batches(spark)
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("pii_redaction", pii_redaction),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
