"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_dataframe
from tracklore.llm.tables import DOCUMENTS

SYLLABLES = "ba ke di fo gu la me ni po ru sa te vi wo zü ña".split()

# Column names that the operators use internally.
CLASHING_COLUMNS = "words key kept score spans block shard size count class_id text_key group length start salt".split()


def random_words(num_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3))) for _ in range(num_words)
    ]


def random_text(num_words: int, seed: int) -> str:
    return " ".join(random_words(num_words, seed))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame with one document per text and sequential ids starting at 0."""
    return make_documents(spark, enumerate(texts))


def make_documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return make_dataframe(
        spark, DOCUMENTS, ({"doc_id": doc_id, "text": text} for doc_id, text in rows)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CLASHING_COLUMNS})


def uses_python_execution(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("Python", "Pandas", "Arrow", "ExistingRDD"))
