"""Join optimizations for cases where Spark's own estimates are insufficient."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklore.session import get_block_rows, get_max_broadcast_rows
from tracklore.sources.scratch import materialize

HOT_KEY_ROWS = 200


def choose_join_hint(df: DataFrame, width_factor: float = 1.0) -> str:
    """Return ``broadcast`` if the row count is within the broadcast limit, otherwise ``merge``.

    Spark's size estimate ignores ``explode``, so without a hint it may broadcast an exploded side of any size. The
    limit assumes narrow rows; each row of ``df`` counts as ``width_factor`` narrow rows.
    """
    return (
        "broadcast"
        if df.count() * width_factor <= get_max_broadcast_rows(df.sparkSession)
        else "merge"
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join for a narrow, materialized DataFrame if it has few rows, otherwise a sort-merge join."""
    return df.hint(choose_join_hint(df))


def join_with_hot_keys(
    df: DataFrame, lookup: DataFrame, join_key: str, count_column: str
) -> DataFrame:
    """Inner join to a materialized lookup table with one narrow row per key, handling key skew.

    ``count_column`` holds each key's row count in ``df``. The whole lookup is broadcast if it fits. Otherwise a bounded
    number of hot keys are broadcast, so their rows stay in their input partitions, and only the rest are shuffled.
    """
    if choose_join_hint(lookup) == "broadcast":
        return df.join(F.broadcast(lookup), join_key)
    max_hot_keys = max(1, get_max_broadcast_rows(df.sparkSession) // 10)
    hot_keys = F.broadcast(
        lookup.filter(F.col(count_column) >= HOT_KEY_ROWS)
        .orderBy(F.desc(count_column), join_key)
        .limit(max_hot_keys)
    )
    remaining = df.join(hot_keys.select(join_key), join_key, "left_anti")
    return df.join(hot_keys, join_key).unionByName(remaining.join(lookup, join_key))


def join_salted(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Inner join a skewed, materialized left side to a right side with few rows per key, using salting.

    The number of salts per key scales with its row count. The right side is never broadcast, so its rows may be wide.
    """
    key_counts = materialize(left.groupBy(join_key).agg(F.count("*").alias("_rows")))
    num_salts = F.ceil(F.col("_rows") / get_block_rows(left.sparkSession))
    salted = join_with_hot_keys(left, key_counts, join_key, "_rows").withColumn(
        "_salt", F.pmod(F.xxhash64(*left.columns), num_salts)
    )
    replicated = (
        right.hint("merge")
        .join(key_counts, join_key)
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    )
    return salted.join(
        replicated.drop("_rows").hint("merge"), [join_key, "_salt"]
    ).drop("_rows", "_salt")


def filter_to_batch_range(
    stored: DataFrame, batch: DataFrame, column: str
) -> DataFrame:
    """Filter stored rows to the batch's min/max range of an integer column, allowing predicate pushdown.

    If the column increases over time, Parquet statistics let the scan skip nearly all old files.
    """
    min_value, max_value = batch.agg(F.min(column), F.max(column)).first()
    return stored.filter(F.col(column).between(F.lit(min_value), F.lit(max_value)))
