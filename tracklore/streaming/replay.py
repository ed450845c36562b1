"""Backfill helpers that replay an exported table through a streaming job in micro-batches."""

import math
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklore.schemas import Table
from tracklore.sources.scratch import scratch_dir
from tracklore.sources.tables import read_table
from tracklore.streaming.sink import read_stream

DEFAULT_NUM_BATCHES = 3
ROWS_PER_FILE = 250_000


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    order_col: str,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay all rows of an exported table, unchanged, as a stream of batches ordered by ``order_col``."""
    df = read_table(spark, data_dir, table)
    landing_dir = scratch_dir(spark, "landing")
    if batches == 1:
        df.write.mode("append").parquet(landing_dir)
        return read_stream(spark, landing_dir, table)
    files_per_batch = max(1, math.ceil(df.count() / batches / ROWS_PER_FILE))
    for batch in split_into_batches(df, order_col, batches):
        batch.repartition(files_per_batch).write.mode("append").parquet(landing_dir)
    return read_stream(spark, landing_dir, table, files_per_batch=files_per_batch)


def split_into_batches(
    df: DataFrame, order_col: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split rows into similarly sized batches by consecutive ranges of a non-null numeric or timestamp column."""
    order_key = F.col(order_col).cast("double")
    fractions = [i / num_batches for i in range(1, num_batches + 1)]
    quantiles = df.agg(F.percentile_approx(order_key, fractions, 100)).first()[0] or [
        math.inf
    ]
    bounds = [-math.inf, *quantiles[:-1], math.inf]
    return [
        df.filter((order_key > low) & (order_key <= high))
        for low, high in pairwise(bounds)
    ]
