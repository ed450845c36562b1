"""Mergeable quantile sketches of non-negative numbers, stored as DataFrame rows.

A sketch counts values in buckets whose bounds grow geometrically (Masson, Rim and Lee, "DDSketch", 2019). Its size
depends on the range of the values, not their count. Merging sums the bucket counts, so unlike sampling-based
sketches, it gives the same quantiles regardless of partitioning or task retries.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Smaller values, including zero, are clamped to this minimum.
_MIN_VALUE = 1e-6


def build_sketches(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build one sketch per key, as rows of ``bucket`` and ``count``."""
    bucket = F.ceil(F.ln(F.greatest(value, F.lit(_MIN_VALUE))) / math.log(_GAMMA))
    return df.filter(value.isNotNull()).groupBy(*keys, bucket.alias("bucket")).count()


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys``, for example across sources or ingestion batches."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def downsample_sketches(
    sketches: DataFrame, keys: Sequence[str], num_values: int
) -> DataFrame:
    """Downsample each sketch to ``num_values`` values: the midpoint quantiles of that many equal-frequency bins."""
    cumulative, total = _cumulative_counts(keys)
    lower, upper = (
        F.floor(rank * num_values / total + 0.5)
        for rank in (cumulative - F.col("count"), cumulative)
    )
    return sketches.select(*keys, "bucket", (upper - lower).alias("count")).filter(
        "count > 0"
    )


def sketch_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the value ``count`` and one column per named quantile for each key, within ``RELATIVE_ERROR``."""
    cumulative, total = _cumulative_counts(keys)
    cdf = sketches.withColumn("reached", cumulative / total)
    value = bucket_value()
    quantiles = [
        F.min(F.when(F.col("reached") >= prob, value)).alias(name)
        for name, prob in probabilities.items()
    ]
    return cdf.groupBy(*keys).agg(F.sum("count").alias("count"), *quantiles)


def bucket_value() -> Column:
    """Return the representative value of a row's ``bucket``."""
    return 2 * F.pow(_GAMMA, "bucket") / (_GAMMA + 1)


def _cumulative_counts(keys: Sequence[str]) -> tuple[Column, Column]:
    window = Window.partitionBy(*keys)
    return F.sum("count").over(window.orderBy("bucket")), F.sum("count").over(window)
