"""Exact quantiles of groups that are too large to sort in one task.

Spark's ``percentile`` holds every distinct value of a group in one task's memory. This module uses histograms to
narrow the value range around each target rank, then sorts only that range.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklore.session import get_max_group_rows
from tracklore.sources.scratch import materialize

HISTOGRAM_BINS = 16_384


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group with a column per named quantile, linearly interpolated between adjacent ranks.

    Values must be finite or null, and keys must be non-null. The input is scanned several times.
    """
    keys = list(keys)
    values = df.filter(F.col(value_col).isNotNull()).select(
        *keys, F.col(value_col).cast("double").alias("_value")
    )
    ranges = materialize(_initial_ranges(values, keys, list(quantiles.values())))
    needs_refinement = (F.col("_within") > get_max_group_rows(df.sparkSession)) & (
        F.col("_low") < F.col("_high")
    )
    while not ranges.filter(needs_refinement).isEmpty():
        normalized_value = F.try_divide(
            F.col("_value") - F.col("_low"), F.col("_high") - F.col("_low")
        )
        ranges = materialize(
            _refine_ranges(
                values, ranges, keys, F.floor(normalized_value * HISTOGRAM_BINS)
            )
        )

    ranked_values = _refine_ranges(values, ranges, keys, F.col("_value")).withColumn(
        "_rank", F.explode("_ranks")
    )
    values_by_rank = ranked_values.groupBy(*keys, "_count").agg(
        F.map_from_entries(F.collect_list(F.struct("_rank", "_low"))).alias("_at")
    )
    return values_by_rank.select(
        *keys,
        *(_interpolate(quantile).alias(name) for name, quantile in quantiles.items()),
    )


def _fractional_rank(quantile: float) -> Column:
    return (F.col("_count") - 1) * float(quantile)


def _initial_ranges(
    values: DataFrame, keys: list[str], quantiles: list[float]
) -> DataFrame:
    """Return each group's full value range and its target ranks."""
    ranks = [
        round_fn(_fractional_rank(quantile))
        for quantile in quantiles
        for round_fn in (F.floor, F.ceil)
    ]
    aggregations = [
        F.count("*").alias("_count"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    ]
    initial_cols = {
        "_before": F.lit(0),
        "_within": F.col("_count"),
        "_ranks": F.array_distinct(F.array(*ranks)),
    }
    return values.groupBy(keys).agg(*aggregations).withColumns(initial_cols)


def _refine_ranges(
    values: DataFrame, ranges: DataFrame, keys: list[str], bin_expr: Column
) -> DataFrame:
    """Split each range into bins and return the bins that contain a target rank as the new ranges."""
    values_in_range = values.join(ranges, keys).filter("_value BETWEEN _low AND _high")
    bins = values_in_range.groupBy(
        *keys, "_count", "_before", "_ranks", bin_expr.alias("_bin")
    ).agg(
        F.count("*").alias("_within"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )
    cumulative_count = F.sum("_within").over(
        Window.partitionBy(*keys, "_before").orderBy("_bin")
    )
    ranks_in_bin = F.filter(
        "_ranks",
        lambda rank: (rank - F.col("_before")).between(0, F.col("_within") - 1),
    )
    bins_with_offsets = bins.withColumn(
        "_before", F.col("_before") + cumulative_count - F.col("_within")
    )
    return (
        bins_with_offsets.withColumn("_ranks", ranks_in_bin)
        .filter(F.size("_ranks") > 0)
        .drop("_bin")
    )


def _interpolate(quantile: float) -> Column:
    rank = _fractional_rank(quantile)
    lower = F.col("_at")[F.floor(rank)]
    upper = F.col("_at")[F.ceil(rank)]
    return lower + (upper - lower) * (rank - F.floor(rank))
