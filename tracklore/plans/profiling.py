"""Data profiling and cleaning audit reports for the layers."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklore.functions.geo import Position, is_invalid, map_cell
from tracklore.functions.times import SECONDS_PER_HOUR, year_month
from tracklore.operators.quantiles import exact_quantiles
from tracklore.plans.gold import MAX_SPEED_MPS
from tracklore.sources.scratch import materialize

QUARTILES = {"p25_mps": 0.25, "p50_mps": 0.5, "p75_mps": 0.75}


def compute_layer_sizes(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact row, trip and user counts for each layer, with zeros for empty layers."""

    def compute_size(name: str, df: DataFrame) -> DataFrame:
        return (
            df.groupBy("source_file", "user_id")
            .count()
            .agg(
                F.lit(name).alias("layer"),
                F.coalesce(F.sum("count"), F.lit(0)).alias("row_count"),
                F.count_distinct("source_file").alias("trip_count"),
                F.count_distinct("user_id").alias("user_count"),
            )
        )

    return reduce(
        DataFrame.unionByName, (compute_size(name, df) for name, df in layers.items())
    )


def build_cleaning_audit(points: DataFrame, traces: DataFrame) -> DataFrame:
    """Reconcile raw row counts per user by outcome: invalid timestamp, invalid position, duplicate or kept."""
    has_timestamp = F.col("recorded_at").isNotNull()
    raw = points.groupBy("user_id").agg(
        F.count("*").alias("raw_rows"),
        F.count_distinct("source_file").alias("file_count"),
        F.count_if(~has_timestamp).alias("bad_time_rows"),
        F.count_if(has_timestamp & is_invalid(Position.named())).alias(
            "invalid_position_rows"
        ),
    )
    cleaned = traces.groupBy("user_id").agg(
        F.count("*").alias("kept_rows"),
        F.count("transport_mode").alias("labelled_rows"),
        F.count_if(F.col("speed_mps") > MAX_SPEED_MPS).alias("speed_outliers"),
        F.count_if(F.col("point_index") == 0).alias("track_count"),
    )
    duplicates_expr = (
        "raw_rows - bad_time_rows - invalid_position_rows - kept_rows AS duplicate_rows"
    )
    return (
        raw.join(cleaned, "user_id", "left")
        .fillna(0)
        .selectExpr(*raw.columns, duplicates_expr, *cleaned.columns[1:])
    )


def count_trips_by_mode(trips: DataFrame) -> DataFrame:
    """Count trips per mode and rank the modes. Unlabelled trips form their own group, and ties share a rank.

    Modes are free text and may have high cardinality, but n trips have at most sqrt(2n) distinct counts to rank.
    """
    counts = materialize(
        trips.groupBy("transport_mode").agg(F.count("*").alias("trip_count"))
    )
    num_higher_ranked = F.sum("count").over(
        Window.orderBy(F.desc("trip_count"))
    ) - F.col("count")
    ranks = (
        counts.groupBy("trip_count")
        .count()
        .withColumn("frequency_rank", (num_higher_ranked + 1).cast("int"))
    )
    return counts.join(ranks, "trip_count").select(
        "transport_mode", "trip_count", "frequency_rank"
    )


def speed_summary(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of speed for each layer."""
    speeds = {
        name: df.select(F.lit(name).alias("layer"), "speed_mps")
        for name, df in layers.items()
    }
    aggregations = [
        F.count("speed_mps").alias("speed_count"),
        F.avg("speed_mps").alias("mean_mps"),
        F.stddev_samp("speed_mps").alias("std_mps"),
        F.min("speed_mps").alias("min_mps"),
        F.max("speed_mps").alias("max_mps"),
    ]
    layer_stats = (
        df.agg(F.lit(name).alias("layer"), *aggregations) for name, df in speeds.items()
    )
    quartiles = exact_quantiles(
        reduce(DataFrame.unionByName, speeds.values()),
        ["layer"],
        "speed_mps",
        QUARTILES,
    )
    summary = reduce(DataFrame.unionByName, layer_stats).join(
        quartiles, "layer", "left"
    )
    return summary.select(
        "layer", "speed_count", "mean_mps", "std_mps", "min_mps", *QUARTILES, "max_mps"
    )


def approximate_speed_quantiles(points: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate speed quantiles per mode from mergeable sketches, with relative rank error at most ``1 / accuracy``."""
    probabilities = {**QUARTILES, "p99_mps": 0.99}
    aggregated = (
        points.filter("speed_mps IS NOT NULL")
        .groupBy("transport_mode")
        .agg(
            F.count("*").alias("speed_count"),
            F.percentile_approx(
                "speed_mps", list(probabilities.values()), accuracy
            ).alias("estimates"),
        )
    )
    estimates = {
        name: F.col("estimates")[index] for index, name in enumerate(probabilities)
    }
    return aggregated.withColumns(estimates).drop("estimates")


def travel_totals(trips: DataFrame) -> DataFrame:
    """Roll up trips, users, kilometres and hours by start month and mode, with subtotals and a grand total."""
    level = F.grouping_id()
    # Spark's rollup emits no grand total for empty input, so add an all-null row that affects no aggregate.
    dummy_row = trips.sparkSession.range(1, numPartitions=1).drop("id")
    totals = (
        trips.withColumn("trip_month", year_month(F.col("started_at")))
        .unionByName(dummy_row, allowMissingColumns=True)
        .rollup("trip_month", "transport_mode")
        .agg(
            F.when(level == 0, "month_mode")
            .when(level == 1, "month")
            .otherwise("total")
            .alias("grain"),
            F.count("source_file").alias("trip_count"),
            F.count_distinct("user_id").alias("user_count"),
            (F.zeroifnull(F.sum("distance_m")) / 1_000).alias("distance_km"),
            (F.zeroifnull(F.sum("duration_s")) / SECONDS_PER_HOUR).alias("duration_h"),
        )
    )
    return totals.filter("trip_count > 0 OR grain = 'total'").select(
        "grain", *totals.drop("grain").columns
    )


def compute_cell_coverage(traces: DataFrame) -> DataFrame:
    """Count points per map cell and estimate distinct tracks and users with HyperLogLog.

    HLL sketches start out as short exact lists, whereas ``approx_count_distinct`` would allocate a full-size
    register array for each of the many sparse cells.
    """

    def estimate_distinct(col_name: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(col_name)))

    return (
        traces.withColumns(map_cell(Position.named()))
        .groupBy("cell_y", "cell_x")
        .agg(
            F.count("*").alias("point_count"),
            estimate_distinct("source_file").alias("approx_tracks"),
            estimate_distinct("user_id").alias("approx_users"),
        )
    )
