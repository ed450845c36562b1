"""Find the maximal stretches of road that each user drives repeatedly.

Prefix doubling first finds the habitual runs of 1, 2, 4, ... steps, meaning those that occur in at least
``min_trips`` trips. Each step is then extended into the longest habitual stretch starting there by trying those runs
in descending length order. Each pass has at most a few rows per step, and the number of passes is logarithmic in the
length of the longest stretch. Stretches are keyed by user, length and hash; segment ids are collected only for output.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklore.navigation.trips import driven_steps, step_order
from tracklore.operators.picks import top_n_per_group
from tracklore.operators.sequences import collect_ordered_list
from tracklore.schemas import USER_SEGMENT
from tracklore.sources.scratch import materialize

_STRETCH_KEY = ["user_id", "length", "hash"]
_POSITION_KEY = ["trip_id", "position"]


def find_habitual_stretches(
    trips: DataFrame, steps: DataFrame, min_trips: int = 3, min_length: int = 3
) -> DataFrame:
    """Find stretches that occur in at least ``min_trips`` of a user's trips and in no longer habitual stretch."""
    with_previous = step_order(steps).look_back(
        steps, {"before": F.struct("segment_id")}, position="position"
    )
    paths = materialize(
        driven_steps(trips, with_previous).selectExpr(
            *USER_SEGMENT, *_POSITION_KEY, "before.segment_id AS before"
        )
    )
    runs = _find_habitual_runs(paths, min_trips)
    # Each occurrence is identified by its exclusive end position.
    occurrences = runs[0].selectExpr(
        "user_id",
        "1 AS length",
        "run AS hash",
        "trip_id",
        "position + 1 AS position",
        "before",
        "false AS is_witness",
    )
    for level in reversed(range(len(runs))):
        occurrences = materialize(
            _extend_occurrences(occurrences, runs[level], 2**level, min_trips)
        )
    return _collect_segment_ids(
        _filter_maximal(occurrences.filter(F.col("length") >= min_length), min_trips),
        paths,
    )


def _find_habitual_runs(paths: DataFrame, min_trips: int) -> list[DataFrame]:
    """For k = 0, 1, ..., return the steps that start a habitual run of 2^k steps, with its hash as ``run``."""
    runs = (
        paths.filter("segment_id IS NOT NULL")
        .withColumn("run", F.xxhash64("segment_id"))
        .drop("segment_id")
    )
    levels = []
    while True:
        habitual_runs = materialize(
            runs.join(
                _get_frequent_keys(runs, ["user_id", "run"], min_trips),
                ["user_id", "run"],
            )
        )
        if levels and habitual_runs.isEmpty():
            return levels
        next_runs = habitual_runs.select(
            "trip_id", (F.col("position") - 2 ** len(levels)).alias("position"), "run"
        )
        run_pairs = habitual_runs.drop("before").join(
            next_runs.toDF(*_POSITION_KEY, "next"), _POSITION_KEY
        )
        runs = run_pairs.withColumn("run", F.xxhash64("run", "next")).drop("next")
        levels.append(habitual_runs)


def _get_frequent_keys(df: DataFrame, key: list[str], min_trips: int) -> DataFrame:
    return (
        df.groupBy(key)
        .agg((F.count_distinct("trip_id") >= min_trips).alias("enough"))
        .filter("enough")
        .select(key)
    )


def _extend_occurrences(
    occurrences: DataFrame, runs: DataFrame, steps: int, min_trips: int
) -> DataFrame:
    """Extend each occurrence by the next run of length ``steps`` if the result is still habitual.

    Extended occurrences must still count toward the support of shorter extensions tried in later passes. Each
    extended stretch therefore keeps ``min_trips`` *witness* rows at its previous length, enough to show that such
    an extension is habitual. A witness is only extended together with a non-witness occurrence.
    """
    extension_key = [*_STRETCH_KEY, "run"]
    candidates = occurrences.join(
        runs.select(*_POSITION_KEY, "run"), _POSITION_KEY, "left"
    )
    can_extend = (F.count_distinct("trip_id") >= min_trips) & ~F.bool_and("is_witness")
    extensions = (
        candidates.dropna(subset="run")
        .groupBy(extension_key)
        .agg(can_extend.alias("grows"))
        .filter("grows")
    )
    flagged = materialize(candidates.join(extensions, extension_key, "left"))
    extendable = flagged.filter("grows")
    per_trip = extendable.groupBy(*extension_key, "trip_id").agg(
        F.min("position").alias("position")
    )
    unextended_keys = (
        flagged.filter("grows IS NULL AND NOT is_witness")
        .select(_STRETCH_KEY)
        .distinct()
    )
    witnesses = top_n_per_group(per_trip, extension_key, ["trip_id"], min_trips).join(
        unextended_keys, _STRETCH_KEY
    )
    witnesses = witnesses.withColumn("is_witness", F.lit(True))

    increment = F.when(F.col("grows"), steps).otherwise(0)
    new_hash = F.when(F.col("grows"), F.xxhash64("hash", "run")).otherwise(
        F.col("hash")
    )
    updated = flagged.withColumns(
        {name: F.col(name) + increment for name in ("length", "position")}
        | {"hash": new_hash}
    )
    return updated.unionByName(witnesses, allowMissingColumns=True).select(
        occurrences.columns
    )


def _filter_maximal(occurrences: DataFrame, min_trips: int) -> DataFrame:
    """Keep the stretches that cannot be extended in either direction.

    A stretch extends forward if it has a witness row, and backward if at least ``min_trips`` trips enter it from
    the same segment.
    """
    predecessors = F.array_distinct(F.array(F.lit(None), "before"))
    counts = (
        occurrences.withColumn("lead_in", F.explode(predecessors))
        .groupBy(*_STRETCH_KEY, "lead_in")
        .agg(
            F.count_distinct("trip_id").alias("trips"),
            F.bool_or("is_witness").alias("goes_on"),
            F.min(F.struct(_POSITION_KEY)).alias("sample"),
        )
    )
    is_contained = F.bool_or(
        F.col("goes_on") | F.isnotnull("lead_in") & (F.col("trips") >= min_trips)
    ).alias("is_part")
    stretches = counts.groupBy(_STRETCH_KEY).agg(
        F.max("trips").alias("trip_count"),
        is_contained,
        F.min("sample").alias("sample"),
    )
    return stretches.filter("NOT is_part")


def _collect_segment_ids(stretches: DataFrame, paths: DataFrame) -> DataFrame:
    positions = F.sequence(
        F.col("sample.position") - F.col("length"), F.col("sample.position") - 1
    )
    return (
        stretches.select(
            *_STRETCH_KEY,
            "trip_count",
            "sample.trip_id",
            F.explode(positions).alias("position")
        )
        .join(paths.select(*_POSITION_KEY, "segment_id"), _POSITION_KEY)
        .groupBy(*_STRETCH_KEY, "trip_count")
        .agg(
            F.array_join(
                collect_ordered_list(F.col("segment_id"), ["position"]), ">"
            ).alias("stretch")
        )
        .selectExpr("user_id", "stretch", "length AS segment_count", "trip_count")
    )
