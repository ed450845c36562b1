"""Temporal joins: as-of joins and point-in-interval lookups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklore.operators.joins import choose_join_hint
from tracklore.operators.sequences import Sequences
from tracklore.sources.scratch import materialize

# Intervals are replicated to every time bucket they overlap. Short ones use narrow buckets and long ones wide buckets.
NARROW_BUCKET_S = 900
SHORT_INTERVAL_S = 86_400
WIDE_BUCKET_S = 256 * SHORT_INTERVAL_S


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_column: str,
    tiebreaker: str,
    chunk_key: Column,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    Ties go to the greatest ``tiebreaker``. The added columns are null if there is no match or the timestamp is null.
    Keys must be non-null. Both sides are unioned into one sequence per key, and ``chunk_key`` splits long sequences.
    """
    value_columns = [name for name in right.columns if name not in (*keys, time_column)]
    candidates = right.filter(F.col(time_column).isNotNull()).select(
        *keys,
        time_column,
        F.col(tiebreaker).alias("_tie"),
        F.struct(*value_columns).alias("_offer"),
    )
    combined = left.unionByName(candidates, allowMissingColumns=True).withColumn(
        "_is_left", F.isnull("_offer")
    )
    timeline = Sequences.of(
        combined, keys, [time_column, "_is_left", "_tie"], chunk_key
    )
    matched = timeline.look_back(combined, previous={"_match": F.col("_offer")}).filter(
        "_is_left"
    )
    return matched.select(*left.columns, "_match.*")


def interval_lookup(
    df: DataFrame,
    time_s: Column,
    intervals: DataFrame,
    keys: Sequence[str],
    value_column: str,
) -> DataFrame:
    """Add ``value_column`` from the interval with the same key that contains ``time_s``, or null if none does.

    Intervals have inclusive ``first_second`` and ``last_second`` bounds and must not overlap within a key.
    Time bucketing turns the range join into an equi-join and spreads hot keys across buckets. If the intervals
    are small enough to broadcast, ``df`` is neither shuffled nor sorted.
    """
    is_short = F.col("last_second") - F.col("first_second") <= SHORT_INTERVAL_S
    first_bucket, last_bucket = (
        F.floor(F.col(bound) / F.col("_slot_s"))
        for bound in ("first_second", "last_second")
    )
    bucketed_intervals = materialize(
        intervals.filter("first_second <= last_second")
        .select(
            *(F.col(key).alias(f"_of_{key}") for key in keys),
            "first_second",
            "last_second",
            value_column,
        )
        .withColumn(
            "_slot_s", F.when(is_short, NARROW_BUCKET_S).otherwise(WIDE_BUCKET_S)
        )
        .withColumn("_slot", F.explode(F.sequence(first_bucket, last_bucket)))
        .withColumnRenamed(value_column, "_value")
    )
    result = df.withColumns({"_second": time_s, value_column: F.lit(None)})
    for bucket_s in (NARROW_BUCKET_S, WIDE_BUCKET_S):
        join_conditions = [
            F.floor(F.col("_second") / bucket_s) == F.col("_slot"),
            *(F.col(key) == F.col(f"_of_{key}") for key in keys),
            F.col("_second").between(F.col("first_second"), F.col("last_second")),
        ]
        lookup = bucketed_intervals.filter(F.col("_slot_s") == bucket_s)
        joined = result.join(
            lookup.hint(choose_join_hint(lookup)), join_conditions, "left"
        )
        result = joined.withColumn(
            value_column, F.coalesce(value_column, "_value")
        ).drop(*bucketed_intervals.columns)
    return result.drop("_second")
