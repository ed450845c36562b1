"""Incrementally compute each trip's distance and latest position from the breadcrumb stream.

A late breadcrumb changes the steps before and after it, so earlier points must be retained. They are aggregated
per trip and hour. Each batch recomputes only the affected hours, then merges the hourly aggregates of each
affected trip. Both outputs are partitioned by start time, so a batch overwrites only recent partitions.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tracklore.functions.geo import Position
from tracklore.functions.times import SECONDS_PER_HOUR, elapsed_seconds, time_slot
from tracklore.navigation.breadcrumbs import has_valid_location, measure_step
from tracklore.operators.joins import filter_to_batch_range
from tracklore.operators.picks import keep_first
from tracklore.schemas import POINT, Table
from tracklore.sources.partitions import Split
from tracklore.sources.scratch import materialize, run_concurrently
from tracklore.sources.store import Change, TableStore
from tracklore.streaming.sink import BY_RECORDING_DAY, write_stream_to_store

_TRIP_HOUR_KEY = ["trip_id", "hour"]
_PROGRESS_COLUMNS = {
    "point_count": "bigint",
    "first_at": "timestamp",
    "last_at": "timestamp",
    "last_lon": "double",
    "last_lat": "double",
    "distance_m": "double",
}
_BY_START = Split(time="first_at", hashed=("trip_id",))

PROGRESS_POINTS = Table(
    "progress_points",
    {
        "trip_id": "string",
        "hour": "bigint",
        "id": "bigint",
        "recorded_at": "timestamp",
        "location": POINT,
    },
    split=BY_RECORDING_DAY,
)
PROGRESS_HOURS = Table(
    "progress_hours",
    {
        "trip_id": "string",
        "hour": "bigint",
        **_PROGRESS_COLUMNS,
        "first_lon": "double",
        "first_lat": "double",
    },
    key=tuple(_TRIP_HOUR_KEY),
    split=_BY_START,
)
TRIP_PROGRESS = Table(
    "trip_progress",
    {"trip_id": "string", **_PROGRESS_COLUMNS},
    key=("trip_id",),
    split=_BY_START,
)


def track_progress(stream: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain ``trip_progress`` so it matches a full recompute over all cleaned breadcrumbs received so far."""
    hour = time_slot(F.col("recorded_at"), SECONDS_PER_HOUR)
    points = (
        stream.filter(has_valid_location())
        .withColumn("hour", hour)
        .select(*PROGRESS_POINTS.columns)
    )
    return write_stream_to_store(points, store, TRIP_PROGRESS.name, _apply_batch)


def _apply_batch(change: Change, batch: DataFrame) -> None:
    batch_hours = materialize(
        batch.groupBy(_TRIP_HOUR_KEY).agg(F.min("recorded_at").alias("recorded_at"))
    )
    stored_points = filter_to_batch_range(
        change.read_or_empty(PROGRESS_POINTS, near=batch_hours), batch_hours, "hour"
    )
    combined_points = stored_points.join(
        batch_hours, _TRIP_HOUR_KEY, "left_semi"
    ).unionByName(batch)
    # Repartition by trip and hour so that timestamp deduplication and the merge share one shuffle.
    points = keep_first(
        combined_points.repartition(*_TRIP_HOUR_KEY),
        [*_TRIP_HOUR_KEY, "recorded_at"],
        ["id"],
    )
    endpoint_cols = {
        "at": F.col("recorded_at"),
        "lon": F.col("location.lon"),
        "lat": F.col("location.lat"),
    }
    point_progress = points.withColumns(
        {
            f"{prefix}_{name}": value
            for prefix in ("first", "last")
            for name, value in endpoint_cols.items()
        }
        | {"point_count": F.lit(1), "distance_m": F.lit(0.0)}
    )
    trip_hours = change.read_or_empty(PROGRESS_HOURS, near=batch_hours).join(
        batch_hours, "trip_id", "left_semi"
    )
    existing_hours, updated_hours, _ = run_concurrently(
        batch.sparkSession,
        [
            partial(materialize, trip_hours),
            partial(
                change.upsert,
                PROGRESS_HOURS,
                _merge_partial_progress(point_progress, _TRIP_HOUR_KEY),
            ),
            partial(change.append, PROGRESS_POINTS, batch),
        ],
    )
    hours = existing_hours.join(batch_hours, _TRIP_HOUR_KEY, "left_anti").unionByName(
        updated_hours
    )
    # A late breadcrumb can change a trip's start time and move its row to an earlier daily partition.
    change.upsert(
        TRIP_PROGRESS,
        _merge_partial_progress(hours, ["trip_id"]),
        dropped=existing_hours.select("trip_id", "first_at"),
    )


def _merge_partial_progress(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Merge each group's partial aggregates, adding the distance between them. They must not overlap in time."""
    prev_end = F.lag(F.struct("last_at", "last_lat", "last_lon")).over(
        Window.partitionBy(keys).orderBy("first_at")
    )
    with_steps = measure_step(
        partials.withColumn("before", prev_end),
        Position.named("before.last_lat", "before.last_lon"),
        Position.named("first_lat", "first_lon"),
        elapsed_seconds(F.col("before.last_at"), F.col("first_at")),
    )
    return with_steps.groupBy(keys).agg(
        F.sum("point_count").alias("point_count"),
        F.sum(F.col("distance_m") + F.zeroifnull(F.col("step_distance_m"))).alias(
            "distance_m"
        ),
        *(
            F.min_by(name, "first_at").alias(name)
            for name in ("first_at", "first_lon", "first_lat")
        ),
        *(
            F.max_by(name, "last_at").alias(name)
            for name in ("last_at", "last_lon", "last_lat")
        ),
    )
