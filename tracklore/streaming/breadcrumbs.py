"""Streaming jobs that ingest breadcrumbs, detect arrivals and aggregate traffic speeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tracklore.functions.geo import Position, haversine_m, is_invalid, is_valid
from tracklore.functions.times import utc_date
from tracklore.navigation.breadcrumbs import (
    has_plausible_speed,
    has_valid_location,
    is_stopped,
)
from tracklore.navigation.lookups import TRIP_OWNERS
from tracklore.navigation.places import link_places
from tracklore.schemas import GPS_TRACES, KNOWN_PLACES, TRIPS, Table
from tracklore.sources.partitions import Split
from tracklore.sources.scratch import materialize
from tracklore.sources.store import Change, TableStore
from tracklore.streaming.sink import (
    BY_RECORDING_DAY,
    write_stream_to_store,
    deduplicate_batch,
)

LANDED = Table("landed_breadcrumbs", GPS_TRACES.columns, split=BY_RECORDING_DAY)
QUARANTINED = Table(
    "quarantined_breadcrumbs", GPS_TRACES.columns, split=BY_RECORDING_DAY
)

ARRIVALS = Table(
    "place_arrivals",
    {
        "trip_id": "string",
        "user_id": "string",
        "place_id": "string",
        "arrived_at": "timestamp",
        "last_inside_at": "timestamp",
        "closest_m": "double",
        "trip_created_at": "timestamp",
    },
    key=("trip_id",),
    split=Split(time="trip_created_at", hashed=("trip_id",)),
)

SPEED_READINGS = Table(
    "speed_readings",
    {
        "id": "bigint",
        "trip_id": "string",
        "recorded_at": "timestamp",
        "area_y": "bigint",
        "area_x": "bigint",
        "speed_mps": GPS_TRACES.columns["speed_mps"],
    },
    split=BY_RECORDING_DAY,
)
AREA_SPEEDS = Table(
    "area_speeds",
    {
        "window_start": "timestamp",
        "area_y": "bigint",
        "area_x": "bigint",
        "point_count": "bigint",
        "mean_speed_mps": "double",
        "stopped_points": "bigint",
        "speed_sum": "decimal(28,3)",
    },
    key=("window_start", "area_y", "area_x"),
    split=Split(time="window_start", hashed=("area_y", "area_x")),
)

AREAS_PER_DEGREE = 100


def land(stream: DataFrame, store: TableStore) -> DataStreamWriter:
    """Deduplicate and store breadcrumbs, quarantining those with an invalid location."""

    def ingest_batch(change: Change, batch_df: DataFrame) -> None:
        new_df = deduplicate_batch(change, batch_df, LANDED, QUARANTINED)
        change.append(LANDED, new_df.filter(has_valid_location()))
        change.append(QUARANTINED, new_df.filter(is_invalid(Position.of("location"))))

    return write_stream_to_store(stream, store, LANDED.name, ingest_batch)


def count_daily_ingestion(store: TableStore) -> DataFrame:
    """Count stored breadcrumbs, their distinct trips, and quarantined breadcrumbs per UTC date."""
    stored_df = store.read_or_empty(LANDED).select("recorded_at", "trip_id")
    quarantined_df = store.read_or_empty(QUARANTINED).select("recorded_at")
    return (
        stored_df.unionByName(quarantined_df, allowMissingColumns=True)
        .groupBy(utc_date(F.col("recorded_at")).alias("recorded_date"))
        .agg(
            F.count("trip_id").alias("stored_rows"),
            F.count_if(F.isnull("trip_id")).alias("quarantined_rows"),
            F.count_distinct("trip_id").alias("trip_count"),
        )
    )


def detect_arrivals(stream: DataFrame, store: TableStore) -> DataStreamWriter:
    """Track each trip's first and last time inside its destination geofence, and its minimum distance to the centre.

    Each micro-batch looks up only its own trips and their users' places. Min and max are unaffected by duplicates
    and ordering, so batch aggregates are merged into the stored ones and the stream itself is stateless.
    """
    agg_funcs = {"arrived_at": F.min, "last_inside_at": F.max, "closest_m": F.min}

    def aggregate_arrivals(df: DataFrame) -> DataFrame:
        per_trip = df.groupBy("trip_id", "trip_created_at", "user_id", "place_id")
        return per_trip.agg(
            *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
        )

    def merge_batch(change: Change, batch_df: DataFrame) -> None:
        points_in_geofence = (
            batch_df.join(_get_trip_destinations(change, batch_df), "trip_id")
            .withColumn(
                "closest_m", haversine_m(Position.of("centre"), Position.of("location"))
            )
            .filter("closest_m <= radius_m")
            .withColumns(
                {
                    "arrived_at": F.col("recorded_at"),
                    "last_inside_at": F.col("recorded_at"),
                }
            )
        )
        arrivals = materialize(aggregate_arrivals(points_in_geofence))
        stored_df = change.read_or_empty(ARRIVALS, near=arrivals).join(
            arrivals, ["trip_id", "place_id"], "left_semi"
        )
        change.upsert(ARRIVALS, aggregate_arrivals(arrivals.unionByName(stored_df)))

    return write_stream_to_store(
        stream.filter(has_valid_location()), store, ARRIVALS.name, merge_batch
    )


def track_area_speeds(
    stream: DataFrame,
    store: TableStore,
    length: str = "30 minutes",
    slide: str = "15 minutes",
) -> DataStreamWriter:
    """Aggregate device speeds by map area and sliding window. Late readings update their event-time windows."""
    position = Position.of("location")
    key = list(AREA_SPEEDS.key)
    readings = stream.filter(has_valid_location() & has_plausible_speed()).withColumns(
        {
            "area_y": F.floor(position.lat * AREAS_PER_DEGREE),
            "area_x": F.floor(position.lon * AREAS_PER_DEGREE),
        }
    )
    agg_exprs = {
        "point_count": F.count("*"),
        "speed_sum": F.sum("speed_mps"),
        "stopped_points": F.count_if(is_stopped()),
    }

    def merge_batch(change: Change, batch_df: DataFrame) -> None:
        new_df = change.append(
            SPEED_READINGS, deduplicate_batch(change, batch_df, SPEED_READINGS)
        )
        windowed_df = new_df.withColumn(
            "window_start", F.window("recorded_at", length, slide)["start"]
        )
        batch_totals = windowed_df.groupBy(key).agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        stored_df = change.read_or_empty(AREA_SPEEDS, near=windowed_df).select(
            *key, F.struct(*agg_exprs).alias("stored")
        )
        updated_totals = {
            name: F.col(name) + F.zeroifnull(F.col(f"stored.{name}"))
            for name in agg_exprs
        }
        merged_df = batch_totals.join(stored_df, key, "left").withColumns(
            updated_totals
        )
        mean_speed = F.col("speed_sum").cast("double") / F.col("point_count")
        change.upsert(AREA_SPEEDS, merged_df.withColumn("mean_speed_mps", mean_speed))

    return write_stream_to_store(
        readings.select(*SPEED_READINGS.columns), store, AREA_SPEEDS.name, merge_batch
    )


def _get_trip_destinations(change: Change, breadcrumbs: DataFrame) -> DataFrame:
    """Return the breadcrumbs' trips that have a known destination place, with its ``centre`` and ``radius_m``."""
    trip_ids = breadcrumbs.selectExpr("trip_id AS id")
    owners = materialize(
        TRIP_OWNERS.near(change, trip_ids, "id").join(
            trip_ids.distinct(), "id", "left_semi"
        )
    )
    trips, places = (change.read(table, near=owners) for table in (TRIPS, KNOWN_PLACES))
    geofences = places.filter(is_valid(Position.of("location")))
    return materialize(
        link_places(trips.join(owners, "id", "left_semi"), places)
        .selectExpr(
            "id AS trip_id",
            "created_at AS trip_created_at",
            "user_id",
            "dest_place_id AS place_id",
        )
        .join(
            geofences.selectExpr("id AS place_id", "location AS centre", "radius_m"),
            "place_id",
        )
    )
