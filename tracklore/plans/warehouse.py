"""Load the medallion layers into warehouse tables with surrogate keys, UTC timestamps and fixed-precision numbers.

A value that overflows its column type is set to null and the column is listed in the row's ``overflowed`` array.
Overflows never drop a row, and a table is published only after its not-null and unique constraints are checked.
"""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklore.functions.geo import Position, make_point
from tracklore.functions.times import as_utc_instant
from tracklore.operators.changes import fill_defaults
from tracklore.operators.numbering import number_rows
from tracklore.operators.picks import keep_first
from tracklore.plans.bronze import BRONZE
from tracklore.quality.checks import require_not_null, require_unique
from tracklore.schemas import POINT, Table
from tracklore.sources.scratch import materialize
from tracklore.sources.store import Change, TableStore

log = logging.getLogger(__name__)

WAREHOUSE_RAW_POINTS = Table(
    "warehouse_raw_points",
    {"id": "bigint", **BRONZE.columns, "ingested_at": "timestamp"},
)
REJECTED_RAW_POINTS = Table("refused_raw_points", BRONZE.columns)
WAREHOUSE_TRIPS = Table(
    "warehouse_trips",
    {
        "id": "bigint",
        "user_id": "string",
        "source_file": "string",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "point_count": "int",
        "distance_m": "decimal(10,2)",
        "duration_s": "int",
        "overflowed": "array<string>",
    },
)
_POINT_COLUMNS = {
    "id": "bigint",
    "source_file": "string",
    "point_index": "int",
    "trip_id": "bigint",
    "user_id": "string",
    "recorded_at": "timestamp",
    "location": POINT,
    "altitude_m": "decimal(8,2)",
    "speed_mps": "decimal(6,3)",
    "heading_deg": "decimal(5,2)",
    "transport_mode": "string",
}
WAREHOUSE_POINTS = Table(
    "warehouse_points", {**_POINT_COLUMNS, "overflowed": "array<string>"}
)
WAREHOUSE_TRAINING_POINTS = Table(
    "warehouse_training_points",
    {
        **_POINT_COLUMNS,
        "is_trip_start": "boolean",
        "is_trip_end": "boolean",
        "trip_distance_m": "decimal(10,2)",
        "trip_duration_s": "int",
        "overflowed": "array<string>",
    },
)

LAST_TRIP_ID = "last_warehouse_trip_id"


def load_raw_points(
    change: Change, points: DataFrame, load_time: datetime
) -> DataFrame:
    """Overwrite the warehouse copy of bronze with complete rows, deduplicated by source file and time.

    The first complete line for each key is loaded, and all other lines go to ``refused_raw_points``.
    """
    complete = points.select(*BRONZE.columns).dropna(
        subset=["latitude", "longitude", "date_str", "time_str"]
    )
    deduplicated = _with_row_ids(
        keep_first(complete, ["source_file", "date_str", "time_str"], ["line_no"])
    )
    written = change.replace(
        WAREHOUSE_RAW_POINTS,
        fill_defaults(deduplicated, WAREHOUSE_RAW_POINTS, load_time),
    )
    change.replace(
        REJECTED_RAW_POINTS,
        points.join(written, ["source_file", "line_no"], "left_anti"),
    )
    return written


def load_trips(change: Change, trips: DataFrame) -> DataFrame:
    """Overwrite the warehouse trips, preserving the ids of previously loaded tracks."""
    utc_timestamps = {
        name: as_utc_instant(F.col(name)) for name in ("started_at", "ended_at")
    }
    df = _with_trip_ids(change, trips).withColumns(utc_timestamps)
    typed = cast_numeric_columns(
        df, WAREHOUSE_TRIPS, ["point_count", "distance_m", "duration_s"]
    )
    written = change.replace(WAREHOUSE_TRIPS, typed)
    require_not_null(
        written,
        ["id", "user_id", "source_file", "started_at", "ended_at", "point_count"],
    )
    require_unique(written, [["id"], ["source_file"]])
    _log_overflows(WAREHOUSE_TRIPS, written)
    change.marks[LAST_TRIP_ID] = max(
        change.marks.get(LAST_TRIP_ID, 0), written.agg(F.max("id")).first()[0] or 0
    )
    return written


def load_points(
    change: Change, points: DataFrame, table: Table = WAREHOUSE_POINTS
) -> DataFrame:
    """Overwrite a warehouse table of silver or gold points. Fails if a point's trip has not been loaded."""
    trip_ids = change.read_or_empty(WAREHOUSE_TRIPS).selectExpr(
        "source_file", "id AS trip_id"
    )
    df = points.join(trip_ids, "source_file", "left").withColumns(
        {
            "recorded_at": as_utc_instant(F.col("recorded_at")),
            "location": make_point(Position.named()),
        }
    )
    numeric_columns = [
        name
        for name, dtype in table.columns.items()
        if dtype.startswith(("decimal", "int"))
    ]
    typed = cast_numeric_columns(df, table, numeric_columns).withColumn(
        "heading_deg", F.col("heading_deg") % 360
    )
    written = change.replace(table, _with_row_ids(typed))
    require_not_null(written, ["trip_id", "point_index", "user_id", "recorded_at"])
    _log_overflows(table, written)
    return written


def delete_trips(store: TableStore, ids: DataFrame) -> None:
    """Atomically delete the trips with the given ``id`` values, along with their silver and training points."""
    store.recover()
    ids_to_delete = materialize(
        store.read(WAREHOUSE_TRIPS).join(ids, "id", "left_semi").select("id")
    )
    if ids_to_delete.isEmpty():
        return
    with store.change() as change:
        change.replace(
            WAREHOUSE_TRIPS,
            change.read(WAREHOUSE_TRIPS).join(ids_to_delete, "id", "left_anti"),
        )
        for table in filter(change.has, (WAREHOUSE_POINTS, WAREHOUSE_TRAINING_POINTS)):
            change.replace(
                table,
                change.read(table).join(
                    ids_to_delete.toDF("trip_id"), "trip_id", "left_anti"
                ),
            )


def count_rows_per_trip(store: TableStore) -> DataFrame:
    """Count ``trip_rows``, ``point_rows``, ``training_rows`` and their total, ``all_rows``, per ``trip_id``."""
    df = store.read(WAREHOUSE_TRIPS).selectExpr("id AS trip_id", "'trip' AS kind")
    for kind, table in (
        ("point", WAREHOUSE_POINTS),
        ("training", WAREHOUSE_TRAINING_POINTS),
    ):
        df = df.union(store.read_or_empty(table).select("trip_id", F.lit(kind)))
    counts = (
        F.count_if(F.col("kind") == kind).alias(f"{kind}_rows")
        for kind in ("trip", "point", "training")
    )
    return df.groupBy("trip_id").agg(*counts, F.count("*").alias("all_rows"))


def cast_numeric_columns(
    df: DataFrame, table: Table, columns: Sequence[str]
) -> DataFrame:
    """Cast columns to their declared types, rounding half up, and list those that overflow in ``overflowed``."""
    not_null_flags = {f"_had_{name}": F.col(name).isNotNull() for name in columns}
    casts = {name: F.col(name).try_cast(table.columns[name]) for name in columns}
    overflowed_names = F.concat_ws(
        ",", *(F.when(F.col(f"_had_{name}") & F.isnull(name), name) for name in columns)
    )
    overflowed = F.when(overflowed_names == "", F.array()).otherwise(
        F.split(overflowed_names, ",")
    )
    return (
        df.withColumns(not_null_flags | casts)
        .withColumn("overflowed", overflowed)
        .drop(*not_null_flags)
    )


def count_overflows(df: DataFrame) -> dict[str, int]:
    """Return the number of overflowed values per column."""
    return dict(
        df.select(F.explode("overflowed").alias("name"))
        .groupBy("name")
        .count()
        .collect()
    )


def _with_trip_ids(change: Change, trips: DataFrame) -> DataFrame:
    """Assign sequential surrogate keys to new tracks, never reusing an id. Hashes would collide at billions of rows."""
    existing_ids = change.read_or_empty(WAREHOUSE_TRIPS).select("source_file", "id")
    last_id = change.marks.get(LAST_TRIP_ID, 0)
    new_trips = number_rows(
        trips.join(existing_ids, "source_file", "left_anti"),
        ["source_file"],
        "id",
        start=last_id + 1,
    )
    return trips.join(existing_ids, "source_file").unionByName(new_trips)


def _with_row_ids(points: DataFrame) -> DataFrame:
    """Add an ``id`` column. No foreign key references a point, so ids need only be unique within a load."""
    return points.withColumn("id", F.monotonically_increasing_id() + 1)


def _log_overflows(table: Table, written: DataFrame) -> None:
    for name, count in sorted(count_overflows(written).items()):
        log.warning(
            "%s: %d values of %s do not fit %s",
            table.name,
            count,
            name,
            table.columns[name],
        )
