"""Gold layer: model-ready points, with speed outliers masked and trip totals denormalized onto every row."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklore.operators.joins import choose_join_hint
from tracklore.operators.tallies import ConditionCounter
from tracklore.plans.silver import (
    SILVER_TRACES,
    SILVER_TRIPS,
    LayerSize,
    resolve_table_partitioning,
)
from tracklore.schemas import PER_USER, Table
from tracklore.sources.store import TableStore

log = logging.getLogger(__name__)

# Steps above this speed are treated as GPS jumps rather than real movement.
MAX_SPEED_MPS = 150.0

GOLD = Table(
    "gold",
    {
        "user_id": "string",
        "source_file": "string",
        "recorded_at": "timestamp_ntz",
        "latitude": "double",
        "longitude": "double",
        "altitude_m": "double",
        "speed_mps": "double",
        "heading_deg": "double",
        "step_distance_m": "double",
        "point_index": "bigint",
        "is_trip_start": "boolean",
        "is_trip_end": "boolean",
        "trip_distance_m": "double",
        "trip_duration_s": "double",
        "transport_mode": "string",
    },
    key=("user_id",),
    split=PER_USER,
)

TRACK_SORT_COLUMNS = ["source_file", "recorded_at"]


def mask_speed_outliers(
    points: DataFrame, max_speed: float = MAX_SPEED_MPS, speed: str = "speed_mps"
) -> DataFrame:
    """Null out the speed and distance of steps above ``max_speed``.

    The row is retained, and its heading and adjacent points are unchanged.
    """
    is_plausible = F.col(speed) <= max_speed
    return points.withColumns(
        {name: F.when(is_plausible, F.col(name)) for name in (speed, "step_distance_m")}
    )


def join_trip_context(traces: DataFrame, trips: DataFrame) -> DataFrame:
    """Add trip totals and start/end flags. The end flag uses the trip's point count to avoid a window function."""
    trip_totals = trips.selectExpr(
        "source_file",
        "point_count",
        "distance_m AS trip_distance_m",
        "duration_s AS trip_duration_s",
    )
    flags = {
        "is_trip_start": F.col("point_index") == 0,
        "is_trip_end": F.col("point_index") == F.col("point_count") - 1,
    }
    return (
        traces.join(trip_totals, "source_file", "left")
        .withColumns(flags)
        .drop("point_count")
    )


def build_training_points(
    traces: DataFrame, trips: DataFrame, gather: bool = False
) -> DataFrame:
    """Build the gold rows, sorted for writing. Trip totals come from silver, so they include masked GPS jumps.

    Set ``gather`` to rebalance by ``user_id`` when the join shuffles a user's points across partitions.
    """
    points = join_trip_context(mask_speed_outliers(traces), trips)
    points = points.hint("rebalance", "user_id") if gather else points
    return points.select(*GOLD.columns).sortWithinPartitions(
        "user_id", *TRACK_SORT_COLUMNS
    )


def run_gold(store: TableStore) -> LayerSize:
    """Rebuild gold from the stored silver tables. Points are not shuffled as long as trips can be broadcast."""
    counter = ConditionCounter(points=F.lit(True), trips=F.col("is_trip_start"))
    with store.change() as change:
        traces = change.read(SILVER_TRACES)
        trips = change.read(SILVER_TRIPS)
        table = resolve_table_partitioning(change, GOLD)
        hint = choose_join_hint(trips)
        points = build_training_points(
            traces, trips.hint(hint), gather=table is GOLD and hint != "broadcast"
        )
        change.replace(table, counter.watch(points), gather=False)
    size = LayerSize(**counter.counts())
    log.info("gold: %d points in %d trips", *size)
    return size


def preview(points: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows by track and time, numbered from 1, regardless of file layout."""
    head = points.orderBy(TRACK_SORT_COLUMNS).limit(num_rows)
    return head.select(
        F.row_number().over(Window.orderBy(*TRACK_SORT_COLUMNS)).alias("row_no"), "*"
    )
