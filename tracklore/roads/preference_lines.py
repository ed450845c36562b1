"""Backfill road geometry on segment preferences so they can be rendered on a map."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklore.functions.geo import is_valid_line
from tracklore.operators.changes import apply_updates
from tracklore.roads.network import segment_lines
from tracklore.schemas import ROAD_NETWORK, ROUTE_STEPS, SEGMENT_PREFERENCES
from tracklore.sources.scratch import materialize
from tracklore.sources.store import TableStore


def backfill_preference_geometry(
    preferences: DataFrame, road_map: DataFrame, steps: DataFrame, now: datetime
) -> DataFrame:
    """Backfill missing or invalid geometry from the road map, falling back to the route steps.

    Returns only the updated preferences, each with its ``geometry_source``.
    """
    has_valid_geometry = is_valid_line(F.col("geometry"))
    incomplete = preferences.filter(~has_valid_geometry)
    valid_roads = road_map.filter(has_valid_geometry)
    unmapped_ids = (
        incomplete.select("segment_id")
        .distinct()
        .join(valid_roads, "segment_id", "left_anti")
    )
    step_lines = segment_lines(steps.join(unmapped_ids, "segment_id", "left_semi"))
    lines = valid_roads.selectExpr(
        "segment_id", "geometry AS line", "'map' AS geometry_source"
    )
    lines = lines.union(step_lines.selectExpr("segment_id", "geometry", "'steps'"))
    return apply_updates(
        incomplete, lines, ["segment_id"], {"geometry": F.col("line")}, now
    ).drop("line")


def run_geometry_update(store: TableStore, now: datetime) -> DataFrame:
    """Upsert and return the result of ``backfill_preference_geometry``. A rerun is a no-op."""
    with store.change() as change:
        road_map = change.read_or_empty(ROAD_NETWORK)
        steps = change.read_or_empty(ROUTE_STEPS)
        updated = materialize(
            backfill_preference_geometry(
                change.read(SEGMENT_PREFERENCES), road_map, steps, now
            )
        )
        change.upsert(SEGMENT_PREFERENCES, updated)
    return updated
