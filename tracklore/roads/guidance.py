"""Backfill route step instructions, planned durations and road attributes from the road map."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklore.navigation.lookups import STEP_LINKS
from tracklore.schemas import ROAD_NETWORK, ROUTE_STEPS
from tracklore.sources.scratch import materialize
from tracklore.sources.store import TableStore

DEFAULT_LIMIT_KPH = 50

# Maps each maneuver to its instruction text and the preposition that precedes the road name.
INSTRUCTION_TEMPLATES = {
    "depart": ("Set off", "on"),
    "turn_left": ("Turn left", "onto"),
    "turn_right": ("Turn right", "onto"),
    "turn_slight_left": ("Bear left", "onto"),
    "turn_slight_right": ("Bear right", "onto"),
    "turn_sharp_left": ("Turn sharply left", "onto"),
    "turn_sharp_right": ("Turn sharply right", "onto"),
    "straight": ("Go straight", "on"),
    "u_turn": ("Turn around", "onto"),
    "ramp": ("Take the ramp", "to"),
    "merge": ("Merge", "onto"),
    "fork": ("Take the fork", "to"),
    "roundabout": ("Take the roundabout", "to"),
    "arrive": ("Arrive", "by"),
}
DEFAULT_INSTRUCTION_TEMPLATE = ("Follow the route", "along")

FILLED_FLAGS = ("instruction_filled", "duration_filled", "attributes_filled")


def backfill_step_guidance(steps: DataFrame, road_map: DataFrame) -> DataFrame:
    """Backfill missing instructions, planned durations and attributes, and return only the updated steps.

    The ``FILLED_FLAGS`` columns indicate which fields were filled. Only nulls and attributes equal to ``{}`` count as
    missing. Empty instructions and malformed attributes are left unchanged.
    """
    has_default_attributes = F.col("attributes").eqNullSafe(
        ROUTE_STEPS.defaults["attributes"]
    )
    incomplete_steps = steps.filter(
        F.isnull("instruction") | F.isnull("duration_seconds") | has_default_attributes
    )
    roads = road_map.select("segment_id", "name", "road_type", "speed_limit_kph")
    attributes_json = F.to_json(
        F.struct("road_type", "speed_limit_kph"), {"ignoreNullFields": "true"}
    )
    seconds = planned_seconds(F.col("distance_meters"), F.col("speed_limit_kph"))
    updates = {
        "instruction": F.coalesce(
            "instruction", instruction(F.col("maneuver"), F.col("name"))
        ),
        "duration_seconds": F.coalesce("duration_seconds", seconds),
        "attributes": F.when(has_default_attributes, attributes_json).otherwise(
            F.col("attributes")
        ),
        "instruction_filled": F.isnull("instruction"),
        "duration_filled": F.isnull("duration_seconds") & seconds.isNotNull(),
        "attributes_filled": has_default_attributes
        & (attributes_json != F.col("attributes")),
    }
    updated = (
        incomplete_steps.join(roads, "segment_id", "left")
        .withColumns(updates)
        .filter(" OR ".join(FILLED_FLAGS))
    )
    return updated.select(*steps.columns, *FILLED_FLAGS)


def run_step_guidance(store: TableStore) -> DataFrame:
    """Upsert and return the result of ``backfill_step_guidance``, including generated steps. A rerun is a no-op."""
    with store.change() as change:
        updated = materialize(
            backfill_step_guidance(
                change.read(ROUTE_STEPS), change.read_or_empty(ROAD_NETWORK)
            )
        )
        STEP_LINKS.upsert(change, updated)
    return updated


def instruction(maneuver: Column, road_name: Column) -> Column:
    """Build the instruction text for a maneuver, appending the road name verbatim if present."""
    cases = (
        F.when(maneuver == name, F.lit(list(template)))
        for name, template in INSTRUCTION_TEMPLATES.items()
    )
    template = F.coalesce(*cases, F.lit(list(DEFAULT_INSTRUCTION_TEMPLATE)))
    return F.when(road_name != "", F.concat_ws(" ", template, road_name)).otherwise(
        template[0]
    )


def planned_seconds(meters: Column, limit_kph: Column) -> Column:
    """Return travel time at the speed limit, rounded half up to seconds, or null for a null or negative distance."""
    kph = F.when(limit_kph > 0, limit_kph).otherwise(DEFAULT_LIMIT_KPH).cast("bigint")
    centimeters = F.when(meters >= 0, meters * 100).cast("bigint")
    return F.call_function("div", centimeters * 72 + kph * 1_000, kph * 2_000).cast(
        "int"
    )
