"""Input table schemas, with their keys, default values and enum values."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from tracklore.sources.partitions import Split

POINT = "struct<lon:double,lat:double>"
LINE = f"array<{POINT}>"

PLACE_PAIR = ["user_id", "origin_place_id", "dest_place_id"]
USER_SEGMENT = ["user_id", "segment_id"]

BY_USER = Split(hashed=("user_id",))
BY_PLACE_PAIR = Split(hashed=tuple(PLACE_PAIR), bucketed=True)
PER_USER = Split(per="user_id")


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and storage layout.

    ``key`` is the upsert key, ``split`` is the partitioning scheme, and ``defaults`` holds the values for columns
    omitted from an insert. ``partitioned_like`` gives the table the same partition count as another table, so that
    their buckets align.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    split: Split = Split()
    defaults: Mapping[str, object] = field(default_factory=dict)
    partitioned_like: "Table | None" = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


RAW_FILES = Table(
    "raw_files",
    {"file_path": "string", "modified_at": "timestamp", "file_text": "string"},
)

TRACK_POINTS = Table(
    "track_points",
    {
        "user_id": "string",
        "source_file": "string",
        "line_no": "bigint",
        "latitude": "double",
        "longitude": "double",
        "altitude_feet": "double",
        "date_str": "string",
        "time_str": "string",
    },
)

MODE_LABELS = Table(
    "mode_labels",
    {
        "user_id": "string",
        "line_no": "bigint",
        "start_time": "string",
        "end_time": "string",
        "transport_mode": "string",
    },
)

APP_USERS = Table(
    "app_users",
    {
        "id": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
        "display_name": "string",
        "auth_uid": "string",
    },
    key=("id",),
)

KNOWN_PLACES = Table(
    "known_places",
    {
        "id": "string",
        "user_id": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
        "label": "string",
        "location": POINT,
        "radius_m": "decimal(7,2)",
        "visit_count": "int",
        "last_visited": "timestamp",
    },
    key=("id",),
    split=BY_USER,
    defaults={"radius_m": 50, "visit_count": 0},
)

FREQUENTED_ROUTES = Table(
    "frequented_routes",
    {
        "id": "string",
        "user_id": "string",
        "origin_place_id": "string",
        "dest_place_id": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
        "trip_count": "int",
        "geometry": LINE,
        "distance_meters": "decimal(10,2)",
        "duration_seconds": "int",
        "behavior_profile": "string",
    },
    key=tuple(PLACE_PAIR),
    split=BY_PLACE_PAIR,
    defaults={"trip_count": 1, "behavior_profile": "{}"},
)

SEGMENT_PREFERENCES = Table(
    "road_segment_preferences",
    {
        "id": "string",
        "user_id": "string",
        "segment_id": "string",
        "updated_at": "timestamp",
        "signal": "string",
        "times_traversed": "int",
        "times_liked": "int",
        "times_disliked": "int",
        "context": "string",
        "geometry": LINE,
    },
    key=("id",),
    split=BY_USER,
    defaults={
        "signal": "neutral",
        "times_traversed": 0,
        "times_liked": 0,
        "times_disliked": 0,
        "context": "{}",
    },
)

TRIPS = Table(
    "trips",
    {
        "id": "string",
        "user_id": "string",
        "created_at": "timestamp",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "status": "string",
        "origin": POINT,
        "destination": POINT,
        "origin_label": "string",
        "dest_label": "string",
        "origin_place_id": "string",
        "dest_place_id": "string",
        "source_route_id": "string",
        "behavior_match_score": "decimal(4,3)",
    },
    key=("id",),
    split=BY_USER,
    defaults={"status": "in_progress"},
)

ROUTE_STEPS = Table(
    "route_steps",
    {
        "id": "string",
        "trip_id": "string",
        "step_index": "smallint",
        "segment_id": "string",
        "maneuver": "string",
        "instruction": "string",
        "geometry": LINE,
        "distance_meters": "decimal(8,2)",
        "duration_seconds": "int",
        "attributes": "string",
    },
    key=("id",),
    split=Split(hashed=("trip_id",)),
    defaults={"attributes": "{}"},
)

STEP_FEEDBACK = Table(
    "step_feedback",
    {
        "id": "string",
        "step_id": "string",
        "user_id": "string",
        "created_at": "timestamp",
        "sentiment": "string",
        "note": "string",
    },
    key=("id",),
    split=BY_USER,
)

GPS_TRACES = Table(
    "gps_traces",
    {
        "id": "bigint",
        "trip_id": "string",
        "recorded_at": "timestamp",
        "location": POINT,
        "accuracy_m": "decimal(6,2)",
        "speed_mps": "decimal(6,3)",
        "heading_deg": "decimal(5,2)",
    },
    key=("id",),
    split=Split(time="recorded_at", hashed=("trip_id",)),
)

MAP_RESPONSES = Table(
    "map_responses",
    {
        "response_id": "bigint",
        "user_id": "string",
        "requested_at": "timestamp",
        "kind": "string",
        "query_text": "string",
        "chosen_label": "string",
        "origin": POINT,
        "waypoint": POINT,
        "destination": POINT,
        "http_status": "int",
        "body": "string",
    },
)

SAVED_ROUTES = Table(
    "saved_routes",
    {
        "user_id": "string",
        "origin": POINT,
        "destination": POINT,
        "response_id": "bigint",
        "proposal_id": "bigint",
        "label": "string",
        "waypoints": LINE,
        "geometry": LINE,
    },
    key=("user_id", "origin", "destination"),
    split=BY_USER,
)

ROAD_NETWORK = Table(
    "road_network",
    {
        "segment_id": "string",
        "from_junction": "bigint",
        "to_junction": "bigint",
        "one_way": "boolean",
        "road_type": "string",
        "speed_limit_kph": "int",
        "name": "string",
        "geometry": LINE,
    },
)

# Allowed values for the app's enum columns.
TRIP_STATUSES = ("in_progress", "completed", "cancelled")
SENTIMENTS = ("liked", "disliked")
SIGNALS = ("positive", "negative", "neutral")
MANEUVERS = (
    "depart",
    "turn_left",
    "turn_right",
    "turn_slight_left",
    "turn_slight_right",
    "turn_sharp_left",
    "turn_sharp_right",
    "straight",
    "u_turn",
    "ramp",
    "merge",
    "fork",
    "roundabout",
    "arrive",
)
ROAD_TYPES = ("highway", "primary", "secondary", "residential", "service")
