"""Query edge cases (ties, nulls and boundary values) on small synthetic exports with hand-computed results."""

import math
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import degrees_north, instant, records
from tracklore import schemas
from tracklore.catalog import all_queries
from tracklore.operators.changes import BATCH_TIME
from tracklore.sources.tables import table_path

EARLY, NOON, LATE = (instant(f"2024-01-01 {hour}:00") for hour in ("08", "12", "18"))


@pytest.fixture
def run(spark, tmp_path):
    """Provide a runner that exports the given rows (other tables are empty) and returns a query's rows as tuples."""

    def run_query(name: str, *columns: str, **tables: list[dict]) -> list[tuple]:
        for table in (
            value
            for value in vars(schemas).values()
            if isinstance(value, schemas.Table)
        ):
            arrow_table = pa.Table.from_pylist(
                tables.get(table.name, []),
                to_arrow_schema(StructType.fromDDL(table.ddl)),
            )
            pq.write_table(arrow_table, table_path(str(tmp_path), table))
        result = all_queries()[name](spark, str(tmp_path)).select(*columns or "*")
        return sorted((tuple(row.values()) for row in records(result)), key=repr)

    return run_query


def rows(column_names: str, *values: tuple, **defaults) -> list[dict]:
    return [defaults | dict(zip(column_names.split(), row)) for row in values]


def make_track(
    source_file: str, hour: int, cells: list[int], user: str = "1", day: int = 1
) -> list[dict]:
    """Build one point per minute on the prime meridian, with `cells` as latitudes in thousandths of a degree."""
    points = [
        (line_no, cell / 1_000, f"{hour:02d}:{line_no:02d}:00")
        for line_no, cell in enumerate(cells)
    ]
    defaults = {
        "user_id": user,
        "source_file": source_file,
        "longitude": 0.0,
        "date_str": f"2024-01-{day:02d}",
    }
    return rows("line_no latitude time_str", *points, **defaults)


def test_domain_check_treats_nan_as_null_and_compares_strings_exactly(run):
    actual = run(
        "check_domains",
        *("column_name", "checked_rows", "violations"),
        track_points=rows(
            "latitude date_str",
            (math.nan, ""),
            (None, None),
            (400.0, "x"),
            longitude=0.0,
            time_str="x",
        ),
        trips=rows(
            "status", ("completed",), ("Completed",), ("Completed",), ("cancelled ",)
        ),
        route_steps=rows("maneuver", (None,), ("fork",)),
    )
    assert actual == [
        ("date_str", 3, 1),
        ("latitude", 3, 2),
        ("longitude", 3, 0),
        ("maneuver", 2, 0),
        ("sentiment", 0, 0),
        ("signal", 0, 0),
        ("status", 4, 3),
        ("time_str", 3, 0),
    ]


def test_unique_check_ignores_null_keys_and_reports_duplicate_rows(run):
    assert run(
        "check_unique",
        app_users=rows("auth_uid", (None,), (None,), ("a",), ("A",)),
        gps_traces=rows("id", *[(10**10,)] * 3),
        track_points=rows(
            "date_str", ("?",), ("?",), (None,), (None,), source_file="f", time_str="t"
        ),
    ) == [
        ("gps_traces", "id", "10000000000", 3),
        ("track_points", "source_file,date_str,time_str", "f|?|t", 2),
    ]


def test_cascade_delete_nulls_references_to_deleted_places_and_keeps_dangling_ones(run):
    assert run(
        "cascade_delete_places",
        known_places=rows("id visit_count", ("gone", 0), ("home", 1)),
        frequented_routes=rows(
            "id origin_place_id dest_place_id",
            ("r", "home", "gone"),
            ("s", "home", "lost"),
        ),
        trips=rows(
            "id origin_place_id dest_place_id source_route_id",
            ("1", "gone", "gone", "r"),
            ("2", "home", "lost", "s"),
        ),
    ) == [("1", None, None, None, 3), ("2", "home", "lost", "s", 0)]


def test_label_is_truncated_only_when_another_starts_within_it(run):
    intervals = [
        (8, 9, "walk"),
        (9, 11, None),
        (9, 11, None),
        (10, None, "bus"),
        (12, 14, "bus"),
        (13, 23, "Bus"),
    ]
    labels = [
        (n, *(hour and f"2024/01/01 {hour:02d}:00:00" for hour in bounds), mode)
        for n, (*bounds, mode) in enumerate(intervals)
    ]
    actual = run(
        "label_conflicts",
        mode_labels=rows(
            "line_no start_time end_time transport_mode", *labels, user_id="1"
        ),
    )
    assert actual == [
        ("1", 1, 2, 7_200, False),
        ("1", 2, 3, 3_600, True),
        ("1", 4, 5, 3_600, True),
    ]


def test_place_gets_owners_latest_label_and_new_timestamp_even_if_unchanged(run):
    changes = [
        ("1", "u", "p", NOON, "older id"),
        ("2", "u", "p", NOON, " New"),
        ("3", "u", "p", LATE, ""),
    ]
    changes += [
        ("4", "u", "q", NOON, "Home"),
        ("5", "other", "r", NOON, "theirs"),
        ("6", "u", "unknown", NOON, "x"),
    ]
    assert run(
        "place_label_update",
        known_places=rows(
            "id",
            ("p",),
            ("q",),
            ("r",),
            user_id="u",
            label="Home",
            created_at=EARLY,
            updated_at=EARLY,
        ),
        trips=rows("id user_id dest_place_id created_at dest_label", *changes),
    ) == [
        ("p", " New", EARLY, BATCH_TIME, True),
        ("q", "Home", EARLY, BATCH_TIME, False),
        ("r", "Home", EARLY, EARLY, False),
    ]


def test_place_entry_side_uses_last_radius_crossing(run):
    paths = {
        "twice": [(0, 90), (0, 10), (-90, 0), (-10, 0)],
        "a": [(-36, 90), (0, 0)],
        "b": [(-38, 90), (0, 0)],
    }
    paths |= {
        "c": [(36, 90), (0, 49)],
        "never in": [(0, 90), (0, 51)],
        "never out": [(0, 1), (0, 2)],
    }
    points = [
        (trip, NOON.replace(minute=minute), tuple(map(degrees_north, offset_m)))
        for trip, path in paths.items()
        for minute, offset_m in enumerate(path)
    ]
    assert run(
        "place_entry_sides",
        known_places=rows(
            "id user_id location radius_m", ("p", "u", (0.0, 0.0), Decimal(50))
        ),
        trips=rows(
            "id", *zip(paths), user_id="u", status="completed", dest_place_id="p"
        ),
        gps_traces=rows(
            "id trip_id recorded_at location",
            *((index, *point) for index, point in enumerate(points)),
        ),
    ) == [("p", "N", 2, 0.5), ("p", "NW", 1, 0.25), ("p", "W", 1, 0.25)]


def test_segment_is_familiar_only_from_another_trip_that_ended_strictly_earlier(run):
    steps = [
        ("past", "a", 10),
        ("same instant", "a", 10),
        ("later", "a", 30),
        ("later", "b", 10),
        ("later", None, 99),
    ]
    trips = [
        ("past", LATE, "completed", NOON),
        ("same instant", NOON),
        ("later", LATE),
        ("empty", LATE),
    ]
    assert run(
        "behavior_match_scores",
        *("trip_id", "planned_m", "familiar_share", "avoided_share"),
        trips=rows("id created_at status ended_at", *trips, user_id="u"),
        route_steps=rows(
            "trip_id segment_id distance_meters", *steps, ("empty", "a", 0)
        ),
        road_segment_preferences=rows(
            "user_id segment_id signal times_traversed", ("u", "b", "negative", 0)
        ),
    ) == [("later", 40, 0.75, 0.25), ("past", 10, 0, 0), ("same instant", 10, 0, 0)]


def test_turn_avoidance_is_not_flagged_at_exactly_half_of_other_users_rate(run):
    maneuvers = {
        "a": ["turn_left", None, "Turn_Right", "odd"],
        "b": ["turn_slight_left", "turn_sharp_left", "turn_right", None],
    }
    assert run(
        "turn_avoidance",
        trips=rows("id user_id", ("a", "a"), ("b", "b"), status="completed"),
        route_steps=rows(
            "trip_id maneuver",
            *((trip, maneuver) for trip in maneuvers for maneuver in maneuvers[trip]),
        ),
    )[:3] == [
        ("a", "left", 4, 1, 0.25, 0.5, False),
        ("a", "right", 4, 0, 0, 0.25, True),
        ("a", "u_turn", 4, 0, 0, 0, False),
    ]


def test_routing_inputs_respect_direction_and_include_users_without_history(run):
    routes = [("z", "p", "q", "{ broken"), ("y", "p", "p", "{}"), ("x", "q", "p", "{}")]
    assert run(
        "routing_inputs",
        trips=rows(
            "id user_id",
            ("1", "u"),
            ("2", "new"),
            status="in_progress",
            origin_place_id="p",
            dest_place_id="q",
        ),
        known_places=rows("id", ("p",), ("q",), user_id="u", radius_m=50),
        frequented_routes=rows(
            "id origin_place_id dest_place_id behavior_profile", *routes, user_id="u"
        ),
        road_segment_preferences=rows(
            "signal", ("positive",), ("Positive",), ("neutral",), user_id="u"
        ),
    ) == [
        ("1", "u", "p", "q", 1, 0, ["y", "z"], "z", "{ broken"),
        ("2", "new", None, None, 0, 0, [], None, None),
    ]


def test_enrichment_keeps_user_owned_references_and_repairs_invalid_ones(run):
    trips = [
        ("1", "p", "q", "back", Decimal("0.1")),
        ("2", "p", "q", "theirs"),
        ("3", "p", "missing", "missing"),
    ]
    routes = [
        ("there", "u", "p", "q"),
        ("back", "u", "q", "p"),
        ("theirs", "other", "p", "q"),
    ]
    assert run(
        "trip_enrichment",
        trips=rows(
            "id origin_place_id dest_place_id source_route_id behavior_match_score",
            *trips,
            user_id="u",
        ),
        known_places=rows("id", ("p",), ("q",), user_id="u", radius_m=50),
        frequented_routes=rows("id user_id origin_place_id dest_place_id", *routes),
        route_steps=rows("trip_id", ("1",), ("2",), segment_id="a", distance_meters=10),
    ) == [
        ("1", "u", "p", "q", "back", Decimal("0.1"), False, 0),
        ("2", "u", "p", "q", "there", Decimal("0.5"), True, 1),
        ("3", "u", "p", None, None, None, False, 2),
    ]


def test_route_geometry_uses_most_frequent_variant_and_breaks_ties_by_lowest_trip_id(
    run,
):
    lines = {
        name: [(0.0, 0.0), (0.0, float(latitude))]
        for latitude, name in enumerate("abc", 1)
    }
    trip_segments = list(zip("12345", "abcbc"))
    assert run(
        "route_geometry_update",
        *("id", "geometry.lat"),
        trips=rows(
            "id",
            *zip("12345"),
            user_id="u",
            status="completed",
            origin_place_id="p",
            dest_place_id="p",
        ),
        known_places=rows("id", ("p",), user_id="u", radius_m=50),
        frequented_routes=rows(
            "id dest_place_id",
            ("driven", "p"),
            ("not", "q"),
            user_id="u",
            origin_place_id="p",
        ),
        route_steps=rows(
            "id trip_id segment_id geometry",
            *((t, t, s, lines[s]) for t, s in trip_segments),
            step_index=0,
        ),
    ) == [("driven", [0, 2]), ("not", None)]


def test_loop_counts_as_two_visits_and_single_point_track_as_one(run):
    points = (
        make_track("loop", 8, [0, 5, 0])
        + make_track("lone", 9, [0])
        + make_track("away", 10, [1, 5, 1])
    )
    points += make_track("their loop", 11, [1, 1], user="2")
    assert run("infer_places", track_points=points) == [
        ("1", 0, 0, 3, 0, 0, datetime(2024, 1, 1, 9))
    ]


def test_user_features_exclude_gps_jumps_and_break_ties_by_earliest_hour(run):
    points = make_track("a", 9, [0, 1]) + make_track(
        "b", 7, [0, 1, 5_000, 5_001], day=2
    )
    assert run("user_features", track_points=points) == [
        ("1", 2, 2, pytest.approx(3 * 111.195, abs=0.01), 120, None, 0, 7, None, 0)
    ]


def test_repeatability_counts_exactly_half_overlap_and_respects_direction(run):
    points = (
        make_track("a", 8, [0, 1, 9])
        + make_track("b", 9, [0, 2, 9])
        + make_track("c", 10, [0, 3, 4, 9])
    )
    points += make_track("back", 11, [9, 0])
    assert run("route_repeatability", track_points=points) == [
        ("1", 0, 0, 9, 0, 3, pytest.approx(0.45), 1)
    ]


def test_training_load_includes_gps_jump_in_trip_distance_but_nulls_its_speed(run):
    columns = (
        "point_index",
        "speed_mps",
        "is_trip_start",
        "is_trip_end",
        "trip_distance_m",
        "overflow",
    )
    assert run(
        "warehouse_training_load",
        *columns,
        track_points=make_track("a", 8, [0, 1, 1_000]),
    ) == [
        (index, speed, index == 0, index == 2, Decimal("111194.93"), False)
        for index, speed in enumerate([None, Decimal("1.853"), None])
    ]
