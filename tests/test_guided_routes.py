"""Tests for step guidance, waypoint routing and onboarding, using a synthetic road grid and brute-force references."""

import json
import math
from decimal import Decimal
from itertools import pairwise

import pytest

from tests import grid_town
from tests.brute_force import shortest_path_costs
from tests.support import (
    assert_same_rows,
    make_dataframe,
    instant,
    meters_between,
    records,
    run_sql,
    run_named_sql,
)
from tests.test_route_generation import road
from tracklore.roads import queries, road_map
from tracklore.roads.guidance import run_step_guidance
from tracklore.roads.onboarding import SAVED_ROUTES, run_onboarding
from tracklore.roads.waypoints import routes_through_waypoints
from tracklore.schemas import (
    MANEUVERS,
    MAP_RESPONSES,
    ROAD_NETWORK,
    ROUTE_STEPS,
    SEGMENT_PREFERENCES,
)
from tracklore.sources.scratch import materialize

NOW = instant("2025-02-01")
AROUND_THE_BLOCK = [(0, 0), (1, 0), (1, 1), (2, 1), (2, 0)]
JUNCTION_ENDS = [(0, "from_junction"), (-1, "to_junction")]
FACTORS = {"positive": 0.5, "negative": 3}


def segments(grid_points):
    return [grid_town.segment(*endpoints) for endpoints in pairwise(grid_points)]


def vertices(polyline):
    return [tuple(vertex.values()) for vertex in polyline]


def length(polyline):
    return sum(
        meters_between(a["lat"], a["lon"], b["lat"], b["lon"])
        for a, b in pairwise(polyline)
    )


def test_step_guidance_fills_only_missing_fields_and_is_idempotent(spark, store):
    roads = [
        {
            "segment_id": "named",
            "name": " Rue %s $1 ",
            "speed_limit_kph": 36,
            "road_type": "primary",
        },
        {"segment_id": "bare", "speed_limit_kph": 0},
    ]
    steps = [
        {"segment_id": "named", "maneuver": maneuver, "attributes": "{}"}
        for maneuver in (*MANEUVERS, None, "odd")
    ]
    steps += [
        {
            "segment_id": "named",
            "distance_meters": Decimal("25.00"),
            "instruction": "",
            "attributes": "{",
        },
        {
            "segment_id": "named",
            "distance_meters": Decimal("24.99"),
            "instruction": "",
            "attributes": "{ }",
        },
        {"segment_id": "bare", "distance_meters": Decimal(500), "attributes": "{}"},
        {
            "segment_id": "Named",
            "distance_meters": Decimal(-1),
            "instruction": "stays",
            "attributes": "{}",
        },
    ]
    store.save(ROAD_NETWORK.name, make_dataframe(spark, ROAD_NETWORK, roads))
    store.save(
        ROUTE_STEPS.name,
        make_dataframe(
            spark,
            ROUTE_STEPS,
            ({"id": f"{n:02d}", **row} for n, row in enumerate(steps)),
        ),
    )
    assert run_step_guidance(store).count() == len(steps) - 1

    stored_steps = records(store.read(ROUTE_STEPS), "id")
    instructions = {row["instruction"] for row in stored_steps[:-4]}
    assert len(instructions) == len(MANEUVERS) + 1 and all(
        " Rue %s $1 " in text for text in instructions
    )
    assert json.loads(stored_steps[0]["attributes"]) == {
        "road_type": "primary",
        "speed_limit_kph": 36,
    }
    assert [
        (row["instruction"], row["duration_seconds"], row["attributes"])
        for row in stored_steps[-4:]
    ] == [
        ("", 3, "{"),
        ("", 2, "{ }"),
        ("Follow the route", 36, '{"speed_limit_kph":0}'),
        ("stays", None, "{}"),
    ]
    version = store.version()
    assert run_step_guidance(store).isEmpty() and store.version() == version


def test_step_guidance_matches_reference_sql_on_sample_data(spark, sample):
    actual = queries.step_guidance_update(spark, sample).toArrow()
    expected = run_named_sql("step_guidance", sample)
    row_pairs = zip(records(actual, "id"), records(expected, "id"))
    assert all(
        expected_row["instruction_part"] in actual_row["instruction"]
        for actual_row, expected_row in row_pairs
    )
    expected = expected.rename_columns(actual.column_names)
    assert_same_rows(
        actual.drop_columns("instruction"), expected.drop_columns("instruction")
    )


def test_waypoint_routes_handle_round_trips_one_way_roads_and_unreachable_stops(spark):
    roads = [road(*endpoints) for endpoints in pairwise(AROUND_THE_BLOCK)] + [
        road((1, 0), (2, 0))
    ]
    roads += [road((2, 0), (3, 0), one_way=True)]
    cases = {
        "1 there and back": ("u", (0, 0), (1, 1), (0, 0)),
        "2 avoiding": ("u", (1, 0), None, (2, 0)),
        "3 signed out": (None, (1, 0), (1, 0), (2, 0)),
        "4 no way back": ("u", (0, 0), (3, 0), (1, 0)),
        "5 off the map": ("u", (0, 0), (0, 9), (0, 0)),
        "6 on the spot": ("u", (3, 0), (3, 0.1), (3, 0)),
    }
    rows = [
        {"query_text": name, "user_id": user}
        | {
            stop: point and grid_town.spot(*point)
            for stop, point in zip(["origin", "waypoint", "destination"], points)
        }
        for name, (user, *points) in cases.items()
    ]
    requests_df = make_dataframe(spark, MAP_RESPONSES, rows).withColumnRenamed(
        "query_text", "id"
    )
    signals = {
        grid_town.segment((1, 0), (2, 0)): "negative",
        grid_town.segment((1, 0), (1, 1)): "positive",
    }
    preferences = [
        {"user_id": "u", "segment_id": segment_id, "signal": signal}
        for segment_id, signal in signals.items()
    ]
    lines_df = materialize(
        road_map.build_road_lines(make_dataframe(spark, ROAD_NETWORK, roads))
    )
    routes = records(
        routes_through_waypoints(
            requests_df,
            lines_df,
            make_dataframe(spark, SEGMENT_PREFERENCES, preferences),
        ),
        "id",
    )

    metrics = [
        [row[name] for name in ("cost", "direct_cost", "length_m", "roads_to_waypoint")]
        for row in routes
    ]
    expected = [
        (600, 0, 800, 2),
        (500, 500, 600, None),
        (200, 200, 200, 0),
        (None, 200, None, None),
    ]
    assert metrics == [
        pytest.approx(list(row))
        for row in [*expected, (None, 0, None, None), (0, 0, 0, 0)]
    ]
    round_trip = [(0, 0), (1, 0), (1, 1), (1, 0), (0, 0)]
    assert (
        routes[0]["segment_ids"] == segments(round_trip)
        and routes[1]["waypoints"] == []
    )
    assert vertices(routes[0]["geometry"]) == [
        grid_town.spot(*point) for point in round_trip
    ]
    assert [(row["segment_ids"], row["geometry"]) for row in routes[4:]] == [
        (None, None),
        ([], []),
    ]


def test_waypoint_route_costs_match_brute_force_on_sample_data(spark, small_sample):
    roads = {
        row["segment_id"]: row
        for row in records(run_named_sql("drawable_roads", small_sample))
    }
    lengths = {
        segment_id: meters
        for segment_id, row in roads.items()
        if (meters := length(row["geometry"]))
    }
    endpoints = [
        (roads[segment_id]["geometry"][i], roads[segment_id][field])
        for segment_id in lengths
        for i, field in JUNCTION_ENDS
    ]
    preferences = records(run_sql("FROM road_segment_preferences", small_sample))
    factors = {
        (row["user_id"], row["segment_id"]): FACTORS.get(row["signal"], 1)
        for row in preferences
    }
    responses = records(
        run_sql(
            "SELECT DISTINCT * FROM map_responses WHERE kind = 'directions'",
            small_sample,
        )
    )

    def snap_to_junction(stop):
        if (
            stop
            and None not in stop.values()
            and abs(stop["lat"]) <= 90
            and abs(stop["lon"]) <= 180
        ):
            meters, junction = min(
                (length([stop, endpoint]), junction) for endpoint, junction in endpoints
            )
            return junction if meters <= 500 else None

    routes = {
        row["response_id"]: row
        for row in records(queries.waypoint_routes(spark, small_sample))
    }
    assert len(routes) == len(responses) and any(
        row["roads_to_waypoint"] for row in routes.values()
    )
    for response in responses:
        costs = {
            segment_id: meters * factors.get((response["user_id"], segment_id), 1)
            for segment_id, meters in lengths.items()
        }
        edges = [
            (roads[segment_id]["from_junction"], roads[segment_id]["to_junction"], cost)
            for segment_id, cost in costs.items()
        ]
        edges += [
            (end, start, cost)
            for (start, end, cost), segment_id in zip(edges, costs)
            if not roads[segment_id]["one_way"]
        ]
        stops = [
            response["origin"],
            *filter(None, [response["waypoint"]]),
            response["destination"],
        ]
        route = routes[response["response_id"]]
        for column, junctions in (
            ("cost", map(snap_to_junction, stops)),
            ("direct_cost", map(snap_to_junction, [stops[0], stops[-1]])),
        ):
            leg_costs = (
                (shortest_path_costs(edges, a) if a is not None else {}).get(
                    b, math.inf
                )
                for a, b in pairwise(junctions)
            )
            assert route[column] == (
                pytest.approx(total) if (total := sum(leg_costs)) < math.inf else None
            )
        if route["cost"] is not None:
            assert sum(map(costs.get, route["segment_ids"])) == pytest.approx(
                route["cost"]
            )
            assert sum(map(lengths.get, route["segment_ids"])) == pytest.approx(
                route["length_m"]
            )


def test_onboarding_seeds_preferences_from_edited_route_without_overwriting_existing(
    spark, store
):
    def make_response(response_id, hour, grid_points, waypoint=None):
        route = {
            "geometry": {
                "coordinates": [grid_town.spot(x, y + 0.04) for x, y in grid_points]
            }
        }
        stops = {"origin": (0, 0), "waypoint": waypoint, "destination": (2, 0)}
        payload = {
            "kind": "directions",
            "http_status": 200,
            "body": json.dumps({"routes": [route]}),
        }
        metadata = {
            "response_id": response_id,
            "user_id": "u",
            "requested_at": instant(f"2024-01-01 {hour}:00"),
        }
        return (
            metadata
            | payload
            | {stop: point and grid_town.spot(*point) for stop, point in stops.items()}
        )

    direct_route = [(0, 0), (1, 0), (2, 0)]
    responses = [
        make_response(9, 10, [(0, 0), (0, 1)]),
        make_response(2, 11, [(2, 0), (0, 0), (2, 0)]),
        make_response(3, 12, direct_route, (1, 0)),
    ]
    responses += [
        make_response(4, 12, AROUND_THE_BLOCK, (1, 1)) | {"chosen_label": "Work"}
    ] * 2
    roads = [
        road(*endpoints)
        for endpoints in [*pairwise(AROUND_THE_BLOCK), [(0, 0), (0, 1)]]
    ]
    roads.append(
        road(*direct_route[1:], geometry=[grid_town.spot(x, 0) for x in (1, 1.5, 2)])
    )
    shared_segment, rated_segment, *added_segments = segments(AROUND_THE_BLOCK)
    existing_preference = {
        "id": "own",
        "user_id": "u",
        "segment_id": rated_segment,
        "signal": "negative",
        "times_disliked": 1,
    }
    store.save(ROAD_NETWORK.name, make_dataframe(spark, ROAD_NETWORK, roads))
    store.save(
        SEGMENT_PREFERENCES.name,
        make_dataframe(spark, SEGMENT_PREFERENCES, [existing_preference]),
    )

    choices = run_onboarding(
        store, make_dataframe(spark, MAP_RESPONSES, responses), NOW
    ).collect()
    assert {row.segment_id: row[2:] for row in choices} == {
        shared_segment: (1, 0, 0, "neutral", True),
        rated_segment: (0, 1, 0, "positive", False),
        **dict.fromkeys(added_segments, (0, 1, 0, "positive", True)),
        segments(direct_route)[1]: (0, 0, 1, "negative", True),
    }
    preferences = records(store.read(SEGMENT_PREFERENCES), "id")
    assert (
        len({row["id"] for row in preferences}) == 5
        and preferences[-1].items() >= existing_preference.items()
    )
    assert (
        preferences[0]["times_liked"],
        preferences[0]["context"],
        preferences[0]["updated_at"],
    ) == (0, "{}", NOW)

    assert (
        run_onboarding(store, make_dataframe(spark, MAP_RESPONSES, responses), NOW)
        .filter("is_new")
        .isEmpty()
    )
    (saved,) = records(store.read(SAVED_ROUTES))
    assert (
        saved["response_id"],
        saved["proposal_id"],
        saved["label"],
        len(saved["geometry"]),
    ) == (4, 2, "Work", 5)
    assert vertices(saved["waypoints"]) == [grid_town.spot(1, 1)]
    assert records(store.read(SEGMENT_PREFERENCES), "id") == preferences
