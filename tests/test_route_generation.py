"""Tests for road network connectivity and route generation, using a synthetic grid and brute-force references."""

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
    run_named_sql,
)
from tracklore.roads import queries, road_map, routing
from tracklore.roads.generation import generate_routes
from tracklore.roads.guidance import run_step_guidance
from tracklore.roads.preference_lines import run_geometry_update
from tracklore.schemas import (
    FREQUENTED_ROUTES,
    ROAD_NETWORK,
    ROUTE_STEPS,
    SEGMENT_PREFERENCES,
    STEP_FEEDBACK,
    TRIPS,
)
from tracklore.sources.scratch import materialize

NOW = instant("2025-02-01")


def road(start: tuple, end: tuple, **columns) -> dict:
    junctions = {
        "from_junction": start[0] * 100 + start[1],
        "to_junction": end[0] * 100 + end[1],
    }
    line = [grid_town.spot(*start), grid_town.spot(*end)]
    return {
        "segment_id": grid_town.segment(start, end),
        **junctions,
        "geometry": line,
        **columns,
    }


def test_connectivity_assigns_component_ids_only_to_valid_roads(spark):
    cycle = [
        road(*endpoints, one_way=True)
        for endpoints in pairwise([(1, 1), (1, 2), (2, 2), (1, 1)])
    ]
    cases = [
        *((row, 1, 101) for row in cycle),
        (road((2, 2), (3, 3)), 1, 101),
        (road((1, 1), (0, 1), one_way=True), 1, None),
        (road((7, 7), (7, 8), one_way=True, to_junction=707), 707, 707),
        (road((3, 3), (7, 7), geometry=[(0.0, 0.0)] * 2), None, None),
        (road((0, 1), (3, 3), geometry=[(0.0, 0.0), (0.0, 91.0)]), None, None),
    ]
    actual = road_map.compute_connectivity(
        make_dataframe(spark, ROAD_NETWORK, [row for row, *_ in cases])
    )
    assert sorted(actual.drop("length_m").collect()) == sorted(
        (row["segment_id"], *ids) for row, *ids in cases
    )


def test_sample_connected_components_match_brute_force(spark, sample):
    roads = [
        row
        for row in records(run_named_sql("drawable_roads", sample))
        if len({str(point) for point in row["geometry"]}) > 1
    ]
    forward_edges = [(row["from_junction"], row["to_junction"], 1) for row in roads]
    edges = forward_edges + [
        (b, a, 1) for (a, b, _), row in zip(forward_edges, roads) if not row["one_way"]
    ]
    reversed_edges = [(b, a, 1) for a, b, _ in edges]
    weak_component = {}
    strong_component = {}
    for junction in sorted(
        {endpoint for a, b, _ in forward_edges for endpoint in (a, b)}
    ):
        if junction not in weak_component:
            weak_component |= dict.fromkeys(
                shortest_path_costs(edges + reversed_edges, junction), junction
            )
        if junction not in strong_component:
            strong_component |= dict.fromkeys(
                shortest_path_costs(edges, junction).keys()
                & shortest_path_costs(reversed_edges, junction),
                junction,
            )
    actual = {
        row.segment_id: row
        for row in queries.road_connectivity(spark, sample)
        .dropna(subset="length_m")
        .collect()
    }
    assert len(actual) == len(roads)
    for (a, b, _), row in zip(forward_edges, roads):
        length = sum(
            meters_between(p["lat"], p["lon"], q["lat"], q["lon"])
            for p, q in pairwise(row["geometry"])
        )
        assert actual[row["segment_id"]][1:] == (
            pytest.approx(length),
            weak_component[a],
            strong_component[a] if strong_component[a] == strong_component[b] else None,
        )


def test_route_generation_uses_habits_signals_and_profile_and_is_idempotent(
    spark, store
):
    detour = [(0, 0), (0, 1), (1, 1), (1, 0)]
    roads = [
        road((0, 0), (1, 0), road_type="service"),
        road((1, 0), (2, 0), one_way=True),
    ]
    roads += [road(end, start, road_type="highway") for start, end in pairwise(detour)]

    def make_trip(trip_id, user_id, start=(0, 0), end=(1, 0), status="in_progress"):
        endpoints = {
            "origin": grid_town.spot(*start),
            "destination": grid_town.spot(*end),
        }
        return {"id": trip_id, "user_id": user_id, "status": status, **endpoints}

    trips = [
        make_trip("1 habit", "u"),
        make_trip("2 new user", "v"),
        make_trip("3 wrong way", "u", (2, 0)),
        make_trip("4 here", "v", (1, 0)),
    ]
    trips.append(make_trip("5 done", "u", status="completed"))
    signals = {
        grid_town.segment((0, 0), (1, 0)): "negative",
        grid_town.segment((0, 1), (1, 1)): "positive",
    }
    tables = {
        TRIPS: trips,
        ROUTE_STEPS: [
            {"id": f"old {row['id']}", "trip_id": row["id"]} for row in trips
        ],
        STEP_FEEDBACK: [
            {"id": row["id"], "step_id": f"old {row['id']}", "user_id": "u"}
            for row in trips
        ],
        SEGMENT_PREFERENCES: [
            {
                "user_id": "u",
                "segment_id": segment_id,
                "signal": signal,
                "times_traversed": 1,
            }
            for segment_id, signal in signals.items()
        ],
        FREQUENTED_ROUTES: [
            {
                "id": route_id,
                "user_id": "u",
                "trip_count": count,
                "behavior_profile": f'{{"road_type": "{road_type}"}}',
            }
            for route_id, count, road_type in [
                ("a", 1, "service"),
                ("b", 5, "highway"),
                ("c", 5, "service"),
            ]
        ],
    }
    for table, rows in tables.items():
        store.save(table.name, make_dataframe(spark, table, rows))
    lines = materialize(
        road_map.build_road_lines(make_dataframe(spark, ROAD_NETWORK, roads))
    )
    columns = ["user_id", *routing.ROAD_WEIGHTS.values(), *routing.TURN_COSTS.values()]
    weights = spark.createDataFrame(
        [("u", 0.9, 1.0, 1.0, 1.0, 1.1, 500.0, 10.0, 500.0)], columns
    )

    habit_route, new_user_route, wrong_way_route, zero_length_route = records(
        generate_routes(store, lines, weights, NOW), "trip_id"
    )
    assert (
        habit_route["cost"] == pytest.approx(200 * 2.5 * 0.9 * 0.8 + 2 * 10)
        and habit_route["source_route_id"] == "b"
    )
    assert [
        (step["maneuver"], step["distance_meters"]) for step in habit_route["steps"]
    ] == [(maneuver, 200) for maneuver in ("depart", "turn_right", "arrive")]
    assert [tuple(step["geometry"][0].values()) for step in habit_route["steps"]] == [
        grid_town.spot(*corner) for corner in detour[:3]
    ]
    assert (
        habit_route["behavior_match_score"],
        new_user_route["behavior_match_score"],
    ) == (Decimal("0.667"), Decimal("0.5"))
    assert (
        new_user_route["cost"],
        [step["maneuver"] for step in new_user_route["steps"]],
    ) == (pytest.approx(200), ["depart"])
    assert [
        (row["cost"], row["steps"]) for row in (wrong_way_route, zero_length_route)
    ] == [(None, []), (0, [])]
    assert [row["source_route_id"] for row in records(store.read(TRIPS), "id")] == [
        "b",
        None,
        None,
        None,
        None,
    ]
    assert [row["id"] for row in records(store.read(STEP_FEEDBACK), "id")] == [
        "3 wrong way",
        "5 done",
    ]
    assert store.read(ROUTE_STEPS).count() == 6 and store.load(
        "unrouted_trips"
    ).collect() == [("3 wrong way", "u")]

    guided_steps = (
        run_step_guidance(store)
        .filter("trip_id = '1 habit'")
        .orderBy("step_index")
        .collect()
    )
    assert [(step.instruction, step.duration_seconds) for step in guided_steps[:2]] == [
        ("Set off", 14),
        ("Turn right", 14),
    ]
    snapshots = {table: store.read(table).toArrow() for table in tables}
    generate_routes(store, lines, weights, NOW)
    for table, rows in snapshots.items():
        assert_same_rows(store.read(table), rows)


def test_preference_geometry_uses_road_network_and_falls_back_to_route_steps(
    spark, store
):
    existing_line = [(0.0, 0.0)] * 2
    map_line = [(1.0, 1.0), (1.0, 2.0)]
    step_line = [(3.0, 3.0), (3.0, 4.0)]
    invalid_line = [(5.0, 5.0)]
    tables = {
        SEGMENT_PREFERENCES: {
            "a": existing_line,
            "b": invalid_line,
            "c": None,
            "d": invalid_line,
        },
        ROAD_NETWORK: {"a": map_line, "b": map_line, "c": invalid_line, "D": map_line},
        ROUTE_STEPS: {"b": step_line, "c": step_line, "d": []},
    }
    for table, lines in tables.items():
        rows = [
            {"id": name, "user_id": "u", "segment_id": name, "geometry": line}
            for name, line in lines.items()
        ]
        store.save(table.name, make_dataframe(spark, table, rows))
    assert [
        row["geometry_source"] for row in records(run_geometry_update(store, NOW), "id")
    ] == ["map", "steps"]
    preferences = store.read(SEGMENT_PREFERENCES).orderBy("id").collect()
    assert [row.geometry for row in preferences] == [
        existing_line,
        map_line,
        step_line,
        invalid_line,
    ]
    assert run_geometry_update(store, NOW).isEmpty()
