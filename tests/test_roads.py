import json
import math
from itertools import pairwise

import numpy as np
import pytest

from tests import grid_town
from tests.support import (
    assert_same_rows,
    make_dataframe,
    override_hot_key_threshold,
    instant,
    records,
)
from tracklore.roads import driving, matching, network, queries, routing
from tracklore.schemas import GPS_TRACES, ROUTE_STEPS, SEGMENT_PREFERENCES, TRIPS


@pytest.mark.parametrize("limit", [1_000, 15], ids=["plain", "split"])
def test_matching_fills_gaps_ignores_outliers_and_splits_disconnected_paths(
    spark, limit
):
    winding = [(0, 0), (1, 0), (1, 1), (2, 1), (3, 1), (4, 1), (4, 2), (4, 3)]
    u_turn = [(0, 3), (1, 3), (0, 3), (0, 2)]
    island = [(20, 20), (21, 20)]
    points = grid_town.simulate_trip("winding", winding)
    points[19]["location"] = grid_town.spot(0.5, 4)
    points = (
        points[:8]
        + points[13:]
        + points[:2]
        + grid_town.simulate_trip("u-turn", u_turn)
    )
    ferry_points = grid_town.simulate_trip("ferry", [(3, 4), (4, 4), *island])
    points += (
        ferry_points[:3]
        + ferry_points[6:]
        + grid_town.simulate_trip("off road", [(50, 50), (51, 50)])
    )
    steps = make_dataframe(
        spark, ROUTE_STEPS, grid_town.all_roads() + grid_town.plan("island", island)
    )
    with override_hot_key_threshold(spark, limit):
        paths = matching.driven_paths(
            make_dataframe(spark, GPS_TRACES, points), network.segment_lines(steps)
        )
    paths_by_trip = dict(
        list(paths.toArrow().sort_by("path_index").to_pandas().groupby("trip_id"))
    )

    assert set(paths_by_trip) == {"winding", "u-turn", "ferry"}
    for trip, corners in {"winding": winding, "u-turn": u_turn}.items():
        assert list(paths_by_trip[trip]["segment_id"]) == [
            grid_town.segment(*road) for road in pairwise(corners)
        ]
        assert (
            list(paths_by_trip[trip]["from_junction"])[1:]
            == list(paths_by_trip[trip]["to_junction"])[:-1]
        )
    assert paths_by_trip["winding"]["point_count"].iloc[3] == 0
    assert list(paths_by_trip["ferry"]["part_no"]) == [0, 1]


def test_matching_in_small_blocks_gives_the_same_paths(spark, sample):
    with override_hot_key_threshold(spark, 20):
        blockwise_paths = queries.trace_path_matching(spark, sample)
    assert_same_rows(blockwise_paths, queries.trace_path_matching(spark, sample))


def test_speed_fields_are_merged_into_existing_context_json(spark):
    preferences = make_dataframe(
        spark,
        SEGMENT_PREFERENCES,
        [{"user_id": "u", "segment_id": "a", "context": '{"lane": 2}'}],
    )
    speeds = spark.createDataFrame(
        [("u", "a", 9.5, 0.25), ("u", "not stored", 1.0, 0.0)],
        ["user_id", "segment_id", *driving.CONTEXT_FIELDS],
    )
    (updated,) = driving.with_speed_context(
        preferences, speeds, instant("2025-02-01")
    ).collect()
    assert json.loads(updated.context) == {
        "lane": 2,
        "mean_speed_mps": 9.5,
        "stopped_share": 0.25,
    }


def test_habit_route_takes_three_right_turns_to_avoid_costly_left_turn(spark):
    loop = [(1, 0), (1, 1), (1, 2), (2, 2), (2, 1), (1, 1), (0, 1)]
    lines = network.segment_lines_with_road_type(
        make_dataframe(spark, ROUTE_STEPS, grid_town.plan("loop", loop))
    )
    endpoints = {
        "origin": grid_town.spot(*loop[0]),
        "destination": grid_town.spot(*loop[-1]),
    }
    requests = make_dataframe(
        spark,
        TRIPS,
        [{"id": user, "user_id": user, **endpoints} for user in ("averse", "new")],
    )
    weights = spark.createDataFrame(
        [("averse", *[0.5] * len(routing.ROAD_WEIGHTS), 900.0, 10.0, 900.0)],
        ["user_id", *routing.ROAD_WEIGHTS.values(), *routing.TURN_COSTS.values()],
    )
    averse_route, new_user_route = records(
        routing.habit_routes(requests, lines, weights), "user_id"
    )
    assert averse_route["segment_ids"] == [
        grid_town.segment(*road) for road in pairwise(loop)
    ]
    assert [
        averse_route["cost"],
        averse_route["shortest_m"],
        new_user_route["cost"],
    ] == pytest.approx([630, 400, 400])


def test_deviations_count_only_completed_trips_with_a_path(spark):
    statuses = {
        "kept": "completed",
        "strayed": "completed",
        "no path": "completed",
        "open": "in_progress",
    }
    trips = make_dataframe(
        spark,
        TRIPS,
        [
            {"id": name, "user_id": "u", "status": status}
            for name, status in statuses.items()
        ],
    )
    steps = make_dataframe(
        spark,
        ROUTE_STEPS,
        [{"trip_id": trip, "segment_id": road} for trip in statuses for road in "ab"],
    )
    driven_roads = {"kept": "ab", "strayed": "acc", "open": "d"}
    paths = spark.createDataFrame(
        [(trip, road) for trip in driven_roads for road in driven_roads[trip]],
        ["trip_id", "segment_id"],
    )
    assert sorted(driving.plan_deviations(trips, steps, paths).collect()) == [
        ("u", "b", 2, 1, 0),
        ("u", "c", 0, 0, 1),
    ]
