import json

import pytest

from tests.support import make_dataframe, instant, records
from tracklore.maps import directions, search
from tracklore.schemas import MAP_RESPONSES


def make_responses(spark, *rows):
    responses = [
        {"response_id": response_id, **row} for response_id, row in enumerate(rows)
    ]
    return make_dataframe(spark, MAP_RESPONSES, responses + responses[:1])


def route_call(coordinates, at="2024-01-01 12:00", **overrides):
    body = json.dumps(
        {
            "routes": [
                {"geometry": {"coordinates": coordinates}},
                {"geometry": {"coordinates": [[9, 9]]}},
            ]
        }
    )
    call = {
        "kind": "directions",
        "http_status": 200,
        "body": body,
        "user_id": "u",
        "requested_at": instant(at),
    }
    return {**call, "origin": (0.0, 0.0), "destination": (0.0, 1.0), **overrides}


def test_search_returns_first_features_even_with_missing_fields(spark):
    # Synthetic test data: place names and a truncated response body.
    features = [
        {"center": [1, 2], "place_name": " Mill Lane , Town, Land\t"},
        {},
        7,
        *[{"place_name": "甲，乙"}] * 5,
    ]
    body = json.dumps({"features": features})
    responses = make_responses(
        spark,
        {"kind": "suggest", "query_text": "mi", "body": body, "chosen_label": ""},
        {"kind": "geocode", "body": body, "chosen_label": "Gym"},
        {"kind": "suggest", "query_text": " 🚗\t", "body": body},
        {"kind": "geocode", "body": body[:-1]},
        {"kind": "geocode", "body": f'{body},"x":1'},
    )
    results = search.flatten_place_results(responses)
    actual = [
        (row["response_id"], row["lng"])
        for row in records(results, "response_id", "result_no")
    ]
    assert actual == [(0, 1), (0, None), (0, None), (0, None), (0, None), (1, 1)]
    assert {row[2:] for row in search.split_place_names(results).collect()} == {
        (" Mill Lane ", "Town, Land", " Mill Lane "),
        (" Mill Lane ", "Town, Land", "Gym"),
        ("甲，乙", None, "甲，乙"),
    }


def test_route_requires_successful_response_with_coordinate_pairs(spark):
    invalid_calls = [
        route_call([]),
        route_call([[1]]),
        route_call([[1, 2]], http_status=None),
        route_call([], body="<html>"),
    ]
    valid_call = route_call([[1, 2]])
    invalid_calls += [
        route_call([[True, False]]),
        route_call([["1", "3"]]),
        valid_call | {"body": valid_call["body"] + ',"x":1'},
    ]
    duplicate_key_call = valid_call | {
        "body": '{"n":{"k":1,"k":2},' + valid_call["body"][1:]
    }
    routes = records(
        directions.saved_routes(
            make_responses(spark, duplicate_key_call, *invalid_calls)
        ),
        "response_id",
    )
    assert [(row["has_route"], row["length_m"], row["max_lat"]) for row in routes] == [
        (True, 0, 2),
        *[(False, None, None)] * len(invalid_calls),
    ]


def test_detour_is_compared_with_latest_preceding_direct_route(spark):
    responses = make_responses(
        spark,
        route_call([[0, 0], [0, 4]]),
        route_call([[0, 0], [0, 2]]),
        route_call([[0, 0], [0, 8]], at="2024-01-01 12:01"),
        route_call([[0, 0], [0, 3]], waypoint=(1.0, 1.0)),
        route_call([[0, 0], [0, 3]], waypoint=(1.0, 1.0), at="2024-01-01 11:59"),
    )
    detours = (
        directions.compute_detours(responses)
        .orderBy("response_id")
        .select("direct_response_id", "detour_ratio")
    )
    assert detours.collect() == [(1, pytest.approx(1.5)), (None, None)]
