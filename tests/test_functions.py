import json
import math
import uuid
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import instant, records
from tracklore.functions import geo, json_text, text, times
from tracklore.functions.geo import Position


def evaluate(spark, schema, rows, expression) -> list:
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row["result"]
        for row in records(
            spark.createDataFrame(rows, schema).select(expression.alias("result"))
        )
    ]


def between(spark, geo_func, pairs) -> list:
    expression = geo_func(
        Position.named("lat1", "lon1"), Position.named("lat2", "lon2")
    )
    return evaluate(
        spark, "lat1 double, lon1 double, lat2 double, lon2 double", pairs, expression
    )


def test_haversine_distance_edge_cases(spark):
    pairs = [
        (0.0, 179.999, 0.0, -179.999),
        (5.0, 5.0, 5.0, 5.0),
        (0.08, 0.0, -0.08, 180.0),
        (None, 0.0, 1.0, 1.0),
    ]
    across_antimeridian, same_point, antipodes, null_coordinate = between(
        spark, geo.haversine_m, pairs
    )
    assert across_antimeridian == pytest.approx(222.39, abs=0.001)
    assert same_point == 0
    assert antipodes == pytest.approx(math.pi * geo.EARTH_RADIUS_M)
    assert null_coordinate is None


def test_bearing_is_clockwise_from_north_and_zero_for_identical_points(spark):
    destinations = [(1.0, 0.0), (0.0, 1.0), (-1.0, 0.0), (0.0, -1.0), (0.0, 0.0)]
    assert between(
        spark, geo.initial_bearing_deg, [(0.0, 0.0, *dest) for dest in destinations]
    ) == [0, 90, 180, 270, 0]


def test_is_valid_rejects_out_of_range_nan_and_null_coordinates(spark):
    rows = [(90.0, -180.0), (90.1, 0.0), (0.0, 180.1), (math.nan, 0.0), (0.0, None)]
    valid = evaluate(
        spark, "latitude double, longitude double", rows, geo.is_valid(Position.named())
    )
    assert valid == [True, False, False, False, False]


def test_compass_direction_lower_bounds_are_inclusive(spark):
    directions = evaluate(
        spark,
        "heading double",
        [337.5, 22.49, 22.5, 180.0, 337.49],
        geo.compass_direction(F.col("heading")),
    )
    assert directions == ["N", "N", "NE", "S", "NW"]


def test_logger_times_are_parsed_strictly(spark):
    invalid_rows = [
        ("2023-02-29", "08:00:00"),
        ("2024-01-01", "24:00:00"),
        ("2024-01-01", "23:59:60"),
        ("2024-1-01", "08:00:00"),
        ("2024-01-01", "08:00"),
        ("2024-01-01", "08:00:00Z"),
        ("2024-01-01", "08:00:00\n"),
        ("2024/01/01", "08:00:00"),
        ("0000-01-01", "08:00:00"),
        (None, "08:00:00"),
    ]
    parsed = times.parse_logger_time(F.col("day"), F.col("time"))
    results = evaluate(
        spark,
        "day string, time string",
        [("2024-02-29", "23:59:59"), *invalid_rows],
        parsed,
    )
    assert results == [datetime(2024, 2, 29, 23, 59, 59), *[None] * len(invalid_rows)]


def test_diary_times_accept_slashes_or_dashes_but_not_mixed_separators(spark):
    rows = [
        "2024/05/06 07:08:09",
        "2024-05-06 07:08:09",
        "2024/05-06 07:08:09",
        "2024/05/06 ??:??",
    ]
    parsed = evaluate(spark, "time string", rows, times.parse_diary_time(F.col("time")))
    assert parsed == [
        datetime(2024, 5, 6, 7, 8, 9),
        datetime(2024, 5, 6, 7, 8, 9),
        None,
        None,
    ]


def test_time_conversions_ignore_dst_gap_in_session_time_zone(spark):
    timestamp_ntz = F.col("time").cast("timestamp_ntz")
    timestamp_utc = times.as_utc_instant(timestamp_ntz)
    round_trip = times.from_clock_seconds(times.clock_seconds(timestamp_ntz))
    conversions = F.struct(
        timestamp_utc,
        times.utc_hour(timestamp_utc),
        times.utc_date(timestamp_utc),
        round_trip,
    )
    (result,) = evaluate(spark, "time string", ["2024-03-10 02:30:00"], conversions)
    assert list(result.values()) == [
        instant("2024-03-10 02:30"),
        2,
        date(2024, 3, 10),
        datetime(2024, 3, 10, 2, 30),
    ]


def test_parse_numeral_accepts_only_decimals_with_optional_sign_and_exponent(spark):
    rows = ["-1.5e2", "+.5", "7.", "", " 1", "1d", "NaN", "Infinity", "0x10", "."]
    assert evaluate(spark, "n string", rows, text.parse_numeral(F.col("n"))) == [
        -150,
        0.5,
        7,
        *[None] * 7,
    ]


def test_trim_strips_tabs_and_unicode_whitespace(spark):
    rows = ["\t a  b 　", "   ", None]
    assert evaluate(spark, "t string", rows, text.trim_white_space(F.col("t"))) == [
        "a  b",
        "",
        None,
    ]


def test_name_based_uuids_are_deterministic_and_respect_key_boundaries(spark):
    rows = [("ab", "c"), ("a", "bc"), ("ab", "c")]
    first_id, other_id, repeated_id = evaluate(
        spark, "a string, b string", rows, text.name_based_uuid("table", "a", "b")
    )
    assert first_id == repeated_id != other_id
    assert uuid.UUID(first_id).version == 3


def test_json_field_returns_null_for_malformed_json(spark):
    # Synthetic test data: truncated and malformed documents.
    malformed = [
        '{"kind": "a", "more',
        '{"kind": "a"} trailing',
        '{"kind": "a"}}',
        "{'kind': 'a'}",
        "",
        None,
    ]
    malformed += [
        '{"kind":"a"},"x":1',
        '{"kind":"a"},1',
        '{"kind":"a"},1] ',
        '{"kind":"a","n":NaN}',
    ]
    rows = [
        '{"in": {"kind": "b", "kind": "c"}, "kind": "a"}',
        '{"kind": 7}',
        '{"kind": null}',
        '{"Kind": "a"}',
    ]
    rows += ["[1]", *malformed]
    fields = evaluate(
        spark, "body string", rows, json_text.json_field(F.col("body"), "kind")
    )
    assert fields == ["a", "7", *[None] * (3 + len(malformed))]


def test_set_json_fields_preserves_other_fields(spark):
    original = {"share": 1, "app": {"share": 2, "tags": ["é", None]}, "none": None}
    updated = json_text.set_json_fields(
        F.col("body"), {"share": F.lit(1 / 3), "hour": F.lit(None).cast("int")}
    )
    results = evaluate(
        spark, "body string", [json.dumps(original), "[1]", "{"], updated
    )
    fields = {"share": 1 / 3, "hour": None}
    assert list(map(json.loads, results)) == [original | fields, fields, fields]


def test_set_json_fields_preserves_unrelated_duplicate_keys_and_escapes_verbatim(spark):
    preserved = r'"keep":1.10,"n":{"k":1,"k":[2,3]},"text":"a,\"}\\"'
    rows = [f'{{"share":1,{preserved},"sh\\u0061re":2}}', "{ }", None]
    updated = evaluate(
        spark,
        "body string",
        rows,
        json_text.set_json_fields(F.col("body"), {"share": F.lit(0.5)}),
    )
    assert updated == [f'{{{preserved},"share":0.5}}', '{"share":0.5}', '{"share":0.5}']
