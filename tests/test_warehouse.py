import math
from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import make_dataframe, instant, records
from tracklore.plans import warehouse
from tracklore.plans.bronze import BRONZE
from tracklore.plans.silver import SILVER_TRACES, SILVER_TRIPS
from tracklore.quality.checks import ConstraintError
from tracklore.sources.scratch import materialize

START = datetime(2024, 3, 10, 2, 30)


def trips(spark, *files, distance_m=1.0):
    defaults = {
        "user_id": "1",
        "started_at": START,
        "ended_at": START,
        "point_count": 1,
        "duration_s": 0.0,
    }
    return make_dataframe(
        spark,
        SILVER_TRIPS,
        [{"source_file": file, "distance_m": distance_m, **defaults} for file in files],
    )


def points(spark, *rows):
    defaults = {
        "source_file": "a",
        "user_id": "1",
        "recorded_at": START,
        "latitude": 1.0,
        "longitude": 2.0,
    }
    return make_dataframe(
        spark,
        SILVER_TRACES,
        [{**defaults, "point_index": index, **row} for index, row in enumerate(rows)],
    )


def test_every_raw_line_is_loaded_or_rejected(spark, store):
    defaults = {
        "source_file": "a",
        "longitude": 1.0,
        "date_str": "2024-01-01",
        "time_str": "08:00:00",
    }
    lines = [
        {**defaults, "line_no": line_no, "latitude": lat}
        for line_no, lat in enumerate([math.nan, 400.0, 1.0])
    ]
    with store.change() as change:
        (loaded,) = records(
            warehouse.load_raw_points(
                change, make_dataframe(spark, BRONZE, lines), instant("2025-02-01")
            )
        )
    assert (loaded["line_no"], loaded["ingested_at"]) == (1, instant("2025-02-01"))
    assert [
        row["line_no"]
        for row in records(store.read(warehouse.REJECTED_RAW_POINTS), "line_no")
    ] == [0, 2]


def test_trip_ids_are_stable_when_new_trips_are_added(spark, store):
    for files in (["b", "c"], ["a", "b", "c"]):
        with store.change() as change:
            loaded_df = warehouse.load_trips(
                change, trips(spark, *files, distance_m=99_999_999.995)
            )
    assert [
        (row["id"], row["distance_m"], row["overflowed"])
        for row in records(loaded_df, "source_file")
    ] == [(trip_id, None, ["distance_m"]) for trip_id in (3, 1, 2)]


def test_trip_delete_cascades_to_points_and_id_is_not_reused(spark, store):
    with store.change() as change:
        loaded_df = materialize(warehouse.load_trips(change, trips(spark, "a", "last")))
        warehouse.load_points(change, points(spark, {}, {}, {"source_file": "last"}))
    for _ in range(2):
        warehouse.delete_trips(store, loaded_df.filter("source_file = 'last'"))
    remaining = records(store.read(warehouse.WAREHOUSE_POINTS))
    assert (
        [row["trip_id"] for row in remaining] == [1, 1]
        and remaining[0]["id"] != remaining[1]["id"]
        and store.version() == 2
    )
    with store.change() as change:
        assert [
            row["id"]
            for row in records(
                warehouse.load_trips(change, trips(spark, "a", "new")), "id"
            )
        ] == [1, 3]


def test_values_are_rounded_half_up_or_reported_as_overflow(spark, store):
    points_df = points(
        spark,
        {"altitude_m": -2.675, "speed_mps": 999.9994, "heading_deg": 359.996},
        {"altitude_m": -math.inf, "speed_mps": 999.9995, "heading_deg": 0.005},
        {},
    )
    with store.change() as change:
        warehouse.load_trips(change, trips(spark, "a"))
        loaded_df = warehouse.load_points(change, points_df)
    stored = records(loaded_df, "point_index")
    assert [
        (row["altitude_m"], row["speed_mps"], row["heading_deg"]) for row in stored
    ] == [
        (Decimal("-2.68"), Decimal("999.999"), Decimal("0.00")),
        (None, None, Decimal("0.01")),
        (None, None, None),
    ]
    assert warehouse.count_overflows(loaded_df) == {"altitude_m": 1, "speed_mps": 1}
    assert (stored[0]["recorded_at"], stored[0]["location"]) == (
        instant("2024-03-10 02:30"),
        {"lon": 2, "lat": 1},
    )


def test_load_with_constraint_violation_commits_nothing(spark, store):
    with pytest.raises(
        ConstraintError, match="source_file is not unique"
    ), store.change() as change:
        warehouse.load_trips(change, trips(spark, "a", "a"))
    with pytest.raises(ConstraintError, match="trip_id"), store.change() as change:
        warehouse.load_points(change, points(spark, {"source_file": "never loaded"}))
    assert store.version() == 0
