"""Tests for loading app tables with synthetic data quality issues."""

import math

from tests.support import make_dataframe, instant, records
from tracklore.quality.loading import QUARANTINE_TABLES, load_app_tables
from tracklore.schemas import (
    APP_USERS,
    FREQUENTED_ROUTES,
    GPS_TRACES,
    KNOWN_PLACES,
    ROUTE_STEPS,
    SEGMENT_PREFERENCES,
    STEP_FEEDBACK,
    TRIPS,
)

EARLY = instant("2024-01-01")
LATE = instant("2024-02-01")
HERE = (1.0, 1.0)

VALID_ROW = {
    "created_at": EARLY,
    "updated_at": EARLY,
    "user_id": "u",
    "trip_id": "trip",
    "step_id": "step",
    "segment_id": "road",
    "location": HERE,
    "status": "completed",
    "signal": "neutral",
    "sentiment": "liked",
    **dict.fromkeys(["origin_place_id", "dest_place_id"], "home"),
    **dict.fromkeys(["behavior_profile", "attributes", "context"], "{}"),
}
# Each case is (row ID, expected outcome, overrides applied to VALID_ROW).
CASES = {
    APP_USERS: [
        ("u", "loaded", {"auth_uid": "same", "created_at": LATE}),
        ("v", "duplicate", {"auth_uid": "same"}),
        ("unlinked", "loaded", {}),
        ("also unlinked", "loaded", {}),
    ],
    KNOWN_PLACES: [
        ("home", "loaded", {}),
        ("nowhere", "bad_location", {"location": (math.nan, 0.0), "user_id": "v"}),
        ("of a duplicate", "no_parent", {"user_id": "v"}),
    ],
    FREQUENTED_ROUTES: [
        ("loop", "mended", {"geometry": [HERE]}),
        ("lost", "no_parent", {"dest_place_id": "nowhere"}),
    ],
    SEGMENT_PREFERENCES: [
        ("a", "duplicate", {}),
        ("b", "loaded", {}),
        ("c", "bad_json", {"context": "{} x", "updated_at": LATE}),
        ("d", "bad_enum", {"signal": "Neutral", "context": "{"}),
    ],
    TRIPS: [
        (
            "trip",
            "mended",
            {"source_route_id": "lost", "origin": (0.0, 91.0), "destination": HERE},
        ),
        ("odd", "bad_enum", {"status": "done"}),
    ],
    ROUTE_STEPS: [
        ("step", "loaded", {}),
        ("of an odd trip", "no_parent", {"trip_id": "odd", "geometry": []}),
    ],
    STEP_FEEDBACK: [
        ("1", "loaded", {"created_at": LATE}),
        *[("2", "duplicate", {})] * 2,
    ],
    GPS_TRACES: [
        *[(1, "loaded", {})] * 2,
        (2, "bad_location", {"location": (None, 0.0)}),
    ],
}


def test_invalid_rows_are_quarantined_or_repaired_and_output_reloads_cleanly(
    spark, store
):
    def make_source_df(table):
        return make_dataframe(
            spark,
            table,
            (
                VALID_ROW | overrides | {"id": row_id}
                for row_id, _, overrides in CASES[table]
            ),
        )

    expected = {
        (table.name, str(row_id), outcome)
        for table, rows in CASES.items()
        for row_id, outcome, _ in rows
    }
    assert sorted(load_app_tables(store, make_source_df).collect()) == sorted(expected)
    (trip,) = (
        store.read(TRIPS)
        .select("source_route_id", "origin", "destination", "dest_place_id")
        .collect()
    )
    assert trip == (None, None, HERE, "home")
    (step,) = records(store.read(QUARANTINE_TABLES[ROUTE_STEPS]))
    assert (step["geometry"], step["outcome"]) == ([], "no_parent")

    expected_on_reload = [
        (table, row_id, "loaded")
        for table, row_id, outcome in expected
        if outcome in ("loaded", "mended")
    ]
    assert sorted(load_app_tables(store, store.read).collect()) == sorted(
        expected_on_reload
    )
