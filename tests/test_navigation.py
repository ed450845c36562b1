import json
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.brute_force import pagerank_scores
from tests.support import (
    assert_same_rows,
    data_files,
    degrees_north,
    make_dataframe,
    instant,
    records,
    run_sql,
    run_named_sql,
)
from tracklore.navigation import (
    feedback,
    places,
    post_trip,
    preferences,
    profiles,
    queries,
    stretches,
)
from tracklore.navigation.accounts import JOB_STATE_TABLES, erase_accounts
from tracklore.navigation.lookups import TRIP_BREADCRUMBS, sync_breadcrumbs
from tracklore.navigation.post_trip import run_post_trip
from tracklore.navigation.routes import ROUTE_TOTALS
from tracklore.navigation.trips import build_planned_routes
from tracklore.operators.changes import fill_defaults
from tracklore.quality.checks import find_orphan_rows
from tracklore.quality.rules import APP_TABLES, FOREIGN_KEYS
from tracklore.schemas import (
    FREQUENTED_ROUTES,
    GPS_TRACES,
    KNOWN_PLACES,
    PLACE_PAIR,
    ROUTE_STEPS,
    SEGMENT_PREFERENCES,
    STEP_FEEDBACK,
    TRIPS,
)
from tracklore.sources.partitions import PartitionedFolder
from tracklore.sources.scratch import materialize
from tracklore.sources.store import TableStore

NOW = instant("2025-02-01")


def index_by_place_pair(routes) -> dict[tuple, dict]:
    return {tuple(row[name] for name in PLACE_PAIR): row for row in records(routes)}


def assert_same_tables(actual_store: TableStore, expected_store: TableStore) -> None:
    for table in (KNOWN_PLACES, FREQUENTED_ROUTES, SEGMENT_PREFERENCES):
        assert_same_rows(
            *(
                store.read(table).drop("behavior_profile")
                for store in (actual_store, expected_store)
            )
        )
    for route, expected_route in zip(
        *(
            records(store.read(FREQUENTED_ROUTES), "id")
            for store in (actual_store, expected_store)
        )
    ):
        profile = json.loads(route["behavior_profile"])
        expected_profile = json.loads(expected_route["behavior_profile"])
        assert profile.pop("app", None) == expected_profile.pop("app", None)
        assert profile == pytest.approx(expected_profile)


@pytest.fixture
def app(spark, tmp_path, small_sample) -> TableStore:
    return TableStore(spark, str(tmp_path / "app"), seed_dir=small_sample)


@pytest.fixture(scope="module")
def after_all_trips(spark, tmp_path_factory, small_sample) -> TableStore:
    store = TableStore(
        spark, str(tmp_path_factory.mktemp("app")), seed_dir=small_sample
    )
    run_post_trip(store, store.read(TRIPS), NOW)
    return store


def test_trips_link_to_selected_or_nearest_place_of_same_user(spark):
    place_specs = [
        ("b twin", "me", (180.0, 0.0), 50),
        ("a twin", "me", (180.0, 0.0), 50),
        ("wide", "me", (180.0, degrees_north(1_000)), 1_500),
        ("nowhere", "me", (math.nan, 0.0), 50),
        ("theirs", "other", (-179.9999, 0.0), 50),
    ]
    known_places = [
        {
            "id": place_id,
            "user_id": user,
            "location": location,
            "radius_m": Decimal(radius),
        }
        for place_id, user, location, radius in place_specs
    ]
    destinations = {
        "1 tie across the antimeridian": {
            "destination": (-179.9999, 0.0),
            "dest_place_id": "theirs",
        },
        "2 outside the nearest radius": {
            "destination": (180.0, degrees_north(60)),
            "dest_place_id": "missing",
        },
        "3 picked": {"destination": (180.0, 0.0), "dest_place_id": "nowhere"},
        "4 invalid": {"destination": (540.0, 0.0)},
        "5 missing": {},
    }
    trips = make_dataframe(
        spark,
        TRIPS,
        [
            {"id": trip_id, "user_id": "me", **fields}
            for trip_id, fields in destinations.items()
        ],
    )
    linked = records(
        places.link_places(trips, make_dataframe(spark, KNOWN_PLACES, known_places)),
        "id",
    )
    assert [row["dest_place_id"] for row in linked] == [
        "a twin",
        "wide",
        "nowhere",
        None,
        None,
    ]
    assert [row["dest_distance_m"] for row in linked] == pytest.approx(
        [11.119, 940, None, None, None], abs=0.001
    )


def test_route_upsert_preserves_identity_and_merges_profile(
    after_all_trips, app, small_sample
):
    before, after = (
        index_by_place_pair(store.read(FREQUENTED_ROUTES))
        for store in (app, after_all_trips)
    )
    assert len({route["id"] for route in after.values()}) == len(after) > len(before)
    for pair, expected_profile in index_by_place_pair(
        run_named_sql("behavior_profiles", small_sample)
    ).items():
        stored = before.get(
            pair, {"id": after[pair]["id"], "created_at": NOW, "behavior_profile": "{}"}
        )
        assert (after[pair]["id"], after[pair]["created_at"]) == (
            stored["id"],
            stored["created_at"],
        )
        fields = {
            name: pytest.approx(expected_profile[name])
            for name in profiles.PROFILE_FIELDS
        }
        assert (
            json.loads(after[pair]["behavior_profile"])
            == json.loads(stored["behavior_profile"]) | fields
        )


def test_interrupted_overlapping_and_replayed_batches_count_each_trip_exactly_once(
    app, after_all_trips, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    def interrupt_routes_write(folder, *args, **kwargs):
        (
            interrupt
            if folder.path.endswith(FREQUENTED_ROUTES.name)
            else original_overwrite
        )(folder, *args, **kwargs)

    trips = app.read(TRIPS)
    original_overwrite = PartitionedFolder.overwrite
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setitem(post_trip.UPDATES, "routes", interrupt)
        run_post_trip(app, trips, NOW)
    run_post_trip(app, trips.where("id < '8'"), NOW)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(PartitionedFolder, "overwrite", interrupt_routes_write)
        run_post_trip(app, trips.where("id < 'c'"), NOW)
    run_post_trip(app, trips.union(trips), NOW)
    assert_same_tables(app, after_all_trips)

    version = app.version()
    assert run_post_trip(app, trips, instant("2026-01-01")) == {}
    assert app.version() == version


def test_single_new_trip_overwrites_one_file_per_table(spark, tmp_path, sample):
    store = TableStore(spark, str(tmp_path / "app"), seed_dir=sample)
    linked = places.filter_fully_linked_trips(
        places.link_places(store.read(TRIPS), store.read(KNOWN_PLACES))
    )
    trips_with_steps = linked.join(
        store.read(ROUTE_STEPS).selectExpr("trip_id AS id"), "id", "left_semi"
    )
    is_last = (
        F.col("id")
        == trips_with_steps.where("status = 'completed'").agg(F.max("id")).first()[0]
    )
    run_post_trip(store, store.read(TRIPS).where(~is_last), NOW)
    tables = (
        KNOWN_PLACES,
        FREQUENTED_ROUTES,
        ROUTE_TOTALS,
        profiles.HABIT_COUNTS,
        SEGMENT_PREFERENCES,
    )
    files_before = {table: data_files(store, table) for table in tables}
    written = run_post_trip(store, store.read(TRIPS).where(is_last), NOW)

    assert [
        len(files - data_files(store, table)) for table, files in files_before.items()
    ] == [1] * len(tables)
    assert (
        len(files_before[SEGMENT_PREFERENCES])
        > 1
        < len(files_before[FREQUENTED_ROUTES])
        == len(files_before[ROUTE_TOTALS])
    )
    expected = run_named_sql("post_trip_update", sample).drop_columns("touched_rows")
    assert_same_rows(
        queries.compute_user_totals(store, written).drop("touched_rows"), expected
    )


def test_traversal_upsert_for_thirty_users_leaves_most_files_unchanged(spark, store):
    segment_preferences = spark.range(800_000).selectExpr(
        "md5(string(id)) AS id",
        "string(id div 100) AS user_id",
        "string(id % 100) AS segment_id",
    )
    users = [str(number) for number in range(0, 3_000, 100)]
    steps = [
        {"id": user + segment_id, "trip_id": user, "segment_id": segment_id}
        for user in users
        for segment_id in ("7", "new")
    ]
    with store.change() as change:
        change.replace(
            SEGMENT_PREFERENCES,
            fill_defaults(segment_preferences, SEGMENT_PREFERENCES, NOW),
        )
        change.replace(ROUTE_STEPS, make_dataframe(spark, ROUTE_STEPS, steps))
    files_before = data_files(store, SEGMENT_PREFERENCES)
    trips = make_dataframe(
        spark,
        TRIPS,
        ({"id": user, "user_id": user, "status": "completed"} for user in users),
    )
    run_post_trip(store, trips, NOW, ["traversals"])

    assert (
        len(files_before - data_files(store, SEGMENT_PREFERENCES))
        <= len(users)
        < len(files_before) / 2
    )
    counts = store.read(SEGMENT_PREFERENCES).groupBy("times_traversed").count()
    assert sorted(counts.collect()) == [(0, 800_000 - len(users)), (1, len(steps))]


def test_entry_heading_uses_circular_mean_and_is_null_for_opposite_headings(spark):
    def make_entry(user, degrees):
        east = math.sin(math.radians(degrees))
        north = math.cos(math.radians(degrees))
        return {
            "user_id": user,
            "trips": 1,
            "entries": 1,
            "entry_east": east,
            "entry_north": north,
        }

    counts = make_dataframe(
        spark,
        profiles.HABIT_COUNTS,
        [
            make_entry("a", 340),
            make_entry("a", 40),
            make_entry("b", 90),
            make_entry("b", 270),
        ],
    )
    headings = [
        row["entry_heading_deg"]
        for row in records(profiles.build_profiles(counts), "user_id")
    ]
    assert headings == [pytest.approx(10), None]


def test_superseded_votes_are_retracted_and_stale_votes_are_ignored(
    spark, app, tmp_path, small_sample
):
    votes = app.read(STEP_FEEDBACK)
    superseded_votes = votes.where("sentiment = 'liked' AND id < '8'").withColumns(
        {
            "id": F.concat(F.lit("earlier "), "id"),
            "sentiment": F.lit("disliked"),
            "created_at": F.expr("created_at - INTERVAL 1 HOUR"),
        }
    )
    feedback.run_feedback(app, superseded_votes, NOW)
    feedback.run_feedback(app, votes, NOW)
    single_batch_store = TableStore(
        spark, str(tmp_path / "at once"), seed_dir=small_sample
    )
    feedback.run_feedback(single_batch_store, votes, NOW)
    assert_same_tables(app, single_batch_store)

    version = app.version()
    feedback.run_feedback(
        app, superseded_votes.union(votes.where("id >= '8'")), instant("2026-01-01")
    )
    assert app.version() == version
    refreshed_routes = queries.profile_feedback_refresh(spark, small_sample).select(
        "id", "behavior_profile", "updated_at"
    )
    assert_same_rows(
        app.read(FREQUENTED_ROUTES).select(refreshed_routes.columns), refreshed_routes
    )


def test_invalid_or_unmatched_feedback_is_quarantined(spark, store):
    store.save(
        ROUTE_STEPS.name,
        make_dataframe(spark, ROUTE_STEPS, [{"id": "bare", "trip_id": "t"}]),
    )
    votes = [
        ("1", "bare", "Liked"),
        ("2", "missing", "liked"),
        ("2", "missing", "liked"),
        ("3", "bare", "liked"),
    ]
    rows = [
        {
            "id": vote_id,
            "step_id": step_id,
            "user_id": "u",
            "sentiment": sentiment,
            "created_at": NOW,
        }
        for vote_id, step_id, sentiment in votes
    ]
    with store.change() as change:
        feedback.apply_feedback(
            change,
            make_dataframe(spark, STEP_FEEDBACK, rows),
            NOW,
            refine_profiles=False,
        )
    reasons = [
        row["reason"]
        for row in records(store.read(feedback.QUARANTINED_FEEDBACK), "id")
    ]
    assert reasons == ["bad_sentiment", "unknown_step", "no_segment"]
    assert store.read(SEGMENT_PREFERENCES).isEmpty()


def test_liked_share_is_set_only_in_profiles_of_routes_with_votes(spark, sample):
    actual = queries.profile_feedback_refresh(spark, sample).toArrow()
    expected = run_named_sql("route_liked_shares", sample)
    assert_same_rows(
        actual.drop_columns("behavior_profile"),
        expected.drop_columns("behavior_profile"),
    )
    for route, before in zip(records(actual, "id"), records(expected, "id")):
        if route["vote_count"]:
            expected_profile = json.loads(before["behavior_profile"]) | {
                "liked_share": route["liked_share"]
            }
            assert json.loads(route["behavior_profile"]) == expected_profile
        else:
            assert route["behavior_profile"] == before["behavior_profile"]


def test_place_is_inferred_once_per_cell_even_if_trips_end_outside_its_radius(
    spark, store
):
    corners = [
        (0.00049, 0.00049),
        (-0.00049, 0.00049),
        (0.00049, -0.00049),
        (-0.00049, -0.00049),
    ]
    rows = [
        {
            "id": str(corner),
            "user_id": "u",
            "status": "completed",
            "destination": corner,
        }
        for corner in corners
    ]
    trips = make_dataframe(spark, TRIPS, rows)
    for _ in range(2):
        with store.change() as change:
            change.append(
                KNOWN_PLACES,
                places.infer_places(change.read_or_empty(KNOWN_PLACES), trips, NOW),
            )
    (place,) = records(store.read(KNOWN_PLACES))
    assert (
        place["label"],
        place["radius_m"],
        place["visit_count"],
        place["created_at"],
    ) == ("Inferred", 50, 0, NOW)


def test_account_erasure_deletes_user_data_without_creating_orphans(app):
    run_post_trip(app, app.read(TRIPS), NOW, ["routes"])
    with app.change() as change:
        sync_breadcrumbs(change)
    most_active_user = app.read(TRIPS).agg(F.mode("user_id").alias("id"))
    orphans_before = set(find_orphan_rows(app.read, FOREIGN_KEYS).collect())
    assert (
        erase_accounts(app, most_active_user).where("table_name = 'gps_traces'").count()
        > 0
    )
    assert set(find_orphan_rows(app.read, FOREIGN_KEYS).collect()) <= orphans_before
    for table in filter(app.has, (TRIPS, *JOB_STATE_TABLES)):
        assert (
            app.read(table)
            .where(F.col("user_id") == most_active_user.first().id)
            .isEmpty()
        )
    assert_same_rows(
        app.read(TRIP_BREADCRUMBS).drop("trip_created_at"),
        app.read(GPS_TRACES).distinct(),
    )
    assert erase_accounts(app, most_active_user).isEmpty()


def test_account_erasure_overwrites_only_affected_partitions(spark, store, monkeypatch):
    monkeypatch.setattr("tracklore.sources.partitions.partitions_for", lambda _: 8)
    # Each user has one row per table, a distinct date, and the next user's place as their destination.
    key_columns = dict.fromkeys(
        ("user_id", "trip_id", "step_id", "origin_place_id"), F.col("id")
    )
    timestamp_columns = dict.fromkeys(
        ("created_at", "recorded_at"), F.timestamp_seconds(F.col("id") * 86_400)
    )
    df = spark.range(40).withColumns(
        key_columns | timestamp_columns | {"dest_place_id": F.col("id") + 1}
    )
    with store.change() as change:
        for table in APP_TABLES:
            change.replace(table, fill_defaults(df, table, NOW))
        sync_breadcrumbs(change)
    files_before = {
        table: data_files(store, table) for table in (*APP_TABLES[1:], TRIP_BREADCRUMBS)
    }
    erase_accounts(store, spark.createDataFrame([("17",)], ["id"]))

    for table, files in files_before.items():
        assert (
            len(files - data_files(store, table))
            <= 1 + (table in (FREQUENTED_ROUTES, TRIPS))
            < len(files) / 2
        )
        deleted_ids = {16, 17} if table is FREQUENTED_ROUTES else {17}
        assert sorted(int(row["id"]) for row in records(store.read(table))) == sorted(
            set(range(40)) - deleted_ids
        )
    assert [
        row["id"] for row in records(store.read(TRIPS).where("dest_place_id IS NULL"))
    ] == ["16"]


def test_planned_routes_drop_invalid_and_consecutive_duplicate_vertices_but_keep_revisits(
    spark,
):
    a, b = (1.0, 1.0), (2.0, 2.0)
    steps = [
        ("t", 0, [a, (math.nan, 0.0), a, b]),
        ("t", 1, None),
        ("t", 1, [b, None, a]),
        ("bare", 0, []),
    ]
    rows = [
        {"id": str(n), "trip_id": trip_id, "step_index": index, "geometry": line}
        for n, (trip_id, index, line) in enumerate(steps)
    ]
    routes = (
        build_planned_routes(make_dataframe(spark, ROUTE_STEPS, rows))
        .orderBy("trip_id")
        .collect()
    )
    assert [(route.index_ok, route.geometry) for route in routes] == [
        (True, []),
        (False, [a, b, a]),
    ]


def test_stretches_are_maximal_and_end_at_missing_segments(spark):
    paths = [
        "xABCDEFGHIJy",
        "ABCDEFGHIJ",
        "zzABCDEFGHIJ",
        "CDEFq",
        "CDEFq",
        "CDEFq",
        "LMNLMNLMN",
        *["OP.QR"] * 3,
    ]
    trips = [
        {"id": str(number), "user_id": "u", "status": "completed"}
        for number in range(len(paths))
    ]
    steps = [
        {
            "id": f"{number}-{index}",
            "trip_id": str(number),
            "step_index": index,
            "segment_id": segment_id.strip(".") or None,
        }
        for number, path in enumerate(paths)
        for index, segment_id in enumerate(path)
    ]
    result = stretches.find_habitual_stretches(
        make_dataframe(spark, TRIPS, trips), make_dataframe(spark, ROUTE_STEPS, steps)
    )
    assert sorted(result.collect()) == [
        ("u", ">".join("ABCDEFGHIJ"), 10, 3),
        ("u", ">".join("CDEFq"), 5, 3),
    ]


def test_long_commute_materializes_few_rows_per_step(spark, monkeypatch):
    # Each additional trip joins the commute one segment later, so segments have two predecessors.
    paths = [list(map(str, range(70)))] * 3 + [
        [f"side {segment}", str(segment), str(segment + 1)] for segment in range(69)
    ]
    trips = [
        {"id": str(number), "user_id": "u", "status": "completed"}
        for number in range(len(paths))
    ]
    steps = [
        {
            "id": f"{number}-{index}",
            "trip_id": str(number),
            "step_index": index,
            "segment_id": segment_id,
        }
        for number, path in enumerate(paths)
        for index, segment_id in enumerate(path)
    ]
    materialized = []
    monkeypatch.setattr(
        stretches,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    result = stretches.find_habitual_stretches(
        make_dataframe(spark, TRIPS, trips), make_dataframe(spark, ROUTE_STEPS, steps)
    )
    assert result.collect() == [("u", ">".join(paths[0]), 70, 3)]
    assert max(df.count() for df in materialized) <= 3 * len(steps)


def test_place_ranks_match_reference_pagerank(spark, sample):
    routes = run_sql(
        "SELECT * FROM frequented_routes WHERE trip_count > 0", sample
    ).to_pandas()
    expected = {}
    for user, user_routes in routes.groupby("user_id"):
        edges = user_routes[
            ["origin_place_id", "dest_place_id", "trip_count"]
        ].values.tolist()
        for place, score in pagerank_scores(edges, 0.85).items():
            arrivals, departures = (
                sum(edge[2] for edge in edges if edge[endpoint] == place)
                for endpoint in (1, 0)
            )
            expected[user, place] = [
                pytest.approx(score, abs=1e-9),
                arrivals,
                departures,
            ]
    assert {
        (user, place): metrics
        for user, place, *metrics in queries.place_rank(spark, sample).collect()
    } == expected


def test_single_user_vote_outweighs_habit_and_crowd_signals(spark):
    rows = [
        ("critic", "a", 999, 0, 1),
        ("fans", "a", 0, 999, 0),
        ("fan", "b", 0, 1, 0),
        ("foes", "b", 0, 0, 999),
    ]
    columns = [
        "user_id",
        "segment_id",
        "times_traversed",
        "times_liked",
        "times_disliked",
    ]
    segment_preferences = spark.createDataFrame(rows, columns)
    scores = {
        row.user_id: row.score
        for row in preferences.compute_preference_scores(segment_preferences).collect()
    }
    assert (
        -1 < scores["foes"] < scores["critic"] < 0 < scores["fan"] < scores["fans"] < 1
    )
    with pytest.raises(ValueError):
        preferences.ScoreWeights(habit=0.7, crowd=0.3)
