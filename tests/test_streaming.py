"""Tests for late data, redelivery and restarts. Each delivery restarts its stream from the checkpoint."""

import os
import time
from datetime import timedelta
from decimal import Decimal
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests.raw_tree import short_walk, write_diary, write_track
from tests.support import (
    assert_same_rows,
    data_files,
    degrees_north,
    make_dataframe,
    instant,
    records,
    corrupt_files,
    spy_on,
)
from tracklore.navigation.feedback import COUNTED_VOTES, QUARANTINED_FEEDBACK
from tracklore.plans import bronze
from tracklore.schemas import (
    FREQUENTED_ROUTES,
    GPS_TRACES,
    KNOWN_PLACES,
    ROUTE_STEPS,
    SEGMENT_PREFERENCES,
    STEP_FEEDBACK,
    TRIPS,
)
from tracklore.sources.folders import Folder
from tracklore.sources.store import TableStore
from tracklore.sources.tree import list_folders
from tracklore.streaming import breadcrumbs, erasure, learning, progress, sessions
from tracklore.streaming.bronze import ingest_tracks
from tracklore.streaming.sink import read_stream, run_available_now, deduplicate_batch


def at(seconds: float):
    return instant("2024-06-01 12:00") + timedelta(seconds=seconds)


def make_breadcrumb(breadcrumb_id, seconds, north_m=0.0, trip="t", speed=1):
    row = {
        "id": breadcrumb_id,
        "trip_id": trip,
        "recorded_at": at(seconds),
        "speed_mps": Decimal(speed),
    }
    return {**row, "location": (0.0, degrees_north(north_m))}


def trip(name="t", **columns):
    return {"id": name, "user_id": "u", "status": "completed", **columns}


def make_feedback(name, seconds, sentiment, user="u"):
    return {
        "id": name,
        "step_id": "s",
        "user_id": user,
        "created_at": at(seconds),
        "sentiment": sentiment,
    }


@pytest.fixture
def seed(spark, store):
    return lambda table, *rows: store.save(
        table.name, make_dataframe(spark, table, rows)
    )


@pytest.fixture
def deliver(spark, store, tmp_path):
    def run(job, rows_by_table):
        landing_dirs = {
            table: tmp_path / "landing" / table.name for table in rows_by_table
        }
        for table, rows in rows_by_table.items():
            landing_dirs[table].mkdir(parents=True, exist_ok=True)
            if rows:
                make_dataframe(spark, table, rows).repartition(1).write.mode(
                    "append"
                ).parquet(str(landing_dirs[table]))
        run_available_now(
            job(
                *(
                    read_stream(spark, str(path), table)
                    for table, path in landing_dirs.items()
                ),
                store,
            )
        )

    return run


def test_redelivered_breadcrumbs_are_deduplicated(store, deliver):
    first_batch = [
        make_breadcrumb(1, 0),
        make_breadcrumb(1, 0),
        make_breadcrumb(2, 0),
        {**make_breadcrumb(3, 5), "location": (None, 0.0)},
    ]
    deliver(breadcrumbs.land, {GPS_TRACES: first_batch})
    deliver(
        breadcrumbs.land, {GPS_TRACES: [*first_batch, make_breadcrumb(4, -86_400 * 30)]}
    )
    assert [row["id"] for row in records(store.read(breadcrumbs.LANDED), "id")] == [
        1,
        2,
        4,
    ]
    assert [row["id"] for row in records(store.read(breadcrumbs.QUARANTINED))] == [3]


def test_progress_orders_late_breadcrumbs_across_hour_boundary(store, deliver):
    deliver(
        progress.track_progress,
        {
            GPS_TRACES: [
                make_breadcrumb(5, -20, 0),
                make_breadcrumb(6, 20, 100),
                make_breadcrumb(7, 21, 5_000),
            ]
        },
    )
    assert records(store.read(progress.TRIP_PROGRESS))[0][
        "distance_m"
    ] == pytest.approx(100)
    deliver(
        progress.track_progress,
        {
            GPS_TRACES: [
                make_breadcrumb(8, -1, 300),
                make_breadcrumb(1, 21, 110),
                make_breadcrumb(9, 20, 999),
            ]
        },
    )
    (row,) = records(store.read(progress.TRIP_PROGRESS))
    assert (row["point_count"], row["distance_m"], row["last_lat"]) == (
        4,
        pytest.approx(510),
        degrees_north(110),
    )


def test_progress_keeps_one_row_when_trip_start_moves_days_earlier(
    store, deliver, monkeypatch
):
    monkeypatch.setattr("tracklore.sources.partitions.partitions_for", lambda _: 16)
    deliver(
        progress.track_progress,
        {
            GPS_TRACES: [
                make_breadcrumb(1, 0),
                make_breadcrumb(2, 86_400 * 9, trip="later"),
            ]
        },
    )
    files_before = data_files(store, progress.TRIP_PROGRESS)
    deliver(
        progress.track_progress,
        {GPS_TRACES: [make_breadcrumb(3, -86_400 * 9, north_m=70)]},
    )
    later, updated = records(store.read(progress.TRIP_PROGRESS), "trip_id")
    assert (updated["first_at"], updated["distance_m"], later["point_count"]) == (
        at(-86_400 * 9),
        pytest.approx(70),
        1,
    )
    assert len(files_before & data_files(store, progress.TRIP_PROGRESS)) == 1


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_arrivals_recover_from_failure_and_update_for_late_rows(
    store, seed, deliver, monkeypatch, published
):
    seed(
        KNOWN_PLACES,
        {"id": "home", "user_id": "u", "location": (0.0, 0.0), "radius_m": Decimal(50)},
    )
    seed(TRIPS, trip(dest_place_id="home"))
    original_publish = Folder.publish_text

    def interrupt_publish(*args):
        if published:
            original_publish(*args)
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(Folder, "publish_text", interrupt_publish)
        deliver(
            breadcrumbs.detect_arrivals,
            {GPS_TRACES: [make_breadcrumb(1, 60, 10), make_breadcrumb(2, 70, 51)]},
        )
    deliver(
        breadcrumbs.detect_arrivals,
        {
            GPS_TRACES: [
                make_breadcrumb(3, -9_000_000, 40),
                make_breadcrumb(4, 0, trip="unknown"),
            ]
        },
    )
    (row,) = records(store.read(breadcrumbs.ARRIVALS))
    assert (row["arrived_at"], row["last_inside_at"], row["closest_m"]) == (
        at(-9_000_000),
        at(60),
        pytest.approx(10),
    )


def test_late_speeds_update_both_overlapping_windows(store, deliver):
    deliver(
        breadcrumbs.track_area_speeds,
        {
            GPS_TRACES: [
                make_breadcrumb(1, 900, speed=9),
                make_breadcrumb(2, 900, speed=-1),
            ]
        },
    )
    deliver(
        breadcrumbs.track_area_speeds,
        {
            GPS_TRACES: [
                make_breadcrumb(1, 900, speed=9),
                make_breadcrumb(3, 899.9, speed=0),
            ]
        },
    )
    windows = records(store.read(breadcrumbs.AREA_SPEEDS), "window_start")
    assert [
        (row["window_start"], row["mean_speed_mps"], row["stopped_points"])
        for row in windows
    ] == [
        (at(-900), 0, 1),
        (at(0), 4.5, 1),
        (at(900), 9, 0),
    ]


def test_late_breadcrumb_merges_sessions_at_exact_gap_threshold(store, seed, deliver):
    seed(TRIPS, trip("t"), trip("later"))
    first_batch = [
        make_breadcrumb(1, 0),
        make_breadcrumb(2, 14_400, trip="later"),
        make_breadcrumb(3, 21_600.001, trip="later"),
    ]
    deliver(sessions.track_sessions, {GPS_TRACES: first_batch})
    assert store.read(sessions.SESSIONS).count() == 3
    deliver(
        sessions.track_sessions, {GPS_TRACES: [make_breadcrumb(4, 7_200), *first_batch]}
    )
    actual = records(store.read(sessions.SESSIONS), "started_at")
    assert [(row["point_count"], row["trip_count"]) for row in actual] == [
        (3, 2),
        (1, 1),
    ]


def test_batch_extends_multi_day_session_without_reading_earlier_session_files(
    store, seed, deliver
):
    seed(TRIPS, trip("t"), trip("shifts", user_id="fleet"))
    day_s, last_day = 86_400, 400
    daily_points = [make_breadcrumb(day, day * day_s) for day in range(last_day - 150)]
    fleet_points = [
        make_breadcrumb(1_000 + step, step * 7_200, trip="shifts")
        for step in range(12 * last_day + 1)
    ]
    with patch("tracklore.sources.partitions._ONE_PARTITION_BYTES", 64):
        deliver(sessions.track_sessions, {GPS_TRACES: daily_points + fleet_points})
    *earlier_files, _ = sorted(data_files(store, sessions.SESSIONS))
    original_contents = {path: path.read_bytes() for path in earlier_files}
    corrupt_files(earlier_files)

    deliver(
        sessions.track_sessions,
        {GPS_TRACES: [make_breadcrumb(9_000, last_day * day_s + 7_200, trip="shifts")]},
    )
    deliver(sessions.track_sessions, {GPS_TRACES: [fleet_points[-1]]})
    for path, content in original_contents.items():
        path.write_bytes(content)
    fleet_session, *other_sessions = records(store.read(sessions.SESSIONS), "user_id")
    assert (fleet_session["started_at"], fleet_session["point_count"]) == (
        at(0),
        len(fleet_points) + 1,
    )
    assert len(other_sessions) == len(daily_points) and len(earlier_files) > 3


def test_route_upsert_keeps_correct_mean_and_stable_id(store, seed, deliver):
    merge_routes = partial(learning.learn_from_trips, updates=["routes"])
    seed(KNOWN_PLACES, {"id": "p", "user_id": "u", "radius_m": Decimal(50)})
    seed(ROUTE_STEPS)
    round_trip = {"origin_place_id": "p", "dest_place_id": "p", "started_at": at(0)}
    deliver(
        merge_routes,
        {
            TRIPS: [
                trip("1", ended_at=at(100), **round_trip),
                trip("2", **round_trip),
                trip("3", **round_trip),
            ]
        },
    )
    (initial_route,) = records(store.read(FREQUENTED_ROUTES))
    deliver(
        merge_routes,
        {
            TRIPS: [
                trip("4", ended_at=at(200), **round_trip),
                trip("1", ended_at=at(100), **round_trip),
            ]
        },
    )
    (route,) = records(store.read(FREQUENTED_ROUTES))
    assert (route["id"], route["trip_count"], route["duration_seconds"]) == (
        initial_route["id"],
        4,
        150,
    )


def test_streamed_vote_supersedes_only_older_votes(store, seed, deliver):
    seed(ROUTE_STEPS, {"id": "s", "trip_id": "t", "segment_id": "road"})
    for row in (
        make_feedback("a", 10, "liked"),
        make_feedback("b", 10, "disliked"),
        make_feedback("c", 9, "liked"),
    ):
        deliver(
            partial(learning.learn_from_feedback, refine_profiles=False),
            {STEP_FEEDBACK: [row]},
        )
    (row,) = records(store.read(SEGMENT_PREFERENCES))
    assert (row["times_liked"], row["times_disliked"], row["signal"]) == (
        0,
        1,
        "negative",
    )


def test_reviews_match_regardless_of_arrival_order(store, seed, deliver):
    seed(ROUTE_STEPS, {"id": "s", "trip_id": "t"})
    early_batch = [
        make_feedback("a", 0, "disliked"),
        make_feedback("too early", -1, "liked"),
        make_feedback("not theirs", 5, "liked", user="other"),
    ]
    late_batch = [
        *early_batch,
        make_feedback("b", 86_400, "odd"),
        make_feedback("too late", 86_400.001, "liked"),
    ]
    completed_trips = [trip(ended_at=at(0)), trip("unreviewed", ended_at=at(0))]
    deliver(learning.match_reviews, {TRIPS: [], STEP_FEEDBACK: early_batch})
    deliver(learning.match_reviews, {TRIPS: completed_trips, STEP_FEEDBACK: []})
    deliver(learning.match_reviews, {TRIPS: [], STEP_FEEDBACK: late_batch})
    actual = records(store.read(learning.TRIP_REVIEWS), "trip_id")
    assert [list(row.values())[2:] for row in actual] == [
        [2, 1, at(0), at(0)],
        [0, 0, None, at(0)],
    ]


def test_bronze_stream_resumes_from_batch_run_and_matches_full_load(
    spark, store, tmp_path
):
    root = tmp_path / "raw logs"
    # Synthetic data with one malformed diary line and one truncated track line.
    write_diary(root, "007", ("09:00:00", "09:00:10", "walk"), ("??", "??", "bus"))
    write_track(root, "007", "a.plt", short_walk(8))
    bronze.run_bronze(store, str(root))
    write_track(root, "007", "b 100%.plt", [*short_walk(9), "10.0,2"])
    write_track(root, "008", "a.plt", short_walk(9))
    write_track(root, "008", "_b.plt", short_walk(10))
    run_available_now(ingest_tracks(store, str(root)))
    assert store.read(bronze.BRONZE).count() == 12
    version = store.version()
    run_available_now(ingest_tracks(store, str(root)))
    assert store.version() == version

    full_load_store = TableStore(spark, str(tmp_path / "full"))
    bronze.run_bronze(full_load_store, str(root))
    for table in (bronze.BRONZE, bronze.REJECTED_LINES):
        assert_same_rows(store.read(table), full_load_store.read(table))


def test_lists_only_changed_folders_and_ingests_files_with_old_mtime(
    store, tmp_path, monkeypatch
):
    def write_backdated_track(user, name, hours_ago):
        write_track(root, user, name, short_walk())
        os.utime(root / user / "Trajectory" / name, (1, 1))
        os.utime(root / user / "Trajectory", (time.time() - 3_600 * hours_ago,) * 2)

    def run_and_get_listed_users():
        listed_users.clear()
        run_available_now(ingest_tracks(store, str(root)))
        return sorted(listed_users)

    def list_folders_spy(users, raw_root):
        listed_users.extend(row.user_id for row in users.collect())
        return list_folders(users, raw_root)

    root, listed_users = tmp_path / "raw", []
    monkeypatch.setattr("tracklore.streaming.bronze.list_folders", list_folders_spy)
    for user in ("busy", "idle"):
        write_backdated_track(user, "a.plt", hours_ago=2)
    assert run_and_get_listed_users() == ["busy", "idle"]
    write_backdated_track("busy", ".late.plt", hours_ago=1)
    write_backdated_track("moved in", "a.plt", hours_ago=9_000)
    assert run_and_get_listed_users() == ["busy", "moved in"]
    assert run_and_get_listed_users() == [] and store.read(bronze.BRONZE).count() == 12


def test_running_stream_ingests_files_spark_treats_as_hidden(store, tmp_path):
    def wait_for_runs(count):
        deadline = time.monotonic() + 180
        while (store.mark(bronze.FINISHED_RUNS) or 0) < count:
            assert query.isActive and time.monotonic() < deadline
            time.sleep(0.2)

    write_track(tmp_path / "raw", "007", "a.plt", short_walk(8))
    write_track(tmp_path / "upload", "007", "_b.plt", short_walk(9))
    query = (
        ingest_tracks(store, str(tmp_path / "raw"))
        .trigger(processingTime="1 second")
        .start()
    )
    try:
        wait_for_runs(1)
        (tmp_path / "upload/007/Trajectory/_b.plt").rename(
            tmp_path / "raw/007/Trajectory/_b.plt"
        )
        wait_for_runs(2)
    finally:
        query.stop()
    assert (
        store.read(bronze.BRONZE).filter("endswith(source_file, '/_b.plt')").count()
        == 3
    )


def test_quarantined_vote_is_counted_and_released_once_step_exists(
    store, seed, deliver
):
    for steps, quarantined_count in (
        ([], 1),
        ([{"id": "s", "trip_id": "t", "segment_id": "road"}], 0),
    ):
        seed(ROUTE_STEPS, *steps)
        deliver(
            partial(learning.learn_from_feedback, refine_profiles=False),
            {STEP_FEEDBACK: [make_feedback("a", 0, "liked")]},
        )
        assert store.read(QUARANTINED_FEEDBACK).count() == quarantined_count
    assert store.read(SEGMENT_PREFERENCES).first().times_liked == 1


def test_late_rows_for_erased_account_are_dropped(spark, store, seed, deliver):
    def deliver_all(first_id):
        points = [
            make_breadcrumb(first_id + n, first_id, trip=name)
            for n, name in enumerate(["t", "theirs", "unknown"])
        ]
        deliver(breadcrumbs.land, {GPS_TRACES: points})
        votes = [
            make_feedback(f"{first_id} {user}", first_id, "liked", user)
            for user in ("u", "other")
        ]
        deliver(
            partial(learning.learn_from_feedback, refine_profiles=False),
            {STEP_FEEDBACK: votes},
        )

    seed(TRIPS, trip(), trip("theirs", user_id="other"))
    seed(ROUTE_STEPS, {"id": "s", "trip_id": "t", "segment_id": "road"})
    deliver_all(10)
    erasure.erase_from_streams(store, spark.createDataFrame([("u",)], ["id"]))
    seed(TRIPS, trip("theirs", user_id="other"))
    deliver_all(20)
    assert [row["id"] for row in records(store.read(breadcrumbs.LANDED), "id")] == [
        11,
        12,
        21,
        22,
    ]
    for table in (COUNTED_VOTES, SEGMENT_PREFERENCES):
        assert [row["user_id"] for row in records(store.read(table))] == ["other"]


def test_deduplication_shuffles_only_duplicate_rows(spark, store):
    def make_batch(*ids):
        return make_dataframe(
            spark,
            GPS_TRACES,
            [{"id": row_id, "recorded_at": instant("2024-05-01")} for row_id in ids],
        )

    batch_df = make_batch(1, 2, 2, 3, 3, 4, 5, 7, None, None)
    with store.change() as change:
        change.append(breadcrumbs.LANDED, make_batch(1, 2, 6))
        with spy_on(type(batch_df), "dropDuplicates") as drop_duplicates_spy:
            deduplicated_df = deduplicate_batch(change, batch_df, breadcrumbs.LANDED)
        assert [row["id"] for row in records(deduplicated_df, "id")] == [
            3,
            4,
            5,
            7,
            None,
        ]
        assert [
            row["id"] for row in records(drop_duplicates_spy.call_args.args[0], "id")
        ] == [3, 3, None, None]
