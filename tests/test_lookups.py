"""Lookups read only the breadcrumbs and steps that a batch needs."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    data_files,
    make_dataframe,
    instant,
    explain_plan,
    records,
    settings,
    corrupt_files,
)
from tracklore.navigation import feedback
from tracklore.navigation.lookups import (
    STEP_LINKS,
    TRIP_BREADCRUMBS,
    read_trip_breadcrumbs,
    sync_breadcrumbs,
    get_last_trip_breadcrumbs,
    store_breadcrumbs,
)
from tracklore.schemas import GPS_TRACES, ROUTE_STEPS, STEP_FEEDBACK, TRIPS
from tracklore.sources.scratch import materialize
from tracklore.sources.store import TableStore
from tracklore.sources.tables import table_path

NOON = instant("2024-06-01 12:00")


def make_breadcrumbs(spark, *rows):
    breadcrumbs = (
        {
            "id": breadcrumb_id,
            "trip_id": trip_id,
            "recorded_at": NOON + timedelta(days=days),
        }
        for breadcrumb_id, trip_id, days in rows
    )
    return make_dataframe(spark, GPS_TRACES, breadcrumbs)


def trips(spark, *rows):
    defaults = {"user_id": "u", "status": "completed", "created_at": NOON}
    return make_dataframe(
        spark,
        TRIPS,
        (
            {"id": trip_id, "ended_at": NOON + timedelta(days=days), **defaults}
            for trip_id, days in rows
        ),
    )


def ids(df):
    return [row["id"] for row in records(df, "id")]


def ingest_breadcrumbs(store, breadcrumbs):
    with store.change() as change:
        return ids(store_breadcrumbs(change, breadcrumbs))


@pytest.fixture
def app(spark, tmp_path, sample):
    return TableStore(spark, str(tmp_path / "app"), seed_dir=sample)


def test_trip_breadcrumbs_are_deduplicated_regardless_of_event_or_arrival_time(
    spark, store
):
    assert ingest_breadcrumbs(
        store, make_breadcrumbs(spark, (1, "t", 0), (1, "t", 0), (2, "other", 0))
    ) == [1, 2]
    saved_trips = store.save(TRIPS.name, trips(spark, ("t", 0)))
    assert ingest_breadcrumbs(
        store, make_breadcrumbs(spark, (1, "t", 0), (3, "t", -400), (4, "t", 400))
    ) == [3, 4]
    version = store.version()
    assert (
        ingest_breadcrumbs(
            store, make_breadcrumbs(spark, (2, "other", 0), (4, "t", 400))
        )
        == []
        and store.version() == version
    )

    assert (
        ids(read_trip_breadcrumbs(store, saved_trips))
        == ids(read_trip_breadcrumbs(store, saved_trips.select("id")))
        == [1, 3, 4]
    )
    assert ids(
        read_trip_breadcrumbs(
            store, saved_trips, since=NOON, until=NOON + timedelta(days=400)
        )
    ) == [1, 4]
    assert ids(
        read_trip_breadcrumbs(store, trips(spark, ("other", 0)).select("id"))
    ) == [2]


def test_last_trip_without_breadcrumbs_does_not_fall_back_to_earlier_trip(spark, store):
    ingest_breadcrumbs(
        store,
        make_breadcrumbs(spark, (9, "b", 0), (8, "b", 0), (7, "b", 1), (6, "a", 0)),
    )
    breadcrumbs = records(
        get_last_trip_breadcrumbs(store, trips(spark, ("a", 0), ("b", 0))),
        "crumb_index",
    )
    assert [(row["crumb_index"], row["id"]) for row in breadcrumbs] == [
        (0, 8),
        (1, 9),
        (2, 7),
    ]
    assert get_last_trip_breadcrumbs(
        store, trips(spark, ("b", 0), ("bare", 1))
    ).isEmpty()


def test_trip_lookup_scans_only_its_partition_and_the_unknown_trip_partition(app):
    with app.change() as change:
        sync_breadcrumbs(change)
    all_breadcrumbs = app.read(GPS_TRACES).distinct()
    assert_same_rows(
        app.read(TRIP_BREADCRUMBS).drop("trip_created_at"), all_breadcrumbs
    )
    trips_with_breadcrumbs = app.read(TRIPS).join(
        all_breadcrumbs.selectExpr("trip_id AS id"), "id", "left_semi"
    )
    latest_trip = materialize(
        trips_with_breadcrumbs.orderBy(F.desc("created_at")).limit(1)
    )
    unknown_trips_file, *other_files, latest_file = sorted(
        data_files(app, TRIP_BREADCRUMBS)
    )
    corrupt_files(other_files)

    result = read_trip_breadcrumbs(app, latest_trip)
    assert len(other_files) >= 3 and re.search(
        r"PartitionFilters: \[.*dynamicpruningexpression\(day", explain_plan(result)
    )
    assert_same_rows(
        result, all_breadcrumbs.filter(F.col("trip_id") == latest_trip.first().id)
    )


def test_step_lookup_for_one_vote_reads_one_bucket_without_shuffling_steps(spark, app):
    vote = materialize(
        feedback.with_step(app.read(STEP_FEEDBACK), app.read(ROUTE_STEPS))
        .dropna()
        .limit(1)
    )
    batch = vote.drop("trip_id", "segment_id")
    with app.change() as change:
        bucket = STEP_LINKS.near(change, batch, "step_id")
    assert 0 < bucket.count() < app.read(ROUTE_STEPS).count() / 2
    files = data_files(app, STEP_LINKS.table)
    corrupt_files(
        file
        for file in files
        if spark.read.parquet(str(file)).join(bucket, "id").isEmpty()
    )

    with app.change() as change, settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        joined = feedback.with_step(batch, STEP_LINKS.near(change, batch, "step_id"))
        assert "SortMergeJoin" in explain_plan(joined)
        assert not re.search(r"\) Exchange\nInput .*segment_id", explain_plan(joined))
        assert_same_rows(joined, vote)


def test_step_lookup_reflects_new_export_files_upserts_and_deletes(spark, tmp_path):
    def make_steps(*step_ids):
        return make_dataframe(
            spark,
            ROUTE_STEPS,
            ({"id": step_id, "trip_id": "t"} for step_id in step_ids),
        )

    def look_up_step_ids():
        with store.change() as change:
            return ids(STEP_LINKS.near(change, make_steps("a", "b", "c"), "id"))

    store = TableStore(spark, str(tmp_path / "app"), seed_dir=str(tmp_path))
    for exported_id, expected in (("a", ["a"]), ("b", ["a", "b"])):
        make_steps(exported_id).write.parquet(
            table_path(str(tmp_path), ROUTE_STEPS), "append"
        )
        assert look_up_step_ids() == expected
    with store.change() as change:
        STEP_LINKS.upsert(change, make_steps("c"), dropped=make_steps("a"))
    version = store.version()
    assert look_up_step_ids() == ["b", "c"] and store.version() == version
