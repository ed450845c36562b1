"""Tests for the bronze, silver and gold layers, using a small raw dataset with hand-computed expected results."""

import logging

import pytest
from pyspark.sql import functions as F

from tests.raw_tree import line, short_walk, write_diary, write_track
from tests.support import (
    assert_same_rows,
    data_files,
    make_dataframe,
    records,
    corrupt_files,
)
from tracklore.plans import bronze, gold, labels, silver
from tracklore.plans.layers import refresh_layers, run_all_layers, run_layer
from tracklore.schemas import MODE_LABELS, TRACK_POINTS
from tracklore.sources.store import MissingTableError, TableStore

# Synthetic lines, one per kind of malformed input, mapped to the expected rejection reason.
MALFORMED = {
    "# logger restarted": "field_count",
    line(0, 0, "07:00:00") + ",1": "field_count",
    line('"0"', 0, "25:00:00"): "bad_number",
    line(0, 0, "07:00:00", altitude="NaN"): "bad_number",
    line(0, 0, "07:00:00", day="2024-02-30"): "bad_time",
}


@pytest.fixture(scope="module")
def layers(spark, tmp_path_factory) -> TableStore:
    root = tmp_path_factory.mktemp("raw")
    commute = [
        line(0, 0, "08:00:00"),
        line(0, 0.001, "08:00:10"),
        line(5, 5, "08:00:10"),
        line(400, 0.001, "08:00:20"),
        line(0.001, 0.001, "08:00:20"),
        line(1, 0.001, "08:00:41"),
        line(0.001, 0.001, "08:00:30"),
        line(1.001, 0.001, "08:00:31"),
    ]
    write_track(root, "007", "a.plt", commute, ending="\r\n")
    write_track(
        root,
        "007",
        "b.plt",
        ["", "  ", line(90, 180, "09:00:00", altitude=""), *MALFORMED],
    )
    write_track(root, "007", "header only.plt", [])
    write_track(root, "007", "no position.plt", [line("", "", "11:00:00")])
    write_track(root, "007", "stray.PLT", short_walk())
    write_track(root, "007", "old/nested.plt", short_walk())
    write_diary(
        root,
        "007",
        ("08:00:10", "08:00:41", "bus"),
        ("08:00:20", "08:00:30", "walk"),
        ("8", "9", "car"),
    )
    write_track(
        root,
        "008",
        "c.plt",
        [line(0, 179.999, "10:00:00"), line(0, -179.999, "10:00:10")],
    )
    write_diary(root, "009", ("08:00:00", "12:00:00", "train"))
    store = TableStore(spark, str(tmp_path_factory.mktemp("store")))
    run_all_layers(store, str(root))
    return store


def read_track_rows(store, table, track_name, *columns):
    rows = records(
        store.read(table).filter(F.col("source_file").endswith(f"/{track_name}.plt")),
        "point_index",
    )
    return [
        tuple(
            round(row[c], 3) if isinstance(row[c], float) else row[c] for c in columns
        )
        for row in rows
    ]


def test_bronze_ingests_all_well_formed_lines_from_track_files_only(layers):
    counts = dict(layers.read(bronze.BRONZE).groupBy("source_file").count().collect())
    assert counts == {
        "007/Trajectory/a.plt": 8,
        "007/Trajectory/b.plt": 1,
        "007/Trajectory/no position.plt": 1,
        "008/Trajectory/c.plt": 2,
    }
    user_files = (
        layers.read(bronze.BRONZE).select("user_id", F.input_file_name()).collect()
    )
    assert all(f"/user_id={user}/" in file for user, file in user_files)


def test_malformed_lines_are_quarantined_with_line_number_and_reason(layers):
    *track_rejects, diary_reject = records(
        layers.read(bronze.REJECTED_LINES), "file_path", "line_no"
    )
    assert [
        (row["line_no"], (row["line_text"], row["reason"])) for row in track_rejects
    ] == [*enumerate(MALFORMED.items(), start=3)]
    assert (
        diary_reject["file_path"],
        diary_reject["line_no"],
        diary_reject["reason"],
    ) == ("007/labels.txt", 2, "bad_time")


def test_silver_cleans_sorts_and_labels_points_by_timestamp(layers):
    columns = ("step_distance_m", "speed_mps", "heading_deg", "transport_mode")
    assert read_track_rows(layers, silver.SILVER_TRACES, "a", *columns) == [
        (None, None, None, None),
        (111.195, 11.119, 90, "bus"),
        (111.195, 11.119, 0, "walk"),
        (0, 0, 0, "walk"),
        (111194.927, 111194.927, 0, None),
        (111.195, 11.119, 180, None),
    ]
    assert read_track_rows(
        layers, silver.SILVER_TRACES, "c", "step_distance_m", "altitude_m"
    ) == [(None, 30.48), (222.39, 30.48)]


def test_trips_use_first_non_null_mode_and_include_speed_outliers(layers):
    trips_df = layers.read(silver.SILVER_TRIPS).orderBy("source_file")
    summary_df = trips_df.select(
        "user_id",
        "transport_mode",
        "point_count",
        F.round("distance_m", 3),
        "duration_s",
    )
    assert list(map(tuple, summary_df.collect())) == [
        ("007", "bus", 6, 111528.511, 41),
        ("007", None, 1, 0, 0),
        ("008", None, 2, 222.39, 10),
    ]


def test_gold_masks_only_speed_outliers_and_flags_trip_start_and_end(layers):
    columns = (
        "speed_mps",
        "step_distance_m",
        "heading_deg",
        "is_trip_start",
        "is_trip_end",
        "trip_distance_m",
    )
    assert read_track_rows(layers, gold.GOLD, "a", *columns)[4:] == [
        (None, None, 0, False, False, 111528.511),
        (11.119, 111.195, 180, False, True, 111528.511),
    ]
    assert read_track_rows(
        layers, gold.GOLD, "b", "altitude_m", "is_trip_start", "is_trip_end"
    ) == [(None, True, True)]


def test_speed_equal_to_outlier_threshold_is_not_masked(spark):
    steps_df = spark.createDataFrame(
        [(150.0, 1.0), (150.0001, 2.0)], "speed_mps double, step_distance_m double"
    )
    assert list(map(tuple, gold.mask_speed_outliers(steps_df).collect())) == [
        (150, 1),
        (None, None),
    ]


def test_start_time_ties_use_last_label_and_open_ended_labels_give_null_mode(spark):
    diary = [
        ("2024/01/01 08:00:00", "2024/01/01 12:00:00", "bus"),
        ("2024-01-01 08:00:00", "2024-01-01 11:00:00", "Walk "),
        ("2024/01/01 08:30:00", "unreadable", "car"),
        ("2024/01/01 10:00:00", None, "bike"),
    ]
    label_rows = [("1", line_no, *label) for line_no, label in enumerate(diary)]
    valid_labels_df = labels.parse_valid_labels(
        spark.createDataFrame(label_rows, MODE_LABELS.ddl)
    )
    times = ["07:59:59", "09:59:59", "10:00:00"]
    rows = [
        {"user_id": "1", "line_no": n, "date_str": "2024-01-01", "time_str": time}
        for n, time in enumerate(times)
    ]
    points_df = labels.parse_timestamps(make_dataframe(spark, TRACK_POINTS, rows))
    for label_func in (labels.assign_transport_modes, labels.match_latest_labels):
        assert [
            row["transport_mode"]
            for row in records(label_func(points_df, valid_labels_df), "line_no")
        ] == [None, "Walk ", None]


def test_silver_and_gold_are_idempotent(layers):
    gold_before = layers.read(gold.GOLD).toArrow()
    assert run_layer("silver", layers) == run_layer("gold", layers) == (9, 3)
    assert_same_rows(layers.read(gold.GOLD), gold_before)


def test_strict_mode_fails_on_malformed_input_without_publishing(
    spark, store, tmp_path
):
    write_track(tmp_path / "raw", "1", "a.plt", [*short_walk(), *MALFORMED])
    with pytest.raises(bronze.MalformedInputError, match="5 malformed rows"):
        bronze.run_bronze(store, str(tmp_path / "raw"), strict=True)
    invalid_timestamp_df = make_dataframe(
        spark,
        bronze.BRONZE,
        [{"user_id": "1", "source_file": "a", "date_str": "17.03.2024"}],
    )
    with pytest.raises(bronze.MalformedInputError):
        silver.publish_silver(
            store, labels.parse_timestamps(invalid_timestamp_df), strict=True
        )
    assert store.version() == 0

    silver.publish_silver(store, labels.parse_timestamps(invalid_timestamp_df))
    assert_same_rows(store.read(silver.INVALID_TIMESTAMP_POINTS), invalid_timestamp_df)


def test_run_layer_raises_on_unknown_layer_or_missing_input(store, caplog):
    with pytest.raises(ValueError, match="unknown layer"):
        run_layer("platinum", store)
    with caplog.at_level(logging.ERROR), pytest.raises(MissingTableError):
        run_layer("gold", store)
    assert "gold: failed" in caplog.text


def test_empty_raw_directory_produces_empty_layers_with_full_schemas(store, tmp_path):
    (tmp_path / "raw").mkdir()
    run_all_layers(store, str(tmp_path / "raw"))
    for table in (bronze.BRONZE, silver.SILVER_TRIPS, gold.GOLD):
        assert (dict(store.read(table).dtypes), store.read(table).count()) == (
            table.columns,
            0,
        )


def test_ingestion_counts_lines_during_write_and_reads_back_only_current_batch(
    store, tmp_path, caplog
):
    write_track(tmp_path / "raw", "1", "a.plt", short_walk())
    bronze.run_bronze(store, str(tmp_path / "raw"))
    corrupt_files(data_files(store, bronze.BRONZE))
    write_track(tmp_path / "raw", "2", "a.plt", [*short_walk(), *MALFORMED])
    write_diary(tmp_path / "raw", "2", ("08:00:00", "08:00:10", "walk"))
    with caplog.at_level(logging.INFO, logger="tracklore"):
        report_df = bronze.run_bronze(store, str(tmp_path / "raw"))
    assert "3 points, 2 with a mode, and 5 malformed lines" in caplog.text
    assert sorted(report_df.collect()) == [("1", True, 0), ("2", False, 3)]


def test_interrupted_ingestion_resumes_and_skips_completed_users(
    store, tmp_path, monkeypatch
):
    root = tmp_path / "raw"
    users = ["01", "02", "03", "04", "05"]
    for user in users:
        write_track(root, user, "a.plt", short_walk())
    two_batch_byte_limit = sum(file.stat().st_size for file in root.rglob("*.plt")) - 1

    def raise_interrupted(_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(bronze, "count_run", raise_interrupted)
        bronze.run_bronze(store, str(root), wave_bytes=two_batch_byte_limit)
    completed_users = [
        row["user_id"] for row in records(bronze.summarize_users(store), "user_id")
    ]
    assert 0 < len(completed_users) < len(users)

    write_track(root, completed_users[0], "late.plt", short_walk(9))
    report_df = bronze.run_bronze(store, str(root))
    assert sorted(report_df.collect()) == [
        (user, True, 0) if user in completed_users else (user, False, 3)
        for user in users
    ]
    assert sorted(map(tuple, bronze.summarize_users(store).collect())) == [
        (user, 1, 1, 3, 0) for user in users
    ]

    version = store.version()
    assert bronze.run_bronze(store, str(root)).filter("NOT skipped").isEmpty()
    assert store.version() == version


def test_incremental_refresh_matches_full_run_and_rewrites_only_changed_partitions(
    spark, store, tmp_path
):
    root = tmp_path / "raw"
    for user in ("late diary", "late track", "untouched"):
        write_track(root, user, "a.plt", [*short_walk(), "cut off"])
    run_layer("bronze", store, str(root))
    assert refresh_layers(store, str(root)).isEmpty()
    files_before = {
        table: data_files(store, table)
        for table in (bronze.BRONZE, silver.SILVER_TRACES, gold.GOLD)
    }
    write_diary(root, "late diary", ("08:00:00", "08:00:10", "walk"))
    write_track(root, "late track", "b.plt", short_walk(9))
    write_track(root, "new", "a.plt", short_walk())
    write_track(root, "untouched", "stray.txt", short_walk())

    refreshed_users = {
        row.user_id for row in refresh_layers(store, str(root)).collect()
    }
    assert refreshed_users == {"late diary", "late track", "new"}
    for table, files in files_before.items():
        new_files, unchanged_files = (
            data_files(store, table) - files,
            data_files(store, table) & files,
        )
        assert {
            file.parent.name.removeprefix("user_id=") for file in new_files
        } == refreshed_users
        assert {file.parent.name for file in unchanged_files} - {
            "user_id=__HIVE_DEFAULT_PARTITION__"
        } == {"user_id=untouched"}

    full_run_store = TableStore(spark, str(tmp_path / "full"))
    run_all_layers(full_run_store, str(root))
    for table in (
        bronze.BRONZE,
        bronze.REJECTED_LINES,
        silver.SILVER_TRACES,
        silver.SILVER_TRIPS,
        gold.GOLD,
    ):
        assert_same_rows(store.read(table), full_run_store.read(table))
    version = store.version()
    assert refresh_layers(store, str(root)).isEmpty()
    assert store.version() == version
