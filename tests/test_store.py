"""Tests for the table store: which files a transaction reads or rewrites, and how it recovers from interruptions."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    data_files,
    make_dataframe,
    instant,
    explain_plan,
    records,
    settings,
    count_shuffles_with_column,
    corrupt_files,
    written_plans,
)
from tracklore.schemas import Table
from tracklore.sources.partitions import PartitionedFolder, Split, partitions_for
from tracklore.sources.scratch import scratch_scope
from tracklore.sources.store import MissingTableError, TableStore, UnfinishedChangeError

COLUMNS = {"owner": "string", "text": "string"}
NOTES = Table("notes", COLUMNS, key=("owner",), split=Split(per="owner", appended=True))
OTHER = Table("other", COLUMNS, key=("owner",), split=Split(hashed=("owner",)))
BUCKETED = Table(
    "bucketed", COLUMNS, key=("owner",), split=Split(hashed=("owner",), bucketed=True)
)


def notes(spark, *rows):
    return make_dataframe(spark, NOTES, (dict(zip(COLUMNS, row)) for row in rows))


def make_notes(spark, count):
    return spark.range(count).selectExpr(
        "string(id) AS owner", "sha2(string(id), 512) AS text"
    )


def stored(store, table=NOTES):
    return sorted(map(tuple, store.read(table).collect()))


def write(store, how, table, df, **options):
    with store.change() as txn:
        return getattr(txn, how)(table, df, **options)


def test_upsert_replaces_all_rows_for_a_key_and_keeps_later_appends(spark, store):
    special_char_key = "50%: {a}/[b]*"
    for how, rows in [
        ("append", [("007", "a"), ("007", "b"), ("8", "c"), (special_char_key, "x")]),
        ("upsert", [("007", "d"), ("9", "e"), (special_char_key, "y")]),
        ("append", [("007", "f")]),
        ("upsert", []),
    ]:
        write(store, how, NOTES, notes(spark, *rows))
    assert stored(store) == [
        ("007", "d"),
        ("007", "f"),
        (special_char_key, "y"),
        ("8", "c"),
        ("9", "e"),
    ]
    assert store.version() == 3


@pytest.mark.parametrize(
    "table", [NOTES, OTHER, BUCKETED], ids=lambda table: table.name
)
def test_dropped_rows_are_physically_deleted_even_if_partition_becomes_empty(
    spark, store, table
):
    write(store, "replace", table, notes(spark, ("1", "secret"), ("2", "secret")))
    with scratch_scope(), store.change() as txn:
        txn.upsert(table, notes(spark, ("1", "secret too")))
        txn.upsert(
            table,
            notes(spark),
            dropped=notes(spark, ("1", None), ("2", None)).select("owner"),
        )
        assert txn.read(table).isEmpty()
    assert stored(store, table) == []
    assert not any(b"secret" in file.read_bytes() for file in data_files(store, table))
    write(store, "upsert", table, notes(spark, ("2", "back")))
    assert stored(store, table) == [("2", "back")]


def test_failed_transaction_commits_nothing_and_does_not_affect_the_next(spark, store):
    store.save(OTHER.name, notes(spark, ("1", "old")))
    write(store, "append", NOTES, notes(spark, ("1", "old")))
    with pytest.raises(InterruptedError), store.change() as txn:
        txn.replace(OTHER, notes(spark, ("1", "failed")))
        txn.append(NOTES, notes(spark, ("2", "failed")))
        txn.replace(BUCKETED, make_notes(spark, 1_000))
        raise InterruptedError
    assert stored(store, OTHER) == stored(store) == [("1", "old")]
    with pytest.raises(MissingTableError):
        store.read(BUCKETED)

    with store.change() as txn:
        txn.append(NOTES, notes(spark, ("3", "new")))
        txn.replace(BUCKETED, notes(spark, ("3", "new")))
    assert stored(store) == [("1", "old"), ("3", "new")] and stored(
        store, BUCKETED
    ) == [("3", "new")]


def test_commit_interrupted_between_tables_is_completed_by_next_transaction(
    spark, store, monkeypatch
):
    for table in (NOTES, OTHER):
        write(store, "replace", table, notes(spark, ("1", "old"), ("2", "old")))
    original_overwrite = PartitionedFolder.overwrite

    def fail_on_notes_table(folder, *args):
        if folder.path.endswith(NOTES.name):
            raise InterruptedError
        original_overwrite(folder, *args)

    with monkeypatch.context() as patched, pytest.raises(
        InterruptedError
    ), scratch_scope(), store.change() as txn:
        patched.setattr(PartitionedFolder, "overwrite", fail_on_notes_table)
        for table in (NOTES, OTHER):
            txn.upsert(table, notes(spark, ("1", "new")))
    with pytest.raises(UnfinishedChangeError):
        store.read(NOTES)

    restarted = TableStore(spark, store.root)
    with restarted.change():
        assert (
            stored(restarted)
            == stored(restarted, OTHER)
            == [("1", "new"), ("2", "old")]
        )
    assert restarted.version() == 3


def test_later_of_two_concurrent_commits_fails(spark, store):
    with pytest.raises(FileExistsError), store.change() as slow_txn:
        slow_txn.replace(OTHER, notes(spark, ("1", "slow")))
        store.save(OTHER.name, notes(spark, ("1", "fast")))
    assert stored(store, OTHER) == [("1", "fast")]


def test_store_resolves_latest_version_after_each_commit(store):
    for version in range(1, 20):
        with store.change() as txn:
            txn.marks["progress"] = version
        assert (store.version(), store.mark("progress")) == (version, version)


def test_upserts_do_not_modify_seed_data(spark, tmp_path):
    notes(spark, ("kept", "seed"), ("changed", "seed")).write.parquet(
        str(tmp_path / "other.parquet")
    )
    store = TableStore(spark, str(tmp_path / "store"), seed_dir=str(tmp_path))
    seed_df = store.read(OTHER)
    for text in "abc":
        write(store, "upsert", OTHER, notes(spark, ("changed", text)))
    assert stored(store, OTHER) == [("changed", "c"), ("kept", "seed")]
    assert len(data_files(store, OTHER)) == 1
    assert {row.text for row in seed_df.collect()} == {"seed"}


def test_partition_count_scales_with_table_size_and_small_upsert_preserves_most_files(
    spark, store
):
    write(store, "upsert", OTHER, notes(spark, ("first", "a")))
    write(store, "upsert", OTHER, make_notes(spark, 200_000))
    files_before = data_files(store, OTHER)
    write(
        store, "upsert", OTHER, make_notes(spark, 30).withColumn("text", F.lit("new"))
    )
    assert (
        len(files_before) == 64 and len(files_before & data_files(store, OTHER)) >= 34
    )
    assert store.read(OTHER).agg(
        F.count("*"), F.count_if(F.col("text") == "new")
    ).first() == (200_001, 30)
    assert [partitions_for(size) for size in (0, 50 * 10**6, 10**9, 10**12)] == [
        1,
        64,
        256,
        8_192,
    ]


def test_commit_marker_size_is_independent_of_user_count(spark, tmp_path):
    for user_count in (2, 60):
        write(
            TableStore(spark, str(tmp_path / str(user_count))),
            "append",
            NOTES,
            make_notes(spark, user_count),
        )
    few_users_bytes, many_users_bytes = (
        Path(tmp_path, user_count, "_commits/0000000001.json").stat().st_size
        for user_count in ("2", "60")
    )
    assert (
        few_users_bytes == many_users_bytes
        and len(list(tmp_path.glob("60/notes/*/owner=*"))) == 60
    )


def test_batch_read_prunes_unrelated_day_partitions(spark, store):
    table = Table(
        "events",
        {"at": "timestamp", "text": "string"},
        split=Split(time="at", appended=True),
    )
    events = make_notes(spark, 3_000).withColumn(
        "at", F.expr("timestamp_seconds(nullif(owner % 4, 0) * 86400 + 3600)")
    )
    write(store, "append", table, events)
    assert store.read(table).count() == 3_000
    corrupt_files(
        file
        for file in data_files(store, table)
        if file.parent.name != "day=1970-01-03"
    )
    pruned_df = store.read(
        table, near=make_dataframe(spark, table, [{"at": instant("1970-01-03 23:59")}])
    )
    assert re.search(
        r"PartitionFilters: \[.*dynamicpruningexpression\(day", explain_plan(pruned_df)
    )
    assert [row["at"] for row in records(pruned_df)] == [
        instant("1970-01-03 01:00")
    ] * 750


def test_delete_rewrites_only_day_partitions_with_matching_rows_in_any_batch(
    spark, store
):
    table = Table(
        "events", {"at": "timestamp", **COLUMNS}, split=Split(time="at", appended=True)
    )
    events = make_notes(spark, 3_000).withColumn(
        "at", F.expr("timestamp_seconds(nullif(owner % 4, 0) * 86400)")
    )
    for batch in (events, events.filter("owner < 8")):
        write(store, "append", table, batch)
    files_before = data_files(store, table)
    delete_keys = notes(spark, ("4",), ("5",), ("unknown",), (None,)).select("owner")
    for _ in range(2):
        write(store, "delete", table, delete_keys)
    unchanged_partitions = sorted(
        file.parent.name for file in files_before & data_files(store, table)
    )
    assert unchanged_partitions == ["day=1970-01-03"] * 2 + ["day=1970-01-04"] * 2
    assert store.read(table).agg(
        F.count("*"), F.count_if(F.col("owner").isin("4", "5"))
    ).first() == (3_004, 0)
    assert store.version() == 3


def test_transaction_rejects_different_key_columns_for_the_same_table(spark, store):
    write(store, "replace", OTHER, notes(spark, ("1", "old")))
    with pytest.raises(ValueError, match="same columns"), store.change() as txn:
        txn.delete(OTHER, notes(spark, (None, "old")).select("text"))
        txn.upsert(OTHER, notes(spark, ("2", "new")))
    assert stored(store, OTHER) == [("1", "old")]


def test_co_bucketed_tables_join_without_shuffle_and_keep_untouched_files(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path / "it's 100%"))
    small_table = Table(
        "short", COLUMNS, BUCKETED.key, BUCKETED.split, partitioned_like=BUCKETED
    )
    with store.change() as txn:
        txn.upsert(small_table, make_notes(spark, 4_000).withColumn("text", F.lit("")))
        txn.upsert(BUCKETED, make_notes(spark, 4_000))
    files_before = data_files(store, BUCKETED)
    batch = notes(spark, ("7", "new"))
    write(store, "upsert", BUCKETED, batch)
    assert (
        len(files_before) == len(data_files(store, small_table)) == 8
        and len(files_before - data_files(store, BUCKETED)) == 1
    )

    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 50,
        },
    ):
        joined = store.read(BUCKETED, near=batch).join(
            store.read(small_table, near=batch), "owner"
        )
        assert "SortMergeJoin" in explain_plan(
            joined
        ) and "hashpartitioning(owner" not in explain_plan(joined)
        assert ("7", "new", "") in joined.collect()


def test_finding_emptied_partitions_does_not_broadcast_the_new_rows(spark, tmp_path):
    folder = PartitionedFolder(
        spark, str(tmp_path / "notes"), COLUMNS, Split(per="owner")
    )
    folder.overwrite(notes(spark, ("a", "old"), ("b", "old"), (None, "old")))
    owners = notes(spark, ("a", ""), ("b", ""), ("b", ""), (None, "")).select("owner")
    with written_plans() as plans:
        folder.overwrite(notes(spark, ("a", "new"), ("a", "newer")), owners)
    assert len(plans) == 1 and "Broadcast" not in plans[0]
    assert sorted(folder.scan().select(*COLUMNS).collect()) == [
        ("a", "new"),
        ("a", "newer"),
    ]
    assert folder.scan_with_voids().count() == 4


def test_fully_replaced_partition_is_not_read(spark, store):
    table = Table("per_owner", COLUMNS, key=("owner",), split=Split(per="owner"))
    with store.change() as txn:
        txn.replace(
            table, notes(spark, ("renewed", "old"), ("emptied", "old"), ("kept", "old"))
        )
    corrupt_files(
        file for file in data_files(store, table) if file.parent.name == "owner=renewed"
    )
    with store.change() as txn:
        txn.upsert(
            table,
            notes(spark, ("renewed", "new")),
            dropped=notes(spark, ("renewed", ""), ("emptied", "")),
        )
    assert sorted(store.read(table).collect()) == [("kept", "old"), ("renewed", "new")]


def test_partition_listing_caps_task_count(spark, tmp_path):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    conf_before = spark.conf.getAll
    for owner in range(150 + 2 * sc.defaultParallelism):
        (tmp_path / f"owner={owner}").mkdir()
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    PartitionedFolder(spark, str(tmp_path), COLUMNS, Split(per="owner")).scan()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    (stage,) = (
        stage
        for job in tracker.getJobIdsForGroup("listing")
        for stage in tracker.getJobInfo(job).stageIds
    )
    assert tracker.getStageInfo(stage).numTasks == 2 * sc.defaultParallelism
    assert spark.conf.getAll == conf_before


def test_delete_rewrites_remaining_rows_of_time_partitions_without_shuffle(
    spark, store, monkeypatch
):
    monkeypatch.setattr("tracklore.sources.store.BULKY_STAGING_BYTES", 0)
    table = Table(
        "diary", {**COLUMNS, "at": "timestamp"}, split=Split(time="at", appended=True)
    )
    columns = [
        "id % 3 AS owner",
        "md5(string(id)) AS text",
        "timestamp_seconds(id * 100) AS at",
    ]
    df = spark.range(3_000).selectExpr(*columns)
    with store.change() as txn:
        txn.append(table, df)
    file_count = len(data_files(store, table))
    with written_plans() as plans, store.change() as txn:
        txn.delete(table, notes(spark, ("0", "")).select("owner"))
    assert count_shuffles_with_column("text", *plans) == 0
    assert (
        store.read(table).select(F.input_file_name()).distinct().count()
        == file_count
        > 1
    )
    assert dict(store.read(table).groupBy("owner").count().collect()) == {
        "1": 1_000,
        "2": 1_000,
    }
    assert not table.split.is_gathered(df.repartition(4))
