import pytest

from tests.raw_tree import short_walk, write_track
from tests.support import assert_same_rows, run_named_sql
from tracklore.catalog import all_queries
from tracklore.cli import main
from tracklore.navigation.reports import build_preference_report
from tracklore.plans.gold import GOLD
from tracklore.schemas import GPS_TRACES, SEGMENT_PREFERENCES, STEP_FEEDBACK
from tracklore.sources.tables import read_table, table_path
from tracklore.streaming.breadcrumbs import count_daily_ingestion


def test_layer_command_runs_all_layers(store, tmp_path):
    write_track(tmp_path / "raw", "001", "a.plt", short_walk())
    main(["layer", "all", "--raw", str(tmp_path / "raw"), "--store", store.root])
    assert store.read(GOLD).count() == 3


def test_feedback_command_uses_given_batch_time(store, small_sample):
    batch_path = table_path(small_sample, STEP_FEEDBACK)
    main(
        [
            "feedback",
            "--batch",
            batch_path,
            "--batch-time",
            "2025-02-01",
            "--store",
            store.root,
            "--seed",
            small_sample,
        ]
    )
    report_df = build_preference_report(store.read(SEGMENT_PREFERENCES), "updated_at")
    assert_same_rows(report_df, run_named_sql("feedback_update", small_sample))


def test_stream_command_processes_available_files(spark, store, small_sample, tmp_path):
    read_table(spark, small_sample, GPS_TRACES).write.parquet(
        str(tmp_path / "landing" / GPS_TRACES.name)
    )
    main(
        [
            "stream",
            "breadcrumbs",
            "--source",
            str(tmp_path / "landing"),
            "--store",
            store.root,
        ]
    )
    assert_same_rows(
        count_daily_ingestion(store),
        run_named_sql("stream_breadcrumb_ingest", small_sample),
    )


def test_query_command_writes_result(spark, small_sample, tmp_path):
    main(
        [
            "query",
            "check_domains",
            "--data",
            small_sample,
            "--out",
            str(tmp_path / "result"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        run_named_sql("check_domains", small_sample),
    )


def test_list_command_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        list(descriptions) == list(all_queries())
        and "None" not in descriptions.values()
    )


def test_layer_command_rejects_unknown_layer():
    with pytest.raises(SystemExit):
        main(["layer", "platinum", "--store", "anywhere"])
