"""Run layer jobs by name and incrementally refresh the layers for late-arriving files."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklore.plans import bronze
from tracklore.plans.gold import GOLD, run_gold, build_training_points
from tracklore.plans.labels import parse_timestamps
from tracklore.plans.silver import (
    SILVER_TRACES,
    SILVER_TRIPS,
    LayerSize,
    clean_traces,
    run_silver,
    summarize_trips,
)
from tracklore.sources import raw_logs
from tracklore.sources.scratch import materialize, scratch_scope
from tracklore.sources.store import TableStore

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")


def run_layer(
    layer: str, store: TableStore, raw_root: str | None = None, strict: bool = False
) -> DataFrame | LayerSize:
    """Build a layer from its upstream data and return the job's report. Every layer is safe to rerun."""
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; choose one of {', '.join(LAYERS)}")
    if layer == "bronze" and raw_root is None:
        raise ValueError("the bronze layer needs the folder of raw logs")
    jobs = {
        "bronze": lambda: bronze.run_bronze(store, raw_root, strict),
        "silver": lambda: run_silver(store, strict),
        "gold": lambda: run_gold(store),
    }
    try:
        report = jobs[layer]()
    except Exception:
        log.exception("%s: failed; running it again will complete it", layer)
        raise
    log.info("%s: finished", layer)
    return report


def run_all_layers(store: TableStore, raw_root: str, strict: bool = False) -> None:
    for layer in LAYERS:
        run_layer(layer, store, raw_root, strict)


def refresh_layers(store: TableStore, raw_root: str, strict: bool = False) -> DataFrame:
    """Rebuild all layers in one commit for users with new or modified track or label files, and return those users.

    Each user is fully rebuilt, because a late label file also applies to their older tracks. Only their partitions
    are overwritten; other users' points are neither read nor written. Assumes raw data is never deleted.
    """
    store.recover()
    ingested_files = store.read(bronze.INGESTED_FILES)
    _resume_incomplete_run(store, strict)
    files = bronze.list_raw_files(store, raw_root)
    changed_files = files.join(
        ingested_files, ["file_path", "size_bytes", "modified_at"], "left_anti"
    )
    affected_users = materialize(
        changed_files.filter(raw_logs.is_track_file() | raw_logs.is_label_file())
        .select("user_id")
        .distinct()
    )
    if not affected_users.isEmpty():
        _rebuild_users(
            store,
            materialize(files.join(affected_users, "user_id", "left_semi")),
            raw_root,
            strict,
        )
    return affected_users


def _resume_incomplete_run(store: TableStore, strict: bool) -> None:
    """Rebuild layers left stale by an interrupted run, since an incremental refresh assumes they are up to date."""
    if store.version(SILVER_TRACES) < store.version(bronze.BRONZE):
        run_layer("silver", store, strict=strict)
    if store.version(GOLD) < store.version(SILVER_TRACES):
        run_layer("gold", store)


def _rebuild_users(
    store: TableStore, files: DataFrame, raw_root: str, strict: bool
) -> None:
    with scratch_scope(), store.change() as change:
        overwrite_users = partial(change.upsert, dropped=files.select("user_id"))
        logs = bronze.replace_logs(change, files, raw_root, strict)
        traces = overwrite_users(
            SILVER_TRACES, clean_traces(parse_timestamps(logs.points))
        )
        trips = overwrite_users(SILVER_TRIPS, summarize_trips(traces))
        overwrite_users(GOLD, build_training_points(traces, trips))
        change.upsert(
            bronze.REJECTED_LINES,
            logs.rejected_lines,
            dropped=files.select("file_path"),
        )
        change.upsert(
            bronze.INGESTED_FILES,
            files.withColumn("run_no", F.lit(bronze.count_run(change))),
        )
