"""Bronze layer: all well-formed raw track lines with their transport mode, partitioned by user."""

import logging
import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklore.operators.tallies import ConditionCounter
from tracklore.plans.labels import assign_transport_modes
from tracklore.schemas import BY_USER, Table
from tracklore.sources import raw_logs
from tracklore.sources.partitions import Split
from tracklore.sources.scratch import materialize, run_concurrently, scratch_scope
from tracklore.sources.store import Change, TableStore
from tracklore.sources.tree import list_tree, read_lines

log = logging.getLogger(__name__)

# Commit large ingests in batches of roughly this many raw bytes, so an interruption loses at most one batch.
INGEST_BATCH_BYTES = 2**40
# Also limit the label data per batch, so labels can be broadcast and the points are not shuffled.
INGEST_BATCH_LABEL_BYTES = 16 * 2**20

BRONZE = Table(
    "bronze",
    {
        "latitude": "double",
        "longitude": "double",
        "altitude_feet": "double",
        "date_str": "string",
        "time_str": "string",
        "source_file": "string",
        "user_id": "string",
        "transport_mode": "string",
        "line_no": "bigint",
    },
    key=("user_id",),
    split=Split(per="user_id", appended=True),
)
REJECTED_LINES = Table(
    "rejected_lines",
    {
        "file_path": "string",
        "line_no": "bigint",
        "reason": "string",
        "line_text": "string",
    },
    key=("file_path",),
    split=Split(hashed=("file_path",)),
)
INGESTED_FILES = Table(
    "ingested_files",
    {
        "user_id": "string",
        "file_path": "string",
        "size_bytes": "bigint",
        "modified_at": "timestamp",
        "run_no": "int",
    },
    key=("file_path",),
    split=BY_USER,
)

FINISHED_RUNS = "finished_ingest_runs"


class MalformedInputError(ValueError):
    """Raised in strict mode for input that would otherwise be quarantined."""


class ParsedLogs(NamedTuple):
    points: DataFrame
    rejected_lines: DataFrame


def list_raw_files(store: TableStore, raw_root: str) -> DataFrame:
    """List all users' raw files, materialized so the whole run sees a consistent listing."""
    return materialize(raw_logs.with_user_id(list_tree(store.spark, raw_root)))


def append_logs(
    change: Change, files: DataFrame, raw_root: str, strict: bool = False
) -> ParsedLogs:
    """Append the tracks in ``files`` to bronze, with transport modes from the label files in the same listing.

    Each task reads adjacent paths, so it covers few users. Lines are parsed, labelled, counted and written in one pass.
    """
    return _parse_logs(files, raw_root, strict, partial(change.append_good, BRONZE))


def replace_logs(
    change: Change, files: DataFrame, raw_root: str, strict: bool = False
) -> ParsedLogs:
    """Like ``append_logs``, but overwrite all existing bronze rows for the users in ``files``."""

    def overwrite_users(
        lines: DataFrame, is_valid: Column
    ) -> tuple[DataFrame, DataFrame]:
        lines = materialize(lines)
        return change.upsert(
            BRONZE, lines.filter(is_valid), dropped=files.select("user_id")
        ), lines.filter(~is_valid)

    return _parse_logs(files, raw_root, strict, overwrite_users)


def fail_on_rejects(rejects: DataFrame) -> None:
    """Raise ``MalformedInputError`` with an example row if any rows were rejected."""
    if example := rejects.first():
        raise MalformedInputError(
            f"{rejects.count()} malformed rows, such as {example.asDict()}"
        )


def count_run(change: Change) -> int:
    """Increment the completed ingest run counter as part of ``change`` and return the run number."""
    change.marks[FINISHED_RUNS] = change.marks.get(FINISHED_RUNS, 0) + 1
    return change.marks[FINISHED_RUNS]


def run_bronze(
    store: TableStore,
    raw_root: str,
    strict: bool = False,
    wave_bytes: int = INGEST_BATCH_BYTES,
) -> DataFrame:
    """Ingest all pending users, skipping already ingested users without opening their files.

    A user counts as ingested once a run has committed their directory, even if it had no rows. Late-arriving
    files are handled by ``refresh_layers``. Malformed lines are quarantined, or fail the run in strict mode.
    Returns one row per user directory with the ``skipped`` flag and ``rows_written`` count.
    """
    store.recover()
    ingested_users = (
        store.read_or_empty(INGESTED_FILES)
        .selectExpr("user_id", "true AS skipped")
        .distinct()
    )
    listing = raw_logs.with_user_id(list_tree(store.spark, raw_root))
    files = materialize(
        listing.join(ingested_users, "user_id", "left").fillna({"skipped": False})
    )
    pending_files = files.filter("NOT skipped").withColumn(
        "run_no", F.lit((store.mark(FINISHED_RUNS) or 0) + 1)
    )
    weight = F.col("size_bytes") / F.when(
        raw_logs.is_label_file(), INGEST_BATCH_LABEL_BYTES
    ).otherwise(wave_bytes)
    file_count, total_weight = pending_files.agg(F.count("*"), F.sum(weight)).first()
    num_batches = (
        max(1, math.ceil(total_weight or 0))
        if file_count or not store.has(BRONZE)
        else 0
    )
    log.info(
        "bronze: %d files of unfinished users, in %d waves", file_count, num_batches
    )

    results = files.selectExpr("user_id", "skipped", "0 AS rows_written")
    for batch_index in range(num_batches):
        batch = pending_files.filter(
            F.pmod(F.xxhash64("user_id"), num_batches) == batch_index
        )
        with scratch_scope(), store.change() as change:
            jobs = partial(append_logs, change, batch, raw_root, strict), partial(
                change.upsert, INGESTED_FILES, batch
            )
            logs, _ = run_concurrently(store.spark, jobs)
            change.upsert(REJECTED_LINES, logs.rejected_lines)
            if batch_index == num_batches - 1:
                count_run(change)
        # This scans only the batch's own output directory, and reads only the row counts from its files.
        results = results.union(logs.points.selectExpr("user_id", "false", "1"))
    aggregations = F.bool_or("skipped").alias("skipped"), F.sum("rows_written").alias(
        "rows_written"
    )
    return results.groupBy("user_id").agg(*aggregations)


def summarize_users(store: TableStore) -> DataFrame:
    """Return the ingest run number and the file, row and labelled row counts for each user in bronze."""
    runs = (
        store.read(INGESTED_FILES)
        .groupBy("user_id")
        .agg(F.max("run_no").alias("run_no"))
    )
    counts = (
        store.read(BRONZE)
        .groupBy("user_id")
        .agg(
            F.count_distinct("source_file").alias("file_count"),
            F.count("*").alias("row_count"),
            F.count("transport_mode").alias("labelled_rows"),
        )
    )
    return runs.join(counts, "user_id")


def _parse_logs(
    files: DataFrame,
    raw_root: str,
    strict: bool,
    write_fn: Callable[[DataFrame, Column], tuple[DataFrame, DataFrame]],
) -> ParsedLogs:
    """Parse, label and write the track lines in ``files``.

    ``write_fn`` takes all track lines and a validity predicate, and returns the valid and malformed rows.
    """
    label_lines = materialize(
        raw_logs.parse_label_lines(
            read_lines(files.filter(raw_logs.is_label_file()), raw_root)
        )
    )
    track_lines = raw_logs.parse_track_lines(
        read_lines(files.filter(raw_logs.is_track_file()), raw_root)
    )
    labelled = assign_transport_modes(
        track_lines, raw_logs.filter_valid_lines(label_lines)
    )
    lines = labelled.withColumnRenamed("file_path", "source_file").select(
        *BRONZE.columns, "reason", "line_text"
    )
    is_valid = F.isnull("reason")
    counter = ConditionCounter(
        points=is_valid,
        labelled=is_valid & F.isnotnull("transport_mode"),
        malformed=~is_valid,
    )
    points, malformed = write_fn(counter.watch(lines), is_valid)
    log.info(
        "bronze: %(points)d points, %(labelled)d with a mode, and %(malformed)d malformed lines",
        counter.counts(),
    )
    track_rejects = raw_logs.rejected_lines(
        malformed.withColumnRenamed("source_file", "file_path")
    )
    rejects = track_rejects.unionByName(raw_logs.rejected_lines(label_lines))
    if strict:
        fail_on_rejects(rejects)
    return ParsedLogs(points, rejects)
