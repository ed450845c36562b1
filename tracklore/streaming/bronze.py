"""Streaming bronze ingestion, incremental by file rather than by user.

The stream emits the users whose track folder has changed. Only their files are listed, and only their partitions
of the ingestion log are read to identify new tracks. The log is committed together with the points, so reprocessing
a folder is idempotent and the stream can safely follow a batch run.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tracklore.plans import bronze
from tracklore.sources import raw_logs
from tracklore.sources.scratch import materialize, scratch_scope
from tracklore.sources.store import Change, TableStore
from tracklore.sources.tree import list_folders
from tracklore.sources.tree_stream import stream_changed_folders


def ingest_tracks(
    store: TableStore, raw_root: str, files_per_batch: int | None = None
) -> DataStreamWriter:
    """Return a writer that runs ``ingest_new_tracks`` on every trigger. The caller sets the trigger and starts it."""
    users = stream_changed_folders(store.spark, raw_root, raw_logs.TRACK_FOLDER).toDF(
        "user_id"
    )
    writer = users.writeStream.foreachBatch(
        lambda batch_df, _: ingest_new_tracks(
            store, raw_root, batch_df, files_per_batch
        )
    )
    return writer.option(
        "checkpointLocation", f"{store.root}/_streams/{bronze.BRONZE.name}"
    )


def ingest_new_tracks(
    store: TableStore,
    raw_root: str,
    users: DataFrame,
    files_per_batch: int | None = None,
) -> None:
    """Append the given users' new track files to bronze, labelled from each user's current label file.

    Files must arrive atomically. They are committed in batches of about ``files_per_batch``, or all at once if unset.
    """
    store.recover()
    with scratch_scope():
        users = materialize(users)
        if users.isEmpty():
            return
        files = materialize(raw_logs.with_user_id(list_folders(users, raw_root)))
        ingested_files = store.read_or_empty(bronze.INGESTED_FILES, near=users)
        new_files = materialize(
            files.filter(raw_logs.is_track_file()).join(
                ingested_files, "file_path", "left_anti"
            )
        )
        num_files = new_files.count()
        num_batches = (
            math.ceil(num_files / files_per_batch)
            if files_per_batch
            else min(num_files, 1)
        )
        for batch_index in range(num_batches):
            track_files = new_files.filter(
                F.pmod(F.xxhash64("file_path"), F.lit(num_batches)) == batch_index
            )
            label_files = files.filter(raw_logs.is_label_file()).join(
                track_files, "user_id", "left_semi"
            )
            with store.change() as change:
                _append_tracks(change, track_files, label_files, raw_root)


def _append_tracks(
    change: Change, track_files: DataFrame, label_files: DataFrame, raw_root: str
) -> None:
    logs = bronze.append_logs(
        change, materialize(track_files.unionByName(label_files)), raw_root
    )
    # A label file is re-read for each batch of its user's tracks, so its rejected lines replace the earlier ones.
    change.upsert(bronze.REJECTED_LINES, logs.rejected_lines)
    change.upsert(
        bronze.INGESTED_FILES,
        track_files.withColumn("run_no", F.lit(bronze.count_run(change))),
    )
