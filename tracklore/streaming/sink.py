"""Structured Streaming source and sink helpers for the table store.

Breadcrumbs and feedback can arrive weeks late and must still be processed, so no watermark could safely evict
their state. Per-row state is therefore kept in stored tables rather than on the executors.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tracklore.navigation.accounts import exclude_erased
from tracklore.operators.joins import choose_join_hint, filter_to_batch_range
from tracklore.schemas import Table
from tracklore.sources.partitions import Split
from tracklore.sources.scratch import materialize, scratch_scope
from tracklore.sources.store import Change, TableStore

BY_RECORDING_DAY = Split(time="recorded_at", appended=True)

# Approximate broadcast size of an integer ID plus a boolean flag, relative to a narrow row.
_ID_RANGE_WIDTH = 0.5


def read_stream(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the table's declared schema."""
    reader = spark.readStream.schema(table.ddl)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def write_stream_to_store(
    stream: DataFrame,
    store: TableStore,
    name: str,
    apply_batch: Callable[[Change, DataFrame], object],
) -> DataStreamWriter:
    """Return a writer that applies each batch to the store exactly once. The caller sets a trigger and starts it.

    Spark retries a batch after a failure. The batch ID is committed together with the table changes, so a batch that
    was already committed is skipped. Rows belonging to erased accounts are filtered out.
    """
    last_batch_key = f"last_batch_of_{name}"

    def apply_once(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(), store.change() as change:
            last_committed_id = change.marks.get(last_batch_key, -1)
            if batch_id < last_committed_id:
                raise RuntimeError(
                    f"the checkpoint of stream {name} is older than the tables in {store.root}"
                )
            if batch_id > last_committed_id:
                apply_batch(change, exclude_erased(change, batch))
                change.marks[last_batch_key] = batch_id

    writer = stream.writeStream.foreachBatch(apply_once)
    return writer.option("checkpointLocation", f"{store.root}/_streams/{name}")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def deduplicate_batch(change: Change, batch: DataFrame, *tables: Table) -> DataFrame:
    """Deduplicate the batch by ``id`` and drop rows whose ID already exists in any of ``tables``.

    A redelivered row is identical to the original, so only the batch's partitions are searched. The lookup is fastest
    when IDs increase in arrival order. As long as duplicates are few, only the IDs and duplicate rows are shuffled.
    """
    seen_ids = reduce(
        DataFrame.union,
        (change.read_or_empty(table, near=batch).select("id") for table in tables),
    )
    seen_in_range = filter_to_batch_range(seen_ids, batch, "id").selectExpr(
        "id", "true AS _is_seen"
    )
    grouped_ids = seen_in_range.union(batch.selectExpr("id", "false")).groupBy("id")
    id_counts = grouped_ids.agg(
        F.count("*").alias("copies"), F.bool_or("_is_seen").alias("_is_seen")
    )
    duplicate_ids = materialize(id_counts.filter("copies > 1").drop("copies"))
    flagged = batch.join(
        duplicate_ids.hint(choose_join_hint(duplicate_ids, _ID_RANGE_WIDTH)),
        "id",
        "left",
    )
    unique_rows = flagged.filter("_is_seen IS NULL AND id IS NOT NULL")
    return unique_rows.union(
        flagged.filter("NOT _is_seen OR id IS NULL").dropDuplicates(["id"])
    ).drop("_is_seen")
