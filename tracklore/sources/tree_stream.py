"""A streaming source that emits the top-level folders that have received new files.

Spark's file source lists every file on the driver for each micro-batch, and skips names that start with a dot or an
underscore. This source scans folders instead and uses the scan time as its offset. Tasks compute a change token
(``stamp``) per watched folder: its modification time, which advances whenever a file arrives, regardless of the
file's own timestamp. Streaming deduplication then drops tokens that were already seen. Object stores have no folder
modification times, so there the token is a hash of the folder's listing.
"""

import time
from collections.abc import Iterator, Sequence
from hashlib import blake2b

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tracklore.sources.folders import Folder
from tracklore.sources.tree import open_file_system

# Another file may arrive within the same mtime tick, so a folder modified this recently is always treated as changed.
SETTLE_SECONDS = 60
# Change tokens expire after this long, which bounds the state size and rechecks every folder periodically.
STATE_TTL = "7 days"

_SCAN_SCHEMA = "folder string, scanned_us bigint"


def stream_changed_folders(spark: SparkSession, root: str, subfolder: str) -> DataFrame:
    """Emit each top-level ``folder`` of ``root`` whenever its ``subfolder`` may contain new files."""
    uri = Folder(spark, root).uri

    def add_change_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = open_file_system(uri)
        for batch in batches:
            folder_infos = filesystem.get_file_info(
                [
                    f"{base_path}/{name}/{subfolder}"
                    for name in batch["folder"].to_pylist()
                ]
            )
            tokens = [
                _change_token(filesystem, *scan)
                for scan in zip(folder_infos, batch["scanned_us"].to_pylist())
            ]
            yield batch.append_column("stamp", pa.array(tokens, pa.string()))

    spark.dataSource.register(FolderScanDataSource)
    scans = (
        spark.readStream.format(FolderScanDataSource.name()).option("root", uri).load()
    )
    repartitioned_df = scans.repartition(
        spark.sparkContext.defaultParallelism, "folder"
    )
    tokens_df = repartitioned_df.mapInArrow(
        add_change_tokens, f"{_SCAN_SCHEMA}, stamp string"
    ).filter("stamp IS NOT NULL")
    watermarked_df = tokens_df.withColumn(
        "scanned_at", F.timestamp_micros("scanned_us")
    ).withWatermark("scanned_at", STATE_TTL)
    return watermarked_df.dropDuplicatesWithinWatermark(["folder", "stamp"]).select(
        "folder"
    )


class FolderScanDataSource(DataSource):
    """A data source that emits one row per top-level folder of the ``root`` option on every trigger."""

    @classmethod
    def name(cls) -> str:
        return "tracklore_folder_scans"

    def schema(self) -> str:
        return _SCAN_SCHEMA

    def streamReader(self, schema: object) -> DataSourceStreamReader:
        return _ScanReader(self.options["root"])


class _ScanReader(DataSourceStreamReader):
    """A stream reader whose offset is the scan time. A scan replayed after a failure sees the tree's current state."""

    def __init__(self, uri: str):
        self._uri = uri

    def initialOffset(self) -> dict:
        return {"scanned_us": 0}

    def latestOffset(self) -> dict:
        return {"scanned_us": time.time_ns() // 1_000}

    def partitions(self, start: dict, end: dict) -> Sequence[InputPartition]:
        return [InputPartition(end["scanned_us"])]

    def read(self, partition: InputPartition) -> Iterator[tuple[str, int]]:
        filesystem, base_path = open_file_system(self._uri)
        entries = filesystem.get_file_info(fs.FileSelector(base_path))
        return (
            (entry.base_name, partition.value)
            for entry in entries
            if entry.type == fs.FileType.Directory
        )


def _change_token(
    filesystem: fs.FileSystem, folder: fs.FileInfo, scanned_us: int
) -> str | None:
    if folder.type != fs.FileType.Directory:
        return None
    if not folder.mtime_ns:
        names = sorted(
            entry.base_name
            for entry in filesystem.get_file_info(fs.FileSelector(folder.path))
        )
        return blake2b("/".join(names).encode(), digest_size=16).hexdigest()
    is_settled = folder.mtime_ns // 1_000 < scanned_us - SETTLE_SECONDS * 1_000_000
    return str(folder.mtime_ns) if is_settled else f"unsettled at {scanned_us}"
