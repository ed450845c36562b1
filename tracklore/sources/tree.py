"""Distributed listing and reading of a directory tree of text files.

Spark's built-in text source keeps the whole listing on the driver, skips empty files and names that start with
a dot or an underscore, and provides no line numbers. Here the listing is a DataFrame, so a join can filter
files before they are opened, and large files are read in blocks by parallel tasks.
"""

import math
import posixpath
from collections.abc import Iterator
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklore.sources.folders import Folder

BLOCK_BYTES = 16 * 2**20
TASK_BYTES = 64 * 2**20

_LISTING_SCHEMA = pa.schema(
    {"file_path": pa.string(), "size_bytes": pa.int64(), "modified_us": pa.int64()}
)
_BLOCK_KEY = ["file_path", "block_start"]


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """List ``file_path``, ``size_bytes`` and ``modified_at`` for every file under a top-level folder of ``root``.

    The root, its folders and their subfolders are listed in three stages, with a repartition between stages.
    """
    root_entry = _to_folder_entries(spark.range(1, numPartitions=1).selectExpr("''"))
    top_folders = _expand_folders(
        root_entry, Folder(spark, root).uri, recursive=False
    ).filter("size_bytes IS NULL")
    return list_folders(top_folders.select("file_path"), root)


def list_folders(folders: DataFrame, root: str) -> DataFrame:
    """List the files under the named top-level folders, with the same schema as ``list_tree``."""
    uri = Folder(folders.sparkSession, root).uri
    num_partitions = folders.sparkSession.sparkContext.defaultParallelism
    children = _expand_folders(
        _to_folder_entries(folders).repartition(num_partitions, "file_path"),
        uri,
        recursive=False,
    )
    listing = _expand_folders(
        children.repartition(num_partitions, "file_path"), uri, recursive=True
    ).filter("size_bytes IS NOT NULL")
    return listing.select(
        "file_path",
        "size_bytes",
        F.timestamp_micros("modified_us").alias("modified_at"),
    )


def read_lines(
    listing: DataFrame, root: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read the listed files into one row per line: ``file_path``, zero-based ``line_index`` and ``line_text``."""
    spark = listing.sparkSession
    uri = Folder(spark, root).uri
    total_bytes, max_file_bytes = listing.agg(
        F.sum("size_bytes"), F.max("size_bytes")
    ).first()
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil((total_bytes or 0) / TASK_BYTES),
    )
    block_starts = F.sequence(F.lit(0), F.col("size_bytes") - 1, F.lit(block_bytes))
    blocks = listing.filter("size_bytes > 0").withColumn(
        "block_start", F.explode(block_starts)
    )

    def read_block_text(selected_blocks: DataFrame) -> DataFrame:
        return _read_blocks(
            selected_blocks.repartitionByRange(num_partitions, *_BLOCK_KEY),
            uri,
            block_bytes,
        )

    blocks_with_offsets = blocks.select(
        *_BLOCK_KEY, F.lit(0).cast("long").alias("lines_before")
    )
    if (max_file_bytes or 0) > block_bytes:
        # Only multi-block files are read twice; the first pass counts the lines in each block.
        large_file_blocks = read_block_text(
            blocks.filter(F.col("size_bytes") > block_bytes).select(*_BLOCK_KEY)
        )
        line_counts = large_file_blocks.select(
            *_BLOCK_KEY, F.regexp_count("text", F.lit("\n")).alias("lines")
        )
        cumulative_lines = F.sum("lines").over(
            Window.partitionBy("file_path").orderBy("block_start")
        )
        offsets = line_counts.select(
            *_BLOCK_KEY, (cumulative_lines - F.col("lines")).alias("lines_before")
        )
        blocks_with_offsets = (
            blocks.select(*_BLOCK_KEY)
            .join(offsets, _BLOCK_KEY, "left")
            .fillna({"lines_before": 0})
        )
    return _split_lines(read_block_text(blocks_with_offsets))


def archive_listing(archive: DataFrame) -> DataFrame:
    """Return the equivalent of ``list_tree`` for an archive table with one row per file."""
    size = F.octet_length("file_text").cast("long").alias("size_bytes")
    return archive.filter(F.col("file_path").contains("/")).select(
        "file_path", size, "modified_at"
    )


def archive_lines(archive: DataFrame) -> DataFrame:
    """Return the equivalent of ``read_lines`` for an archive table with one row per file."""
    return _split_lines(
        archive.selectExpr("file_path", "0L AS lines_before", "file_text AS text")
    )


def restore_archive(archive: DataFrame, root: str) -> None:
    """Write archived files under ``root``. Task retries are idempotent."""
    uri = Folder(archive.sparkSession, root).uri

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = open_file_system(uri)
        for batch in batches:
            for path, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if not {"", ".", ".."}.isdisjoint(path.split("/")):
                    raise ValueError(
                        f"archived path {path!r} does not lie below the root"
                    )
                filesystem.create_dir(posixpath.dirname(f"{base_path}/{path}"))
                with filesystem.open_output_stream(
                    f"{base_path}/{path}", compression=None
                ) as stream:
                    stream.write(text.as_buffer())
            yield pa.record_batch({"files": [batch.num_rows]})

    files = archive.select("file_path", "file_text")
    files.mapInArrow(write_files, "files bigint").write.format("noop").mode(
        "append"
    ).save()


def open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))


def _to_folder_entries(folders: DataFrame) -> DataFrame:
    return folders.selectExpr("*", "bigint(null) AS size", "bigint(null) AS time").toDF(
        *_LISTING_SCHEMA.names
    )


def _expand_folders(entries: DataFrame, uri: str, recursive: bool) -> DataFrame:
    """Replace each folder in a listing (an entry with a null size) with its contents."""

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = open_file_system(uri)
        for batch in batches:
            yield batch.filter(batch["size_bytes"].is_valid()).cast(_LISTING_SCHEMA)
            children = (
                (
                    entry.path[len(base_path) :].lstrip("/"),
                    entry.size,
                    (entry.mtime_ns or 0) // 1_000,
                )
                for path in batch["file_path"]
                .filter(batch["size_bytes"].is_null())
                .to_pylist()
                for entry in filesystem.get_file_info(
                    fs.FileSelector(f"{base_path}/{path}", recursive=recursive)
                )
            )
            for chunk in batched(children, 10_000):
                yield pa.record_batch(
                    list(map(list, zip(*chunk))), schema=_LISTING_SCHEMA
                )

    return entries.mapInArrow(
        expand_batches, "file_path string, size_bytes bigint, modified_us bigint"
    )


def _split_lines(df: DataFrame) -> DataFrame:
    """Split ``text`` into lines on LF or CRLF. A trailing newline does not produce an extra line."""
    lines = F.split(F.replace("text", F.lit("\r\n"), F.lit("\n")), "\n")
    is_unterminated = ~F.col("text").endswith("\n") & (F.col("text") != "")
    split_df = df.select(
        "file_path",
        "lines_before",
        lines.alias("lines"),
        is_unterminated.alias("open_end"),
    )
    content_lines = F.slice(
        "lines", 1, F.size("lines") - 1 + F.col("open_end").cast("int")
    )
    return split_df.select(
        "file_path", "lines_before", F.posexplode(content_lines)
    ).selectExpr("file_path", "lines_before + pos AS line_index", "col AS line_text")


def _read_blocks(blocks: DataFrame, uri: str, block_bytes: int) -> DataFrame:
    """Add a ``text`` column containing the complete lines that start within each block."""

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = open_file_system(uri)
        for batch in batches:
            emitted_rows, texts, buffered_bytes = 0, [], 0
            for path, block_start in zip(
                batch["file_path"].to_pylist(), batch["block_start"].to_pylist()
            ):
                with filesystem.open_input_file(f"{base_path}/{path}") as file:
                    start, end = _find_line_start(file, block_start), _find_line_start(
                        file, block_start + block_bytes
                    )
                    texts.append(
                        file.read_at(end - start, start).decode(errors="replace")
                    )
                buffered_bytes += end - start
                if (
                    buffered_bytes >= block_bytes
                    or emitted_rows + len(texts) == batch.num_rows
                ):
                    yield batch.slice(emitted_rows, len(texts)).append_column(
                        "text", pa.array(texts, pa.string())
                    )
                    emitted_rows = emitted_rows + len(texts)
                    texts = []
                    buffered_bytes = 0

    return blocks.mapInArrow(read_batches, f"{blocks.schema.toDDL()}, text string")


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the offset of the first line starting at or after ``offset``, or the file size if there is none."""
    size = file.size()
    while 0 < offset < size:
        chunk = file.read_at(4_096, offset - 1)
        if (newline_index := chunk.find(b"\n")) >= 0:
            return offset + newline_index
        offset += len(chunk)
    return min(offset, size)
