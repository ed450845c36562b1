"""Partitioned Parquet tables under a common root, with recoverable multi-table transactions.

Each table is a plain directory, ``<root>/<table>``, updated with Spark's dynamic partition overwrite. A job that
failed between two table writes would double-count its batch on restart, so a transaction has three steps:

1. Stage the new contents of the affected partitions.
2. Write a small commit marker that also records the job's progress. A failure before this point has no effect.
3. Overwrite the partitions with the staged rows. This is idempotent; the next transaction retries it after a failure.

New tables and appended batches do not affect existing data, so they are written in place and become visible on commit.
"""

import json
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklore.schemas import Table
from tracklore.sources.folders import Folder, TemporaryFolder
from tracklore.sources.partitions import (
    BATCH,
    DAY,
    PLACEHOLDER_COLUMN,
    PartitionedFolder,
    Split,
    find_empty_partitions,
)
from tracklore.sources.scratch import (
    materialize,
    run_concurrently,
    scratch_dir,
    temporary_folder,
)
from tracklore.sources.tables import empty_table, read_table, table_path

# Below this size, shuffling the staged data is faster than scanning it to check whether a shuffle is needed.
BULKY_STAGING_BYTES = 8 * 2**20


class MissingTableError(LookupError):
    """Raised when a required table has not been written."""


class UnfinishedChangeError(RuntimeError):
    """Raised when reading a table whose overwrite is in progress or was interrupted."""


@dataclass(frozen=True)
class TableMetadata:
    """A table's entry in the commit marker: schema, partitioning, last written version and appended batch count."""

    columns: dict[str, str]
    split: Split
    version: int
    batches: int = 0


@dataclass
class Marker:
    """A commit marker. ``staged`` maps each table to the staging folders of its new rows and emptied partitions."""

    tables: dict[str, TableMetadata] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)
    staged: dict[str, list[str]] = field(default_factory=dict)

    @classmethod
    def parse(cls, text: str) -> "Marker":
        fields = json.loads(text)
        tables = {
            name: TableMetadata(**meta | {"split": Split(**meta["split"])})
            for name, meta in fields["tables"].items()
        }
        return cls(**fields | {"tables": tables})


class TableStore:
    """A transactional store of tables under ``root``. Unwritten tables fall back to their export in ``seed_dir``, if any.

    Supports one writer at a time. DataFrames read from the store are valid only until their partitions are overwritten.
    """

    def __init__(self, spark: SparkSession, root: str, seed_dir: str | None = None):
        self._folder = Folder(spark, root)
        self.spark, self.root, self.seed_dir = spark, self._folder.uri, seed_dir

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Open a multi-table transaction that commits if the block exits without an error."""
        self.recover()
        change = self._current()
        previous_marker = Marker(dict(change.tables), dict(change.marks))
        yield change
        staged = change.stage()
        paths = {
            table: [folder.uri.removeprefix(self.root) for folder in folders]
            for table, folders in staged.items()
        }
        if (marker := Marker(change.tables, change.marks, paths)) != previous_marker:
            with ExitStack() as stack:
                for folder in (
                    folder for folders in staged.values() for folder in folders
                ):
                    stack.enter_context(folder.kept_on_failure())
                self._folder.publish_text(
                    _commit_marker_path(change.version), json.dumps(asdict(marker))
                )
                self._roll_forward(change.version, marker)

    def recover(self) -> None:
        """Roll the last commit forward if it was not fully applied. Only the store's single writer may call this."""
        version = self.version()
        if (marker := self._marker(version)).staged:
            self._roll_forward(version, marker)

    def read(self, table: Table, near: DataFrame | None = None) -> DataFrame:
        """Read the table's current rows; see ``Change.read``."""
        return self._current(table.name).read(table, near)

    def read_or_empty(self, table: Table, near: DataFrame | None = None) -> DataFrame:
        return self._current(table.name).read_or_empty(table, near)

    def has(self, table: Table) -> bool:
        return self._current().has(table)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Create or overwrite the named table with ``df``, commit, and return the stored rows."""
        with self.change() as change:
            return change.save(name, df)

    def load(self, name: str) -> DataFrame:
        """Read a saved table using its stored schema."""
        metadata = self._current().tables.get(name)
        return self.read(Table(name, metadata.columns if metadata else {}))

    def version(self, table: Table | None = None) -> int:
        """Return the latest committed version of the store or of ``table``, or 0 if there is none."""
        if table is None:
            return _find_latest_version(
                lambda version: self._folder.exists(_commit_marker_path(version))
            )
        metadata = self._current().tables.get(table.name)
        return metadata.version if metadata else 0

    def mark(self, name: str) -> int | None:
        """Return a progress counter that a job committed together with its tables."""
        return self._current().marks.get(name)

    def folder(self, name: str, metadata: TableMetadata) -> PartitionedFolder:
        return PartitionedFolder(
            self.spark, f"{self.root}/{name}", metadata.columns, metadata.split
        )

    def _current(self, table_to_read: str | None = None) -> "Change":
        version = self.version()
        marker = self._marker(version)
        if table_to_read in marker.staged:
            raise UnfinishedChangeError(
                f"change {version} to {self.root}/{table_to_read} is not finished; see recover()"
            )
        return Change(self, version + 1, marker.tables, marker.marks)

    def _marker(self, version: int) -> Marker:
        """Load a commit marker, clearing ``staged`` if its writes have already been applied."""
        marker = (
            Marker.parse(self._folder.read_text(_commit_marker_path(version)))
            if version
            else Marker()
        )
        return (
            replace(marker, staged={})
            if marker.staged and self._folder.exists(_done_marker_path(version))
            else marker
        )

    def _roll_forward(self, version: int, marker: Marker) -> None:
        def overwrite(name: str, *folders: str) -> None:
            metadata = marker.tables[name]
            schemas = (
                Table(name, columns).ddl
                for columns in (metadata.columns, metadata.split.types())
            )
            staged_dfs = (
                self.spark.read.schema(ddl).parquet(self.root + path)
                for ddl, path in zip(schemas, folders)
            )
            df = next(staged_dfs)
            affected_partitions = next(staged_dfs, None)
            # Rows remaining after a delete are usually staged by time partition, so they can be written without a shuffle.
            is_large = (
                metadata.split.time
                and Folder(self.spark, self.root + folders[0]).size()
                > BULKY_STAGING_BYTES
            )
            needs_shuffle = not (is_large and metadata.split.is_gathered(df))
            self.folder(name, metadata).overwrite(
                df, affected_partitions, needs_shuffle
            )

        if marker.staged:
            run_concurrently(
                self.spark,
                [
                    partial(overwrite, name, *folders)
                    for name, folders in marker.staged.items()
                ],
            )
            self._folder.publish_text(_done_marker_path(version), "")


@dataclass(frozen=True)
class _PendingWrite:
    """An uncommitted write: ``rows`` replace those with a key in ``outdated``, or the whole table if it is ``None``.

    ``ready`` is the staging folder of ``rows``, set only when they are the complete contents of their partitions.
    """

    table: Table
    rows: DataFrame
    outdated: DataFrame | None
    added_bytes: int
    may_empty: bool = True
    ready: TemporaryFolder | None = None

    def vacated(self, split: Split) -> DataFrame:
        """Return the outdated keys whose partitions may become empty. Fully replaced partitions need not be read."""
        if self.ready and not split.appended:
            return find_empty_partitions(
                self.outdated.select(split.per), self.rows.select(split.per)
            )
        return self.outdated

    def applied_to(self, df: DataFrame) -> DataFrame:
        if self.outdated is None:
            return self.rows
        return (
            df.join(self.outdated, list(self.table.key), "left_anti")
            .select(df.columns)
            .union(self.rows)
        )


@dataclass
class Change:
    """A transaction that builds the store's next version. Reads see the transaction's own writes.

    Threads may write different tables concurrently. Each write returns the stored rows, which are valid until the
    scratch scope exits.
    """

    store: TableStore
    version: int
    tables: dict[str, TableMetadata]
    marks: dict[str, int]
    _edits: dict[str, _PendingWrite] = field(default_factory=dict)
    _scans: dict[str, DataFrame] = field(default_factory=dict)

    def has(self, table: Table) -> bool:
        return (
            table.name in self.tables
            or table.name in self._edits
            or self._export(table) is not None
        )

    def stamp(self, table: Table) -> int:
        """Return a token that changes whenever the table, or the seed export that still backs it, is modified."""
        if table.name in self._edits:
            return self.version
        if table.name in self.tables:
            return self.tables[table.name].version
        return (
            -export.size() - export.modified_ms()
            if (export := self._export(table))
            else 0
        )

    def read(self, table: Table, near: DataFrame | None = None) -> DataFrame:
        """Read a required table, raising ``MissingTableError`` if it does not exist.

        ``near`` enables partition pruning: given rows with partitioning columns, only their partitions need be read.
        """
        if not self.has(table):
            raise MissingTableError(
                f"table {table.name} has not been written under {self.store.root}"
            )
        return self.read_or_empty(table, near)

    def read_or_empty(
        self, table: Table, near: DataFrame | None = None, since: Column | None = None
    ) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if the table does not exist yet.

        ``since`` is a constant timestamp used to prune earlier partitions of a time-partitioned table.
        """
        spark = self.store.spark
        if metadata := self.tables.get(table.name):
            stored_df = self._scan(table.name)
            stored_df = (
                stored_df
                if since is None
                else stored_df.filter(F.col(DAY) >= metadata.split.period_of(since))
            )
            df = (
                stored_df if near is None else metadata.split.near(stored_df, near)
            ).select(*table.columns)
        else:
            df = (
                read_table(spark, self.store.seed_dir, table)
                if self._export(table)
                else empty_table(spark, table)
            )
        return (
            self._edits[table.name].applied_to(df) if table.name in self._edits else df
        )

    def replace(self, table: Table, df: DataFrame, gather: bool = True) -> DataFrame:
        """Overwrite the whole table with ``df``. For ``gather``, see ``PartitionedFolder.overwrite``."""
        df = _cast_to_schema(table, df)
        if table.name in self.tables:
            folder, staged_df = self._stage_rows(df)
            self._edits[table.name] = _PendingWrite(
                table, staged_df, None, folder.size(), ready=folder
            )
            return staged_df
        self._create(table, *self._with_size(table, df), gather)
        self._edits.pop(table.name, None)
        return self.read(table)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table that has no declared schema, such as a report or a model."""
        return self.replace(Table(name, dict(df.dtypes)), df)

    def upsert(
        self, table: Table, df: DataFrame, dropped: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``df`` by the table's key, and delete existing rows whose key appears in ``dropped``.

        Only the affected partitions are scanned, so ``dropped`` must also include the table's partitioning columns.
        """
        if not table.key:
            raise ValueError(f"table {table.name} has no key to upsert by")
        folder, df = self._stage_rows(_cast_to_schema(table, df))
        outdated = (
            df
            if dropped is None
            else df.unionByName(dropped, allowMissingColumns=True).select(df.columns)
        )
        write = _PendingWrite(
            table, df, outdated, folder.size(), may_empty=dropped is not None
        )
        if previous := self._edits.get(table.name):
            if previous.outdated is not None and previous.table.key != table.key:
                raise ValueError(
                    f"a change must edit table {table.name} by the same columns throughout"
                )
            all_outdated = (
                None if previous.outdated is None else previous.outdated.union(outdated)
            )
            added_bytes = previous.added_bytes + write.added_bytes
            may_empty = previous.may_empty or write.may_empty
            self._edits[table.name] = _PendingWrite(
                table,
                write.applied_to(previous.rows),
                all_outdated,
                added_bytes,
                may_empty,
            )
        elif not self.has(table) or not outdated.isEmpty():
            self._edits[table.name] = (
                replace(write, ready=folder)
                if table.key == (self._split(table).per,)
                else write
            )
        return df

    def delete(self, table: Table, keys_df: DataFrame) -> None:
        """Delete rows that match ``keys_df`` on all of its columns. Partitions without a match are left untouched."""
        split, key = self._split(table), keys_df.columns
        matched_df = (
            self.read(table, near=keys_df)
            .join(keys_df, key, "left_semi")
            .withColumns(split.values())
        )
        # One row per key and partition is enough to identify the partitions to rewrite.
        delete_keys = matched_df.dropDuplicates([*key, *split.types()]).select(
            *dict.fromkeys([*key, *split.columns])
        )
        self.upsert(
            replace(table, key=tuple(key)),
            empty_table(self.store.spark, table),
            materialize(delete_keys),
        )

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` as a new batch if the table's partitioning is ``appended``; otherwise upsert by key."""
        if not table.split.appended:
            return self.upsert(table, df)
        return (
            self._add_batch(table, _cast_to_schema(table, df))
            .scan()
            .select(*table.columns)
        )

    def append_good(
        self, table: Table, df: DataFrame, is_valid: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Append valid rows without a shuffle and return the valid and rejected rows, writing each row only once.

        The table must be partitioned by a ``per`` column. The files retain any extra columns of ``df``, which are
        null in valid rows.
        """
        partition_col = table.split.per
        flagged_df = df.withColumns(
            {
                partition_col: F.when(is_valid, F.col(partition_col)),
                PLACEHOLDER_COLUMN: F.when(~is_valid, True),
            }
        )
        batch_df = replace(
            self._add_batch(table, flagged_df, gather=False), columns=dict(df.dtypes)
        ).scan_with_voids()
        valid_df = batch_df.filter(
            F.isnotnull(partition_col) & F.isnull(PLACEHOLDER_COLUMN)
        ).select(*table.columns)
        return valid_df, batch_df.filter(F.isnull(partition_col) & ~is_valid).drop(
            partition_col, PLACEHOLDER_COLUMN
        )

    def stage(self) -> dict[str, list[TemporaryFolder]]:
        """Stage pending writes to existing tables and write new tables in place."""
        jobs = [
            partial(self._stage_table, write, self._size(write.table))
            for write in self._edits.values()
        ]
        return {
            name: folders
            for name, folders in zip(
                self._edits, run_concurrently(self.store.spark, jobs)
            )
            if folders
        }

    def _stage_table(
        self, write: _PendingWrite, table_bytes: int
    ) -> list[TemporaryFolder]:
        table = write.table
        metadata = self.tables.get(write.table.name)
        if metadata is None:
            self._create(table, self.read(table), table_bytes)
            return []
        needs_repartition = (
            write.outdated is not None and metadata.split.is_outgrown_by(table_bytes)
        )
        pruning_keys = None if needs_repartition else write.outdated
        jobs = [
            lambda: (
                (write.ready, write.rows)
                if write.ready
                else self._stage_rows(self.read(table, pruning_keys))
            )
        ]
        if write.may_empty or needs_repartition or metadata.split.appended:
            partitions = self._scan(table.name).select(*metadata.split.types())
            affected = (
                partitions
                if pruning_keys is None
                else metadata.split.near(partitions, write.vacated(metadata.split))
            )
            jobs.append(partial(self._stage_rows, affected.distinct()))
        folders, (df, *_) = zip(*run_concurrently(self.store.spark, jobs))
        split = (
            metadata.split.fitted(df, table_bytes)
            if pruning_keys is None
            else metadata.split
        )
        self.tables[table.name] = TableMetadata(
            dict(table.columns), split, self.version, metadata.batches
        )
        return list(folders)

    def _create(
        self, table: Table, df: DataFrame, table_bytes: int, gather: bool = True
    ) -> None:
        metadata = TableMetadata(
            dict(table.columns), table.split.fitted(df, table_bytes), self.version
        )
        self._write_in_place(
            table, metadata, self.store.folder(table.name, metadata), df, gather
        )

    def _add_batch(
        self, table: Table, df: DataFrame, gather: bool = True
    ) -> PartitionedFolder:
        if table.name in self._edits:
            raise ValueError(
                f"a change must append to table {table.name} before it edits it"
            )
        if not (metadata := self.tables.get(table.name)):
            df, table_bytes = self._with_size(table, df)
            metadata = TableMetadata(
                dict(table.columns), table.split.fitted(df, table_bytes), self.version
            )
        metadata = replace(metadata, version=self.version, batches=metadata.batches + 1)
        batch_metadata = replace(
            metadata, split=replace(metadata.split, appended=False)
        )
        batch_folder = self.store.folder(
            f"{table.name}/{BATCH}={metadata.batches}", batch_metadata
        )
        self._write_in_place(table, metadata, batch_folder, df, gather)
        return batch_folder

    def _write_in_place(
        self,
        table: Table,
        metadata: TableMetadata,
        folder: PartitionedFolder,
        df: DataFrame,
        gather: bool,
    ) -> None:
        if self.store.version() >= self.version:
            raise FileExistsError(f"{self.store.root} was changed by another run")
        folder.write_anew(df, gather)
        self.tables[table.name] = metadata
        self._scans.pop(table.name, None)

    def _split(self, table: Table) -> Split:
        return (
            self.tables[table.name].split if table.name in self.tables else table.split
        )

    def _scan(self, name: str) -> DataFrame:
        """Return a memoized scan of the table, so its files are listed once per transaction."""
        if name not in self._scans:
            metadata = self.tables[name]
            df = self.store.folder(name, metadata).scan()
            self._scans[name] = (
                df.filter(F.col(BATCH) <= metadata.batches)
                if metadata.split.appended
                else df
            )
        return self._scans[name]

    def _stage_rows(self, df: DataFrame) -> tuple[TemporaryFolder, DataFrame]:
        folder = temporary_folder(
            self.store.spark, f"{self.store.root}/_staging", "rows"
        )
        df.write.parquet(folder.uri, "append")
        return folder, self.store.spark.read.schema(df.schema).parquet(folder.uri)

    def _with_size(self, table: Table, df: DataFrame) -> tuple[DataFrame, int]:
        """Return a new table's rows and size in bytes, staging the rows if the size is needed and no export provides it."""
        if not table.split.follows_size or self._export(table):
            return df, self._size(table)
        folder, staged_df = self._stage_rows(df)
        return staged_df, folder.size()

    def _size(self, table: Table) -> int:
        """Estimate the size in bytes of the table, or of its ``partitioned_like`` table, including pending writes."""
        table = table.partitioned_like or table
        write = self._edits.get(table.name)
        added_bytes = write.added_bytes if write else 0
        if write and write.outdated is None:
            return added_bytes
        table_folder = Folder(self.store.spark, f"{self.store.root}/{table.name}")
        source_folder = (
            table_folder if table.name in self.tables else self._export(table)
        )
        return added_bytes + (
            source_folder.size() if source_folder and table.split.follows_size else 0
        )

    def _export(self, table: Table) -> Folder | None:
        export = self.store.seed_dir and Folder(
            self.store.spark, table_path(self.store.seed_dir, table)
        )
        return export if export and export.exists() else None


def scratch_store(spark: SparkSession, seed_dir: str | None = None) -> TableStore:
    """Create a store in the shared scratch folder, for a trial run that does not modify its input."""
    return TableStore(spark, scratch_dir(spark, "store"), seed_dir)


def _cast_to_schema(table: Table, df: DataFrame) -> DataFrame:
    return df.selectExpr(
        *(f"CAST({name} AS {dtype})" for name, dtype in table.columns.items())
    )


def _commit_marker_path(version: int) -> str:
    return f"_commits/{version:010d}.json"


def _done_marker_path(version: int) -> str:
    return f"_commits/{version:010d}.done"


def _find_latest_version(version_exists: Callable[[int], bool]) -> int:
    """Find the latest of the consecutive versions 1, 2, 3, ... by exponential search, without listing them all."""
    latest, stride = 0, 1
    while version_exists(latest + stride):
        latest, stride = latest + stride, stride * 2
    while stride := stride // 2:
        if version_exists(latest + stride):
            latest += stride
    return latest
