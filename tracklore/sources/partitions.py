"""Partitioned Parquet datasets built on Spark's partition discovery, pruning and dynamic overwrite."""

import hashlib
import math
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklore.functions.times import SECONDS_PER_DAY, time_slot
from tracklore.operators.joins import broadcast_if_small
from tracklore.sources.folders import Folder

BATCH, DAY, SLICE = "batch", "day", "slice"

# Dynamic overwrite only replaces partitions that receive rows. To clear one, write a placeholder row with this flag.
PLACEHOLDER_COLUMN = "_void"

# Maximum size of a single-partition table. Above it, the partition count doubles with every fourfold size increase.
_ONE_PARTITION_BYTES = 16 * 1024

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_listing_lock = threading.Lock()


def partitions_for(table_bytes: int) -> int:
    """Return the target partition count for a table of the given size.

    Listing cost grows with partition count and update cost with partition size, so both scale with the square root
    of the table size: 64 partitions for 50 MB, 256 for 1 GB and 8,192 for 1 TB.
    """
    return 2 ** math.ceil(math.log(max(1, table_bytes / _ONE_PARTITION_BYTES), 4))


def find_empty_partitions(
    partitions_df: DataFrame, populated_df: DataFrame
) -> DataFrame:
    """Return the distinct partitions in ``partitions_df`` but not in ``populated_df``. Both may contain duplicates.

    Avoids ``subtract``, which runs as a join: Spark assumes such a narrow input is small and broadcasts all its rows.
    """
    combined_df = partitions_df.withColumn("_filled", F.lit(False)).union(
        populated_df.withColumn("_filled", F.lit(True))
    )
    flagged_df = combined_df.groupBy(partitions_df.columns).agg(
        F.bool_or("_filled").alias("_filled")
    )
    return flagged_df.filter("NOT _filled").drop("_filled")


@dataclass(frozen=True)
class Split:
    """A table's partitioning scheme. Defaults to a single partition.

    - ``time``: timestamp column used to partition by period, so a batch only touches recent partitions.
    - ``hashed``: key columns used to hash-partition the table, or each period, into slices.
    - ``per``: column to partition by directly, with one partition per distinct value.
    - ``bucketed``: whether slices are also Spark buckets, so joins on the hash key avoid shuffling the table.
    - ``appended``: whether each appended batch gets its own directory, so appends never rewrite existing data.

    ``fitted`` derives the remaining fields from the table size.
    """

    time: str | None = None
    hashed: Sequence[str] = ()
    per: str | None = None
    bucketed: bool = False
    appended: bool = False
    partitions: int = 1
    days: int = 1
    slices: int = 1

    @property
    def follows_size(self) -> bool:
        return bool(self.time or self.hashed)

    @property
    def columns(self) -> list[str]:
        """The source columns that determine a row's partition."""
        return [name for name in (self.time, *self.hashed, self.per) if name]

    def fitted(self, df: DataFrame, table_bytes: int) -> "Split":
        """Return this scheme sized for the table.

        As the table grows, periods shrink to one day before they are subdivided into hash slices.
        """
        if not self.follows_size:
            return self
        target_partitions = partitions_for(table_bytes)
        distinct_days = 1
        if self.time:
            distinct_days = (
                df.agg(
                    F.approx_count_distinct(
                        time_slot(F.col(self.time), SECONDS_PER_DAY)
                    )
                ).first()[0]
                or 1
            )
        slices = max(1, target_partitions // distinct_days) if self.hashed else 1
        return replace(
            self,
            partitions=target_partitions,
            days=math.ceil(distinct_days / target_partitions),
            slices=slices,
        )

    def is_outgrown_by(self, table_bytes: int) -> bool:
        return self.follows_size and partitions_for(table_bytes) > self.partitions

    def types(self) -> dict[str, str]:
        """Return the data type of each partition column, outermost first."""
        return {
            name: {BATCH: "int", DAY: "date", SLICE: "int"}.get(name, "string")
            for name in self.values()
        }

    def values(self) -> dict[str, Column]:
        """Return the expression that computes each partition column. Null timestamps map to the Unix epoch."""
        exprs = {BATCH: F.lit(0)} if self.appended else {}
        if self.per:
            return exprs | {self.per: F.col(self.per)}
        if self.time:
            exprs[DAY] = self.period_of(F.col(self.time))
        if self.hashed or not self.time:
            # This matches Spark's bucket ID formula, so each slice of a bucketed table is exactly one bucket.
            exprs[SLICE] = (
                F.pmod(F.hash(*self.hashed), F.lit(self.slices))
                if self.hashed
                else F.lit(0)
            )
        return exprs

    def period_of(self, timestamp: Column) -> Column:
        """Return the start date of the period containing ``timestamp``."""
        period = F.zeroifnull(time_slot(timestamp, self.days * SECONDS_PER_DAY))
        return F.date_from_unix_date((period * self.days).cast("int"))

    def is_gathered(self, df: DataFrame) -> bool:
        """Return whether writing ``df`` without a shuffle yields at most one file per task plus one per partition."""
        partition = F.struct(
            *(expr.alias(name) for name, expr in self.values().items())
        )
        files_df = df.select(
            F.spark_partition_id().alias("task"), partition.alias("folder")
        ).distinct()
        return files_df.agg(
            F.count("*") <= F.count_distinct("task") + F.count_distinct("folder")
        ).first()[0]

    def near(self, scan_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Prune ``scan_df`` to the partitions of ``lookup_df``, using only the partition columns derivable from it.

        Dynamic partition pruning requires a filter on the build side, hence the always-true ``count > 0`` predicate.
        """
        source_columns = {
            DAY: [self.time],
            SLICE: self.hashed if self.slices > 1 else [None],
            self.per: [self.per],
        }
        derivable_columns = {
            name
            for name, columns in source_columns.items()
            if set(columns) <= set(lookup_df.columns)
        }
        exprs = {
            name: expr
            for name, expr in self.values().items()
            if name in derivable_columns
        }
        if not exprs:
            return scan_df
        keys_df = (
            lookup_df.groupBy(*(expr.alias(name) for name, expr in exprs.items()))
            .count()
            .filter("count > 0")
        )
        # Days and slices have bounded cardinality and are safe to broadcast; ``per`` values are unbounded.
        return scan_df.join(
            broadcast_if_small(keys_df) if self.per else F.broadcast(keys_df),
            list(exprs),
            "left_semi",
        )


@dataclass(frozen=True)
class PartitionedFolder:
    """A partitioned Parquet dataset with schema ``columns`` at ``path``, which does not have to exist yet."""

    spark: SparkSession
    path: str
    columns: dict[str, str]
    split: Split

    def scan(self) -> DataFrame:
        """Read all rows with their partition columns, excluding placeholder rows."""
        df = (
            self.spark.table(self._in_catalog(recover=True))
            if self.split.bucketed
            else self.scan_with_voids()
        )
        return df.filter(F.isnull(PLACEHOLDER_COLUMN)).drop(PLACEHOLDER_COLUMN)

    def scan_with_voids(self) -> DataFrame:
        with _limit_listing_parallelism(self.spark):
            return self.spark.read.schema(self._ddl()).parquet(self.path)

    def write_anew(self, df: DataFrame, gather: bool = True) -> None:
        """Replace the entire dataset with ``df``, clearing any data left by an interrupted write."""
        if Folder(self.spark, self.path).exists():
            self.overwrite(
                df.limit(0), self.scan_with_voids().select(*self.split.types())
            )
        self.overwrite(df, gather=gather)

    def overwrite(
        self, df: DataFrame, partitions_df: DataFrame | None = None, gather: bool = True
    ) -> None:
        """Overwrite the partitions present in ``df`` and clear any others in ``partitions_df``. This is idempotent.

        ``gather`` rebalances the data so that a small partition is written as one file and a large one is spread
        across tasks. It is unnecessary when each task already holds only a few partitions.
        """
        partition_columns = list(self.split.types())
        output_df = df.withColumns(self.split.values())
        if partitions_df is not None:
            placeholders_df = find_empty_partitions(
                partitions_df, output_df.select(partition_columns)
            ).withColumn(PLACEHOLDER_COLUMN, F.lit(True))
            output_df = output_df.unionByName(placeholders_df, allowMissingColumns=True)
        if gather and (self.split.follows_size or self.split.per):
            output_df = output_df.hint("rebalance", *partition_columns)
        if self.split.bucketed:
            insert_df = (
                output_df
                if PLACEHOLDER_COLUMN in output_df.columns
                else output_df.withColumn(PLACEHOLDER_COLUMN, F.lit(None))
            )
            insert_df.select(
                *self.columns, PLACEHOLDER_COLUMN, *partition_columns
            ).write.insertInto(self._in_catalog(), overwrite=True)
        else:
            output_df.write.option("partitionOverwriteMode", "dynamic").parquet(
                self.path, "overwrite", partitionBy=partition_columns
            )

    def _ddl(self) -> str:
        columns = self.columns | {PLACEHOLDER_COLUMN: "boolean"} | self.split.types()
        return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())

    def _in_catalog(self, recover: bool = False) -> str:
        """Register the dataset as an external table and return its name. Spark only buckets catalog tables."""
        table_name = f"tracklore_{hashlib.sha256(f'{self.path} {self.split.slices}'.encode()).hexdigest()[:24]}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({self._ddl()}) USING parquet"
            " OPTIONS (path :path, partitionOverwriteMode 'dynamic')"
            f" PARTITIONED BY ({', '.join(self.split.types())})"
            f" CLUSTERED BY ({', '.join(self.split.hashed)}) INTO {self.split.slices} BUCKETS",
            {"path": self.path},
        )
        if recover:
            self.spark.catalog.recoverPartitions(table_name)
        return table_name


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit directory listing to two tasks per core, unless the session sets its own parallelism.

    By default Spark runs one task per directory, whose overhead in time and result size far exceeds the listing itself.
    """
    with _listing_lock:
        if is_default := spark.conf.get(LISTING_PARALLELISM_KEY, None) is None:
            spark.conf.set(
                LISTING_PARALLELISM_KEY, 2 * spark.sparkContext.defaultParallelism
            )
        try:
            yield
        finally:
            if is_default:
                spark.conf.unset(LISTING_PARALLELISM_KEY)
