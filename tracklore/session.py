"""SparkSession defaults and tracklore-specific Spark settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.tracklore.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 250_000

MAX_BROADCAST_ROWS = "spark.tracklore.maxBroadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle before the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The bronze layer has many small files. Overestimating their open cost would pack the large ones into a few tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Listing a few dozen partitions sequentially is faster than launching a Spark job to list them.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Keep streaming state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Unlike legacy INT96, this encoding keeps the min/max statistics that let timestamp filters skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every expression dominates the time spent building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a SparkSession with the recommended defaults. Results do not depend on these defaults."""
    builder = SparkSession.builder.appName("tracklore").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group that one task processes. Larger groups are split, never truncated."""
    return int(spark.conf.get(MAX_GROUP_ROWS, str(DEFAULT_MAX_GROUP_ROWS)))


def get_block_rows(spark: SparkSession) -> int:
    """Return the block size, in rows, for jobs that split every track.

    This is below the group limit because one task may process several blocks.
    """
    return max(1, get_max_group_rows(spark) // 8)


def get_max_broadcast_rows(spark: SparkSession) -> int:
    """Return the row limit for broadcast hints. The default is about 100 MB of narrow rows."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS, str(DEFAULT_MAX_BROADCAST_ROWS)))
