"""Entry points that run the layer jobs and reports on a directory of exported tables.

Jobs write to a new store in the shared scratch directory, and results are read back from that store.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklore.operators.changes import BATCH_TIME
from tracklore.plans import bronze, gold, labels, layers, profiling, silver, warehouse
from tracklore.plans.archived import ArchivedLogs
from tracklore.schemas import RAW_FILES
from tracklore.sources import raw_logs, tree
from tracklore.sources.scratch import materialize, scratch_dir
from tracklore.sources.store import TableStore, scratch_store
from tracklore.sources.tables import read_table

RESUME_CUTOFF = datetime(2024, 7, 1, tzinfo=UTC)
LATE_ARRIVAL_CUTOFF = datetime(2024, 12, 1, tzinfo=UTC)


def raw_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the track, label and unrecognized files in each user's raw directory."""
    return raw_logs.build_file_inventory(
        tree.archive_listing(read_table(spark, data_dir, RAW_FILES))
    )


def label_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the well-formed lines of all label files into typed intervals."""
    raw_root = _restore_raw_files(read_table(spark, data_dir, RAW_FILES))
    label_files = materialize(
        tree.list_tree(spark, raw_root).filter(raw_logs.is_label_file())
    )
    parsed = raw_logs.parse_label_lines(tree.read_lines(label_files, raw_root))
    return raw_logs.filter_valid_lines(parsed).select(labels.LABEL_COLUMNS)


def raw_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return all malformed track and label lines with their rejection reason."""
    archive = read_table(spark, data_dir, RAW_FILES)
    track_lines = raw_logs.parse_track_lines(
        tree.archive_lines(archive.filter(raw_logs.is_track_file()))
    )
    label_lines = raw_logs.parse_label_lines(
        tree.archive_lines(archive.filter(raw_logs.is_label_file()))
    )
    rejects = raw_logs.rejected_lines(track_lines).unionByName(
        raw_logs.rejected_lines(label_lines)
    )
    return scratch_store(spark).save(bronze.REJECTED_LINES.name, rejects)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw directory tree and return the bronze table."""
    store = scratch_store(spark)
    layers.run_layer(
        "bronze", store, _restore_raw_files(read_table(spark, data_dir, RAW_FILES))
    )
    return store.read(bronze.BRONZE)


def bronze_resume(
    spark: SparkSession, data_dir: str, cutoff: datetime = RESUME_CUTOFF
) -> DataFrame:
    """Ingest files in two runs split at ``cutoff``, and return each user's row counts and run number."""
    archive = read_table(spark, data_dir, RAW_FILES)
    store = scratch_store(spark)
    raw_root = _restore_raw_files(archive.filter(F.col("modified_at") < cutoff))
    layers.run_layer("bronze", store, raw_root)
    tree.restore_archive(archive.filter(F.col("modified_at") >= cutoff), raw_root)
    layers.run_layer("bronze", store, raw_root)
    return bronze.summarize_users(store)


def raw_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three layers on the raw directory tree and return the gold table."""
    store = scratch_store(spark)
    layers.run_all_layers(
        store, _restore_raw_files(read_table(spark, data_dir, RAW_FILES))
    )
    return store.read(gold.GOLD)


def layer_incremental_refresh(
    spark: SparkSession, data_dir: str, cutoff: datetime = LATE_ARRIVAL_CUTOFF
) -> DataFrame:
    """Refresh the layers with late-arriving files and return the silver trips, flagging those that were rebuilt."""
    archive = read_table(spark, data_dir, RAW_FILES)
    store = scratch_store(spark)
    raw_root = _restore_raw_files(archive.filter(F.col("modified_at") < cutoff))
    layers.run_all_layers(store, raw_root)
    tree.restore_archive(archive.filter(F.col("modified_at") >= cutoff), raw_root)
    users = layers.refresh_layers(store, raw_root).withColumn("refreshed", F.lit(True))
    trips = store.read(silver.SILVER_TRIPS)
    return trips.join(users, "user_id", "left").select(
        *trips.columns, F.isnotnull("refreshed").alias("refreshed")
    )


def label_asof_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point with its user's most recently started label and the resulting transport mode."""
    logs = ArchivedLogs(spark, data_dir)
    return labels.match_latest_labels(logs.points, logs.labels)


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labels that are truncated by a later, overlapping label."""
    return labels.find_truncated_labels(ArchivedLogs(spark, data_dir).labels)


def silver_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored silver points: validated, deduplicated by track and time, with distance, speed and heading."""
    return _build_silver_store(spark, data_dir).read(silver.SILVER_TRACES)


def silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored silver trips, one per cleaned track."""
    return _build_silver_store(spark, data_dir).read(silver.SILVER_TRIPS)


def gold_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored gold points, with speed outliers masked and trip totals and start/end flags added."""
    store = _build_silver_store(spark, data_dir)
    layers.run_layer("gold", store)
    return store.read(gold.GOLD)


def gold_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the stored gold table, ordered by track and time."""
    preview_cols = [
        "user_id",
        "source_file",
        "recorded_at",
        "latitude",
        "longitude",
        "speed_mps",
        "transport_mode",
    ]
    return gold.preview(gold_trajectories(spark, data_dir).select(preview_cols))


def warehouse_raw_load(
    spark: SparkSession, data_dir: str, load_time: datetime = BATCH_TIME
) -> DataFrame:
    """Load and return the bronze rows that meet the warehouse constraints: complete and unique by track and time."""
    with scratch_store(spark).change() as change:
        loaded = warehouse.load_raw_points(
            change, ArchivedLogs(spark, data_dir, with_modes=True).bronze, load_time
        )
    return loaded.drop("id")


def warehouse_trip_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver trips into the warehouse and return the loaded rows."""
    with scratch_store(spark).change() as change:
        loaded = warehouse.load_trips(
            change, materialize(ArchivedLogs(spark, data_dir).trips)
        )
    return _flag_overflow(loaded)


def warehouse_point_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver points into the warehouse and return them with their trip foreign key."""
    store = _build_silver_store(spark, data_dir)
    with store.change() as change:
        warehouse.load_trips(change, store.read(silver.SILVER_TRIPS))
        loaded = warehouse.load_points(change, store.read(silver.SILVER_TRACES))
    return _flag_overflow(loaded).drop("id")


def warehouse_training_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the gold points into the warehouse and return them with their trip foreign key."""
    store = _build_silver_store(spark, data_dir)
    layers.run_layer("gold", store)
    with store.change() as change:
        warehouse.load_trips(change, store.read(silver.SILVER_TRIPS))
        loaded = warehouse.load_points(
            change, store.read(gold.GOLD), warehouse.WAREHOUSE_TRAINING_POINTS
        )
    return _flag_overflow(loaded).drop("id")


def cascade_delete_tracks(
    spark: SparkSession, data_dir: str, min_points: int = 10
) -> DataFrame:
    """Cascade-delete trips with too few points or overflowed values, and return warehouse row counts per track."""
    store = _build_silver_store(spark, data_dir)
    layers.run_layer("gold", store)
    with store.change() as change:
        trips = materialize(
            warehouse.load_trips(change, store.read(silver.SILVER_TRIPS))
        )
        warehouse.load_points(change, store.read(silver.SILVER_TRACES))
        warehouse.load_points(
            change, store.read(gold.GOLD), warehouse.WAREHOUSE_TRAINING_POINTS
        )
    counts_before = materialize(
        warehouse.count_rows_per_trip(store).selectExpr(
            "trip_id", "all_rows AS rows_before"
        )
    )
    warehouse.delete_trips(
        store,
        trips.filter((F.col("point_count") < min_points) | (F.size("overflowed") > 0)),
    )
    counts = counts_before.join(
        warehouse.count_rows_per_trip(store), "trip_id", "left"
    ).fillna(0)
    return trips.join(counts, F.col("id") == F.col("trip_id")).selectExpr(
        "source_file",
        "user_id",
        "trip_id",
        "trip_rows = 0 AS deleted",
        "trip_rows",
        "point_rows",
        "training_rows",
        "rows_before - all_rows AS removed_rows",
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points dropped or masked during cleaning, by user and reason."""
    logs = ArchivedLogs(spark, data_dir, with_modes=True)
    return profiling.build_cleaning_audit(logs.points, logs.traces)


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, trips and users in each layer."""
    logs = ArchivedLogs(spark, data_dir)
    traces = materialize(logs.traces)
    trips = silver.summarize_trips(traces)
    tables = {
        "silver_traces": traces,
        "silver_trips": trips,
        "gold": gold.build_training_points(traces, trips),
    }
    return profiling.compute_layer_sizes({"bronze": logs.bronze, **tables})


def mode_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per transport mode, including unlabelled trips."""
    return profiling.count_trips_by_mode(
        ArchivedLogs(spark, data_dir, with_modes=True).trips
    )


def speed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the speed distribution before and after masking outliers."""
    steps = materialize(
        ArchivedLogs(spark, data_dir).traces.select("speed_mps", "step_distance_m")
    )
    return profiling.speed_summary(
        {"silver": steps, "gold": gold.mask_speed_outliers(steps)}
    )


def speed_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed quantiles per transport mode in a single pass."""
    return profiling.approximate_speed_quantiles(
        ArchivedLogs(spark, data_dir, with_modes=True).gold_points
    )


def travel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trips, users, kilometres and hours by month and mode, with subtotals."""
    return profiling.travel_totals(ArchivedLogs(spark, data_dir, with_modes=True).trips)


def cell_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coverage per map cell: the point count and approximate distinct track and user counts."""
    return profiling.compute_cell_coverage(ArchivedLogs(spark, data_dir).traces)


def _restore_raw_files(archive: DataFrame) -> str:
    raw_root = scratch_dir(archive.sparkSession, "raw")
    tree.restore_archive(archive, raw_root)
    return raw_root


def _build_silver_store(spark: SparkSession, data_dir: str) -> TableStore:
    logs = ArchivedLogs(spark, data_dir, with_modes=True)
    store = scratch_store(spark)
    silver.publish_silver(store, logs.bronze, tracks=logs.tracks)
    return store


def _flag_overflow(df: DataFrame) -> DataFrame:
    return df.withColumn("overflow", F.size("overflowed") > 0).drop("overflowed")
