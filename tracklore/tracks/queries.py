"""Track analysis queries that run on a directory of exported tables."""

from pyspark.sql import DataFrame, SparkSession

from tracklore.plans.archived import ArchivedLogs
from tracklore.sources.scratch import scratch_dir
from tracklore.sources.store import scratch_store
from tracklore.tracks import behavior, places, repetition, segments, shapes, stays


def track_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's bounding box for map display."""
    return shapes.compute_bounding_boxes(ArchivedLogs(spark, data_dir).traces)


def track_geojson_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each track to JSON Lines as a saved route with a GeoJSON line geometry."""
    logs = ArchivedLogs(spark, data_dir)
    routes = shapes.saved_routes(logs.traces, logs.tracks)
    return shapes.export_json_lines(routes, f"{scratch_dir(spark, 'export')}/routes")


def track_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each track with a 10 m tolerance and return the retained points."""
    logs = ArchivedLogs(spark, data_dir)
    return shapes.simplify(logs.traces, logs.tracks)


def infer_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the map cells in which a user's tracks start or end at least three times."""
    return places.cluster_places_by_grid(
        places.extract_endpoints(ArchivedLogs(spark, data_dir).traces)
    )


def density_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each user's track endpoints with DBSCAN, so places are not split at grid boundaries."""
    return places.cluster_places_by_density(
        places.extract_endpoints(ArchivedLogs(spark, data_dir).traces)
    )


def track_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return per-track features: turn counts by type, entry heading and start hour."""
    logs = ArchivedLogs(spark, data_dir)
    return scratch_store(spark).save(
        "track_behavior", behavior.track_behavior(logs.gold_points, logs.tracks)
    )


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return per-user travel features."""
    logs = ArchivedLogs(spark, data_dir, with_modes=True)
    return scratch_store(spark).save(
        "user_features", behavior.user_features(logs.gold_points, logs.tracks)
    )


def mode_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split tracks into legs with a single transport mode."""
    logs = ArchivedLogs(spark, data_dir, with_modes=True)
    return segments.mode_legs(logs.gold_points, logs.tracks)


def gap_split_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split tracks into journeys at recording gaps of more than 20 minutes."""
    logs = ArchivedLogs(spark, data_dir)
    return segments.split_journeys(logs.gold_points, logs.tracks)


def stay_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stay points: stops of at least 20 minutes within 50 m while the track keeps recording."""
    return stays.detect_stay_points(ArchivedLogs(spark, data_dir).traces)


def route_repeatability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how closely users repeat their route between the same two locations."""
    return repetition.route_repeatability(ArchivedLogs(spark, data_dir).traces)


def route_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each user's tracks into families that follow the same route."""
    return repetition.cluster_route_families(ArchivedLogs(spark, data_dir).traces)


def similar_tracks_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of tracks from different users that follow nearly the same route."""
    return repetition.find_shared_routes(ArchivedLogs(spark, data_dir).traces)
