"""Entry points for training and evaluating the models on a directory of exported tables.

Models, predictions and metrics are saved to a new store in the shared scratch directory. Metrics are also logged.
"""

from pyspark.sql import DataFrame, SparkSession

from tracklore.models import (
    destinations,
    durations,
    recommendations,
    route_costs,
    sentiment,
    styles,
    turns,
)
from tracklore.navigation.trips import in_progress
from tracklore.operators.changes import BATCH_TIME
from tracklore.plans.archived import ArchivedLogs
from tracklore.roads import generation, network, road_map, routing
from tracklore.schemas import (
    KNOWN_PLACES,
    ROAD_NETWORK,
    ROUTE_STEPS,
    STEP_FEEDBACK,
    TRIPS,
)
from tracklore.sources.scratch import materialize
from tracklore.sources.store import scratch_store
from tracklore.sources.tables import read_table, read_tables


def next_turn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next-turn probabilities for the test tracks with the general model."""
    return turns.predict_next_turns(
        _load_turn_examples(spark, data_dir), scratch_store(spark)
    )


def cross_user_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the general turn model on held-out users and return per-fold metrics."""
    return turns.evaluate_across_users(
        _load_turn_examples(spark, data_dir), scratch_store(spark)
    )


def personal_turn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the log loss of the personal and general turn models for each user."""
    return turns.personalize(_load_turn_examples(spark, data_dir), scratch_store(spark))


def destination_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test trip's destination among the known places, as of departure."""
    trips, places = read_tables(spark, data_dir, TRIPS, KNOWN_PLACES)
    return destinations.predict_destinations(trips, places, scratch_store(spark))


def step_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a like for each test vote."""
    feedback, steps = read_tables(spark, data_dir, STEP_FEEDBACK, ROUTE_STEPS)
    return sentiment.predict_sentiment(feedback, steps, scratch_store(spark))


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test trip's personalized duration prediction with its planned and actual durations."""
    trips, steps = read_tables(spark, data_dir, TRIPS, ROUTE_STEPS)
    return durations.predict_durations(trips, steps, scratch_store(spark))


def segment_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten road segments that each user has not driven yet."""
    trips, steps = read_tables(spark, data_dir, TRIPS, ROUTE_STEPS)
    return recommendations.recommend_segments(trips, steps, scratch_store(spark))


def driver_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four driving styles based on their road types and turns."""
    features = styles.style_features(*read_tables(spark, data_dir, TRIPS, ROUTE_STEPS))
    return styles.cluster_styles(features, scratch_store(spark))


def route_cost_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn each user's routing weights: a length multiplier per road type and a penalty in meters per turn type."""
    return _learn_and_save_weights(spark, data_dir, _load_road_lines(spark, data_dir))


def habit_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each in-progress trip using its user's learned road type and turn preferences."""
    requests = in_progress(read_table(spark, data_dir, TRIPS))
    road_lines = _load_road_lines(spark, data_dir)
    return routing.habit_routes(
        requests, road_lines, _learn_and_save_weights(spark, data_dir, road_lines)
    )


def route_generation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the route generation job and return each in-progress trip with its stored steps, links and score."""
    store = scratch_store(spark, seed_dir=data_dir)
    road_lines = materialize(road_map.build_road_lines(store.read(ROAD_NETWORK)))
    return generation.generate_routes(
        store,
        road_lines,
        route_costs.learn_weights_from_trips(store, road_lines),
        BATCH_TIME,
    )


def _load_road_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        network.segment_lines_with_road_type(read_table(spark, data_dir, ROUTE_STEPS))
    )


def _learn_and_save_weights(
    spark: SparkSession, data_dir: str, road_lines: DataFrame
) -> DataFrame:
    store = scratch_store(spark, seed_dir=data_dir)
    return store.save(
        "route_cost_weights", route_costs.learn_weights_from_trips(store, road_lines)
    )


def _load_turn_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = ArchivedLogs(spark, data_dir)
    return turns.build_turn_examples(logs.gold_points, logs.tracks)
