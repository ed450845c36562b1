"""Tests for held-out accuracy, data leakage, and behaviour without training data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import grid_town
from tests.support import (
    assert_same_rows,
    make_dataframe,
    override_hot_key_threshold,
    instant,
    records,
    run_sql,
    run_named_sql,
)
from tracklore.functions.turns import TURN_DIRECTIONS
from tracklore.models import (
    destinations,
    durations,
    queries,
    route_costs,
    sentiment,
    styles,
    turns,
)
from tracklore.models.evaluation import TEST_FROM
from tracklore.models.recommendations import recommend_segments
from tracklore.plans.archived import ArchivedLogs
from tracklore.roads import matching, network, routing
from tracklore.schemas import (
    GPS_TRACES,
    KNOWN_PLACES,
    ROUTE_STEPS,
    STEP_FEEDBACK,
    TRIPS,
)
from tracklore.sources.scratch import materialize
from tracklore.sources.tables import read_tables

BEFORE_ANY_DATA = instant("2000-01-01")
PROBABILITIES = [f"p_{turn}" for turn in TURN_DIRECTIONS]


@pytest.fixture(scope="module")
def gold(spark, sample):
    return materialize(ArchivedLogs(spark, sample, with_modes=True).gold_points)


@pytest.fixture(scope="module")
def turn_examples(gold):
    return turns.build_turn_examples(gold)


@pytest.fixture(scope="module")
def true_turns(sample) -> pd.DataFrame:
    return run_named_sql("next_turns", sample).to_pandas()


def baseline_loss(training: pd.DataFrame, test: pd.DataFrame) -> float:
    class_priors = (
        training["actual"].value_counts().reindex(TURN_DIRECTIONS, fill_value=0) + 1
    ) / (len(training) + 4)
    return -np.log(test["actual"].map(class_priors)).mean()


def mean_loss(predictions: pd.DataFrame) -> float:
    return -np.log(
        [row[f"p_{row['actual']}"] for row in predictions.to_dict("records")]
    ).mean()


def test_turn_model_beats_class_priors_on_held_out_tracks(
    store, turn_examples, true_turns
):
    predictions = turns.predict_next_turns(turn_examples, store).toPandas()
    training = true_turns[true_turns["is_training"]]
    test = true_turns[~true_turns["is_training"]]
    assert (
        len(
            predictions.merge(
                test, on=["source_file", "point_index", "user_id", "actual"]
            )
        )
        == len(predictions)
        == len(test)
    )
    assert (predictions[PROBABILITIES] > 0).all(axis=None) and np.allclose(
        predictions[PROBABILITIES].sum(axis=1), 1
    )
    assert mean_loss(predictions) < 0.85 * baseline_loss(training, test)
    (metrics,) = store.load("general_turn_model_metrics").collect()
    assert tuple(metrics) == pytest.approx(
        (baseline_loss(training, test), mean_loss(predictions))
    )


def test_turn_features_do_not_depend_on_later_points(spark, gold, turn_examples):
    with override_hot_key_threshold(spark, 10):
        truncated_examples = turns.build_turn_examples(gold.where("point_index < 12"))
    assert (
        truncated_examples.count() > 1_000
        and truncated_examples.exceptAll(turn_examples).isEmpty()
    )


def test_turn_probabilities_are_uniform_without_training_data(store, turn_examples):
    predictions = turns.predict_next_turns(turn_examples, store, BEFORE_ANY_DATA)
    assert predictions.select(PROBABILITIES).distinct().collect() == [(0.25,) * 4]


def test_turn_model_generalizes_to_unseen_users(store, turn_examples, true_turns):
    fold_metrics = records(turns.evaluate_across_users(turn_examples, store), "fold")
    predictions = store.load("held_out_turn_predictions").toPandas()
    folds = pd.factorize(true_turns["user_id"], sort=True)[0] % 5
    assert [row["fold"] for row in fold_metrics] == list(range(5))
    for row in fold_metrics:
        training = true_turns[folds != row["fold"]]
        test = true_turns[folds == row["fold"]]
        held_out = predictions[predictions["fold"] == row["fold"]]
        assert set(held_out["user_id"]) == set(test["user_id"])
        assert (row["user_count"], row["example_count"]) == (
            test["user_id"].nunique(),
            len(test),
        )
        assert row["baseline_log_loss"] == pytest.approx(baseline_loss(training, test))
        assert (
            pytest.approx(mean_loss(held_out))
            == row["model_log_loss"]
            < 0.9 * row["baseline_log_loss"]
        )


def test_personalization_reduces_log_loss_and_leaves_cold_start_users_unchanged(
    store, turn_examples
):
    relabelled_user_id = F.when(
        F.col("track_start") >= "2024-12-20", "newcomer"
    ).otherwise(F.col("user_id"))
    user_metrics = (
        turns.personalize(
            turn_examples.withColumn("user_id", relabelled_user_id), store
        )
        .toPandas()
        .set_index("user_id")
    )
    gain = user_metrics["general_log_loss"] - user_metrics["personal_log_loss"]
    assert np.average(gain, weights=user_metrics["test_examples"]) > 0
    assert (user_metrics.loc["newcomer", "train_examples"], gain["newcomer"]) == (0, 0)


def test_destination_model_beats_most_frequent_baseline_without_label_leakage(
    spark, store, sample
):
    trips, places = read_tables(spark, sample, TRIPS, KNOWN_PLACES)
    predictions = destinations.predict_destinations(trips, places, store)
    assert_same_rows(
        predictions.drop("predicted_place_id"),
        run_named_sql("favourite_destinations", sample),
    )
    (metrics,) = store.load("destination_model_metrics").collect()
    assert (
        metrics.model_accuracy
        == predictions.where("predicted_place_id = actual_place_id").count()
        / predictions.count()
    )
    assert metrics.model_accuracy >= metrics.baseline_accuracy + 0.1

    unlabelled = destinations.build_destination_examples(trips, places).drop(
        "actual_place_id"
    )
    unlabelled_predictions = destinations.predict(
        unlabelled.where(F.col("started_at") >= TEST_FROM), store
    )
    assert_same_rows(
        *(
            df.select("trip_id", "predicted_place_id")
            for df in (unlabelled_predictions, predictions)
        )
    )


def test_sentiment_model_ranks_held_out_likes_above_dislikes(spark, store, sample):
    feedback, steps = read_tables(spark, sample, STEP_FEEDBACK, ROUTE_STEPS)
    predictions = materialize(sentiment.predict_sentiment(feedback, steps, store))
    test_votes_sql = "SELECT step_id, user_id, sentiment = 'liked' AS liked FROM votes WHERE created_at >= '2024-10-01'"
    assert_same_rows(
        predictions.drop("p_liked"),
        run_sql(test_votes_sql, sample, votes=run_named_sql("counted_votes", sample)),
    )
    pdf = predictions.toPandas()
    pairwise_signs = np.sign(
        np.subtract.outer(
            *(pdf["p_liked"][mask].to_numpy() for mask in (pdf["liked"], ~pdf["liked"]))
        )
    )
    auc = (pairwise_signs.mean() + 1) / 2
    assert auc > 0.62 and store.load("step_sentiment_model_metrics").first()[
        0
    ] == pytest.approx(auc, abs=0.005)

    is_test_like = (F.col("created_at") >= TEST_FROM) & (F.col("sentiment") == "liked")
    flipped_feedback = feedback.withColumn(
        "sentiment", F.when(is_test_like, "disliked").otherwise(F.col("sentiment"))
    )
    assert_same_rows(
        sentiment.predict_sentiment(flipped_feedback, steps, store).drop("liked"),
        predictions.drop("liked"),
    )


def test_duration_model_beats_planned_duration_and_falls_back_to_it_without_training_data(
    spark, store, sample
):
    trips, steps = read_tables(spark, sample, TRIPS, ROUTE_STEPS)
    predictions = durations.predict_durations(trips, steps, store)
    assert_same_rows(
        predictions.drop("predicted_s"), run_named_sql("later_trip_durations", sample)
    )
    pdf = predictions.toPandas()
    errors = (
        pdf[["predicted_s", "planned_s"]].sub(pdf["actual_s"], axis=0).abs().median()
    )
    assert errors["predicted_s"] < 0.7 * errors["planned_s"]
    assert (
        durations.predict_durations(trips, steps, store, BEFORE_ANY_DATA)
        .where("predicted_s != planned_s")
        .isEmpty()
    )


def test_recommendations_are_unseen_ranked_and_beat_popularity_baseline(
    spark, store, sample
):
    recommendations = recommend_segments(
        *read_tables(spark, sample, TRIPS, ROUTE_STEPS), store
    ).toPandas()
    driven = (
        run_named_sql("driven_steps", sample)
        .select(["user_id", "segment_id", "started_at"])
        .to_pandas()
        .dropna()
    )
    training = driven[driven["started_at"] < TEST_FROM]
    test = driven[driven["started_at"] >= TEST_FROM]
    popular = (
        training.groupby("segment_id")["user_id"]
        .nunique()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    model_hits = baseline_hits = 0
    for user, seen in training.groupby("user_id")["segment_id"]:
        unseen = popular[~popular.isin(seen)]
        suggested = recommendations[recommendations["user_id"] == user].sort_values(
            "rank_no"
        )
        assert (
            list(suggested["rank_no"]) == list(range(1, 11))
            and suggested["score"].is_monotonic_decreasing
        )
        assert (
            suggested["segment_id"].is_unique
            and suggested["segment_id"].isin(unseen).all()
        )
        test_segments = test["segment_id"][test["user_id"] == user]
        model_hits += suggested["segment_id"].isin(test_segments).sum()
        baseline_hits += unseen[:10].isin(test_segments).sum()
    assert model_hits > baseline_hits
    assert store.load("segment_recommendations_metrics").collect() == [
        (model_hits, baseline_hits)
    ]


def test_four_style_clusters_explain_substantial_variance(spark, sample):
    clusters = queries.driver_style_clusters(spark, sample)
    assert_same_rows(clusters.drop("style"), run_named_sql("style_features", sample))
    pdf = clusters.toPandas()
    scaled = (pdf[styles.FEATURE_COLUMNS] - pdf[styles.FEATURE_COLUMNS].mean()) / pdf[
        styles.FEATURE_COLUMNS
    ].std()
    within_cluster_sse = (
        ((scaled - scaled.groupby(pdf["style"]).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert (
        set(pdf["style"]) == {0, 1, 2, 3}
        and within_cluster_sse <= 0.65 * (scaled**2).to_numpy().sum()
    )


def test_identical_users_share_one_style(spark, store):
    identical_users = spark.createDataFrame(
        [(user, *[0.1] * 5) for user in "abc"], ["user_id", *styles.FEATURE_COLUMNS]
    )
    assert {
        row.style
        for row in styles.cluster_styles(identical_users, store, restarts=1).collect()
    } == {0}
    assert store.load("driving_styles").first().user_count == 3


def test_highway_detours_lower_the_learned_highway_weight(spark):
    paths = {
        "keen": [(0, 3), *((x, 4) for x in range(5)), (4, 3)],
        "wary": [(x, 3) for x in range(5)],
    }
    trips = [
        {"id": f"{user} {n}", "user_id": user, "status": "completed"}
        for user in paths
        for n in range(30)
    ]
    breadcrumbs = [
        point
        for trip in trips
        for point in grid_town.simulate_trip(trip["id"], paths[trip["user_id"]])
    ]
    lines = materialize(
        network.segment_lines_with_road_type(
            make_dataframe(spark, ROUTE_STEPS, grid_town.all_roads())
        )
    )
    choices = route_costs.build_junction_choices(
        make_dataframe(spark, TRIPS, trips),
        make_dataframe(spark, GPS_TRACES, breadcrumbs),
        lines,
    )
    choices = materialize(choices)
    highway_user, direct_user = records(route_costs.learn_weights(choices), "user_id")
    assert (highway_user["choice_count"], direct_user["choice_count"]) == (
        30 * 6,
        30 * 4,
    )
    assert highway_user["highway_weight"] < 0.5 * highway_user["residential_weight"]
    assert (
        direct_user["highway_weight"] > highway_user["highway_weight"]
        and direct_user["right_turn_m"] > highway_user["right_turn_m"]
    )
    with override_hot_key_threshold(spark, 500):
        distributed_weights = route_costs.learn_weights(choices)
    assert_same_rows(distributed_weights, route_costs.learn_weights(choices))


def test_learned_weights_beat_distance_baseline_on_held_out_trips(spark, sample):
    trips, steps, breadcrumbs = read_tables(
        spark, sample, TRIPS, ROUTE_STEPS, GPS_TRACES
    )
    lines = materialize(network.segment_lines_with_road_type(steps))
    is_test = F.col("started_at") >= TEST_FROM
    choices = materialize(
        route_costs.build_junction_choices(trips.where(~is_test), breadcrumbs, lines)
    )
    weights = materialize(route_costs.learn_weights(choices))
    driven = (
        matching.driven_paths(breadcrumbs, lines)
        .toPandas()
        .groupby("trip_id")["segment_id"]
        .apply(set)
    )

    def compute_mean_jaccard(route_weights):
        routes = routing.habit_routes(
            trips.where(is_test), lines, route_weights
        ).collect()
        pairs = [
            (set(route.segment_ids or ()), driven[route.trip_id])
            for route in routes
            if route.trip_id in driven
        ]
        return np.mean(
            [
                len(predicted & actual) / len(predicted | actual)
                for predicted, actual in pairs
            ]
        )

    assert compute_mean_jaccard(weights) > 1.25 * compute_mean_jaccard(weights.limit(0))
