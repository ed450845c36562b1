"""Predict a trip's destination from the user's known places.

The model counts destinations per user at decreasing levels of context and backs off to the most specific context seen
in training. Only the top destinations per context are stored, which avoids joining a fleet's trips to all its places.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklore.functions.times import is_utc_weekend
from tracklore.models.evaluation import TEST_FROM, report_metrics
from tracklore.navigation.places import link_places
from tracklore.navigation.trips import completed
from tracklore.operators.picks import mode_per_group, top_n_per_group
from tracklore.operators.sequences import collect_ordered_list
from tracklore.sources.scratch import materialize
from tracklore.sources.store import TableStore

MODEL_NAME = "destination_model"

CONTEXT_KEYS = {
    "by_origin_and_day": ["user_id", "start", "is_weekend"],
    "by_origin": ["user_id", "start"],
}


def build_destination_examples(trips: DataFrame, places: DataFrame) -> DataFrame:
    """Build examples from completed trips that have a start time and ended at a known place."""
    linked = link_places(completed(trips).filter("started_at IS NOT NULL"), places)
    return linked.filter("dest_place_id IS NOT NULL").select(
        F.col("id").alias("trip_id"),
        "user_id",
        "started_at",
        F.coalesce("origin_place_id", F.lit("")).alias("start"),
        is_utc_weekend(F.col("started_at")).alias("is_weekend"),
        F.col("dest_place_id").alias("actual_place_id"),
    )


def fit(train_df: DataFrame, store: TableStore) -> None:
    """Save the most frequent destination per context and each user's top two destinations overall."""
    counts = train_df.groupBy("user_id", "actual_place_id").count()
    top_two = top_n_per_group(
        counts, ["user_id"], [F.desc("count"), "actual_place_id"], 2
    )
    top_places = collect_ordered_list(F.col("actual_place_id"), ["rank_no"]).alias(
        "favourites"
    )
    with store.change() as change:
        change.save(f"{MODEL_NAME}_by_user", top_two.groupBy("user_id").agg(top_places))
        for name, keys in CONTEXT_KEYS.items():
            change.save(
                f"{MODEL_NAME}_{name}",
                mode_per_group(train_df, keys, F.col("actual_place_id"), name),
            )


def predict(departures: DataFrame, store: TableStore) -> DataFrame:
    """Add ``predicted_place_id`` and the user's ``baseline_place_id``, dropping users with no history."""
    joined = departures.join(store.load(f"{MODEL_NAME}_by_user"), "user_id")
    for name, keys in CONTEXT_KEYS.items():
        joined = joined.join(store.load(f"{MODEL_NAME}_{name}"), keys, "left")
    top_place = F.get("favourites", 0)
    top_non_origin = F.get(F.array_remove("favourites", F.col("start")), 0)
    return joined.withColumns(
        {
            "baseline_place_id": top_place,
            "predicted_place_id": F.coalesce(*CONTEXT_KEYS, top_non_origin, top_place),
        }
    )


def predict_destinations(
    trips: DataFrame,
    places: DataFrame,
    store: TableStore,
    test_from: datetime = TEST_FROM,
) -> DataFrame:
    """Train on trips that started before ``test_from`` and predict destinations for the rest."""
    examples = materialize(build_destination_examples(trips, places))
    fit(examples.filter(F.col("started_at") < test_from), store)
    prediction_cols = {"baseline": "baseline_place_id", "model": "predicted_place_id"}
    predictions = predict(examples.filter(F.col("started_at") >= test_from), store)
    output_cols = ["trip_id", "user_id", "actual_place_id", *prediction_cols.values()]
    scored = store.save("destination_predictions", predictions.select(output_cols))
    accuracies = (
        f"avg(int({column} = actual_place_id)) AS {name}_accuracy"
        for name, column in prediction_cols.items()
    )
    report_metrics(store, MODEL_NAME, scored.selectExpr(*accuracies))
    return scored
