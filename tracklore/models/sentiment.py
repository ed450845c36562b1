"""Predict the probability that a user likes a route step, including on roads they have never rated."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklore.functions.json_text import read_json
from tracklore.models.effects import Classifier, Stage
from tracklore.models.evaluation import TEST_FROM, area_under_roc, report_metrics
from tracklore.navigation.feedback import VOTE_KEY, get_latest_votes
from tracklore.navigation.trips import TURN_MANEUVERS, is_turn
from tracklore.schemas import SENTIMENTS
from tracklore.sources.scratch import materialize
from tracklore.sources.store import TableStore

MODEL = Classifier(
    "step_sentiment_model",
    [
        Stage("traffic", ["traffic"], 2),
        Stage("road", ["road_type", "turn"], 6),
        Stage("taste", ["user_id", "road_type"], 3),
        Stage("segment", ["segment_id"], 5),
    ],
    SENTIMENTS,
)


def build_vote_examples(feedback: DataFrame, steps: DataFrame) -> DataFrame:
    """Join the latest votes to their step features, dropping votes with no matching step."""
    turn = F.coalesce(
        *(F.when(is_turn(turn_type), turn_type) for turn_type in TURN_MANEUVERS)
    )
    step_features = steps.select(
        F.col("id").alias("step_id"), "segment_id", turn.alias("turn"), "attributes"
    )
    return (
        get_latest_votes(feedback)
        .join(step_features, "step_id")
        .withColumn(
            "road",
            read_json(F.lower("attributes"), "struct<road_type:string,traffic:string>"),
        )
        .selectExpr(
            *VOTE_KEY,
            "created_at",
            "sentiment AS actual",
            "segment_id",
            "turn",
            "road.*"
        )
    )


def predict_sentiment(
    feedback: DataFrame,
    steps: DataFrame,
    store: TableStore,
    test_from: datetime = TEST_FROM,
) -> DataFrame:
    """Train on votes created before ``test_from`` and return ``p_liked`` for the test votes."""
    examples = MODEL.start(materialize(build_vote_examples(feedback, steps)))
    MODEL.fit(examples.filter(F.col("created_at") < test_from), store)
    predictions = MODEL.predict(
        examples.filter(F.col("created_at") >= test_from), store
    )
    predictions = store.save(
        "sentiment_predictions",
        predictions.selectExpr(*VOTE_KEY, "actual = 'liked' AS liked", "p_liked"),
    )
    report_metrics(store, MODEL.name, area_under_roc(predictions, "p_liked", "liked"))
    return predictions
