"""Per-user trip duration model. The target is the log ratio of actual to planned duration."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklore.functions.json_text import json_field
from tracklore.functions.times import elapsed_seconds, is_utc_weekend, utc_hour
from tracklore.models.effects import Regressor, Stage
from tracklore.models.evaluation import TEST_FROM, report_metrics
from tracklore.navigation.trips import completed, join_trip_columns
from tracklore.sources.scratch import materialize
from tracklore.sources.store import TableStore

MODEL = Regressor(
    "trip_duration_model",
    [
        Stage("traffic", ["heavy_quarters"], 1),
        Stage("time", ["hour", "is_weekend"], 3),
        Stage("length", ["length_band"], 5),
        Stage("user", ["user_id"], 2),
    ],
    max_residual=1.0,
)


def build_duration_examples(trips: DataFrame, steps: DataFrame) -> DataFrame:
    """Build labeled examples from completed trips with positive planned and actual durations."""
    heavy_traffic_s = F.when(
        json_field(F.col("attributes"), "traffic") == "heavy", F.col("duration_seconds")
    )
    planned_durations = steps.groupBy("trip_id").agg(
        F.sum("duration_seconds").alias("planned_s"),
        F.zeroifnull(F.sum(heavy_traffic_s)).alias("heavy_s"),
    )
    started_at = F.col("started_at")
    actual_s = elapsed_seconds(F.col("started_at"), F.col("ended_at"))
    return (
        join_trip_columns(
            planned_durations,
            completed(trips),
            "user_id",
            "started_at",
            actual_s.alias("actual_s"),
        )
        .filter("planned_s > 0 AND actual_s > 0")
        .withColumns(
            {
                "actual": F.log(F.col("actual_s") / F.col("planned_s")),
                "heavy_quarters": F.round(
                    4 * F.col("heavy_s") / F.col("planned_s")
                ).cast("long"),
                "length_band": F.floor(F.log2("planned_s")),
                "hour": utc_hour(started_at),
                "is_weekend": is_utc_weekend(started_at),
            }
        )
    )


def predict_durations(
    trips: DataFrame,
    steps: DataFrame,
    store: TableStore,
    test_from: datetime = TEST_FROM,
) -> DataFrame:
    """Train on trips that started before ``test_from`` and return ``predicted_s`` for the test trips."""
    examples = MODEL.start(materialize(build_duration_examples(trips, steps)))
    MODEL.fit(examples.filter(F.col("started_at") < test_from), store)
    predictions = MODEL.predict(
        examples.filter(F.col("started_at") >= test_from), store
    ).selectExpr(
        "trip_id",
        "user_id",
        "planned_s",
        "actual_s",
        "planned_s * exp(predicted) AS predicted_s",
    )
    predictions = store.save("duration_predictions", predictions)
    estimate_columns = {"plan": "planned_s", "model": "predicted_s"}
    error_exprs = (
        f"percentile_approx(abs({column} - actual_s), 0.5) AS {name}_error_s"
        for name, column in estimate_columns.items()
    )
    report_metrics(store, MODEL.name, predictions.selectExpr(*error_exprs))
    return predictions
