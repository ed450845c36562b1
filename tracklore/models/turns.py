"""Next-turn prediction models.

The general model learns from motion features and all users' turns at the same location. The personal model adds
the user's own turn history at that location. Both use only the track up to the current point.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklore.functions.geo import (
    Position,
    compass_sector,
    heading_change_deg,
    map_cell_id,
)
from tracklore.functions.turns import TURN_DIRECTIONS, turn_direction
from tracklore.models.effects import Classifier, Stage
from tracklore.models.evaluation import TEST_FROM, report_metrics, is_training_track
from tracklore.operators.numbering import number_rows
from tracklore.operators.sequences import Sequences
from tracklore.plans.silver import build_track_sequences
from tracklore.sources.scratch import materialize
from tracklore.sources.store import TableStore
from tracklore.tracks.behavior import is_move

# Grid cells are about 45 m wide, small enough to distinguish a junction from its approach road.
CELLS_PER_DEGREE = 2_500

BASELINE_MODEL = Classifier("turn_baseline", [Stage("overall", [], 1)], TURN_DIRECTIONS)
GENERAL_MODEL = Classifier(
    "general_turn_model",
    [
        Stage("pace", ["step_band", "speed_band"], 2),
        Stage("steering", ["bend_band", "braking_band", "stride_band"], 3),
        Stage("spot", ["spot_y", "spot_x", "sector"], 1.5),
    ],
    TURN_DIRECTIONS,
)
PERSONAL_MODEL = Classifier(
    "personal_turn_model",
    [Stage("own_spot", ["user_id", "cell", "sector"], 3)],
    TURN_DIRECTIONS,
)

_EXAMPLE_COLUMNS = ["source_file", "point_index", "user_id", "actual"]
_PROBABILITY_COLUMNS = [f"p_{turn}" for turn in TURN_DIRECTIONS]
_PREDICTION_COLUMNS = [
    *_EXAMPLE_COLUMNS,
    *_PROBABILITY_COLUMNS,
    "baseline_loss",
    "loss",
]


def build_turn_examples(
    gold_points: DataFrame, tracks: Sequences | None = None
) -> DataFrame:
    """Return the features, track start time and ``actual`` turn label for each move that is followed by another."""
    tracks = tracks or build_track_sequences(gold_points)
    heading, speed = (
        F.when(is_move(), F.col(name)) for name in ("heading_deg", "speed_mps")
    )
    track_start = F.when(F.col("point_index") == 0, F.col("recorded_at"))
    lagged = tracks.look_back(
        gold_points,
        {"heading_before": heading, "speed_before": speed, "track_start": track_start},
    )
    moves = tracks.reversed().look_back(
        lagged.filter(is_move()), {"next_heading": heading}
    )

    label = turn_direction(
        heading_change_deg(F.col("heading_deg"), F.col("next_heading"))
    )
    heading_change = heading_change_deg(F.col("heading_before"), F.col("heading_deg"))
    features = {
        "step_band": F.floor(F.log2("step_distance_m") * 1.5),
        "speed_band": F.floor(F.log2(F.col("speed_mps") + 0.25)),
        "bend_band": _bucketize(heading_change, -87.5, 87.5, 7),
        "braking_band": _bucketize(
            F.log2(F.try_divide("speed_mps", "speed_before")), -1.25, 0.75, 4
        ),
        "stride_band": _bucketize(F.col("step_distance_m"), 10.0, 40.0, 1),
        "spot_y": F.floor(F.col("latitude") * CELLS_PER_DEGREE),
        "spot_x": F.floor(F.col("longitude") * CELLS_PER_DEGREE),
        "cell": map_cell_id(Position.named()),
        "sector": compass_sector(F.col("heading_deg")),
    }
    examples = moves.filter("next_heading IS NOT NULL").withColumns(
        {"actual": label, **features}
    )
    return materialize(examples.select(*_EXAMPLE_COLUMNS, "track_start", *features))


def predict_next_turns(
    examples: DataFrame, store: TableStore, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Train the general model on tracks that started before ``test_from`` and return test set probabilities."""
    train_examples, test_examples = _split(examples, test_from)
    _fit(train_examples, store)
    predictions = store.save(
        "turn_predictions", _score(test_examples, store).select(_PREDICTION_COLUMNS)
    )
    report_metrics(store, GENERAL_MODEL.name, predictions.agg(*_mean_losses()))
    return predictions.select(*_EXAMPLE_COLUMNS, *_PROBABILITY_COLUMNS)


def personalize(
    examples: DataFrame, store: TableStore, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Fit the personal model on top of the general model and return both log losses for each user in the test set."""
    train_examples, test_examples = _split(examples, test_from)
    _fit(train_examples, store)
    PERSONAL_MODEL.fit(_score(train_examples, store), store)
    general_predictions = _score(test_examples, store).withColumns(
        {f"general_{name}": F.col(name) for name in _PROBABILITY_COLUMNS}
    )
    personal_predictions = PERSONAL_MODEL.predict(
        general_predictions, store
    ).withColumn("personal_loss", PERSONAL_MODEL.log_loss())
    score_columns = [
        *_PROBABILITY_COLUMNS,
        *(f"general_{name}" for name in _PROBABILITY_COLUMNS),
        "loss",
        "personal_loss",
    ]
    user_losses = (
        store.save(
            "personal_turn_predictions",
            personal_predictions.select(*_EXAMPLE_COLUMNS, *score_columns),
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("test_examples"),
            F.avg("loss").alias("general_log_loss"),
            F.avg("personal_loss").alias("personal_log_loss"),
        )
    )
    train_counts = train_examples.groupBy("user_id").agg(
        F.count("*").alias("train_examples")
    )
    return train_counts.join(user_losses, "user_id", "right").fillna(
        {"train_examples": 0}
    )


def evaluate_across_users(
    examples: DataFrame, store: TableStore, num_folds: int = 5
) -> DataFrame:
    """Run k-fold cross-validation of the general model, grouped by user, and return the log losses per fold.

    The fold is added to every stage's grouping keys, so the models for all folds are trained in the same passes.
    """
    users = number_rows(examples.select("user_id").distinct(), ["user_id"], "user_no")
    examples = examples.join(
        users.select(
            "user_id", (F.col("user_no") % num_folds).cast("int").alias("fold")
        ),
        "user_id",
    )
    other_folds = F.array_remove(F.lit(list(range(num_folds))), F.col("fold"))
    models = [_with_fold_key(model) for model in (BASELINE_MODEL, GENERAL_MODEL)]
    _fit(examples.withColumn("fold", F.explode(other_folds)), store, *models)
    predictions = _score(examples, store, *models).select("fold", *_PREDICTION_COLUMNS)
    return (
        store.save("held_out_turn_predictions", predictions)
        .groupBy("fold")
        .agg(
            F.count_distinct("user_id").alias("user_count"),
            F.count("*").alias("example_count"),
            *_mean_losses(),
        )
    )


def _bucketize(
    value: Column, lower_bound: float, upper_bound: float, num_buckets: int
) -> Column:
    return F.width_bucket(value, F.lit(lower_bound), F.lit(upper_bound), num_buckets)


def _split(examples: DataFrame, test_from: datetime) -> tuple[DataFrame, DataFrame]:
    is_training = is_training_track(F.col("track_start"), test_from)
    return examples.filter(is_training), examples.filter(~is_training)


def _with_fold_key(model: Classifier) -> Classifier:
    stages = [stage._replace(keys=["fold", *stage.keys]) for stage in model.stages]
    return replace(model, name=f"held_out_{model.name}", stages=stages)


def _fit(
    examples: DataFrame,
    store: TableStore,
    baseline_model: Classifier = BASELINE_MODEL,
    general_model: Classifier = GENERAL_MODEL,
) -> None:
    baseline_model.fit(baseline_model.start(examples), store)
    general_model.fit(
        baseline_model.predict(baseline_model.start(examples), store), store
    )


def _score(
    examples: DataFrame,
    store: TableStore,
    baseline_model: Classifier = BASELINE_MODEL,
    general_model: Classifier = GENERAL_MODEL,
) -> DataFrame:
    baseline_predictions = baseline_model.predict(
        baseline_model.start(examples), store
    ).withColumn("baseline_loss", baseline_model.log_loss())
    return general_model.predict(baseline_predictions, store).withColumn(
        "loss", general_model.log_loss()
    )


def _mean_losses() -> list[Column]:
    return [
        F.avg("baseline_loss").alias("baseline_log_loss"),
        F.avg("loss").alias("model_log_loss"),
    ]
