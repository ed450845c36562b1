"""Train/test splitting and model evaluation metrics."""

import logging
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklore.functions.times import clock_seconds
from tracklore.sources.store import TableStore

log = logging.getLogger(__name__)

# Default train/test cutoff: records that start before this time are used for training, the rest for testing.
TEST_FROM = datetime(2024, 10, 1, tzinfo=UTC)

SCORE_BINS = 10_000


def is_training_track(track_start: Column, test_from: datetime) -> Column:
    """Return whether a track's timezone-naive start time, interpreted as UTC, is before ``test_from``."""
    return clock_seconds(track_start) < test_from.timestamp()


def report_metrics(store: TableStore, model_name: str, metrics: DataFrame) -> None:
    """Save a small metrics DataFrame as ``<model_name>_metrics`` and log each row."""
    for row in store.save(f"{model_name}_metrics", metrics).collect():
        log.info("%s: %s", model_name, row.asDict())


def area_under_roc(df: DataFrame, probability_col: str, label_col: str) -> DataFrame:
    """Return one ``area_under_roc`` row, null unless both classes occur. Scores are binned to avoid a full sort."""
    bins = df.groupBy(F.floor(F.col(probability_col) * SCORE_BINS).alias("bin")).agg(
        F.count_if(label_col).cast("double").alias("positives"),
        F.count_if(~F.col(label_col)).cast("double").alias("negatives"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("bin")) - F.col("negatives") / 2
    )
    auc = F.try_divide(
        F.sum(F.col("positives") * F.col("beaten")),
        F.sum("positives") * F.sum("negatives"),
    )
    return bins.withColumn("beaten", negatives_below).agg(auc.alias("area_under_roc"))
