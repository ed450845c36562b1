"""Lazy views of each layer over archived logger tables, for analyses that do not need persisted layers."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklore.operators.sequences import Sequences
from tracklore.plans.gold import mask_speed_outliers
from tracklore.plans.labels import (
    assign_transport_modes,
    parse_timestamps,
    parse_valid_labels,
)
from tracklore.plans.silver import clean_traces, summarize_trips, build_track_sequences
from tracklore.schemas import MODE_LABELS, TRACK_POINTS
from tracklore.sources.tables import read_table


class ArchivedLogs:
    """Lazy layer views over the ``track_points`` and ``mode_labels`` tables in a directory.

    Cleaning and any downstream per-track analysis share a single shuffle. Unless ``with_modes`` is set,
    labels are not read and ``transport_mode`` is always null.
    """

    def __init__(self, spark: SparkSession, data_dir: str, with_modes: bool = False):
        self._spark = spark
        self._data_dir = data_dir
        self._with_modes = with_modes

    @cached_property
    def points(self) -> DataFrame:
        return parse_timestamps(read_table(self._spark, self._data_dir, TRACK_POINTS))

    @cached_property
    def labels(self) -> DataFrame:
        return parse_valid_labels(read_table(self._spark, self._data_dir, MODE_LABELS))

    @cached_property
    def tracks(self) -> Sequences:
        return build_track_sequences(self.points)

    @cached_property
    def bronze(self) -> DataFrame:
        if self._with_modes:
            return assign_transport_modes(self.points, self.labels)
        return self.points.withColumn("transport_mode", F.lit(None).cast("string"))

    @cached_property
    def traces(self) -> DataFrame:
        return clean_traces(self.bronze, self.tracks)

    @cached_property
    def trips(self) -> DataFrame:
        return summarize_trips(self.traces)

    @cached_property
    def gold_points(self) -> DataFrame:
        """Gold rows without the trip totals and start/end flags."""
        return mask_speed_outliers(self.traces)
