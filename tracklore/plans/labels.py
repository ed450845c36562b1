"""Assign transport modes from users' label files.

Only the most recently started label applies. Points after its end are unlabelled, even if an earlier,
longer label still covers them. Ties on start time are broken by the highest line number.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklore.functions.times import (
    SECONDS_PER_HOUR,
    clock_seconds,
    parse_diary_time,
    parse_logger_time,
)
from tracklore.operators.asof import asof_join, interval_lookup
from tracklore.operators.sequences import Sequences

LABEL_COLUMNS = ["user_id", "line_no", "start_time", "end_time", "transport_mode"]


def parse_timestamps(points: DataFrame) -> DataFrame:
    """Parse ``date_str`` and ``time_str`` into ``recorded_at``, which is null if parsing fails."""
    return points.withColumn(
        "recorded_at", parse_logger_time(F.col("date_str"), F.col("time_str"))
    )


def parse_valid_labels(raw_labels: DataFrame) -> DataFrame:
    """Parse label timestamps, keeping rows with a valid start time and a valid or null end time."""
    start = parse_diary_time(F.col("start_time"))
    end = parse_diary_time(F.col("end_time"))
    valid_labels = raw_labels.filter(
        start.isNotNull() & (end.isNotNull() | F.col("end_time").isNull())
    )
    return valid_labels.withColumns({"start_time": start, "end_time": end}).select(
        LABEL_COLUMNS
    )


def assign_transport_modes(points: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``transport_mode`` to each point based on its ``recorded_at``.

    Truncating each label at the start of the next gives disjoint intervals, so only the small label table is sorted.
    """
    closed_labels = _with_next_label(labels).filter("end_time IS NOT NULL")
    last_second = F.least(
        clock_seconds(F.col("end_time")), clock_seconds(F.col("next.start_time")) - 1
    )
    intervals = closed_labels.select(
        "user_id",
        clock_seconds(F.col("start_time")).alias("first_second"),
        last_second.alias("last_second"),
        "transport_mode",
    )
    timestamp_s = clock_seconds(F.col("recorded_at"))
    return interval_lookup(
        points, timestamp_s, intervals, ["user_id"], "transport_mode"
    )


def match_latest_labels(points: DataFrame, labels: DataFrame) -> DataFrame:
    """As-of join each point to its user's most recently started label.

    If that label has already ended, ``label_line_no`` is still set but ``transport_mode`` is null.
    """
    label_starts = labels.select(LABEL_COLUMNS).withColumnsRenamed(
        {"start_time": "recorded_at", "line_no": "label_line_no"}
    )
    point_keys = points.select("source_file", "line_no", "user_id", "recorded_at")
    joined = asof_join(
        point_keys,
        label_starts,
        ["user_id"],
        "recorded_at",
        "label_line_no",
        _hour_bucket("recorded_at"),
    )
    mode = F.when(F.col("recorded_at") <= F.col("end_time"), F.col("transport_mode"))
    return joined.select(
        *point_keys.columns, "label_line_no", mode.alias("transport_mode")
    )


def find_truncated_labels(labels: DataFrame) -> DataFrame:
    """Return labels that are truncated because the next label starts before they end."""
    truncated_seconds = clock_seconds(F.col("end_time")) - clock_seconds(
        F.col("next.start_time")
    )
    return (
        _with_next_label(labels)
        .filter(truncated_seconds > 0)
        .select(
            "user_id",
            "line_no",
            F.col("next.line_no").alias("next_line_no"),
            truncated_seconds.alias("cut_seconds"),
            (~F.col("transport_mode").eqNullSafe(F.col("next.transport_mode"))).alias(
                "mode_differs"
            ),
        )
    )


def _with_next_label(labels: DataFrame) -> DataFrame:
    label_sequences = Sequences.of(
        labels, ["user_id"], ["start_time", "line_no"], _hour_bucket("start_time")
    )
    label = F.struct("line_no", "start_time", "transport_mode")
    return label_sequences.reversed().look_back(labels, previous={"next": label})


def _hour_bucket(time_col: str) -> Column:
    return F.floor(clock_seconds(F.col(time_col)) / SECONDS_PER_HOUR)
