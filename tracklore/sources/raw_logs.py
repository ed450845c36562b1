"""Parsers for GPS logger track files and transport mode label files.

Each user directory contains tracks at ``<user>/Trajectory/*.plt`` and an optional label file, ``<user>/labels.txt``.
The parsers keep every non-blank line after the header and flag malformed lines with a reject ``reason``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklore.functions.text import is_blank, null_if_empty, parse_numeral
from tracklore.functions.times import parse_diary_time, parse_logger_time

# Path pattern, header length and field order for each file format.
TRACK_FOLDER = "Trajectory"
TRACK_PATH_PATTERN = rf"\A[^/]+/{TRACK_FOLDER}/[^/]*\.plt\z"
TRACK_HEADER_LINES = 6
TRACK_FIELDS = (
    "latitude",
    "longitude",
    "unused",
    "altitude_feet",
    "day_number",
    "date_str",
    "time_str",
)
LABEL_PATH_PATTERN = r"\A[^/]+/labels\.txt\z"
LABEL_HEADER_LINES = 1
LABEL_FIELDS = ("start_time", "end_time", "transport_mode")

_TRACK_NUMERIC_FIELDS = ("latitude", "longitude", "altitude_feet")


def is_track_file() -> Column:
    return F.col("file_path").rlike(TRACK_PATH_PATTERN)


def is_label_file() -> Column:
    return F.col("file_path").rlike(LABEL_PATH_PATTERN)


def label_file_path() -> Column:
    """Return the expected label file path for each row's ``user_id``."""
    return F.concat("user_id", F.lit("/labels.txt"))


def with_user_id(files_df: DataFrame) -> DataFrame:
    """Add ``user_id`` from the file's top-level directory name, preserving leading zeros."""
    return files_df.withColumn("user_id", F.substring_index("file_path", "/", 1))


def build_file_inventory(listing_df: DataFrame) -> DataFrame:
    """Summarize each user's files using only the listing metadata."""
    return (
        with_user_id(listing_df)
        .groupBy("user_id")
        .agg(
            F.count_if(is_track_file()).alias("track_files"),
            F.bool_or(is_label_file()).alias("has_labels"),
            F.count_if(~is_track_file() & ~is_label_file()).alias("other_files"),
            F.sum(F.when(is_track_file(), F.col("size_bytes")).otherwise(0)).alias(
                "track_bytes"
            ),
            F.max("modified_at").alias("last_modified"),
        )
    )


def parse_track_lines(lines_df: DataFrame) -> DataFrame:
    """Parse track lines into typed columns. Empty numeric fields become null; ranges are not validated here."""
    raw_fields = {
        name: F.get("fields", index) for index, name in enumerate(TRACK_FIELDS)
    }
    parsed_df = _split_fields(lines_df, TRACK_HEADER_LINES, ",").withColumns(
        {name: parse_numeral(raw_fields[name]) for name in _TRACK_NUMERIC_FIELDS}
        | {name: raw_fields[name] for name in ("date_str", "time_str")}
        | {
            "recorded_at": parse_logger_time(
                raw_fields["date_str"], raw_fields["time_str"]
            )
        }
    )
    bad_lat, bad_lon, bad_altitude = (
        _is_unparseable(name, raw_fields[name]) for name in _TRACK_NUMERIC_FIELDS
    )
    return _with_reject_reason(
        parsed_df,
        F.when(F.size("fields") != len(TRACK_FIELDS), "field_count")
        .when(bad_lat | bad_lon | bad_altitude, "bad_number")
        .when(F.col("recorded_at").isNull(), "bad_time"),
    )


def parse_label_lines(lines_df: DataFrame) -> DataFrame:
    """Parse label lines into typed columns. The end time and mode may be empty; the mode is not normalized."""
    raw_fields = {
        name: F.get("fields", index) for index, name in enumerate(LABEL_FIELDS)
    }
    parsed_df = _split_fields(lines_df, LABEL_HEADER_LINES, "\t").withColumns(
        {
            "start_time": parse_diary_time(raw_fields["start_time"]),
            "end_time": parse_diary_time(raw_fields["end_time"]),
            "transport_mode": null_if_empty(raw_fields["transport_mode"]),
        }
    )
    bad_time = F.col("start_time").isNull() | _is_unparseable(
        "end_time", raw_fields["end_time"]
    )
    return _with_reject_reason(
        parsed_df,
        F.when(F.size("fields") != len(LABEL_FIELDS), "field_count").when(
            bad_time, "bad_time"
        ),
    )


def filter_valid_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NULL").drop("reason", "line_text")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("reason IS NOT NULL").select(
        "file_path", "line_no", "reason", "line_text"
    )


def _split_fields(lines_df: DataFrame, header_lines: int, separator: str) -> DataFrame:
    data_lines_df = lines_df.filter(
        (F.col("line_index") >= header_lines) & ~is_blank(F.col("line_text"))
    )
    return with_user_id(data_lines_df).select(
        "user_id",
        "file_path",
        (F.col("line_index") - header_lines).alias("line_no"),
        "line_text",
        F.split("line_text", separator).alias("fields"),
    )


def _is_unparseable(column_name: str, raw_value: Column) -> Column:
    return F.col(column_name).isNull() & (raw_value != "")


def _with_reject_reason(parsed_df: DataFrame, reason: Column) -> DataFrame:
    """Add the reject ``reason`` and keep ``line_text`` only for rows that will be quarantined."""
    flagged_df = parsed_df.withColumn("reason", reason).drop("fields")
    return flagged_df.withColumn(
        "line_text", F.when(F.col("reason").isNotNull(), F.col("line_text"))
    )
