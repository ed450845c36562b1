"""Flatten place search responses into rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklore.functions.json_text import read_json
from tracklore.functions.text import null_if_empty, trim_white_space

# Parse features individually so a malformed feature does not drop the others.
SEARCH_BODY_SCHEMA = "struct<features:array<string>>"
FEATURE_SCHEMA = "struct<center:array<double>,place_name:string>"

# The app's result limit for each request type, and the minimum query length for suggestions.
MAX_GEOCODE_RESULTS = 1
MAX_SUGGEST_RESULTS = 5
MIN_SUGGEST_LENGTH = 2


def flatten_place_results(responses: DataFrame) -> DataFrame:
    """Return one row per displayed place, numbered from 1. Rows with missing fields are kept, with nulls."""
    is_geocode = F.col("kind") == "geocode"
    meets_min_length = (
        F.length(trim_white_space(F.col("query_text"))) >= MIN_SUGGEST_LENGTH
    )
    max_results = F.when(is_geocode, MAX_GEOCODE_RESULTS).otherwise(MAX_SUGGEST_RESULTS)
    raw_features = F.slice(
        read_json(F.col("body"), SEARCH_BODY_SCHEMA)["features"], 1, max_results
    )
    features = F.transform(
        raw_features, lambda feature_json: read_json(feature_json, FEATURE_SCHEMA)
    )
    # Parse bodies before deduplicating so only the required fields are shuffled.
    calls = (
        responses.filter(is_geocode | ((F.col("kind") == "suggest") & meets_min_length))
        .select("response_id", "kind", "chosen_label", features.alias("features"))
        .distinct()
    )
    return calls.select(
        "*", F.posexplode("features").alias("position", "feature")
    ).select(
        "response_id",
        (F.col("position") + 1).alias("result_no"),
        "kind",
        F.get("feature.center", 0).alias("lng"),
        F.get("feature.center", 1).alias("lat"),
        "feature.place_name",
        "chosen_label",
    )


def split_place_names(results: DataFrame) -> DataFrame:
    """Split each place name on its first comma. Use the user's chosen label, falling back to the primary name."""
    parts = F.split("place_name", ",", 2)
    return results.filter("place_name IS NOT NULL").select(
        "response_id",
        "result_no",
        F.get(parts, 0).alias("primary_name"),
        trim_white_space(F.get(parts, 1)).alias("secondary_name"),
        F.coalesce(null_if_empty(F.col("chosen_label")), F.get(parts, 0)).alias(
            "label"
        ),
    )
