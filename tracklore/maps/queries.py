"""Queries over logged maps API calls, read from a directory of exported tables."""

from pyspark.sql import DataFrame, SparkSession

from tracklore.maps import directions, search
from tracklore.schemas import MAP_RESPONSES
from tracklore.sources.tables import read_table


def place_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per displayed place in each stored search response."""
    return search.flatten_place_results(
        read_table(spark, data_dir, MAP_RESPONSES)
    ).drop("chosen_label")


def place_name_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search result's primary and secondary name, and the label a saved route would use."""
    return search.split_place_names(
        search.flatten_place_results(read_table(spark, data_dir, MAP_RESPONSES))
    )


def directions_saved_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first route of each stored directions response, with its length and bounding box."""
    return directions.saved_routes(read_table(spark, data_dir, MAP_RESPONSES))


def reroute_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much longer a route becomes when the user adds a waypoint."""
    return directions.compute_detours(read_table(spark, data_dir, MAP_RESPONSES))
