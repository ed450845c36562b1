"""Validate the road map, compute its connectivity and prepare its roads for routing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklore.functions.geo import is_valid_line, line_length_m
from tracklore.operators.components import connected_components
from tracklore.operators.strong_components import strongly_connected_components
from tracklore.sources.scratch import materialize


def filter_valid_roads(road_map: DataFrame) -> DataFrame:
    """Add ``length_m`` and keep the roads with a valid geometry and a positive length."""
    length = F.when(is_valid_line(F.col("geometry")), line_length_m(F.col("geometry")))
    return road_map.withColumn("length_m", length).filter("length_m > 0")


def build_road_lines(road_map: DataFrame) -> DataFrame:
    """Return valid roads with their ``first_end`` and ``last_end``, as input for ``network.build_directed_edges``.

    Roads connect where they share a junction id. Each junction is placed at the westernmost of its road endpoints.
    """
    roads = filter_valid_roads(road_map)
    endpoints = roads.selectExpr(
        "stack(2, from_junction, geometry[0], to_junction, element_at(geometry, -1)) AS (id, at)"
    )
    junctions = endpoints.groupBy("id").agg(F.min("at").withField("id", F.col("id")))
    lines = roads.join(junctions.toDF("from_junction", "first_end"), "from_junction")
    lines = lines.join(junctions.toDF("to_junction", "last_end"), "to_junction")
    return lines.select(
        "segment_id",
        "geometry",
        "length_m",
        "road_type",
        "one_way",
        "first_end",
        "last_end",
    )


def compute_connectivity(road_map: DataFrame) -> DataFrame:
    """Return each road's ``length_m``, ``island_id`` and ``zone_id``, all null for invalid roads.

    An island is a weakly connected component and a zone is a strongly connected component. Both are identified by
    their lowest junction id. A road between two zones has a null ``zone_id`` because it is not part of any cycle.

    Two-way roads make up most of a map, so each of their connected components is first contracted to a single node
    (a block). Only the one-way roads between blocks remain.
    """
    roads = materialize(
        filter_valid_roads(road_map).selectExpr(
            "segment_id",
            "length_m",
            "one_way",
            "0 AS map",
            "from_junction AS a",
            "to_junction AS b",
        )
    )
    # Hint sort-merge joins: blocks and connectivity scale with the map's junctions and roads, even if their files
    # look small enough to broadcast.
    blocks = materialize(
        connected_components(roads.filter("one_way IS NOT TRUE"), "map")
    ).hint("merge")
    roads = materialize(
        _with_component(_with_component(roads, blocks, "a", "a"), blocks, "b", "b")
    )
    islands = materialize(connected_components(roads.filter("a != b"), "map"))
    roads = _with_component(roads, islands, "a", "island_id")
    zones = materialize(
        strongly_connected_components(roads.filter("a != b"), "island_id")
    )
    roads = _with_component(_with_component(roads, zones, "a", "a"), zones, "b", "b")
    connectivity = roads.selectExpr(
        "segment_id", "length_m", "island_id", "if(a = b, a, null) AS zone_id"
    )
    return road_map.select("segment_id").join(
        connectivity.hint("merge"), "segment_id", "left"
    )


def _with_component(
    roads: DataFrame, components: DataFrame, endpoint_col: str, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the component of ``endpoint_col``, or to the endpoint's own id if it has none."""
    joined = roads.join(
        components.selectExpr(f"node AS {endpoint_col}", "component"),
        endpoint_col,
        "left",
    )
    return joined.withColumn(output_col, F.coalesce("component", endpoint_col)).drop(
        "component"
    )
