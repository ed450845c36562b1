"""Shuffle counts for the largest tables in map matching, model fitting and routing."""

import pytest
from pyspark.sql import functions as F

from tests import grid_town
from tests.support import (
    make_dataframe,
    override_hot_key_threshold,
    force_large_table_joins,
    explain_plan,
    records,
    count_shuffles_with_column,
    spy_on,
    written_plans,
)
from tracklore.models import route_costs
from tracklore.operators import shortest_paths
from tracklore.roads import matching, network
from tracklore.schemas import GPS_TRACES, ROUTE_STEPS, TRIPS
from tracklore.sources.scratch import materialize

CORNERS = [(0, 0), (1, 0), (1, 1), (2, 1), (3, 1), (4, 1)]


def town(spark):
    return materialize(
        network.segment_lines_with_road_type(
            make_dataframe(spark, ROUTE_STEPS, grid_town.all_roads())
        )
    )


def test_candidate_roads_are_shuffled_once_and_in_one_direction(spark):
    traces = make_dataframe(spark, GPS_TRACES, grid_town.simulate_trip("a", CORNERS))
    lines = town(spark)
    with force_large_table_joins(spark), written_plans() as plans:
        path = records(matching.driven_paths(traces, lines), "path_index")
    assert [row["segment_id"] for row in path] == list(
        map(grid_town.segment, CORNERS, CORNERS[1:])
    )
    assert [
        count_shuffles_with_column(column, plans[0])
        for column in ("trip_id", "distance_m", "edge_id")
    ] == [3, 1, 0]


def test_distributed_fit_shuffles_choices_once_across_iterations(spark):
    features = {
        name: F.pmod(F.hash("id", F.lit(name)), F.lit(2)).cast("double")
        for name in route_costs.FEATURE_COLUMNS
    }
    columns = [
        "string(id div 3 % 2) AS user_id",
        "id div 3 AS choice",
        "id % 3 = 0 AS is_chosen",
    ]
    options = (
        spark.range(600)
        .withColumns(features)
        .selectExpr(*columns, "id % 7 * 30D AS distance_m", *features)
    )
    with override_hot_key_threshold(spark, 100), written_plans() as plans:
        distributed_fit = records(
            route_costs._fit(options, route_costs.NEUTRAL_WEIGHTS), "user_id"
        )
    assert (
        count_shuffles_with_column("distance_m", *plans)
        + count_shuffles_with_column("options", *plans)
        == 1
    )
    single_task_fit = records(
        route_costs._fit(options, route_costs.NEUTRAL_WEIGHTS), "user_id"
    )
    assert len(single_task_fit) == 2 and distributed_fit == [
        pytest.approx(row, abs=1e-6) for row in single_task_fit
    ]


def test_turns_are_derived_from_path_without_self_join(spark):
    trips = make_dataframe(
        spark, TRIPS, [{"id": "a", "user_id": "1", "status": "completed"}]
    )
    choices = route_costs.build_junction_choices(
        trips,
        make_dataframe(spark, GPS_TRACES, grid_town.simulate_trip("a", CORNERS)),
        town(spark),
    )
    with force_large_table_joins(spark):
        assert count_shuffles_with_column("part_no", explain_plan(choices)) == 1
    chosen_counts = choices.filter("is_chosen").agg(
        F.count("*"), F.sum("is_left"), F.sum("is_right")
    )
    assert chosen_counts.first() == (5, 1, 1)


def test_only_path_gaps_are_joined_to_shortest_paths(spark):
    points = grid_town.simulate_trip("a", CORNERS)
    traces = make_dataframe(spark, GPS_TRACES, points[:8] + points[13:])
    lines = town(spark)
    with spy_on(type(traces), "join") as join_spy:
        path = records(matching.driven_paths(traces, lines), "path_index")
    assert [row["point_count"] > 0 for row in path] == [True, True, True, False, True]
    assert [
        call.args[0].count()
        for call in join_spy.call_args_list
        if call.args[2] is shortest_paths.SEARCH_KEY
    ] == [1]


def test_each_search_pass_shuffles_edges_once(spark):
    edges = network.build_directed_edges(town(spark))
    endpoint_columns = ["from_junction AS origin", "to_junction AS destination"]
    searches = materialize(
        edges.selectExpr("'any' AS profile", *endpoint_columns, "1000D AS max_cost")
    )
    with force_large_table_joins(spark), written_plans() as plans:
        paths = records(shortest_paths.cheapest_paths(searches, edges))
    assert sorted(row["path"] for row in paths) == sorted(
        [row.edge_id] for row in edges.collect()
    )
    assert (
        count_shuffles_with_column("edge_id", *plans)
        == sum("FlatMapCoGroupsInArrow" in plan for plan in plans)
        > 0
    )
