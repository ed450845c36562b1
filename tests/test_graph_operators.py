import random
from itertools import pairwise, product
from unittest.mock import Mock

import pytest

from tests.brute_force import shortest_path_costs, pagerank_scores
from tests.support import override_hot_key_threshold, meters_between, written_plans
from tracklore.operators import shortest_paths
from tracklore.operators.components import connected_components
from tracklore.operators.pagerank import page_rank
from tracklore.operators.strong_components import strongly_connected_components
from tracklore.schemas import POINT


@pytest.mark.parametrize("limit", [1_000, 10], ids=["in tasks", "as joins"])
def test_connected_components_handle_long_chains_and_isolate_scopes(spark, limit):
    chain = random.Random(5).sample(range(100, 160), 60)
    edges = [("big", *edge) for edge in pairwise(chain)] + [
        ("big", 7, leaf) for leaf in range(1, 12)
    ]
    edges += [("big", 50, 50), ("small", 100, 7), ("small", 7, 100), ("small", 3, 3)]
    with override_hot_key_threshold(spark, limit):
        result_df = connected_components(
            spark.createDataFrame(edges, "scope string, a long, b long"), "scope"
        )
    expected = [("big", node, 100) for node in chain] + [
        ("big", leaf, 1) for leaf in range(1, 12)
    ]
    expected += [("big", 50, 50), ("small", 100, 7), ("small", 7, 7), ("small", 3, 3)]
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


@pytest.mark.parametrize("limit", [1_000, 10], ids=["in tasks", "as joins"])
def test_strongly_connected_components_group_mutually_reachable_nodes(spark, limit):
    rng = random.Random(7)
    cycle = rng.sample(range(100, 140), 40)
    edges = [
        *pairwise([*cycle, cycle[0]]),
        (3, cycle[5]),
        (50, 50),
        *(tuple(rng.sample(range(30), 2)) for _ in range(45)),
    ]
    reachable = {
        node: shortest_path_costs([(*edge, 1) for edge in edges], node)
        for edge in edges
        for node in edge
    }
    with override_hot_key_threshold(spark, limit):
        result_df = strongly_connected_components(
            spark.createDataFrame([(0, *edge) for edge in edges], ["scope", "a", "b"]),
            "scope",
        )
    expected = {
        node: min(other for other in reachable[node] if node in reachable[other])
        for node in reachable
    }
    assert dict(result_df.drop("scope").collect()) == expected


@pytest.mark.parametrize(
    "limit, tolerance", [(1_000, 1e-11), (3, 1e-4)], ids=["in tasks", "as joins"]
)
def test_page_rank_handles_self_loops_and_dangling_nodes(spark, limit, tolerance):
    graphs = {
        "big": [
            ("a", "b", 3),
            ("a", "c", 1),
            ("b", "b", 2),
            ("b", "a", 1),
            ("b", "end", 2),
            ("d", "a", 5),
        ],
        "small": [("a", "a", 4)],
    }
    rows = [(scope, *edge) for scope, edges in graphs.items() for edge in edges]
    with override_hot_key_threshold(spark, limit):
        result_df = page_rank(
            spark.createDataFrame(rows, ["scope", "a", "b", "weight"]),
            "scope",
            tolerance=tolerance,
        )
    expected = {
        (scope, node): score
        for scope in graphs
        for node, score in pagerank_scores(graphs[scope], 0.85).items()
    }
    assert {
        (scope, node): score for scope, node, score in result_df.collect()
    } == pytest.approx(expected, abs=tolerance)


def test_cheapest_paths_cross_tiles_in_both_directions(spark, monkeypatch):
    monkeypatch.setattr(shortest_paths, "SEARCHES_PER_TASK", 8)
    rng = random.Random(6)
    grid = {
        (x, y): (x * 0.002 - 0.0071, 60 + y * 0.001 - 0.0033)
        for x, y in product(range(8), range(8))
    }
    roads = [
        (grid[x, y], grid[neighbor])
        for x, y in grid
        for neighbor in [(x + 1, y), (x, y + 1)]
        if neighbor in grid
    ]
    roads = rng.sample(roads, 90) + [((5.0, 5.0), (5.001, 5.0))]
    edges = {
        f"{road_id}{direction}": (
            str(road_id),
            start,
            end,
            meters_between(*start[::-1], *end[::-1]) * 1.01,
        )
        for road_id, road in enumerate(roads)
        for direction, (start, end) in (("+", road), ("-", road[::-1]))
    }
    factors = {
        ("picky", str(road_id)): rng.choice([0.5, 3.0])
        for road_id in rng.sample(range(90), 60)
    }
    endpoints = [rng.sample(list(grid.values()), 2) for _ in range(20)] + [
        [grid[0, 0], (5.0, 5.0)],
        [grid[1, 1]] * 2,
    ]
    searches = [
        (profile, *pair) for profile in ("plain", "picky") for pair in endpoints
    ]

    result_df = shortest_paths.cheapest_paths(
        spark.createDataFrame(
            searches, f"profile string, origin {POINT}, destination {POINT}"
        ),
        spark.createDataFrame(
            [(edge_id, *edge) for edge_id, edge in edges.items()],
            f"edge_id string, segment_id string, from_junction {POINT}, to_junction {POINT}, length_m double",
        ),
        spark.createDataFrame(
            [(*key, factor) for key, factor in factors.items()],
            ["profile", "segment_id", "factor"],
        ),
        min_factor=0.5,
        tile_degrees=0.005,
    )
    paths = {
        (row.profile, tuple(row.origin), tuple(row.destination)): row
        for row in result_df.collect()
    }
    for search in searches:
        profile, origin, destination = search
        weighted_edges = {
            edge_id: (start, end, length * factors.get((profile, segment_id), 1))
            for edge_id, (segment_id, start, end, length) in edges.items()
        }
        expected_cost = shortest_path_costs(list(weighted_edges.values()), origin).get(
            destination
        )
        if expected_cost is None:
            assert search not in paths
            continue
        path_edges = [weighted_edges[edge_id] for edge_id in paths[search].path]
        assert [origin, *(edge[1] for edge in path_edges)] == [
            *(edge[0] for edge in path_edges),
            destination,
        ]
        assert (
            paths[search].cost
            == pytest.approx(expected_cost)
            == sum(edge[2] for edge in path_edges)
        )


@pytest.mark.parametrize(
    "max_cost, started, found", [(None, 1, 1), (200.0, 2, 1), (199.0, 2, 0)]
)
def test_searches_start_only_within_a_connected_component_or_with_max_cost(
    spark, monkeypatch, max_cost, started, found
):
    a, b, c, d = ((0.0, i / 1_000) for i in range(4))
    edges_df = spark.createDataFrame(
        [("ab", "ab", a, b, 200.0), ("cd", "cd", c, d, 200.0)],
        f"edge_id string, segment_id string, from_junction {POINT}, to_junction {POINT}, length_m double",
    )
    searches_df = spark.createDataFrame(
        [("p", a, b), ("p", a, d)],
        f"profile string, origin {POINT}, destination {POINT}",
    )
    searches_df = (
        searches_df.selectExpr("*", f"{max_cost}D AS max_cost")
        if max_cost
        else searches_df
    )
    spy = Mock(wraps=shortest_paths._search_tiles)
    monkeypatch.setattr(shortest_paths, "_search_tiles", spy)
    assert shortest_paths.cheapest_paths(searches_df, edges_df).count() == found
    assert [call.args[1] for call in spy.call_args_list] == [started]


def test_large_graph_contraction_does_not_broadcast(spark):
    chain_df = spark.range(6).selectExpr("0 AS map", "id AS a", "id + 1 AS b")
    with override_hot_key_threshold(spark, 3), written_plans() as plans:
        components = connected_components(chain_df, "map").collect()
    assert sorted(components) == [(0, node, 0) for node in range(7)]
    assert len(plans) > 1 and not any("Broadcast" in plan for plan in plans)
