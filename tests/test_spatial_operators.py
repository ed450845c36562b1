"""Compare grid-based spatial joins with brute force at the antimeridian, near a pole and at ordinary locations."""

import math
import random
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from tests.support import degrees_north, meters_between, records
from tracklore.functions.geo import Position
from tracklore.functions.vectors import Vector
from tracklore.operators.spatial import (
    voxel_id_for_point,
    join_near_lines,
    join_within_radius,
)
from tracklore.operators.touching import find_connected_voxel_pairs
from tracklore.schemas import LINE


def random_positions(rng: random.Random, count: int) -> list[tuple[float, float]]:
    def jitter(lat, lon, lon_spread):
        return (
            lat + rng.uniform(-0.004, 0.004),
            (lon + rng.uniform(-lon_spread, lon_spread) + 180) % 360 - 180,
        )

    return [
        jitter(*region)
        for region in [(-31, 180, 0.004), (89.995, 0, 180), (0, 0, 0.004)]
        for _ in range(count)
    ]


def test_radius_join_finds_every_pair_once(spark):
    rng = random.Random(3)
    points = [
        (index, *position) for index, position in enumerate(random_positions(rng, 60))
    ]
    radii = [0.0, 30.0, 128.0, 129.0, 600.0, 3_000.0, 99_999.0, -5.0]
    circles = [
        (index, *position, radii[index % len(radii)])
        for index, position in enumerate(random_positions(rng, 16))
    ]
    points.append((900, *circles[0][1:3]))
    invalid = [(901, None, 0.0), (902, math.nan, 0.0), (903, 0.0, 360.0)]
    joined = join_within_radius(
        spark.createDataFrame(
            points + invalid, "point int, latitude double, longitude double"
        ),
        Position.named(),
        spark.createDataFrame(
            circles + [(*row, 500.0) for row in invalid],
            "circle int, y double, x double, r double",
        ),
        Position.named("y", "x"),
        F.col("r"),
    )
    expected = [
        (p[0], c[0])
        for p, c in product(points, circles)
        if meters_between(*p[1:], *c[1:3]) <= c[3]
    ]
    assert sorted(map(tuple, joined.select("point", "circle").collect())) == expected


def test_line_join_uses_great_circle_arcs_with_round_end_caps(spark):
    lines = [
        ("across", [(179.0, 0.0), (-179.0, 0.0)]),
        ("over the pole", [(0.0, 89.0), (180.0, 89.0)]),
        ("a dot", [(10.0, 10.0), (10.0, 10.0)]),
    ]
    points = [
        ("between vertices", degrees_north(20), 180.0),
        ("too far", degrees_north(31), 180.0),
        ("past the end", 0.0, -179.0 + degrees_north(25)),
        ("beside the pole", 90 - degrees_north(12), 90.0),
        ("on the parallel", 89.0, 90.0),
        ("by the dot", 10 + degrees_north(5), 10.0),
    ]
    joined = join_near_lines(
        spark.createDataFrame(
            points, "point string, latitude double, longitude double"
        ),
        Position.named(),
        spark.createDataFrame(lines, f"line string, geometry {LINE}"),
        reach_m=30.0,
    )
    distances = dict(joined.groupBy("point").agg(F.min("distance_m")).collect())
    expected = {
        "between vertices": 20,
        "past the end": 25,
        "beside the pole": 12,
        "by the dot": 5,
    }
    assert distances == pytest.approx(expected, abs=0.001)


def test_dense_voxels_are_connected_iff_a_point_pair_is_within_radius(spark):
    rng = random.Random(4)
    radius_m = 50.0
    voxel_size_m = 28.0
    positions = [
        tuple(45 + degrees_north(rng.uniform(0, side_m)) for side_m in (140, 90))
        for _ in range(400)
    ]
    points = spark.createDataFrame(
        positions, "latitude double, longitude double"
    ).withColumns(
        {
            "owner": F.lit("one"),
            "cube": voxel_id_for_point(Vector.at(Position.named()), voxel_size_m),
        }
    )
    expected = {
        (a["cube"], b["cube"])
        for a, b in combinations(records(points, "cube"), 2)
        if a["cube"] != b["cube"]
        and meters_between(a["latitude"], a["longitude"], b["latitude"], b["longitude"])
        <= radius_m
    }
    actual = find_connected_voxel_pairs(
        points, "owner", voxel_size_m, radius_m, few=4
    ).select("a", "b")
    assert set(map(tuple, actual.collect())) == expected
