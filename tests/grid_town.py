"""Synthetic grid road network spanning the antimeridian, with helpers to simulate trips on it."""

import random
from datetime import timedelta
from itertools import count, pairwise, product

from tests.support import degrees_north, instant

BLOCK_M = 200
SIZE = 5

_ids = count()


def spot(x: float, y: float) -> tuple[float, float]:
    """Convert grid coordinates, measured in blocks, to (longitude, latitude)."""
    return (degrees_north((x - 1.5) * BLOCK_M) + 360) % 360 - 180, degrees_north(
        y * BLOCK_M
    )


def segment(start: tuple, end: tuple) -> str:
    return str(sorted([start, end]))


def plan(trip_id: str, waypoints: list[tuple]) -> list[dict]:
    """Build the route steps through the given waypoints. The northern edge of the grid is a highway."""
    return [
        {
            "id": f"{trip_id}-{index}",
            "trip_id": trip_id,
            "step_index": index,
            "segment_id": segment(start, end),
            "geometry": [spot(*start), spot(*end)],
            "attributes": '{"road_type": "%s"}'
            % ("highway" if start[1] == end[1] == SIZE - 1 else "residential"),
        }
        for index, (start, end) in enumerate(pairwise(waypoints))
    ]


def all_roads() -> list[dict]:
    nodes = list(product(range(SIZE), repeat=2))
    roads = [
        ((x, y), end)
        for x, y in nodes
        for end in [(x + 1, y), (x, y + 1)]
        if end in nodes
    ]
    return [step for road in roads for step in plan(f"mapping {road}", list(road))]


def simulate_trip(trip_id: str, waypoints: list[tuple]) -> list[dict]:
    """Generate three noisy GPS breadcrumbs per block along the given waypoints."""
    rng = random.Random(trip_id)
    noise_std = 4 / BLOCK_M
    points = [
        (
            x + (to_x - x) * fraction + rng.gauss(0, noise_std),
            y + (to_y - y) * fraction + rng.gauss(0, noise_std),
        )
        for (x, y), (to_x, to_y) in pairwise(waypoints)
        for fraction in (0.1, 0.5, 0.9)
    ]
    return [
        {
            "id": next(_ids),
            "trip_id": trip_id,
            "recorded_at": instant("2024-05-01 07:59") + timedelta(seconds=8 * index),
            "location": spot(*point),
        }
        for index, point in enumerate(points)
    ]
