"""Brute-force reference implementations of the graph and geometry algorithms, used to validate the Spark versions."""

import math
from collections.abc import Hashable, Sequence

import numpy as np

from tracklore.functions.geo import EARTH_RADIUS_M

Edge = tuple[Hashable, Hashable, float]


def shortest_path_costs(
    edges: Sequence[Edge], start: Hashable
) -> dict[Hashable, float]:
    """Compute shortest-path costs from ``start`` by relaxing every directed edge until convergence (Bellman-Ford)."""
    costs, changed = {start: 0.0}, True
    while changed:
        changed = False
        for source, target, cost in edges:
            if costs.get(source, math.inf) + cost < costs.get(target, math.inf):
                costs[target], changed = costs[source] + cost, True
    return costs


def pagerank_scores(edges: Sequence[Edge], damping: float) -> dict[Hashable, float]:
    """Compute the stationary distribution of the PageRank random walk from a high power of its transition matrix."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = damping * weights / weights.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(nodes)
    return dict(zip(nodes, np.linalg.matrix_power(transitions, 1_024)[0]))


def arc_distances(lat, lon, start_lat, start_lon, end_lat, end_lon) -> np.ndarray:
    """Return distances in meters from points to great-circle arcs, using the cross-track formula. Inputs broadcast."""
    start_to_point, point_bearing = _angle_and_bearing(start_lat, start_lon, lat, lon)
    arc_length, arc_bearing = _angle_and_bearing(start_lat, start_lon, end_lat, end_lon)
    end_to_point, _ = _angle_and_bearing(end_lat, end_lon, lat, lon)
    bearing_diff = point_bearing - arc_bearing
    along_track = np.arctan2(
        np.sin(start_to_point) * np.cos(bearing_diff), np.cos(start_to_point)
    )
    cross_track = np.abs(np.arcsin(np.sin(start_to_point) * np.sin(bearing_diff)))
    return EARTH_RADIUS_M * np.where(
        (along_track > 0) & (along_track < arc_length),
        cross_track,
        np.minimum(start_to_point, end_to_point),
    )


def douglas_peucker_count(track: np.ndarray, tolerance_m: float) -> int:
    """Count the (latitude, longitude) points of a track retained by recursive Douglas-Peucker simplification."""
    if len(track) <= 2:
        return len(track)
    distances = arc_distances(*track[1:-1].T, *track[0], *track[-1])
    if distances.max() <= tolerance_m:
        return 2
    split = distances.argmax() + 1
    return (
        douglas_peucker_count(track[: split + 1], tolerance_m)
        + douglas_peucker_count(track[split:], tolerance_m)
        - 1
    )


def _angle_and_bearing(from_lat, from_lon, to_lat, to_lon):
    lat1 = np.radians(from_lat)
    lat2 = np.radians(to_lat)
    delta_lon = np.radians(to_lon - from_lon)
    east = np.cos(lat2) * np.sin(delta_lon)
    north = np.cos(lat1) * np.sin(lat2) - np.sin(lat1) * np.cos(lat2) * np.cos(
        delta_lon
    )
    up = np.sin(lat1) * np.sin(lat2) + np.cos(lat1) * np.cos(lat2) * np.cos(delta_lon)
    return np.arctan2(np.hypot(east, north), up), np.arctan2(east, north)
