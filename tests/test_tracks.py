import json
import random
from datetime import datetime, timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import arc_distances, douglas_peucker_count
from tests.support import (
    assert_same_rows,
    degrees_north,
    make_dataframe,
    override_hot_key_threshold,
    meters_between,
    records,
    run_named_sql,
)
from tracklore.functions.turns import HEADING_CHANGE_TYPES
from tracklore.plans import queries as plan_queries
from tracklore.plans.silver import SILVER_TRACES
from tracklore.tracks import (
    behavior,
    places,
    queries,
    repetition,
    segments,
    shapes,
    stays,
)
from tracklore.tracks.footprints import (
    Footprints,
    find_candidate_pairs,
    split_crowded_cells,
)

MIDNIGHT = datetime(2024, 1, 1)


def make_trace(source_file, positions, seconds=None, user="1", **columns) -> list[dict]:
    return [
        {
            "source_file": source_file,
            "user_id": user,
            "point_index": index,
            "latitude": float(lat),
            "longitude": float(lon),
            "recorded_at": MIDNIGHT
            + timedelta(seconds=seconds[index] if seconds else index),
            **{column: values[index] for column, values in columns.items()},
        }
        for index, (lat, lon) in enumerate(positions)
    ]


def make_trace_from_cells(source_file, cells, user="1") -> list[dict]:
    return make_trace(source_file, [(0, cell / 1_000) for cell in cells], user=user)


def assert_within_tolerance(points, simplified, tolerance_m):
    indexes_by_track = simplified.groupby("source_file")["point_index"].apply(sorted)
    assert len(
        simplified.merge(points, on=list(simplified.columns)).drop_duplicates()
    ) == len(simplified)
    for name, track in points.sort_values("point_index").groupby("source_file"):
        coords = track[["latitude", "longitude"]].to_numpy()
        indexes = indexes_by_track[name]
        assert (indexes[0], indexes[-1]) == (0, len(track) - 1)
        for start, end in pairwise(indexes):
            assert (
                arc_distances(*coords[start + 1 : end].T, *coords[start], *coords[end])
                <= tolerance_m + 0.01
            ).all()


def test_simplify_matches_douglas_peucker(spark, sample):
    points = run_named_sql("silver_traces", sample).to_pandas()
    simplified = queries.track_simplify(spark, sample).toPandas()
    assert_within_tolerance(points, simplified, 10)
    tracks = points.sort_values("point_index").groupby("source_file")[
        ["latitude", "longitude"]
    ]
    expected = sum(douglas_peucker_count(track.to_numpy(), 10) for _, track in tracks)
    assert len(simplified) == pytest.approx(expected, rel=0.001)


def test_simplify_across_tasks_matches_unsplit_result_for_loops_poles_and_antimeridian(
    spark,
):
    rows = (
        make_trace("lone", [(1, 1)])
        + make_trace("standing", [(1, 1)] * 30)
        + make_trace("loop", [(1, 1), (1.01, 1), (1, 1)])
    )
    rows += make_trace(
        "across", [(0, (179.99 + step / 2_000 + 180) % 360 - 180) for step in range(50)]
    )
    rows += make_trace(
        "jumps", [(10, 10), (90, 0), (10.00001, 10), (0, 0), (-10, -170), (10, 10)]
    )
    rows += make_trace(
        "winding", [(np.sin(step / 20) / 100, step / 5_000) for step in range(150)]
    )
    points_df = make_dataframe(spark, SILVER_TRACES, rows)
    with override_hot_key_threshold(spark, 24):
        split_result = shapes.simplify(points_df).toArrow()
    assert_same_rows(split_result, shapes.simplify(points_df))
    simplified = split_result.to_pandas()
    assert_within_tolerance(points_df.toPandas(), simplified, 10)
    assert sorted(simplified[simplified["source_file"] == "across"]["point_index"]) == [
        0,
        49,
    ]


def test_geojson_export_round_trips_coordinates(spark, sample):
    exported_df = queries.track_geojson_export(spark, sample)
    assert_same_rows(exported_df.drop("feature"), run_named_sql("track_lines", sample))
    for row in records(exported_df):
        geometry = {"type": "LineString", "coordinates": row["coordinates"]}
        assert json.loads(row["feature"]) == {
            "type": "Feature",
            "geometry": geometry,
            "properties": {},
        }


def test_stay_points_across_blocks_match_sequential_scan(spark):
    rng, rows, expected = random.Random(7), [], []
    for name, drift_m in {"parked": 0.3, "creeping": 9, "restless": 30}.items():
        offsets_m = np.cumsum([rng.uniform(-drift_m / 2, drift_m) for _ in range(70)])
        seconds = np.cumsum([rng.choice([1, 1, 1, 2, 9]) for _ in offsets_m]).tolist()
        coords = [(degrees_north(north_m), 180.0) for north_m in offsets_m]
        rows += make_trace(name, coords, seconds)
        anchor = 0
        while anchor < len(coords):
            outside_radius = (
                i
                for i in range(anchor, len(coords))
                if meters_between(*coords[anchor], *coords[i]) > 50
            )
            end = next(outside_radius, len(coords))
            is_stay = seconds[end - 1] - seconds[anchor] >= 10
            if is_stay:
                expected.append(
                    (
                        name,
                        anchor,
                        end - anchor,
                        MIDNIGHT + timedelta(seconds=seconds[end - 1]),
                    )
                )
            anchor = end if is_stay else anchor + 1
    with override_hot_key_threshold(spark, 96):
        stays_df = stays.detect_stay_points(
            make_dataframe(spark, SILVER_TRACES, rows), min_stay_s=10
        )
    assert sorted(
        stays_df.select(
            "source_file", "anchor_index", "point_count", "left_at"
        ).collect()
    ) == sorted(expected)


def test_place_cluster_spans_antimeridian_and_assigns_border_points_to_nearest_core(
    spark,
):
    east_m = {
        "a": -80,
        "b": -40,
        "c": 0,
        "d": 40,
        "e": 80,
        "far": 400,
        "twin 1": 900,
        "twin 2": 900,
    }
    rows = [
        (name, "1", 0, 0.0, (degrees_north(east) + 360) % 360 - 180)
        for name, east in east_m.items()
    ]
    rows += [
        (f"home {visit:03d}", "2", 0, degrees_north(visit / 50), 180.0)
        for visit in range(200)
    ]
    endpoints_df = spark.createDataFrame(
        rows, ["source_file", "user_id", "point_index", "latitude", "longitude"]
    )
    actual = {
        row.source_file: (row.role, row.place_file)
        for row in places.cluster_places_by_density(endpoints_df).collect()
    }
    assert actual == {
        **dict.fromkeys("bcd", ("core", "b")),
        **dict.fromkeys("ae", ("border", "b")),
        **dict.fromkeys(["far", "twin 1", "twin 2"], ("noise", None)),
        **{f"home {visit:03d}": ("core", "home 000") for visit in range(200)},
    }


def test_route_families_are_complete_when_crowded_cells_are_merged_first(spark):
    rng, rows, families = random.Random(8), [], []
    for track_id in range(120):
        start = rng.choice([240, 247, 254, 262])
        cells = set(rng.sample(range(start, start + 12), rng.randrange(3, 10)))
        rows += make_trace_from_cells(f"{track_id:03d}", sorted(cells))
        linked = [
            f
            for f in families
            if any(2 * len(cells & other) >= len(cells | other) for other in f.values())
        ]
        merged = {
            name: other for family in linked for name, other in family.items()
        } | {f"{track_id:03d}": cells}
        families = [family for family in families if family not in linked] + [merged]
    rows += make_trace_from_cells(
        "someone else's", sorted(families[-1]["119"]), user="2"
    )
    actual = repetition.cluster_route_families(
        make_dataframe(spark, SILVER_TRACES, rows), crowd=3
    ).collect()
    expected = {
        name: (min(family), len(family))
        for family in [*families, ["someone else's"]]
        for name in family
    }
    assert 3 < len(families) < 60
    assert {
        row.source_file: (row.family_file, row.family_size) for row in actual
    } == expected


@pytest.mark.parametrize("min_overlap", [0.3, 0.5, 0.8])
def test_split_crowded_cells_preserves_all_similar_pairs(spark, min_overlap):
    rng = random.Random(3)
    cells = {
        f"{track_id:03d}": set(rng.sample(range(245, 267), rng.randrange(1, 11)))
        for track_id in range(400)
    }
    cells |= {
        f"{name} longer": cell_set | {rng.randrange(245, 267)}
        for name, cell_set in list(cells.items())[:60]
    }
    rows = [
        point
        for name, cell_set in cells.items()
        for point in make_trace_from_cells(name, sorted(cell_set))
    ]
    footprints = Footprints(make_dataframe(spark, SILVER_TRACES, rows))
    rare_cells_df = footprints.rare_cells(
        footprints.tracks, ["user_id"], min_overlap
    ).withColumn("side", F.col("source_file"))
    split_df = split_crowded_cells(
        rare_cells_df, ["user_id"], "side", min_overlap, crowd=100
    )
    actual = footprints.similar_across(
        split_df, ["user_id"], "side", min_overlap
    ).collect()
    pairs = combinations(sorted(cells), 2)
    overlaps = {
        (a, b): len(cells[a] & cells[b]) / len(cells[a] | cells[b]) for a, b in pairs
    }
    expected = {
        pair: overlap for pair, overlap in overlaps.items() if overlap >= min_overlap
    }
    assert split_df is not rare_cells_df and len(expected) > 30
    assert {
        tuple(sorted([row.file_a, row.file_b])): row.overlap for row in actual
    } == expected


def test_split_crowded_cells_prunes_pairs_sharing_only_one_cell(spark):
    # Use lines in a plane modulo a prime: all cells have the same frequency, and any two lines share at most one cell.
    prime = 23
    lines = {
        f"{slope} {offset}": [
            x * prime + (slope * x + offset) % prime for x in range(10)
        ]
        for slope in range(prime)
        for offset in range(prime)
    }
    lines["5 5, cut short"] = lines["5 5"][:8]
    rows = [
        point
        for name, cells in lines.items()
        for point in make_trace_from_cells(name, cells)
    ]
    footprints = Footprints(make_dataframe(spark, SILVER_TRACES, rows))
    rare_cells_df = footprints.rare_cells(
        footprints.tracks, ["user_id"], 0.5
    ).withColumn("side", F.col("source_file"))
    assert find_candidate_pairs(
        rare_cells_df, ["user_id"], "side", 0.5
    ).count() > 40 * len(lines)
    split_df = split_crowded_cells(rare_cells_df, ["user_id"], "side", 0.5, crowd=8)
    (pair,) = find_candidate_pairs(split_df, ["user_id"], "side", 0.5).collect()
    assert (pair.file_a, pair.file_b) == ("5 5, cut short", "5 5")


def test_shared_routes_include_duplicates_and_overlap_at_threshold(spark):
    rows = make_trace_from_cells("a", range(10)) + make_trace_from_cells(
        "a copy", range(9, -1, -1)
    )
    rows += make_trace_from_cells("b", range(3, 10), user="2") + make_trace_from_cells(
        "c", range(6), user="3"
    )
    rows += make_trace_from_cells("short 1", range(50, 54)) + make_trace_from_cells(
        "short 2", range(50, 54), user="2"
    )
    shared_routes_df = repetition.find_shared_routes(
        make_dataframe(spark, SILVER_TRACES, rows)
    )
    assert sorted(shared_routes_df.collect()) == [("a", "b", 0.7), ("a copy", "b", 0.7)]


def test_turns_skip_stationary_and_masked_points_and_use_inclusive_lower_bounds(spark):
    headings = [None, 350.0, 0.0, 10.0, 99.0, 325.0, 100.0, 270.0, 271.0]
    distances_m = [None, 5.0, 0.0, 1.0, None, 5.0, 5.0, 5.0, 5.0]
    rows = make_trace(
        "a",
        [(0, 0)] * len(distances_m),
        heading_deg=headings,
        step_distance_m=distances_m,
    )
    (actual,) = records(
        behavior.track_behavior(make_dataframe(spark, SILVER_TRACES, rows))
    )
    turn_counts = {
        turn_type: actual[turn_type]
        for turn_type in HEADING_CHANGE_TYPES
        if actual[turn_type]
    }
    assert turn_counts == dict.fromkeys(
        ["slight_right", "turn_left", "sharp_right", "u_turn", "straight"], 1
    )
    assert (actual["move_count"], actual["entry_heading_deg"]) == (6, 271)


def test_journeys_split_only_when_gap_exceeds_threshold(spark):
    rows = make_trace(
        "a",
        [(0, 0)] * 4,
        [0, 1_200, 2_401, 2_402],
        step_distance_m=[None, 1.0, 10.0, 100.0],
    )
    actual = records(
        segments.split_journeys(make_dataframe(spark, SILVER_TRACES, rows)),
        "journey_no",
    )
    assert [(row["point_count"], row["distance_m"]) for row in actual] == [
        (2, 1),
        (2, 100),
    ]


def test_approx_quantiles_are_within_rank_error_bound(spark, sample):
    points = [
        point
        for point in records(run_named_sql("gold_trajectories", sample))
        if point["speed_mps"] is not None
    ]
    actual = plan_queries.speed_quantiles_approx(spark, sample).collect()
    assert {row.transport_mode for row in actual} == {
        p["transport_mode"] for p in points
    }
    for mode, count, *estimates in actual:
        speeds = np.array(
            [p["speed_mps"] for p in points if p["transport_mode"] == mode]
        )
        assert count == len(speeds)
        for quantile, estimate in zip([0.25, 0.5, 0.75, 0.99], estimates):
            assert (speeds < estimate - 1e-6).sum() <= (quantile + 0.001) * count + 1
            assert (speeds <= estimate + 1e-6).sum() >= (quantile - 0.001) * count - 1


def test_approx_visitor_counts_are_within_ten_percent(spark, sample):
    points_by_cell = (
        run_named_sql("point_cells", sample).to_pandas().groupby(["cell_y", "cell_x"])
    )
    actual = (
        plan_queries.cell_visitors_approx(spark, sample)
        .toPandas()
        .set_index(["cell_y", "cell_x"])
        .sort_index()
    )
    assert actual["point_count"].to_dict() == points_by_cell.size().to_dict()
    for approx_column, source_column in (
        ("approx_tracks", "source_file"),
        ("approx_users", "user_id"),
    ):
        exact_counts = points_by_cell[source_column].nunique()
        assert ((actual[approx_column] - exact_counts).abs() <= exact_counts / 10).all()


def test_low_overlap_tracks_in_crowded_cells_have_few_band_collisions(spark):
    rng, track_count = np.random.default_rng(0), 400
    rows = [
        row
        for n in range(track_count)
        for row in make_trace(
            f"{n}", [(cell / 1_000, 0) for cell in rng.choice(100, 10, False)]
        )
    ]
    footprints = Footprints(make_dataframe(spark, SILVER_TRACES, rows))
    collision_count = (
        footprints.bands(footprints.sizes).selectExpr("sum(frequency - 1)").first()[0]
    )
    assert (collision_count or 0) < track_count
