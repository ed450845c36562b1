"""Route similarity analysis: repeated routes per user and routes shared between users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklore.functions.geo import Position, map_cell
from tracklore.functions.times import SECONDS_PER_HOUR, clock_seconds
from tracklore.operators.components import connected_components
from tracklore.operators.picks import with_group_total
from tracklore.operators.sequences import Sequences
from tracklore.sources.scratch import materialize
from tracklore.tracks.footprints import (
    TRACKS_PER_SHARD,
    Footprints,
    in_prefix,
    split_crowded_cells,
)

_JOURNEY_KEY = ["user_id", "origin_y", "origin_x", "dest_y", "dest_x"]


def route_repeatability(traces: DataFrame, min_overlap: float = 0.5) -> DataFrame:
    """Aggregate the overlap between consecutive tracks per user, origin cell and destination cell."""
    traces = materialize(
        traces.select("source_file", "user_id", "recorded_at", "latitude", "longitude")
    )
    footprints = Footprints(traces)
    cell = map_cell(Position.named())
    endpoints = traces.groupBy("source_file").agg(
        F.min_by(cell["cell_y"], "recorded_at").alias("origin_y"),
        F.min_by(cell["cell_x"], "recorded_at").alias("origin_x"),
        F.max_by(cell["cell_y"], "recorded_at").alias("dest_y"),
        F.max_by(cell["cell_x"], "recorded_at").alias("dest_x"),
        clock_seconds(F.min("recorded_at")).alias("started"),
    )
    tracks = materialize(
        endpoints.join(footprints.sizes, "source_file").selectExpr(
            *_JOURNEY_KEY, "started", "source_file AS file_b", "cell_count AS size_b"
        )
    )
    sequences = Sequences.of(
        tracks,
        _JOURNEY_KEY,
        ["started", "file_b"],
        F.floor(F.col("started") / SECONDS_PER_HOUR),
    )
    pairs = sequences.look_back(
        tracks, previous={"file_a": F.col("file_b"), "size_a": F.col("size_b")}
    )
    return (
        footprints.with_overlap(pairs)
        .groupBy(_JOURNEY_KEY)
        .agg(
            (F.count("*") + 1).alias("track_count"),
            F.avg("overlap").alias("mean_overlap"),
            F.count_if(F.col("overlap") >= min_overlap).alias("repeat_count"),
        )
    )


def cluster_route_families(
    traces: DataFrame, min_overlap: float = 0.5, crowd: int = TRACKS_PER_SHARD
) -> DataFrame:
    """Cluster each user's tracks into connected components, linking tracks that overlap by at least ``min_overlap``.

    All tracks of a daily commute are pairwise similar, but a family needs only a spanning tree. So in cells with
    more than ``crowd`` tracks, each track is first compared with one representative. The exact search then
    only compares tracks that are still in different families and share more than one such cell.
    """
    footprints = Footprints(traces)
    tracks = materialize(footprints.tracks).withColumn("family_file", F.col("twin"))
    rare_cells = footprints.rare_cells(
        tracks.filter("source_file = twin"), ["user_id"], min_overlap
    )
    rare_cells = rare_cells.withColumn("family_file", F.col("source_file"))

    hot_cells = rare_cells.filter(in_prefix(min_overlap) & (F.col("frequency") > crowd))
    if not hot_cells.isEmpty():
        matches = footprints.with_overlap(
            _pair_with_cell_representatives(hot_cells)
        ).filter(F.col("overlap") >= min_overlap)
        components = _merge_families(
            matches.selectExpr("user_id", "file_a AS a", "file_b AS b")
        )
        tracks = _relabel_families(tracks, components)
        rare_cells = materialize(_relabel_families(rare_cells, components))
        rare_cells = split_crowded_cells(
            rare_cells, ["user_id"], "family_file", min_overlap, crowd
        )

    edges = footprints.similar_across(
        rare_cells, ["user_id"], "family_file", min_overlap
    )
    tracks = _relabel_families(
        tracks,
        _merge_families(edges.selectExpr("user_id", "side_a AS a", "side_b AS b")),
    )
    members = tracks.select("source_file", "user_id", "family_file")
    return with_group_total(members, ["family_file"], F.lit(1), "family_size")


def find_shared_routes(
    traces: DataFrame, min_overlap: float = 0.7, min_cells: int = 5
) -> DataFrame:
    """Find pairs of tracks from different users that overlap by at least ``min_overlap``.

    The search is approximate: it may miss a few pairs, but never those with identical footprints. Identical
    footprints are deduplicated across users into one *shape*. Shapes exclusive to the same user are never compared.
    """
    footprints = Footprints(traces)
    eligible_tracks = footprints.sizes.filter(F.col("cell_count") >= min_cells)
    owner = F.expr(
        "if(min(user_id) = max(user_id), concat('user ', min(user_id)), concat('shape ', min(source_file)))"
    )
    by_footprint = eligible_tracks.groupBy("digest", "cell_count")
    shapes = materialize(
        by_footprint.agg(
            F.min("source_file").alias("source_file"), owner.alias("owner")
        )
    )
    tracks = materialize(
        eligible_tracks.join(
            shapes.selectExpr("digest", "source_file AS shape"), "digest"
        )
    )

    matches = footprints.similar_across(
        footprints.bands(shapes.drop("digest")), [], "owner", min_overlap
    )
    pairs = matches.select("file_a", "file_b", "overlap").union(
        shapes.selectExpr("source_file", "source_file", "1D")
    )
    shape_users = tracks.select("shape", "user_id").distinct()
    for side in ("a", "b"):
        pairs = pairs.join(
            shape_users.toDF(f"file_{side}", f"user_{side}"), f"file_{side}"
        )
    pairs = pairs.filter("user_a < user_b OR user_a > user_b AND file_a != file_b")
    for side in ("a", "b"):
        join_keys = [f"file_{side}", f"user_{side}"]
        pairs = pairs.join(
            tracks.select("shape", "user_id", "source_file").toDF(*join_keys, side),
            join_keys,
        )
    return pairs.selectExpr(
        "least(a, b) AS file_a", "greatest(a, b) AS file_b", "overlap"
    )


def _pair_with_cell_representatives(cells: DataFrame) -> DataFrame:
    """Pair each track with the representative (smallest ``source_file``) of each of its cells."""
    track = F.struct(
        F.col("source_file").alias("file_a"), F.col("cell_count").alias("size_a")
    )
    representatives = cells.groupBy("user_id", "cell").agg(F.min(track).alias("leader"))
    pairs = cells.join(representatives, ["user_id", "cell"]).filter(
        "leader.file_a != source_file"
    )
    return pairs.selectExpr(
        "user_id", "leader.*", "source_file AS file_b", "cell_count AS size_b"
    ).distinct()


def _merge_families(edges: DataFrame) -> DataFrame:
    return materialize(
        connected_components(edges, "user_id").withColumnRenamed("node", "family_file")
    )


def _relabel_families(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, ["user_id", "family_file"], "left")
    return joined.withColumn(
        "family_file", F.coalesce("component", "family_file")
    ).drop("component")
