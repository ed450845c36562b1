"""Track footprints (the set of map cells each track passes through) and set similarity joins on them.

The overlap of two footprints is their Jaccard index. Candidate pairs are generated with the prefix and positional
filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008): with cells sorted by ascending
frequency, two similar footprints must share a prefix cell. If that cell is a hot key, they must also share a second
cell, as in Wang et al., "Can We Beat the Prefix Filtering?" (2012). These filters produce no false negatives.
Where a few are acceptable, MinHash LSH bands replace the prefix cells as join keys, since tracks that only intersect
in a high-frequency cell rarely share a band.
"""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklore.functions.geo import Position, map_cell, map_cell_id
from tracklore.operators.joins import broadcast_if_small
from tracklore.operators.picks import with_group_total
from tracklore.operators.sequences import Sequences
from tracklore.sources.scratch import materialize

# Side length of a square tile, in cells. Footprints are stored as one array per tile to bound the array size.
CELLS_PER_TILE = 256

# Target shard size when comparing tracks that share a cell.
TRACKS_PER_SHARD = 128

# These settings give a false negative rate of 3% at an overlap of 0.7, and 0.05% at 0.8.
BANDS, BAND_HASHES = 19, 5

_ROUNDING_TOLERANCE = 1e-9


class Footprints:
    """The footprints of all tracks.

    ``tracks`` has one row per track, with its ``cell_count`` and ``twin``, the minimum ``source_file`` among the same
    user's tracks with an identical footprint. Only these canonical tracks are compared, so duplicates add no cost.
    """

    def __init__(self, traces: DataFrame):
        position = Position.named()
        tile = F.xxhash64(
            *(F.floor(index / CELLS_PER_TILE) for index in map_cell(position).values())
        ).alias("tile")
        cells = F.sort_array(F.collect_set(map_cell_id(position))).alias("cells")
        self._tiles = materialize(
            traces.groupBy("source_file", "user_id", tile).agg(cells)
        )
        self.sizes = self._tiles.groupBy("source_file", "user_id").agg(
            F.sum(F.size("cells")).alias("cell_count"),
            F.array(
                *(F.bit_xor(F.xxhash64(F.lit(seed), "cells")) for seed in (1, 2))
            ).alias("digest"),
        )
        canonical_tracks = self.sizes.groupBy("user_id", "digest").agg(
            F.min("source_file").alias("twin")
        )
        self.tracks = self.sizes.join(canonical_tracks, ["user_id", "digest"]).drop(
            "digest"
        )

    def with_overlap(self, pairs: DataFrame) -> DataFrame:
        """Add the Jaccard index as ``overlap`` to distinct (``file_a``, ``file_b``) pairs.

        ``size_a`` and ``size_b`` must hold the tracks' cell counts. Pairs without a common tile are dropped.
        """
        joined = pairs.join(
            self._tiles.selectExpr("source_file AS file_a", "tile", "cells AS cells_a"),
            "file_a",
        )
        tiles_b = self._tiles.selectExpr(
            "source_file AS file_b", "tile", "cells AS cells_b"
        )
        intersection_size = F.sum(F.size(F.array_intersect("cells_a", "cells_b")))
        overlap = intersection_size / (
            F.col("size_a") + F.col("size_b") - intersection_size
        )
        return (
            joined.join(tiles_b, ["file_b", "tile"])
            .groupBy(pairs.columns)
            .agg(overlap.alias("overlap"))
        )

    def rare_cells(
        self, tracks: DataFrame, scope_cols: Sequence[str], min_overlap: float
    ) -> DataFrame:
        """Return the extended prefix of each track in ``tracks``, one row per cell.

        These are its rarest cells: those that can be the first or second cell shared with a similar track.
        ``frequency`` is the number of tracks in the same scope that contain the cell. ``remaining`` is the number of
        the track's cells from this one onwards, in ascending frequency order.
        """
        cells = self._tiles.drop("user_id").join(tracks, "source_file")
        cells = cells.select(
            "source_file", "user_id", "cell_count", F.explode("cells").alias("cell")
        )
        sequences = Sequences.of(
            cells,
            ["source_file"],
            ["frequency", "cell"],
            F.struct("frequency", F.shiftright("cell", 20)),
        )
        ranked = sequences.look_back(
            with_group_total(cells, [*scope_cols, "cell"], F.lit(1), "frequency"),
            position="rank",
        )
        ranked = ranked.withColumn(
            "remaining", F.col("cell_count") - F.col("rank")
        ).drop("rank")
        return materialize(
            ranked.filter(_meets_min_overlap(F.col("remaining") + 1, min_overlap))
        )

    def bands(self, tracks: DataFrame) -> DataFrame:
        """Return the MinHash bands shared by two or more of the given ``sizes`` rows, in the ``rare_cells`` format."""
        cells = self._tiles.join(tracks, "source_file", "left_semi").withColumn(
            "cell", F.explode("cells")
        )
        minhash_exprs = (
            f"min(xxhash64({seed}, cell))" for seed in range(BANDS * BAND_HASHES)
        )
        bands = F.array(
            *(
                F.expr(f"xxhash64({', '.join(band)})")
                for band in batched(minhash_exprs, BAND_HASHES)
            )
        )
        band_hashes = cells.groupBy("source_file").agg(F.explode(bands).alias("cell"))
        track_bands = materialize(
            band_hashes.join(tracks, "source_file").withColumn(
                "remaining", F.col("cell_count")
            )
        )
        return materialize(
            with_group_total(track_bands, ["cell"], F.lit(1), "frequency").filter(
                "frequency > 1"
            )
        )

    def similar_across(
        self,
        rare_cells: DataFrame,
        scope_cols: Sequence[str],
        side_col: str,
        min_overlap: float,
    ) -> DataFrame:
        """Return all similar pairs within a scope that differ in ``side_col`` (output as ``side_a`` and ``side_b``)."""
        candidates = find_candidate_pairs(rare_cells, scope_cols, side_col, min_overlap)
        return self.with_overlap(candidates).filter(F.col("overlap") >= min_overlap)


def in_prefix(min_overlap: float) -> Column:
    """Return whether a cell is in its track's prefix, i.e. can be the first cell shared with a similar track."""
    return _meets_min_overlap(F.col("remaining"), min_overlap)


def split_crowded_cells(
    rare_cells: DataFrame,
    scope_cols: Sequence[str],
    side_col: str,
    min_overlap: float,
    crowd: int,
) -> DataFrame:
    """Reduce join skew by replacing hot cells (those in more than ``crowd`` tracks) with composite keys.

    Each key combines the hot cell with a later rare cell of the same track, so tracks that only intersect in the hot
    cell no longer match. A cell is split only if that produces fewer rows than it has pairs of tracks from different
    sides, so splitting never increases its cost. The result has the same columns as ``rare_cells``.
    """
    key_cols = [*scope_cols, "cell"]
    hot_cells = rare_cells.filter(F.col("frequency") > crowd)
    later_cell_count = (
        F.col("remaining") + 1 - F.ceil(F.col("cell_count") * min_overlap)
    )
    per_side = hot_cells.filter(in_prefix(min_overlap)).groupBy(*key_cols, side_col)
    split_flags = (
        per_side.agg(
            F.count("*").cast("double").alias("tracks"),
            F.sum(later_cell_count).alias("combinations"),
        )
        .groupBy(key_cols)
        .agg(
            F.expr(
                "2 * sum(combinations) < pow(sum(tracks), 2) - sum(tracks * tracks) AS is_split"
            )
        )
    )
    cells_to_split = materialize(split_flags.filter("is_split"))
    if cells_to_split.isEmpty():
        return rare_cells
    flagged = rare_cells.filter(in_prefix(min_overlap)).join(
        broadcast_if_small(cells_to_split), key_cols, "left"
    )
    # Very small footprints can reach the threshold with one shared cell, so they must keep their single-cell keys.
    single_keys = flagged.filter(
        F.isnull("is_split") | _meets_min_overlap(F.lit(1), min_overlap)
    )
    composite_keys = _expand_to_cell_pairs(flagged.filter("is_split"), hot_cells)
    retained_cols = [name for name in rare_cells.columns if name != "frequency"]
    all_keys = materialize(
        single_keys.select(retained_cols).union(composite_keys.select(retained_cols))
    )
    return materialize(
        with_group_total(all_keys, key_cols, F.lit(1), "frequency").filter(
            "frequency > 1"
        )
    )


def find_candidate_pairs(
    rare_cells: DataFrame, scope_cols: Sequence[str], side_col: str, min_overlap: float
) -> DataFrame:
    """Return the distinct pairs of tracks from different sides that pass the prefix and positional filters.

    Tracks are first joined to an index of the sides present in each cell, and then to those sides' tracks.
    This avoids generating same-side pairs and distributes a hot cell across many tasks.
    """
    key_cols = [*scope_cols, "cell"]
    prefixes = rare_cells.filter(in_prefix(min_overlap))
    num_shards = F.ceil(F.col("frequency") / TRACKS_PER_SHARD)
    sharded = prefixes.withColumns(
        {"shards": num_shards, "shard": F.pmod(F.xxhash64("source_file"), num_shards)}
    )
    min_shared_ratio = min_overlap / (1 + min_overlap)

    def select_with_suffix(df: DataFrame, suffix: str) -> DataFrame:
        selected = df.select(
            *key_cols, "source_file", "cell_count", "remaining", side_col, "shard"
        )
        return selected.toDF(
            *key_cols,
            *(f"{name}_{suffix}" for name in ("file", "size", "rest", "side", "shard")),
        )

    side_index = (
        sharded.select(
            *key_cols,
            "shards",
            F.col(side_col).alias("side_b"),
            F.col("shard").alias("shard_b"),
        )
        .distinct()
        .withColumn("shard_a", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    )
    return (
        select_with_suffix(sharded.filter(in_prefix(2 * min_shared_ratio)), "a")
        .join(side_index, [*key_cols, "shard_a"])
        .filter("side_a != side_b")
        .join(select_with_suffix(sharded, "b"), [*key_cols, "side_b", "shard_b"])
        .filter("size_a < size_b OR size_a = size_b AND file_a < file_b")
        .filter(
            _meets_threshold(
                F.least("rest_a", "rest_b"),
                (F.col("size_a") + F.col("size_b")) * min_shared_ratio,
            )
        )
        .select(*scope_cols, "file_a", "file_b", "size_a", "size_b", "side_a", "side_b")
        .distinct()
    )


def _expand_to_cell_pairs(first_cells: DataFrame, rare_cells: DataFrame) -> DataFrame:
    """Pair each first cell with every later rare cell of its track, and hash each pair into a composite ``cell`` key.

    The join is salted to distribute a long track across many tasks.
    """
    first_cells = first_cells.withColumn(
        "part", F.floor(F.col("remaining") / CELLS_PER_TILE)
    )
    second_cells = rare_cells.selectExpr(
        "source_file", "cell AS second", "remaining AS from_second"
    )
    second_cells = second_cells.join(
        first_cells.select("source_file", "part").distinct(), "source_file"
    )
    cell_pairs = first_cells.join(second_cells, ["source_file", "part"]).filter(
        "from_second < remaining"
    )
    return cell_pairs.withColumns(
        {"cell": F.xxhash64("cell", "second"), "remaining": F.col("from_second") + 1}
    )


def _meets_min_overlap(intersection_size: Column, min_overlap: float) -> Column:
    return _meets_threshold(intersection_size, F.col("cell_count") * min_overlap)


def _meets_threshold(cell_count: Column, threshold: Column) -> Column:
    return cell_count >= threshold * (1 - _ROUNDING_TOLERANCE)
