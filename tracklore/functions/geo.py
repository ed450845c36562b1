"""Positions, distances and bearings on a spherical earth."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean radius of the earth, and the length of the international foot.
EARTH_RADIUS_M = 6_371_000.0
METERS_PER_FOOT = 0.3048

CELLS_PER_DEGREE = 1000
COMPASS_DIRECTIONS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")


class Position(NamedTuple):
    """A pair of latitude and longitude columns, in degrees."""

    lat: Column
    lon: Column

    @classmethod
    def of(cls, point: Column | str) -> "Position":
        """Create a position from a ``struct<lon, lat>`` column."""
        point = F.col(point) if isinstance(point, str) else point
        return cls(point["lat"], point["lon"])

    @classmethod
    def named(cls, lat: str = "latitude", lon: str = "longitude") -> "Position":
        """Create a position from latitude and longitude column names."""
        return cls(F.col(lat), F.col(lon))


def make_point(position: Position) -> Column:
    """Build a point in the ``struct<lon, lat>`` storage format."""
    return F.struct(position.lon.alias("lon"), position.lat.alias("lat"))


def is_valid(position: Position) -> Column:
    """Return whether latitude and longitude are in range, bounds inclusive. Null and NaN return false."""
    return (
        position.lat.isNotNull()
        & position.lon.isNotNull()
        & position.lat.between(-90, 90)
        & position.lon.between(-180, 180)
    )


def is_invalid(position: Position) -> Column:
    """Negate ``is_valid`` in a form that prevents Parquet predicate pushdown.

    Some writers omit NaN from their column statistics, so a pushed-down filter could skip matching rows.
    """
    return ~is_valid(Position(F.abs(position.lat), F.abs(position.lon)))


def feet_to_meters(feet: Column) -> Column:
    """Convert feet to meters, mapping NaN to null."""
    return F.when(~F.isnan(feet), feet * METERS_PER_FOOT)


def haversine_m(start: Position, end: Position) -> Column:
    """Return the great-circle distance in meters, or null if either position is null."""
    north = F.sin(F.radians(end.lat - start.lat) / 2)
    east = F.sin(F.radians(end.lon - start.lon) / 2)
    half_chord = F.sqrt(
        north * north
        + F.cos(F.radians(start.lat)) * F.cos(F.radians(end.lat)) * east * east
    )
    # For antipodal points, rounding error can push the half chord above 1, where asin returns NaN.
    return F.nanvl(F.asin(half_chord), F.lit(math.pi / 2)) * (2 * EARTH_RADIUS_M)


def initial_bearing_deg(start: Position, end: Position) -> Column:
    """Return the initial great-circle bearing from ``start`` to ``end`` in [0, 360): north is 0 and east is 90."""
    start_lat = F.radians(start.lat)
    end_lat = F.radians(end.lat)
    delta_lon = F.radians(end.lon - start.lon)
    return compass_deg(
        east=F.sin(delta_lon) * F.cos(end_lat),
        north=F.cos(start_lat) * F.sin(end_lat)
        - F.sin(start_lat) * F.cos(end_lat) * F.cos(delta_lon),
    )


def compass_deg(east: Column, north: Column) -> Column:
    """Return the compass bearing of a vector in [0, 360)."""
    return (F.degrees(F.atan2(east, north)) + 360) % 360


def heading_change_deg(from_heading: Column, to_heading: Column) -> Column:
    """Return the signed angle between two headings in [-180, 180); negative values are left turns."""
    return (to_heading - from_heading + 540) % 360 - 180


def compass_sector(heading: Column) -> Column:
    """Return the index of the 45-degree sector containing a heading; sector 0 is centered on north."""
    return (F.floor((heading + 22.5) / 45) % len(COMPASS_DIRECTIONS)).cast("int")


def compass_direction(heading: Column) -> Column:
    """Return the name of the 45-degree sector containing a heading."""
    return F.get(F.lit(list(COMPASS_DIRECTIONS)), compass_sector(heading))


def map_cell(position: Position) -> dict[str, Column]:
    """Snap a position to the nearest node of a 0.001-degree (about 110 m) grid and return ``cell_y`` and ``cell_x``."""
    return {
        "cell_y": F.floor(position.lat * CELLS_PER_DEGREE + 0.5),
        "cell_x": F.floor(position.lon * CELLS_PER_DEGREE + 0.5),
    }


def map_cell_id(position: Position) -> Column:
    """Encode the grid cell of a valid position as a single integer ID."""
    cell = map_cell(position)
    return cell["cell_y"] * (360 * CELLS_PER_DEGREE + 1) + cell["cell_x"]


def is_valid_line(line: Column) -> Column:
    """Return whether a line has at least two vertices, all of them valid."""
    has_valid_geometry = (F.size(line) >= 2) & F.forall(
        line, lambda vertex: is_valid(Position.of(vertex))
    )
    return F.coalesce(has_valid_geometry, F.lit(False))


def drop_consecutive_duplicates(line: Column) -> Column:
    """Remove consecutive duplicate vertices from a line."""
    return F.filter(
        line, lambda vertex, index: ~vertex.eqNullSafe(F.get(line, index - 1))
    )


def line_arcs(line: Column) -> Column:
    """Return a ``struct<start, end>`` for each pair of consecutive vertices in a non-empty line."""
    arc_count = F.array_size(line) - 1
    return F.arrays_zip(
        F.slice(line, 1, arc_count).alias("start"),
        F.slice(line, 2, arc_count).alias("end"),
    )


def line_length_m(line: Column) -> Column:
    """Return the length of a non-empty line in meters: 0 for a single vertex and null for a null line."""
    return F.aggregate(
        line_arcs(line),
        F.lit(0.0),
        lambda total, arc: total
        + haversine_m(Position.of(arc["start"]), Position.of(arc["end"])),
    )
