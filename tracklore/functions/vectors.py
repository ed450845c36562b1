"""Earth-centred Cartesian coordinates in meters.

Grids and short distances in this space need no special case for the antimeridian or the poles.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracklore.functions.geo import EARTH_RADIUS_M, Position


class Vector(NamedTuple):
    x: Column
    y: Column
    z: Column

    @classmethod
    def at(cls, position: Position) -> "Vector":
        """Convert a latitude/longitude position to a Cartesian point on the Earth's surface."""
        lat = F.radians(position.lat)
        lon = F.radians(position.lon)
        xy_radius = F.cos(lat) * EARTH_RADIUS_M
        return cls(
            xy_radius * F.cos(lon), xy_radius * F.sin(lon), F.sin(lat) * EARTH_RADIUS_M
        )

    @classmethod
    def named(cls, prefix: str) -> "Vector":
        """Build a vector from the columns produced by ``columns(prefix)``."""
        return cls(*(F.col(f"{prefix}_{axis}") for axis in cls._fields))

    def columns(self, prefix: str) -> dict[str, Column]:
        return {f"{prefix}_{axis}": value for axis, value in zip(self._fields, self)}

    def plus(self, other: "Vector") -> "Vector":
        return Vector(*(a + b for a, b in zip(self, other)))

    def minus(self, other: "Vector") -> "Vector":
        return Vector(*(a - b for a, b in zip(self, other)))

    def times(self, factor: Column) -> "Vector":
        return Vector(*(value * factor for value in self))

    def dot(self, other: "Vector") -> Column:
        return self.x * other.x + self.y * other.y + self.z * other.z

    def length(self) -> Column:
        return F.sqrt(self.dot(self))


def interpolate_arc(
    start: Vector, end: Vector, angle: Column, fraction: Column
) -> Vector:
    """Interpolate along the great-circle arc between two points that are ``angle`` radians apart (slerp)."""

    def weight(t: Column) -> Column:
        return F.coalesce(F.try_divide(F.sin(t * angle), F.sin(angle)), t)

    return start.times(weight(1 - fraction)).plus(end.times(weight(fraction)))


def projection_fraction(point: Vector, start: Vector, end: Vector) -> Column:
    """Project a point onto a line segment and return its fractional position, clamped to [0, 1]."""
    direction = end.minus(start)
    fraction = F.try_divide(point.minus(start).dot(direction), direction.dot(direction))
    return F.least(F.greatest(fraction, F.lit(0.0)), F.lit(1.0))


def distance_to_segment(point: Vector, start: Vector, end: Vector) -> Column:
    """Return the shortest distance from a point to a line segment."""
    nearest = start.plus(end.minus(start).times(projection_fraction(point, start, end)))
    return point.minus(nearest).length()
