"""Classify turns by signed heading change in degrees. Negative values are left turns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum absolute heading change for each turn type.
SLIGHT_DEG = 20
TURN_DEG = 45
SHARP_DEG = 135
U_TURN_DEG = 170

TURN_DIRECTIONS = ("left", "straight", "right", "u_turn")
HEADING_CHANGE_TYPES = (
    "straight",
    "slight_left",
    "slight_right",
    "turn_left",
    "turn_right",
    "sharp_left",
    "sharp_right",
    "u_turn",
)


def turn_direction(heading_change: Column) -> Column:
    """Classify a heading change as one of ``TURN_DIRECTIONS``. Slight turns count as straight; nulls propagate."""
    return (
        F.when(F.abs(heading_change) >= U_TURN_DEG, "u_turn")
        .when(heading_change <= -TURN_DEG, "left")
        .when(heading_change >= TURN_DEG, "right")
        .when(heading_change.isNotNull(), "straight")
    )


def change_kind(heading_change: Column) -> Column:
    """Classify a heading change as one of ``HEADING_CHANGE_TYPES``. Nulls propagate."""

    def with_direction(turn_type: str) -> Column:
        return F.when(heading_change < 0, f"{turn_type}_left").otherwise(
            f"{turn_type}_right"
        )

    magnitude = F.abs(heading_change)
    return (
        F.when(magnitude < SLIGHT_DEG, "straight")
        .when(magnitude < TURN_DEG, with_direction("slight"))
        .when(magnitude < SHARP_DEG, with_direction("turn"))
        .when(magnitude < U_TURN_DEG, with_direction("sharp"))
        .when(magnitude >= U_TURN_DEG, "u_turn")
    )
