"""Constraint definitions for the app and logger tables."""

from typing import NamedTuple

from tracklore import schemas
from tracklore.schemas import (
    APP_USERS,
    FREQUENTED_ROUTES,
    GPS_TRACES,
    KNOWN_PLACES,
    ROUTE_STEPS,
    SEGMENT_PREFERENCES,
    STEP_FEEDBACK,
    TRACK_POINTS,
    TRIPS,
    Table,
)


class DomainConstraint(NamedTuple):
    """A nullable enum constraint if ``allowed`` is given, otherwise a not-null constraint."""

    table: Table
    column: str
    allowed: tuple[str, ...] | None = None


class UniqueKey(NamedTuple):
    table: Table
    columns: tuple[str, ...]


class ForeignKey(NamedTuple):
    """A reference to a parent's ``id``. Behaves as ON DELETE CASCADE, or ON DELETE SET NULL if ``optional``."""

    table: Table
    column: str
    parent: Table
    optional: bool = False


# Topological order: parents come before their children.
APP_TABLES = (
    APP_USERS,
    KNOWN_PLACES,
    FREQUENTED_ROUTES,
    SEGMENT_PREFERENCES,
    TRIPS,
    ROUTE_STEPS,
    STEP_FEEDBACK,
    GPS_TRACES,
)

DOMAINS = (
    DomainConstraint(TRACK_POINTS, "latitude"),
    DomainConstraint(TRACK_POINTS, "longitude"),
    DomainConstraint(TRACK_POINTS, "date_str"),
    DomainConstraint(TRACK_POINTS, "time_str"),
    DomainConstraint(TRIPS, "status", schemas.TRIP_STATUSES),
    DomainConstraint(ROUTE_STEPS, "maneuver", schemas.MANEUVERS),
    DomainConstraint(STEP_FEEDBACK, "sentiment", schemas.SENTIMENTS),
    DomainConstraint(SEGMENT_PREFERENCES, "signal", schemas.SIGNALS),
)

JSON_COLUMNS = ("behavior_profile", "attributes", "context")

UNIQUE_KEYS = (
    UniqueKey(APP_USERS, ("auth_uid",)),
    UniqueKey(FREQUENTED_ROUTES, tuple(schemas.PLACE_PAIR)),
    UniqueKey(SEGMENT_PREFERENCES, tuple(schemas.USER_SEGMENT)),
    UniqueKey(STEP_FEEDBACK, ("id",)),
    UniqueKey(STEP_FEEDBACK, ("step_id", "user_id")),
    UniqueKey(GPS_TRACES, ("id",)),
    UniqueKey(TRACK_POINTS, ("source_file", "date_str", "time_str")),
)

FOREIGN_KEYS = (
    ForeignKey(KNOWN_PLACES, "user_id", APP_USERS),
    ForeignKey(FREQUENTED_ROUTES, "user_id", APP_USERS),
    ForeignKey(FREQUENTED_ROUTES, "origin_place_id", KNOWN_PLACES),
    ForeignKey(FREQUENTED_ROUTES, "dest_place_id", KNOWN_PLACES),
    ForeignKey(SEGMENT_PREFERENCES, "user_id", APP_USERS),
    ForeignKey(TRIPS, "user_id", APP_USERS),
    ForeignKey(TRIPS, "origin_place_id", KNOWN_PLACES, optional=True),
    ForeignKey(TRIPS, "dest_place_id", KNOWN_PLACES, optional=True),
    ForeignKey(TRIPS, "source_route_id", FREQUENTED_ROUTES, optional=True),
    ForeignKey(ROUTE_STEPS, "trip_id", TRIPS),
    ForeignKey(STEP_FEEDBACK, "user_id", APP_USERS),
    ForeignKey(STEP_FEEDBACK, "step_id", ROUTE_STEPS),
    ForeignKey(GPS_TRACES, "trip_id", TRIPS),
)
