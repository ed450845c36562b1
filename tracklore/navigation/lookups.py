"""Lookup tables for reading a batch's steps, trips and breadcrumbs without a full table scan.

Feedback references a step and a breadcrumb references a trip, but neither steps nor trips are partitioned by their
own id. The few columns that batches need are therefore copied to lookup tables bucketed by id. Breadcrumbs are
partitioned by trip creation date, so incoming data appends to a few recent partitions and a batch's trips determine
which partitions to read. If one of these tables is stale relative to its source, the job refreshes it first.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklore.functions.times import SECONDS_PER_HOUR, time_slot
from tracklore.navigation.trips import completed, join_trip_columns
from tracklore.operators.picks import keep_first
from tracklore.operators.sequences import Sequences
from tracklore.schemas import GPS_TRACES, ROUTE_STEPS, TRIPS, Table
from tracklore.sources.partitions import Split
from tracklore.sources.scratch import materialize
from tracklore.sources.store import Change, TableStore


@dataclass(frozen=True)
class Lookup:
    """A projection of the ``source`` table, stored as a separate ``table`` bucketed by id."""

    source: Table
    table: Table

    @classmethod
    def of(cls, source: Table, name: str, *columns: str) -> "Lookup":
        schema = {column: source.columns[column] for column in ("id", *columns)}
        return cls(
            source,
            Table(
                name, schema, key=("id",), split=Split(hashed=("id",), bucketed=True)
            ),
        )

    def near(self, change: Change, df: DataFrame, foreign_key: str) -> DataFrame:
        """Read the lookup partitions containing the ids in ``df[foreign_key]``, rebuilding the lookup if stale.

        The result is bucketed by id, so a join on id does not shuffle it.
        """
        if _is_stale(change, self.table, self.source):
            change.replace(self.table, change.read(self.source))
            _mark_synced(change, self.table, self.source)
        return change.read(self.table, near=df.select(F.col(foreign_key).alias("id")))

    def upsert(
        self, change: Change, df: DataFrame, dropped: DataFrame | None = None
    ) -> DataFrame:
        """Upsert into the source table, and into the lookup if it is in sync, to avoid a full rebuild."""
        was_synced = not _is_stale(change, self.table, self.source)
        written = change.upsert(self.source, df, dropped)
        if was_synced:
            change.upsert(self.table, written, dropped)
            _mark_synced(change, self.table, self.source)
        return written


STEP_LINKS = Lookup.of(ROUTE_STEPS, "step_links", "trip_id", "segment_id")
TRIP_OWNERS = Lookup.of(TRIPS, "trip_owners", "user_id", "created_at")

# ``trip_created_at`` is null if the trip was unknown when the breadcrumb was stored.
TRIP_BREADCRUMBS = Table(
    "trip_breadcrumbs",
    {**GPS_TRACES.columns, "trip_created_at": "timestamp"},
    split=Split(time="trip_created_at", hashed=("trip_id",), appended=True),
)

LOOKUP_TABLES = (STEP_LINKS.table, TRIP_OWNERS.table, TRIP_BREADCRUMBS)


def store_breadcrumbs(change: Change, breadcrumbs: DataFrame) -> DataFrame:
    """Append and return the breadcrumbs that are not stored yet, without validating their location or trip."""
    trips = (
        TRIP_OWNERS.near(change, breadcrumbs, "trip_id")
        if change.has(TRIPS)
        else change.read_or_empty(TRIPS)
    )
    return _append_new_breadcrumbs(change, breadcrumbs, trips)


def sync_breadcrumbs(change: Change) -> None:
    """Append new breadcrumbs from ``gps_traces`` if that table has changed since the last sync."""
    if change.has(GPS_TRACES) and _is_stale(change, TRIP_BREADCRUMBS, GPS_TRACES):
        _append_new_breadcrumbs(
            change, change.read(GPS_TRACES), change.read_or_empty(TRIPS)
        )
        _mark_synced(change, TRIP_BREADCRUMBS, GPS_TRACES)


def read_trip_breadcrumbs(
    tables: TableStore | Change,
    trips: DataFrame,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Read the stored breadcrumbs for the given trips, optionally filtered to an inclusive time range.

    ``trips`` must have an ``id`` column. If it has no ``created_at`` column, that is read from the trips table.
    """
    if "created_at" not in trips.columns:
        trips = trips.join(
            tables.read_or_empty(TRIPS).select("id", "created_at"), "id", "left"
        )
    trip_keys = trips.selectExpr("id AS trip_id", "created_at AS trip_created_at")
    df = tables.read(TRIP_BREADCRUMBS, near=_include_unknown_partition(trip_keys)).join(
        trip_keys, "trip_id", "left_semi"
    )
    df = df if since is None else df.filter(F.col("recorded_at") >= since)
    df = df if until is None else df.filter(F.col("recorded_at") <= until)
    return df.select(*GPS_TRACES.columns)


def get_last_trip_breadcrumbs(store: TableStore, trips: DataFrame) -> DataFrame:
    """Return the breadcrumbs of each user's latest completed trip, with a ``crumb_index`` ordered by time and id."""
    completed_trips = (
        completed(trips)
        .filter("ended_at IS NOT NULL")
        .select("id", "user_id", "created_at", "ended_at")
    )
    latest_trips = materialize(
        keep_first(completed_trips, ["user_id"], [F.desc("ended_at"), F.desc("id")])
    )
    crumbs = materialize(
        join_trip_columns(
            read_trip_breadcrumbs(store, latest_trips), latest_trips, "user_id"
        )
    )
    order = Sequences.of(
        crumbs,
        ["trip_id"],
        ["recorded_at", "id"],
        time_slot(F.col("recorded_at"), SECONDS_PER_HOUR),
    )
    numbered = order.look_back(crumbs, position="crumb_index")
    return numbered.select(
        "user_id", "trip_id", "crumb_index", *crumbs.drop("user_id", "trip_id").columns
    )


def _append_new_breadcrumbs(
    change: Change, breadcrumbs: DataFrame, trips: DataFrame
) -> DataFrame:
    trip_keys = trips.selectExpr("id AS trip_id", "created_at AS trip_created_at")
    incoming = breadcrumbs.dropDuplicates(["id"]).join(trip_keys, "trip_id", "left")
    if change.has(TRIP_BREADCRUMBS):
        existing = change.read(
            TRIP_BREADCRUMBS, near=_include_unknown_partition(incoming)
        )
        incoming = materialize(incoming.join(existing, "id", "left_anti"))
        if incoming.isEmpty():
            return incoming.select(*TRIP_BREADCRUMBS.columns)
    return change.append(TRIP_BREADCRUMBS, incoming)


def _include_unknown_partition(trips: DataFrame) -> DataFrame:
    """Return each trip's partition key plus a null-date key, for breadcrumbs that arrived before their trip."""
    return trips.select(
        "trip_id",
        F.explode(F.array("trip_created_at", F.lit(None))).alias("trip_created_at"),
    )


def _is_stale(change: Change, table: Table, source: Table) -> bool:
    return change.marks.get(f"source_of_{table.name}") != change.stamp(source)


def _mark_synced(change: Change, table: Table, source: Table) -> None:
    change.marks[f"source_of_{table.name}"] = change.stamp(source)
