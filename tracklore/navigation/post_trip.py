"""Post-trip job: incrementally update places, routes, profiles and preferences from a batch of completed trips.

A state table records which trips each update has processed and is committed atomically with the other tables. Each
trip is therefore counted exactly once, even if it is resubmitted or a run fails partway. For every table, including
breadcrumbs, a batch reads and overwrites only the partitions for its own trips, users and place pairs.
"""

from collections.abc import Callable, Collection, Mapping
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklore.navigation import places, preferences, profiles, routes
from tracklore.navigation.lookups import read_trip_breadcrumbs, sync_breadcrumbs
from tracklore.navigation.trips import completed
from tracklore.schemas import (
    FREQUENTED_ROUTES,
    KNOWN_PLACES,
    PLACE_PAIR,
    ROUTE_STEPS,
    SEGMENT_PREFERENCES,
    Table,
)
from tracklore.sources.partitions import Split
from tracklore.sources.scratch import materialize, run_concurrently
from tracklore.sources.store import Change, TableStore
from tracklore.sources.tables import empty_table

COUNTED_TRIPS = Table(
    "counted_trips",
    {
        "id": "string",
        "user_id": "string",
        "created_at": "timestamp",
        "updates": "array<string>",
    },
    split=Split(time="created_at", appended=True),
)


class Batch(NamedTuple):
    """Input to one update: its unprocessed trips, the steps of all trips in the run, and the batch time."""

    trips: DataFrame
    steps: DataFrame
    now: datetime


def _count_visits(change: Change, batch: Batch) -> DataFrame:
    existing = change.read(KNOWN_PLACES, near=batch.trips)
    return change.upsert(
        KNOWN_PLACES, places.update_visit_counts(existing, batch.trips, batch.now)
    )


def _merge_routes(change: Change, batch: Batch) -> DataFrame:
    existing = change.read_or_empty(FREQUENTED_ROUTES, near=batch.trips)
    totals = change.read_or_empty(routes.ROUTE_TOTALS, near=batch.trips)
    totals = routes.merge_totals(
        existing, totals, routes.aggregate_trip_totals(batch.trips, batch.steps)
    )
    totals = change.upsert(routes.ROUTE_TOTALS, totals)
    return change.upsert(
        FREQUENTED_ROUTES, routes.upsert_routes(existing, totals, batch.now)
    )


def _count_habits(change: Change, batch: Batch) -> DataFrame:
    deltas = materialize(
        profiles.habit_counts(
            batch.trips, batch.steps, read_trip_breadcrumbs(change, batch.trips)
        )
    )
    existing = change.read_or_empty(profiles.HABIT_COUNTS, near=deltas).join(
        deltas, PLACE_PAIR, "left_semi"
    )
    return change.upsert(
        profiles.HABIT_COUNTS, profiles.merge_counts(existing.unionByName(deltas))
    )


def _set_profiles(change: Change, counts: DataFrame, now: datetime) -> DataFrame:
    existing = change.read(FREQUENTED_ROUTES, near=counts)
    new_profiles = profiles.build_profiles(counts)
    return change.upsert(
        FREQUENTED_ROUTES,
        profiles.set_profile_fields(
            existing, new_profiles, profiles.PROFILE_FIELDS, now
        ),
    )


def _count_traversals(change: Change, batch: Batch) -> DataFrame:
    existing = change.read_or_empty(SEGMENT_PREFERENCES, near=batch.trips)
    return change.upsert(
        SEGMENT_PREFERENCES, preferences.upsert_segment_traversals(existing, *batch)
    )


UPDATES: Mapping[str, Callable[[Change, Batch], DataFrame]] = {
    "visits": _count_visits,
    "routes": _merge_routes,
    "profiles": _count_habits,
    "traversals": _count_traversals,
}


def apply_trips(
    change: Change,
    trips: DataFrame,
    batch_time: datetime,
    updates: Collection[str] = tuple(UPDATES),
) -> dict[str, DataFrame]:
    """Apply each named update to the completed trips it has not processed, and return the rows written by each."""
    if unknown := set(updates) - set(UPDATES):
        raise ValueError(
            f"unknown updates {sorted(unknown)}; choose from {list(UPDATES)}"
        )
    pending = materialize(
        _get_unprocessed_trips(change, completed(trips).dropDuplicates(["id"]), updates)
    )
    update_names = (
        pending.select(F.explode("updates")).agg(F.collect_set("col")).first()[0]
    )
    if not update_names:
        return {}
    linked, steps, *_ = run_concurrently(
        trips.sparkSession,
        [
            lambda: (
                pending
                if update_names == ["traversals"]
                else _link_trips(change, pending)
            ),
            lambda: (
                empty_table(trips.sparkSession, ROUTE_STEPS)
                if update_names == ["visits"]
                else _read_trip_steps(change, pending)
            ),
            lambda: sync_breadcrumbs(change) if "profiles" in update_names else None,
            lambda: change.append(COUNTED_TRIPS, pending),
        ],
    )
    batches = {
        name: Batch(linked.filter(F.array_contains("updates", name)), steps, batch_time)
        for name in update_names
    }
    jobs = [partial(UPDATES[name], change, batch) for name, batch in batches.items()]
    written = dict(zip(batches, run_concurrently(trips.sparkSession, jobs)))
    # Set profiles last, because the route for a new place pair must exist first.
    if "profiles" in written:
        written["profiles"] = _set_profiles(change, written["profiles"], batch_time)
    return written


def run_post_trip(
    store: TableStore,
    trips: DataFrame,
    batch_time: datetime,
    updates: Collection[str] = tuple(UPDATES),
) -> dict[str, DataFrame]:
    """Run ``apply_trips`` on one batch and commit the result."""
    with store.change() as change:
        return apply_trips(change, trips, batch_time, updates)


def _get_unprocessed_trips(
    change: Change, trips: DataFrame, updates: Collection[str]
) -> DataFrame:
    """Return the trips with at least one pending update, listing those updates in the ``updates`` column."""
    state = change.read_or_empty(COUNTED_TRIPS, near=trips)
    applied_updates = state.groupBy("id").agg(
        F.flatten(F.collect_list("updates")).alias("updates")
    )
    pending_updates = F.array_except(
        F.lit(list(updates)), F.coalesce("updates", F.array())
    )
    return (
        trips.join(applied_updates, "id", "left")
        .withColumn("updates", pending_updates)
        .filter("size(updates) > 0")
    )


def _link_trips(change: Change, trips: DataFrame) -> DataFrame:
    return materialize(places.link_places(trips, change.read(KNOWN_PLACES, near=trips)))


def _read_trip_steps(change: Change, trips: DataFrame) -> DataFrame:
    trip_ids = trips.selectExpr("id AS trip_id")
    steps = change.read(ROUTE_STEPS, near=trip_ids).drop(
        "id", "instruction", "geometry"
    )
    return materialize(steps.join(trip_ids, "trip_id", "left_semi"))
