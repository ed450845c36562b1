"""Backfill missing values in stored trips and repair dangling place and route references."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklore.navigation.lookups import TRIP_OWNERS
from tracklore.navigation.places import link_places
from tracklore.navigation.preferences import compute_match_scores
from tracklore.schemas import (
    FREQUENTED_ROUTES,
    KNOWN_PLACES,
    PLACE_PAIR,
    ROUTE_STEPS,
    SEGMENT_PREFERENCES,
    TRIPS,
)
from tracklore.sources.scratch import materialize
from tracklore.sources.store import TableStore

LINK_COLUMNS = ("origin_place_id", "dest_place_id", "source_route_id")


def enrich_trips(
    trips: DataFrame,
    places: DataFrame,
    routes: DataFrame,
    steps: DataFrame,
    preferences: DataFrame,
) -> DataFrame:
    """Resolve each trip's ``LINK_COLUMNS``, fill missing scores, and add ``changed_links`` and ``score_filled``.

    A source route is kept if it belongs to the trip's user. Otherwise it is replaced with that user's route
    between the linked places.
    """
    user_routes = routes.selectExpr(
        "user_id", "id AS source_route_id", "id AS own_route"
    )
    pair_routes = routes.groupBy(PLACE_PAIR).agg(F.min("id").alias("pair_route"))
    unscored = trips.filter("behavior_match_score IS NULL")
    scores = compute_match_scores(trips, steps, preferences, unscored).selectExpr(
        "trip_id AS id", "match_score"
    )
    enriched_columns = {
        "source_route_id": F.coalesce("own_route", "pair_route"),
        "behavior_match_score": F.coalesce("behavior_match_score", "match_score"),
        "score_filled": F.isnotnull("match_score"),
    }
    changed_link_count = sum(
        (~F.col(name).eqNullSafe(F.col("stored")[name])).cast("int")
        for name in LINK_COLUMNS
    )
    return (
        link_places(trips.withColumn("stored", F.struct(*LINK_COLUMNS)), places)
        .join(user_routes, ["user_id", "source_route_id"], "left")
        .join(pair_routes, PLACE_PAIR, "left")
        .join(scores, "id", "left")
        .withColumns(enriched_columns)
        .select(
            *trips.columns, "score_filled", changed_link_count.alias("changed_links")
        )
    )


def run_enrichment(store: TableStore) -> DataFrame:
    """Upsert and return the trips changed by ``enrich_trips``. Idempotent: a second run returns no rows."""
    with store.change() as change:
        inputs = map(
            change.read_or_empty,
            (KNOWN_PLACES, FREQUENTED_ROUTES, ROUTE_STEPS, SEGMENT_PREFERENCES),
        )
        changed = materialize(
            enrich_trips(change.read(TRIPS), *inputs).filter(
                "score_filled OR changed_links > 0"
            )
        )
        TRIP_OWNERS.upsert(change, changed)
    return changed
