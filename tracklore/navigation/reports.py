"""Reports on the tables written by the post-trip and feedback jobs."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklore.navigation import routes
from tracklore.schemas import (
    FREQUENTED_ROUTES,
    KNOWN_PLACES,
    PLACE_PAIR,
    SEGMENT_PREFERENCES,
    USER_SEGMENT,
)
from tracklore.sources.store import TableStore


def mark_new(after: DataFrame, before: DataFrame) -> DataFrame:
    """Add an ``is_new`` flag that is true for rows whose id is absent from the ``before`` snapshot."""
    return after.join(before.selectExpr("id", "false AS is_new"), "id", "left").fillna(
        {"is_new": True}
    )


def build_route_report(store: TableStore, before: DataFrame) -> DataFrame:
    """Return the stored routes with unrounded means, flagging those absent from ``before`` as new."""
    stored = routes.with_totals(
        store.read(FREQUENTED_ROUTES), store.read_or_empty(routes.ROUTE_TOTALS)
    )
    return mark_new(stored, before).select(
        *PLACE_PAIR,
        F.col("trips").alias("trip_count"),
        routes.mean_from_totals("distance").alias("mean_distance_m"),
        routes.mean_from_totals("duration").alias("mean_duration_s"),
        "is_new",
        "updated_at",
    )


def build_preference_report(preferences: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the signal, counts and any extra columns for each segment preference."""
    count_columns = (
        F.col(name).cast("long")
        for name in ("times_traversed", "times_liked", "times_disliked")
    )
    return preferences.select(*USER_SEGMENT, "signal", *count_columns, *extra_columns)


def compute_user_totals(
    store: TableStore, written_rows: Mapping[str, DataFrame]
) -> DataFrame:
    """Aggregate each user's stored place, route and segment counts, and the number of rows a batch wrote."""
    metrics_by_table = {
        KNOWN_PLACES: ("1 AS place_count", "visit_count AS place_visits"),
        FREQUENTED_ROUTES: ("1 AS route_count", "trip_count AS route_trips"),
        SEGMENT_PREFERENCES: (
            "1 AS segment_count",
            "times_traversed AS traversals",
            "0 AS touched_rows",
        ),
    }
    # The profiles update writes to the same rows as the routes update, so skip it to avoid double counting.
    affected_dfs = [df for update, df in written_rows.items() if update != "profiles"]
    metric_dfs = [
        store.read(table).selectExpr("user_id", *exprs)
        for table, exprs in metrics_by_table.items()
    ]
    metric_dfs += [df.selectExpr("user_id", "1 AS touched_rows") for df in affected_dfs]
    metrics = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    sums = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in metrics.drop("user_id").columns
    )
    return metrics.groupBy("user_id").agg(*sums)
