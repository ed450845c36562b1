"""Account erasure across all tables maintained by the streaming jobs."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklore.navigation.accounts import JOB_STATE_TABLES, erase_rows
from tracklore.navigation.trips import join_trip_columns
from tracklore.schemas import FREQUENTED_ROUTES, SEGMENT_PREFERENCES, TRIPS
from tracklore.sources.store import MissingTableError, TableStore
from tracklore.streaming.breadcrumbs import (
    ARRIVALS,
    LANDED,
    QUARANTINED,
    SPEED_READINGS,
)
from tracklore.streaming.learning import REVIEW_EVENTS, TRIP_REVIEWS
from tracklore.streaming.progress import PROGRESS_HOURS, PROGRESS_POINTS, TRIP_PROGRESS
from tracklore.streaming.sessions import SESSION_POINTS, SESSION_SPANS, SESSIONS

RESULT_TABLES = {
    "breadcrumbs": LANDED,
    "quarantine": QUARANTINED,
    "progress": TRIP_PROGRESS,
    "arrivals": ARRIVALS,
    "sessions": SESSIONS,
    "reviews": TRIP_REVIEWS,
}
UPDATED_APP_TABLES = {"routes": FREQUENTED_ROUTES, "preferences": SEGMENT_PREFERENCES}
STATE_TABLES = (
    PROGRESS_POINTS,
    PROGRESS_HOURS,
    SESSION_POINTS,
    SESSION_SPANS,
    SPEED_READINGS,
    REVIEW_EVENTS,
)

# Area speeds are retained because they are aggregated across all drivers and contain no user identifiers.
DERIVED_TABLES = (*RESULT_TABLES.values(), *STATE_TABLES, *JOB_STATE_TABLES)


def erase_from_streams(store: TableStore, account_ids: DataFrame) -> None:
    """Erase accounts by ``id`` from all streaming tables in one transaction, and reject their future rows.

    Rows from unknown trips have no owner and are retained.
    """
    if not store.has(TRIPS):
        raise MissingTableError(
            f"without table {TRIPS.name}, the breadcrumbs under {store.root} have no owners"
        )
    with store.change() as change:
        erase_rows(change, account_ids, (*DERIVED_TABLES, *UPDATED_APP_TABLES.values()))


def count_rows_per_owner(store: TableStore) -> DataFrame:
    """Return the row ``count`` per result table (``table_name``) and ``user_id``."""

    def select_owners(name: str, df: DataFrame) -> DataFrame:
        user_rows = (
            df
            if "user_id" in df.columns
            else join_trip_columns(df, store.read(TRIPS), "user_id")
        )
        return user_rows.select(F.lit(name).alias("table_name"), "user_id")

    owner_dfs = (
        select_owners(name, store.read_or_empty(table))
        for name, table in (RESULT_TABLES | UPDATED_APP_TABLES).items()
    )
    return reduce(DataFrame.union, owner_dfs).groupBy("table_name", "user_id").count()
