"""Account erasure and filtering of late-arriving data for erased accounts."""

from collections.abc import Collection, Iterable
from functools import partial

from pyspark.sql import DataFrame

from tracklore.navigation.feedback import COUNTED_VOTES, QUARANTINED_FEEDBACK
from tracklore.navigation.lookups import LOOKUP_TABLES
from tracklore.navigation.post_trip import COUNTED_TRIPS
from tracklore.navigation.profiles import HABIT_COUNTS
from tracklore.navigation.routes import ROUTE_TOTALS
from tracklore.quality.cascade import cascade_delete
from tracklore.quality.loading import QUARANTINE_TABLES
from tracklore.schemas import APP_USERS, SAVED_ROUTES, TRIPS, Table
from tracklore.sources.scratch import run_concurrently
from tracklore.sources.store import Change, TableStore

JOB_STATE_TABLES = (
    COUNTED_TRIPS,
    ROUTE_TOTALS,
    HABIT_COUNTS,
    COUNTED_VOTES,
    QUARANTINED_FEEDBACK,
)

# Tombstone tables: only the IDs are retained, to identify late-arriving records.
ERASED_ACCOUNTS = Table("erased_accounts", {"user_id": "string"})
ERASED_TRIPS = Table("erased_trips", {"trip_id": "string"})


def erase_accounts(
    store: TableStore,
    account_ids: DataFrame,
    derived_tables: Iterable[Table] = JOB_STATE_TABLES,
) -> DataFrame:
    """Delete the accounts from all app tables, their copies and ``derived_tables``, and return the affected app rows.

    The affected partitions are overwritten, so the rows are physically removed from these tables' files. Other
    partitions and saved results are left unchanged.
    """
    with store.change() as change:
        erase_rows(
            change,
            account_ids,
            (
                *derived_tables,
                *LOOKUP_TABLES,
                SAVED_ROUTES,
                *QUARANTINE_TABLES.values(),
            ),
        )
        return cascade_delete(change, APP_USERS, account_ids)


def erase_rows(change: Change, account_ids: DataFrame, tables: Iterable[Table]) -> None:
    """Write tombstones for the accounts and their trips, and delete their rows from any of ``tables`` that exist."""
    erased_accounts = change.replace(
        ERASED_ACCOUNTS,
        change.read_or_empty(ERASED_ACCOUNTS)
        .union(account_ids.select("id"))
        .distinct(),
    )
    erased_trips = change.replace(ERASED_TRIPS, _get_erased_trips(change).distinct())

    def erase_from_table(table: Table) -> None:
        owner_col = _find_owner_column(table.columns)
        change.delete(
            table,
            (erased_trips if owner_col == "trip_id" else erased_accounts).toDF(
                owner_col
            ),
        )

    run_concurrently(
        account_ids.sparkSession,
        [
            partial(erase_from_table, table)
            for table in dict.fromkeys(tables)
            if change.has(table)
        ],
    )


def exclude_erased(change: Change, df: DataFrame) -> DataFrame:
    """Filter out rows of erased accounts, joining on the first of ``user_id``, ``trip_id`` or account ``id`` present."""
    if not change.has(ERASED_ACCOUNTS):
        return df
    owner_col = _find_owner_column(df.columns)
    erased_ids = (
        _get_erased_trips(change)
        if owner_col == "trip_id"
        else change.read(ERASED_ACCOUNTS)
    )
    return df.join(erased_ids.toDF(owner_col), owner_col, "left_anti").select(
        df.columns
    )


def _find_owner_column(columns: Collection[str]) -> str:
    return next(name for name in ("user_id", "trip_id", "id") if name in columns)


def _get_erased_trips(change: Change) -> DataFrame:
    """Return the tombstoned trip IDs plus the IDs of any currently stored or quarantined trips of erased accounts."""
    erased_accounts = change.read(ERASED_ACCOUNTS)
    quarantined_trips = change.read_or_empty(QUARANTINE_TABLES[TRIPS]).select(
        *TRIPS.columns
    )
    matched_trips = (
        change.read_or_empty(TRIPS, near=erased_accounts)
        .union(quarantined_trips)
        .join(erased_accounts, "user_id", "left_semi")
    )
    return change.read_or_empty(ERASED_TRIPS).union(matched_trips.select("id"))
