"""Run constraint checks and cascading deletes on a directory of exported tables without modifying it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tracklore.navigation.accounts import erase_accounts
from tracklore.quality import checks, rules
from tracklore.quality.cascade import cascade_delete
from tracklore.quality.loading import load_app_tables
from tracklore.schemas import APP_USERS, KNOWN_PLACES, TRIPS
from tracklore.sources.store import scratch_store
from tracklore.sources.tables import read_table


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each not-null and enum constraint."""
    return checks.count_domain_violations(
        partial(read_table, spark, data_dir), rules.DOMAINS
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate values of each unique key."""
    return checks.find_unique_key_violations(
        partial(read_table, spark, data_dir), rules.UNIQUE_KEYS
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the app rows whose foreign key has no matching parent."""
    return checks.find_orphan_rows(
        partial(read_table, spark, data_dir), rules.FOREIGN_KEYS
    )


def app_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exported app tables with all constraints enforced and return each row's outcome."""
    return load_app_tables(
        scratch_store(spark, seed_dir=data_dir), partial(read_table, spark, data_dir)
    )


def cascade_delete_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the accounts that no longer have an ``auth_uid`` and return the deleted or unlinked rows."""
    store = scratch_store(spark, seed_dir=data_dir)
    users_without_auth = store.read(APP_USERS).filter("auth_uid IS NULL").select("id")
    return erase_accounts(store, users_without_auth).drop("cleared_links")


def cascade_delete_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete unvisited places and their routes, then return every trip's place and route foreign keys."""
    store = scratch_store(spark, seed_dir=data_dir)
    unvisited = store.read(KNOWN_PLACES).filter("visit_count = 0").select("id")
    with store.change() as change:
        affected = cascade_delete(change, KNOWN_PLACES, unvisited)
    cleared_counts = affected.filter(affected.table_name == TRIPS.name).selectExpr(
        "row_id AS id", "cleared_links"
    )
    trip_references = store.read(TRIPS).select(
        "id", "origin_place_id", "dest_place_id", "source_route_id"
    )
    return trip_references.join(cleared_counts, "id", "left").fillna(
        {"cleared_links": 0}
    )
