"""Load the app's exported tables and enforce all declared constraints.

The tables were exported independently as plain values, so they may violate any constraint. Parent tables are validated
first, and rejecting a row also rejects its children. Invalid optional foreign keys and geometries are set to null.
"""

from collections.abc import Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklore.functions.geo import Position, is_valid, is_valid_line
from tracklore.functions.json_text import is_json
from tracklore.quality.checks import (
    ConstraintError,
    ReadTable,
    count_domain_violations,
    find_unique_key_violations,
    find_orphan_rows,
)
from tracklore.quality.rules import (
    APP_TABLES,
    DOMAINS,
    FOREIGN_KEYS,
    JSON_COLUMNS,
    UNIQUE_KEYS,
)
from tracklore.schemas import LINE, POINT, Table
from tracklore.sources.scratch import materialize, run_concurrently
from tracklore.sources.store import Change, TableStore

LOADED, MENDED = "loaded", "mended"

QUARANTINE_TABLES = {
    table: Table(f"rejected_{table.name}", {**table.columns, "outcome": "string"})
    for table in APP_TABLES
}


def load_app_tables(store: TableStore, read: ReadTable) -> DataFrame:
    """Atomically overwrite the app tables and their ``QUARANTINE_TABLES`` once all constraint checks pass.

    Returns ``table_name``, ``row_id`` and ``outcome`` for every distinct row; see ``validate_rows``.
    """
    validated: dict[Table, DataFrame] = {}
    for table in APP_TABLES:
        validated[table] = materialize(validate_rows(table, read(table), validated))
    with store.change() as change:
        run_concurrently(
            store.spark,
            [
                partial(_write_validated_rows, change, table, df)
                for table, df in validated.items()
            ],
        )
        _enforce_constraints(change)
    reports = (
        df.select(
            F.lit(table.name).alias("table_name"),
            F.col("id").cast("string").alias("row_id"),
            "outcome",
        )
        for table, df in validated.items()
    )
    return reduce(DataFrame.union, reports)


def validate_rows(
    table: Table, df: DataFrame, parents: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return each distinct row unchanged, with its ``outcome`` and an invalid-value flag per repairable column.

    The outcome is the first match among ``bad_enum``, ``bad_json``, ``bad_location``, ``no_parent`` (a required parent
    is missing or rejected), ``duplicate`` (a later valid row has the same unique key), ``mended`` and ``loaded``.
    ``parents`` holds the previously validated tables.
    """
    unique_keys = [key.columns for key in UNIQUE_KEYS if key.table is table]
    df, orphan_checks, repair_flags = (
        df.dropDuplicates(["id"]) if ("id",) in unique_keys else df,
        [],
        _build_geometry_checks(table),
    )
    for fk in (fk for fk in FOREIGN_KEYS if fk.table is table):
        parent_id_col = f"parent_of_{fk.column}"
        accepted_parents = (
            parents[fk.parent]
            .filter(_is_accepted())
            .select(F.col("id").alias(parent_id_col))
        )
        df = df.join(accepted_parents, F.col(fk.column) == F.col(parent_id_col), "left")
        is_orphan = F.isnotnull(fk.column) & F.isnull(parent_id_col)
        repair_flags |= {fk.column: is_orphan} if fk.optional else {}
        orphan_checks += [] if fk.optional else [is_orphan]

    rejection_checks = {
        "bad_enum": [
            ~F.col(rule.column).isin(*rule.allowed)
            for rule in DOMAINS
            if rule.table is table
        ],
        "bad_json": [
            ~is_json(F.col(name)) for name in JSON_COLUMNS if name in table.columns
        ],
        "bad_location": (
            [~is_valid(Position.of("location"))] if "location" in table.columns else []
        ),
        "no_parent": orphan_checks,
    }
    rejection_reason = F.coalesce(
        *(
            F.when(_any_of(checks), outcome)
            for outcome, checks in rejection_checks.items()
        )
    ).alias("outcome")
    df = df.select(
        *table.columns,
        rejection_reason,
        *(flag.alias(_flag_column_name(name)) for name, flag in repair_flags.items()),
    )
    for key in (key for key in unique_keys if key != ("id",)):
        df = _reject_superseded(
            df, key, "created_at" if "created_at" in table.columns else "updated_at"
        )
    accepted_outcome = F.when(
        _any_of([F.col(_flag_column_name(name)) for name in repair_flags]), MENDED
    ).otherwise(LOADED)
    return df.withColumn("outcome", F.coalesce("outcome", accepted_outcome))


def _build_geometry_checks(table: Table) -> dict[str, Column]:
    validators = {
        POINT: lambda point: is_valid(Position.of(point)),
        LINE: is_valid_line,
    }
    column_validators = {
        name: validators[dtype]
        for name, dtype in table.columns.items()
        if dtype in validators and name != "location"
    }
    return {
        name: F.isnotnull(name) & ~validator(F.col(name))
        for name, validator in column_validators.items()
    }


def _reject_superseded(
    df: DataFrame, key: tuple[str, ...], timestamp_col: str
) -> DataFrame:
    """Mark older valid rows for each key as duplicates. Keys containing a null never join, so they never conflict."""
    sort_key = F.struct(timestamp_col, "id")
    latest = (
        df.filter("outcome IS NULL")
        .groupBy(*key)
        .agg(F.max(sort_key).alias("latest"), F.count("*").alias("rivals"))
    )
    with_latest = df.join(latest.filter("rivals > 1"), list(key), "left")
    outcome = F.coalesce("outcome", F.when(sort_key < F.col("latest"), "duplicate"))
    return with_latest.withColumn("outcome", outcome).select(df.columns)


def _write_validated_rows(change: Change, table: Table, judged: DataFrame) -> None:
    repaired_columns = {
        name: F.when(~F.col(_flag_column_name(name)), F.col(name))
        for name in table.columns
        if _flag_column_name(name) in judged.columns
    }
    change.replace(table, judged.filter(_is_accepted()).withColumns(repaired_columns))
    change.replace(QUARANTINE_TABLES[table], judged.filter(~_is_accepted()))


def _enforce_constraints(change: Change) -> None:
    domains, unique_keys = (
        [rule for rule in rules if rule.table in APP_TABLES]
        for rules in (DOMAINS, UNIQUE_KEYS)
    )
    violations = (
        count_domain_violations(change.read, domains).filter("violations > 0"),
        find_unique_key_violations(change.read, unique_keys),
        find_orphan_rows(change.read, FOREIGN_KEYS),
    )
    for violation in filter(
        None, run_concurrently(change.store.spark, [df.first for df in violations])
    ):
        raise ConstraintError(
            f"the loaded tables would break a rule: {violation.asDict()}"
        )


def _is_accepted() -> Column:
    return F.col("outcome").isin(LOADED, MENDED)


def _flag_column_name(name: str) -> str:
    return f"flawed_{name}"


def _any_of(conditions: list[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))
