"""Join-based inserts, updates and upserts. Each returns only the affected rows, ready for the table store."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklore.functions.text import name_based_uuid
from tracklore.schemas import Table

# Default audit timestamp that queries set on changed rows. It is fixed so that runs are comparable.
BATCH_TIME = datetime(2025, 2, 1, tzinfo=UTC)

_AUDIT_COLUMNS = ("created_at", "updated_at", "ingested_at")


def column_defaults(table: Table, batch_time: datetime) -> dict[str, Column]:
    """Return each column's insert default: the batch time for audit columns, else its declared default or null."""
    return {
        name: F.lit(
            batch_time if name in _AUDIT_COLUMNS else table.defaults.get(name)
        ).cast(data_type)
        for name, data_type in table.columns.items()
    }


def fill_defaults(df: DataFrame, table: Table, batch_time: datetime) -> DataFrame:
    """Add any missing table columns with their default values."""
    defaults = column_defaults(table, batch_time)
    return df.withColumns(
        {name: value for name, value in defaults.items() if name not in df.columns}
    )


def apply_updates(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    assignments: Mapping[str, Column],
    batch_time: datetime,
) -> DataFrame:
    """Update the target rows that match a change, setting ``updated_at`` even if no value differs.

    ``changes`` must have one row per key, and its non-key column names must not collide with those of ``target``.
    """
    return target.join(changes, list(keys)).withColumns(
        {**assignments, "updated_at": F.lit(batch_time)}
    )


def apply_upserts(
    target: DataFrame,
    changes: DataFrame,
    table: Table,
    keys: Sequence[str],
    assignments: Mapping[str, Column],
    batch_time: datetime,
) -> DataFrame:
    """Like ``apply_updates``, but first initialize unmatched keys with default values and an id derived from the key."""
    insert_values = column_defaults(table, batch_time) | {
        "id": name_based_uuid(table.name, *keys)
    }
    initial_values = {
        name: F.when(F.col("is_new"), value).otherwise(F.col(name))
        for name, value in insert_values.items()
    }
    return (
        changes.join(target, list(keys), "left")
        .withColumn("is_new", F.isnull("id"))
        .withColumns(
            {name: value for name, value in initial_values.items() if name not in keys}
        )
        .withColumns({**assignments, "updated_at": F.lit(batch_time)})
    )
