"""Cascading deletes along foreign keys."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklore.quality.rules import APP_TABLES, FOREIGN_KEYS, ForeignKey
from tracklore.schemas import Table
from tracklore.sources.scratch import materialize, run_concurrently
from tracklore.sources.store import Change


def cascade_delete(change: Change, root: Table, ids: DataFrame) -> DataFrame:
    """Delete the rows of ``root`` with the given ``id`` values and cascade along the declared foreign keys.

    Returns one row per affected row: ``table_name``, ``row_id``, ``action`` (deleted or unlinked) and
    ``cleared_links``, the number of foreign keys set to null. Unknown ids and existing orphans are ignored.

    A foreign key may reference another user's row, so child tables are scanned in full. Only the partitions that
    contain an affected row are overwritten.
    """
    deleted_ids = {
        root: materialize(
            change.read(root).join(ids, "id", "left_semi").select("id").distinct()
        )
    }
    upserts, reports = [], []
    for table in APP_TABLES[APP_TABLES.index(root) :]:
        foreign_keys = [
            fk for fk in FOREIGN_KEYS if fk.table is table and fk.parent in deleted_ids
        ]
        if table is root:
            foreign_keys = [ForeignKey(root, "id", root)]
        if not foreign_keys:
            continue
        flagged = _apply_on_delete_rules(change.read(table), foreign_keys, deleted_ids)
        columns = dict.fromkeys(
            ["id", *table.key, *table.split.columns, "is_deleted", "cleared_links"]
        )
        affected = materialize(
            flagged.filter("is_deleted OR cleared_links > 0")
            .select(*columns)
            .distinct()
        )
        upserts.append(
            partial(
                change.upsert,
                table,
                flagged.filter("NOT is_deleted AND cleared_links > 0"),
                affected,
            )
        )
        if not all(fk.optional for fk in foreign_keys):
            deleted_ids[table] = affected.filter("is_deleted").select("id")
        reports.append(_build_delete_report(table, affected))
    run_concurrently(ids.sparkSession, upserts)
    return reduce(DataFrame.unionByName, reports)


def _apply_on_delete_rules(
    df: DataFrame,
    foreign_keys: Sequence[ForeignKey],
    deleted_ids: Mapping[Table, DataFrame],
) -> DataFrame:
    """Add ``is_deleted`` and ``cleared_links``, and null out optional foreign keys that reference deleted rows."""
    parent_deleted = {}
    for fk in foreign_keys:
        parent_id_col = f"_gone_{fk.column}"
        df = df.join(
            deleted_ids[fk.parent].toDF(parent_id_col),
            F.col(fk.column) == F.col(parent_id_col),
            "left",
        )
        parent_deleted[fk] = F.isnotnull(parent_id_col)
    set_null_conditions = {
        fk.column: condition for fk, condition in parent_deleted.items() if fk.optional
    }
    cascade_conditions = [
        condition for fk, condition in parent_deleted.items() if not fk.optional
    ]
    return df.withColumns(
        {
            "is_deleted": reduce(or_, cascade_conditions, F.lit(False)),
            "cleared_links": sum(
                (condition.cast("int") for condition in set_null_conditions.values()),
                F.lit(0),
            ),
            **{
                column: F.when(~condition, F.col(column))
                for column, condition in set_null_conditions.items()
            },
        }
    )


def _build_delete_report(table: Table, affected: DataFrame) -> DataFrame:
    return affected.select(
        F.lit(table.name).alias("table_name"),
        F.col("id").cast("string").alias("row_id"),
        F.when(F.col("is_deleted"), "deleted").otherwise("unlinked").alias("action"),
        "cleared_links",
    )
