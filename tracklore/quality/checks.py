"""Data quality checks that find constraint violations and block invalid tables from being published."""

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklore.operators.sequences import oversized_group_condition
from tracklore.quality.rules import DomainConstraint, ForeignKey, UniqueKey
from tracklore.schemas import Table
from tracklore.session import get_max_group_rows

ReadTable = Callable[[Table], DataFrame]

# Each hash bucket of key values is sized to fit within the maximum group size for one task.
BUCKETS_PER_TASK = 4


class ConstraintError(ValueError):
    """Raised when rows about to be published violate a table constraint."""


def count_domain_violations(
    read: ReadTable, constraints: Sequence[DomainConstraint]
) -> DataFrame:
    """Count the checked rows and violations for each constrained column, scanning each table once."""

    def check_table(table: Table) -> DataFrame:
        results = [
            F.struct(
                F.lit(table.name).alias("table_name"),
                F.lit(constraint.column).alias("column_name"),
                F.lit("enum" if constraint.allowed else "not_null").alias("rule"),
                F.count("*").alias("checked_rows"),
                F.count_if(_violates_domain(constraint)).alias("violations"),
            )
            for constraint in constraints
            if constraint.table is table
        ]
        return (
            read(table)
            .agg(F.array(*results).alias("results"))
            .select(F.inline("results"))
        )

    return reduce(
        DataFrame.unionByName,
        map(check_table, dict.fromkeys(c.table for c in constraints)),
    )


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the key values that occur in multiple rows, as strings. Keys containing a null are ignored."""
    non_null = reduce(DataFrame.where, (F.isnotnull(name) for name in key), df)
    duplicates = _value_counts(non_null.select(*key)).filter("row_count > 1")
    key_value = F.concat_ws("|", *(F.col(name).cast("string") for name in key))
    return duplicates.select(
        F.lit(",".join(key)).alias("key_name"),
        key_value.alias("key_value"),
        "row_count",
    )


def find_unique_key_violations(read: ReadTable, keys: Sequence[UniqueKey]) -> DataFrame:
    """Run ``find_duplicate_keys`` for each unique key and union the results."""
    violations = (
        find_duplicate_keys(read(table), columns).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table, columns in keys
    )
    return reduce(DataFrame.unionByName, violations)


def find_orphan_rows(read: ReadTable, foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    """Return rows whose non-null foreign key has no parent. Duplicate rows are reported once per foreign key."""

    def check_foreign_key(fk: ForeignKey) -> DataFrame:
        children = read(fk.table).filter(F.isnotnull(fk.column))
        children = children.select("id", F.col(fk.column).alias("missing_id"))
        parents = read(fk.parent).selectExpr("id AS missing_id")
        return children.join(parents, "missing_id", "left_anti").select(
            F.lit(fk.table.name).alias("table_name"),
            F.lit(fk.column).alias("column_name"),
            F.col("id").cast("string").alias("row_id"),
            "missing_id",
        )

    return reduce(
        DataFrame.unionByName, map(check_foreign_key, foreign_keys)
    ).distinct()


def require_not_null(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``ConstraintError`` if any of the columns contains a null."""
    null_counts = (
        df.agg(*(F.count_if(F.isnull(name)).alias(name) for name in columns))
        .first()
        .asDict()
    )
    if violations := {name: count for name, count in null_counts.items() if count}:
        raise ConstraintError(f"required columns hold nulls: {violations}")


def require_unique(df: DataFrame, keys: Sequence[Sequence[str]]) -> None:
    """Raise ``ConstraintError`` if any of the keys has duplicate values."""
    if duplicate := reduce(
        DataFrame.unionByName, (find_duplicate_keys(df, key) for key in keys)
    ).first():
        raise ConstraintError(
            f"{duplicate.key_name} is not unique: {duplicate.key_value!r} is repeated"
        )


def _value_counts(df: DataFrame) -> DataFrame:
    """Return each distinct row with its ``row_count``, bounding the number of distinct rows per task.

    Key values are nearly all distinct, so map-side aggregation would not shrink the shuffle and would hold whole files
    in memory. Rows are hashed into fixed-size buckets instead. Only buckets skewed by a hot key are aggregated before
    the shuffle.
    """
    key = df.columns
    row_count = F.count("*").alias("row_count")
    num_buckets = math.ceil(2 * df.count() / get_max_group_rows(df.sparkSession))
    if num_buckets <= 2:
        return df.groupBy(key).agg(row_count)
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_buckets / BUCKETS_PER_TASK),
    )
    bucketed = df.withColumn(
        "_share", F.pmod(F.hash(*key), F.lit(num_partitions * BUCKETS_PER_TASK))
    )
    is_skewed = oversized_group_condition(bucketed, ["_share"])
    non_skewed = bucketed if is_skewed is None else bucketed.filter(~is_skewed)
    counts = non_skewed.repartition(num_partitions, *key).groupBy(key).agg(row_count)
    return (
        counts
        if is_skewed is None
        else counts.union(bucketed.filter(is_skewed).groupBy(key).agg(row_count))
    )


def _violates_domain(constraint: DomainConstraint) -> Column:
    value = F.col(constraint.column)
    if constraint.allowed:
        return ~value.isin(*constraint.allowed)
    return (
        value.isNull() | F.isnan(value)
        if constraint.table.columns[constraint.column] == "double"
        else value.isNull()
    )
