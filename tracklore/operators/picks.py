"""Per-group row selection and aggregation, with a map-side reduction before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_no``.

    Spark also applies the rank filter on the map side, so each task shuffles only a few rows of a hot key.
    """
    ranked_df = df.withColumn(
        "rank_no", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(F.col("rank_no") <= n)


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order``. ``dropDuplicates`` would keep an arbitrary one."""
    return top_n_per_group(df, keys, order, 1).drop("rank_no")


def first_non_null(value_col: str, order_col: str) -> Column:
    """Aggregate to the non-null value with the lowest ``order_col``, or null if there is none."""
    return F.min_by(value_col, F.when(F.col(value_col).isNotNull(), F.col(order_col)))


def most_frequent(value: Column, frequency: Column) -> Column:
    """Aggregate value counts to the most frequent non-null value, breaking ties by lowest value."""
    return F.min_by(value, F.when(value.isNotNull(), F.struct(-frequency, value)))


def mode_per_group(
    df: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Return each group's most frequent non-null value (null if there is none), breaking ties by lowest value."""
    value_counts = df.groupBy(*keys, value.alias(output_col)).count()
    return value_counts.groupBy(*keys).agg(
        most_frequent(F.col(output_col), F.col("count")).alias(output_col)
    )


def with_group_total(
    df: DataFrame, keys: Sequence[str], value: Column | str, output_col: str
) -> DataFrame:
    """Add each group's sum. Uses an aggregate and a join, since a window cannot split a hot key across tasks."""
    totals = df.groupBy(*keys).agg(F.sum(value).alias(output_col))
    return df.join(totals, list(keys)).select(*df.columns, output_col)


def with_group_share(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's fraction of its group's sum, or null if that sum is 0."""
    share = F.try_divide(
        F.col(value_col).cast("double"), F.col(output_col).cast("double")
    )
    return with_group_total(df, keys, value_col, output_col).withColumn(
        output_col, share
    )
