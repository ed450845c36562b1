"""Global row numbering without shuffling all rows into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklore.sources.scratch import materialize


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_column: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers in the given order, beginning at ``start``.

    Rows are materialized with their partition id because recomputing the range partitioning may produce different
    boundaries. Only one count per shuffle partition is collected to the driver.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    partition_sizes = dict(partitioned.groupBy("_range").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=start,
    )
    partition_offset = F.get(
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"),
        F.col("_range"),
    )
    local_row_number = F.row_number().over(
        Window.partitionBy("_range").orderBy(*order_by)
    )
    return partitioned.withColumn(
        output_column, partition_offset + local_row_number - 1
    ).drop("_range")
