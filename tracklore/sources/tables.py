"""Readers for exported Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklore.schemas import Table


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with the table's declared schema."""
    return spark.read.schema(table.ddl).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema. The optimizer eliminates joins and unions with it."""
    columns = [
        F.lit(None).cast(dtype).alias(name) for name, dtype in table.columns.items()
    ]
    return spark.range(1).select(columns).filter(F.lit(False))
