"""Helpers for building test DataFrames and comparing results with expected rows."""

import io
import math
import os
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracklore.functions.geo import EARTH_RADIUS_M
from tracklore.schemas import Table
from tracklore.session import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS
from tracklore.sources.store import TableStore
from tracklore.statements import load_statement


def sample_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(sql: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a query in DuckDB, with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def run_named_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL statement in DuckDB and return its result."""
    return run_sql(load_statement(name), data_dir)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def override_hot_key_threshold(spark: SparkSession, max_rows: int):
    """Temporarily override the group size limit so small groups use the hot-key code path."""
    return settings(spark, {MAX_GROUP_ROWS: max_rows})


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def force_large_table_joins(spark: SparkSession):
    """Temporarily disable size-based broadcasts so small tables use large-table join strategies."""
    return settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1, MAX_BROADCAST_ROWS: -1}
    )


def spy_on(cls: type, method: str):
    """Record calls to a method while delegating to the original implementation."""
    return patch.object(cls, method, autospec=True, side_effect=getattr(cls, method))


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the query plan of every DataFrame written to Parquet within the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **options) -> None:
        plans.append(explain_plan(writer._df))
        original_write(writer, *args, **options)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


def count_shuffles_with_column(column: str, *plans: str) -> int:
    """Count the shuffle exchanges in the plans whose input includes the column."""
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", "\n".join(plans)))


def data_files(store: TableStore, table: Table) -> set[Path]:
    """Return the table's Parquet file paths. Rewritten files always get new names."""
    return set(Path(store.root.removeprefix("file:"), table.name).rglob("*.parquet"))


def corrupt_files(files: Iterable[Path]) -> None:
    """Overwrite files with invalid Parquet data so any job that reads them fails."""
    for file in list(files):
        file.write_bytes(b"not Parquet")


def make_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a DataFrame with the table's schema, filling omitted columns with nulls."""
    schema = StructType.fromDDL(table.ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def records(data: DataFrame | pa.Table, *sort_columns: str) -> list[dict]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return (
        table.sort_by([(name, "ascending") for name in sort_columns])
        if sort_columns
        else table
    ).to_pylist()


def instant(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def degrees_north(meters: float) -> float:
    return math.degrees(meters / EARTH_RADIUS_M)


def meters_between(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Compute the great-circle distance in meters from the chord between two unit vectors."""

    def to_unit_vector(lat: float, lon: float) -> tuple[float, float, float]:
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * EARTH_RADIUS_M
        * math.asin(
            min(
                1.0,
                math.dist(to_unit_vector(lat1, lon1), to_unit_vector(lat2, lon2)) / 2,
            )
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding errors."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [_field_signature(field) for field in actual.schema] == [
        _field_signature(field) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        *(sorted(table.to_pylist(), key=_sort_key) for table in (actual, expected))
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"


def _field_signature(field: pa.Field) -> tuple:
    data_type = field.type
    if pa.types.is_list(data_type):
        return field.name, "list", _field_signature(data_type.value_field)[1:]
    if pa.types.is_struct(data_type):
        return field.name, [
            _field_signature(nested_field) for nested_field in data_type
        ]
    if pa.types.is_timestamp(data_type):
        return field.name, "instant" if data_type.tz else "zoneless"
    return field.name, str(data_type)


def _sort_key(row: dict) -> tuple[str, list[float]]:
    non_floats = [value for value in row.values() if not isinstance(value, float)]
    normalized = [
        value.timestamp() if getattr(value, "tzinfo", None) else value
        for value in non_floats
    ]
    return repr(normalized), [
        value for value in row.values() if isinstance(value, float)
    ]


def _is_close(got: object, wanted: object) -> bool:
    if got == wanted:
        return True
    if isinstance(got, float) and isinstance(wanted, float):
        return (
            math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-6)
            or math.isnan(got)
            and math.isnan(wanted)
        )
    if isinstance(got, dict) and isinstance(wanted, dict):
        return all(_is_close(got[name], wanted[name]) for name in got)
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return False
