"""Test helpers for building small tables and comparing results."""

import io
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerlake.schemas import TABLES
from offerlake.session import BROADCAST_BYTES, HOT_KEY_ROWS
from offerlake.sources.lake import table_path

# Spark config that forces small tables through the code paths meant for very large ones.
LARGE_SCALE_CONF = {
    BROADCAST_BYTES: "0",
    HOT_KEY_ROWS: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def data_dir(name: str) -> str:
    """Return the directory of a sample dataset, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables {name}."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def at(day: int = 1, **offset: float) -> datetime:
    """Return the UTC timestamp for a day in January 2024, plus an optional offset."""
    return datetime(2024, 1, day, tzinfo=UTC) + timedelta(**offset)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every table in the data model. Missing fields are null and omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in TABLES.items():
        schema = pa.schema(
            [(column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()]
        )
        table = pa.Table.from_pylist(list(tables.pop(name, [])), schema)
        pq.write_table(table, table_path(str(folder), name))
    assert not tables, f"Unknown tables: {list(tables)}"
    return str(folder)


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow so Spark can plan it without starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    row_dicts = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema)), spark_schema
    )


def stored(spark: SparkSession, folder: Path, name: str) -> DataFrame:
    """Read a table from a job's output directory."""
    return spark.read.parquet(table_path(str(folder), name))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def great_circle_km(a: Sequence[float], b: Sequence[float]) -> float:
    """Compute the great-circle distance in km between two coordinates from their chord length."""

    def to_unit_vector(latitude: float, longitude: float) -> tuple[float, float, float]:
        cos_lat = math.cos(latitude)
        return (
            cos_lat * math.cos(longitude),
            cos_lat * math.sin(longitude),
            math.sin(latitude),
        )

    chord = math.dist(
        to_unit_vector(*map(math.radians, a)), to_unit_vector(*map(math.radians, b))
    )
    return 2 * 6371 * math.asin(chord / 2)


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``folder``."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(folder, name)}'"
            )
        return pa.table(connection.sql(sql))


def records(table: DataFrame | pa.Table) -> list[dict]:
    """Collect all rows as dictionaries, with timestamps in UTC."""
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def to_sorted_tuples(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples of the given columns (all by default), sorted with nulls first."""
    rows = (tuple(row[name] for name in columns or row) for row in records(table))
    return sorted(rows, key=_sort_key)


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the SQL result."""
    actual = df.toArrow()
    expected = run_sql(sql, folder)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(arrow_type: pa.DataType) -> str:
        if pa.types.is_list(arrow_type):
            return f"list of {normalize_type(arrow_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sort_key(row: Iterable) -> list:
    return [
        (value is not None, _sort_key(value) if isinstance(value, list) else value)
        for value in row
    ]


def _close(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
