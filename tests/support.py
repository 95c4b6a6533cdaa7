"""Shared test helpers."""

import itertools
import math
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lurescan.sources.tables import SCHEMAS


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_name in SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table_name)
    return connection


def write_table(path: Path, table_name: str, rows: Iterable[Sequence]) -> str:
    """Write rows to a single Parquet file using the named input table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )
    return str(path)


def collect_sorted_rows(df: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted so that floating-point rounding errors don't affect the order."""
    table = df.toArrow() if isinstance(df, DataFrame) else df
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_matches_sql(
    df: DataFrame | pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that ``df`` has the same columns and rows as the SQL query result, ignoring row order."""
    actual = df.toArrow() if isinstance(df, DataFrame) else df
    expected = connection.sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


class Stopped(Exception):
    """Raised to simulate a crash."""


def fail_on_call(target: object, name: str, call_number: int) -> AbstractContextManager:
    """Patch a function or method so that the given call (1-based) raises ``Stopped`` instead of running."""
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call_number:
            raise Stopped
        return original(*args, **kwargs)

    return mock.patch.object(target, name, wrapper)


def mock_task_slots(num_slots: int) -> AbstractContextManager:
    """Patch ``SparkContext.defaultParallelism`` to report the given number of task slots."""
    return mock.patch.object(SparkContext, "defaultParallelism", num_slots)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: tuple) -> tuple:
    exact = [
        (type(value).__name__, value)
        for value in row
        if not isinstance(value, float | list | dict | None)
    ]
    return exact, repr(row)


def _values_match(found, expected) -> bool:
    if isinstance(found, tuple | list):
        return len(found) == len(expected) and all(map(_values_match, found, expected))
    if isinstance(found, float) and expected is not None:
        return math.isclose(found, expected, rel_tol=1e-7, abs_tol=1e-10)
    return found == expected
