"""Helpers for comparing Spark results with DuckDB results, ignoring row order."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from gradelake.plans import registry
from gradelake.schemas import TABLE_SCHEMAS


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with one view per table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def find_reference_sql_name(query_name: str) -> str | None:
    """Return the name of a query's full or partial (fixed columns only) reference SQL, if any."""
    return next(
        (n for n in (query_name, f"{query_name}.partial") if n in registry.sql_files()),
        None,
    )


def assert_matches_sql(
    actual: DataFrame,
    query_name: str,
    data_dir: str | Path,
    other_columns: bool = False,
) -> None:
    """Assert a match with the reference SQL. ``other_columns`` allows extra or reordered columns."""
    sql_name = find_reference_sql_name(query_name)
    expected = (
        connect_duckdb(data_dir).sql(registry.load_sql(sql_name)).to_arrow_table()
    )
    actual_table = actual.toArrow()
    if other_columns or sql_name != query_name:
        actual_table = actual_table.select(expected.column_names)
    assert_same_table(actual_table, expected)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert [_field_signature(field) for field in actual.schema] == [
        _field_signature(f) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _field_signature(field: pa.Field) -> tuple[str, str]:
    return field.name, str(field.type).split("[")[0].split("<")[0]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(value):
        if isinstance(value, datetime):
            return value.astimezone(UTC).isoformat()
        return f"{value:.9g}" if isinstance(value, float) else repr(value)

    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
