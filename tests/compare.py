"""Compare Spark results with DuckDB results or with expected rows computed in a test."""

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from ledger_audit.sources.tables import TABLE_SCHEMAS

_DUCKDB_TO_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: Iterable, ordered: bool = False
) -> None:
    """Assert that the rows are equal, with a rounding tolerance for doubles only."""
    actual = rows(actual) if isinstance(actual, DataFrame) else list(actual)
    expected = [tuple(row) for row in expected]
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for got, wanted in zip(actual, expected):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_is_close, got, wanted))
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that schema and rows match DuckDB's, including row order if `sql` ends with ORDER BY."""
    relation = connect(data_dir).sql(sql)
    types = [str(dtype).lower() for dtype in relation.types]
    expected = [
        (name, _DUCKDB_TO_SPARK_TYPES.get(dtype, dtype))
        for name, dtype in zip(relation.columns, types)
    ]
    assert result.dtypes == expected, f"got {result.dtypes}, expected {expected}"
    last_line = sql.splitlines()[-1]
    ordered = last_line.startswith("ORDER BY") and not last_line.endswith(")")
    assert_rows_equal(result, relation.fetchall(), ordered)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]
