"""Helpers for comparing Spark query results against reference SQL run in DuckDB."""

import datetime
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp",
    "VARCHAR[]": "array<string>",
}


def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def query_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run `sql` against the input tables in `data_dir` and return the rows."""
    with database(data_dir) as connection:
        return connection.sql(sql).fetchall()


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, converting timestamps to naive UTC."""
    return sort_rows(tuple(map(_to_naive_utc, row)) for row in df.collect())


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values, nulls first."""
    return sorted(
        rows,
        key=lambda row: [
            (v is not None, 0 if isinstance(v, float) else v) for v in row
        ],
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match, including duplicates, ignoring order and floating-point rounding."""
    assert len(actual) == len(expected)
    for got, wanted in zip(sort_rows(actual), sort_rows(expected), strict=True):
        assert all(map(_approx_equal, got, wanted)), f"{got} != {wanted}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB result of `sql`."""
    with database(data_dir) as connection:
        expected = connection.sql(sql)
        types = [SPARK_TYPES[str(sql_type)] for sql_type in expected.types]
        assert df.dtypes == list(zip(expected.columns, types, strict=True))
        assert_same_rows(collect_sorted(df), expected.fetchall())


def _to_naive_utc(value):
    return (
        value.astimezone(datetime.UTC).replace(tzinfo=None)
        if isinstance(value, datetime.datetime)
        else value
    )


def _approx_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
