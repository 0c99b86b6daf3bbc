"""Helpers for order-independent result comparison with floating-point tolerance."""

import math
import re
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from stintwise.sources.schemas import TABLE_SCHEMAS
from stintwise.sources.tables import table_path
from stintwise.sql_definitions import sql_definition


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, table))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def run_sql_definition(data_dir: str, query_name: str) -> pd.DataFrame:
    """Run the named SQL definition and return a pandas DataFrame for use in brute-force checks."""
    columns, rows = run_sql(data_dir, sql_definition(query_name))
    return pd.DataFrame(rows, columns=columns)


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    actual, expected = (
        sorted(map(_normalize_row, rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            _is_close(*pair, tolerance) for pair in zip(row, expected_row)
        ), (row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def assert_season_rows(result: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that a single-season result matches `expected` after dropping `series_id` and `year`."""
    assert_same_rows(result.drop("series_id", "year").collect(), expected)


def assert_matches_sql_definition(
    result: DataFrame, data_dir: str, query_name: str
) -> None:
    columns, rows = run_sql(data_dir, sql_definition(query_name))
    assert rows, "the data must give the comparison something to compare"
    assert result.columns == columns
    assert_same_rows(result.collect(), rows)


def get_shuffle_columns(df: DataFrame) -> list[str]:
    """Return the input columns of each shuffle exchange in the physical plan of `df`."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return re.findall(r"\) Exchange\nInput.*", plan)


def _normalize_row(row: Sequence) -> tuple:
    return tuple(
        round(value.timestamp() * 1e6) if isinstance(value, datetime) else value
        for value in row
    )


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr([None if isinstance(value, float) else value for value in row])
    return non_float_key, [round(value, 7) for value in row if isinstance(value, float)]


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
