"""Helpers for comparing a DataFrame with the result of a DuckDB query on the same tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.records import ALL_SCHEMAS
from wardbook.plans import sql


def _connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ALL_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def run_sql(data_dir: str, statement: str) -> list[dict]:
    """Run ``statement`` in DuckDB, with each table in ``data_dir`` as a view, and return its rows."""
    with _connect(data_dir) as connection:
        result = connection.sql(statement)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def expected_rows(data_dir: str, query_name: str) -> list[dict]:
    """Return the expected rows for the named query by running its reference SQL."""
    with _connect(data_dir) as connection:
        statement = sql.normalize_result_types(
            connection, sql.build_statement(query_name)
        )
    return run_sql(data_dir, statement)


def assert_matches(
    df: DataFrame, expected: Sequence[dict], ordered: bool = False
) -> None:
    """Assert that rows are equal, matching columns by name and allowing float rounding error."""
    actual = df.toArrow().to_pylist()
    assert len(actual) == len(expected)
    if expected:
        assert sorted(df.columns) == sorted(expected[0])
    columns = df.columns
    pairs = zip(
        _to_tuples(actual, columns, ordered),
        _to_tuples(expected, columns, ordered),
        strict=True,
    )
    for left, right in pairs:
        assert left == right or all(
            map(_same, left, right)
        ), f"{columns}\n{left}\n{right}"


def _to_tuples(
    rows: Iterable[dict], columns: Sequence[str], ordered: bool
) -> list[tuple]:
    tuples = [tuple(row[column] for column in columns) for row in rows]
    return (
        tuples
        if ordered
        else sorted(tuples, key=lambda row: [(v is None, v) for v in row])
    )


def _same(one: object, other: object) -> bool:
    if isinstance(one, float) and other is not None:
        return math.isclose(one, other, rel_tol=1e-12)
    return one == other
