"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ledgerloom.schemas import TABLES


def run_sql(query: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query over the tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as conn:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        result = conn.execute(query)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def collect_dicts(result: DataFrame) -> list[dict]:
    """Collect rows as dicts, with naive UTC timestamps regardless of the system time zone."""
    rows = result.toArrow().to_pylist()
    return [{name: _to_naive_utc(value) for name, value in row.items()} for row in rows]


def tuples_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = collect_dicts(result.select(*columns) if columns else result)
    return sorted((tuple(row.values()) for row in rows), key=_sort_key)


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order. Floats use a small tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if actual:
        assert list(actual[0]) == list(
            expected[0]
        ), f"{list(actual[0])} != {list(expected[0])}"
    ordered = [
        sorted(rows, key=lambda row: _sort_key(row.values()))
        for rows in (actual, expected)
    ]
    for row, expected_row in zip(*ordered, strict=True):
        assert all(
            map(_values_match, row.values(), expected_row.values())
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the Spark result matches the output of the DuckDB query."""
    assert_same_rows(collect_dicts(result), run_sql(query, data_dir))


def _to_naive_utc(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(values) -> list:
    return [(value is not None, value) for value in values]


def _values_match(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(value) is type(wanted) and value == wanted
