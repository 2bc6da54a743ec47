"""Helpers for comparing Spark results with DuckDB results or literal expected rows."""

import math
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from probelake.sources.datasets import TABLE_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, converting timestamps to naive UTC datetimes."""

    def normalize(value):
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    columns = [map(normalize, column.to_pylist()) for column in df.toArrow().columns]
    return list(zip(*columns))


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison."""
    return Counter(collect_rows(rows) if isinstance(rows, DataFrame) else rows)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""

    def mask_floats(row: tuple) -> tuple:
        return tuple(float if isinstance(value, float) else value for value in row)

    def sort_key(row: tuple) -> tuple:
        return repr(mask_floats(row)), [
            value for value in row if isinstance(value, float)
        ]

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    actual_counts = Counter(map(mask_floats, actual))
    expected_counts = Counter(map(mask_floats, expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, f"surplus {extra[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row):
            if isinstance(a, float):
                assert math.isclose(
                    a, b, rel_tol=1e-9, abs_tol=1e-12
                ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same schema and rows as a DuckDB query on the dataset."""
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert df.dtypes == list(zip(relation.columns, types))
        assert_same_rows(collect_rows(df), relation.fetchall())


def list_data_files(directory: Path | str) -> set[Path]:
    """List data files recursively. Spark file names are unique, so a rewrite changes the set."""
    return set(Path(directory).rglob("part-*"))
