"""Helpers for building small tables and comparing results."""

import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pytest
from py4j.java_gateway import JavaMember
from pyspark.sql import Column, DataFrame, SparkSession

from touchline.catalog import sql
from touchline.operators.frames import create_small_df
from touchline.operators.skew import MAX_GROUP_ROWS_SETTING
from touchline.schemas import TABLE_SCHEMAS

# Spark config that treats any group of more than three rows as skewed and splits it into slices.
FORCE_SKEW_CONF = {
    MAX_GROUP_ROWS_SETTING: "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table present in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
    return connection


def expected_rows(data_dir: str, query_name: str) -> list[dict]:
    result = connect_duckdb(data_dir).execute(sql(query_name))
    columns = [column[0] for column in result.description]
    return [dict(zip(columns, row)) for row in result.fetchall()]


def expected_frame(data_dir: str, query_name: str) -> pd.DataFrame:
    return pd.DataFrame(expected_rows(data_dir, query_name))


def records(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema. Omitted columns are null."""
    return create_small_df(
        spark,
        ([row.get(c) for c in TABLE_SCHEMAS[name]] for row in rows),
        TABLE_SCHEMAS[name],
    )


def evaluate_expression(
    spark: SparkSession, expression: Column, inputs: Iterable, dtype="string"
) -> list:
    """Evaluate an expression over column ``x`` for each input, preserving input order."""
    df = create_small_df(spark, enumerate(inputs), {"place": "int", "x": dtype})
    return [result for _, result in sorted(df.select("place", expression).collect())]


def read_report(directory: Path | str, name: str):
    return json.loads(Path(directory, f"{name}.json").read_text())


def list_data_files(directory: Path | str, extension: str = "parquet") -> set[Path]:
    """Return the relative paths of the part files Spark would read under a directory."""
    paths = (
        path.relative_to(directory)
        for path in Path(directory).rglob(f"part-*.{extension}")
    )
    return {
        path for path in paths if not any(part.startswith("_") for part in path.parts)
    }


def read_all_files(directory: Path | str) -> dict[str, str]:
    """Return the exact contents of every file under a directory, including hidden files."""
    return {
        str(path.relative_to(directory)): path.read_bytes().decode(
            errors="surrogateescape"
        )
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def count_jvm_calls(action: Callable[[], object]) -> int:
    """Count the Py4J calls from Python to the JVM made while running ``action``."""
    original = JavaMember.__call__
    with patch.object(
        JavaMember, "__call__", autospec=True, side_effect=original
    ) as mock_call:
        action()
    return mock_call.call_count


def _sort_key(row: Iterable) -> list:
    return [
        (cell is not None, round(cell, 6) if isinstance(cell, float) else cell)
        for cell in row
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that rows match, ignoring row and column order, with a float tolerance of 1e-9."""
    actual, expected = (
        records(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    if not actual:
        return
    assert sorted(actual[0]) == sorted(expected[0])
    columns = sorted(
        actual[0], key=lambda name: any(isinstance(r[name], float) for r in actual)
    )

    def sort_rows(rows: list[dict]) -> list[dict]:
        return sorted(rows, key=lambda row: _sort_key(row[name] for name in columns))

    for got, want in zip(sort_rows(actual), sort_rows(expected)):
        mismatches = {
            c: (got[c], want[c]) for c in got if not _values_equal(got[c], want[c])
        }
        assert not mismatches, f"(actual, expected) in row {got}"


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, object]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def run_ahead(
    request: pytest.FixtureRequest, run: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``run(**params)`` to a thread pool for each selected test using the requesting fixture.

    Small jobs are dominated by single-threaded query planning, so running them concurrently is much faster.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    try:
        yield {test.name: pool.submit(run, **test.callspec.params) for test in tests}
    finally:
        pool.shutdown(cancel_futures=True)
