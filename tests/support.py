"""Test helpers for comparing results and injecting job failures."""

from __future__ import annotations

import contextlib
import io
import itertools
import math
import os
import re
from pathlib import Path
from urllib.parse import unquote, urlsplit

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, Row

from ratelock.plans.sql import load_statements
from ratelock.sources.feeds import SCHEMAS


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each feed in `folder`."""
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        conn.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{path / '*.parquet' if path.is_dir() else path}')"
        )
    return conn


def _to_pylist(column: pa.ChunkedArray) -> list:
    if pa.types.is_timestamp(column.type):
        column = column.cast(pa.timestamp("us"))
    return column.to_pylist()


def _close(left: float | None, right: float | None) -> bool:
    if left is None or right is None:
        return left is right
    return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match in any order: floats within a 1e-9 tolerance, other types exactly."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names), (
        actual.column_names,
        expected.column_names,
    )
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    columns = exact_columns + float_columns

    def sorted_rows(table: pa.Table) -> list[tuple]:
        rows = zip(*[_to_pylist(table[name]) for name in columns])
        return sorted(
            rows, key=lambda row: [(value is not None, value) for value in row]
        )

    n_exact = len(exact_columns)
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        rows_match = actual_row[:n_exact] == expected_row[:n_exact] and all(
            map(_close, actual_row[n_exact:], expected_row[n_exact:])
        )
        assert (
            rows_match
        ), f"at {actual_row[:3]}: { {n: (a, e) for n, a, e in zip(columns, actual_row, expected_row) if a != e} }"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"


def assert_matches_sql(actual_df: DataFrame, name: str, folder: str) -> None:
    """Assert that `actual_df` matches the named SQL query over the feeds in `folder`, on that query's columns."""
    with connect_duckdb(folder) as conn:
        expected = conn.sql(load_statements()[name]).to_arrow_table()
    assert_same_rows(actual_df.select(*expected.column_names), expected)


def index_rows_by_key(df: DataFrame, *key_columns: str) -> dict:
    """Collect rows into a dict indexed by `key_columns`, asserting that each key is unique."""
    rows = df.collect()
    rows_by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[name] for name in key_columns)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_columns} repeats"
    return rows_by_key


def get_single_row(df: DataFrame) -> Row:
    (row,) = df.collect()
    return row


def physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextlib.contextmanager
def intercept_writes(inspect):
    """Call `inspect` on each DataFrame before it is written with `parquet` or `insertInto` within the block."""

    def wrap_write(write):
        def wrapper(writer, *args, **kwargs):
            inspect(writer._df)
            return write(writer, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("parquet", "insertInto"):
            patch.setattr(
                DataFrameWriter, name, wrap_write(getattr(DataFrameWriter, name))
            )
        yield


@contextlib.contextmanager
def capture_write_plans():
    """Yield a list that collects the physical plan of each DataFrame written within the block."""
    plans = []
    with intercept_writes(lambda df: plans.append(physical_plan(df))):
        yield plans


def get_shuffle_partitionings(plans: list[str], *columns: str) -> list[str]:
    """Return the partitioning of each shuffle in `plans` whose input includes all of `columns`."""
    exchanges = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)",
        "\n".join(plans),
        re.MULTILINE,
    )
    return [
        partitioning
        for inputs, partitioning in exchanges
        if set(columns) <= set(re.findall(r"(\w+)#", inputs))
    ]


def list_parquet_files(*folders: str) -> set[Path]:
    """Recursively list the Parquet files under the given local directories."""
    roots = [Path(unquote(urlsplit(folder).path)) for folder in folders]
    return {
        path for root in roots for path in root.rglob("*.parquet") if path.is_file()
    }


def get_compression_codecs(df: DataFrame) -> list[str]:
    """Return the compression codec of each local input file of `df`."""
    paths = [unquote(urlsplit(file).path) for file in df.inputFiles()]
    return [pq.read_metadata(path).row_group(0).column(0).compression for path in paths]


def count_parquet_rows(files: set[Path]) -> int:
    return sum(pq.read_metadata(path).num_rows for path in files)


@contextlib.contextmanager
def make_unreadable(files: set[Path]):
    """Temporarily zero-fill files, preserving their size and timestamps, so that reading one fails the test."""
    originals = {path: (path.read_bytes(), path.stat()) for path in files}

    def rewrite_files(zero_fill: bool) -> None:
        for path, (content, file_stat) in originals.items():
            path.write_bytes(bytes(len(content)) if zero_fill else content)
            os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    rewrite_files(zero_fill=True)
    try:
        yield
        assert all(path.exists() for path in files)
    finally:
        rewrite_files(zero_fill=False)


@contextlib.contextmanager
def setting(spark, name: str, value: str):
    """Temporarily override a Spark configuration value."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def inject_failure(
    monkeypatch: pytest.MonkeyPatch, target, name: str, call_number: int = 1
) -> None:
    """Patch a function to raise `InjectedFailure` on its nth subsequent call, simulating a job killed at that point."""
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call_number:
            raise InjectedFailure(name)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)


class InjectedFailure(Exception):
    """Raised by a test to simulate a job failure."""
