"""Helpers for inspecting results, plans and output files, and comparing results with DuckDB."""

import csv
import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pytest

from zonelake.statements import build_statement

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "BLOB": "binary",
    "VARCHAR[]": "array<string>",
    "BIGINT[]": "array<bigint>",
}


def connect(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def collect_sorted_rows(df):
    """Collect the rows as tuples in a deterministic order."""
    return in_any_order(df.collect())


def in_any_order(rows):
    def sort_key(row):
        floats = [value for value in row if isinstance(value, float)]
        return repr([value for value in row if not isinstance(value, float)]), floats

    return sorted(map(tuple, rows), key=sort_key)


def get_physical_plan(df):
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def read_csv_parts(directory):
    """Return the rows of each part file under a directory, parsed with Python's CSV reader."""
    texts = (
        path.read_bytes().decode() for path in sorted(Path(directory).rglob("part-*"))
    )
    return [list(csv.reader(io.StringIO(text, newline=""))) for text in texts]


def get_file_mtimes(root):
    """Return the path and modification time of every file under a directory."""
    return {
        (path, path.stat().st_mtime_ns)
        for path in Path(root).rglob("*")
        if path.is_file()
    }


def assert_matches_sql(df, data_dir, sql, ordered=False):
    """Assert that the schema and rows match DuckDB's result, within floating-point tolerance."""
    expected = connect(data_dir).execute(sql)
    columns = [(name, str(dtype)) for name, dtype, *_ in expected.description]
    assert df.dtypes == [
        (name, SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype in columns
    ]
    assert_same_rows(df.collect(), expected.fetchall(), ordered)


def assert_same_rows(actual, expected, ordered=False):
    normalize = list if ordered else in_any_order
    actual = normalize(map(tuple, actual))
    expected = normalize(expected)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        if row != expected_row:
            assert row == tuple(map(_approx_if_float, expected_row))


def assert_matches_sql_file(df, data_dir, name, ordered=False):
    assert_matches_sql(df, data_dir, build_statement(name), ordered)


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )
