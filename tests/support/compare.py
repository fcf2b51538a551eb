"""Helpers for comparing results as multisets of rows."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from changeloom.jobs.sql import load_statement
from changeloom.sinks.tables import Table


def collect_rows(df):
    """Collect a DataFrame's rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_by_key(df, column):
    """Map each record key to its value in ``column``, asserting that the keys are unique."""
    rows = collect_rows(df)
    assert len({row["record_key"] for row in rows}) == len(rows)
    return {row["record_key"]: row[column] for row in rows}


def output(spark, destination, name):
    """Read a job's output table by name."""
    return Table(spark, f"{destination}/{name}").read()


def reference_rows(name, data_dir):
    """Run the named SQL statement in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.register(path.stem, pq.read_table(path))
        return connection.sql(load_statement(name)).to_arrow_table().to_pylist()


def assert_same_rows(actual, expected):
    """Assert that rows match on the expected columns, ignoring order but counting duplicates."""
    assert expected, "an empty result proves nothing"
    projected = [{name: row[name] for name in expected[0]} for row in actual]
    actual_counts = Counter(map(_to_hashable, projected))
    expected_counts = Counter(map(_to_hashable, expected))
    assert actual_counts - expected_counts == expected_counts - actual_counts


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _to_hashable(value):
    if isinstance(value, dict):
        return frozenset((name, _to_hashable(item)) for name, item in value.items())
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    return "NaN" if isinstance(value, float) and math.isnan(value) else value
