"""Helpers for building small test tables and comparing results regardless of row order."""

import uuid
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from letmill.schemas import TABLE_SCHEMAS

BASE_TIMESTAMP = datetime(2024, 3, 10, 1, 30)


def make_timestamp(**offset):
    """Add `offset` to a base timestamp just before daylight saving time starts in the test session's time zone."""
    return BASE_TIMESTAMP + timedelta(**offset)


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    )


def write_tables(folder, **tables):
    """Write lists of dicts as Parquet input tables, filling missing columns with null."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), f"{folder}/{name}.parquet")
    return str(folder)


def write_arrival_files(arrivals_dir, **tables):
    """Write one new Parquet file to each table's arrivals directory."""
    for name, rows in tables.items():
        Path(arrivals_dir, name).mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            f"{arrivals_dir}/{name}/{uuid.uuid4().hex}.parquet",
        )


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def rows_of(df):
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df, *columns):
    return sorted(
        (tuple(row.values()) for row in rows_of(df.select(*columns))), key=repr
    )


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(file / "*.parquet" if file.is_dir() else file)
            ).create_view(file.stem)
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def _to_hashable(value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    return tuple(value) if isinstance(value, list) else value


def assert_same_rows(actual, expected):
    """Assert that both inputs have the same rows in any order, counting duplicates. DataFrames are collected first."""
    actual_counts, expected_counts = (
        Counter(
            tuple(sorted((name, _to_hashable(value)) for name, value in row.items()))
            for row in (rows_of(rows) if hasattr(rows, "toArrow") else rows)
        )
        for rows in (actual, expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    if extra and missing:
        closest_match = max(missing, key=lambda row: len(set(row) & set(extra[0])))
        message = (
            f"{dict(extra[0])} should have {dict(set(closest_match) - set(extra[0]))}"
        )
    else:
        message = [dict(row) for row in (extra + missing)[:3]]
    assert (len(extra), len(missing)) == (0, 0), message
