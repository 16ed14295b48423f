"""Helpers for comparing DataFrames with expected results."""

from __future__ import annotations

import math
from importlib import import_module

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from barlytics.catalog import Job
from barlytics.schemas import TABLE_SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the input tables loaded."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.sql(f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def as_arrow(df: DataFrame) -> pa.Table:
    """Convert to an Arrow table with naive UTC timestamps, regardless of the local time zone."""
    table = df.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _sorted_tuples(table: pa.Table) -> list[tuple]:
    """Return sorted row tuples. Doubles are the last sort keys, as they may have rounding errors."""
    fields = sorted(table.schema, key=lambda field: field.type == pa.float64())
    table = table.sort_by([(field.name, "ascending") for field in fields])
    return list(zip(*[column.to_pylist() for column in table.columns]))


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only ``columns``."""
    return _sorted_tuples(as_arrow(df.select(*columns) if columns else df))


def _same(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    for got, wanted in zip(_sorted_tuples(actual), _sorted_tuples(expected)):
        assert got == wanted or all(
            map(_same, got, wanted)
        ), f"{got} instead of {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_table(as_arrow(df), connect_duckdb(data_dir).sql(sql).to_arrow_table())


def get_reference_sql(job: Job) -> str | None:
    """Return the job's reference SQL from its companion ``_sql`` module, or None if it has none."""
    return getattr(import_module(f"{job.__module__}_sql"), job.__name__.upper(), None)
