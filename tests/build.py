"""Helpers for building small test DataFrames."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barlytics import schemas

NAN = float("nan")
INF = float("inf")


def at(iso_timestamp: str) -> dt.datetime:
    return dt.datetime.fromisoformat(iso_timestamp)


def on(iso_date: str) -> dt.date:
    return dt.date.fromisoformat(iso_date)


def day(day_of_year: float) -> dt.datetime:
    """Return the timestamp for the given day of 2024, where 1 January is day 1."""
    return at("2023-12-31") + dt.timedelta(days=day_of_year)


def _build_arrow_table(ddl: str, rows: list) -> pa.Table:
    schema = StructType.fromDDL(ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark: SparkSession, ddl: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Timestamps are UTC and missing fields are null."""
    return spark.createDataFrame(_build_arrow_table(ddl, rows))


def _with_seq_numbers(bars: list[dict]) -> list[dict]:
    return [{"seq": seq, **row} for seq, row in enumerate(bars, 1)]


def write_tables(data_dir: Path, rows_by_table: dict[str, list]) -> None:
    """Write all input tables to ``data_dir`` as Parquet. Unspecified tables are written empty."""
    for name, ddl in schemas.TABLE_SCHEMAS.items():
        rows = rows_by_table.get(name, [])
        table = _build_arrow_table(
            ddl, _with_seq_numbers(rows) if ddl == schemas.FEED_SCHEMA else rows
        )
        pq.write_table(table, data_dir / f"{name}.parquet")


def bar(time: dt.datetime | None, close: float | None = 10.0, **overrides) -> dict:
    """Build a bar for symbol A with all prices equal to ``close``, then apply ``overrides``."""
    return {
        "symbol": "A",
        "time": time,
        **dict.fromkeys(schemas.PRICE_COLUMNS, close),
        "volume": 100,
        "id": time and f"{time:%Y%m%d}",
        "received_at": time or day(1),
        **overrides,
    }


def feed(spark: SparkSession, bars: list[dict]) -> DataFrame:
    """Create a feed DataFrame, assigning ``seq`` in list order unless a bar sets its own."""
    return create_df(spark, schemas.FEED_SCHEMA, _with_seq_numbers(bars))


def payload(row: dict) -> bytes:
    return json.dumps(
        {name: row[name] for name in schemas.BAR_FIELDS}, default=str
    ).encode()


def message_rows(entries: list, first_offset: int = 0) -> list[tuple]:
    """Build message rows for one partition from bars or raw payloads. Raw payloads use key A."""
    return [
        (
            (0, offset, day(1), entry["symbol"].encode(), payload(entry))
            if isinstance(entry, dict)
            else (0, offset, day(1), b"A", entry)
        )
        for offset, entry in enumerate(entries, first_offset)
    ]


def create_message_df(
    spark: SparkSession, entries: list, first_offset: int = 0
) -> DataFrame:
    return create_df(spark, schemas.MESSAGE_SCHEMA, message_rows(entries, first_offset))
