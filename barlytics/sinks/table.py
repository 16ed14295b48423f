"""Storage-independent specification and interfaces for keyed tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barlytics.operators.cleaning import get_latest_records

# The yyyyMM prefix of a bar id. Ids in any other format share one partition.
MONTH_OF_ID = "if(id RLIKE '^(19|20)[0-9]{2}(0[1-9]|1[0-2])', left(id, 6), 'other')"


def month_of(time_col: str) -> str:
    return f"date_format({time_col}, 'yyyy-MM')"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, DDL schema and primary key.

    With ``newest_by``, each key keeps the row with the greatest values in those columns, regardless
    of write order. Without it, the last write wins and a write must not contain duplicate keys.

    ``period`` is a SQL expression for a short string used as the partition value, so that a write
    touches only the affected partitions. It must be the same for all versions of a key.
    """

    name: str
    columns: str
    key: tuple[str, ...]
    newest_by: tuple[str, ...] = ()
    period: str = "'all'"

    @classmethod
    def of(cls, name: str, df: DataFrame, key_cols: Sequence[str]) -> TableSpec:
        """Build a spec from the schema of ``df``."""
        columns = ", ".join(f"{column} {data_type}" for column, data_type in df.dtypes)
        return cls(name, columns, tuple(key_cols))

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast to the table schema, and deduplicate by key if ``newest_by`` is set."""
        df = df.select(*self.schema.names).to(self.schema)
        return (
            get_latest_records(df, self.key, self.newest_by) if self.newest_by else df
        )


class Table(Protocol):
    """A table with one row per key. Writes are atomic and idempotent."""

    spec: TableSpec

    def is_new(self) -> bool:
        """Return whether the table has not been populated yet."""

    def read(self) -> DataFrame:
        """Return the current rows."""

    def upsert(self, df: DataFrame) -> None:
        """Insert the rows, replacing existing rows with the same key."""

    def replace(self, df: DataFrame) -> None:
        """Replace all rows with ``df``."""


class Store(Protocol):
    """A storage backend for tables."""

    spark: SparkSession

    def table(self, spec: TableSpec) -> Table:
        """Open a table, creating it if it is missing. An existing table is left intact."""
