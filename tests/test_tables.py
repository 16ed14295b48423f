"""Tests that keyed tables behave consistently across Parquet and database backends."""

import pyarrow.parquet as pq
import pytest
from barlytics.sinks.monthly import MonthlyArchive
from barlytics.sinks.parquet import ParquetTable
from barlytics.sinks.table import TableSpec
from tests.build import at, bar, day, feed, create_df, on
from tests.compare import collect_tuples

TOTALS_SPEC = TableSpec("totals", "symbol string, total bigint", ("symbol",))
QUOTES_SPEC = TableSpec(
    "quotes",
    "symbol string, note string, day int, turn int",
    ("symbol",),
    ("day", "turn"),
)


def totals(spark, *rows):
    return create_df(spark, TOTALS_SPEC.columns, list(rows))


def test_compaction_deletes_only_files_from_same_writer(spark, tmp_path):
    ParquetTable(spark, str(tmp_path), TOTALS_SPEC).upsert(totals(spark, ("first", 0)))
    [previous_run_dir] = tmp_path.glob("0*")
    table = ParquetTable(spark, str(tmp_path), TOTALS_SPEC, compact_after=2)
    # Including the previous run, there are eight upserts, so the last one triggers compaction.
    for total in range(7):
        table.upsert(totals(spark, ("A", total)))
    assert collect_tuples(table.read()) == [("A", 6), ("first", 0)]
    assert all("-merged/" in path for path in table.read().inputFiles())
    assert len(list(tmp_path.glob("*-merged"))) == 2
    assert (
        previous_run_dir.exists()
        and f"file:{previous_run_dir}/period=all" in table.superseded()
    )


def test_empty_upsert_is_noop_and_empty_replace_truncates(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), TOTALS_SPEC)
    table.upsert(totals(spark, ("A", 1)))
    table.upsert(totals(spark))
    assert len(list(tmp_path.iterdir())) == 1
    table.replace(totals(spark))
    assert collect_tuples(table.read()) == []


def test_ignores_uncommitted_directory(spark, tmp_path):
    totals(spark, ("half", 1)).write.parquet(
        f"{tmp_path}/000000000000-interrupted-full"
    )
    table = ParquetTable(spark, str(tmp_path), TOTALS_SPEC)
    assert table.is_new()
    table.upsert(totals(spark, ("A", 1)))
    assert collect_tuples(table.read()) == [("A", 1)]


def test_rerun_overwrites_only_affected_month_partitions(spark, tmp_path):
    archive = MonthlyArchive(spark, str(tmp_path))
    archive.replace_months(feed(spark, [bar(day(1)), bar(day(32)), bar(day(33))]))
    archive.replace_months(feed(spark, [bar(day(40.5)), bar(day(70))]))
    assert collect_tuples(archive.read(), "time") == [
        (day(1),),
        (day(40.5),),
        (day(70),),
    ]
    assert collect_tuples(
        archive.between(on("2024-01-02"), on("2024-02-09")), "time"
    ) == [(day(40.5),)]
    assert spark.read.parquet(archive.months()[on("2024-02-01")]).count() == 1
    assert [path.rpartition("/")[2] for path in archive.superseded()] == [
        "month_start=2024-02-01"
    ]
