"""Test that splitting hot keys reduces skew without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from barlytics.operators.skew import HotKeys, salted_join
from barlytics.operators.slices import SeriesPartitioner
from tests.compare import collect_tuples

pytestmark = pytest.mark.usefixtures("sliced")


@pytest.fixture
def rows(spark):
    """Return skewed data: a third of the rows share a key, and most of those tie on ``coarse``."""
    return spark.range(6000, numPartitions=5).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 500)) AS key",
        "if(id % 7 = 0, id * id * id, 42) AS coarse",
        "id",
        "pmod(hash(id), 1000) AS value",
    )


def test_only_hot_key_is_split(rows):
    hot_keys = HotKeys.find(rows, ["key"])
    assert list(hot_keys.ways.values()) == [11]
    assert ("hot",) in collect_tuples(
        rows.filter(hot_keys.is_hot()).select("key").distinct()
    )


def test_slices_are_balanced_when_sort_key_is_skewed(rows):
    partitioner = SeriesPartitioner.plan(rows, ["key"], ["coarse", "id"])
    sizes_df = partitioner.assign(rows).groupBy(*partitioner.partition).count()
    [(max_size,)] = collect_tuples(sizes_df.agg(F.max("count")))
    assert max_size < 2 * partitioner.hot.slice_rows


@pytest.mark.parametrize("kept", ["true", "value < 12"])
def test_sliced_windows_match_standard_windows(rows, kept):
    """Filtering leaves some slices empty and others shorter than the lookback window."""
    partitioner = SeriesPartitioner.plan(rows, ["key"], ["coarse", "id"])
    rows, value = rows.filter(kept), F.col("value")
    result_df = partitioner.running_sums(rows, running=value)
    result_df = partitioner.earlier_max(result_df, record=value)
    result_df = partitioner.running_and_total(result_df, value, "through", "total")
    lookback_window = partitioner.within.rowsBetween(-4, -1)
    result_df = partitioner.looking_back(
        result_df, 4, recent=F.sum(value).over(lookback_window)
    )

    key_window = Window.partitionBy("key").orderBy("coarse", "id")
    expected = {
        "running": F.sum(value).over(key_window),
        "through": F.sum(value).over(key_window),
        "record": F.max(value).over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "total": F.sum(value).over(Window.partitionBy("key")),
        "recent": F.sum(value).over(key_window.rowsBetween(-4, -1)),
    }
    assert collect_tuples(result_df, "id", *expected) == collect_tuples(
        rows.withColumns(expected), "id", *expected
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_standard_join(rows, how):
    rows = rows.withColumn("key", F.when(F.col("id") % 5 > 0, F.col("key")))
    lookup_df = rows.filter("id < 20").selectExpr("key", "id AS match")
    result_df = salted_join(rows, lookup_df, ["key"], spread_by="id", how=how)
    assert collect_tuples(result_df) == collect_tuples(rows.join(lookup_df, "key", how))
