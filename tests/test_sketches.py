"""Test that sketch estimates are within their stated error bounds of exact counts and ranks."""

from bisect import bisect_left, bisect_right

import pytest

from barlytics.operators import sketches
from barlytics.plans import audits, live, market, volume
from barlytics.plans.shared_sql import DAILY_BARS, INTRADAY_BARS
from tests.compare import connect_duckdb, collect_tuples


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_rank_within_tolerance(estimate, sorted_values, quantile):
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = 0.005 * len(sorted_values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance
        <= quantile * len(sorted_values)
        <= max_rank + tolerance
    )


def test_volume_quantiles(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        "SELECT symbol, list(volume ORDER BY volume) FROM intraday_bars "
        "WHERE symbol IS NOT NULL AND volume >= 0 GROUP BY symbol ORDER BY symbol"
    )
    actual = collect_tuples(volume.approx_volume_quantiles(spark, data_dir))
    for row, (symbol, volumes) in zip(actual, exact.fetchall(), strict=True):
        assert row[:2] == (symbol, len(volumes))
        for estimate, quantile in zip(row[2:], (0.5, 0.9, 0.99), strict=True):
            assert_rank_within_tolerance(estimate, volumes, quantile)


def test_volume_quantiles_for_symbol_spanning_all_partitions(spark):
    count, base = 500_000, 2**60
    bars = spark.range(count, numPartitions=100).selectExpr(
        "'busy' AS symbol", f"{base} + 3 * id AS volume"
    )
    [(_, actual_count, *estimates)] = collect_tuples(
        sketches.estimate_volume_quantiles(bars)
    )
    assert actual_count == count
    for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
        assert_rank_within_tolerance(
            estimate, range(base, base + 3 * count, 3), quantile
        )


def test_active_symbols(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        "SELECT grain, date_trunc(grain, time)::DATE, count(*), count(DISTINCT symbol) "
        f"FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM {DAILY_BARS} WHERE volume > 0) "
        "GROUP BY ALL ORDER BY ALL"
    )
    assert collect_tuples(market.approx_active_symbols(spark, data_dir)) == [
        (*period, pytest.approx(symbol_count, rel=0.05, abs=2))
        for *period, symbol_count in exact.fetchall()
    ]


def test_heavy_hitter_symbols(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        "SELECT month, symbol, count(*), sum(count(*)) OVER (PARTITION BY month) "
        f"FROM (SELECT *, date_trunc('month', time)::DATE AS month FROM {INTRADAY_BARS}) GROUP BY 1, 2"
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(audits.approx_busy_symbols(spark, data_dir))
    }
    for month, symbol, bar_count, month_total in exact.fetchall():
        if (month, symbol) in actual:
            assert bar_count >= 0.005 * month_total
            expected_count = pytest.approx(bar_count, abs=0.005 * month_total)
            assert actual.pop((month, symbol)) == (expected_count, month_total)
        else:
            assert bar_count < 0.01 * month_total
    assert not actual


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    bars = spark.range(400_000, numPartitions=6).selectExpr(
        "if(id % 100 = 0, 'busy', if(id % 250 = 1, 'less busy', string(id))) AS symbol",
        "timestamp_seconds(1704067200 + id) AS time",
        "1L AS volume",
    )
    assert collect_tuples(
        sketches.find_heavy_hitters(bars), "symbol", "estimated_bars"
    ) == [("busy", pytest.approx(4000, abs=2000))]
    yearly_df = sketches.active_symbols(sketches.daily_symbol_sketches(bars)).filter(
        "grain = 'year'"
    )
    assert collect_tuples(yearly_df, "active_symbols") == [
        (pytest.approx(394_402, rel=0.05),)
    ]


def assert_delays_within_tolerance(result_df, conn):
    exact = conn.sql(
        "SELECT received_at::DATE, list_sort(list(epoch_us(received_at) - epoch_us(time))) "
        "FROM intraday_bars WHERE time IS NOT NULL GROUP BY ALL ORDER BY 1"
    )
    for row, (date, delays) in zip(
        collect_tuples(result_df), exact.fetchall(), strict=True
    ):
        assert row[:4] == (
            date,
            len(delays),
            sum(d > 120e6 for d in delays),
            delays[-1],
        )
        assert_rank_within_tolerance(row[4], delays, 0.5)
        assert_rank_within_tolerance(row[5], delays, 0.99)


def test_feed_delays(spark, data_dir):
    assert_delays_within_tolerance(
        live.approx_feed_delay_stream(spark, data_dir), connect_duckdb(data_dir)
    )


def test_feed_delays_merge_large_same_day_batches_with_different_distributions(
    spark, small_dir, tmp_path
):
    conn = connect_duckdb(small_dir)
    table_dir = tmp_path / "intraday_bars.parquet"
    conn.sql(
        "CREATE OR REPLACE TABLE intraday_bars AS SELECT range AS seq, "
        "TIMESTAMP '2024-06-01' AS received_at, "
        "received_at - to_microseconds(seq * seq - 9) AS time "
        "FROM range(150000)"
    )
    table_dir.mkdir()
    for part in (2, 0, 1):
        rows = conn.sql(f"FROM intraday_bars WHERE seq // 50000 = {part}")
        rows.write_parquet(f"{table_dir}/{part}.parquet")
        result_df = live.approx_feed_delay_stream(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
    assert_delays_within_tolerance(result_df, conn)
