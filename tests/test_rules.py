"""Test the price and volume rules against hand-calculated results."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barlytics.functions.bars import spike_flag, trend_label
from barlytics.functions.windows import trading_week
from barlytics.operators import prices, spikes, volume
from barlytics.sinks.parquet import ParquetStore
from barlytics.streaming.joins import WindowStatsJoin
from barlytics.workspace import create_scratch_dir
from tests.build import INF, NAN, at, bar, day, feed, create_df
from tests.compare import collect_tuples

# time, open, high, low, close, volume, then the expected average and trend
BARS = [
    ("2024-01-02", 10, 12, 9, 11, 100, 10.5, "Up"),
    ("2024-01-03", 11, 12, 10, 10.5, 100, 10.875, "Down"),
    ("2024-01-04", 10.5, 11, 10, 10.5, 100, 10.5, "Down"),
    ("2024-01-05", 10.5, 13, 10.5, 12, 100, 11.5, "Up"),
    ("2024-01-08", 12, 13, 11, 12.5, 100, 12.125, "Up"),
    ("2024-01-09", 12.5, 13, 12, 12, 100, 12.375, "Down"),
    ("2024-01-10", 12, 12.5, 11, 11.5, 100, 11.75, "Down"),
    ("2024-01-11", 11.5, 12, 11, 12, 100, 11.625, "Up"),
    ("2024-01-12", 12, 14, 12, 13, 100, 12.75, "Up"),
    ("2024-01-15", 13, 16, 13, 15, 5000, 14.25, "Up"),
    ("2024-02-01", 15, 15, 14, 14, 300, 14.5, "Down"),
    ("2025-01-02", 20, 22, 19, 21, 700, 20.5, "Up"),
]


@pytest.fixture
def bars(spark):
    return feed(
        spark,
        [
            bar(at(time), close, open=open_price, high=high, low=low, volume=vol)
            for time, open_price, high, low, close, vol, *_ in BARS
        ],
    )


def test_average_and_trend_of_each_bar(bars):
    averages = collect_tuples(prices.average_prices(bars), "time", "avg_by_day")
    assert averages == [(at(row[0]), row[6]) for row in BARS]
    assert collect_tuples(prices.trends(bars), "time", "trend") == [
        (at(row[0]), row[7]) for row in BARS
    ]


def test_prices_are_added_as_32_bit_floats(spark):
    mixed_magnitude_df = feed(spark, [bar(day(1), 1.0, open=2.0**24)])
    assert collect_tuples(prices.average_prices(mixed_magnitude_df), "avg_by_day") == [
        (2.0**22,)
    ]


def test_monthly_volume_merges_years_and_yearly_monthly_volume_does_not(bars):
    assert collect_tuples(volume.monthly_volume(bars, keys=[])) == [(1, 6600), (2, 300)]
    assert collect_tuples(volume.yearly_monthly_volume(bars, keys=[])) == [
        (2024, 1, 5900),
        (2024, 2, 300),
        (2025, 1, 700),
    ]


def test_window_rule_flags_full_week_but_misses_volume_spike(bars):
    windows_df = volume.flagged_windows(bars, keys=[]).drop("bars")
    assert collect_tuples(windows_df) == [
        (at("2023-12-29"), at("2024-01-03"), 100, 100.0, False),
        (at("2024-01-03"), at("2024-01-08"), 300, 100.0, False),
        (at("2024-01-08"), at("2024-01-13"), 500, 100.0, True),
        (at("2024-01-13"), at("2024-01-18"), 5000, 5000.0, False),
        (at("2024-01-28"), at("2024-02-02"), 300, 300.0, False),
        (at("2025-01-02"), at("2025-01-07"), 700, 700.0, False),
    ]


def test_window_mean_preserves_precision_for_large_volumes(spark):
    bars = feed(spark, [bar(day(1), volume=vol) for vol in (2**60, 3, -(2**60), None)])
    assert collect_tuples(
        volume.window_volume(bars), "bars", "total_volume", "avg_volume"
    ) == [(4, 3, 1.0)]


def test_trailing_rule_flags_volume_spike(bars):
    assert collect_tuples(spikes.trailing_spikes(bars).filter("is_spike"), "id") == [
        ("20240115",)
    ]
    assert collect_tuples(spikes.compare_spike_rules(bars)) == [("A", 6, 0, 1, 1, 4)]


def test_trading_week_starts_on_monday_and_spans_year_boundary(spark):
    times = ["2024-12-29 23:59:59", "2024-12-30", "2025-01-05 23:59:59"]
    weekly_df = volume.window_volume(
        feed(spark, [bar(at(t)) for t in times]), window=trading_week()
    )
    assert collect_tuples(weekly_df, "window.start", "bars") == [
        (at("2024-12-23"), 1),
        (at("2024-12-30"), 2),
    ]


def test_trend_label_edge_cases(spark):
    cases = [
        (1.0, 1.0, "Down"),
        (1.0, NAN, "Down"),
        (NAN, 1.0, "Down"),
        (20.0000001, 20.0000002, "Down"),
        (1.0, INF, "Up"),
        (None, 1.0, None),
        (1.0, None, None),
    ]
    df = create_df(spark, "open float, close float, wanted string", cases)
    assert df.filter(~trend_label().eqNullSafe(F.col("wanted"))).collect() == []


def test_spike_flag_edge_cases(spark):
    cases = [
        (500, 100, True),
        (499, 100, False),
        (0, 0, True),
        (5, None, False),
        (None, 1, False),
    ]
    df = create_df(spark, "volume bigint, mean double, wanted boolean", cases)
    flag = spike_flag(F.col("volume"), F.col("mean"))
    assert df.filter(~flag.eqNullSafe(F.col("wanted"))).collect() == []


TRADE_STRATEGY = st.tuples(
    st.sampled_from(["A", "B"]),
    st.integers(-400, 400),
    st.none() | st.integers(-9, 2**40),
)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(TRADE_STRATEGY, min_size=30, max_size=60))
def test_monthly_and_window_aggregates_preserve_total_volume(spark, trades):
    df = feed(
        spark, [bar(day(n / 8), symbol=symbol, volume=vol) for symbol, n, vol in trades]
    )
    windows_df = volume.flagged_windows(df).drop("bars")
    for totals_df in (
        volume.monthly_volume(df)[["total_by_month"]],
        windows_df[["total_volume"]],
    ):
        assert sum(total or 0 for (total,) in collect_tuples(totals_df)) == sum(
            row[2] or 0 for row in trades
        )

    # Joining each bar to its window and then deduplicating must match the direct aggregation.
    actual = []
    store = ParquetStore(spark, create_scratch_dir(spark))
    join = WindowStatsJoin(
        store, lambda x: actual.extend(collect_tuples(volume.deduplicate_windows(x)))
    )
    join(join.inputs(df), batch_no=0)
    assert actual == collect_tuples(windows_df)
