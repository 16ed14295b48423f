"""Test jobs on small inputs against hand-calculated results. All test data is synthetic."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest

from barlytics.catalog import get_all_jobs
from tests.build import INF, NAN, at, bar, day, message_rows, on, write_tables
from tests.compare import as_arrow, assert_same_table

# Test cases by job: (input tables, columns to compare, expected rows).
EXAMPLES = {}


def example(name, columns, rows, **tables):
    EXAMPLES[name] = (tables, columns.split(), rows)


def date(day_number):
    return day(day_number).date()


def minute(minutes, day_number=1):
    return day(day_number) + dt.timedelta(minutes=minutes)


def make_bars_from_closes(*closes, **overrides):
    """Build one daily bar per close, starting on 1 January. OHLC prices are equal by default."""
    return [bar(day(n), float(close), **overrides) for n, close in enumerate(closes, 1)]


def make_ohlc_bar(time, *prices, **overrides):
    return bar(
        time,
        **dict(zip(("open", "high", "low", "close"), map(float, prices))),
        **overrides,
    )


def request(request_id, day_number, symbol="A", **overrides):
    return {
        "request_id": request_id,
        "symbol": symbol,
        "requested_at": day(day_number),
        **overrides,
    }


def make_history_line(request_id, line_no, time, close="1", volume="1"):
    return (request_id, line_no, [time, "1", "1", "1", close, volume])


example(
    "trend_streaks",
    "start_date end_date trend days is_current",
    [
        (date(1), date(5), "Up", 2, False),
        (date(6), date(7), "Down", 2, False),
        (date(8), date(8), "Up", 1, True),
    ],
    daily_bars=[
        bar(day(n), close, open=10.0)
        for n, close in [
            (1, 11.0),
            (5, 9.0),
            (5, 12.0),
            (6, 10.0),
            (7, NAN),
            (8, 11.0),
            (8, None),
        ]
    ],
)
example(
    "moving_average_bands",
    "bar_date moving_average upper_band lower_band",
    [*[(date(n), None, None, None) for n in range(1, 20)], (date(20), 10.0, 14.0, 6.0)],
    daily_bars=make_bars_from_closes(*[8, 12] * 10),
)
example(
    "average_crossovers",
    "bar_date trend fast_average slow_average",
    [(date(21), "Up", 11.0, 10.25), (date(23), "Down", 10.0, 10.0)],
    daily_bars=make_bars_from_closes(*[10] * 20, 15, 10, 5, 5),
)
example(
    "trend_swings",
    "bar_date close kind confirmed_on",
    [(date(2), 100.0, "peak", date(5)), (date(6), 80.0, "trough", date(8))],
    daily_bars=make_bars_from_closes(90, 100, 100, 96, 95, 80, 83, 84, 85),
)
example(
    "daily_bars_from_intraday",
    "id time open high low close volume bars",
    [
        ("20240101", day(1), 2.0, 9.0, 1.0, 6.0, 7, 2),
        ("20240102", day(2), 5.0, 5.0, 5.0, 5.0, None, 1),
    ],
    intraday_bars=[
        make_ohlc_bar(minute(9), 4, 50, 4, 7),
        make_ohlc_bar(minute(9), 4, 9, 4, 6, volume=7),
        make_ohlc_bar(minute(1), 2, 3, 1, 3, volume=None),
        make_ohlc_bar(minute(10), 4, 9, 0, 8),
        bar(minute(0, 2), 5.0, volume=None, id="wrong"),
    ],
)
example(
    "monthly_candles",
    "month_start open high low close volume avg_price trend days up_days",
    [
        (date(1), 4.0, 9.0, 1.0, 2.0, 200, 4.0, "Down", 2, 2),
        (on("2025-01-01"), 3.0, 3.0, 3.0, 3.0, 100, 3.0, "Down", 1, 0),
    ],
    daily_bars=[
        make_ohlc_bar(day(31), 1, 2, 1, 2),
        make_ohlc_bar(day(1), 4, 9, 4, 5),
        bar(at("2025-01-09"), 3.0),
    ],
)
example(
    "chart_downsample",
    "time is_first is_last is_highest is_lowest",
    [
        (minute(0), True, False, False, False),
        (minute(10), False, False, True, False),
        (minute(30), False, False, False, True),
        (minute(50), False, True, False, False),
        (minute(60), True, True, True, True),
    ],
    intraday_bars=[
        bar(minute(60 - 10 * n), float(x)) for n, x in enumerate([7, 1, 4, 1, 9, 9, 5])
    ],
)
example(
    "running_vwap",
    "time day_volume vwap",
    [
        (minute(0), 0, None),
        (minute(1), 1, 2.0),
        (minute(3), 4, 5.0),
        (minute(0, 2), 5, 7.0),
    ],
    intraday_bars=[
        bar(minute(0), 9.0, volume=0),
        bar(minute(1), 2.0, volume=1),
        bar(minute(2), 9.0, volume=-1),
        make_ohlc_bar(minute(3), 5, 9, 3, 7, volume=3),
        bar(minute(0, 2), 7.0, volume=5),
    ],
)
example(
    "intraday_volume_profile",
    "symbol slot_minute bars total_volume median_volume volume_share",
    [
        ("A", 0, 4, 30, 3.5, 0.75),
        ("A", 15, 1, 10, 10.0, 0.25),
        ("B", 0, 1, 0, 0.0, None),
    ],
    intraday_bars=[
        *[
            bar(minute(14, n), volume=volume)
            for n, volume in enumerate([22, 1, 5, 2], 1)
        ],
        bar(minute(15), volume=10),
        bar(minute(0), symbol="B", volume=0),
    ],
)
example(
    "market_breadth",
    "bar_date up_symbols down_symbols up_volume down_volume up_share advance_decline",
    [(date(1), 1, 3, 0, 300, 0.25, -2), (date(2), 1, 0, 100, 0, 1.0, -1)],
    daily_bars=[
        bar(day(1), open=9.0, volume=None),
        *[
            bar(day(1), x, open=10.0, symbol=s)
            for s, x in zip("BCDE", (10.0, NAN, 9.0, None))
        ],
        bar(day(2), open=9.0),
    ],
)
example(
    "top_movers",
    "bar_date side place symbol price_change",
    [
        (date(9), "gainer", 1, "z", 1.0),
        *[
            (date(9), "gainer", rank, symbol, 0.5)
            for rank, symbol in enumerate("BCDEFGHIJ", 2)
        ],
        (date(9), "loser", 1, "y", -0.75),
    ],
    daily_bars=[
        row
        for symbol, close in zip("aJIHGFEDCBzyx", [*[6.0] * 10, 8.0, 1.0, 4.0])
        for row in (bar(day(1), 4.0, symbol=symbol), bar(day(9), close, symbol=symbol))
    ],
)
example(
    "market_beta",
    "symbol days alpha beta r_squared",
    [("A", 20, -0.25, 2.0, 1.0), ("B", 20, 0.25, 0.0, None)],
    daily_bars=[
        *make_bars_from_closes(*[4, 6] * 10, open=4.0),
        *make_bars_from_closes(*[5] * 20, open=4.0, symbol="B"),
        bar(day(30), symbol="C"),
    ],
)
example(
    "trend_backtest",
    "bar_date positions winners strategy_return market_return strategy_value market_value",
    [
        (date(1), 0, 0, 0.0, 0.25, 1.0, 1.25),
        (date(3), 1, 1, 1.0, 0.25, 2.0, 1.5625),
        (date(4), 0, 0, 0.0, 0.0, 2.0, 1.5625),
        (date(5), 0, 0, 0.0, 1.0, 2.0, 3.125),
    ],
    daily_bars=[
        *make_bars_from_closes(6, 1, 8, 0, 8, open=4.0),
        *make_bars_from_closes(4, 9, 2, open=4.0, symbol="B"),
    ],
    trading_calendar=[(date(n), n != 2, None) for n in range(1, 6)],
)
example(
    "split_adjusted_bars",
    "bar_date split_factor dividend_factor adj_close adj_volume",
    [
        (date(1), 1.0, 0.75, 15.0, 100.0),
        (date(2), 0.5, 1.0, 16.0, 50.0),
        (date(5), 1.0, 1.0, 9.0, 100.0),
    ],
    unadjusted_bars=make_bars_from_closes(20, 8, 0, 0, 9),
    corporate_actions=[
        (1, "A", date(1), 7.0, 1.0),
        (2, "A", date(2), 2.0, 5.0),
        (3, "A", date(3), 3.0, None),
        (4, "A", date(3), None, None),
        (5, "A", date(4), NAN, 8.0),
        (6, "A", date(5), 0.5, -1.0),
        (7, "A", date(6), 4.0, 1.0),
    ],
)
example(
    "daily_dashboard",
    "bar_date title avg_by_day trend total_by_month window_start total_volume avg_volume",
    [
        (date(2), "Acme", 2.5, "Up", 15, day(-2), 1, 1.0),
        (date(3), "Acme", None, None, 15, day(3), 6, 3.0),
        (date(7), "Acme", 10.0, "Down", 15, day(3), 6, 3.0),
        (date(368), "Acme", 10.0, "Down", 15, day(368), 8, 8.0),
    ],
    daily_bars=[
        make_ohlc_bar(day(2), 2, 4, 1, 3, volume=1),
        bar(day(3), open=None, volume=2),
        bar(day(7), volume=4),
        bar(day(368), volume=8),
    ],
    listings=[("A", "Acme")],
)
example(
    "volume_rollup",
    "depth board sector month_start bars symbols total_volume",
    [
        (0, None, None, None, 3, 2, 7),
        (1, "main", None, None, 2, 1, 3),
        (1, "unknown", None, None, 1, 1, 4),
        (2, "main", "unknown", None, 2, 1, 3),
        (2, "unknown", "unknown", None, 1, 1, 4),
        (3, "main", "unknown", date(1), 1, 1, 1),
        (3, "main", "unknown", date(32), 1, 1, 2),
        (3, "unknown", "unknown", date(32), 1, 1, 4),
    ],
    daily_bars=[
        bar(day(n), volume=volume, symbol=symbol)
        for symbol, n, volume in [("A", 5, 1), ("A", 6, -9), ("A", 40, 2), ("B", 40, 4)]
    ],
    listings=[("A", "Acme", "main")],
)
example(
    "monthly_volume_change",
    "symbol month_start total_volume month_ratio year_ratio volume_rank",
    [
        ("A", on("2024-01-01"), 4, None, None, 1),
        ("B", on("2024-01-01"), 4, None, None, 1),
        ("C", on("2024-01-01"), 0, None, None, 3),
        ("A", on("2024-02-01"), 2, 0.5, None, 2),
        ("C", on("2024-02-01"), 3, None, None, 1),
        ("A", on("2025-01-01"), 6, None, 1.5, 1),
    ],
    daily_bars=[
        bar(day(n), volume=volume, symbol=symbol)
        for symbol, n, volume in zip(
            "ABCACA", (1, 1, 1, 40, 40, 370), (4, 4, 0, 2, 3, 6)
        )
    ],
)
example(
    "spike_follow_through",
    "bar_date volume_ratio trend return_1 return_5 return_20",
    [(date(6), 5.0, "Down", 0.5, -0.75, None)],
    daily_bars=[
        {**row, "volume": {5: 600, 6: 1000}.get(n, 100)}
        for n, row in enumerate(
            make_bars_from_closes(1, 1, 1, 1, 1, 8, 12, 1, 1, 1, 2), 1
        )
    ],
)
example(
    "bar_quality_report",
    "feed rule checked failed",
    [
        row
        for rule, failed_count in {
            "missing_key": 1,
            "missing_value": 1,
            "bad_price": 2,
            "bad_range": 1,
            "negative_volume": 1,
            "wide_volume": 1,
            "wrong_id": 1,
            "unlisted": 1,
            "closed_day": 2,
            "repeat": 2,
        }.items()
        for row in (
            ("daily_bars", rule, 7, failed_count),
            ("intraday_bars", rule, 0, 0),
        )
    ],
    daily_bars=[
        bar(day(1), volume=2**31 - 1),
        bar(day(1), volume=2**31, high=9.0),
        bar(day(1), volume=-1, low=INF),
        bar(day(1), 0.0, symbol="a"),
        bar(day(2), id=""),
        bar(day(3), volume=None),
        bar(None),
    ],
    listings=[("A",)],
    trading_calendar=[(date(1), True), (date(2), False)],
)
example(
    "bar_id_audit",
    "bar_id arrivals distinct_times wrong_ids first_time last_time",
    [("20240102", 3, 2, 0, day(2), day(2.5)), ("20240103", 2, 1, 2, day(3), day(3))],
    daily_bars=[
        *[bar(day(n)) for n in (1, 1, 2, 2, 2.5)],
        bar(day(3), id=None),
        bar(day(3), id="20240103 "),
    ],
)
example(
    "publish_reconciliation",
    "id status copies",
    [("20240102", "unpublished", 2), ("20240109", "not_downloaded", 2)],
    history_requests=[request(1, 5)],
    vendor_rows=[
        *[
            make_history_line(1, n, f"2024-01-0{day_number}")
            for n, day_number in zip((1, 2, 2, 3, 4), "12229")
        ],
        make_history_line(1, 5, "2024-01-03", close="n/a"),
    ],
    topic_messages=message_rows(
        [bar(day(1)), bar(day(2), volume=1.5), bar(day(9)), bar(day(9))]
    ),
)
example(
    "topic_health",
    "partition_no first_offset last_offset gaps "
    "null_keys distinct_keys top_key_messages value_bytes",
    [
        (0, 62, 65, 0, 1, 2, 2, 6),
        (1, 61, 65, 1, 1, 2, 2, 6),
        (2, 62, 66, 1, 1, 2, 2, 6),
        (3, -1, 128, 2, 1, 2, 2, 6),
        (4, 7, 7, 0, 1, 0, 0, 0),
    ],
    topic_messages=[
        (partition, offset, day(1), key, key and "é".encode())
        for partition, offsets in enumerate(
            [
                (62, 63, 64, 65),
                (61, 62, 64, 65),
                (62, 63, 65, 66),
                (-1, 0, 63, 128),
                (7,),
            ]
        )
        for offset, key in zip(offsets, (None, b"A", b"a", b"A"))
    ],
)
example(
    "lateness_tradeoff",
    "lateness_minutes bars late_bars late_volume",
    [
        (1, 5, 2, 20),
        (60, 5, 1, 16),
        *[(days * 1440, 5, 0, 0) for days in (1, 7, 30, 90)],
    ],
    daily_bars=[
        bar(time, volume=2**n)
        for n, time in enumerate([day(3), minute(1, 8), day(7), minute(60, 8), day(4)])
    ],
)
example(
    "missing_trading_days",
    "symbol gap_start gap_end missing_days",
    [
        ("A", date(2), date(4), 2),
        ("A", date(6), date(6), 1),
        ("B", date(4), date(5), 2),
    ],
    daily_bars=[bar(day(1)), bar(day(3)), bar(day(5.5), None), bar(day(1), symbol="C")],
    listings=[
        {"symbol": "A"},
        {"symbol": "B", "listed_on": date(3), "delisted_on": date(5)},
    ],
    trading_calendar=[(date(n), n != 3) for n in range(1, 7)],
)
example(
    "history_revisions",
    "request_id previous_request_id close previous_close volume previous_volume",
    [(3, 2, 2.5, 2.0, 1200, 1200), (1, 3, 2.0, 2.5, 1200, 1200)],
    history_requests=[request(4, 1), request(2, 2), request(3, 2), request(1, 3)],
    vendor_rows=[
        make_history_line(4, 1, "2020-01-01", "2", "1200"),
        make_history_line(2, 1, "2020-01-01", "9", "9"),
        make_history_line(2, 2, "2020-01-01 00:00:00", " 2.0", "12e2"),
        make_history_line(3, 1, "2020-01-01", "2.5", "1200.9"),
        make_history_line(1, 1, "2020-01-01", "2", "1200"),
    ],
)
example(
    "history_scan",
    "request_id id close",
    [
        (1, "20240101", 2.0),
        (1, "20240103", None),
        (2, "20231231", 9.0),
        (2, "20240101", 2.0),
    ],
    history_requests=[
        request(1, 3),
        request(2, 9, start_date=date(0), end_date=date(1)),
        request(3, 9, start_date=date(3), end_date=date(1)),
        request(4, 9, symbol="a"),
    ],
    daily_bars=[
        bar(day(n), close, id="x")
        for n, close in [(0, 9.0), (1, 1.0), (1, 2.0), (3.9, None), (4, 4.0)]
    ],
)
example(
    "range_breach_stream",
    "seq day_low day_high",
    [(2, 4.0, 5.0), (3, 4.0, 5.0), (3, 4.0, 6.0)],
    intraday_bars=[
        *[bar(day(1.5), close) for close in (4.0, 6.0, 3.5, NAN)],
        bar(day(2), 99.0),
    ],
    daily_bars=[bar(day(1), low=4.0, high=high) for high in (6.0, 6.0, 5.0, 3.0)],
)
example(
    "latest_bar_stream",
    "seq time close trend bars_seen",
    [(2, day(2), None, None, 3)],
    intraday_bars=[bar(day(2)), bar(day(2), None), bar(day(1)), bar(None)],
)
example(
    "sector_volume_stream",
    "sector bars up_bars total_volume",
    [("food", 3, 2, 300), ("unknown", 2, 0, None)],
    intraday_bars=[
        *[bar(day(1), close, open=1.0) for close in (2.0, 2.0, NAN)],
        *[bar(day(1), symbol=symbol, volume=None) for symbol in "BC"],
    ],
    listings=[{"symbol": "A", "sector": "food"}, {"symbol": "B"}],
)
example(
    "candles_stream",
    "window_start open high low close volume bars trend",
    [(minute(0), 2.0, 9.0, 1.0, 6.0, 400, 4, "Up")],
    intraday_bars=[
        make_ohlc_bar(minute(14), 4, 9, 4, 5),
        make_ohlc_bar(minute(14), 4, 7, 4, 6),
        make_ohlc_bar(minute(0), 2, 3, 2, 3),
        make_ohlc_bar(minute(0), 3, 3, 1, 3),
        bar(minute(15)),
        bar(minute(30.99), symbol="B"),
        bar(minute(99), 0.0),
    ],
)
example(
    "trading_bursts_stream",
    "symbol first_time last_time bars",
    [("A", minute(0), minute(30), 2), ("A", minute(60.01), minute(61), 2)],
    intraday_bars=[
        *[bar(minute(n)) for n in (61, 0, 30, 60.01)],
        bar(minute(61.01), symbol="B"),
        bar(minute(92), symbol="C"),
    ],
)
example(
    "sliding_volume_stream",
    "window_start window_end bars total_volume avg_volume max_volume",
    [(day(6), day(11), 1, 2, 2.0, 2), (day(7), day(12), 3, 8, 4.0, 6)],
    daily_bars=[
        *[bar(day(n), volume=volume) for n, volume in [(10, 2), (11, 6), (11, None)]],
        bar(minute(1, 12), symbol="B"),
    ],
)
example(
    "result_tables",
    "result_table stored_rows symbols",
    [
        ("avg_by_day", 1, 1),
        ("trend_by_day", 1, 1),
        ("volume_by_month", 1, 1),
        ("mutation_check", 0, 0),
        ("bar_archive", 2, 2),
    ],
    topic_messages=message_rows([bar(day(1))]),
    archived_bars=[("A", "20240101"), ("B", "20240101")],
)

# Test every windowed streaming job with a pre-epoch bar and a later bar that closes its window.
OLD = at("1969-07-20")
OLD_BARS = [bar(OLD, volume=7), bar(day(1))]
OLD_MARKET = {
    "daily_bars": OLD_BARS,
    "intraday_bars": [{**OLD_BARS[0], "close": 99.0}, OLD_BARS[1]],
    "topic_messages": message_rows(OLD_BARS),
    "history_requests": [request(1, 1, start_date=OLD.date())],
    "vendor_rows": [
        make_history_line(1, 1, "1969-07-20"),
        make_history_line(1, 2, "2024-01-01"),
    ],
}
for name, columns, rows in [
    *[
        (name, "window_start window_end total_volume", [(OLD, at("1969-07-25"), 7)])
        for name in (
            "mutation_check",
            "history_backfill",
            "late_data",
            "distinct_windows",
        )
    ],
    ("bars_with_window_stats", "time window_start total_volume", [(OLD, OLD, 7)]),
    ("candles_stream", "window_start volume", [(OLD, 7)]),
    ("trading_bursts_stream", "first_time last_time", [(OLD, OLD)]),
    (
        "sliding_volume_stream",
        "window_start",
        [(at(f"1969-07-{n}"),) for n in range(16, 21)],
    ),
    ("range_breach_stream", "time close", [(OLD, 99.0)]),
    ("watermark", "window_start batch_no", [(OLD, 2)]),
    ("history_to_results", "days windows", [(2, 1)]),
    ("restart_recovery", "windows window_volume", [(1, 7)]),
]:
    example(f"{name} before 1970", columns, rows, **OLD_MARKET)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield futures for the selected examples, run concurrently as each leaves most cores idle."""

    def run_example(name, data_dir):
        tables, columns, _ = EXAMPLES[name]
        write_tables(data_dir, tables)
        return as_arrow(
            get_all_jobs()[name.split()[0]](spark, str(data_dir)).select(*columns)
        )

    items = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(4)
    try:
        names = [item.callspec.params["name"] for item in items]
        yield {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp("example"))
            for name in names
        }
    finally:
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    actual, (_, columns, rows) = results[name].result(), EXAMPLES[name]
    expected_records = [dict(zip(columns, row, strict=True)) for row in rows]
    assert_same_table(actual, actual.from_pylist(expected_records, actual.schema))
