import datetime as dt
import shutil
from functools import partial

import pytest

from barlytics.operators.cleaning import placed
from barlytics.operators.skew import HotKeys
from barlytics.operators.volume import monthly_volume
from barlytics.plans import live, replays, replays_sql, results
from barlytics.schemas import TABLE_SCHEMAS
from barlytics.session import fallback_settings
from barlytics.sinks.parquet import ParquetStore
from barlytics.sources.replay import (
    ReplayInputChangedError,
    batches_by_date,
    batches_in_order,
)
from barlytics.streaming import joins, totals, windows
from barlytics.streaming.alerts import SilenceDetector, SpikeDetector
from barlytics.streaming.monitor import progress_logged
from barlytics.streaming.runner import run_replay
from barlytics.workspace import create_scratch_dir
from tests.build import NAN, bar, day, feed
from tests.compare import assert_matches_sql, collect_tuples
from tests.faults import simulate_crash_before_commit

# Predicates selecting the rows a job receives before it restarts. Windowed jobs need event-time
# order, alerts need arrival order, and the other jobs accept any order.
TIME_SPLIT_PREDICATE = "time < '2024-09-19 02:10'"
HASH_SPLIT_PREDICATE = "hash(seq) % 2 = 0"


def make_batched_replay(spark, replay_dir, batches):
    """Build a replay that delivers each list of bars as one micro-batch."""
    rows = [
        {**row, "received_at": day(n)}
        for n, batch in enumerate(batches)
        for row in batch
    ]
    return batches_by_date(feed(spark, rows), str(replay_dir), "received_at")


def collect_output_batches(replay, transform, *columns, mode="append"):
    """Run ``transform`` on a replay and return the rows emitted by each micro-batch."""
    batches = []

    def run(job, bars):
        job.handle(
            transform(bars),
            lambda batch, _: batches.append(collect_tuples(batch, *columns)),
            mode,
        )

    run_replay(replay, create_scratch_dir(replay[0].sparkSession), run)
    return batches


@pytest.fixture
def stragglers(spark, tmp_path):
    """Replay {day: volume} batches with late bars. Power-of-two volumes identify the bars in a total."""
    batches = [{3: 1, 5: 2}, {9: 4}, {4: 8}, {11: 16}, {6: 32, 8: 64}, {15: 128}]
    bars = [[bar(day(n), volume=vol) for n, vol in batch.items()] for batch in batches]
    return make_batched_replay(spark, tmp_path, bars)


def test_window_accepts_late_bars_until_closed(stragglers):
    emitted = collect_output_batches(
        stragglers, windows.tumbling_volume, "window_start", "total_volume"
    )
    assert emitted == [[], [], [(day(3), 11)], [], [], [], [(day(8), 84)]]


def test_dropped_bars_are_logged(spark, stragglers, caplog):
    with progress_logged(spark):
        collect_output_batches(stragglers, windows.tumbling_volume)
    assert "batch 4 dropped 1 rows" in caplog.text


def test_deduplication_ignores_sign_of_zero_and_nan(spark, tmp_path):
    batches = [
        [bar(day(1), 0.0, open=NAN)],
        [bar(day(1), -0.0, open=-NAN), bar(day(1), 1.0)],
    ]
    replay = make_batched_replay(spark, tmp_path, batches)
    emitted = collect_output_batches(
        replay, totals.without_resends, "close", mode="update"
    )
    assert emitted == [[(0.0,)], [(1.0,)]]


def test_bounded_deduplication_drops_bars_older_than_watermark(spark, tmp_path):
    batches = [[bar(day(n)) for n in days] for days in ([20], [20], [1, 15, 20])]
    deduplicate = partial(totals.without_resends, remember_for="10 days")
    emitted = collect_output_batches(
        make_batched_replay(spark, tmp_path, batches),
        deduplicate,
        "time",
        mode="update",
    )
    assert emitted == [[(day(20),)], [], [(day(15),)]]


def test_monthly_volume_includes_all_late_bars(stragglers):
    emitted = collect_output_batches(
        stragglers, monthly_volume, "total_by_month", mode="update"
    )
    assert emitted == [[(total,)] for total in (3, 7, 15, 31, 127, 255)]


def test_window_stats_join_emits_exactly_the_aggregated_bars(spark, stragglers):
    store = ParquetStore(spark, create_scratch_dir(spark))
    joined = []
    join = joins.WindowStatsJoin(
        store, lambda x: joined.append(collect_tuples(x, "volume", "total_volume"))
    )
    run_replay(
        stragglers, store.path, lambda job, bars: job.handle(join.inputs(bars), join)
    )
    assert joined == [[(1, 11), (2, 11), (8, 11)], [(4, 84), (16, 84), (64, 84)]]


@pytest.mark.parametrize(
    "job",
    [live.bars_with_window_stats, live.distinct_windows, live.range_breach_stream],
)
def test_join_started_on_empty_feed_salts_new_hot_key(
    spark, tmp_path, sliced, monkeypatch, job
):
    salt_counts, original_join = [], HotKeys.join
    monkeypatch.setattr(
        HotKeys,
        "join",
        lambda *a: salt_counts.extend(a[0].ways.values()) or original_join(*a),
    )
    cold_key_bars = [bar(day(1), symbol=f"S{n}") for n in range(200)]
    for bars in ([], [*cold_key_bars, *[bar(day(1))] * 100, bar(day(30))]):
        for table_name in ("daily_bars", "intraday_bars"):
            feed(spark, bars).write.mode("append").parquet(
                f"{tmp_path}/{table_name}.parquet"
            )
        job(spark, str(tmp_path), f"{tmp_path}/out")
    assert max(salt_counts) >= 8


def test_deduplication_partially_aggregates_before_shuffle(spark, tmp_path, capsys):
    [bars] = make_batched_replay(spark, tmp_path, [[bar(day(1))]])
    totals.without_resends(bars).explain()
    assert "partial_min" in capsys.readouterr().out.rpartition("Exchange")[2]


def test_late_range_correction_emits_breach_once(spark, tmp_path):
    corrected = bar(day(1), low=11.0, high=12.0)
    batches = [([bar(day(n), seq=n)], [bar(day(n))]) for n in (1, 100, 200)]
    for batch in [*batches, ([], [corrected]), ([], [corrected])]:
        for table_name, bars in zip(("intraday_bars", "daily_bars"), batch):
            feed(spark, bars).write.mode("append").parquet(
                f"{tmp_path}/{table_name}.parquet"
            )
        live.range_breach_stream(spark, str(tmp_path), f"{tmp_path}/out")
    all_breaches_df = spark.read.parquet(f"{tmp_path}/out/range_breaches/*/period=*")
    assert collect_tuples(all_breaches_df, "seq", "close", "day_low") == [
        (1, 10.0, 11.0)
    ]


def test_correction_emits_only_affected_month(spark, tmp_path):
    batches = [
        [bar(day(n), volume=2**i, seq=5 + i) for i, n in enumerate([1, 31, 32])],
        [bar(day(1), volume=8, seq=1), bar(day(31), volume=None, seq=8)],
    ]
    replay = make_batched_replay(spark, tmp_path, batches)
    transform = totals.corrected_monthly_volume
    emitted = collect_output_batches(
        replay,
        transform,
        "month",
        "days",
        "total_by_month",
        "superseded",
        mode="update",
    )
    assert emitted == [[(1, 2, 3, 0), (2, 1, 4, 0)], [(1, 2, 1, 2)]]


def test_symbol_reenters_leaderboard_with_cumulative_volume(spark, tmp_path):
    leaderboards = []
    for volumes in ({"A": 5, "B": 3, "C": 2}, {"C": 2}, {"B": 2}):
        bars = [
            bar(day(1), symbol=symbol, volume=vol) for symbol, vol in volumes.items()
        ]
        feed(spark, bars).write.mode("append").parquet(
            f"{tmp_path}/intraday_bars.parquet"
        )
        leaderboard_df = live.volume_leaders_stream(
            spark, str(tmp_path), f"{tmp_path}/out", places=2
        )
        leaderboards.append([row[1:3] for row in collect_tuples(leaderboard_df)])
    assert leaderboards == [
        [("A", 5), ("B", 3)],
        [("A", 5), ("C", 4)],
        [("A", 5), ("B", 5)],
    ]


def test_spike_alert_is_emitted_in_same_batch(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path))
    baseline_bars = [bar(day(n), seq=n) for n in range(1, 6)]
    late_bar = bar(day(2), volume=9000, seq=6)
    spike_bar = bar(day(6), volume=500, seq=7)
    alerts = []
    for batch_id, batch in enumerate(
        [baseline_bars[:3], [*baseline_bars[3:], late_bar], [spike_bar]]
    ):
        detector = SpikeDetector(store, store)
        detector(feed(spark, batch), batch_id)
        alerts.append(collect_tuples(detector.alerts.read(), "seq", "baseline_volume"))
    assert alerts == [[], [], [(7, 100.0)]]


def test_batch_retries_preserve_state(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path))
    detector = SpikeDetector(store, store)
    for batch_id in (0, 1, 1, 1):
        detector(feed(spark, [bar(day(batch_id), seq=batch_id)]), batch_id)
    assert collect_tuples(detector.recent.read(), "seq") == [(0,), (1,)]
    assert collect_tuples(detector.recent.read(as_of=0), "seq") == [(0,)]


def test_silence_alert_opens_during_gap_and_closes_when_bars_resume(spark, tmp_path):
    store = ParquetStore(spark, str(tmp_path))
    detector = SilenceDetector(store, store)
    past_threshold = day(6) + dt.timedelta(microseconds=1)
    batches = [
        [bar(day(1)), bar(day(6), symbol="B")],
        [bar(past_threshold, symbol="B")],
        [bar(day(9))],
    ]
    alerts = []
    for batch_id, batch in enumerate(batches):
        detector(feed(spark, batch), batch_id)
        alerts.append(collect_tuples(detector.alerts.read()))
    assert alerts == [[], [("A", day(1), None)], [("A", day(1), day(9))]]


def test_replay_emits_one_batch_per_date_regardless_of_file_count(spark, tmp_path):
    batches = [[bar(day(1))] * size for size in (2, 7, 1, 4)]
    with fallback_settings(spark, {"spark.sql.files.maxRecordsPerFile": "2"}):
        replay = make_batched_replay(spark, tmp_path, batches)
    assert [len(batch) for batch in collect_output_batches(replay, placed, "seq")] == [
        2,
        7,
        1,
        4,
    ]


def test_ordered_replay_preserves_order_and_limits_batch_size(spark, tmp_path):
    bars = feed(spark, [bar(day(n * 37 % 100)) for n in range(100)])
    replay = batches_in_order(bars, str(tmp_path), ["time"], batch_rows=25)
    batches = collect_output_batches(replay, placed, "time")
    assert [row for batch in batches for row in batch] == [
        (day(n),) for n in range(100)
    ]
    assert max(map(len, batches)) <= 25


def test_backfill_resumes_without_duplicates(spark, odd_dir, tmp_path):
    replays.history_backfill(spark, odd_dir, str(tmp_path), batch_rows=300)
    simulate_crash_before_commit(tmp_path)
    resumed_df = replays.history_backfill(spark, odd_dir, str(tmp_path), batch_rows=300)
    assert_matches_sql(resumed_df, replays_sql.HISTORY_BACKFILL, odd_dir)


def test_resuming_replay_raises_when_input_has_grown(spark, tmp_path):
    history_path = f"{tmp_path}/daily_bars.parquet"
    job_dirs = (str(tmp_path), f"{tmp_path}/out")
    feed(spark, [bar(day(1)), bar(day(9))]).write.parquet(history_path)
    replays.history_backfill(spark, *job_dirs)
    feed(spark, [bar(day(30), seq=3)]).write.mode("append").parquet(history_path)
    with pytest.raises(ReplayInputChangedError, match="new folder"):
        replays.history_backfill(spark, *job_dirs)


def test_console_sink_does_not_truncate_values(spark, tmp_path, capsys):
    symbol = "A-VERY-LONG-SYMBOL-" * 5
    feed(spark, [bar(day(1), symbol=symbol)] * 30).write.parquet(
        f"{tmp_path}/daily_bars.parquet"
    )
    assert collect_tuples(
        live.console_sink(spark, str(tmp_path), str(tmp_path), rows=25)
    ) == [(0, 30)]
    stdout = capsys.readouterr().out
    assert "Batch 0: 30 rows" in stdout and stdout.count(symbol) == 25
    assert (
        sum(
            file.read_text().count(symbol) for file in tmp_path.glob("printed/*/*.json")
        )
        == 30
    )


@pytest.mark.parametrize("view", live.CONSOLE_VIEWS)
def test_console_sink_supports_each_view(spark, tmp_path, view):
    feed(spark, [bar(day(1)), bar(day(40))]).write.parquet(
        f"{tmp_path}/daily_bars.parquet"
    )
    batch_sizes = dict(
        collect_tuples(live.console_sink(spark, str(tmp_path), view=view))
    )
    assert sum(batch_sizes.values()) == (1 if view == "mutation_check" else 2)
