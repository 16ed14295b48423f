"""Test that a replay's per-batch query restarts are cheap and do not affect results."""

import pytest

from barlytics.plans import replays
from tests.build import bar, day, on, write_tables
from tests.compare import collect_tuples
from tests.faults import simulate_crash_before_commit

# Synthetic duplicates, nulls and late bars, arriving over four months or with a null arrival time.
# Volumes are powers of two, so each total identifies the bars that contributed to it.
EDGE_CASE_BARS = [
    *[bar(day(3), volume=1, seq=1)] * 2,
    bar(day(3), symbol="B", volume=None),
    bar(day(3), symbol=None),
    bar(None),
    bar(day(20), volume=4),
    bar(day(4), volume=8, received_at=day(40)),
    bar(day(5), volume=16, received_at=day(70)),
    bar(day(100), volume=32),
    bar(day(21), volume=64, received_at=None),
]


@pytest.fixture
def folders(tmp_path):
    write_tables(tmp_path, {"daily_bars": EDGE_CASE_BARS})
    return str(tmp_path), f"{tmp_path}/out"


@pytest.mark.parametrize("job", [replays.late_data, replays.volume_by_month_updates])
def test_state_snapshot_exists_for_each_restart(spark, tmp_path, folders, job):
    job(spark, *folders)
    state_dir = tmp_path / "out/checkpoint/state/0/0"
    assert {int(snapshot.stem) for snapshot in state_dir.glob("*.zip")} >= {1, 2, 3, 4}
    assert all(int(changelog.stem) > 4 for changelog in state_dir.glob("*.changelog"))


def test_edge_case_windows_are_unchanged_after_crash_recovery(spark, tmp_path, folders):
    expected = [
        ("A", day(3), day(8), 3, 10, 10 / 3),
        ("A", day(18), day(23), 2, 68, 34.0),
        ("B", day(3), day(8), 1, None, None),
    ]
    assert collect_tuples(replays.late_data(spark, *folders)) == expected
    simulate_crash_before_commit(tmp_path)
    assert collect_tuples(replays.late_data(spark, *folders)) == expected


def test_empty_feed_emits_no_windows(spark, tmp_path):
    write_tables(tmp_path, {})
    assert collect_tuples(replays.late_data(spark, str(tmp_path))) == []


def test_edge_case_monthly_updates_are_unchanged_after_crash_recovery(
    spark, tmp_path, folders
):
    """The bar with a null arrival time is replayed last and updates its month's latest total."""
    expected = [
        (on("2024-01-01"), "A", 1, 6),
        (on("2024-01-01"), "B", 1, None),
        (on("2024-02-01"), "A", 1, 14),
        (on("2024-03-01"), "A", 1, 94),
        (on("2024-04-01"), "A", 4, 32),
    ]
    assert collect_tuples(replays.volume_by_month_updates(spark, *folders)) == expected
    simulate_crash_before_commit(tmp_path)
    assert collect_tuples(replays.volume_by_month_updates(spark, *folders)) == expected


def test_empty_feed_emits_no_monthly_updates(spark, tmp_path):
    write_tables(tmp_path, {})
    assert collect_tuples(replays.volume_by_month_updates(spark, str(tmp_path))) == []
