"""Test that SpikeDetector reads each batch once and matches a sequential reference implementation."""

import logging
import random
from collections import defaultdict

import pytest

from barlytics.operators.skew import MIN_SLICE_ROWS_SETTING
from barlytics.plans import live
from barlytics.session import fallback_settings
from barlytics.sinks.parquet import ParquetStore
from barlytics.streaming.alerts import SpikeDetector
from barlytics.streaming.monitor import progress_logged
from tests.build import bar, day, feed, write_tables
from tests.compare import collect_tuples


def generate_edge_case_bars(count: int) -> list[dict]:
    """Generate synthetic bars for a hot symbol and a rare one, with nulls, late bars and duplicates."""
    rng, bars = random.Random(0), []
    for seq in range(count):
        [symbol] = rng.choices(["A", "B", None], [40, 1, 1])
        [time] = rng.choices([day(seq), day(seq - 30), None], [20, 3, 1])
        [volume] = rng.choices([10, 13, 50, 900, 0, -1, None], [9, 9, 2, 2, 2, 1, 1])
        bars += [bar(time, symbol=symbol, volume=volume, seq=seq)] * rng.choice(
            [1, 1, 1, 2]
        )
    return bars


def compute_expected_alerts_and_state(
    bars: list[dict],
) -> tuple[list[tuple], list[tuple]]:
    """Return the expected (seq, baseline) alerts and the seq of each bar retained in state."""
    history_by_symbol, alerts = defaultdict(list), []
    for row in bars:
        if None in (row["symbol"], row["time"], row["volume"]) or row["volume"] < 0:
            continue
        recent = history_by_symbol[row["symbol"]][-5:]
        if recent and row["time"] <= recent[-1]["time"]:
            continue
        baseline = sum(prior_bar["volume"] for prior_bar in recent) / 5
        if len(recent) == 5 and row["volume"] >= 5 * baseline > 0:
            alerts.append((row["seq"], baseline))
        history_by_symbol[row["symbol"]].append(row)
    return alerts, sorted(
        (row["seq"],) for rows in history_by_symbol.values() for row in rows[-5:]
    )


@pytest.mark.parametrize("min_slice_rows", ["2", "50000"])
def test_alerts_and_state_match_reference_implementation(
    spark, tmp_path, min_slice_rows
):
    """When split, slices are shorter than the lookback in the small batch and far longer in the large one."""
    store = ParquetStore(spark, str(tmp_path))
    bars = generate_edge_case_bars(1200)
    detector = SpikeDetector(store, store)
    with fallback_settings(spark, {MIN_SLICE_ROWS_SETTING: min_slice_rows}):
        for batch_id, batch in enumerate([[], bars[:120], bars[120:], []]):
            detector(feed(spark, batch), batch_id)
    expected_alerts, expected_state = compute_expected_alerts_and_state(bars)
    assert len(expected_alerts) > 20
    assert (
        collect_tuples(detector.alerts.read(), "seq", "baseline_volume")
        == expected_alerts
    )
    assert collect_tuples(detector.recent.read(), "seq") == expected_state


def test_batch_with_hot_symbol_is_read_once(spark, tmp_path, sliced, caplog):
    write_tables(tmp_path, {"intraday_bars": [bar(day(n)) for n in range(100)]})
    with caplog.at_level(logging.INFO, "barlytics"), progress_logged(spark):
        live.volume_spike_stream(spark, str(tmp_path))
    assert "batch 0 read 100 rows" in caplog.text
