import random
from unittest.mock import Mock

import numpy as np
import pytest

from barlytics.operators import comovement, tiles
from barlytics.operators.components import find_component_roots
from barlytics.plans import market, market_sql
from barlytics.sources.tables import read_table
from tests.build import bar, day, feed, create_df
from tests.compare import assert_matches_sql, connect_duckdb, collect_tuples


@pytest.mark.parametrize(
    "compare, sql",
    [
        pytest.param(comovement.peer_pairs, market_sql.PEER_CORRELATIONS, id="peers"),
        pytest.param(
            comovement.linked_groups, market_sql.COMOVEMENT_GROUPS, id="groups"
        ),
    ],
)
def test_small_tiles_do_not_drop_or_duplicate_pairs(spark, sample_dir, compare, sql):
    bars_df, listings_df = (
        read_table(spark, sample_dir, name) for name in ("daily_bars", "listings")
    )
    assert_matches_sql(compare(bars_df, listings_df, block_symbols=4), sql, sample_dir)


def test_prunes_tiles_within_known_group_or_with_disjoint_dates(spark, monkeypatch):
    rng = random.Random(5)
    tile_dfs = []
    original_open_tiles = comovement.open_tiles
    monkeypatch.setattr(
        comovement,
        "open_tiles",
        lambda *args: tile_dfs.append(original_open_tiles(*args)) or tile_dfs[0],
    )
    shared_closes = [rng.uniform(9, 11) for _ in range(60)]
    closes = {f"G{n:02}": (0, shared_closes) for n in range(60)} | {
        f"{prefix}{n}": (start_day, [rng.uniform(9, 11) for _ in shared_closes])
        for prefix, start_day in (("OLD", -2000), ("OLDER", -4000))
        for n in range(10)
    }
    bars = [
        bar(day(n), close, open=10.0, symbol=symbol)
        for symbol, (start_day, series) in closes.items()
        for n, close in enumerate(series, start_day)
    ]
    listings_df = create_df(
        spark, "symbol string, sector string", [(symbol, "food") for symbol in closes]
    )
    groups_df = comovement.linked_groups(
        feed(spark, bars), listings_df, block_symbols=10
    )
    assert collect_tuples(groups_df) == [
        (x, "G00", 60) if x[0] == "G" else (x, x, 1) for x in sorted(closes)
    ]
    assert tile_dfs[0].count() == 2


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_job_uses_lsh_and_maintains_recall_on_small_datasets(
    spark, request, monkeypatch, data
):
    data_dir = request.getfixturevalue(data)
    with_buckets_spy = Mock(wraps=comovement.with_buckets)
    monkeypatch.setattr(comovement, "with_buckets", with_buckets_spy)
    actual = collect_tuples(market.approx_similar_symbols(spark, data_dir))
    reference_rows = (
        connect_duckdb(data_dir).sql(market_sql.ALL_SIMILAR_SYMBOLS).fetchall()
    )
    expected = {row[:2]: row[2] for row in reference_rows}
    assert with_buckets_spy.called and 0 < 0.9 * len(expected) <= len(actual) <= len(
        expected
    )
    assert [row[2] for row in actual] == pytest.approx(
        [expected[row[:2]] for row in actual]
    )


def test_lsh_has_high_recall_and_no_false_positives(spark, sample_dir):
    reference_sql = market_sql.ALL_SIMILAR_SYMBOLS.replace(">= 0.8", ">= 0.5")
    expected = {
        row[:2]: row[2]
        for row in connect_duckdb(sample_dir).sql(reference_sql).fetchall()
    }
    bars_df = read_table(spark, sample_dir, "daily_bars")
    actual = collect_tuples(
        comovement.find_similar_pairs(
            bars_df, min_similarity=0.5, bits=6, block_symbols=3
        )
    )
    assert len(expected) > 50 and 0.9 * len(expected) <= len(actual) <= len(expected)
    assert [row[2] for row in actual] == pytest.approx(
        [expected[row[:2]] for row in actual]
    )


def test_band_width_increases_with_symbol_count():
    widths = [
        comovement.choose_band_width(10**power, 0.8, 0.99, 1000) for power in (3, 5, 7)
    ]
    assert 0 < widths[0] < widths[1] < widths[2]


def make_tile(series: dict[str, list]) -> tiles.Tile:
    values = np.array(list(series.values()), dtype=float)
    symbols = np.array(list(series), object)
    block = tiles.SeriesBlock(symbols, np.nan_to_num(values), 1.0 - np.isnan(values))
    return tiles.Tile(block, block, np.triu(np.ones((len(series),) * 2, bool), 1))


def test_correlation_is_null_when_series_is_constant_on_common_dates():
    tile = make_tile({"A": [0.7, 0.1, 0.1, 0.1], "B": [None, 0.3, -0.2, 0.5]})
    assert tiles.correlation_kernel(tile, min_days=3).to_pylist() == [
        {
            "one": "A",
            "other": "B",
            "common_days": 3,
            "correlation": None,
            "same_trend_days": 2,
        }
    ]


def test_link_kernel_emits_one_edge_per_duplicate_series():
    tile = make_tile({f"S{n:03}": [0.1, -0.2, 0.3] for n in range(200)})
    edges = tiles.link_kernel(tile, min_days=3, min_correlation=0.7)
    assert len(edges) == 199 and set(edges["other"].to_pylist()) == {"S000"}


def test_connected_components_handle_long_chains_and_hubs(spark):
    chain = random.Random(3).sample(range(100, 200), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(399, n) for n in range(300, 399)],
        (7, 7),
        (1, 2),
        (2, 1),
    ]
    expected_roots = (
        {2: 1}
        | dict.fromkeys(range(101, 200), 100)
        | dict.fromkeys(range(301, 400), 300)
    )
    assert collect_tuples(
        find_component_roots(create_df(spark, "a int, b int", edges))
    ) == list(expected_roots.items())
