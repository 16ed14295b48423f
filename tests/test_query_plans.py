"""Test the physical plan properties needed at scale: few shuffles and sorts, pushdown and pruning."""

import re

import pytest

from barlytics.operators import candles, indicators, intraday, messages, spikes
from barlytics.plans import audits, ingest, market, prices, volume, volume_sql
from barlytics.sinks.bucketed import save_bucketed_by_symbol
from barlytics.sinks.monthly import MonthlyArchive
from barlytics.sources.tables import read_symbol_history, read_table
from tests.build import bar, day, feed, on
from tests.compare import assert_matches_sql


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job, shuffles",
    [
        (ingest.decode_bars, 0),
        (ingest.encode_bars, 0),
        (ingest.normalize_bars, 1),
        (volume.window_volume_stats, 1),
        (volume.trailing_volume_spike, 2),
        (volume.spike_rule_comparison, 2),
        (prices.trend_streaks, 2),
        (prices.max_drawdown, 2),
        (prices.relative_strength, 2),
        (prices.exponential_averages, 2),
        (prices.trend_swings, 2),
        (prices.change_since_close, 1),
        (market.top_movers, 3),
        (audits.approx_busy_symbols, 2),
    ],
)
def test_job_runs_in_jvm_with_expected_shuffle_count(
    spark, small_dir, plan_of, job, shuffles
):
    plan = plan_of(job(spark, small_dir))
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition", plan
    )
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == shuffles


def test_exponentially_weighted_sums_share_one_sort_after_row_numbering(spark, plan_of):
    bars = feed(spark, [bar(day(n)) for n in range(20)])
    reports = [
        intraday.compute_emas(bars),
        intraday.compute_emas(bars, (2, 12, 26, 50, 200)),
        indicators.compute_rsi(bars),
    ]
    assert [len(re.findall(r"\(\d+\) Sort\b", plan_of(df))) for df in reports] == [
        2,
        2,
        2,
    ]


def test_reports_on_bucketed_bars_need_no_shuffle(spark, odd_dir, tmp_path, plan_of):
    bars = save_bucketed_by_symbol(
        read_table(spark, odd_dir, "daily_bars"), "by_symbol", f"{tmp_path}/bars"
    )
    for report in (spikes.trailing_spikes, indicators.crossovers, candles.to_months):
        assert "Exchange" not in plan_of(report(bars))
    assert_matches_sql(
        spikes.trailing_spikes(bars), volume_sql.TRAILING_VOLUME_SPIKE, odd_dir
    )


def test_read_symbol_history_pushes_down_predicates(spark, small_dir, plan_of):
    plan = plan_of(read_symbol_history(spark, small_dir, "A"))
    [pushed_filters] = re.findall("PushedFilters: .*", plan)
    for predicate in (
        "EqualTo(symbol,A)",
        "GreaterThanOrEqual(time,",
        "LessThan(time,",
    ):
        assert predicate in pushed_filters


def test_version_deduplication_prunes_columns_and_avoids_sort_aggregate(
    spark, small_dir, plan_of
):
    plan = plan_of(prices.average_crossovers(spark, small_dir))
    assert (
        "ReadSchema: struct<seq:bigint,symbol:string,time:timestamp,close:float>"
        in plan
    )
    assert "GreaterThan(close,0.0)" in plan and "SortAggregate" not in plan


def test_ranking_applies_window_group_limit_before_shuffle(spark, small_dir, plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of(market.top_movers(spark, small_dir))
    )


def test_filtering_decoded_messages_does_not_reparse_json(spark, small_dir, plan_of):
    validated_df = messages.validate_messages(
        read_table(spark, small_dir, "topic_messages")
    )
    parse_count = plan_of(validated_df).count("from_json")
    assert (
        plan_of(messages.accepted(validated_df).where("close > 1")).count("from_json")
        == parse_count
    )


def test_date_range_read_prunes_month_partitions(spark, tmp_path, plan_of):
    archive = MonthlyArchive(spark, str(tmp_path))
    archive.replace_months(feed(spark, [bar(day(1)), bar(day(40))]))
    bars = archive.between(on("2024-02-05"), on("2024-02-20"))
    [input_file] = bars.inputFiles()
    assert (
        "month_start=2024-02-01" in input_file
        and "GreaterThanOrEqual(time," in plan_of(bars)
    )
