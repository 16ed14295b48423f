"""DuckDB reference queries for the jobs in :mod:`barlytics.plans.volume`."""

from barlytics.plans.shared_sql import (
    BY_DATE,
    DAILY_BARS,
    DAY_AVERAGE,
    TREND,
    WINDOW_FLAG,
    WINDOW_START,
    WINDOW_VOLUME,
    current_daily,
    current_intraday,
    five_day_windows,
    has_valid_prices,
)


def with_spikes(bars: str, window_spec: str = BY_DATE) -> str:
    return f"""(
        SELECT *, avg(volume) OVER lookback AS baseline_volume,
               count(volume) OVER lookback = 5 AND baseline_volume > 0 AS has_baseline,
               coalesce(has_baseline AND volume >= sum(volume) OVER lookback, false) AS is_spike
        FROM {bars} WINDOW lookback AS ({window_spec} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING))"""


WINDOW_VOLUME_STATS = f"SELECT * FROM {five_day_windows(DAILY_BARS)}"

VOLUME_BY_YEAR_MONTH = f"""
    SELECT symbol, year(time)::INT AS year, month(time)::INT AS month,
           sum(volume)::BIGINT AS total_by_month
    FROM {DAILY_BARS} GROUP BY ALL
"""

TRADING_WEEK_STATS = f"""
    SELECT symbol, date_trunc('week', time)::TIMESTAMP AS window_start,
           date_trunc('week', time)::TIMESTAMP + INTERVAL 7 DAY AS window_end, {WINDOW_VOLUME}
    FROM {DAILY_BARS} GROUP BY ALL
"""

TRAILING_VOLUME_SPIKE = f"""
    SELECT symbol, id, time, volume, baseline_volume, is_spike FROM {with_spikes(current_daily())}
"""

SPIKE_RULE_COMPARISON = f"""
    WITH judged AS (
        SELECT symbol, {WINDOW_FLAG} AS flag, spike FROM (
            SELECT symbol, {WINDOW_START}, {WINDOW_VOLUME}, bool_or(is_spike) AS spike
            FROM {with_spikes(current_daily("volume >= 0"))} GROUP BY ALL))
    SELECT symbol, count(*) AS windows,
           count(*) FILTER (flag AND spike) AS flag_and_spike,
           count(*) FILTER (flag AND NOT spike) AS flag_only,
           count(*) FILTER (NOT flag AND spike) AS spike_only,
           count(*) FILTER (NOT flag AND NOT spike) AS neither
    FROM judged GROUP BY symbol
"""

SPIKE_FOLLOW_THROUGH = f"""
    SELECT symbol, bar_date, volume / baseline_volume AS volume_ratio, {TREND} AS trend,
           lead(close::DOUBLE, 1) OVER series / close - 1 AS return_1,
           lead(close::DOUBLE, 5) OVER series / close - 1 AS return_5,
           lead(close::DOUBLE, 20) OVER series / close - 1 AS return_20
    FROM {with_spikes(current_daily(has_valid_prices("open", "close") + " AND volume >= 0"))}
    WINDOW series AS ({BY_DATE}) QUALIFY is_spike
"""

SPIKE_FREE_BASELINE = f"""
    WITH RECURSIVE passes AS (
        SELECT symbol, 0 AS rounds, count(*) AS all_bars, list(volume::HUGEINT) AS volumes
        FROM {current_intraday("volume > 0")} GROUP BY symbol
        UNION ALL
        SELECT symbol, rounds + 1, all_bars, [v FOR v IN volumes IF v * bars < 5 * total]
        FROM (SELECT *, len(volumes) AS bars, list_sum(volumes) AS total FROM passes)
        WHERE list_max(volumes) * bars >= 5 * total)
    SELECT symbol, rounds, all_bars - len(volumes) AS removed_bars, len(volumes) AS normal_bars,
           list_avg(volumes) AS baseline_volume
    FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY symbol)
"""

DAILY_DASHBOARD = f"""
    SELECT *, {WINDOW_FLAG} AS mutation_check FROM (
        SELECT symbol, bar_date, title, {DAY_AVERAGE} AS avg_by_day, {TREND} AS trend,
               (sum(volume) OVER (PARTITION BY symbol, month(time)))::BIGINT AS total_by_month,
               {WINDOW_START} AS window_start,
               (sum(volume) OVER same_window)::BIGINT AS total_volume,
               avg(volume) OVER same_window AS avg_volume
        FROM {current_daily()} LEFT JOIN listings USING (symbol)
        WINDOW same_window AS (PARTITION BY symbol, {WINDOW_START}))
"""

VOLUME_ROLLUP = f"""
    WITH bars AS (
        SELECT symbol, volume, coalesce(board, 'unknown') AS board,
               coalesce(sector, 'unknown') AS sector, date_trunc('month', time)::DATE AS month_start
        FROM {current_daily("volume >= 0")} LEFT JOIN listings USING (symbol))
    SELECT (3 - bit_count(grouping(board, sector, month_start)))::INT AS depth,
           board, sector, month_start, count(*) AS bars, count(DISTINCT symbol) AS symbols,
           sum(volume)::BIGINT AS total_volume
    FROM bars GROUP BY ROLLUP (board, sector, month_start) HAVING count(*) > 0
"""

MONTHLY_VOLUME_CHANGE = f"""
    WITH months AS (
        SELECT symbol, date_trunc('month', time)::DATE AS month_start,
               sum(volume)::BIGINT AS total_volume
        FROM {current_daily("volume >= 0")} GROUP BY ALL)
    SELECT m.*, m.total_volume / nullif(last_month.total_volume, 0) AS month_ratio,
           m.total_volume / nullif(last_year.total_volume, 0) AS year_ratio,
           rank() OVER (PARTITION BY m.month_start ORDER BY m.total_volume DESC) AS volume_rank
    FROM months m
    LEFT JOIN months last_month
        ON last_month.symbol = m.symbol
        AND last_month.month_start = m.month_start - INTERVAL 1 MONTH
    LEFT JOIN months last_year
        ON last_year.symbol = m.symbol AND last_year.month_start = m.month_start - INTERVAL 1 YEAR
"""

INTRADAY_VOLUME_PROFILE = f"""
    SELECT *, total_volume / nullif(sum(total_volume) OVER (PARTITION BY symbol), 0) AS volume_share
    FROM (
        SELECT symbol, (hour(time) * 60 + minute(time) // 15 * 15)::INT AS slot_minute,
               count(*) AS bars, sum(volume)::BIGINT AS total_volume,
               median(volume::DOUBLE) AS median_volume
        FROM {current_intraday("volume >= 0")} GROUP BY ALL)
"""
