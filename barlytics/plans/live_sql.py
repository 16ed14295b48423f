"""DuckDB reference queries for :mod:`barlytics.plans.live` jobs after all input is processed."""

from barlytics.plans.prices_sql import CANDLE
from barlytics.plans.shared_sql import (
    DAILY_BARS,
    INTRADAY_BARS,
    TREND,
    WINDOW_START,
    WINDOW_VOLUME,
    closed_windows,
    last_watermark,
    placed,
    has_valid_prices,
)
from barlytics.plans.volume_sql import with_spikes

CANDLES_STREAM = f"""
    WITH usable AS {placed("intraday_bars", has_valid_prices())}
    SELECT *, {TREND} AS trend FROM (
        SELECT symbol, time_bucket(INTERVAL 15 MINUTE, time) AS window_start, {CANDLE},
               count(*) AS bars
        FROM usable GROUP BY ALL)
    WHERE window_start + INTERVAL 15 MINUTE <= {last_watermark("usable")}
"""

SLIDING_VOLUME_STREAM = f"""
    SELECT symbol, window_start, window_start + INTERVAL 5 DAY AS window_end, count(*) AS bars,
           {WINDOW_VOLUME}, max(volume) AS max_volume
    FROM (SELECT *, (time::DATE - unnest([0, 1, 2, 3, 4]))::TIMESTAMP AS window_start FROM {DAILY_BARS})
    WHERE window_start + INTERVAL 5 DAY <= {last_watermark(DAILY_BARS)} GROUP BY ALL
"""

TRADING_BURSTS_STREAM = f"""
    WITH pauses AS (
        SELECT *, time > lag(time) OVER (PARTITION BY symbol ORDER BY time) + INTERVAL 30 MINUTE
            AS paused
        FROM {INTRADAY_BARS})
    SELECT symbol, min(time) AS first_time, max(time) AS last_time, count(*) AS bars,
           sum(volume)::BIGINT AS total_volume
    FROM (SELECT *, count(*) FILTER (paused) OVER (PARTITION BY symbol ORDER BY time) AS burst
          FROM pauses)
    GROUP BY symbol, burst HAVING max(time) + INTERVAL 30 MINUTE <= {last_watermark(INTRADAY_BARS)}
"""

DISTINCT_BARS_STREAM = f"""
    SELECT DISTINCT symbol, time, open, high, low, close, volume, id FROM {DAILY_BARS}
"""

BARS_WITH_WINDOW_STATS = f"""
    SELECT seq, symbol, time, volume, window_start, window_end, total_volume, avg_volume
    FROM (SELECT *, {WINDOW_START} AS window_start FROM {INTRADAY_BARS})
    JOIN {closed_windows(INTRADAY_BARS)} USING (symbol, window_start)
"""

DISTINCT_WINDOWS = f"SELECT * EXCLUDE (bars) FROM {closed_windows(DAILY_BARS)}"

RANGE_BREACH_STREAM = f"""
    WITH ranges AS (
        SELECT DISTINCT symbol, time::DATE AS day, low AS day_low, high AS day_high
        FROM daily_bars WHERE isfinite(high) AND 0 < low AND low <= high)
    SELECT seq, i.symbol, time, close, day_low, day_high
    FROM intraday_bars i JOIN ranges r ON r.symbol = i.symbol AND day = time::DATE
    WHERE isfinite(close) AND (close < day_low OR close > day_high)
"""

LATEST_BAR_STREAM = f"""
    SELECT symbol, seq, time, open, close, volume, {TREND} AS trend,
           count(*) OVER (PARTITION BY symbol) AS bars_seen
    FROM {INTRADAY_BARS}
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY time DESC, seq DESC) = 1
"""

SECTOR_VOLUME_STREAM = f"""
    SELECT coalesce(sector, 'unknown') AS sector, time::DATE AS bar_date, count(*) AS bars,
           count(*) FILTER ({TREND} = 'Up') AS up_bars, sum(volume)::BIGINT AS total_volume
    FROM {INTRADAY_BARS} LEFT JOIN listings USING (symbol) GROUP BY ALL
"""

VOLUME_LEADERS_STREAM = f"""
    SELECT (row_number() OVER (ORDER BY sum(volume) DESC, symbol))::INT AS place, symbol,
           sum(volume)::BIGINT AS total_volume, count(*) AS bars
    FROM {INTRADAY_BARS} WHERE volume >= 0 GROUP BY symbol QUALIFY place <= 20
"""

CORRECTED_MONTHLY_VOLUME_STREAM = f"""
    SELECT symbol, year(time)::INT AS year, month(time)::INT AS month,
           count(*) FILTER (counts) AS days,
           (sum(volume) FILTER (counts))::BIGINT AS total_by_month,
           count(*) FILTER (NOT counts) AS superseded
    FROM (SELECT *, seq = max(seq) OVER (PARTITION BY symbol, time::DATE) AS counts FROM {DAILY_BARS})
    GROUP BY ALL
"""

VOLUME_SPIKE_STREAM = f"""
    WITH advancing AS (
        SELECT * FROM {INTRADAY_BARS} WHERE volume >= 0
        QUALIFY coalesce(time > max(time) OVER (
            PARTITION BY symbol ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), true))
    SELECT seq, symbol, time, volume, baseline_volume
    FROM {with_spikes("advancing", "PARTITION BY symbol ORDER BY seq")} WHERE is_spike
"""

SILENT_SYMBOLS_STREAM = """
    SELECT symbol, received_at AS silent_since,
           lead(received_at) OVER (PARTITION BY symbol ORDER BY received_at) AS resumed_at
    FROM (SELECT DISTINCT symbol, received_at FROM daily_bars WHERE symbol IS NOT NULL)
    QUALIFY coalesce(resumed_at, max(received_at) OVER ()) > received_at + INTERVAL 120 HOUR
"""

MICRO_BATCH_TRIGGER = f"""
    SELECT symbol, month(time)::INT AS month, sum(volume)::BIGINT AS total_by_month
    FROM {DAILY_BARS} GROUP BY ALL
"""
