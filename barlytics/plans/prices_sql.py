"""DuckDB reference queries for the jobs in :mod:`barlytics.plans.prices`."""

from barlytics.plans.shared_sql import (
    AVERAGE_PRICE,
    BY_DATE,
    TREND,
    current_daily,
    current_intraday,
    placed,
    has_valid_prices,
)

CANDLE = """
    first(open ORDER BY time, seq) AS open, max(high) AS high, min(low) AS low,
    last(close ORDER BY time, seq) AS close, sum(volume)::BIGINT AS volume"""

_CLOSES = f"""(
    SELECT symbol, bar_date, close::DOUBLE AS close, row_number() OVER ({BY_DATE}) AS bar_no
    FROM {current_daily(has_valid_prices("close"))})"""

DAILY_BARS_FROM_INTRADAY = f"""
    SELECT symbol, strftime(day, '%Y%m%d') AS id, day::TIMESTAMP AS time, * EXCLUDE (symbol, day)
    FROM (SELECT symbol, time::DATE AS day, {CANDLE}, count(*) AS bars
          FROM {current_intraday(has_valid_prices())} GROUP BY ALL)
"""

MONTHLY_CANDLES = f"""
    SELECT * EXCLUDE (days, up_days), {AVERAGE_PRICE} AS avg_price, {TREND} AS trend, days, up_days
    FROM (SELECT symbol, date_trunc('month', time)::DATE AS month_start, {CANDLE},
                 count(*) AS days, count(*) FILTER (open < close) AS up_days
          FROM {current_daily(has_valid_prices())} GROUP BY ALL)
"""

CHART_DOWNSAMPLE = f"""
    SELECT symbol, time, date_trunc('hour', time) AS hour_start, close,
           row_number() OVER (same_hour ORDER BY time) = 1 AS is_first,
           row_number() OVER (same_hour ORDER BY time DESC) = 1 AS is_last,
           row_number() OVER (same_hour ORDER BY close DESC, time) = 1 AS is_highest,
           row_number() OVER (same_hour ORDER BY close, time) = 1 AS is_lowest
    FROM {current_intraday(has_valid_prices("close"))}
    WINDOW same_hour AS (PARTITION BY symbol, date_trunc('hour', time))
    QUALIFY is_first OR is_last OR is_highest OR is_lowest
"""

FILLED_CLOSES = f"""
    WITH bars AS {current_daily(has_valid_prices("close"))},
    days AS (
        SELECT symbol, calendar_date
        FROM (SELECT symbol, min(bar_date) AS first_date, max(bar_date) AS last_date
              FROM bars GROUP BY symbol)
        JOIN trading_calendar ON is_open AND calendar_date BETWEEN first_date AND last_date)
    SELECT d.symbol, calendar_date AS bar_date, b.bar_date AS source_date, close,
           if(b.bar_date < calendar_date, 0, volume) AS volume,
           b.bar_date < calendar_date AS is_filled
    FROM days d ASOF JOIN bars b ON d.symbol = b.symbol AND calendar_date >= b.bar_date
"""

SPLIT_ADJUSTED_BARS = f"""
    WITH bars AS {current_daily(has_valid_prices(), "unadjusted_bars")},
    notices AS (
        SELECT * FROM corporate_actions WHERE symbol IS NOT NULL AND ex_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY symbol, ex_date ORDER BY seq DESC) = 1),
    closes AS (
        SELECT symbol, ex_date, arg_max(close::DOUBLE, bar_date) FILTER (bar_date < ex_date) AS c
        FROM notices JOIN bars USING (symbol) GROUP BY ALL HAVING ex_date <= max(bar_date)),
    actions AS (
        SELECT symbol, ex_date, if({has_valid_prices("split_ratio")}, split_ratio, 1) AS ratio,
               if(cash_dividend > 0 AND cash_dividend < c, 1 - cash_dividend / c, 1) AS discount
        FROM notices JOIN closes USING (symbol, ex_date)),
    factors AS (
        SELECT bars.symbol, bar_date, coalesce(product(ratio), 1) AS split_factor,
               coalesce(product(discount), 1) AS dividend_factor
        FROM bars LEFT JOIN actions ON actions.symbol = bars.symbol AND bar_date < ex_date
        GROUP BY ALL)
    SELECT factors.*, open::DOUBLE * dividend_factor / split_factor AS adj_open,
           high::DOUBLE * dividend_factor / split_factor AS adj_high,
           low::DOUBLE * dividend_factor / split_factor AS adj_low,
           close::DOUBLE * dividend_factor / split_factor AS adj_close,
           volume * split_factor AS adj_volume
    FROM factors JOIN bars USING (symbol, bar_date)
"""

TREND_STREAKS = f"""
    WITH runs AS (
        SELECT *, max(bar_date) OVER (PARTITION BY symbol) AS last_date,
               row_number() OVER ({BY_DATE})
                   - row_number() OVER (PARTITION BY symbol, trend ORDER BY bar_date) AS run
        FROM (SELECT symbol, bar_date, {TREND} AS trend
              FROM {current_daily("open IS NOT NULL AND close IS NOT NULL")}))
    SELECT symbol, min(bar_date) AS start_date, max(bar_date) AS end_date, trend,
           count(*) AS days, bool_or(bar_date = last_date) AS is_current
    FROM runs GROUP BY symbol, trend, run
"""

MOVING_AVERAGE_BANDS = f"""
    SELECT *, if(count(*) OVER twenty = 20, avg(avg_price) OVER twenty, NULL) AS moving_average,
           moving_average + 2 * stddev_pop(avg_price) OVER twenty AS upper_band,
           moving_average - 2 * stddev_pop(avg_price) OVER twenty AS lower_band
    FROM (SELECT symbol, bar_date, {AVERAGE_PRICE} AS avg_price FROM {current_daily(has_valid_prices())})
    WINDOW twenty AS ({BY_DATE} ROWS 19 PRECEDING)
"""

AVERAGE_CROSSOVERS = f"""
    WITH means AS (
        SELECT *, avg(close) OVER ({BY_DATE} ROWS 4 PRECEDING) AS fast_average,
               avg(close) OVER ({BY_DATE} ROWS 19 PRECEDING) AS slow_average,
               if(fast_average > slow_average, 'Up', 'Down') AS trend
        FROM {_CLOSES})
    SELECT symbol, bar_date, trend, fast_average, slow_average FROM means
    QUALIFY bar_no > 20 AND trend <> lag(trend) OVER ({BY_DATE})
"""

MAX_DRAWDOWN = f"""
    WITH closes AS (SELECT *, max(close) OVER ({BY_DATE}) AS peak FROM {_CLOSES}),
    troughs AS (
        SELECT *, 1 - close / peak AS fall FROM closes
        QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fall DESC, bar_date) = 1)
    SELECT t.symbol, fall AS max_drawdown,
           min(c.bar_date) FILTER (fall > 0 AND c.close = t.peak) AS peak_date,
           min(t.bar_date) FILTER (fall > 0) AS trough_date,
           min(c.bar_date) FILTER (fall > 0 AND c.close >= t.peak AND c.bar_date > t.bar_date)
               AS recovery_date
    FROM troughs t JOIN closes c USING (symbol) GROUP BY ALL
"""

RELATIVE_STRENGTH = f"""
    WITH RECURSIVE changes AS MATERIALIZED (
        SELECT *, greatest(change, 0) AS gain, greatest(-change, 0) AS loss
        FROM (SELECT *, close - lag(close) OVER ({BY_DATE}) AS change FROM {_CLOSES})),
    smoothed AS (
        SELECT symbol, max(bar_date) AS bar_date, max(bar_no) AS bar_no,
               avg(gain) AS gains, avg(loss) AS losses
        FROM changes WHERE bar_no BETWEEN 2 AND 15 GROUP BY symbol HAVING count(*) = 14
        UNION ALL
        SELECT c.symbol, c.bar_date, c.bar_no, (13 * gains + gain) / 14, (13 * losses + loss) / 14
        FROM smoothed s JOIN changes c ON c.symbol = s.symbol AND c.bar_no = s.bar_no + 1)
    SELECT symbol, bar_date, if(gains + losses = 0, 50, 100 * gains / (gains + losses)) AS rsi
    FROM smoothed
"""

TREND_SWINGS = f"""
    WITH RECURSIVE closes AS MATERIALIZED {_CLOSES},
    walk AS (
        SELECT symbol, bar_no, bar_date, true AS rising, bar_date AS extreme_date, close AS extreme
        FROM closes WHERE bar_no = 1
        UNION ALL
        SELECT symbol, bar_no, bar_date, rising <> reverses,
               if(extends OR reverses, bar_date, extreme_date),
               if(extends OR reverses, close, extreme)
        FROM (
            SELECT c.*, rising, extreme_date, extreme,
                   if(rising, close > extreme, close < extreme) AS extends,
                   if(rising, close <= 0.95::DOUBLE * extreme, close >= 1.05::DOUBLE * extreme)
                       AS reverses
            FROM walk w JOIN closes c ON c.symbol = w.symbol AND c.bar_no = w.bar_no + 1))
    SELECT w.symbol, w.extreme_date AS bar_date, w.extreme::FLOAT AS close,
           if(w.rising, 'peak', 'trough') AS kind, later.bar_date AS confirmed_on
    FROM walk w JOIN walk later ON later.symbol = w.symbol AND later.bar_no = w.bar_no + 1
    WHERE later.rising <> w.rising
"""

EXPONENTIAL_AVERAGES = f"""
    WITH RECURSIVE closes AS MATERIALIZED (
        SELECT symbol, time, close::DOUBLE AS close,
               row_number() OVER (PARTITION BY symbol ORDER BY time) AS bar_no
        FROM {current_intraday(has_valid_prices("close"))}),
    means AS (
        SELECT symbol, time, bar_no, close AS ema_12, close AS ema_26 FROM closes WHERE bar_no = 1
        UNION ALL
        SELECT c.symbol, c.time, c.bar_no,
               (2 * close + 11 * ema_12) / 13, (2 * close + 25 * ema_26) / 27
        FROM means m JOIN closes c ON c.symbol = m.symbol AND c.bar_no = m.bar_no + 1)
    SELECT symbol, time, ema_12, ema_26 FROM means
"""

RUNNING_VWAP = f"""
    SELECT symbol, time, (sum(volume) OVER so_far)::BIGINT AS day_volume,
           sum({AVERAGE_PRICE} * volume) OVER so_far / nullif(day_volume, 0) AS vwap
    FROM {current_intraday(has_valid_prices() + " AND volume >= 0")}
    WINDOW so_far AS (PARTITION BY symbol, time::DATE ORDER BY time)
"""

CHANGE_SINCE_CLOSE = f"""
    SELECT i.seq, i.symbol, i.time, i.close, d.time::DATE AS previous_date,
           d.close AS previous_close, i.close::DOUBLE / d.close::DOUBLE - 1 AS price_change
    FROM {placed("intraday_bars", has_valid_prices("close"))} i
    LEFT JOIN {placed("daily_bars", has_valid_prices("close"))} d
        ON d.symbol = i.symbol AND d.time::DATE < i.time::DATE AND d.received_at <= i.received_at
    QUALIFY row_number() OVER (PARTITION BY i.seq ORDER BY d.time::DATE DESC, d.seq DESC) = 1
"""
