"""DuckDB reference queries for the jobs in :mod:`barlytics.plans.learning`.

The ``*_FACTS`` queries return a job's rows without the model's prediction columns.
"""

from barlytics.plans.shared_sql import (
    BY_DATE,
    DAILY_RETURNS,
    TREND,
    current_daily,
    has_valid_prices,
)
from barlytics.plans.volume_sql import with_spikes

NEXT_TREND_FACTS = f"""
    SELECT symbol, bar_date, {TREND} AS trend,
           lag(close::DOUBLE / open::DOUBLE - 1) OVER ({BY_DATE}) AS previous_move
    FROM {current_daily(has_valid_prices("open", "close"))}
    QUALIFY bar_date >= DATE '2024-12-01' AND previous_move IS NOT NULL
"""

VOLUME_FORECAST_FACTS = f"""
    SELECT symbol, bar_date, volume, lag(volume) OVER ({BY_DATE}) AS previous_volume
    FROM {current_daily("volume >= 0")}
    QUALIFY bar_date >= DATE '2024-12-01' AND row_number() OVER ({BY_DATE}) > 5
"""

SPIKE_RISK_FACTS = f"""
    SELECT symbol, bar_date, is_spike,
           lag(volume) OVER ({BY_DATE}) / baseline_volume AS previous_ratio
    FROM {with_spikes(current_daily("volume >= 0"))}
    QUALIFY bar_date >= DATE '2024-12-01' AND has_baseline
"""

SYMBOL_SEGMENTS_FACTS = f"""
    SELECT symbol, avg(ln(1 + volume::DOUBLE)) AS liquidity,
           avg(abs(close::DOUBLE / open::DOUBLE - 1)) AS volatility,
           avg(ln(close::DOUBLE)) AS price_level
    FROM {current_daily(has_valid_prices("open", "close") + " AND volume >= 0")}
    GROUP BY symbol HAVING count(*) >= 5
"""

MARKET_REGIMES_FACTS = f"SELECT symbol, bar_date FROM {DAILY_RETURNS}"

# Regressing each feature on the ones before it leaves three uncorrelated residuals.
BAR_ANOMALY_SCORES = f"""
    WITH shapes AS (
        SELECT symbol, bar_date, ln(close::DOUBLE / open::DOUBLE) AS x,
               ln(high::DOUBLE / low::DOUBLE) AS y,
               ln(1 + volume::DOUBLE) - avg(ln(1 + volume::DOUBLE)) OVER (PARTITION BY symbol) AS z
        FROM {current_daily(has_valid_prices() + " AND volume >= 0")}),
    without_x AS (
        SELECT * REPLACE (
            y - x * regr_slope(y, x) OVER () AS y, z - x * regr_slope(z, x) OVER () AS z)
        FROM shapes),
    residuals AS (SELECT * REPLACE (z - y * regr_slope(z, y) OVER () AS z) FROM without_x)
    SELECT symbol, bar_date,
           (x - avg(x) OVER ()) ^ 2 / var_pop(x) OVER ()
           + (y - avg(y) OVER ()) ^ 2 / var_pop(y) OVER ()
           + (z - avg(z) OVER ()) ^ 2 / var_pop(z) OVER () AS score,
           score > 25 AS is_anomaly
    FROM residuals
"""
