"""DuckDB reference queries for the jobs in :mod:`barlytics.plans.market`."""

from barlytics.plans.shared_sql import (
    BY_DATE,
    DAILY_RETURNS,
    TREND,
    current_daily,
    has_valid_prices,
)


def _pair_correlations_by(column: str, min_days: int) -> str:
    return f"""(
        WITH listed AS (SELECT * FROM {DAILY_RETURNS} JOIN listings USING (symbol))
        SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, {column}, count(*) AS common_days,
               if(min(a.move) < max(a.move) AND min(b.move) < max(b.move),
                  corr(a.move, b.move), NULL) AS correlation,
               count(*) FILTER ((a.move > 0) = (b.move > 0)) AS same_trend_days
        FROM listed a JOIN listed b USING ({column}, bar_date)
        WHERE a.symbol < b.symbol GROUP BY ALL HAVING count(*) >= {min_days})"""


MARKET_BREADTH = f"""
    WITH days AS (
        SELECT bar_date, count(*) FILTER (trend = 'Up') AS up_symbols,
               count(*) FILTER (trend = 'Down') AS down_symbols,
               coalesce(sum(volume) FILTER (trend = 'Up'), 0)::BIGINT AS up_volume,
               coalesce(sum(volume) FILTER (trend = 'Down'), 0)::BIGINT AS down_volume
        FROM (SELECT *, {TREND} AS trend
              FROM {current_daily("open IS NOT NULL AND close IS NOT NULL")})
        GROUP BY bar_date)
    SELECT *, up_symbols / (up_symbols + down_symbols) AS up_share,
           (sum(up_symbols - down_symbols) OVER (ORDER BY bar_date))::BIGINT AS advance_decline
    FROM days
"""

TOP_MOVERS = f"""
    WITH changes AS (
        SELECT *, close::DOUBLE / lag(close::DOUBLE) OVER ({BY_DATE}) - 1 AS price_change
        FROM {current_daily(has_valid_prices("close"))})
    SELECT bar_date, if(price_change > 0, 'gainer', 'loser') AS side,
           (row_number() OVER (
               PARTITION BY bar_date, side ORDER BY abs(price_change) DESC, symbol))::INT AS place,
           symbol, price_change
    FROM changes WHERE price_change <> 0 QUALIFY place <= 10
"""

MARKET_BETA = f"""
    SELECT symbol, count(*) AS days,
           if(min(market) < max(market), regr_intercept(move, market), NULL) AS alpha,
           if(min(market) < max(market), regr_slope(move, market), NULL) AS beta,
           if(min(market) < max(market) AND min(move) < max(move), corr(move, market) ^ 2, NULL)
               AS r_squared
    FROM (SELECT *, avg(move) OVER (PARTITION BY bar_date) AS market FROM {DAILY_RETURNS})
    GROUP BY symbol HAVING count(*) >= 20
"""

TREND_BACKTEST = f"""
    WITH moves AS {DAILY_RETURNS},
    days AS (
        SELECT calendar_date AS bar_date, lag(calendar_date) OVER (ORDER BY calendar_date) AS before
        FROM trading_calendar WHERE is_open),
    earned AS (
        SELECT days.bar_date, count(held.symbol) AS positions,
               count(held.symbol) FILTER (today.move > 0) AS winners,
               coalesce(avg(today.move) FILTER (held.symbol IS NOT NULL), 0) AS strategy_return,
               coalesce(avg(today.move), 0) AS market_return
        FROM days LEFT JOIN moves today ON today.bar_date = days.bar_date
        LEFT JOIN moves held
            ON held.symbol = today.symbol AND held.bar_date = days.before AND held.move > 0
        GROUP BY days.bar_date)
    SELECT *, product(1 + strategy_return) OVER (ORDER BY bar_date) AS strategy_value,
           product(1 + market_return) OVER (ORDER BY bar_date) AS market_value
    FROM earned
"""

PEER_CORRELATIONS = f"SELECT * FROM {_pair_correlations_by('peer_group_id', 20)}"

COMOVEMENT_GROUPS = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS neighbour
        FROM {_pair_correlations_by("sector", 60)} WHERE correlation >= 0.7),
    reachable AS (
        SELECT symbol, symbol AS reached FROM {DAILY_RETURNS} GROUP BY symbol HAVING count(*) >= 60
        UNION
        SELECT r.symbol, neighbour FROM reachable r JOIN links ON links.symbol = reached)
    SELECT symbol, min(reached) AS group_symbol, count(*) AS group_size
    FROM reachable GROUP BY symbol
"""

# The exact set of pairs: ground truth for the approximate similarity search.
ALL_SIMILAR_SYMBOLS = f"""
    WITH units AS (
        SELECT symbol, bar_date, move / sqrt(sum(move * move) OVER whole) AS entry FROM {DAILY_RETURNS}
        WINDOW whole AS (PARTITION BY symbol)
        QUALIFY count(*) OVER whole >= 60 AND bool_or(move <> 0) OVER whole)
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, sum(a.entry * b.entry) AS similarity
    FROM units a JOIN units b USING (bar_date)
    WHERE a.symbol < b.symbol GROUP BY ALL HAVING similarity >= 0.8
"""
