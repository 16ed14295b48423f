"""DuckDB reference queries for the jobs in :mod:`barlytics.plans.loads`."""

from barlytics.plans.shared_sql import current_intraday

_BAR = "struct_pack(time, open, high, low, close, volume) AS bar"
_KEYED_BARS = (
    f"(SELECT *, {_BAR} FROM daily_bars WHERE symbol IS NOT NULL AND id IS NOT NULL)"
)
_ARCHIVED_BARS = f"(SELECT symbol, id, test, {_BAR} FROM archived_bars)"

KEYED_UPSERT = f"""
    WITH incoming AS (SELECT symbol, id, arg_max(bar, seq) AS bar FROM {_KEYED_BARS} GROUP BY ALL),
    merged AS (
        SELECT symbol, id, coalesce(i.bar, s.bar) AS bar, test,
               CASE WHEN s.bar IS NULL THEN 'inserted' WHEN i.bar IS NULL THEN 'kept'
                    WHEN i.bar IS NOT DISTINCT FROM s.bar THEN 'unchanged'
                    ELSE 'updated' END AS action
        FROM incoming i FULL JOIN {_ARCHIVED_BARS} s USING (symbol, id))
    SELECT symbol, id, bar.*, if(action IN ('inserted', 'updated'), 'test', test) AS test, action
    FROM merged
"""

INSERT_NEW_BARS = f"""
    WITH offered AS (
        SELECT *, first(bar) OVER same_key AS first_bar, row_number() OVER same_key AS turn
        FROM (SELECT *, {_BAR} FROM daily_bars)
        WINDOW same_key AS (PARTITION BY symbol, id ORDER BY seq))
    SELECT seq, symbol, id,
           CASE WHEN symbol IS NULL OR id IS NULL THEN 'no_key'
                WHEN s.bar IS NOT NULL THEN 'already_stored'
                WHEN turn > 1 THEN 'repeat' ELSE 'inserted' END AS outcome,
           CASE outcome WHEN 'already_stored' THEN o.bar IS DISTINCT FROM s.bar
                        WHEN 'repeat' THEN o.bar IS DISTINCT FROM first_bar END AS differs
    FROM offered o LEFT JOIN {_ARCHIVED_BARS} s USING (symbol, id)
"""

BAR_VERSIONS = f"""
    WITH marked AS (
        SELECT *, bar IS DISTINCT FROM lag(bar) OVER (same_key ORDER BY seq) AS begins,
               row_number() OVER (same_key ORDER BY seq) AS turn, count(*) OVER same_key AS turns
        FROM {_KEYED_BARS} WINDOW same_key AS (PARTITION BY symbol, id))
    SELECT symbol, id, (row_number() OVER in_order)::INT AS version, bar.*,
           received_at AS valid_from, lead(received_at) OVER in_order AS valid_to,
           coalesce(lead(turn) OVER in_order, turns + 1) - turn AS arrivals
    FROM marked WHERE begins WINDOW in_order AS (PARTITION BY symbol, id ORDER BY seq)
"""

ARCHIVE_BY_MONTH = f"""
    SELECT date_trunc('month', time)::DATE AS month_start, count(*) AS bars,
           count(DISTINCT symbol) AS symbols, min(time) AS first_time, max(time) AS last_time,
           sum(volume)::BIGINT AS total_volume
    FROM {current_intraday()} GROUP BY ALL
"""

DATABASE_STREAM_SINK = """
    SELECT seq, symbol, time,
           if(isfinite(open), open, NULL) AS open, if(isfinite(high), high, NULL) AS high,
           if(isfinite(low), low, NULL) AS low, if(isfinite(close), close, NULL) AS close,
           volume, id
    FROM daily_bars
"""
