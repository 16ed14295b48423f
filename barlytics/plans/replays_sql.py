"""DuckDB reference queries for the jobs in :mod:`barlytics.plans.replays`."""

from barlytics.plans.shared_sql import (
    DAILY_BARS,
    WINDOW_BOUNDS,
    closed_windows,
    current_daily,
    five_day_windows,
    last_watermark,
)


def _arrival_batch_ctes(period: str) -> str:
    """Build the ``arrivals``, ``batches`` and ``surviving`` (not dropped as late) CTEs.

    The final batch has no data and only advances the watermark.
    """
    return f"""
        arrivals AS (
            SELECT *, {WINDOW_BOUNDS},
                   dense_rank() OVER (ORDER BY date_trunc('{period}', received_at)) - 1 AS batch_no
            FROM {DAILY_BARS}),
        batches AS (
            SELECT *, lag(watermark) OVER (ORDER BY batch_no) AS previous_watermark FROM (
                SELECT 0 AS batch_no, NULL AS watermark
                UNION ALL
                SELECT batch_no + 1, max(max(time)) OVER (ORDER BY batch_no) - INTERVAL 1 MINUTE
                FROM arrivals GROUP BY batch_no)),
        surviving AS (
            SELECT * FROM arrivals JOIN batches USING (batch_no)
            WHERE coalesce(window_end > previous_watermark, true))"""


_WINDOW_CLOSE_BATCHES = """(
    SELECT symbol, window_start, window_end, bars, min(batch_no) AS batch_no
    FROM (SELECT symbol, window_start, window_end, count(*) AS bars FROM surviving GROUP BY ALL)
    JOIN batches ON watermark >= window_end GROUP BY ALL)"""

HISTORY_BACKFILL = f"SELECT * FROM {closed_windows(current_daily())}"

LATE_DATA = f"""
    WITH {_arrival_batch_ctes("month")}
    SELECT * EXCLUDE (mutation_check)
    FROM {five_day_windows("(SELECT symbol, time, volume FROM surviving)")}
    WHERE window_end <= {last_watermark(DAILY_BARS)}
"""

VOLUME_BY_MONTH_UPDATES = f"""
    SELECT batch_month, symbol, month,
           (sum(volume) OVER (PARTITION BY symbol, month ORDER BY batch_month))::BIGINT
               AS total_by_month
    FROM (SELECT date_trunc('month', received_at)::DATE AS batch_month, symbol,
                 month(time)::INT AS month, sum(volume) AS volume
          FROM {DAILY_BARS} GROUP BY ALL)
"""

WATERMARK = f"WITH {_arrival_batch_ctes('quarter')} SELECT * EXCLUDE (bars) FROM {_WINDOW_CLOSE_BATCHES}"

OUTPUT_MODES = f"""
    WITH {_arrival_batch_ctes("year")},
    sent AS (
        SELECT 'append' AS output_mode, batch_no, bars FROM {_WINDOW_CLOSE_BATCHES}
        UNION ALL
        SELECT 'update', batch_no,
               sum(count(*)) OVER (PARTITION BY symbol, window_start ORDER BY batch_no)
        FROM surviving GROUP BY symbol, window_start, batch_no
        UNION ALL
        SELECT 'complete', b.batch_no, count(*)
        FROM arrivals a JOIN (SELECT DISTINCT batch_no FROM arrivals) b ON a.batch_no <= b.batch_no
        GROUP BY symbol, window_start, b.batch_no)
    SELECT output_mode, batch_no, count(*) AS rows_sent, sum(bars)::BIGINT AS bars_covered
    FROM sent GROUP BY ALL
"""
