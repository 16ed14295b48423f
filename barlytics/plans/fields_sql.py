"""DuckDB reference queries for the jobs in :mod:`barlytics.plans.fields`."""

from barlytics.plans import shared_sql
from barlytics.plans.shared_sql import ACCEPTED_MESSAGES, DAILY_BARS, TREND

PAYLOAD_TEXT = (
    "SELECT partition_no, log_offset, try(decode(value)) AS payload FROM topic_messages"
)

FLATTEN_PAYLOAD = f"""
    SELECT partition_no, log_offset, symbol, time, open, high, low, close, volume, id
    FROM {ACCEPTED_MESSAGES}
"""

TAG_BARS = "SELECT * EXCLUDE (received_at), 'test' AS test FROM daily_bars"

EVENT_TIME_CAST = "SELECT seq, time, epoch_us(time) AS epoch_micros FROM daily_bars"

BAR_ID = f"SELECT seq, symbol, time, id, {shared_sql.BAR_ID} AS bar_id FROM daily_bars"

BAR_DATE = "SELECT seq, symbol, time, time::DATE AS bar_date FROM intraday_bars"

BAR_MONTH = "SELECT seq, symbol, time, month(time)::INT AS month FROM daily_bars"

TREND_LABEL = (
    f"SELECT seq, symbol, id, time, open, close, {TREND} AS trend FROM daily_bars"
)

SPIKE_FLAG = f"""
    SELECT seq, symbol, volume, avg(volume) OVER (PARTITION BY symbol) AS avg_volume,
           coalesce(volume >= 5 * avg_volume, false) AS is_spike
    FROM {DAILY_BARS}
"""

TUMBLING_WINDOW = f"""
    SELECT seq, symbol, time, {shared_sql.WINDOW_BOUNDS} FROM daily_bars WHERE time IS NOT NULL
"""

WINDOW_BOUNDS = f"""
    SELECT {shared_sql.WINDOW_BOUNDS}, count(DISTINCT time::DATE) AS dates, count(*) AS bars
    FROM daily_bars WHERE time IS NOT NULL GROUP BY ALL
"""
