"""DuckDB reference queries for the jobs in :mod:`barlytics.plans.ingest`.

Number formatting can vary in messages, so the ``*_FIELDS`` queries omit the raw message text.
"""

from barlytics.plans.shared_sql import (
    ALL_VALUES_PARSED,
    BAR_ID,
    DAILY_BARS,
    DECODED_MESSAGES,
    DOWNLOADED_BARS,
    PARSED_LINES,
    current_daily,
    cast_bar_values,
)
from barlytics.schemas import PRICE_COLUMNS

HISTORY_SCAN = f"""
    SELECT request_id, symbol, time, open, high, low, close, volume, {BAR_ID} AS id
    FROM history_requests JOIN {current_daily()} USING (symbol)
    WHERE bar_date
        BETWEEN coalesce(start_date, DATE '2024-01-01') AND coalesce(end_date, requested_at::DATE)
"""

NORMALIZE_BARS = f"SELECT * FROM {PARSED_LINES}"

BARS_FROM_RECORDS = f"""
    SELECT *, {BAR_ID} AS id FROM (
        SELECT record_id, symbol,
               {cast_bar_values("bar.time", [f"bar.{name}" for name in PRICE_COLUMNS], "bar.volume")}
        FROM (SELECT DISTINCT * FROM bar_records))
    WHERE symbol IS NOT NULL AND {ALL_VALUES_PARSED}
"""

ENCODE_BARS_FIELDS = """
    SELECT seq, symbol AS key, date_trunc('second', time) AS time,
           open, high, low, close, volume, id
    FROM daily_bars
"""

DECODE_BARS = f"""
    SELECT partition_no, log_offset, symbol, time, open, high, low, close, volume, id, status
    FROM {DECODED_MESSAGES}
"""

PUBLISH_HISTORY_FIELDS = f"""
    SELECT symbol AS key, time, open, high, low, close, volume, id FROM {DOWNLOADED_BARS}
"""

TOPIC_PUBLISH = f"""
    SELECT symbol, date_trunc('second', time) AS time, open, high, low, close, volume, id
    FROM {DAILY_BARS}
"""

TOPIC_SOURCE = """
    SELECT partition_no, log_offset, appended_at, hex(key) AS key, hex(value) AS value
    FROM topic_messages
"""
