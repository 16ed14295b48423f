"""DuckDB reference queries for the jobs in :mod:`barlytics.plans.audits`."""

from barlytics.plans.shared_sql import (
    ACCEPTED_MESSAGES,
    BAR_ID,
    DAILY_BARS,
    DOWNLOADED_BARS,
    LATEST_MESSAGES,
    PARSED_LINES,
    WINDOW_BOUNDS,
    has_valid_prices,
)

_QUALITY_RULES = {
    "missing_key": "symbol IS NULL OR time IS NULL OR id IS NULL",
    "missing_value": "list_count([open, high, low, close]) < 4 OR volume IS NULL",
    "bad_price": f"NOT ({has_valid_prices()})",
    "bad_range": """isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
                    AND (high < greatest(open, low, close) OR low > least(open, high, close))""",
    "negative_volume": "volume < 0",
    "wide_volume": "volume > 2147483647",
    "wrong_id": f"id <> {BAR_ID}",
    "unlisted": "symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM listings)",
    "closed_day": """time IS NOT NULL AND time::DATE NOT IN (
                         SELECT calendar_date FROM trading_calendar WHERE is_open)""",
    "repeat": "symbol IS NOT NULL AND time IS NOT NULL AND seq > first_seq",
}

BAR_QUALITY_REPORT = " UNION ALL ".join(
    f"""SELECT '{feed_name}' AS feed, '{rule}' AS rule, count(*) AS checked,
               count(*) FILTER ({failure_condition}) AS failed
        FROM (SELECT *, min(seq) OVER (PARTITION BY symbol, time) AS first_seq FROM {feed_name})"""
    for feed_name in ("daily_bars", "intraday_bars")
    for rule, failure_condition in _QUALITY_RULES.items()
)

BAR_ID_AUDIT = f"""
    SELECT symbol, {BAR_ID} AS bar_id, count(*) AS arrivals, count(DISTINCT time) AS distinct_times,
           count(*) FILTER (id IS DISTINCT FROM {BAR_ID}) AS wrong_ids,
           min(time) AS first_time, max(time) AS last_time
    FROM {DAILY_BARS} GROUP BY ALL HAVING distinct_times > 1 OR wrong_ids > 0
"""

PUBLISH_RECONCILIATION = f"""
    WITH downloaded AS {DOWNLOADED_BARS}, published AS {ACCEPTED_MESSAGES}
    SELECT symbol, id, 'unpublished' AS status, count(*) AS copies
    FROM downloaded ANTI JOIN published USING (symbol, id) GROUP BY ALL
    UNION ALL
    SELECT symbol, id, 'not_downloaded', count(*)
    FROM published ANTI JOIN downloaded USING (symbol, id) GROUP BY ALL
"""

UNPUBLISHED_CHANGES = f"""
    WITH downloaded AS (
        SELECT symbol, time, open, high, low, close, volume, id FROM {DOWNLOADED_BARS}
        QUALIFY row_number() OVER (
            PARTITION BY symbol, id ORDER BY requested_at DESC, request_id DESC, line_no DESC) = 1),
    published AS (SELECT symbol, time, open, high, low, close, volume, id FROM {LATEST_MESSAGES})
    SELECT d.*, if(p.id IS NULL, 'new', 'restated') AS change
    FROM (FROM downloaded EXCEPT FROM published) d LEFT JOIN published p USING (symbol, id)
"""

LATENESS_TRADEOFF = f"""
    WITH arrivals AS (
        SELECT volume, {WINDOW_BOUNDS}, max(time) OVER (ORDER BY seq) AS reached FROM {DAILY_BARS}),
    judged AS (
        SELECT *, window_end <= reached - to_minutes(lateness_minutes) AS is_late
        FROM (SELECT *, unnest([1, 60, 1440, 10080, 43200, 129600]) AS lateness_minutes
              FROM arrivals))
    SELECT lateness_minutes, count(*) AS bars, count(*) FILTER (is_late) AS late_bars,
           coalesce(sum(volume) FILTER (is_late), 0)::BIGINT AS late_volume
    FROM judged GROUP BY ALL
"""

HISTORY_REVISIONS = f"""
    WITH downloads AS (
        SELECT *, time::DATE AS bar_date FROM {PARSED_LINES} JOIN history_requests USING (request_id)
        WHERE is_good QUALIFY line_no = max(line_no) OVER (PARTITION BY request_id, time::DATE))
    SELECT symbol, bar_date, request_id, lag(request_id) OVER same_bar AS previous_request_id,
           close, lag(close) OVER same_bar AS previous_close,
           volume, lag(volume) OVER same_bar AS previous_volume
    FROM downloads
    WINDOW same_bar AS (PARTITION BY symbol, bar_date ORDER BY requested_at, request_id)
    QUALIFY close <> previous_close OR volume <> previous_volume
"""

TOPIC_HEALTH = """
    SELECT partition_no, count(*) AS messages,
           min(log_offset) AS first_offset, max(log_offset) AS last_offset,
           count(*) FILTER (step > 1) AS gaps, count(*) - count(key) AS null_keys,
           count(DISTINCT key) AS distinct_keys, max(key_messages) AS top_key_messages,
           coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes
    FROM (
        SELECT *, count(key) OVER (PARTITION BY partition_no, key) AS key_messages,
               log_offset - lag(log_offset) OVER (PARTITION BY partition_no ORDER BY log_offset)
                   AS step
        FROM topic_messages)
    GROUP BY partition_no
"""

MISSING_TRADING_DAYS = """
    WITH expected AS (
        SELECT symbol, calendar_date,
               row_number() OVER (PARTITION BY symbol ORDER BY calendar_date) AS day_no
        FROM listings JOIN trading_calendar ON is_open AND calendar_date
            BETWEEN coalesce(listed_on, '-infinity') AND coalesce(delisted_on, 'infinity')),
    missing AS (
        SELECT *, day_no - row_number() OVER (PARTITION BY e.symbol ORDER BY day_no) AS run
        FROM expected e
        ANTI JOIN daily_bars b ON b.symbol = e.symbol AND b.time::DATE = calendar_date)
    SELECT symbol, min(calendar_date) AS gap_start, max(calendar_date) AS gap_end,
           count(*) AS missing_days
    FROM missing GROUP BY symbol, run
"""
