"""DuckDB reference queries for the jobs in :mod:`barlytics.plans.results`."""

from barlytics.plans.shared_sql import (
    ACCEPTED_MESSAGES,
    DAY_AVERAGE,
    DECODED_MESSAGES,
    DOWNLOADED_BARS,
    LATEST_MESSAGES,
    TREND,
    WINDOW_BOUNDS,
    closed_windows,
    last_watermark,
)

AVG_BY_DAY = (
    f"SELECT symbol, id, time, {DAY_AVERAGE} AS avg_by_day FROM {LATEST_MESSAGES}"
)

TREND_BY_DAY = (
    f"SELECT symbol, id, time, open, close, {TREND} AS trend FROM {LATEST_MESSAGES}"
)

VOLUME_BY_MONTH = f"""
    SELECT symbol, month(time)::INT AS month, sum(volume)::BIGINT AS total_by_month
    FROM {ACCEPTED_MESSAGES} GROUP BY ALL
"""

MUTATION_CHECK = f"""
    WITH accepted AS {ACCEPTED_MESSAGES} SELECT * EXCLUDE (bars) FROM {closed_windows("accepted")}
"""

BAR_ARCHIVE = f"""
    WITH incoming AS {LATEST_MESSAGES}
    SELECT symbol, id, time, open, high, low, close, volume, 'test' AS test FROM incoming
    UNION ALL BY NAME
    SELECT * FROM archived_bars ANTI JOIN incoming USING (symbol, id)
"""

REJECTED_MESSAGES = f"""
    SELECT partition_no, log_offset, appended_at,
           CASE WHEN status = 'empty' THEN 'empty' WHEN status <> 'ok' THEN 'corrupt'
                WHEN symbol IS NULL THEN 'no_symbol' WHEN time IS NULL THEN 'no_time'
                WHEN id IS NULL THEN 'no_id' END AS reason,
           coalesce(octet_length(value), 0) AS value_bytes
    FROM {DECODED_MESSAGES} WHERE reason IS NOT NULL
"""

STREAM_FANOUT = f"""
    SELECT 'avg_by_day' AS result_table, symbol, id AS row_key, avg_by_day AS mean
    FROM ({AVG_BY_DAY})
    UNION ALL BY NAME
    SELECT 'trend_by_day' AS result_table, symbol, id AS row_key, trend AS label
    FROM ({TREND_BY_DAY})
    UNION ALL BY NAME
    SELECT 'volume_by_month' AS result_table, symbol, month::VARCHAR AS row_key,
           total_by_month AS total
    FROM ({VOLUME_BY_MONTH})
    UNION ALL BY NAME
    SELECT 'mutation_check' AS result_table, symbol, strftime(window_start, '%Y-%m-%d') AS row_key,
           avg_volume AS mean, total_volume AS total, mutation_check AS flagged
    FROM ({MUTATION_CHECK})
"""

RESULT_TABLES = f"""
    WITH stored AS (
        SELECT result_table, symbol FROM ({STREAM_FANOUT})
        UNION ALL SELECT 'bar_archive', symbol FROM ({BAR_ARCHIVE})),
    tables AS (
        SELECT unnest(
            ['avg_by_day', 'trend_by_day', 'volume_by_month', 'mutation_check', 'bar_archive']
        ) AS result_table)
    SELECT result_table, count(symbol) AS stored_rows, count(DISTINCT symbol) AS symbols
    FROM tables LEFT JOIN stored USING (result_table) GROUP BY ALL
"""

EXPORT_RESULTS = f"""
    WITH exported (result_table, period, symbol, volume) AS (
        SELECT unnest(['avg_by_day', 'trend_by_day']), strftime(time, '%Y-%m'), symbol, NULL
        FROM {LATEST_MESSAGES}
        UNION ALL
        SELECT 'volume_by_month', printf('%02d', month), symbol, total_by_month
        FROM ({VOLUME_BY_MONTH})
        UNION ALL
        SELECT 'mutation_check', strftime(window_start, '%Y-%m'), symbol, total_volume
        FROM ({MUTATION_CHECK}))
    SELECT result_table, period, count(*) AS stored_rows, count(DISTINCT symbol) AS symbols,
           sum(volume)::BIGINT AS total_volume
    FROM exported GROUP BY ALL
"""

HISTORY_TO_RESULTS = f"""
    WITH published AS (
        SELECT *, {WINDOW_BOUNDS}, {TREND} AS trend, row_number() OVER (
            PARTITION BY symbol, id ORDER BY requested_at DESC, request_id DESC, line_no DESC
        ) AS age
        FROM {DOWNLOADED_BARS})
    SELECT symbol, count(DISTINCT id) AS days,
           count(*) FILTER (age = 1 AND trend = 'Up') AS up_days,
           sum(volume)::BIGINT AS total_volume,
           count(DISTINCT window_end) FILTER (window_end <= {last_watermark("published")})
               AS windows
    FROM published GROUP BY symbol
"""

RESTART_RECOVERY = f"""
    WITH accepted AS (
        SELECT *, {WINDOW_BOUNDS}, appended_at < TIMESTAMP '2024-07-10' AS is_early
        FROM {ACCEPTED_MESSAGES}),
    judged AS (
        SELECT *, window_end <= {last_watermark("accepted")} AND (
            is_early OR coalesce(window_end > {last_watermark("accepted WHERE is_early")}, true)
        ) AS is_counted
        FROM accepted)
    SELECT symbol, count(DISTINCT id) AS avg_rows, count(DISTINCT id) AS trend_rows,
           sum(volume)::BIGINT AS month_volume,
           count(DISTINCT window_end) FILTER (is_counted) AS windows,
           (sum(volume) FILTER (is_counted))::BIGINT AS window_volume
    FROM judged GROUP BY symbol
"""
