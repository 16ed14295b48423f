"""DuckDB SQL fragments shared by the reference queries."""

from barlytics.schemas import BAR_FIELDS, BAR_VALUE_COLUMNS, PRICE_COLUMNS

# Detect NaN via a string cast: DuckDB optimizes isnan() away when Parquet statistics show a
# finite range.
TREND = """
    CASE WHEN open IS NULL OR close IS NULL THEN NULL
         WHEN open < close AND close::VARCHAR NOT LIKE '%nan' THEN 'Up' ELSE 'Down' END"""
DAY_AVERAGE = "(open + high + low + close)::DOUBLE / 4"
AVERAGE_PRICE = "(open::DOUBLE + high::DOUBLE + low::DOUBLE + close::DOUBLE) / 4"
BAR_ID = "strftime(time, '%Y%m%d')"
WINDOW_START = "time_bucket(INTERVAL 5 DAY, time, TIMESTAMP '1970-01-01')"
WINDOW_BOUNDS = (
    f"{WINDOW_START} AS window_start, {WINDOW_START} + INTERVAL 5 DAY AS window_end"
)
WINDOW_VOLUME = "sum(volume)::BIGINT AS total_volume, avg(volume) AS avg_volume"
WINDOW_FLAG = "coalesce(total_volume >= 5 * avg_volume, false)"
BY_DATE = "PARTITION BY symbol ORDER BY bar_date"


def has_valid_prices(*columns: str) -> str:
    return " AND ".join(
        f"isfinite({name}) AND {name} > 0" for name in columns or PRICE_COLUMNS
    )


def placed(table: str, predicate: str = "true") -> str:
    return f"(SELECT * FROM {table} WHERE symbol IS NOT NULL AND time IS NOT NULL AND {predicate})"


def current_daily(predicate: str = "true", table: str = "daily_bars") -> str:
    return f"""(
        SELECT *, time::DATE AS bar_date FROM {placed(table, predicate)}
        QUALIFY row_number() OVER (PARTITION BY symbol, time::DATE ORDER BY seq DESC) = 1)"""


def current_intraday(predicate: str = "true") -> str:
    return f"""(
        SELECT * FROM {placed("intraday_bars", predicate)}
        QUALIFY row_number() OVER (PARTITION BY symbol, time ORDER BY seq DESC) = 1)"""


def five_day_windows(bars: str) -> str:
    return f"""(
        SELECT *, {WINDOW_FLAG} AS mutation_check FROM (
            SELECT symbol, {WINDOW_BOUNDS}, count(*) AS bars, {WINDOW_VOLUME}
            FROM {bars} GROUP BY ALL))"""


def last_watermark(bars: str) -> str:
    return f"(SELECT max(time) - INTERVAL 1 MINUTE FROM {bars})"


def closed_windows(bars: str) -> str:
    return f"(SELECT * FROM {five_day_windows(bars)} WHERE window_end <= {last_watermark(bars)})"


DAILY_BARS = placed("daily_bars")
INTRADAY_BARS = placed("intraday_bars")

DAILY_RETURNS = f"""(
    SELECT symbol, bar_date, close::DOUBLE / open::DOUBLE - 1 AS move
    FROM {current_daily(has_valid_prices("open", "close"))})"""

_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def cast_bar_values(time: str, prices: list[str], volume: str) -> str:
    """Build a select list that casts string expressions to the time and OHLCV columns."""
    price_casts = ", ".join(
        f"""CASE WHEN regexp_full_match(trim({expr}, ' '), '{_NUMBER_PATTERN}|NaN')
                 THEN try_cast(trim({expr}, ' ') AS FLOAT) END AS {name}"""
        for name, expr in zip(PRICE_COLUMNS, prices)
    )
    return rf"""
        CASE WHEN regexp_full_match(
                trim({time}, ' '), '\d{{4}}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
             THEN try_cast(trim({time}, ' ') AS TIMESTAMP) END AS time,
        {price_casts},
        CASE WHEN regexp_full_match(trim({volume}, ' '), '{_NUMBER_PATTERN}')
             THEN try_cast(trunc(try_cast(trim({volume}, ' ') AS DECIMAL(38, 18))) AS BIGINT)
             END AS volume"""


ALL_VALUES_PARSED = " AND ".join(f"{name} IS NOT NULL" for name in BAR_VALUE_COLUMNS)

PARSED_LINES = f"""(
    SELECT *, {BAR_ID} AS id, {ALL_VALUES_PARSED} AS is_good FROM (
        SELECT request_id, line_no,
               {cast_bar_values("cells[1]", [f"cells[{i}]" for i in range(2, 6)], "cells[6]")}
        FROM (SELECT DISTINCT * FROM vendor_rows)))"""

DOWNLOADED_BARS = f"""(
    SELECT * FROM {PARSED_LINES} JOIN history_requests USING (request_id)
    WHERE is_good AND time::DATE
        BETWEEN coalesce(start_date, DATE '2024-01-01')
            AND coalesce(end_date, requested_at::DATE))"""

_JSON_NUMBER_TYPES = "'DOUBLE', 'BIGINT', 'UBIGINT'"
_JSON_PRICES = ", ".join(
    f"""CASE WHEN json_type(body, '{name}') IN ({_JSON_NUMBER_TYPES})
                  AND (body ->> '{name}') NOT ILIKE '%inf%'
             THEN try_cast(body ->> '{name}' AS FLOAT) END AS {name}"""
    for name in PRICE_COLUMNS
)
_HAS_UNPARSED_FIELD = " OR ".join(
    f"json_type(body, '{name}') <> 'NULL' AND {name} IS NULL" for name in BAR_FIELDS
)

DECODED_MESSAGES = rf"""(
    WITH texts AS (SELECT *, try(decode(value)) AS text FROM topic_messages),
    objects AS (
        SELECT *, if(json_valid(text) AND regexp_matches(text, '^\s*\{{'), text, NULL) AS body
        FROM texts),
    fields AS (
        SELECT *, decode(key) AS symbol,
            CASE WHEN regexp_matches(body ->> 'time', '^\d{{4}}-\d\d-\d\d$')
                 THEN try_cast(body ->> 'time' AS TIMESTAMP)
                 WHEN regexp_matches(body ->> 'time', '^\d{{4}}-\d\d-\d\d[ T].*[Z+-]')
                 THEN timezone('UTC', try_cast(body ->> 'time' AS TIMESTAMPTZ))
                 WHEN regexp_matches(body ->> 'time', '^\d{{4}}-\d\d-\d\d[ T]')
                 THEN try_cast(body ->> 'time' AS TIMESTAMP) END AS time,
            {_JSON_PRICES},
            CASE WHEN json_type(body, 'volume') IN ('BIGINT', 'UBIGINT')
                 THEN try_cast(body ->> 'volume' AS BIGINT) END AS volume,
            CASE WHEN json_type(body, 'id') IN ('VARCHAR', {_JSON_NUMBER_TYPES})
                 THEN body ->> 'id' END AS id
        FROM objects)
    SELECT *, CASE WHEN value IS NULL OR regexp_full_match(text, '\s*') THEN 'empty'
                   WHEN body IS NULL THEN 'malformed'
                   WHEN {_HAS_UNPARSED_FIELD} THEN 'mistyped' ELSE 'ok' END AS status
    FROM fields)"""

ACCEPTED_MESSAGES = f"""(
    SELECT * FROM {DECODED_MESSAGES}
    WHERE status = 'ok' AND symbol IS NOT NULL AND time IS NOT NULL AND id IS NOT NULL)"""

LATEST_MESSAGES = f"""(
    SELECT * FROM {ACCEPTED_MESSAGES}
    QUALIFY row_number() OVER (
        PARTITION BY symbol, id ORDER BY appended_at DESC, partition_no DESC, log_offset DESC
    ) = 1)"""
