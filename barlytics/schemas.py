"""Explicit schemas for the input tables. Schemas are never inferred from files or messages."""

import datetime as dt

PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_VALUE_COLUMNS = ("time", *PRICE_COLUMNS, "volume")
BAR_FIELDS = (*BAR_VALUE_COLUMNS, "id")

# Volume is a bigint because a heavily traded symbol can exceed 2^31 units in a day.
BAR_SCHEMA = "time timestamp, open float, high float, low float, close float, volume bigint, id string"

# One row per received version of a bar. seq is unique, and a higher seq is a newer version.
FEED_SCHEMA = f"seq bigint, symbol string, {BAR_SCHEMA}, received_at timestamp"

# The key is the symbol and the value is the bar as a JSON object, both in UTF-8.
MESSAGE_SCHEMA = "partition_no bigint, log_offset bigint, appended_at timestamp, key binary, value binary"

# Sort columns that order messages from earliest to latest.
MESSAGE_ORDER = ("appended_at", "partition_no", "log_offset")

# The `test` column holds a tag identifying the load that wrote the row.
ARCHIVE_SCHEMA = (
    "symbol string, id string, time timestamp, open float, high float, low float, close float, "
    "volume bigint, test string"
)

# Default start date for history requests.
HISTORY_START = dt.date(2024, 1, 1)

TABLE_SCHEMAS = {
    "daily_bars": FEED_SCHEMA,
    "intraday_bars": FEED_SCHEMA,
    "unadjusted_bars": FEED_SCHEMA,
    "corporate_actions": (
        "seq bigint, symbol string, ex_date date, split_ratio double, cash_dividend double, "
        "received_at timestamp"
    ),
    "topic_messages": MESSAGE_SCHEMA,
    "archived_bars": ARCHIVE_SCHEMA,
    "history_requests": (
        "request_id bigint, symbol string, source string, start_date date, end_date date, "
        "requested_at timestamp"
    ),
    "vendor_rows": "request_id bigint, line_no bigint, cells array<string>",
    "bar_records": (
        "record_id bigint, symbol string, bar struct<time: string, open: string, high: string, "
        "low: string, close: string, volume: string, note: string>"
    ),
    "listings": (
        "symbol string, title string, board string, sector string, peer_group_id bigint, "
        "listed_on date, delisted_on date"
    ),
    "trading_calendar": "calendar_date date, is_open boolean, closed_for string",
}
