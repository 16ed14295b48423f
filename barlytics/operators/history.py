"""Parse downloaded vendor price history and join it to the download requests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.functions.bars import bar_date, bar_id, all_not_null
from barlytics.functions.text import CELL_PARSERS
from barlytics.operators.cleaning import get_latest_daily_bars, get_latest_records
from barlytics.operators.skew import salted_join
from barlytics.operators.slices import SeriesPartitioner
from barlytics.schemas import (
    BAR_FIELDS,
    BAR_VALUE_COLUMNS,
    HISTORY_START,
    MESSAGE_ORDER,
)
from barlytics.workspace import materialize

LINE_KEY = ("request_id", "line_no")

# Ordering columns for deduplication: the latest line for a bar sorts last.
DOWNLOAD_ORDER = ("requested_at", *LINE_KEY)


def _with_typed_bar(df: DataFrame, cells: Mapping[str, Column]) -> DataFrame:
    """Parse string cells into bar columns. ``inline`` stops later filters from re-parsing them."""
    values = F.struct(
        *[CELL_PARSERS[name](cells[name]).alias(name) for name in BAR_VALUE_COLUMNS]
    )
    return df.select("*", F.inline(F.array(values))).withColumn("id", bar_id())


def parse_lines(vendor_rows: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each line's cells into typed columns by position.

    An unparseable cell becomes null, and its line has ``is_good`` false and retains its raw
    ``cells``. With ``strict``, an invalid line fails the job instead.
    """
    cells = {
        name: F.get("cells", index) for index, name in enumerate(BAR_VALUE_COLUMNS)
    }
    lines = _with_typed_bar(vendor_rows, cells).withColumn(
        "is_good", all_not_null(*BAR_VALUE_COLUMNS)
    )
    if strict:
        error_message = F.format_string(
            "request %d has an unconvertible line %d", *LINE_KEY
        )
        lines = lines.filter(F.assert_true("is_good", error_message).isNull())
    invalid_cells = F.when(~F.col("is_good"), F.col("cells")).alias("cells")
    return lines.select(*LINE_KEY, *BAR_FIELDS, "is_good", invalid_cells)


def normalize_lines(vendor_rows: DataFrame, strict: bool = False) -> DataFrame:
    """Parse lines with :func:`parse_lines` and drop exact duplicates."""
    return parse_lines(vendor_rows, strict).distinct()


def normalize_records(records: DataFrame) -> DataFrame:
    """Parse each record's named fields, derive its id and drop exact duplicates.

    A record with no symbol or an unparseable field has ``is_good`` false and retains its ``bar``.
    """
    parsed = _with_typed_bar(
        records, {name: F.col("bar")[name] for name in BAR_VALUE_COLUMNS}
    )
    parsed = parsed.withColumn("is_good", all_not_null("symbol", *BAR_VALUE_COLUMNS))
    invalid_bar = F.when(~F.col("is_good"), F.col("bar")).alias("bar")
    return parsed.select(
        "record_id", "symbol", *BAR_FIELDS, "is_good", invalid_bar
    ).distinct()


def _in_requested_range(date: Column) -> Column:
    """Check whether ``date`` is in the requested range. The end defaults to the request date."""
    return date.between(
        F.coalesce("start_date", F.lit(HISTORY_START)),
        F.coalesce("end_date", F.to_date("requested_at")),
    )


def get_downloaded_bars(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Return valid lines within their request's date range, with the request's symbol."""
    joined = salted_join(
        lines.filter("is_good"), requests, ["request_id"], spread_by="line_no"
    )
    return joined.filter(_in_requested_range(bar_date())).select(
        "symbol", *BAR_FIELDS, *DOWNLOAD_ORDER
    )


def serve_requests(requests: DataFrame, daily_feed: DataFrame) -> DataFrame:
    """Return the latest version of each daily bar matching a request's symbol and date range."""
    # If the symbol list is small enough to broadcast, Spark runs the semi join before deduplicating.
    requested_symbols = requests.select("symbol").distinct()
    bars = get_latest_daily_bars(daily_feed).join(
        requested_symbols, "symbol", "left_semi"
    )
    joined = salted_join(requests, bars, ["symbol"], spread_by="request_id")
    return joined.filter(_in_requested_range(F.col("bar_date"))).select(
        "request_id", "symbol", *BAR_VALUE_COLUMNS, bar_id().alias("id")
    )


def find_revisions(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Return bars whose close or volume changed since the previous download.

    If a download has duplicate dates, the last line is used.
    """
    valid_lines = lines.filter("is_good")
    dated_lines = valid_lines.select(
        *LINE_KEY, bar_date().alias("bar_date"), "close", "volume"
    )
    downloads = materialize(
        get_latest_records(dated_lines, ["request_id", "bar_date"], ["line_no"])
        .drop("line_no")
        .join(requests.select("request_id", "symbol", "requested_at"), "request_id")
    )
    partitioner = SeriesPartitioner.plan(
        downloads, ["symbol", "bar_date"], ["requested_at", "request_id"]
    )
    lag_columns = {
        f"previous_{name}": F.lag(name).over(partitioner.within)
        for name in ("request_id", "close", "volume")
    }
    return (
        partitioner.looking_back(downloads, 1, **lag_columns)
        .filter("close != previous_close OR volume != previous_volume")
        .select(
            "symbol",
            "bar_date",
            "request_id",
            "previous_request_id",
            "close",
            "previous_close",
            "volume",
            "previous_volume",
        )
    )


def find_unpublished_changes(downloaded: DataFrame, published: DataFrame) -> DataFrame:
    """Return the latest download of each bar, unless it matches the latest published message.

    ``change`` is ``new`` if the bar is missing from the topic, or ``restated`` if it differs.
    """
    key_columns = ["symbol", "id"]
    values = F.struct(*BAR_VALUE_COLUMNS)
    latest_published = get_latest_records(published, key_columns, MESSAGE_ORDER).select(
        *key_columns, values.alias("on_topic")
    )
    change_type = F.when(F.col("on_topic").isNull(), "new").otherwise("restated")
    return (
        get_latest_records(downloaded, key_columns, DOWNLOAD_ORDER)
        .join(latest_published, key_columns, "left")
        .filter(~values.eqNullSafe(F.col("on_topic")))
        .select("symbol", *BAR_FIELDS, change_type.alias("change"))
    )
