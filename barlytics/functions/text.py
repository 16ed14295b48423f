"""Strict parsers from strings to bar values. Invalid input becomes null.

Spark's casts are too permissive for a data feed (they accept ``1f``, ``inf`` or just a year), so
each cast is guarded by a regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"\d{4}-\d\d-\d\d"
_VENDOR_TIME = rf"{_DATE}( \d\d:\d\d:\d\d)?"
_ISO_TIME = rf"{_DATE}([ T]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?"
_NUMBER = r"[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?"


def matches_fully(text: Column, pattern: str) -> Column:
    """Check that the entire string matches the pattern, without ignoring a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_time(cell: Column) -> Column:
    """Parse a valid date with an optional time of day in whole seconds."""
    text = F.trim(cell)
    return F.when(matches_fully(text, _VENDOR_TIME), text.try_cast("timestamp"))


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 date or date-time, in the session time zone unless it has an offset."""
    # The cast only accepts an offset after the seconds, so insert them if missing.
    with_seconds = F.regexp_replace(text, r"\A(.{16})(?=[Z+-])", "$1:00")
    timestamp = F.coalesce(
        text.try_cast("timestamp"), with_seconds.try_cast("timestamp")
    )
    return F.when(matches_fully(text, _ISO_TIME), timestamp)


def parse_price(cell: Column) -> Column:
    """Parse a decimal number or ``NaN`` as a 32-bit float."""
    text = F.trim(cell)
    return F.when(matches_fully(text, f"{_NUMBER}|NaN"), text.try_cast("float"))


def parse_volume(cell: Column) -> Column:
    """Parse a decimal number as a bigint, truncating toward zero. Return null on overflow.

    The result is never converted through a double, which would lose precision above 2^53.
    """
    text = F.trim(cell)
    integer_part = F.substring_index(text, ".", 1).try_cast("bigint")
    magnitude = F.abs(text.try_cast("double"))
    decimal_value = F.when(magnitude < 0.5, 0).when(
        magnitude < 1e19, text.try_cast("decimal(38,19)")
    )
    return F.when(matches_fully(text, r"[+-]?\d++\.?\d*+"), integer_part).when(
        matches_fully(text, _NUMBER), decimal_value.try_cast("bigint")
    )


def parse_whole_number(text: Column) -> Column:
    """Parse a decimal number with an optional exponent, if it is exactly a 64-bit integer.

    A number is an integer if its last non-zero digit precedes the decimal point after applying the
    exponent. This is checked on the string, since any cast would round away a tiny fraction.
    """
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(text, r"\A(-?)(\d++)\.?(\d*+)[eE]?(.*)", group)
        for group in (1, 2, 3, 4)
    )
    digits = F.rtrim(F.concat(integer_part, fraction), F.lit("0"))
    shift = F.when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
    trailing_zeros = F.length(integer_part) + shift - F.length(digits)
    expanded = F.concat(sign, digits, F.repeat(F.lit("0"), trailing_zeros.cast("int")))
    return F.when(digits == "", 0).when(
        trailing_zeros.between(0, 18), expanded.try_cast("bigint")
    )


CELL_PARSERS = {
    "time": parse_time,
    "open": parse_price,
    "high": parse_price,
    "low": parse_price,
    "close": parse_price,
    "volume": parse_volume,
}
