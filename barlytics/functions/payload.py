"""Serialize and parse bars as JSON message payloads.

    {"time": "2024-03-05 00:00:00", "open": 21.4, "high": 21.9, "low": 21.35, "close": 21.7,
     "volume": 48200, "id": "20240305"}

Nearly all messages use this canonical layout and take a fast path that splits on quotes, which is
much cheaper than parsing. Other payloads fall back to the JSON parser. Fields are read as variants
because the typed reader is too permissive: it accepts a numeric time or a quoted ``"NaN"``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlytics.functions.bars import TIME_FORMAT, any_of, all_finite
from barlytics.functions.text import matches_fully, parse_iso_time, parse_whole_number
from barlytics.schemas import BAR_FIELDS, PRICE_COLUMNS

_INTEGER = r"-?(?:0|[1-9]\d{0,17})"
_CANONICAL_VALUE_PATTERNS = {
    "time": r'"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"',
    **dict.fromkeys(PRICE_COLUMNS, rf"{_INTEGER}(?:\.\d++)?"),
    "volume": _INTEGER,
    "id": r'"\d++"',
}
_CANONICAL_FIELDS_PATTERN = ", ?".join(
    f'"{name}": ?{pattern}' for name, pattern in _CANONICAL_VALUE_PATTERNS.items()
)

_VARIANT_SCHEMA = (
    f"array<struct<{', '.join(f'{name}: variant' for name in BAR_FIELDS)}>>"
)
_STRING_SCHEMA = ", ".join(f"{name} string" for name in BAR_FIELDS)

JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"

# A literal that overflows to infinity when parsed, keeping the captured sign.
_INFINITY_REPLACEMENT = r":$1\1e999,"

# Group 1 is the text before the next unquoted value, skipping whole strings. Group 2 is the value.
_NEXT_UNQUOTED_VALUE = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\w.+-]++)*+)([\w.+-]++)'


def serialize_bar(*extra_cols: Column, time_format: str = TIME_FORMAT) -> Column:
    """Serialize the bar fields and any ``extra_cols`` as a JSON object, including null fields."""
    options = {
        "timestampFormat": time_format,
        "timeZone": "UTC",
        "ignoreNullFields": "false",
    }
    payload = F.to_json(F.struct(*BAR_FIELDS, *extra_cols), options)
    # Spark quotes NaN and infinities, but the wire format requires a number or an unquoted NaN.
    unquoted = F.regexp_replace(
        F.regexp_replace(payload, ':"NaN",', ":NaN,"),
        ':"(-?)Infinity",',
        _INFINITY_REPLACEMENT,
    )
    return F.when(all_finite(*PRICE_COLUMNS), payload).otherwise(unquoted)


def try_decode_utf8(name: str) -> Column:
    """Decode a binary column as UTF-8, returning null if the bytes are invalid."""
    return F.try_validate_utf8(F.col(name).cast("string"))


def split_canonical_json(payload: Column) -> Column:
    """Split a canonical payload on double quotes. Return null for any other layout."""
    return F.when(
        matches_fully(payload, rf"\{{{_CANONICAL_FIELDS_PATTERN}\}}"),
        F.split(payload, '"'),
    )


def parse_canonical_fields(parts: Column) -> Column:
    """Parse :func:`split_canonical_json` output into a struct of bar fields and ``mistyped``."""

    def extract_number(index: int) -> Column:
        return F.substring_index(F.substr(parts[index], F.lit(2)), ",", 1)

    time = parts[3].try_cast("timestamp")
    return F.struct(
        time.alias("time"),
        *[
            extract_number(index).cast("float").alias(name)
            for index, name in zip((6, 8, 10, 12), PRICE_COLUMNS)
        ],
        extract_number(14).cast("bigint").alias("volume"),
        parts[17].alias("id"),
        time.isNull().alias("mistyped"),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` through a lambda so ``value`` is evaluated once rather than per reference."""
    return F.transform(F.array(value), func)[0]


def parse_bar_json(payload: Column, repair: bool = False) -> Column:
    """Parse a payload into a struct of bar fields and ``mistyped``.

    Return null unless the payload is exactly one JSON object. With ``repair``, also accept quoted
    numbers, and integer volumes written with a decimal point or exponent.
    """
    # The parser ignores trailing content after an object. To detect it, wrap the payload in an
    # array and append a sentinel. The sentinel is the payload's own hash, so it cannot be forged.
    sentinel = F.md5(payload)
    wrapped = F.concat(F.lit("["), payload, F.lit(',{"id":"'), sentinel, F.lit('"}]'))
    parsed_variants = F.from_json(
        wrapped, _VARIANT_SCHEMA, {"allowSingleQuotes": "false"}
    )
    # Parsing loses the raw text of unquoted values, so quote them and parse again as strings.
    parsed_strings = F.from_json(
        F.regexp_replace(payload, _NEXT_UNQUOTED_VALUE, '$1"$2"'), _STRING_SCHEMA
    )

    def validate_and_cast(elements: Column) -> Column:
        has_sentinel = (F.size(elements) == 2) & (
            F.get(elements, 1)["id"].try_cast("string") == sentinel
        )
        variants = F.get(elements, 0)
        fields = _evaluate_once(
            parsed_strings,
            lambda raw_values: _cast_variant_fields(variants, raw_values, repair),
        )
        return F.when(has_sentinel & variants.isNotNull(), fields)

    return _evaluate_once(parsed_variants, validate_and_cast)


def _cast_variant_fields(variants: Column, raw_values: Column, repair: bool) -> Column:
    field_types = {name: F.schema_of_variant(variants[name]) for name in BAR_FIELDS}

    def has_type(name: str, type_pattern: str) -> Column:
        return field_types[name].rlike(f"^({type_pattern})")

    def cast_price(name: str) -> Column:
        is_unquoted = has_type(name, "BIGINT|DECIMAL|DOUBLE")
        is_number = matches_fully(raw_values[name], JSON_NUMBER)
        is_price = (is_number & (is_unquoted | repair)) | (
            is_unquoted & (raw_values[name] == "NaN")
        )
        return F.when(is_price, raw_values[name].try_cast("float"))

    volume = F.when(
        has_type("volume", "BIGINT"), raw_values["volume"].try_cast("bigint")
    )
    if repair:
        is_number = matches_fully(raw_values["volume"], JSON_NUMBER)
        volume = volume.when(is_number, parse_whole_number(raw_values["volume"]))
    fields = {
        "time": parse_iso_time(raw_values["time"]),
        **{name: cast_price(name) for name in PRICE_COLUMNS},
        "volume": volume,
        "id": F.when(
            has_type("id", "STRING") | matches_fully(raw_values["id"], JSON_NUMBER),
            raw_values["id"],
        ),
    }
    has_failed_cast = any_of(
        value.isNull()
        & raw_values[name].isNotNull()
        & ~field_types[name].eqNullSafe("VOID")
        for name, value in fields.items()
    )
    field_cols = [value.alias(name) for name, value in fields.items()]
    return F.struct(*field_cols, has_failed_cast.alias("mistyped"))
