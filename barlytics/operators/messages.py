"""Serialize and deserialize bars as keyed JSON messages, in batch or streaming queries."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.functions import payload
from barlytics.functions.bars import bar_id, all_not_null
from barlytics.schemas import BAR_FIELDS


def encode(bars: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Serialize each bar to a binary ``key`` and ``value``, preceded by the columns in ``keep``."""
    key = F.col("symbol").cast("binary")
    value = payload.serialize_bar().cast("binary")
    return bars.select(*keep, key.alias("key"), value.alias("value"))


@cache
def _bar(repair: bool) -> Column:
    """Build the bar parsing expression. Cached because building it takes hundreds of JVM calls."""
    text, cells = F.col("_text"), F.col("_cells")
    parsed = payload.parse_bar_json(text, repair)
    return F.when(cells.isNull(), parsed).otherwise(
        payload.parse_canonical_fields(cells)
    )


def decode(
    messages: DataFrame, symbol: str | None = None, repair: bool = False
) -> DataFrame:
    """Add ``symbol``, the parsed bar fields and a ``status`` to each message. No rows are dropped.

    The status is ``empty`` for a null or blank value, ``malformed`` for anything else that is not
    one JSON object, ``mistyped`` when a field has the wrong type, and otherwise ``ok``. A mistyped
    field is null while the others keep their values. The symbol defaults to the message key.

    With ``repair``, quoted numbers and whole-number volumes such as ``3.0`` are accepted.
    """
    text = F.col("_text")
    status = (
        F.when(F.col("mistyped"), "mistyped")
        .when(~F.col("mistyped"), "ok")
        .when(F.col("value").isNull() | ~text.rlike(r"\S"), "empty")
        .otherwise("malformed")
    )
    return (
        messages.select("*", payload.try_decode_utf8("value").alias("_text"))
        .select("*", payload.split_canonical_json(text).alias("_cells"))
        .select("*", _bar(repair).alias("_bar"))
        # After a plain projection, the optimizer would copy the parsing into every later filter.
        .select("*", F.inline_outer(F.array("_bar")))
        .select(
            *messages.columns,
            (F.lit(symbol) if symbol else F.col("key").cast("string")).alias("symbol"),
            *BAR_FIELDS,
            status.alias("status"),
        )
    )


def validate_messages(messages: DataFrame, symbol: str | None = None) -> DataFrame:
    """Decode messages and add a rejection ``reason``, which is null for valid messages.

    Only rejected messages keep their ``key`` and ``value``, for repair.
    """
    reason = (
        F.when(F.col("status") == "empty", "empty")
        .when(F.col("status") != "ok", "corrupt")
        .when(F.col("symbol").isNull(), "no_symbol")
        .when(F.col("time").isNull(), "no_time")
        .when(F.col("id").isNull(), "no_id")
    )
    validated = decode(messages, symbol).withColumn("reason", reason).drop("status")
    is_rejected = F.col("reason").isNotNull()
    return validated.withColumns(
        {name: F.when(is_rejected, F.col(name)) for name in ("key", "value")}
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the bars from valid messages, with each message's position in the topic."""
    return validated.filter(F.col("reason").isNull()).drop("key", "value", "reason")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the raw invalid messages with their rejection reason."""
    return validated.filter(F.col("reason").isNotNull()).drop("symbol", *BAR_FIELDS)


def repair_rejected_messages(rejected_messages: DataFrame) -> DataFrame:
    """Re-decode rejected messages with all unambiguous repairs and add an ``is_usable`` flag.

    In addition to the repairs in :func:`decode`, a missing id is derived from the bar's date.
    """
    bars = decode(rejected_messages, repair=True).withColumn(
        "id", F.coalesce("id", bar_id())
    )
    is_usable = (F.col("status") == "ok") & all_not_null("symbol", "time")
    return bars.withColumn("is_usable", is_usable).drop("status")
