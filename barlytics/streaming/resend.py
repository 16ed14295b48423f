"""Repair rejected messages and resend each at most once.

A resent message carries its original partition and offset in an extra JSON field that consumers
ignore. The target topic itself therefore records what has been resent, so there is no separate
state for a crash to leave inconsistent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics import schemas
from barlytics.functions import payload
from barlytics.operators import messages
from barlytics.sinks.table import Store, TableSpec
from barlytics.sources.topics import Topic
from barlytics.workspace import materialize

ORIGIN_COLUMNS = ["partition_no", "log_offset"]
HELD_MESSAGES = TableSpec(
    "held_messages", f"{schemas.MESSAGE_SCHEMA}, reason string", tuple(ORIGIN_COLUMNS)
)

_ORIGIN_FIELD = "resent_from struct<partition_no: bigint, log_offset: bigint>"
_MICROSECOND_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def read_resent_messages(spark: SparkSession, topic: Topic) -> DataFrame:
    """Return each resent message's ``key`` and ``value`` with its original partition and offset."""
    json_text = payload.try_decode_utf8("value")
    candidates_df = topic.read(spark).filter(json_text.contains('"resent_from"'))
    origin = F.from_json(json_text, _ORIGIN_FIELD)["resent_from"]
    resent_df = candidates_df.select(
        *[origin[name].alias(name) for name in ORIGIN_COLUMNS], "key", "value"
    )
    return resent_df.dropna(subset=ORIGIN_COLUMNS).distinct()


def resend_repaired(
    spark: SparkSession, source: Topic, target: Topic, store: Store
) -> None:
    """Send repaired messages to ``target`` and upsert unrepairable ones into ``held_messages``.

    The source and target may be the same topic.
    """
    rejected_df = messages.rejected(messages.validate_messages(source.read(spark)))
    pending_df = rejected_df.join(
        read_resent_messages(spark, target), ORIGIN_COLUMNS, "left_anti"
    )
    # Materialize before sending, or a retried stage could read this run's own messages.
    repaired_df = materialize(messages.repair_rejected_messages(pending_df))
    store.table(HELD_MESSAGES).upsert(repaired_df.filter("NOT is_usable"))
    value = payload.serialize_bar(
        F.struct(*ORIGIN_COLUMNS).alias("resent_from"),
        time_format=_MICROSECOND_TIME_FORMAT,
    )
    valid_df = repaired_df.filter("is_usable").withColumn("value", value.cast("binary"))
    target.send(valid_df, schemas.MESSAGE_ORDER)
