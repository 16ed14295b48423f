"""Merge a feed into a bar table keyed by symbol and id, and build each key's version history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.functions.bars import all_not_null
from barlytics.operators.cleaning import get_latest_records
from barlytics.operators.prices import FEED_TAG, TAG_COLUMN
from barlytics.operators.skew import HotKeys
from barlytics.operators.slices import SeriesPartitioner
from barlytics.schemas import BAR_VALUE_COLUMNS

BAR_KEY = ["symbol", "id"]


def has_key() -> Column:
    return all_not_null(*BAR_KEY)


def _value_struct() -> Column:
    """Pack a bar's values into a struct for null-safe comparison. NaN always equals NaN."""
    return F.struct(*BAR_VALUE_COLUMNS)


def upsert_latest(
    archive: DataFrame, feed: DataFrame, tag: str = FEED_TAG
) -> DataFrame:
    """Return the archive with the feed's latest bar for each key upserted.

    ``action`` is ``inserted``, ``updated``, ``unchanged``, or ``kept`` if the key is absent from
    the feed. Inserted and updated rows are tagged with ``tag``.
    """
    source = get_latest_records(feed.filter(has_key()), BAR_KEY).select(
        *BAR_KEY, _value_struct().alias("incoming")
    )
    target = archive.select(*BAR_KEY, _value_struct().alias("stored"), TAG_COLUMN)
    action = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("incoming").isNull(), "kept")
        .when(F.col("incoming") == F.col("stored"), "unchanged")
        .otherwise("updated")
    )
    is_upserted = F.col("action").isin("inserted", "updated")
    return (
        target.join(source, BAR_KEY, "full")
        .withColumns({"action": action, "bar": F.coalesce("incoming", "stored")})
        .withColumn(TAG_COLUMN, F.when(is_upserted, tag).otherwise(F.col(TAG_COLUMN)))
        .select(*BAR_KEY, "bar.*", TAG_COLUMN, "action")
    )


def classify_inserts(archive: DataFrame, feed: DataFrame) -> DataFrame:
    """Classify feed rows as if inserted in arrival order under a unique key constraint.

    ``outcome`` is ``no_key``, ``already_stored``, ``repeat`` or ``inserted``. For a duplicate key,
    ``differs`` indicates whether the values differ from the stored or first inserted row.
    """
    first_values = [F.min_by(name, "seq").alias(name) for name in BAR_VALUE_COLUMNS]
    first_arrivals = (
        feed.filter(has_key())
        .groupBy(*BAR_KEY)
        .agg(F.min("seq").alias("first_seq"), F.struct(*first_values).alias("first"))
    )
    key_lookup = first_arrivals.join(
        archive.select(*BAR_KEY, _value_struct().alias("stored")), BAR_KEY, "left"
    )
    outcome = (
        F.when(~has_key(), "no_key")
        .when(F.col("stored").isNotNull(), "already_stored")
        .when(F.col("seq") > F.col("first_seq"), "repeat")
        .otherwise("inserted")
    )
    is_duplicate = F.col("outcome").isin("already_stored", "repeat")
    return (
        HotKeys.find(feed, BAR_KEY)
        .join(feed, key_lookup, spread_by="seq", how="left")
        .withColumn("outcome", outcome)
        .withColumn(
            "differs",
            F.when(is_duplicate, _value_struct() != F.coalesce("stored", "first")),
        )
        .select(*feed.columns, "outcome", "differs")
    )


def build_version_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with every version of each bar and its validity period.

    A version starts when a row differs from the previous one. A resend only increments ``arrivals``.
    """
    df = feed.filter(has_key())
    partitioner = SeriesPartitioner.plan(df, BAR_KEY, ["seq"])
    has_changed = (
        ~F.lag(_value_struct()).over(partitioner.within).eqNullSafe(_value_struct())
    )
    df = partitioner.looking_back(df, 1, begins=has_changed)
    df = partitioner.running_sums(df, version=F.col("begins").cast("int"))

    # A row that starts a version also closes the previous one, so explode it into both groups.
    closes_previous = F.col("begins") & (F.col("version") > 1)
    df = df.withColumn(
        "back", F.explode(F.sequence(F.lit(0), closes_previous.cast("int")))
    )
    is_in_version = F.col("back") == 0

    def get_initial_value(name: str) -> Column:
        return F.max(F.when(is_in_version & F.col("begins"), F.col(name)))

    version = (F.col("version") - F.col("back")).cast("int").alias("version")
    return df.groupBy(*BAR_KEY, version).agg(
        *[get_initial_value(name).alias(name) for name in BAR_VALUE_COLUMNS],
        get_initial_value("received_at").alias("valid_from"),
        F.max(F.when(~is_in_version, F.col("received_at"))).alias("valid_to"),
        F.count_if(is_in_version).alias("arrivals"),
    )
