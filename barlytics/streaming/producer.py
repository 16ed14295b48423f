"""Producer that publishes downloaded price history to a topic as bar messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from barlytics.operators import history, messages
from barlytics.sinks.table import Store, TableSpec
from barlytics.sources.tables import read_table
from barlytics.sources.topics import Topic
from barlytics.workspace import cached, materialize

# Cells are serialized as a JSON array for compatibility with every store.
BAD_LINES = TableSpec(
    "bad_lines", "request_id bigint, line_no bigint, cells string", history.LINE_KEY
)

# Sort orders for publishing a symbol's bars. Both send a bar's versions in download order. With
# DATE_ORDER, a date's latest download wins even if it moved the bar to an earlier hour.
TIME_ORDER = ("time", *history.DOWNLOAD_ORDER)
DATE_ORDER = ("id", *history.DOWNLOAD_ORDER)


def publish_downloads(
    spark: SparkSession,
    history_dir: str,
    topic: Topic,
    store: Store,
    strict: bool = False,
    changes_only: bool = False,
    order: Sequence[str] = TIME_ORDER,
) -> None:
    """Publish every valid downloaded line that matches its request.

    ``history_dir`` contains ``history_requests`` and ``vendor_rows``. Malformed lines are written to
    the store's ``bad_lines`` table or, with ``strict``, fail the job before anything is published.

    Volume totals count every message, so republishing the history inflates them. If the topic
    already contains bars, use ``changes_only`` to publish only new or restated ones.
    """
    requests = read_table(spark, history_dir, "history_requests")
    vendor_rows = read_table(spark, history_dir, "vendor_rows")
    with cached(history.normalize_lines(vendor_rows, strict)) as lines:
        bad_lines = lines.filter("NOT is_good").withColumn("cells", F.to_json("cells"))
        store.table(BAD_LINES).upsert(bad_lines)
        bars = history.get_downloaded_bars(lines, requests)
        if changes_only:
            published_bars = messages.accepted(
                messages.validate_messages(topic.read(spark))
            )
            bars, order = history.find_unpublished_changes(bars, published_bars), (
                "time",
            )
        # Materialize before publishing. Otherwise sampling for the sort would recompute the joins,
        # and a retried stage could read this run's own messages.
        bars = materialize(bars)
    topic.publish(bars, order)
