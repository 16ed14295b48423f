"""Event-time windows. All are half-open and aligned relative to 1970-01-01 UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Volume window duration, and the watermark delay allowed for late data before a window closes.
VOLUME_WINDOW = "5 days"
ALLOWED_LATENESS = "1 minute"


def tumbling_window(duration: str = VOLUME_WINDOW) -> Column:
    """Assign each bar to a single tumbling window. Spark drops bars with a null time."""
    return F.window("time", duration)


def sliding_window(
    duration: str = VOLUME_WINDOW, slide_duration: str = "1 day"
) -> Column:
    """Assign each bar to all windows containing it. A window starts every ``slide_duration``."""
    return F.window("time", duration, slide_duration)


def trading_week() -> Column:
    """Return a weekly window starting on Monday, offset 4 days because the epoch is a Thursday."""
    return F.window("time", "7 days", startTime="4 days")


def window_bounds() -> list[Column]:
    """Flatten the ``window`` struct into start and end columns that tables can store."""
    return [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    ]
