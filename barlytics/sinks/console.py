"""Console sink for monitoring the micro-batches of a running stream."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barlytics.files import make_numbered_path
from barlytics.workspace import cached

DEFAULT_MAX_ROWS = 20


def print_batch(
    batch_df: DataFrame,
    batch_no: int,
    output_dir: str,
    max_rows: int = DEFAULT_MAX_ROWS,
) -> int:
    """Print a batch's row count and first rows without truncating values, and return the count.

    Spark's console sink collects the entire batch just to show a few rows. Here, executors write
    all rows as JSON Lines to a new subdirectory of ``output_dir``, whose path is also printed.
    """
    path = make_numbered_path(output_dir, batch_no)
    with cached(batch_df):
        batch_df.write.json(path, ignoreNullFields=False)
        row_count = batch_df.count()
        print(f"Batch {batch_no}: {row_count} rows, all of them in {path}")
        batch_df.show(max_rows, truncate=False)
    return row_count
