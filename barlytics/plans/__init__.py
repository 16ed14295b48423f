"""Runnable jobs that connect sources, operators and sinks.

A job is a function of ``(spark, data_dir)`` that returns its result as a DataFrame. ``data_dir``
contains the input tables described in :mod:`barlytics.schemas`. Jobs that write output also take
``out_dir`` and resume when rerun with the same directory; if it is omitted, they use a temporary
directory. Streaming jobs process all available input and return, unless given an ``interval`` at
which to poll for new data.

Each module has a companion ``*_sql`` module with equivalent DuckDB queries. The tests validate job
output against those queries.
"""
