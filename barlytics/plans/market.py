"""Cross-symbol reports: market breadth, top movers and return correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlytics.operators import comovement, market, sketches
from barlytics.sinks.parquet import ParquetStore
from barlytics.sources.tables import read_table
from barlytics.workspace import resolve_output_dir


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing and declining symbols per day, with the cumulative advance-decline line."""
    return market.compute_breadth(read_table(spark, data_dir, "daily_bars"))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each day."""
    return market.find_top_movers(read_table(spark, data_dir, "daily_bars"))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta against the equal-weighted daily market return."""
    return market.compute_betas(read_table(spark, data_dir, "daily_bars"))


def trend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding each day's Up symbols through the next trading day against the market."""
    return market.backtest_trend_following(
        read_table(spark, data_dir, "daily_bars"),
        read_table(spark, data_dir, "trading_calendar"),
    )


def peer_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise return correlations within each peer group."""
    return comovement.peer_pairs(
        read_table(spark, data_dir, "daily_bars"),
        read_table(spark, data_dir, "listings"),
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of symbols with correlated returns within each sector."""
    return comovement.linked_groups(
        read_table(spark, data_dir, "daily_bars"),
        read_table(spark, data_dir, "listings"),
    )


def approx_similar_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbol pairs with highly similar daily returns, regardless of sector."""
    return comovement.find_similar_pairs(read_table(spark, data_dir, "daily_bars"))


def approx_active_symbols(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store daily sketches and use them to estimate distinct symbols per day, month and year."""
    daily_sketches = sketches.daily_symbol_sketches(
        read_table(spark, data_dir, "daily_bars")
    )
    store = ParquetStore(spark, resolve_output_dir(spark, out_dir))
    table = store.table_for("daily_symbol_sketches", daily_sketches, "bar_date")
    table.upsert(daily_sketches)
    return sketches.active_symbols(table.read())
