"""Jobs that train and apply models on the daily bars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barlytics.models import anomalies, forecasts, regimes
from barlytics.models.segments import SegmentModel, extract_symbol_features
from barlytics.sinks.parquet import ParquetStore
from barlytics.sources.tables import read_table
from barlytics.workspace import materialize, resolve_output_dir

# Default train/test split: forecasts train on bars before this date and predict the rest.
CUTOFF = dt.date(2024, 12, 1)


def next_trend_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: dt.date = CUTOFF,
) -> DataFrame:
    """Predict the Up probability of each bar on or after the cutoff, using only prior bars."""
    model_dir = f"{resolve_output_dir(spark, out_dir)}/next_trend"
    bars = read_table(spark, data_dir, "daily_bars")
    return forecasts.NEXT_TREND.backtest(bars, cutoff, model_dir)


def volume_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: dt.date = CUTOFF,
) -> DataFrame:
    """Forecast the volume of each bar on or after the cutoff, using only prior bars."""
    model_dir = f"{resolve_output_dir(spark, out_dir)}/next_volume"
    bars = read_table(spark, data_dir, "daily_bars")
    return forecasts.NEXT_VOLUME.backtest(bars, cutoff, model_dir)


def spike_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: dt.date = CUTOFF,
) -> DataFrame:
    """Predict the spike probability of each bar on or after the cutoff, using only prior bars."""
    model_dir = f"{resolve_output_dir(spark, out_dir)}/spike_risk"
    bars = read_table(spark, data_dir, "daily_bars")
    return forecasts.SPIKE_RISK.backtest(bars, cutoff, model_dir)


def symbol_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster symbols into three segments so that alerts can be tuned per segment."""
    store = ParquetStore(spark, resolve_output_dir(spark, out_dir))
    features = materialize(
        extract_symbol_features(read_table(spark, data_dir, "daily_bars"))
    )
    SegmentModel.fit(features).save(store)
    return SegmentModel.load(store).assign(features)


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score from each daily bar's return, range and volume."""
    return anomalies.compute_anomaly_scores(read_table(spark, data_dir, "daily_bars"))


def market_regimes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label each symbol's days as calm or turbulent, with the turbulent regime's probability."""
    store = ParquetStore(spark, resolve_output_dir(spark, out_dir))
    series = materialize(
        regimes.build_standardized_series(read_table(spark, data_dir, "daily_bars"))
    )
    regimes.save(regimes.fit(series), store)
    return regimes.label(series, regimes.load(store))
