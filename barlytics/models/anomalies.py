"""Multivariate anomaly detection on each bar's return, price range and volume."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions.bars import (
    as_double,
    null_to_false,
    has_valid_prices,
    has_valid_volume,
)
from barlytics.operators.cleaning import get_latest_daily_bars
from barlytics.workspace import materialize

_FEATURES = ("body", "range", "activity")

# Standard deviations and eigenvalues below this are rounding error and are treated as zero.
_EPSILON = 1e-12


def extract_bar_features(daily_feed: DataFrame) -> DataFrame:
    """Compute each bar's log return, log range, and log volume centered on the symbol's mean."""
    log_volume = F.log1p("volume")
    return get_latest_daily_bars(
        daily_feed, has_valid_prices() & has_valid_volume()
    ).select(
        "symbol",
        "bar_date",
        F.log(as_double("close") / as_double("open")).alias("body"),
        F.log(as_double("high") / as_double("low")).alias("range"),
        (log_volume - F.avg(log_volume).over(Window.partitionBy("symbol"))).alias(
            "activity"
        ),
    )


def fit_mahalanobis_distance(features: DataFrame) -> Column:
    """Return the squared Mahalanobis distance, using the mean and covariance of ``features``.

    The result is null if the covariance matrix is singular.
    """
    count, means, covariance = features.agg(
        F.count("*"),
        F.array(*map(F.avg, _FEATURES)),
        F.array(*[F.array(*[F.covar_pop(a, b) for b in _FEATURES]) for a in _FEATURES]),
    ).first()
    null_score = F.lit(None).cast("double")
    if not count:
        return null_score
    stddevs = np.sqrt(np.diag(covariance))
    if stddevs.min() < _EPSILON:
        return null_score
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.array(covariance) / np.outer(stddevs, stddevs)
    )
    if eigenvalues.min() < _EPSILON:
        return null_score
    whitening = (eigenvectors / np.sqrt(eigenvalues)).T / stddevs
    centered = [F.col(name) - mean for name, mean in zip(_FEATURES, means)]
    return sum(
        sum(value * weight for value, weight in zip(centered, weights)) ** 2
        for weights in whitening.tolist()
    )


def compute_anomaly_scores(daily_feed: DataFrame, threshold: float = 25) -> DataFrame:
    """Compute each bar's ``score`` and flag those above ``threshold``. The mean score is 3."""
    features = materialize(extract_bar_features(daily_feed))
    scored = features.select(
        "symbol", "bar_date", fit_mahalanobis_distance(features).alias("score")
    )
    return scored.withColumn("is_anomaly", null_to_false(F.col("score") > threshold))
