"""Forecasts of trend, volume and spike risk for a symbol's next bar.

Each daily bar is one example. The label comes from the bar itself, while the features use only its
date and the symbol's earlier bars, which prevents target leakage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.files import FileSystem
from barlytics.functions.bars import (
    move,
    has_valid_prices,
    is_up_bar,
    has_valid_volume,
    trend_label,
)
from barlytics.operators.cleaning import get_latest_daily_bars, daily_series_window
from barlytics.operators.spikes import LOOKBACK, with_spikes
from barlytics.schemas import PRICE_COLUMNS
from barlytics.workspace import materialize

# Enough regularization to stabilize the fit when features are constant or collinear.
_RIDGE = 1e-4


def _lag(value: Column | str, periods: int = 1) -> Column:
    return F.lag(value, periods).over(daily_series_window())


def _trailing_mean(value: Column, periods: int) -> Column:
    return F.avg(value).over(daily_series_window().rowsBetween(-periods, -1))


def _clip(value: Column, limit: float) -> Column:
    """Clip to ``[-limit, limit]`` so that one outlier cannot dominate the fit. Nulls become 0."""
    return F.least(F.greatest(F.zeroifnull(value), F.lit(-limit)), F.lit(limit))


def _assemble_features(*values: Column) -> Column:
    return F.array(*[F.zeroifnull(value.cast("double")) for value in values]).alias(
        "features"
    )


def _log_volume() -> Column:
    """Return log volume, or null on days without trades, which do not reflect typical volume."""
    return F.when(F.col("volume") > 0, F.log1p("volume"))


def trend_examples(daily_feed: DataFrame) -> DataFrame:
    """Build examples to predict an Up bar from the previous move, raw and volatility-scaled."""
    volatility = _trailing_mean(F.abs(move()), 10) + 0.005
    return (
        get_latest_daily_bars(daily_feed, has_valid_prices("open", "close"))
        .select(
            "symbol",
            "bar_date",
            trend_label().alias("trend"),
            _lag(move()).alias("previous_move"),
            is_up_bar().cast("double").alias("label"),
            _assemble_features(
                F.tanh(_lag(move()) / 0.04), _clip(_lag(move()) / volatility, 5)
            ),
        )
        .filter("previous_move IS NOT NULL")
    )


def volume_examples(daily_feed: DataFrame) -> DataFrame:
    """Build examples to predict log volume from its recent and long-run levels and the weekday."""
    long_run_mean = _trailing_mean(_log_volume(), 40)
    recent = [
        _lag(_log_volume()),
        _lag(_log_volume(), 2),
        _trailing_mean(_log_volume(), LOOKBACK),
    ]
    return (
        get_latest_daily_bars(daily_feed, has_valid_volume())
        .select(
            "symbol",
            "bar_date",
            "volume",
            _lag("volume").alias("previous_volume"),
            _lag("volume", LOOKBACK).isNotNull().alias("has_history"),
            F.log1p("volume").alias("label"),
            _assemble_features(
                long_run_mean,
                *[F.coalesce(level, long_run_mean) for level in recent],
                _trailing_mean((F.col("volume") == 0).cast("int"), LOOKBACK),
                *[F.weekday("bar_date") == day for day in range(4)],
            ),
        )
        .filter("has_history")
        .drop("has_history")
    )


def spike_examples(daily_feed: DataFrame) -> DataFrame:
    """Build examples to predict a spike from lagged and average volume relative to the baseline.

    Spike risk rises as volume builds, then falls if the previous bar was itself the spike. Hinge
    features on the previous bar's ratio let a linear model capture this nonlinearity.
    """
    ratio = F.try_divide(_lag("volume"), "baseline_volume")
    baseline_gap = _trailing_mean(_log_volume(), 20) - F.log1p("baseline_volume")
    return (
        with_spikes(get_latest_daily_bars(daily_feed, has_valid_volume()))
        .select(
            "symbol",
            "bar_date",
            "is_spike",
            ratio.alias("previous_ratio"),
            "has_baseline",
            F.col("is_spike").cast("double").alias("label"),
            _assemble_features(
                *[F.greatest(ratio - knot, F.lit(0)) for knot in (0, 1, 2.5)],
                F.try_divide(_lag("volume", 2), "baseline_volume"),
                _clip(baseline_gap, 3),
                F.weekday("bar_date").isin(0, 4),
            ),
        )
        .filter("has_baseline")
        .drop("has_baseline")
    )


@dataclass(frozen=True)
class ForecastSpec:
    """A forecast's example builder, output column, and SQL fallback for when no model exists.

    Probabilities use logistic regression. Continuous targets use linear regression on ``ln(1 + x)``.
    """

    examples: Callable[[DataFrame], DataFrame]
    output: str
    is_chance: bool
    untrained_guess: str

    def train(self, examples: DataFrame, model_dir: str) -> None:
        """Fit a model and save it as a new version. Does nothing if ``examples`` is empty."""
        if examples.isEmpty():
            return
        estimator = (
            LogisticRegression(tol=1e-5) if self.is_chance else LinearRegression()
        )
        vectors = examples.select(
            "label", array_to_vector(F.col("features")).alias("features")
        )
        fs = FileSystem(examples.sparkSession, model_dir)
        path = fs.next_folder(model_dir)
        estimator.setRegParam(_RIDGE).fit(vectors).save(path)
        fs.mark_complete(path)

    def score(self, examples: DataFrame, model_dir: str) -> DataFrame:
        """Predict with the latest saved model, or with the fallback expression if there is none."""
        passthrough_cols = [
            name for name in examples.columns if name not in ("label", "features")
        ]
        model_paths = FileSystem(examples.sparkSession, model_dir).complete_folders(
            model_dir
        )
        if not model_paths:
            fallback = F.expr(self.untrained_guess).cast("double")
            return examples.select(*passthrough_cols, fallback.alias(self.output))
        if self.is_chance:
            model = LogisticRegressionModel.load(model_paths[-1])
            prediction = vector_to_array(F.col("probability"))[1]
        else:
            model = LinearRegressionModel.load(model_paths[-1])
            prediction = F.expm1(F.greatest("prediction", F.lit(0.0)))
        vectors = examples.withColumn("features", array_to_vector(F.col("features")))
        scored = model.transform(vectors)
        return scored.select(*passthrough_cols, prediction.alias(self.output))

    def predict(
        self, daily_feed: DataFrame, date: dt.date, model_dir: str
    ) -> DataFrame:
        """Predict each symbol's bar for a future date with the latest saved model."""
        if not FileSystem(daily_feed.sparkSession, model_dir).complete_folders(
            model_dir
        ):
            raise FileNotFoundError(f"no model has been saved in {model_dir}")
        midnight = F.lit(date).cast("timestamp")
        history = daily_feed.filter(F.col("time") < midnight)
        # Features never use the current bar's values, so any valid placeholders will do.
        placeholders = {
            "time": midnight,
            **dict.fromkeys(("seq", "volume", *PRICE_COLUMNS), F.lit(1)),
        }
        future_bars = (
            history.select("symbol")
            .distinct()
            .withColumns(placeholders)
            .to(history.schema)
        )
        examples = self.examples(history.union(future_bars)).filter(
            F.col("bar_date") == date
        )
        return self.score(examples, model_dir).select("symbol", "bar_date", self.output)

    def backtest(
        self, daily_feed: DataFrame, cutoff: dt.date, model_dir: str
    ) -> DataFrame:
        """Train on the bars before ``cutoff``, and predict the rest with the saved model."""
        examples = materialize(self.examples(daily_feed))
        self.train(examples.filter(F.col("bar_date") < cutoff), model_dir)
        return self.score(examples.filter(F.col("bar_date") >= cutoff), model_dir)


NEXT_TREND = ForecastSpec(trend_examples, "p_up", True, "0.5")
NEXT_VOLUME = ForecastSpec(
    volume_examples, "predicted_volume", False, "previous_volume"
)
SPIKE_RISK = ForecastSpec(spike_examples, "p_spike", True, "0.01")
