"""Calm and turbulent market regimes from a two-state hidden Markov model fitted on all symbols.

Each Baum-Welch iteration is a Spark job. Tasks compute expected counts for their own symbols, Spark
sums them, and only those twenty values are collected to the driver to update the model.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlytics.functions.bars import move, has_valid_prices
from barlytics.models.markov import HiddenMarkov
from barlytics.operators.cleaning import get_latest_daily_bars, daily_series_window
from barlytics.sinks.table import Store, TableSpec

REGIMES = ("calm", "turbulent")

REGIME_MODEL = TableSpec(
    "regime_model",
    "regime string, start_chance double, stay_chance double, move_mean double, "
    "volume_mean double, move_variance double, volume_variance double",
    ("regime",),
)

_INITIAL_MODEL = HiddenMarkov(
    start=np.array([0.8, 0.2]),
    transitions=np.array([[0.95, 0.05], [0.15, 0.85]]),
    means=np.array([[0.0, -0.2], [0.0, 0.8]]),
    variances=np.array([[0.5, 0.8], [3.0, 1.0]]),
)


def build_standardized_series(daily_feed: DataFrame) -> DataFrame:
    """Return one row per symbol with arrays of dates, moves and volumes, one element per date.

    The volume feature is the residual of log volume regressed on the previous bar's. Otherwise slow
    volume drift would dominate the states, and they would say little about moves. A null or zero
    volume is treated as missing.

    Both features are z-scored per symbol and clipped to [-4, 4], so one model fits all symbols.
    """
    symbol_window = Window.partitionBy("symbol")

    def standardize(value: Column) -> Column:
        z_score = F.try_divide(
            value - F.avg(value).over(symbol_window),
            F.stddev_pop(value).over(symbol_window),
        )
        return F.when(z_score > 4, 4.0).when(z_score < -4, -4.0).otherwise(z_score)

    log_volume = F.when(F.col("volume") > 0, F.log("volume"))
    lag_slope = F.zeroifnull(F.regr_slope("level", "level_before").over(symbol_window))
    observation = F.struct(
        "bar_date",
        standardize(move()).alias("move"),
        standardize(F.col("surprise")).alias("volume"),
    )
    return (
        get_latest_daily_bars(daily_feed, has_valid_prices("open", "close"))
        .withColumns(
            {
                "level": log_volume,
                "level_before": F.lag(log_volume).over(daily_series_window()),
            }
        )
        .withColumn("surprise", F.col("level") - lag_slope * F.col("level_before"))
        .select("symbol", observation.alias("day"))
        .groupBy("symbol")
        .agg(F.sort_array(F.collect_list("day")).alias("days"))
        .select("symbol", "days.bar_date", "days.move", "days.volume")
        .toDF("symbol", "dates", "moves", "volumes")
    )


def fit(
    series: DataFrame, max_steps: int = 1000, tolerance: float = 1e-3
) -> HiddenMarkov:
    """Run Baum-Welch until the log likelihood per day improves by less than ``tolerance``.

    Raises ``RuntimeError`` if the model does not converge within ``max_steps`` iterations.
    """
    model = _INITIAL_MODEL
    prev_avg_log_likelihood = -np.inf
    for _ in range(max_steps):
        totals = (
            series.select("moves", "volumes")
            .mapInArrow(model.expected_counts, "name string, values array<double>")
            .select("name", F.posexplode("values"))
            .groupBy("name", "pos")
            .sum("col")
        )
        counts: dict[str, list[float]] = {}
        for name, _, total in sorted(totals.collect()):
            counts.setdefault(name, []).append(total)
        if not counts:
            return model
        model = model.refit(counts)
        log_likelihood, num_days = counts["likelihood"]
        if log_likelihood / num_days - prev_avg_log_likelihood < tolerance:
            return model
        prev_avg_log_likelihood = log_likelihood / num_days
    raise RuntimeError(f"the regime model has not settled after {max_steps} steps")


def save(model: HiddenMarkov, store: Store) -> None:
    """Write one row per regime. The state with the higher move variance is the turbulent one."""
    self_transitions = model.transitions.diagonal()
    params = np.column_stack(
        [model.start, self_transitions, model.means, model.variances]
    )
    sorted_params = params[np.argsort(model.variances[:, 0])].tolist()
    rows = [(regime, *values) for regime, values in zip(REGIMES, sorted_params)]
    store.table(REGIME_MODEL).replace(
        store.spark.createDataFrame(rows, REGIME_MODEL.columns)
    )


def load(store: Store) -> HiddenMarkov:
    """Load the saved model, with its states in the order of :data:`REGIMES`."""
    params_by_regime = {
        regime: values for regime, *values in store.table(REGIME_MODEL).read().collect()
    }
    params = np.array([params_by_regime[regime] for regime in REGIMES])
    self_transitions = params[:, 1:2]
    transitions = np.where(
        np.eye(2, dtype=bool), self_transitions, 1 - self_transitions
    )
    return HiddenMarkov(params[:, 0], transitions, params[:, 2:4], params[:, 4:6])


def label(series: DataFrame, model: HiddenMarkov) -> DataFrame:
    """Label each symbol and date with its most probable regime.

    The probabilities are smoothed over later dates too, so the labels have look-ahead bias.
    """
    turbulent_state = int(model.variances[:, 0].argmax())
    posteriors = series.mapInArrow(
        partial(model.beliefs, state=turbulent_state),
        "symbol string, bar_date date, chance double",
    )
    regime = F.when(F.col("chance") > 0.5, REGIMES[1]).otherwise(REGIMES[0])
    return posteriors.select(
        "symbol",
        "bar_date",
        regime.alias("regime"),
        F.col("chance").alias("p_turbulent"),
    )
