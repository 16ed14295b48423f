"""Test that models beat simple baselines on held-out bars and have no look-ahead bias."""

import itertools
import math
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barlytics.models import anomalies, forecasts, regimes
from barlytics.models.markov import HiddenMarkov
from barlytics.models.segments import SEGMENT_FEATURES, SegmentModel
from barlytics.plans import learning, learning_sql
from barlytics.sinks.parquet import ParquetStore
from barlytics.sources.tables import read_table
from tests.build import bar, day, feed, create_df, on
from tests.compare import as_arrow, assert_matches_sql, collect_tuples


def compute_roc_auc(scores: pd.Series, is_positive: pd.Series) -> float:
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (scores.rank()[is_positive].mean() - (positives + 1) / 2) / negatives


def run_and_validate_job(
    job, reference_sql: str, spark, data_dir: str, *prediction_cols: str
) -> pd.DataFrame:
    """Return a job's output after checking that predictions are non-null and other columns match the SQL."""
    result_df = job(spark, data_dir)
    assert_matches_sql(result_df.drop(*prediction_cols), reference_sql, data_dir)
    pdf = as_arrow(result_df).to_pandas()
    assert pdf[list(prediction_cols)].notna().all(axis=None)
    return pdf


def test_trend_model_meets_auc_and_log_loss_baselines(spark, sample_dir):
    pdf = run_and_validate_job(
        learning.next_trend_classifier,
        learning_sql.NEXT_TREND_FACTS,
        spark,
        sample_dir,
        "p_up",
    )
    is_up = pdf.trend == "Up"
    assert (
        compute_roc_auc(pdf.p_up, is_up)
        >= compute_roc_auc(pdf.previous_move, is_up) - 0.02
    )
    assert -np.log(pdf.p_up.where(is_up, 1 - pdf.p_up)).mean() < math.log(2)


def test_volume_model_beats_naive_forecast(spark, sample_dir):
    reference_sql = learning_sql.VOLUME_FORECAST_FACTS
    pdf = run_and_validate_job(
        learning.volume_forecast, reference_sql, spark, sample_dir, "predicted_volume"
    )

    def compute_rmsle(forecast: pd.Series) -> float:
        return math.sqrt(((np.log1p(forecast) - np.log1p(pdf.volume)) ** 2).mean())

    assert compute_rmsle(pdf.predicted_volume) <= 0.95 * compute_rmsle(
        pdf.previous_volume
    )


def test_spike_model_meets_auc_baseline_and_is_calibrated(spark, sample_dir):
    reference_sql = learning_sql.SPIKE_RISK_FACTS
    pdf = run_and_validate_job(
        learning.spike_risk_model, reference_sql, spark, sample_dir, "p_spike"
    )
    baseline_auc = compute_roc_auc(pdf.previous_ratio, pdf.is_spike)
    assert compute_roc_auc(pdf.p_spike, pdf.is_spike) >= baseline_auc - 0.02
    assert 0.5 <= pdf.p_spike.mean() / pdf.is_spike.mean() <= 2


@pytest.mark.parametrize(
    "forecast, facts",
    [
        pytest.param(forecasts.NEXT_TREND, learning_sql.NEXT_TREND_FACTS, id="trend"),
        pytest.param(
            forecasts.NEXT_VOLUME, learning_sql.VOLUME_FORECAST_FACTS, id="volume"
        ),
        pytest.param(forecasts.SPIKE_RISK, learning_sql.SPIKE_RISK_FACTS, id="spike"),
    ],
)
def test_predictions_do_not_leak_same_day_or_future_data(
    spark, odd_dir, tmp_path, forecast, facts
):
    bars = read_table(spark, odd_dir, "daily_bars")
    factor = F.when(F.col("time") >= "2024-12-16", 3).otherwise(1)
    perturbed_bars = bars.withColumns(
        {name: F.col(name) * factor for name in ("close", "volume")}
    )
    baseline_df, perturbed_df = (
        forecast.backtest(df, learning.CUTOFF, str(tmp_path))
        for df in (bars, perturbed_bars)
    )
    assert_matches_sql(baseline_df.drop(forecast.output), facts, odd_dir)

    def collect_predictions(df):
        df = df.where("bar_date <= '2024-12-16'")
        return [
            row[2] for row in collect_tuples(df, "symbol", "bar_date", forecast.output)
        ]

    assert collect_predictions(perturbed_df) == pytest.approx(
        collect_predictions(baseline_df), rel=1e-4
    )
    assert all(0 <= value < math.inf for value in collect_predictions(baseline_df))

    prediction_rows = collect_tuples(
        forecast.predict(bars, on("2024-12-16"), str(tmp_path))
    )
    backtested = dict(
        collect_tuples(
            perturbed_df.where("bar_date = '2024-12-16'"), "symbol", forecast.output
        )
    )
    predicted = {
        symbol: value for symbol, _, value in prediction_rows if symbol in backtested
    }
    assert len(backtested) > 3 and backtested == pytest.approx(predicted)


def test_falls_back_to_naive_forecast_without_training_data(spark, tmp_path):
    bars = feed(spark, [bar(day(n), volume=n) for n in range(1, 8)])
    result_df = forecasts.NEXT_VOLUME.backtest(bars, day(1).date(), str(tmp_path))
    assert collect_tuples(result_df, "volume", "predicted_volume") == [
        (6, 5.0),
        (7, 6.0),
    ]


def test_segment_inertia_does_not_exceed_liquidity_tercile_baseline(spark, sample_dir):
    reference_sql = learning_sql.SYMBOL_SEGMENTS_FACTS
    pdf = run_and_validate_job(
        learning.symbol_segments, reference_sql, spark, sample_dir, "segment"
    )
    pdf = pdf.sort_values(["liquidity", "symbol"])
    points = pdf[list(SEGMENT_FEATURES)].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def inertia(clusters) -> float:
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    assert set(pdf.segment) == {0, 1, 2}
    assert inertia(points[pdf.segment == n] for n in range(3)) <= inertia(
        np.array_split(points, 3)
    )


def test_segment_model_ignores_constant_features_and_round_trips(spark, tmp_path):
    schema = "liquidity double, volatility double, price_level double"
    features_df = create_df(
        spark, schema, [(level, 0.1, 0.3) for level in (1, 1.1, 5, 5.1, 9, 9.1)]
    )
    store = ParquetStore(spark, str(tmp_path))
    model = SegmentModel.fit(features_df)
    model.save(store)
    assert SegmentModel.load(store) == model
    assignments = collect_tuples(model.assign(features_df), "segment", "liquidity")
    assert assignments == [(0, 1), (0, 1.1), (1, 5), (1, 5.1), (2, 9), (2, 9.1)]


@pytest.mark.parametrize(
    "high", [lambda _: 30.0, lambda close: close], ids=["flat", "collinear"]
)
def test_singular_covariance_yields_null_anomaly_scores(spark, high):
    closes = enumerate([11.0, 12.0, 15.0, 13.0, 19.0, 17.0], 1)
    bars = [
        bar(day(n), c, open=10.0, low=10.0, high=high(c), volume=n * n)
        for n, c in closes
    ]
    scores = collect_tuples(
        anomalies.compute_anomaly_scores(feed(spark, bars)), "score", "is_anomaly"
    )
    assert scores == [(None, False)] * 6


def test_hmm_posteriors_match_brute_force_path_enumeration():
    model = HiddenMarkov(
        np.array([0.6, 0.4]),
        np.array([[0.9, 0.1], [0.3, 0.7]]),
        np.array([[0.0, -1.0], [0.5, 1.0]]),
        np.array([[0.5, 1.0], [3.0, 2.0]]),
    )
    sequences = [[(0.1, -1.0), (2.5, None), (-2.0, 1.5), (None, None)], [(1.0, 0.0)]]

    def path_weight(sequence, path):
        weight = model.start[path[0]]
        weight *= math.prod(
            model.transitions[step] for step in itertools.pairwise(path)
        )
        for observation, state in zip(sequence, path):
            for value, mean, variance in zip(
                observation, model.means[state], model.variances[state]
            ):
                if value is not None:
                    weight *= math.exp(
                        -((value - mean) ** 2) / variance / 2
                    ) / math.sqrt(variance)
        return weight

    expected = []
    for sequence in sequences:
        paths = list(itertools.product((0, 1), repeat=len(sequence)))
        expected += list(
            np.average(
                paths, axis=0, weights=[path_weight(sequence, path) for path in paths]
            )
        )
    batch = pa.record_batch(
        {
            "symbol": ["A", "B"],
            "dates": [list(range(len(sequence))) for sequence in sequences],
            "moves": [
                [observation[0] for observation in sequence] for sequence in sequences
            ],
            "volumes": [
                [observation[1] for observation in sequence] for sequence in sequences
            ],
        }
    )
    [actual] = model.beliefs([batch], state=1)
    assert actual["chance"].to_pylist() == pytest.approx(expected)


def test_recovers_synthetic_regimes_for_held_out_symbols(spark, tmp_path):
    rng, bars, expected = random.Random(4), [], {}
    for symbol_idx in range(30):
        is_turbulent = False
        for n in range(200):
            is_turbulent ^= rng.random() < (0.1 if is_turbulent else 0.03)
            close = 100 * (
                1 + rng.gauss(0, (0.004 if is_turbulent else 0.001) * (1 + symbol_idx))
            )
            volume = int(rng.lognormvariate(6 + symbol_idx % 5 + is_turbulent, 0.5))
            bars.append(
                bar(
                    day(n), close, open=100.0, volume=volume, symbol=f"S{symbol_idx:02}"
                )
            )
            expected[f"S{symbol_idx:02}", day(n).date()] = regimes.REGIMES[is_turbulent]
    series = regimes.build_standardized_series(feed(spark, bars))
    store = ParquetStore(spark, str(tmp_path))
    regimes.save(regimes.fit(series.where("symbol < 'S20'")), store)
    labelled = collect_tuples(
        regimes.label(series.where("symbol >= 'S20'"), regimes.load(store))
    )
    assert len(labelled) == 2000
    assert (
        np.mean(
            [expected[symbol, date] == regime for symbol, date, regime, _ in labelled]
        )
        > 0.93
    )


def test_assigns_regime_to_every_valid_day(spark, odd_dir):
    reference_sql = learning_sql.MARKET_REGIMES_FACTS
    pdf = run_and_validate_job(
        learning.market_regimes, reference_sql, spark, odd_dir, "regime", "p_turbulent"
    )
    assert pdf.p_turbulent.between(0, 1).all() and set(pdf.regime) <= set(
        regimes.REGIMES
    )


def test_regime_fit_raises_when_not_converged(spark, small_dir):
    series = regimes.build_standardized_series(
        read_table(spark, small_dir, "daily_bars")
    )
    with pytest.raises(RuntimeError, match="not settled after 2 steps"):
        regimes.fit(series, max_steps=2)


def test_predict_raises_without_saved_model(spark, small_dir, tmp_path):
    bars = read_table(spark, small_dir, "daily_bars")
    with pytest.raises(FileNotFoundError, match="no model"):
        forecasts.NEXT_TREND.predict(bars, on("2024-12-16"), f"{tmp_path}/mistyped")
