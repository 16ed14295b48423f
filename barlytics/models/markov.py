"""Executor-side hidden Markov model routines that operate on batches of complete time series."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIGNALS = ("moves", "volumes")
_SERIES_BATCH_SIZE = 1000


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _SERIES_BATCH_SIZE):
            yield batch.slice(offset, _SERIES_BATCH_SIZE)


def _extract_observations(batch: pa.RecordBatch) -> np.ndarray:
    """Return one row per series and day, with a column per signal. Missing values are NaN."""
    return np.stack(
        [batch[name].flatten().to_numpy(zero_copy_only=False) for name in SIGNALS], 1
    )


@dataclass(frozen=True)
class HiddenMarkov:
    """An HMM with independent Gaussian emissions. Each matrix has one row per state."""

    start: np.ndarray
    transitions: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def expected_counts(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield E-step statistics as ``(name, values)`` rows to sum across tasks for :meth:`refit`."""
        for batch in _slice_batches(batches):
            observations = _extract_observations(batch)
            posterior, counts = self._forward_backward(batch, observations)
            zero_filled = np.nan_to_num(observations)
            counts["weights"] = posterior.T @ ~np.isnan(observations)
            counts["sums"] = posterior.T @ zero_filled
            counts["squares"] = posterior.T @ zero_filled**2
            values = [np.ravel(value) for value in counts.values()]
            yield pa.record_batch({"name": list(counts), "values": values})

    def refit(self, counts: dict[str, list[float]]) -> HiddenMarkov:
        """Re-estimate the parameters (M-step), with the current model as one pseudo-observation."""
        start = np.array(counts["starts"]) + self.start
        transitions = (
            np.reshape(counts["transitions"], self.transitions.shape) + self.transitions
        )
        weights, sums, squares = (
            np.reshape(counts[name], self.means.shape)
            for name in ("weights", "sums", "squares")
        )
        means = (sums + self.means) / (weights + 1)
        variances = (squares + self.variances + self.means**2) / (
            weights + 1
        ) - means**2
        return HiddenMarkov(
            start / start.sum(),
            transitions / transitions.sum(axis=1, keepdims=True),
            means,
            variances.clip(min=0.01),
        )

    def beliefs(
        self, batches: Iterable[pa.RecordBatch], state: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the posterior probability of ``state`` per symbol and day, given the full series."""
        for batch in _slice_batches(batches):
            posterior, _ = self._forward_backward(batch, _extract_observations(batch))
            symbols = batch["symbol"].take(batch["dates"].value_parent_indices())
            yield pa.record_batch(
                [symbols, batch["dates"].flatten(), posterior[:, state]],
                names=["symbol", "bar_date", "chance"],
            )

    def _forward_backward(
        self, batch: pa.RecordBatch, observations: np.ndarray
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Run Rabiner's scaled forward-backward algorithm, vectorized across series."""
        lengths = batch[SIGNALS[0]].value_lengths().to_numpy()
        offsets = np.cumsum(lengths) - lengths
        rows_by_day = [offsets[lengths > day] + day for day in range(lengths.max())]
        z_squared = (observations[:, None, :] - self.means) ** 2 / self.variances
        density = np.exp(
            -0.5 * np.nansum(z_squared + np.log(2 * np.pi * self.variances), axis=2)
        )
        density = density.clip(min=1e-200)

        forward = np.empty_like(density)
        scale = np.empty((len(density), 1))
        for day, rows in enumerate(rows_by_day):
            joint = density[rows] * (
                forward[rows - 1] @ self.transitions if day else self.start
            )
            scale[rows] = joint.sum(axis=1, keepdims=True)
            forward[rows] = joint / scale[rows]

        backward = np.ones_like(density)
        transitions = np.zeros_like(self.transitions)
        for rows in reversed(rows_by_day[1:]):
            evidence = density[rows] * backward[rows] / scale[rows]
            backward[rows - 1] = evidence @ self.transitions.T
            transitions += self.transitions * (forward[rows - 1].T @ evidence)

        posterior = (forward * backward).clip(max=1)
        return posterior, {
            "starts": posterior[offsets].sum(axis=0),
            "transitions": transitions,
            "likelihood": np.array([np.log(scale).sum(), len(scale)]),
        }
