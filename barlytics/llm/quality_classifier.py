"""A weakly supervised quality classifier that needs no manual labels.

Labellers vote on every document, and their accuracies are estimated from their agreement. The
resulting probabilistic labels train a linear scorer on hashed features, which generalises to texts
on which the labellers abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barlytics.llm.fitting import SampleLimits, log_loss, minimize, sigmoid
from barlytics.llm.frames import map_batches, valid_utf8_text, with_kernel_columns
from barlytics.llm.labellers import LABELLERS, Labeller, LabelModel, TextFeatures
from barlytics.llm.words import to_list_array, hash_strings, mix_hashes
from barlytics.session import get_shuffle_partitions

FEATURES = 2**17
TRAINING_SAMPLE = SampleLimits(rows=6_000, size=16 * 1024 * 1024)

# Smoothing term added to each text's word count, so that a few words cannot dominate its score.
_DAMPING_WORDS = 10
_PENALTY = 0.02
# With more labellers, the distinct vote patterns might not fit in memory.
_MAX_LABELLERS = 13


def _compute_votes(
    text_features: TextFeatures, labellers: Sequence[Labeller]
) -> np.ndarray:
    return np.stack([labeller.vote(text_features) for labeller in labellers], axis=1)


def _extract_features(text_features: TextFeatures) -> np.ndarray:
    """Return four hashed features per word: lowercase form, shape, shape bigram and repetition."""
    words = text_features.words
    shapes = mix_hashes(hash_strings(text_features.shapes))[text_features.shape_codes]
    prev_shapes = np.roll(shapes, 1)
    prev_shapes[words.bounds[:-1][words.counts > 0]] = 0
    repetition = (1 + text_features.stutters + 2 * text_features.echoes).astype(
        np.uint64
    )
    hashes = [
        hash_strings(text_features.lowered)[words.codes],
        shapes,
        mix_hashes(mix_hashes(prev_shapes) + shapes),
    ]
    return (np.stack([*hashes, mix_hashes(repetition)]) & np.uint64(FEATURES - 1)).view(
        np.int64
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted label model and scorer. ``weights`` has one entry per feature, then the bias."""

    label_model: LabelModel
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        text_features = TextFeatures(texts)
        word_counts = text_features.words.counts
        weight_sums = text_features.words.totals(
            self.weights[_extract_features(text_features)].sum(axis=0)
        )
        return sigmoid(
            weight_sums / (word_counts + _DAMPING_WORDS) + self.weights[-1]
        ) * (word_counts > 0)


def _count_votes(
    texts_df: DataFrame, labellers: Sequence[Labeller]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct vote patterns and the number of texts with each."""

    def count_batch_votes(batch: pa.RecordBatch) -> list:
        batch_votes = _compute_votes(TextFeatures(batch["text"]), labellers)
        patterns, counts = np.unique(batch_votes, axis=0, return_counts=True)
        return [patterns.tolist(), counts]

    batch_counts_df = map_batches(
        texts_df, count_batch_votes, "votes array<tinyint>, texts bigint"
    )
    rows = sorted(batch_counts_df.groupBy("votes").sum("texts").collect())
    votes = np.array([row[0] for row in rows]).reshape(-1, len(labellers))
    return votes, np.array([row[1] for row in rows], np.int64)


def _fit_scorer(
    sample_df: DataFrame, labellers: Sequence[Labeller], label_model: LabelModel
) -> np.ndarray:
    """Fit a logistic regression to the label model's posteriors and return its weights."""

    def featurize_batch(batch: pa.RecordBatch) -> list:
        text_features = TextFeatures(batch["text"])
        flat_indices = text_features.words.owners * FEATURES + _extract_features(
            text_features
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        text_indices, feature_indices = np.divmod(flat_indices, FEATURES)
        values = counts / (text_features.words.counts[text_indices] + _DAMPING_WORDS)
        offsets = np.searchsorted(text_indices, np.arange(len(batch) + 1))
        posterior = label_model.posterior(_compute_votes(text_features, labellers))
        return [
            posterior,
            to_list_array(feature_indices, offsets),
            to_list_array(values, offsets),
        ]

    repartitioned_df = sample_df.repartition(
        get_shuffle_partitions(sample_df.sparkSession), "text"
    )
    schema = "target double, features array<int>, values array<double>"
    table = map_batches(repartitioned_df, featurize_batch, schema).toArrow()
    targets, feature_indices, values = (
        column.combine_chunks() for column in table.columns
    )
    text_indices = feature_indices.value_parent_indices().to_numpy()
    targets, values = targets.to_numpy(), values.flatten().to_numpy()
    feature_indices = feature_indices.flatten().to_numpy().astype(np.int64)

    def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = (
            np.bincount(text_indices, weights[feature_indices] * values, len(targets))
            + weights[-1]
        )
        errors = sigmoid(log_odds) - targets
        gradient = np.bincount(feature_indices, errors[text_indices] * values, FEATURES)
        return log_loss(log_odds, targets), np.append(gradient, errors.sum())

    return minimize(compute_loss_and_gradient, FEATURES + 1, _PENALTY)


def fit_quality_model(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    sample_limits: SampleLimits = TRAINING_SAMPLE,
) -> QualityModel:
    """Estimate the labellers' accuracies on all documents, and train the scorer on a sample.

    Only the vote pattern counts and a sample bounded by ``sample_limits`` are collected to the
    driver. If there are no documents, the model scores every text 0.5.
    """
    if not 0 < len(labellers) <= _MAX_LABELLERS:
        raise ValueError(f"there must be from 1 to {_MAX_LABELLERS} labellers")
    texts_df = docs.select(valid_utf8_text().alias("text"))
    votes, counts = _count_votes(texts_df, labellers)
    label_model = LabelModel.fit(votes, counts)
    sample_df = sample_limits.draw(texts_df, int(counts.sum()))
    return QualityModel(label_model, _fit_scorer(sample_df, labellers, label_model))


def classify_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability that the full text is high quality, and a ``kept`` flag.

    ``kept`` is true when ``score >= threshold``. A text that is null or has no words scores 0.
    Rows are scored independently without a shuffle, so duplicates and null ids pass through.
    Existing columns with the output names are overwritten.
    """

    def classify_batch(texts: pa.Array) -> list[np.ndarray]:
        scores = model.score(texts)
        return [scores, scores >= threshold]

    return with_kernel_columns(
        docs, valid_utf8_text(), classify_batch, "score double, kept boolean"
    )
