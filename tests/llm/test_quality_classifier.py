import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlytics.llm.fitting import SampleLimits
from barlytics.llm.labellers import LabelModel
from barlytics.llm.quality_classifier import classify_quality, fit_quality_model
from tests.compare import collect_tuples
from tests.llm.corpus import collect_sorted_by_id, documents, prose, split_words


def make_corrupted_text(rng, corruption_type):
    """Generate synthetic low-quality text using one of four corruption types (0-3)."""
    words = split_words(prose(rng, rng.randint(40, 200)))
    return [
        " ".join(word + rng.choice("#$%&*") * 3 for word in words),
        " ".join([f"{word.upper()}!!" for word in words[:20]] * 5),
        " | ".join(word for word in words if len(word) > 5),
        " ".join(word for word in words[:10] for _ in range(9)),
    ][corruption_type]


def make_labeled_corpus(seed, size):
    rng = random.Random(seed)
    labels = [n % 5 != 0 for n in range(size)]
    texts = [
        prose(rng, rng.randint(3, 200)) if is_clean else make_corrupted_text(rng, n % 4)
        for n, is_clean in enumerate(labels)
    ]
    return texts, labels


def test_label_model_estimates_accuracies_without_ground_truth():
    rng = np.random.default_rng(12)
    sensitivity = np.array([0.95, 0.9, 0.8, 0.7, 0.99])
    specificity = np.array([0.9, 0.6, 0.8, 0.7, 0.4])
    true_labels = np.where(rng.random((60_000, 1)) < 0.7, 1, -1)
    is_correct = rng.random((60_000, 5)) < np.where(
        true_labels > 0, sensitivity, specificity
    )
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random((60_000, 5)) < 0.8
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(sensitivity, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(specificity, abs=0.02)


def test_classifies_held_out_texts_accurately(spark):
    model = fit_quality_model(documents(spark, make_labeled_corpus(13, 400)[0]))
    texts, labels = make_labeled_corpus(14, 300)
    rows = collect_sorted_by_id(
        classify_quality(documents(spark, [*texts, None, " "]), model)
    )
    assert np.mean([row.kept == label for row, label in zip(rows, labels)]) >= 0.99
    assert [(row.score, row.kept) for row in rows[-2:]] == [(0, False)] * 2


@pytest.mark.parametrize("size", [1, 200])
def test_keeps_all_documents_in_clean_corpus(spark, size):
    rng = random.Random(15)
    docs_df = documents(spark, [prose(rng, rng.randint(1, 200)) for _ in range(size)])
    assert (
        classify_quality(docs_df, fit_quality_model(docs_df))
        .filter("NOT kept")
        .isEmpty()
    )


def test_low_quality_majority_does_not_invert_classes(spark):
    rng = random.Random(16)
    texts = [
        *[prose(rng, 100) for _ in range(30)],
        *[make_corrupted_text(rng, n % 4) for n in range(120)],
    ]
    docs_df = documents(spark, [*texts, *[texts[-1]] * 100])
    accepted_df = classify_quality(docs_df, fit_quality_model(docs_df)).filter("kept")
    assert collect_tuples(accepted_df, "doc_id") == [(n,) for n in range(30)]


def test_training_sample_is_bounded_and_reproducible(spark):
    texts_df = documents(spark, [f"text {n % 500:05d}" for n in range(900)]).select(
        "text"
    )
    assert (
        30
        <= SampleLimits(rows=50, size=10**6).draw(texts_df, 500).distinct().count()
        <= 50
    )
    limits = SampleLimits(rows=50, size=205)
    assert limits.draw(texts_df, 500).agg(F.sum(F.length("text"))).first()[0] == 200
    assert collect_tuples(limits.draw(texts_df, 500)) == collect_tuples(
        limits.draw(texts_df.repartition(2), 500)
    )
