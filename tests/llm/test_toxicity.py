import random
from itertools import product

import numpy as np
import pytest

from barlytics.llm.chain import forward_backward
from barlytics.llm.toxicity import fit_on_spans, fit_toxicity_model, tag_toxicity
from barlytics.llm.words import SPANS_TYPE
from tests.build import create_df
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    apply_random_edits,
    prose,
    split_words,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Synthetic insults, including several suffix variants of one stem.
INSULTS = [
    "zorg",
    "blatherskite",
    *[f"grum{suffix}" for suffix in "ak el is ot ux yr".split()],
]


def insulting(rng, length):
    words = split_words(prose(rng, length))
    for _ in range(rng.randint(2, 4)):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(17)
    texts = [
        (prose if n % 5 else insulting)(rng, rng.randint(20, 150)) for n in range(400)
    ]
    labels = [
        *[(n, int(n % 5 == 0)) for n in range(400)],
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return fit_toxicity_model(
        documents(spark, texts), create_df(spark, LABELS_SCHEMA, labels)
    )


@pytest.mark.parametrize("length", [1, 2, 3, 6, 11])
def test_marginals_match_brute_force_enumeration(length):
    rng = np.random.default_rng(length)
    scores = rng.normal(0, 3, length)
    follows = np.append(False, rng.random(length - 1) < 0.7)
    states = np.array(list(product((0, 1), repeat=length)))
    pair_counts = (states * np.roll(states, 1, axis=1)) @ follows
    weights = np.exp(states @ scores + 1.5 * pair_counts)
    marginals = forward_backward(scores, 1.5, follows)
    assert marginals.log_partition == pytest.approx(np.log(weights.sum()))
    assert marginals.on == pytest.approx(weights @ states / weights.sum())
    assert marginals.pairs_on == pytest.approx(weights @ pair_counts / weights.sum())


@pytest.mark.parametrize("coupling", [-30, 0, 30])
def test_marginals_stay_finite_on_long_chain_with_extreme_scores(coupling):
    scores = np.repeat([500.0, -500.0, -coupling, 500.0], 50_000)
    marginals = forward_backward(scores, coupling, np.arange(len(scores)) > 0)
    assert np.isfinite(marginals.on).all()
    assert marginals.on[[10, 60_000, -1]] == pytest.approx([1, 0, 1], abs=1e-6)


def test_classifies_held_out_documents(spark, model):
    rng = random.Random(18)
    texts = [
        (prose if n % 2 else insulting)(rng, rng.randint(5, 300)) for n in range(200)
    ]
    rows = collect_sorted_by_id(tag_toxicity(documents(spark, texts), model))
    assert [row.score >= 0.3 for row in rows] == [n % 2 == 0 for n in range(200)]


def test_detects_toxic_spans_at_end_of_long_text(spark, model, scattered):
    clean_text = prose(random.Random(19), 40_000)
    texts = [
        clean_text,
        f"{clean_text} Zorg, grumumu! né 🙂 blatherskite",
        "zorg",
        "zorg",
        None,
        "",
    ]
    rows = collect_sorted_by_id(tag_toxicity(documents(spark, texts), model))
    span_texts = [
        [text[start:end] for start, end in row.toxic_spans]
        for text, row in zip(texts, rows)
    ]
    assert span_texts == [
        [],
        ["Zorg, grumumu!", "blatherskite"],
        ["zorg"],
        ["zorg"],
        [],
        [],
    ]
    assert rows[1].score > 0.9 and all(0 <= rows[n].score < 0.05 for n in (0, 4, 5))


def test_benign_words_in_near_duplicate_toxic_documents_are_not_flagged(spark):
    rng = random.Random(25)
    clean_text = prose(rng, 150)
    near_duplicates = [
        f"{apply_random_edits(rng, clean_text, 2)} zorg and zorg" for _ in range(100)
    ]
    texts = [
        *near_duplicates,
        *[(insulting if n < 60 else prose)(rng, 80) for n in range(260)],
    ]
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(n, int(n < 160)) for n in range(len(texts))]
    )
    model = fit_toxicity_model(documents(spark, texts), labels_df)
    clean_row, toxic_row = collect_sorted_by_id(
        tag_toxicity(documents(spark, [clean_text, near_duplicates[0]]), model)
    )
    assert (len(clean_row.toxic_spans), len(toxic_row.toxic_spans)) == (0, 2)


def test_fit_on_spans_learns_toxic_phrase_of_benign_words(spark):
    rng = random.Random(24)
    phrase = "mud stick face"
    rows = [("unreviewed", None)]
    for n in range(200):
        prefix = prose(rng, 30)
        inserted = phrase if n % 4 == 3 else phrase.split()[n % 4]
        span = {"start": len(prefix) + 1, "end": len(prefix) + 1 + len(phrase)}
        rows.append(
            (f"{prefix} {inserted} {prose(rng, 30)}", [span] * (inserted == phrase))
        )
    model = fit_on_spans(
        create_df(spark, f"text string, toxic_spans {SPANS_TYPE}", rows)
    )
    held_out_df = documents(spark, [f"né {phrase} x", "a stick in mud"])
    toxic_row, clean_row = collect_sorted_by_id(tag_toxicity(held_out_df, model))
    assert (toxic_row.toxic_spans, clean_row.toxic_spans) == ([(3, 17)], [])
    assert toxic_row.score > 0.9 and clean_row.score < 0.1


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_model_without_positive_labels_flags_nothing(spark, labels):
    docs_df = documents(spark, ["some words", "zorg"])
    rows = collect_sorted_by_id(
        tag_toxicity(
            docs_df,
            fit_toxicity_model(docs_df, create_df(spark, LABELS_SCHEMA, labels)),
        )
    )
    assert [(row.score, row.toxic_spans) for row in rows] == [(0, [])] * 2
