"""Toxic span tagging and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on word-level labels. When only document-level labels are available, weak word
labels are derived from cues: stems that distinguish toxic documents from clean ones.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.chain import Marginals, forward_backward
from barlytics.llm.fitting import (
    SampleLimits,
    log_loss,
    sample_by_hash,
    minimize,
    sigmoid,
)
from barlytics.llm.frames import (
    salted_lookup_join,
    map_batches,
    valid_utf8_text,
    stored,
    with_kernel_columns,
)
from barlytics.llm.shingles import Similarity
from barlytics.llm.words import SPANS_TYPE, WordBatch, mark_run_starts

# Per-class limits on the documents used for cue selection and for CRF training.
MAX_CUE_DOCUMENTS = 10_000
TRAINING_SAMPLE = SampleLimits(rows=2_000, size=3 * 1024 * 1024)
MAX_CUES = 50_000

# A word's stems are its prefixes of these lengths, plus the whole word with a trailing space.
_STEM_LENGTHS = (3, 4, 5, 6, 7, 8, 10)
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~“”‘’«»¿¡…"
# Minimum ratio of a cue's frequency in toxic documents to its frequency in clean ones.
_CUE_RATIO = 10
_SKETCH_SIZE = 4
_FIELD_PENALTY, _SCORE_PENALTY = 0.05, 0.05


def _normalize_vocabulary(words: WordBatch) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(words.vocabulary), _PUNCTUATION).cast(pa.string())


def _extract_stems(terms: pa.Array) -> list[pa.Array]:
    """Return one array per stem type, with nulls where the word is shorter than the prefix."""
    lengths = pc.utf8_length(terms)
    prefixes = [
        pc.if_else(
            pc.greater_equal(lengths, n), pc.utf8_slice_codeunits(terms, 0, n), None
        )
        for n in _STEM_LENGTHS
    ]
    return [*prefixes, pc.binary_join_element_wise(terms, " ", "")]


def _lookup_stem_indices(words: WordBatch, known_stems: pa.Array) -> np.ndarray:
    """Return indices into ``known_stems`` by stem type and distinct word, or its length if absent."""
    stems = _extract_stems(_normalize_vocabulary(words))
    indices = pc.index_in(pa.concat_arrays(stems), known_stems).fill_null(
        len(known_stems)
    )
    return indices.to_numpy().reshape(len(stems), -1).astype(np.int64)


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates from materialized examples.

    Among same-class examples that share one of their lowest shingle hashes, keep the first by text
    hash. Otherwise every rare word in a heavily duplicated toxic text would look like a cue.
    """
    similarity = Similarity(words=3)

    def sketch(texts: pa.Array) -> list:
        return [
            [
                hashes[:_SKETCH_SIZE].view(np.int64)
                for hashes in similarity.hashed_sets(texts)
            ]
        ]

    keyed = examples.withColumn("name", F.xxhash64("text"))
    sketched = with_kernel_columns(keyed, F.col("text"), sketch, "sketch array<bigint>")
    shingles = stored(
        sketched.select("name", "toxic", F.explode("sketch").alias("mark"))
    )
    min_ids = shingles.groupBy("toxic", "mark").agg(F.min("name").alias("first"))
    matches = salted_lookup_join(
        shingles, min_ids, ["toxic", "mark"], spread_by="name"
    ).filter("name != first")
    duplicate_ids = stored(matches.select("name").distinct())
    return stored(keyed.join(duplicate_ids, "name", "left_anti").drop("name"))


def find_cues(examples: DataFrame, max_cues: int = MAX_CUES) -> list[str]:
    """Return the stems that indicate toxicity, strongest first, from ``(text, toxic)`` rows.

    A stem is counted once per distinct matching word in each text. It must be far more frequent in
    toxic texts and pass a likelihood-ratio test corrected for multiple comparisons.
    """

    def count_stems(batch: pa.RecordBatch) -> list:
        words = WordBatch.of(batch["text"])
        encoded = _normalize_vocabulary(words).dictionary_encode()
        vocab_size = len(encoded.dictionary)
        pair_keys = np.sort(
            words.owners * vocab_size + encoded.indices.to_numpy()[words.codes]
        )
        text_ids, term_ids = np.divmod(
            pair_keys[mark_run_starts(pair_keys)], max(vocab_size, 1)
        )
        toxic_counts = np.bincount(
            term_ids, np.asarray(batch["toxic"])[text_ids], vocab_size
        )
        stems = _extract_stems(encoded.dictionary)
        counts = (
            toxic_counts,
            np.bincount(term_ids, minlength=vocab_size) - toxic_counts,
        )
        return [
            pa.concat_arrays(stems),
            *(np.tile(column, len(stems)) for column in counts),
        ]

    sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    batch_counts = map_batches(
        examples, count_stems, "stem string, toxic double, clean double"
    )
    stems = stored(batch_counts.dropna().groupBy("stem").agg(*sums))
    total_toxic, total_clean, num_tests = stems.agg(
        *sums, F.count_if(F.col("toxic") > 1)
    ).first()
    if not (total_toxic and total_clean):
        return []
    toxic_rate = F.col("toxic") / total_toxic
    clean_rate = F.col("clean") / total_clean
    pooled_rate = (F.col("toxic") + F.col("clean")) / (total_toxic + total_clean)
    llr = F.col("toxic") * F.log(toxic_rate / pooled_rate) + F.coalesce(
        F.col("clean") * F.log(clean_rate / pooled_rate), F.lit(0)
    )
    cues = stems.filter(
        (toxic_rate >= _CUE_RATIO * clean_rate) & (llr > math.log1p(num_tests))
    )
    top_cues = (
        cues.orderBy(llr.desc(), "stem")
        .select("stem", toxic_rate, clean_rate)
        .take(max_cues)
    )
    return _prune_broad_cues(top_cues)


def _prune_broad_cues(cues: list[tuple[str, float, float]]) -> list[str]:
    """Drop stems that fall below the cue ratio once their most frequent longer cue is excluded."""
    extension_rates: dict[str, tuple[float, float]] = {}
    for stem, toxic, clean in cues:
        for length in range(len(stem)):
            extension_rates[stem[:length]] = max(
                extension_rates.get(stem[:length], (0, 0)), (toxic, clean)
            )
    return [
        stem
        for stem, toxic, clean in cues
        for toxic_explained, clean_explained in [extension_rates.get(stem, (0, 0))]
        if toxic - toxic_explained >= _CUE_RATIO * (clean - clean_explained)
    ]


def label_words(words: WordBatch, toxic: np.ndarray, cues: list[str]) -> np.ndarray:
    """Return a mask of the words that match a cue and occur in a toxic text."""
    has_cue = (
        _lookup_stem_indices(words, pa.array(cues, pa.string())) < len(cues)
    ).any(axis=0)
    return has_cue[words.codes] & toxic[words.owners]


@dataclass(frozen=True)
class SpanTagger:
    """Linear-chain CRF with one weight per stem, followed by the bias and the transition weight."""

    stems: pa.Array
    weights: np.ndarray

    @classmethod
    def fit(cls, words: WordBatch, labels: np.ndarray) -> SpanTagger:
        """Maximize the likelihood of the word labels, using the toxic words' stems as features."""
        toxic_words = _normalize_vocabulary(words).take(np.unique(words.codes[labels]))
        stems = pa.concat_arrays(_extract_stems(toxic_words)).drop_null().unique()
        stem_indices = _lookup_stem_indices(words, stems)
        has_previous = ~mark_run_starts(words.owners)
        toxic_pairs = np.count_nonzero(labels & np.roll(labels, 1) & has_previous)

        def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
            scores = cls(stems, weights)._scores(stem_indices)[words.codes]
            expected = forward_backward(scores, weights[-1], has_previous)
            residuals = np.bincount(
                words.codes, expected.on - labels, stem_indices.shape[1]
            )
            stem_grad = sum(
                np.bincount(row, residuals, len(stems) + 1) for row in stem_indices
            )[:-1]
            nll = (
                expected.log_partition
                - scores[labels].sum()
                - weights[-1] * toxic_pairs
            )
            return nll, np.append(
                stem_grad, [residuals.sum(), expected.pairs_on - toxic_pairs]
            )

        return cls(
            stems, minimize(loss, len(stems) + 2, _FIELD_PENALTY, tolerance=1e-3)
        )

    def _scores(self, stem_indices: np.ndarray) -> np.ndarray:
        return (
            np.append(self.weights[:-2], 0)[stem_indices].sum(axis=0) + self.weights[-2]
        )

    def marginals(self, words: WordBatch) -> Marginals:
        scores = self._scores(_lookup_stem_indices(words, self.stems))[words.codes]
        return forward_backward(
            scores, self.weights[-1], ~mark_run_starts(words.owners)
        )


def _pool_marginals(words: WordBatch, probs: np.ndarray) -> np.ndarray:
    """Return an intercept and each text's top two marginals, which text length cannot inflate."""
    top1, top2 = np.zeros((2, len(words.counts)))
    np.maximum.at(top1, words.owners, probs)
    max_indices = np.flatnonzero(probs == top1[words.owners])
    remaining = probs.copy()
    remaining[max_indices[mark_run_starts(words.owners[max_indices])]] = 0
    np.maximum.at(top2, words.owners, remaining)
    return np.stack([np.ones(len(top1)), top1, top2], axis=1)


@dataclass(frozen=True)
class ToxicityModel:
    """A span tagger and the logistic weights that map its marginals to a document score."""

    tagger: SpanTagger
    calibration: np.ndarray

    @classmethod
    def fit(
        cls, words: WordBatch, labels: np.ndarray, toxic: np.ndarray, prior_odds: float
    ) -> ToxicityModel:
        """Fit on word and text labels, calibrating to the population's ``prior_odds`` of toxicity."""
        tagger = SpanTagger.fit(words, labels)
        features = _pool_marginals(words, tagger.marginals(words).on)

        def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
            log_odds = features @ weights
            return log_loss(log_odds, toxic), (sigmoid(log_odds) - toxic) @ features

        calibration = minimize(loss, features.shape[1], _SCORE_PENALTY)
        # A higher marginal must never lower the score.
        calibration[1:] = calibration[1:].clip(min=0)
        calibration[0] += math.log(
            prior_odds * (np.sum(~toxic) + 1) / (np.sum(toxic) + 1)
        )
        return cls(tagger, calibration if toxic.any() else np.array([-np.inf, 0, 0]))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_cue_docs: int = MAX_CUE_DOCUMENTS,
    limits: SampleLimits = TRAINING_SAMPLE,
) -> ToxicityModel:
    """Fit a model on ``(doc_id, toxic)`` labels, where ``toxic`` is 0 or 1.

    Cue selection uses at most ``max_cue_docs`` labelled ids per class, which also bounds the
    broadcast size. A sample of each class, within ``limits``, is collected to fit the CRF.
    Null labels and ids are ignored, conflicting labels resolve to toxic, and duplicates count once.
    With no toxic examples, the model scores every document 0.
    """
    doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    doc_labels = stored(doc_labels.agg(F.max("toxic").cast("boolean").alias("toxic")))
    totals = {True: 0, False: 0} | dict(doc_labels.groupBy("toxic").count().collect())

    def split_by_class(df: DataFrame) -> list[tuple[DataFrame, int]]:
        return [
            (df.filter(F.col("toxic") == label), total)
            for label, total in totals.items()
        ]

    sampled_ids = [
        sample_by_hash(ids, ids.doc_id, max_cue_docs, n)
        for ids, n in split_by_class(doc_labels)
    ]
    texts = docs.select("doc_id", valid_utf8_text().alias("text"))
    labelled = texts.join(F.broadcast(sampled_ids[0].union(sampled_ids[1])), "doc_id")
    examples = _deduplicate_examples(
        stored(labelled.groupBy("text").agg(F.max("toxic").alias("toxic")))
    )

    samples = [
        limits.draw(df, min(n, max_cue_docs)) for df, n in split_by_class(examples)
    ]
    table = samples[0].union(samples[1]).toArrow()
    words = WordBatch.of(table["text"].combine_chunks())
    toxic = np.asarray(table["toxic"], bool)
    word_labels = label_words(words, toxic, find_cues(examples))
    return ToxicityModel.fit(
        words, word_labels, toxic, (totals[True] + 1) / (totals[False] + 1)
    )


def fit_on_spans(
    annotated: DataFrame, limits: SampleLimits = TRAINING_SAMPLE
) -> ToxicityModel:
    """Fit a model on texts annotated with ``toxic_spans``, ignoring rows where they are null.

    Texts with and without spans are sampled separately, each within ``limits``, and collected.
    """
    spans = F.col("toxic_spans").cast(SPANS_TYPE)
    examples = annotated.select(valid_utf8_text().alias("text"), spans).dropna()
    class_dfs = [
        examples.filter(condition)
        for condition in (F.size(spans) > 0, F.size(spans) == 0)
    ]
    totals = [df.count() for df in class_dfs]
    table = DataFrame.union(*map(limits.draw, class_dfs, totals)).toArrow()
    texts, true_spans = (column.combine_chunks() for column in table.columns)
    words = WordBatch.of(texts)
    toxic = np.asarray(pc.list_value_length(true_spans)) > 0
    prior_odds = (totals[0] + 1) / (totals[1] + 1)
    return ToxicityModel.fit(words, words.touched_by(true_spans), toxic, prior_odds)


def tag_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a document-level ``score`` from 0 to 1 and ``toxic_spans`` as code point offsets.

    A span is a run of words with a toxicity probability above 0.5. Only the text column is read,
    and null or empty text scores as clean. There is no shuffle, duplicates and null ids pass
    through, and existing columns with the output names are overwritten.
    """

    def tag_batch(texts: pa.Array) -> list:
        words = WordBatch.of(texts)
        probs = model.tagger.marginals(words).on
        return [
            sigmoid(_pool_marginals(words, probs) @ model.calibration),
            words.spans(probs > 0.5),
        ]

    return with_kernel_columns(
        docs, valid_utf8_text(), tag_batch, f"score double, toxic_spans {SPANS_TYPE}"
    )
