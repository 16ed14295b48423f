"""Pipeline that turns raw documents into packed training sequences using ``barlytics.llm``.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last only filter rows, preserving their values and any extra columns.

Both quality stages drop null and empty texts. Rows with a null ID are treated as regular documents,
and duplicate rows are reduced to one. Long texts are not truncated for evaluation, and empty input
produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barlytics.llm.exact_dedup import drop_duplicates
from barlytics.llm.frames import filter_kept_rows, stored
from barlytics.llm.jaccard_join import drop_near_duplicates
from barlytics.llm.jobs import packing_layout, read_table
from barlytics.llm.quality_classifier import classify_quality, fit_quality_model
from barlytics.llm.quality_rules import apply_quality_rules
from barlytics.llm.shingles import Similarity


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the input documents and drop those it rejects."""
    model = fit_quality_model(docs)
    return filter_kept_rows(docs, lambda df: classify_quality(df, model))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents."""
    return filter_kept_rows(docs, apply_quality_rules)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the smallest ID."""
    return drop_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, Similarity(words=5, threshold=0.8))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence."""
    return packing_layout(docs)


STAGES = [
    ("quality_classifier", quality_classifier),
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("ngram_jaccard_join", near_dedup),
    ("best_fit_packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
