"""Test that selecting rows by key is consistent across plans and minimizes shuffled text."""

import pytest
from pyspark.sql import functions as F

from barlytics.llm import frames
from barlytics.llm.frames import select_rows_by_keys, sha256, stored, text_or_empty
from tests.build import create_df
from tests.compare import collect_tuples
from tests.llm.corpus import DOCS_SCHEMA

UNIQUE_ROWS = [(n, f"text {n}") for n in range(40)]
EDGE_CASE_ROWS = [
    *[(50, "copy")] * 30,
    (50, "other"),
    (51, "a"),
    (51, "b"),
    (None, "c"),
    (None, None),
]
EDGE_CASE_REQUESTED_ROWS = [(50, "copy"), (51, "a"), (51, "b"), (None, None)]


def fetch_rows(spark, rows, requested_rows):
    digest = sha256(text_or_empty())
    keys_df = create_df(spark, DOCS_SCHEMA, requested_rows).select(
        "doc_id", digest.alias("digest")
    )
    docs_df = create_df(spark, "doc_id int, text string", rows).repartition(3)
    conflicting_columns = {
        name: F.lit(name) for name in ("row", "id_hash", "origin", "share", "_lane")
    }
    return select_rows_by_keys(
        stored(docs_df.withColumns(conflicting_columns)), digest, keys_df
    )


@pytest.mark.parametrize("broadcast_ids", [0, frames.BROADCAST_IDS])
@pytest.mark.parametrize(
    "wanted",
    [
        UNIQUE_ROWS[:3] + EDGE_CASE_REQUESTED_ROWS,
        UNIQUE_ROWS[3:] + EDGE_CASE_REQUESTED_ROWS,
    ],
)
def test_returns_each_requested_row_once(
    spark, scattered, monkeypatch, broadcast_ids, wanted
):
    monkeypatch.setattr(frames, "BROADCAST_IDS", broadcast_ids)
    result_df = fetch_rows(spark, UNIQUE_ROWS + EDGE_CASE_ROWS, wanted)
    assert collect_tuples(result_df, "doc_id", "text") == collect_tuples(
        create_df(spark, DOCS_SCHEMA, wanted)
    )
    assert collect_tuples(result_df.drop("doc_id", "text").distinct()) == [
        tuple(result_df.columns[2:])
    ]


@pytest.mark.parametrize("wanted", [UNIQUE_ROWS[:3], UNIQUE_ROWS[3:]])
@pytest.mark.parametrize("broadcast_ids, shuffled", [(3, False), (2, True)])
def test_plan_avoids_sort_and_shuffles_only_above_broadcast_threshold(
    spark, monkeypatch, capsys, wanted, broadcast_ids, shuffled
):
    monkeypatch.setattr(frames, "BROADCAST_IDS", broadcast_ids)
    fetch_rows(spark, UNIQUE_ROWS, wanted).explain()
    plan = capsys.readouterr().out
    assert "Sort" not in plan and "sha2" not in plan
    assert ("hashpartitioning" in plan, "Broadcast" in plan) == (shuffled, not shuffled)
