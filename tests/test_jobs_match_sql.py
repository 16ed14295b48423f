"""Verify that each job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from barlytics.catalog import get_all_jobs
from barlytics.operators.skew import MIN_SLICE_ROWS_SETTING
from barlytics.plans import ingest, ingest_sql
from barlytics.session import fallback_settings
from tests.compare import (
    as_arrow,
    assert_matches_sql,
    assert_same_table,
    connect_duckdb,
    get_reference_sql,
)

JOBS_WITH_REFERENCE_SQL = [
    job for job in get_all_jobs().values() if get_reference_sql(job)
]


@contextmanager
def run_side_by_side(request, spark, data_dir):
    """Run the selected tests' jobs concurrently and yield their futures, keyed by job.

    The jobs are small, so running them sequentially would leave most cores idle.
    """
    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            job: pool.submit(lambda job: as_arrow(job(spark, data_dir)), job)
            for job in (item.callspec.params["job"] for item in selected_tests)
        }
    finally:
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="class")
def sample_results(request, spark, sample_dir):
    with run_side_by_side(request, spark, sample_dir) as futures:
        yield futures


class TestOnTheSampleMarket:
    @pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
    def test_job(self, sample_results, sample_dir, job):
        expected = (
            connect_duckdb(sample_dir).sql(get_reference_sql(job)).to_arrow_table()
        )
        assert_same_table(sample_results[job].result(), expected)


@pytest.fixture(scope="class")
def odd_results(request, spark, odd_dir):
    skew_settings = fallback_settings(spark, {MIN_SLICE_ROWS_SETTING: "2"})
    with skew_settings, run_side_by_side(request, spark, odd_dir) as futures:
        yield futures


class TestOnOddRowsWithHotKeysSplit:
    @pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
    def test_job(self, odd_results, odd_dir, job):
        expected = connect_duckdb(odd_dir).sql(get_reference_sql(job)).to_arrow_table()
        assert len(expected) > 0
        assert_same_table(odd_results[job].result(), expected)


@pytest.mark.parametrize("market", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize(
    "job, sql",
    [
        pytest.param(
            ingest.encode_bars, ingest_sql.ENCODE_BARS_FIELDS, id="encode_bars"
        ),
        pytest.param(
            ingest.publish_history, ingest_sql.PUBLISH_HISTORY_FIELDS, id="publish"
        ),
    ],
)
def test_decoded_messages_match_source_bars(spark, request, market, job, sql):
    data_dir = request.getfixturevalue(market)
    assert_matches_sql(job(spark, data_dir).drop("value"), sql, data_dir)
