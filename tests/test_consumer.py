from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from barlytics.sinks.parquet import ParquetStore
from barlytics.sources.topics import FolderTopic
from barlytics.streaming.consumer import (
    AVG_BY_DAY,
    MUTATION_CHECK,
    TREND_BY_DAY,
    VOLUME_BY_MONTH,
    Consumer,
    ResultSpec,
)
from barlytics.streaming.runner import stop_all
from tests.build import bar, day, feed, create_message_df
from tests.compare import collect_tuples
from tests.faults import simulate_crash_before_commit


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(f"{tmp_path}/topic")


@pytest.mark.parametrize("open_store", [ParquetStore])
def test_tables_are_correct_after_crash_recovery(spark, tmp_path, topic, open_store):
    consumer = Consumer(
        spark, topic, open_store(spark, str(tmp_path)), f"{tmp_path}/progress"
    )
    # Volumes are powers of two, so each sum identifies its bars. "ping" is deliberately malformed.
    first_batch = [
        bar(day(3), volume=1),
        bar(day(5), volume=2),
        bar(day(9), volume=4),
        b"ping",
    ]
    topic.append(create_message_df(spark, first_batch, first_offset=10))
    consumer.run(interval=None)
    simulate_crash_before_commit(tmp_path)

    topic.append(
        create_message_df(spark, [bar(day(3), 99.0, volume=8)], first_offset=0)
    )
    corrected_bar = bar(day(9), 14.0, open=10.0, volume=16)
    topic.append(
        create_message_df(
            spark, [corrected_bar, bar(day(32), volume=32)], first_offset=20
        )
    )
    consumer.run(interval=None)

    assert collect_tuples(consumer.read(AVG_BY_DAY), "id", "avg_by_day") == [
        ("20240103", 10.0),
        ("20240105", 10.0),
        ("20240109", 13.0),
        ("20240201", 10.0),
    ]
    assert collect_tuples(consumer.read(TREND_BY_DAY).filter("trend = 'Up'"), "id") == [
        ("20240109",)
    ]
    assert collect_tuples(consumer.read(VOLUME_BY_MONTH)) == [
        ("A", 1, 31),
        ("A", 2, 32),
    ]
    assert collect_tuples(consumer.read(MUTATION_CHECK)) == [
        ("A", day(3), day(8), 3, 1.5, False),
        ("A", day(8), day(13), 20, 10.0, False),
    ]
    rejected_rows = collect_tuples(consumer.read_rejected(), "key", "value", "reason")
    assert rejected_rows == [(b"A", b"ping", "corrupt")]


def test_decoded_log_files_can_expire_once_all_queries_commit(spark, tmp_path, topic):
    store = ParquetStore(spark, str(tmp_path))
    result_specs = [AVG_BY_DAY, TREND_BY_DAY]
    consumer = Consumer(spark, topic, store, f"{tmp_path}/progress", result_specs)
    avg_only_consumer = replace(consumer, results=result_specs[:1])
    assert consumer.superseded() == []
    topic.append(create_message_df(spark, [bar(day(1))]))
    consumer.run(interval=None)
    superseded_paths = consumer.superseded()

    topic.append(create_message_df(spark, [bar(day(2))], first_offset=1))
    avg_only_consumer.run(interval=None)
    assert superseded_paths and avg_only_consumer.superseded() == superseded_paths
    for path in superseded_paths:
        Path(path.removeprefix("file:")).unlink()

    consumer.run(interval=None)
    assert collect_tuples(consumer.read(TREND_BY_DAY), "id") == [
        ("20240101",),
        ("20240102",),
    ]
    assert consumer.superseded()
    simulate_crash_before_commit(tmp_path)
    assert consumer.superseded() == []


def test_volume_overflow_does_not_fail_consumer(spark, tmp_path, topic):
    consumer = Consumer(
        spark, topic, ParquetStore(spark, str(tmp_path)), f"{tmp_path}/progress"
    )
    topic.append(
        create_message_df(
            spark, [bar(day(3), volume=2**63 - 1), bar(day(4), volume=1), bar(day(32))]
        )
    )
    consumer.run(interval=None)
    assert collect_tuples(consumer.read(VOLUME_BY_MONTH)) == [
        ("A", 1, None),
        ("A", 2, 100),
    ]
    assert collect_tuples(consumer.read(MUTATION_CHECK)) == [
        ("A", day(3), day(8), None, 2.0**62, False)
    ]


def test_running_consumer_processes_new_messages(spark, tmp_path, topic):
    store = ParquetStore(spark, str(tmp_path))
    consumer = Consumer(spark, topic, store, f"{tmp_path}/progress", [VOLUME_BY_MONTH])
    (tmp_path / "topic").mkdir()
    queries = consumer.start("100 milliseconds")
    try:
        for num_published in (1, 2):
            topic.publish(feed(spark, [bar(day(num_published))]))
            for query in queries:
                query.processAllAvailable()
            assert collect_tuples(consumer.read(VOLUME_BY_MONTH)) == [
                ("A", 1, 100 * num_published)
            ]
    finally:
        stop_all(queries)


def test_query_failure_stops_all_queries(spark, tmp_path, topic):
    def failing_transform(bars_df):
        return bars_df.withColumn(
            "avg_by_day", F.raise_error("made-up failure").cast("double")
        )

    topic.append(create_message_df(spark, [bar(day(1))]))
    result_specs = [VOLUME_BY_MONTH, ResultSpec(AVG_BY_DAY.table, failing_transform)]
    consumer = Consumer(
        spark, topic, ParquetStore(spark, str(tmp_path)), f"{tmp_path}/p", result_specs
    )
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        consumer.run("100 milliseconds")
    assert spark.streams.active == []
