import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F

from barlytics.functions.text import parse_price, parse_time, parse_volume
from barlytics.operators import messages
from barlytics.plans import audits_sql, ingest, shared_sql
from barlytics.sinks.parquet import ParquetStore
from barlytics.sources.tables import read_symbol_history, read_table
from barlytics.sources.topics import FolderTopic, KafkaTopic, open_topic
from barlytics.streaming.producer import BAD_LINES, publish_downloads
from tests.build import (
    at,
    bar,
    day,
    feed,
    create_df,
    create_message_df,
    on,
    write_tables,
)
from tests.compare import assert_matches_sql, connect_duckdb, collect_tuples

# Synthetic cells, many deliberately malformed, mapped to their expected parsed values.
CELL_PARSING_CASES = {
    parse_time: {
        " 2024-02-29  ": at("2024-02-29"),
        "2024-01-02 23:59:59": at("2024-01-02 23:59:59"),
        **dict.fromkeys(
            ["2023-02-29", "2024-01-02 24:00:00", "2024-1-2", "02/01/2024", "2024"]
        ),
        **dict.fromkeys(["2024-01-02T00:00:00", "2024-01-02\n", "", None]),
    },
    parse_price: {
        **{" 12.5 ": 12.5, "+.5": 0.5, "-3.": -3.0, "12E2": 1200.0},
        **dict.fromkeys(
            ["1,5", "1f", "inf", "nan", "0x10", "１２", ".", "1e", "\t1", "", None]
        ),
    },
    parse_volume: {
        **{
            "1333.99": 1333,
            "-3.9": -3,
            "-.9": 0,
            "12e2": 1200,
            "1.9999e3": 1999,
            "1e-400": 0,
        },
        "9007199254740993.0": 9007199254740993,
        "9.223372036854775807e18": 2**63 - 1,
        "-9223372036854775808.5": -(2**63),
        "0." + "9" * 60: 0,
        **dict.fromkeys(
            ["9223372036854775808", "1e19", "1e400", "NaN", "1,000", "-", None]
        ),
    },
}


@pytest.mark.parametrize("parse", CELL_PARSING_CASES)
def test_parses_cells_strictly(spark, parse):
    cells_df = create_df(
        spark, "cell string", [(cell,) for cell in CELL_PARSING_CASES[parse]]
    )
    assert (
        dict(collect_tuples(cells_df.withColumn("value", parse(F.col("cell")))))
        == CELL_PARSING_CASES[parse]
    )


def test_strict_publish_fails_before_sending_messages(spark, odd_dir, tmp_path):
    with pytest.raises(SparkRuntimeException, match="unconvertible line"):
        ingest.publish_history(spark, odd_dir, str(tmp_path), strict=True)
    assert not (tmp_path / "topic").exists()


def test_producer_propagates_write_failure(spark, odd_dir, tmp_path):
    (tmp_path / "file").write_text("in the way")
    topic = FolderTopic(f"{tmp_path}/file/topic")
    with pytest.raises(Py4JJavaError):
        publish_downloads(spark, odd_dir, topic, ParquetStore(spark, str(tmp_path)))


def test_publishes_bars_in_time_order_and_quarantines_bad_lines(
    spark, odd_dir, sliced, tmp_path
):
    topic = FolderTopic(f"{tmp_path}/topic")
    store = ParquetStore(spark, str(tmp_path))
    publish_downloads(spark, odd_dir, topic, store)

    key_window = Window.partitionBy("key").orderBy("log_offset")
    checks_df = messages.decode(topic.read(spark)).select(
        (F.col("time") < F.lag("time").over(key_window)).alias("went_back"),
        (F.col("partition_no") != F.lag("partition_no").over(key_window)).alias(
            "moved"
        ),
    )
    assert checks_df.filter("went_back OR moved").isEmpty()

    bad_lines_sql = (
        f"SELECT request_id, line_no FROM {shared_sql.PARSED_LINES} WHERE NOT is_good"
    )
    assert_matches_sql(
        store.table(BAD_LINES).read().drop("cells"), bad_lines_sql, odd_dir
    )


def test_publishes_same_day_bars_by_event_time_not_download_order(spark, tmp_path):
    times = ["2024-01-02 07:00:00", "2024-01-02 00:00:00"]
    lines = [(1, line_no, [time, *"11111"]) for line_no, time in enumerate(times)]
    requests = [{"request_id": 1, "symbol": "A", "requested_at": day(9)}]
    write_tables(tmp_path, {"history_requests": requests, "vendor_rows": lines})
    topic = FolderTopic(f"{tmp_path}/topic")
    ingest.publish_history(spark, str(tmp_path), topic=topic)
    published_rows = collect_tuples(
        messages.decode(topic.read(spark)), "log_offset", "time"
    )
    assert [str(time) for _, time in published_rows] == sorted(times)


def test_second_publish_continues_from_last_offset(spark, tmp_path):
    topic = open_topic(str(tmp_path / "topic"))
    topic.publish(feed(spark, [bar(day(3)), bar(day(2))]))
    topic.publish(feed(spark, [bar(day(1))]))
    published_rows = collect_tuples(
        messages.decode(topic.read(spark)), "log_offset", "time"
    )
    assert [time for _, time in published_rows] == [day(2), day(3), day(1)]
    assert len({offset for offset, _ in published_rows}) == 3


def test_publish_does_not_read_previously_published_files(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/a topic")
    topic.publish(feed(spark, [bar(day(1))]))
    original_contents = {
        path: path.read_bytes() for path in tmp_path.rglob("*.parquet")
    }
    # Corrupt the files so that any attempt to read them fails.
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    topic.publish(feed(spark, []))
    topic.publish(feed(spark, [bar(day(2))]))
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert collect_tuples(topic.read(spark), "log_offset") == [(0,), (1,)]


def test_offsets_continue_after_messages_from_another_writer(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    topic.publish(feed(spark, [bar(day(1))]))
    topic.append(create_message_df(spark, [bar(day(2))], first_offset=70))
    topic.publish(feed(spark, [bar(day(3))]))
    assert collect_tuples(topic.read(spark), "log_offset") == [(0,), (70,), (71,)]


def test_changes_only_publish_is_idempotent(spark, odd_dir, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    store = ParquetStore(spark, str(tmp_path))
    topic.append(read_table(spark, odd_dir, "topic_messages"))
    expected_count = topic.read(spark).count() + len(
        connect_duckdb(odd_dir).sql(audits_sql.UNPUBLISHED_CHANGES)
    )
    for _ in range(2):
        publish_downloads(spark, odd_dir, topic, store, changes_only=True)
        assert topic.read(spark).count() == expected_count


def test_every_record_is_parsed_or_quarantined(spark, odd_dir, tmp_path):
    parsed_df = ingest.bars_from_records(spark, odd_dir, str(tmp_path)).select(
        "record_id"
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/bad_records/*/period=*").select(
        "record_id"
    )
    assert_matches_sql(
        parsed_df.union(quarantined_df),
        "SELECT DISTINCT record_id FROM bar_records",
        odd_dir,
    )


def test_symbol_history_date_range_is_inclusive(spark, odd_dir):
    bars_df = read_symbol_history(
        spark, odd_dir, "HOT", on("2024-07-01"), on("2024-09-30")
    )
    predicate = "symbol = 'HOT' AND time::DATE BETWEEN '2024-07-01' AND '2024-09-30'"
    assert_matches_sql(
        bars_df.select("seq"), f"SELECT seq FROM daily_bars WHERE {predicate}", odd_dir
    )


@pytest.mark.parametrize(
    "file_format, options", [("csv", {"header": "true"}), ("json", {})]
)
def test_reads_history_from_csv_and_json(
    spark, small_dir, tmp_path, file_format, options
):
    valid_bars_sql = (
        f"FROM daily_bars WHERE {shared_sql.has_valid_prices()} AND id <> ''"
    )
    connect_duckdb(small_dir).sql(
        f"COPY ({valid_bars_sql}) TO '{tmp_path}/daily_bars.{file_format}'"
    )
    bars_df = read_table(spark, str(tmp_path), "daily_bars", file_format, **options)
    assert_matches_sql(bars_df, valid_bars_sql, small_dir)


def test_parses_kafka_uri_into_connector_options():
    topic = open_topic("kafka://one:9092,two:9092/bars", maxOffsetsPerTrigger="1000")
    source_options = topic.source_options()
    sink_options = topic.sink_options()
    servers_key = "kafka.bootstrap.servers"
    assert (
        source_options[servers_key] == sink_options[servers_key] == "one:9092,two:9092"
    )
    assert source_options["subscribe"] == sink_options["topic"] == "bars"
    assert (
        source_options["startingOffsets"],
        source_options["maxOffsetsPerTrigger"],
    ) == ("earliest", "1000")
    with pytest.raises(ValueError, match="host:port/name"):
        open_topic("kafka://one:9092")


def test_kafka_records_are_encoded_before_shuffle_and_sort(spark, monkeypatch, capsys):
    written_dfs = []
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda self, **_: written_dfs.append(self._df)
    )
    KafkaTopic("one:9092", "bars").publish(
        feed(spark, [bar(day(n)) for n in (3, 1, 2)])
    )
    written_dfs[0].explain()
    assert "hashpartitioning(key" in capsys.readouterr().out
    published_rows = written_dfs[0].collect()
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    records_df = create_df(
        spark,
        kafka_schema,
        [(*row, "bars", 4, n, day(9)) for n, row in enumerate(published_rows)],
    )
    decoded_df = messages.decode(KafkaTopic.to_messages(records_df))
    assert collect_tuples(
        decoded_df, "partition_no", "log_offset", "symbol", "time"
    ) == [(4, n, "A", day(n + 1)) for n in range(3)]
