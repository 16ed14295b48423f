from barlytics.operators import messages
from barlytics.plans.ingest import repair_and_resend
from barlytics.sinks.parquet import ParquetStore
from barlytics.sources.topics import FolderTopic
from barlytics.streaming.resend import HELD_MESSAGES
from tests.build import (
    INF,
    NAN,
    at,
    bar,
    day,
    create_message_df,
    message_rows,
    write_tables,
)
from tests.compare import as_arrow, assert_same_table, collect_tuples

# Synthetic malformed message fields mapped to their repaired values. None means quarantined ("held").
CASES = {
    '"open": "1.5", "close": NaN': {"open": 1.5, "close": NAN},
    '"high": "-2e999", "low": "0", "id": 7.50': {
        "high": -INF,
        "low": 0.0,
        "id": "7.50",
    },
    '"volume": 3.0': {"volume": 3},
    '"volume": "12e2"': {"volume": 1200},
    '"volume": "-0.0e5"': {"volume": 0},
    '"volume": 12300E-2': {"volume": 123},
    '"volume": 0.05e+2': {"volume": 5},
    '"volume": "9223372036854775807.000"': {"volume": 2**63 - 1},
    '"id": null': {},
    '"volume": 9223372036854775808': None,
    '"volume": 3.5': None,
    '"volume": 1e99999999999': None,
    f'"volume": 3.{"0" * 50}1': None,
    '"open": "NaN"': None,
    '"open": " 1.5"': None,
    '"open": "1,5"': None,
    '"open": "01"': None,
    '"id": true': None,
    '"open": 1}': None,
}
TIME = "2024-01-02T23:30:00.25-01:00"
MESSAGE_VALUES = [f'{{"time": "{TIME}", {fields}}}'.encode() for fields in CASES]


def test_resends_repairable_messages_once_and_quarantines_the_rest(spark, tmp_path):
    write_tables(
        tmp_path, {"topic_messages": message_rows([*MESSAGE_VALUES, bar(day(1))])}
    )
    event_time = at("2024-01-03 00:30:00.25")
    resent_defaults = {
        "outcome": "resent",
        "symbol": "A",
        "time": event_time,
        "id": "20240103",
    }
    expected = [
        {
            "partition_no": 0,
            "log_offset": n,
            **({"outcome": "held"} if x is None else resent_defaults | x),
        }
        for n, x in enumerate(CASES.values())
    ]
    for _ in range(2):
        actual = as_arrow(repair_and_resend(spark, str(tmp_path), f"{tmp_path}/out"))
        assert_same_table(actual, actual.from_pylist(expected, actual.schema))
        assert FolderTopic(f"{tmp_path}/out/resent").read(spark).count() == 9
    quarantined_df = ParquetStore(spark, f"{tmp_path}/out").table(HELD_MESSAGES).read()
    assert collect_tuples(quarantined_df, "key", "value") == [
        (b"A", value) for value in sorted(MESSAGE_VALUES[9:])
    ]


def test_message_resent_to_source_topic_reaches_consumer(spark, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    topic.append(create_message_df(spark, [MESSAGE_VALUES[2], MESSAGE_VALUES[-1]]))
    for _ in range(2):
        repair_and_resend(spark, "", topic=topic)
    accepted_df = messages.accepted(messages.validate_messages(topic.read(spark)))
    assert collect_tuples(accepted_df, "symbol", "id", "volume") == [
        ("A", "20240103", 3)
    ]
