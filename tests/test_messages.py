import datetime as dt
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barlytics.operators import messages
from barlytics.schemas import BAR_FIELDS, MESSAGE_SCHEMA, PRICE_COLUMNS
from tests.build import (
    INF,
    NAN,
    at,
    bar,
    day,
    feed,
    create_df,
    create_message_df,
    payload,
)
from tests.compare import as_arrow, assert_same_table, collect_tuples

# Synthetic payloads, most deliberately corrupted, with their expected status and non-null fields.
PAYLOAD_CASES = [
    (b'{"time": "2024-01-02"}', "ok", {"time": day(2)}),
    (b'{"time": "2024-01-02T07:00:00+07:00"}', "ok", {"time": day(2)}),
    (b'{"time": "2024-01-02T07:00+07:00"}', "ok", {"time": day(2)}),
    (
        b'{"time": "2024-01-02 00:00:00.25Z"}',
        "ok",
        {"time": at("2024-01-02 00:00:00.25")},
    ),
    (
        b' {\n"volume":3000000000, "Open": 1, "x": {"open": "1"}}\n',
        "ok",
        {"volume": 3 * 10**9},
    ),
    (b'{"open": 2, "high": 1e999, "low": null}', "ok", {"open": 2.0, "high": INF}),
    (b'{"id": 20240102}', "ok", {"id": "20240102"}),
    (b'{"id": 20240102.0}', "ok", {"id": "20240102.0"}),
    (b'{"id": "true", "note": "}"}', "ok", {"id": "true"}),
    (b'{"id": "", "_corrupt": "x"}', "ok", {"id": ""}),
    (b"{}", "ok", {}),
    (
        b'{"meta":{"id":7},"time":"2024-01-02","id":1.50}',
        "ok",
        {"time": day(2), "id": "1.50"},
    ),
    (rb'{"note": "\"id\": 7 \\", "id": 1e2}', "ok", {"id": "1e2"}),
    (b'{"note": {"a": 1, "a": 2}, "id": "null"}', "ok", {"id": "null"}),
    (b'{"note": "' + rb"long \" " * 50_000 + b'", "id": 5}', "ok", {"id": "5"}),
    (
        b'{"open": +INF, "high": Infinity, "low": -Infinity, "close": 2}',
        "mistyped",
        {"close": 2.0},
    ),
    (b'{"id":{"a":1,"a":2},"open":1}', "mistyped", {"open": 1.0}),
    (b'{"id": NaN}', "mistyped", {}),
    (b'{"open": "1.5", "close": 2}', "mistyped", {"close": 2.0}),
    (b'{"open": "NaN", "close": 2}', "mistyped", {"close": 2.0}),
    (b'{"open": {"a": [1]}, "close": 2}', "mistyped", {"close": 2.0}),
    (b'{"open": "", "id": "x"}', "mistyped", {"id": "x"}),
    (b'{"volume": 3.0}', "mistyped", {}),
    (b'{"volume": 9223372036854775808}', "mistyped", {}),
    (b'{"time": 1704153600}', "mistyped", {}),
    (b'{"time": "2024"}', "mistyped", {}),
    (b'{"time": "2024-02-30"}', "mistyped", {}),
    (b'{"id": true}', "mistyped", {}),
    (b'{"id": [1]}', "mistyped", {}),
    (b'{"open": 1, "close": 2', "malformed", {}),
    (b'{"open": 1} more', "malformed", {}),
    (b'{"open": 1}{"open": 2}', "malformed", {}),
    (b'{"open": 1}, {"open": 2}', "malformed", {}),
    (b'{"open": 1}]', "malformed", {}),
    (b'[{"open": 1}]', "malformed", {}),
    (b'{"time":"2024-03-05","id":"x"},null] junk', "malformed", {}),
    (b'{"id":"x"},{"id":"forged"}] junk', "malformed", {}),
    (b"{'open': 1}", "malformed", {}),
    (b'{"id": "\xff"}', "malformed", {}),
    (b"null", "malformed", {}),
    (b" \t\n", "empty", {}),
    (b"", "empty", {}),
    (None, "empty", {}),
]


def test_decode_assigns_status_and_preserves_valid_fields(spark):
    decoded_df = messages.decode(
        create_message_df(spark, [value for value, _, _ in PAYLOAD_CASES])
    )
    actual = [
        (
            row["value"],
            row["status"],
            {f: row[f] for f in BAR_FIELDS if row[f] is not None},
        )
        for row in as_arrow(decoded_df.orderBy("log_offset")).to_pylist()
    ]
    assert actual == PAYLOAD_CASES


def test_rejects_message_with_first_applicable_reason(spark):
    # Synthetic invalid messages.
    invalid_cases = [
        (None, None, "empty"),
        (None, b"\x80\xfe", "corrupt"),
        (None, b"{}", "no_symbol"),
        (b"A", b"{}", "no_time"),
        (b"A", b'{"time": "2024-01-02"}', "no_id"),
    ]
    valid_case = (b"", b'{"time": "2024-01-02", "id": ""}', None)
    rows = [
        (0, offset, day(1), *case[:2])
        for offset, case in enumerate([*invalid_cases, valid_case])
    ]
    validated_df = messages.validate_messages(create_df(spark, MESSAGE_SCHEMA, rows))
    rejected_rows = collect_tuples(
        messages.rejected(validated_df), "log_offset", "key", "value", "reason"
    )
    assert [row[1:] for row in rejected_rows] == invalid_cases
    assert collect_tuples(
        messages.accepted(validated_df), "symbol", "id", "volume"
    ) == [("", "", None)]


def test_single_symbol_topic_accepts_null_keys(spark):
    null_key_df = create_message_df(spark, [bar(day(1))]).withColumn(
        "key", F.lit(None).cast("binary")
    )
    assert collect_tuples(
        messages.accepted(messages.validate_messages(null_key_df, "ONE")), "symbol"
    ) == [("ONE",)]


def test_canonical_and_non_canonical_payloads_decode_identically(spark):
    # Synthetic payloads with edge-case and malformed literals. A leading space makes them non-canonical.
    canonical = payload(bar(day(2), 21.35))
    numeric_literals = [
        b"0",
        b"-7",
        b"007",
        b"1.",
        b"0.1",
        b"16777217.0000001",
        b"9" * 18,
        b"9" * 19,
    ]
    payloads = [
        canonical.replace(old, new)
        for old in (b"21.35", b"100")
        for new in numeric_literals
    ]
    payloads += [
        canonical.replace(b"01-02", b"02-30"),
        canonical.replace(b'": ', b'":').replace(b", ", b","),
    ]
    unpadded_table, padded_table = (
        as_arrow(
            messages.decode(
                create_message_df(spark, [prefix + value for value in payloads])
            ).drop("value")
        )
        for prefix in (b"", b" ")
    )
    assert_same_table(unpadded_table, padded_table)


def test_encode_writes_all_fields_in_order_with_unquoted_numbers(spark):
    time = at("2024-01-02 03:04:05.678")
    row = bar(time, 1.5, open=NAN, high=INF, low=None, symbol="Ｚ", id="NaN")
    [(key, value)] = collect_tuples(messages.encode(feed(spark, [row])))
    assert key == "Ｚ".encode()
    assert json.loads(
        value, object_pairs_hook=list, parse_constant=lambda token: [token]
    ) == [
        ("time", "2024-01-02 03:04:05"),
        ("open", ["NaN"]),
        ("high", INF),
        ("low", None),
        ("close", 1.5),
        ("volume", 100),
        ("id", "NaN"),
    ]


WHOLE_SECOND_DATETIME_STRATEGY = st.datetimes(dt.datetime(1900, 1, 1)).map(
    lambda time: time.replace(microsecond=0)
)
BAR_STRATEGY = st.fixed_dictionaries(
    {
        "symbol": st.none() | st.text(),
        "time": st.none() | WHOLE_SECOND_DATETIME_STRATEGY,
        **dict.fromkeys(PRICE_COLUMNS, st.none() | st.floats(width=32)),
        "volume": st.none() | st.integers(-(2**63), 2**63 - 1),
        "id": st.none() | st.text() | st.sampled_from([':"NaN",', "20240102"]),
    }
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(BAR_STRATEGY, min_size=20, max_size=40))
def test_encode_decode_round_trip(spark, rows):
    bars_df = feed(spark, rows).drop("received_at")
    decoded_df = messages.decode(messages.encode(bars_df, keep=["seq"])).filter(
        "status = 'ok'"
    )
    assert_same_table(as_arrow(decoded_df.select(*bars_df.columns)), as_arrow(bars_df))
