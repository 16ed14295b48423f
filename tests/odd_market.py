"""Generate a small synthetic market dataset that covers edge cases.

The data is skewed (one symbol has a third of the rows), one bar is duplicated hundreds of times,
sequence numbers are out of order with arrival times, and every nullable column contains nulls.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from barlytics.schemas import BAR_FIELDS, BAR_VALUE_COLUMNS, PRICE_COLUMNS
from tests.build import INF, NAN, at, bar, on, payload

# The last two symbols have opposite sort orders in UTF-8 and UTF-16.
SYMBOLS = [
    "HOT",
    "hot",
    "HOT ",
    "",
    "FLAT",
    "TWIN1",
    "TWIN2",
    "TWIN3",
    "BRIEF",
    "Ｚ",
    "𝐙",
]
DATES = [at("2024-06-03") + dt.timedelta(days=n) for n in range(235)]

# Deliberately corrupted text.
BAD_CELLS = [None, "", " 7.5 ", *"n/a 1,5 NaN 12e2 1f inf 2024-02-30 -3.9 1e19".split()]
BAD_VALUES = [
    None,
    b"",
    b" \n",
    b"ping",
    b"\x80\xfe",
    b"[1, 2]",
    b"{}",
    b'{"time": "2024-07-01", "open": 1',
    b'{"time": "2024-07-01", "id": "x"} again',
    b'{"time": "2030-01-01", "id": "x", "close": "NaN"}',
    b'{"time": "2030-01-01", "id": null}',
    b'{"time": 1719792000, "id": "x"}',
    b'{"time": "2024-07-01T06:00:00+07:00", "id": 7, "extra": {"a": [1]}}',
]

_PRICE_TYPES = dict.fromkeys(PRICE_COLUMNS, pa.float32())


def _corrupt_row(rng: random.Random, row: dict) -> dict:
    if rng.random() < 0.06:
        row[rng.choice(["symbol", *BAR_FIELDS])] = None
    if rng.random() < 0.04:
        row[rng.choice(PRICE_COLUMNS)] = rng.choice([NAN, INF, -INF, 0.0, -1.5])
    if rng.random() < 0.02:
        row["id"] = rng.choice(["", "20240603"])
    return row


def _bar(
    rng: random.Random,
    symbol: str,
    time: dt.datetime,
    open_price: float,
    price_return: float,
) -> dict:
    close_price = round(open_price * (1 + price_return), 1)
    delay_hours = rng.choice([0, 0, 0, 0, 0, 1, 8, 8, 8, 30, 120, 900, -2])
    volumes = [100, rng.randrange(900), 500, 0, -40, 3 * 10**9]
    return bar(
        time,
        close_price,
        symbol=symbol,
        open=open_price,
        high=max(open_price, close_price) + rng.choice([0, 0.5]),
        low=min(open_price, close_price) - rng.choice([0, 0.5, 0.5, -3]),
        volume=rng.choices(volumes, [9, 9, 2, 1, 1, 1])[0],
        received_at=time + dt.timedelta(hours=delay_hours),
    )


def _make_feed(rng: random.Random, bars: list[dict]) -> list[dict]:
    duplicates = rng.sample(bars, len(bars) // 8) + [bars[40]] * (len(bars) // 3)
    for row in duplicates:
        changes = rng.choice(
            [{}, {}, {}, {"close": row["close"] + 1}, {"volume": None}]
        )
        redelivered_at = row["received_at"] + dt.timedelta(
            hours=rng.choice([0, 0, 5, 24, 200])
        )
        bars.append({**row, **changes, "received_at": redelivered_at})
    bars.sort(
        key=lambda row: row["received_at"] + dt.timedelta(minutes=rng.gauss(0, 20))
    )
    seq_numbers = itertools.accumulate(
        (rng.choice([1, 1, 1000]) for _ in bars), initial=-5
    )
    return [
        {"seq": seq, **_corrupt_row(rng, dict(row))}
        for seq, row in zip(seq_numbers, bars)
    ]


def _make_daily_bars(rng: random.Random) -> list[dict]:
    prices, bars = dict.fromkeys(SYMBOLS, 50.0), []
    for day_index, date in enumerate(DATES):
        shared_return = rng.gauss(0, 0.03)
        for symbol in SYMBOLS:
            is_halted = {
                "BRIEF": not 30 < day_index < 45,
                "": 60 < day_index < 110,
            }.get(symbol)
            if is_halted or rng.random() < (0.04 if date.weekday() < 5 else 0.97):
                continue
            price_return = (
                shared_return + rng.gauss(0, 0.01)
                if "TWIN" in symbol
                else rng.gauss(0, 0.03)
            )
            time = date + dt.timedelta(hours=7 * (rng.random() < 0.03))
            bars.append(
                _bar(
                    rng, symbol, time, prices[symbol], price_return * (symbol != "FLAT")
                )
            )
            prices[symbol] = bars[-1]["close"]
    return _make_feed(rng, bars)


def _make_intraday_bars(rng: random.Random) -> list[dict]:
    bars = []
    for _ in range(70):
        symbol = rng.choice(["HOT"] * 5 + SYMBOLS + ["NO DAILY"])
        time = rng.choice(DATES) + dt.timedelta(hours=rng.choice([0, 2, 23]))
        for _ in range(rng.randrange(1, 40)):
            bars.append(
                _bar(rng, symbol, time, rng.choice([49.0, 50.0]), rng.gauss(0, 0.004))
            )
            time += dt.timedelta(
                seconds=rng.choice([0.000001, 60, 60, 60, 900, 1800, 1800.001])
            )
    return _make_feed(rng, bars)


def _cells(rng: random.Random, row: dict) -> list[str | None]:
    cells = [
        None if row[name] is None else str(row[name]) for name in BAR_VALUE_COLUMNS
    ]
    if rng.random() < 0.15:
        cells[rng.randrange(6)] = rng.choice(BAD_CELLS)
    return cells


def _make_downloads(
    rng: random.Random, daily_bars: list[dict]
) -> tuple[list[dict], list[dict]]:
    requests, lines = [], []
    for request_id in range(30):
        symbol = rng.choice(["HOT"] * 6 + SYMBOLS)
        requests.append(
            {
                "request_id": request_id,
                "symbol": symbol,
                "source": "vendor",
                "start_date": rng.choice([None, on("2024-07-01"), on("2025-01-01")]),
                "end_date": rng.choice([None, on("2024-12-02")]),
                "requested_at": rng.choice(DATES[100:104]),
            }
        )
        rows = [row for row in daily_bars if row["symbol"] == symbol][
            : rng.choice([0, 40, 40, 400])
        ]
        for line_no, row in enumerate(rows, 1):
            cells = _cells(rng, row)
            cells = rng.choices(
                [cells, cells[:3], [*cells, "more"], None], [40, 1, 1, 1]
            )[0]
            line = {"request_id": request_id, "line_no": line_no, "cells": cells}
            lines += [line] * rng.choice([1, 1, 1, 3])
    return requests[1:], lines


def _generate_messages(rng: random.Random, daily_bars: list[dict]) -> list[dict]:
    offsets, messages = [-70, 0, 2**40], []
    for row in daily_bars:
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choices([1, 2, 64, 200], [30, 1, 1, 1])[0]
        messages.append(
            {
                "log_offset": offsets[partition],
                "partition_no": partition,
                "appended_at": row["received_at"],
                "key": None if row["symbol"] is None else row["symbol"].encode(),
                "value": (
                    rng.choice(BAD_VALUES) if rng.random() < 0.05 else payload(row)
                ),
            }
        )
    return messages


def _generate_corporate_actions(rng: random.Random) -> list[dict]:
    ex_dates = [
        None,
        on("1999-01-01"),
        on("2099-01-01"),
        *[date.date() for date in DATES[::13]],
    ]
    return [
        {
            "seq": seq,
            "symbol": rng.choice([None, "NO BARS", "HOT", "HOT", *SYMBOLS]),
            "ex_date": rng.choice(ex_dates),
            "split_ratio": rng.choice(
                [None, None, 1.0, 2.0, 0.2, 1.5, 0.0, -2.0, NAN, INF]
            ),
            "cash_dividend": rng.choice([None, 0.0, 0.5, 1.25, 50.0, 900.0, -1.0, NAN]),
            "received_at": rng.choice(DATES),
        }
        for seq in rng.sample(range(1000), 150)
    ]


def tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    daily_bars = _make_daily_bars(rng)
    requests, lines = _make_downloads(rng, daily_bars)
    records = [
        {
            "record_id": record_id,
            "symbol": row["symbol"],
            "bar": (
                dict(zip(BAR_VALUE_COLUMNS, _cells(rng, row)), note="x")
                if record_id % 50
                else None
            ),
        }
        for record_id, row in enumerate(daily_bars[::5], 1)
    ]
    archived_by_key = {
        (row["symbol"], row["id"]): {
            name: row[name] for name in ("symbol", *BAR_FIELDS)
        }
        for row in [*daily_bars[:1200:3], bar(DATES[0], symbol="ONLY STORED")]
        if None not in (row["symbol"], row["id"])
    }
    listings = [
        {
            "symbol": symbol,
            "title": rng.choice([None, "Café Works"]),
            "board": rng.choice([None, "main", "unknown"]),
            "sector": (
                None if symbol == "TWIN3" else "banks" if len(symbol) > 3 else "food"
            ),
            "peer_group_id": None if symbol == "hot" else 1,
            "listed_on": rng.choice(
                [None, on("1999-01-01"), on("2024-06-15"), on("2024-12-02")]
            ),
            "delisted_on": rng.choice([None, None, on("2024-11-30"), on("2099-01-01")]),
        }
        for symbol in [*SYMBOLS, "NEVER TRADED"]
        if symbol != "HOT "
    ]
    calendar = [
        {
            "calendar_date": date.date(),
            "is_open": date.weekday() < 5,
            "closed_for": "weekend",
        }
        for date in DATES[4:-6]
        if date.day != 17
    ]
    return {
        "daily_bars": daily_bars,
        "intraday_bars": _make_intraday_bars(rng),
        "topic_messages": _generate_messages(rng, daily_bars),
        "history_requests": requests,
        "vendor_rows": lines,
        "bar_records": records + records[:20],
        "archived_bars": [
            {**row, "test": rng.choice(["import", None])}
            for row in archived_by_key.values()
        ],
        "listings": listings,
        "trading_calendar": calendar,
        "unadjusted_bars": _make_daily_bars(rng),
        "corporate_actions": _generate_corporate_actions(rng),
    }


def write(output_dir: Path) -> None:
    for name, rows in tables().items():
        table = pa.Table.from_pylist(rows)
        column_types = {
            field.name: _PRICE_TYPES.get(field.name, field.type)
            for field in table.schema
        }
        schema = pa.schema(column_types)
        pq.write_table(table.cast(schema), output_dir / f"{name}.parquet")
