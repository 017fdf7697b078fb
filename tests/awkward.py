"""A small synthetic snapshot covering ties, boundary conditions and invalid values.

The data is skewed: one symbol holds about a third of the rows. Timestamps fall on a coarse grid
around rule boundaries, so that exact ties and boundary values occur frequently.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from quoteflow import schemas
from tests.builders import NOW, make_arrow_table, at, make_quote_payload, utc

SYMBOLS = ["HOT"] * 5 + ["A", "B", "FLAT", "", "a", " A ", "Ａ", "😀", "ß"]
INVALID_PRICES = [math.nan, math.inf, -math.inf, 0.0, -1.5]
ANCHOR_TIMESTAMPS = [
    NOW,
    at(hours=-1),
    at(hours=1),
    at(hours=-24),
    at(hours=-26),
    at(days=-7),
    utc("2025-03-14"),
    utc("2025-03-13T04:00"),
    utc("2025-03-09T07:00"),
    utc("1970-01-01"),
]
LABELS = [
    None,
    "",
    "NaT",
    "2025-03-14 15:45:00-04:00",
    "2025-03-15 01:30:00+05:30",
    "2025-02-30 15:59:00-05:00",
    "2025-03-14T15:59:00-04:00",
    "2025-03-14 15:59:00-04:00\n",
]
# Deliberately corrupted and unusual payloads.
EDGE_CASE_PAYLOADS = [
    None,
    b"",
    b" ",
    b"{}",
    b"null",
    b"feed busy",
    b"\x80\xfe\x00",
    b'{"price": NaN}',
    b'{"Symbol": "A", "price": 2, "extra": {"price": [1]}, "flag": true, "list": []}',
    b"[" + make_quote_payload() + b"]",
    make_quote_payload()[:-9],
    make_quote_payload() + b" and more",
    make_quote_payload().replace(b"bar", b"\xff"),
    make_quote_payload(symbol=7),
    make_quote_payload(symbol=None),
    make_quote_payload(price="12.50"),
    make_quote_payload(price="0.00"),
    make_quote_payload(price="1e3"),
    make_quote_payload(price="12", polled="soon"),
    make_quote_payload(price="NaN"),
    make_quote_payload(price=1e39),
    make_quote_payload(price=1e-50),
    make_quote_payload(price=131072.01),
    make_quote_payload(polled=None),
    make_quote_payload(polled="12:30:00"),
    make_quote_payload(polled="0000"),
    make_quote_payload(polled="2025"),
    make_quote_payload(polled="2025-03"),
    make_quote_payload(polled="2025-02-30T10:00:00"),
    make_quote_payload(polled="2025-03-14 16:00:00-04:00"),
    json.dumps(json.loads(make_quote_payload()), indent=2).encode(),
]


def write_snapshot(output_dir: Path, empty: bool = False, seed: int = 1) -> str:
    rng = random.Random(seed)
    tables = {
        "watchlist": (
            schemas.WATCHLIST,
            [(s,) for s in ("HOT", "HOT", "A", "a", "😀", "GONE")],
        ),
        "price_bars": (schemas.PRICE_BARS, _generate_minute_bars(rng)),
        "daily_bars": (schemas.DAILY_BARS, _generate_daily_bars(rng)),
        "quote_messages": (schemas.MESSAGES, _generate_messages(rng)),
        "stock_prices": (schemas.PRICES, _generate_stock_prices(rng)),
        "load_runs": (schemas.LOAD_RUNS, _generate_load_runs()),
    }
    for name, (schema, rows) in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table([] if empty else rows, schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _random_timestamp(
    rng: random.Random, step_seconds: int = 10, jitter: bool = True
) -> datetime:
    steps = rng.choice([0, rng.randint(-6, 6), rng.randint(-40, 40)])
    micros = rng.choice([0, 0, 0, -1, 1]) if jitter else 0
    return rng.choice(ANCHOR_TIMESTAMPS) + timedelta(
        seconds=steps * step_seconds, microseconds=micros
    )


def _random_price(
    rng: random.Random, symbol: str, nullable: bool = False
) -> float | None:
    if rng.random() < 0.08:
        return rng.choice(INVALID_PRICES + [None] * nullable)
    if symbol == "FLAT":
        return 100.1
    typical_prices = [100.0, 100.1, float(np.float32(100.1)), 100.125, 100.675, 101.5]
    return rng.choice(typical_prices * 5 + [10010.0, 0.004, 94.0])


def _random_bar_values(rng: random.Random, close: float | None) -> dict:
    base_price = 100.0 if close is None else close
    return {
        "open": rng.choice([base_price] * 8 + [None, base_price * 2]),
        "high": rng.choice([base_price * 1.001] * 8 + [math.nan, base_price / 2]),
        "low": rng.choice([base_price * 0.999] * 9 + [None]),
        "close": close,
        "volume": rng.choice([None, -1, 0, 5_000_000_000, *range(100, 900, 100)]),
    }


def _generate_minute_bars(rng: random.Random) -> list[dict]:
    return [
        {
            "seq": seq,
            "symbol": (symbol := rng.choice(SYMBOLS)),
            "bar_ts": _random_timestamp(rng, step_seconds=60, jitter=False),
            **_random_bar_values(rng, _random_price(rng, symbol, nullable=True)),
        }
        for seq in rng.sample(range(-(10**7), 10**8), 1500)
    ]


def _generate_daily_bars(rng: random.Random) -> list[dict]:
    trading_days = [
        day.date()
        for days_ago in range(190, -1, -1)
        if (day := at(days=-days_ago)).weekday() < 5
    ]
    market_returns = [rng.gauss(0, 0.015) for _ in trading_days]
    noise_stddev = {
        "HOT": 0.002,
        "A": 0.002,
        "Ａ": 0.003,
        "😀": 0.004,
        "B": 0.03,
        "": 0.02,
        "a": 0.01,
    }
    rows = []
    for symbol in [*noise_stddev, "FLAT", "SHORT", "HALTED"]:
        close = 100.0
        for day, market_return in zip(trading_days, market_returns, strict=True):
            if symbol != "FLAT":
                close *= (
                    1 + market_return + rng.gauss(0, noise_stddev.get(symbol, 0.02))
                )
            is_inactive = (
                symbol == "SHORT"
                and day < trading_days[-5]
                or symbol == "HALTED"
                and day.month == 1
            )
            for _ in range(0 if is_inactive else rng.choice([1] * 60 + [0, 2, 3])):
                reported_close = (
                    rng.choice([*INVALID_PRICES, None])
                    if rng.random() < 0.01
                    else close
                )
                corporate_actions = {
                    "dividends": rng.choice([0.0] * 30 + [0.5, None, *INVALID_PRICES]),
                    "stock_splits": rng.choice(
                        [0.0] * 9 + [2.0, 0.1, None, *INVALID_PRICES]
                    ),
                }
                values = _random_bar_values(rng, reported_close) | corporate_actions
                rows.append({"symbol": symbol, "trade_date": day, **values})
    sequence_numbers = rng.sample(range(10**6), len(rows))
    return [row | {"seq": seq} for row, seq in zip(rows, sequence_numbers, strict=True)]


def _generate_messages(rng: random.Random) -> list[tuple]:
    rows = []
    for partition in (0, 1, 7):
        offset = 2**32 - 100
        for _ in range(400):
            offset += rng.choice([1] * 30 + [2, 200_000])
            symbol = rng.choice(SYMBOLS)
            typical_payload = make_quote_payload(
                symbol,
                _random_price(rng, symbol),
                _random_timestamp(rng),
                rng.choice(LABELS),
            )
            payload = rng.choice(
                [typical_payload] * 6
                + [make_quote_payload("HOT"), rng.choice(EDGE_CASE_PAYLOADS)]
            )
            sent_at = at(
                hours=-30, minutes=15 * (len(rows) % 400 // 4 + rng.randint(-1, 1))
            )
            rows.append((offset, partition, "stock_prices", None, payload, sent_at, 0))
    return rows


def _generate_stock_prices(rng: random.Random) -> list[tuple]:
    load_timestamps = [
        None,
        NOW,
        at(hours=-1),
        at(hours=-1, microseconds=-1),
        at(hours=-5),
        at(hours=3),
    ]
    rows = [
        (
            symbol,
            _random_price(rng, symbol),
            _random_timestamp(rng),
            rng.choice(LABELS),
            rng.choice(load_timestamps),
        )
        for symbol in rng.choices(SYMBOLS, k=2500)
    ]
    return rows + rng.choices(rows, k=500)


def _generate_load_runs() -> list[tuple]:
    return [
        (1, at(hours=-5), at(hours=-5), "success"),
        (2, at(hours=-6), at(hours=-1), "failed"),
        (4, at(hours=-3), at(hours=-2), "success"),
        (5, at(hours=-3), at(hours=-2), "SUCCESS"),
        (6, NOW, at(hours=-6), "success"),
        (9, at(hours=-1), None, "running"),
    ]
