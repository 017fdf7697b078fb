"""Tests comparing quote and bar audit reports with hand-computed results."""

from datetime import date

from quoteflow import schemas
from quoteflow.audits.bars import compare_with_daily
from quoteflow.audits.quotes import find_price_corrections
from tests.builders import NOW, at, bars, make_df, make_prices_df, utc
from tests.compare import assert_same_rows


def test_price_corrections_flag_whether_load_order_is_known(spark):
    # Each version is (price, load time in hours after NOW).
    versions_by_symbol = {
        "LOWERED": [(2.0, 1), (1.0, 2), (2.0, 3)],
        "ONE_LOAD": [(2.0, 1), (1.0, 1)],
        "UNDATED": [(1.0, None), (2.0, 1)],
        "TIE_BETWEEN": [(4.0, 1), (2.0, 2), (3.0, 2), (1.0, 3)],
        "TIE_AT_END": [(4.0, 1), (2.0, 2), (3.0, 2)],
        "UNCHANGED": [(1.0, 1), (1.0, 2)],
    }
    rows = [
        (symbol, price, NOW, None, hour and at(hours=hour))
        for symbol, versions in versions_by_symbol.items()
        for price, hour in versions
    ]
    assert_same_rows(
        find_price_corrections(make_prices_df(spark, rows)).drop(
            "timestamp", "prices", "last_loaded"
        ),
        [
            ("LOWERED", 2.0, at(hours=1), 1.0, True),
            ("ONE_LOAD", 1.0, at(hours=1), 2.0, False),
            ("UNDATED", 2.0, at(hours=1), 1.0, False),
            ("TIE_BETWEEN", 4.0, at(hours=1), 1.0, True),
            ("TIE_AT_END", 4.0, at(hours=1), 3.0, False),
        ],
    )


def test_validates_minute_closes_against_daily_range(spark):
    day = date(2025, 3, 13)
    next_day = date(2025, 3, 14)
    noon = utc("2025-03-13T16:00")
    minute_rows = [
        ("OK", utc("2025-03-13T13:29"), 1.0),
        ("OK", utc("2025-03-13T13:30"), 99.5),
        ("OK", noon, 500.0),
        ("OK", noon, 110.0),
        ("OK", utc("2025-03-13T20:00"), 900.0),
        *(
            (symbol, noon, 210.0)
            for symbol in ("SPLIT", "UNREPORTED", "INVERTED", "ABSENT")
        ),
    ]
    daily_rows = [
        *((symbol, day, 100.0, 110.0, 0.0) for symbol in ("OK", "SPLIT", "UNREPORTED")),
        ("SPLIT", next_day, 100.0, 110.0, 2.0),
        ("INVERTED", day, 220.0, 200.0, 0.0),
    ]
    columns = ("seq", "symbol", "trade_date", "low", "high", "stock_splits")
    records = [
        dict(zip(columns, (seq, *row), strict=True))
        for seq, row in enumerate(daily_rows)
    ]
    assert_same_rows(
        compare_with_daily(
            bars(spark, minute_rows), make_df(spark, records, schemas.DAILY_BARS)
        ),
        [
            ("OK", day, 2, 99.5, 110.0, 100.0, 110.0, "ok"),
            ("SPLIT", day, 1, 105.0, 105.0, 100.0, 110.0, "ok"),
            ("UNREPORTED", day, 1, 210.0, 210.0, 100.0, 110.0, "outside"),
            ("INVERTED", day, 1, 210.0, 210.0, None, None, "no_range"),
            ("ABSENT", day, 1, 210.0, 210.0, None, None, "no_range"),
        ],
    )
