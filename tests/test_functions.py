"""Test column expressions against Python's built-in rounding, formatting and parsing."""

import json
import math
import random
from datetime import UTC, datetime
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from quoteflow.functions import payloads, times
from quoteflow.functions.prices import round_price
from quoteflow.functions.symbols import canonical_symbol, tidy_symbol
from quoteflow.schemas import quote_schema
from tests.builders import make_df, make_quote_payload, utc
from tests.compare import assert_same_rows, collect_rows

few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)
instants = st.datetimes(
    datetime(1960, 1, 1), datetime(2100, 1, 1), timezones=st.just(UTC)
)


def apply_column_function(spark, column_fn, values, data_type):
    df = make_df(spark, enumerate(values), f"id INT, x {data_type}")
    return [
        value
        for _, value in sorted(collect_rows(df.select("id", column_fn(F.col("x")))))
    ]


def assert_identical(actual, expected):
    assert_same_rows(enumerate(actual), enumerate(expected), rel=0, absolute=0)


def test_rounding_uses_exact_binary_value(spark):
    cases = {
        2.675: 2.67,
        2.665: 2.67,
        0.125: 0.12,
        0.375: 0.38,
        0.004: 0.0,
        1234.565: 1234.57,
    }
    assert apply_column_function(spark, round_price, [*cases, None], "DOUBLE") == [
        *cases.values(),
        None,
    ]


def test_rounding_matches_python_near_midpoints(spark):
    rng = random.Random(0)
    midpoints = [
        (rng.randrange(10 ** rng.randint(1, 17)) + 0.5) / 100 for _ in range(5000)
    ]
    values = [
        sign * magnitude
        for midpoint in midpoints
        for magnitude in (
            midpoint,
            math.nextafter(midpoint, 0),
            math.nextafter(midpoint, math.inf),
        )
        for sign in (1, -1)
    ]
    assert apply_column_function(spark, round_price, values, "DOUBLE") == [
        round(value, 2) for value in values
    ]


@few_examples
@given(values=st.lists(st.floats(), min_size=100))
def test_rounding_matches_python_for_any_double(spark, values):
    assert_identical(
        apply_column_function(spark, round_price, values, "DOUBLE"),
        [round(v, 2) for v in values],
    )


@few_examples
@given(values=st.lists(instants, min_size=50))
def test_iso_timestamp_matches_isoformat_and_round_trips(spark, values):
    values += [utc("2025-03-09T02:30"), utc("2025-01-01T00:00:00.12")]
    formatted = apply_column_function(spark, times.iso_timestamp, values, "TIMESTAMP")
    assert formatted == [value.replace(tzinfo=None).isoformat() for value in values]
    assert (
        apply_column_function(spark, times.parse_timestamp, formatted, "STRING")
        == values
    )


@pytest.mark.parametrize(
    "zone", ["America/New_York", "Asia/Kolkata", "America/St_Johns", "UTC"]
)
def test_bar_labels_use_correct_utc_offset_across_dst(spark, zone):
    dst_boundaries = (
        "2025-03-09T06:59:59",
        "2025-03-09T07:00",
        "2024-11-03T05:30",
        "2024-11-03T06:30",
    )
    values = [utc(text) for text in dst_boundaries]
    labels = apply_column_function(
        spark, lambda x: times.format_market_timestamp(x, zone), values, "TIMESTAMP"
    )
    assert labels == [str(value.astimezone(ZoneInfo(zone))) for value in values]
    assert (
        apply_column_function(spark, times.parse_market_label, labels, "STRING")
        == values
    )


def test_parse_timestamp_accepts_supported_formats(spark):
    cases = {
        "2024": "2024-01-01",
        "2024-02": "2024-02-01",
        "2024-01-02": "2024-01-02",
        "2024-01-02 15:04": "2024-01-02T15:04",
        "2024-01-02T15:04Z": "2024-01-02T15:04",
        "2024-01-02T15:04:05.1234569": "2024-01-02T15:04:05.123456",
        "2024-01-02 00:00:00-05:00": "2024-01-02T05:00",
        "2024-01-02T06:00:00.5+0530": "2024-01-02T00:30:00.5",
    }
    assert apply_column_function(spark, times.parse_timestamp, cases, "STRING") == list(
        map(utc, cases.values())
    )


def test_parse_timestamp_returns_null_for_invalid_input(spark):
    values = [None, "", "now", "12:30:00", "2025-1-2", " 2025", "2025\n", "1741723200"]
    values += ["0000", "2025-02-30", "2025-03-01T24:00:00", "2025-03-01T10:00:60"]
    assert set(
        apply_column_function(spark, times.parse_timestamp, values, "STRING")
    ) == {None}


def test_utc_date_floors_pre_epoch_timestamps(spark):
    values = [utc("1969-12-31T23:59:59.999999"), utc("1970-01-01")]
    assert apply_column_function(spark, times.utc_date, values, "TIMESTAMP") == [
        value.date() for value in values
    ]


@pytest.mark.parametrize("wanted", [[], [3, 4], [day * day for day in range(100)]])
def test_in_periods_selects_only_requested_periods(spark, wanted):
    days_df = spark.range(10_000).withColumn(
        "start", F.timestamp_seconds(F.col("id") * 86400)
    )
    filtered_df = days_df.filter(times.in_periods("start", wanted, times.DAY)).select(
        "id"
    )
    assert [row.id for row in filtered_df.collect()] == wanted


# Deliberately malformed payloads, mapped to the expected (symbol, price).
PAYLOADS = {
    b'{"symbol":"A","price":187.44}': ("A", 187.44000244140625),
    b'{"symbol":"A","price":12,"x":{"price":1}}': ("A", 12.0),
    b'{"symbol":"A","price":"12.5"}': ("A", None),
    b'{"symbol":"A","price":true}': ("A", None),
    b'{"symbol":"A","price":NaN}': ("A", math.nan),
    b'{"symbol":"A","price":"-Infinity"}': ("A", -math.inf),
    b'{"symbol":"A","price":"+INF"}': ("A", None),
    b'{"symbol":"A","price" : "-INF"}': ("A", None),
    b'{"symbol":"A","price":"+Infinity"}': ("A", None),
    b'{"symbol":"\\"+INF","price":-Infinity}': ('"+INF', -math.inf),
    b'{"symbol":"A","price":1e39}': ("A", math.inf),
    b'{"symbol":"A","price":1e-50}': ("A", 0.0),
    b' \n{"price":1.5,"symbol":""}\n': ("", 1.5),
    b'{"symbol":7,"price":1.5}': ("7", 1.5),
    b'{"Symbol":"A","price":1.5}': (None, 1.5),
    b"{}": (None, None),
}
NON_OBJECT_PAYLOADS = [
    None,
    b"",
    b"null",
    b"not json",
    b"{'symbol':'A'}",
    b'[{"symbol":"A"}]',
    b'{"symbol":"A","price":1',
    b'{"symbol":"A"}}',
    b'{"symbol":"A"}{"symbol":"B"}',
    b'{"symbol":"A"},"x":1',
    b'{"symbol":"A"},{"symbol":"B"}',
    b'{"symbol":"\xff"}',
    b'{"symbol":"A","price":+INF}',
    b'{"symbol":"A","price":+Infinity}',
    b'{"symbol":"A","price":1,"x":[-INF]}',
    b'{"symbol":"A","price":1,"timestamp":"2025-03-14T15:00:00"}],"whole":true} junk',
    b'{"symbol":"A"}],"x":[',
    b'{"symbol":"A"},{"_seal":""}] junk',
]


def test_parse_quote_extracts_symbol_and_price(spark):
    parsed = apply_column_function(spark, payloads.parse_quote, PAYLOADS, "BINARY")
    assert_identical(
        [q["symbol"] for q in parsed], [symbol for symbol, _ in PAYLOADS.values()]
    )
    assert_identical(
        [q["price"] for q in parsed], [price for _, price in PAYLOADS.values()]
    )


def test_parse_quote_returns_null_unless_single_json_object(spark):
    assert apply_column_function(
        spark, payloads.parse_quote, NON_OBJECT_PAYLOADS, "BINARY"
    ) == [None] * len(NON_OBJECT_PAYLOADS)


@pytest.mark.parametrize("price_type", [FloatType(), DoubleType()])
def test_parse_quote_fast_path_matches_json_parser(spark, price_type):
    rng = random.Random(0)
    values = []
    for _ in range(3000):
        price = rng.choice([rng.uniform(0, 1e6), rng.randrange(10**16), 0.1])
        payload = bytearray(
            make_quote_payload(rng.choice(["A", "", "B.C", ": 1,"]), price)
        )
        if rng.random() < 0.7:
            position = rng.randrange(len(payload))
            injected_byte = rng.choice(b'"\\\n 0.e-,:}\xc3\x7f')
            payload[position : position + rng.randint(0, 1)] = [injected_byte]
        values.append((bytes(payload),))
    df = make_df(spark, values, "value BINARY")
    value_col = F.col("value")
    parsed = payloads.json_parse(
        payloads.decode_payload(value_col), quote_schema(price_type)
    )
    assert (
        df.filter(
            ~payloads.parse_quote(value_col, price_type).eqNullSafe(parsed)
        ).collect()
        == []
    )


@few_examples
@given(
    quotes=st.lists(
        st.tuples(st.text(), st.none() | st.floats(), st.text()), min_size=30
    )
)
def test_quote_json_round_trip(spark, quotes):
    df = make_df(spark, quotes, quote_schema(DoubleType()))
    parsed = payloads.parse_quote(payloads.json_encode(), DoubleType())
    assert_same_rows(df.select(F.inline(F.array(parsed))), df, rel=0, absolute=0)


def test_json_key_types_ignores_json_syntax_inside_strings(spark):
    text = r'{"n":"1","t":"true","o":"{\":","x":NaN,"a":[":"],"e":{"k":1,"k":2},"":null,"n":false}'
    long_note = json.dumps({"note": "é\n" * 20_000})
    values = [payload.encode() for payload in (text, long_note, r'{"a":"\q"}')]
    actual = apply_column_function(spark, payloads.json_key_types, values, "BINARY")
    expected_types = [
        "string",
        "string",
        "string",
        "number",
        "array",
        "object",
        "null",
        "boolean",
    ]
    assert [field["json_type"] for field in actual[0]] == expected_types
    assert actual[1:] == [[{"json_key": "note", "json_type": "string"}], None]


def test_symbol_normalization(spark):
    raw_symbols = [" ab ", "ａｂ　", "ß", "\ta", "", None]
    assert apply_column_function(spark, tidy_symbol, raw_symbols, "STRING") == [
        "AB",
        "ａｂ　",
        "ß",
        "\tA",
        "",
        None,
    ]
    canonical = apply_column_function(spark, canonical_symbol, raw_symbols, "STRING")
    assert canonical == ["AB", "AB", "SS", "\tA", "", None]
