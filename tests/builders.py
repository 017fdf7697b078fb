"""Builders for small test inputs. All symbols, prices and payloads are synthetic."""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quoteflow import schemas
from quoteflow.frames import as_struct
from quoteflow.sources.folders import ParquetFolder
from quoteflow.sources.topic import ParquetTopic

NOW = datetime(2025, 3, 14, 20, tzinfo=UTC)


def at(**offset: float) -> datetime:
    """Return ``NOW`` offset by the given ``timedelta`` keyword arguments."""
    return NOW + timedelta(**offset)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(rows: Iterable[Mapping | tuple], schema: StructType) -> pa.Table:
    """Build an Arrow table from dicts or tuples in schema order. Missing columns are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=False))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, as_struct(schema)))


def make_prices_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, schemas.PRICES)


def bars(spark: SparkSession, rows: Iterable[tuple], first_seq: int = 0) -> DataFrame:
    """Build minute bars from ``(symbol, bar_ts, close)`` tuples given in arrival order."""
    records = [
        {"seq": seq, "symbol": symbol, "bar_ts": bar_ts, "close": close}
        for seq, (symbol, bar_ts, close) in enumerate(rows, first_seq)
    ]
    return make_df(spark, records, schemas.PRICE_BARS)


def daily_bars(
    spark: SparkSession, returns_by_symbol: Mapping[str, Iterable[float]]
) -> DataFrame:
    """Build bars for consecutive days from 1 September 2024, using each symbol's daily returns."""
    records = []
    for symbol, daily_returns in returns_by_symbol.items():
        close = 100.0
        for day, daily_return in enumerate([0.0, *daily_returns]):
            close *= 1 + daily_return
            trade_date = (utc("2024-09-01") + timedelta(days=day)).date()
            row = {
                "symbol": symbol,
                "trade_date": trade_date,
                "close": close,
                "volume": 1000,
            }
            records.append({"seq": len(records), **row})
    return make_df(spark, records, schemas.DAILY_BARS)


def make_quote_payload(
    symbol="A", price=1.5, polled: datetime | str | None = NOW, label="bar"
) -> bytes:
    timestamp = (
        polled.replace(tzinfo=None).isoformat()
        if isinstance(polled, datetime)
        else polled
    )
    fields = {
        "symbol": symbol,
        "price": price,
        "timestamp": timestamp,
        "market_timestamp": label,
    }
    return json.dumps(fields).encode()


def make_messages_df(
    spark: SparkSession,
    payloads: Iterable[bytes | None],
    first_offset=0,
    partition=0,
    sent=NOW,
) -> DataFrame:
    rows = [
        (offset, partition, "stock_prices", None, payload, sent, 0)
        for offset, payload in enumerate(payloads, first_offset)
    ]
    return make_df(spark, rows, schemas.MESSAGES)


class ScriptedTopic(ParquetTopic):
    """A Parquet-backed topic that lets tests append arbitrary raw payloads."""

    def __init__(self, spark: SparkSession, path: str, *payloads: bytes | None):
        super().__init__(spark, path)
        self._files = ParquetFolder(spark, path, schemas.MESSAGES)
        self._next_offset = 0
        self.add(*payloads)

    def add(
        self, *payloads: bytes | None, partition: int = 0, sent: datetime = NOW
    ) -> None:
        messages_df = make_messages_df(
            self._files.spark, payloads, self._next_offset, partition, sent
        )
        self._files.append(messages_df)
        self._next_offset += len(payloads)


@contextmanager
def stopped_at(owner: type, method: str, after_calls: int = 0) -> Iterator[None]:
    """Simulate a crash in ``owner.method`` after ``after_calls`` calls; the block must raise."""
    original = getattr(owner, method)
    remaining_calls = iter(range(after_calls))

    def call_or_raise(*args, **kwargs):
        if next(remaining_calls, None) is None:
            raise InterruptedError("stopped by the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, call_or_raise):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
