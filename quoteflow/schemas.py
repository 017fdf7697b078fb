"""Explicit schemas. Nothing in this package infers a schema from data."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with ``fields`` appended."""
    return StructType([*schema, *_schema(**fields)])


def quote_schema(price_type: DataType = FloatType()) -> StructType:
    """Return the schema of a JSON quote payload. Loads parse the price as a 32-bit float."""
    return _schema(
        symbol=StringType(),
        price=price_type,
        timestamp=StringType(),
        market_timestamp=StringType(),
    )


QUOTE_FIELDS = tuple(quote_schema().names)

WATCHLIST = _schema(symbol=StringType())

PRICE_BARS = _schema(
    seq=LongType(),
    symbol=StringType(),
    bar_ts=TimestampType(),
    open=DoubleType(),
    high=DoubleType(),
    low=DoubleType(),
    close=DoubleType(),
    volume=LongType(),
)

DAILY_BARS = _schema(
    seq=LongType(),
    symbol=StringType(),
    trade_date=DateType(),
    open=DoubleType(),
    high=DoubleType(),
    low=DoubleType(),
    close=DoubleType(),
    volume=LongType(),
    dividends=DoubleType(),
    stock_splits=DoubleType(),
)

MESSAGES = _schema(
    msg_offset=LongType(),
    msg_partition=IntegerType(),
    topic=StringType(),
    key=BinaryType(),
    value=BinaryType(),
    timestamp=TimestampType(),
    timestamp_type=IntegerType(),
)

PRICES = _schema(
    symbol=StringType(),
    price=DoubleType(),
    timestamp=TimestampType(),
    market_timestamp=StringType(),
    processing_time=TimestampType(),
)

# Price table columns that must not be null.
REQUIRED_COLUMNS = ("symbol", "price", "timestamp")

# Optional price table columns for payload fields outside the quote schema.
EXTRA_COLUMNS = _schema(volume=LongType(), extras=StringType())

LOAD_RUNS = _schema(
    run_id=LongType(),
    started_at=TimestampType(),
    ended_at=TimestampType(),
    run_state=StringType(),
)
