"""Streaming price tables: latest prices, minute candles and quote-to-bar reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteflow.functions.prices import is_finite
from quoteflow.functions.times import MINUTE, period_start
from quoteflow.operators.ingest import (
    MESSAGE_ID_COLUMNS,
    parse_finite_quotes,
    parse_loadable_quotes,
)
from quoteflow.sources.versioned import VersionedTable, by_hour
from quoteflow.streaming.runner import StreamRun
from quoteflow.streaming.sinks import upsert_into

_MESSAGE_POSITION_TYPE = (
    "STRUCT<timestamp: TIMESTAMP, msg_partition: INT, msg_offset: BIGINT>"
)


def latest_price_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of each symbol's latest quote and total quote count."""
    schema = (
        "symbol STRING, price DOUBLE, timestamp TIMESTAMP, market_timestamp STRING, "
        "quotes_seen BIGINT"
    )
    return VersionedTable(spark, path, schema)


def start_latest_prices(
    messages: DataFrame, table: VersionedTable, run: StreamRun
) -> StreamingQuery:
    """Upsert each symbol's latest quote by poll time. Older quotes only increment the count."""
    latest_quote = F.max(
        F.struct("timestamp", *MESSAGE_ID_COLUMNS, "price", "market_timestamp")
    )
    latest_df = (
        parse_loadable_quotes(messages)
        .groupBy("symbol")
        .agg(latest_quote.alias("newest"), F.count("*").alias("quotes_seen"))
        .select("symbol", "newest.*", "quotes_seen")
    )
    return upsert_into(table, latest_df, ["symbol"], run)


def candle_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of one-minute OHLC candles.

    ``opened_by`` and ``closed_by`` are the sort keys used to merge late quotes in the right order.
    """
    schema = (
        "symbol STRING, minute_start TIMESTAMP, open DOUBLE, high DOUBLE, low DOUBLE, "
        f"close DOUBLE, quotes BIGINT, opened_by {_MESSAGE_POSITION_TYPE}, closed_by {_MESSAGE_POSITION_TYPE}"
    )
    return VersionedTable(
        spark, path, schema, by_hour("minute_start"), combine=_merge_candles
    )


def start_candles(
    messages: DataFrame, table: VersionedTable, run: StreamRun
) -> StreamingQuery:
    """Build a candle per symbol and minute of poll time, and update it as late quotes arrive."""
    sort_key = F.struct("timestamp", *MESSAGE_ID_COLUMNS)
    partial_candles = parse_finite_quotes(messages).select(
        "symbol",
        period_start("timestamp", MINUTE).alias("minute_start"),
        *(F.col("price").alias(name) for name in ("open", "high", "low", "close")),
        F.lit(1).alias("quotes"),
        sort_key.alias("opened_by"),
        sort_key.alias("closed_by"),
    )
    return run.start(partial_candles, table.add_part)


def _merge_candles(candles: DataFrame) -> DataFrame:
    return candles.groupBy("minute_start", "symbol").agg(
        F.min_by("open", "opened_by").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "closed_by").alias("close"),
        F.sum("quotes").alias("quotes"),
        F.min("opened_by").alias("opened_by"),
        F.max("closed_by").alias("closed_by"),
    )


def comparison_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of running bar and quote aggregates per symbol and minute."""
    schema = (
        "symbol STRING, bar_ts TIMESTAMP, bar_seq BIGINT, bar_low DOUBLE, bar_high DOUBLE, "
        "quotes BIGINT, quote_low DOUBLE, quote_high DOUBLE"
    )
    return VersionedTable(
        spark, path, schema, by_hour("bar_ts"), combine=_merge_bar_and_quote_aggregates
    )


def start_bar_comparison(
    messages: DataFrame, bars: DataFrame, table: VersionedTable, run: StreamRun
) -> StreamingQuery:
    """Combine quotes and bars by symbol and minute, regardless of arrival order.

    The streams are unioned and aggregated. A stream-stream join would buffer every row
    indefinitely and match each quote with every revision of its bar.
    """
    quotes_df = parse_finite_quotes(messages).select(
        "symbol",
        period_start("timestamp", MINUTE).alias("bar_ts"),
        F.lit(1).alias("quotes"),
        F.col("price").alias("quote_low"),
        F.col("price").alias("quote_high"),
    )
    bars_df = bars.select(
        "symbol",
        "bar_ts",
        *(F.col(name).alias(f"bar_{name}") for name in ("seq", "low", "high")),
    )
    return run.start(
        quotes_df.unionByName(bars_df, allowMissingColumns=True), table.add_part
    )


def _merge_bar_and_quote_aggregates(sides: DataFrame) -> DataFrame:
    return sides.groupBy("symbol", "bar_ts").agg(
        F.max("bar_seq").alias("bar_seq"),
        F.max_by("bar_low", "bar_seq").alias("bar_low"),
        F.max_by("bar_high", "bar_seq").alias("bar_high"),
        F.sum("quotes").alias("quotes"),
        F.min("quote_low").alias("quote_low"),
        F.max("quote_high").alias("quote_high"),
    )


def compare_quotes_to_bars(table: VersionedTable, tolerance: float = 0.01) -> DataFrame:
    """Return minutes that have both a bar and quotes, flagging quotes outside the bar's range.

    ``outside`` allows for ``tolerance``, and is null if the bar has no finite range.
    """
    low, high = F.col("bar_low"), F.col("bar_high")
    below_range = F.col("quote_low") < (1 - tolerance) * low
    above_range = F.col("quote_high") > (1 + tolerance) * high
    return (
        table.read()
        .filter(F.col("bar_seq").isNotNull() & F.col("quotes").isNotNull())
        .withColumn(
            "outside",
            F.when(is_finite(low) & is_finite(high), below_range | above_range),
        )
        .drop("bar_seq")
    )
