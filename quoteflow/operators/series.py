"""Cleaned price series that are the input to all analytics.

Each step is an aggregation, so duplicates and revisions are reduced before the shuffle. The result
has one bar per symbol and minute or day, so series length is bounded by the calendar regardless of
redeliveries. Ticks have no such bound, so they are processed in time slices (see ``ordered``).
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quoteflow.functions.prices import is_positive_finite
from quoteflow.functions.times import HOUR, in_periods, period_number

MAX_PERIODS = 512

_PERIOD_GROWTH_FACTOR = 24


def deduplicate_ticks(prices: DataFrame) -> DataFrame:
    """Keep one valid price per symbol and poll time, by latest load time, then highest price."""
    latest_price = F.max(F.struct("processing_time", "price"))["price"]
    return (
        prices.filter(is_positive_finite(F.col("price")))
        # This sort-based aggregation is much faster with the high-cardinality key first.
        .groupBy("timestamp", "symbol")
        .agg(latest_price.alias("price"))
        .select("symbol", "timestamp", "price")
    )


def get_first_load_times(prices: DataFrame) -> DataFrame:
    """Return the earliest load time per symbol and poll time, skipping rows without one."""
    return (
        prices.filter(F.col("processing_time").isNotNull())
        .groupBy("symbol", "timestamp")
        .agg(F.min("processing_time").alias("processing_time"))
    )


def current_bars(bars: DataFrame, time: str = "bar_ts") -> DataFrame:
    """Return the latest revision of each bar, valid or not. ``seq`` must identify a revision."""
    value_columns = [
        name for name in bars.columns if name not in ("symbol", time, "seq")
    ]
    return bars.groupBy("symbol", time).agg(
        F.max("seq").alias("seq"),
        *(F.max_by(name, "seq").alias(name) for name in value_columns)
    )


def get_minute_closes(bars: DataFrame) -> DataFrame:
    """Return the current minute bars that have a positive, finite close."""
    return current_bars(bars).filter(is_positive_finite(F.col("close")))


def get_daily_closes(daily_bars: DataFrame) -> DataFrame:
    """Return the current daily bars that have a positive, finite close."""
    return current_bars(daily_bars, "trade_date").filter(
        is_positive_finite(F.col("close"))
    )


def symbol_date_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by trade date."""
    return Window.partitionBy("symbol").orderBy("trade_date")


def with_returns(closes: DataFrame) -> DataFrame:
    """Add ``previous_close`` and ``daily_return``, regardless of gaps between dates.

    Both are null on a symbol's first day.
    """
    return closes.withColumn(
        "previous_close", F.lag("close").over(symbol_date_window())
    ).withColumn("daily_return", F.col("close") / F.col("previous_close") - 1)


def compute_returns(daily_bars: DataFrame) -> DataFrame:
    """Compute returns for valid daily bars, dropping bars without a previous close."""
    return with_returns(get_daily_closes(daily_bars)).filter(
        F.col("previous_close").isNotNull()
    )


def find_covering_periods(
    rows: DataFrame, timestamp: Column | str, width: timedelta
) -> tuple[list[int], timedelta]:
    """Return at most ``MAX_PERIODS`` period numbers covering every ``timestamp``, and their width.

    Poll times come from payloads and have no bounded range, so the width is increased until the
    number of periods is within the limit.
    """
    while True:
        periods = (
            rows.select(period_number(timestamp, width))
            .distinct()
            .take(MAX_PERIODS + 1)
        )
        if len(periods) <= MAX_PERIODS:
            return [row[0] for row in periods], width
        width *= _PERIOD_GROWTH_FACTOR


def prune_to_quote_periods(prices: DataFrame, quotes: DataFrame) -> DataFrame:
    """Prune a large price table to the periods that could already contain any of ``quotes``."""
    return prices.filter(
        in_periods("timestamp", *find_covering_periods(quotes, "timestamp", HOUR))
    )


def build_trading_calendar(rows: DataFrame) -> DataFrame:
    """Return each distinct ``trade_date``, its zero-based ``day_index`` and total ``trading_days``.

    The result grows by about 250 rows a year regardless of data volume, so it is safe to broadcast.
    """
    dates = rows.agg(F.sort_array(F.collect_set("trade_date")).alias("dates"))
    return dates.select(
        F.posexplode("dates").alias("day_index", "trade_date"),
        F.size("dates").alias("trading_days"),
    )
