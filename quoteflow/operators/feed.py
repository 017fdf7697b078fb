"""Derive polled quotes from price bars for all watchlist symbols at once."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteflow.functions.prices import round_price
from quoteflow.functions.times import (
    DAY,
    MARKET_ZONE,
    MINUTE,
    as_of_timestamp,
    floor_div,
    iso_timestamp,
    format_market_timestamp,
    to_micros,
    micros_between,
    add_duration,
)
from quoteflow.operators.joins import asof_join
from quoteflow.operators.series import current_bars

Watchlist = DataFrame | Sequence[str]

# Polling defaults, which settings can override: symbols, poll interval and maximum bar age.
DEFAULT_SYMBOLS = ("AAPL", "MSFT", "GOOGL", "AMZN", "META")
POLL_PERIOD = timedelta(seconds=10)
LOOKBACK = DAY

BAR_LENGTH = MINUTE


def watched_symbols(spark: SparkSession, watchlist: Watchlist) -> DataFrame:
    """Return one row per distinct watchlist symbol."""
    if isinstance(watchlist, DataFrame):
        return watchlist.select("symbol").distinct()
    symbols = F.lit(sorted(set(watchlist))).cast("array<string>")
    return spark.range(0, 1, numPartitions=1).select(F.explode(symbols).alias("symbol"))


def filter_by_watchlist(df: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Keep rows whose symbol exactly matches a watchlist entry. Duplicate entries have no effect.

    A watchlist table has no broadcast hint because it can grow. Spark broadcasts it while it is
    small enough; beyond that, adaptive query execution splits skewed partitions.
    """
    if isinstance(watchlist, DataFrame):
        return df.join(watchlist.select("symbol"), "symbol", "left_semi").select(
            *df.columns
        )
    return df.filter(F.col("symbol").isin(list(watchlist)))


def filter_recent_bars(
    bars: DataFrame, as_of: datetime | None = None, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return the bars with ``as_of - lookback < bar_ts <= as_of``."""
    now = as_of_timestamp(as_of)
    return bars.filter(
        (F.col("bar_ts") > add_duration(now, -lookback)) & (F.col("bar_ts") <= now)
    )


def get_latest_close(bars: DataFrame, by: Sequence[str] = ("symbol",)) -> DataFrame:
    """Return each group's latest ``bar_ts`` and its latest revision's ``close``, even if null."""
    latest_bar = F.max(F.struct("bar_ts", "seq", "close")).alias("bar")
    return bars.groupBy(*by).agg(latest_bar).select(*by, "bar.bar_ts", "bar.close")


def build_quotes(
    bars: DataFrame, polled_at: Column, zone: str = MARKET_ZONE
) -> DataFrame:
    """Convert each bar to the quote a poller would send, without validation."""
    return bars.select(
        "symbol",
        round_price(F.col("close")).alias("price"),
        iso_timestamp(polled_at).alias("timestamp"),
        format_market_timestamp("bar_ts", zone).alias("market_timestamp"),
    )


def poll_quotes(
    bars: DataFrame,
    watchlist: Watchlist,
    as_of: datetime | None = None,
    lookback: timedelta = LOOKBACK,
    zone: str = MARKET_ZONE,
) -> DataFrame:
    """Poll once, returning the latest quote for each watchlist symbol that has a recent bar."""
    latest_closes = get_latest_close(filter_recent_bars(bars, as_of, lookback))
    return build_quotes(
        filter_by_watchlist(latest_closes, watchlist), as_of_timestamp(as_of), zone
    )


def find_missing_symbols(
    bars: DataFrame,
    watchlist: Watchlist,
    as_of: datetime | None = None,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Return the watchlist symbols with no recent bar, and their last bar timestamp if any."""
    now = as_of_timestamp(as_of)
    last_bars = (
        bars.filter(F.col("bar_ts") <= now)
        .groupBy("symbol")
        .agg(F.max("bar_ts").alias("last_bar_ts"))
    )
    last_bar_ts = F.col("last_bar_ts")
    return (
        watched_symbols(bars.sparkSession, watchlist)
        .join(last_bars, "symbol", "left")
        .filter(last_bar_ts.isNull() | (last_bar_ts <= add_duration(now, -lookback)))
    )


def build_poll_snapshots(
    bars: DataFrame,
    watchlist: Watchlist,
    start: datetime,
    end: datetime,
    period: timedelta = POLL_PERIOD,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Find the latest bar for each watchlist symbol at every poll in ``[start, end)``.

    Returns ``symbol, poll_ts, bar_ts, close``. Bars are first reduced to the latest per symbol and
    poll, so the window holds at most one row per poll regardless of skew. Each remaining bar is
    then exploded into the polls it covers, which avoids a cross join of symbols and polls.
    """
    origin = as_of_timestamp(start)
    bars_in_range = bars.filter(
        (F.col("bar_ts") > add_duration(origin, -lookback))
        & (F.col("bar_ts") < as_of_timestamp(end))
    ).withColumn("first", _first_poll_index("bar_ts", origin, period))
    latest_closes = filter_by_watchlist(
        get_latest_close(bars_in_range, by=("symbol", "first")), watchlist
    )
    stop_index = F.least(
        F.lead("first").over(Window.partitionBy("symbol").orderBy("first")),
        _first_poll_index(
            F.least(add_duration("bar_ts", lookback), as_of_timestamp(end)),
            origin,
            period,
        ),
    )
    return _explode_polls(latest_closes.withColumn("stop", stop_index), origin, period)


def find_missed_polls(
    bars: DataFrame, gaps: DataFrame, period: timedelta = POLL_PERIOD
) -> DataFrame:
    """Find the polls missed during ``gaps`` while the symbol was trading, along with their bars.

    Polls are expected every ``period`` after ``gap_start``. A bar only covers polls in its own
    minute, so overnight periods and trading halts are not filled. Gaps must be longer than a bar,
    so that a bar overlaps at most two: those containing its first and last timestamps.
    Returns ``symbol, poll_ts, bar_ts, close``.
    """
    gap_start = F.col("gap_start")
    bar_bounds = F.array(
        "bar_ts", add_duration("bar_ts", BAR_LENGTH - timedelta.resolution)
    )
    closes = current_bars(bars.select("symbol", "bar_ts", "seq", "close"))
    bar_endpoints = closes.withColumn("instant", F.explode(bar_bounds))
    gap_intervals = gaps.select("symbol", "gap_start", "gap_end")
    is_distinct_match = (F.col("instant") == F.col("bar_ts")) | (
        gap_start > F.col("bar_ts")
    )
    next_bar_ts = F.lead("bar_ts").over(
        Window.partitionBy("symbol", "gap_start").orderBy("bar_ts")
    )
    poll_ranges = (
        asof_join(
            bar_endpoints,
            gap_intervals,
            ["symbol"],
            "instant",
            "gap_start",
            slice_width=DAY,
        )
        .filter(is_distinct_match & (F.col("bar_ts") < F.col("gap_end")))
        .withColumn(
            "until", F.least("gap_end", next_bar_ts, add_duration("bar_ts", BAR_LENGTH))
        )
        .withColumn(
            "first",
            F.greatest(_first_poll_index("bar_ts", gap_start, period), F.lit(1)),
        )
        .withColumn("stop", _first_poll_index("until", gap_start, period))
    )
    return _explode_polls(poll_ranges, gap_start, period)


def _first_poll_index(
    timestamp: Column | str, origin: Column, period: timedelta
) -> Column:
    """Return the index of the first poll at or after ``timestamp``, with poll 0 at ``origin``."""
    return F.greatest(
        -floor_div(micros_between(timestamp, origin), to_micros(period)), F.lit(0)
    )


def _explode_polls(bars: DataFrame, origin: Column, period: timedelta) -> DataFrame:
    """Explode each bar into one row per poll index in ``[first, stop)``."""
    poll_ts = F.timestamp_micros(
        F.unix_micros(origin) + F.col("poll") * to_micros(period)
    )
    return (
        bars.filter(F.col("first") < F.col("stop"))
        .withColumn("poll", F.explode(F.sequence("first", F.col("stop") - 1)))
        .select("symbol", poll_ts.alias("poll_ts"), "bar_ts", "close")
    )
