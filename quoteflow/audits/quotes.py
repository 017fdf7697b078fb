"""Data-quality checks for stored quotes: prices, market timestamps and symbols."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.frames import with_costly_column
from quoteflow.functions.prices import widen_price
from quoteflow.functions.symbols import canonical_symbol
from quoteflow.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    floor_div,
    to_micros,
    micros_between,
    parse_market_label,
    period_number,
    utc_date,
)
from quoteflow.operators.feed import LOOKBACK, Watchlist, watched_symbols
from quoteflow.operators.joins import asof_join
from quoteflow.operators.ordered import unbounded_frame, cumulative_frame
from quoteflow.operators.series import get_minute_closes, deduplicate_ticks


def compute_quote_age(
    prices: DataFrame, stale_after: timedelta = 15 * MINUTE
) -> DataFrame:
    """Summarize the age of the quoted bars at poll time, per symbol and day."""
    age = F.col("age")
    market_ts = parse_market_label(F.col("market_timestamp"))
    return (
        prices.select("symbol", "timestamp", "market_timestamp")
        .distinct()
        .transform(with_costly_column, "age", micros_between(market_ts, "timestamp"))
        .groupBy("symbol", utc_date("timestamp").alias("quote_date"))
        .agg(
            F.count("*").alias("quotes"),
            F.count_if(age.isNull()).alias("unreadable"),
            F.count_if(age > to_micros(stale_after)).alias("stale"),
            F.count_if(age < 0).alias("ahead"),
            floor_div(F.max(age), to_micros(SECOND)).alias("max_age_seconds"),
        )
    )


def compare_with_bars(
    prices: DataFrame,
    bars: DataFrame,
    tolerance: float = 0.01,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Validate each tick against the latest minute close as of its poll time."""
    closes = get_minute_closes(bars).select("symbol", "bar_ts", "close")
    within_lookback = micros_between("bar_ts", "timestamp") < to_micros(lookback)
    deviation = F.col("deviation")
    status = F.when(deviation.isNull(), "no_bar").when(
        F.abs(deviation) > tolerance, "off"
    )
    return (
        asof_join(deduplicate_ticks(prices), closes, ["symbol"], "timestamp", "bar_ts")
        .withColumns(
            {name: F.when(within_lookback, F.col(name)) for name in ("bar_ts", "close")}
        )
        .withColumn("deviation", F.col("price") / F.col("close") - 1)
        .withColumn("status", status.otherwise("ok"))
    )


def find_outlier_ticks(
    prices: DataFrame,
    low_ratio: float = 0.95,
    high_ratio: float = 1.05,
    min_ticks: int = 5,
) -> DataFrame:
    """Return ticks that are outliers relative to the exact median for their symbol and hour."""
    hourly_ticks = with_hour(deduplicate_ticks(prices))
    outlier_prices = find_outlier_prices(hourly_ticks, low_ratio, high_ratio, min_ticks)
    return hourly_ticks.join(outlier_prices, ["symbol", "hour", "price"]).select(
        "symbol", "timestamp", "price", "median_price", "ratio", "group_ticks"
    )


def with_hour(quotes: DataFrame) -> DataFrame:
    """Add an ``hour`` column with the index of each poll time's UTC hour bucket."""
    return quotes.withColumn("hour", period_number("timestamp", HOUR))


def find_outlier_prices(
    hourly_ticks: DataFrame, low_ratio: float, high_ratio: float, min_ticks: int
) -> DataFrame:
    """Return each ``symbol, hour, price`` whose ratio to the exact hourly median is out of bounds.

    The median is computed from counts per distinct price, which stay compact even in busy hours.
    """
    price_window = Window.partitionBy("symbol", "hour").orderBy("price")

    def min_price_where(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("price"))).over(
            unbounded_frame(price_window)
        )

    twice_cum_count = 2 * F.col("reached")
    group_size = F.col("group_ticks")
    median = (
        min_price_where(twice_cum_count >= group_size)
        + min_price_where(twice_cum_count > group_size)
    ) / 2
    return (
        hourly_ticks.groupBy("symbol", "hour", "price")
        .count()
        .withColumn("reached", F.sum("count").over(cumulative_frame(price_window)))
        .withColumn("group_ticks", F.sum("count").over(unbounded_frame(price_window)))
        .withColumn("median_price", median)
        .withColumn("ratio", F.col("price") / F.col("median_price"))
        .filter(
            (group_size >= min_ticks) & ~F.col("ratio").between(low_ratio, high_ratio)
        )
    )


def find_price_corrections(prices: DataFrame) -> DataFrame:
    """Return polls stored with multiple 32-bit prices, along with the first and last price loaded.

    Prices are ordered by first load time, so reloading an old message does not undo its correction.
    The table cannot order two prices from the same load, or a price with no load time.
    ``order_known`` is false where that affects the first or last price; null load times then sort
    last, and ties are broken by ascending price.
    """
    version = F.struct(F.col("loaded").isNull().alias("undated"), "loaded", "price")
    reverse_load_order = F.struct(-F.unix_micros("loaded"), "price")
    # Reversing the tie-breaker gives the same first and last prices only if neither is tied.
    order_known = (
        (F.count("loaded") == F.count("*"))
        & (F.min(version)["price"] == F.max(reverse_load_order)["price"])
        & (F.max(version)["price"] == F.min(reverse_load_order)["price"])
    )
    return (
        prices.withColumn("price", widen_price(F.col("price").cast("float")))
        .groupBy("symbol", "timestamp", "price")
        .agg(F.min("processing_time").alias("loaded"))
        .groupBy("timestamp", "symbol")
        .agg(
            F.count("*").alias("prices"),
            F.min(version).alias("old"),
            F.max(version).alias("new"),
            order_known.alias("order_known"),
        )
        .filter(F.col("prices") > 1)
        .select(
            "symbol",
            "timestamp",
            "prices",
            F.col("old.price").alias("first_price"),
            F.col("old.loaded").alias("first_loaded"),
            F.col("new.price").alias("last_price"),
            F.col("new.loaded").alias("last_loaded"),
            "order_known",
        )
    )


def find_noncanonical_symbols(prices: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Return empty or noncanonical symbols, with row counts for the stored and canonical forms."""
    symbol_counts = prices.groupBy("symbol").agg(F.count("*").alias("row_count"))
    watched = watched_symbols(prices.sparkSession, watchlist).withColumn(
        "watched", F.lit(True)
    )
    symbol = F.col("symbol")
    return (
        with_costly_column(symbol_counts, "canonical_symbol", canonical_symbol(symbol))
        .filter((symbol == "") | (symbol != F.col("canonical_symbol")))
        .join(
            symbol_counts.toDF("canonical_symbol", "canonical_rows"),
            "canonical_symbol",
            "left",
        )
        .join(watched.toDF("canonical_symbol", "watched"), "canonical_symbol", "left")
        .fillna({"canonical_rows": 0, "watched": False})
        .select("symbol", "canonical_symbol", "row_count", "canonical_rows", "watched")
    )
