"""Approximate queries that shuffle sketches or hashes instead of full rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.frames import materialize
from quoteflow.functions.times import seconds_between, utc_date
from quoteflow.operators.ingest import (
    MESSAGE_ID_COLUMNS,
    flatten_quotes,
    parse_loadable_quotes,
)
from quoteflow.operators.series import get_first_load_times, prune_to_quote_periods

# Theta sketches of 2^14 entries: exact up to that count, with a standard error of 0.8% beyond.
_SKETCH_BITS = 14
# Frequent-items sketch capacity. Keeps the count error below 0.04% of all messages.
_TRACKED_SYMBOLS = 10_000
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def estimate_distinct_quotes(prices: DataFrame) -> DataFrame:
    """Count rows and estimate distinct symbols and quotes, per UTC day and for ``all`` days.

    The table is scanned once; the overall totals come from merging the daily sketches.
    """
    # Hash first so the empty symbol is counted; a sketch skips empty strings.
    key_hashes = {
        "symbols": F.xxhash64("symbol"),
        "quotes": F.xxhash64("symbol", "timestamp"),
    }
    daily = prices.groupBy(utc_date("timestamp").alias("day")).agg(
        F.count("*").alias("row_count"),
        *(
            F.theta_sketch_agg(key, _SKETCH_BITS).alias(name)
            for name, key in key_hashes.items()
        ),
    )
    overall = daily.agg(
        F.lit("all").alias("period"),
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        *(F.theta_union_agg(name, _SKETCH_BITS).alias(name) for name in key_hashes),
    )
    return (
        daily.select(
            F.col("day").cast("string").alias("period"), "row_count", *key_hashes
        )
        .unionByName(overall)
        .withColumns({name: F.theta_sketch_estimate(name) for name in key_hashes})
    )


def estimate_load_latency(prices: DataFrame) -> DataFrame:
    """Compute approximate percentiles and the exact maximum of first-load latency per UTC day."""
    percentiles = (50, 90, 99)
    latency = seconds_between("timestamp", "processing_time")
    quantiles = F.percentile_approx(
        latency, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        get_first_load_times(prices)
        .groupBy(utc_date("timestamp").alias("quote_date"))
        .agg(
            F.count("*").alias("quotes"),
            *(quantiles[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)),
            F.max(latency).alias("max_seconds"),
        )
    )


def find_heavy_hitters(messages: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find symbols estimated to account for at least ``min_share`` of a day's messages."""
    k = F.lit(int(1 / min_share) + 1)
    top_symbols = F.call_function(
        "approx_top_k", F.col("symbol"), k, F.lit(_TRACKED_SYMBOLS)
    )
    return (
        flatten_quotes(messages)
        .filter(F.col("symbol").isNotNull())
        .groupBy(utc_date("sent_at").alias("send_date"))
        .agg(top_symbols.alias("leaders"), F.count("*").alias("day_messages"))
        .select(
            "send_date", F.inline("leaders").alias("symbol", "messages"), "day_messages"
        )
        .filter(F.col("messages") >= min_share * F.col("day_messages"))
    )


def find_unloaded_quotes(messages: DataFrame, prices: DataFrame) -> DataFrame:
    """Find loadable messages whose symbol and poll time are missing from the price table.

    The table scan is pruned to the hours present in the topic, and keys are compared as 64-bit
    hashes. A hash collision can hide an unloaded message, but there are no false positives.
    """
    key_hash = F.xxhash64("symbol", "timestamp")
    quotes = materialize(
        parse_loadable_quotes(messages).select(
            *MESSAGE_ID_COLUMNS, "symbol", "timestamp"
        )
    )
    loaded_hashes = (
        prune_to_quote_periods(prices, quotes)
        .select(key_hash.alias("known"))
        .distinct()
    )
    # Joining on the bitwise complement forces a separate shuffle on the distinct side. Without it,
    # Spark could not split the skewed partition caused by a frequently resent message.
    return quotes.join(
        loaded_hashes, F.bitwise_not(key_hash) == F.bitwise_not("known"), "left_anti"
    )
