"""Candles, averages and price histories from stored quotes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quoteflow.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    market_date,
    to_micros,
    micros_between,
    period_start,
    add_duration,
    utc_date,
)
from quoteflow.operators.ordered import (
    SLICE_COLUMN,
    TIME_SLICE,
    time_slice,
    cumulative_frame,
    with_lag_lead,
)
from quoteflow.operators.series import deduplicate_ticks
from quoteflow.operators.splits import with_split_factor

CANDLE_ROLLUP_INTERVALS = {"hour": HOUR, "day": DAY}


def build_candles(prices: DataFrame) -> DataFrame:
    """Build OHLC candles per UTC minute, then roll them up to hours and days."""

    def aggregate_ohlc(df: DataFrame) -> DataFrame:
        return df.groupBy("resolution", "symbol", "bucket_start").agg(
            F.min_by("open", "at").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "at").alias("close"),
            F.sum("ticks").alias("ticks"),
        )

    minute_candles = aggregate_ohlc(
        deduplicate_ticks(prices).select(
            F.lit("minute").alias("resolution"),
            "symbol",
            period_start("timestamp", MINUTE).alias("bucket_start"),
            F.col("timestamp").alias("at"),
            *(F.col("price").alias(name) for name in ("open", "high", "low", "close")),
            F.lit(1).alias("ticks"),
        )
    )
    buckets = [
        F.struct(
            F.lit(name).alias("resolution"),
            period_start("at", interval).alias("bucket_start"),
        )
        for name, interval in CANDLE_ROLLUP_INTERVALS.items()
    ]
    rollup_input = minute_candles.drop("resolution").withColumnRenamed(
        "bucket_start", "at"
    )
    return minute_candles.unionByName(
        aggregate_ohlc(rollup_input.select("*", F.inline(F.array(*buckets))))
    )


def compute_twap(
    prices: DataFrame,
    max_duration: timedelta = MINUTE,
    slice_width: timedelta = TIME_SLICE,
) -> DataFrame:
    """Compute each symbol's daily time-weighted average price (TWAP).

    A tick is valid until the next one, for at most ``max_duration``, and never past UTC midnight.
    """
    slice_id = time_slice("timestamp", slice_width)
    ticks = with_lag_lead(
        deduplicate_ticks(prices), ["symbol"], ["timestamp"], slice_id, ["timestamp"]
    )
    valid_to = F.least(
        "next_timestamp",
        add_duration("timestamp", max_duration),
        add_duration(period_start("timestamp", DAY), DAY),
    )
    duration_micros = micros_between("timestamp", valid_to)
    twap = F.sum(F.col("price") * duration_micros) / F.sum(duration_micros)
    return ticks.groupBy("symbol", utc_date("timestamp").alias("quote_date")).agg(
        F.count("*").alias("ticks"),
        (F.sum(duration_micros) / to_micros(SECOND)).alias("covered_seconds"),
        # Clamp to the day's range so floating-point error cannot shift a constant price.
        F.least(F.greatest(twap, F.min("price")), F.max("price")).alias("twap"),
    )


def compute_rolling_stats(
    prices: DataFrame, window: timedelta = 5 * MINUTE
) -> DataFrame:
    """Compute per-symbol count, mean and range over each tick's trailing ``window``, inclusive.

    A sliding frame is rescanned for every row, which is too expensive for high-volume symbols.
    Splitting time into window-sized blocks makes every window a prefix of one block plus a suffix
    of the previous one (van Herk, 1992). Replicating each tick to the same offset in the next
    block (``is_echo``) lets both be computed as running aggregates.
    """

    def running_stats(
        prefix: str, price: Column, spec: WindowSpec
    ) -> dict[str, Column]:
        aggs = {"count": F.count, "sum": F.sum, "low": F.min, "high": F.max}
        return {
            f"{prefix}_{name}": agg(price).over(cumulative_frame(spec))
            for name, agg in aggs.items()
        }

    is_replica = F.col("is_echo")
    block_window = Window.partitionBy("symbol", SLICE_COLUMN)
    # Sort replicas before the tick at the same offset so the window's lower bound is inclusive.
    reverse_window = block_window.orderBy(F.desc("place"), is_replica.desc())
    count = F.col("head_count") + F.col("tail_count")
    return (
        deduplicate_ticks(prices)
        .withColumn("is_echo", F.explode(F.lit([False, True])))
        .withColumn(
            SLICE_COLUMN, time_slice("timestamp", window) + is_replica.cast("int")
        )
        .withColumn(
            "place", micros_between(period_start("timestamp", window), "timestamp")
        )
        .withColumns(
            running_stats("tail", F.when(is_replica, F.col("price")), reverse_window)
        )
        .filter(~is_replica)
        .withColumns(
            running_stats("head", F.col("price"), block_window.orderBy("place"))
        )
        .select(
            "symbol",
            "timestamp",
            "price",
            count.alias("window_ticks"),
            ((F.col("head_sum") + F.coalesce("tail_sum", F.lit(0))) / count).alias(
                "mean_price"
            ),
            F.least("head_low", "tail_low").alias("low_price"),
            F.greatest("head_high", "tail_high").alias("high_price"),
        )
    )


def adjust_for_splits(prices: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Adjust each tick's price for all stock splits after its trading date."""
    return (
        deduplicate_ticks(prices)
        .withColumn("trade_date", market_date("timestamp"))
        .transform(with_split_factor, daily_bars, spread_by="timestamp")
        .withColumn("adjusted_price", F.col("price") / F.col("split_factor"))
        .drop("trade_date")
    )


def build_price_history(
    prices: DataFrame, slice_width: timedelta = TIME_SLICE
) -> DataFrame:
    """Collapse consecutive ticks with the same 32-bit price into runs with validity intervals.

    Runs are first computed within time slices. Only a slice's first and last runs can cross a
    slice boundary, so only those are merged again per symbol.
    """
    single_tick_runs = deduplicate_ticks(prices).select(
        "symbol",
        time_slice("timestamp", slice_width).alias(SLICE_COLUMN),
        F.col("timestamp").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        "price",
        F.col("timestamp").alias("last_seen"),
        F.lit(1).alias("ticks"),
    )
    slice_runs = _merge_adjacent_runs(single_tick_runs, "symbol", SLICE_COLUMN).drop(
        SLICE_COLUMN
    )
    is_boundary_run = (F.col("run") == 0) | F.col("valid_to").isNull()
    merged_runs = _merge_adjacent_runs(slice_runs.filter(is_boundary_run), "symbol")
    return slice_runs.filter(~is_boundary_run).unionByName(merged_runs).drop("run")


def _merge_adjacent_runs(runs: DataFrame, *keys: str) -> DataFrame:
    """Merge each open run with the next if their prices match, or end it where the next starts."""
    run_window = Window.partitionBy(*keys).orderBy("valid_from")
    price_f32 = F.col("price").cast("float")
    is_continuation = F.lag("valid_to").over(run_window).isNull() & (
        F.lag(price_f32).over(run_window) == price_f32
    )
    return (
        runs.withColumn("opens", ~is_continuation)
        .withColumn("run", F.count_if("opens").over(cumulative_frame(run_window)))
        .groupBy(*keys, "run")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("valid_to").alias("valid_to"),
            F.min_by("price", "valid_from").alias("price"),
            F.max("last_seen").alias("last_seen"),
            F.sum("ticks").alias("ticks"),
        )
        .withColumn(
            "valid_to", F.coalesce("valid_to", F.lead("valid_from").over(run_window))
        )
    )
