"""Intraday indicators on minute bars. Each symbol has at most one current bar per minute."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quoteflow.functions.prices import traded_volume
from quoteflow.functions.times import DAY, market_date
from quoteflow.operators.ordered import (
    running_last,
    running_sum,
    time_slice,
    cumulative_frame,
    with_decayed_sums,
    with_running_aggregates,
)
from quoteflow.operators.series import get_minute_closes

# Negligible relative to any price change, but far enough above 0 to keep ratios precise.
_MIN_DECAYED_SUM = 1e-150


def compute_running_vwap(bars: DataFrame) -> DataFrame:
    """Compute the running VWAP for each trading day. It is null until the first trade."""
    volume = traded_volume(F.col("volume"))
    running_window = cumulative_frame(_trading_day_window())
    cum_volume = F.sum(volume).over(running_window)
    return _closes_with_trade_date(bars).select(
        "symbol",
        "bar_ts",
        "trade_date",
        cum_volume.alias("cum_volume"),
        F.try_divide(
            F.sum(F.col("close") * volume).over(running_window), cum_volume
        ).alias("vwap"),
    )


def compute_intraday_volatility(bars: DataFrame) -> DataFrame:
    """Compute daily realised volatility and the largest absolute log return between bars."""
    log_return = F.log(F.col("close") / F.lag("close").over(_trading_day_window()))
    return (
        _closes_with_trade_date(bars)
        .withColumn("move", log_return)
        .groupBy("symbol", "trade_date")
        .agg(
            F.count("*").alias("bars"),
            F.sqrt(F.sum(F.col("move") * F.col("move"))).alias("realized_vol"),
            F.max(F.abs("move")).alias("largest_move"),
        )
    )


def compute_rsi(bars: DataFrame, period: int = 14) -> DataFrame:
    """Compute Wilder's RSI over each symbol's full history, starting at bar ``period + 1``.

    The smoothed gain is an exponentially decayed sum of all gains so far, with the first
    ``period`` treated as a single step. This avoids a sequential pass over each symbol.
    """
    lagged_closes = with_running_aggregates(
        get_minute_closes(bars).select("symbol", "bar_ts", "close"),
        keys=["symbol"],
        order=["bar_ts"],
        slice_of=time_slice("bar_ts", DAY),
        number=running_sum(F.lit(1)),
        previous=running_last(F.col("close")),
    ).filter(F.col("number").isNotNull())
    change = F.col("close") - F.col("previous")
    smoothed = with_decayed_sums(
        lagged_closes,
        keys=["symbol"],
        step=F.greatest("number", F.lit(period)),
        decay=(period - 1) / period,
        faintest=_MIN_DECAYED_SUM,
        gain=F.greatest(change, F.lit(0.0)) / period,
        loss=F.greatest(-change, F.lit(0.0)) / period,
    )
    gain_ratio = F.coalesce(
        F.try_divide("gain", F.col("gain") + F.col("loss")), F.lit(0.5)
    )
    return smoothed.filter(F.col("number") >= period).select(
        "symbol", "bar_ts", (100 * gain_ratio).alias("rsi")
    )


def _closes_with_trade_date(bars: DataFrame) -> DataFrame:
    return get_minute_closes(bars).withColumn("trade_date", market_date("bar_ts"))


def _trading_day_window() -> WindowSpec:
    return Window.partitionBy("symbol", "trade_date").orderBy("bar_ts")
