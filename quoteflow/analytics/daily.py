"""Per-symbol metrics on daily bars. Each symbol has one row per trading day."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions.prices import is_positive_finite
from quoteflow.operators.grouped import group_indices, map_groups, with_arrays
from quoteflow.operators.ordered import unbounded_frame, cumulative_frame
from quoteflow.operators.series import (
    get_daily_closes,
    compute_returns,
    symbol_date_window,
    build_trading_calendar,
    with_returns,
)

TRADING_DAYS_PER_YEAR = 252


def forward_fill_closes(daily_bars: DataFrame) -> DataFrame:
    """Forward-fill each symbol's close across gaps and halts, from its first trading day onward.

    Each observed close is exploded into the days it covers, avoiding a symbol-by-day cross join.
    """
    calendar = F.broadcast(build_trading_calendar(daily_bars))
    day_index = F.col("day_index")
    next_close_index = F.coalesce(
        F.lead(day_index).over(symbol_date_window()), "trading_days"
    )
    filled = (
        get_daily_closes(daily_bars)
        .join(calendar, "trade_date")
        .withColumn("days_covered", next_close_index - day_index)
        .withColumn(
            "days_carried", F.explode(F.sequence(F.lit(0), F.col("days_covered") - 1))
        )
        .select(
            "symbol",
            (day_index + F.col("days_carried")).alias("day_index"),
            "close",
            F.col("trade_date").alias("source_date"),
            "days_carried",
        )
    )
    return filled.join(calendar, "day_index").select(
        "symbol",
        "trade_date",
        "close",
        "source_date",
        F.col("days_carried").cast("long"),
    )


def compute_total_returns(daily_bars: DataFrame) -> DataFrame:
    """Compute daily price and total returns, and cumulative growth with dividends reinvested."""
    dividends = F.when(
        is_positive_finite(F.col("dividends")), F.col("dividends")
    ).otherwise(0.0)
    growth_factor = 1 + F.coalesce("total_return", F.lit(0.0))
    return (
        with_returns(get_daily_closes(daily_bars))
        .withColumn(
            "total_return", (F.col("close") + dividends) / F.col("previous_close") - 1
        )
        .select(
            "symbol",
            "trade_date",
            "close",
            F.col("daily_return").alias("price_return"),
            "total_return",
            F.product(growth_factor)
            .over(cumulative_frame(symbol_date_window()))
            .alias("growth"),
        )
    )


def find_moving_average_crossovers(
    daily_bars: DataFrame, fast: int = 20, slow: int = 50, margin: float = 1.000000001
) -> DataFrame:
    """Find the days on which the fast moving average crosses the slow one.

    The fast average must exceed ``margin`` times the slow one, so floating-point error cannot
    trigger a false crossover.
    """
    symbol_window = symbol_date_window()

    def moving_average(days: int) -> Column:
        return F.avg("close").over(
            symbol_window.rowsBetween(1 - days, Window.currentRow)
        )

    is_above = F.col("above")
    return (
        get_daily_closes(daily_bars)
        .withColumn("day", F.row_number().over(symbol_window))
        .withColumns(
            {"fast_mean": moving_average(fast), "slow_mean": moving_average(slow)}
        )
        .where(F.col("day") >= slow)
        .withColumn("above", F.col("fast_mean") > F.col("slow_mean") * margin)
        .withColumn("crossed", is_above != F.lag(is_above).over(symbol_window))
        .where("crossed")
        .withColumn("direction", F.when(is_above, "up").otherwise("down"))
        .select("symbol", "trade_date", "direction", "fast_mean", "slow_mean")
    )


def compute_max_drawdown(daily_bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery dates."""
    close, day = F.col("close"), F.col("trade_date")
    drawdown = 1 - close / F.col("peak")
    # The minimum struct is the largest drawdown, with ties broken by earliest date.
    drawdown_key = F.when(
        drawdown > 0, F.struct((-drawdown).alias("change"), day.alias("day"), "peak")
    )
    peak_price = F.col("worst.peak")
    trough_date = F.col("worst.day")
    return (
        get_daily_closes(daily_bars)
        .withColumn("peak", F.max(close).over(cumulative_frame(symbol_date_window())))
        .withColumn(
            "worst", F.min(drawdown_key).over(unbounded_frame(symbol_date_window()))
        )
        .groupBy("symbol")
        .agg(
            F.max(drawdown).alias("max_drawdown"),
            F.min(F.when(close == peak_price, day)).alias("peak_date"),
            F.min(trough_date).alias("trough_date"),
            F.min(F.when((day > trough_date) & (close >= peak_price), day)).alias(
                "recovery_date"
            ),
        )
    )


def tail_risk(daily_bars: DataFrame, min_days: int = 20) -> DataFrame:
    """Compute historical one-day 95% VaR and expected shortfall, and annualised volatility."""
    return_window = Window.partitionBy("symbol").orderBy("daily_return")
    tail_days = F.ceil(F.count("*").over(unbounded_frame(return_window)) / 20)
    in_tail = F.row_number().over(return_window) <= tail_days
    return (
        compute_returns(daily_bars)
        .withColumn("tail_loss", F.when(in_tail, 0 - F.col("daily_return")))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("days"),
            F.min("tail_loss").alias("var_95"),
            F.avg("tail_loss").alias("shortfall_95"),
            (F.stddev_samp("daily_return") * math.sqrt(TRADING_DAYS_PER_YEAR)).alias(
                "annual_vol"
            ),
        )
        .where(F.col("days") >= min_days)
    )


def compute_macd(
    daily_bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, the MACD line and its signal line."""

    def kernel(closes: pa.Table, bounds: np.ndarray) -> pa.Table:
        group_ids = group_indices(bounds)

        def ema(values: np.ndarray, span: int) -> np.ndarray:
            return (
                pd.Series(values)
                .groupby(group_ids)
                .ewm(span=span, adjust=False)
                .mean()
                .to_numpy()
            )

        emas = {
            f"ema_{span}": ema(closes["close"].to_numpy(), span)
            for span in (fast, slow)
        }
        macd_line = emas[f"ema_{fast}"] - emas[f"ema_{slow}"]
        row_keys = closes.drop_columns("close")
        return with_arrays(
            row_keys, **emas, macd=macd_line, macd_signal=ema(macd_line, signal)
        )

    schema = (
        f"symbol STRING, trade_date DATE, ema_{fast} DOUBLE, ema_{slow} DOUBLE, "
        "macd DOUBLE, macd_signal DOUBLE"
    )
    closes = get_daily_closes(daily_bars).select("symbol", "trade_date", "close")
    return map_groups(closes, ["symbol"], ["trade_date"], kernel, schema)
