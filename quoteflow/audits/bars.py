"""Data-quality checks for the bar feed."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.prices import is_positive_finite
from quoteflow.functions.times import in_regular_session, market_date
from quoteflow.operators.ordered import (
    running_max,
    with_quantile_slices,
    with_running_aggregates,
)
from quoteflow.operators.series import current_bars, get_minute_closes
from quoteflow.operators.splits import with_split_factor


def audit_bar_quality(bars: DataFrame) -> DataFrame:
    """Count superseded rows, late rows and rows with invalid prices or volumes per symbol."""
    price_checks = [
        is_positive_finite(F.col(name)) for name in ("open", "high", "low", "close")
    ]
    has_valid_prices = F.coalesce(reduce(operator.and_, price_checks), F.lit(False))
    below_low = F.least("open", "close") < F.col("low")
    above_high = F.greatest("open", "close") > F.col("high")
    quality_flags = {
        "bad_price": ~has_valid_prices,
        "bad_range": has_valid_prices & (below_low | above_high),
        "bad_volume": F.col("volume").isNull() | (F.col("volume") < 0),
    }
    flagged_bars = bars.withColumns(quality_flags).select(
        "symbol", "seq", "bar_ts", *quality_flags
    )
    with_latest_ts = with_running_aggregates(
        with_quantile_slices(flagged_bars, "stretch", F.col("seq")),
        keys=["symbol"],
        order=["seq"],
        slice_of=F.col("stretch"),
        newest=running_max(F.col("bar_ts")),
    )
    return with_latest_ts.groupBy("symbol").agg(
        F.count("*").alias("bar_rows"),
        (F.count("*") - F.count_distinct("bar_ts")).alias("superseded"),
        F.count_if(F.col("bar_ts") < F.col("newest")).alias("late"),
        *(F.count_if(name).alias(name) for name in quality_flags),
    )


def compare_with_daily(
    bars: DataFrame, daily_bars: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Validate split-adjusted, regular-session minute closes against each day's daily bar.

    ``status`` is ``no_range`` if the daily bar is missing or has no valid low-high range,
    ``outside`` if a minute close is out of range by more than ``tolerance``, and ``ok`` otherwise.
    A symbol that is ``outside`` up to some date and ``ok`` afterwards usually had a split that the
    daily feed does not report.
    """
    sessions = (
        get_minute_closes(bars.filter(in_regular_session("bar_ts")))
        .groupBy("symbol", market_date("bar_ts").alias("trade_date"))
        .agg(
            F.count("*").alias("bars"),
            F.min("close").alias("min"),
            F.max("close").alias("max"),
        )
        .transform(with_split_factor, daily_bars, spread_by="trade_date")
    )
    low, high = F.col("low"), F.col("high")
    daily_ranges = current_bars(daily_bars, "trade_date").filter(
        is_positive_finite(low) & is_positive_finite(high) & (low <= high)
    )
    minute_low, minute_high = (
        F.col(name) / F.col("split_factor") for name in ("min", "max")
    )
    out_of_range = (minute_low < (1 - tolerance) * low) | (
        minute_high > (1 + tolerance) * high
    )
    return sessions.join(daily_ranges, ["symbol", "trade_date"], "left").select(
        "symbol",
        "trade_date",
        "bars",
        minute_low.alias("minute_low"),
        minute_high.alias("minute_high"),
        low.alias("daily_low"),
        high.alias("daily_high"),
        F.when(low.isNull(), "no_range")
        .when(out_of_range, "outside")
        .otherwise("ok")
        .alias("status"),
    )
