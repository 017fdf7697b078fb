"""Market-wide metrics: top movers, the market index, betas and momentum."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions.statistics import safe_corr, has_multiple_values
from quoteflow.functions.times import floor_div
from quoteflow.operators.feed import Watchlist, filter_by_watchlist
from quoteflow.operators.ordered import cumulative_frame, with_position
from quoteflow.operators.series import get_daily_closes, compute_returns


def find_top_movers(
    daily_bars: DataFrame, watchlist: Watchlist, top_n: int = 10
) -> DataFrame:
    """Find each day's top watchlist gainers and losers. Each task shuffles only its local top N."""
    daily_return = F.col("daily_return")
    rank_window = Window.partitionBy("trade_date", "side").orderBy(
        F.abs(daily_return).desc(), "symbol"
    )
    return (
        filter_by_watchlist(compute_returns(daily_bars), watchlist)
        .filter(daily_return != 0)
        .withColumn("side", F.when(daily_return > 0, "gainer").otherwise("loser"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("trade_date", "side", "place", "symbol", "daily_return")
    )


def compute_equal_weighted_index(
    daily_bars: DataFrame, base: float = 100.0
) -> DataFrame:
    """Compute an equal-weighted price index, with daily counts of advancers and decliners."""
    close = F.col("close")
    previous_close = F.col("previous_close")
    # An unpartitioned window is safe here: the aggregation leaves one row per trading day.
    growth = F.product(1 + F.col("market_return")).over(
        cumulative_frame(Window.orderBy("trade_date"))
    )
    return (
        compute_returns(daily_bars)
        .groupBy("trade_date")
        .agg(
            F.count_if(close > previous_close).alias("advancers"),
            F.count_if(close < previous_close).alias("decliners"),
            F.count_if(close == previous_close).alias("unchanged"),
            F.avg("daily_return").alias("market_return"),
        )
        .withColumn("index_level", base * growth)
    )


def betas(daily_bars: DataFrame, min_days: int = 20) -> DataFrame:
    """Fit an OLS regression of each symbol's return on the equal-weighted market return."""
    daily_returns = compute_returns(daily_bars)
    # One row per trading day, so the broadcast does not grow with the number of symbols.
    market_returns = daily_returns.groupBy("trade_date").agg(
        F.avg("daily_return").alias("market_return")
    )

    def null_if_constant_market(estimate: Column) -> Column:
        return F.when(has_multiple_values("market_return"), estimate)

    return (
        daily_returns.join(F.broadcast(market_returns), "trade_date")
        .groupBy("symbol")
        .agg(
            F.count("*").alias("days"),
            null_if_constant_market(
                F.regr_slope("daily_return", "market_return")
            ).alias("beta"),
            null_if_constant_market(
                F.regr_intercept("daily_return", "market_return")
            ).alias("alpha"),
            safe_corr("daily_return", "market_return").alias("correlation"),
        )
        .filter(F.col("days") >= min_days)
    )


def compute_momentum_quintiles(daily_bars: DataFrame) -> DataFrame:
    """Compute each month's mean return by prior-month return quintile to measure momentum."""
    month_window = Window.partitionBy("symbol").orderBy("month_start")
    close_lag_1, close_lag_2 = (
        F.lag("close", offset).over(month_window) for offset in (1, 2)
    )
    is_consecutive = F.lag("month_start", 2).over(month_window) == F.add_months(
        "month_start", -2
    )
    monthly_returns = (
        get_daily_closes(daily_bars)
        .groupBy("symbol", F.trunc("trade_date", "month").alias("month_start"))
        .agg(F.max_by("close", "trade_date").alias("close"))
        .select(
            "symbol",
            "month_start",
            F.when(is_consecutive, close_lag_1 / close_lag_2 - 1).alias("prior_return"),
            (F.col("close") / close_lag_1 - 1).alias("month_return"),
        )
        .filter(F.col("prior_return").isNotNull())
    )
    ranked = with_position(monthly_returns, ["month_start"], ["prior_return", "symbol"])
    quintile = floor_div(5 * F.col("position"), F.col("key_rows")).cast("int") + 1
    return ranked.groupBy("month_start", quintile.alias("quintile")).agg(
        F.count("*").alias("symbols"),
        F.avg("prior_return").alias("mean_prior_return"),
        F.avg("month_return").alias("mean_return"),
    )
