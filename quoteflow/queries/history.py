"""Analytics on a snapshot's daily bars."""

from pyspark.sql import DataFrame, SparkSession

from quoteflow.analytics import correlation, daily, market
from quoteflow.queries.common_sql import DAILY_BARS
from quoteflow.sources.dataset import Dataset


def daily_close_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a close per symbol and trading day, forward-filled over gaps and trading halts."""
    return daily.forward_fill_closes(Dataset(spark, data_dir).daily_bars)


DAILY_CLOSE_GRID_SQL = f"""
WITH {DAILY_BARS},
spans AS (
    SELECT symbol, close, trade_date AS source_date,
           lead(trade_date, 1, 'infinity') OVER (PARTITION BY symbol ORDER BY trade_date) AS until
    FROM closes)
SELECT symbol, trade_date, close, source_date,
       row_number() OVER (PARTITION BY symbol, source_date ORDER BY trade_date) - 1 AS days_carried
FROM spans JOIN (SELECT DISTINCT trade_date FROM daily_bars)
    ON trade_date >= source_date AND trade_date < until
"""


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily price and total returns, and cumulative growth with dividends reinvested."""
    return daily.compute_total_returns(Dataset(spark, data_dir).daily_bars)


DAILY_RETURNS_SQL = f"""
WITH {DAILY_BARS}
SELECT symbol, trade_date, close, close / previous_close - 1 AS price_return,
       (close + if(isfinite(dividends) AND dividends > 0, dividends, 0)) / previous_close - 1
           AS total_return,
       coalesce(product(1 + total_return) OVER (PARTITION BY symbol ORDER BY trade_date), 1)
           AS growth
FROM closes
"""


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a symbol's 20-day and 50-day moving averages of the close cross."""
    return daily.find_moving_average_crossovers(Dataset(spark, data_dir).daily_bars)


MOVING_AVERAGE_CROSSOVERS_SQL = f"""
WITH {DAILY_BARS},
means AS (
    SELECT symbol, trade_date, avg(close) OVER (w ROWS 19 PRECEDING) AS fast_mean,
           avg(close) OVER (w ROWS 49 PRECEDING) AS slow_mean,
           if(fast_mean > slow_mean * 1.000000001, 'up', 'down') AS direction
    FROM closes WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)
    QUALIFY row_number() OVER w >= 50)
SELECT symbol, trade_date, direction, fast_mean, slow_mean FROM means
QUALIFY direction <> lag(direction) OVER (PARTITION BY symbol ORDER BY trade_date)
"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery dates."""
    return daily.compute_max_drawdown(Dataset(spark, data_dir).daily_bars)


MAX_DRAWDOWN_SQL = f"""
WITH {DAILY_BARS},
peaks AS (SELECT *, max(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS peak FROM closes),
troughs AS (
    SELECT *, 1 - close / peak AS fall FROM peaks
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fall DESC, trade_date) = 1)
SELECT symbol, t.fall AS max_drawdown,
       min(c.trade_date) FILTER (t.fall > 0 AND c.close = t.peak) AS peak_date,
       min(t.trade_date) FILTER (t.fall > 0) AS trough_date,
       min(c.trade_date) FILTER (t.fall > 0 AND c.trade_date > t.trade_date AND c.close >= t.peak)
           AS recovery_date
FROM troughs t JOIN closes c USING (symbol) GROUP BY ALL
"""


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualized volatility and historical 1-day 95% VaR and expected shortfall by symbol."""
    return daily.tail_risk(Dataset(spark, data_dir).daily_bars)


VALUE_AT_RISK_SQL = f"""
WITH {DAILY_BARS},
tails AS (
    SELECT symbol, count(*) AS days, stddev_samp(daily_return) AS deviation,
           list_sort(list(daily_return))[1:(count(*) + 19) // 20] AS worst
    FROM returns GROUP BY symbol HAVING days >= 20)
SELECT symbol, days, -worst[-1] AS var_95, -list_avg(worst) AS shortfall_95,
       deviation * sqrt(252) AS annual_vol
FROM tails
"""


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and the MACD signal over each symbol's full history."""
    return daily.compute_macd(Dataset(spark, data_dir).daily_bars)


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and losers on the watchlist."""
    dataset = Dataset(spark, data_dir)
    return market.find_top_movers(dataset.daily_bars, dataset.watchlist)


TOP_MOVERS_SQL = f"""
WITH {DAILY_BARS}
SELECT trade_date, if(daily_return > 0, 'gainer', 'loser') AS side,
       (row_number() OVER (
           PARTITION BY trade_date, side ORDER BY abs(daily_return) DESC, symbol))::INT AS place,
       symbol, daily_return
FROM returns WHERE daily_return <> 0 AND symbol IN (SELECT symbol FROM watchlist)
QUALIFY place <= 10
"""


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weighted index of all symbols, with daily market breadth."""
    return market.compute_equal_weighted_index(Dataset(spark, data_dir).daily_bars)


MARKET_INDEX_SQL = f"""
WITH {DAILY_BARS}
SELECT trade_date, count(*) FILTER (close > previous_close) AS advancers,
       count(*) FILTER (close < previous_close) AS decliners,
       count(*) FILTER (close = previous_close) AS unchanged, avg(daily_return) AS market_return,
       100 * product(1 + avg(daily_return)) OVER (ORDER BY trade_date) AS index_level
FROM returns GROUP BY trade_date
"""


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta, alpha and correlation against the market return."""
    return market.betas(Dataset(spark, data_dir).daily_bars)


MARKET_BETA_SQL = f"""
WITH {DAILY_BARS},
paired AS (
    SELECT symbol, daily_return AS y, avg(daily_return) OVER (PARTITION BY trade_date) AS x
    FROM returns)
SELECT symbol, count(*) AS days,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS beta,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS alpha,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
FROM paired GROUP BY symbol HAVING days >= 20
"""


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean monthly returns by prior-month return quintile, across all symbols."""
    return market.compute_momentum_quintiles(Dataset(spark, data_dir).daily_bars)


MOMENTUM_BACKTEST_SQL = f"""
WITH {DAILY_BARS},
month_ends AS (
    SELECT symbol, date_trunc('month', trade_date)::DATE AS month_start,
           arg_max(close, trade_date) AS close
    FROM closes GROUP BY ALL),
monthly AS (
    SELECT m.symbol, m.month_start, m.close / p.close - 1 AS change
    FROM month_ends m JOIN month_ends p
        ON p.symbol = m.symbol AND p.month_start = m.month_start - INTERVAL 1 MONTH),
ranked AS (
    SELECT m.month_start, m.change, p.change AS prior_change,
           5 * (row_number() OVER (PARTITION BY m.month_start ORDER BY p.change, m.symbol) - 1)
               // count(*) OVER (PARTITION BY m.month_start) + 1 AS quintile
    FROM monthly m JOIN monthly p
        ON p.symbol = m.symbol AND p.month_start = m.month_start - INTERVAL 1 MONTH)
SELECT month_start, quintile::INT AS quintile, count(*) AS symbols,
       avg(prior_change) AS mean_prior_return, avg(change) AS mean_return
FROM ranked GROUP BY ALL
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of daily returns for the 100 most traded symbols."""
    return correlation.correlate_most_traded(Dataset(spark, data_dir).daily_bars)


CORRELATION_MATRIX_SQL = f"""
WITH {DAILY_BARS},
most_traded AS (
    SELECT symbol FROM closes GROUP BY symbol
    ORDER BY sum(greatest(volume, 0)) DESC, symbol LIMIT 100),
chosen AS (
    SELECT symbol, trade_date, daily_return AS r FROM returns JOIN most_traded USING (symbol))
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS days,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM chosen a JOIN chosen b ON a.trade_date = b.trade_date AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol HAVING days >= 20
"""


def correlation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into connected components of the correlation graph."""
    return correlation.find_correlated_components(Dataset(spark, data_dir).daily_bars)
