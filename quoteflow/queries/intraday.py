"""Intraday analytics on a snapshot's quotes and minute bars."""

from pyspark.sql import DataFrame, SparkSession

from quoteflow.analytics import clipping, intraday, quotes, thinning
from quoteflow.queries.common_sql import DAILY_BARS, MINUTE_BARS, TICKS
from quoteflow.queries.workspace import Workspace
from quoteflow.sources.dataset import Dataset
from quoteflow.sources.versioned import VersionedTable


def quote_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored quotes into minute, hour and day OHLC candles."""
    return quotes.build_candles(Dataset(spark, data_dir).stock_prices)


QUOTE_CANDLES_SQL = f"""
WITH {TICKS}
SELECT resolution, symbol, date_trunc(resolution, timestamp) AS bucket_start,
       arg_min(price, timestamp) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, timestamp) AS close, count(*) AS ticks
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS resolution FROM ticks) GROUP BY ALL
"""


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily time-weighted average price (TWAP)."""
    return quotes.compute_twap(Dataset(spark, data_dir).stock_prices)


TIME_WEIGHTED_PRICE_SQL = f"""
WITH {TICKS},
stood AS (
    SELECT *, epoch_us(least(
               lead(timestamp) OVER (PARTITION BY symbol ORDER BY timestamp),
               timestamp + INTERVAL 60 SECOND,
               date_trunc('day', timestamp) + INTERVAL 1 DAY)) - epoch_us(timestamp) AS micros
    FROM ticks)
SELECT symbol, timestamp::DATE AS quote_date, count(*) AS ticks,
       sum(micros) / 1e6 AS covered_seconds, sum(price * micros) / sum(micros) AS twap
FROM stood GROUP BY ALL
"""


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick with its symbol's rolling five-minute mean, low and high price."""
    return quotes.compute_rolling_stats(Dataset(spark, data_dir).stock_prices)


ROLLING_PRICE_STATS_SQL = f"""
WITH {TICKS}
SELECT *, count(*) OVER w AS window_ticks, avg(price) OVER w AS mean_price,
       min(price) OVER w AS low_price, max(price) OVER w AS high_price
FROM ticks
WINDOW w AS (PARTITION BY symbol ORDER BY epoch_us(timestamp) RANGE 300000000 PRECEDING)
"""


def price_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each symbol's price history to an SCD Type 2 table and return the table."""
    history = quotes.build_price_history(Dataset(spark, data_dir).stock_prices)
    table = VersionedTable(spark, Workspace(spark).path("history"), history.schema)
    table.replace(history)
    return table.read()


PRICE_CHANGE_HISTORY_SQL = f"""
WITH {TICKS},
marked AS (
    SELECT *, price::FLOAT <> lag(price::FLOAT) OVER (
        PARTITION BY symbol ORDER BY timestamp) AS changed FROM ticks),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (
        PARTITION BY symbol ORDER BY timestamp) AS run FROM marked)
SELECT symbol, min(timestamp) AS valid_from,
       lead(min(timestamp)) OVER (PARTITION BY symbol ORDER BY run) AS valid_to,
       arg_min(price, timestamp) AS price, max(timestamp) AS last_seen, count(*) AS ticks
FROM numbered GROUP BY symbol, run
"""


def split_adjusted_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust the stored quotes for subsequent stock splits."""
    dataset = Dataset(spark, data_dir)
    return quotes.adjust_for_splits(dataset.stock_prices, dataset.daily_bars)


SPLIT_ADJUSTED_QUOTES_SQL = f"""
WITH {TICKS}, {DAILY_BARS}
SELECT t.symbol, t.timestamp, t.price, coalesce(product(d.stock_splits), 1) AS split_factor,
       t.price / split_factor AS adjusted_price
FROM ticks t LEFT JOIN current_days d
    ON d.symbol = t.symbol AND isfinite(d.stock_splits) AND d.stock_splits > 0
    AND d.trade_date > timezone('America/New_York', t.timestamp)::DATE
GROUP BY t.symbol, t.timestamp, t.price
"""


def deadband_thinning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample to ticks that moved more than 0.1% from the last retained tick of the same day."""
    return thinning.downsample_ticks(Dataset(spark, data_dir).stock_prices)


def sigma_clipped_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily mean price after iteratively removing three-sigma outliers."""
    return clipping.sigma_clip(Dataset(spark, data_dir).stock_prices)


def session_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running volume-weighted average price (VWAP) per symbol and trading day."""
    return intraday.compute_running_vwap(Dataset(spark, data_dir).price_bars)


SESSION_VWAP_SQL = f"""
WITH {MINUTE_BARS}
SELECT symbol, bar_ts, trade_date, (sum(greatest(volume, 0)) OVER w)::BIGINT AS cum_volume,
       sum(close * greatest(volume, 0)) OVER w / nullif(cum_volume, 0) AS vwap
FROM minute_closes WINDOW w AS (PARTITION BY symbol, trade_date ORDER BY bar_ts)
"""


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily realized volatility from its minute bars."""
    return intraday.compute_intraday_volatility(Dataset(spark, data_dir).price_bars)


REALIZED_VOLATILITY_SQL = f"""
WITH {MINUTE_BARS},
moves AS (
    SELECT *, ln(close / lag(close) OVER (PARTITION BY symbol, trade_date ORDER BY bar_ts)) AS move
    FROM minute_closes)
SELECT symbol, trade_date, count(*) AS bars, sqrt(sum(move * move)) AS realized_vol,
       max(abs(move)) AS largest_move
FROM moves GROUP BY ALL
"""


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed 14-bar relative strength index (RSI) over each symbol's minute bars."""
    return intraday.compute_rsi(Dataset(spark, data_dir).price_bars)
