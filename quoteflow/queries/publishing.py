"""Publishing bars to the topic as quotes: individual steps and end-to-end publishing jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from quoteflow.functions.payloads import json_encode
from quoteflow.functions.prices import round_price
from quoteflow.functions.times import HOUR, iso_timestamp, format_market_timestamp
from quoteflow.operators import feed
from quoteflow.operators.ingest import LoadRules, flatten_quotes
from quoteflow.plans.publish import (
    publish_and_load,
    publish_cycle,
    publish_missed_polls,
    replay_bars,
)
from quoteflow.queries.common_sql import NOW, QUOTED_BARS
from quoteflow.queries.quality import POLL_GAP_REPORT_SQL
from quoteflow.queries.workspace import SNAPSHOT_TIME, Workspace
from quoteflow.schemas import QUOTE_FIELDS
from quoteflow.sources.dataset import Dataset
from quoteflow.sources.topic import Topic


def recent_bars(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the last 24 hours of bars for all symbols."""
    return feed.filter_recent_bars(Dataset(spark, data_dir).price_bars, as_of)


RECENT_BARS_SQL = f"""
SELECT * FROM price_bars WHERE bar_ts > {NOW} - INTERVAL 24 HOUR AND bar_ts <= {NOW}
"""


def watched_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bars for symbols on the watchlist."""
    dataset = Dataset(spark, data_dir)
    return feed.filter_by_watchlist(dataset.price_bars, dataset.watchlist)


WATCHED_BARS_SQL = (
    "SELECT * FROM price_bars WHERE symbol IN (SELECT symbol FROM watchlist)"
)


def last_closes(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the timestamp and close of each symbol's latest bar in the last 24 hours."""
    return feed.get_latest_close(recent_bars(spark, data_dir, as_of))


LAST_CLOSES_SQL = f"""
SELECT symbol, bar_ts, close FROM ({RECENT_BARS_SQL})
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY bar_ts DESC, seq DESC) = 1
"""


def rounded_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's close and the price that would be published, rounded to two decimals."""
    bars = Dataset(spark, data_dir).price_bars
    return bars.select("seq", "close", round_price(F.col("close")).alias("price"))


ROUNDED_CLOSES_SQL = f"WITH {QUOTED_BARS} SELECT seq, close, price FROM quoted_bars"


def poll_time_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored poll time as pollers send it: ISO 8601 without a time zone."""
    prices = Dataset(spark, data_dir).stock_prices
    return prices.select(
        "symbol", "timestamp", iso_timestamp("timestamp").alias("timestamp_text")
    )


POLL_TIME_TEXTS_SQL = """
SELECT symbol, timestamp,
       replace(strftime(timestamp, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS timestamp_text
FROM stock_prices
"""


def bar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each bar's timestamp in the exchange's time zone."""
    bars = Dataset(spark, data_dir).price_bars
    return bars.select(
        "seq", "bar_ts", format_market_timestamp("bar_ts").alias("market_timestamp")
    )


BAR_LABELS_SQL = (
    f"WITH {QUOTED_BARS} SELECT seq, bar_ts, market_timestamp FROM quoted_bars"
)


def polled_quotes(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the quotes from a single poll of the watchlist, without publishing them."""
    dataset = Dataset(spark, data_dir)
    return feed.poll_quotes(dataset.price_bars, dataset.watchlist, as_of)


POLLED_QUOTES_SQL = f"""
WITH {QUOTED_BARS}
SELECT symbol, price, strftime({NOW}, '%Y-%m-%dT%H:%M:%S') AS timestamp, market_timestamp
FROM quoted_bars
WHERE symbol IN (SELECT symbol FROM watchlist)
  AND bar_ts > {NOW} - INTERVAL 24 HOUR AND bar_ts <= {NOW}
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY bar_ts DESC, seq DESC) = 1
"""


def encoded_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each bar to the JSON payload that a replay would publish."""
    quotes = feed.build_quotes(Dataset(spark, data_dir).price_bars, F.col("bar_ts"))
    return quotes.select("symbol", json_encode().cast("string").alias("payload"))


def missing_symbols(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Find watchlist symbols that a poll skips because they have no bar in the last 24 hours."""
    dataset = Dataset(spark, data_dir)
    return feed.find_missing_symbols(dataset.price_bars, dataset.watchlist, as_of)


MISSING_SYMBOLS_SQL = f"""
SELECT w.symbol, max(b.bar_ts) AS last_bar_ts
FROM watchlist w LEFT JOIN price_bars b ON b.symbol = w.symbol AND b.bar_ts <= {NOW}
GROUP BY w.symbol HAVING count(*) FILTER (b.bar_ts > {NOW} - INTERVAL 24 HOUR) = 0
"""


def poll_snapshots(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each watchlist symbol's price at every poll in the hour before and after ``as_of``."""
    dataset = Dataset(spark, data_dir)
    snapshots = feed.build_poll_snapshots(
        dataset.price_bars, dataset.watchlist, as_of - HOUR, as_of + HOUR
    )
    return snapshots.withColumn("price", round_price(F.col("close"))).drop("close")


_SNAPSHOTS = f"""{QUOTED_BARS},
polls AS (
    SELECT DISTINCT symbol, unnest(range(
        {NOW} - INTERVAL 1 HOUR, {NOW} + INTERVAL 1 HOUR, INTERVAL 10 SECOND)) AS poll_ts
    FROM watchlist),
revised AS (
    SELECT * FROM quoted_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_ts ORDER BY seq DESC) = 1),
snapshots AS (
    SELECT b.*, p.poll_ts
    FROM polls p ASOF JOIN revised b ON p.symbol = b.symbol AND p.poll_ts >= b.bar_ts
    WHERE b.bar_ts > p.poll_ts - INTERVAL 24 HOUR)"""

POLL_SNAPSHOTS_SQL = (
    f"WITH {_SNAPSHOTS} SELECT symbol, poll_ts, bar_ts, price FROM snapshots"
)


def published_messages(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Publish one poll's quotes to an empty topic, and return them with their topic and key."""
    topic = Workspace(spark).topic()
    topic.publish(polled_quotes(spark, data_dir, as_of))
    return _read_published_quotes(topic, "topic", "key")


PUBLISHED_MESSAGES_SQL = f"""
SELECT 'stock_prices' AS topic, NULL::BLOB AS key, * FROM ({POLLED_QUOTES_SQL})
"""


def quote_publish_cycle(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run one publisher cycle against an empty topic, and return the published quotes.

    All skipped symbols are written to the same workspace; their count and path are logged.
    """
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    topic = workspace.topic()
    publish_cycle(
        dataset.price_bars,
        dataset.watchlist,
        topic,
        as_of,
        skipped_path=workspace.path("skipped"),
    )
    return _read_published_quotes(topic)


QUOTE_PUBLISH_CYCLE_SQL = POLLED_QUOTES_SQL


def bar_history_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each bar as one message to an empty topic, and return the published quotes."""
    topic = Workspace(spark).topic()
    replay_bars(Dataset(spark, data_dir).price_bars, topic)
    return _read_published_quotes(topic)


BAR_HISTORY_REPLAY_SQL = f"""
WITH {QUOTED_BARS} SELECT symbol, price, bar_text AS timestamp, market_timestamp FROM quoted_bars
"""


def poll_gap_backfill(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Publish and return quotes for polls missing from the price table, where bars exist."""
    dataset = Dataset(spark, data_dir)
    topic = Workspace(spark).topic()
    publish_missed_polls(dataset.stock_prices, dataset.price_bars, topic, as_of=as_of)
    return _read_published_quotes(topic)


POLL_GAP_BACKFILL_SQL = f"""
WITH {QUOTED_BARS},
polls AS (
    SELECT b.*, g.gap_start, g.gap_end,
           (epoch_us(b.bar_ts) - epoch_us(g.gap_start) + 69999999) // 10000000 - 6 AS first_step,
           g.gap_start + to_seconds(10 * (first_step + unnest(range(6)))) AS poll_ts
    FROM quoted_bars b JOIN ({POLL_GAP_REPORT_SQL}) g ON g.symbol = b.symbol
        AND b.bar_ts + INTERVAL 1 MINUTE > g.gap_start AND b.bar_ts < g.gap_end
    WHERE g.gap_start >= TIMESTAMPTZ '2000-01-01 00:00:00+00')
SELECT symbol, price,
       replace(strftime(poll_ts, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS timestamp,
       market_timestamp
FROM polls WHERE poll_ts > gap_start AND poll_ts < gap_end
    AND poll_ts BETWEEN {NOW} - INTERVAL 30 DAY AND {NOW}
QUALIFY row_number() OVER (PARTITION BY symbol, poll_ts ORDER BY bar_ts DESC, seq DESC) = 1
"""


def bars_to_warehouse(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Publish the last minute's six polls, load them from the topic, and return the price table."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    topic = workspace.topic()
    table = workspace.price_table()
    publish_and_load(
        dataset.price_bars, dataset.watchlist, topic, table, LoadRules(as_of), polls=6
    )
    return table.read()


BARS_TO_WAREHOUSE_SQL = f"""
WITH {_SNAPSHOTS}
SELECT symbol, price::VARCHAR::FLOAT::DOUBLE AS price, poll_ts AS timestamp, market_timestamp,
       {NOW} AS processing_time
FROM snapshots WHERE poll_ts > {NOW} - INTERVAL 1 MINUTE AND poll_ts <= {NOW} AND price > 0
"""


def _read_published_quotes(topic: Topic, *metadata_columns: str) -> DataFrame:
    """Read the published quotes from the topic, parsing prices at double precision."""
    return flatten_quotes(topic.read(), DoubleType()).select(
        *metadata_columns, *QUOTE_FIELDS
    )
