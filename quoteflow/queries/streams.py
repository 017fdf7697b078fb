"""Streaming jobs that replay a snapshot in several batches, restarting before the last one."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType

from quoteflow.operators.ingest import LoadRules, flatten_quotes
from quoteflow.operators.transforms import tidy_symbols
from quoteflow.queries.common_sql import (
    DAILY_BARS,
    MINUTE_BARS,
    NOW,
    QUOTED_BARS,
    QUOTES,
)
from quoteflow.queries.loading import TIDIED_ROWS_SQL
from quoteflow.queries.workspace import SNAPSHOT_TIME, Workspace
from quoteflow.schemas import QUOTE_FIELDS
from quoteflow.sources.dataset import Dataset
from quoteflow.sources.versioned import VersionedTable
from quoteflow.streaming import alerts, load, monitors, prices
from quoteflow.streaming.publish import start_publisher
from quoteflow.streaming.replay import Replay, run_replay
from quoteflow.streaming.runner import StreamRun


def topic_stream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into an empty price table, and return the table."""
    workspace = Workspace(spark)
    table = workspace.price_table()
    messages = _replay_topic(workspace, data_dir)
    run_replay(partial(load.start_load, messages.stream(), table), messages)
    return table.read()


def tidied_stream_load(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Stream the topic into a price table with a fixed processing time, normalising symbols."""
    workspace = Workspace(spark)
    table = workspace.price_table()
    messages = _replay_topic(workspace, data_dir)
    rules = LoadRules(as_of, [tidy_symbols])
    run_replay(
        partial(load.start_load, messages.stream(), table, rules=rules), messages
    )
    return table.read()


TIDIED_STREAM_LOAD_SQL = TIDIED_ROWS_SQL


def stream_dedup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into an empty price table, deduplicating quotes."""
    workspace = Workspace(spark)
    table = workspace.price_table()
    messages = _replay_topic(workspace, data_dir)
    run_replay(partial(load.start_dedup_load, messages.stream(), table), messages)
    return table.read()


def quote_publish_stream(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Run the streaming publisher over all bars, and return each symbol's latest message."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    topic = workspace.topic()
    bars = workspace.replay(data.price_bars, F.col("seq"))
    run_replay(
        partial(start_publisher, bars.stream(), data.watchlist, topic, as_of=as_of),
        bars,
    )
    latest_quote = F.max_by(F.struct(*QUOTE_FIELDS), "sent_at").alias("quote")
    published = flatten_quotes(topic.read(), DoubleType())
    return published.groupBy("symbol").agg(latest_quote).select("quote.*")


def last_published_quotes(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each symbol's latest published quote, using a fixed clock for reproducibility."""
    return quote_publish_stream(spark, data_dir, as_of)


LAST_PUBLISHED_QUOTES_SQL = f"""
WITH {QUOTED_BARS}
SELECT symbol, price, strftime({NOW}, '%Y-%m-%dT%H:%M:%S') AS timestamp, market_timestamp
FROM quoted_bars WHERE symbol IN (SELECT symbol FROM watchlist)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY bar_ts DESC, seq DESC) = 1
"""


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic, and return the latest price for each symbol."""
    return _stream_topic_to_table(
        spark, data_dir, prices.latest_price_table, prices.start_latest_prices
    )


STREAM_LATEST_PRICE_SQL = f"""
WITH {QUOTES}
SELECT symbol, price, timestamp, market_timestamp,
       count(*) OVER (PARTITION BY symbol) AS quotes_seen
FROM loadable
QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY timestamp DESC, msg_partition DESC, msg_offset DESC) = 1
"""


def stream_minute_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the quote stream into one-minute candles, including all late-arriving quotes."""
    candles = _stream_topic_to_table(
        spark, data_dir, prices.candle_table, prices.start_candles
    )
    return candles.drop("opened_by", "closed_by")


STREAM_MINUTE_CANDLES_SQL = f"""
WITH {QUOTES}
SELECT symbol, date_trunc('minute', timestamp) AS minute_start,
       first(price ORDER BY timestamp, msg_partition, msg_offset) AS open,
       max(price) AS high, min(price) AS low,
       last(price ORDER BY timestamp, msg_partition, msg_offset) AS close, count(*) AS quotes
FROM loadable WHERE isfinite(price) GROUP BY ALL
"""


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected messages per ten-minute window, alerting on rejection rates above 10%."""
    return _stream_topic_to_table(
        spark, data_dir, monitors.quality_table, monitors.start_quality_monitor
    )


STREAM_QUALITY_MONITOR_SQL = f"""
WITH {QUOTES},
checked AS (
    SELECT sent_at, CASE WHEN symbol IS NULL THEN 1 WHEN price IS NULL OR price <= 0 THEN 2
                         WHEN timestamp IS NULL THEN 3 END AS fault
    FROM parsed)
SELECT time_bucket(INTERVAL 10 MINUTE, sent_at) AS window_start, count(*) AS messages,
       count(*) FILTER (fault = 1) AS no_symbol, count(*) FILTER (fault = 2) AS bad_price,
       count(*) FILTER (fault = 3) AS bad_timestamp, count(*) - count(fault) AS loadable,
       10 * count(fault) > count(*) AS alert
FROM checked GROUP BY ALL
"""


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each symbol's polls into sessions separated by gaps of over a minute."""
    return _stream_topic_to_table(
        spark, data_dir, monitors.SessionTable, monitors.start_session_tracker
    )


STREAM_FEED_SESSIONS_SQL = f"""
WITH {QUOTES},
paused AS (
    SELECT symbol, timestamp, epoch_us(timestamp) - lag(epoch_us(timestamp)) OVER (
        PARTITION BY symbol ORDER BY timestamp) > 60000000 AS opens
    FROM parsed WHERE symbol IS NOT NULL AND timestamp IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY symbol ORDER BY timestamp) AS session
    FROM paused)
SELECT symbol, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS quotes
FROM numbered GROUP BY symbol, session
"""


def stream_sliding_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded rows in one-hour windows that slide every five minutes."""
    workspace = Workspace(spark)
    table = monitors.freshness_table(spark, workspace.path("freshness"))
    replay = workspace.replay(
        Dataset(spark, data_dir).stock_prices, F.unix_micros("timestamp")
    )
    run_replay(
        partial(monitors.start_freshness_monitor, replay.stream(), table), replay
    )
    return table.read()


STREAM_SLIDING_FRESHNESS_SQL = """
SELECT time_bucket(INTERVAL 5 MINUTE, processing_time) - to_minutes(5 * back) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS record_count, max(timestamp) AS newest_quote
FROM (SELECT *, unnest(range(12)) AS back FROM stock_prices WHERE processing_time IS NOT NULL)
GROUP BY window_start
"""


def stream_quote_bar_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed quotes and bars on symbol and minute, and compare their price ranges."""
    workspace = Workspace(spark)
    table = prices.comparison_table(spark, workspace.path("comparison"))
    messages = _replay_topic(workspace, data_dir)
    bars = workspace.replay(Dataset(spark, data_dir).price_bars, F.col("seq"))
    start = partial(
        prices.start_bar_comparison, messages.stream(), bars.stream(), table
    )
    run_replay(start, messages, bars)
    return prices.compare_quotes_to_bars(table)


STREAM_QUOTE_BAR_JOIN_SQL = f"""
WITH {QUOTES}, {MINUTE_BARS}
SELECT b.symbol, b.bar_ts, b.low AS bar_low, b.high AS bar_high, count(*) AS quotes,
       min(q.price) AS quote_low, max(q.price) AS quote_high,
       CASE WHEN isfinite(b.low) AND isfinite(b.high)
            THEN quote_low < 0.99 * b.low OR quote_high > 1.01 * b.high END AS outside
FROM loadable q JOIN current_bars b
    ON b.symbol = q.symbol AND b.bar_ts = date_trunc('minute', q.timestamp)
WHERE isfinite(q.price) GROUP BY b.symbol, b.bar_ts, b.low, b.high
"""


def stream_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each change of more than 1% in a symbol's latest close."""
    workspace = Workspace(spark)
    alert_sink = alerts.jump_alert_folder(spark, workspace.path("alerts"))
    last_bars = alerts.last_bar_table(spark, workspace.path("last_bars"))
    bars = workspace.replay(Dataset(spark, data_dir).price_bars, F.col("seq"))
    run_replay(
        partial(alerts.start_jump_alerts, bars.stream(), alert_sink, last_bars), bars
    )
    return alert_sink.read_if_present()


STREAM_JUMP_ALERTS_SQL = """
WITH accepted AS (
    SELECT * FROM price_bars WHERE isfinite(close) AND close > 0
    QUALIFY bar_ts = max(bar_ts) OVER (PARTITION BY symbol ORDER BY seq))
SELECT seq, symbol, bar_ts, close,
       lag(close) OVER (PARTITION BY symbol ORDER BY seq) AS previous_close,
       close / previous_close - 1 AS move
FROM accepted QUALIFY abs(move) > 0.01
"""


def stream_close_move_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a watchlist symbol's quotes deviated over 2% from its previous close."""
    data = Dataset(spark, data_dir)
    workspace = Workspace(spark)
    table = alerts.close_move_table(spark, workspace.path("alerts"))
    messages = _replay_topic(workspace, data_dir)
    closes = alerts.build_previous_closes(data.daily_bars, data.watchlist)
    run_replay(
        partial(alerts.start_close_move_alerts, messages.stream(), closes, table),
        messages,
    )
    return table.read()


STREAM_CLOSE_MOVE_ALERTS_SQL = f"""
WITH {QUOTES}, {DAILY_BARS},
watched AS (
    SELECT symbol, price, timestamp, timezone('America/New_York', timestamp)::DATE AS trade_date
    FROM loadable WHERE isfinite(price) AND symbol IN (SELECT symbol FROM watchlist))
SELECT q.symbol, q.trade_date, c.close AS previous_close, count(*) AS breaches,
       min(q.timestamp) AS first_breach
FROM watched q ASOF JOIN closes c ON c.symbol = q.symbol AND q.trade_date > c.trade_date
WHERE abs(q.price / c.close - 1) > 0.02 GROUP BY ALL
"""


def _replay_topic(workspace: Workspace, data_dir: str) -> Replay:
    return workspace.replay(
        Dataset(workspace.spark, data_dir).quote_messages, F.unix_micros("timestamp")
    )


def _stream_topic_to_table(
    spark: SparkSession,
    data_dir: str,
    open_table: Callable[[SparkSession, str], VersionedTable],
    start: Callable[[DataFrame, VersionedTable, StreamRun], StreamingQuery],
) -> DataFrame:
    """Replay the topic through one streaming query, and return its output table's final rows."""
    workspace = Workspace(spark)
    table = open_table(spark, workspace.path("table"))
    messages = _replay_topic(workspace, data_dir)
    run_replay(partial(start, messages.stream(), table), messages)
    return table.read()
