"""Data-quality reports on a snapshot."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quoteflow.audits import bars, loads, quotes, topic
from quoteflow.queries.common_sql import DAILY_BARS, MINUTE_BARS, NOW, QUOTES, TICKS
from quoteflow.queries.workspace import SNAPSHOT_TIME
from quoteflow.sources.dataset import Dataset


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges, which loads skip without raising an error."""
    return topic.find_offset_gaps(Dataset(spark, data_dir).quote_messages)


TOPIC_OFFSET_GAPS_SQL = """
SELECT msg_partition, msg_offset + 1 AS first_missing, lead(msg_offset) OVER w - 1 AS last_missing,
       lead(msg_offset) OVER w - msg_offset - 1 AS missing,
       timestamp AS sent_before, lead(timestamp) OVER w AS sent_after
FROM quote_messages WINDOW w AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing > 0
"""


def topic_disorder_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retried and out-of-order messages per topic partition and day."""
    return topic.audit_message_order(Dataset(spark, data_dir).quote_messages)


TOPIC_DISORDER_REPORT_SQL = """
WITH placed AS (
    SELECT *, value IS NOT NULL AND row_number() OVER (
               PARTITION BY msg_partition, value ORDER BY msg_offset) > 1 AS is_retry,
           max(epoch_us(timestamp)) OVER (PARTITION BY msg_partition ORDER BY msg_offset)
               - epoch_us(timestamp) AS behind
    FROM quote_messages)
SELECT msg_partition, timestamp::DATE AS send_date, count(*) AS messages,
       count(*) FILTER (is_retry) AS retries, count(*) FILTER (behind > 0) AS out_of_order,
       max(behind) AS max_behind_us
FROM placed GROUP BY ALL
"""


def payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload JSON keys and types, including undeclared keys, to detect schema drift."""
    return topic.profile_payload_keys(Dataset(spark, data_dir).quote_messages)


PAYLOAD_KEY_DRIFT_SQL = f"""
WITH {QUOTES},
members AS (
    SELECT d.sent_at, m.key, m.type FROM documents d, json_each(d.document) m
    QUALIFY row_number() OVER (
        PARTITION BY d.msg_partition, d.msg_offset, m.key ORDER BY m.id DESC) = 1)
SELECT key AS json_key,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS messages, min(sent_at) AS first_sent, max(sent_at) AS last_sent,
       key IN ('symbol', 'price', 'timestamp', 'market_timestamp') AS declared
FROM members GROUP BY ALL
"""


def producer_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clock skew between poll time and send time per symbol, to the nearest half hour."""
    return topic.detect_clock_skew(Dataset(spark, data_dir).quote_messages)


PRODUCER_CLOCK_SKEW_SQL = f"""
WITH {QUOTES},
skews AS (
    SELECT symbol, sent_at, count(*) OVER (PARTITION BY symbol) AS symbol_quotes,
           make_timestamp(epoch_us(timestamp) - epoch_us(sent_at)) + INTERVAL 15 MINUTE AS skew,
           epoch_ms(time_bucket(INTERVAL 30 MINUTE, skew)) // 60000 AS skew_minutes
    FROM loadable)
SELECT symbol, skew_minutes, count(*) AS quotes, count(*) / max(symbol_quotes) AS share,
       min(sent_at) AS first_sent, max(sent_at) AS last_sent
FROM skews WHERE skew_minutes <> 0 GROUP BY ALL
"""


def price_precision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the precision lost per symbol by parsing prices as 32-bit floats."""
    return topic.measure_precision_loss(Dataset(spark, data_dir).quote_messages)


PRICE_PRECISION_AUDIT_SQL = f"""
WITH {QUOTES},
errors AS (SELECT symbol, abs(price - price_text::DOUBLE) AS error FROM valid WHERE isfinite(price))
SELECT symbol, count(*) AS quotes, count(*) FILTER (error > 0) AS changed,
       count(*) FILTER (error > 0.005) AS cents_wrong, max(error) AS max_error
FROM errors GROUP BY ALL
"""


def topic_table_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing quotes and price mismatches between topic and table, per symbol and day."""
    data = Dataset(spark, data_dir)
    return loads.reconcile(data.quote_messages, data.stock_prices)


TOPIC_TABLE_RECONCILE_SQL = f"""
WITH {QUOTES},
sent AS (SELECT symbol, timestamp, list(price_32) AS sent_prices FROM loadable GROUP BY ALL),
stored AS (SELECT symbol, timestamp, list(price::FLOAT) AS prices FROM stock_prices GROUP BY ALL)
SELECT symbol, timestamp::DATE AS quote_date,
       count(*) FILTER (prices IS NULL) AS topic_only,
       count(*) FILTER (sent_prices IS NULL) AS table_only,
       count(*) FILTER (prices IS NOT NULL AND sent_prices IS NOT NULL) AS in_both,
       count(*) FILTER (NOT list_has_any(prices, sent_prices)) AS price_conflicts
FROM sent FULL JOIN stored USING (symbol, timestamp) GROUP BY ALL
"""


def load_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows written by each scheduled run and flag successful runs that wrote none."""
    data = Dataset(spark, data_dir)
    return loads.audit_runs(data.load_runs, data.stock_prices)


LOAD_RUN_AUDIT_SQL = """
WITH firsts AS (SELECT min(processing_time) AS loaded FROM stock_prices GROUP BY symbol, timestamp),
counted AS (
    SELECT run_id, run_state,
           (SELECT count(*) FROM stock_prices
            WHERE processing_time BETWEEN started_at AND coalesce(ended_at, 'infinity'))
               AS rows_written,
           (SELECT count(*) FROM firsts
            WHERE loaded BETWEEN started_at AND coalesce(ended_at, 'infinity')) AS new_quotes
    FROM load_runs)
SELECT *, rows_written - new_quotes AS redundant_rows,
       run_state = 'success' AND rows_written = 0 AS silent_failure
FROM counted
"""


def watchlist_staleness(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Check poll-time freshness per watchlist symbol, which the table-wide count cannot show."""
    data = Dataset(spark, data_dir)
    return loads.check_freshness(data.stock_prices, data.watchlist, as_of)


WATCHLIST_STALENESS_SQL = f"""
SELECT w.symbol, max(p.timestamp) AS last_quote_ts,
       (epoch_us({NOW}) - epoch_us(last_quote_ts)) // 1000000 AS age_seconds,
       count(DISTINCT p.timestamp) FILTER (p.timestamp >= {NOW} - INTERVAL 1 HOUR) AS recent_quotes,
       CASE WHEN recent_quotes > 0 THEN 'fresh' WHEN last_quote_ts IS NULL THEN 'never'
            ELSE 'stale' END AS status
FROM watchlist w LEFT JOIN stock_prices p ON p.symbol = w.symbol AND p.timestamp <= {NOW}
GROUP BY w.symbol
"""


def poll_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quote gaps of over a minute per symbol and count the bars available for backfill."""
    data = Dataset(spark, data_dir)
    return loads.find_poll_gaps(data.stock_prices, data.price_bars)


POLL_GAP_REPORT_SQL = """
WITH gaps AS (
    SELECT symbol, timestamp AS gap_start,
           lead(timestamp) OVER (PARTITION BY symbol ORDER BY timestamp) AS gap_end
    FROM stock_prices QUALIFY epoch_us(gap_end) - epoch_us(gap_start) > 60000000)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start) - 1) // 10000000 AS missed_polls,
       (SELECT count(DISTINCT bar_ts) FROM price_bars b
        WHERE b.symbol = gaps.symbol AND bar_ts > gap_start AND bar_ts < gap_end) AS bars_in_gap
FROM gaps
"""


def market_label_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of market data at poll time, per symbol and day."""
    return quotes.compute_quote_age(Dataset(spark, data_dir).stock_prices)


MARKET_LABEL_AGE_SQL = r"""
WITH aged AS (
    SELECT DISTINCT symbol, timestamp, market_timestamp,
           CASE WHEN regexp_full_match(
                    market_timestamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d[+-]\d\d:[0-5]\d')
                THEN epoch_us(timestamp) - epoch_us(try_cast(market_timestamp AS TIMESTAMPTZ))
           END AS age
    FROM stock_prices)
SELECT symbol, timestamp::DATE AS quote_date, count(*) AS quotes,
       count(*) - count(age) AS unreadable, count(*) FILTER (age > 900000000) AS stale,
       count(*) FILTER (age < 0) AS ahead,
       epoch(date_trunc('second', make_timestamp(max(age))))::BIGINT AS max_age_seconds
FROM aged GROUP BY ALL
"""


def quote_bar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored tick with the latest bar as of its poll time."""
    data = Dataset(spark, data_dir)
    return quotes.compare_with_bars(data.stock_prices, data.price_bars)


QUOTE_BAR_AUDIT_SQL = f"""
WITH {TICKS}, {MINUTE_BARS},
matched AS (
    SELECT t.symbol, t.timestamp, b.bar_ts, b.close
    FROM ticks t ASOF JOIN minute_closes b ON t.symbol = b.symbol AND t.timestamp >= b.bar_ts
    WHERE b.bar_ts > t.timestamp - INTERVAL 24 HOUR)
SELECT symbol, timestamp, price, bar_ts, close, price / close - 1 AS deviation,
       CASE WHEN close IS NULL THEN 'no_bar' WHEN abs(deviation) > 0.01 THEN 'off'
            ELSE 'ok' END AS status
FROM ticks LEFT JOIN matched USING (symbol, timestamp)
"""


def bad_tick_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that passed validation but deviate more than 5% from their hourly median."""
    return quotes.find_outlier_ticks(Dataset(spark, data_dir).stock_prices)


BAD_TICK_REPORT_SQL = f"""
WITH {TICKS}
SELECT *, median(price) OVER w AS median_price, price / median_price AS ratio,
       count(*) OVER w AS group_ticks
FROM ticks WINDOW w AS (PARTITION BY symbol, date_trunc('hour', timestamp))
QUALIFY group_ticks >= 5 AND (ratio < 0.95 OR ratio > 1.05)
"""


def quote_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes whose price was corrected, with the first and last prices loaded."""
    return quotes.find_price_corrections(Dataset(spark, data_dir).stock_prices)


QUOTE_CORRECTIONS_SQL = """
WITH versions AS (
    SELECT symbol, timestamp, price::FLOAT::DOUBLE AS level, min(processing_time) AS loaded
    FROM stock_prices GROUP BY ALL)
SELECT symbol, timestamp, count(*) AS prices,
       first(level ORDER BY loaded NULLS LAST, level) AS first_price, min(loaded) AS first_loaded,
       last(level ORDER BY loaded NULLS LAST, level) AS last_price,
       last(loaded ORDER BY loaded NULLS LAST) AS last_loaded,
       count(loaded) = prices AND list(loaded ORDER BY loaded)[2] > min(loaded)
           AND list(loaded ORDER BY loaded)[-2] < max(loaded) AS order_known
FROM versions GROUP BY symbol, timestamp HAVING prices > 1
"""


def symbol_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored symbols with non-canonical spellings, which split an instrument's history."""
    data = Dataset(spark, data_dir)
    return quotes.find_noncanonical_symbols(data.stock_prices, data.watchlist)


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count superseded, late and invalid bars per symbol."""
    return bars.audit_bar_quality(Dataset(spark, data_dir).price_bars)


BAR_QUALITY_REPORT_SQL = """
WITH checked AS (
    SELECT *, seq < max(seq) OVER (PARTITION BY symbol, bar_ts) AS is_superseded,
           bar_ts < max(bar_ts) OVER (PARTITION BY symbol ORDER BY seq) AS is_late,
           len([p FOR p IN [open, high, low, close] IF isfinite(p) AND p > 0]) = 4 AS good_prices
    FROM price_bars)
SELECT symbol, count(*) AS bar_rows, count(*) FILTER (is_superseded) AS superseded,
       count(*) FILTER (is_late) AS late, count(*) FILTER (NOT good_prices) AS bad_price,
       count(*) FILTER (good_prices AND NOT (
           open BETWEEN low AND high AND close BETWEEN low AND high)) AS bad_range,
       count(*) FILTER (volume IS NULL OR volume < 0) AS bad_volume
FROM checked GROUP BY ALL
"""


def daily_bar_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile minute bars with daily bars, per symbol and trading day."""
    data = Dataset(spark, data_dir)
    return bars.compare_with_daily(data.price_bars, data.daily_bars)


DAILY_BAR_RECONCILE_SQL = f"""
WITH {MINUTE_BARS}, {DAILY_BARS},
sessions AS (
    SELECT symbol, trade_date, count(*) AS bars, min(close) AS least, max(close) AS most
    FROM minute_closes
    WHERE strftime(timezone('America/New_York', bar_ts), '%H:%M') BETWEEN '09:30' AND '15:59'
    GROUP BY ALL),
adjusted AS (
    SELECT *, (SELECT coalesce(product(stock_splits), 1) FROM current_days d
               WHERE d.symbol = s.symbol AND d.trade_date > s.trade_date
                 AND isfinite(stock_splits) AND stock_splits > 0) AS factor
    FROM sessions s),
ranges AS (SELECT * FROM current_days WHERE low > 0 AND low <= high AND isfinite(high))
SELECT symbol, trade_date, bars, least / factor AS minute_low, most / factor AS minute_high,
       low AS daily_low, high AS daily_high,
       CASE WHEN low IS NULL THEN 'no_range'
            WHEN minute_low < 0.99 * low OR minute_high > 1.01 * high THEN 'outside'
            ELSE 'ok' END AS status
FROM adjusted LEFT JOIN ranges USING (symbol, trade_date)
"""


def run_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that scheduled runs failed to load, with their eventual load time, if any."""
    data = Dataset(spark, data_dir)
    return loads.find_lost_messages(
        data.quote_messages, data.stock_prices, data.load_runs
    )


RUN_LOSS_AUDIT_SQL = f"""
WITH {QUOTES},
stored AS (
    SELECT symbol, timestamp, min(processing_time) AS stored_at,
           coalesce(try_cast(price AS FLOAT), sign(price) * 'inf'::FLOAT) AS price_32
    FROM stock_prices GROUP BY ALL)
SELECT msg_partition, msg_offset, symbol, timestamp, stored_at, count(*) AS lost_runs,
       first(run_id ORDER BY started_at, run_id) AS first_run_id
FROM loadable LEFT JOIN stored USING (symbol, timestamp, price_32)
JOIN load_runs ON sent_at < started_at AND coalesce(stored_at, 'infinity') > ended_at
GROUP BY ALL
"""
