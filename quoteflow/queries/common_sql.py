"""Common table expressions shared by the ``NAME_SQL`` statements. They assume a UTC session."""

# Quote messages in successively filtered stages: parsed, valid, loadable.
QUOTES = r"""
documents AS (
    SELECT msg_partition, msg_offset, timestamp AS sent_at, value,
           CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*[{]') THEN text END AS document
    FROM (SELECT *, try(decode(value)) AS text FROM quote_messages)),
fields AS (
    SELECT *, document ->> '$.symbol' AS symbol, document ->> '$.price' AS price_text,
           json_type(document, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               OR price_text IN ('NaN', 'Infinity', '-Infinity') AS price_is_number,
           document ->> '$.timestamp' AS time_text,
           document ->> '$.market_timestamp' AS market_timestamp
    FROM documents),
parsed AS (
    SELECT *, CASE WHEN price_is_number THEN price_text::FLOAT END AS price_32,
           price_32::DOUBLE AS price,
           CASE WHEN time_text LIKE '0000%' THEN NULL
                WHEN regexp_full_match(time_text, '\d{4}(-\d\d(-\d\d)?)?')
                THEN try_cast(left(time_text || '-01-01', 10) AS TIMESTAMPTZ)
                WHEN regexp_full_match(
                    time_text, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?')
                THEN try_cast(time_text AS TIMESTAMPTZ) END AS timestamp
    FROM fields),
valid AS (SELECT * FROM parsed WHERE symbol IS NOT NULL AND price > 0),
loadable AS (SELECT * FROM valid WHERE timestamp IS NOT NULL)"""

TICKS = """
ticks AS (
    SELECT symbol, timestamp, price FROM stock_prices WHERE isfinite(price) AND price > 0
    QUALIFY row_number() OVER (
        PARTITION BY symbol, timestamp ORDER BY processing_time DESC NULLS LAST, price DESC) = 1)"""

MINUTE_BARS = """
current_bars AS (
    SELECT * FROM price_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, bar_ts ORDER BY seq DESC) = 1),
minute_closes AS (
    SELECT *, timezone('America/New_York', bar_ts)::DATE AS trade_date
    FROM current_bars WHERE isfinite(close) AND close > 0)"""

DAILY_BARS = """
current_days AS (
    SELECT * FROM daily_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY seq DESC) = 1),
closes AS (
    SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous_close
    FROM current_days WHERE isfinite(close) AND close > 0),
returns AS (
    SELECT *, close / previous_close - 1 AS daily_return
    FROM closes WHERE previous_close IS NOT NULL)"""

# Each bar with the quote fields that a poller would publish for it.
QUOTED_BARS = """
quoted_bars AS (
    SELECT *, CASE WHEN isfinite(close) THEN printf('%.2f', close)::DOUBLE ELSE close END AS price,
           replace(strftime(bar_ts, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS bar_text,
           timezone('America/New_York', bar_ts) AS wall_clock,
           strftime(wall_clock, '%Y-%m-%d %H:%M:%S')
               || printf('%+03d:00', date_diff('hour', timezone('UTC', bar_ts), wall_clock))
               AS market_timestamp
    FROM price_bars)"""

NOW = "TIMESTAMPTZ '2025-03-14 20:00:00+00'"
