"""Ingestion from the topic into the price table: individual steps and end-to-end load jobs."""

from dataclasses import astuple, fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow import schemas
from quoteflow.frames import cached, report_frame
from quoteflow.functions.payloads import json_parse, decode_payload
from quoteflow.functions.prices import widen_price
from quoteflow.functions.times import HOUR, as_of_timestamp, parse_timestamp
from quoteflow.operators import ingest
from quoteflow.operators.constraints import (
    RequiredValueError,
    enforce_not_null,
    has_required_values,
)
from quoteflow.operators.ingest import MESSAGE_ID_COLUMNS, LoadRules
from quoteflow.operators.transforms import make_watchlist_filter, tidy_symbols
from quoteflow.plans.incremental import load_new_messages
from quoteflow.plans.load import load_topic, preview_load, scheduled_run
from quoteflow.plans.quarantine import (
    load_with_quarantine,
    quarantine_table,
    recover_quarantined,
)
from quoteflow.queries.common_sql import NOW, QUOTES
from quoteflow.queries.workspace import SNAPSHOT_TIME, Workspace
from quoteflow.schemas import QUOTE_FIELDS
from quoteflow.sources.dataset import Dataset
from quoteflow.sources.topic import get_latest_offsets


def topic_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all retained messages in the topic, starting from the earliest offset."""
    return Dataset(spark, data_dir).topic.read()


TOPIC_SCAN_SQL = """
SELECT msg_offset, msg_partition, topic, key, value, timestamp, timestamp_type FROM quote_messages
"""


def message_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message's payload to a string, or null if it is missing or not valid UTF-8."""
    messages = Dataset(spark, data_dir).quote_messages
    return messages.select(
        *MESSAGE_ID_COLUMNS, decode_payload(F.col("value")).alias("text")
    )


MESSAGE_TEXTS_SQL = """
SELECT msg_partition, msg_offset, try(decode(value)) AS text FROM quote_messages
"""


def message_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, JSON objects and non-null values of each quote field per topic partition."""
    quote = json_parse(decode_payload(F.col("value")), schemas.quote_schema())
    quotes = Dataset(spark, data_dir).quote_messages.select(
        "msg_partition", quote.alias("quote")
    )
    return quotes.groupBy("msg_partition").agg(
        F.count("*").alias("messages"),
        F.count("quote").alias("objects"),
        *(F.count(f"quote.{name}").alias(f"with_{name}") for name in QUOTE_FIELDS),
    )


MESSAGE_FIELDS_SQL = f"""
WITH {QUOTES}
SELECT msg_partition, count(*) AS messages, count(document) AS objects,
       count(symbol) AS with_symbol, count(price) AS with_price,
       count(time_text) AS with_timestamp, count(market_timestamp) AS with_market_timestamp
FROM parsed GROUP BY ALL
"""


def flat_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's four raw quote fields, without topic metadata."""
    return ingest.flatten_quotes(Dataset(spark, data_dir).quote_messages).select(
        *QUOTE_FIELDS
    )


FLAT_QUOTES_SQL = f"""
WITH {QUOTES}
SELECT symbol, price_32 AS price, time_text AS timestamp, market_timestamp FROM parsed
"""


def valid_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw quotes that have a non-null symbol and a positive price."""
    return flat_quotes(spark, data_dir).filter(ingest.is_valid())


VALID_QUOTES_SQL = f"""
WITH {QUOTES}
SELECT symbol, price_32 AS price, time_text AS timestamp, market_timestamp FROM valid
"""


def stamped_quotes(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Add the same ``processing_time`` to every valid quote."""
    return ingest.with_processing_time(valid_quotes(spark, data_dir), as_of)


STAMPED_QUOTES_SQL = f"SELECT *, {NOW} AS processing_time FROM ({VALID_QUOTES_SQL})"


def poll_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's poll time as both the raw string and the parsed timestamp."""
    raw_ts = F.col("timestamp")
    return ingest.flatten_quotes(Dataset(spark, data_dir).quote_messages).select(
        *MESSAGE_ID_COLUMNS,
        raw_ts.alias("timestamp_text"),
        parse_timestamp(raw_ts).alias("timestamp"),
    )


POLL_TIMES_SQL = f"""
WITH {QUOTES}
SELECT msg_partition, msg_offset, time_text AS timestamp_text, timestamp FROM parsed
"""


def stored_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widen each valid quote's 32-bit price to the double that the table will store."""
    quotes = ingest.flatten_quotes(Dataset(spark, data_dir).quote_messages).filter(
        ingest.is_valid()
    )
    return quotes.select(
        *MESSAGE_ID_COLUMNS, "symbol", widen_price(F.col("price")).alias("price")
    )


STORED_PRICES_SQL = (
    f"WITH {QUOTES} SELECT msg_partition, msg_offset, symbol, price FROM valid"
)


def processed_quotes(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Parse and validate quotes and add ``processing_time``. Unparseable poll times become null."""
    messages = Dataset(spark, data_dir).quote_messages
    return ingest.process_quotes(ingest.parse_messages(messages), as_of)


PROCESSED_QUOTES_SQL = f"""
WITH {QUOTES}
SELECT symbol, price_32 AS price, timestamp, market_timestamp, {NOW} AS processing_time FROM valid
"""


def complete_rows(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return processed quotes with all required values, enforcing the NOT NULL constraints."""
    messages = Dataset(spark, data_dir).quote_messages
    return enforce_not_null(
        LoadRules(as_of).price_rows(ingest.parse_messages(messages))
    )


COMPLETE_ROWS_SQL = f"""
WITH {QUOTES}
SELECT symbol, price, timestamp, market_timestamp, {NOW} AS processing_time FROM loadable
"""


def quote_preview(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the first ten processed quotes by partition and offset, and log their schema."""
    return preview_load(Dataset(spark, data_dir).topic, LoadRules(as_of))


QUOTE_PREVIEW_SQL = f"""
WITH {QUOTES}
SELECT msg_partition, msg_offset, symbol, price_32 AS price, timestamp, market_timestamp,
       {NOW} AS processing_time
FROM valid ORDER BY msg_partition, msg_offset LIMIT 10
"""


def topic_batch_load(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load the whole topic into an empty price table, and return the table."""
    table = Workspace(spark).price_table()
    load_topic(Dataset(spark, data_dir).topic, table, LoadRules(as_of))
    return table.read()


TOPIC_BATCH_LOAD_SQL = COMPLETE_ROWS_SQL


def scheduled_load_run(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Provision, load and check freshness on a copy of the price table, and return the counts."""
    dataset = Dataset(spark, data_dir)
    table = Workspace(spark).price_table()
    table.append(dataset.stock_prices)
    report = scheduled_run(dataset.topic, table, LoadRules(as_of))
    schema = ", ".join(f"{field.name} BIGINT" for field in fields(report))
    return report_frame(spark, [astuple(report)], schema)


SCHEDULED_LOAD_RUN_SQL = f"""
WITH {QUOTES}
SELECT (SELECT count(*) FROM parsed) AS rows_read, (SELECT count(*) FROM valid) AS rows_valid,
       written AS rows_written, written + (SELECT count(*) FROM stock_prices) AS table_rows,
       written + (SELECT count(*) FROM stock_prices
                  WHERE processing_time >= {NOW} - INTERVAL 1 HOUR) AS record_count
FROM (SELECT count(*) AS written FROM loadable)
"""


def custom_transform_load(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load the topic with two custom transforms: normalize symbols, then filter by watchlist."""
    dataset = Dataset(spark, data_dir)
    table = Workspace(spark).price_table()
    load_topic(
        dataset.topic,
        table,
        LoadRules(as_of, [tidy_symbols, make_watchlist_filter(dataset.watchlist)]),
    )
    return table.read()


TIDIED_ROWS_SQL = f"""
SELECT * REPLACE (translate(
    trim(symbol, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS symbol)
FROM ({COMPLETE_ROWS_SQL})
"""

CUSTOM_TRANSFORM_LOAD_SQL = f"""
SELECT * FROM ({TIDIED_ROWS_SQL}) WHERE symbol IN (SELECT symbol FROM watchlist)
"""


def strict_load_gate(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Attempt an atomic append of all valid quotes, then of only those with all required values."""
    table = Workspace(spark).price_table()
    parsed_df = ingest.parse_messages(Dataset(spark, data_dir).quote_messages)
    attempts = []
    with cached(LoadRules(as_of, strict=True).price_rows(parsed_df)) as valid_df:
        for attempt, batch_df in enumerate(
            (valid_df, valid_df.filter(has_required_values())), start=1
        ):
            try:
                row_count, null_count = table.append_all_or_nothing(batch_df), 0
            except RequiredValueError as exc:
                row_count, null_count = exc.rows_offered, exc.null_rows
            attempts.append(
                (attempt, row_count, null_count, null_count == 0, table.read().count())
            )
    schema = "attempt INT, rows_offered LONG, null_rows LONG, committed BOOLEAN, table_rows LONG"
    return report_frame(spark, attempts, schema)


STRICT_LOAD_GATE_SQL = f"""
WITH {QUOTES},
attempts AS (
    SELECT 1 AS attempt, count(*) AS rows_offered, count(*) - count(timestamp) AS null_rows
    FROM valid
    UNION ALL SELECT 2, count(*), 0 FROM loadable)
SELECT *, null_rows = 0 AS committed,
       (sum(if(null_rows = 0, rows_offered, 0)) OVER (ORDER BY attempt))::BIGINT AS table_rows
FROM attempts
"""


def reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic, and return the rejected messages from the quarantine table."""
    workspace = Workspace(spark)
    quarantine = quarantine_table(spark, workspace.path("quarantine"))
    load_with_quarantine(
        Dataset(spark, data_dir).topic, workspace.price_table(), quarantine
    )
    size = F.length("value").cast("long")
    return quarantine.read().select(
        *MESSAGE_ID_COLUMNS, "reason", size.alias("payload_bytes")
    )


REJECT_QUARANTINE_SQL = f"""
WITH {QUOTES}
SELECT msg_partition, msg_offset,
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'no_payload'
            WHEN document IS NULL THEN 'malformed'
            WHEN symbol IS NULL THEN 'no_symbol'
            WHEN price IS NULL THEN 'no_price'
            WHEN price <= 0 THEN 'price_not_positive'
            WHEN timestamp IS NULL THEN 'bad_timestamp' END AS reason,
       octet_length(value) AS payload_bytes
FROM parsed WHERE reason IS NOT NULL
"""


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic, then recover and return the quarantined quotes that can be repaired."""
    workspace = Workspace(spark)
    table = workspace.price_table()
    quarantine = quarantine_table(spark, workspace.path("quarantine"))
    load_with_quarantine(Dataset(spark, data_dir).topic, table, quarantine)
    return recover_quarantined(quarantine, table)


QUARANTINE_REPAIR_SQL = rf"""
WITH {QUOTES},
faults AS (
    SELECT *, timestamp IS NULL AS timestamp_repaired,
           coalesce(price IS NULL AND regexp_full_match(price_text, '[0-9]+(\.[0-9]+)?'), false)
               AS price_repaired
    FROM parsed),
mended AS (
    SELECT msg_partition, msg_offset, symbol,
           if(price_repaired, price_text::FLOAT::DOUBLE, price) AS price,
           coalesce(timestamp, sent_at) AS timestamp, market_timestamp,
           price_repaired, timestamp_repaired
    FROM faults WHERE price_repaired OR timestamp_repaired)
SELECT * FROM mended WHERE symbol IS NOT NULL AND price > 0
"""


def topic_incremental_load(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Run three loads from saved offsets: up to 26 hours before ``as_of``, the rest, a no-op."""
    topic = Dataset(spark, data_dir).topic
    workspace = Workspace(spark)
    table = workspace.price_table()
    checkpoint_path = workspace.path("progress")
    backlog_offsets = get_latest_offsets(
        topic.read().filter(F.col("timestamp") < as_of_timestamp(as_of - 26 * HOUR))
    )
    loads = [
        (run_number, *astuple(load))
        for run_number, end_offsets in enumerate((backlog_offsets, None, None), start=1)
        for load in load_new_messages(
            topic, table, checkpoint_path, LoadRules(as_of), end_offsets
        )
    ]
    schema = (
        "run_number INT, msg_partition INT, first_offset LONG, last_offset LONG, "
        "rows_read LONG, rows_written LONG"
    )
    return report_frame(spark, loads, schema)


TOPIC_INCREMENTAL_LOAD_SQL = f"""
WITH {QUOTES},
bounded AS (
    SELECT *, max(msg_offset) FILTER (sent_at < {NOW} - INTERVAL 26 HOUR)
                  OVER (PARTITION BY msg_partition) AS backlog_end
    FROM parsed)
SELECT if(msg_offset <= backlog_end, 1, 2) AS run_number, msg_partition,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) AS rows_read,
       count(timestamp) FILTER (symbol IS NOT NULL AND price > 0) AS rows_written
FROM bounded GROUP BY ALL
"""
