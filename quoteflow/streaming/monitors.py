"""Streaming monitors for rejected messages, data freshness and per-symbol polling sessions."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteflow.functions.times import (
    DAY,
    MINUTE,
    to_micros,
    micros_between,
    overlaps_periods,
    period_number,
    period_start,
    add_duration,
)
from quoteflow.operators.ingest import is_loadable, is_valid, parse_messages
from quoteflow.operators.monitor import FRESHNESS_WINDOW
from quoteflow.operators.ordered import preceding_frame
from quoteflow.operators.series import find_covering_periods
from quoteflow.sources.versioned import VersionedTable, by_day
from quoteflow.streaming.runner import StreamRun
from quoteflow.streaming.sinks import upsert_into


def quality_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of message counts by validation outcome per send-time window."""
    schema = (
        "window_start TIMESTAMP, messages BIGINT, no_symbol BIGINT, bad_price BIGINT, "
        "bad_timestamp BIGINT, loadable BIGINT, alert BOOLEAN"
    )
    return VersionedTable(spark, path, schema)


def start_quality_monitor(
    messages: DataFrame,
    table: VersionedTable,
    run: StreamRun,
    window: timedelta = 10 * MINUTE,
    alert_share: float = 0.1,
) -> StreamingQuery:
    """Count messages by their first failed check, and flag windows with a high rejection rate."""
    has_symbol = F.col("symbol").isNotNull()
    rejection_rate = (F.col("messages") - F.col("loadable")) / F.col("messages")
    counts = (
        parse_messages(messages)
        .groupBy(F.window("sent_at", _duration(window)))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(~has_symbol).alias("no_symbol"),
            F.count_if(has_symbol & ~is_valid()).alias("bad_price"),
            F.count_if(is_valid() & ~is_loadable()).alias("bad_timestamp"),
            F.count_if(is_loadable()).alias("loadable"),
        )
        .withColumns(
            {
                "window_start": F.col("window.start"),
                "alert": rejection_rate > alert_share,
            }
        )
    )
    return upsert_into(table, counts, ["window_start"], run)


def freshness_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of row counts and latest poll times per sliding load-time window."""
    schema = "window_start TIMESTAMP, window_end TIMESTAMP, record_count BIGINT, newest_quote TIMESTAMP"
    return VersionedTable(spark, path, schema)


def start_freshness_monitor(
    prices: DataFrame,
    table: VersionedTable,
    run: StreamRun,
    window: timedelta = FRESHNESS_WINDOW,
    step: timedelta = 5 * MINUTE,
) -> StreamingQuery:
    """Track freshness counts over a sliding ``window``, which must be a multiple of ``step``.

    Rows are pre-aggregated per step, so only the aggregates are expanded into overlapping windows.
    """
    if window % step:
        raise ValueError("The window must be a whole number of steps")
    aggs = (
        F.sum("record_count").alias("record_count"),
        F.max("newest_quote").alias("newest_quote"),
    )

    def process_batch(batch_df: DataFrame, token: str) -> None:
        steps = batch_df.groupBy(
            period_start("processing_time", step).alias("step")
        ).agg(*aggs)
        windows = steps.withColumn(
            "window", F.window("step", _duration(window), _duration(step))
        )
        bounds = {
            "window_start": F.col("window.start"),
            "window_end": F.col("window.end"),
        }
        partial_counts = windows.withColumns(bounds).select(*table.schema.names)
        table.fold(partial_counts, lambda df: df.groupBy(*bounds).agg(*aggs), token)

    loaded_df = prices.filter(F.col("processing_time").isNotNull()).select(
        "processing_time",
        F.lit(1).alias("record_count"),
        F.col("timestamp").alias("newest_quote"),
    )
    return run.start(loaded_df, process_batch)


class SessionTable(VersionedTable):
    """Continuous polling sessions, partitioned by session end date."""

    def __init__(self, spark: SparkSession, path: str, max_pause: timedelta = MINUTE):
        schema = "symbol STRING, session_start TIMESTAMP, session_end TIMESTAMP, quotes BIGINT"
        merge_sessions = partial(join_spans, max_pause=max_pause)
        super().__init__(
            spark, path, schema, by_day("session_end"), combine=merge_sessions
        )
        self.max_pause = max_pause

    def _reached_by(
        self, new_spans: DataFrame, read_table: Callable[[], DataFrame]
    ) -> list[str]:
        """Return the affected partitions. New spans can merge with sessions from other days."""
        start = F.col("session_start")
        end = F.col("session_end")
        lower = add_duration(start, -self.max_pause)
        upper = add_duration(end, self.max_pause)
        days = F.sequence(period_number(lower, DAY), period_number(upper, DAY))
        days_df = new_spans.select(F.explode(days).alias("day"))
        periods, width = find_covering_periods(
            days_df, F.timestamp_micros(F.col("day") * to_micros(DAY)), DAY
        )
        candidate_sessions = read_table().filter(
            overlaps_periods(start, end, periods, width)
        )
        return self.partitions_of(candidate_sessions.unionByName(new_spans))


def start_session_tracker(
    messages: DataFrame, table: SessionTable, run: StreamRun
) -> StreamingQuery:
    """Sessionize each symbol's poll times. A late quote can merge two existing sessions."""

    def process_batch(batch_df: DataFrame, token: str) -> None:
        # Quotes in the same max_pause-wide bucket always share a session, so pre-aggregate
        # high-volume symbols to one row per bucket before sorting.
        spans = batch_df.groupBy(
            "symbol", period_number("timestamp", table.max_pause)
        ).agg(
            F.min("timestamp").alias("session_start"),
            F.max("timestamp").alias("session_end"),
            F.count("*").alias("quotes"),
        )
        table.add_part(spans, token)

    polls = parse_messages(messages).select("symbol", "timestamp").dropna()
    return run.start(polls, process_batch)


def join_spans(spans: DataFrame, max_pause: timedelta) -> DataFrame:
    """Merge each symbol's spans that overlap or are separated by at most ``max_pause``."""
    window_spec = Window.partitionBy("symbol").orderBy("session_start", "session_end")
    gap = micros_between(
        F.max("session_end").over(preceding_frame(window_spec)), "session_start"
    )
    return (
        spans.withColumn("opens", gap > to_micros(max_pause))
        .withColumn("session", F.count_if("opens").over(window_spec))
        .groupBy("symbol", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("quotes").alias("quotes"),
        )
        .drop("session")
    )


def _duration(interval: timedelta) -> str:
    return f"{to_micros(interval)} microseconds"
