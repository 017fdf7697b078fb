"""Streaming query startup and graceful shutdown."""

import logging
import signal
import threading
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quoteflow.frames import materialize
from quoteflow.session import (
    SHUFFLE_PARTITIONS_SETTING,
    session_setting,
    shuffle_partitions,
)

log = logging.getLogger(__name__)

BatchWriter = Callable[[DataFrame, str], object]

# A query's state partition count is fixed on first start, possibly before executors register.
_MIN_CORES = 8
_SIGNAL_CHECK_SECONDS = 0.2
# Poll often enough to catch the gap between back-to-back micro-batches.
_BATCH_CHECK_SECONDS = 0.005


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval for a streaming query.

    Without a ``period``, the query processes all available data and stops (``availableNow``).
    """

    checkpoint: str
    period: timedelta | None = None

    def start(self, df: DataFrame, write_fn: BatchWriter) -> StreamingQuery:
        """Start a query that calls ``write_fn(batch_df, token)`` for each micro-batch.

        A replayed batch gets the same idempotency token.
        """
        return self._start(df, write_fn, "append")

    def start_aggregate(
        self, df: DataFrame, write_fn: BatchWriter, mode: str
    ) -> StreamingQuery:
        """Like ``start``, but for a stateful aggregation in update or complete output mode."""
        spark = df.sparkSession
        # Each state partition writes files every batch, so more than one per core is pure overhead.
        num_cores = max(spark.sparkContext.defaultParallelism, _MIN_CORES)
        num_partitions = min(shuffle_partitions(spark), num_cores)
        with session_setting(spark, SHUFFLE_PARTITIONS_SETTING, str(num_partitions)):
            # State is committed as the output is computed, so evaluate each batch fully and exactly
            # once. The writer might otherwise evaluate it twice or, on replay, not at all.
            return self._start(
                df, lambda batch, token: write_fn(materialize(batch), token), mode
            )

    def _start(self, df: DataFrame, write_fn: BatchWriter, mode: str) -> StreamingQuery:
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # A new checkpoint resets batch IDs but also gets a new query ID, so tokens stay unique.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            write_fn(batch_df, f"{query_id}-{batch_id}")

        writer = (
            df.writeStream.outputMode(mode)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(write_batch)
        )
        if self.period is None:
            return writer.trigger(availableNow=True).start()
        interval_ms = self.period // timedelta(milliseconds=1)
        return writer.trigger(processingTime=f"{interval_ms} milliseconds").start()


def stop_after_batch(query: StreamingQuery) -> None:
    """Wait for the in-flight micro-batch to finish, then stop the query."""

    def get_last_progress_ts() -> str | None:
        progress = query.lastProgress
        return progress and progress["timestamp"]

    initial_progress_ts = get_last_progress_ts()
    while (
        query.status["isTriggerActive"]
        and get_last_progress_ts() == initial_progress_ts
    ):
        if query.awaitTermination(_BATCH_CHECK_SECONDS):
            break
    query.stop()


def run_until_stopped(query: StreamingQuery) -> None:
    """Block until ``query`` ends, raising if it fails. SIGINT and SIGTERM stop it gracefully."""
    stop_requested = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while not query.awaitTermination(_SIGNAL_CHECK_SECONDS):
            if stop_requested.is_set():
                log.info("Stopping after the current batch")
                stop_after_batch(query)
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
