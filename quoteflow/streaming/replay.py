"""Replay historical data through a streaming job to backfill its tables or test a change."""

from collections.abc import Callable
from contextlib import ExitStack
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from quoteflow.operators.ordered import with_quantile_slices
from quoteflow.sources.files import Location
from quoteflow.sources.folders import timestamp_statistics
from quoteflow.streaming.runner import StreamRun

NUM_REPLAY_BATCHES = 3

# Each replay batch has only a few files, so use small row groups that can be split across tasks.
_ROW_GROUP_BYTES = 4 << 20


class Replay:
    """Historical rows staged in batches that are released to a file stream one at a time."""

    def __init__(
        self,
        df: DataFrame,
        position: Column,
        folder: str,
        num_batches: int = NUM_REPLAY_BATCHES,
    ):
        spark = df.sparkSession
        self._home = Location(spark, folder).new_folder()
        self.deliveries = num_batches
        self.checkpoint = (self._home / "checkpoint").uri
        self._schema = df.schema
        self._inbox, self._waiting = self._home / "inbox", self._home / "waiting"
        self._inbox.make_folder()
        batched_df = with_quantile_slices(df, "delivery", position, num_batches)
        with timestamp_statistics(spark):
            writer = batched_df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
            writer.partitionBy("delivery").parquet(self._waiting.uri)

    def stream(self) -> DataFrame:
        """Read the released batches as a streaming DataFrame."""
        reader = self._inbox.spark.readStream.schema(self._schema)
        return reader.option("recursiveFileLookup", "true").parquet(self._inbox.uri)

    def release(self, batch_index: int) -> None:
        """Atomically move a staged batch into the stream's input directory."""
        batch_dir = self._waiting / f"delivery={batch_index}"
        if batch_dir.exists():
            batch_dir.rename(self._inbox / str(batch_index))

    def discard(self) -> None:
        """Delete this replay's working directory, including its copy of the data."""
        self._home.remove()


def run_replay(
    start_query: Callable[[StreamRun], StreamingQuery], *replays: Replay
) -> None:
    """Replay all but the last batch, then restart the query from its checkpoint to catch up."""
    *initial_batches, last_batch = range(max(replay.deliveries for replay in replays))
    checkpoint = replays[0].checkpoint
    with ExitStack() as stack:
        for replay in replays:
            stack.callback(replay.discard)

        def release_batch(batch_index: int) -> None:
            for replay in replays:
                replay.release(batch_index)

        query = start_query(StreamRun(checkpoint, period=timedelta(0)))
        stack.callback(query.stop)
        for batch_index in initial_batches:
            release_batch(batch_index)
            query.processAllAvailable()
        query.stop()

        release_batch(last_batch)
        restarted_query = start_query(StreamRun(checkpoint))
        stack.callback(restarted_query.stop)
        restarted_query.awaitTermination()
