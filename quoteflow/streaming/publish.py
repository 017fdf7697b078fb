"""Streaming quote publisher."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteflow.functions.times import as_of_timestamp
from quoteflow.operators.feed import (
    Watchlist,
    build_quotes,
    get_latest_close,
    filter_by_watchlist,
)
from quoteflow.sources.topic import Topic
from quoteflow.streaming.runner import StreamRun


def start_publisher(
    bars: DataFrame,
    watchlist: Watchlist,
    topic: Topic,
    run: StreamRun,
    as_of: datetime | None = None,
    while_idle: bool = False,
) -> StreamingQuery:
    """After each micro-batch, publish the latest quote for every watchlist symbol seen so far.

    The state holds one bar per symbol, including those outside the watchlist, so a newly added
    symbol is published after the next restart. With ``while_idle``, unchanged prices are published
    on every trigger even if no bar arrives. This setting must not change for a given checkpoint.
    """
    bars = bars.select("symbol", "bar_ts", "seq", "close")
    if while_idle:
        # Spark only runs a micro-batch when a source has new offsets. This heartbeat source
        # always advances, and all of its rows are filtered out.
        reader = bars.sparkSession.readStream.format("rate-micro-batch").option(
            "rowsPerBatch", 1
        )
        heartbeat_df = (
            reader.load().select(F.col("value").alias("seq")).filter(F.col("seq") < 0)
        )
        bars = bars.unionByName(heartbeat_df, allowMissingColumns=True)

    def publish_batch(batch_df: DataFrame, token: str) -> None:
        topic.publish(
            build_quotes(
                filter_by_watchlist(batch_df, watchlist), as_of_timestamp(as_of)
            ),
            token,
        )

    return run.start_aggregate(get_latest_close(bars), publish_batch, mode="complete")
