"""Upsert sink for stateful streaming aggregations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quoteflow.sources.versioned import VersionedTable
from quoteflow.streaming.runner import StreamRun


def upsert_into(
    table: VersionedTable, agg_df: DataFrame, key_columns: Sequence[str], run: StreamRun
) -> StreamingQuery:
    """Start a query that upserts each micro-batch's updated aggregate rows into ``table``."""
    return run.start_aggregate(
        agg_df.select(*table.schema.names),
        lambda updates_df, token: table.upsert(updates_df, key_columns, token),
        mode="update",
    )
