"""Previews, freshness checks and column profiling for incoming quotes and the price table."""

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.times import HOUR, as_of_timestamp, add_duration
from quoteflow.schemas import REQUIRED_COLUMNS

log = logging.getLogger(__name__)

FRESHNESS_WINDOW = HOUR


def filter_recent_rows(
    prices: DataFrame,
    as_of: datetime | None = None,
    window: timedelta = FRESHNESS_WINDOW,
) -> DataFrame:
    """Return the rows loaded at or after ``as_of - window``, with no upper bound.

    ``old_quote`` flags late-arriving rows, which were loaded recently but polled before the cutoff.
    """
    cutoff = add_duration(as_of_timestamp(as_of), -window)
    recent_df = prices.filter(F.col("processing_time") >= cutoff)
    return recent_df.withColumn("old_quote", F.col("timestamp") < cutoff)


def freshness_count(
    prices: DataFrame,
    as_of: datetime | None = None,
    window: timedelta = FRESHNESS_WINDOW,
) -> DataFrame:
    """Count recent rows into a single ``record_count`` row. The caller decides how to handle 0."""
    return filter_recent_rows(prices, as_of, window).agg(
        F.count("*").alias("record_count")
    )


def preview(df: DataFrame, size: int = 10, order: Sequence[str] = ()) -> DataFrame:
    """Log the schema and return the first ``size`` rows, sorted by ``order`` if given."""
    log.info("Schema:\n%s", df.schema.treeString())
    return (df.orderBy(*order) if order else df).limit(size)


def describe_columns(prices: DataFrame) -> DataFrame:
    """Return each column's name, ordinal position, data type, required flag and non-null count."""
    column_stats = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.lit(field.name in REQUIRED_COLUMNS).alias("required"),
            F.count(field.name).alias("filled_rows"),
        )
        for ordinal, field in enumerate(prices.schema, start=1)
    ]
    return prices.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )
