"""Skew-resistant window operations over ordered rows.

A window partitioned by symbol sends all of a symbol's rows to one task. These operators split each
key's rows into slices, run the window within each slice, and pass only one or two rows per slice
through a second window that propagates values across boundaries. Results match a plain window.

``slice_of`` must be non-decreasing in ``order``, and ``order`` must be unique within a key.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quoteflow.frames import materialize
from quoteflow.functions.times import floor_div, period_number
from quoteflow.session import shuffle_partitions

SLICE_COLUMN = "_slice"
TIME_SLICE = timedelta(minutes=5)

_MAX_QUANTILE_SLICES = 8192
# Maximum natural-log decay within one chunk of a decayed sum, well within the range of a double.
_MAX_CHUNK_LOG_DECAY = 300.0


def time_slice(timestamp: Column | str, width: timedelta = TIME_SLICE) -> Column:
    """Return the time bucket index, the usual ``slice_of`` for time-ordered rows."""
    return period_number(timestamp, width)


def with_quantile_slices(
    df: DataFrame, name: str, position: Column, slices: int | None = None
) -> DataFrame:
    """Add the column ``name``, which buckets ``df`` by the quantiles of a numeric ``position``.

    Slices are roughly equal in size even if positions are unevenly distributed. The default is two
    per shuffle partition, so that a hot key can be spread across the whole cluster.
    """
    slices = slices or min(
        2 * shuffle_partitions(df.sparkSession), _MAX_QUANTILE_SLICES
    )
    position_df = df.withColumn("_position", position.cast("double"))
    probabilities = [i / slices for i in range(1, slices)]
    splits = sorted(
        set(position_df.approxQuantile("_position", probabilities, 0.1 / slices))
    )
    if not splits:
        return df.withColumn(name, F.lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *splits, math.inf], inputCol="_position", outputCol=name
    )
    return bucketizer.transform(position_df).select(
        *df.columns, F.col(name).cast("int").alias(name)
    )


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return a whole-partition frame that shares its sort with other frames of ``window``."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_of: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous_X`` (lag) and ``next_X`` (lead) for each ``X`` in ``columns``."""
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order)
    key_window = Window.partitionBy(*keys).orderBy(*order)
    slice_exprs, boundary_exprs = {}, {}
    for direction, offset_fn in (("previous", F.lag), ("next", F.lead)):
        slice_exprs[f"_lacks_{direction}"] = (
            offset_fn(SLICE_COLUMN).over(slice_window).isNull()
        )
        for column in columns:
            name = f"{direction}_{column}"
            slice_exprs[name] = offset_fn(column).over(slice_window)
            boundary_exprs[name] = F.when(
                F.col(f"_lacks_{direction}"), offset_fn(column).over(key_window)
            ).otherwise(F.col(name))
    sliced_df = df.withColumn(SLICE_COLUMN, slice_of).withColumns(slice_exprs)
    is_boundary = F.col("_lacks_previous") | F.col("_lacks_next")
    return (
        sliced_df.filter(~is_boundary)
        .unionByName(sliced_df.filter(is_boundary).withColumns(boundary_exprs))
        .drop(SLICE_COLUMN, "_lacks_previous", "_lacks_next")
    )


@dataclass(frozen=True)
class Running:
    """A running aggregate: its input value, window function and order-aware per-slice aggregate."""

    value: Column
    accumulate: Callable[[Column], Column]
    summarise: Callable[[Column, Column], Column]


def running_sum(value: Column) -> Running:
    return Running(value, F.sum, lambda column, _: F.sum(column))


def running_max(value: Column) -> Running:
    return Running(value, F.max, lambda column, _: F.max(column))


def running_last(value: Column) -> Running:
    """Return a running aggregate that tracks the last non-null value."""
    return Running(
        value,
        lambda column: F.last(column, ignorenulls=True),
        lambda column, sort_key: F.max_by(column, F.when(column.isNotNull(), sort_key)),
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_of: Column,
    **aggregates: Running,
) -> DataFrame:
    """Add each aggregate over the key's strictly preceding rows, or null if there are none."""
    sliced_df = df.withColumns(
        {SLICE_COLUMN: slice_of} | {name: agg.value for name, agg in aggregates.items()}
    )

    def build_running_exprs(window: WindowSpec) -> dict[str, Column]:
        frame = preceding_frame(window)
        return {
            name: agg.accumulate(F.col(name)).over(frame)
            for name, agg in aggregates.items()
        }

    sort_key = F.struct(*order) if len(order) > 1 else F.col(order[0])
    # Prepend a seed row to each slice with the aggregate of all preceding slices.
    seed_rows = (
        sliced_df.groupBy(*keys, SLICE_COLUMN)
        .agg(
            *(
                agg.summarise(F.col(name), sort_key).alias(name)
                for name, agg in aggregates.items()
            )
        )
        .withColumns(
            build_running_exprs(Window.partitionBy(*keys).orderBy(SLICE_COLUMN))
        )
    )
    return (
        sliced_df.withColumn("_is_row", F.lit(True))
        .unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            build_running_exprs(
                Window.partitionBy(SLICE_COLUMN, *keys).orderBy("_is_row", *order)
            )
        )
        .filter(F.col("_is_row"))
        .drop(SLICE_COLUMN, "_is_row")
    )


def with_position(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based ``position`` within its key and the key's row count, ``key_rows``.

    Use this when ``order`` has no natural slices; range partitions are used instead. Their bounds
    are sampled, so they are materialized before anything depends on them.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    key_counts = partitioned_df.groupBy(*keys).agg(F.count("*").alias("key_rows"))
    indexed_df = with_running_aggregates(
        partitioned_df, keys, order, F.col("_range"), position=running_sum(F.lit(1))
    )
    return (
        indexed_df.fillna({"position": 0}).drop("_range").join(key_counts, list(keys))
    )


def with_decayed_sums(
    df: DataFrame,
    keys: Sequence[str],
    step: Column,
    decay: float,
    faintest: float = 0.0,
    **values: Column,
) -> DataFrame:
    """Add, for each non-negative value, the sum of ``value * decay ** age`` up to the row's step.

    This computes the recurrence ``s = decay * s + value`` without a sequential pass. ``step`` must
    be contiguous within a key, though rows may share a step. Within a chunk of steps, values are
    scaled up so that an ordinary running sum applies, and the sum is scaled back down.

    ``faintest`` is a floor on the decay of the largest sum carried into later chunks. This prevents
    underflow and preserves the ratios between sums over arbitrarily long runs of zeros.
    """
    chunk_steps = max(1, int(_MAX_CHUNK_LOG_DECAY / -math.log(decay)))
    decay_factor = F.pow(
        F.lit(decay), F.col("_step") - F.col(SLICE_COLUMN) * chunk_steps
    )
    scaled_df = df.withColumns(
        {"_step": step, SLICE_COLUMN: floor_div(step, chunk_steps)}
    ).withColumns({name: value / decay_factor for name, value in values.items()})

    def merge_chunk(acc: Column, chunk_sums: Column) -> Column:
        sums = F.zip_with(acc, chunk_sums, lambda x, y: x + y)
        min_scale = F.least(
            F.try_divide(F.lit(faintest), F.array_max(sums)), F.lit(1.0)
        )
        return F.transform(
            sums, lambda total: total * F.greatest(min_scale, F.lit(decay**chunk_steps))
        )

    # A chunk spans thousands of steps, so the list collected per key stays small.
    preceding_sums = F.collect_list("_sums").over(
        preceding_frame(Window.partitionBy(*keys).orderBy(SLICE_COLUMN))
    )
    seed_rows = (
        scaled_df.groupBy(*keys, SLICE_COLUMN)
        .agg(F.array(*map(F.sum, values)).alias("_sums"))
        .withColumn(
            "_sums",
            F.aggregate(preceding_sums, F.lit([0.0] * len(values)), merge_chunk),
        )
        .select(
            *keys,
            SLICE_COLUMN,
            *(F.col("_sums")[i].alias(name) for i, name in enumerate(values)),
        )
    )
    chunk_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy("_step")
    return (
        scaled_df.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {name: F.sum(name).over(chunk_window) * decay_factor for name in values}
        )
        .filter(F.col("_step").isNotNull())
        .drop(SLICE_COLUMN, "_step")
    )
