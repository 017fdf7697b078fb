"""Outlier-resistant daily mean prices, computed by iterative sigma clipping.

A group's retained ticks always form a contiguous price range. The range is split into a bounded
number of bins, Spark aggregates the ticks in each bin, and a single task clips the bins. If a
clipping bound falls inside a bin, the narrowed range is rebinned. Groups of any size therefore
share the same code path.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.frames import materialize
from quoteflow.functions.times import utc_date
from quoteflow.operators.grouped import group_indices, map_groups, with_arrays
from quoteflow.operators.joins import Lookup
from quoteflow.operators.series import deduplicate_ticks

BINS = 65_536

# Prices within this many ULPs of a clipping bound are treated as on the bound and retained.
_ROUNDING_STEPS = 4

_GROUP_KEYS = ["symbol", "quote_date"]
_CLIPPED_SCHEMA = (
    "symbol STRING, quote_date DATE, ticks BIGINT, removed BIGINT, rounds INT, "
    "mean_price DOUBLE, low_price DOUBLE, high_price DOUBLE, settled BOOLEAN"
)


def sigma_clip(prices: DataFrame, sigmas: float = 3.0, bins: int = BINS) -> DataFrame:
    """Compute sigma-clipped price statistics per symbol and UTC day.

    Iteratively drops ticks more than ``sigmas`` standard deviations from the mean. ``bins`` bounds
    the rows a task holds per group. Fewer bins give the same result but need more passes.
    """
    if sigmas < 1:
        raise ValueError("A limit below one deviation could remove every tick")
    price_counts = materialize(
        deduplicate_ticks(prices)
        .groupBy("symbol", utc_date("timestamp").alias("quote_date"), "price")
        .count()
    )
    ranges = Lookup(
        price_counts.groupBy(*_GROUP_KEYS).agg(
            F.sum("count").alias("ticks"),
            F.lit(0).alias("rounds"),
            F.min("price").alias("low_price"),
            F.max("price").alias("high_price"),
        )
    )
    converged_dfs = []
    kernel = partial(_clip_bins, sigmas)
    while ranges.size or not converged_dfs:
        binned = _compute_bin_stats(price_counts, ranges, bins)
        clipped = materialize(
            map_groups(binned, _GROUP_KEYS, ["low"], kernel, _CLIPPED_SCHEMA)
        )
        converged_dfs.append(clipped.filter("settled").drop("settled"))
        ranges = Lookup(clipped.filter("NOT settled"))
    return reduce(DataFrame.unionByName, converged_dfs)


def _compute_bin_stats(price_counts: DataFrame, ranges: Lookup, bins: int) -> DataFrame:
    """Compute per-bin count, range, mean (``centre``) and centred sum of squares (``squares``)."""
    price = F.col("price")
    weight = F.col("count")
    low_price = F.col("low_price")
    span = F.col("high_price") - low_price
    bin_index = F.coalesce(
        F.floor(F.try_divide(price - low_price, span) * bins), F.lit(0)
    )
    bin_edge = low_price + bin_index / bins * span
    offset = price - F.col("edge")
    mean_offset = F.sum(weight * offset) / F.sum(weight)
    sum_squares = (
        F.sum(weight * offset * offset) - F.sum(weight) * mean_offset * mean_offset
    )
    has_variance = F.min(price) < F.max(price)
    return (
        ranges.join_to(
            price_counts,
            _GROUP_KEYS,
            "price",
            where=price.between(low_price, F.col("high_price")),
        )
        .withColumn("edge", bin_edge)
        .groupBy(*_GROUP_KEYS, "ticks", "rounds", "edge")
        .agg(
            F.sum(weight).alias("weight"),
            F.min(price).alias("low"),
            F.max(price).alias("high"),
            F.when(has_variance, F.col("edge") + mean_offset)
            .otherwise(F.min(price))
            .alias("centre"),
            F.when(has_variance & (sum_squares > 0), sum_squares)
            .otherwise(0.0)
            .alias("squares"),
        )
    )


def _clip_bins(sigmas: float, bins: pa.Table, bounds: np.ndarray) -> pa.Table:
    """Drop outlier bins until each group converges (``settled``) or a bound falls inside a bin."""
    starts = bounds[:-1]
    group_ids = group_indices(bounds)
    bin_lows, bin_highs, bin_means, sum_squares, weight, iterations = (
        bins[name].to_numpy().copy()
        for name in ("low", "high", "centre", "squares", "weight", "rounds")
    )
    iterations = iterations[starts]
    converged = np.ones(len(starts), dtype=bool)
    while True:
        is_active = weight > 0
        count = np.add.reduceat(weight, starts)
        low = np.minimum.reduceat(np.where(is_active, bin_lows, np.inf), starts)
        high = np.maximum.reduceat(np.where(is_active, bin_highs, -np.inf), starts)
        # Subtract the minimum price so identical prices have a standard deviation of exactly 0.
        offsets = np.where(is_active, bin_means - low[group_ids], 0.0)
        mean_offset = np.add.reduceat(weight * offsets, starts) / count
        squared_deviations = (
            weight * (offsets - mean_offset[group_ids]) ** 2 + is_active * sum_squares
        )
        stddev = np.sqrt(
            np.add.reduceat(squared_deviations, starts) / np.maximum(count - 1, 1)
        )
        mean = low + mean_offset
        max_deviation = sigmas * stddev + _ROUNDING_STEPS * np.spacing(high)
        low = np.maximum(low, mean - max_deviation)
        high = np.minimum(high, mean + max_deviation)
        is_outlier = is_active & (
            (bin_highs < low[group_ids]) | (bin_lows > high[group_ids])
        )
        spans_bound = (
            is_active
            & ~is_outlier
            & ((bin_lows < low[group_ids]) | (bin_highs > high[group_ids]))
        )
        iterations += converged & np.logical_or.reduceat(
            is_outlier | spans_bound, starts
        )
        converged &= ~np.logical_or.reduceat(spans_bound, starts)
        if not (drop_mask := is_outlier & converged[group_ids]).any():
            break
        weight[drop_mask] = 0
    groups = bins.select([*_GROUP_KEYS, "ticks"]).take(starts)
    return with_arrays(
        groups,
        removed=groups["ticks"].to_numpy() - count,
        rounds=iterations,
        mean_price=mean,
        low_price=low,
        high_price=high,
        settled=converged,
    )
