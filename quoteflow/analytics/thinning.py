"""Downsample a quote history to the ticks with a significant price change (a deadband filter).

Whether a tick is retained depends on the last retained tick, its anchor, so each day forms a chain
in which every retained tick points to the next. Successors are computed in vectorized form, and
chains are traversed by pointer doubling. A day too large for one task is still downsampled exactly,
in three passes:

1. For each time slice, compute the final anchor for every candidate start (first retained) tick.
2. Scan those small summaries in order to resolve each slice's actual start tick.
3. Downsample each slice independently from its start tick.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.frames import materialize
from quoteflow.functions.times import DAY, SECOND, period_number
from quoteflow.operators.grouped import group_indices, map_groups, with_arrays
from quoteflow.operators.joins import Lookup
from quoteflow.operators.ordered import cumulative_frame
from quoteflow.operators.series import deduplicate_ticks

TICKS_PER_TASK = 250_000

_DAY_KEYS = ["symbol", "day"]
_SLICE_KEYS = [*_DAY_KEYS, "slice"]
_SLICE_ID_SCHEMA = "symbol STRING, day BIGINT, slice BIGINT, timestamp TIMESTAMP"
_START_CANDIDATES_SCHEMA = f"{_SLICE_ID_SCHEMA}, price DOUBLE, skipped BIGINT, slice_ticks BIGINT, last_anchor DOUBLE"
_SLICE_STARTS_SCHEMA = f"{_SLICE_ID_SCHEMA}, dropped_later BIGINT"
_DOWNSAMPLED_SCHEMA = (
    "symbol STRING, timestamp TIMESTAMP, price DOUBLE, stands_for BIGINT"
)


def downsample_ticks(
    prices: DataFrame, band: float = 0.001, ticks_per_task: int = TICKS_PER_TASK
) -> DataFrame:
    """Keep each symbol's first tick per UTC day and every tick outside the last kept price's band.

    ``stands_for`` counts the retained tick plus the ticks dropped before the next retained one.
    """
    day = period_number("timestamp", DAY).alias("day")
    oversized_days = Lookup(
        prices.groupBy("symbol", day).count().filter(F.col("count") > ticks_per_task)
    )
    ticks = deduplicate_ticks(prices).select("symbol", day, "timestamp", "price")
    segments = ticks.withColumns({"slice": F.lit(0), "dropped_later": F.lit(0)})
    if oversized_days.size:
        oversized_day_ticks = materialize(
            oversized_days.join_to(ticks, _DAY_KEYS, "timestamp", "left_semi")
        )
        segments = oversized_days.join_to(
            segments, _DAY_KEYS, "timestamp", "left_anti"
        ).unionByName(
            _trim_leading_ticks(
                _split_into_slices(oversized_day_ticks, ticks_per_task), band
            )
        )
    return map_groups(
        segments,
        _SLICE_KEYS,
        ["timestamp"],
        partial(_downsample_segments, band),
        _DOWNSAMPLED_SCHEMA,
    )


def _split_into_slices(ticks: DataFrame, slice_size: int) -> DataFrame:
    """Split days on second boundaries into slices of about ``slice_size`` ticks, even if bursty."""
    with_second = ticks.withColumn("second", period_number("timestamp", SECOND))
    cumulative_count = F.sum("count").over(
        cumulative_frame(Window.partitionBy(*_DAY_KEYS).orderBy("second"))
    )
    counts_per_second = with_second.groupBy(*_DAY_KEYS, "second").count()
    slice_ids = counts_per_second.withColumn(
        "slice", F.floor(cumulative_count / slice_size)
    )
    return with_second.join(slice_ids, [*_DAY_KEYS, "second"]).select(
        *_SLICE_KEYS, "timestamp", "price"
    )


def _trim_leading_ticks(slices: DataFrame, band: float) -> DataFrame:
    """Drop the ticks before each slice's start tick and add their count to an earlier slice."""
    candidates = map_groups(
        slices,
        _SLICE_KEYS,
        ["timestamp"],
        partial(_find_start_candidates, band),
        _START_CANDIDATES_SCHEMA,
    )
    slice_starts = map_groups(
        candidates,
        _DAY_KEYS,
        ["timestamp"],
        partial(_resolve_slice_starts, band),
        _SLICE_STARTS_SCHEMA,
    )
    trimmed = Lookup(slice_starts.withColumnRenamed("timestamp", "entry")).join_to(
        slices, _SLICE_KEYS, "timestamp", where=F.col("timestamp") >= F.col("entry")
    )
    return trimmed.drop("entry")


def _is_outside_band(
    prices: np.ndarray, anchors: np.ndarray, band: float
) -> np.ndarray:
    return np.abs(prices - anchors) > band * anchors


def _successors(prices: np.ndarray, bounds: np.ndarray, band: float) -> np.ndarray:
    """Return the index of each tick's next out-of-band tick in its segment, or its own if none.

    Uses binary lifting over min/max sparse tables, skipping ranges that stay within the band.
    """
    range_mins, range_maxes = [prices], [prices]
    while (length := 1 << len(range_mins) - 1) * 2 < np.diff(bounds).max():
        range_mins.append(np.minimum(range_mins[-1][:-length], range_mins[-1][length:]))
        range_maxes.append(
            np.maximum(range_maxes[-1][:-length], range_maxes[-1][length:])
        )
    indices = np.arange(len(prices))
    segment_ends = bounds[1:][group_indices(bounds)]
    next_indices = indices + 1
    for level in reversed(range(len(range_mins))):
        extremes = [
            table[level].take(next_indices, mode="clip")
            for table in (range_mins, range_maxes)
        ]
        within_band = ~_is_outside_band(np.array(extremes), prices, band).any(axis=0)
        next_indices += (
            within_band & (next_indices + (1 << level) <= segment_ends)
        ) << level
    return np.where(next_indices < segment_ends, next_indices, indices)


def _traverse_chains(
    successors: np.ndarray, start_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices reachable from ``start_indices`` and the end of every tick's chain."""
    reachable = np.zeros(len(successors), dtype=bool)
    reachable[start_indices] = True
    while True:
        reachable[successors[reachable]] = True
        if np.array_equal(next_successors := successors[successors], successors):
            return np.flatnonzero(reachable), successors
        successors = next_successors


def _downsample_segments(
    band: float, stretches: pa.Table, bounds: np.ndarray
) -> pa.Table:
    """Downsample segments that each begin with a retained tick."""
    retained_indices, _ = _traverse_chains(
        _successors(stretches["price"].to_numpy(), bounds, band), bounds[:-1]
    )
    tick_counts = np.diff(retained_indices, append=len(stretches))
    last_in_segment = np.searchsorted(retained_indices, bounds[1:]) - 1
    tick_counts[last_in_segment] += stretches["dropped_later"].to_numpy()[bounds[:-1]]
    retained_ticks = stretches.select(["symbol", "timestamp", "price"]).take(
        retained_indices
    )
    return with_arrays(retained_ticks, stands_for=tick_counts)


def _find_start_candidates(
    band: float, slices: pa.Table, bounds: np.ndarray
) -> pa.Table:
    """Return each slice's candidate start ticks, with the final anchor each would produce.

    The first tick outside a band must set a new running minimum or maximum, so only those qualify.
    """
    prices = slices["price"].to_numpy()
    group_ids = group_indices(bounds)
    _, chain_ends = _traverse_chains(_successors(prices, bounds, band), bounds[:-1])
    ranks = np.unique(prices, return_inverse=True)[1]
    # Offset each slice's ranks above all earlier ones so one running maximum covers every slice.
    offset_ranks = 2 * len(prices) * group_ids + np.array([ranks, -ranks])
    running_max_deltas = np.diff(
        np.maximum.accumulate(offset_ranks, axis=1), prepend=-len(prices)
    )
    candidate_indices = np.flatnonzero(running_max_deltas.any(axis=0))
    return with_arrays(
        slices.take(candidate_indices),
        skipped=candidate_indices - bounds[group_ids[candidate_indices]],
        slice_ticks=np.diff(bounds)[group_ids[candidate_indices]],
        last_anchor=prices[chain_ends[candidate_indices]],
    )


def _resolve_slice_starts(
    band: float, openings: pa.Table, bounds: np.ndarray
) -> pa.Table:
    """Propagate each day's anchor through its slices to select their actual start ticks."""
    prices, skipped, slice_sizes, last_anchors = (
        openings[name].to_numpy()
        for name in ("price", "skipped", "slice_ticks", "last_anchor")
    )
    day_starts = set(bounds.tolist())
    start_indices = []
    dropped_later = []
    for first, end in pairwise([*np.flatnonzero(skipped == 0), len(prices)]):
        start_index = first
        if first not in day_starts:
            outside_band = _is_outside_band(
                prices[first:end], last_anchors[start_indices[-1]], band
            )
            if not outside_band.any():
                dropped_later[-1] += slice_sizes[first]
                continue
            start_index += outside_band.argmax()
            dropped_later[-1] += skipped[start_index]
        start_indices.append(start_index)
        dropped_later.append(0)
    slice_starts = openings.select([*_SLICE_KEYS, "timestamp"]).take(start_indices)
    return with_arrays(slice_starts, dropped_later=np.array(dropped_later))
