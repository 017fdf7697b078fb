"""Unsupervised anomaly scoring for stored quotes.

Each feature's distribution is estimated from the whole table, and quotes are scored by their tail
probabilities (empirical-distribution outlier detection; Li et al., 2022).
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.frames import materialize
from quoteflow.functions.prices import is_positive_finite
from quoteflow.functions.times import seconds_between
from quoteflow.operators.ordered import SLICE_COLUMN, time_slice, with_lag_lead

# Maps each score to its feature and the scale below which that feature's values count as similar.
_FEATURES = {
    "move_score": ("price_move", 1e-4),
    "cadence_score": ("poll_gap_seconds", 0.1),
    "delay_score": ("load_delay_seconds", 1.0),
}
# Bins are log-spaced and capped at a fixed count, which bounds the model size.
_BINS_PER_LOG_UNIT = 4
_LAST_BIN = 120
_NUM_BINS = 2 * _LAST_BIN + 1
# Fraction of quotes in each tail that falls outside the inlier range.
_ANOMALY_FRACTION = 0.01
# The rolling median spans this many quotes on each side, so it tolerates that many outliers.
_NEIGHBOUR_ROWS = 4


def score_anomalies(prices: DataFrame) -> DataFrame:
    """Return features and anomaly scores for each distinct symbol, poll time and price.

    Each score is ``-ln`` of the fraction of quotes that are at least as extreme, so 7 means about
    one in a thousand. A value outside the inlier range adds the log of the factor by which it lies
    outside. ``anomaly_score`` is the sum of the scores, and ``main_reason`` names the largest.
    """
    quotes = materialize(build_quote_features(prices))
    bins = {
        score: _bin_index(F.col(feature), scale)
        for score, (feature, scale) in _FEATURES.items()
    }
    histograms = np.zeros((len(bins), _NUM_BINS))
    bin_counts = (
        quotes.select(F.posexplode(F.array(*bins.values())))
        .groupBy("pos", "col")
        .count()
    )
    for feature_index, bin_index, count in bin_counts.dropna().collect():
        histograms[feature_index, bin_index] = count
    scored = quotes.withColumns(
        {
            score: _tail_score(bins[score], histograms[index])
            for index, score in enumerate(bins)
        }
    )
    reasons = [
        F.struct(
            F.col(score).alias("score"),
            F.lit(score.removesuffix("_score")).alias("name"),
        )
        for score in bins
    ]
    return scored.withColumns(
        {
            "anomaly_score": sum(map(F.col, bins)),
            "main_reason": F.greatest(*reasons)["name"],
        }
    )


def build_quote_features(prices: DataFrame) -> DataFrame:
    """Deduplicate quotes and compute their price move, polling gap and delay until first load.

    Move and gap are measured to the nearer of the symbol's previous and next quote. A bad price
    differs from both, unlike the valid quote after it or the first quote of a day. A bad price
    that is polled again matches its neighbour, so the distance from the rolling median serves as a
    lower bound on the move. A price that is not finite and positive counts as an infinite move.
    """
    quotes = prices.groupBy("symbol", "timestamp", "price").agg(
        F.count("*").alias("copies"), F.min("processing_time").alias("loaded")
    )
    order_by = ["timestamp", "price"]
    with_neighbours = with_lag_lead(
        _with_rolling_medians(quotes),
        ["symbol"],
        order_by,
        F.col(SLICE_COLUMN),
        order_by,
    )

    def abs_log_return(reference: str) -> Column:
        return F.when(
            is_positive_finite(F.col(reference)),
            F.abs(F.log("price") - F.log(reference)),
        )

    neighbour_distance = F.least(
        abs_log_return("previous_price"), abs_log_return("next_price")
    )
    median_distance = F.least(
        abs_log_return("lower_median"), abs_log_return("upper_median")
    )
    move = F.when(
        neighbour_distance.isNotNull(), F.greatest(neighbour_distance, median_distance)
    )
    gap = F.least(
        seconds_between("previous_timestamp", "timestamp"),
        seconds_between("timestamp", "next_timestamp"),
    )
    return with_neighbours.select(
        "symbol",
        "timestamp",
        "price",
        "copies",
        F.when(is_positive_finite(F.col("price")), move)
        .otherwise(math.inf)
        .alias("price_move"),
        gap.alias("poll_gap_seconds"),
        seconds_between("timestamp", "loaded").alias("load_delay_seconds"),
    )


def _with_rolling_medians(quotes: DataFrame) -> DataFrame:
    """Add the lower and upper medians of valid prices over a centred window within each time slice."""
    window = Window.partitionBy("symbol", SLICE_COLUMN).orderBy("timestamp", "price")
    valid_price = F.when(is_positive_finite(F.col("price")), F.col("price"))
    window_prices = F.sort_array(
        F.collect_list(valid_price).over(
            window.rowsBetween(-_NEIGHBOUR_ROWS, _NEIGHBOUR_ROWS)
        )
    )
    medians = {
        "lower_median": F.get("nearby", F.shiftright(F.size("nearby") - 1, 1)),
        "upper_median": F.get("nearby", F.shiftright(F.size("nearby"), 1)),
    }
    sliced = quotes.withColumn(SLICE_COLUMN, time_slice("timestamp"))
    return (
        sliced.withColumn("nearby", window_prices).withColumns(medians).drop("nearby")
    )


def _bin_index(value: Column, scale: float) -> Column:
    magnitude = F.least(
        F.log1p(F.abs(value) / scale) * _BINS_PER_LOG_UNIT, F.lit(_LAST_BIN)
    )
    return F.floor(F.signum(value) * magnitude).cast("int") + _LAST_BIN


def _tail_score(bin_index: Column, histogram: np.ndarray) -> Column:
    """Look up each bin's tail score. Nulls are not evidence of an anomaly and score 0."""
    total = max(histogram.sum(), 1)
    tail_probs = (
        np.minimum(np.cumsum(histogram), np.cumsum(histogram[::-1])[::-1]).clip(min=1)
        / total
    )
    inlier_bins = np.flatnonzero(tail_probs >= _ANOMALY_FRACTION)
    all_bins = np.arange(_NUM_BINS)
    bins_outside = np.abs(all_bins - all_bins.clip(inlier_bins[0], inlier_bins[-1]))
    scores = np.log(1 / tail_probs) + bins_outside / _BINS_PER_LOG_UNIT
    return F.coalesce(F.get(F.lit(scores), bin_index), F.lit(0.0))
