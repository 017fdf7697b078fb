"""Test recurrences and iterative computations against pure Python reference implementations."""

import math
import random
import statistics
import unicodedata
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from quoteflow.analytics import clipping, intraday, thinning
from quoteflow.queries import history, quality, streams
from quoteflow.queries import intraday as intraday_queries
from quoteflow.sources.dataset import Dataset
from tests import plain
from tests.builders import at, bars, make_prices_df
from tests.compare import assert_same_rows, run_duckdb_query, collect_rows


def reference_deadband_thinning(symbol, ticks):
    retained_ticks = []
    for timestamp, price in ticks:
        if (
            retained_ticks
            and abs(price - retained_ticks[-1][2]) <= 0.001 * retained_ticks[-1][2]
        ):
            retained_ticks[-1][3] += 1
        else:
            retained_ticks.append([symbol, timestamp, price, 1])
    return retained_ticks


def reference_sigma_clipping(values):
    remaining, iterations = values, 0
    while len(set(remaining)) > 1:
        mean, stddev = statistics.mean(remaining), statistics.stdev(remaining)
        inliers = [value for value in remaining if abs(value - mean) <= 3 * stddev]
        if inliers == remaining:
            break
        remaining, iterations = inliers, iterations + 1
    summary = statistics.mean(remaining), min(remaining), max(remaining)
    return len(values), len(values) - len(remaining), iterations, *summary


def reference_rsi(symbol, closes):
    changes = [
        (timestamp, close - prev_close)
        for (_, prev_close), (timestamp, close) in pairwise(closes)
    ]
    avg_gain = sum(max(change, 0) for _, change in changes[:14]) / 14
    avg_loss = sum(max(-change, 0) for _, change in changes[:14]) / 14
    for index, (timestamp, change) in enumerate(changes[13:]):
        if index:
            avg_gain = (13 * avg_gain + max(change, 0)) / 14
            avg_loss = (13 * avg_loss + max(-change, 0)) / 14
        yield symbol, timestamp, (
            100 * avg_gain / (avg_gain + avg_loss) if avg_gain + avg_loss else 50.0
        )


def test_deadband_thinning_matches_reference_with_and_without_slicing(spark, snapshot):
    daily_ticks = plain.load_ticks_by_day(snapshot).items()
    expected = [
        row
        for (symbol, _), ticks in daily_ticks
        for row in reference_deadband_thinning(symbol, ticks)
    ]
    assert_same_rows(intraday_queries.deadband_thinning(spark, snapshot), expected)
    prices_df = Dataset(spark, snapshot).stock_prices
    assert_same_rows(thinning.downsample_ticks(prices_df, ticks_per_task=5), expected)


@pytest.mark.parametrize("step", [0.002, 0.03, 0.2])
def test_deadband_thinning_matches_reference_on_dense_random_walk(spark, step):
    rng = random.Random(0)
    random_walk = accumulate((rng.gauss(0, step) for _ in range(4000)), initial=100.0)
    ticks = [
        (at(seconds=second), round(price, 2))
        for second, price in enumerate(random_walk)
    ]
    prices_df = make_prices_df(
        spark, [("A", price, timestamp) for timestamp, price in ticks]
    )
    assert_same_rows(
        thinning.downsample_ticks(prices_df, ticks_per_task=50),
        reference_deadband_thinning("A", ticks),
    )


def test_sigma_clipping_matches_reference_with_fine_and_coarse_bins(spark, snapshot):
    daily_prices = {
        key: [price for _, price in ticks]
        for key, ticks in plain.load_ticks_by_day(snapshot).items()
    }
    expected = [
        (*key, *reference_sigma_clipping(values))
        for key, values in daily_prices.items()
    ]
    assert max(row[4] for row in expected) > 1
    assert_same_rows(intraday_queries.sigma_clipped_prices(spark, snapshot), expected)
    prices_df = Dataset(spark, snapshot).stock_prices
    assert_same_rows(clipping.sigma_clip(prices_df, bins=4), expected)


@pytest.mark.parametrize("bins", [1, 2, clipping.BINS])
def test_sigma_clipping_keeps_ticks_at_threshold_for_any_bin_count(spark, bins):
    rng = random.Random(0)
    cases_in_cents = [
        (44944, 7),
        *((rng.randint(100, 99999), rng.randint(1, 50)) for _ in range(300)),
    ]
    rows = [
        (str(group), price / 100, at(seconds=second))
        for group, (base_price, delta) in enumerate(cases_in_cents)
        for second, price in enumerate(
            [base_price] * 17 + [base_price - delta, base_price + delta]
        )
    ]
    result_df = clipping.sigma_clip(make_prices_df(spark, rows), bins=bins)
    assert_same_rows(
        result_df.select("ticks", "removed"), [(19, 0)] * len(cases_in_cents)
    )


def test_rsi_matches_reference(spark, snapshot):
    expected = [
        row
        for item in plain.load_minute_closes(snapshot).items()
        for row in reference_rsi(*item)
    ]
    assert_same_rows(intraday_queries.relative_strength(spark, snapshot), expected)


def test_rsi_matches_reference_across_days_of_flat_prices(spark):
    rng = random.Random(0)
    values = [rng.uniform(90, 110) for _ in range(4200)] + [100.0] * 4500 + [101.0]
    closes = [(at(minutes=minute), value) for minute, value in enumerate(values)]
    rsi_df = intraday.compute_rsi(bars(spark, [("A", *close) for close in closes]))
    assert_same_rows(rsi_df, reference_rsi("A", closes))


def test_rsi_stays_constant_over_long_runs_of_flat_bars(spark):
    changes_by_symbol = {"UP": [1.0] * 19, "MIXED": [3.0, -1.0] * 7}
    rows = [
        (symbol, at(minutes=minute), close)
        for symbol, changes in changes_by_symbol.items()
        for minute, close in enumerate(
            accumulate(changes + [0.0] * 25_000, initial=100.0)
        )
    ]
    rsi_range_df = (
        intraday.compute_rsi(bars(spark, rows))
        .groupBy("symbol")
        .agg(F.min("rsi"), F.max("rsi"))
    )
    assert_same_rows(rsi_range_df, [("UP", 100.0, 100.0), ("MIXED", 75.0, 75.0)])


def test_jump_alerts_match_reference(spark, snapshot):
    last_valid_bars, expected = {}, []
    ordered_bars = run_duckdb_query(
        snapshot, "SELECT seq, symbol, bar_ts, close FROM price_bars ORDER BY seq"
    )
    for seq, symbol, bar_ts, close in collect_rows(ordered_bars):
        last_ts, last_close = last_valid_bars.get(symbol, (bar_ts, close))
        if close is not None and 0 < close < math.inf and bar_ts >= last_ts:
            last_valid_bars[symbol] = bar_ts, close
            if abs(relative_change := close / last_close - 1) > 0.01:
                expected.append(
                    (seq, symbol, bar_ts, close, last_close, relative_change)
                )
    assert_same_rows(streams.stream_jump_alerts(spark, snapshot), expected)


def test_ema_macd_matches_reference(spark, snapshot):
    def compute_ema(values, span):
        return list(accumulate(values, lambda ema, x: ema + 2 / (span + 1) * (x - ema)))

    expected = []
    for symbol, rows in plain.load_daily_closes(snapshot).items():
        days, closes, _ = zip(*rows, strict=True)
        fast_ema, slow_ema = compute_ema(closes, 12), compute_ema(closes, 26)
        macd = [a - b for a, b in zip(fast_ema, slow_ema, strict=True)]
        columns = days, fast_ema, slow_ema, macd, compute_ema(macd, 9)
        expected += [(symbol, *row) for row in zip(*columns, strict=True)]
    assert_same_rows(history.ema_macd(spark, snapshot), expected, absolute=1e-9)


def test_symbol_spelling_variants_match_reference(spark, snapshot):
    counts = Counter(
        run_duckdb_query(snapshot, "SELECT symbol FROM stock_prices")[0].to_pylist()
    )
    watchlist = collect_rows(run_duckdb_query(snapshot, "SELECT symbol FROM watchlist"))
    normalized_symbols = {
        symbol: unicodedata.normalize("NFKC", symbol).strip(" ").upper()
        for symbol in counts
    }
    expected = [
        (
            symbol,
            normalized,
            counts[symbol],
            counts[normalized],
            (normalized,) in watchlist,
        )
        for symbol, normalized in normalized_symbols.items()
        if symbol != normalized or not symbol
    ]
    assert_same_rows(quality.symbol_spelling_variants(spark, snapshot), expected)
