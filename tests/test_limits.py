"""Test boundary conditions and tie-breaking against hand-computed results."""

import numpy as np
import pytest

from quoteflow.analytics import correlation, daily, intraday, market
from quoteflow.audits import quotes, topic
from quoteflow.models import forecasts, garch, structure
from quoteflow.operators.vectors import return_vectors
from tests.builders import NOW, at, bars, daily_bars, make_messages_df, make_prices_df
from tests.compare import assert_same_rows, collect_rows


def random_returns(**lengths):
    rng = np.random.default_rng(0)
    return {symbol: rng.normal(0, 0.01, length) for symbol, length in lengths.items()}


@pytest.mark.parametrize(
    ("measure", "returns_needed"),
    [
        (daily.tail_risk, 20),
        (market.betas, 20),
        (structure.risk_clusters, 20),
        (forecasts.autoregression, 32),
        (garch.fit_garch, 60),
        (return_vectors, 60),
    ],
)
def test_excludes_symbols_with_insufficient_history(spark, measure, returns_needed):
    bars_df = daily_bars(
        spark, random_returns(ENOUGH=returns_needed, SHORT=returns_needed - 1)
    )
    assert collect_rows(measure(bars_df).select("symbol")) == [("ENOUGH",)]


def test_tail_size_grows_by_one_every_twenty_returns(spark):
    returns = [-0.5, -0.25] + [0.0] * 18
    risk_df = daily.tail_risk(
        daily_bars(spark, {"TWENTY": returns, "MORE": [*returns, 0.0]})
    )
    expected = [("TWENTY", 20, 0.5, 0.5), ("MORE", 21, 0.25, 0.375)]
    assert_same_rows(risk_df.drop("annual_vol"), expected)


def test_top_movers_break_ties_by_code_point(spark):
    symbols = ["B", "a", "Ａ", "😀"]
    movers_df = market.find_top_movers(
        daily_bars(spark, dict.fromkeys(symbols, [0.5])), symbols, 3
    )
    assert_same_rows(
        movers_df.select("place", "symbol"), enumerate(symbols[:3], start=1)
    )


def test_beta_is_null_when_market_variance_is_zero(spark):
    offsetting_returns = {"A": [0.5, -0.25] * 10, "B": [-0.25, 0.5] * 10}
    assert_same_rows(
        market.betas(daily_bars(spark, offsetting_returns)),
        [(s, 20, None, None, None) for s in offsetting_returns],
    )


def test_most_traded_symbols_are_ranked_by_volume_then_name(spark):
    # Every bar has the same volume, so longer histories have a higher total volume.
    bars_df = daily_bars(spark, random_returns(A=19, B=20, C=20, D=30, E=40))

    def get_pairs(top_n):
        return correlation.correlate_most_traded(bars_df, top_n).drop("correlation")

    assert_same_rows(get_pairs(3), [("B", "D", 20), ("B", "E", 20), ("D", "E", 30)])
    assert_same_rows(get_pairs(5), get_pairs(4))


def test_lookback_excludes_bar_exactly_one_day_old(spark):
    prices_df = make_prices_df(
        spark, [("A", 2.0, at(microseconds=-1)), ("A", 2.0, NOW)]
    )
    comparison_df = quotes.compare_with_bars(
        prices_df, bars(spark, [("A", at(days=-1), 2.0)])
    )
    assert collect_rows(
        comparison_df.orderBy("timestamp").select("close", "status")
    ) == [
        (2.0, "ok"),
        (None, "no_bar"),
    ]


def test_rsi_starts_at_fifteenth_bar(spark):
    closes = [10.0] * 13 + [13.0, 12.0]
    bars_df = bars(
        spark, [("A", at(minutes=n), close) for n, close in enumerate(closes)]
    )
    assert_same_rows(intraday.compute_rsi(bars_df), [("A", at(minutes=14), 75.0)])


def test_duplicate_json_key_is_profiled_by_last_value(spark):
    profile_df = topic.profile_payload_keys(
        make_messages_df(spark, [b'{"price": 1, "note": 2, "price": "1"}'])
    )
    assert_same_rows(
        profile_df.select("json_key", "json_type", "messages", "declared"),
        [("price", "string", 1, True), ("note", "number", 1, False)],
    )
