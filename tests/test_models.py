"""Test fitted models using NumPy reference solutions, holdout accuracy and injected signals."""

import math
import random
from datetime import date

import numpy as np
import pytest

from quoteflow.models import anomalies, forecasts, regimes, structure
from quoteflow.queries import estimates
from quoteflow.queries.estimates import TRAIN_BEFORE
from tests import plain
from tests.builders import at, daily_bars, make_prices_df
from tests.compare import assert_same_rows, run_duckdb_query, collect_rows


def area_under_curve(scores, labels):
    negatives = np.sort(scores[~labels])
    ranks = [
        np.searchsorted(negatives, scores[labels], side) for side in ("left", "right")
    ]
    return np.mean(ranks) / len(negatives)


def garch(returns, alpha, beta):
    long_run_variance = variance = np.mean(returns**2)
    log_likelihood = 0.0
    for daily_return in returns.tolist():
        log_likelihood -= 0.5 * (math.log(variance) + daily_return**2 / variance)
        variance = (
            (1 - alpha - beta) * long_run_variance
            + alpha * daily_return**2
            + beta * variance
        )
    return log_likelihood, math.sqrt(variance)


def test_volatility_forecast_matches_least_squares_fit(spark, snapshot):
    examples = [
        (
            symbol,
            days[i],
            abs(r[i]),
            [1, *(np.abs(r[i - n : i]).mean() for n in (1, 5, 22))],
        )
        for symbol, (days, r) in plain.compute_daily_returns(snapshot).items()
        for i in range(22, len(r))
    ]
    training = [example for example in examples if example[1] < TRAIN_BEFORE]
    weights = np.linalg.lstsq([e[3] for e in training], [e[2] for e in training])[0]
    expected = [(*e[:3], weights @ e[3]) for e in examples if e[1] >= TRAIN_BEFORE]
    assert_same_rows(estimates.volatility_forecast(spark, snapshot), expected)


def test_models_handle_constant_prices(spark):
    constant_df = daily_bars(spark, {"A": [0.0] * 70, "B": [0.0] * 70})
    split_date = date(2024, 10, 20)
    forecast_df = (
        forecasts.forecast_abs_returns(constant_df, split_date)
        .select("forecast")
        .distinct()
    )
    assert collect_rows(forecast_df) == [(None,)]
    assert (
        0
        < forecasts.predict_large_move_probability(constant_df, split_date)
        .first()
        .probability
        < 0.05
    )
    assert_same_rows(
        structure.risk_clusters(constant_df), [("A", 0.0, 0.0, 0), ("B", 0.0, 0.0, 0)]
    )
    assert structure.compute_pca_loadings(constant_df).isEmpty()
    assert collect_rows(
        regimes.label_regimes(constant_df).select("regime").distinct()
    ) == [("calm",)]


def test_large_move_classifier_meets_baselines_on_holdout_set(spark, snapshot):
    examples = {
        (symbol, days[i]): (abs(r[i]) > 0.02, np.abs(r[i - 20 : i]).mean())
        for symbol, (days, r) in plain.compute_daily_returns(snapshot).items()
        for i in range(20, len(r))
    }
    rows = sorted(collect_rows(estimates.large_move_classifier(spark, snapshot)))
    holdout_keys = sorted(key for key in examples if key[1] >= TRAIN_BEFORE)
    assert [row[:3] for row in rows] == [
        (*key, examples[key][0]) for key in holdout_keys
    ]
    labels = np.array([r[2] for r in rows])
    probabilities = np.array([r[3] for r in rows])
    assert ((probabilities >= 0) & (probabilities <= 1)).all()
    if min(labels.sum(), (~labels).sum()) >= 200:
        baseline_scores = np.array([examples[key][1] for key in holdout_keys])
        baseline_auc = area_under_curve(baseline_scores, labels)
        assert area_under_curve(probabilities, labels) >= baseline_auc - 0.02
        base_rate = np.mean(
            [label for (_, day), (label, _) in examples.items() if day < TRAIN_BEFORE]
        )
        assert np.mean((probabilities - labels) ** 2) < np.mean(
            (base_rate - labels) ** 2
        )


def test_autoregression_matches_least_squares_fit(spark, snapshot):
    closes = plain.load_daily_closes(snapshot)
    expected = []
    for symbol, (_, r) in plain.compute_daily_returns(snapshot).items():
        if len(r) >= 32:
            design_matrix = np.column_stack((np.ones(len(r) - 2), r[1:-1], r[:-2]))
            weights, _, rank, _ = np.linalg.lstsq(design_matrix, r[2:])
            fit = [*weights, closes[symbol][-1][1] * (1 + weights @ [1, r[-1], r[-2]])]
            expected.append((symbol, len(r) - 2, *(fit if rank == 3 else [None] * 4)))
    assert_same_rows(estimates.symbol_autoregression(spark, snapshot), expected)


def test_garch_matches_reference_and_is_no_worse_than_grid_search(spark, snapshot):
    histories = plain.compute_daily_returns(snapshot).items()
    returns = {symbol: r for symbol, (_, r) in histories if len(r) >= 60 and r.any()}
    fitted = collect_rows(estimates.garch_volatility(spark, snapshot))
    assert sorted(row[:2] for row in fitted) == sorted(
        (s, len(r)) for s, r in returns.items()
    )
    param_grid = [(a / 20, b / 20) for a in range(20) for b in range(20 - a)]
    for symbol, _, alpha, beta, log_likelihood, next_vol in fitted:
        assert min(alpha, beta) >= 0 and alpha + beta <= 0.999
        recomputed = garch(returns[symbol], alpha, beta)
        assert (log_likelihood, next_vol) == pytest.approx(recomputed, rel=1e-9)
        assert (
            log_likelihood
            >= max(garch(returns[symbol], *params)[0] for params in param_grid) - 1e-6
        )


def test_risk_clusters_converge_and_explain_half_the_variance(spark, snapshot):
    closes = plain.load_daily_closes(snapshot)
    features_by_symbol = {
        symbol: (
            r.std(ddof=1),
            math.log1p(np.mean([volume for _, _, volume in closes[symbol]])),
        )
        for symbol, (_, r) in sorted(plain.compute_daily_returns(snapshot).items())
        if len(r) >= 20
    }
    features = np.array(list(features_by_symbol.values()))
    standardized = (features - features.mean(axis=0)) / features.std(axis=0)
    rows = sorted(collect_rows(estimates.symbol_risk_clusters(spark, snapshot)))
    assert_same_rows(
        [row[:3] for row in rows], zip(features_by_symbol, *standardized.T, strict=True)
    )
    clusters = np.array([row[3] for row in rows])
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [standardized[clusters == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = ((standardized[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.98
    assert (
        distances[np.arange(len(rows)), clusters].sum() <= (standardized**2).sum() / 2
    )


def test_factors_match_correlation_matrix_eigenvectors(spark, snapshot):
    symbols, corr_matrix = plain.compute_correlation_matrix(snapshot)
    eigenvalues, eigenvectors = np.linalg.eigh(corr_matrix)
    loadings = (
        eigenvectors * np.sign(eigenvectors.sum(axis=0)) * np.sqrt(np.abs(eigenvalues))
    )
    expected = [
        (symbol, factor, loadings[i, -factor], eigenvalues[-factor] / len(symbols))
        for i, symbol in enumerate(symbols)
        for factor in (1, 2, 3)
    ]
    assert_same_rows(estimates.return_factors(spark, snapshot), expected, absolute=1e-9)


def test_identical_series_have_a_single_factor(spark):
    returns = np.random.default_rng(0).normal(0, 0.01, 70)
    factors_df = structure.compute_pca_loadings(
        daily_bars(spark, dict.fromkeys("ABC", returns))
    )
    assert_same_rows(factors_df, [(symbol, 1, 1.0, 1.0) for symbol in "ABC"])


def test_detects_simulated_regimes(spark):
    rng = np.random.default_rng(0)
    is_turbulent = np.repeat([False, True, False, True, False], [40, 15, 50, 20, 25])
    volatility = np.where(is_turbulent, 0.02, 0.008)
    market = rng.normal(size=len(volatility))
    returns = {
        f"S{n}": volatility * (market + rng.normal(size=len(volatility)))
        for n in range(30)
    }
    labelled = (
        regimes.label_regimes(daily_bars(spark, returns))
        .orderBy("trade_date")
        .collect()
    )
    assert (
        np.mean([row.regime == "turbulent" for row in labelled] == is_turbulent) >= 0.95
    )


@pytest.mark.parametrize("seed", range(3))
def test_constant_volatility_is_labelled_calm(spark, seed):
    rng = np.random.default_rng(seed)
    market = rng.normal(size=130)
    returns = {f"S{n}": 0.01 * (market + rng.normal(size=130)) for n in range(30)}
    labelled_df = regimes.label_regimes(daily_bars(spark, returns))
    assert collect_rows(labelled_df.select("regime").distinct()) == [("calm",)]


def test_regimes_report_unclipped_mean_of_extreme_returns(spark):
    bars_df = daily_bars(spark, {"A": [0.01, 99.0, -0.99], "B": [0.03, 0.0, 0.01]})
    labelled_df = regimes.label_regimes(bars_df).orderBy("trade_date")
    assert [row.market_return for row in labelled_df.collect()] == pytest.approx(
        [0.02, 49.5, -0.49]
    )


def test_every_trading_day_has_a_regime_label(spark, snapshot):
    labelled = estimates.market_regimes(spark, snapshot).collect()
    trading_days = {
        day
        for days, _ in plain.compute_daily_returns(snapshot).values()
        for day in days
    }
    assert sorted(row.trade_date for row in labelled) == sorted(trading_days)


def test_turbulent_days_have_larger_relative_moves_in_sample_data(spark, sample_dir):
    labelled = estimates.market_regimes(spark, sample_dir).collect()
    calm_mean, turbulent_mean = (
        np.mean([row.relative_move for row in labelled if row.regime == regime])
        for regime in ("calm", "turbulent")
    )
    assert calm_mean < turbulent_mean


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    rng = random.Random(0)
    rows, price = [], 100.0
    for poll_index in range(5000):
        price *= math.exp(rng.gauss(0, 0.0005))
        offset_seconds = 11 * poll_index + rng.uniform(-1, 1)
        processing_time = at(seconds=offset_seconds + rng.uniform(60, 600))
        rows.append(["A", price, at(seconds=offset_seconds), None, processing_time])
    rows[100][1] *= 100
    rows[200][1] = math.nan
    rows[400][1] = rows[401][1] = 100 * rows[400][1]
    rows[300][4] = at(days=30)
    rows.append(["A", price, at(days=9), None, at(days=9, seconds=300)])
    expected_reasons = {
        100: "move",
        200: "move",
        300: "delay",
        400: "move",
        401: "move",
        -1: "cadence",
    }
    scored_df = anomalies.score_anomalies(make_prices_df(spark, map(tuple, rows)))
    ranked_df = scored_df.orderBy("anomaly_score", ascending=False).select(
        "timestamp", "main_reason"
    )
    assert_same_rows(
        ranked_df.limit(6),
        [(rows[i][2], reason) for i, reason in expected_reasons.items()],
    )


def test_anomaly_scores_are_finite_and_cover_all_rows(spark, snapshot):
    scored = estimates.quote_anomaly_scores(spark, snapshot).toArrow()
    assert scored["copies"].to_numpy().sum() == len(
        run_duckdb_query(snapshot, "FROM stock_prices")
    )
    assert np.isfinite(scored["anomaly_score"].to_numpy()).all()
