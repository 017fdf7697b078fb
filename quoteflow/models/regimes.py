"""Detect calm and turbulent market regimes with a two-state hidden Markov model (Rabiner, 1989)."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.operators.grouped import with_arrays
from quoteflow.operators.ordered import unbounded_frame
from quoteflow.operators.series import compute_returns, symbol_date_window

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-6
# Added to the variance of each standardised feature to keep the covariance matrix invertible.
_RIDGE = 0.01


def label_regimes(daily_bars: DataFrame) -> DataFrame:
    """Label each trading day ``calm`` or ``turbulent`` and add its turbulence probability.

    Spark aggregates all symbols to one row per day, and the model is fitted on the driver. Labels
    use the full history, including later days, so they are retrospective and not a forecast. All
    days are labelled calm if there is no evidence of two persistent states.
    """
    daily_features = (
        build_daily_market_features(daily_bars).toArrow().sort_by("trade_date")
    )
    move, median_return, volume = (
        daily_features[name].to_numpy()
        for name in ("relative_move", "median_return", "relative_volume")
    )
    features = np.column_stack((np.log1p(move), np.abs(median_return), volume))
    scored = with_arrays(
        daily_features, turbulent_probability=estimate_turbulence_probability(features)
    )
    regime = F.when(F.col("turbulent_probability") > 0.5, "turbulent").otherwise("calm")
    return daily_bars.sparkSession.createDataFrame(scored).withColumn("regime", regime)


def build_daily_market_features(daily_bars: DataFrame) -> DataFrame:
    """Aggregate returns by day, along with move size and log volume relative to each symbol's mean.

    A bad close can produce an arbitrarily large return. To limit the effect of such outliers, the
    model uses the median return instead of the mean, and moves are averaged in log space.
    """

    def symbol_mean(value: Column) -> Column:
        return F.avg(value).over(unbounded_frame(symbol_date_window()))

    log_volume = F.log(F.when(F.col("volume") > 0, F.col("volume")))
    abs_log_return = F.abs(F.log(F.col("close") / F.col("previous_close")))
    relative_features = {
        "log_move": F.log1p(F.try_divide(abs_log_return, symbol_mean(abs_log_return))),
        "log_volume": log_volume - symbol_mean(log_volume),
    }
    return (
        compute_returns(daily_bars)
        .withColumns(relative_features)
        .groupBy("trade_date")
        .agg(
            F.count("*").alias("symbols"),
            F.avg("daily_return").alias("market_return"),
            F.percentile_approx("daily_return", 0.5).alias("median_return"),
            F.expm1(F.avg("log_move")).alias("relative_move"),
            F.avg("log_volume").alias("relative_volume"),
        )
        .fillna(0.0, ["relative_move", "relative_volume"])
    )


def estimate_turbulence_probability(features: np.ndarray) -> np.ndarray:
    """Return each day's probability of the hidden state in which the first feature is higher.

    Both states share one full covariance matrix. A single shock raises all features together and
    would be mistaken for a regime change if they were treated as independent.
    """
    if len(features) < 2 or np.ptp(features[:, 0]) == 0:
        return np.zeros(len(features))
    non_constant = features[:, np.ptp(features, axis=0) > 0]
    observations = (non_constant - non_constant.mean(axis=0)) / non_constant.std(axis=0)
    is_above_mean = observations[:, 0] > 0
    posterior = np.column_stack((~is_above_mean, is_above_mean)).astype(float)
    transitions = np.array([[0.9, 0.1], [0.1, 0.9]])
    for _ in range(_MAX_ITERATIONS):
        log_density = _log_density(observations, posterior)
        previous_posterior = posterior
        posterior, transitions, log_likelihood = _forward_backward(
            log_density, transitions
        )
        if np.abs(posterior - previous_posterior).max() < _TOLERANCE:
            break
    if not _has_two_states(observations, posterior, log_likelihood):
        return np.zeros(len(features))
    return posterior[:, np.argmax(observations[:, 0] @ posterior)].copy()


def _log_density(observations: np.ndarray, posterior: np.ndarray) -> np.ndarray:
    """Fit posterior-weighted Gaussian emissions and return the log density per day and state."""
    means = (posterior / posterior.sum(axis=0)).T @ observations
    residuals = observations[:, None, :] - means
    covariance = np.einsum("ds,dsf,dsg->fg", posterior, residuals, residuals) / len(
        observations
    )
    precision = np.linalg.inv(covariance + _RIDGE * np.eye(len(covariance)))
    squared_distances = np.einsum("dsf,fg,dsg->ds", residuals, precision, residuals)
    return (np.linalg.slogdet(precision).logabsdet - squared_distances) / 2


def _has_two_states(
    observations: np.ndarray, posterior: np.ndarray, log_likelihood: float
) -> bool:
    """Return whether the Bayesian information criterion favours the two-state HMM.

    The baselines are a single-state model and an i.i.d. mixture of the same two states. The mixture
    represents a stable market with occasional large moves.
    """
    num_days, num_features = observations.shape
    penalty = np.log(num_days) / 2
    single_state_ll = _log_density(observations, np.ones((num_days, 1))).sum()
    log_joint = _log_density(observations, posterior) + np.log(posterior.mean(axis=0))
    mixture_ll = np.logaddexp.reduce(log_joint, axis=1).sum()
    return log_likelihood > max(
        single_state_ll + (num_features + 2) * penalty, mixture_ll + 2 * penalty
    )


def _forward_backward(
    log_density: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run forward-backward and return state posteriors, updated transitions and log likelihood."""
    log_likelihood = log_density.max(axis=1).sum()
    density = np.exp(log_density - log_density.max(axis=1, keepdims=True)) + 1e-12
    forward = np.empty_like(density)
    backward = np.ones_like(density)
    prior = np.array([0.5, 0.5])
    for day, emission in enumerate(density):
        log_likelihood += np.log(prior @ emission)
        forward[day] = prior * emission / (prior @ emission)
        prior = forward[day] @ transitions
    for day in range(len(density) - 2, -1, -1):
        backward[day] = transitions @ (density[day + 1] * backward[day + 1])
        backward[day] /= backward[day].sum()
    pairwise_weights = (
        forward[:-1, :, None] * transitions * (density * backward)[1:, None, :]
    )
    # Add-one (Laplace) smoothing keeps all transition probabilities non-zero.
    transition_counts = 1 + (
        pairwise_weights / pairwise_weights.sum(axis=(1, 2), keepdims=True)
    ).sum(axis=0)
    posterior = forward * backward
    return (
        posterior / posterior.sum(axis=1, keepdims=True),
        transition_counts / transition_counts.sum(axis=1, keepdims=True),
        log_likelihood,
    )
