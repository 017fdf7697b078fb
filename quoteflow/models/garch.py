"""Per-symbol GARCH(1,1) volatility models with variance targeting (Bollerslev, 1986)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quoteflow.operators.grouped import group_indices, map_groups
from quoteflow.operators.series import compute_returns

MAX_PERSISTENCE = 0.999

_GRID_STEP = 0.05
_REFINEMENTS = 5
_SYMBOL_BATCH_SIZE = 128
_FIT_SCHEMA = "symbol STRING, days BIGINT, alpha DOUBLE, beta DOUBLE, log_likelihood DOUBLE, next_vol DOUBLE"


def fit_garch(daily_bars: DataFrame, min_days: int = 60) -> DataFrame:
    """Fit each symbol's ARCH term ``alpha`` and GARCH term ``beta``, and forecast next-day volatility.

    The likelihood often has several local maxima, so the full grid is searched before its best
    point is refined. Symbols with a constant price are skipped.
    """

    def fit_symbols(table: pa.Table, offsets: np.ndarray) -> pa.Table:
        day_counts = np.diff(offsets)
        symbol_indices = group_indices(offsets)
        # Right-align the series, left-padding shorter ones with NaN.
        squared_returns = np.full((len(day_counts), day_counts.max()), np.nan)
        indices_from_end = np.arange(len(table)) - offsets[1:][symbol_indices]
        squared_returns[symbol_indices, indices_from_end] = (
            table["daily_return"].to_numpy() ** 2
        )
        is_eligible = (day_counts >= min_days) & (
            np.nanmax(squared_returns, axis=1) > 0
        )
        batches = np.array_split(
            squared_returns[is_eligible], is_eligible.sum() // _SYMBOL_BATCH_SIZE + 1
        )
        alpha, beta, log_likelihood, variance = np.hstack(
            [_fit(batch) for batch in batches]
        )
        return pa.table(
            {
                "symbol": table["symbol"].take(offsets[:-1][is_eligible]),
                "days": day_counts[is_eligible],
                "alpha": alpha,
                "beta": beta,
                "log_likelihood": log_likelihood,
                "next_vol": np.sqrt(variance),
            }
        )

    daily_returns = compute_returns(daily_bars).select(
        "symbol", "trade_date", "daily_return"
    )
    return map_groups(
        daily_returns, ["symbol"], ["trade_date"], fit_symbols, _FIT_SCHEMA
    )


def _fit(squared_returns: np.ndarray) -> np.ndarray:
    """Return alpha, beta, log-likelihood and next-day variance as a ``(4, n_symbols)`` array."""
    grid_values = np.arange(0, 1, _GRID_STEP)
    alphas, betas = (axis.ravel() for axis in np.meshgrid(grid_values, grid_values))
    is_feasible = alphas + betas <= MAX_PERSISTENCE
    best = _grid_search(
        squared_returns, alphas[None, is_feasible], betas[None, is_feasible]
    )
    directions = np.array([(a, b) for a in (0, -1, 1) for b in (0, -1, 1)]).T
    for refinement in range(1, _REFINEMENTS + 1):
        centre = best[:2, :, None]
        candidates = np.maximum(
            centre + directions[:, None, :] * _GRID_STEP / 2**refinement, 0.0
        )
        best = _grid_search(
            squared_returns,
            *np.where(candidates.sum(axis=0) <= MAX_PERSISTENCE, candidates, centre)
        )
    return best


def _grid_search(
    squared_returns: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> np.ndarray:
    """Run the vectorized GARCH recursion and return each symbol's maximum-likelihood candidate."""
    long_run_variance = np.nanmean(squared_returns, axis=1, keepdims=True)
    omega = (1 - alphas - betas) * long_run_variance
    variance = np.broadcast_to(long_run_variance, omega.shape)
    loss = np.zeros(omega.shape)
    observed_mask = ~np.isnan(squared_returns)
    # Padding with the long-run variance keeps the recursion at its initial value.
    padded = np.where(observed_mask, squared_returns, long_run_variance)
    for squared_return, is_observed in zip(
        padded.T[:, :, None], observed_mask.T[:, :, None], strict=True
    ):
        loss += is_observed * (np.log(variance) + squared_return / variance)
        variance = omega + alphas * squared_return + betas * variance
    results = np.stack(np.broadcast_arrays(alphas, betas, -0.5 * loss, variance))
    return results[:, np.arange(len(squared_returns)), loss.argmin(axis=1)]
