"""Forecasts of the next daily move. Features use only earlier days of the same symbol."""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.frames import materialize
from quoteflow.operators.ordered import preceding_frame
from quoteflow.operators.series import compute_returns, symbol_date_window

# Returns have rounding error near 1e-16, so a variance below this is treated as zero.
_VARIANCE_TOLERANCE = 1e-28
# Features are treated as collinear when their correlation matrix is this close to singular.
_SINGULARITY_TOLERANCE = 1e-12
# Avoids log(0) for symbols with a constant price.
_MIN_ABS_RETURN = 1e-4


def forecast_abs_returns(
    daily_bars: DataFrame, train_before: date, horizons: Sequence[int] = (1, 5, 22)
) -> DataFrame:
    """Forecast absolute returns from their trailing daily, weekly and monthly means (Corsi, 2009).

    One least-squares model is fitted across all symbols, and applied from ``train_before`` on. The
    forecast is null if the fit has no unique solution.
    """
    features = {f"mean_{days}": _trailing_mean_abs_return(days) for days in horizons}
    examples = _build_examples(
        daily_bars, max(horizons), actual=F.abs("daily_return"), **features
    )
    is_training = F.col("trade_date") < F.lit(train_before)
    forecast = fit_least_squares(examples.filter(is_training), "actual", list(features))
    return examples.filter(~is_training).select(
        "symbol", "trade_date", "actual", forecast.alias("forecast")
    )


def predict_large_move_probability(
    daily_bars: DataFrame,
    train_before: date,
    threshold: float = 0.02,
    lookback_days: int = 20,
) -> DataFrame:
    """Predict the probability that each absolute return exceeds ``threshold``.

    Scores dates from ``train_before`` on with a logistic regression on the symbol's mean absolute
    return over a week, ``lookback_days`` and its full history. Falls back to the smoothed base rate
    unless the training data contains both classes.
    """
    mean_abs_returns = {
        "week": _trailing_mean_abs_return(5),
        "month": _trailing_mean_abs_return(lookback_days),
        "ever": F.avg(F.abs("daily_return")).over(
            preceding_frame(symbol_date_window())
        ),
    }
    features = {
        name: F.log(mean + _MIN_ABS_RETURN) for name, mean in mean_abs_returns.items()
    }
    is_large = F.abs("daily_return") > threshold
    examples = _build_examples(
        daily_bars, lookback_days, large_move=is_large, **features
    )
    is_training = F.col("trade_date") < F.lit(train_before)
    training = examples.filter(is_training).select(
        F.col("large_move").cast("double").alias("label"),
        array_to_vector(F.array(*features)).alias("features"),
    )
    num_examples, num_positive = training.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if 0 < num_positive < num_examples:
        model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(training)
        log_odds = _linear_predictor(
            model.intercept, model.coefficients.toArray(), list(features)
        )
        probability = 1 / (1 + F.exp(-log_odds))
    else:
        probability = F.lit((num_positive + 1) / (num_examples + 2))
    return examples.filter(~is_training).select(
        "symbol", "trade_date", "large_move", probability.alias("probability")
    )


def autoregression(daily_bars: DataFrame, min_examples: int = 30) -> DataFrame:
    """Fit an AR(2) model to each symbol's return ``y`` and forecast its next close.

    The coefficients of the lags ``a`` and ``b`` have a closed form in the covariances, so one
    aggregation fits all models. The coefficients are null where there is no unique solution.
    """
    window = symbol_date_window()
    pairs = ("aa", "ab", "bb", "ay", "by")
    moments = (
        compute_returns(daily_bars)
        .withColumnRenamed("daily_return", "y")
        .withColumns({"a": F.lag("y", 1).over(window), "b": F.lag("y", 2).over(window)})
        .filter(F.col("b").isNotNull())
        .groupBy("symbol")
        .agg(
            F.count("*").alias("examples"),
            *(F.avg(name).alias(f"mean_{name}") for name in ("y", "a", "b")),
            *(F.covar_pop(*pair).alias(pair) for pair in pairs),
            *(
                F.max_by(name, "trade_date").alias(f"last_{name}")
                for name in ("close", "y", "a")
            ),
        )
        .filter(F.col("examples") >= min_examples)
    )
    aa, ab, bb, ay, by = map(F.col, pairs)
    is_full_rank = (F.least(aa, bb) > _VARIANCE_TOLERANCE) & (
        aa * bb - ab * ab > _SINGULARITY_TOLERANCE * aa * bb
    )
    determinant = F.when(is_full_rank, aa * bb - ab * ab)
    lag_1 = (ay * bb - by * ab) / determinant
    lag_2 = (by * aa - ay * ab) / determinant
    intercept = F.col("mean_y") - lag_1 * F.col("mean_a") - lag_2 * F.col("mean_b")
    next_return = intercept + lag_1 * F.col("last_y") + lag_2 * F.col("last_a")
    return moments.select(
        "symbol",
        "examples",
        intercept.alias("intercept"),
        lag_1.alias("lag_1"),
        lag_2.alias("lag_2"),
        (F.col("last_close") * (1 + next_return)).alias("next_close"),
    )


def fit_least_squares(df: DataFrame, target: str, features: Sequence[str]) -> Column:
    """Fit OLS with an intercept in one aggregation. Return the prediction, or null if no unique fit."""
    names = [*features, target]
    count, means, covariances = df.agg(
        F.count("*"),
        F.array(*(F.avg(name) for name in names)),
        F.array(
            *(
                F.array(*(F.covar_pop(row, column) for column in names))
                for row in features
            )
        ),
    ).first()
    null_prediction = F.lit(None).cast("double")
    if count <= len(features):
        return null_prediction
    means = np.array(means)
    covariances = np.array(covariances)
    feature_cov = covariances[:, :-1]
    target_cov = covariances[:, -1]
    variances = np.diag(feature_cov)
    if not np.isfinite(covariances).all() or variances.min() <= _VARIANCE_TOLERANCE:
        return null_prediction
    if (
        np.linalg.eigvalsh(feature_cov / np.sqrt(np.outer(variances, variances)))[0]
        <= _SINGULARITY_TOLERANCE
    ):
        return null_prediction
    weights = np.linalg.solve(feature_cov, target_cov)
    return _linear_predictor(means[-1] - weights @ means[:-1], weights, features)


def _trailing_mean_abs_return(days: int) -> Column:
    return F.avg(F.abs("daily_return")).over(
        symbol_date_window().rowsBetween(-days, -1)
    )


def _build_examples(
    daily_bars: DataFrame, min_prior_returns: int, **columns: Column
) -> DataFrame:
    """Build examples from returns with enough history, materialized once for training and scoring."""
    return materialize(
        compute_returns(daily_bars)
        .withColumns(columns | {"number": F.row_number().over(symbol_date_window())})
        .filter(F.col("number") > min_prior_returns)
        .select("symbol", "trade_date", *columns)
    )


def _linear_predictor(
    intercept: float, weights: np.ndarray, features: Sequence[str]
) -> Column:
    terms = (
        float(weight) * F.col(name)
        for weight, name in zip(weights, features, strict=True)
    )
    return sum(terms, F.lit(float(intercept)))
