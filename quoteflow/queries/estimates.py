"""Approximate queries and ML models on a snapshot. No SQL equivalents; tests bound their error."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quoteflow.analytics import correlation, sketches
from quoteflow.models import anomalies, forecasts, garch, regimes, structure
from quoteflow.sources.dataset import Dataset

# Train/test cutoff: forecast models train on earlier dates and predict the rest.
TRAIN_BEFORE = date(2025, 2, 3)


def approx_distinct_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbol and quote counts, per day and overall, with exact row counts."""
    return sketches.estimate_distinct_quotes(Dataset(spark, data_dir).stock_prices)


def approx_load_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the latency from a poll to its first load."""
    return sketches.estimate_load_latency(Dataset(spark, data_dir).stock_prices)


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: all symbols with at least 0.2% of a day's messages, none under 0.1%."""
    return sketches.find_heavy_hitters(Dataset(spark, data_dir).quote_messages)


def approx_unloaded_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find quotes in the topic that are definitely not in the price table yet."""
    dataset = Dataset(spark, data_dir)
    return sketches.find_unloaded_quotes(dataset.quote_messages, dataset.stock_prices)


def approx_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbol pairs with a return correlation of at least 0.9. A few pairs may be missed."""
    return correlation.find_correlated_pairs(Dataset(spark, data_dir).daily_bars)


def volatility_forecast(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Forecast held-out absolute daily returns with one global model, alongside the actuals."""
    return forecasts.forecast_abs_returns(
        Dataset(spark, data_dir).daily_bars, train_before
    )


def large_move_classifier(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Predict the probability that each held-out daily move exceeds 2%, with the true label."""
    return forecasts.predict_large_move_probability(
        Dataset(spark, data_dir).daily_bars, train_before
    )


def symbol_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an AR(2) return model per symbol and forecast the next close."""
    return forecasts.autoregression(Dataset(spark, data_dir).daily_bars)


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model per symbol and forecast next-day volatility."""
    return garch.fit_garch(Dataset(spark, data_dir).daily_bars)


def symbol_risk_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all symbols into four clusters by volatility and trading volume."""
    return structure.risk_clusters(Dataset(spark, data_dir).daily_bars)


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of returns and each symbol's loadings."""
    return structure.compute_pca_loadings(Dataset(spark, data_dir).daily_bars)


def quote_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stored quote for anomalies in price change, poll interval and load latency."""
    return anomalies.score_anomalies(Dataset(spark, data_dir).stock_prices)


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each trading day as calm or turbulent, based on all symbols' returns and volumes."""
    return regimes.label_regimes(Dataset(spark, data_dir).daily_bars)
