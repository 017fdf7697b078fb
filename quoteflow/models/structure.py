"""Cross-sectional models of symbols: risk clusters and PCA return factors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.frames import empty_frame, materialize
from quoteflow.functions.prices import traded_volume
from quoteflow.functions.statistics import has_multiple_values
from quoteflow.operators.series import get_daily_closes, with_returns
from quoteflow.operators.vectors import as_matrix, as_vectors, return_vectors

_CLUSTERING_ATTEMPTS = 5
# Eigenvalues below this fraction of the total are treated as floating-point noise around 0.
_EIGENVALUE_TOLERANCE = 1e-12
_LOADINGS_SCHEMA = "symbol STRING, factor INT, loading DOUBLE, variance_share DOUBLE"


def risk_clusters(
    daily_bars: DataFrame, clusters: int = 4, min_days: int = 20, seed: int = 0
) -> DataFrame:
    """Cluster symbols with k-means on their standardised volatility and log mean volume.

    A fit that leaves more than half of the variance unexplained is retried with another seed.
    """
    symbol_stats = (
        with_returns(get_daily_closes(daily_bars))
        .groupBy("symbol")
        .agg(
            F.count("daily_return").alias("days"),
            F.stddev_samp("daily_return").alias("vol_z"),
            F.log1p(F.avg(traded_volume(F.col("volume")))).alias("volume_z"),
        )
        .filter(F.col("days") >= min_days)
    )
    scaled_df = _standardise(
        materialize(symbol_stats.drop("days")), "vol_z", "volume_z"
    )
    total_sum_of_squares = scaled_df.agg(
        F.sum(F.col("vol_z") ** 2 + F.col("volume_z") ** 2)
    ).first()[0]
    if not total_sum_of_squares:
        return scaled_df.withColumn("cluster", F.lit(0))
    features_df = scaled_df.withColumn(
        "features", array_to_vector(F.array("vol_z", "volume_z"))
    )
    kmeans = KMeans(k=clusters, maxIter=200, tol=1e-3, predictionCol="cluster")
    models = []
    for attempt in range(_CLUSTERING_ATTEMPTS):
        models.append(kmeans.setSeed(seed + attempt).fit(features_df))
        if models[-1].summary.trainingCost <= total_sum_of_squares / 2:
            break
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")


def compute_pca_loadings(daily_bars: DataFrame, factors: int = 3) -> DataFrame:
    """Return per-symbol loadings on the leading principal components of the correlation matrix.

    The symbol-by-symbol correlation matrix is never built. The day-by-day Gram matrix has the same
    non-zero eigenvalues, can be summed over symbols, and only grows with the number of days.
    """
    vectors = materialize(return_vectors(daily_bars))
    sums = (
        vectors.select("vector")
        .mapInArrow(_partial_sums, "line INT, cells ARRAY<DOUBLE>")
        .select("line", F.posexplode("cells").alias("place", "cell"))
        .groupBy("line", "place")
        .agg(F.sum("cell").alias("cell"))
        .toArrow()
    )
    if not len(sums):
        return empty_frame(daily_bars.sparkSession, _LOADINGS_SCHEMA)
    row_indices, col_indices, values = (column.to_numpy() for column in sums.columns)
    totals = np.zeros((row_indices.max() + 1, col_indices.max() + 1))
    totals[row_indices, col_indices] = values
    gram, vector_sum = totals[:-1], totals[-1]

    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    variance_ratios = eigenvalues / np.trace(gram)
    leading = [
        i
        for i in np.argsort(-variance_ratios)[:factors]
        if variance_ratios[i] > _EIGENVALUE_TOLERANCE
    ]
    # Choose each eigenvector's sign so that its loadings sum to a positive value.
    eigenvectors = eigenvectors[:, leading] * np.where(
        vector_sum @ eigenvectors[:, leading] < 0, -1, 1
    )

    @F.arrow_udf("ARRAY<DOUBLE>")
    def project(column: pa.Array) -> pa.Array:
        return as_vectors(as_matrix(column) @ eigenvectors)

    loadings = vectors.select(
        "symbol", F.posexplode(project("vector")).alias("place", "loading")
    )
    return loadings.select(
        "symbol",
        (F.col("place") + 1).alias("factor"),
        "loading",
        F.get(F.lit(variance_ratios[leading].tolist()), "place").alias(
            "variance_share"
        ),
    )


def _standardise(df: DataFrame, *columns: str) -> DataFrame:
    """Replace ``columns`` with their z-scores over all rows. Constant columns become 0."""
    stats = df.agg(
        *(F.struct(F.avg(c), F.stddev_pop(c), has_multiple_values(c)) for c in columns)
    ).first()
    return df.withColumns(
        {
            name: (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
            for name, (mean, stddev, has_variance) in zip(columns, stats, strict=True)
        }
    )


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the rows of a partition's partial Gram matrix, followed by the sum of its vectors."""
    matrices = (as_matrix(batch["vector"]) for batch in batches if len(batch))
    totals = sum(
        np.vstack((matrix.T @ matrix, matrix.sum(axis=0))) for matrix in matrices
    )
    if isinstance(totals, np.ndarray):
        row_indices = np.arange(len(totals), dtype=np.int32)
        yield pa.record_batch({"line": row_indices, "cells": as_vectors(totals)})
