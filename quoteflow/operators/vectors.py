"""Vector representations of daily returns, for pairwise comparison of symbols."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.operators.grouped import group_indices, map_groups
from quoteflow.operators.series import compute_returns, build_trading_calendar

MIN_RETURNS = 60


def return_vectors(daily_bars: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Build a mean-centred, L2-normalised ``vector`` of daily returns for each ``symbol``.

    Vectors span all trading days, with missing returns filled with 0 before centring. The dot
    product of two vectors is the correlation of their series. Symbols with fewer than
    ``min_returns`` returns or a constant series are excluded.
    """

    def build_vectors(rows: pa.Table, bounds: np.ndarray) -> pa.Table:
        series = np.zeros((len(bounds) - 1, rows["trading_days"][0].as_py()))
        series[group_indices(bounds), rows["day_index"].to_numpy()] = rows[
            "daily_return"
        ]
        is_valid = (np.diff(bounds) >= min_returns) & (
            series.min(axis=1) < series.max(axis=1)
        )
        centred = series[is_valid] - series[is_valid].mean(axis=1, keepdims=True)
        vectors = centred / np.linalg.norm(centred, axis=1, keepdims=True)
        symbols = rows["symbol"].take(bounds[:-1][is_valid])
        return pa.table({"symbol": symbols, "vector": as_vectors(vectors)})

    returns = compute_returns(daily_bars).select("symbol", "trade_date", "daily_return")
    indexed = returns.join(
        F.broadcast(build_trading_calendar(returns)), "trade_date"
    ).drop("trade_date")
    return map_groups(
        indexed, ["symbol"], [], build_vectors, "symbol STRING, vector ARRAY<DOUBLE>"
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a matrix with one row per vector."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def as_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one vector per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
