"""Load cleaned time series as Python lists for reference implementations in tests."""

from collections import defaultdict

import numpy as np

from quoteflow.queries.common_sql import DAILY_BARS, MINUTE_BARS, TICKS
from tests.compare import run_duckdb_query, collect_rows


def query_grouped_rows(data_dir: str, query: str, key_columns: int = 1) -> dict:
    """Run a DuckDB query and group its sorted rows by the first ``key_columns`` columns."""
    groups = defaultdict(list)
    for row in sorted(collect_rows(run_duckdb_query(data_dir, query))):
        groups[row[0] if key_columns == 1 else row[:key_columns]].append(
            row[key_columns:]
        )
    return groups


def load_ticks_by_day(data_dir: str) -> dict:
    """Return sorted ``(timestamp, price)`` rows keyed by ``(symbol, UTC date)``."""
    query = f"WITH {TICKS} SELECT symbol, timestamp::DATE, timestamp, price FROM ticks"
    return query_grouped_rows(data_dir, query, key_columns=2)


def load_minute_closes(data_dir: str) -> dict:
    return query_grouped_rows(
        data_dir, f"WITH {MINUTE_BARS} SELECT symbol, bar_ts, close FROM minute_closes"
    )


def load_daily_closes(data_dir: str) -> dict:
    """Return sorted ``(trade_date, close, volume)`` rows keyed by symbol."""
    columns = "symbol, trade_date, close, greatest(volume, 0)"
    return query_grouped_rows(
        data_dir, f"WITH {DAILY_BARS} SELECT {columns} FROM closes"
    )


def compute_daily_returns(data_dir: str) -> dict:
    """Map each symbol to its trade dates and an array of its daily returns."""
    return {
        symbol: (
            [day for day, _, _ in rows[1:]],
            np.array(
                [
                    curr[1] / prev[1] - 1
                    for prev, curr in zip(rows, rows[1:], strict=False)
                ]
            ),
        )
        for symbol, rows in load_daily_closes(data_dir).items()
    }


def compute_correlation_matrix(data_dir: str) -> tuple[list[str], np.ndarray]:
    """Return the sorted symbols and the correlation matrix of their daily returns.

    Missing returns are filled with zero. Symbols with fewer than 60 returns or a constant
    series are excluded.
    """
    returns = compute_daily_returns(data_dir)
    calendar = sorted({day for days, _ in returns.values() for day in days})
    series = {}
    for symbol, (days, symbol_returns) in sorted(returns.items()):
        returns_by_day = dict(zip(days, symbol_returns, strict=True))
        filled_returns = [returns_by_day.get(day, 0.0) for day in calendar]
        if len(days) >= 60 and len(set(filled_returns)) > 1:
            series[symbol] = filled_returns
    return list(series), np.corrcoef(list(series.values()))
