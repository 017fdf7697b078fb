"""Built-in transforms for the ``transforms`` argument of the load jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.symbols import tidy_symbol
from quoteflow.operators.feed import Watchlist, filter_by_watchlist
from quoteflow.operators.ingest import Transform


def tidy_symbols(rows: DataFrame) -> DataFrame:
    """Trim symbols and convert them to upper case."""
    return rows.withColumn("symbol", tidy_symbol(F.col("symbol")))


def make_watchlist_filter(watchlist: Watchlist) -> Transform:
    """Return a transform that drops quotes whose symbol is not in ``watchlist``."""
    return lambda rows: filter_by_watchlist(rows, watchlist)
