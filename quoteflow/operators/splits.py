"""Stock split factors. Daily bars are split-adjusted, but quotes and minute bars are not."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions.prices import is_positive_finite
from quoteflow.operators.joins import Lookup
from quoteflow.operators.ordered import cumulative_frame
from quoteflow.operators.series import current_bars


def with_split_factor(
    rows: DataFrame, daily_bars: DataFrame, spread_by: str
) -> DataFrame:
    """Add ``split_factor``, the cumulative split ratio of a ``symbol`` after its ``trade_date``.

    A split takes effect at the start of its date. ``spread_by`` must vary within a symbol.
    """
    latest_first = Window.partitionBy("symbol").orderBy(F.desc("trade_date"))
    factors = Lookup(
        current_bars(daily_bars, "trade_date")
        .filter(is_positive_finite(F.col("stock_splits")))
        .select(
            "symbol",
            F.lead("trade_date").over(latest_first).alias("_since"),
            F.col("trade_date").alias("_until"),
            F.product("stock_splits")
            .over(cumulative_frame(latest_first))
            .alias("split_factor"),
        )
    )
    day = F.col("trade_date")
    in_date_range = (day < F.col("_until")) & (day >= F.coalesce("_since", day))
    joined = factors.join_to(rows, ["symbol"], spread_by, "left", where=in_date_range)
    return joined.drop("_since", "_until").fillna({"split_factor": 1.0})
