"""Streaming alerts on sudden price moves."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteflow.frames import cached, materialize
from quoteflow.functions.prices import is_positive_finite
from quoteflow.functions.times import market_date
from quoteflow.operators.feed import Watchlist, filter_by_watchlist
from quoteflow.operators.ingest import parse_finite_quotes
from quoteflow.operators.joins import Lookup
from quoteflow.operators.ordered import (
    running_max,
    with_quantile_slices,
    with_running_aggregates,
)
from quoteflow.operators.series import get_daily_closes, symbol_date_window
from quoteflow.sources.folders import ParquetFolder
from quoteflow.sources.versioned import Partitioning, VersionedTable
from quoteflow.streaming.runner import StreamRun


def jump_alert_folder(spark: SparkSession, path: str) -> ParquetFolder:
    """Return the append-only Parquet sink for close price jump alerts."""
    schema = (
        "seq BIGINT, symbol STRING, bar_ts TIMESTAMP, close DOUBLE, previous_close DOUBLE, "
        "move DOUBLE"
    )
    return ParquetFolder(spark, path, schema)


def last_bar_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the state table of each symbol's latest valid bar, the baseline for jump alerts."""
    return VersionedTable(
        spark, path, "seq BIGINT, symbol STRING, bar_ts TIMESTAMP, close DOUBLE"
    )


def detect_close_jumps(
    bars: DataFrame, prior_bars: DataFrame, threshold: float
) -> DataFrame:
    """Return bars whose close moved more than ``threshold`` relative to the latest prior bar.

    Bars are evaluated in arrival order. A revision of the latest bar is checked, while older bars
    are ignored. The baseline is therefore the running maximum by ``(bar_ts, seq)``, which can be
    computed in parallel slices. ``prior_bars`` holds the baseline for each previously seen symbol.
    """
    sliced_df = with_quantile_slices(
        prior_bars.unionByName(bars), "stretch", F.col("seq")
    )
    latest_bar = running_max(F.struct("bar_ts", "seq", "close"))
    return (
        with_running_aggregates(
            sliced_df, ["symbol"], ["seq"], F.col("stretch"), newest=latest_bar
        )
        .filter(F.col("bar_ts") >= F.col("newest.bar_ts"))
        .select(
            "seq",
            "symbol",
            "bar_ts",
            "close",
            F.col("newest.close").alias("previous_close"),
        )
        .withColumn("move", F.col("close") / F.col("previous_close") - 1)
        .filter(F.abs("move") > threshold)
    )


def start_jump_alerts(
    bars: DataFrame,
    alerts: ParquetFolder,
    last_bars: VersionedTable,
    run: StreamRun,
    threshold: float = 0.01,
) -> StreamingQuery:
    """Append the output of ``detect_close_jumps`` to ``alerts``.

    Micro-batches must arrive in ascending ``seq`` order.
    """

    def get_latest_bars(rows: DataFrame) -> DataFrame:
        latest_bar = F.max(F.struct("bar_ts", "seq", "close")).alias("newest")
        return rows.groupBy("symbol").agg(latest_bar).select("symbol", "newest.*")

    def process_batch(batch_df: DataFrame, token: str) -> None:
        # Write alerts first, because they need the state of last_bars from before this batch.
        with cached(batch_df):
            alerts.append(
                detect_close_jumps(batch_df, last_bars.read(), threshold), token
            )
            last_bars.fold(batch_df, get_latest_bars, token)

    valid_bars = bars.filter(is_positive_finite(F.col("close"))).select(
        *last_bars.schema.names
    )
    return run.start(valid_bars, process_batch)


def close_move_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of previous-close threshold breaches per symbol and trading date."""
    schema = (
        "symbol STRING, trade_date DATE, previous_close DOUBLE, breaches BIGINT, "
        "first_breach TIMESTAMP"
    )
    partitioning = Partitioning("day", F.col("trade_date"))
    return VersionedTable(spark, path, schema, partitioning, combine=_combine_breaches)


def _breach_aggregates() -> tuple[Column, Column]:
    return F.sum("breaches").alias("breaches"), F.min("first_breach").alias(
        "first_breach"
    )


def _combine_breaches(rows: DataFrame) -> DataFrame:
    previous_close = F.min_by("previous_close", "first_breach").alias("previous_close")
    return rows.groupBy("symbol", "trade_date").agg(
        previous_close, *_breach_aggregates()
    )


def build_previous_closes(daily_bars: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Build the watchlist's previous-close lookup, with effective dates ``(after, through]``.

    The result is materialized once, so rebuild it after each day's bars arrive.
    """
    closes = get_daily_closes(daily_bars).select(
        "symbol",
        F.col("close").alias("previous_close"),
        F.col("trade_date").alias("after"),
        F.lead("trade_date").over(symbol_date_window()).alias("through"),
    )
    return materialize(filter_by_watchlist(closes, watchlist))


def start_close_move_alerts(
    messages: DataFrame,
    closes: DataFrame,
    table: VersionedTable,
    run: StreamRun,
    threshold: float = 0.02,
) -> StreamingQuery:
    """Count quotes that deviate from the previous close by more than ``threshold``.

    ``closes`` is the lookup returned by ``build_previous_closes``.
    """

    def process_batch(batch_df: DataFrame, token: str) -> None:
        # Many polls repeat the same price, so pre-aggregate to look each price up once per day.
        prices = batch_df.groupBy("symbol", "trade_date", "price").agg(
            *_breach_aggregates()
        )
        with cached(prices):
            close_lookup = Lookup(
                _get_effective_closes(closes, table.partitions_of(prices))
            )
            joined_df = close_lookup.join_to(
                prices, ["symbol", "trade_date"], spread_by="price"
            )
            relative_change = F.col("price") / F.col("previous_close") - 1
            table.add_part(joined_df.filter(F.abs(relative_change) > threshold), token)

    candidates = parse_finite_quotes(messages).select(
        "symbol",
        market_date("timestamp").alias("trade_date"),
        "price",
        F.lit(1).alias("breaches"),
        F.col("timestamp").alias("first_breach"),
    )
    return run.start(candidates, process_batch)


def _get_effective_closes(closes: DataFrame, dates: list[str]) -> DataFrame:
    """Return the previous close per symbol and date without shuffling the full history."""
    effective_dates = F.filter(
        F.lit(dates).cast("array<date>"),
        lambda day: (day > F.col("after")) & (day <= F.coalesce("through", day)),
    )
    return closes.select(
        "symbol", F.explode(effective_dates).alias("trade_date"), "previous_close"
    )
