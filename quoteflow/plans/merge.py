"""Upserts into keyed tables. Only the date partitions affected by a batch are read and rewritten."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow import schemas
from quoteflow.functions.times import as_of_timestamp
from quoteflow.operators.constraints import enforce_not_null
from quoteflow.operators.ingest import MESSAGE_ID_COLUMNS, LoadRules
from quoteflow.operators.series import current_bars
from quoteflow.sources.topic import Topic
from quoteflow.sources.versioned import VersionedTable, by_day

_QUOTE_KEY = ("timestamp", "symbol")
_QUOTE_VALUES = ("price", "market_timestamp")


def partitioned_prices_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return a price table partitioned by the UTC date of the poll time."""
    return VersionedTable(spark, path, schemas.PRICES, by_day("timestamp"))


def partitioned_bars_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return a table of current minute bars, partitioned by UTC date."""
    return VersionedTable(spark, path, schemas.PRICE_BARS, by_day("bar_ts"))


def deduplicate_by_quote_key(prices: DataFrame) -> DataFrame:
    """Keep the most recently loaded row per symbol and poll time.

    Ties are broken by the highest ``price``, then the highest ``market_timestamp``.
    """
    latest = F.max(F.struct("processing_time", *_QUOTE_VALUES)).alias("winner")
    deduplicated = (
        prices.groupBy(*_QUOTE_KEY).agg(latest).select(*_QUOTE_KEY, "winner.*")
    )
    return deduplicated.select(*schemas.PRICES.names)


def merge_topic(
    topic: Topic, table: VersionedTable, rules: LoadRules = LoadRules()
) -> None:
    """Upsert the last-sent quote of each symbol and poll time into a keyed price table.

    An existing row keeps its load time unless its ``price`` or ``market_timestamp`` changes, so the
    merge is idempotent.
    """
    send_order = ("sent_at", *MESSAGE_ID_COLUMNS)
    quotes = enforce_not_null(
        rules.price_rows(rules.parse(topic.read()), keep=send_order)
    )
    last_sent = F.max(F.struct(*send_order, F.struct(*_QUOTE_VALUES).alias("quote")))
    incoming = quotes.groupBy(*_QUOTE_KEY).agg(last_sent["quote"].alias("offered"))

    def upsert(target: DataFrame, updates: DataFrame) -> DataFrame:
        existing = target.select(
            *_QUOTE_KEY, F.struct(*_QUOTE_VALUES).alias("held"), "processing_time"
        )
        is_unchanged = F.col("offered").isNull() | F.col("offered").eqNullSafe(
            F.col("held")
        )
        load_time = F.when(is_unchanged, F.col("processing_time")).otherwise(
            as_of_timestamp(rules.as_of)
        )
        return (
            existing.join(updates, list(_QUOTE_KEY), "full")
            .withColumn("quote", F.coalesce("offered", "held"))
            .select(*_QUOTE_KEY, "quote.*", load_time.alias("processing_time"))
        )

    table.merge(incoming, upsert)


def merge_bars(bars: DataFrame, table: VersionedTable) -> None:
    """Upsert a batch of minute bars, keeping the highest ``seq`` regardless of arrival order."""
    table.fold(bars, current_bars)
