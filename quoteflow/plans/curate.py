"""Build the curated price table for analysts: canonical symbols and one valid price per poll."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from quoteflow import schemas
from quoteflow.audits.quotes import find_outlier_prices, with_hour
from quoteflow.frames import materialize
from quoteflow.functions.prices import is_positive_finite
from quoteflow.functions.symbols import canonical_symbol
from quoteflow.functions.times import as_of_timestamp
from quoteflow.operators.joins import Lookup
from quoteflow.sources.versioned import Partitioning, VersionedTable

CLEAN = "clean"

_COPIES_PER_TASK = 100_000


@dataclass(frozen=True)
class CurationRules:
    """Validation thresholds for curated prices.

    A valid row has a poll time between ``earliest`` and ``as_of`` and a price near the hourly
    median. Outlier detection skips hours with fewer than ``min_ticks`` polls of a symbol.
    """

    as_of: datetime | None = None
    earliest: datetime = datetime(2000, 1, 1, tzinfo=UTC)
    low_ratio: float = 0.95
    high_ratio: float = 1.05
    min_ticks: int = 5


def rejected_prices_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of rejected rows, partitioned by ``status``.

    Identical rows are stored once, with their count in ``copies``.
    """
    schema = schemas.extend_schema(
        schemas.PRICES, status=StringType(), copies=LongType()
    )
    return VersionedTable(spark, path, schema, Partitioning("reason", F.col("status")))


def curate(
    prices: DataFrame,
    curated_table: VersionedTable,
    rejected_table: VersionedTable,
    rules: CurationRules = CurationRules(),
) -> None:
    """Overwrite ``curated_table`` with the clean prices and ``rejected_table`` with the rest."""
    classified = classify_prices(prices, rules)
    rejected_table.replace(classified.filter(F.col("status") != CLEAN))
    curated_table.replace(classified.filter(F.col("status") == CLEAN))


def classify_prices(
    prices: DataFrame, rules: CurationRules = CurationRules()
) -> DataFrame:
    """Canonicalise symbols and add each row's ``status`` and number of ``copies`` with that status.

    The status is the first match among ``no_symbol``, ``bad_price``, ``bad_clock``, ``superseded``,
    ``outlier`` and ``clean``. Valid rows of each symbol and poll time are ranked by latest load
    time (nulls last), then highest price. All but the top-ranked row are superseded and excluded
    from the medians.
    """
    ranked = materialize(
        with_hour(_ranked(_canonicalise_and_deduplicate(prices), rules))
    )
    join_keys = ["symbol", "hour", "price"]
    candidates = ranked.filter(F.col("status") == CLEAN)
    outliers = find_outlier_prices(
        candidates, rules.low_ratio, rules.high_ratio, rules.min_ticks
    )
    lookup = Lookup(outliers.select(*join_keys, F.lit("outlier").alias("verdict")))
    return (
        lookup.join_to(
            ranked, join_keys, "timestamp", "left", where=F.col("status") == CLEAN
        )
        .withColumn("status", F.coalesce("verdict", "status"))
        .select(*schemas.PRICES.names, "status", "copies")
    )


def explode_copies(rows: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, splitting large counts across tasks to avoid skew."""
    copies = F.col("copies")
    num_full_chunks = F.floor(copies / _COPIES_PER_TASK)
    chunks = (
        rows.filter(copies >= _COPIES_PER_TASK)
        .withColumn("share", F.explode(F.sequence(F.lit(1), num_full_chunks)))
        .repartition(rows.sparkSession.sparkContext.defaultParallelism)
        .withColumn("copies", F.lit(_COPIES_PER_TASK))
        .drop("share")
    )
    return (
        rows.withColumn("copies", copies % _COPIES_PER_TASK)
        .unionByName(chunks)
        .withColumn(
            "copies", F.explode(F.array_repeat(F.lit(True), copies.cast("int")))
        )
        .drop("copies")
    )


def _canonicalise_and_deduplicate(prices: DataFrame) -> DataFrame:
    """Canonicalise symbols and deduplicate rows, counting occurrences in ``copies``.

    Only distinct symbols are sent to Python.
    """
    distinct_symbols = prices.select("symbol").distinct()
    symbol_mapping = distinct_symbols.withColumn(
        "canonical", canonical_symbol(F.col("symbol"))
    )
    return (
        Lookup(symbol_mapping)
        .join_to(prices, ["symbol"], "timestamp", "left")
        .withColumn("symbol", F.col("canonical"))
        .groupBy(*schemas.PRICES.names)
        .agg(F.count("*").alias("copies"))
    )


def _ranked(deduplicated: DataFrame, rules: CurationRules) -> DataFrame:
    """Assign every ``status`` except ``outlier``.

    Duplicates of a top-ranked valid row are split into a separate ``superseded`` row.
    """
    in_range = F.col("timestamp").between(
        as_of_timestamp(rules.earliest), as_of_timestamp(rules.as_of)
    )
    validation_error = (
        F.when(F.coalesce("symbol", F.lit("")) == "", "no_symbol")
        .when(~is_positive_finite(F.col("price")).eqNullSafe(True), "bad_price")
        .when(~in_range.eqNullSafe(True), "bad_clock")
    )
    latest_first = Window.partitionBy("timestamp", "symbol", "fault").orderBy(
        F.desc("processing_time"), F.desc("price"), F.desc("market_timestamp")
    )
    is_latest_valid = F.col("fault").isNull() & (F.row_number().over(latest_first) == 1)
    clean_count = F.col("kept")
    rejected_entry = (
        F.coalesce("fault", F.lit("superseded")),
        F.col("copies") - clean_count,
    )
    status_counts = F.explode(
        F.create_map(F.lit(CLEAN), clean_count, *rejected_entry)
    ).alias("status", "copies")
    return (
        deduplicated.withColumn("fault", validation_error)
        .withColumn("kept", is_latest_valid.cast("long"))
        .select(*schemas.PRICES.names, status_counts)
        .filter(F.col("copies") > 0)
    )
