"""Compaction, reloads and archival for a price table partitioned by day."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from quoteflow import schemas
from quoteflow.functions.times import as_utc, as_of_timestamp, utc_date
from quoteflow.operators.constraints import enforce_not_null
from quoteflow.operators.ingest import LoadRules
from quoteflow.sources.folders import ParquetFolder
from quoteflow.sources.topic import Topic
from quoteflow.sources.versioned import VersionedTable, by_day

_ARCHIVE_TOKEN_PREFIX = "archive before "


def compacted_prices_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the deduplicated price table, partitioned by day."""
    schema = schemas.extend_schema(schemas.PRICES, copies=LongType())
    return VersionedTable(spark, path, schema, by_day("timestamp"))


def price_archive(spark: SparkSession, path: str) -> ParquetFolder:
    """Return the archive of old prices, partitioned by ``quote_date``."""
    schema = schemas.extend_schema(schemas.PRICES, quote_date=DateType())
    return ParquetFolder(spark, path, schema, partition_by=["quote_date"])


def deduplicate_with_counts(prices: DataFrame) -> DataFrame:
    """Return one row per distinct quote, with its earliest load time and number of ``copies``.

    Corrections differ in price and remain separate rows. Existing ``copies`` counts are summed.
    """
    copies = F.sum("copies") if "copies" in prices.columns else F.count("*")
    return prices.groupBy(*schemas.QUOTE_FIELDS).agg(
        F.min("processing_time").alias("processing_time"), copies.alias("copies")
    )


def compact(prices: DataFrame, target: VersionedTable) -> None:
    """Overwrite ``target`` with deduplicated ``prices``, which may come from ``target`` itself."""
    target.replace(deduplicate_with_counts(prices))


def reload_day(
    topic: Topic, table: VersionedTable, day: date, rules: LoadRules = LoadRules()
) -> None:
    """Overwrite one UTC day's partition from the topic, leaving other partitions unchanged.

    The whole topic is read, because a quote may be sent long before or after its poll time. A day
    that the topic no longer retains ends up empty; rebuild such days from the raw archive.
    """
    rows = enforce_not_null(rules.price_rows(rules.parse(topic.read())))
    table.replace(rows.filter(utc_date("timestamp") == day), [day.isoformat()])


def archive_old_quotes(
    table: VersionedTable, archive: ParquetFolder, before: datetime
) -> None:
    """Move rows with a poll time earlier than ``before`` to the archive.

    Rows are deleted from the table only once archived. Any interrupted move is completed first.
    """
    if pending_move := table.reserved_for():
        _move_to_archive(
            table,
            archive,
            datetime.fromisoformat(pending_move.removeprefix(_ARCHIVE_TOKEN_PREFIX)),
        )
    _move_to_archive(table, archive, as_utc(before))


def _move_to_archive(
    table: VersionedTable, archive: ParquetFolder, before: datetime
) -> None:
    days = [day for day in table.partitions() if day <= before.date().isoformat()]
    rows = table.read(days)
    is_expired = F.col("timestamp") < as_of_timestamp(before)
    if rows.filter(is_expired).isEmpty():
        return
    token = table.reserve(_ARCHIVE_TOKEN_PREFIX + before.isoformat())
    archive.append(
        rows.filter(is_expired).withColumn("quote_date", utc_date("timestamp")), token
    )
    table.replace(rows.filter(~is_expired), days, token)
