"""Quarantine messages rejected by a load, and recover those that can be repaired."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quoteflow import schemas
from quoteflow.frames import cached, materialize, with_costly_column
from quoteflow.functions.payloads import parse_quote
from quoteflow.functions.prices import widen_price
from quoteflow.operators.ingest import (
    MESSAGE_ID_COLUMNS,
    LoadRules,
    is_loadable,
    rejection_reason,
)
from quoteflow.plans.load import LoadReport, load_parsed
from quoteflow.sources.topic import Topic
from quoteflow.sources.versioned import VersionedTable, by_day
from quoteflow.sources.warehouse import PriceTable

QUARANTINE_SCHEMA = schemas.extend_schema(schemas.MESSAGES, reason=StringType())

_PLAIN_NUMBER = r"\A[0-9]+(?:\.[0-9]+)?\z"


def quarantine_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of raw rejected messages and their ``reason``, partitioned by send date."""
    return VersionedTable(spark, path, QUARANTINE_SCHEMA, by_day("timestamp"))


def load_with_quarantine(
    topic: Topic,
    table: PriceTable,
    quarantine: VersionedTable,
    rules: LoadRules = LoadRules(),
) -> LoadReport:
    """Load the topic and upsert rejected messages into ``quarantine`` by message ID."""
    validated = rules.parse(topic.read()).withColumn("reason", rejection_reason())
    is_rejected = F.col("reason").isNotNull()
    # Parse once for both writes. Only rejected payloads are needed again, so cache only those.
    with cached(
        validated.withColumn("value", F.when(is_rejected, F.col("value")))
    ) as parsed:
        quarantine.upsert(
            _to_quarantine_rows(parsed.filter(is_rejected)), MESSAGE_ID_COLUMNS
        )
        return load_parsed(parsed, table, rules)


def repair_messages(rejected: DataFrame, rules: LoadRules = LoadRules()) -> DataFrame:
    """Parse messages leniently, adding ``price_repaired`` and ``timestamp_repaired`` flags.

    Prices sent as plain numeric strings are cast to numbers, and a missing or unparseable poll time
    falls back to the send time.
    """
    raw_price = parse_quote(F.col("value"), StringType())["price"]
    price_text = F.col("price_text")
    coerced_price = F.when(
        price_text.rlike(_PLAIN_NUMBER), price_text.cast(rules.price_type)
    )
    return (
        rules.parse(rejected)
        .transform(
            with_costly_column, "price_text", F.when(F.col("price").isNull(), raw_price)
        )
        .withColumns(
            {
                "price_repaired": coerced_price.isNotNull(),
                "timestamp_repaired": F.col("timestamp").isNull(),
                "price": F.coalesce("price", coerced_price),
                "timestamp": F.coalesce("timestamp", "sent_at"),
            }
        )
        .drop("price_text")
    )


def recover_quarantined(
    quarantine: VersionedTable, table: PriceTable, rules: LoadRules = LoadRules()
) -> DataFrame:
    """Move messages fixed by ``repair_messages`` to the price table and return their quotes.

    The rest stay in quarantine. An interrupted run can be retried without duplicating rows.
    """
    token = quarantine.reserve("recover quarantined messages")
    repaired = materialize(repair_messages(quarantine.read(), rules))
    table.append(rules.price_rows(repaired), token)
    quarantine.replace(
        _to_quarantine_rows(repaired.filter(~is_loadable())), token=token
    )
    recovered = repaired.filter(is_loadable()).withColumn(
        "price", widen_price(F.col("price"))
    )
    return recovered.select(
        *MESSAGE_ID_COLUMNS,
        *schemas.QUOTE_FIELDS,
        "price_repaired",
        "timestamp_repaired"
    )


def _to_quarantine_rows(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("timestamp", F.col("sent_at")).select(
        *QUARANTINE_SCHEMA.names
    )
