"""Archive raw messages before the topic's retention policy deletes them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType

from quoteflow import schemas
from quoteflow.frames import materialize
from quoteflow.functions.times import HOUR, period_number, period_start, utc_date
from quoteflow.operators.ingest import MESSAGE_ID_COLUMNS
from quoteflow.operators.joins import Lookup
from quoteflow.sources.folders import ParquetFolder
from quoteflow.sources.topic import Topic


def message_archive(spark: SparkSession, path: str) -> ParquetFolder:
    """Return the raw message archive, partitioned by UTC date and hour.

    ``ParquetTopic`` can replay messages from the same path.
    """
    schema = schemas.extend_schema(
        schemas.MESSAGES, send_date=DateType(), send_hour=IntegerType()
    )
    return ParquetFolder(spark, path, schema, partition_by=["send_date", "send_hour"])


def archive_topic(topic: Topic, archive: ParquetFolder) -> None:
    """Append unarchived messages byte for byte. Idempotent and safe to interrupt."""
    messages = topic.read().withColumns(
        {
            "send_date": utc_date("timestamp"),
            "send_hour": F.pmod(period_number("timestamp", HOUR), F.lit(24)).cast(
                "int"
            ),
        }
    )
    if archive.location.exists():
        messages = _find_unarchived_messages(messages, archive.read())
    archive.append(messages)


def _find_unarchived_messages(messages: DataFrame, archived: DataFrame) -> DataFrame:
    """Return the messages that are missing from the archive.

    Most hours are already archived. Offset checksums identify the rest without reading payloads.
    """
    hour_keys = ["send_date", "send_hour", "msg_partition"]

    def compute_checksums(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*hour_keys).agg(
            F.count("*"), F.bit_xor(F.xxhash64("msg_offset"))
        )

    topic_checksums = materialize(compute_checksums(messages))
    min_send_date = topic_checksums.agg(F.min("send_date").cast("string")).first()[0]
    recent_archived = archived.filter(
        F.col("send_date") >= F.lit(min_send_date).cast("date")
    )
    mismatched_hours = Lookup(
        topic_checksums.subtract(compute_checksums(recent_archived))
    )
    incoming, existing = (
        mismatched_hours.join_to(rows, hour_keys, "msg_offset", "left_semi")
        for rows in (messages, recent_archived)
    )
    return incoming.join(
        existing.select(*MESSAGE_ID_COLUMNS), list(MESSAGE_ID_COLUMNS), "left_anti"
    )


def build_archive_manifest(messages: DataFrame) -> DataFrame:
    """Summarise message counts, payload bytes and offset ranges per hour and topic partition."""
    hour = period_start("timestamp", HOUR).alias("hour_start")
    return messages.groupBy(hour, "msg_partition").agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("value").isNull()).alias("null_payloads"),
        F.sum(F.coalesce(F.length("value"), F.lit(0))).alias("payload_bytes"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )
