"""The quote topic, backed by Kafka or by a Parquet log with the same schema."""

import json
import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow import schemas
from quoteflow.frames import ObservedCounts, cached
from quoteflow.functions.payloads import json_encode
from quoteflow.functions.times import period_start
from quoteflow.sources.folders import ParquetFolder
from quoteflow.sources.secrets import redact

log = logging.getLogger(__name__)

# Default topic and broker address; both can be overridden in settings.
DEFAULT_TOPIC = "stock_prices"
DEFAULT_BROKERS = "kafka:9092"

Offsets = Mapping[int, int]

_KAFKA_EARLIEST = -2
# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROW_NUMBER_MASK = (1 << 33) - 1


def offset_for(partition: Column, offsets: Offsets) -> Column:
    """Look up the offset for each row's topic partition, returning null if there is none."""
    if not offsets:
        return F.lit(None).cast("long")
    entries = ", ".join(
        f"{partition_id:d}, {offset:d}L" for partition_id, offset in offsets.items()
    )
    return F.try_element_at(F.expr(f"map({entries})"), partition)


class Topic(ABC):
    """An append-only log of keyless JSON quotes, read with the ``MESSAGES`` schema."""

    name: str

    def read(self, after: Offsets | None = None) -> DataFrame:
        """Read all retained messages, or only those after the given per-partition offsets."""
        messages_df = self._scan(after or {})
        if not after:
            return messages_df
        # Plain comparisons allow predicate pushdown, unlike a per-row offset lookup.
        predicate = " OR ".join(
            f"(msg_partition = {partition_id:d} AND msg_offset > {offset:d}L)"
            for partition_id, offset in after.items()
        )
        return messages_df.filter(
            F.expr(predicate) | ~F.col("msg_partition").isin(list(after))
        )

    def publish(self, quotes_df: DataFrame, token: str | None = None) -> int:
        """Publish one message per quote and return the number sent."""
        sent_count = self._send(quotes_df.select(json_encode().alias("value")), token)
        log.info("Sent %d messages to %s", sent_count, self.name)
        return sent_count

    @abstractmethod
    def read_stream(self) -> DataFrame:
        """Read retained and new messages as a stream."""

    @abstractmethod
    def _scan(self, after: Offsets) -> DataFrame:
        """Read all messages after the given offsets. May also return earlier messages."""

    @abstractmethod
    def _send(self, values_df: DataFrame, token: str | None) -> int:
        """Append ``values_df`` and return the count, unless ``token`` identifies it as a replay."""


class KafkaTopic(Topic):
    """A Kafka topic with at-least-once publishing. Requires the ``spark-sql-kafka`` package.

    ``options`` are passed through to the connector (``minPartitions``, ``maxOffsetsPerTrigger``,
    ``kafka.security.protocol``, ...). If the number of ``partitions`` is set, incremental reads
    seek to their offsets instead of scanning and filtering out earlier messages.
    """

    def __init__(
        self,
        spark: SparkSession,
        brokers: str = DEFAULT_BROKERS,
        name: str = DEFAULT_TOPIC,
        options: Mapping[str, str] | None = None,
        partitions: int | None = None,
    ):
        self.spark = spark
        self.name = name
        self._options = {"kafka.bootstrap.servers": brokers, **(options or {})}
        self._partitions = partitions

    def read_options(self, after: Offsets | None = None) -> dict[str, str]:
        """Build options to read from the earliest offset or past ``after``, allowing data loss."""
        starting_offsets = "earliest"
        if after and self._partitions:
            partition_offsets = {
                partition_id: (
                    after[partition_id] + 1
                    if partition_id in after
                    else _KAFKA_EARLIEST
                )
                for partition_id in range(self._partitions)
            }
            starting_offsets = json.dumps({self.name: partition_offsets})
        defaults = {
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "failOnDataLoss": "false",
            # Maintain read parallelism when the topic has few partitions or is skewed.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
        return defaults | self._options

    def write_options(self) -> dict[str, str]:
        """Build producer options: acks from all replicas, a ten-second timeout and five retries."""
        defaults = {
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.retries": "5",
            "kafka.request.timeout.ms": "10000",
        }
        return defaults | self._options

    def read_stream(self) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(**self.read_options())
        return from_kafka_columns(reader.load())

    def _scan(self, after: Offsets) -> DataFrame:
        if after and not self._partitions:
            log.warning(
                "Reading all of %s again: set topic-partitions to seek instead",
                self.name,
            )
        options = self.read_options(after)
        log.info("Reading Kafka with %s", redact(options))
        return from_kafka_columns(
            self.spark.read.format("kafka").options(**options).load()
        )

    def _send(self, values_df: DataFrame, token: str | None) -> int:
        # The connector's job reports no observed metrics, so ObservedCounts would block forever.
        with cached(values_df):
            values_df.write.format("kafka").options(**self.write_options()).mode(
                "append"
            ).save()
            return values_df.count()


def from_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    """Rename and select Kafka source columns to match the ``MESSAGES`` schema."""
    column_mapping = {
        "offset": "msg_offset",
        "partition": "msg_partition",
        "timestampType": "timestamp_type",
    }
    return kafka_df.withColumnsRenamed(column_mapping).select(*schemas.MESSAGES.names)


class ParquetTopic(Topic):
    """A Parquet-backed topic for archives, backfills and running without a broker.

    Supports one publisher at a time. Each write task appends to the topic partition matching its
    Spark partition ID, so offsets are contiguous without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str = DEFAULT_TOPIC,
        max_batch_bytes: int | None = None,
    ):
        self.name = name
        self._folder = ParquetFolder(spark, path, schemas.MESSAGES)
        self._max_batch_bytes = max_batch_bytes
        self._last_append: tuple[dict[int, int], list[str]] | None = None

    def create(self) -> None:
        """Create the topic folder so it can be read before any message is published."""
        self._folder.location.make_folder()

    def read_stream(self) -> DataFrame:
        return self._folder.read_stream(self._max_batch_bytes).select(
            *schemas.MESSAGES.names
        )

    def _scan(self, after: Offsets) -> DataFrame:
        return self._folder.read().select(*schemas.MESSAGES.names)

    def _send(self, values_df: DataFrame, token: str | None) -> int:
        partition_id = F.spark_partition_id()
        last_offsets = self._last_offsets()
        next_offset = F.coalesce(offset_for(partition_id, last_offsets) + 1, F.lit(0))
        row_number = F.monotonically_increasing_id().bitwiseAND(_ROW_NUMBER_MASK)
        metadata_columns = {
            "msg_offset": next_offset + row_number,
            "msg_partition": partition_id,
            "topic": F.lit(self.name),
            "key": F.lit(None).cast("binary"),
            "timestamp": period_start(F.current_timestamp(), timedelta(milliseconds=1)),
            "timestamp_type": F.lit(0),
        }
        observation = ObservedCounts(values_df, sent=F.count("*"))
        messages_df = observation.rows.withColumns(metadata_columns)
        self._last_append = None
        if token is None:
            self._folder.append(messages_df)
        elif (files := self._folder.append_once(messages_df, token)) is None:
            return 0
        elif files:
            self._last_append = last_offsets, files
        return observation.counts()["sent"]

    def _last_offsets(self) -> dict[int, int]:
        """Return each partition's latest offset. A running stream scans only its last batch."""
        if self._last_append is None:
            existing_df = self._folder.read_if_present()
            return get_latest_offsets(existing_df) if existing_df.inputFiles() else {}
        previous_offsets, files = self._last_append
        appended_df = self._folder.spark.read.schema(schemas.MESSAGES).parquet(*files)
        return previous_offsets | get_latest_offsets(appended_df)


def get_latest_offsets(messages_df: DataFrame) -> dict[int, int]:
    """Return the highest offset for each topic partition in ``messages_df``."""
    return dict(messages_df.groupBy("msg_partition").agg(F.max("msg_offset")).collect())
