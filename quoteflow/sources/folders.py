"""Append-only folders of Parquet files."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quoteflow.frames import as_struct, empty_frame, cast_to_schema
from quoteflow.session import session_setting
from quoteflow.sources.files import Location


def timestamp_statistics(spark: SparkSession) -> AbstractContextManager[None]:
    """Write timestamps as 64-bit microseconds within this context.

    Spark's default, INT96, has no column statistics, which prevents data skipping on time filters.
    """
    return session_setting(
        spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    )


def write_parquet(
    df: DataFrame, target: Location, partition_by: Sequence[str] = ()
) -> None:
    """Append ``df`` to ``target`` as Parquet.

    Partitioned writes are rebalanced first: small partitions get one file instead of one per task,
    while large partitions are still split across tasks.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    with timestamp_statistics(df.sparkSession):
        df.write.mode("append").partitionBy(*partition_by).parquet(target.uri)


class ParquetFolder:
    """A plain Parquet folder with a declared schema, readable by any engine."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.location = Location(spark, path)
        self.schema = as_struct(schema)
        self.partition_by = tuple(partition_by)

    def read(self) -> DataFrame:
        """Read all rows. Fails if the folder does not exist."""
        return self.spark.read.schema(self.schema).parquet(self.location.uri)

    def read_if_present(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the folder does not exist."""
        return (
            self.read()
            if self.location.exists()
            else empty_frame(self.spark, self.schema)
        )

    def read_stream(self, max_batch_bytes: int | None = None) -> DataFrame:
        """Read existing and new files as a stream."""
        reader = self.spark.readStream.schema(self.schema)
        if max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        return reader.parquet(self.location.uri)

    def append(self, df: DataFrame, token: str | None = None) -> bool:
        """Append ``df`` once per idempotency ``token`` and return whether it was evaluated."""
        if token is not None:
            return self.append_once(df, token) is not None
        write_parquet(cast_to_schema(df, self.schema), self.location, self.partition_by)
        return True

    def append_once(self, df: DataFrame, token: str) -> list[str] | None:
        """Append ``df`` and return the new file paths, or ``None`` if ``token`` was already used.

        Safe to retry after a failure at any point: rows are written to a hidden staging folder,
        and the files are moved into place only once that write is complete.
        """
        staging_root = self.location / f"_appends/{token}"
        for name in staging_root.names():
            if (staging_root / f"{name}/_SUCCESS").exists():
                (staging_root / name).move_files_into(self.location)
                return None
        staging_folder = staging_root.new_folder()
        write_parquet(
            cast_to_schema(df, self.schema), staging_folder, self.partition_by
        )
        success_marker = staging_folder / "_SUCCESS"
        if not success_marker.exists():
            success_marker.create_json({})
        return staging_folder.move_files_into(self.location)
