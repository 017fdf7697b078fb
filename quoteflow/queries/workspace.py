"""The snapshot reference time and isolated output locations for each run."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession

from quoteflow.session import work_folder
from quoteflow.sources.topic import ParquetTopic
from quoteflow.sources.warehouse import CatalogTable
from quoteflow.streaming.replay import Replay
from quoteflow.streaming.runner import StreamRun

# Default as-of time for snapshot queries, fixed so that runs are reproducible.
SNAPSHOT_TIME = datetime(2025, 3, 14, 20, tzinfo=UTC)


class Workspace:
    """A new folder in the shared folder, with a catalog namespace of the same name."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = work_folder(spark, "quoteflow")
        self.namespace = self.folder.rpartition("/")[2].replace("-", "_")
        self.stream_run = StreamRun(self.path("checkpoint"))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def price_table(self, as_of: datetime | None = None) -> CatalogTable:
        """Provision and return the workspace's price table, which is initially empty."""
        table = CatalogTable(
            self.spark, self.namespace, location=self.path("tables"), as_of=as_of
        )
        table.provision()
        return table

    def topic(self) -> ParquetTopic:
        """Create and return the workspace's topic, which is initially empty."""
        topic = ParquetTopic(self.spark, self.path("topic"))
        topic.create()
        return topic

    def replay(self, df: DataFrame, order_by: Column) -> Replay:
        """Prepare ``df`` for replay as a stream, ordered by ``order_by``."""
        return Replay(df, order_by, self.path("replays"))
