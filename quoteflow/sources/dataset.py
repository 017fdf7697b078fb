"""A snapshot of all tables, stored as a folder with one ``NAME.parquet`` or ``NAME`` per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quoteflow import schemas
from quoteflow.sources.files import Location
from quoteflow.sources.topic import ParquetTopic
from quoteflow.sources.warehouse import current_folder


@dataclass(frozen=True)
class Dataset:
    """Read-only access to the tables in ``folder``, each with its declared schema."""

    spark: SparkSession
    folder: str

    @property
    def watchlist(self) -> DataFrame:
        """The symbols to poll. Manually maintained, so it contains duplicates and typos."""
        return self._read("watchlist", schemas.WATCHLIST)

    @property
    def price_bars(self) -> DataFrame:
        """Raw minute bars. The latest revision of a bar has the highest ``seq``."""
        return self._read("price_bars", schemas.PRICE_BARS)

    @property
    def daily_bars(self) -> DataFrame:
        """Split-adjusted daily bars, with revisions ordered by ``seq``."""
        return self._read("daily_bars", schemas.DAILY_BARS)

    @property
    def topic(self) -> ParquetTopic:
        """The quote topic."""
        return ParquetTopic(self.spark, self._path("quote_messages"))

    @property
    def quote_messages(self) -> DataFrame:
        """The raw messages retained in the topic."""
        return self.topic.read()

    @property
    def stock_prices(self) -> DataFrame:
        """The price table, which contains many duplicates from reloads and retries."""
        return self._read("stock_prices", schemas.PRICES)

    @property
    def load_runs(self) -> DataFrame:
        """The scheduler's load run history."""
        return self._read("load_runs", schemas.LOAD_RUNS)

    def _path(self, table_name: str) -> str:
        folder = Location(self.spark, self.folder)
        parquet_path = folder / f"{table_name}.parquet"
        return (
            parquet_path
            if parquet_path.exists()
            else current_folder(folder / table_name)
        ).uri

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table_name))
