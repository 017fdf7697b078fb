"""Daily maintenance that limits the size of the main price table, which all loads append to."""

import logging
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow import schemas
from quoteflow.frames import cached
from quoteflow.functions.times import DAY, as_utc, as_of_timestamp, utc_date
from quoteflow.operators.ingest import LoadRules
from quoteflow.operators.series import prune_to_quote_periods
from quoteflow.plans.load import load_topic
from quoteflow.sources.files import Location, OwnedFolder
from quoteflow.sources.folders import ParquetFolder, timestamp_statistics
from quoteflow.sources.topic import Topic
from quoteflow.sources.warehouse import CatalogTable

log = logging.getLogger(__name__)

RETENTION = 7 * DAY


@dataclass(frozen=True)
class CycleReport:
    """Number of rows loaded in a cycle, and any superseded folder that its owner must delete."""

    rows_loaded: int
    superseded_folder: str | None


def deduplicate_prices(prices: DataFrame) -> DataFrame:
    """Deduplicate on the four quote fields, keeping the earliest row by load time (nulls last)."""
    load_time = F.col("processing_time")
    extra_columns = [
        name for name in prices.columns if name not in schemas.PRICES.names
    ]
    by_quote = prices.groupBy(*schemas.QUOTE_FIELDS)
    if not extra_columns:
        return by_quote.agg(F.min(load_time).alias("processing_time"))
    earliest = F.min(
        F.struct(load_time.isNull().alias("unstamped"), load_time, *extra_columns)
    )
    return (
        by_quote.agg(earliest.alias("first"))
        .select("*", "first.*")
        .select(*prices.columns)
    )


class TableMaintenance:
    """Loads and deduplicates ``table``, and archives quotes older than ``keep``.

    The remaining rows are written to a new folder, and the table switches to it atomically. The
    previous folder is deleted only if this instance created it. Otherwise it may contain unrelated
    files, so it is only reported. Pause other writers and the table's streams during a cycle.
    """

    def __init__(
        self, table: CatalogTable, archive_path: str, keep: timedelta = RETENTION
    ):
        self.table = table
        self.keep = keep
        self._archive_path = archive_path
        self._own_folder: OwnedFolder | None = None

    def archive(self) -> ParquetFolder:
        """Return the archive, with the table's columns and partitioned by ``quote_date``."""
        schema = _with_quote_date(self.table.read()).schema
        return ParquetFolder(
            self.table.spark, self._archive_path, schema, ["quote_date"]
        )

    def start_with(self, rows: DataFrame) -> None:
        """Seed an empty table, writing to a folder that the first cycle is allowed to delete."""
        self.table.provision()
        if not self.table.read().isEmpty():
            raise ValueError(f"{self.table.name} already holds rows")
        folder = self.table.folder()
        self._rewrite(rows, folder, folder.names())

    def run_cycle(self, topic: Topic, rules: LoadRules = LoadRules()) -> CycleReport:
        """Load, compact and archive. A cycle interrupted at any point is safe to retry.

        Rows are removed from the table only once archived, and no quote is archived twice.
        """
        now = as_utc(rules.as_of or datetime.now(UTC))
        self.table.provision()
        load_report = load_topic(topic, self.table, replace(rules, as_of=now))
        folder = self.table.folder()
        files = folder.names()
        is_expired = F.col("timestamp") < as_of_timestamp(now - self.keep)
        with cached(deduplicate_prices(self.table.read())) as deduplicated:
            self._add_to_archive(deduplicated.filter(is_expired))
            superseded_folder = self._rewrite(
                deduplicated.filter(~is_expired), folder, files
            )
        report = CycleReport(load_report.rows_written, superseded_folder)
        log.info("%s", report)
        return report

    def _add_to_archive(self, expired: DataFrame) -> None:
        archive = self.archive()
        archived = prune_to_quote_periods(archive.read_if_present(), expired).alias(
            "held"
        )
        join_conditions = [
            F.expr(f"old.{key} <=> held.{key}") for key in schemas.QUOTE_FIELDS
        ]
        archive.append(
            _with_quote_date(
                expired.alias("old").join(archived, join_conditions, "left_anti")
            )
        )

    def _rewrite(
        self, rows: DataFrame, folder: Location, expected_files: list[str]
    ) -> str | None:
        """Overwrite the table with ``rows``. Return the old ``folder`` URI if it still exists."""
        new_folder = self.table.rewrites().new_folder()
        try:
            with timestamp_statistics(rows.sparkSession):
                rows.write.parquet(new_folder.uri)
            if folder.names() != expected_files:
                raise RuntimeError(
                    f"Another writer changed {self.table.name}; run the cycle again"
                )
        except Exception:
            new_folder.remove()
            raise
        self.table.switch_to(new_folder)
        previous_owned_folder, self._own_folder = self._own_folder, new_folder
        if previous_owned_folder:
            previous_owned_folder.remove()
        return folder.uri if folder.exists() else None


def _with_quote_date(prices: DataFrame) -> DataFrame:
    return prices.withColumn("quote_date", utc_date("timestamp"))
