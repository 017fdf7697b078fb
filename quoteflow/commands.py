"""CLI commands. Each one wires a job to the sources configured in the settings."""

import argparse
import json
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quoteflow import schemas
from quoteflow.frames import report_frame
from quoteflow.operators.feed import Watchlist
from quoteflow.operators.ingest import LoadRules
from quoteflow.plans import (
    incremental,
    load,
    maintenance,
    merge,
    publish,
    quarantine,
    raw_archive,
)
from quoteflow.plans.curate import CurationRules, curate, rejected_prices_table
from quoteflow.plans.deploy import deploy
from quoteflow.plans.upkeep import CycleReport, TableMaintenance
from quoteflow.queries.catalog import discover_snapshot_queries
from quoteflow.settings import Settings, duration, instant
from quoteflow.sources.folders import ParquetFolder
from quoteflow.sources.topic import Topic
from quoteflow.sources.versioned import VersionedTable
from quoteflow.sources.warehouse import CatalogTable, PriceTable, run_sql
from quoteflow.streaming import alerts, monitors, prices
from quoteflow.streaming.load import start_dedup_load, start_load
from quoteflow.streaming.publish import start_publisher
from quoteflow.streaming.runner import StreamRun

Argument = tuple[str, dict[str, Any]]


@dataclass
class Job:
    """Context for a single command invocation. Sources are opened lazily."""

    spark: SparkSession
    settings: Settings
    args: argparse.Namespace

    @cached_property
    def topic(self) -> Topic:
        return self.settings.open_topic(self.spark)

    @cached_property
    def table(self) -> PriceTable:
        return self.settings.open_table(self.spark)

    @property
    def catalog_table(self) -> CatalogTable:
        if not isinstance(self.table, CatalogTable):
            raise ValueError(
                f"{self.args.command} needs a price table in Spark's catalog"
            )
        return self.table

    @cached_property
    def bars(self) -> ParquetFolder:
        return self.settings.open_bars(self.spark)

    @cached_property
    def bar_stream(self) -> DataFrame:
        return self.bars.read_stream(self.settings.max_batch_bytes)

    @cached_property
    def watchlist(self) -> Watchlist:
        return self.settings.read_watchlist(self.spark)

    @property
    def as_of(self) -> datetime | None:
        return self.settings.as_of

    @property
    def rules(self) -> LoadRules:
        return self.settings.load_rules

    @property
    def stream_run(self) -> StreamRun:
        return StreamRun(
            self.args.checkpoint, None if self.args.catch_up else self.settings.period
        )


@dataclass(frozen=True)
class Command:
    run: Callable[[Job], object]
    arguments: tuple[Argument, ...]


COMMANDS: dict[str, Command] = {}


def command(name: str, *arguments: Argument) -> Callable:
    def register(handler: Callable[[Job], object]) -> Callable[[Job], object]:
        COMMANDS[name] = Command(handler, arguments)
        return handler

    return register


def argument(flag: str, help_text: str, **options: Any) -> Argument:
    return flag, {"help": help_text, **options}


def boolean_flag(flag: str, help_text: str) -> Argument:
    return argument(flag, help_text, action="store_true")


STORE_ARG = argument(
    "--store", "folder of the table that this job maintains", required=True
)
STREAM_ARGS = (
    argument(
        "--checkpoint", "folder in which the stream keeps its progress", required=True
    ),
    boolean_flag(
        "--catch-up", "process what is there and end, instead of running continuously"
    ),
)


@command("provision")
def provision(job: Job) -> None:
    """Create the namespace and the price table if they do not exist."""
    job.table.provision()


@command("deploy", argument("stored", "Parquet folder of the price rows to move in"))
def deploy_table(job: Job) -> DataFrame:
    """Provision a new warehouse, migrate existing rows and load the topic, with counts per step."""
    existing_df = ParquetFolder(job.spark, job.args.stored, schemas.PRICES).read()
    return deploy(job.settings, existing_df, job.topic)


@command("publish")
def publish_once(job: Job) -> DataFrame:
    """Publish the latest close for each watchlist symbol, and list the symbols without one."""
    bars = job.bars.read()
    lookback = job.settings.lookback
    return publish.publish_cycle(
        bars, job.watchlist, job.topic, job.as_of, lookback
    ).skipped


@command(
    "publish-stream",
    *STREAM_ARGS,
    boolean_flag("--only-new-bars", "stay silent while no bars arrive"),
)
def publish_stream(job: Job) -> StreamingQuery:
    """Continuously publish the latest close for each watchlist symbol, once per period."""
    bars = job.bar_stream
    publish_when_idle = not job.args.only_new_bars
    return start_publisher(
        bars, job.watchlist, job.topic, job.stream_run, job.as_of, publish_when_idle
    )


@command(
    "backfill",
    argument("start", "the first poll", type=instant),
    argument("end", "the time before which polls end", type=instant),
)
def backfill(job: Job) -> int:
    """Backfill the topic with the polls missed during an outage."""
    time_range = (job.args.start, job.args.end)
    poll_settings = (job.settings.period, job.settings.lookback)
    return publish.publish_polls(
        job.bars.read(), job.watchlist, job.topic, *time_range, *poll_settings
    )


@command(
    "fill-gaps",
    argument(
        "--horizon", "how far back to look", type=duration, default=publish.GAP_HORIZON
    ),
)
def fill_gaps(job: Job) -> int:
    """Publish the polls that have bar data but are missing from the price table."""
    sources = (job.table.read(), job.bars.read())
    search_window = (job.as_of, job.args.horizon)
    return publish.publish_missed_polls(
        *sources, job.topic, job.settings.period, *search_window
    )


@command("replay-bars")
def replay_bars(job: Job) -> int:
    """Replay the stored bars to the topic, one quote per bar."""
    return publish.replay_bars(job.bars.read(), job.topic)


@command("preview")
def preview(job: Job) -> DataFrame:
    """Show the schema and the first quotes that a load would process."""
    return load.preview_load(job.topic, job.rules)


@command("load")
def load_all(job: Job) -> load.LoadReport:
    """Append the whole topic to the price table."""
    return load.load_topic(job.topic, job.table, job.rules)


@command("load-extras")
def load_extras(job: Job) -> load.LoadReport:
    """Append the whole topic with its extra fields, evolving the price table schema if needed."""
    return load.load_with_extras(job.topic, job.catalog_table, job.rules)


@command("run")
def scheduled_run(job: Job) -> load.RunReport:
    """Provision, load the whole topic and check freshness."""
    return load.scheduled_run(job.topic, job.table, job.rules)


@command("publish-and-run", argument("--polls", "number of polls", type=int, default=1))
def publish_and_run(job: Job) -> load.RunReport:
    """Run end to end: publish the latest polls, then provision, load and check freshness."""
    poll_settings = job.settings.period, job.settings.lookback
    return publish.publish_and_load(
        job.bars.read(),
        job.watchlist,
        job.topic,
        job.table,
        job.rules,
        job.args.polls,
        *poll_settings,
    )


@command(
    "load-new", argument("--progress", "folder of the saved offsets", required=True)
)
def load_new(job: Job) -> list[incremental.PartitionLoad]:
    """Incrementally append new messages, resuming from the offsets saved by earlier runs."""
    return incremental.load_new_messages(
        job.topic, job.table, job.args.progress, job.rules
    )


@command(
    "load-stream",
    *STREAM_ARGS,
    boolean_flag("--dedup", "store each distinct quote only once"),
)
def load_stream(job: Job) -> StreamingQuery:
    """Append quotes to the price table as they arrive."""
    job.table.provision()
    start_query = start_dedup_load if job.args.dedup else start_load
    return start_query(job.topic.read_stream(), job.table, job.stream_run, job.rules)


@command("load-with-quarantine", STORE_ARG)
def load_with_quarantine(job: Job) -> load.LoadReport:
    """Append the whole topic, and quarantine invalid messages with their rejection reason."""
    quarantine_table = quarantine.quarantine_table(job.spark, job.args.store)
    return quarantine.load_with_quarantine(
        job.topic, job.table, quarantine_table, job.rules
    )


@command("repair", STORE_ARG)
def repair(job: Job) -> DataFrame:
    """Move recoverable messages from quarantine to the price table."""
    quarantine_table = quarantine.quarantine_table(job.spark, job.args.store)
    return quarantine.recover_quarantined(quarantine_table, job.table, job.rules)


@command("freshness")
def freshness(job: Job) -> DataFrame:
    """Count the rows loaded in the last hour."""
    return report_frame(
        job.spark, [[job.table.count_fresh(job.as_of)]], "record_count BIGINT"
    )


@command(
    "sql",
    argument("statement", "a statement, in which :name marks a parameter"),
    argument("--parameters", "their values, as a JSON object", type=json.loads),
)
def sql(job: Job) -> DataFrame:
    """Run SQL against the price table."""
    return run_sql(
        job.table.read(), job.args.statement, job.args.parameters, job.settings.table
    )


@command(
    "store-by-day",
    STORE_ARG,
    boolean_flag("--keyed", "keep one row per symbol and poll time"),
)
def store_by_day(job: Job) -> None:
    """Copy the price table into a day-partitioned store for merge, reload-day and archive."""
    prices_df = (
        merge.deduplicate_by_quote_key(job.table.read())
        if job.args.keyed
        else job.table.read()
    )
    merge.partitioned_prices_table(job.spark, job.args.store).replace(prices_df)


@command("merge", STORE_ARG)
def merge_topic(job: Job) -> None:
    """Upsert the topic into a keyed price store."""
    merge.merge_topic(
        job.topic, merge.partitioned_prices_table(job.spark, job.args.store), job.rules
    )


@command("merge-bars", STORE_ARG)
def merge_bars(job: Job) -> None:
    """Upsert a batch of minute bars into a store of current bars."""
    merge.merge_bars(
        job.bars.read(), merge.partitioned_bars_table(job.spark, job.args.store)
    )


@command("compact", STORE_ARG)
def compact(job: Job) -> None:
    """Write a deduplicated copy of the price table."""
    maintenance.compact(
        job.table.read(), maintenance.compacted_prices_table(job.spark, job.args.store)
    )


@command(
    "reload-day",
    STORE_ARG,
    argument("day", "the UTC date to rebuild", type=date.fromisoformat),
)
def reload_day(job: Job) -> None:
    """Overwrite one day of a price store with the quotes the topic still retains for that day."""
    store = merge.partitioned_prices_table(job.spark, job.args.store)
    maintenance.reload_day(job.topic, store, job.args.day, job.rules)


ARCHIVE_ARGS = (
    argument("archive", "folder that takes the old quotes"),
    argument(
        "--keep", "how long quotes stay out of the archive", type=duration, default="7d"
    ),
)


@command("upkeep", *ARCHIVE_ARGS)
def upkeep(job: Job) -> CycleReport:
    """Load the topic, deduplicate the price table and archive its old quotes."""
    table_maintenance = TableMaintenance(
        job.catalog_table, job.args.archive, job.args.keep
    )
    return table_maintenance.run_cycle(job.topic, job.rules)


@command(
    "curate", STORE_ARG, argument("quarantine", "folder that takes the other rows")
)
def curate_prices(job: Job) -> None:
    """Write valid prices to a store, and quarantine all other rows with their rejection reason."""
    curated_table = merge.partitioned_prices_table(job.spark, job.args.store)
    rejected_table = rejected_prices_table(job.spark, job.args.quarantine)
    curate(job.table.read(), curated_table, rejected_table, CurationRules(job.as_of))


@command("archive", STORE_ARG, *ARCHIVE_ARGS)
def archive(job: Job) -> None:
    """Move old quotes from a price store to an archive."""
    maintenance.archive_old_quotes(
        merge.partitioned_prices_table(job.spark, job.args.store),
        maintenance.price_archive(job.spark, job.args.archive),
        before=(job.as_of or datetime.now(UTC)) - job.args.keep,
    )


@command("archive-topic", argument("archive", "folder that takes the raw messages"))
def archive_topic(job: Job) -> None:
    """Save the raw messages that have not been archived yet."""
    raw_archive.archive_topic(
        job.topic, raw_archive.message_archive(job.spark, job.args.archive)
    )


TABLES_WITH_PARTS = (
    prices.candle_table,
    prices.comparison_table,
    monitors.SessionTable,
    alerts.close_move_table,
)


@command("show", STORE_ARG)
def show(job: Job) -> DataFrame:
    """Print the current rows of a store or live table, or export them with --output."""
    return VersionedTable.for_reading(
        job.spark, job.args.store, TABLES_WITH_PARTS
    ).read()


@command("superseded", STORE_ARG)
def superseded(job: Job) -> str:
    """List the folders of a store or live table that contain no current rows."""
    return "\n".join(
        VersionedTable.for_reading(job.spark, job.args.store).superseded_folders()
    )


TOPIC_TABLES = {
    "latest-prices": (prices.latest_price_table, prices.start_latest_prices),
    "candles": (prices.candle_table, prices.start_candles),
    "quality": (monitors.quality_table, monitors.start_quality_monitor),
    "sessions": (monitors.SessionTable, monitors.start_session_tracker),
}


@command(
    "track",
    argument("what", "the table to keep", choices=TOPIC_TABLES),
    STORE_ARG,
    *STREAM_ARGS,
)
def track(job: Job) -> StreamingQuery:
    """Continuously update a live table from the topic."""
    open_table, start_query = TOPIC_TABLES[job.args.what]
    return start_query(
        job.topic.read_stream(), open_table(job.spark, job.args.store), job.stream_run
    )


@command("track-freshness", STORE_ARG, *STREAM_ARGS)
def track_freshness(job: Job) -> StreamingQuery:
    """Record a history of the price table's last-hour row count."""
    history_table = monitors.freshness_table(job.spark, job.args.store)
    return monitors.start_freshness_monitor(
        job.table.read_stream(), history_table, job.stream_run
    )


@command("track-bars", STORE_ARG, *STREAM_ARGS)
def track_bars(job: Job) -> StreamingQuery:
    """Continuously compare the quote stream with the bar stream."""
    table = prices.comparison_table(job.spark, job.args.store)
    messages = job.topic.read_stream()
    return prices.start_bar_comparison(messages, job.bar_stream, table, job.stream_run)


@command(
    "alert-jumps",
    argument("alerts", "folder that takes the alerts"),
    STORE_ARG,
    *STREAM_ARGS,
)
def alert_jumps(job: Job) -> StreamingQuery:
    """Raise an alert whenever a symbol's latest close jumps."""
    alert_sink = alerts.jump_alert_folder(job.spark, job.args.alerts)
    last_bar_table = alerts.last_bar_table(job.spark, job.args.store)
    return alerts.start_jump_alerts(
        job.bar_stream, alert_sink, last_bar_table, job.stream_run
    )


@command("alert-close-moves", STORE_ARG, *STREAM_ARGS)
def alert_close_moves(job: Job) -> StreamingQuery:
    """Count the watchlist quotes that deviate from the previous daily close."""
    previous_closes = alerts.build_previous_closes(
        job.settings.read_daily_bars(job.spark), job.watchlist
    )
    table = alerts.close_move_table(job.spark, job.args.store)
    return alerts.start_close_move_alerts(
        job.topic.read_stream(), previous_closes, table, job.stream_run
    )


@command(
    "query",
    argument(
        "name",
        "one of: %(choices)s",
        choices=discover_snapshot_queries(),
        metavar="name",
    ),
    argument("snapshot", "folder with one NAME.parquet per table"),
)
def query(job: Job) -> DataFrame:
    """Run a report, model or simulation on a snapshot folder."""
    return discover_snapshot_queries()[job.args.name].run(
        job.spark, job.args.snapshot, job.as_of
    )
