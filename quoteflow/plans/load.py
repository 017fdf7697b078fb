"""Full loads from the topic into the price table."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow import schemas
from quoteflow.frames import ObservedCounts, with_costly_column
from quoteflow.functions.payloads import extract_extra_fields
from quoteflow.operators.ingest import (
    MESSAGE_ID_COLUMNS,
    LoadRules,
    is_valid,
    process_quotes,
)
from quoteflow.operators.monitor import preview
from quoteflow.sources.topic import Topic
from quoteflow.sources.warehouse import CatalogTable, PriceTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Counts of messages read, valid messages (symbol and positive price) and rows appended."""

    rows_read: int
    rows_valid: int
    rows_written: int


@dataclass(frozen=True)
class RunReport(LoadReport):
    """Load counts, plus the table's total and recently loaded row counts after the load."""

    table_rows: int
    record_count: int


def load_parsed(
    parsed: DataFrame,
    table: PriceTable,
    rules: LoadRules,
    extra_columns: Sequence[str] = (),
) -> LoadReport:
    """Validate parsed messages, add the load time and append them, keeping ``extra_columns``."""
    messages = ObservedCounts(
        parsed, rows_read=F.count("*"), rows_valid=F.count_if(is_valid())
    )
    rows = rules.price_rows(messages.rows, extra_columns)
    if rules.strict:
        rows_written = table.append_all_or_nothing(rows)
    else:
        appended = ObservedCounts(rows, written=F.count("*"))
        table.append(appended.rows)
        rows_written = appended.counts()["written"]
    report = LoadReport(**messages.counts(), rows_written=rows_written)
    log.info("%s", report)
    return report


def load_topic(
    topic: Topic, table: PriceTable, rules: LoadRules = LoadRules()
) -> LoadReport:
    """Append every loadable quote that the topic retains, in one pass and without a shuffle.

    Rerunning appends duplicates; use ``incremental`` or ``merge`` for idempotent loads.
    """
    return load_parsed(rules.parse(topic.read()), table, rules)


def load_with_extras(
    topic: Topic, table: CatalogTable, rules: LoadRules = LoadRules()
) -> LoadReport:
    """Load like ``load_topic``, keeping extra payload fields as ``volume`` and ``extras``.

    These columns are first added to the table schema if missing. They are null for existing rows
    and for rows from writers that still use the original five-column schema.
    """
    table.add_columns(schemas.EXTRA_COLUMNS)
    extra_fields = F.when(is_valid(), extract_extra_fields(F.col("value")))
    parsed = with_costly_column(rules.parse(topic.read()), "further", extra_fields)
    return load_parsed(
        parsed.select("*", "further.*"), table, rules, schemas.EXTRA_COLUMNS.names
    )


def scheduled_run(
    topic: Topic, table: PriceTable, rules: LoadRules = LoadRules()
) -> RunReport:
    """Ensure that the table exists, load the topic into it and report data freshness."""
    table.provision()
    load_report = load_topic(topic, table, rules)
    fresh_count = table.count_fresh(rules.as_of)
    report = RunReport(
        **asdict(load_report), table_rows=table.count(), record_count=fresh_count
    )
    log.info("%s", report)
    return report


def preview_load(
    topic: Topic, rules: LoadRules = LoadRules(), limit: int = 10
) -> DataFrame:
    """Return the first valid quotes in topic order, without applying transforms or writing."""
    quotes = process_quotes(
        rules.parse(topic.read()), rules.as_of, keep=MESSAGE_ID_COLUMNS
    )
    return preview(quotes, limit, order=MESSAGE_ID_COLUMNS)
