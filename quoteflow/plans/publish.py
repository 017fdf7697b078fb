"""Publish quotes derived from price bars to the topic."""

import logging
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.audits.loads import find_poll_gaps
from quoteflow.frames import materialize
from quoteflow.functions.times import as_of_timestamp, add_duration
from quoteflow.operators import feed
from quoteflow.operators.feed import LOOKBACK, POLL_PERIOD, Watchlist
from quoteflow.operators.ingest import LoadRules
from quoteflow.plans.load import RunReport, scheduled_run
from quoteflow.sources.folders import ParquetFolder
from quoteflow.sources.topic import Topic
from quoteflow.sources.warehouse import PriceTable

log = logging.getLogger(__name__)

# Polls older than this are not worth backfilling.
GAP_HORIZON = timedelta(days=30)

# Earlier timestamps indicate a clock error.
EARLIEST_POLL = datetime(2000, 1, 1, tzinfo=UTC)

_NAMES_PER_LOG_LINE = 50


@dataclass(frozen=True)
class CycleReport:
    """Number of messages sent in a cycle, and the watchlist symbols skipped for lack of data."""

    sent: int
    skipped: DataFrame


def publish_cycle(
    bars: DataFrame,
    watchlist: Watchlist,
    topic: Topic,
    as_of: datetime | None = None,
    lookback: timedelta = LOOKBACK,
    skipped_path: str | None = None,
) -> CycleReport:
    """Publish each watchlist symbol's latest close, and report every symbol without a recent bar.

    The number of skipped symbols is logged. The symbols themselves are written to ``skipped_path``
    if it is set, and logged otherwise.
    """
    quotes = materialize(feed.poll_quotes(bars, watchlist, as_of, lookback))
    sent_count = topic.publish(quotes)
    skipped = feed.watched_symbols(bars.sparkSession, watchlist).join(
        quotes, "symbol", "left_anti"
    )
    skipped = materialize(skipped)
    _report_skipped(skipped, skipped_path)
    return CycleReport(sent_count, skipped)


def _report_skipped(skipped: DataFrame, path: str | None) -> None:
    if not (count := skipped.count()):
        return
    log.warning(
        "No recent bars for %d watched symbols, listed in %s", count, path or "this log"
    )
    if path:
        ParquetFolder(skipped.sparkSession, path, skipped.schema).append(skipped)
        return
    symbols = (row.symbol for row in skipped.toLocalIterator())
    while batch := list(islice(symbols, _NAMES_PER_LOG_LINE)):
        log.warning("Skipped %s", batch)


def publish_polls(
    bars: DataFrame,
    watchlist: Watchlist,
    topic: Topic,
    start: datetime,
    end: datetime,
    period: timedelta = POLL_PERIOD,
    lookback: timedelta = LOOKBACK,
) -> int:
    """Publish one cycle's quotes for each poll in ``[start, end)`` and return the message count."""
    snapshots = feed.build_poll_snapshots(bars, watchlist, start, end, period, lookback)
    return topic.publish(feed.build_quotes(snapshots, F.col("poll_ts")))


def publish_missed_polls(
    prices: DataFrame,
    bars: DataFrame,
    topic: Topic,
    period: timedelta = POLL_PERIOD,
    as_of: datetime | None = None,
    horizon: timedelta = GAP_HORIZON,
) -> int:
    """Backfill gaps in each symbol's stored quotes by publishing quotes from the available bars.

    Only polls within ``horizon`` before ``as_of`` are published, even if their gap began earlier.
    Quotes timestamped before ``EARLIEST_POLL`` are ignored when detecting gaps.
    """
    now = as_of_timestamp(as_of)
    since = add_duration(now, -horizon)
    recent_bars = bars.filter(
        F.col("bar_ts").between(add_duration(since, -feed.BAR_LENGTH), now)
    )
    in_range_prices = prices.filter(
        F.col("timestamp") >= as_of_timestamp(EARLIEST_POLL)
    )
    gaps = find_poll_gaps(in_range_prices, recent_bars, period=period)
    polls = feed.find_missed_polls(recent_bars, gaps, period).filter(
        F.col("poll_ts").between(since, now)
    )
    return topic.publish(feed.build_quotes(polls, F.col("poll_ts")))


def replay_bars(bars: DataFrame, topic: Topic) -> int:
    """Publish every bar, including revisions, using ``bar_ts`` as the poll time."""
    return topic.publish(feed.build_quotes(bars, F.col("bar_ts")))


def publish_and_load(
    bars: DataFrame,
    watchlist: Watchlist,
    topic: Topic,
    table: PriceTable,
    rules: LoadRules = LoadRules(),
    polls: int = 1,
    period: timedelta = POLL_PERIOD,
    lookback: timedelta = LOOKBACK,
) -> RunReport:
    """Run end to end: publish ``polls`` cycles, then load the topic as of the last poll."""
    last_poll = rules.as_of or datetime.now(UTC)
    first_poll = last_poll - (polls - 1) * period
    publish_polls(
        bars, watchlist, topic, first_poll, last_poll + period, period, lookback
    )
    return scheduled_run(topic, table, replace(rules, as_of=last_poll))
