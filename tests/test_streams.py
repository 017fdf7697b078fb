"""Test how the streaming jobs handle late data, batch replays and shutdowns."""

import json
import os
import signal
import threading
import time
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quoteflow import schemas
from quoteflow.analytics.sketches import find_unloaded_quotes
from quoteflow.commands import TABLES_WITH_PARTS
from quoteflow.operators.series import MAX_PERIODS, find_covering_periods
from quoteflow.plans.load import load_topic
from quoteflow.sources import versioned
from quoteflow.sources.folders import ParquetFolder
from quoteflow.sources.versioned import VersionedTable
from quoteflow.streaming import alerts, load, monitors, prices
from quoteflow.streaming.publish import start_publisher
from quoteflow.streaming.runner import StreamRun, run_until_stopped, stop_after_batch
from tests.builders import (
    NOW,
    ScriptedTopic,
    at,
    bars,
    daily_bars,
    make_quote_payload,
    stopped_at,
    utc,
)
from tests.builders import make_prices_df as stored_rows
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture
def topic(spark, work):
    return ScriptedTopic(
        spark,
        work.path("messages"),
        make_quote_payload("A"),
        make_quote_payload("A"),
        b"junk",
    )


@pytest.fixture
def feed(spark, work):
    return ParquetFolder(spark, work.path("bars"), schemas.PRICE_BARS)


def delete_last_commit(config):
    """Delete the latest checkpoint commit to simulate a crash just after the batch's writes."""
    commits_dir = Path(config.checkpoint, "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_streaming_load_ingests_each_message_once_independently_of_batch_loads(
    topic, table, work
):
    def run_stream():
        load.start_load(topic.read_stream(), table, work.stream_run).awaitTermination()
        return table.read().count()

    load_topic(topic, table)
    assert [run_stream(), run_stream()] == [4, 4]
    delete_last_commit(work.stream_run)
    topic.add(make_quote_payload("ANCIENT", polled=utc("1970-01-01")))
    run_stream()
    assert run_stream() == 5


def test_new_checkpoint_reprocesses_messages(topic, table, work):
    for checkpoint in ("first", "second"):
        config = StreamRun(work.path(checkpoint))
        load.start_load(topic.read_stream(), table, config).awaitTermination()
    assert table.read().count() == 4


def test_dedup_compares_parsed_values_across_restarts(topic, table, work):
    reformatted = json.dumps(json.loads(make_quote_payload("A")), indent=1).encode()
    for payloads in (
        [],
        [
            reformatted,
            make_quote_payload("A", 2.0),
            make_quote_payload("A", label=None),
        ],
        [make_quote_payload(label=None)],
    ):
        topic.add(*payloads)
        load.start_dedup_load(
            topic.read_stream(), table, work.stream_run
        ).awaitTermination()
    stored_df = table.read().select("price", "market_timestamp")
    assert_same_rows(stored_df, [(1.5, "bar"), (2.0, "bar"), (1.5, None)])


@pytest.mark.parametrize(
    ("open_table", "start", "counter", "expected"),
    [
        (prices.latest_price_table, prices.start_latest_prices, "quotes_seen", 3),
        (prices.candle_table, prices.start_candles, "quotes", 3),
        (monitors.SessionTable, monitors.start_session_tracker, "quotes", 3),
        (monitors.quality_table, monitors.start_quality_monitor, "messages", 4),
    ],
)
def test_replayed_batch_is_counted_once(
    spark, topic, work, open_table, start, counter, expected
):
    def run_stream():
        sink = open_table(spark, work.path("live"))
        start(topic.read_stream(), sink, work.stream_run).awaitTermination()
        return sink

    run_stream()
    delete_last_commit(work.stream_run)
    run_stream()
    topic.add(make_quote_payload("A"))
    assert collect_rows(run_stream().read().select(counter)) == [(expected,)]


def run_with_batch_replay(config, start_query, append_input):
    """Run a stream, replay its last batch, then append new input and run it again."""
    start_query().awaitTermination()
    delete_last_commit(config)
    start_query().awaitTermination()
    append_input()
    start_query().awaitTermination()


def test_freshness_monitor_counts_replayed_batch_once(spark, table, work):
    sink = monitors.freshness_table(spark, work.path("live"))
    config = work.stream_run
    append_row = partial(table.append, stored_rows(spark, [("A", 1.0, NOW, None, NOW)]))
    append_row()
    start_query = partial(
        monitors.start_freshness_monitor, table.read_stream(), sink, config
    )
    run_with_batch_replay(config, start_query, append_row)
    assert collect_rows(sink.read().select("record_count")) == [(2,)] * 12


def test_bar_comparison_counts_replayed_batch_once(spark, topic, feed, work):
    sink = prices.comparison_table(spark, work.path("live"))
    config = work.stream_run
    feed.append(bars(spark, [("A", NOW, 1.5)]))
    start_query = partial(
        prices.start_bar_comparison,
        topic.read_stream(),
        feed.read_stream(),
        sink,
        config,
    )
    run_with_batch_replay(
        config, start_query, lambda: topic.add(make_quote_payload("A"))
    )
    assert collect_rows(prices.compare_quotes_to_bars(sink).select("quotes")) == [(3,)]


def test_close_move_alerts_count_replayed_batch_once(spark, topic, work):
    sink = alerts.close_move_table(spark, work.path("live"))
    config = work.stream_run
    previous_closes = alerts.build_previous_closes(daily_bars(spark, {"A": []}), ["A"])
    start_query = partial(
        alerts.start_close_move_alerts,
        topic.read_stream(),
        previous_closes,
        sink,
        config,
    )
    run_with_batch_replay(
        config, start_query, lambda: topic.add(make_quote_payload("A"))
    )
    assert collect_rows(sink.read().select("breaches")) == [(3,)]


@pytest.mark.parametrize(
    ("open_table", "start"),
    [
        (prices.candle_table, prices.start_candles),
        (monitors.SessionTable, monitors.start_session_tracker),
    ],
)
def test_one_late_quote_writes_one_row(spark, topic, work, open_table, start):
    sink = open_table(spark, work.path("live"))

    def count_rows_on_disk():
        files = Path(work.path("live")).rglob("*.parquet")
        return sum(pq.read_metadata(file).num_rows for file in files)

    topic.add(*(make_quote_payload(f"S{index}") for index in range(50)))
    start(topic.read_stream(), sink, work.stream_run).awaitTermination()
    sink.fold_parts()
    initial_count = count_rows_on_disk()
    topic.add(make_quote_payload("A"))
    start(topic.read_stream(), sink, work.stream_run).awaitTermination()
    assert count_rows_on_disk() == initial_count + 1
    reader = VersionedTable.for_reading(spark, work.path("live"), TABLES_WITH_PARTS)
    assert_same_rows(reader.read().select("quotes"), [(3,), *[(1,)] * 50])


def test_sparse_poll_hours_are_covered_within_max_periods(spark, table, work):
    topic = ScriptedTopic(spark, work.path("messages"))
    sparse_payloads = [
        make_quote_payload(polled=at(hours=-3 * index)) for index in range(100_000)
    ]
    for payloads in (sparse_payloads[::2], sparse_payloads):
        topic.add(*payloads)
        assert find_unloaded_quotes(topic.read(), table.read()).count() == 50_000
        load.start_dedup_load(
            topic.read_stream(), table, work.stream_run
        ).awaitTermination()
    assert table.read().count() == 100_000
    assert (
        len(find_covering_periods(table.read(), "timestamp", timedelta(hours=1))[0])
        <= MAX_PERIODS
    )


def test_late_quotes_update_candles_but_not_latest_price(spark, topic, work):
    candles = prices.candle_table(spark, work.path("candles"))
    latest_prices = prices.latest_price_table(spark, work.path("latest"))
    for second, price in ((90, 5.0), (70, 3.0), (80, 9.0)):
        topic.add(make_quote_payload("A", price, at(seconds=second)))
        for start_query, sink in (
            (prices.start_candles, candles),
            (prices.start_latest_prices, latest_prices),
        ):
            config = StreamRun(work.path(start_query.__name__))
            start_query(topic.read_stream(), sink, config).awaitTermination()
    assert_same_rows(
        candles.read().select("minute_start", "open", "high", "low", "close"),
        [(NOW, 1.5, 1.5, 1.5, 1.5), (at(minutes=1), 3.0, 9.0, 3.0, 5.0)],
    )
    assert collect_rows(latest_prices.read().select("price", "quotes_seen")) == [
        (5.0, 5)
    ]


@pytest.mark.parametrize("waiting_parts", [1, 2])
def test_late_quotes_merge_sessions_across_days(
    spark, work, monkeypatch, waiting_parts
):
    monkeypatch.setattr(versioned, "MAX_WAITING_PARTS", waiting_parts)
    topic = ScriptedTopic(spark, work.path("messages"))
    sessions = monitors.SessionTable(spark, work.path("sessions"))
    start_ts = utc("2025-03-10T23:58")

    def ingest_and_get_session_sizes(*minutes):
        topic.add(
            *(
                make_quote_payload(price=None, polled=start_ts + timedelta(minutes=m))
                for m in minutes
            )
        )
        stream_df = topic.read_stream()
        monitors.start_session_tracker(
            stream_df, sessions, work.stream_run
        ).awaitTermination()
        return sorted(row.quotes for row in sessions.read().select("quotes").collect())

    assert ingest_and_get_session_sizes() == []
    assert ingest_and_get_session_sizes(1, *range(3, 3003)) == [1, 3000]
    assert ingest_and_get_session_sizes(2) == [3002]
    assert ingest_and_get_session_sizes(0, -1.01) == [1, 3003]


def test_crash_between_alert_write_and_state_update_does_not_duplicate_alerts(
    spark, feed, work
):
    alert_sink = alerts.jump_alert_folder(spark, work.path("alerts"))
    state_table = alerts.last_bar_table(spark, work.path("memory"))

    def run_stream():
        stream_df = feed.read_stream()
        alerts.start_jump_alerts(
            stream_df, alert_sink, state_table, work.stream_run
        ).awaitTermination()

    feed.append(bars(spark, [("A", NOW, 100.0), ("A", NOW, 110.0)]))
    with stopped_at(VersionedTable, "fold"):
        run_stream()
    run_stream()
    feed.append(
        bars(
            spark, [("A", at(minutes=-1), 5.0), ("A", at(minutes=1), 55.0)], first_seq=2
        )
    )
    run_stream()
    assert_same_rows(
        alert_sink.read().select("seq", "previous_close"), [(1, 100.0), (3, 110.0)]
    )


def test_publisher_resends_unchanged_symbols_and_ignores_late_bars(spark, feed, work):
    topic = work.topic()

    def run_stream():
        start_publisher(
            feed.read_stream(), ["A", "B"], topic, work.stream_run
        ).awaitTermination()

    feed.append(bars(spark, [("A", NOW, 1.0), ("C", NOW, 1.0)]))
    run_stream()
    delete_last_commit(work.stream_run)
    run_stream()
    feed.append(bars(spark, [("A", at(minutes=-5), 9.0), ("B", NOW, 2.0)], first_seq=2))
    run_stream()
    published = [json.loads(message.value) for message in topic.read().collect()]
    assert sorted((q["symbol"], q["price"]) for q in published) == [
        ("A", 1.0),
        ("A", 1.0),
        ("B", 2.0),
    ]


def test_publisher_can_keep_polling_while_source_is_idle(spark, feed, work):
    topic = work.topic()
    config = StreamRun(work.path("progress"), timedelta(milliseconds=100))
    feed.append(bars(spark, [("A", NOW, 1.0)]))
    query = start_publisher(feed.read_stream(), ["A"], topic, config, while_idle=True)
    deadline = time.monotonic() + 60
    while len(query.recentProgress) < 3 and time.monotonic() < deadline:
        query.awaitTermination(0.1)
    stop_after_batch(query)
    assert topic.read().count() >= 3


def test_sigterm_stops_query_after_current_batch_commits(topic, work):
    batch_counts = []

    def write_batch_slowly(batch_df, _):
        threading.Timer(0.3, os.kill, (os.getpid(), signal.SIGTERM)).start()
        time.sleep(1.5)
        batch_counts.append(batch_df.count())

    config = StreamRun(work.path("progress"), timedelta(seconds=1))
    query = config.start(topic.read_stream(), write_batch_slowly)
    run_until_stopped(query)
    assert batch_counts == [3] and not query.isActive
    assert Path(work.path("progress"), "commits", "0").exists()
