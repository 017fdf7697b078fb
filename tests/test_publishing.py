"""Test polling price bars and publishing quotes to the topic."""

import json
import logging
import random
from collections import Counter
from itertools import pairwise
from unittest import mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from quoteflow.operators import feed
from quoteflow.plans import publish
from quoteflow.sources.dataset import Dataset
from quoteflow.sources.topic import KafkaTopic, ParquetTopic
from tests.builders import (
    NOW,
    at,
    bars,
    make_messages_df,
    make_prices_df,
    make_quote_payload,
)
from tests.compare import assert_same_rows, collect_rows


def test_publish_cycle_sends_latest_bars_as_is_and_reports_skipped_symbols(
    spark, work, caplog
):
    bar_rows = [
        ("REVISED", NOW, 1.0),
        ("REVISED", NOW, 2.675),
        ("REVISED", at(minutes=-1), 3.0),
        ("NULL", at(minutes=-2), 4.0),
        ("NULL", at(minutes=-1), None),
        ("STALE", at(hours=-24), 5.0),
        ("EARLY", at(minutes=1), 6.0),
        ("UNWATCHED", NOW, 7.0),
    ]
    watchlist = ["REVISED", "REVISED", "NULL", "STALE", "EARLY", "revised"]
    topic = work.topic()
    with caplog.at_level(logging.INFO, "quoteflow"):
        report = publish.publish_cycle(bars(spark, bar_rows), watchlist, topic, NOW)
    assert report.sent == 2 and "STALE" in caplog.text
    assert_same_rows(report.skipped, [("STALE",), ("EARLY",), ("revised",)])
    assert_same_rows(
        [json.loads(message.value).values() for message in topic.read().collect()],
        [
            ("REVISED", 2.67, "2025-03-14T20:00:00", "2025-03-14 16:00:00-04:00"),
            ("NULL", None, "2025-03-14T20:00:00", "2025-03-14 15:59:00-04:00"),
        ],
    )


def test_every_skipped_symbol_is_reported(spark, work, caplog):
    watchlist = [f"GONE{index}" for index in range(120)]
    bars_df = bars(spark, [])
    with caplog.at_level(logging.WARNING, "quoteflow"):
        publish.publish_cycle(bars_df, watchlist, work.topic(), NOW)
    assert "120 watched" in caplog.text and all(
        repr(symbol) in caplog.text for symbol in watchlist
    )
    publish.publish_cycle(
        bars_df, watchlist, work.topic(), NOW, skipped_path=work.path("skipped")
    )
    assert_same_rows(spark.read.parquet(work.path("skipped")), zip(watchlist))


def test_gap_backfill_matches_reference_implementation(spark, work):
    rng = random.Random(0)
    # Map each symbol to (stored quote times in seconds, bar times in minutes), relative to NOW.
    feeds = {
        "FIRST_MINUTE": ([5, 125], [0, 1]),
        "EPOCH": ([-int(NOW.timestamp()), 300], range(5)),
        "AHEAD": ([3000, 9000], range(200)),
    }
    for symbol in "ABC":
        feeds[symbol] = sorted(rng.sample(range(4000), 45)), rng.sample(range(70), 50)
    expected = [
        (
            symbol,
            at(seconds=poll_second).replace(tzinfo=None).isoformat(),
            poll_second // 60,
        )
        for symbol, (seconds, minutes) in feeds.items()
        for start, end in pairwise(seconds)
        if start >= 0 and end - start > 60
        for poll_second in range(start + 10, min(end, 3601), 10)
        if poll_second // 60 in minutes
    ]
    price_rows = [
        (symbol, 1.0, at(seconds=n))
        for symbol, (seconds, _) in feeds.items()
        for n in seconds
    ]
    bar_rows = [
        (symbol, at(minutes=n), n)
        for symbol, (_, minutes) in feeds.items()
        for n in minutes
    ]
    sources = (make_prices_df(spark, price_rows), bars(spark, bar_rows))
    topic = work.topic()
    publish.publish_missed_polls(*sources, topic, as_of=at(hours=1))
    published = [json.loads(message.value) for message in topic.read().collect()]
    assert sorted(
        (q["symbol"], q["timestamp"], q["price"]) for q in published
    ) == sorted(expected)
    counts = Counter(q["symbol"] for q in published)
    assert (counts["FIRST_MINUTE"], counts["EPOCH"], counts["AHEAD"]) == (11, 0, 60)


def test_gap_backfill_is_clamped_to_lookback_window(spark, work):
    gap_starts = {"JUST_BEFORE": at(days=-30, minutes=-2), "LONG_BEFORE": at(days=-400)}
    gap_end = at(days=-30, minutes=2)
    price_rows = [
        (symbol, 1.0, poll_ts)
        for symbol, start in gap_starts.items()
        for poll_ts in (start, gap_end)
    ]
    bar_rows = [
        (symbol, at(days=-30, minutes=n), 2.0)
        for symbol in gap_starts
        for n in range(-2, 3)
    ]
    topic = work.topic()
    publish.publish_missed_polls(
        make_prices_df(spark, price_rows), bars(spark, bar_rows), topic, as_of=NOW
    )
    published = [json.loads(message.value) for message in topic.read().collect()]
    assert sorted((q["symbol"], q["timestamp"]) for q in published) == [
        (symbol, at(days=-30, seconds=poll_second).replace(tzinfo=None).isoformat())
        for symbol in gap_starts
        for poll_second in range(0, 120, 10)
    ]


def test_each_watchlist_symbol_is_quoted_or_missing(spark, snapshot):
    dataset = Dataset(spark, snapshot)
    quoted_df = feed.poll_quotes(dataset.price_bars, dataset.watchlist, NOW).select(
        "symbol"
    )
    missing_df = feed.find_missing_symbols(
        dataset.price_bars, dataset.watchlist, NOW
    ).select("symbol")
    assert_same_rows(quoted_df.union(missing_df), dataset.watchlist.distinct())


def test_backfill_matches_individual_polls_and_can_be_split_by_time_range(spark):
    bars_df = bars(
        spark, [("A", at(seconds=s), float(s)) for s in (-86_380, 41, 42, 50, 70)]
    )

    def backfill(start, end):
        snapshots_df = feed.build_poll_snapshots(
            bars_df, ["A"], at(seconds=start), at(seconds=end)
        )
        return collect_rows(feed.build_quotes(snapshots_df, F.col("poll_ts")))

    polls = [
        collect_rows(feed.poll_quotes(bars_df, ["A"], at(seconds=s)))
        for s in range(0, 65, 10)
    ]
    assert [len(quotes) for quotes in polls] == [1, 1, 0, 0, 0, 1, 1]
    assert_same_rows(backfill(0, 65), sum(polls, []))
    assert_same_rows(
        backfill(0, 50) + backfill(50, 65) + backfill(70, 70), backfill(0, 65)
    )


def test_offsets_are_contiguous_across_publishes(spark, work):
    topic = work.topic()
    bars_df = bars(spark, [("A", NOW, 1.0)] * 30)
    assert [publish.replay_bars(bars_df.repartition(n), topic) for n in (2, 3, 1)] == [
        30
    ] * 3
    partitions = (
        topic.read()
        .groupBy("msg_partition")
        .agg(F.collect_list("msg_offset"))
        .collect()
    )
    assert len(partitions) == 3
    assert all(
        sorted(offsets) == list(range(len(offsets))) for _, offsets in partitions
    )


def test_reading_missing_topic_raises(spark, work):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        ParquetTopic(spark, work.path("misspelt")).read()


def test_kafka_reads_from_earliest_offsets_and_tolerates_data_loss(spark):
    expected_df = make_messages_df(spark, [make_quote_payload()])
    column_mapping = {"msg_offset": "offset", "msg_partition": "partition"}
    kafka_df = expected_df.withColumnsRenamed(
        column_mapping | {"timestamp_type": "timestampType"}
    )
    session = mock.Mock()
    reader = session.read.format.return_value
    reader.options.return_value.load.return_value = kafka_df
    assert_same_rows(
        KafkaTopic(session, options={"minPartitions": "64"}).read(), expected_df
    )
    session.read.format.assert_called_once_with("kafka")
    assert reader.options.call_args.kwargs == {
        "kafka.bootstrap.servers": "kafka:9092",
        "subscribe": "stock_prices",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "minPartitions": "64",
    }


def test_kafka_resumes_after_saved_offsets_and_requires_all_acks(spark):
    topic = KafkaTopic(spark, name="quotes", partitions=2)
    starting_offsets = json.loads(topic.read_options(after={1: 41})["startingOffsets"])
    assert starting_offsets == {"quotes": {"0": -2, "1": 42}}
    expected_options = {"topic": "quotes", "kafka.acks": "all", "kafka.retries": "5"}
    assert expected_options.items() <= topic.write_options().items()


def test_kafka_warns_when_it_cannot_seek(caplog):
    with caplog.at_level(logging.WARNING, "quoteflow"):
        KafkaTopic(mock.MagicMock())._scan(after={0: 41})
    assert "topic-partitions" in caplog.text


def test_publishing_to_kafka_returns_message_count(spark):
    with mock.patch.object(DataFrameWriter, "save") as mock_save:
        assert (
            publish.replay_bars(bars(spark, [("A", NOW, 1.0)] * 3), KafkaTopic(spark))
            == 3
        )
    mock_save.assert_called_once()
