"""Test batch job reruns and recovery from interrupted runs."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from quoteflow.operators.constraints import RequiredValueError
from quoteflow.operators.ingest import LoadRules
from quoteflow.operators.transforms import make_watchlist_filter, tidy_symbols
from quoteflow.plans import load, maintenance, merge, quarantine, raw_archive
from quoteflow.plans.incremental import PartitionLoad, load_new_messages
from quoteflow.sources.files import Journal, Location
from quoteflow.sources.folders import ParquetFolder
from quoteflow.sources.topic import ParquetTopic
from quoteflow.sources.versioned import VersionedTable
from quoteflow.sources.warehouse import CatalogTable
from quoteflow.streaming.load import start_dedup_load, start_load
from tests.builders import (
    NOW,
    ScriptedTopic,
    at,
    bars,
    make_messages_df,
    make_prices_df,
    make_quote_payload,
    stopped_at,
)
from tests.compare import assert_same_rows, collect_rows

# Synthetic payloads: three loadable, two repairable and two unrecoverable.
PAYLOADS = [
    make_quote_payload("A"),
    make_quote_payload("A"),
    make_quote_payload(" b", math.nan, at(days=-3000)),
    make_quote_payload("C", polled="soon"),
    make_quote_payload("D", "2.50"),
    make_quote_payload("E", 0),
    b"\x80 junk",
]


@pytest.fixture
def topic(spark, work):
    return ScriptedTopic(spark, work.path("topic"), *PAYLOADS)


def symbols(table):
    return sorted(row.symbol for row in table.read().select("symbol").collect())


def test_rerunning_full_load_duplicates_every_row(topic, table):
    assert load.load_topic(topic, table, LoadRules(NOW)) == load.LoadReport(7, 4, 3)
    first_run_rows = collect_rows(table.read())
    assert load.scheduled_run(topic, table, LoadRules(NOW)) == load.RunReport(
        7, 4, 3, 6, 6
    )
    assert_same_rows(table.read(), first_run_rows * 2)


def test_load_assigns_same_processing_time_to_all_rows(topic, table):
    assert load.scheduled_run(topic, table).record_count == 3
    assert table.read().select("processing_time").distinct().count() == 1


def test_strict_load_rejects_entire_batch_on_invalid_timestamp(topic, table):
    with pytest.raises(RequiredValueError, match="timestamp"):
        load.load_topic(topic, table, LoadRules(strict=True))
    assert symbols(table) == []
    report = load.load_topic(
        topic, table, LoadRules(NOW, [make_watchlist_filter(["A"])], strict=True)
    )
    assert report == load.LoadReport(7, 4, 2)


def test_transforms_run_in_order_and_cannot_bypass_null_checks(topic, table):
    def nullify_price_for_a(df):
        return df.withColumn("price", F.when(F.col("symbol") != "A", F.col("price")))

    load.load_topic(
        topic, table, LoadRules(NOW, [make_watchlist_filter(["B"]), tidy_symbols])
    )
    assert symbols(table) == []
    load.load_topic(
        topic,
        table,
        LoadRules(
            NOW, [tidy_symbols, make_watchlist_filter(["A", "B"]), nullify_price_for_a]
        ),
    )
    assert symbols(table) == ["B"]


@pytest.fixture(
    params=["whole", "new", "quarantine", "stream", "dedup", "merge", "day"]
)
def any_load(request, spark, table, work):
    """For each load mode, provide a function that loads payloads and returns the stored rows."""
    prices_table = merge.partitioned_prices_table(spark, work.path("prices"))
    quarantine_table = quarantine.quarantine_table(spark, work.path("refused"))

    def run_load(payloads, rules):
        topic = ScriptedTopic(spark, work.path("topic"), *payloads)
        stream_args = topic.read_stream(), table, work.stream_run, rules
        loaders = {
            "whole": lambda: load.load_topic(topic, table, rules),
            "new": lambda: load_new_messages(
                topic, table, work.path("progress"), rules
            ),
            "quarantine": lambda: quarantine.load_with_quarantine(
                topic, table, quarantine_table, rules
            ),
            "stream": lambda: start_load(*stream_args).awaitTermination(),
            "dedup": lambda: start_dedup_load(*stream_args).awaitTermination(),
            "merge": lambda: merge.merge_topic(topic, prices_table, rules),
            "day": lambda: maintenance.reload_day(
                topic, prices_table, NOW.date(), rules
            ),
        }
        loaders[request.param]()
        return table.read().union(prices_table.read())

    return run_load


def test_all_load_modes_apply_load_rules(any_load):
    rules = LoadRules(
        at(hours=1),
        [tidy_symbols, make_watchlist_filter(["A"])],
        price_type=DoubleType(),
    )
    stored_df = any_load(
        [
            make_quote_payload(" a", 187.44),
            make_quote_payload("B"),
            make_quote_payload("A", polled=None),
        ],
        rules,
    )
    assert collect_rows(stored_df) == [("A", 187.44, NOW, "bar", at(hours=1))]


def test_all_load_modes_support_strict_validation(any_load):
    with pytest.raises(Exception, match="ull in required column timestamp"):
        any_load(
            [make_quote_payload(), make_quote_payload(polled=None)],
            LoadRules(strict=True),
        )


def test_scheduled_run_propagates_write_failure(topic, table):
    with stopped_at(CatalogTable, "_write"):
        load.scheduled_run(topic, table)


def test_incremental_load_reads_new_offsets_and_partitions(topic, table, work):
    def run_load():
        return load_new_messages(topic, table, work.path("progress"))

    assert run_load() == [PartitionLoad(0, 0, 6, 7, 3)]
    assert run_load() == []
    topic.add(b"junk")
    topic.add(make_quote_payload("F"), partition=5)
    assert run_load() == [PartitionLoad(0, 7, 7, 1, 0), PartitionLoad(5, 8, 8, 1, 1)]
    assert symbols(table) == [" b", "A", "A", "F"]


@pytest.mark.parametrize(
    "moment",
    [
        (Journal, "add"),
        (ParquetFolder, "append"),
        (Location, "rename", 2),
        (Journal, "add", 1),
    ],
)
def test_interrupted_incremental_load_writes_exactly_once(topic, table, work, moment):
    with stopped_at(*moment):
        load_new_messages(topic, table, work.path("progress"))
    topic.add(make_quote_payload("F"))
    load_new_messages(topic, table, work.path("progress"))
    assert symbols(table) == [" b", "A", "A", "F"]


def test_quarantine_stores_rejected_payloads_once(spark, topic, table, work):
    quarantine_table = quarantine.quarantine_table(spark, work.path("refused"))
    for _ in range(2):
        assert quarantine.load_with_quarantine(
            topic, table, quarantine_table
        ) == load.LoadReport(7, 4, 3)
    reasons = ["bad_timestamp", "no_price", "price_not_positive", "malformed"]
    expected = zip(PAYLOADS[3:], reasons, strict=True)
    assert_same_rows(quarantine_table.read().select("value", "reason"), expected)


def test_interrupted_quarantine_recovery_loads_each_message_once(
    spark, topic, table, work
):
    quarantine_table = quarantine.quarantine_table(spark, work.path("refused"))
    quarantine.load_with_quarantine(topic, table, quarantine_table)
    with stopped_at(VersionedTable, "replace"):
        quarantine.recover_quarantined(quarantine_table, table)
    assert quarantine.recover_quarantined(quarantine_table, table).count() == 2
    assert quarantine.recover_quarantined(quarantine_table, table).count() == 0
    assert symbols(table) == [" b", "A", "A", "C", "D"]
    assert_same_rows(
        quarantine_table.read().select("value", "timestamp"),
        [(p, NOW) for p in PAYLOADS[5:]],
    )


def test_merge_upserts_idempotently(spark, work):
    prices_table = merge.partitioned_prices_table(spark, work.path("prices"))
    initial_load_time = at(hours=-1)
    existing_rows = [
        ("SAME", math.nan, NOW, None, initial_load_time),
        ("FIXED", 1.0, NOW, "bar", initial_load_time),
    ]
    prices_table.replace(make_prices_df(spark, existing_rows))
    payloads = (
        make_quote_payload("SAME", math.nan, label=None),
        make_quote_payload("FIXED", 3),
        make_quote_payload("FIXED", 2),
        make_quote_payload("NEW"),
    )
    upserted_rows = [("FIXED", 2.0, NOW, "bar", NOW), ("NEW", 1.5, NOW, "bar", NOW)]
    topic = ScriptedTopic(spark, work.path("topic"), *payloads)
    for processing_time in (NOW, at(hours=1)):
        merge.merge_topic(topic, prices_table, LoadRules(processing_time))
        assert_same_rows(prices_table.read(), [existing_rows[0], *upserted_rows])


def test_merge_bars_handles_out_of_order_batches(spark, work):
    bars_table = merge.partitioned_bars_table(spark, work.path("bars"))
    older_df = bars(spark, [("A", NOW, 1.0), ("B", at(days=-1), 2.0)])
    newer_df = bars(spark, [("A", NOW, None)], first_seq=10)
    for batch_df in (newer_df, older_df, older_df):
        merge.merge_bars(batch_df, bars_table)
    merged_df = bars_table.read().select("symbol", "seq", "close")
    assert_same_rows(merged_df, [("A", 10, None), ("B", 1, 2.0)])


def test_in_place_compaction_preserves_duplicate_counts(spark, work):
    compacted_table = maintenance.compacted_prices_table(spark, work.path("prices"))
    duplicates = [
        ("A", math.nan, NOW, None, processing_time)
        for processing_time in (None, at(hours=1), NOW)
    ]
    maintenance.compact(make_prices_df(spark, duplicates), compacted_table)
    maintenance.compact(compacted_table.read(), compacted_table)
    assert_same_rows(compacted_table.read(), [("A", math.nan, NOW, None, NOW, 3)])


def test_reload_day_is_idempotent_and_can_clear_partition(spark, topic, work):
    prices_table = merge.partitioned_prices_table(spark, work.path("prices"))
    prices_table.replace(
        make_prices_df(
            spark,
            [(f"DAY{days_ago}", 1.0, at(days=-days_ago)) for days_ago in range(3)],
        )
    )
    for day in (date(2025, 3, 14), date(2025, 3, 14), date(2025, 3, 13)):
        maintenance.reload_day(topic, prices_table, day)
    assert symbols(prices_table) == ["A", "A", "DAY2"]


@pytest.mark.parametrize(
    "moment", [(ParquetFolder, "append"), (VersionedTable, "replace")]
)
def test_interrupted_archival_completes_on_retry_with_later_cutoff(spark, work, moment):
    live_table = merge.partitioned_prices_table(spark, work.path("live"))
    archive = maintenance.price_archive(spark, work.path("archive"))
    hour_offsets = {"OLD": -50, "EDGE": -2, "NEW": 0}
    live_table.replace(
        make_prices_df(
            spark,
            [(symbol, 1.0, at(hours=offset)) for symbol, offset in hour_offsets.items()]
            * 2,
        )
    )
    with stopped_at(*moment):
        maintenance.archive_old_quotes(live_table, archive, at(hours=-2))
    assert live_table.read().count() == 6
    for _ in range(2):
        maintenance.archive_old_quotes(live_table, archive, NOW)
    assert (symbols(live_table), symbols(archive)) == (
        ["NEW"] * 2,
        ["EDGE"] * 2 + ["OLD"] * 2,
    )


def test_raw_archive_retains_expired_messages_and_supports_replay(
    spark, topic, table, work
):
    archive = raw_archive.message_archive(spark, work.path("archive"))
    raw_archive.archive_topic(topic, archive)
    topic.add(None, make_quote_payload("F"), sent=at(days=-2))
    for source in (topic, topic, ScriptedTopic(spark, work.path("expired"))):
        raw_archive.archive_topic(source, archive)
    replay_topic = ParquetTopic(spark, work.path("archive"))
    assert_same_rows(replay_topic.read(), topic.read())
    assert load.load_topic(replay_topic, table) == load.LoadReport(9, 5, 4)


def test_raw_archive_detects_new_offsets_when_message_count_is_unchanged(spark, work):
    archive = raw_archive.message_archive(spark, work.path("archive"))
    for first_offset in (0, 1):
        topic_path = work.path(f"retained-{first_offset}")
        make_messages_df(spark, [make_quote_payload()] * 3, first_offset).write.parquet(
            topic_path
        )
        raw_archive.archive_topic(ParquetTopic(spark, topic_path), archive)
    assert_same_rows(archive.read().select("msg_offset"), spark.range(4))
