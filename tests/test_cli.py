"""Tests for settings and end-to-end CLI command execution."""

import os
from datetime import timedelta

import pytest

from quoteflow import commands, schemas
from quoteflow.cli import main
from quoteflow.plans import maintenance, merge
from quoteflow.settings import VARIABLE_PREFIX, Settings
from quoteflow.sources.topic import KafkaTopic
from quoteflow.streaming import alerts, monitors, prices
from tests.builders import NOW, at, bars, make_df, make_messages_df, make_quote_payload


@pytest.fixture
def run(spark, work, monkeypatch):
    """Return a CLI runner with bar data for two watchlist symbols, one with a price jump."""
    bar_rows = [
        ("A", at(minutes=-1), 1.0),
        ("A", NOW, 2.0),
        ("b", NOW, 3.0),
        ("C", NOW, 4.0),
    ]
    bars(spark, bar_rows).write.parquet(work.path("bars"))
    env_vars = {
        "TOPIC_PATH": work.path("topic"),
        "NAMESPACE": work.namespace,
        "NAMESPACE_PATH": work.path("tables"),
        "BARS_PATH": work.path("bars"),
        "SYMBOLS": "A, b, GONE",
        "AS_OF": "2025-03-14T16:00:00-04:00",
    }
    for name, value in env_vars.items():
        monkeypatch.setenv(VARIABLE_PREFIX + name, value)

    def run_command(*argv):
        assert main(argv, spark) == 0

    return run_command


@pytest.fixture
def stream(work):
    return "--checkpoint", work.path("progress"), "--catch-up"


def test_flags_override_env_vars_and_empty_values_use_defaults(spark):
    environ = {
        "QUOTEFLOW_TOPIC": "old",
        "QUOTEFLOW_NAMESPACE": "",
        "QUOTEFLOW_LOOKBACK": "3d",
    }
    settings = Settings.load({"topic": "new", "table": None}, environ)
    assert (settings.topic, settings.namespace, settings.table) == (
        "new",
        "PUBLIC",
        "STOCK_PRICES",
    )
    assert (settings.lookback, settings.period) == (
        timedelta(days=3),
        timedelta(seconds=10),
    )
    assert isinstance(settings.open_topic(spark), KafkaTopic)


def test_as_of_time_does_not_change_processing_time_default(spark, run, work):
    run("provision")
    column = spark.table(f"{work.namespace}.stock_prices").schema["processing_time"]
    assert column.metadata["CURRENT_DEFAULT"] == "current_timestamp()"


def test_publish_load_and_check(run, table, capsys):
    run("provision")
    run("publish")
    assert "GONE" in capsys.readouterr().out
    run("preview")
    run(
        "load",
        "--strict",
        "true",
        "--transforms",
        "quoteflow.operators.transforms:tidy_symbols",
    )
    run("run")
    assert "rows_written=2, table_rows=4, record_count=4" in capsys.readouterr().out
    assert sorted(row.symbol for row in table.read().collect()) == ["A", "A", "B", "b"]
    run("freshness")
    assert "|4 " in capsys.readouterr().out
    run(
        "sql",
        "SELECT sum(price) FROM stock_prices WHERE price > :p",
        "--parameters",
        '{"p": 2}',
    )
    assert "6.0" in capsys.readouterr().out


def test_backfills_and_incremental_loads(run, table, work):
    run("backfill", "2025-03-14T19:59:30", "2025-03-14T20:00")
    run("load-new", "--progress", work.path("offsets"))
    run("replay-bars")
    run("load-new", "--progress", work.path("offsets"))
    assert table.read().count() == 3 + 4


def test_fill_gaps_backfills_missing_polls(run, table, work, capsys):
    for as_of in ("2025-03-14T19:59:05", "2025-03-14T20:01:10"):
        run("publish", "--symbols", "A", "--as-of", as_of)
    for expected in ("11", "0"):
        run("load-new", "--progress", work.path("offsets"))
        run("fill-gaps", "--as-of", as_of)
        assert capsys.readouterr().out.split()[-1] == expected
    assert table.read().count() == 13


def test_quarantine_commands(spark, run, table, work):
    make_messages_df(
        spark, [make_quote_payload(), make_quote_payload(price="2"), b"junk"]
    ).write.parquet(work.path("topic"))
    run("load-with-quarantine", "--store", work.path("refused"))
    run("repair", "--store", work.path("refused"))
    assert table.read().count() == 2


def test_maintenance_commands(spark, run, work, capsys):
    store_args = "--store", work.path("store")
    run("publish-and-run", "--polls", "2")
    run("store-by-day", *store_args, "--keyed")
    run("merge", *store_args)
    run("reload-day", "2025-03-14", *store_args)
    run("archive", work.path("old"), *store_args, "--keep", "5s")
    run("show", *store_args, "--output", work.path("export"))
    assert spark.read.parquet(work.path("export")).count() == 2
    run("superseded", *store_args)
    assert capsys.readouterr().out.count("day=2025-03-14") == 3
    assert maintenance.price_archive(spark, work.path("old")).read().count() == 1
    run("compact", "--store", work.path("compact"))
    assert (
        maintenance.compacted_prices_table(spark, work.path("compact")).read().count()
        == 3
    )
    run("merge-bars", "--store", work.path("current"))
    assert merge.partitioned_bars_table(spark, work.path("current")).read().count() == 4
    run("archive-topic", work.path("raw"))
    assert os.path.isdir(work.path("raw"))


@pytest.mark.parametrize("options", [[], ["--dedup"]])
def test_streaming_publish_and_load(run, table, work, stream, options):
    run("publish-stream", "--checkpoint", work.path("publisher"), "--catch-up")
    run("load-stream", *stream, *options)
    assert sorted(row.price for row in table.read().collect()) == [2.0, 3.0]


@pytest.mark.parametrize(
    ("argv", "open_table"),
    [
        *(
            (["track", name], table_factory)
            for name, (table_factory, _) in commands.TOPIC_TABLES.items()
        ),
        (["track-freshness"], monitors.freshness_table),
        (["track-bars"], prices.comparison_table),
        (["alert-close-moves"], alerts.close_move_table),
    ],
)
def test_streaming_commands_populate_tables(spark, run, work, stream, argv, open_table):
    previous_close = {
        "seq": 1,
        "symbol": "A",
        "trade_date": at(days=-1).date(),
        "close": 9.0,
    }
    make_df(spark, [previous_close], schemas.DAILY_BARS).write.parquet(
        work.path("daily")
    )
    run("publish-and-run")
    run(
        *argv,
        "--store",
        work.path("live"),
        *stream,
        "--daily-bars-path",
        work.path("daily"),
    )
    assert not open_table(spark, work.path("live")).read().isEmpty()


def test_jump_alerts(spark, run, work, stream):
    run("alert-jumps", work.path("alerts"), "--store", work.path("memory"), *stream)
    assert spark.read.parquet(work.path("alerts")).first().move == 1.0


def test_snapshot_query_respects_as_of_and_writes_output(spark, run, work, awkward_dir):
    options = "--as-of", "2030-01-01", "--output", work.path("out")
    run("query", "freshness_count", awkward_dir, *options)
    assert spark.read.parquet(work.path("out")).first().record_count == 0


def test_query_accepts_namespace_directory_as_snapshot(run, work, capsys):
    run("publish-and-run")
    run("query", "quote_candles", work.path("tables"))
    assert capsys.readouterr().out.count("|minute") == 2


def test_max_batch_bytes_splits_backlog_into_micro_batches(run, table, work, stream):
    for _ in range(3):
        run("publish")
    run("load-stream", *stream, "--max-batch-bytes", "1")
    assert table.read().count() == 6 and os.path.exists(work.path("progress/commits/2"))


def test_failure_returns_exit_code_1_and_redacts_password(spark, caplog):
    # The fake password is also used as an invalid format name so that it appears in the error.
    options = "--connector", "madeup", "--connector-options", '{"password": "madeup"}'
    assert main(["provision", *options], spark) == 1
    error_message = caplog.records[-1].getMessage()
    assert "DATA_SOURCE_NOT_FOUND" in error_message and "madeup" not in error_message


def test_schema_evolution_maintenance_curation_and_deployment(spark, run, work, table):
    run("publish")
    run("load-extras")
    run("upkeep", work.path("archive"))
    assert (table.count(), table.read().columns[-2:]) == (2, ["volume", "extras"])
    run("curate", work.path("set-aside"), "--store", work.path("curated"))
    curated_df = merge.partitioned_prices_table(spark, work.path("curated")).read()
    assert sorted(row.symbol for row in curated_df.collect()) == ["A", "B"]
    warehouse_args = (
        "--connector",
        "rehearsal",
        "--namespace-path",
        work.path("outside"),
    )
    run("deploy", table.folder().uri, *warehouse_args, "--output", work.path("report"))
    report_rows = spark.read.parquet(work.path("report")).orderBy("step").collect()
    assert [row.table_rows for row in report_rows] == [0, 2, 2, 4]
