"""Tests for warehouse deployment and detection of messages lost by scheduled runs."""

from unittest import mock

import pytest

from quoteflow import schemas
from quoteflow.audits.loads import find_lost_messages
from quoteflow.plans.deploy import deploy
from quoteflow.settings import Settings
from quoteflow.sources.warehouse import ConnectorTable
from tests.builders import (
    NOW,
    ScriptedTopic,
    at,
    make_df,
    make_messages_df,
    make_prices_df,
    make_quote_payload,
)
from tests.compare import assert_same_rows


@pytest.fixture
def settings(work):
    return Settings(
        connector="rehearsal",
        namespace=work.namespace,
        namespace_path=work.folder,
        as_of=NOW,
    )


def test_warehouse_defaults_processing_time_and_preserves_explicit_nulls(
    spark, work, settings
):
    stored_rows = [("S", 1.0, NOW, None, None), ("S", 1.0, NOW, None, at(hours=-2))]
    topic = ScriptedTopic(
        spark, work.path("topic"), make_quote_payload(), make_quote_payload(price=0)
    )
    report = deploy(settings, make_prices_df(spark, stored_rows), topic)
    assert_same_rows(report, [(1, 0, 0, 0), (2, 2, 1, 0), (3, 2, 1, 0), (4, 3, 1, 1)])
    assert_same_rows(
        settings.open_table(spark).read(), [*stored_rows, ("A", 1.5, NOW, "bar", NOW)]
    )


def test_failed_step_aborts_deployment(spark, work, settings):
    topic = ScriptedTopic(spark, work.path("topic"), make_quote_payload())
    with pytest.raises(Exception, match="Null in required column symbol"):
        deploy(settings, make_prices_df(spark, [(None, 1.0, NOW)]), topic)
    assert settings.open_table(spark).count() == 0


def test_jdbc_append_leaves_missing_processing_time_to_warehouse_default(spark):
    prices_df = make_prices_df(spark, [("A", 1.0, NOW)]).drop("processing_time")
    with mock.patch.object(ConnectorTable, "_save") as mock_save:
        ConnectorTable(spark, "jdbc", {}).append(prices_df)
    assert mock_save.call_args.args[0].columns == list(schemas.QUOTE_FIELDS)


@pytest.mark.parametrize("runs_per_block", [1, 1024])
def test_finds_messages_sent_before_run_start_and_not_stored_by_run_end(
    spark, runs_per_block
):
    runs = [
        (1, NOW, at(minutes=1), "success"),
        (7, at(hours=1), at(hours=2), "failed"),
        (5, at(hours=1), at(hours=4), "success"),
        (2, at(hours=5), at(hours=6), "success"),
        (9, at(hours=7), None, "running"),
    ]
    stored_rows = [
        ("on time", 1.5, NOW, None, at(hours=2)),
        ("late", float("nan"), NOW, None, at(hours=3)),
        ("never", 1.5, NOW, None, None),
        ("never", 1.6, NOW, None, NOW),
    ]
    payloads = [
        make_quote_payload("on time"),
        make_quote_payload("late", float("nan")),
        make_quote_payload("never"),
        make_quote_payload("never"),
    ]
    input_dfs = (
        make_messages_df(spark, payloads),
        make_prices_df(spark, stored_rows),
        make_df(spark, runs, schemas.LOAD_RUNS),
    )
    missing_rows = [(0, offset, "never", NOW, None, 3, 5) for offset in (2, 3)]
    late_row = (0, 1, "late", NOW, at(hours=3), 1, 7)
    assert_same_rows(
        find_lost_messages(*input_dfs, runs_per_block), [late_row, *missing_rows]
    )
