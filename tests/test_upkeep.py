"""Test daily price table maintenance: retention, storage cleanup and crash recovery."""

from unittest import mock

import pytest

from quoteflow.operators.ingest import LoadRules
from quoteflow.plans.load import load_topic, load_with_extras
from quoteflow.plans.upkeep import TableMaintenance
from quoteflow.sources.dataset import Dataset
from quoteflow.sources.files import OwnedFolder
from quoteflow.sources.folders import ParquetFolder
from quoteflow.sources.warehouse import CatalogTable
from tests.builders import (
    NOW,
    ScriptedTopic,
    at,
    make_prices_df,
    make_quote_payload,
    stopped_at,
)
from tests.compare import assert_same_rows

OLD = at(days=-7, microseconds=-1)
EDGE = at(days=-7)
STORED_ROWS = [
    ("A", 1.5, OLD, None, at(days=-6)),
    ("A", 1.5, OLD, None, None),
    ("N", float("nan"), OLD, "bar", None),
    ("A", 1.5, EDGE, "bar", at(days=-5)),
    ("A", 1.5, NOW, "bar", at(days=3)),
]
ARCHIVED_ROWS = [STORED_ROWS[0], STORED_ROWS[2]]
LIVE_ROWS = [STORED_ROWS[3], ("A", 1.5, NOW, "bar", NOW)]


@pytest.fixture
def topic(spark, work):
    return ScriptedTopic(
        spark,
        work.path("topic"),
        make_quote_payload(),
        make_quote_payload(polled=OLD, label=None),
    )


@pytest.fixture
def job(spark, work, table):
    maintenance = TableMaintenance(table, work.path("archive"))
    maintenance.start_with(make_prices_df(spark, STORED_ROWS))
    return maintenance


def test_maintenance_deletes_owned_folder_and_table_remains_writable(
    spark, work, job, topic
):
    original_folder = job.table.folder()
    assert job.run_cycle(topic, LoadRules(NOW)).superseded_folder is None
    assert not original_folder.exists()
    load_topic(topic, job.table, LoadRules(NOW))
    job.table.append(make_prices_df(spark, [LIVE_ROWS[1]]), token="batch")
    assert (job.table.count(), job.table.count_fresh(NOW)) == (5, 4)
    assert Dataset(spark, work.path("tables")).stock_prices.count() == 5


def test_maintenance_reports_unowned_folder_without_deleting_it(
    spark, work, table, topic
):
    table.append(make_prices_df(spark, STORED_ROWS))
    original_folder = table.folder()
    report = TableMaintenance(table, work.path("archive")).run_cycle(
        topic, LoadRules(NOW)
    )
    assert report.superseded_folder == original_folder.uri and original_folder.names()
    assert_same_rows(table.read(), LIVE_ROWS)


@pytest.mark.parametrize(
    "place",
    [(ParquetFolder, "append"), (CatalogTable, "switch_to"), (OwnedFolder, "remove")],
)
def test_interrupted_maintenance_reruns_without_data_loss_or_duplicates(
    job, topic, place
):
    with stopped_at(*place):
        job.run_cycle(topic, LoadRules(NOW))
    job.run_cycle(topic, LoadRules(NOW))
    assert_same_rows(job.table.read(), LIVE_ROWS)
    assert_same_rows(job.archive().read().drop("quote_date"), ARCHIVED_ROWS)


def test_concurrent_append_aborts_maintenance_and_is_preserved(spark, job, topic):
    def append_concurrently(expired_df):
        job.table.append(make_prices_df(spark, [("late", 1.0, NOW)]))

    with mock.patch.object(job, "_add_to_archive", append_concurrently):
        with pytest.raises(RuntimeError, match="Another writer"):
            job.run_cycle(topic, LoadRules(NOW))
    assert job.table.read().filter("symbol = 'late'").count() == 1


def test_new_catalog_finds_rewritten_table_with_evolved_schema(spark, work, table):
    topic = ScriptedTopic(
        spark, work.path("topic"), make_quote_payload()[:-1] + b', "volume": 7}'
    )
    load_with_extras(topic, table, LoadRules(at(hours=-1)))
    TableMaintenance(table, work.path("archive")).run_cycle(topic, LoadRules(NOW))
    reopened_table = CatalogTable(
        spark, f"{work.namespace}_again", location=work.path("tables")
    )
    reopened_table.provision()
    assert_same_rows(
        reopened_table.read(), [("A", 1.5, NOW, "bar", at(hours=-1), 7, None)]
    )
