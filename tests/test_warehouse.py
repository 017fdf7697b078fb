"""Tests for the price table's schema, constraints and SQL queries."""

import logging
from unittest import mock

import duckdb
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter

from quoteflow.operators import monitor
from quoteflow.operators.constraints import RequiredValueError
from quoteflow.plans.load import LoadReport, load_topic
from quoteflow.sources.secrets import redact
from quoteflow.sources.warehouse import CatalogTable, ConnectorTable, run_sql
from tests.builders import NOW, ScriptedTopic, at, make_prices_df, make_quote_payload
from tests.compare import assert_same_rows, collect_rows

ROW = ("A", 1.5, NOW, "bar", NOW)


def test_provision_is_idempotent_and_appends_accumulate(spark, table):
    for _ in range(2):
        table.append(make_prices_df(spark, [ROW]))
        table.provision()
    assert_same_rows(table.read(), [ROW, ROW])


def test_empty_namespace_defaults_to_public(spark):
    assert CatalogTable(spark, namespace="").name == "`PUBLIC`.`STOCK_PRICES`"
    assert ConnectorTable(spark, "jdbc", {}).options == {
        "dbtable": "PUBLIC.STOCK_PRICES"
    }


def test_table_without_location_uses_catalog_warehouse(spark, work):
    table = CatalogTable(spark, work.namespace, catalog="spark_catalog")
    table.provision()
    for _ in range(2):
        table.append(make_prices_df(spark, [ROW]), token="once")
    assert_same_rows(table.read(), [ROW])


def test_columns_are_matched_by_name(spark, table):
    prices_df = make_prices_df(spark, [("A", 1.5, at(hours=-1), "bar", NOW)])
    table.append(prices_df.select(*reversed(prices_df.columns)))
    assert_same_rows(table.read(), prices_df)


def test_processing_time_defaults_when_omitted_and_preserves_explicit_null(spark, work):
    table = work.price_table(as_of=at(hours=2))
    table.append(make_prices_df(spark, [("explicit", 1.0, NOW)]))
    table.append(
        make_prices_df(spark, [("omitted", 1.0, NOW)]).select(
            "symbol", "price", "timestamp"
        )
    )
    spark.sql(
        f"INSERT INTO {table.name} (symbol, price, timestamp) VALUES ('sql', 1, now())"
    )
    assert_same_rows(
        table.read().select("symbol", "processing_time"),
        [("explicit", None), ("omitted", at(hours=2)), ("sql", at(hours=2))],
    )


@pytest.mark.parametrize(
    ("column", "row"),
    [
        ("symbol", (None, 1.0, NOW)),
        ("price", ("A", None, NOW)),
        ("timestamp", ("A", 1.0, None)),
    ],
)
def test_null_in_required_column_rejects_batch_and_reports_column(
    spark, table, column, row
):
    batch_df = make_prices_df(spark, [ROW] * 20 + [row]).repartition(4)
    with pytest.raises(RequiredValueError, match=column) as exc_info:
        table.append_all_or_nothing(batch_df)
    assert (exc_info.value.rows_offered, exc_info.value.nulls) == (21, {column: 1})
    with pytest.raises(Exception, match=f"Null in required column {column}"):
        table.append(batch_df)
    assert table.read().isEmpty()


def test_connector_table_appends_without_logging_password(spark, tmp_path, caplog):
    # The password is a dummy value for this test.
    table = ConnectorTable(
        spark, "orc", {"path": str(tmp_path), "password": "made-up-secret"}
    )
    with caplog.at_level(logging.INFO, "quoteflow"):
        table.provision()
        table.append(make_prices_df(spark, [ROW]))
        table.provision()
    assert_same_rows(table.read(), [ROW])
    assert str(tmp_path) in caplog.text and "made-up-secret" not in caplog.text


def test_jdbc_table_pushes_ddl_and_counts_down_to_warehouse():
    mock_spark = mock.Mock()
    table = ConnectorTable(
        mock_spark, "jdbc", {"partitionColumn": "timestamp"}, namespace="markets"
    )
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")

        def fake_reader_options(query, **options):
            conn.execute(options.pop("sessionInitStatement", ""))
            assert not options
            reader = mock.Mock()
            reader.load().collect.return_value = conn.sql(query).fetchall()
            return reader

        mock_spark.read.format().options = fake_reader_options
        table.provision()
        insert_sql = "INSERT INTO markets.stock_prices (symbol, price, timestamp) VALUES (?, 1, now())"
        conn.execute(insert_sql, ["now"])
        conn.execute("INSERT INTO markets.stock_prices VALUES (?, ?, ?, ?, ?)", ROW)
        table.provision()
        with pytest.raises(duckdb.ConstraintException, match="NOT NULL"):
            conn.execute(insert_sql, [None])
        assert (table.count(), table.count_fresh()) == (2, 1)
        assert [table.count_fresh(at(hours=1, microseconds=n)) for n in (0, 1)] == [
            2,
            1,
        ]


def test_non_jdbc_warehouse_provision_passes_ddl_as_preactions(spark):
    table = ConnectorTable(spark, "some.warehouse", {})
    with mock.patch.object(DataFrameWriter, "options") as mock_options:
        table.provision()
    assert mock_options.call_args.kwargs["preactions"].split("; ") == table.definition()


def test_load_reports_counts_when_connector_runs_no_spark_query(spark, work):
    topic = ScriptedTopic(
        spark, work.path("topic"), make_quote_payload(), make_quote_payload(price=0)
    )
    with mock.patch.object(DataFrameWriter, "save") as mock_save:
        assert load_topic(topic, ConnectorTable(spark, "jdbc", {})) == LoadReport(
            2, 1, 1
        )
    mock_save.assert_called_once()


def test_redacts_secrets_embedded_in_values():
    # These credentials are dummy values for this test.
    sensitive_options = {
        "url": "jdbc:postgresql://db/prices?user=loader&password=made-up",
        "address": "scheme://loader:made-up@db/prices",
        "kafka.sasl.jaas.config": "made-up",
        "pem_private_key": "made-up",
    }
    safe_options = {"user": "loader", "kafka.bootstrap.servers": "kafka:9092"}
    assert (
        redact(sensitive_options | safe_options)
        == dict.fromkeys(sensitive_options, "***") | safe_options
    )


def test_run_sql_binds_parameters_to_prevent_injection(spark):
    prices_df = make_prices_df(spark, [ROW])
    statement = "SELECT count(*) FROM stock_prices WHERE symbol = :wanted"
    assert collect_rows(run_sql(prices_df, statement, {"wanted": "A"})) == [(1,)]
    assert collect_rows(run_sql(prices_df, statement, {"wanted": "' OR '' = '"})) == [
        (0,)
    ]
    assert not spark.catalog.tableExists("stock_prices")


def test_run_sql_propagates_errors_and_restores_existing_temp_view(spark):
    spark.range(7).createTempView("stock_prices")
    try:
        with pytest.raises(AnalysisException, match="no_such_column"):
            run_sql(
                make_prices_df(spark, [ROW]), "SELECT no_such_column FROM stock_prices"
            )
        assert spark.table("stock_prices").count() == 7
    finally:
        spark.catalog.dropTempView("stock_prices")


def test_freshness_window_includes_lower_bound_and_future_rows(spark):
    processing_times = [at(hours=-1), at(hours=-1, microseconds=-1), at(days=1), None]
    prices_df = make_prices_df(
        spark, [("A", 1.0, at(days=-9), None, ts) for ts in processing_times]
    )
    assert_same_rows(
        monitor.filter_recent_rows(prices_df, NOW).select(
            "processing_time", "old_quote"
        ),
        [(at(hours=-1), True), (at(days=1), True)],
    )
    assert collect_rows(monitor.freshness_count(prices_df)) == [(0,)]
