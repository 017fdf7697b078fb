"""Test snapshot queries against their reference SQL on realistic, edge-case and empty tables."""

import json

import pytest

from quoteflow.queries import loading, publishing, streams
from quoteflow.queries.catalog import discover_snapshot_queries
from tests.compare import assert_matches_sql, assert_same_rows, run_duckdb_query

QUERIES = discover_snapshot_queries()
STATED_IN_SQL = [name for name, query in QUERIES.items() if query.sql]


@pytest.mark.parametrize("name", STATED_IN_SQL)
def test_query_matches_reference_sql(spark, snapshot, name):
    assert_matches_sql(QUERIES[name].run(spark, snapshot), snapshot, QUERIES[name].sql)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name].run(spark, empty_dir)
    if QUERIES[name].sql:
        assert_matches_sql(result_df, empty_dir, QUERIES[name].sql)
    else:
        assert_same_rows(
            result_df, [("all", 0, 0, 0)] if name == "approx_distinct_quotes" else []
        )


@pytest.mark.parametrize(
    ("query", "quantifier"),
    [(streams.topic_stream_load, "ALL"), (streams.stream_dedup_load, "DISTINCT")],
)
def test_streaming_loads_match_batch_load_except_processing_time(
    spark, snapshot, query, quantifier
):
    loaded_df = query(spark, snapshot)
    expected_sql = f"SELECT {quantifier} * EXCLUDE processing_time FROM ({loading.COMPLETE_ROWS_SQL})"
    assert_matches_sql(loaded_df.drop("processing_time"), snapshot, expected_sql)
    assert loaded_df.filter("processing_time IS NULL").isEmpty()
    assert loaded_df.select("processing_time").distinct().count() > 1


def test_encoded_bars_are_readable_by_python_json_parser(spark, snapshot):
    encoded = publishing.encoded_bars(spark, snapshot).collect()
    decoded = [json.loads(row.payload) for row in encoded]
    quotes = [
        (
            q["symbol"],
            q["price"] and float(q["price"]),
            q["timestamp"],
            q["market_timestamp"],
        )
        for q in decoded
    ]
    assert_same_rows(
        quotes, run_duckdb_query(snapshot, publishing.BAR_HISTORY_REPLAY_SQL)
    )
