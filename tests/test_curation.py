"""Tests comparing the curated price table with a pure-Python reference implementation."""

import math
import statistics
import unicodedata
from collections import defaultdict

from pyspark.sql import functions as F

from quoteflow.plans import curate, merge
from quoteflow.queries.tables import curated_price_table
from tests.builders import NOW, at, make_df, make_prices_df, utc
from tests.compare import assert_same_rows, run_duckdb_query, collect_rows


def reference_statuses(rows):
    versions_by_key = defaultdict(list)
    rows_by_symbol_hour = defaultdict(list)
    for raw_symbol, price, polled_at, loaded_at in rows:
        symbol = unicodedata.normalize("NFKC", raw_symbol).strip(" ").upper()
        row = symbol, price, polled_at, loaded_at
        if not symbol:
            yield *row, "no_symbol"
        elif not 0 < price < math.inf:
            yield *row, "bad_price"
        elif not utc("2000-01-01") <= polled_at <= NOW:
            yield *row, "bad_clock"
        else:
            versions_by_key[symbol, polled_at].append(row)
    for (symbol, polled_at), versions in versions_by_key.items():
        *superseded, latest = sorted(
            versions, key=lambda row: (bool(row[3]), row[3] or NOW, row[1])
        )
        yield from ((*row, "superseded") for row in superseded)
        rows_by_symbol_hour[symbol, polled_at.timestamp() // 3600].append(latest)
    for hourly_rows in rows_by_symbol_hour.values():
        median = statistics.median(row[1] for row in hourly_rows)
        for row in hourly_rows:
            is_outlier = len(hourly_rows) >= 5 and not 0.95 <= row[1] / median <= 1.05
            yield *row, "outlier" if is_outlier else "clean"


def test_row_statuses_match_reference(spark, snapshot):
    stored = run_duckdb_query(
        snapshot, "SELECT symbol, price, timestamp, processing_time FROM stock_prices"
    )
    assert_same_rows(
        curated_price_table(spark, snapshot),
        list(reference_statuses(collect_rows(stored))),
    )


def test_duplicates_and_reruns_leave_clean_rows_unchanged(spark, work):
    clean_rows = [("A", 100.0, at(minutes=-n), None, NOW) for n in range(1, 5)]
    rejected_rows = [
        ("\uff41 ", 9.0, at(minutes=-5), None, NOW),
        ("a", 500.0, at(minutes=-1), None, None),
    ]
    curated_table = merge.partitioned_prices_table(spark, work.path("curated"))
    rejected_table = curate.rejected_prices_table(spark, work.path("set-aside"))
    for num_copies in (1, 3):
        prices_df = make_prices_df(spark, (clean_rows + rejected_rows) * num_copies)
        curate.curate(
            prices_df, curated_table, rejected_table, curate.CurationRules(NOW)
        )
        assert_same_rows(curated_table.read(), clean_rows)
    counts_df = rejected_table.read().groupBy("status").sum("copies")
    assert_same_rows(counts_df, [("outlier", 1), ("superseded", 13)])


def test_explode_copies_spreads_skewed_row_across_partitions(spark):
    copy_counts = [("rare", 1), ("round", 100_000), ("hot", 450_000)]
    exploded_df = curate.explode_copies(
        make_df(spark, copy_counts, "name STRING, copies BIGINT")
    )
    assert_same_rows(exploded_df.groupBy("name").count(), copy_counts)
    assert (
        exploded_df.filter("name = 'hot'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )
