"""Test sketch estimates and correlation searches against exact results."""

import math
from itertools import combinations

import numpy as np
import pytest

from quoteflow.analytics import correlation, sketches
from quoteflow.operators.vectors import return_vectors
from quoteflow.queries import estimates, history
from quoteflow.queries.common_sql import QUOTES
from tests import plain
from tests.builders import daily_bars
from tests.compare import assert_same_rows, run_duckdb_query, collect_rows


def reference_connected_components(symbols, corr_matrix):
    adjacency = corr_matrix >= 0.9
    reachable = np.linalg.matrix_power(adjacency, len(symbols))
    return [
        (
            symbol,
            symbols[reachable[i].argmax()],
            reachable[i].sum(),
            adjacency[i].sum() - 1,
        )
        for i, symbol in enumerate(symbols)
    ]


def assert_high_pair_recall(actual, symbols, corr_matrix):
    pair_indices = np.argwhere(np.triu(corr_matrix, 1) >= 0.9)
    expected = {(symbols[a], symbols[b]): corr_matrix[a, b] for a, b in pair_indices}
    rows = collect_rows(actual)
    assert_same_rows(
        rows, [(a, b, expected[a, b]) for a, b in {row[:2] for row in rows}]
    )
    assert len(expected) - len(rows) <= math.ceil(len(expected) / 10)


@pytest.fixture(scope="module")
def families(spark):
    """Return daily bars, symbols and the correlation matrix for synthetic return series.

    A third of the series are identical; the rest form a correlated chain, form highly
    correlated pairs or are isolated.
    """
    rng = np.random.default_rng(0)
    series = [rng.normal(size=80)] * 70
    series += list(
        np.cumsum(rng.normal(size=(40, 80)) * 1.06 ** np.arange(40)[:, None], axis=0)
    )
    for base in rng.normal(size=(50, 80)):
        series += [base, base + 0.45 * rng.normal(size=80)]
    scaled = np.array(
        [0.01 * values / values.std() for values in rng.permutation(series)]
    )
    symbols = [f"S{i:03}" for i in range(len(scaled))]
    return (
        daily_bars(spark, dict(zip(symbols, scaled, strict=True))),
        symbols,
        np.corrcoef(scaled),
    )


def test_correlation_groups(spark, snapshot):
    expected = reference_connected_components(
        *plain.compute_correlation_matrix(snapshot)
    )
    assert_same_rows(history.correlation_groups(spark, snapshot), expected)


def test_correlation_groups_across_multiple_blocks(families):
    bars_df, symbols, corr_matrix = families
    components_df = correlation.find_correlated_components(
        bars_df, block_values=20 * 80
    )
    assert_same_rows(
        components_df, reference_connected_components(symbols, corr_matrix)
    )


def test_ring_blocking_prunes_distant_block_pairs(spark):
    rng = np.random.default_rng(0)
    market = rng.normal(0, 0.01, 70)
    betas = np.linspace(-2, 4, 60)
    returns = {
        f"S{n}": beta * market + rng.normal(0, 0.01, 70) for n, beta in enumerate(betas)
    }
    vectors_df = return_vectors(daily_bars(spark, returns))
    assignments = correlation.assign_ring_blocks(
        vectors_df, correlation.CORRELATION_THRESHOLD, block_values=3 * 70
    ).collect()
    assert len({row.block for row in assignments}) == 20
    assert np.mean([len(row.partners) for row in assignments]) < 10
    for left, right in combinations(assignments, 2):
        assert right.block in left.partners or np.dot(left.vector, right.vector) < 0.9


def test_correlated_pairs(spark, snapshot):
    pairs_df = estimates.approx_correlated_pairs(spark, snapshot)
    assert_high_pair_recall(pairs_df, *plain.compute_correlation_matrix(snapshot))


def test_correlated_pairs_with_skewed_buckets(families):
    bars_df, symbols, corr_matrix = families
    pairs = collect_rows(
        correlation.find_correlated_pairs(
            bars_df, bucket_symbols=8, block_values=30 * 80
        )
    )
    assert_high_pair_recall(pairs, symbols, corr_matrix)
    borderline_pairs = [row for row in pairs if row[2] < 0.95]
    assert_high_pair_recall(
        borderline_pairs, symbols, np.where(corr_matrix < 0.95, corr_matrix, 0)
    )


def test_approx_distinct_counts(spark, snapshot):
    query = """
        SELECT coalesce(timestamp::DATE::VARCHAR, 'all'), count(*), count(DISTINCT symbol),
               count(DISTINCT (symbol, timestamp))
        FROM stock_prices GROUP BY ROLLUP (timestamp::DATE::VARCHAR)"""
    exact = sorted(collect_rows(run_duckdb_query(snapshot, query)))
    estimated = sorted(collect_rows(estimates.approx_distinct_quotes(spark, snapshot)))
    for estimated_row, exact_row in zip(estimated, exact, strict=True):
        assert estimated_row[:2] == exact_row[:2]
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_approx_distinct_counts_ignore_duplicates_and_order(spark):
    columns = "string(id % 9) symbol", "timestamp_seconds(id) timestamp"
    df = spark.range(150_000).selectExpr(*columns)
    baseline_df = sketches.estimate_distinct_quotes(df.coalesce(1)).drop("row_count")
    actual_df = sketches.estimate_distinct_quotes(df.union(df).repartition(7)).drop(
        "row_count"
    )
    assert_same_rows(actual_df, baseline_df)
    assert baseline_df.filter("period = 'all'").first().quotes == pytest.approx(
        150_000, rel=0.05
    )


def test_latency_percentiles(spark, snapshot):
    query = """
        SELECT timestamp::DATE, (epoch_us(min(processing_time)) - epoch_us(timestamp)) / 1e6
        FROM stock_prices WHERE processing_time IS NOT NULL GROUP BY symbol, timestamp"""
    latencies_by_day = plain.query_grouped_rows(snapshot, query)
    estimated = collect_rows(estimates.approx_load_latency(spark, snapshot))
    assert sorted(row[0] for row in estimated) == sorted(latencies_by_day)
    for day, count, *percentiles, max_latency in estimated:
        latencies = [latency for (latency,) in latencies_by_day[day]]
        assert (count, max_latency) == (len(latencies), latencies[-1])
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert (
                latencies[max(min_rank, 1) - 1]
                <= value
                <= latencies[min(max_rank, count) - 1]
            )


def test_heavy_hitters(spark, snapshot):
    query = f"""WITH {QUOTES}
        SELECT sent_at::DATE AS day, symbol, count(*), sum(count(*)) OVER (PARTITION BY day)::BIGINT
        FROM parsed WHERE symbol IS NOT NULL GROUP BY day, symbol"""
    exact = {
        row[:2]: row[2:] for row in collect_rows(run_duckdb_query(snapshot, query))
    }
    estimated = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_heavy_symbols(spark, snapshot))
    }
    assert {
        key for key, (count, total) in exact.items() if count >= 0.002 * total
    } <= set(estimated)
    for key, (estimated_count, total) in estimated.items():
        assert exact[key][1] == total and exact[key][0] >= 0.001 * total
        assert abs(estimated_count - exact[key][0]) <= 0.001 * total


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    symbol_expr = "CASE WHEN id % 3 = 0 THEN 'HOT' WHEN id % 300 = 1 THEN 'WARM' ELSE string(id) END"
    messages_df = spark.range(0, 150_000, numPartitions=2).selectExpr(
        f"binary(to_json(named_struct('symbol', {symbol_expr}))) value",
        "timestamp_seconds(0) timestamp",
    )
    estimated = dict(
        sketches.find_heavy_hitters(messages_df).select("symbol", "messages").collect()
    )
    assert estimated == pytest.approx({"HOT": 50_000, "WARM": 500}, abs=75)


def test_unloaded_quotes(spark, snapshot):
    query = f"""WITH {QUOTES}
        SELECT msg_partition, msg_offset, symbol, timestamp
        FROM loadable ANTI JOIN stock_prices USING (symbol, timestamp)"""
    assert_same_rows(
        estimates.approx_unloaded_quotes(spark, snapshot),
        run_duckdb_query(snapshot, query),
    )
