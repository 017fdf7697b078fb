"""Test physical plan properties that affect scalability, such as pushdown, scans and shuffles."""

import re

import pytest

from quoteflow.queries import history, intraday, loading, publishing, quality, tables
from quoteflow.queries.catalog import discover_snapshot_queries
from quoteflow.sources.dataset import Dataset

REPORT_MODULES = {module.__name__ for module in (quality, intraday, history)}
REPORTS = [
    query.function
    for query in discover_snapshot_queries().values()
    if query.function.__module__ in REPORT_MODULES
]
REPORTS_REQUIRING_PYTHON = {
    quality.symbol_spelling_variants,
    intraday.deadband_thinning,
    intraday.sigma_clipped_prices,
    history.ema_macd,
    history.correlation_groups,
}


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query, executed=False):
        result_df = query(spark, sample_dir)
        if executed:
            result_df.collect()
        result_df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_load_parses_json_once_without_shuffle_and_reads_only_value(plan_of):
    plan = plan_of(loading.complete_rows)
    assert plan.count("from_json(") == 1
    assert "Exchange" not in plan and "Python" not in plan
    assert "ReadSchema: struct<value:binary>" in plan


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (tables.freshness_count, "GreaterThanOrEqual(processing_time,"),
        (publishing.polled_quotes, "GreaterThan(bar_ts,"),
        (publishing.poll_snapshots, "LessThan(bar_ts,"),
        (quality.watchlist_staleness, "LessThanOrEqual(timestamp,"),
        (intraday.quote_candles, "GreaterThan(price,"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, query, pushed):
    assert any(
        pushed in line for line in re.findall("PushedFilters: .*", plan_of(query))
    )


def test_incremental_read_pushes_down_offset_filter_per_partition(plan_of):
    plan = plan_of(
        lambda spark, data_dir: Dataset(spark, data_dir).topic.read(
            after={0: 7, 1: 900}
        )
    )
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    for partition, offset in ((0, 7), (1, 900)):
        assert (
            f"And(EqualTo(msg_partition,{partition}),GreaterThan(msg_offset,{offset}))"
            in pushed_filters
        )


def test_audits_scan_each_table_once_and_reconciliation_shuffles_twice(plan_of):
    for query in (quality.quote_bar_audit, quality.topic_table_reconcile):
        final_plan = plan_of(query, executed=True).partition("== Initial Plan ==")[0]
        assert final_plan.count("Scan parquet") == 2
    assert final_plan.count("Exchange") == 2


def test_freshness_count_reads_only_processing_time(plan_of):
    assert "ReadSchema: struct<processing_time:timestamp>" in plan_of(
        tables.freshness_count
    )


def test_top_n_queries_apply_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of(history.top_movers))
    assert "TakeOrderedAndProject" in plan_of(loading.quote_preview)


@pytest.mark.parametrize(
    "query",
    [
        intraday.quote_candles,
        intraday.time_weighted_price,
        quality.bad_tick_report,
        history.market_beta,
    ],
)
def test_branches_share_one_scan(plan_of, query):
    final_plan = plan_of(query, executed=True).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1


@pytest.mark.parametrize("query", REPORTS)
def test_reports_avoid_cross_joins_and_unexpected_python_udfs(plan_of, query):
    plan = plan_of(query)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert query in REPORTS_REQUIRING_PYTHON or not re.search(
        "Python|Arrow|Pandas", plan
    )
