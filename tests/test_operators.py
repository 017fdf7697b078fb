"""Test the skew-resistant operators against equivalent windows, joins and Python loops."""

import random
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quoteflow.frames import ObservedCounts
from quoteflow.operators import ordered
from quoteflow.operators.components import connected_components
from quoteflow.operators.grouped import map_groups
from quoteflow.operators.joins import Lookup, asof_join
from tests.builders import at, make_df
from tests.compare import assert_same_rows, collect_rows


def window_by_key():
    return Window.partitionBy("key").orderBy("place")


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(0)
    keys = ["hot"] * 4 + ["a", "b", None]
    values = [None, *range(-5, 20)]
    positions = rng.sample(range(-500, 500), 400)
    records = [
        (rng.choice(keys), position, rng.choice(values)) for position in positions
    ]
    return make_df(
        spark, [*records, ("alone", 1000, 1)], "key STRING, place LONG, value LONG"
    )


@pytest.mark.parametrize("width", [1, 17, 10_000])
def test_with_lag_lead_matches_window_functions(rows, width):
    slice_id = F.floor(F.col("place") / width)
    assert_same_rows(
        ordered.with_lag_lead(rows, ["key"], ["place"], slice_id, ["value"]),
        rows.select(
            "*",
            F.lag("value").over(window_by_key()),
            F.lead("value").over(window_by_key()),
        ),
    )


@pytest.mark.parametrize("width", [1, 17, 10_000])
def test_running_aggregates_match_single_window(rows, width):
    value = F.col("value")
    preceding_window = ordered.preceding_frame(window_by_key())
    aggregates = {
        "total": ordered.running_sum(value),
        "most": ordered.running_max(value),
        "last": ordered.running_last(value),
    }
    slice_id = F.floor(F.col("place") / width)
    expected_cols = [
        agg.over(preceding_window)
        for agg in (F.sum(value), F.max(value), F.last(value, True))
    ]
    assert_same_rows(
        ordered.with_running_aggregates(
            rows, ["key"], ["place"], slice_id, **aggregates
        ),
        rows.select("*", *expected_cols),
    )


def test_quantile_slices_balance_skewed_values(spark):
    skewed_df = spark.range(0, 10**12, 10**9).union(spark.range(500, 1500))
    sliced_df = ordered.with_quantile_slices(skewed_df, "slice", F.col("id"), slices=10)
    slice_ids = [slice_id for _, slice_id in sorted(collect_rows(sliced_df))]
    assert slice_ids == sorted(slice_ids)
    assert np.bincount(slice_ids).tolist() == pytest.approx([200] * 10, abs=40)


def test_with_position_matches_row_number_across_range_partitions(spark, rows):
    keyed_df = rows.dropna(subset="key")
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, False)
    try:
        ranked_df = ordered.with_position(keyed_df, ["key"], ["value", "place"])
    finally:
        spark.conf.unset(config_key)
    window = Window.partitionBy("key").orderBy("value", "place")
    expected_cols = F.row_number().over(window) - 1, F.count("*").over(
        ordered.unbounded_frame(window)
    )
    assert_same_rows(ranked_df, keyed_df.select("*", *expected_cols))


def test_decayed_sums_match_recurrence_over_long_runs_of_zeros(spark):
    rng = random.Random(0)
    values = [rng.random() for _ in range(600)] + [0.0] * 950 + [1.0] * 5
    steps_df = make_df(spark, enumerate(values), "step LONG, value DOUBLE")
    expected, total = [], 0.0
    for step, value in enumerate(values):
        total = 0.5 * total + value
        expected.append((step, value, total))
    decayed_df = ordered.with_decayed_sums(
        steps_df, [], F.col("step"), 0.5, total=F.col("value")
    )
    assert_same_rows(decayed_df, expected, rel=1e-12, absolute=0)


@pytest.mark.parametrize("slice_seconds", [1, 45, 100_000])
def test_asof_join_matches_latest_row_at_or_before_timestamp(spark, slice_seconds):
    rng = random.Random(0)
    left = [(rng.choice("aabc"), at(seconds=rng.randint(0, 300))) for _ in range(300)]
    right = [
        (key, at(seconds=second), rng.choice([None, second]))
        for key in "abd"
        for second in rng.sample(range(20, 300), 15)
    ]

    def find_latest_match(key, as_of):
        candidates = [row[1:] for row in right if row[0] == key and row[1] <= as_of]
        return max(candidates, default=(None, None))

    expected = [(*row, *find_latest_match(*row)) for row in left]
    joined_df = asof_join(
        make_df(spark, left, "key STRING, asked TIMESTAMP"),
        make_df(spark, right, "key STRING, since TIMESTAMP, value INT"),
        ["key"],
        "asked",
        "since",
        timedelta(seconds=slice_seconds),
    )
    assert_same_rows(joined_df, expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_rows", [0, 10])
def test_broadcast_and_salted_lookups_match_standard_join(
    spark, rows, how, broadcast_rows
):
    lookup_df = make_df(
        spark, [("hot", 1), ("hot", 2), ("a", 3)], "key STRING, number INT"
    )
    joined_df = Lookup(lookup_df, broadcast_rows, rows_per_salt=70).join_to(
        rows, ["key"], "place", how
    )
    assert_same_rows(joined_df, rows.join(lookup_df, "key", how))


def test_map_groups_passes_complete_sorted_groups_across_batches(spark):
    group_sizes = [1, 96, 97, 97, 1, 300, 2, 98]
    records = [(k, -n) for k, size in enumerate(group_sizes) for n in range(size)]
    df = make_df(spark, records, "k INT, n INT")

    def summarize_groups(table, bounds):
        first_rows = table.take(bounds[:-1])
        return pa.table(
            {"k": first_rows["k"], "n": first_rows["n"], "size": np.diff(bounds)}
        )

    summary_df = map_groups(
        df, ["k"], ["n"], summarize_groups, "k INT, n INT, size LONG"
    )
    assert_same_rows(
        summary_df, [(k, 1 - size, size) for k, size in enumerate(group_sizes)]
    )


@pytest.mark.parametrize("single_task_edges", [0, 1000])
def test_connected_components_handles_long_chains_stars_and_cycles(
    spark, single_task_edges
):
    nodes = [f"n{index:03}" for index in range(130)]
    random.Random(0).shuffle(nodes)
    chain = nodes[:70]
    star = nodes[70:120]
    ring = nodes[120:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((star[0], node) for node in star),
        *zip(ring, ring[1:] + ring[:1], strict=True),
        ("loop", "loop"),
    ]
    components_df = connected_components(
        make_df(spark, edges * 2, "a STRING, b STRING"), single_task_edges
    )
    groups = (chain, star, ring)
    assert_same_rows(
        components_df,
        [(n, min(group)) for group in groups for n in group if n != min(group)],
    )


def test_observed_counts_include_rows_dropped_by_empty_join(spark, rows):
    observed = ObservedCounts(rows, seen=F.count("*"))
    empty_df = spark.range(10).filter("id > 20").distinct().toDF("place")
    assert collect_rows(observed.rows.join(empty_df, "place")) == []
    assert observed.counts() == {"seen": 401}
