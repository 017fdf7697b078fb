"""Test prefix sums and next-row lookups across range partitions against plain Python."""

import random
from itertools import accumulate

from pyspark.sql import functions as F

from quoteflow.llm.ordering import RangeOrder
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows


def make_shuffled_keys_df(spark, keys):
    rows = [(key, str(key)) for key in keys]
    random.Random(0).shuffle(rows)
    return make_df(spark, rows, "key BIGINT, label STRING")


def test_prefix_sums_span_partitions_with_nulls_and_ties(spark):
    keys = [None, None, *range(-300, 0), *[0] * 200, *range(1, 300)]
    weight = F.coalesce(F.abs("key"), F.lit(7)) + 1
    totals_df = RangeOrder(
        make_shuffled_keys_df(spark, keys), ["key"]
    ).with_total_before("before", weight)
    expected = accumulate(
        (8 if key is None else abs(key) + 1 for key in keys[:-1]), initial=0
    )
    assert collect_rows(totals_df.select("key", "before")) == list(
        zip(keys, expected, strict=True)
    )
    assert totals_df.select(F.spark_partition_id()).distinct().count() > 3


def test_prefix_sums_reset_for_each_group(spark):
    df = spark.range(900).select((F.col("id") % 3).alias("group"), "id")
    indexed_df = RangeOrder(df, ["group", "id"]).with_total_before(
        "place", F.lit(1), by=["group"]
    )
    assert_same_rows(
        indexed_df.select("id", "place"), [(n, n // 3) for n in range(900)]
    )


def test_balances_partitions_when_row_sizes_are_skewed(spark):
    df = spark.range(20_000).withColumn(
        "size", F.when(F.col("id") < 1000, 100).otherwise(1)
    )
    totals_df = RangeOrder(df, ["id"], "size").with_total_before(
        "before", F.col("size")
    )
    partition_sizes = [
        size
        for _, size in totals_df.groupBy(F.spark_partition_id()).sum("size").collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_with_next_crosses_partitions_and_wraps_around(spark):
    for keys in ([None, *range(300), 299, *range(300, 600)], [5], []):
        result_df = RangeOrder(make_shuffled_keys_df(spark, keys), ["key"]).with_next(
            "next", "label"
        )
        expected = zip(keys, map(str, [*keys[1:], *keys[:1]]), strict=True)
        assert_same_rows(result_df.select("key", "next"), expected)
