"""Tests that sharding balances shard sizes and reduces the edge cut."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from quoteflow.llm import queries
from quoteflow.llm.propagation import BalanceConfig, partition_graph
from quoteflow.llm.sharding import shard_documents
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text


def get_shard_sizes(rows):
    size_by_shard = Counter()
    for row in rows:
        size_by_shard[row.shard] += row.size
    return sorted(size_by_shard.values())


def assert_contiguous_slots(rows):
    row_counts = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard, count in row_counts.items() for slot in range(count)
    ]
    assert_same_rows([(row.shard, row.slot) for row in rows], expected)


@pytest.mark.parametrize("slack", [0.25, 0.01])
def test_label_propagation_colocates_communities_within_balance_tolerance(spark, slack):
    rng = random.Random(0)
    edges = [
        (n, n % 200 + 200 * rng.randrange(8)) for n in range(1600) for _ in range(4)
    ]
    graph = (
        make_df(
            spark,
            [(n, rng.randint(5, 15)) for n in range(1600)],
            "node BIGINT, size BIGINT",
        ),
        make_df(spark, edges, "one BIGINT, other BIGINT"),
    )
    cut_ratios = []
    for passes in (0, 4):
        rows = partition_graph(
            *graph, BalanceConfig(4, slack, max_passes=passes)
        ).collect()
        shard_by_node = {row.node: row.shard for row in rows}
        assert len(rows) == len(shard_by_node) == 1600
        assert get_shard_sizes(rows) == pytest.approx(
            [sum(get_shard_sizes(rows)) / 4] * 4, rel=slack
        )
        cut_ratios.append(
            sum(shard_by_node[src] != shard_by_node[dst] for src, dst in edges)
            / len(edges)
        )
    assert cut_ratios[0] > 0.6 and cut_ratios[1] < 0.25


def test_label_propagation_continues_while_edge_cut_decreases(spark):
    rng = random.Random(0)
    edges = [(n, n % 20 + 20 * rng.randrange(30)) for n in range(600) for _ in range(2)]
    graph = (
        make_df(spark, [(n, 10) for n in range(3000)], "node BIGINT, size BIGINT"),
        make_df(spark, edges, "one BIGINT, other BIGINT"),
    )

    def count_cut_edges(config):
        rows = partition_graph(*graph, config).collect()
        assert get_shard_sizes(rows) == pytest.approx([7500] * 4, rel=config.slack)
        shard_by_node = {row.node: row.shard for row in rows}
        return sum(shard_by_node[src] != shard_by_node[dst] for src, dst in edges)

    converged_cut = count_cut_edges(BalanceConfig(4))
    capped_cut = count_cut_edges(BalanceConfig(4, max_passes=6))
    assert converged_cut < capped_cut


def test_colocates_duplicates_and_shared_paragraphs_but_splits_hot_key(spark):
    texts = [generate_text(40, 0)] * 500 + [
        generate_text(20, 1 + n // 4) for n in range(200)
    ]
    texts += [
        f"{generate_text(5, 1000 + n)}\n{generate_text(50, 100 + n // 4)}"
        for n in range(200)
    ]
    texts += [generate_text(40, 2000 + n) for n in range(600)]
    rows = shard_documents(
        make_documents_df(spark, enumerate(texts)), BalanceConfig(8)
    ).collect()
    shard_ids = [row.shard for row in sorted(rows)]
    assert all(
        len(set(shard_ids[start : start + 4])) == 1 for start in range(500, 700, 4)
    )
    assert (
        sum(len(set(shard_ids[start : start + 4])) == 1 for start in range(700, 900, 4))
        >= 40
    )
    assert get_shard_sizes(rows) == pytest.approx(
        [sum(get_shard_sizes(rows)) / 8] * 8, rel=0.02
    )
    assert_contiguous_slots(rows)


def test_handles_edge_case_and_empty_inputs(odd_docs, no_docs):
    rows = shard_documents(odd_docs, BalanceConfig(3)).collect()
    encoded = [
        (doc_id, (text or "").encode()) for doc_id, text, _ in make_edge_case_rows()
    ]
    expected = [(doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in encoded]
    assert_same_rows([row[:3] for row in rows], expected)
    assert_contiguous_slots(rows)
    (longest_doc_shard,) = (row.shard for row in rows if row.doc_id == 4)
    assert [row.doc_id for row in rows if row.shard == longest_doc_shard] == [4]
    assert shard_documents(no_docs, BalanceConfig(3)).isEmpty()


@pytest.mark.usefixtures("built_in_only")
def test_sample_shards_are_balanced_and_colocate_duplicates(
    spark, sample_dir, sample_docs
):
    rows = queries.balanced_shards(spark, sample_dir).orderBy("doc_id").collect()
    groups = defaultdict(list)
    for row, doc in zip(rows, sample_docs, strict=True):
        groups[doc["text"]].append(row)
    target_size = sum(get_shard_sizes(rows)) / 40
    assert get_shard_sizes(rows) == pytest.approx([target_size] * 40, rel=0.06)
    assert all(
        len(get_shard_sizes(group)) == 1
        for group in groups.values()
        if sum(get_shard_sizes(group)) <= target_size
    )
    assert_contiguous_slots(rows)
