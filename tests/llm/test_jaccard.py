"""Test the Jaccard similarity join against a brute-force Python implementation."""

import random
import re
import string
from itertools import combinations

import duckdb
import numpy as np
import pytest

from quoteflow.llm import queries, tiling
from quoteflow.llm.arrays import lengths_to_offsets
from quoteflow.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_jaccard_components,
)
from quoteflow.llm.prefix_filter import Tile
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, words

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_clusters(rows, width=5, percent=80):
    shingle_sets = []
    for _, text, *_ in rows:
        tokens = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        starts = range(max(len(tokens) - width + 1, min(len(tokens), 1)))
        shingle_sets.append({tuple(tokens[start : start + width]) for start in starts})
    components = [{row} for row in range(len(rows))]
    degrees = [0] * len(rows)
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= percent * len(left | right):
            degrees[i] += 1
            degrees[j] += 1
            for row in (merged := components[i] | components[j]):
                components[row] = merged
    component_ids = [
        min({rows[row][0] for row in component} - {None}, default=None)
        for component in components
    ]
    return list(
        zip(
            (row[0] for row in rows),
            map(len, shingle_sets),
            component_ids,
            degrees,
            strict=True,
        )
    )


def make_near_duplicate_corpus():
    """Return a dense near-duplicate cluster, a transitive chain, shared-prefix and short texts."""
    rng = random.Random(0)

    def apply_random_edits(tokens, n_edits):
        tokens = list(tokens)
        for _ in range(n_edits):
            pos = rng.randrange(len(tokens))
            tokens[pos : pos + rng.randint(0, 1)] = words(
                rng.randint(0, 1), rng.random()
            )
        return tokens

    texts = [apply_random_edits(words(90, 1), rng.randint(0, 3)) for _ in range(150)]
    texts += [words(400, 2)[start : start + 100] for start in range(0, 300, 9)]
    texts += [words(60, 3) + words(rng.randint(0, 30), 10 + n) for n in range(60)]
    texts += [
        apply_random_edits(words(40 + 20 * (n // 3), 100 + n // 3), n % 3)
        for n in range(60)
    ]
    texts += [
        rng.choices(["a", "A", "b", "É", "é"], k=rng.randint(0, 7)) for _ in range(80)
    ]
    rng.shuffle(texts)
    return [
        (doc_id, rng.choice(" \n\t").join(text)) for doc_id, text in enumerate(texts)
    ]


def make_templated_corpus():
    """Return template variants that match each other, only their unfilled template, or neither."""

    def fill_template(template_id, variant_id, n_slots):
        return words(44, template_id) + [
            f"{template_id}-{variant_id}-{slot}" for slot in range(n_slots)
        ]

    texts = [fill_template(1, i, 1 + i % 2) for i in range(200)]
    texts += [fill_template(2, i % 15, 8) for i in range(20)] + [words(44, 2)]
    texts += [fill_template(3, i % 15, 8) for i in range(20)]
    return [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the input row count of each call to ``tiling.map_groups``."""
    row_counts, map_groups = [], tiling.map_groups

    def map_groups_spy(df, *args):
        row_counts.append(df.count())
        return map_groups(df, *args)

    monkeypatch.setattr(tiling, "map_groups", map_groups_spy)
    return row_counts


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_tile_pairs_match_brute_force(percent):
    rng = np.random.default_rng(percent)
    membership = rng.random((60, 14)) < np.linspace(0.1, 0.98, 14)
    weights = rng.integers(1, 5, 14)
    unique_counts = rng.integers(0, 2, 60)
    sizes = membership @ weights + unique_counts
    overlaps = membership * weights @ membership.T
    ranks = np.nonzero(membership)[1]
    is_similar = 100 * overlaps >= percent * (sizes[:, None] + sizes - overlaps)
    pairs = []
    for shard in range(3):
        entries = (
            lengths_to_offsets(membership.sum(axis=1)),
            ranks,
            weights[ranks],
            ranks % 3 == shard,
        )
        pairs += zip(
            *Tile(sizes, np.zeros(60, bool), *entries).links(percent), strict=True
        )
    assert sorted(pairs) == [*zip(*np.nonzero(np.triu(is_similar, 1)), strict=True)]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(block_sets=16),
        SimilarityConfig(width=2, percent=50, block_tokens=2000),
    ],
)
def test_components_and_degrees_match_brute_force(spark, similarity):
    rows = make_near_duplicate_corpus()
    expected = brute_force_clusters(rows, similarity.width, similarity.percent)
    assert max(row[3] for row in expected) > 50
    assert_same_rows(
        find_jaccard_components(make_documents_df(spark, rows), similarity), expected
    )


def test_template_variants_are_compared_once_and_keep_all_edges(spark, tile_rows):
    rows = make_templated_corpus()
    expected = brute_force_clusters(rows)
    assert len({row[2] for row in expected}) == 2 + 15
    components_df = find_jaccard_components(
        make_documents_df(spark, rows), SimilarityConfig(block_sets=16)
    )
    assert_same_rows(components_df, expected)
    assert sum(tile_rows) < 10


def test_deduplicates_dense_cluster_in_linear_work_without_missing_leaf_nodes(
    spark, tile_rows
):
    cluster = [words(200, 1) for _ in range(180)]
    for i, text in enumerate(cluster, 10):
        text[i] = f"edit-{i}"
    # With 49 extra words, a text just meets the threshold against its source and matches no other.
    borderline_texts = [
        cluster[i] + [f"{i}-{n}" for n in range(49 + i % 2)] for i in range(0, 180, 45)
    ]
    rows = [
        (doc_id, " ".join(text))
        for doc_id, text in enumerate(cluster + borderline_texts)
    ]
    expected = brute_force_clusters(rows)
    assert [row[3] for row in expected[len(cluster) :]] == [1, 0, 1, 0]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, rows), SimilarityConfig(block_sets=6)
    )
    assert_same_rows(deduplicated_df.select("doc_id"), {(row[2],) for row in expected})
    assert len(tile_rows) == 2 and sum(tile_rows) < len(rows) ** 2 / 6 / 2


def test_deduplication_keeps_lowest_doc_id_per_component(spark):
    rows = make_near_duplicate_corpus()
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, rows), SimilarityConfig(block_sets=4)
    )
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        {(row[2],) for row in brute_force_clusters(rows)},
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (n, " ".join(words(104, n // 2)[:size]))
        for n, size in enumerate([104, 84, 104, 83])
    ]
    expected = [(0, 100, 0, 1), (1, 80, 0, 1), (2, 100, 2, 0), (3, 79, 3, 0)]
    assert_same_rows(find_jaccard_components(make_documents_df(spark, rows)), expected)


def test_handles_edge_case_rows(odd_docs):
    assert_same_rows(
        find_jaccard_components(odd_docs), brute_force_clusters(make_edge_case_rows())
    )
    expected = {row for row in collect_rows(odd_docs) if row[0] != 6}
    assert_same_rows(drop_near_duplicates(odd_docs), expected)


def test_handles_empty_input(no_docs):
    assert find_jaccard_components(no_docs).isEmpty()


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(queries.JACCARD_JOIN_SQL).to_arrow_table()
    assert_same_rows(queries.jaccard_join(spark, sample_dir), expected)
