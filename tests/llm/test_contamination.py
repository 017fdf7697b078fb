"""Test windowed SimHash against a NumPy reference, and detection of synthetic benchmark items."""

import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quoteflow.llm import queries, simhash
from quoteflow.llm.contamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import make_documents_df, generate_text, words


def make_benchmark_df(spark, rows):
    return make_df(spark, rows, "item_id BIGINT, text STRING")


def test_fingerprints_match_bitwise_majority_across_segments(spark):
    tokens = words(simhash.SEGMENT_WORDS + 301, 0)
    features = [
        (word, next_word if len(word) <= 3 else None)
        for word, next_word in zip(tokens, tokens[1:])
    ]
    hashes_df = make_df(spark, features, "word STRING, after STRING").select(
        F.xxhash64("word", "after")
    )
    hash_bits = (np.array(collect_rows(hashes_df)) >> np.arange(64)) & 1
    expected = [
        (
            shape_id,
            start,
            (2 * hash_bits[start : start + shape.words].sum(axis=0) > shape.words),
        )
        for shape_id, shape in enumerate(simhash.WINDOW_SHAPES)
        for start in range(0, len(hash_bits) - shape.words + 1, shape.stride)
    ]
    words_df = make_df(
        spark, [(tokens,), ([],), (["ka", "lo"],)], "words ARRAY<STRING>"
    )
    assert_same_rows(
        simhash.fingerprint_windows(words_df, range(len(simhash.WINDOW_SHAPES))),
        [
            (shape_id, start, int(bits @ (1 << np.arange(64))))
            for shape_id, start, bits in expected
        ],
    )


@pytest.mark.parametrize("radius", [3, 7, 9])
def test_block_keys_find_all_pairs_at_hamming_radius(spark, radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(-(2**63), 2**63, 2000)
    neighbors = fingerprints ^ [
        (1 << rng.permutation(64)[:radius]).sum() for _ in fingerprints
    ]
    pairs_df = make_df(
        spark,
        zip(fingerprints.tolist(), neighbors.tolist()),
        "one BIGINT, other BIGINT",
    )
    keys_df = pairs_df.withColumn("shape", F.lit(5)).select(
        simhash.block_keys("shape", "one"), simhash.block_keys("shape", "other")
    )
    left_keys, right_keys = np.array(keys_df.collect()).transpose(1, 0, 2)
    assert (
        np.isin(left_keys ^ right_keys, simhash.block_flip_masks(radius))
        .any(axis=1)
        .all()
    )


def test_finds_exact_matches_of_any_length_at_any_offset(spark):
    items = {
        size: generate_text(size, size) for size in [*range(5, 42), 63, 64, 130, 700]
    }
    rng, cases = random.Random(0), []
    for size in items:
        cases += [
            (size, 0, 0),
            (size, rng.randint(1, 70), 9),
            (size, 2047 - size // 2, 0),
        ]
    rows = [
        (
            doc_id,
            f"{generate_text(prefix_len, -1 - doc_id)} {items[size]} {generate_text(suffix_len, 999)}",
        )
        for doc_id, (size, prefix_len, suffix_len) in enumerate(cases, 1000)
    ]
    rows += [(doc_id, generate_text(300, 5000 + doc_id)) for doc_id in range(50)]
    matches_df = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items.items())
    )
    expected = [
        (doc_id, size, 1.0, prefix_len, 0)
        for doc_id, (size, prefix_len, _) in enumerate(cases, 1000)
    ]
    assert_same_rows(matches_df, expected)


def max_shingle_containment(item_words, doc_words):
    """Return the item's maximum unweighted shingle containment over all windows of the document."""
    item_shingles = set(zip(*(item_words[offset:] for offset in range(5))))
    doc_shingles = list(zip(*(doc_words[offset:] for offset in range(5))))
    window_size = len(item_words) + 2 * math.ceil(len(item_words) / 8) - 4
    starts = [
        pos for pos, shingle in enumerate(doc_shingles) if shingle in item_shingles
    ]
    return max(
        (
            len(item_shingles & {*doc_shingles[pos : pos + window_size]})
            for pos in starts
        ),
        default=0,
    ) / len(item_shingles)


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(radius=0, threshold=0.6)]
)
def test_edited_item_detection_matches_brute_force(spark, matching):
    items = {size: words(size, size) for size in range(29, 61)}
    rng, texts = random.Random(0), []
    for size, item in items.items():
        for n_removed, n_added in [
            (1, 1),
            (1, 0),
            (0, 1),
            (2, 2),
            (0, size // 4),
            (0, size // 2),
        ] * 4:
            pos = rng.randrange(size // 3, 2 * size // 3)
            edited_item = [*item[:pos], *["edit"] * n_added, *item[pos + n_removed :]]
            texts.append(
                words(rng.randrange(150), 1000 + len(texts))
                + edited_item
                + words(pos, 999)
            )
    expected = [
        (doc_id, size, containment)
        for doc_id, text in enumerate(texts)
        for size, item in items.items()
        if (containment := max_shingle_containment(item, text)) >= matching.threshold
    ]
    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark_df = make_benchmark_df(
        spark, [(size, " ".join(item)) for size, item in items.items()]
    )
    actual = [
        row[:3]
        for row in collect_rows(find_contamination(docs_df, benchmark_df, matching))
    ]
    assert len(actual) == len(expected) > 500
    assert_same_rows(actual, expected)


def test_similarity_is_weighted_shingle_containment(spark):
    template, long_item = words(40, 1), words(200, 2)
    items = [(n, " ".join(template + words(6, 10 + n))) for n in range(9)] + [
        (9, " ".join(long_item))
    ]
    texts = [
        "!! ".join(word.upper() for word in long_item),
        " ".join([*long_item[:190], "changed", *long_item[191:]]),
        " ".join([*long_item[:8], "inserted", *long_item[8:]]),
        " ".join(template + words(6, 10)[:5]),
        " ".join(template + words(6, 99)),
        " ".join(long_item[:140]),
    ]
    matches_df = find_contamination(
        make_documents_df(spark, enumerate(texts)), make_benchmark_df(spark, items)
    )
    template_weight = 36 * math.log1p(10 / 9)
    unique_weight = math.log1p(10)
    assert_same_rows(
        matches_df.select("doc_id", "item_id", "similarity"),
        [
            (0, 9, 1.0),
            (1, 9, 191 / 196),
            (2, 9, 192 / 196),
            (
                3,
                0,
                (template_weight + 5 * unique_weight)
                / (template_weight + 6 * unique_weight),
            ),
        ],
    )


def test_items_shorter_than_a_shingle_require_full_match(spark):
    items = [
        (1, "zed"),
        (2, "red fox"),
        (3, "one two three"),
        (4, "a b c d"),
        (5, generate_text(20, 5)),
    ]
    texts = [
        "Zed",
        f"{generate_text(30, 0)} RED, fox! {generate_text(30, 1)} red fox",
        f"{generate_text(7, 2)} one two three",
        f"a b c d {generate_text(20, 5)}",
        "zeds fox red one two and three a b c",
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    benchmark_df = make_benchmark_df(spark, [*items, (6, "?!")])
    assert_same_rows(
        find_contamination(docs_df, benchmark_df).drop("distance"),
        [
            (0, 1, 1.0, 0),
            (1, 2, 1.0, 30),
            (2, 3, 1.0, 7),
            (3, 4, 1.0, 0),
            (3, 5, 1.0, 4),
        ],
    )
    assert_same_rows(drop_contaminated(docs_df, benchmark_df).select("doc_id"), [(4,)])


def test_handles_edge_case_documents_and_benchmark_items(spark, odd_docs):
    tail = " ".join(words(30_000, 4)[-20:])
    items = [
        (1, tail),
        (1, tail),
        (None, generate_text(50, 7, "bb")),
        (2, None),
        (3, ""),
        (4, "12 34"),
    ]
    matches_df = find_contamination(
        odd_docs, make_benchmark_df(spark, items), MatchConfig(broadcast_rows=0)
    )
    assert_same_rows(
        matches_df.select("doc_id", "item_id"), [(3, 4), (4, 1), (7, None)]
    )
    clean_df = odd_docs.filter("NOT (doc_id <=> 3 OR doc_id <=> 4 OR lang <=> 'bb')")
    assert_same_rows(
        drop_contaminated(odd_docs, make_benchmark_df(spark, items)), clean_df
    )


def test_handles_empty_inputs(spark, odd_docs, no_docs):
    assert find_contamination(
        no_docs, make_benchmark_df(spark, [(1, generate_text(20, 1))])
    ).isEmpty()
    assert_same_rows(
        drop_contaminated(odd_docs, make_benchmark_df(spark, [])), odd_docs
    )


@pytest.mark.usefixtures("built_in_only")
def test_finds_all_exact_matches_in_sample_data(spark, sample_dir, sample_docs):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    exact_matches = {
        (doc["doc_id"], item["item_id"])
        for doc in sample_docs
        for item in items
        if item["text"] in doc["text"]
    }
    actual = {
        row[:2] for row in collect_rows(queries.benchmark_matches(spark, sample_dir))
    }
    assert (
        exact_matches
        and exact_matches <= actual
        and len(actual) <= 1.2 * len(exact_matches)
    )
