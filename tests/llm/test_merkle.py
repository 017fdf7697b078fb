"""Test Merkle tree fingerprints against a hashlib reference, plus similarity and edit detection."""

import hashlib
import re

from pyspark.sql import functions as F

from quoteflow.llm.merkle import (
    fingerprint_documents,
    tree_similarity,
    locate_edits,
    build_merkle_tree,
)
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text

LINES = [generate_text(5 + i % 7, i) for i in range(200)]


def digest(level, content):
    return hashlib.sha256(f"{chr(level)}{content}".encode()).hexdigest()


def paragraph_digest(line):
    return digest(
        1, "".join(digest(0, sentence) for sentence in re.split("(?<=[.!?]) ", line))
    )


def split_sections(text):
    sections, at_boundary = [], True
    for line in (text or "").split("\n"):
        if at_boundary or line.startswith("#"):
            sections.append([])
        sections[-1].append(line)
        at_boundary = not line or paragraph_digest(line)[0] in "01"
    return sections


def root_of(text):
    branches = (
        "".join(map(paragraph_digest, section)) for section in split_sections(text)
    )
    return digest(3, "".join(digest(2, branch) for branch in branches))


def make_tree_pairs_df(spark, pairs):
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    texts_df = make_df(spark, rows, "doc_id BIGINT, before STRING, after STRING")
    return texts_df.withColumns(
        {name: build_merkle_tree(F.col(name)) for name in ("before", "after")}
    )


def test_root_hashes_match_reference_and_change_with_any_edit(spark):
    texts = ["a", "a\n", "\na", "a\n\n", "a\r\n", "a\nb", "b\na", "a\n# b\nc"]
    texts += ["a. b", "a.\nb", "a.  b", "a. b! ", "\n".join(LINES * 100)]
    rows = collect_rows(
        fingerprint_documents(make_documents_df(spark, enumerate(texts))).drop("tree")
    )
    assert_same_rows(rows, enumerate(map(root_of, texts)))
    assert len({fingerprint for _, fingerprint in rows}) == len(texts)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    expected = [(doc_id, root_of(text)) for doc_id, text, _ in make_edge_case_rows()]
    assert_same_rows(fingerprint_documents(odd_docs).drop("tree"), expected)
    assert fingerprint_documents(no_docs).isEmpty()


def test_similarity_is_fraction_of_text_in_shared_leaves(spark):
    pairs = [
        ("abc", "abc"),
        (None, ""),
        ("abc", "xyz"),
        ("abcd\nef", "abcd\ng"),
        ("a\nb", "b\na"),
    ]
    pairs.append(("One. Two.", "One. Three."))
    similarity_df = make_tree_pairs_df(spark, pairs).select(
        "doc_id", tree_similarity(F.col("before"), F.col("after"))
    )
    assert_same_rows(similarity_df, enumerate([1.0, 1.0, 0.0, 4 / 8, 2 / 3, 4 / 15]))


def test_locates_edits_despite_shifted_lines(spark):
    edited_lines = ["new", *LINES[:50], "changed", *LINES[51:120], *LINES[121:]]
    texts = {"removed": "\n".join(LINES), "added": "\n".join(edited_lines)}
    pairs_df = make_tree_pairs_df(spark, [texts.values(), ("same", "same")])
    actual = [
        (doc_id, change, split_sections(texts[change])[section][paragraph], n_chars)
        for doc_id, change, section, paragraph, n_chars in locate_edits(
            pairs_df
        ).collect()
    ]
    changed_lines = {"added": ["new", "changed"], "removed": [LINES[50], LINES[120]]}
    expected = [
        (0, change, line, len(line))
        for change in changed_lines
        for line in changed_lines[change]
    ]
    assert_same_rows(actual, expected)
    before_digests, after_digests = pairs_df.select(
        "before.sections.digest", "after.sections.digest"
    ).first()
    assert (
        len(before_digests) > 15 and len(set(after_digests) - set(before_digests)) <= 4
    )
