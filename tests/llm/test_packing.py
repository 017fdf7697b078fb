"""Tests for Hilbert curve ordering and lossless sequence packing."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from quoteflow.llm import queries
from quoteflow.llm.hilbert import hilbert_index
from quoteflow.llm.packing import assemble_sequences, pack_in_hilbert_order
from quoteflow.llm.tokens import tokenizer_path
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    reference_token_ids,
    generate_text,
)


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array([*product(range(1 << bits), repeat=dimensions)])
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_packing_round_trips_edge_cases_and_pads_only_last_sequence(odd_docs):
    chunks_df = pack_in_hilbert_order(
        odd_docs, tokenizer_path(), 0, sequence_tokens=100
    )
    rows = chunks_df.orderBy("sequence_id", "offset").collect()
    reconstructed, position = [], 0
    for row in rows:
        if row.start == 0:
            reconstructed.append((row.doc_id, []))
        assert (row.sequence_id, row.offset) == divmod(position, 100)
        assert row.start == len(reconstructed[-1][1]) and row.offset + row.length <= 100
        reconstructed[-1][1].extend(np.frombuffer(row.ids, "<u4").tolist())
        position += row.length
    doc_ids, texts, _ = zip(*make_edge_case_rows(), strict=True)
    assert_same_rows(
        reconstructed, zip(doc_ids, reference_token_ids(texts, 0), strict=True)
    )

    sequences = assemble_sequences(chunks_df, 9, 100).orderBy("sequence_id").collect()
    padding = np.full(-position % 100, 9, "<u4").tobytes()
    assert (
        b"".join(row.ids for row in sequences)
        == b"".join(row.ids for row in rows) + padding
    )


def test_hilbert_order_clusters_similar_documents(spark):
    langs = ["aa", "bb", "cc"] * 70
    texts = [generate_text(150, seed, lang) for seed, lang in enumerate(langs)]
    chunks_df = pack_in_hilbert_order(
        make_documents_df(spark, enumerate(texts + texts[:3])), tokenizer_path(), 0
    )
    first_chunks = (
        chunks_df.filter("start = 0").orderBy("sequence_id", "offset").collect()
    )
    doc_order = [row.doc_id for row in first_chunks]
    assert (
        np.mean(
            [prev_id % 3 == next_id % 3 for prev_id, next_id in pairwise(doc_order)]
        )
        > 0.9
    )
    assert all(
        doc_order.index(210 + doc_id) == doc_order.index(doc_id) + 1
        for doc_id in range(3)
    )


def test_empty_input_produces_no_chunks(no_docs):
    assert pack_in_hilbert_order(no_docs, tokenizer_path(), 0).isEmpty()


def test_sample_checksums_match_reference(spark, sample_dir, sample_docs):
    encoded = reference_token_ids((doc["text"] for doc in sample_docs), 0)
    ids_by_doc = {
        doc["doc_id"]: token_ids
        for doc, token_ids in zip(sample_docs, encoded, strict=True)
    }
    rows = queries.hilbert_packing(spark, sample_dir).collect()
    for row in rows:
        chunk = np.array(
            ids_by_doc[row.doc_id][row.start : row.start + row.length], "<u4"
        )
        assert (row.ids_crc32, row.doc_tokens) == (
            zlib.crc32(chunk),
            len(ids_by_doc[row.doc_id]),
        )
    total_tokens = sum(map(len, encoded))
    assert sum(row.length for row in rows) == total_tokens
    assert {row.sequence_id for row in rows} == set(range(-(-total_tokens // 1024)))
