"""Tests comparing Huffman codes with a brute-force search and token files with tokenizer output."""

import zlib
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from quoteflow.llm import queries, tokens
from quoteflow.llm.arrays import lengths_to_offsets
from quoteflow.llm.huffman import EncodedDocuments, HuffmanCode, compute_code_lengths
from quoteflow.llm.token_files import read_token_files, write_token_files
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    reference_token_ids,
    generate_text,
)


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(1, 500), min_size=2, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_max_length(counts, max_length):
    lengths = compute_code_lengths(np.array(counts), max_length).tolist()
    candidates = [
        candidate
        for candidate in product(range(1, max_length + 1), repeat=len(counts))
        if sum(2.0**-length for length in candidate) <= 1
    ]
    assert tuple(lengths) in candidates
    assert np.dot(lengths, counts) == (np.array(candidates) @ counts).min()


def test_rejects_max_length_too_small_for_vocabulary():
    with pytest.raises(ValueError, match="5 ids"):
        compute_code_lengths(np.ones(5, np.int64), 2)


def test_codes_are_canonical_and_written_msb_first():
    code = HuffmanCode(np.array([3, 0, 1, 3, 2], np.uint8), block_tokens=2)
    encoded = code.encode(np.array([2, 4, 0, 3]), np.array([0, 4]))
    assert (
        "".join(map(str, np.unpackbits(encoded.data)))
        == "0" + "10" + "110" + "111" + "0" * 7
    )
    assert encoded.checkpoints.tolist() == [0, 3]


@settings(deadline=None, max_examples=100)
@given(
    st.lists(
        st.lists(st.integers(0, 40), min_size=1, max_size=30), min_size=1, max_size=6
    )
)
def test_decodes_full_documents_and_single_blocks(docs):
    counts = 2 ** np.arange(41)
    code = HuffmanCode(compute_code_lengths(counts, 16), 4)
    doc_lengths = np.array([*map(len, docs)])
    encoded = code.encode(np.concatenate(docs), lengths_to_offsets(doc_lengths))
    assert code.decode(encoded, doc_lengths).tolist() == sum(docs, [])
    last_block = docs[-1][(len(docs[-1]) - 1) // 4 * 4 :]
    encoded_block = EncodedDocuments(
        encoded.data,
        encoded.byte_bounds[-2:],
        encoded.checkpoints[-1:],
        np.array([0, 1]),
    )
    assert (
        code.decode(encoded_block, np.array([len(last_block)])).tolist() == last_block
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_matches_reference_tokenizer_on_mixed_whitespace(
    spark, name, monkeypatch
):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 50)
    fragments = [*"    \n\t\x1c\x85\xa0  　aé1.…«あ🙂", "'s", "<|endoftext|>"]
    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(fragments, size)) for size in rng.integers(0, 14, 3000)]
    batches = pa.table({"text": texts}).to_batches(max_chunksize=700)
    encoded = tokens.Vocabulary(spark, tokens.tokenizer_path(name), 2).encode(
        iter(batches)
    )
    actual = [
        token_ids.tolist()
        for _, ids, offsets in encoded
        for token_ids in np.split(ids, offsets[1:-1])
    ]
    assert actual == reference_token_ids(texts, 2, name)


def test_edge_case_rows_round_trip_in_doc_id_order(spark, odd_docs, tmp_path):
    write_token_files(
        odd_docs, str(tmp_path), tokens.tokenizer_path(), 2, block_tokens=16
    )
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    ids_per_doc = [np.frombuffer(row.ids, "<u4").tolist() for row in rows]
    doc_ids, texts, _ = zip(*make_edge_case_rows(), strict=True)
    assert [row.doc_id for row in rows] == [
        None,
        *sorted(n for n in doc_ids if n is not None),
    ]
    assert [row.start for row in rows] == [
        *accumulate(map(len, ids_per_doc[:-1]), initial=0)
    ]
    assert_same_rows(
        zip((row.doc_id for row in rows), ids_per_doc, strict=True),
        zip(doc_ids, reference_token_ids(texts, 2), strict=True),
    )
    assert read_token_files(spark, str(tmp_path), F.col("doc_id") == 5).count() == 2


def test_files_are_sorted_compressed_and_not_overwritten(spark, tmp_path):
    docs_df = make_documents_df(
        spark, [(n * 7919 % 600, generate_text(60, n)) for n in range(600)]
    )
    write_token_files(docs_df, str(tmp_path), tokens.tokenizer_path(), 2)
    files = sorted(Path(tmp_path, "documents").glob("part-*"))
    stored = pa.concat_tables(map(pq.read_table, files)).to_pydict()
    assert len(files) > 3 and stored["doc_id"] == list(range(600))
    assert sum(map(len, stored["bits"])) < sum(stored["n_tokens"])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(docs_df.limit(1), str(tmp_path), tokens.tokenizer_path(), 2)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows, tmp_path):
    write_token_files(
        make_documents_df(spark, rows), str(tmp_path), tokens.tokenizer_path(), 2
    )
    assert_same_rows(
        read_token_files(spark, str(tmp_path)), [(1, 0, 1, b"\2\0\0\0")] * len(rows)
    )


def test_sample_checksums_match_reference(spark, sample_dir, sample_docs):
    ids_per_doc = reference_token_ids((doc["text"] for doc in sample_docs), 2)
    expected = [
        (
            doc["doc_id"],
            end - len(token_ids),
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4")),
        )
        for doc, token_ids, end in zip(
            sample_docs, ids_per_doc, accumulate(map(len, ids_per_doc)), strict=True
        )
    ]
    assert_same_rows(queries.huffman_token_files(spark, sample_dir), expected)
