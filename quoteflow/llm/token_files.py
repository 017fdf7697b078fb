"""Read and write a corpus's token ids as Huffman-coded files.

A token folder holds two Parquet tables, so Spark's commit protocol handles executor failures and
any file system that Spark supports can be used:

``documents``
    One row per document, sorted by ``doc_id`` within and across files. ``bits`` holds the codes of
    its ``n_tokens`` ids, most significant bit first. ``checkpoints`` holds the bit offsets of its
    independently decodable blocks. ``start`` is the total token count of all preceding documents.
``code``
    One row, written last: the code ``lengths`` (one byte per token id) and ``block_tokens``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.arrays import (
    SLICE_BYTES,
    lengths_to_offsets,
    pack,
    iter_slices,
    unpack,
)
from quoteflow.llm.huffman import EncodedDocuments, HuffmanCode, compute_code_lengths
from quoteflow.llm.ordering import RangeOrder
from quoteflow.llm.tables import staged_briefly
from quoteflow.llm.tokens import ID_TYPE, TOKENIZED, Vocabulary, prepare_texts

_DOCUMENTS_SCHEMA = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, checkpoints ARRAY<BIGINT>, bits BINARY"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    max_bits: int = 18,
    block_tokens: int = 256,
) -> None:
    """Tokenize ``docs`` once, fit a Huffman code to the token counts, and write a token folder.

    Null or empty text yields only ``end_id``, and text is never truncated. All rows are written,
    including duplicates. Null document ids sort first, and ties are broken by a hash of the text.
    Other columns are ignored. Empty input produces a folder with no documents. The write fails
    rather than overwrite an existing token folder.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary(spark, tokenizer_file, end_id)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (batch for batch, _, _ in vocabulary.encode(batches))

    with staged_briefly(
        prepare_texts(docs).mapInArrow(tokenize, TOKENIZED)
    ) as tokenized:
        code = HuffmanCode(
            compute_code_lengths(_count_token_ids(tokenized, vocabulary), max_bits),
            block_tokens,
        )
        # Encode before sorting to minimize the shuffle size.
        encoded = tokenized.withColumn(
            "coded", _encode_token_ids("ids", code, vocabulary.compact_type)
        )
        order = RangeOrder(encoded.drop("ids"), ["doc_id", "text_key"])
        with_offsets = order.with_total_before("start", F.col("n_tokens"))
        with_offsets.select("doc_id", "start", "n_tokens", "coded.*").write.parquet(
            f"{folder}/documents"
        )
    spark.range(0, 1, numPartitions=1).select(
        F.lit(code.lengths.tobytes()).alias("lengths"),
        F.lit(block_tokens).alias("block_tokens"),
    ).write.parquet(f"{folder}/code")


def read_token_files(
    spark: SparkSession, folder: str, where: Column | None = None
) -> DataFrame:
    """Decode a token folder to ``doc_id, start, n_tokens, ids``.

    ``ids`` is a binary value of little-endian unsigned 32-bit integers. A ``where`` predicate on
    the other columns is pushed down to the scan, so only matching documents are decoded.
    """
    header = spark.read.parquet(f"{folder}/code").first()
    code = HuffmanCode(np.frombuffer(header.lengths, np.uint8), header.block_tokens)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["bits"], SLICE_BYTES // 2):
                rows = batch[row_slice]
                checkpoints = rows["checkpoints"]
                token_counts = rows["n_tokens"].to_numpy()
                block_offsets = lengths_to_offsets(
                    checkpoints.value_lengths().to_numpy()
                )
                encoded = EncodedDocuments(
                    *unpack(rows["bits"]),
                    checkpoints.flatten().to_numpy(),
                    block_offsets,
                )
                ids = pack(
                    code.decode(encoded, token_counts).astype(ID_TYPE),
                    lengths_to_offsets(token_counts),
                )
                yield rows.drop_columns(["checkpoints", "bits"]).append_column(
                    "ids", ids
                )

    documents = spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{folder}/documents")
    if where is not None:
        documents = documents.filter(where)
    return documents.mapInArrow(
        decode, "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
    )


def _count_token_ids(tokenized: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Count occurrences of each token id. Each task and the driver hold at most one count per id."""
    vocab_size = vocabulary.size
    id_type = vocabulary.compact_type

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for row_slice in iter_slices(batch["ids"]):
                local_counts += np.bincount(
                    unpack(batch["ids"][row_slice], id_type)[0], minlength=vocab_size
                )
        yield pa.record_batch(
            {"id": np.flatnonzero(local_counts), "uses": local_counts[local_counts > 0]}
        )

    partial_counts = tokenized.select("ids").mapInArrow(
        count_partition, "id BIGINT, uses BIGINT"
    )
    counts = np.zeros(vocab_size, np.int64)
    for token_id, count in partial_counts.groupBy("id").agg(F.sum("uses")).collect():
        counts[token_id] = count
    return counts


def _encode_token_ids(ids_column: str, code: HuffmanCode, id_type: str) -> Column:
    @F.arrow_udf("checkpoints ARRAY<BIGINT>, bits BINARY")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in iter_slices(values, SLICE_BYTES // 4):
                encoded = code.encode(*unpack(values[row_slice], id_type))
                checkpoints = pa.ListArray.from_arrays(
                    encoded.block_bounds, encoded.checkpoints
                )
                bits = pack(encoded.data, encoded.byte_bounds)
                yield pa.StructArray.from_arrays(
                    [checkpoints, bits], ["checkpoints", "bits"]
                )

    return encode(ids_column)
