"""Pack documents into training sequences so that similar documents share a sequence."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.arrays import (
    lengths_to_offsets,
    pack,
    positions_within_runs,
    iter_slices,
    unpack,
)
from quoteflow.llm.hilbert import HilbertProjection
from quoteflow.llm.ordering import RangeOrder
from quoteflow.llm.tables import stage_to_parquet
from quoteflow.llm.tokens import ID_TYPE, TOKENIZED, Vocabulary, prepare_texts

SEQUENCE_TOKENS = 1024

_PIECES_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, "
    "sequence_id BIGINT, offset BIGINT, curve_key BIGINT, ids BINARY"
)


def pack_in_hilbert_order(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    curve: HilbertProjection = HilbertProjection(),
) -> DataFrame:
    """Concatenate tokenized documents in Hilbert order and split every ``sequence_tokens`` tokens.

    Only the final sequence can be short. Each output row is one piece of a document that has
    ``doc_tokens`` tokens: ``length`` tokens beginning at ``start``, placed at ``offset`` in
    ``sequence_id``. ``ids`` holds the token ids as little-endian unsigned 32-bit integers.

    A null or empty text yields only ``eos_id``, and a long text spans multiple sequences. Every row
    is packed, including duplicates and rows with a null id. Equal curve keys are ordered by id, so
    duplicate texts stay adjacent but can still be spread across tasks. Other columns are ignored,
    and empty input produces empty output.
    """
    if sequence_tokens < 1:
        raise ValueError("A sequence holds at least one token")
    vocabulary = Vocabulary(docs.sparkSession, tokenizer_file, eos_id)
    id_type = vocabulary.compact_type

    def tokenize_with_curve_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, ids, bounds in vocabulary.encode(batches):
            yield batch.append_column("curve_key", pa.array(curve.keys(ids, bounds)))

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_slices(batch["ids"]):
                yield _split_at_sequence_boundaries(
                    batch[batch_slice], id_type, sequence_tokens
                )

    tokenized = prepare_texts(docs).mapInArrow(
        tokenize_with_curve_keys, f"{TOKENIZED}, curve_key BIGINT"
    )
    # Long documents cluster on the curve, so balance ranges by token count rather than row count.
    order = RangeOrder(
        stage_to_parquet(tokenized, "tokens"),
        ["curve_key", "doc_id", "text_key"],
        "n_tokens",
    )
    return order.with_total_before("position", F.col("n_tokens")).mapInArrow(
        split_documents, _PIECES_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, ``doc_ids`` and their start ``offsets``."""
    parts = F.col("parts")
    padding = F.lit(np.array([pad_id], ID_TYPE).tobytes())
    concatenated_ids = F.aggregate(
        parts["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequence_bytes = F.lit(sequence_tokens * np.dtype(ID_TYPE).itemsize)
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
                "parts"
            ),
        )
        .select(
            "sequence_id",
            "n_tokens",
            parts["doc_id"].alias("doc_ids"),
            parts["offset"].alias("offsets"),
            F.rpad(concatenated_ids, sequence_bytes, padding).alias("ids"),
        )
    )


def _split_at_sequence_boundaries(
    batch: pa.RecordBatch, id_type: str, sequence_tokens: int
) -> pa.RecordBatch:
    doc_starts = batch["position"].to_numpy()
    doc_lengths = batch["n_tokens"].to_numpy()
    piece_counts = (
        (doc_starts + doc_lengths - 1) // sequence_tokens
        - doc_starts // sequence_tokens
        + 1
    )
    doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
    doc_starts = doc_starts[doc_indices]
    doc_lengths = doc_lengths[doc_indices]
    sequence_ids = doc_starts // sequence_tokens + positions_within_runs(piece_counts)
    piece_starts = np.maximum(doc_starts, sequence_ids * sequence_tokens)
    piece_lengths = (
        np.minimum(doc_starts + doc_lengths, (sequence_ids + 1) * sequence_tokens)
        - piece_starts
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": piece_starts - doc_starts,
            "length": piece_lengths,
            "doc_tokens": doc_lengths,
            "sequence_id": sequence_ids,
            "offset": piece_starts % sequence_tokens,
            "curve_key": batch["curve_key"].take(doc_indices),
            "ids": pack(
                unpack(batch["ids"], id_type)[0].astype(ID_TYPE),
                lengths_to_offsets(piece_lengths),
            ),
        }
    )
