"""Sets of word shingles as 64-bit hashes, and counts of the shingles unique to each set."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from quoteflow.llm.arrays import (
    SLICE_BYTES,
    lengths_to_offsets,
    pack,
    run_starts,
    iter_slices,
    unpack,
)
from quoteflow.session import shuffle_partitions

SHINGLES_PER_BUCKET = 1_500_000

# Sentinel owner for a shingle that occurs in multiple sets.
_SHARED = 0

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class ShingleSets:
    """Text ``i`` has the sorted ``hashes[bounds[i]:bounds[i + 1]]``, which hash to ``keys[i]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build each text's set of ``width``-word shingles. A shorter text is a single shingle.

        Words are split on ASCII whitespace, and only ASCII letters are lowercased.
        """
        word_hashes, counts = _hash_words(texts)
        # Pad each text with zeros, so that a short text's only shingle ends in the padding.
        bounds = lengths_to_offsets(counts + width)
        padded = np.zeros(bounds[-1] + width, np.uint64)
        padded[
            np.arange(len(word_hashes))
            + np.repeat(np.arange(len(counts)) * width, counts)
        ] = word_hashes
        shingle_hashes = np.zeros(bounds[-1], np.uint64)
        for offset in range(width):
            shingle_hashes ^= padded[offset : offset + len(shingle_hashes)]
            shingle_hashes *= _HASH_MULTIPLIER
            shingle_hashes ^= shingle_hashes >> np.uint64(32)
        ends = bounds[:-1] + np.maximum(counts - width + 1, np.minimum(counts, 1))
        sets = []
        for start, end in zip(bounds[:-1].tolist(), ends.tolist(), strict=True):
            sorted_hashes = np.sort(shingle_hashes[start:end])
            sets.append(sorted_hashes[run_starts(sorted_hashes)])
        keys = np.array(
            [xxhash.xxh3_64_intdigest(hashes) for hashes in sets], np.uint64
        )
        return cls(
            np.concatenate(sets),
            lengths_to_offsets([*map(len, sets)]),
            keys.view(np.int64),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)


def compute_unshared_lower_bound(
    texts: DataFrame, width: int, sample_fraction: float, total_shingles: int
) -> DataFrame:
    """Return ``set_key, unshared``: a lower bound on the number of shingles unique to each set.

    All texts are compared on the lowest ``sample_fraction`` of the hash range. Sampling and hash
    collisions can only lower the bound. ``total_shingles`` is the summed size of all sets, and
    determines the number of buckets. Hashes and counts are shuffled in packed blocks. Shingles are
    deduplicated within each slice of texts, so that a very common one does not skew its bucket.
    """
    min_buckets = int(total_shingles * sample_fraction / SHINGLES_PER_BUCKET)
    num_buckets = max(min_buckets, shuffle_partitions(texts.sparkSession))
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], 2 * SLICE_BYTES):
                sets = ShingleSets.of(batch["text"][row_slice], width)
                is_sampled = sets.hashes <= max_hash
                hashes = sets.hashes[is_sampled]
                owners = np.repeat(sets.keys, sets.sizes)[is_sampled]
                hashes, owners = _resolve_hash_owners(hashes, owners)
                bucket_ids = (hashes >> np.uint64(32)) % np.uint64(num_buckets)
                yield _pack_buckets(
                    bucket_ids, hashes=hashes.astype(np.uint32), owners=owners
                )

    def count_unshared(blocks: pa.Table) -> pa.Table:
        _, owners = _resolve_hash_owners(
            _unpack_column(blocks, "hashes", "u4"),
            _unpack_column(blocks, "owners", "i8"),
        )
        keys, counts = np.unique(owners[owners != _SHARED], return_counts=True)
        return pa.table(
            _pack_buckets(
                keys % num_buckets, owners=keys, counts=counts.astype(np.uint32)
            )
        )

    return (
        texts.select("text")
        .mapInArrow(bucket_shingles, "bucket BIGINT, hashes BINARY, owners BINARY")
        .groupBy("bucket")
        .applyInArrow(count_unshared, "bucket BIGINT, owners BINARY, counts BINARY")
        .groupBy("bucket")
        .applyInArrow(_sum_unshared_counts, "set_key BIGINT, unshared BIGINT")
    )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words, and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = pc.dictionary_encode(word_lists.flatten().cast(pa.binary()))
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_ids = words.indices.to_numpy()
    # Leading or trailing whitespace produces an empty word.
    empty_indices = np.flatnonzero(word_ids == words.dictionary.index(b"").as_py())
    bounds = word_lists.offsets.to_numpy()
    return hashes[np.delete(word_ids, empty_indices)], np.diff(
        bounds - np.searchsorted(empty_indices, bounds)
    )


def _resolve_hash_owners(
    hashes: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate hashes in input order, pairing each with its sole owner or with ``_SHARED``."""
    order = np.argsort(hashes)
    starts = run_starts(hashes[order])
    sorted_owners = owners[order]
    is_shared = np.minimum.reduceat(sorted_owners, starts) != np.maximum.reduceat(
        sorted_owners, starts
    )
    keep_mask = np.zeros(len(hashes), dtype=bool)
    keep_mask[order[starts]] = True
    owners = owners.copy()
    owners[order[starts[is_shared]]] = _SHARED
    return hashes[keep_mask], owners[keep_mask]


def _pack_buckets(bucket_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per ``bucket``, with each column's entries packed into one binary value."""
    # A stable sort is fastest on the narrowest dtype.
    bucket_ids = bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0)))
    order = np.argsort(bucket_ids, kind="stable")
    starts = run_starts(bucket_ids[order])
    bounds = np.append(starts, len(order))
    packed = {name: pack(values[order], bounds) for name, values in columns.items()}
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]].astype(np.int64), **packed}
    )


def _unpack_column(blocks: pa.Table, column: str, dtype: str) -> np.ndarray:
    return unpack(blocks[column].combine_chunks(), dtype)[0]


def _sum_unshared_counts(blocks: pa.Table) -> pa.Table:
    keys, key_indices = np.unique(
        _unpack_column(blocks, "owners", "i8"), return_inverse=True
    )
    sums = np.bincount(key_indices, weights=_unpack_column(blocks, "counts", "u4"))
    return pa.table({"set_key": keys, "unshared": sums.astype(np.int64)})
