"""Canonical length-limited Huffman coding, vectorized over batches of documents."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from quoteflow.llm.arrays import lengths_to_offsets, positions_within_runs, run_starts

# A code must fit in a byte-aligned 32-bit read, which can start up to 7 bits before the code.
MAX_CODE_BITS = 25


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using package-merge. Unused ids get 0.

    See Larmore and Hirschberg (1990). When counts are tied, higher ids get the shorter codes.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"max_bits must tell {len(used_ids)} ids apart and be {MAX_CODE_BITS} at most"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids]
    packages = np.empty(0, np.int64)
    levels = []
    for _ in range(max_bits):
        items = np.concatenate([leaves, packages])
        order = np.argsort(items, kind="stable")
        levels.append(order < len(leaves))
        packages = items[order[: len(order) // 2 * 2]].reshape(-1, 2).sum(axis=1)
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, 1)
    for is_leaf in reversed(levels):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


@dataclass
class EncodedDocuments:
    """Byte-aligned encoded documents, with the bit offset of each block within its document."""

    data: np.ndarray
    byte_bounds: np.ndarray
    checkpoints: np.ndarray
    block_bounds: np.ndarray


@dataclass
class HuffmanCode:
    """Canonical Huffman code defined by per-id ``lengths``, ordered by length and then by id."""

    lengths: np.ndarray
    block_tokens: int

    @cached_property
    def _width(self) -> int:
        return int(self.lengths.max(initial=1))

    @cached_property
    def _ranked(self) -> tuple[np.ndarray, np.ndarray]:
        """The used ids in code order, and the number of ``_width``-bit patterns each prefixes."""
        used_ids = np.flatnonzero(self.lengths)
        used_ids = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        return used_ids, 1 << (self._width - self.lengths[used_ids].astype(np.int64))

    @cached_property
    def _codes(self) -> np.ndarray:
        """The code for each id, left-aligned in a 64-bit word."""
        used_ids, pattern_counts = self._ranked
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[used_ids] = lengths_to_offsets(pattern_counts)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self._width)
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table mapping each ``_width``-bit pattern to the id whose code is its prefix."""
        used_ids, pattern_counts = self._ranked
        return np.resize(np.repeat(used_ids, pattern_counts), 1 << self._width).astype(
            np.uint32
        )

    def encode(self, ids: np.ndarray, bounds: np.ndarray) -> EncodedDocuments:
        """Encode the documents ``ids[bounds[i]:bounds[i + 1]]``, most significant bit first."""
        ids, sizes = ids.astype(np.intp), np.diff(bounds)
        unpadded = lengths_to_offsets(self.lengths[ids])
        byte_bounds = lengths_to_offsets((np.diff(unpadded[bounds]) + 7) // 8)
        offsets = unpadded[:-1] + np.repeat(
            8 * byte_bounds[:-1] - unpadded[bounds[:-1]], sizes
        )

        # Merge codes that start in the same 32-bit word; they may overflow into the next word.
        starts = run_starts(offsets >> 5)
        merged = np.bitwise_or.reduceat(
            self._codes[ids] >> (offsets & 31).view(np.uint64), starts
        )
        words = np.zeros(byte_bounds[-1] // 4 + 2, np.uint32)
        word_indices = offsets[starts] >> 5
        words[word_indices] = merged >> np.uint64(32)
        words[word_indices + 1] |= merged.astype(np.uint32)

        block_counts = -(-sizes // self.block_tokens)
        doc_starts = np.repeat(bounds[:-1], block_counts)
        checkpoints = offsets[
            doc_starts + positions_within_runs(block_counts) * self.block_tokens
        ]
        data = words.astype(">u4").view(np.uint8)[: byte_bounds[-1]]
        return EncodedDocuments(
            data,
            byte_bounds,
            checkpoints - offsets[doc_starts],
            lengths_to_offsets(block_counts),
        )

    def decode(self, encoded: EncodedDocuments, sizes: np.ndarray) -> np.ndarray:
        """Decode the ids of documents with token counts ``sizes``, vectorized across blocks."""
        block_counts = np.diff(encoded.block_bounds)
        offsets = encoded.checkpoints + np.repeat(
            8 * encoded.byte_bounds[:-1], block_counts
        )
        padded = np.concatenate([encoded.data, np.zeros(4, np.uint8)])
        windows = np.ndarray(len(encoded.data) + 1, ">u4", padded, strides=1).astype(
            np.uint32
        )
        ids = np.empty((self.block_tokens, len(offsets)), np.uint32)
        for step in range(self.block_tokens):
            # A partial last block reads past its end; the extra ids are dropped below.
            lookahead = windows.take(offsets >> 3, mode="clip") >> (
                32 - self._width - (offsets & 7)
            )
            ids[step] = self._table[lookahead & (len(self._table) - 1)]
            offsets += self.lengths.take(ids[step])
        remaining = (
            np.repeat(sizes, block_counts)
            - positions_within_runs(block_counts) * self.block_tokens
        )
        return ids.T[np.arange(self.block_tokens) < remaining[:, None]]
