"""Compute Hilbert curve keys for documents from a random projection of their feature vectors."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

_DOCUMENTS_PER_BATCH = 1024


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the index of each row of ``points`` on a Hilbert curve of side length ``2 ** bits``.

    This is a vectorized implementation of the transform from Skilling (2004).
    """
    axes = np.array(points.T, dtype=np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_upper_half = (axis >> level) & 1 == 1
            swap_mask = np.where(is_upper_half, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_upper_half, low_mask, swap_mask)
    index = np.zeros(len(points), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits form a Gray code; decode it with a running XOR.
            index = (index << 1) | ((index ^ (axis >> level)) & 1)
    return index


@dataclass(frozen=True)
class HilbertProjection:
    """Hashes token ids into ``features`` buckets and projects the counts down to ``dimensions``."""

    dimensions: int = 5
    features: int = 1024
    seed: int = 0

    def __post_init__(self):
        if not 2 <= self.dimensions <= 31:
            raise ValueError("A curve has between 2 and 31 dimensions")

    @cached_property
    def _signs(self) -> np.ndarray:
        # Unlike the newer generators, RandomState is reproducible across NumPy versions.
        draws = np.random.RandomState(self.seed).randint(
            2, size=(self.features, self.dimensions)
        )
        return 2.0 * draws - 1

    def keys(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the Hilbert key of each non-empty document ``ids[bounds[i]:bounds[i + 1]]``."""
        points = [
            self._project(ids, bounds[start : start + _DOCUMENTS_PER_BATCH + 1])
            for start in range(0, len(bounds) - 1, _DOCUMENTS_PER_BATCH)
        ]
        bits = 62 // self.dimensions
        # Projected unit vectors are roughly standard normal; tanh spreads them over the hypercube.
        cells = (np.tanh(np.concatenate(points)) + 1) / 2 * ((1 << bits) - 1)
        return hilbert_index(cells.astype(np.int64), bits)

    def _project(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        n_docs = len(bounds) - 1
        hashes = (
            ids[bounds[0] : bounds[-1]].astype(np.uint32) * np.uint32(0x9E3779B1) >> 12
        )
        row_offsets = np.repeat(np.arange(n_docs) * self.features, np.diff(bounds))
        counts = np.bincount(
            row_offsets + hashes % self.features, minlength=n_docs * self.features
        )
        # Square roots downweight frequent tokens. Integer values keep sums independent of batching.
        vectors = np.floor(16 * np.sqrt(counts)).reshape(n_docs, self.features)
        return (
            vectors
            @ self._signs
            / np.sqrt(np.square(vectors).sum(axis=1, keepdims=True))
        )
