"""Candidate filtering and verification for one bounded tile of a set-similarity join.

The filters follow Xiao et al. (2008). A *token* represents ``weight`` shingles that always
co-occur, and all sets list their tokens in the same order, rarest first.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from quoteflow.llm.arrays import lengths_to_offsets, run_starts

# Number of segments the suffix filter splits the token order into when comparing two sets.
SUFFIX_SEGMENTS = 8

_NONE = -1


@dataclass
class Tile:
    """Shingle sets of the given ``sizes``, stored as one entry per token, grouped by set.

    ``ranks`` gives each token's position in the shared order. A tile only reports pairs whose
    rarest common token is ``owned`` by it. If any set is marked ``opposite``, only pairs across the
    two sides are considered. Shingles unique to one set need no entry: they implicitly sort first.
    """

    sizes: np.ndarray
    opposite: np.ndarray
    bounds: np.ndarray
    ranks: np.ndarray
    weights: np.ndarray
    owned: np.ndarray

    def __post_init__(self):
        self._sets = np.repeat(np.arange(len(self.sizes)), np.diff(self.bounds))
        cumulative_weights = lengths_to_offsets(self.weights)
        # Number of shingles from each entry (inclusive) to the end of its set.
        self._rest = (
            cumulative_weights[self.bounds[1:]][self._sets] - cumulative_weights[:-1]
        )

    def links(self, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs of sets whose Jaccard similarity is at least ``percent`` %."""
        left_entries, right_entries = self._prefix_join(percent)
        for filter_fn in (
            self._length_filter,
            self._positional_filter,
            self._suffix_filter,
        ):
            if not len(left_entries):
                break
            keep_mask = filter_fn(left_entries, right_entries, percent)
            left_entries = left_entries[keep_mask]
            right_entries = right_entries[keep_mask]
        left_sets = self._sets[left_entries]
        right_sets = self._sets[right_entries]
        is_similar = self._overlaps(left_sets, right_sets) >= self._needed(
            left_entries, right_entries, percent
        )
        return left_sets[is_similar], right_sets[is_similar]

    def _prefix_join(self, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the entries of the rarest common token for each pair with overlapping prefixes."""
        match_matrix = np.full((len(self.sizes),) * 2, _NONE, np.int32)
        for entries in self._prefix_postings(percent):
            sets = self._sets[entries]
            match_matrix[sets[:, None], sets] = entries[:, None]
        candidate_mask = np.triu(match_matrix != _NONE, 1)
        if self.opposite.any():
            candidate_mask &= self.opposite[:, None] != self.opposite
        left_entries = match_matrix[candidate_mask]
        right_entries = match_matrix.T[candidate_mask]
        return (
            left_entries[self.owned[left_entries]],
            right_entries[self.owned[left_entries]],
        )

    def _prefix_postings(self, percent: int) -> Iterator[np.ndarray]:
        """Yield the posting list of each token that occurs in multiple prefixes, rarest last."""
        entries = np.flatnonzero(100 * self._rest >= percent * self.sizes[self._sets])
        entries = entries[np.argsort(-self.ranks[entries], kind="stable")]
        for start, end in pairwise(
            [*run_starts(self.ranks[entries]).tolist(), len(entries)]
        ):
            if end - start > 1:
                yield entries[start:end]

    def _needed(
        self, left_entries: np.ndarray, right_entries: np.ndarray, percent: int
    ) -> np.ndarray:
        """Return the minimum overlap each pair needs to reach the similarity threshold."""
        total_size = (
            self.sizes[self._sets[left_entries]] + self.sizes[self._sets[right_entries]]
        )
        return -(-percent * total_size // (100 + percent))

    def _length_filter(
        self, left_entries: np.ndarray, right_entries: np.ndarray, percent: int
    ) -> np.ndarray:
        left_sizes = self.sizes[self._sets[left_entries]]
        right_sizes = self.sizes[self._sets[right_entries]]
        return 100 * np.minimum(left_sizes, right_sizes) >= percent * np.maximum(
            left_sizes, right_sizes
        )

    def _positional_filter(
        self, left_entries: np.ndarray, right_entries: np.ndarray, percent: int
    ) -> np.ndarray:
        max_overlap = np.minimum(self._rest[left_entries], self._rest[right_entries])
        return max_overlap >= self._needed(left_entries, right_entries, percent)

    def _suffix_filter(
        self, left_entries: np.ndarray, right_entries: np.ndarray, percent: int
    ) -> np.ndarray:
        """Filter pairs by an upper bound on overlap: the sum of the smaller suffix weight per segment."""
        segment_ids = self.ranks * SUFFIX_SEGMENTS // (self.ranks.max() + 1)
        segment_weights = np.zeros((len(self.sizes), SUFFIX_SEGMENTS), np.int64)
        np.add.at(segment_weights, (self._sets, segment_ids), self.weights)
        pair_sets = self._sets[left_entries], self._sets[right_entries]
        remaining = np.array([self._rest[left_entries], self._rest[right_entries]])
        max_overlap = np.zeros(len(left_entries), np.int64)
        for segment in segment_weights.T[::-1]:
            suffix_weights = np.minimum(
                [segment[sets] for sets in pair_sets], remaining
            )
            max_overlap += suffix_weights.min(axis=0)
            remaining -= suffix_weights
        return max_overlap >= self._needed(left_entries, right_entries, percent)

    def _overlaps(self, left_sets: np.ndarray, right_sets: np.ndarray) -> np.ndarray:
        """Return the exact number of shared shingles per pair. Pairs must be sorted by ``left_sets``."""
        overlaps = np.zeros(len(left_sets), np.int64)
        if not len(left_sets):
            return overlaps
        # Membership bitmap with one bit per (token, set).
        bitmap = np.zeros((self.ranks.max() + 1, -(-len(self.sizes) // 8)), np.uint8)
        bit_masks = (128 >> (self._sets & 7)).astype(np.uint8)
        np.bitwise_or.at(bitmap, (self.ranks, self._sets >> 3), bit_masks)
        for start, end in pairwise([*run_starts(left_sets).tolist(), len(left_sets)]):
            left_slice = slice(
                self.bounds[left_sets[start]], self.bounds[left_sets[start] + 1]
            )
            is_shared = np.unpackbits(bitmap[self.ranks[left_slice]], axis=1).take(
                right_sets[start:end], axis=1
            )
            overlaps[start:end] = np.einsum(
                "t,ts->s", self.weights[left_slice], is_shared
            )
        return overlaps
