"""Suffix automaton construction and vectorized cross-parsing of texts against an automaton."""

from dataclasses import dataclass

import numpy as np

from quoteflow.llm.arrays import lengths_to_offsets, positions_within_runs

# Block size for vectorized parsing. Each block starts a new phrase.
BLOCK_BYTES = 256

# This byte never occurs in UTF-8, so it is safe for padding a text's last block.
_PAD_BYTE = 0xFF


@dataclass
class Blocks:
    """Texts split into columns of ``BLOCK_BYTES``. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    columns: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, sizes: np.ndarray) -> "Blocks":
        block_counts = -(-sizes // BLOCK_BYTES)
        remaining = (
            np.repeat(sizes, block_counts)
            - positions_within_runs(block_counts) * BLOCK_BYTES
        )
        rows = np.full((len(remaining), BLOCK_BYTES), _PAD_BYTE, np.uint8)
        rows[np.arange(BLOCK_BYTES) < remaining[:, None]] = data
        return cls(np.ascontiguousarray(rows.T), lengths_to_offsets(block_counts))


@dataclass
class SuffixAutomaton:
    """Accepts exactly the substrings of a sample. ``edges`` rows are (state, byte, next state)."""

    edges: np.ndarray

    @classmethod
    def of(cls, sample: bytes) -> "SuffixAutomaton":
        """Build the automaton online (Blumer et al., 1985), with at most three edges per byte."""
        transitions: list[dict[int, int]] = [{}]
        suffix_links, depths, last = [-1], [0], 0
        for byte in sample:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            depths.append(depths[state] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = suffix_links[state]
            if state < 0:
                continue
            target = suffix_links[last] = transitions[state][byte]
            if depths[target] > depths[state] + 1:
                clone = len(transitions)
                transitions.append(dict(transitions[target]))
                suffix_links.append(suffix_links[target])
                depths.append(depths[state] + 1)
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and transitions[state][byte] == target:
                    transitions[state][byte] = clone
                    state = suffix_links[state]
        edges = [
            (state, *edge)
            for state, out in enumerate(transitions)
            for edge in out.items()
        ]
        return cls(np.array(edges, np.int32).reshape(-1, 3))

    def phrases(self, blocks: Blocks) -> np.ndarray:
        """Count the longest-match phrases in each text. An unknown byte counts as one phrase."""
        symbols, n_symbols, table = self._parser()
        states = np.zeros(blocks.columns.shape[1], np.int32)
        phrase_counts = np.zeros(len(states), np.uint16)
        for row in blocks.columns:
            states = table.take(states + symbols.take(row))
            phrase_counts += states < n_symbols * n_symbols
        return np.diff(lengths_to_offsets(phrase_counts)[blocks.bounds])

    def _parser(self) -> tuple[np.ndarray, int, np.ndarray]:
        """Return the byte-to-symbol mapping, the symbol count and a dense transition table.

        The first ``n_symbols`` states mark the start of a phrase with that symbol. Every missing
        edge leads to one of them, so parsing restarts automatically. Entries are premultiplied by
        ``n_symbols`` to serve as row offsets.
        """
        sources, labels, targets = self.edges.T
        alphabet = labels[sources == 0]
        n_symbols = len(alphabet) + 2
        symbols = np.zeros(256, np.int32)
        symbols[alphabet] = np.arange(1, n_symbols - 1)
        symbols[_PAD_BYTE] = n_symbols - 1
        restart_offsets = np.arange(n_symbols, dtype=np.int32) * n_symbols
        restart_offsets[-1] = n_symbols * n_symbols
        table = np.tile(restart_offsets, (n_symbols + targets.max(initial=0) + 1, 1))
        table[sources + n_symbols, symbols[labels]] = (targets + n_symbols) * n_symbols
        table[1 : n_symbols - 1] = table[targets[sources == 0] + n_symbols]
        return symbols, n_symbols, table.ravel()
