"""Set similarity join that splits each cell's comparisons into tasks of bounded size.

A large cell is hash-partitioned into *blocks*, and each pair of blocks is a *tile* for one task.
A tile filters and verifies candidate pairs, returning only a spanning forest and per-set link counts.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.frames import materialize
from quoteflow.llm.arrays import lengths_to_offsets, run_starts
from quoteflow.llm.prefix_filter import Tile
from quoteflow.operators.components import connected_components, update_component_labels
from quoteflow.operators.grouped import map_groups
from quoteflow.operators.joins import Lookup

# Two passes replicate a set to at least five tiles, so compare all pairs up to this many blocks.
_FEW_BLOCKS = 8

_LINKS = "set_key BIGINT, root BIGINT, n_links BIGINT"


@dataclass(frozen=True)
class TiledSimilarityJoin:
    """Links sets (``set_key, size, copies, tokens, cells``) with at least ``percent`` % similarity.

    Results have one row per linked set per tile: its ``set_key``, its ``n_links`` in that tile,
    and the ``root`` of its connected component there.
    """

    percent: int
    block_sets: int
    block_tokens: int

    def all_links(self, sets: DataFrame) -> DataFrame:
        """Count every link exactly once by comparing all block pairs within each cell."""
        members = _explode_cells(sets)
        sized_members = self._cells(members).join_to(members, ["cell"], "set_key")
        num_blocks = F.col("blocks")
        return self._links(
            sized_members, _hash_to_block(num_blocks), _block_range(num_blocks)
        )

    def spanning_links(self, sets: DataFrame) -> DataFrame:
        """Find enough links to produce the same connected components as ``all_links``.

        The first pass compares each block with itself and its neighbours in a binary tree of the
        cell's blocks. This takes linear work and connects most of a near-duplicate cluster. Links
        within a cell's largest component are then redundant, so the second pass compares only the
        remaining sets with every block.
        """
        members = _explode_cells(sets)
        cells = self._cells(members)
        sized_members = cells.join_to(members, ["cell"], "set_key")
        num_blocks = F.col("blocks")
        block = _hash_to_block(num_blocks)
        neighbours = F.array_distinct(
            F.array(block, F.shiftright(block, 1), 2 * block, 2 * block + 1)
        )
        is_large_cell = num_blocks > _FEW_BLOCKS
        tree_blocks = F.when(
            is_large_cell, F.filter(neighbours, lambda other: other < num_blocks)
        )
        links = self._links(
            sized_members, block, tree_blocks.otherwise(_block_range(num_blocks))
        )
        if cells.rows.filter(is_large_cell).isEmpty():
            return links
        roots = Lookup(
            connected_components(links.drop("n_links")).toDF("set_key", "root")
        )
        labelled_members = roots.join_to(
            sized_members.filter(is_large_cell), ["set_key"], "cell", "left"
        )
        return links.unionByName(
            self._stray_links(
                labelled_members.withColumn("root", F.coalesce("root", "set_key"))
            )
        )

    def _stray_links(self, members: DataFrame) -> DataFrame:
        """Find all links of the sets outside their cell's largest connected component."""
        components = members.groupBy("cell", "root").agg(
            self._blocks_filled().alias("filled")
        )
        cells = components.groupBy("cell").agg(
            F.max(F.struct("filled", "root"))["root"].alias("main"),
            F.ceil(F.max("filled")).alias("main_blocks"),
            F.ceil(F.sum("filled") - F.max("filled")).alias("stray_blocks"),
        )
        residual_blocks = F.col("stray_blocks")
        main_blocks = F.col("main_blocks")
        is_residual = F.col("root") != F.col("main")
        return self._links(
            Lookup(cells.filter(residual_blocks > 0)).join_to(
                members, ["cell"], "set_key"
            ),
            F.when(is_residual, _hash_to_block(residual_blocks)).otherwise(
                residual_blocks + _hash_to_block(main_blocks)
            ),
            _block_range(
                F.when(is_residual, residual_blocks + main_blocks).otherwise(
                    residual_blocks
                )
            ),
        )

    def _cells(self, members: DataFrame) -> Lookup:
        """Build a lookup of the number of ``blocks`` in each cell with more than one set."""
        num_blocks = F.ceil(self._blocks_filled()).alias("blocks")
        cells = members.groupBy("cell").agg(F.count("*").alias("sets"), num_blocks)
        return Lookup(cells.filter(F.col("sets") > 1).drop("sets"))

    def _blocks_filled(self) -> Column:
        blocks_by_tokens = F.sum(F.size("tokens")) / self.block_tokens
        return F.greatest(F.count("*") / self.block_sets, blocks_by_tokens)

    def _links(self, members: DataFrame, block: Column, others: Column) -> DataFrame:
        """Replicate each set to the tiles pairing its ``block`` with ``others``, and join per tile."""
        other = F.col("other")
        tiles = members.withColumn("other", F.explode(others)).select(
            "cell",
            F.least(block, other).alias("low"),
            F.greatest(block, other).alias("high"),
            (block > other).alias("opposite"),
            *("set_key", "size", "copies", "tokens"),
        )
        kernel = partial(_link_tiles, self.percent)
        return materialize(
            map_groups(tiles, ["cell", "low", "high"], [], kernel, _LINKS)
        )


def _explode_cells(sets: DataFrame) -> DataFrame:
    return sets.withColumn("cell", F.explode("cells")).drop("cells")


def _hash_to_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("set_key"), num_blocks)


def _block_range(end: Column) -> Column:
    return F.sequence(F.lit(0), end - 1)


def _link_tiles(percent: int, table: pa.Table, tile_bounds: np.ndarray) -> pa.Table:
    keys, sizes, copies, cells, low, high, opposite = (
        table[name].to_numpy()
        for name in ("set_key", "size", "copies", "cell", "low", "high", "opposite")
    )
    token_lists = table["tokens"].combine_chunks()
    offsets = lengths_to_offsets(token_lists.value_lengths().to_numpy())
    frequencies, tokens, token_cells, weights = (
        field.to_numpy() for field in token_lists.flatten().flatten()
    )
    roots = keys.copy()
    link_counts = np.zeros(len(keys), np.int64)
    for start, end in pairwise(tile_bounds.tolist()):
        if low[start] != high[start] and not opposite[start:end].any():
            continue
        token_slice = slice(offsets[start], offsets[end])
        tile = Tile(
            sizes[start:end],
            opposite[start:end],
            offsets[start : end + 1] - offsets[start],
            _rank_tokens(frequencies[token_slice], tokens[token_slice]),
            weights[token_slice],
            token_cells[token_slice] == cells[start],
        )
        left, right = tile.links(percent)
        np.add.at(link_counts, start + left, copies[start + right])
        np.add.at(link_counts, start + right, copies[start + left])
        roots[start:end] = keys[
            start + update_component_labels(np.arange(end - start), left, right)
        ]
    return pa.table({"set_key": keys, "root": roots, "n_links": link_counts}).filter(
        link_counts > 0
    )


def _rank_tokens(frequencies: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Assign zero-based dense ranks to the distinct tokens by ascending frequency."""
    order = np.lexsort((tokens, frequencies))
    starts = run_starts(tokens[order])
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(order)))
    return ranks
