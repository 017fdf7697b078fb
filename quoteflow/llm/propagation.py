"""Balanced label propagation (after Ugander and Backstrom, 2013), with DataFrame functions only.

Linked nodes are distributed evenly and then move towards their neighbours' shards. Swaps of equal
size between two shards are unrestricted, and further moves are limited by quotas.
Isolated nodes are assigned last to balance the shards. Only per-shard aggregates, and the few
nodes that are large relative to a shard, are collected to the driver.
"""

import heapq
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.frames import materialize, report_frame
from quoteflow.llm.ordering import RangeOrder, count_at_most
from quoteflow.llm.tables import stage_to_parquet
from quoteflow.operators.joins import Lookup

# A node is large if it exceeds the mean shard load divided by this, which bounds their number.
LARGE_NODE_DIVISOR = 32

# Stop after this many consecutive passes without a smaller edge cut. One may just be a bad seed.
MAX_IDLE_PASSES = 2

# The minimum and maximum load of each shard.
LoadLimits = list[tuple[float, float]]


@dataclass(frozen=True)
class BalanceConfig:
    """The number of equal-sized ``shards``, and the allowed imbalance ``slack`` as a fraction.

    The slack is used only if nearly all nodes are linked. Propagation runs until the edge cut
    stops improving, or until ``max_passes`` is reached if it is set.
    """

    shards: int
    slack: float = 0.02
    max_passes: int | None = None

    def __post_init__(self):
        if self.shards < 1 or self.slack < 0:
            raise ValueError("Expected at least one shard, and a slack of 0 or more")


def partition_graph(
    nodes: DataFrame, links: DataFrame, config: BalanceConfig
) -> DataFrame:
    """Partition unique ``node, size`` rows with a small edge cut, returning ``node, size, shard``.

    ``links`` has two columns of node ids. Links are undirected, and duplicates add edge weight.
    """
    edges = materialize(
        links.toDF("node", "neighbour")
        .unionByName(links.toDF("neighbour", "node"))
        .filter(F.col("node") != F.col("neighbour"))
        .groupBy("node", "neighbour")
        .agg(F.count("*").alias("weight"))
    )
    degrees = edges.groupBy("node").agg(F.count("*").alias("degree"))
    nodes = materialize(nodes.select("node", "size").join(degrees, "node", "left"))
    is_linked = F.col("degree").isNotNull()
    totals = nodes.agg(F.sum("size"), F.sum(F.when(is_linked, F.col("size")))).first()
    total_size, linked_size = (size or 0 for size in totals)
    mean_load = total_size / config.shards
    is_large = F.col("size") > mean_load / LARGE_NODE_DIVISOR
    large_nodes = _assign_largest_first(nodes.filter(is_large), config.shards)
    fixed_loads = _compute_shard_loads(large_nodes.filter(~is_linked), config.shards)
    initial = _fill_underloaded_shards(
        large_nodes,
        nodes.filter(is_linked & ~is_large),
        linked_size + sum(fixed_loads),
        config,
    )

    # If isolated nodes can restore the balance, a shard may be full of linked nodes or have none.
    mean_linked_load = linked_size / config.shards
    max_load = max(mean_load, mean_linked_load * (1 + config.slack))
    min_load = mean_linked_load * (1 - config.slack) if max_load > mean_load else 0
    limits = [(min_load - load, max_load - load) for load in fixed_loads]
    labels = Lookup(initial.filter(is_linked))
    if labels.size:
        labels = _propagate_labels(labels, edges, limits, config.max_passes)
    assigned = labels.rows.unionByName(large_nodes.filter(~is_linked))
    return _fill_underloaded_shards(
        assigned, nodes.filter(~is_linked & ~is_large), total_size, config
    ).drop("degree")


def _propagate_labels(
    labels: Lookup, edges: DataFrame, limits: LoadLimits, max_passes: int | None
) -> Lookup:
    """Move nodes iteratively, and return the shard assignment with the smallest edge cut."""
    best_labels = labels
    best_weight = -1
    best_pass = 0
    passes = 0
    while True:
        # A checkpoint alone would propagate size estimates that multiply until planning stalls.
        proposals = stage_to_parquet(
            _propose_moves(labels, edges, seed=passes), "wishes"
        )
        uncut_weight = proposals.agg(F.sum("home")).first()[0] or 0
        if uncut_weight > best_weight:
            best_labels = labels
            best_weight = uncut_weight
            best_pass = passes
        if passes in (max_passes, best_pass + MAX_IDLE_PASSES):
            return best_labels
        shard = F.coalesce("target", "shard").alias("shard")
        labels = Lookup(
            _enforce_load_limits(proposals, limits).select(
                "node", "size", "degree", shard
            )
        )
        passes += 1


def _compute_shard_loads(assigned: DataFrame, num_shards: int) -> list[int]:
    loads = dict(assigned.groupBy("shard").agg(F.sum("size")).collect())
    return [loads.get(shard, 0) for shard in range(num_shards)]


def _assign_largest_first(large_nodes: DataFrame, num_shards: int) -> DataFrame:
    """Greedily assign each of the few large nodes to the least-loaded shard, largest first."""
    load_heap = [(0, shard) for shard in range(num_shards)]
    assigned = []
    for row in sorted(large_nodes.collect(), key=lambda row: (-row.size, row.node)):
        load, shard = load_heap[0]
        heapq.heapreplace(load_heap, (load + row.size, shard))
        assigned.append((*row, shard))
    schema = large_nodes.withColumn("shard", F.lit(0)).schema
    return report_frame(large_nodes.sparkSession, assigned, schema)


def _fill_underloaded_shards(
    assigned: DataFrame, unassigned: DataFrame, total_size: int, config: BalanceConfig
) -> DataFrame:
    """Balance shards with ``unassigned`` nodes and return all nodes, summing to ``total_size``."""
    loads = _compute_shard_loads(assigned, config.shards)
    unassigned_size = total_size - sum(loads)
    target_load = min(
        (unassigned_size + subtotal) / count
        for count, subtotal in enumerate(accumulate(sorted(loads)), 1)
    )
    bounds = [*accumulate(max(target_load - load, 0.0) for load in loads)]
    midpoint = F.col("before") + F.col("size") / 2
    shard = F.least(
        count_at_most(F.lit(bounds), len(bounds), midpoint), F.lit(config.shards - 1)
    )
    with_offsets = RangeOrder(unassigned, ["node"]).with_total_before(
        "before", F.col("size")
    )
    return assigned.unionByName(with_offsets.withColumn("shard", shard).drop("before"))


def _propose_moves(labels: Lookup, edges: DataFrame, seed: int) -> DataFrame:
    """Return each linked node with the ``target`` shard of highest positive ``gain``, or null.

    A node follows only higher-ranked neighbours, so that two never just swap shards. Ranks are
    resampled in each pass and favour high-degree nodes. ``home`` is a node's uncut edge weight.
    """
    uniform = (F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(1 << 40)) + 1) / (1 << 40)
    rank = F.log(uniform) / F.col("degree")
    shard_weights = (
        labels.join_to(edges, ["node"], "neighbour")
        .groupBy(F.col("neighbour").alias("pulled"), F.col("shard").alias("target"))
        .agg(F.sum("weight").alias("pull"), F.max(rank).alias("their_rank"))
        .withColumnRenamed("pulled", "node")
    )
    is_current_shard = F.col("target") == F.col("shard")
    is_outranked = F.col("their_rank") > rank
    candidate = F.when(
        is_outranked & ~is_current_shard, F.struct("pull", "their_rank", "target")
    )
    gain = F.col("best.pull") - F.coalesce("home", F.lit(0))
    return (
        labels.join_to(shard_weights, ["node"], "target")
        .groupBy("node", "size", "degree", "shard")
        .agg(
            F.max(candidate).alias("best"),
            F.max(F.when(is_current_shard, F.col("pull"))).alias("home"),
        )
        .withColumns({"target": F.when(gain > 0, F.col("best.target")), "gain": gain})
        .drop("best")
    )


class _ShardFlows:
    """Each shard's current ``load``, its proposed inflow and outflow, and the quotas on both."""

    def __init__(self, proposals: DataFrame, limits: LoadLimits):
        roles_sql = "map('load', shard, 'target', target, 'shard', IF(target IS NULL, NULL, shard))"
        flows = (
            proposals.select(
                F.explode(F.expr(roles_sql)).alias("role", "place"), "size"
            )
            .groupBy("role", "place")
            .agg(F.sum("size").alias("size"))
            .collect()
        )
        sizes = self.sizes = Counter(
            {(flow.role, flow.place): flow.size for flow in flows}
        )
        self.quotas = {
            "target": [
                max(max_load - sizes["load", shard], 0)
                for shard, (_, max_load) in enumerate(limits)
            ],
            "shard": [
                max(sizes["load", shard] - min_load, 0)
                for shard, (min_load, _) in enumerate(limits)
            ],
        }
        self.crowded_sides = [
            side
            for side, side_quotas in self.quotas.items()
            if any(
                sizes[side, shard] > quota for shard, quota in enumerate(side_quotas)
            )
        ]


def _enforce_load_limits(proposals: DataFrame, limits: LoadLimits) -> DataFrame:
    """Cancel the moves that could take a shard's load beyond its limits."""
    proposed_flows = _ShardFlows(proposals, limits)
    if not proposed_flows.crowded_sides:
        return proposals
    after_swaps = _apply_swaps(proposals, proposed_flows.quotas)
    remaining_flows = _ShardFlows(after_swaps, limits)
    accepted = Lookup(after_swaps.filter(F.col("target").isNotNull()))
    for side in remaining_flows.crowded_sides:
        accepted = Lookup(
            _select_moves_within_quota(
                accepted.rows, side, remaining_flows.quotas[side]
            )
        )
    return accepted.select("node", "target").join_to(
        after_swaps.drop("target"), ["node"], "node", "left"
    )


def _apply_swaps(proposals: DataFrame, quotas: dict[str, list[float]]) -> DataFrame:
    """Apply the best moves between each pair of shards, up to the size of the reverse flow.

    Node sizes rarely cancel out exactly. A shard whose net change exceeds its quota is excluded.
    """
    pair_cols = ["shard", "target"]
    size = F.col("size")
    target = F.col("target")
    moves = proposals.filter(target.isNotNull()).withColumn(
        "cost", F.try_divide(size, "gain")
    )
    reverse_flows = (
        moves.groupBy(*reversed(pair_cols)).agg(F.sum(size)).toDF(*pair_cols, "back")
    )
    ranked = RangeOrder(moves, [*pair_cols, "cost", "node"]).with_total_before(
        "before", size, pair_cols
    )
    candidates = materialize(
        Lookup(reverse_flows).join_to(ranked, pair_cols, "node", "left")
    )
    is_matched = F.col("before") + size / 2 <= F.coalesce("back", F.lit(0))
    load_delta = F.explode(F.create_map(target, size, "shard", -size)).alias(
        "place", "change"
    )
    excluded: list[int] = []
    while True:
        is_swap = is_matched & ~F.col("shard").isin(excluded) & ~target.isin(excluded)
        deltas = (
            candidates.filter(is_swap)
            .select(load_delta)
            .groupBy("place")
            .sum("change")
            .collect()
        )
        over_quota = [
            shard
            for shard, delta in deltas
            if not -quotas["shard"][shard] <= delta <= quotas["target"][shard]
        ]
        if not over_quota:
            break
        excluded += over_quota
    updates = {
        "shard": F.coalesce(F.when(is_swap, target), "shard"),
        "target": F.when(~is_swap, target),
    }
    swapped = candidates.withColumns(updates).select(*proposals.columns)
    return proposals.filter(target.isNull()).unionByName(swapped)


def _select_moves_within_quota(
    moves: DataFrame, side: str, quotas: list[float]
) -> DataFrame:
    """Select the moves with the best gain per size, up to the quota of each shard in ``side``."""
    quota = F.get(F.lit([float(quota) for quota in quotas]), F.col(side))
    candidates = moves.filter(F.col("size") <= quota).withColumn(
        "cost", F.try_divide("size", "gain")
    )
    return (
        RangeOrder(candidates, [side, "cost", "node"])
        .with_total_before("before", F.col("size"), by=[side])
        .filter(F.col("before") + F.col("size") <= quota)
        .select(*moves.columns)
    )
