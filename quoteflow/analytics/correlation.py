"""Pairwise correlation of daily returns across symbols.

All-pairs searches avoid a cross join. Return vectors are partitioned into tiles of bounded size,
each tile is one matrix multiplication, and only results that meet the threshold are emitted.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from quoteflow.frames import materialize, with_costly_column
from quoteflow.functions.prices import traded_volume
from quoteflow.functions.statistics import safe_corr
from quoteflow.operators.components import connected_components, update_component_labels
from quoteflow.operators.joins import Lookup
from quoteflow.operators.series import get_daily_closes, compute_returns
from quoteflow.operators.vectors import as_matrix, as_vectors, return_vectors

CORRELATION_THRESHOLD = 0.9
# Number of daily returns per block of vectors. A tile holds two blocks, or 64 MB.
BLOCK_VALUES = 4_000_000

_TILES_PER_CORE = 3
_STRIP_CELLS = 1 << 20
# Upper bound on the floating-point error in an angle.
_ROUNDING_TOLERANCE = 1e-6


def correlate_most_traded(
    daily_bars: DataFrame, top_n: int = 100, min_days: int = 20
) -> DataFrame:
    """Correlate the ``top_n`` most traded symbols pairwise, over the days both have a return.

    ``top_n`` bounds the broadcast size and pair count, regardless of the total number of symbols.
    """
    most_traded = (
        get_daily_closes(daily_bars)
        .groupBy("symbol")
        .agg(F.sum(traded_volume(F.col("volume"))).alias("traded"))
        .orderBy(F.desc("traded"), "symbol")
        .limit(top_n)
    )
    most_traded_bars = daily_bars.join(F.broadcast(most_traded), "symbol", "left_semi")
    daily_returns = compute_returns(most_traded_bars).select(
        "trade_date", "symbol", "daily_return"
    )
    return (
        daily_returns.toDF("trade_date", "symbol_a", "a")
        .join(daily_returns.toDF("trade_date", "symbol_b", "b"), "trade_date")
        .filter(F.col("symbol_a") < F.col("symbol_b"))
        .groupBy("symbol_a", "symbol_b")
        .agg(F.count("*").alias("days"), safe_corr("a", "b").alias("correlation"))
        .filter(F.col("days") >= min_days)
    )


def find_correlated_components(
    daily_bars: DataFrame,
    threshold: float = CORRELATION_THRESHOLD,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Find the exact connected components of symbols correlated at or above ``threshold``.

    Each tile emits one row per connected symbol, with its degree and the smallest symbol in its
    local component, so thousands of identical series don't produce millions of edges. Block pairs
    that provably cannot meet the threshold are pruned. The remaining work is still quadratic in
    the number of symbols; ``find_correlated_pairs`` avoids that.
    """

    def find_local_components(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("symbol")
        labels = np.arange(len(tile))
        degrees = np.zeros(len(tile), dtype=np.int64)
        for left, right, _ in _links(tile, threshold):
            degrees += np.bincount(np.concatenate((left, right)), minlength=len(tile))
            labels = update_component_labels(labels, left, right)
        summary = {
            "symbol": tile["symbol"],
            "reaches": tile["symbol"].take(labels),
            "links": degrees,
        }
        return pa.table(summary).filter(degrees > 0)

    vectors = materialize(return_vectors(daily_bars))
    tiles = _group_into_tiles(assign_ring_blocks(vectors, threshold, block_values))
    edges = materialize(
        tiles.applyInArrow(
            find_local_components, "symbol STRING, reaches STRING, links LONG"
        )
    )
    roots = connected_components(edges.select("symbol", "reaches")).toDF(
        "symbol", "root"
    )
    members = (
        vectors.select("symbol", F.lit(0).alias("links"))
        .unionByName(edges.drop("reaches"))
        .unionByName(roots, allowMissingColumns=True)
        .groupBy("symbol")
        .agg(
            F.coalesce(F.min("root"), "symbol").alias("root"),
            F.sum("links").alias("links"),
        )
    )
    component_sizes = Lookup(
        roots.groupBy("root").agg((F.count("*") + 1).alias("group_size"))
    )
    return (
        component_sizes.join_to(members, ["root"], "symbol", "left")
        .fillna({"group_size": 1})
        .select("symbol", F.col("root").alias("group_symbol"), "group_size", "links")
    )


def assign_ring_blocks(
    vectors: DataFrame, threshold: float, block_values: int
) -> DataFrame:
    """Add each vector's ``block`` and the candidate blocks to compare it with (``partners``).

    Blocks are ranges of the angle to the centroid, which represents the market. Vectors that meet
    the threshold are at most ``acos(threshold)`` apart, so their angles to the centroid cannot
    differ by more than that.
    """
    daily_stats = (
        vectors.select(F.posexplode("vector"))
        .groupBy("pos")
        .agg(F.avg("col"), F.count("*"))
    )
    _, centroid, counts = np.array(
        sorted(daily_stats.collect()) or [(0, 0, 0)], dtype=float
    ).T
    norm = np.linalg.norm(centroid)
    direction = F.lit(
        centroid / norm if norm > _ROUNDING_TOLERANCE else np.eye(len(centroid))[0]
    )
    products = F.zip_with("vector", direction, lambda x, y: x * y)
    cosine = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    # Jitter spreads any number of identical series across blocks to avoid skew.
    jitter = F.hash("symbol") / 2**31 * _ROUNDING_TOLERANCE
    angle = F.acos(F.greatest(F.least(cosine, F.lit(1.0)), F.lit(-1.0))) + jitter
    with_angles = with_costly_column(vectors, "angle", angle)

    # Each vector is shuffled once per candidate block, so use the fewest blocks that fit in memory
    # and keep all cores busy.
    target_tiles = (
        _TILES_PER_CORE * vectors.sparkSession.sparkContext.defaultParallelism
    )
    num_blocks = max(
        math.ceil(counts.sum() / block_values), math.isqrt(2 * target_tiles)
    )
    probabilities = [i / num_blocks for i in range(1, num_blocks)]
    boundaries = F.lit(
        np.array(
            with_angles.approxQuantile("angle", probabilities, 0.1 / num_blocks),
            dtype=float,
        )
    )

    def get_block_index(offset: float) -> Column:
        return F.size(
            F.filter(boundaries, lambda boundary: boundary < F.col("angle") + offset)
        )

    max_angle = math.acos(threshold) + 4 * _ROUNDING_TOLERANCE
    candidates = F.sequence(get_block_index(-max_angle), get_block_index(max_angle))
    return with_angles.withColumns(
        {"bucket": F.lit(0), "block": get_block_index(0.0), "partners": candidates}
    )


def find_correlated_pairs(
    daily_bars: DataFrame,
    threshold: float = CORRELATION_THRESHOLD,
    false_negative_rate: float = 0.02,
    bucket_symbols: int = 512,
    block_values: int = BLOCK_VALUES,
    seed: int = 0,
) -> DataFrame:
    """Find pairs with an exact correlation of at least ``threshold``, using LSH for candidates.

    Only symbols in the same random-hyperplane bucket are compared (Charikar, 2002), so each pair
    is missed with probability at most ``false_negative_rate``. The number of hyperplanes grows
    with the symbol count to keep bucket sizes near ``bucket_symbols``; oversized buckets are split
    into tiles. To avoid duplicates, a pair is emitted only by the first hash table that finds it.
    """

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("symbol")
        left, right, correlations = map(
            np.concatenate, zip(*_links(tile, threshold), strict=True)
        )
        for prior_buckets in as_matrix(tile["buckets"]).T[
            : tile["bucket"][0].as_py() >> num_planes
        ]:
            is_new = prior_buckets[left] != prior_buckets[right]
            left = left[is_new]
            right = right[is_new]
            correlations = correlations[is_new]
        return pa.table(
            {
                "symbol_a": tile["symbol"].take(np.minimum(left, right)),
                "symbol_b": tile["symbol"].take(np.maximum(left, right)),
                "correlation": np.minimum(correlations, 1.0),
            }
        )

    vectors = materialize(return_vectors(daily_bars))
    num_planes = max(1, math.ceil(math.log2(max(vectors.count(), 1) / bucket_symbols)))
    collision_prob = (1 - math.acos(threshold) / math.pi) ** num_planes
    num_tables = (
        math.ceil(math.log(false_negative_rate) / math.log1p(-collision_prob))
        if collision_prob < 1
        else 1
    )
    hashed = _hash_vectors(vectors, num_planes, num_tables, seed)
    buckets = hashed.groupBy("bucket").agg(_block_count(block_values).alias("blocks"))
    oversized = Lookup(buckets.filter(F.col("blocks") > 1))
    num_blocks = F.coalesce("blocks", F.lit(1))
    with_blocks = (
        oversized.join_to(hashed, ["bucket"], "symbol", "left")
        .withColumn("block", F.pmod(F.xxhash64("symbol"), num_blocks))
        .withColumn("partners", F.sequence(F.lit(0), num_blocks - 1))
    )
    tiles = _group_into_tiles(with_blocks, carried=["buckets"])
    return tiles.applyInArrow(
        find_tile_pairs, "symbol_a STRING, symbol_b STRING, correlation DOUBLE"
    )


def _hash_vectors(
    vectors: DataFrame, num_planes: int, num_tables: int, seed: int
) -> DataFrame:
    """Assign each vector to one ``bucket`` per hash table using random-hyperplane LSH."""

    @F.arrow_udf("ARRAY<BIGINT>")
    def compute_buckets(column: pa.Array) -> pa.Array:
        matrix = as_matrix(column)
        normals = np.random.default_rng(seed).standard_normal(
            (matrix.shape[1], num_tables * num_planes)
        )
        bits = (matrix @ normals > 0).reshape(len(matrix), num_tables, num_planes)
        return as_vectors(
            (np.arange(num_tables) << num_planes) + bits @ (1 << np.arange(num_planes))
        )

    hashed = with_costly_column(vectors, "buckets", compute_buckets("vector"))
    return hashed.withColumn("bucket", F.explode("buckets"))


def _block_count(block_values: int) -> Column:
    """Return the number of blocks needed for a group of vectors."""
    return F.ceil(F.sum(F.size("vector")) / block_values)


def _group_into_tiles(vectors: DataFrame, carried: Sequence[str] = ()) -> GroupedData:
    """Group each bucket's vectors into one tile per pair of ``block`` and ``partners`` entry."""
    block, partner = F.col("block"), F.col("partner")
    return (
        vectors.withColumn("partner", F.explode("partners"))
        .select(
            "bucket",
            F.least(block, partner).alias("row_block"),
            F.greatest(block, partner).alias("column_block"),
            "block",
            "symbol",
            "vector",
            *carried,
        )
        .groupBy("bucket", "row_block", "column_block")
    )


def _links(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of row indices and correlations for unique pairs that meet ``threshold``.

    Always yields at least one batch, which may be empty.
    """
    matrix = as_matrix(tile["vector"])
    block = tile["block"].to_numpy()
    row_block = tile["row_block"][0].as_py()
    column_block = tile["column_block"][0].as_py()
    rows = np.flatnonzero(block == row_block)
    columns = np.flatnonzero(block == column_block)
    column_vectors = matrix[columns].T
    for row_batch in np.array_split(rows, len(rows) * len(columns) // _STRIP_CELLS + 1):
        correlations = (matrix[row_batch] @ column_vectors).ravel()
        matches = np.flatnonzero(correlations >= threshold)
        left = row_batch[matches // len(columns)]
        right = columns[matches % len(columns)]
        dedup_mask = (left < right) | (row_block != column_block)
        yield left[dedup_mask], right[dedup_mask], correlations[matches[dedup_mask]]
