"""Exact Jaccard self-join on word shingles, using rarest-first prefix filtering.

1. Deduplicate identical sets and prune those whose prefix cannot overlap any other set.
2. Order the remaining shingles by ascending frequency. Shingles that occur in exactly the same
   sets are merged into one weighted token, which compresses long near-duplicates.
3. Group *equivalent sets* ("twins" in column names): sets of equal size that differ only in
   shingles no other set contains, such as a template filled in with serial numbers. They all have
   the same links, so only one *representative* per group (the ``delegate`` column) is compared.
4. Assign each token to a *cell*, keyed by the smallest key of the sets that contain it, and
   replicate each set to the cells of its prefix tokens. This co-locates sets that share a prefix
   token without shuffling them once per token.
5. Split cells into tiles of bounded size, then filter and verify candidate pairs within each tile.

Pairs are never materialized as rows. Counting all links among ``n`` non-equivalent near-duplicates
still takes ``O(n * n)`` time, spread evenly across tasks. Deduplication does not need the counts,
so it skips pairs within a cluster that is already known to be connected.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.frames import materialize
from quoteflow.llm.arrays import iter_slices
from quoteflow.llm.shingles import ShingleSets, compute_unshared_lower_bound
from quoteflow.llm.tables import wrap_rows, unwrap_rows, sanitize_text
from quoteflow.llm.tiling import TiledSimilarityJoin
from quoteflow.operators.components import connected_components
from quoteflow.operators.joins import Lookup


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts with Jaccard similarity >= ``percent`` % on ``width``-word shingles.

    A block contains about ``block_sets`` sets or ``block_tokens`` tokens. These limits bound task
    memory and do not affect the result.
    """

    width: int = 5
    percent: int = 80
    block_sets: int = 400
    block_tokens: int = 200_000

    def __post_init__(self):
        if self.width < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                "A shingle has at least one word, and percent is between 1 and 100"
            )

    @property
    def tiling(self) -> TiledSimilarityJoin:
        return TiledSimilarityJoin(self.percent, self.block_sets, self.block_tokens)


def find_jaccard_components(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, n_links`` for each row.

    ``component_id`` is the smallest id in the row's connected component, and ``n_links`` counts the
    other similar rows, including exact duplicates. Text is split on ASCII whitespace, with A-Z
    lowercased, and is never truncated. A text shorter than one shingle becomes a single shingle. A
    text that is null or has no words has no links. Shingles and sets are identified by 64-bit hashes.

    Repeated rows count as exact duplicates. Sharing an id does not link rows, and ``component_id``
    is null only if every id in the component is null. Other columns are ignored, and empty input
    produces empty output.
    """
    return _assign_components(docs, config, config.tiling.all_links).select(
        "doc_id", "n_shingles", F.col("leader.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per component of ``find_jaccard_components``.

    The row with the smallest id is kept, with nulls last and ties broken by a hash of the text. The
    choice among rows with the same id and text is arbitrary. Rows without words are always kept.
    """
    linked = _assign_components(docs, config, config.tiling.spanning_links).filter(
        "n_links > 0"
    )
    leader_counts = linked.groupBy("row_key").agg(
        F.count_if(F.col("row_key") == F.col("leader.row_key")).alias("leaders")
    )
    rows = Lookup(leader_counts.filter(F.col("leaders") != 1)).join_to(
        wrap_rows(docs, row_key=_row_key()), ["row_key"], "row_key", "left"
    )
    # Only leaders that appear more than once need a shuffle to deduplicate.
    deduplicated_leaders = rows.filter(F.col("leaders") > 1).dropDuplicates(["row_key"])
    return unwrap_rows(
        rows.filter(F.col("leaders").isNull()).unionByName(deduplicated_leaders)
    )


def _row_key() -> Column:
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def _assign_components(
    docs: DataFrame,
    config: SimilarityConfig,
    find_links: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return each row's ``row_key``, counts and ``leader`` (the first row of its component)."""
    texts = docs.select(
        F.col("doc_id").cast("long"),
        _row_key().alias("row_key"),
        sanitize_text().alias("text"),
    )
    summary_schema = "doc_id BIGINT, row_key BIGINT, set_key BIGINT, n_shingles BIGINT"
    rows = materialize(
        texts.mapInArrow(partial(_summarize_shingle_sets, config.width), summary_schema)
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    sets = materialize(
        rows.filter(F.col("n_shingles") > 0)
        .groupBy("set_key")
        .agg(
            F.max("n_shingles").alias("size"),
            F.count("*").alias("copies"),
            F.min(sort_key).alias("leader"),
        )
    )
    tokens = _rank_tokens_by_rarity(
        _select_candidate_sets(texts, sets, config), config.percent
    )
    ranked = materialize(
        tokens.join(sets.select("set_key", "size", "copies"), "set_key")
    )
    equivalent_sets = Lookup(_group_equivalent_sets(ranked, config.percent))
    links = find_links(_select_representatives(ranked, equivalent_sets))
    return (
        Lookup(_resolve_components(sets, equivalent_sets, links))
        .join_to(rows, ["set_key"], "row_key", "left")
        .withColumn("leader", F.coalesce("leader", sort_key))
        .fillna({"n_links": 0})
    )


def _summarize_shingle_sets(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in iter_slices(batch["text"]):
            sets = ShingleSets.of(batch["text"][batch_slice], width)
            rows = (
                batch[batch_slice]
                .drop_columns("text")
                .append_column("set_key", pa.array(sets.keys))
            )
            yield rows.append_column("n_shingles", pa.array(sets.sizes))


def _select_candidate_sets(
    texts: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``set_key, shingles`` for the sets whose prefix may overlap another set."""
    max_unshared_pct = 100 - config.percent
    total_shingles = sets.agg(F.sum("size")).first()[0] or 0
    # Twice the allowed unshared fraction is enough to prune nearly every set that has no match.
    unshared = compute_unshared_lower_bound(
        texts, config.width, min(max(max_unshared_pct, 5) / 50, 1.0), total_shingles
    )
    candidate_sets = sets.join(unshared, "set_key", "left").filter(
        100 * F.coalesce("unshared", F.lit(0)) <= max_unshared_pct * F.col("size")
    )
    leaders = Lookup(candidate_sets.select("leader.row_key"))
    candidate_texts = (
        leaders.join_to(texts, ["row_key"], "row_key").select("text").distinct()
    )

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_slices(batch["text"]):
                shingle_sets = ShingleSets.of(batch["text"][batch_slice], config.width)
                shingles = pa.ListArray.from_arrays(
                    shingle_sets.bounds, shingle_sets.hashes.view(np.int64)
                )
                yield pa.record_batch(
                    {"set_key": shingle_sets.keys, "shingles": shingles}
                )

    return materialize(
        candidate_texts.mapInArrow(
            extract_shingles, "set_key BIGINT, shingles ARRAY<BIGINT>"
        )
    )


def _rank_tokens_by_rarity(candidate_sets: DataFrame, percent: int) -> DataFrame:
    """Return each set's shared ``tokens``, rarest first, and the ``cells`` of its prefix tokens."""
    sized = candidate_sets.withColumn("size", F.size("shingles"))
    postings = sized.select("set_key", "size", F.explode("shingles").alias("shingle"))
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(
            F.count("*").alias("frequency"),
            F.bit_xor("set_key").alias("token"),
            F.min("set_key").alias("cell"),
        )
        .filter(F.col("frequency") > 1)
    )
    suffix_window = Window.partitionBy("set_key").orderBy(
        F.desc("frequency"), F.desc("token")
    )
    in_prefix = 100 * F.sum("weight").over(suffix_window) >= percent * F.col(
        "size"
    ).cast("long")
    token = F.struct("frequency", "token", "cell", "weight")
    return (
        Lookup(shared_shingles)
        .join_to(postings, ["shingle"], "set_key")
        .groupBy("set_key", "size", "frequency", "token", "cell")
        .agg(F.count("*").alias("weight"))
        .withColumn("in_prefix", in_prefix)
        .groupBy("set_key")
        .agg(
            F.sort_array(F.collect_list(token)).alias("tokens"),
            F.collect_set(F.when(F.col("in_prefix"), F.col("cell"))).alias("cells"),
        )
        .filter(F.size("cells") > 0)
    )


def _group_equivalent_sets(ranked: DataFrame, percent: int) -> DataFrame:
    """Return ``delegate, twin_rows, twin_links`` for each set in a group of equivalent sets.

    These are the group's representative, its row count, and the set's link count within the group.
    Equivalent sets share all their tokens and nothing else, so either all pairs link or none do.
    """
    size = F.col("size")
    overlap = F.aggregate(
        "tokens.weight", F.lit(0).cast("long"), lambda acc, weight: acc + weight
    )
    profiles = ranked.select(
        *("set_key", "copies"),
        F.xxhash64(size, "tokens").alias("profile"),
        (100 * overlap >= percent * (2 * size - overlap)).alias("alike"),
    )
    groups = (
        profiles.groupBy("profile")
        .agg(
            F.count("*").alias("sets"),
            F.min("set_key").alias("delegate"),
            F.sum("copies").alias("twin_rows"),
        )
        .filter(F.col("sets") > 1)
    )
    link_count = F.when(F.col("alike"), F.col("twin_rows") - F.col("copies")).otherwise(
        0
    )
    return (
        Lookup(groups)
        .join_to(profiles, ["profile"], "set_key")
        .select("set_key", "delegate", "twin_rows", link_count.alias("twin_links"))
    )


def _select_representatives(ranked: DataFrame, equivalent_sets: Lookup) -> DataFrame:
    """Select the sets to compare. A representative's ``copies`` becomes its group's row count."""
    return (
        equivalent_sets.join_to(ranked, ["set_key"], "size", "left")
        .filter(F.coalesce("delegate", "set_key") == F.col("set_key"))
        .withColumn("copies", F.coalesce("twin_rows", "copies"))
        .select(*ranked.columns)
    )


def _resolve_components(
    sets: DataFrame, equivalent_sets: Lookup, links: DataFrame
) -> DataFrame:
    """Return ``set_key, leader, n_links`` for the sets that have exact duplicates or links."""
    roots = connected_components(links.select("set_key", "root")).toDF(
        "delegate", "root"
    )
    link_counts = (
        links.groupBy("set_key").agg(F.sum("n_links")).toDF("delegate", "tile_links")
    )
    with_representatives = equivalent_sets.join_to(
        sets, ["set_key"], "size", "left"
    ).withColumn("delegate", F.coalesce("delegate", "set_key"))
    n_cross_set_links = F.col("tile_links") + F.col("twin_links")
    root = F.when(n_cross_set_links > 0, F.coalesce("root", "delegate")).otherwise(
        F.col("set_key")
    )
    linked = materialize(
        Lookup(link_counts.join(roots, "delegate", "left"))
        .join_to(with_representatives, ["delegate"], "set_key", "left")
        .fillna({"tile_links": 0, "twin_links": 0})
        .withColumn("n_links", n_cross_set_links + F.col("copies") - 1)
        .filter(F.col("n_links") > 0)
        .select("set_key", "leader", "n_links", root.alias("root"))
    )
    leaders = Lookup(linked.groupBy("root").agg(F.min("leader").alias("leader")))
    return leaders.join_to(linked.drop("leader"), ["root"], "set_key").drop("root")
