"""Size-balanced sharding that co-locates related documents, with DataFrame functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.frames import materialize
from quoteflow.llm.ordering import RangeOrder
from quoteflow.llm.propagation import LARGE_NODE_DIVISOR, BalanceConfig, partition_graph
from quoteflow.operators.joins import Lookup

# Storage overhead per document, in addition to its text.
RECORD_BYTES = 16


def hash_long_paragraphs(text: Column | str = "text", min_bytes: int = 200) -> Column:
    """Hash the lines that are too long to be shared by chance or as boilerplate."""
    lines = F.filter(
        F.split(text, "\n"), lambda line: F.octet_length(line) >= min_bytes
    )
    return F.transform(lines, lambda line: F.xxhash64(line))


def shard_documents(
    docs: DataFrame, config: BalanceConfig, link_keys: Column | None = None
) -> DataFrame:
    """Return ``doc_id, size, text_crc32, shard, slot`` per row, with shards balanced by ``size``.

    Documents are linked if their ``link_keys``, an array of longs, overlap; by default, if they
    share a long paragraph. Documents sharing a key are linked as a star, never as all pairs.
    Exact duplicates form one node and so share a shard, unless their total size exceeds one; such a
    group is split into linked nodes. ``slot`` numbers a shard's rows from 0 by id, nulls first.

    ``size`` is the text's UTF-8 bytes plus 16, and a null text counts as empty. A text larger than
    a shard gets its own shard. Duplicate rows stay together, each in its own slot. Other columns
    are ignored, and empty input gives empty output.
    """
    text = F.coalesce("text", F.lit(""))
    hashed_docs = materialize(
        docs.select(
            "doc_id",
            (F.octet_length(text).cast("long") + RECORD_BYTES).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_key"),
            (hash_long_paragraphs() if link_keys is None else link_keys).alias("keys"),
        )
    )
    doc_nodes = _assign_nodes(hashed_docs, config.shards)
    keys = F.array_union(F.coalesce("keys", F.array()), F.array("text_key"))
    labels = partition_graph(
        doc_nodes.groupBy("node").agg(F.sum("size").alias("size")),
        _build_star_edges(doc_nodes.select("node", F.explode(keys).alias("key"))),
        config,
    )
    sharded = Lookup(labels.drop("size")).join_to(
        doc_nodes.drop("keys"), ["node"], "doc_id"
    )
    return (
        RangeOrder(materialize(sharded), ["shard", "doc_id", "text_key"])
        .with_total_before("slot", F.lit(1), by=["shard"])
        .select("doc_id", "size", "text_crc32", "shard", "slot")
    )


def _assign_nodes(docs: DataFrame, num_shards: int) -> DataFrame:
    """Add a ``node`` id per group of identical texts, salting oversized groups to split them."""
    mean_load = (docs.agg(F.sum("size")).first()[0] or 1) / num_shards
    # Safe to broadcast: there are fewer oversized groups than shards.
    oversized = materialize(
        docs.groupBy("text_key")
        .agg(F.ceil(F.sum("size") * LARGE_NODE_DIVISOR / mean_load).alias("pieces"))
        .filter(F.col("pieces") > LARGE_NODE_DIVISOR)
    )
    salt = F.pmod(F.xxhash64("doc_id"), F.coalesce("pieces", F.lit(1)))
    joined = docs.join(F.broadcast(oversized), "text_key", "left")
    return joined.withColumn("node", F.xxhash64("text_key", salt)).drop("pieces")


def _build_star_edges(node_keys: DataFrame) -> DataFrame:
    """Link all nodes that share a key to the one with the smallest id."""
    hubs = (
        node_keys.groupBy("key")
        .agg(F.min("node").alias("hub"), F.max("node").alias("last"))
        .filter(F.col("hub") != F.col("last"))
    )
    return (
        Lookup(hubs.drop("last"))
        .join_to(node_keys, ["key"], "node")
        .select("node", "hub")
    )
