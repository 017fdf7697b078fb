"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.frames import materialize
from quoteflow.operators.joins import Lookup

SINGLE_TASK_EDGES = 200_000


def update_component_labels(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge components along ``(left, right)`` edges, labelling each with its smallest node."""
    labels = labels.copy()
    while True:
        labels_differ = labels[left] != labels[right]
        if not labels_differ.any():
            return labels
        left = labels[left[labels_differ]]
        right = labels[right[labels_differ]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed


def connected_components(
    edges: DataFrame, single_task_edges: int = SINGLE_TASK_EDGES
) -> DataFrame:
    """Map each string or integer node to ``root``, the smallest node in its connected component.

    ``edges`` has two columns. The result has columns ``node, root`` and omits the roots themselves.
    The number of iterations is logarithmic in the longest path length. A graph with at most
    ``single_task_edges`` edges is processed in a single task to avoid further shuffles.
    """
    edges = materialize(_orient_edges(edges))
    while edges.count() > single_task_edges:
        if _is_star_forest(edges):
            return edges
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.coalesce(1).mapInArrow(_label_in_memory, edges.schema)


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger to the smaller node, dropping self-loops and duplicates."""
    endpoints = edges.columns
    oriented = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    return oriented.filter(F.col("node") != F.col("root")).distinct()


def _smallest_neighbours(edges: DataFrame, key: str) -> Lookup:
    """Map each node (column ``key``) that has a smaller neighbour to its ``smallest`` neighbour."""
    return Lookup(edges.groupBy("node").agg(F.min("root")).toDF(key, "smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = _smallest_neighbours(edges, "root").join_to(
        edges, ["root"], "node", "left"
    )
    return _orient_edges(
        joined.select("node", F.coalesce("smallest", "root").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = _smallest_neighbours(edges, "node").join_to(edges, ["node"], "root")
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return _orient_edges(joined.select(source_node.alias("node"), "smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("end", "name"))
    degrees = endpoints.groupBy("name").agg(
        F.min("end").alias("end"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("end") == 0) & (F.col("edges") > 1)).isEmpty()


def _label_in_memory(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [
        np.column_stack([np.asarray(column) for column in batch.columns])
        for batch in batches
    ]
    if not edges:
        return
    node_ids, endpoint_indices = np.unique(
        np.concatenate(edges).ravel(), return_inverse=True
    )
    node_indices = np.arange(len(node_ids))
    labels = update_component_labels(
        node_indices, endpoint_indices[0::2], endpoint_indices[1::2]
    )
    is_non_root = labels != node_indices
    yield pa.record_batch(
        {"node": node_ids[is_non_root], "root": node_ids[labels[is_non_root]]}
    )
