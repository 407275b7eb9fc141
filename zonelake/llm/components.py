"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.llm.batches import batch_by_weight
from zonelake.llm.frames import store
from zonelake.workspace import release, ship_library

EDGE_SCHEMA = "high long, low long"
# Each task merges this many edges at a time in memory, which avoids most distributed iterations.
EDGES_PER_MERGE = 1 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has the columns ``high`` and ``low``. Large-star and small-star steps (Kiveris et
    al., 2014) alternate until the graph is a star forest. Each step is a partial aggregation and
    a join that Spark can split, so no task has to hold all the edges of one node.
    """
    ship_library(edges.sparkSession)
    # Materialize the input first: if it comes from a Python UDF, each task would otherwise need
    # two Python workers.
    input_edges = store(edges, "links")
    edges = store(input_edges.mapInArrow(_merge_partition_edges, EDGE_SCHEMA), "links")
    release(input_edges)
    while not _is_star_forest(edges):
        next_edges = _small_star(_large_star(edges)).distinct()
        previous_edges = edges
        edges = store(
            next_edges.mapInArrow(_merge_partition_edges, EDGE_SCHEMA), "links"
        )
        release(previous_edges)
    return _min_neighbours(edges).toDF("node", "root")


def to_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges to one per non-root node, pointing to the smallest node in its component."""
    nodes, endpoint_indices = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    left, right = endpoint_indices[: len(left)], endpoint_indices[len(left) :]
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    is_non_root = root != np.arange(len(nodes))
    return pa.record_batch(
        {"high": nodes[is_non_root], "low": nodes[root[is_non_root]]}
    )


def _merge_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch_group in batch_by_weight(batches, len, EDGES_PER_MERGE):
        edges = pa.Table.from_batches(batch_group)
        yield to_star_edges(edges["high"].to_numpy(), edges["low"].to_numpy())


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF("node", "least")


def _large_star(edges: DataFrame) -> DataFrame:
    joined = edges.join(_min_neighbours(edges), F.col("low") == F.col("node"), "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    joined = edges.join(_min_neighbours(edges), F.col("high") == F.col("node"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("least").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root, treating a root as its own root."""
    node_roots = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    conflict_flags = node_roots.groupBy("node").agg(
        (F.min("low") < F.max("low")).alias("torn")
    )
    return conflict_flags.filter("torn").count() == 0
