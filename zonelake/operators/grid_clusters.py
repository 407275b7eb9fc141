"""Find connected components of grid cells in a fixed number of passes, whatever their diameter."""

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.workspace import materialize

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE_SIDES = (256, 4096, 65536)


def cluster_cells(
    cells: DataFrame, sum_cols: Sequence[str], tile_sides: Sequence[int] = TILE_SIDES
) -> DataFrame:
    """Sum ``sum_cols`` over each cluster of cells that share an edge or corner (8-connectivity).

    ``cells`` must be unique on ``row`` and ``col``, both in ``[0, tile_sides[-1])``. A cluster is
    identified by its smallest cell. Each tile side must be a multiple of the previous one.

    Cells are first connected within small tiles. Only border cells can be adjacent to another tile,
    so only those proceed to the next, larger tile size. With the default sides a task holds at most
    65,536 cells in the first pass, one cell in 64 of its tile in the second and one in 1,024 in
    the third, regardless of grid density.
    """
    grid_width = tile_sides[-1]
    labelled = cells.withColumn(
        "label", F.col("row").cast("bigint") * grid_width + F.col("col")
    )
    labelled = materialize(labelled, "cells")
    frontier = labelled.select("row", "col", "label")
    totals = labelled
    for side in tile_sides:
        tiles = frontier.groupBy(
            F.floor(F.col("row") / side), F.floor(F.col("col") / side)
        )
        merged_cells = tiles.applyInPandas(
            _merge_tile_labels, "row int, col int, label bigint, merged bigint"
        )
        merged_cells = materialize(merged_cells, "linked-cells")
        label_mapping = (
            merged_cells.where("label != merged").select("label", "merged").distinct()
        )
        totals = (
            totals.join(label_mapping, "label", "left")
            .groupBy(F.coalesce("merged", "label").alias("label"))
            .agg(*(F.sum(name).alias(name) for name in sum_cols))
        )
        border_cells = merged_cells.where(
            _is_on_tile_border("row", side) | _is_on_tile_border("col", side)
        )
        frontier = border_cells.select("row", "col", F.col("merged").alias("label"))
    return totals.select(
        F.floor(F.col("label") / grid_width).cast("int").alias("row"),
        F.pmod("label", F.lit(grid_width)).cast("int").alias("col"),
        *sum_cols,
    )


def _is_on_tile_border(axis: str, side: int) -> Column:
    return F.pmod(axis, F.lit(side)).isin(0, side - 1)


def _merge_tile_labels(tile: pd.DataFrame) -> pd.DataFrame:
    """Add ``merged``, the smallest label in each cell's connected component within the tile."""
    labels, node_ids = np.unique(tile["label"].to_numpy(), return_inverse=True)
    row_stride = 1 << 32
    cell_index = pd.Index(
        tile["row"].to_numpy(np.int64) * row_stride + tile["col"].to_numpy()
    )
    offsets = (1, row_stride - 1, row_stride, row_stride + 1)
    neighbours = np.concatenate(
        [cell_index.get_indexer(cell_index + offset) for offset in offsets]
    )
    src = np.tile(node_ids, len(offsets))[neighbours >= 0]
    dst = node_ids[neighbours[neighbours >= 0]]

    root = np.arange(len(labels))
    while (root[src] != root[dst]).any():
        edge_roots = root[src], root[dst]
        np.minimum.at(root, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (root != root[root]).any():
            root = root[root]
    return tile.assign(merged=labels[root[node_ids]])
