"""Partition weighted points into k-d tree leaves of near-equal weight using Spark built-ins.

All nodes of a level are split at once. Each is split along its widest dimension at the exact
weighted median, or at the corresponding quantile if it has an odd number of leaves. Medians are
found by iterative histogram refinement, so points are never sorted or shuffled, and only one row
per node is collected to the driver.
"""

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass, fields

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from zonelake.llm.frames import store
from zonelake.workspace import release

HISTOGRAM_BINS = 1024

# A point's sort key (``place``) is its quantized coordinate, then bits of its id as a tiebreaker.
_COORDINATE_BITS, _TIE_BITS = 22, 40


@dataclass(frozen=True)
class _Split:
    """A node's split. A node's id is that of its first leaf, so the left child inherits the id."""

    node: int
    right_child: int
    axis: int
    origin: float
    extent: float


@dataclass(frozen=True)
class _MedianSearch:
    """The sort key range containing a node's median, and how much of its weight should go left."""

    node: int
    low: int
    high: int
    goal: float


@dataclass(frozen=True)
class _MedianCut:
    node: int
    last_left: int


def assign_leaves(points: DataFrame, num_leaves: int) -> DataFrame:
    """Assign each ``point`` (a hash id) to a ``leaf`` based on its ``weight`` and ``coordinates``.

    A dimension's extent within a node is normalized by its extent over all points, so units do
    not matter. Ties for the widest dimension go to the first.
    """
    points = store(points.withColumn("node", F.lit(0).cast("long")), "points")
    leaf_counts, global_extents = {0: num_leaves}, None
    while any(count > 1 for count in leaf_counts.values()):
        splits, searches, next_leaf_counts = [], [], {}
        for box in _compute_bounding_boxes(points):
            count = leaf_counts.get(box.node, 1)
            if count == 1:
                continue
            global_extents = global_extents or [axis.extent or 1 for axis in box.axes]
            widest_axis = max(
                box.axes, key=lambda axis: axis.extent / global_extents[axis.number]
            )
            left_count = count // 2
            splits.append(_Split(box.node, box.node + left_count, *widest_axis))
            searches.append(
                _MedianSearch(
                    box.node, 0, (1 << 62) - 1, box.weight * left_count / count
                )
            )
            next_leaf_counts |= {
                box.node: left_count,
                box.node + left_count: count - left_count,
            }
        if splits:
            previous_points = points
            points = _split(points, splits, searches)
            release(previous_points)
        leaf_counts = next_leaf_counts
    return points.select("point", F.col("node").cast("int").alias("leaf"))


def _compute_bounding_boxes(points: DataFrame) -> list[Row]:
    """Collect each node's total ``weight`` and its ``origin`` and ``extent`` along all ``axes``."""
    exploded = points.select(
        "node", "weight", F.posexplode("coordinates").alias("number", "value")
    )
    axis_stats = exploded.groupBy("node", "number").agg(
        F.min("value").alias("origin"),
        (F.max("value") - F.min("value")).alias("extent"),
        F.sum("weight").alias("weight"),
    )
    axes = F.sort_array(F.collect_list(F.struct("number", "origin", "extent"))).alias(
        "axes"
    )
    return axis_stats.groupBy("node", "weight").agg(axes).collect()


def _split(
    points: DataFrame, splits: list[_Split], searches: list[_MedianSearch]
) -> DataFrame:
    normalized = F.expr("try_divide(coordinates[axis] - origin, extent)")
    quantized = F.floor(
        F.coalesce(normalized, F.lit(0.0)) * ((1 << _COORDINATE_BITS) - 1)
    )
    sort_key = F.shiftleft(quantized, _TIE_BITS) + F.shiftrightunsigned(
        "point", 64 - _TIE_BITS
    )
    keyed_points = _broadcast_join_nodes(points, splits, "left").withColumn(
        "place", sort_key
    )

    cuts = _find_median_cuts(keyed_points.select("node", "place", "weight"), searches)
    is_right = F.col("place") > F.col("last_left")
    child = F.when(is_right, F.col("right_child")).otherwise(F.col("node"))
    reassigned = _broadcast_join_nodes(keyed_points, cuts, "left").withColumn(
        "node", child
    )
    return store(reassigned.select(*points.columns), "points")


def _find_median_cuts(
    keyed_points: DataFrame, searches: list[_MedianSearch]
) -> list[_MedianCut]:
    cuts = []
    while searches:
        in_range = _broadcast_join_nodes(keyed_points, searches).filter(
            "place BETWEEN low AND high"
        )
        bin_index = F.expr(f"(place - low) div ((high - low) div {HISTOGRAM_BINS} + 1)")
        bins = in_range.groupBy("node", "goal", bin_index).agg(
            F.min("place").alias("low"),
            F.max("place").alias("high"),
            F.sum("weight").alias("weight"),
        )
        weight_before = F.sum("weight").over(
            Window.partitionBy("node").orderBy("low")
        ) - F.col("weight")
        residuals = bins.select(
            "node",
            "low",
            "high",
            "weight",
            (F.col("goal") - weight_before).alias("rest"),
        )
        searches = []
        for node, low, high, weight, residual in residuals.filter(
            "0 < rest AND rest <= weight"
        ).collect():
            if low < high:
                searches.append(_MedianSearch(node, low, high, residual))
            else:
                cuts.append(
                    _MedianCut(node, low if 2 * residual >= weight else low - 1)
                )
    return cuts


def _broadcast_join_nodes(
    points: DataFrame, nodes: Iterable, how: str = "inner"
) -> DataFrame:
    """Broadcast join one record per node, passed as a literal since there is at most one per leaf."""
    nodes = list(nodes)
    sql_types = {int: "long", float: "double"}
    schema = ", ".join(
        f"{field.name} {sql_types[field.type]}" for field in fields(nodes[0])
    )
    literal = F.from_json(
        F.lit(json.dumps([*map(asdict, nodes)])), f"array<struct<{schema}>>"
    )
    nodes_df = points.sparkSession.range(0, 1, 1, 1).select(F.inline(literal))
    return points.join(F.broadcast(nodes_df), "node", how)
