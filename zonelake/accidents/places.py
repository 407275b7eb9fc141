"""Spatial accident analysis: worst road segments, hotspots and service base placement."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.accidents import facts
from zonelake.operators.grid_clusters import cluster_cells
from zonelake.operators.kmeans import cluster_points
from zonelake.operators.ordered import with_running_totals
from zonelake.operators.ranking import top_k_per_group
from zonelake.settings import HOME_STATE

CELLS_PER_DEGREE = 100
ROAD_KEY_COLUMNS = ("estado", "br")


def find_worst_stretches(records: DataFrame, length_km: int = 10) -> DataFrame:
    """Return the segment of each road with the most accidents, breaking ties by lowest start km.

    A segment is the half-open interval of ``length_km`` starting at an accident. A sweep line
    avoids a range join between segment starts and accidents: each accident is added to the running
    total ``length_km`` before its position and subtracted just after its position.
    """
    located = facts.parse_facts(records, *ROAD_KEY_COLUMNS, "km", "mechanical").dropna()
    counts_by_km = located.groupBy(*ROAD_KEY_COLUMNS, "km").agg(
        *facts.accident_count_aggregates()
    )

    def build_delta(offset_km: int, sign: int) -> Column:
        return F.struct(
            (F.col("km") + offset_km).alias("km"),
            (F.col("accidents") * sign).alias("accidents"),
            (F.col("failures") * sign).alias("failures"),
            (F.col("accidents") * int(offset_km == 0)).alias("here"),
        )

    measures = ["accidents", "failures", "here"]
    deltas = (
        counts_by_km.select(
            *ROAD_KEY_COLUMNS,
            F.inline(F.array(build_delta(-length_km, 1), build_delta(0, -1))),
        )
        .groupBy(*ROAD_KEY_COLUMNS, "km")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    running_totals = with_running_totals(
        deltas, ROAD_KEY_COLUMNS, ["km"], {name: F.col(name) for name in measures}
    )
    segment_starts = running_totals.filter(F.col("here") > 0)
    return top_k_per_group(
        segment_starts, ROAD_KEY_COLUMNS, [F.desc("accidents_before"), "km"], 1
    ).select(
        *ROAD_KEY_COLUMNS,
        F.col("km").cast("double").alias("start_km"),
        F.col("accidents_before").alias("accidents"),
        F.col("failures_before").alias("failures"),
        F.col("here_total").alias("road_accidents"),
    )


def find_hotspots(records: DataFrame, min_accidents: int = 3) -> DataFrame:
    """Cluster adjacent grid cells that each contain at least ``min_accidents`` accidents.

    Cells are 0.01 degrees wide. Each hotspot is identified by its minimum cell coordinates.
    """
    row_offset = 90 * CELLS_PER_DEGREE
    col_offset = 180 * CELLS_PER_DEGREE
    cells = (
        facts.parse_facts_with_coordinates(records, "mechanical")
        .groupBy(
            (F.floor(F.col("latitude") * CELLS_PER_DEGREE) + row_offset)
            .cast("int")
            .alias("row"),
            (F.floor(F.col("longitude") * CELLS_PER_DEGREE) + col_offset)
            .cast("int")
            .alias("col"),
        )
        .agg(F.lit(1).alias("cell_count"), *facts.accident_count_aggregates())
    )
    measures = ["cell_count", "accidents", "failures"]
    clusters = cluster_cells(
        cells.filter(F.col("accidents") >= min_accidents), measures
    )
    return clusters.select(
        (F.col("row") - row_offset).alias("cell_lat"),
        (F.col("col") - col_offset).alias("cell_lon"),
        *measures,
    )


def locate_service_bases(
    records: DataFrame,
    state: str = HOME_STATE,
    num_bases: int = 8,
    tolerance: float = 0.005,
) -> DataFrame:
    """Choose roadside service base locations by running k-means on the state's mechanical failures.

    ``tolerance`` is the maximum distance between a base and the centroid of its assigned failures.
    Distances and ``tolerance`` are in degrees.
    """
    failures = facts.parse_facts_with_coordinates(
        facts.filter_mechanical_failures(facts.in_state(records, state))
    )
    points = failures.select(
        F.col("latitude").cast("double").alias("x"),
        F.col("longitude").cast("double").alias("y"),
    )
    return cluster_points(points, num_bases, tolerance).select(
        F.col("centre_no").alias("base_no"),
        F.col("centre_x").alias("latitude"),
        F.col("centre_y").alias("longitude"),
        F.col("points").alias("failures"),
        "squared_distance",
    )
