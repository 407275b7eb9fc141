"""2D k-means that, unlike a single Spark KMeans run, guarantees converged, non-empty clusters."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.session import run_concurrently
from zonelake.workspace import materialize

RESTARTS = 12
MAX_PASSES = 300


def cluster_points(
    points: DataFrame, k: int, tolerance: float, seed: int = 0
) -> DataFrame:
    """Fit ``k`` centres to the ``x``, ``y`` points, or one per distinct point if there are fewer.

    ``centre_no`` numbers the centres from 1, ordered by ``centre_x`` and ``centre_y``. Each has its
    number of ``points`` and their summed ``squared_distance``. No cluster is empty, and each centre
    lies within ``tolerance`` of its cluster's mean.

    K-means is sensitive to initialisation, especially with outliers, so Spark's KMeans runs several
    times on all points. The best run is refined until these guarantees hold, usually in one pass.
    """
    points = materialize(points.select("x", "y"), "points")
    weighted_points = materialize(
        points.groupBy("x", "y").agg(F.count("*").alias("weight")), "places"
    )
    num_clusters = weighted_points.limit(k).count()
    centres = _fit_best_centres(points, num_clusters, tolerance, seed)
    for _ in range(MAX_PASSES):
        assignments = _assign_nearest_centre(weighted_points, sorted(centres))
        clusters = assignments.groupBy("centre_no", "centre_x", "centre_y").agg(
            F.sum("weight").alias("points"),
            F.sum(F.col("weight") * F.col("distance")).alias("squared_distance"),
            _weighted_mean("x").alias("x"),
            _weighted_mean("y").alias("y"),
        )
        cluster_rows = clusters.collect()
        shifts = [
            math.hypot(row.x - row.centre_x, row.y - row.centre_y)
            for row in cluster_rows
        ]
        if len(cluster_rows) < num_clusters:
            farthest_point = assignments.orderBy(F.desc("distance"), "x", "y").first()
            centres = [(row.centre_x, row.centre_y) for row in cluster_rows] + [
                (farthest_point.x, farthest_point.y)
            ]
        elif max(shifts, default=0) > tolerance:
            centres = [(row.x, row.y) for row in cluster_rows]
        else:
            return clusters.drop("x", "y")
    raise RuntimeError(f"The centres did not settle within {MAX_PASSES} passes.")


def _assign_nearest_centre(
    weighted_points: DataFrame, centres: list[tuple[float, float]]
) -> DataFrame:
    """Add each point's nearest centre and squared ``distance``; ties go to the lowest ``centre_no``."""
    distances = F.array(
        *((F.col("x") - x) ** 2 + (F.col("y") - y) ** 2 for x, y in centres)
    )
    assignments = (
        weighted_points.withColumn("distances", distances.cast("array<double>"))
        .withColumn("distance", F.array_min("distances"))
        .withColumn(
            "centre_no", F.array_position("distances", F.col("distance")).cast("int")
        )
    )
    for axis, name in enumerate(["centre_x", "centre_y"]):
        coordinates = F.lit([centre[axis] for centre in centres]).cast("array<double>")
        assignments = assignments.withColumn(
            name, F.element_at(coordinates, F.col("centre_no"))
        )
    return assignments


def _weighted_mean(axis: str) -> Column:
    return F.sum(F.col("weight") * F.col(axis)) / F.sum("weight")


def _fit_best_centres(
    points: DataFrame, k: int, tolerance: float, seed: int
) -> list[tuple[float, float]]:
    if k < 2:
        return [tuple(point) for point in points.take(k)]
    features = points.select(array_to_vector(F.array("x", "y")).alias("features"))
    results = []

    def fit_model(restart: int) -> None:
        model = KMeans(k=k, tol=tolerance, seed=seed * RESTARTS + restart).fit(features)
        centres = [tuple(centre.tolist()) for centre in model.clusterCenters()]
        results.append((model.summary.trainingCost, centres))

    run_concurrently(
        points.sparkSession,
        (partial(fit_model, restart) for restart in range(RESTARTS)),
    )
    return min(results)[1]
