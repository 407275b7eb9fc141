"""Mergeable quantile sketches, stored as rows of counts and built with native Spark functions.

A sketch counts values in geometrically growing buckets (DDSketch; Masson et al., 2019), so every
quantile has a bounded relative error. Sketches are merged by summing their counts, which makes
the result deterministic and independent of task retries and partitioning.

Regardless of input size, a sketch has at most 231 rows per order of magnitude its values span.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a sketch per key, with the ``count`` of values per bucket ``centre``. Ignores nulls."""
    bucket = F.ceil(F.ln(F.abs(value_col)) / math.log(_BUCKET_GROWTH_FACTOR))
    centre = (
        F.signum(value_col)
        * F.pow(_BUCKET_GROWTH_FACTOR, bucket)
        * (1 - RELATIVE_ERROR)
    )
    centre_or_zero = F.coalesce(centre, F.lit(0.0)).alias("centre")
    return df.filter(F.isnotnull(value_col)).groupBy(*keys, centre_or_zero).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the sketches that share the same ``keys``."""
    return sketches.groupBy(*keys, "centre").agg(F.sum("count").alias("count"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return each sketch's ``size`` and its approximate ``quantiles``.

    Each quantile is the smallest bucket centre whose cumulative fraction reaches the probability.
    """
    window = Window.partitionBy(*keys)
    cumulative = sketches.withColumns(
        {
            "size": F.sum("count").over(window),
            "so_far": F.sum("count").over(window.orderBy("centre")),
        }
    )
    conditions = (
        F.col("so_far") >= probability * F.col("size") for probability in probabilities
    )
    quantile_cols = (
        F.min(F.when(condition, F.col("centre"))) for condition in conditions
    )
    return cumulative.groupBy(*keys, "size").agg(
        F.array(*quantile_cols).alias("quantiles")
    )
