"""Detect heavy hitters (very frequent values) in a single pass with bounded memory."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.session import shuffle_partitions
from zonelake.workspace import materialize

# With this many counters, a frequent-items sketch has an error below 0.05% of the row count.
MAX_TRACKED_VALUES = 6000
# Sketches are pre-merged in groups of this many tasks, so no single task has to merge them all.
MERGE_FAN_IN = 1000
# Keys below this share are left to adaptive query execution, regardless of the number of tasks.
MIN_HOT_KEY_SHARE = 0.001
# Salt buckets are hash-partitioned, so load only balances if each task gets several small ones.
PARTS_PER_TASK = 8


def find_heavy_hitters(df: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Estimate ``rows`` and ``share`` for each non-null ``value`` with at least ``min_share`` of rows."""
    values = df.select(
        value.alias("value"), F.spark_partition_id().alias("task")
    ).dropna()
    sketches = values.groupBy(F.floor(F.col("task") / MERGE_FAN_IN)).agg(
        F.expr(f"approx_top_k_accumulate(value, {MAX_TRACKED_VALUES}) AS sketch"),
        F.count("*").alias("total"),
    )
    # Group by a constant so that empty input yields no rows instead of an untyped sketch.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_VALUES}) AS sketch"),
        F.sum("total").alias("total"),
    )
    top_values = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(1 / min_share)})")
    estimates = merged.select(F.inline(top_values).alias("value", "rows"), "total")
    shares = estimates.select(
        "value", "rows", (F.col("rows") / F.col("total")).alias("share")
    )
    return shares.filter(F.col("share") >= min_share)


class HotKeys:
    """The skewed keys of a DataFrame, including null: those exceeding one task's share of the rows.

    There are at most 1,000, so they can always be broadcast.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        num_partitions = shuffle_partitions(df.sparkSession)
        self._hash = F.xxhash64(*keys)
        hot_keys = find_heavy_hitters(
            df, self._hash, max(1 / num_partitions, MIN_HOT_KEY_SHARE)
        )
        bucket_counts = hot_keys.select(
            "value", F.ceil(F.col("share") * num_partitions * PARTS_PER_TASK)
        )
        self._table = materialize(bucket_counts.toDF("_key_hash", "_parts"), "hot-keys")

    def exist(self) -> bool:
        """Return whether any hot keys were found."""
        return not self._table.isEmpty()

    def with_parts(self, df: DataFrame) -> DataFrame:
        """Add ``_parts``, the number of salt buckets for each row's key (1 unless the key is hot).

        The key columns must have the same types as in the DataFrame passed to the constructor.
        """
        joined = df.join(
            F.broadcast(self._table), self._hash == F.col("_key_hash"), "left"
        )
        return joined.drop("_key_hash").fillna({"_parts": 1})
