"""Joins that handle skewed keys through broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.operators.heavy_hitters import PARTS_PER_TASK, HotKeys
from zonelake.session import broadcast_limit, estimated_bytes, shuffle_partitions
from zonelake.workspace import materialize

# Target number of right-side rows per salt bucket in a many-to-many join.
MATCHES_PER_PART = 256


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows, at their full width, are within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark's estimate is that of compressed files, so a table that passes it is also measured.
    """
    threshold = broadcast_limit(df.sparkSession)
    if estimated_bytes(df) > threshold:
        return False
    fixed_row_bytes = 8 * (len(df.columns) + 1)
    in_memory_bytes = df.selectExpr(
        f"sum({fixed_row_bytes} + octet_length(string(struct(*))))"
    ).first()[0]
    return (in_memory_bytes or 0) <= threshold


def materialize_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup aggregated from a large input, so that Spark knows its actual size.

    Spark estimates an aggregate at the size of its input, which would rule out a broadcast.
    """
    is_below_threshold = estimated_bytes(lookup) <= broadcast_limit(lookup.sparkSession)
    return lookup if is_below_threshold else materialize(lookup, "lookup")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``facts`` to a lookup with few rows per key: inner, left, left_semi or left_anti.

    A small enough lookup is broadcast to avoid shuffling the facts. A larger one falls back to
    :func:`salted_join`, which derives the salt from the ``spread_by`` columns.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(on), how)
    return salted_join(facts, lookup, on, spread_by, how)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a shuffle join that splits each hot key into salt buckets, in proportion to its row count.

    Only the lookup rows of hot keys are replicated, once per bucket. The salt is a deterministic
    hash of the row's values, so a retried task sends every row to the same partition.
    """
    hot_keys = HotKeys(facts, on)
    # Align the key types, since equal int and bigint values hash differently.
    lookup = lookup.withColumns(
        {key: F.col(key).try_cast(facts.schema[key].dataType) for key in on}
    )
    salted_facts = hot_keys.with_parts(facts).withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), "_parts")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    replicated_lookup = hot_keys.with_parts(lookup).withColumn("_salt", all_salts)
    return (
        salted_facts.drop("_parts")
        .join(replicated_lookup.drop("_parts"), [*on, "_salt"], how)
        .drop("_salt")
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Run an inner join that spreads each key's output, which can far exceed its input, across tasks.

    Adaptive query execution detects skew by bytes, so it leaves 100,000 small rows per side in one
    task. Here a hot key's right rows are salted by ``spread_by``, its left rows are replicated to
    every salt bucket, and the partitions are not coalesced.
    """
    num_partitions = shuffle_partitions(left.sparkSession)
    num_buckets = F.least(
        F.ceil(F.count("*") / MATCHES_PER_PART), F.lit(num_partitions * PARTS_PER_TASK)
    )
    hot_keys = materialize(
        right.groupBy(*on).agg(num_buckets.alias("_parts")).filter("_parts > 1"), "keys"
    )
    if hot_keys.isEmpty():
        return left.join(right, list(on))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        with_bucket_counts = lookup_join(df, hot_keys, on, df.columns, "left").fillna(
            {"_parts": 1}
        )
        return (
            with_bucket_counts.withColumn("_salt", salt)
            .drop("_parts")
            .repartition(num_partitions, *on, "_salt")
        )

    replicated_left = salt_and_repartition(
        left, F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    )
    salted_right = salt_and_repartition(right, F.pmod(F.xxhash64(*spread_by), "_parts"))
    return replicated_left.join(salted_right.hint("merge"), [*on, "_salt"]).drop(
        "_salt"
    )
