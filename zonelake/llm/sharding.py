"""Partition documents into shards of roughly equal byte size, clustered by metadata.

Shards are the leaves of a k-d tree (``kd_tree``) over the metadata, so readers filtering on
language, source or length can skip most of them. Identical texts are co-located in one shard,
unless a split falls inside an oversized group of duplicates. Only built-in Spark functions are
used, and texts are shuffled only when the shards are written.

A document's size is its UTF-8 byte length plus one, so null or empty text has size 1 and checksum
0. A null category is treated as a distinct value, and a null number as 0. Duplicate rows share a
shard but get separate slots. If there are too few documents, some shards are empty.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from zonelake.llm.frames import document_key, store, text_bytes, unique_column_name
from zonelake.llm.kd_tree import assign_leaves
from zonelake.operators.joins import lookup_join
from zonelake.operators.ordered import with_running_totals

DIMENSIONS = ("lang", "source", "n_chars")
TARGET_BYTES = 1 << 30
# Identical texts are co-located up to this fraction of a shard or twice the size of the largest
# document, whichever is greater.
MAX_GROUP_FRACTION = 0.05


def assign_shards(
    documents: DataFrame,
    shards: int | None = None,
    target_bytes: int = TARGET_BYTES,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Return a manifest of each row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Tree nodes are split until they reach ``target_bytes``; if ``shards`` is given, the target is
    the total size divided by ``shards``. A slot is a row's zero-based index within its shard,
    ordered by id.
    """
    assignments = _assign_row_shards(documents, shards, target_bytes, dimensions)
    numbered = with_running_totals(
        assignments, ["shard"], ["doc_id", "key"], {"rows": F.lit(1)}
    )
    slot = F.col("rows_before").alias("slot")
    return numbered.select("doc_id", "size", "text_crc32", "shard", slot)


def write_shards(
    documents: DataFrame,
    path: str,
    shards: int | None = None,
    target_bytes: int = TARGET_BYTES,
    dimensions: Sequence[str] = DIMENSIONS,
) -> None:
    """Write all columns as Parquet to a new ``path``, partitioned into ``shard=<n>`` directories.

    If the input already has a ``shard`` column, an underscore is added to the partition column
    name.
    """
    key_col = unique_column_name(documents, "key")
    shard_col = unique_column_name(documents, "shard")
    assignments = _assign_row_shards(documents, shards, target_bytes, dimensions)
    shard_lookup = (
        assignments.select("key", "shard").distinct().toDF(key_col, shard_col)
    )
    sharded = documents.join(shard_lookup, document_key() == F.col(key_col)).drop(
        key_col
    )
    sharded.hint("rebalance", shard_col).write.partitionBy(shard_col).parquet(path)


def _assign_row_shards(
    documents: DataFrame,
    shards: int | None,
    target_bytes: int,
    dimensions: Sequence[str],
) -> DataFrame:
    coordinates = [_dimension_coordinate(documents, name) for name in dimensions] or [
        F.lit(0.0)
    ]
    metadata = documents.select(
        "doc_id",
        document_key().alias("key"),
        (F.length(text_bytes()).cast("long") + 1).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.xxhash64(text_bytes()).alias("digest"),
        F.array(*coordinates).alias("coordinates"),
    )
    metadata = store(metadata, "sizes")
    total_bytes, max_doc_bytes = (
        size or 0 for size in metadata.agg(F.sum("size"), F.max("size")).first()
    )
    shards = shards or max(1, math.ceil(total_bytes / target_bytes))

    min_coordinates = F.array(
        *(F.min(F.col("coordinates")[axis]) for axis in range(len(coordinates)))
    )
    point_aggs = F.sum("size").alias("weight"), min_coordinates.alias("coordinates")
    max_group_bytes = max(2 * max_doc_bytes, MAX_GROUP_FRACTION * total_bytes / shards)
    oversized_groups = (
        metadata.groupBy("digest")
        .agg(*point_aggs)
        .filter(F.col("weight") > max_group_bytes)
    )
    oversized_groups = store(
        oversized_groups.selectExpr("digest", "coordinates AS shared"), "heavy-groups"
    )

    # Salt oversized groups so their rows become separate points that stay adjacent on every axis.
    salted_digest = F.col("digest").bitwiseXOR(
        F.shiftrightunsigned(F.xxhash64("key"), 24)
    )
    point_id = F.when(F.col("shared").isNull(), F.col("digest")).otherwise(
        salted_digest
    )
    metadata = lookup_join(
        metadata, oversized_groups, ["digest"], ["key"], "left"
    ).withColumns(
        {"point": point_id, "coordinates": F.coalesce("shared", "coordinates")}
    )
    points = metadata.groupBy("point").agg(*point_aggs)
    sharded = metadata.join(assign_leaves(points, shards), "point")
    return sharded.select(
        "doc_id", "key", "size", "text_crc32", F.col("leaf").alias("shard")
    )


def _dimension_coordinate(documents: DataFrame, column: str) -> Column:
    """Map a column to a coordinate: log-scaled numbers, epoch seconds or hashed categories."""
    data_type = documents.select(column).schema[0].dataType
    value = F.col(column)
    if isinstance(data_type, NumericType):
        number = F.nanvl(F.coalesce(value.cast("double"), F.lit(0.0)), F.lit(0.0))
        return F.signum(number) * F.log1p(F.least(F.abs(number), F.lit(1e300)))
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        return F.coalesce(value.cast("timestamp").cast("double"), F.lit(0.0))
    return F.hash(value).cast("double")
