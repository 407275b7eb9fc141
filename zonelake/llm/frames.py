"""DataFrame helpers shared by the document operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.workspace import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.xxhash64(text_bytes()).cast("string")
    )


def is_in_hash_sample(hash_value: Column, fraction: Column) -> Column:
    """Return whether a hash falls in a sample of the given fraction.

    Unlike random sampling, this is deterministic across task retries.
    """
    return F.pmod(hash_value, F.lit(1 << 40)) / (1 << 40) < fraction


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def store(df: DataFrame, label: str, **write_options: str) -> DataFrame:
    """Materialize ``df`` to a shared scratch table and clean up its shuffle files.

    Spark would otherwise keep the files until its next garbage collection, so the peak disk usage
    of a multi-step job would be the sum over its steps instead of the maximum.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df, label, compression="zstd", **write_options)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
