"""Readers for the input tables, each a ``<name>.parquet`` file or directory under ``data_dir``."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonelake import schemas, storage


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def create_empty_table(spark: SparkSession, column_types: dict[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    columns = [
        F.lit(None).cast(dtype).alias(name) for name, dtype in column_types.items()
    ]
    return spark.range(1).select(*columns).limit(0)


def create_local_table(
    spark: SparkSession, column_types: dict[str, str], rows: Sequence[tuple]
) -> DataFrame:
    """Create a small DataFrame of known size that Spark can read without Python workers."""
    if not rows:
        return create_empty_table(spark, column_types)
    schema = StructType.fromDDL(schemas.to_ddl(column_types))
    return spark.createDataFrame(
        pa.table([*zip(*rows)], schema=to_arrow_schema(schema)), schema
    )


def read_or_empty(
    spark: SparkSession, path: str, column_types: dict[str, str]
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    if not storage.exists(spark, path):
        return create_empty_table(spark, column_types)
    return spark.read.schema(schemas.to_ddl(column_types)).parquet(path)


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of files delivered to the raw zone, one row per line."""
    return read_table(spark, data_dir, "raw_lines")


def trusted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of trusted zone files, casting lines to binary to match the raw archive."""
    lines = read_table(spark, data_dir, "trusted_lines")
    return lines.withColumn("content", F.col("content").cast("binary"))


def accident_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of accident reports, split into string fields but not cleaned."""
    return read_table(spark, data_dir, "accident_records")


def holiday_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of holiday rows, split into string fields but not cleaned."""
    return read_table(spark, data_dir, "holiday_records")


def municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table of city codes, names and states."""
    return read_table(spark, data_dir, "municipalities")


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shop's service orders."""
    return read_table(spark, data_dir, schemas.ORDERS_TABLE)


def items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the products used in service orders, one row per line item."""
    return read_table(spark, data_dir, schemas.ITEMS_TABLE)


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product catalogue."""
    return read_table(spark, data_dir, schemas.PRODUCTS_TABLE)


def order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the service order change feed, in which each row is a full version of an order."""
    return read_table(spark, data_dir, "order_updates")
