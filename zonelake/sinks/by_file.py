"""Outputs partitioned by source file, so a redelivered file overwrites only its own rows.

Spark's dynamic partition overwrite replaces only the partitions that receive rows. Each listed file
therefore gets at least one row, a header or a placeholder, to clear old data if it is now empty.

An output that combines many files stores each one's rows in a ``source=<label>`` partition.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake import storage
from zonelake.functions import ColumnOrName
from zonelake.functions.csv_text import format_line
from zonelake.functions.keys import encode_folder_label
from zonelake.key_paths import path_of
from zonelake.operators.columns import union_by_name
from zonelake.sinks.folders import write_folders
from zonelake.sources.listing import DeliveryBatch
from zonelake.sources.tables import create_empty_table, read_or_empty

_MARKER_FOLDER_NO = -1


@dataclass(frozen=True)
class CsvOutput:
    """Names of the columns that hold an output's ``key``, ``header`` and per-line ``values``.

    Deliveries with a null key are not written, and lines with null values produce no row.
    """

    key: str
    header: str
    values: str


def replace_csv_files(
    lines: DataFrame,
    batch: DeliveryBatch,
    outputs: Sequence[CsvOutput],
    marker: Column,
    root: str,
    staging_path: str,
) -> DataFrame:
    """Write a batch's outputs as CSV at their keys under ``root``, directly from the scan tasks.

    ``lines`` must contain every scanned line of the batch, along with the batch's columns. Files
    may have different schemas, and every part file gets a header. The same pass records non-null
    ``marker`` values and returns them with their ``delivery_no``. Consume the result before the
    next write, which overwrites it.
    """
    output_paths, stack_args = {}, []
    for index, output in enumerate(outputs):
        keys = enumerate(row[output.key] for row in batch.rows)
        output_paths |= {
            delivery_no * len(outputs) + index: path_of(key)
            for delivery_no, key in keys
            if key
        }
        header = F.when(F.col("opens_part"), format_line(output.header))
        has_content = F.col("opens_part") | F.isnotnull(output.values)
        should_write = F.isnotnull(output.key) & has_content
        line = F.when(
            should_write, F.concat_ws("\n", header, format_line(output.values))
        )
        stack_args += [F.expr(f"delivery_no * {len(outputs)} + {index}"), line]
    # Record each part's first line even without a marker, so stale markers are always overwritten.
    marker_line = F.when(
        marker.isNotNull() | F.col("opens_part"),
        F.concat_ws(",", "delivery_no", marker),
    )
    stacked = F.stack(
        F.lit(len(outputs) + 1), *stack_args, F.lit(_MARKER_FOLDER_NO), marker_line
    )
    routed_lines = lines.select("line_no", stacked.alias("folder_no", "line")).filter(
        "line IS NOT NULL"
    )
    write_folders(routed_lines, root, output_paths, staging_path)
    marker_reader = lines.sparkSession.read.schema("delivery_no int, mark string")
    return marker_reader.csv(f"{staging_path}/folder_no={_MARKER_FOLDER_NO}")


def output_part_key(output_key: ColumnOrName, source_key: ColumnOrName) -> Column:
    """Build the key of a source file's partition within an output."""
    return F.concat(output_key, F.lit("/source="), encode_folder_label(source_key))


def require_per_source_parts(spark: SparkSession, path: str) -> None:
    """Raise if the CSV is unpartitioned, since adding source partitions would duplicate its rows."""
    if storage.has_part_files(spark, path):
        raise ValueError(
            f"{path} was published whole and cannot be updated file by file."
        )


def clear_output_parts(spark: SparkSession, path: str) -> None:
    """Overwrite the CSV at ``path``, if it exists, with an empty output that has no partitions."""
    if storage.exists(spark, path):
        empty_df = create_empty_table(spark, {"line": "string", "source": "string"})
        empty_df.write.mode("overwrite").partitionBy("source").text(path)


def ensure_header(spark: SparkSession, path: str, columns: Sequence[str]) -> None:
    """Write a header-only CSV if nothing has been written to ``path`` yet."""
    if not storage.exists(spark, path):
        storage.write_bytes(
            spark, f"{path}/source=~/part-0.txt", f"{','.join(columns)}\n".encode()
        )


def replace_table_files(df: DataFrame, files: DataFrame, path: str) -> None:
    """Overwrite each ``file_name``'s Parquet partition, adding a null-``line_no`` placeholder row."""
    with_placeholders = union_by_name([df, files.select("file_name")])
    writer = with_placeholders.withColumn(
        "source", encode_folder_label("file_name")
    ).write.partitionBy("source")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def read_table_files(
    spark: SparkSession, path: str, types: dict[str, str]
) -> DataFrame:
    """Read the rows written by :func:`replace_table_files`, with their ``file_name``."""
    lineage_types = {"file_name": "string", "line_no": "bigint", "source": "string"}
    df = read_or_empty(spark, path, types | lineage_types)
    return df.filter(F.col("line_no").isNotNull()).select("file_name", *types)
