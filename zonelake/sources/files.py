"""Read listed deliveries in place as a DataFrame with one row per line.

The first pass counts the lines in each file split to compute line number offsets, and samples the
few lines needed to infer each file's format. The second pass reads the same splits to produce the
lines. Neither pass copies or shuffles the full line data.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake import storage
from zonelake.functions import ColumnOrName
from zonelake.functions.csv_text import BYTE_ORDER_MARK
from zonelake.operators.columns import union_by_name
from zonelake.schemas import DELIVERY_KEY, LINE_TYPES
from zonelake.session import with_stable_partitions
from zonelake.sources.listing import DeliveryBatch, iter_batches, list_deliveries
from zonelake.sources.tables import create_empty_table, create_local_table
from zonelake.workspace import materialize, new_scratch_path

_SCHEME_AND_HOST_PATTERN = r"\A[^:/]+:(?://[^/]*)?"
_FILE_SCHEMA = {
    "object_key": "string",
    "delivered_at": "timestamp_ntz",
    "repeats_header": "boolean",
    "part_no": "int",
    "path": "string",
}
_SCAN_COLUMNS = {
    "uri": ("string", "_metadata.file_path"),
    "file_size": ("bigint", "_metadata.file_size"),
    "split_start": ("bigint", "_metadata.file_block_start"),
    "row": ("bigint", "monotonically_increasing_id()"),
    "content": ("binary", "binary(value)"),
}


@dataclass(frozen=True)
class ScanResult:
    """A batch's ``lines``, sample lines (``witnesses``) and line counts per delivery (``sizes``).

    Lines are numbered from 1 and keep their original bytes. ``opens_part`` flags a delivery's
    first line in each task. An empty file counts as one blank line, so that it still replaces
    its previous version.
    """

    lines: DataFrame
    witnesses: DataFrame
    sizes: DataFrame


def scan(batch: DeliveryBatch, sample_conditions: Sequence[Column] = ()) -> ScanResult:
    """Scan a batch, sampling each split's first line and its first match for each condition."""
    spark = batch.table.sparkSession
    files = [
        (row.object_key, row.delivered_at, row.repeats_header, part_no, uri)
        for row in batch.rows
        for part_no, uri in enumerate(
            [_ensure_readable_uri(spark, uri) for uri in row.uris] or [None]
        )
    ]
    scanned = _scan_files(spark, [uri for *_, uri in files if uri])
    file_rows = [
        (*metadata, uri and re.sub(_SCHEME_AND_HOST_PATTERN, "", uri))
        for *metadata, uri in files
    ]
    splits = _add_line_offsets(
        _summarize_splits(scanned, sample_conditions),
        create_local_table(spark, _FILE_SCHEMA, file_rows),
    )
    splits = materialize(splits, "file-splits")

    first_splits = splits.filter("part_no = 0 AND coalesce(split_start, 0) = 0")
    blank_lines = first_splits.filter("line_count IS NULL").selectExpr(
        *DELIVERY_KEY, "1L", "X''", "true"
    )
    # There is one row per file or 128 MB split in the batch, which is small enough to broadcast.
    joined = scanned.join(F.broadcast(splits.drop("witnesses")), ["uri", "split_start"])
    samples = splits.selectExpr("*", "inline(array_distinct(array_compact(witnesses)))")
    line_counts = first_splits.selectExpr(
        *DELIVERY_KEY, "coalesce(line_count, 1) AS line_count"
    )
    return ScanResult(
        _to_numbered_lines(joined).union(blank_lines),
        _to_numbered_lines(samples).union(blank_lines),
        line_counts,
    )


def read_deliveries(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Return one row per line of each delivery under ``root`` whose key starts with ``prefix``."""
    batches = iter_batches(
        list_deliveries(spark, root, prefix).dropDuplicates(list(DELIVERY_KEY))
    )
    line_dfs = [scan(batch).lines.select(*LINE_TYPES) for batch in batches]
    return union_by_name(line_dfs or [create_empty_table(spark, LINE_TYPES)])


def uri_to_path(uri: ColumnOrName) -> Column:
    """Strip the scheme and host from a ``_metadata.file_path`` value and URL-decode it."""
    path = F.regexp_replace(uri, _SCHEME_AND_HOST_PATTERN, "")
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def without_wildcards(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _ensure_readable_uri(spark: SparkSession, uri: str) -> str:
    """Return ``uri``, or a scratch copy if Spark would skip the file for its ``_``/``.`` prefix."""
    if not uri.rpartition("/")[2].startswith(("_", ".")):
        return uri
    return storage.copy_file(
        spark, uri, f"{new_scratch_path(spark, 'renamed')}/delivery.csv"
    )


def _scan_files(spark: SparkSession, uris: list[str]) -> DataFrame:
    if not uris:
        return create_empty_table(
            spark, {name: dtype for name, (dtype, _) in _SCAN_COLUMNS.items()}
        )
    text_df = spark.read.text(
        [*map(without_wildcards, uris)], lineSep="\n", recursiveFileLookup=True
    )
    scanned = text_df.selectExpr(
        *(f"{expr} AS {name}" for name, (_, expr) in _SCAN_COLUMNS.items())
    )
    # Both passes must assign splits to the same partitions, or their row IDs would differ.
    return with_stable_partitions(scanned)


def _summarize_splits(
    scanned: DataFrame, sample_conditions: Sequence[Column]
) -> DataFrame:
    line = F.struct("row", "content")
    splits = scanned.groupBy("uri", "split_start").agg(
        F.expr("min(row) AS first_row"),
        F.expr("count(*) AS lines"),
        F.expr("sum(length(content) + 1) AS bytes_read"),
        # With collect_set in the aggregation, Spark computes min(struct) without sorting the lines.
        F.expr("collect_set(file_size)[0] AS file_size"),
        F.array(
            F.min(line),
            *(F.min(F.when(condition, line)) for condition in sample_conditions),
        ).alias("witnesses"),
    )
    return splits.withColumn("path", uri_to_path("uri"))


def _add_line_offsets(splits: DataFrame, files: DataFrame) -> DataFrame:
    """Return each split or empty file with its delivery key and line offset in that delivery."""
    partition_clause = f"PARTITION BY {', '.join(DELIVERY_KEY)}"
    cumulative_window = f"({partition_clause} ORDER BY part_no, split_start)"
    return (
        files.join(splits, "path", "left")
        .selectExpr(
            "*",
            f"int(repeats_header AND split_start = 0 AND sum(lines) OVER {cumulative_window} > lines) AS skip",
            # The text source strips the BOM, so detect it from the file size exceeding bytes read.
            f"file_size > sum(bytes_read) OVER ({partition_clause}, part_no) AS mark",
        )
        .selectExpr(
            *DELIVERY_KEY,
            *("uri", "part_no", "split_start", "witnesses"),
            "first_row + skip AS first_line",
            "if(mark AND split_start = 0, first_row, NULL) AS marked_row",
            f"sum(lines - skip) OVER {cumulative_window} - lines + skip AS lines_before",
            f"sum(lines - skip) OVER ({partition_clause}) AS line_count",
            "min_by(first_row + skip, if(lines > skip, struct(part_no, split_start), NULL))"
            f" OVER ({partition_clause}, shiftright(first_row, 33)) AS first_in_task",
        )
    )


def _to_numbered_lines(df: DataFrame) -> DataFrame:
    return df.filter("row >= first_line").selectExpr(
        *DELIVERY_KEY,
        "lines_before + row - first_line + 1 AS line_no",
        f"if(row = marked_row, X'{BYTE_ORDER_MARK.hex()}' || content, content) AS content",
        "row = first_in_task AS opens_part",
    )
