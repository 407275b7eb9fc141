"""Read the CSV folders written by the jobs. A folder not written yet is treated as empty."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from zonelake import schemas, storage
from zonelake.key_paths import path_of
from zonelake.operators.columns import apply_types
from zonelake.operators.joins import lookup_join
from zonelake.sources.files import uri_to_path, without_wildcards
from zonelake.sources.tables import create_empty_table, create_local_table

# Comma-delimited UTF-8 with a header, quotes escaped by doubling, and whitespace preserved.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # With the default value, the reader drops NUL characters next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(
    spark: SparkSession, path: str, types: dict[str, str], multiline: bool = False
) -> DataFrame:
    """Read all CSV part files under ``path``, mapping fields to the declared columns by position.

    Set ``multiline`` if values may contain line breaks; each file is then read by a single task.
    """
    if not storage.exists(spark, path):
        return create_empty_table(spark, types)
    df = _build_reader(spark, types).csv(
        path, recursiveFileLookup=True, multiLine=multiline
    )
    return apply_types(df, types)


def read_csv_at_keys(files: DataFrame, root: str, types: dict[str, str]) -> DataFrame:
    """Read the CSV at each ``stored_key`` under ``root`` and join on the columns of ``files``.

    Files may have fewer or more columns than declared: missing columns are null, extra columns are
    dropped, and Spark logs a harmless warning about the header.
    """
    spark = files.sparkSession
    base = storage.resolve_fs_path(files.sparkSession, root)[1]
    base_uri = base.toString()
    base_path = base.toUri().getPath()
    # The reader needs its paths on the driver, where Spark's file index holds them all anyway.
    file_rows = [(*row, path_of(row.stored_key)) for row in files.toLocalIterator()]
    if not file_rows:
        return create_empty_table(spark, dict(files.dtypes) | types)
    uris = [
        without_wildcards(f"{base_uri}/{relative_path}")
        for *_, relative_path in file_rows
    ]
    df = _build_reader(spark, types).csv(
        uris, pathGlobFilter="part-*", recursiveFileLookup=True
    )
    folder = F.regexp_replace(uri_to_path("_metadata.file_path"), r"/[^/]*+\z", "")
    split_id = F.xxhash64("_metadata.file_path", "_metadata.file_block_start")
    df = apply_types(df.withColumns({"folder": folder, "split": split_id}), types)
    lookup_rows = [
        (*metadata, f"{base_path}/{relative_path}")
        for *metadata, relative_path in file_rows
    ]
    lookup = create_local_table(
        spark, dict(files.dtypes) | {"folder": "string"}, lookup_rows
    )
    return lookup_join(df, lookup, ["folder"], spread_by=["split"]).drop(
        "folder", "split"
    )


def _build_reader(spark: SparkSession, columns: Iterable[str]) -> DataFrameReader:
    return spark.read.schema(schemas.to_ddl(dict.fromkeys(columns, "string"))).options(
        **CSV_OPTIONS
    )
