"""Write text to multiple arbitrarily named folders in a single Spark job."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame

from zonelake import storage


def write_folders(
    lines: DataFrame,
    root: str,
    folder_paths: Mapping[int, str],
    staging_path: str,
    clear_first: bool = False,
) -> None:
    """Overwrite each folder in ``folder_paths``, relative to ``root``, with its lines.

    ``lines`` must have ``line``, ``folder_no`` and ``line_no`` columns. Each task writes its own
    lines in order, one part file per folder, so there is no shuffle. Folders that receive no lines
    are left unchanged unless ``clear_first`` is set. Lines with an unmapped folder number go to
    ``<staging_path>/folder_no=<number>``, which must be on the same file system.

    Spark only supports custom partition locations through a table, so this registers an external
    table for the duration of the write. Dropping it does not delete any files.
    """
    spark = lines.sparkSession
    table = f"zonelake_folders_{uuid.uuid4().hex}"
    root_uri, staging_uri = (
        storage.resolve_fs_path(spark, uri)[1].toString()
        for uri in (root, staging_path)
    )
    # Create the folders up front: Spark would create them serially, and again when overwriting.
    folders_are_new = storage.make_folders(spark, root, folder_paths.values())
    is_first_write = folders_are_new and not storage.exists(spark, staging_path)
    spark.sql(
        f"CREATE TABLE {table} (line STRING, folder_no INT) USING text PARTITIONED BY (folder_no)"
        f" OPTIONS (partitionOverwriteMode '{'static' if clear_first else 'dynamic'}',"
        f" maxRecordsPerFile 0) LOCATION {_sql_string_literal(staging_uri)}"
    )
    try:
        if folder_paths:
            partitions = (
                f"PARTITION (folder_no = {folder_no}) LOCATION {_sql_string_literal(f'{root_uri}/{path}')}"
                for folder_no, path in folder_paths.items()
            )
            spark.sql(f"ALTER TABLE {table} ADD {' '.join(partitions)}")
        sorted_lines = lines.sortWithinPartitions("folder_no", "line_no").select(
            "line", "folder_no"
        )
        sorted_lines.write.insertInto(table, overwrite=not is_first_write)
    finally:
        spark.sql(f"DROP TABLE {table}")


def _sql_string_literal(text: str) -> str:
    """Quote ``text`` as a SQL literal, escaping quotes, backslashes and variable substitution."""
    return (
        "'"
        + "".join(f"\\u{ord(char):04x}" if char in "'\\$" else char for char in text)
        + "'"
    )
