"""List the deliveries in a zone without opening them.

A delivery is a key ending in ``.csv`` (case-insensitive) and takes one of three forms:

``any/folder/name.csv``
    A single file, whose modification time is its delivery time.
``any/folder/name.csv/part-*.txt``
    A CSV written in parallel, as the zone jobs do. Every part repeats the header.
``any/folder/name.csv/delivered_at=<time>/part-*.txt``
    A file restored from an archive, split into consecutive chunks.

Spark's own listing skips empty files and names that start with ``_`` or ``.``, so this module
queries the file system directly. Entries are processed in batches, so the full listing is never
held in memory.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from zonelake import storage
from zonelake.key_paths import (
    METADATA_DIR,
    DELIVERY_PARTITION_PREFIX,
    path_to_key,
    path_of,
    parse_delivery_time,
)
from zonelake.sources.tables import create_local_table, read_or_empty
from zonelake.workspace import new_scratch_path

# ``place`` is the path relative to the root; ``fingerprint`` changes whenever the delivery does.
LISTING_SCHEMA = {
    "object_key": "string",
    "delivered_at": "timestamp_ntz",
    "place": "string",
    "fingerprint": "string",
    "uris": "array<string>",
    "repeats_header": "boolean",
}
# A batch is emitted once it has at least this many files.
FILES_PER_BATCH = 5_000

_PART_FILE_PATTERN = re.compile(r"part-([0-9]+).*\.txt")


class _FileInfo(NamedTuple):
    name: str
    size: int
    modified: int


@dataclass(frozen=True)
class DeliveryBatch:
    """A bounded batch of deliveries, as local rows and as a DataFrame with a ``delivery_no``."""

    rows: list[Row]
    table: DataFrame


def list_deliveries(
    spark: SparkSession, root: str, prefix: str = "", only: Iterable[str] | None = None
) -> DataFrame:
    """List the deliveries whose key starts with ``prefix``, without traversing other directories.

    ``only`` restricts the listing to the given keys. Keys missing from the zone are ignored.
    """
    return list_deliveries_at_paths(
        spark, root, prefix, [""] if only is None else map(path_of, only)
    )


def list_deliveries_at_paths(
    spark: SparkSession, root: str, prefix: str, relative_paths: Iterable[str]
) -> DataFrame:
    """List the deliveries currently at or below the given paths, relative to ``root``."""
    if not storage.exists(spark, root):
        raise FileNotFoundError(f"There is no folder {root}.")
    deliveries = _walk_deliveries(spark, root, prefix, sorted(set(relative_paths)))
    chunk = list(islice(deliveries, FILES_PER_BATCH))
    if len(chunk) < FILES_PER_BATCH:
        return create_local_table(spark, LISTING_SCHEMA, chunk)
    scratch_dir = new_scratch_path(spark, "listing")
    while chunk:
        create_local_table(spark, LISTING_SCHEMA, chunk).coalesce(1).write.mode(
            "append"
        ).parquet(scratch_dir)
        chunk = list(islice(deliveries, FILES_PER_BATCH))
    return read_or_empty(spark, scratch_dir, LISTING_SCHEMA)


def iter_batches(listing: DataFrame) -> Iterator[DeliveryBatch]:
    """Yield the rows of a listing in batches, preserving any extra columns."""
    column_types = {name: dtype for name, dtype in listing.dtypes if name != "uris"}

    def build_batch(rows: list[Row]) -> DeliveryBatch:
        numbered_rows = [
            (*(row[name] for name in column_types), delivery_no)
            for delivery_no, row in enumerate(rows)
        ]
        table = create_local_table(
            listing.sparkSession, column_types | {"delivery_no": "int"}, numbered_rows
        )
        return DeliveryBatch(rows, table)

    pending_rows, file_count = [], 0
    for row in listing.hint("rebalance").toLocalIterator():
        pending_rows.append(row)
        file_count += len(row.uris) or 1
        if file_count >= FILES_PER_BATCH:
            yield build_batch(pending_rows)
            pending_rows, file_count = [], 0
    if pending_rows:
        yield build_batch(pending_rows)


def _walk_deliveries(
    spark: SparkSession, root: str, prefix: str, relative_paths: list[str]
) -> Iterator[tuple]:
    fs, base_path = storage.resolve_fs_path(spark, root)
    base_uri = base_path.toString().rstrip("/")
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path

    def is_delivery(relative_path: str) -> bool:
        key = path_to_key(relative_path)
        return key.startswith(prefix) and key.lower().endswith(".csv")

    def may_contain_deliveries(relative_path: str) -> bool:
        dir_key = f"{path_to_key(relative_path)}/".removeprefix("/")
        overlaps_prefix = dir_key.startswith(prefix) or prefix.startswith(dir_key)
        return overlaps_prefix and METADATA_DIR not in relative_path.split("/")

    def visit(relative_path: str, status) -> Iterator[tuple]:
        parent, _, name = relative_path.rpartition("/")
        if not status.isDirectory():
            if is_delivery(relative_path):
                yield _build_delivery_row(
                    relative_path,
                    f"{base_uri}/{parent}",
                    [_to_file_info(name, status)],
                    False,
                )
        elif may_contain_deliveries(relative_path):
            parts = []
            is_delivery_dir = is_delivery(relative_path)
            for child in fs.listStatus(status.getPath()):
                child_name = child.getPath().getName()
                if is_delivery_dir and _PART_FILE_PATTERN.fullmatch(child_name):
                    parts.append(_to_file_info(child_name, child))
                else:
                    yield from visit(
                        f"{relative_path}/{child_name}".removeprefix("/"), child
                    )
            if parts:
                parts.sort(
                    key=lambda part: (
                        int(_PART_FILE_PATTERN.match(part.name)[1]),
                        part.name,
                    )
                )
                is_restored = name.startswith(DELIVERY_PARTITION_PREFIX)
                yield _build_delivery_row(
                    relative_path, f"{base_uri}/{relative_path}", parts, not is_restored
                )

    for relative_path in relative_paths:
        if fs.exists(path := hadoop_path(f"{base_uri}/{relative_path}")):
            yield from visit(relative_path, fs.getFileStatus(path))


def _to_file_info(name: str, status) -> _FileInfo:
    return _FileInfo(name, status.getLen(), status.getModificationTime())


def _build_delivery_row(
    relative_path: str, dir_uri: str, files: list[_FileInfo], repeats_header: bool
) -> tuple:
    modified_at = datetime(1970, 1, 1) + timedelta(
        milliseconds=max(file.modified for file in files)
    )
    # An archived delivery must keep its fingerprint across restores, regardless of how it is split.
    is_restored = relative_path.rpartition("/")[2].startswith(DELIVERY_PARTITION_PREFIX)
    hash_input = (
        sum(file.size for file in files) if is_restored else [*map(tuple, files)]
    )
    fingerprint = hashlib.sha256(repr(hash_input).encode()).hexdigest()[:32]
    uris = [f"{dir_uri.rstrip('/')}/{file.name}" for file in files]
    return (
        path_to_key(relative_path),
        parse_delivery_time(relative_path) or modified_at,
        relative_path,
        fingerprint,
        uris,
        repeats_header,
    )
