"""Pack large numbers of small records into binary columns for an efficient shuffle.

Spark's per-row overhead dominates for records of about a dozen bytes. To avoid it, all records
that a task sends to one bucket are packed into a single row, with one binary column per field.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession

from zonelake.llm.arrays import find_run_offsets
from zonelake.session import shuffle_partitions

Records = dict[str, np.ndarray]

# Below this fraction of its capacity, a bucket does not justify the overhead of a separate task.
MIN_BUCKET_FILL_RATIO = 1 / 64


def bucket_count(spark: SparkSession, total_size: float, max_bucket_size: int) -> int:
    """Return a bucket count that respects ``max_bucket_size`` and keeps all tasks busy."""
    min_buckets = max(total_size, 1) / max_bucket_size
    return math.ceil(
        max(
            min_buckets,
            min(min_buckets / MIN_BUCKET_FILL_RATIO, shuffle_partitions(spark)),
        )
    )


def by_bucket(rows: DataFrame, buckets: int) -> GroupedData:
    """Group rows by ``bucket``, assigning consecutive buckets to different partitions."""
    num_partitions = min(buckets, shuffle_partitions(rows.sparkSession))
    return rows.repartitionById(num_partitions, "bucket").groupBy("bucket")


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice of ``values``, delimited by ``offsets``, into one binary value."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(column: pa.Array | pa.ChunkedArray, dtype) -> np.ndarray:
    """Unpack a binary column into one flat array of ``dtype``, in row order."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.empty(0, dtype)
    _, offsets, data = column.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [column.offset, column.offset + len(column)]
    ]
    return np.frombuffer(data[start:end], dtype)


def take(records: Records, selection: np.ndarray) -> Records:
    """Select records by index array or boolean mask."""
    return {name: values[selection] for name, values in records.items()}


def concatenate(batches: Sequence[Records]) -> Records:
    """Concatenate batches of records field by field."""
    return {
        name: np.concatenate([batch[name] for batch in batches]) for name in batches[0]
    }


class RecordLayout:
    """The schema of a packed record: its field names and NumPy dtypes."""

    def __init__(self, **fields):
        self.fields = fields
        self.schema = ", ".join(["bucket int", *(f"{name} binary" for name in fields)])

    def deal(self, records: Records, buckets: np.ndarray) -> pa.RecordBatch:
        """Pack records into one row per non-empty bucket, preserving order within each bucket."""
        bucket_ids = buckets.astype(np.min_scalar_type(int(buckets.max(initial=0))))
        order = np.argsort(bucket_ids, kind="stable")
        offsets = find_run_offsets(bucket_ids[order])
        columns = {
            name: pack(records[name][order].astype(dtype, copy=False), offsets)
            for name, dtype in self.fields.items()
        }
        return pa.record_batch(
            {"bucket": bucket_ids[order[offsets[:-1]]].astype(np.int32), **columns}
        )

    def read(self, rows: pa.Table) -> Records:
        """Unpack rows into records."""
        return {name: unpack(rows[name], dtype) for name, dtype in self.fields.items()}
