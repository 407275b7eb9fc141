"""Helpers for processing document texts in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.llm.arrays import split_by_weight
from zonelake.llm.frames import text_bytes
from zonelake.workspace import ship_library

CHUNK_BYTES = 1 << 20

_COUNTS_SCHEMA = "number long, times long"

Item = TypeVar("Item")


def map_text_chunks(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of the ``text`` column, passed as bytes."""
    ship_library(SparkSession.active())

    def apply_to_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, chunks(texts, chunk_bytes))

    return F.arrow_udf(apply_to_chunks, return_type)(text_bytes())


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Group texts into chunks of about ``chunk_bytes`` bytes. Individual texts are never split."""
    return (
        texts[span]
        for span in split_by_weight(pc.binary_length(texts).to_numpy(), chunk_bytes)
    )


def batch_by_weight(
    items: Iterable[Item], weight_fn: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Group items into batches, yielding each as soon as its total weight reaches ``limit``."""
    batch, batch_weight = [], 0
    for item in items:
        batch.append(item)
        batch_weight += weight_fn(item)
        if batch_weight >= limit:
            yield batch
            batch, batch_weight = [], 0
    if batch:
        yield batch


def bincount_texts(
    documents: DataFrame, extract_ids: Callable[[pa.Array], np.ndarray], num_bins: int
) -> np.ndarray:
    """Count how often ``extract_ids`` returns each ID in ``[0, num_bins)`` across all text chunks."""
    ship_library(documents.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_bins, np.int64)
        for batch in batches:
            for texts in chunks(batch["text"]):
                counts += np.bincount(extract_ids(texts), minlength=num_bins)
        yield pa.record_batch(
            {"number": np.flatnonzero(counts), "times": counts[counts > 0]}
        )

    partial_counts = documents.select(text_bytes().alias("text")).mapInArrow(
        count_partition, _COUNTS_SCHEMA
    )
    ids, sums = partial_counts.groupBy("number").sum("times").toArrow().columns
    totals = np.zeros(num_bins, np.int64)
    totals[ids.to_numpy()] = sums.to_numpy()
    return totals
