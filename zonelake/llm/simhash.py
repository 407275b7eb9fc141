"""Detect near-duplicate documents with SimHash.

A text's fingerprint is the bitwise majority of the XXH64 hashes of its word shingles, including
repeats. Clusters are the connected components of the graph that links fingerprints within a Hamming
distance of ``max_distance``. Fingerprints are deduplicated before the search.

A text with fewer words than a shingle is treated as a single shingle. Text that is null or has no
words gets fingerprint zero and is clustered like any other. Tied bits are set to zero. Duplicate
rows each get a result. Rows with a null ``doc_id`` are clustered too, but never supply a cluster's
id.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from zonelake.llm.batches import map_text_chunks
from zonelake.llm.components import connected_components
from zonelake.llm.frames import document_key, store, unique_column_name
from zonelake.llm.hamming import build_hamming_edges
from zonelake.operators.joins import lookup_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_MAX_SHINGLES_PER_BATCH = (1 << 16) - 1


def simhash(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash fingerprint of ``text`` as a signed long column."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprint(text, shingle_words) for text in texts.to_pylist()
        ]
        return pa.array(fingerprints, pa.int64())

    return map_text_chunks(compute_fingerprints, "long")


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its cluster's min id)."""
    fingerprints = _materialize_fingerprints(documents, shingle_words)
    members = _cluster_fingerprints(fingerprints, max_distance)
    component_ids = members.groupBy("root").agg(
        F.min("first.doc_id").alias("component_id")
    )
    component_lookup = lookup_join(
        members.drop("first"), component_ids, ["root"], ["fingerprint"]
    )
    clustered = lookup_join(fingerprints, component_lookup, ["fingerprint"], ["key"])
    return clustered.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per cluster, one with the smallest ``doc_id``, with all its columns."""
    members = _cluster_fingerprints(
        _materialize_fingerprints(documents, shingle_words), max_distance
    )
    key_col = unique_column_name(documents, "key")
    representative_keys = (
        members.groupBy("root")
        .agg(F.min("first")["key"].alias(key_col))
        .select(key_col)
    )
    deduplicated = documents.withColumn(key_col, document_key()).dropDuplicates(
        [key_col]
    )
    return deduplicated.join(representative_keys, key_col, "left_semi").drop(key_col)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _MAX_SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def _materialize_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    columns = document_key().alias("key"), simhash(shingle_words).alias("fingerprint")
    return store(documents.select("doc_id", *columns), "fingerprints")


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``first`` row and its cluster's ``root``."""
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    distinct = store(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "distinct",
    )
    roots = connected_components(
        build_hamming_edges(distinct.select("fingerprint"), max_distance)
    )
    joined = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left")
    root = F.coalesce("root", "fingerprint").alias("root")
    return store(joined.select("fingerprint", "first", root), "members")
