"""Count every n-gram in a corpus and join the counts back to the tokens.

Documents are tokenised once and materialised as *blocks* of about a million tokens. Each block
pre-aggregates its n-gram counts and shuffles them to buckets by the n-gram's 63-bit hash. Each
bucket sums the counts and returns the totals in request order, so keys are not shuffled back.
Nothing is pruned or broadcast, and even the most frequent n-gram is sent only once per block.

Two counts are kept: one over all training documents, and one over the *deleted* subset, which is
held out to learn mixture weights.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from zonelake.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    split_by_weight,
    find_run_offsets,
    splitmix64,
)
from zonelake.llm.frames import store, text_bytes
from zonelake.llm.packed import bucket_count, by_bucket, pack, unpack
from zonelake.llm.words import WHITE_SPACE, Words
from zonelake.workspace import ship_library

BLOCK_BYTES = 6 << 20
NGRAMS_PER_BUCKET = 1 << 20

# Document roles: scored only, counted, or counted and held out to learn the mixture weights.
UNSEEN, RETAINED, DELETED = range(3)

# Words never contain whitespace, so these sentinels cannot clash with a real token.
_START = xxh3_64_intdigest(b" start")
_END = xxh3_64_intdigest(b" end")
_COUNTS_SCHEMA = "small binary, large binary"
# Each block is a multi-megabyte row, so Parquet must run its size check after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class CountedBlock:
    """A block of documents with the counts of the n-grams ending at each token."""

    doc_ids: pa.Array
    roles: np.ndarray
    bounds: np.ndarray
    training: list[np.ndarray]
    deleted: list[np.ndarray]


class NgramCounts:
    """Counts for all documents' n-grams up to ``order``, over those with a training ``role``."""

    def __init__(self, documents: DataFrame, role: Column, order: int):
        ship_library(documents.sparkSession)
        self.order = order
        self.id_type = documents.select("doc_id").schema[0].dataType.simpleString()
        self._blocks = store(
            _blocks(documents, role, self.id_type), "blocks", **_LARGE_ROW_WRITE_OPTIONS
        )

        doc_lengths_df = self._blocks.select(F.inline(F.arrays_zip("roles", "lengths")))
        role_totals = (
            doc_lengths_df.groupBy("roles")
            .agg(F.count("*"), F.sum("lengths"))
            .collect()
        )
        self.documents = np.zeros(3, np.int64)
        self.tokens = np.zeros(3, np.int64)
        for role_id, doc_count, token_count in role_totals:
            self.documents[role_id], self.tokens[role_id] = doc_count, token_count

        # Each pass handles one hash range, so only that pass's requests are on disk at a time.
        num_buckets = bucket_count(
            documents.sparkSession, self.tokens.sum(), NGRAMS_PER_BUCKET
        )
        pass_dfs = [
            _count_ngrams_in_pass(self._blocks, order, pass_index, num_buckets)
            for pass_index in range(order)
        ]
        self._answers = reduce(DataFrame.unionByName, pass_dfs)
        self.distinct_tokens = (
            self._answers.agg(F.sum("distinct_tokens")).first()[0] or 0
        )

    def map_blocks(
        self, func: Callable[[CountedBlock], pa.Table], schema: str
    ) -> DataFrame:
        """Join each block with its n-gram counts and apply ``func`` to the result."""
        order = self.order

        def apply_with_counts(block_row: pa.Table, count_rows: pa.Table) -> pa.Table:
            block = _TokenBlock(block_row)
            totals = _unpack_counts(count_rows.sort_by("bucket"))
            factorized = [
                np.unique(keys, return_inverse=True) for keys in block.ngrams(order)
            ]
            requested_keys = _unique_keys(
                np.concatenate([distinct for distinct, _ in factorized])
            )
            key_indices = [
                np.searchsorted(requested_keys, distinct)[inverse]
                for distinct, inverse in factorized
            ]
            del factorized, requested_keys
            training, deleted = (
                [counts[indices] for indices in key_indices] for counts in totals.T
            )
            doc_ids = block_row["doc_ids"][0].values
            return func(
                CountedBlock(doc_ids, block.roles, block.bounds, training, deleted)
            )

        counts_by_block = self._answers.select(
            "block", "bucket", "small", "large"
        ).groupBy("block")
        return (
            self._blocks.groupBy("block")
            .cogroup(counts_by_block)
            .applyInArrow(apply_with_counts, schema)
        )


def _blocks(documents: DataFrame, role: Column, id_type: str) -> DataFrame:
    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_slice in split_by_weight(
                pc.binary_length(batch["text"]).to_numpy(), BLOCK_BYTES
            ):
                yield _TokenBlock.encode(batch[block_slice])

    schema = f"doc_ids array<{id_type}>, {_TokenBlock.SCHEMA}"
    texts_df = documents.select(
        "doc_id", role.cast("byte").alias("role"), text_bytes().alias("text")
    )
    return texts_df.mapInArrow(tokenise, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )


class _TokenBlock:
    """A dictionary-encoded block: the hashes of its distinct tokens, and a code for each token."""

    SCHEMA = "roles array<byte>, lengths array<long>, vocabulary binary, codes binary"

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.roles = row["roles"][0].values.to_numpy()
        self.bounds = lengths_to_offsets(row["lengths"][0].values.to_numpy())
        byte_planes = pa.decompress(
            row["codes"][0].as_buffer(), 4 * self.bounds[-1], "zstd"
        )
        codes = (
            np.frombuffer(byte_planes, np.uint8)
            .reshape(4, -1)
            .T.copy()
            .view(np.int32)
            .ravel()
        )
        self._tokens = unpack(row["vocabulary"], np.uint64)[codes]

    @staticmethod
    def encode(documents: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.of(documents["text"], WHITE_SPACE)
        word_ids, distinct_words = words.numbered()
        vocabulary = np.array(
            [_END, *map(xxh3_64_intdigest, distinct_words.to_pylist())], np.uint64
        )
        codes = np.insert(word_ids + 1, words.bounds[1:], 0)
        # Split the codes into byte planes: the high bytes are mostly zero and compress well.
        byte_planes = codes.view(np.uint8).reshape(-1, 4).T.tobytes()
        single_row_offsets = np.array([0, len(documents)])
        return pa.record_batch(
            {
                "doc_ids": to_list_array(documents["doc_id"], single_row_offsets),
                "roles": to_list_array(documents["role"], single_row_offsets),
                "lengths": to_list_array(words.counts + 1, single_row_offsets),
                "vocabulary": [vocabulary.tobytes()],
                "codes": [pa.compress(byte_planes, "zstd", asbytes=True)],
            }
        )

    def ngrams(self, order: int) -> Iterator[np.ndarray]:
        """Yield, for each n, the key of the n-gram ending at each token. Only unigram keys are odd."""
        keys, unigram_bit = self._tokens, np.uint64(1)
        yield keys | unigram_bit
        for length in range(2, order + 1):
            contexts = np.roll(keys, 1)
            contexts[self.bounds[:-1]] = _START ^ length
            keys = splitmix64(contexts) + self._tokens
            yield keys & ~unigram_bit


def _count_ngrams_in_pass(
    blocks_df: DataFrame, order: int, pass_index: int, num_buckets: int
) -> DataFrame:
    bucket_width = np.uint64((1 << 64) // (order * num_buckets) + 1)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            block = _TokenBlock(row)
            keys = np.concatenate(list(block.ngrams(order)))
            roles = np.tile(np.repeat(block.roles, np.diff(block.bounds)), order)
            in_pass = np.flatnonzero(
                keys // bucket_width // np.uint64(num_buckets) == pass_index
            )
            keys, inverse = np.unique(keys[in_pass], return_inverse=True)
            counts = np.bincount(3 * inverse + roles[in_pass], minlength=3 * len(keys))
            counts = counts.reshape(-1, 3)[:, [RETAINED, DELETED]]
            counts[:, 0] += counts[:, 1]
            bucket_ids = (keys // bucket_width).astype(np.int32)
            offsets = find_run_offsets(bucket_ids)
            yield pa.record_batch(
                {
                    "block": pa.repeat(row["block"][0], len(offsets) - 1),
                    "bucket": bucket_ids[offsets[:-1]],
                    "ngrams": pack(keys, offsets),
                    **_pack_counts(counts, offsets),
                }
            )

    requests_df = blocks_df.drop("doc_ids").mapInArrow(
        build_requests, f"block long, bucket int, ngrams binary, {_COUNTS_SCHEMA}"
    )
    schema = f"block long, bucket int, distinct_tokens long, {_COUNTS_SCHEMA}"
    return store(
        by_bucket(requests_df, num_buckets).applyInArrow(
            _aggregate_bucket_counts, schema
        ),
        "ngram-counts",
    )


def _aggregate_bucket_counts(requests: pa.Table) -> pa.Table:
    keys, inverse = np.unique(
        unpack(requests["ngrams"], np.uint64), return_inverse=True
    )
    sums = [np.bincount(inverse, counts) for counts in _unpack_counts(requests).T]
    totals = np.column_stack(sums).astype(np.int64)
    distinct_tokens = np.zeros(len(requests), np.int64)
    distinct_tokens[0] = np.count_nonzero(totals[keys & np.uint64(1) == 1, 0])
    offsets = lengths_to_offsets(pc.binary_length(requests["ngrams"]).to_numpy() // 8)
    return pa.table(
        {
            "block": requests["block"],
            "bucket": requests["bucket"],
            "distinct_tokens": distinct_tokens,
            **_pack_counts(totals.take(inverse, axis=0), offsets),
        }
    )


def _unique_keys(keys: np.ndarray) -> np.ndarray:
    keys.sort()
    return keys[find_run_offsets(keys)[:-1]]


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Pack count pairs at one byte per count, storing the rare counts of 255 or more separately."""
    flat_counts = counts.ravel()
    large_indices = np.flatnonzero(flat_counts >= 255)
    return {
        "small": pack(np.minimum(flat_counts, 255).astype(np.uint8), 2 * offsets),
        "large": pack(
            flat_counts[large_indices], np.searchsorted(large_indices, 2 * offsets)
        ),
    }


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    small = unpack(rows["small"], np.uint8)
    large = unpack(rows["large"], np.int64)
    counts = small.astype(np.min_scalar_type(large.max(initial=0)))
    counts[small == 255] = large
    return counts.reshape(-1, 2)
