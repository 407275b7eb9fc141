"""Rank the suffixes of many strings using distributed prefix doubling.

A suffix's rank by its first ``2h`` bytes is derived from two ranks by ``h`` bytes: its own, and
that of the suffix ``h`` bytes later. Each pass sorts those pairs and ranks the distinct ones.
Suffixes that become unique are discarded (Dementiev et al., 2008), and the next pass also discards
every suffix that would be paired with them.

There are too many pairs to store one per row. Instead, they are range partitioned: sampling picks
ranges of roughly equal size, Spark shuffles the pairs as packed binary values, and each range is
sorted as a single array.

Range bounds include the position, so a heavily skewed pair is spread across many tasks. One summary
row per range is then used to reconcile the ranks of pairs that span several ranges.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from zonelake.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    find_run_offsets,
    splitmix64,
)
from zonelake.llm.batches import batch_by_weight
from zonelake.llm.frames import store
from zonelake.llm.packed import (
    RecordLayout,
    Records,
    bucket_count,
    by_bucket,
    take,
    unpack,
)
from zonelake.workspace import release

# Strings are shorter than this, and each string's start position is a multiple of it.
STRIDE = 1024
# Prefixes of up to this many bytes serve as their own rank, so they need no sorting.
SEED_BYTES = 14
SUFFIXES_PER_BUCKET = 1 << 20

# Fraction of strings sampled to compute the range bounds, which only affect load balancing.
_SAMPLE_FRACTION = 1 / 16
_SAMPLES_PER_RANGE = 64

_RANKS_PER_RANGE = 1 << 40
_RANK_LAYOUT = RecordLayout(position=np.int64, rank=np.int64)
_FINAL_RANK_LAYOUT = RecordLayout(**_RANK_LAYOUT.fields, leader=np.int64)
_BOUNDARY_RUNS_SCHEMA = "edges array<struct<rank: long, leader: long, pair: binary>>"
_BOUNDARY_RUNS_ARROW_TYPE = pa.list_(
    pa.struct({"rank": pa.int64(), "leader": pa.int64(), "pair": pa.binary()})
)

# Converts entries to a record batch. An entry is a (pair, position) encoded as sortable bytes.
_EmitFn = Callable[[np.ndarray], pa.RecordBatch]


def rank_suffixes(strings: DataFrame, depth: int) -> DataFrame:
    """Return each string's suffix ``offsets``, ``ranks`` by ``depth`` bytes, and ``leaders``.

    ``strings`` must contain ``bytes`` and ``origin``, the position of the first byte. Ranks
    preserve byte order and are equal only for equal bytes; a leader is the minimum position with
    a given rank. Suffixes shorter than ``depth`` are omitted, as are nearly all unique suffixes.
    """
    seed_bytes, offsets = _plan_doubling_steps(depth)
    layouts = [*[_RANK_LAYOUT] * (len(offsets) - 1), _FINAL_RANK_LAYOUT]
    ranking = _sort_and_rank(
        _build_seed_pairs(strings, depth, seed_bytes, offsets), layouts[0]
    )
    for offset, layout in zip(offsets[1:], layouts[1:]):
        if not ranking.suffixes:
            break
        previous = ranking
        ranking = _sort_and_rank(ranking.pairs(offset), layout)
        release(previous.table)
    return ranking.rows()


def _plan_doubling_steps(depth: int) -> tuple[int, list[int]]:
    """Return the seed prefix length and the offsets that extend it to exactly ``depth``."""
    offsets = []
    while depth > SEED_BYTES or not offsets:
        offsets.insert(0, depth // 2)
        depth -= depth // 2
    return depth, offsets


class _PairSource(NamedTuple):
    """A source of up to ``most`` pairs of ``width`` bytes, from strings hashed into ``buckets``.

    ``rows(emit, schema, n)`` applies ``emit`` to the entries of the first ``n`` buckets.
    """

    width: int
    most: int
    buckets: int
    rows: Callable[[_EmitFn, str, int], DataFrame]


def _build_seed_pairs(
    strings: DataFrame, depth: int, seed_bytes: int, offsets: list[int]
) -> _PairSource:
    """Build initial pairs at the positions needed to rank suffixes of at least ``depth`` bytes."""
    shifts = {0}
    for offset in offsets[1:]:
        shifts |= {shift + offset for shift in shifts}
    width = offsets[0] + seed_bytes
    length = F.length("bytes")
    pairs_per_string = F.least((length - depth + 1) * len(shifts), length - width + 1)
    max_pairs = (
        strings.filter(length >= depth).agg(F.sum(pairs_per_string)).first()[0] or 0
    )
    spark = strings.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    num_buckets = max(bucket_count(spark, max_pairs, SUFFIXES_PER_BUCKET), parallelism)

    def extract_entries(batch: pa.RecordBatch) -> np.ndarray:
        lengths = pc.binary_length(batch["bytes"]).to_numpy()
        bounds = lengths_to_offsets(lengths)
        string_ids = offsets_to_segment_ids(bounds)
        starts = np.arange(bounds[-1]) - bounds[string_ids]
        last_start = lengths[string_ids] - depth
        is_needed = np.zeros(len(starts), bool)
        for shift in shifts:
            is_needed |= (starts >= shift) & (starts <= last_start + shift)
        indices = np.flatnonzero(is_needed)
        data = unpack(batch["bytes"], np.uint8).tobytes() + bytes(width)
        pairs = np.ndarray(len(starts), f"S{width}", data, strides=(1,))
        return _entries(
            pairs[indices],
            batch["origin"].to_numpy()[string_ids[indices]] + starts[indices],
        )

    def build_rows(emit: _EmitFn, schema: str, bucket_limit: int) -> DataFrame:
        def emit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunks in batch_by_weight(
                map(extract_entries, batches), len, SUFFIXES_PER_BUCKET
            ):
                yield emit(np.concatenate(chunks))

        selected = strings.filter(
            F.pmod(F.xxhash64("origin"), F.lit(num_buckets)) < bucket_limit
        )
        return selected.select("origin", "bytes").mapInArrow(emit_batches, schema)

    return _PairSource(width, max_pairs, num_buckets, build_rows)


def _entry_dtype(width: int) -> np.dtype:
    return np.dtype([("pair", f"S{width}"), ("position", ">i8")])


def _entries(pairs: np.ndarray, positions: np.ndarray) -> np.ndarray:
    entries = np.empty(len(pairs), _entry_dtype(pairs.itemsize))
    entries["pair"], entries["position"] = pairs, positions
    return entries.view(f"S{entries.itemsize}")


@dataclass(frozen=True)
class _Ranking:
    """Materialized ranks, bucketed by string.

    ``openings`` holds the resolved rank and leader of each range's first pair.
    """

    table: DataFrame
    suffixes: int
    buckets: int
    layout: RecordLayout
    openings: Records

    def pairs(self, offset: int) -> _PairSource:
        def build_rows(emit: _EmitFn, schema: str, bucket_limit: int) -> DataFrame:
            def build_pairs(position: np.ndarray, rank: np.ndarray) -> pa.RecordBatch:
                match_idx = np.minimum(
                    np.searchsorted(position, position + offset), len(position) - 1
                )
                has_match = position[match_idx] == position + offset
                pairs = np.stack(
                    [rank[has_match], rank[match_idx[has_match]]], axis=1
                ).astype(">i8")
                return emit(_entries(pairs.ravel().view("S16"), position[has_match]))

            return self._map_buckets(build_pairs, schema, bucket_limit)

        return _PairSource(16, self.suffixes, self.buckets, build_rows)

    def rows(self) -> DataFrame:
        def group_by_string(
            position: np.ndarray, rank: np.ndarray, leader: np.ndarray
        ) -> dict:
            string_ids, offset = np.divmod(position, STRIDE)
            bounds = find_run_offsets(string_ids)
            return {
                "origin": string_ids[bounds[:-1]] * STRIDE,
                "offsets": to_list_array(offset.astype(np.int32), bounds),
                "ranks": to_list_array(rank, bounds),
                "leaders": to_list_array(leader, bounds),
            }

        schema = (
            "origin long, offsets array<int>, ranks array<long>, leaders array<long>"
        )
        return self._map_buckets(group_by_string, schema, self.buckets)

    def _map_buckets(self, func: Callable, schema: str, bucket_limit: int) -> DataFrame:
        layout = self.layout
        boundary_ranks = self.openings

        def process_bucket(rows: pa.Table) -> pa.Table:
            suffixes = layout.read(rows)
            suffixes = take(suffixes, np.argsort(suffixes["position"]))
            boundary_idx = np.flatnonzero(
                suffixes["rank"] & (_RANKS_PER_RANGE - 1) == 0
            )
            range_ids = suffixes["rank"][boundary_idx] // _RANKS_PER_RANGE
            for name in suffixes.keys() & boundary_ranks.keys():
                suffixes[name][boundary_idx] = boundary_ranks[name][range_ids]
            return pa.table(func(**suffixes))

        ranks = self.table.filter(F.col("bucket") < bucket_limit).select(
            "bucket", *layout.fields
        )
        return by_bucket(ranks, bucket_limit).applyInArrow(process_bucket, schema)


def _sort_and_rank(pairs: _PairSource, layout: RecordLayout) -> _Ranking:
    num_buckets = pairs.buckets
    entry_dtype = _entry_dtype(pairs.width)
    entry_layout = RecordLayout(entry=f"S{entry_dtype.itemsize}")
    bounds = _compute_range_bounds(pairs, entry_layout)

    def partition_by_range(entries: np.ndarray) -> pa.RecordBatch:
        return entry_layout.deal(
            {"entry": entries}, np.searchsorted(bounds, entries, side="right")
        )

    def rank_partition(rows: pa.Table) -> pa.Table:
        first_rank = rows["bucket"][0].as_py() * _RANKS_PER_RANGE
        suffixes, boundary_runs = _rank_range(
            unpack(rows["entry"], entry_dtype), first_rank
        )
        string_ids = (suffixes["position"] // STRIDE).view(np.uint64)
        bucketed = pa.table(
            layout.deal(suffixes, splitmix64(string_ids) % np.uint64(num_buckets))
        )
        summary = pa.table(
            {
                "suffixes": [len(string_ids)],
                "edges": pa.array([boundary_runs], _BOUNDARY_RUNS_ARROW_TYPE),
            }
        )
        return pa.concat_tables([bucketed, summary], promote_options="default")

    ranges = by_bucket(
        pairs.rows(partition_by_range, entry_layout.schema, num_buckets),
        len(bounds) + 1,
    )
    schema = f"{layout.schema}, suffixes long, {_BOUNDARY_RUNS_SCHEMA}"
    table = store(ranges.applyInArrow(rank_partition, schema), "suffix-ranks")
    summaries = table.filter("bucket IS NULL").select("suffixes", "edges").collect()
    num_suffixes = sum(row.suffixes for row in summaries)
    return _Ranking(
        table, num_suffixes, num_buckets, layout, _resolve_boundary_ranks(summaries)
    )


def _compute_range_bounds(pairs: _PairSource, entry_layout: RecordLayout) -> np.ndarray:
    """Return the lower bound of every range but the first, with at most one range per bucket."""
    sampled_buckets = math.ceil(pairs.buckets * _SAMPLE_FRACTION)
    sample_interval = max(
        1, pairs.most * sampled_buckets // (pairs.buckets**2 * _SAMPLES_PER_RANGE)
    )
    entry_dtype = _entry_dtype(pairs.width)

    def sample_entries(entries: np.ndarray) -> pa.RecordBatch:
        hashes = splitmix64(entries.view(entry_dtype)["position"].astype(np.uint64))
        return pa.record_batch(
            {"entry": [entries[hashes % np.uint64(sample_interval) == 0].tobytes()]}
        )

    sample = np.sort(
        entry_layout.read(
            pairs.rows(sample_entries, "entry binary", sampled_buckets).toArrow()
        )["entry"]
    )
    step = max(_SAMPLES_PER_RANGE, math.ceil(len(sample) / pairs.buckets))
    return sample[step::step].copy()


class _SuffixRun(NamedTuple):
    """A run of suffixes that share the same pair."""

    rank: int
    leader: int
    pair: bytes


def _rank_range(
    entries: np.ndarray, first_rank: int
) -> tuple[Records, list[_SuffixRun]]:
    """Rank one range, returning its possibly duplicated suffixes and its first and last runs."""
    order = _argsort_by_pair(entries)
    pairs = entries["pair"][order]
    positions = entries["position"].astype(np.int64)[order]
    bounds = find_run_offsets(pairs)
    run_lengths = np.diff(bounds)
    leaders = np.minimum.reduceat(positions, bounds[:-1])
    ranks = first_rank + np.arange(len(run_lengths))

    keep_mask = run_lengths > 1
    # Always keep the first and last runs, since they may continue in adjacent ranges.
    keep_mask[[0, -1]] = True
    suffixes = {
        "position": positions[np.repeat(keep_mask, run_lengths)],
        "rank": np.repeat(ranks[keep_mask], run_lengths[keep_mask]),
        "leader": np.repeat(leaders[keep_mask], run_lengths[keep_mask]),
    }
    boundary_runs = [
        _SuffixRun(int(ranks[i]), int(leaders[i]), bytes(pairs[i])) for i in (0, -1)
    ]
    return suffixes, boundary_runs


def _argsort_by_pair(entries: np.ndarray) -> np.ndarray:
    """Return the indices that sort entries by pair, using an LSD radix sort.

    Each pass packs a few bytes into an integer key, because NumPy sorts integers much faster than
    strings. The key's low bits hold the entry's current index, which keeps the sort stable.
    """
    count = len(entries)
    width = entries["pair"].itemsize
    index_bits = count.bit_length()
    step = (64 - index_bits) // 8
    order = np.arange(count)
    indices = np.arange(count, dtype=np.uint64)
    for start in reversed(range(0, width, step)):
        keys = np.ndarray(count, ">u8", entries, start, entries.strides).astype(
            np.uint64
        )[order]
        keys >>= np.uint64(64 - 8 * min(step, width - start))
        keys <<= np.uint64(index_bits)
        keys |= indices
        keys.sort()
        keys &= np.uint64((1 << index_bits) - 1)
        order = order[keys.view(np.int64)]
    return order


def _resolve_boundary_ranks(summaries: list[Row]) -> Records:
    """Give each range's first pair the rank and leader from the range where its run started."""
    boundary_runs = sorted([_SuffixRun(*run) for run in row.edges] for row in summaries)
    resolved = np.zeros(
        (boundary_runs[-1][0].rank // _RANKS_PER_RANGE + 1 if boundary_runs else 0, 2),
        np.int64,
    )
    open_run = None
    for first, last in boundary_runs:
        canonical_run = open_run if open_run and first.pair == open_run.pair else first
        resolved[first.rank // _RANKS_PER_RANGE] = (
            canonical_run.rank,
            canonical_run.leader,
        )
        open_run = canonical_run if first == last else last
    return {"rank": resolved[:, 0], "leader": resolved[:, 1]}
