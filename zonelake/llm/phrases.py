"""Reduce a corpus to the distinct phrases whose suffixes need sorting.

A *window* is any substring of ``length`` bytes. Its *core* is a substring about two thirds as long,
selected by content alone (mod-sampling; Groot Koerkamp and Pibiri, 2024), so equal windows have
equal cores. Consecutive windows with the same core form a *phrase*. As in prefix-free parsing
(Boucher et al., 2019), a phrase's suffixes are sorted only once however often it occurs, and not
at all if no other phrase shares its core. Every window belongs to exactly one phrase, so no match
is lost. Phrases are considered equal if their core and phrase hashes match (96 bits in total).
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelake.llm.arrays import (
    lengths_to_offsets,
    sliding_uint64_windows,
    find_run_offsets,
    splitmix64,
)
from zonelake.llm.batches import batch_by_weight
from zonelake.llm.packed import (
    RecordLayout,
    Records,
    bucket_count,
    by_bucket,
    concatenate,
    take,
)

# Texts are parsed in segments that fit in the CPU cache and whose offsets fit in 16 bits.
SEGMENT_BYTES = 1 << 16
# Bytes of text whose phrases are compared together: map-side, and per bucket after the shuffle.
COMBINED_BYTES = 8 << 20
BUCKET_BYTES = 8 << 20

_ALONE, _CONTESTED, _COPY = range(3)
_LOCATION_FIELDS = {
    "doc_id": np.int64,
    "tag": np.int32,
    "base": np.int32,
    "offset": np.uint16,
}
_MATCH_LAYOUT = RecordLayout(**_LOCATION_FIELDS, windows=np.uint8, state=np.uint8)
_PHRASE_LAYOUT = RecordLayout(core=np.uint32, digest=np.uint64, **_MATCH_LAYOUT.fields)

Segment = tuple[int, int, int, bytes]


def shared_phrases(texts_df: DataFrame, length: int) -> DataFrame:
    """Return the byte ranges that may contain windows shared between documents.

    ``texts_df`` has the columns ``doc_id``, ``tag`` and ``text``. Each range from ``start`` to
    ``end`` is either ``contested`` (a single phrase whose core appears in a different phrase of
    another document) or a duplicate of whole phrases from earlier documents.
    """
    total_bytes = texts_df.agg(F.sum(F.length("text"))).first()[0] or 0
    num_buckets = bucket_count(texts_df.sparkSession, total_bytes, BUCKET_BYTES)

    def get_document_buckets(phrases: Records) -> np.ndarray:
        doc_keys = splitmix64(phrases["doc_id"].view(np.uint64)) + phrases["tag"].view(
            np.uint32
        )
        return splitmix64(doc_keys) % num_buckets

    def parse_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments in batch_by_weight(
            _split_into_segments(batches, length), _segment_size, COMBINED_BYTES
        ):
            groups = batch_by_weight(
                dict.fromkeys(segments), _segment_size, SEGMENT_BYTES
            )
            phrases = concatenate([_extract_phrases(group, length) for group in groups])
            phrases["state"], route_by_core = _classify_phrases(phrases)
            core_buckets = (phrases["core"] >> np.uint64(32)) % num_buckets
            yield _PHRASE_LAYOUT.deal(
                phrases,
                np.where(route_by_core, core_buckets, get_document_buckets(phrases)),
            )

    def find_matches(rows: pa.Table) -> pa.Table:
        phrases = _PHRASE_LAYOUT.read(rows)
        phrases["state"], _ = _classify_phrases(phrases)
        matches = take(phrases, phrases["state"] != _ALONE)
        return pa.table(_MATCH_LAYOUT.deal(matches, get_document_buckets(matches)))

    def build_ranges(rows: pa.Table) -> pa.Table:
        return _build_match_ranges(_MATCH_LAYOUT.read(rows), length)

    phrases_df = texts_df.mapInArrow(parse_phrases, _PHRASE_LAYOUT.schema)
    matches_df = by_bucket(phrases_df, num_buckets).applyInArrow(
        find_matches, _MATCH_LAYOUT.schema
    )
    schema = "doc_id long, tag int, start int, end int, contested boolean"
    return by_bucket(matches_df, num_buckets).applyInArrow(build_ranges, schema)


def _split_into_segments(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[Segment]:
    """Split texts into overlapping segments so that each window falls in exactly one."""
    for batch in batches:
        doc_ids = batch["doc_id"].to_pylist()
        tags = batch["tag"].to_pylist()
        for doc_id, tag, text_scalar in zip(doc_ids, tags, batch["text"]):
            text = text_scalar.as_py()
            for start in range(0, len(text) - length + 1, SEGMENT_BYTES):
                yield doc_id, tag, start, text[
                    start : start + SEGMENT_BYTES + length - 1
                ]


def _segment_size(segment: Segment) -> int:
    return len(segment[-1])


def _extract_phrases(segments: list[Segment], length: int) -> Records:
    """Parse the segments into one record per phrase."""
    doc_ids, tags, base_offsets, texts = zip(*segments)
    segment_offsets = lengths_to_offsets([len(text) for text in texts])
    uint64_words = sliding_uint64_windows(b"".join(texts))
    max_windows = (length - 5) // 3
    core_starts = _core_positions(uint64_words, length, max_windows)
    for end in segment_offsets[1:-1]:
        core_starts[end - length + 1 : end] = -1

    run_offsets = find_run_offsets(core_starts)
    within_segment = core_starts[run_offsets[:-1]] >= 0
    starts = run_offsets[:-1][within_segment]
    window_counts = np.diff(run_offsets)[within_segment]
    segment_indices = np.searchsorted(segment_offsets, starts, side="right") - 1
    core_length = length - max_windows + 1
    return {
        "core": _hash_ranges(
            uint64_words, core_starts[starts], core_length, core_length
        ),
        "digest": _hash_ranges(
            uint64_words, starts, window_counts + length - 1, max_windows + length - 1
        ),
        "doc_id": np.array(doc_ids, np.int64)[segment_indices],
        "tag": np.array(tags, np.int32)[segment_indices],
        "base": np.array(base_offsets, np.int32)[segment_indices],
        "offset": (starts - segment_offsets[segment_indices]).astype(np.uint16),
        "windows": window_counts.astype(np.uint8),
        "state": np.full(len(starts), _ALONE, np.uint8),
    }


def _core_positions(uint64_words: np.ndarray, length: int, period: int) -> np.ndarray:
    """Return each window's core start: the offset of its minimum-hash seed, modulo ``period``."""
    num_seeds = 3 * period
    seed_bits = 8 * (length - num_seeds + 1)
    min_hashes = (uint64_words >> np.uint64(64 - seed_bits)) * np.uint64(
        0x9E3779B97F4A7C15
    )
    positions = np.arange(len(uint64_words), dtype=np.uint32)
    min_hashes &= np.uint64(0xFFFFFFFF00000000)
    min_hashes |= positions
    seeds_covered = 1
    while seeds_covered < num_seeds:
        step = min(seeds_covered, num_seeds - seeds_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        seeds_covered += step
    window_starts = positions[: len(uint64_words) - length + 1]
    min_positions = min_hashes[: len(window_starts)].astype(np.uint32)
    return (min_positions - (min_positions - window_starts) // period * period).view(
        np.int32
    )


def _hash_ranges(
    uint64_words: np.ndarray, starts: np.ndarray, lengths, max_length: int
) -> np.ndarray:
    hashes = splitmix64(np.broadcast_to(lengths, starts.shape).astype(np.uint64))
    for offset in range(0, max_length, 8):
        hashes = splitmix64(
            hashes ^ uint64_words[starts + np.minimum(offset, lengths - 8)]
        )
    return hashes


def _classify_phrases(phrases: Records) -> tuple[np.ndarray, np.ndarray]:
    """Return each phrase's state within the batch, and whether to route it to its core's bucket.

    One phrase is enough to signal to other tasks that a core is contested, and duplicates add no
    information. This limits skew: however frequent a core is, only one document per batch sends it
    to its bucket.
    """
    state = phrases["state"].copy()
    candidates = _find_duplicate_core_indices(phrases["core"])
    candidates = candidates[
        np.lexsort([phrases[name][candidates] for name in ("doc_id", "digest", "core")])
    ]
    core, digest, doc_id = (
        phrases[name][candidates] for name in ("core", "digest", "doc_id")
    )

    phrase_offsets = find_run_offsets(core, digest)
    first_doc_id = np.repeat(doc_id[phrase_offsets[:-1]], np.diff(phrase_offsets))
    core_offsets = find_run_offsets(core)
    group_starts = core_offsets[:-1]
    contested = np.minimum.reduceat(first_doc_id, group_starts) < np.maximum.reduceat(
        first_doc_id, group_starts
    )
    contested |= np.logical_or.reduceat(state[candidates] == _CONTESTED, group_starts)
    core_state = np.repeat(
        np.where(contested, _CONTESTED, _ALONE), np.diff(core_offsets)
    )
    state[candidates] = np.maximum(
        state[candidates], np.where(doc_id > first_doc_id, _COPY, core_state)
    )

    route_by_core = state == _ALONE
    route_by_core[candidates[group_starts]] = True
    return state, route_by_core


def _find_duplicate_core_indices(cores: np.ndarray) -> np.ndarray:
    sort_keys = cores.astype(np.uint64) << np.uint64(32) | np.arange(
        len(cores), dtype=np.uint64
    )
    sort_keys.sort()
    group_sizes = np.diff(find_run_offsets(sort_keys >> np.uint64(32)))
    return sort_keys[np.repeat(group_sizes > 1, group_sizes)].astype(np.uint32)


def _build_match_ranges(matches: Records, length: int) -> pa.Table:
    """Return one row per contested phrase and one per run of consecutive duplicate phrases."""
    matches["start"] = matches["base"] + matches["offset"]
    matches = take(
        matches,
        np.lexsort([matches[name] for name in ("start", "state", "tag", "doc_id")]),
    )
    start = matches["start"]
    contested = matches["state"] == _CONTESTED
    next_start = start + matches["windows"]
    starts_new_range = contested | (start > np.roll(next_start, 1))
    run_offsets = find_run_offsets(
        matches["doc_id"], matches["tag"], contested, np.cumsum(starts_new_range)
    )
    first = run_offsets[:-1]
    last = run_offsets[1:] - 1
    return pa.table(
        {
            "doc_id": matches["doc_id"][first],
            "tag": matches["tag"][first],
            "start": start[first],
            "end": next_start[last] + (length - 1),
            "contested": contested[first],
        }
    )
