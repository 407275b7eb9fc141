"""Prefix-filtered containment join between one block of benchmark items and chunks of texts.

Each window of an item is represented as a set of word shingles. With the shingles sorted rarest
first, a text that contains a fraction ``t`` of a set of size ``n`` must contain one of its first
``n - ceil(t * n) + 1`` shingles (Chaudhuri et al., 2006). Full containment means ``t = 1``, so the
prefix is the window's rarest shingle.
"""

import numpy as np
import pandas as pd
import pyarrow as pa

from zonelake.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    split_by_weight,
    ranges,
)
from zonelake.llm.words import NOT_ALPHANUMERIC, UNKNOWN_WORD_ID, Words

SHINGLE_WORDS = 3
HITS_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"

_MAX_CANDIDATES_PER_BATCH = 1 << 18


class BenchmarkWindows:
    """The distinct word windows of a block of benchmark items, and their shingles."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window_words: int):
        words = Words.of(texts, NOT_ALPHANUMERIC)
        word_ids, self.vocabulary = words.numbered()
        lengths = np.minimum(words.counts, window_words)
        windows_per_item = np.where(lengths > 0, words.counts - lengths + 1, 0)
        starts = ranges(words.bounds[:-1], windows_per_item)
        lengths = np.repeat(lengths, windows_per_item)
        window_matrix = np.full((len(starts), window_words), UNKNOWN_WORD_ID, np.int32)
        for offset in range(window_words):
            window_matrix[offset < lengths, offset] = word_ids[
                starts[offset < lengths] + offset
            ]
        self.words, first_idx, window_idx = np.unique(
            window_matrix, axis=0, return_index=True, return_inverse=True
        )
        self.lengths = lengths[first_idx]
        starts = starts[first_idx]

        encoded_items = item_ids.dictionary_encode()
        self.item_ids = encoded_items.dictionary
        item_idx = np.repeat(
            encoded_items.indices.fill_null(UNKNOWN_WORD_ID).to_numpy(),
            windows_per_item,
        )
        window_idx, self.items = _distinct_pairs(
            window_idx.ravel()[item_idx >= 0], item_idx[item_idx >= 0]
        )
        self.item_bounds = lengths_to_offsets(
            np.bincount(window_idx, minlength=len(first_idx))
        )

        shingle_sizes = np.minimum(self.lengths, SHINGLE_WORDS)
        self._shingle_sizes = np.unique(shingle_sizes)
        has_shingle = np.arange(window_words) <= (self.lengths - shingle_sizes)[:, None]
        window_idx, offset = np.nonzero(has_shingle)
        keys = self._keys(
            word_ids, starts[window_idx] + offset, shingle_sizes[window_idx]
        )
        distinct_keys, shingle_ids = np.unique(keys, return_inverse=True)
        self.shingles = pd.Index(distinct_keys)
        self.shingles_of = np.full(has_shingle.shape, UNKNOWN_WORD_ID, np.int32)
        self.shingles_of[has_shingle] = shingle_ids

    def find_shingles(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and IDs of the benchmark shingles in a sequence of word IDs."""
        positions = [np.empty(0, np.int64)]
        shingle_ids = [np.empty(0, np.int64)]
        is_known = is_valid_start = word_ids != UNKNOWN_WORD_ID
        for size in range(1, SHINGLE_WORDS + 1):
            if size in self._shingle_sizes:
                starts = np.flatnonzero(is_valid_start)
                matches = self.shingles.get_indexer(self._keys(word_ids, starts, size))
                positions.append(starts[matches >= 0])
                shingle_ids.append(matches[matches >= 0])
            is_valid_start = is_valid_start[:-1] & is_known[size:]
        return np.concatenate(positions), np.concatenate(shingle_ids)

    def shingles_in(self, texts: pa.Array) -> np.ndarray:
        """Return the shingle ID of every benchmark shingle occurrence, for frequency counting."""
        return self.find_shingles(
            Words.of(texts, NOT_ALPHANUMERIC).looked_up(self.vocabulary)
        )[1]

    def _keys(self, word_ids: np.ndarray, starts: np.ndarray, sizes) -> np.ndarray:
        keys = np.zeros(len(starts), np.int64)
        for offset in range(SHINGLE_WORDS):
            word_code = np.where(
                offset < sizes, word_ids.take(starts + offset, mode="clip") + 1, 0
            )
            keys = keys * (len(self.vocabulary) + 1) + word_code
        return keys


class PrefixIndex:
    """Inverted index of windows keyed by their rarest shingle, given the corpus frequencies."""

    def __init__(self, windows: BenchmarkWindows, frequencies: np.ndarray):
        self._windows = windows
        shingle_ids = windows.shingles_of
        frequencies = frequencies + np.bincount(
            shingle_ids[shingle_ids != UNKNOWN_WORD_ID], minlength=len(frequencies)
        )
        self._offsets = np.append(frequencies, np.iinfo(np.int64).max)[
            shingle_ids
        ].argmin(axis=1)
        prefixes = shingle_ids[np.arange(len(shingle_ids)), self._offsets]
        self._postings = np.argsort(prefixes, kind="stable")
        self._bounds = lengths_to_offsets(
            np.bincount(prefixes, minlength=len(frequencies))
        )

    def hits(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count, matched word positions and matched benchmark item IDs."""
        windows = self._windows
        words = Words.of(texts, NOT_ALPHANUMERIC)
        word_ids = words.looked_up(windows.vocabulary)
        positions, shingle_ids = windows.find_shingles(word_ids)
        posting_starts = self._bounds[shingle_ids]
        sizes = self._bounds[shingle_ids + 1] - self._bounds[shingle_ids]

        is_hit = np.zeros(len(word_ids), bool)
        hit_texts = hit_items = np.empty(0, np.int64)
        for batch in split_by_weight(sizes, _MAX_CANDIDATES_PER_BATCH):
            window_idx = self._postings[ranges(posting_starts[batch], sizes[batch])]
            text_idx, starts, window_idx = self._verify(
                words, word_ids, np.repeat(positions[batch], sizes[batch]), window_idx
            )
            is_hit[ranges(starts, windows.lengths[window_idx])] = True
            text_idx, window_idx = _distinct_pairs(text_idx, window_idx)
            item_counts = (
                windows.item_bounds[window_idx + 1] - windows.item_bounds[window_idx]
            )
            hit_texts, hit_items = _distinct_pairs(
                np.append(hit_texts, np.repeat(text_idx, item_counts)),
                np.append(
                    hit_items,
                    windows.items[ranges(windows.item_bounds[window_idx], item_counts)],
                ),
            )

        hit_positions = np.flatnonzero(is_hit)
        relative_positions = (
            hit_positions - words.bounds[words.text_at(hit_positions)]
        ).astype(np.int32)
        items_per_text = np.bincount(hit_texts, minlength=len(texts))
        return to_struct_array(
            n_words=words.counts,
            hit_words=to_list_array(
                relative_positions, np.searchsorted(hit_positions, words.bounds)
            ),
            item_ids=to_list_array(
                windows.item_ids.take(hit_items), lengths_to_offsets(items_per_text)
            ),
        )

    def _verify(
        self,
        words: Words,
        word_ids: np.ndarray,
        positions: np.ndarray,
        window_idx: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start and window index of the candidates that match exactly."""
        text_idx = words.text_at(positions)
        starts = positions - self._offsets[window_idx]
        lengths = self._windows.lengths[window_idx]
        start_in_bounds = starts >= words.bounds[text_idx]
        end_in_bounds = starts + lengths <= words.bounds[text_idx + 1]
        candidates = np.flatnonzero(start_in_bounds & end_in_bounds)
        for offset, expected in enumerate(self._windows.words.T):
            is_match = (
                word_ids.take(starts[candidates] + offset, mode="clip")
                == expected[window_idx[candidates]]
            )
            candidates = candidates[is_match | (offset >= lengths[candidates])]
        return text_idx[candidates], starts[candidates], window_idx[candidates]


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(first.astype(np.int64) << 32 | second)
    return pairs >> 32, pairs & 0xFFFFFFFF
