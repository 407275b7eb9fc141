"""Detect licence notices using a positional inverted index of their rarest words.

The first pass computes the document frequency of each licence word. Each template is then indexed
by its highest-IDF words, enough of them that any match must contain at least one. In the second
pass, each indexed word in a text gives candidate start positions for its templates. A candidate is
verified by checking the template's words at their offsets from that start. A match requires all
key phrases and at least ``min_score`` of the template's IDF weight. Neither pass shuffles text.

Words are runs of letters, digits and non-ASCII characters, with A to Z lower-cased. A null or empty
text has no words and no matches. Each row is processed independently, regardless of ``doc_id``.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from zonelake.llm.arrays import (
    to_list_array,
    to_struct_array,
    split_by_weight,
    ranges,
    find_run_offsets,
)
from zonelake.llm.batches import bincount_texts, map_text_chunks
from zonelake.llm.license_templates import TEMPLATES, LicenseTemplate
from zonelake.llm.words import NOT_ALPHANUMERIC, UNKNOWN_WORD_ID, Words

MIN_SCORE = 0.7
# Maximum distance, in words, between a word and its expected position. Tolerates small edits.
SLACK = 3

_MAX_CELLS_PER_BATCH = 1 << 20
_MATCH_DTYPE = np.dtype(
    [("text", "i8"), ("start", "i8"), ("template", "i4"), ("score", "f8")]
)
_MATCHES_TYPE = "array<struct<template int, label string, start long, score double>>"
_RESULT_SCHEMA = f"n_words long, matches {_MATCHES_TYPE}"


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``matches`` (sorted by position, then template) per row.

    Each match has the ``template`` index, its ``label``, the word offset of the first key phrase
    (``start``), and the fraction of the template's IDF weight that matched (``score``).
    """
    vocabulary = _words([template.wording for template in templates]).numbered()[1]
    index = _TemplateIndex(
        templates, vocabulary, _compute_idf(documents, vocabulary), min_score
    )
    scanned_df = documents.select(
        "doc_id", map_text_chunks(index.scan, _RESULT_SCHEMA).alias("scan")
    )
    return scanned_df.select("doc_id", "scan.*")


def _words(texts: Sequence[str]) -> Words:
    return Words.of(pa.array(texts, pa.binary()), NOT_ALPHANUMERIC)


def _compute_idf(documents: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    def get_distinct_word_ids_per_text(texts: pa.Array) -> np.ndarray:
        words = Words.of(texts, NOT_ALPHANUMERIC)
        word_ids = words.looked_up(vocabulary)
        known_positions = np.flatnonzero(word_ids != UNKNOWN_WORD_ID)
        return np.unique(
            words.text_at(known_positions) * len(vocabulary) + word_ids[known_positions]
        ) % len(vocabulary)

    doc_frequencies = bincount_texts(
        documents, get_distinct_word_ids_per_text, len(vocabulary)
    )
    return 1 + np.log((1 + documents.count()) / (1 + doc_frequencies))


@dataclass(frozen=True)
class _Pattern:
    """A compiled template: word ids, their IDF weights, and the slices of its key phrases."""

    words: np.ndarray
    weights: np.ndarray
    key_phrases: list[slice]

    @classmethod
    def of(
        cls, template: LicenseTemplate, vocabulary: pa.Array, idf: np.ndarray
    ) -> "_Pattern":
        parts = _words(re.split(r"\{(.*?)\}", template.wording, flags=re.DOTALL))
        key_phrases = list(map(slice, parts.bounds[1:-1:2], parts.bounds[2::2]))
        if not key_phrases or not parts.counts[1::2].all():
            raise ValueError(
                f"The template for {template.label} needs key phrases in braces."
            )
        word_ids = parts.looked_up(vocabulary)
        return cls(word_ids, idf[word_ids], key_phrases)

    def rarest(self, min_score: float) -> np.ndarray:
        """Return the positions of the rarest words, enough that any match contains at least one."""
        order = np.argsort(-self.weights, kind="stable")
        max_missing_weight = (1 - min_score) * self.weights.sum()
        return order[
            : 1 + np.count_nonzero(np.cumsum(self.weights[order]) <= max_missing_weight)
        ]

    def align(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first key phrase's offset and the score for each candidate window of word ids.

        The score is NaN if any key phrase is missing.
        """
        shifts = np.array(sorted(range(-SLACK, SLACK + 1), key=abs))
        word_matches = np.stack(
            [
                windows[:, start : start + len(self.words)] == self.words
                for start in SLACK + shifts
            ]
        )
        phrase_found = np.stack(
            [word_matches[:, :, phrase].all(axis=2) for phrase in self.key_phrases]
        )
        score = 1 - ~word_matches.any(axis=0) @ self.weights / self.weights.sum()
        offset = self.key_phrases[0].start + shifts[phrase_found[0].argmax(axis=0)]
        return offset, np.where(phrase_found.any(axis=1).all(axis=0), score, np.nan)


class _TemplateIndex:
    """An inverted index from rare licence words to (template, position) postings."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        vocabulary: pa.Array,
        idf: np.ndarray,
        min_score: float,
    ):
        self._vocabulary = vocabulary
        self._min_score = min_score
        self._labels = pa.array([template.label for template in templates], pa.string())
        self._patterns = [
            _Pattern.of(template, vocabulary, idf) for template in templates
        ]
        postings = sorted(
            (pattern.words[position], template_id, position)
            for template_id, pattern in enumerate(self._patterns)
            for position in pattern.rarest(min_score)
        )
        word_ids, self._templates, self._positions = (
            np.array(postings, np.int64).reshape(-1, 3).T
        )
        self._firsts = np.searchsorted(word_ids, np.arange(len(vocabulary)))
        # The extra trailing entry gives unknown words an empty posting list.
        self._sizes = np.bincount(word_ids, minlength=len(vocabulary) + 1)

    def scan(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts, NOT_ALPHANUMERIC)
        word_ids = words.looked_up(self._vocabulary)
        hits = np.flatnonzero(self._sizes[word_ids])
        posting_counts = self._sizes[word_ids[hits]]
        postings = ranges(self._firsts[word_ids[hits]], posting_counts)
        positions = np.repeat(hits, posting_counts)
        candidates = (
            self._templates[postings],
            words.text_at(positions),
            positions - self._positions[postings],
        )
        template_ids, text_indices, starts = np.unique(candidates, axis=1)

        match_batches = [np.empty(0, _MATCH_DTYPE)]
        run_offsets = find_run_offsets(template_ids)
        for run in map(slice, run_offsets, run_offsets[1:]):
            match_batches += self._verify(
                template_ids[run.start], text_indices[run], starts[run], words, word_ids
            )
        matches = np.sort(np.concatenate(match_batches))
        best_matches = matches[
            find_run_offsets(matches["text"], matches["start"], matches["template"])[1:]
            - 1
        ]
        match_structs = to_struct_array(
            template=best_matches["template"],
            label=self._labels.take(best_matches["template"]),
            start=best_matches["start"],
            score=best_matches["score"],
        )
        text_offsets = np.searchsorted(best_matches["text"], np.arange(len(texts) + 1))
        return to_struct_array(
            n_words=words.counts, matches=to_list_array(match_structs, text_offsets)
        )

    def _verify(
        self,
        template_id: int,
        text_indices: np.ndarray,
        starts: np.ndarray,
        words: Words,
        word_ids: np.ndarray,
    ) -> list[np.ndarray]:
        pattern = self._patterns[template_id]
        match_batches = []
        window_offsets = np.arange(-SLACK, len(pattern.words) + SLACK)
        for batch_slice in split_by_weight(
            np.full(len(starts), len(window_offsets)), _MAX_CELLS_PER_BATCH
        ):
            text_idx = text_indices[batch_slice]
            start = starts[batch_slice]
            positions = start[:, None] + window_offsets
            in_bounds = (positions >= words.bounds[text_idx, None]) & (
                positions < words.bounds[text_idx + 1, None]
            )
            offset, score = pattern.align(
                np.where(
                    in_bounds, word_ids.take(positions, mode="clip"), UNKNOWN_WORD_ID
                )
            )
            fields = (
                text_idx,
                start + offset - words.bounds[text_idx],
                np.full(len(text_idx), template_id),
                score,
            )
            match_batches.append(
                np.rec.fromarrays(fields, dtype=_MATCH_DTYPE)[score >= self._min_score]
            )
        return match_batches
