"""Vectorised tokenisation into lowercase words, without creating a Python object per word."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from zonelake.llm.arrays import lengths_to_offsets

# Word separator sets: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = re.sub(rb"[0-9A-Za-z]", b"", bytes(range(128)))

UNKNOWN_WORD_ID = -1


@dataclass(frozen=True)
class Words:
    """A batch of tokenised texts; text ``i`` has the words ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes) -> "Words":
        """Lowercase the ASCII letters of UTF-8 texts and split them on the separator bytes."""
        joined = b" ".join([b"", *texts.to_pylist(), b""]).lower()
        word_byte_table = bytes(byte not in separators for byte in range(256))
        is_word_byte = np.frombuffer(joined.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts, ends = boundaries[0::2], boundaries[1::2]
        buffers = map(
            pa.py_buffer,
            (lengths_to_offsets(ends - starts), joined.translate(None, separators)),
        )
        values = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, *buffers])
        text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        return cls(values, np.searchsorted(starts, text_starts))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the word IDs and the vocabulary."""
        encoded = self.values.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def looked_up(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's ID in ``vocabulary``, or ``UNKNOWN_WORD_ID`` if it is missing."""
        return (
            pc.index_in(self.values, vocabulary).fill_null(UNKNOWN_WORD_ID).to_numpy()
        )
