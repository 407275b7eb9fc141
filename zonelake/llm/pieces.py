"""Encode texts as SentencePiece ids with the tokenizers library, and decode ids back to text.

The model is rebuilt from its file on each executor (see ``piece_model``). Unless a piece crosses a
word boundary, words are encoded independently, so each worker caches them and encodes only cache
misses, in multithreaded batches. Each miss is also encoded with the sentencepiece library, and a
document has ``parity`` if both libraries agree on all its words. No shuffle is required.

Null and empty texts encode to an empty id list, and null id lists decode to the empty string.
Invalid UTF-8 becomes U+FFFD, and out-of-vocabulary ids decode as the unknown piece. Special piece
names are treated as ordinary text. Each row is processed independently, regardless of ``doc_id``.
"""

import operator
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from zonelake.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    split_by_weight,
    ranges,
)
from zonelake.llm.batches import chunks, map_text_chunks
from zonelake.llm.piece_model import (
    WORD_BOUNDARY_MARKER,
    IDENTITY_NORMALIZER_SPEC,
    PieceModel,
)
from zonelake.workspace import ship_library

THREADS = 2

_CHUNK_BYTES = 3 << 20
_BATCH_BYTES = 1 << 16
_MAX_IDS_PER_BATCH = 1 << 20
# A worker clears its word cache once the cached words exceed this many bytes.
_REMEMBERED_BYTES = 12 << 20
_ENCODED_SCHEMA = "token_ids array<int>, parity boolean, round_trip boolean"

# Texts on which a rebuilt model must match the original end to end, including normalisation.
_PROBE_TEXTS = (
    "",
    " ",
    "The  fox ",
    "\ttabs\nlines\r\n",
    "Ünï ﬁ ① 漢字 🙂",
    "<s> 12.5",
    " " * 37,
)


def default_model_path() -> Path:
    """Return the path of the 32k model in ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(
    documents: DataFrame, model_path: str | Path | None = None, threads: int = THREADS
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``token_ids``, ``parity`` and ``round_trip`` for each row.

    ``round_trip`` is true if the ids decode to the exact input text, which normalisation can
    prevent. A model that cannot be rebuilt faithfully is rejected before any document is read.
    """
    model = Path(model_path or default_model_path()).read_bytes()
    _verify(model)

    def encode(texts: pa.Array) -> pa.Array:
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
        codec = _get_worker_codec(model)
        ids, parity = codec.encode(texts)
        round_trip = pc.equal(codec.decode(ids).cast(texts.type), texts)
        return to_struct_array(token_ids=ids, parity=parity, round_trip=round_trip)

    encoded_df = documents.select(
        "doc_id", map_text_chunks(encode, _ENCODED_SCHEMA, _CHUNK_BYTES).alias("result")
    )
    n_tokens = F.size("result.token_ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", n_tokens, "result.*")


def decode_documents(
    encoded_df: DataFrame, model_path: str | Path | None = None
) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``token_ids`` for each row."""
    model = Path(model_path or default_model_path()).read_bytes()
    ship_library(encoded_df.sparkSession)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for batch_slice in split_by_weight(
                ids.value_lengths().fill_null(0).to_numpy(), _MAX_IDS_PER_BATCH
            ):
                yield _get_worker_codec(model).decode(ids[batch_slice])

    return encoded_df.select(
        "doc_id", F.arrow_udf(decode, "string")("token_ids").alias("text")
    )


class PieceCodec:
    """An encoder and decoder for a rebuilt model, with a cache of token ids per word."""

    def __init__(self, content: bytes):
        self._model = model = PieceModel.parse(content)
        self._normaliser = model.normaliser()
        self._tokenizer = model.tokenizer()
        self._by_word = not model.spans_words()
        self._original = SentencePieceProcessor(
            model_proto=content + IDENTITY_NORMALIZER_SPEC
        )
        surfaces = [*map(model.surface, model.pieces), model.unknown_surface]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._opens_word = np.array(
            [
                *(
                    piece.text.startswith(WORD_BOUNDARY_MARKER)
                    for piece in model.pieces
                ),
                False,
            ]
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return each UTF-8 text's token ids, and whether they match the sentencepiece library."""
        words, text_offsets = self._split(
            [self._normalise(text) for text in texts.to_pylist()]
        )
        dict_encoded = words.dictionary_encode()
        cache_indices = self._recall(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        lengths = self._lengths[cache_indices]
        ids = self._ids[
            ranges(lengths_to_offsets(self._lengths)[cache_indices], lengths)
        ]
        cumulative_mismatches = lengths_to_offsets(~self._agreed[cache_indices])[
            text_offsets
        ]
        return (
            to_list_array(ids, lengths_to_offsets(lengths)[text_offsets]),
            np.diff(cumulative_mismatches) == 0,
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        oov_id = len(self._model.pieces)
        ids = id_lists.flatten().fill_null(oov_id).to_numpy()
        ids = np.where((ids < 0) | (ids > oov_id), oov_id, ids)
        surfaces = self._surfaces.take(ids)
        piece_offsets = np.frombuffer(surfaces.buffers()[1], np.int64, len(ids) + 1)
        content = memoryview(surfaces.buffers()[2])
        text_offsets = piece_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        starts = text_offsets[:-1].copy()
        ends = text_offsets[1:]
        squeeze_spaces = self._model.squeeze_spaces
        # Strip the dummy prefix marker, or all leading markers if the model collapses whitespace.
        to_strip = np.flatnonzero(
            (starts < ends) & (self._model.dummy_prefix or squeeze_spaces)
        )
        while len(to_strip):
            piece_indices = (
                np.searchsorted(piece_offsets, starts[to_strip], side="right") - 1
            )
            starts[to_strip] += self._opens_word[ids[piece_indices]]
            is_marker_only = (starts[to_strip] == piece_offsets[piece_indices + 1]) & (
                starts < ends
            )[to_strip]
            to_strip = to_strip[is_marker_only & squeeze_spaces]
        spans = map(slice, starts.tolist(), ends.tolist())
        return pa.array(
            [str(content[span], "utf-8", "replace") for span in spans], pa.string()
        )

    def _normalise(self, content: bytes) -> bytes:
        text = content.decode(errors="replace")
        if self._normaliser is not None:
            text = self._normaliser.normalize_str(text)
        prefix = " " if text and self._model.dummy_prefix else ""
        return (prefix + text.replace(WORD_BOUNDARY_MARKER, " ")).encode()

    def _split(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Return the words, including their leading spaces, and each text's offset into them."""
        joined = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = np.zeros(len(joined) + 1, bool)
        if self._by_word:
            is_space = np.frombuffer(joined, np.uint8) == ord(" ")
            is_boundary[1:-1] = is_space[1:] > is_space[:-1]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(joined)]
        words = pa.Array.from_buffers(pa.large_string(), len(word_offsets) - 1, buffers)
        return words, np.searchsorted(word_offsets, text_offsets)

    def _recall(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        encoded_batches = map(self._encode_words, chunks(new_words, _BATCH_BYTES))
        columns = zip((self._ids, self._lengths, self._agreed), *encoded_batches)
        self._ids, self._lengths, self._agreed = map(np.concatenate, columns)
        self._words = pa.concat_arrays([self._words, new_words])
        return cache_indices

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        batch = words.to_pylist()
        encodings = self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        parity = map(operator.eq, ids, self._original.encode(batch, num_threads=1))
        return (
            np.fromiter(chain.from_iterable(ids), np.int32),
            np.fromiter(map(len, ids), np.int32),
            np.fromiter(parity, bool),
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids, self._lengths = np.empty(0, np.int32), np.empty(0, np.int32)
        self._agreed = np.empty(0, bool)


@lru_cache(maxsize=1)
def _get_worker_codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def _verify(model: bytes) -> None:
    rebuilt_ids, _ = PieceCodec(model).encode(pa.array(_PROBE_TEXTS, pa.binary()))
    reference = SentencePieceProcessor(model_proto=model)
    for text, ids in zip(_PROBE_TEXTS, rebuilt_ids.to_pylist()):
        if ids != reference.encode(text):
            raise ValueError(
                f"The rebuilt model differs from the original on {text!r}."
            )
