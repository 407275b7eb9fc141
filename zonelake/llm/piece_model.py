"""Parse a SentencePiece model file and convert it to components of the tokenizers library."""

import struct
from collections import defaultdict
from dataclasses import dataclass

from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

WORD_BOUNDARY_MARKER = "▁"

# Enum values from the SentencePiece protobuf schema.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)

# Append this normaliser spec to a model to disable all normalisation except whitespace escaping.
IDENTITY_NORMALIZER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


@dataclass(frozen=True)
class Piece:
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The model fields needed for encoding and decoding. A piece's id is its index."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse the contents of a ``.model`` file."""
        model_proto = _ProtobufMessage(content)
        trainer_spec, normaliser_spec = (
            _ProtobufMessage(b"".join(model_proto.repeated(field))) for field in (2, 3)
        )
        pieces = [
            Piece(
                piece_proto.get(1, b"").decode(),
                piece_proto.get(2, 0.0),
                piece_proto.get(3, NORMAL),
            )
            for piece_proto in map(_ProtobufMessage, model_proto.repeated(1))
        ]
        marks_word_starts = normaliser_spec.get(5, True) and not trainer_spec.get(
            24, False
        )
        if (
            not pieces
            or trainer_spec.get(3, UNIGRAM) not in (UNIGRAM, BPE)
            or not marks_word_starts
        ):
            raise ValueError(
                "Expected a unigram or BPE model that marks the starts of words."
            )
        return cls(
            pieces,
            algorithm=trainer_spec.get(3, UNIGRAM),
            byte_fallback=bool(trainer_spec.get(35, False)),
            unknown_surface=trainer_spec.get(44, " ⁇ ".encode()),
            character_map=normaliser_spec.get(2, b""),
            dummy_prefix=bool(normaliser_spec.get(3, True)),
            squeeze_spaces=bool(normaliser_spec.get(4, True)),
        )

    def normaliser(self) -> normalizers.Normalizer | None:
        """Build the normaliser applied before tokenisation, or return None if there is none."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeeze_spaces:
            steps.append(normalizers.Replace(Regex(" {2,}"), " "))
            steps.append(
                normalizers.Replace(Regex(rf"\A |[ {WORD_BOUNDARY_MARKER}]+\z"), "")
            )
        return normalizers.Sequence(steps) if steps else None

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer for text that is already normalised and has its leading space."""
        unk_id = [piece.kind for piece in self.pieces].index(UNKNOWN)
        build_model = self._unigram if self.algorithm == UNIGRAM else self._bpe
        tokenizer = Tokenizer(build_model(unk_id))
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            WORD_BOUNDARY_MARKER, prepend_scheme="never", split=False
        )
        tokenizer.add_tokens(
            [piece.text for piece in self.pieces if piece.kind == USER_DEFINED]
        )
        return tokenizer

    def spans_words(self) -> bool:
        """Return whether any piece crosses a word boundary."""
        return any(
            WORD_BOUNDARY_MARKER in piece.text.lstrip(WORD_BOUNDARY_MARKER)
            for piece in self.pieces
        )

    def surface(self, piece: Piece) -> bytes:
        """Return the bytes that a piece decodes to."""
        if piece.kind == BYTE:
            return bytes([int(piece.text[1:-1], 16)])
        special_surfaces = {CONTROL: b"", UNKNOWN: self.unknown_surface}
        return special_surfaces.get(
            piece.kind, piece.text.replace(WORD_BOUNDARY_MARKER, " ").encode()
        )

    def _unigram(self, unk_id: int) -> models.Model:
        """Build a unigram model in which special and byte pieces do not match literal text.

        Special pieces are prefixed with a space, which never occurs in whitespace-escaped text,
        and byte pieces get a prohibitively low score.
        """
        penalty_score = 10 * min(piece.score for piece in self.pieces) - 100
        vocabulary = [
            (
                (
                    piece.text
                    if piece.kind in (NORMAL, USER_DEFINED, BYTE)
                    else f" {piece.text}"
                ),
                penalty_score if piece.kind == BYTE else piece.score,
            )
            for piece in self.pieces
        ]
        return models.Unigram(vocabulary, unk_id, self.byte_fallback)

    def _bpe(self, unk_id: int) -> models.Model:
        """Build a BPE model with a merge for every pair of pieces that concatenate to a third.

        Merges are ranked by the merged piece's score. Ties go to the longest left piece, so runs
        merge from left to right.
        """
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == NORMAL
        }
        ranked_merges = sorted(
            (-score, -split, text[:split], text[split:])
            for text, score in scores.items()
            for split in range(1, len(text))
            if text[:split] in scores and text[split:] in scores
        )
        return models.BPE(
            {piece.text: piece_id for piece_id, piece in enumerate(self.pieces)},
            [(left, right) for _, _, left, right in ranked_merges],
            unk_token=self.pieces[unk_id].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


class _ProtobufMessage:
    """A parsed protobuf message, with values keyed by field number."""

    def __init__(self, content: bytes):
        self._content, self._at = content, 0
        self._fields = defaultdict(list)
        readers = {
            0: self._varint,
            1: lambda: struct.unpack("<d", self._take(8))[0],
            2: lambda: self._take(self._varint()),
            5: lambda: struct.unpack("<f", self._take(4))[0],
        }
        while self._at < len(content):
            field_number, wire_type = divmod(self._varint(), 8)
            if wire_type not in readers:
                raise ValueError("The model is not a protobuf message.")
            self._fields[field_number].append(readers[wire_type]())

    def repeated(self, field_number: int) -> list:
        return self._fields[field_number]

    def get(self, field_number: int, default):
        return self._fields[field_number][-1] if self._fields[field_number] else default

    def _take(self, size: int) -> bytes:
        self._at += size
        if self._at > len(self._content):
            raise ValueError("The model ends in the middle of a field.")
        return self._content[self._at - size : self._at]

    def _varint(self) -> int:
        value = shift = 0
        while (byte := self._take(1)[0]) >= 0x80:
            value = value | (byte & 0x7F) << shift
            shift = shift + 7
        return value | byte << shift
