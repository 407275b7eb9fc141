"""Test the tokenizer for round trips and for parity with SentencePiece on whole texts."""

import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.comparing import in_any_order, get_physical_plan, collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import table
from zonelake.llm import piece_model, pieces, queries
from zonelake.llm.pieces import (
    PieceCodec,
    decode_documents,
    default_model_path,
    encode_documents,
)

TEXT_FRAGMENTS = [
    " ",
    " " * 7,
    "\n",
    "\t",
    "▁",
    "a",
    "b",
    "ab",
    "the",
    "é",
    "ﬁ",
    "Ａ",
    "漢",
    "🫠",
    "<s>",
    "1",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=5,
)


def encode_proto_field(field_number, value):
    """Serialize a single field in protobuf wire format."""

    def encode_varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    return encode_varint(field_number << 3) + encode_varint(value)


def build_unigram_model(byte_fallback, normalizer_spec, extra_pieces=()):
    """Build a serialized unigram model with a small synthetic vocabulary and random scores."""
    rng = random.Random(0)
    normal_pieces = [
        "▁",
        "a",
        "b",
        "t",
        "h",
        "e",
        "f",
        "ab",
        "▁a",
        "▁the",
        "bab",
        "▁ab",
        *extra_pieces,
    ]
    entries = [("<unk>", 0.0, piece_model.UNKNOWN), ("<s>", 0.0, piece_model.CONTROL)]
    entries += [
        (f"<0x{byte:02X}>", 0.0, piece_model.BYTE)
        for byte in range(256 * byte_fallback)
    ]
    entries += [
        (text, -2 - 5 * rng.random(), piece_model.NORMAL) for text in normal_pieces
    ]
    vocabulary = b"".join(
        encode_proto_field(
            1,
            encode_proto_field(1, text.encode())
            + encode_proto_field(2, score)
            + encode_proto_field(3, piece_type),
        )
        for text, score, piece_type in entries
    )
    trainer_spec = encode_proto_field(3, piece_model.UNIGRAM) + encode_proto_field(
        35, byte_fallback
    )
    return (
        vocabulary
        + encode_proto_field(2, trainer_spec)
        + encode_proto_field(3, normalizer_spec)
    )


def build_compatibility_normalizer():
    spec = SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    return (
        spec
        + encode_proto_field(3, 1)
        + encode_proto_field(4, 1)
        + encode_proto_field(5, 1)
    )


MODELS = {
    "bpe": lambda: default_model_path().read_bytes(),
    "unigram with byte fallback": lambda: build_unigram_model(
        1, encode_proto_field(4, 0)
    ),
    "unigram with compatibility forms": lambda: build_unigram_model(
        0, build_compatibility_normalizer()
    ),
    "unigram across words": lambda: build_unigram_model(
        1, encode_proto_field(3, 0), ["a▁b"]
    ),
}


@pytest.mark.parametrize("name", MODELS)
def test_encode_and_decode_match_sentencepiece(name):
    model_proto = MODELS[name]()
    codec = PieceCodec(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)

    @given(TEXTS)
    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    def check_parity(texts):
        ids, parity = codec.encode(pa.array(texts, pa.binary()))
        assert ids.to_pylist() == reference.encode(texts)
        assert parity.all()
        assert codec.decode(ids).to_pylist() == [
            reference.decode(token_ids) for token_ids in ids.to_pylist()
        ]

    check_parity()


def test_documents_match_sentencepiece_and_round_trip(spark, sample_dir, tmp_path):
    rows = corpora.load_sample_rows(sample_dir) + corpora.edge_case_rows()
    reference = SentencePieceProcessor(model_file=str(default_model_path()))
    encoded_df = queries.piece_ids(
        spark, corpora.write_data_dir(tmp_path, documents=rows)
    )
    assert (
        "Exchange" not in get_physical_plan(encoded_df)
        and get_physical_plan(encoded_df).count("by_chunk(") == 1
    )
    expected = zip(rows, reference.encode([text or "" for _, text in rows]))
    assert collect_sorted_rows(encoded_df) == in_any_order(
        (doc_id, len(ids), ids, True, True) for (doc_id, _), ids in expected
    )
    assert collect_sorted_rows(decode_documents(encoded_df)) == in_any_order(
        (n, text or "") for n, text in rows
    )


def test_literal_whitespace_marker_does_not_round_trip(spark):
    (row,) = encode_documents(table(spark, [(1, "a▁b")])).collect()
    assert row.parity and not row.round_trip


def test_decodes_edge_case_token_ids(spark):
    rows = [
        (1, None),
        (2, []),
        (3, [1, 272, 2]),
        (4, [-1, None, 32_000]),
        (5, [3 + 0xC3]),
    ]
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    )
    assert collect_sorted_rows(decoded_df) == [
        (1, ""),
        (2, ""),
        (3, "the"),
        (4, " ⁇ " * 3),
        (5, "�"),
    ]


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(pieces, "_REMEMBERED_BYTES", 500)
    model_proto = default_model_path().read_bytes()
    codec = PieceCodec(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    for text in (corpora.generate_text(seed, 30) for seed in range(10)):
        assert codec.encode(pa.array([text], pa.binary()))[0].to_pylist() == [
            reference.encode(text)
        ]


def test_rejects_invalid_model_file(spark, tmp_path):
    (tmp_path / "other.model").write_text("not a model")
    with pytest.raises(ValueError, match="model"):
        encode_documents(table(spark, []), tmp_path / "other.model")


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(decode_documents(encode_documents(table(spark, [])))) == []
    )
