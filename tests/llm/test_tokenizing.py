"""Tests for the tokenizers-based SentencePiece implementation: parity with sentencepiece and round trips."""

import random
import struct

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from quayside.llm import jobs
from quayside.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
)
from quayside.llm.tokenizing import (
    PARITY_PROBES,
    PieceTokenizer,
    decode_documents,
    encode_documents,
)
from tests.building import make_df, values
from tests.llm.corpus import documents, make_edge_case_documents, to_sorted_tuples

NFKC_NORMALIZER_SPEC = SentencePieceNormalizer(
    rule_name="nmt_nfkc"
).serialized_normalizer_spec()


@pytest.fixture(scope="module")
def tokenizer():
    return PieceTokenizer.load()


def field(field_number, value):
    """Encode a single protobuf field."""

    def encode_varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(field_number << 3) + encode_varint(value)


def build_tiny_model(algorithm, byte_fallback, normalizer_spec, extra_pieces=()):
    """Build a serialized SentencePiece model with a small vocabulary over the letters a, b and c."""
    vocab = ["ab", "▁a", "bc", "▁ab", "abc", *extra_pieces, "▁", "a", "b", "c"]
    pieces = [
        ("<unk>", 0.0, UNKNOWN),
        ("<s>", 0.0, CONTROL),
        ("</s>", 0.0, CONTROL),
        ("[sep]", 0.0, USER_DEFINED),
    ]
    pieces += [(f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256 * byte_fallback)]
    pieces += [(text, -((rank + 2) ** 0.7), NORMAL) for rank, text in enumerate(vocab)]
    entries = [
        field(1, field(1, text.encode()) + field(2, score) + field(3, kind))
        for text, score, kind in pieces
    ]
    return (
        b"".join(entries)
        + field(2, field(3, algorithm) + field(35, byte_fallback))
        + field(3, normalizer_spec)
    )


def generate_random_texts(fragments):
    rng = random.Random(1)
    return ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(500)]


def assert_parity(spark, tokenizer, rows):
    reference = SentencePieceProcessor(model_proto=tokenizer.serialized)
    expected_ids = [(doc_id, reference.encode(text or "")) for doc_id, text in rows]
    encoded_df = encode_documents(documents(spark, rows), tokenizer)
    assert to_sorted_tuples(encoded_df) == to_sorted_tuples(
        [(doc_id, ids, len(ids)) for doc_id, ids in expected_ids]
    )
    expected_texts = [
        (doc_id, reference.decode(ids) or "") for doc_id, ids in expected_ids
    ]
    assert to_sorted_tuples(
        decode_documents(encoded_df, tokenizer)
    ) == to_sorted_tuples(expected_texts)


def test_encoding_job_passes_parity_and_round_trip_checks(spark, small_dir):
    assert (
        values(jobs.sentencepiece_encoding(spark, small_dir), "parity", "round_trip")
        == [(True, True)] * 200
    )


def test_edge_case_texts_match_sentencepiece(spark, tokenizer):
    texts = generate_random_texts(
        [
            " ",
            " " * 7,
            "▁",
            "\n",
            "the",
            "a",
            "=",
            "==",
            "é",
            "東",
            "\U0001f9ea",
            "<s>",
            "\0",
            "00",
        ]
    )
    assert_parity(
        spark,
        tokenizer,
        [*make_edge_case_documents(), *enumerate([*texts, *PARITY_PROBES])],
    )


@pytest.mark.parametrize(
    "model",
    [
        build_tiny_model(UNIGRAM, True, field(4, 0)),
        build_tiny_model(
            UNIGRAM,
            False,
            NFKC_NORMALIZER_SPEC + field(3, 1) + field(4, 1) + field(5, 1),
        ),
        build_tiny_model(BPE, False, field(3, 0) + field(4, 0), extra_pieces=["▁▁"]),
        build_tiny_model(BPE, True, b"", extra_pieces=["c▁"]),
    ],
    ids=[
        "unigram with bytes",
        "unigram with a character map",
        "no dummy prefix",
        "pieces across words",
    ],
)
def test_model_variants_match_sentencepiece(spark, model):
    texts = generate_random_texts(
        [" ", "a", "b", "c", "abc", "ａ", "é", "[sep]", "<s>", "<0x41>"]
    )
    assert_parity(spark, PieceTokenizer(model), list(enumerate(texts)))


def test_unigram_tie_matches_sentencepiece_ignoring_token_order(spark):
    unigram_tokenizer = PieceTokenizer(
        build_tiny_model(UNIGRAM, True, field(4, 0), extra_pieces=["▁▁"])
    )
    (row,) = encode_documents(
        documents(spark, [(1, "c" + " " * 45)]), unigram_tokenizer, verify=True
    ).collect()
    assert row.round_trip
    assert sorted(row.token_ids) == sorted(
        SentencePieceProcessor(model_proto=unigram_tokenizer.serialized).encode(
            "c" + " " * 45
        )
    )


def test_verify_reports_round_trip_failure(spark, tokenizer):
    verified_df = encode_documents(
        documents(spark, [(1, "a▁b"), (2, None)]), tokenizer, verify=True
    )
    assert values(verified_df, "doc_id", "parity", "round_trip") == [
        (1, True, False),
        (2, True, True),
    ]


def test_decode_handles_null_control_and_invalid_token_ids(spark, tokenizer):
    hello_id, lead_byte_id = 22557, 3 + 0xE2
    rows = [
        (1, None),
        (2, []),
        (3, [1, hello_id, 2]),
        (4, [hello_id, None, -1, 2**40]),
        (5, [lead_byte_id, hello_id]),
    ]
    decoded_df = decode_documents(
        make_df(spark, "doc_id long, token_ids array<long>", rows), tokenizer
    )
    expected = ["", "", "Hello", "Hello" + " ⁇ " * 3, "\N{REPLACEMENT CHARACTER} Hello"]
    assert values(decoded_df, "doc_id", "text") == list(enumerate(expected, start=1))


def test_empty_input_returns_no_rows_and_invalid_model_raises(spark, tokenizer):
    assert (
        encode_documents(documents(spark, []), tokenizer, verify=True).collect() == []
    )
    with pytest.raises(ValueError, match="model"):
        PieceTokenizer(b'{"version": "1.0"}')
