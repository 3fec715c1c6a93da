"""Parity tests for the reimplemented tokenizer against the SentencePiece library."""

import struct
from pathlib import Path

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from subledger.llm.pieces import check_parity, decode, default_model_path, encode
from subledger.llm.pieces.model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    UNUSED,
    USER_DEFINED,
    PieceModel,
)
from subledger.llm.plans.queries import piece_encoding
from tests.llm.builders import EDGE_CASE_TEXTS, documents, rows_of, read_sample_rows

FRAGMENTS = [
    *"ab  \n\t▁éā星\U0001f9a9",
    "the",
    "ing",
    " " * 17,
    "<s>",
    "<unk>",
    "<0x41>",
    "----",
    "12",
    "ﬁ",
    "Ａ",
]


def field(field_number: int, payload: bytes) -> bytes:
    """Serialize a length-delimited protobuf field."""
    varint_groups = [
        len(payload) >> shift & 0x7F
        for shift in range(0, max(1, len(payload).bit_length()), 7)
    ]
    return (
        bytes(
            [
                field_number << 3 | 2,
                *(group | 0x80 for group in varint_groups[:-1]),
                varint_groups[-1],
            ]
        )
        + payload
    )


def serialize_piece(text: str, score: float = 0.0, kind: int = NORMAL) -> bytes:
    return field(
        1,
        field(1, text.encode())
        + b"\x15"
        + struct.pack("<f", score)
        + bytes([0x18, kind]),
    )


def build_unigram_model(random) -> bytes:
    """Build a serialized unigram model with byte fallback and random scores."""
    texts = [
        "▁",
        *"abehinst<>0x41fA",
        "▁a",
        "▁the",
        "ab",
        "ba",
        "th",
        "he",
        "the",
        "in",
        "ing",
        "fi",
        "-",
        "▁ab",
    ]
    pieces = [
        serialize_piece("<unk>", kind=UNKNOWN),
        serialize_piece("<s>", kind=CONTROL),
        serialize_piece("</s>", kind=CONTROL),
    ]
    pieces += [serialize_piece(f"<0x{byte:02X}>", kind=BYTE) for byte in range(256)]
    return b"".join(
        pieces + [serialize_piece(text, -2 - 8 * random.random()) for text in texts]
    ) + field(2, b"\x98\x02\x01")


def build_nfkc_normalizer_spec() -> bytes:
    return SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    ).serialized_normalizer_spec()


def generate_random_texts(random, *extra_fragments: str) -> list[str]:
    return [
        "".join(random.choices([*FRAGMENTS, *extra_fragments], k=random.randrange(12)))
        for _ in range(3000)
    ]


def test_sample_corpus_matches_sentencepiece(spark, corpus):
    texts = [row["text"] for row in read_sample_rows(corpus, "documents")]
    rows = rows_of(piece_encoding(spark, corpus))
    assert [row["token_ids"] for row in rows] == SentencePieceProcessor(
        default_model_path()
    ).encode(texts)
    assert all(
        row["parity"] and row["round_trip"] and row["n_tokens"] == len(row["token_ids"])
        for row in rows
    )


def test_handles_edge_case_texts_and_duplicate_rows(spark, random):
    texts, model_path = (
        EDGE_CASE_TEXTS * 2 + generate_random_texts(random),
        default_model_path(),
    )
    docs = documents(
        spark, texts, [None, *[1] * (len(texts) - 1)], token_ids="old", decoded="old"
    )
    rows = rows_of(decode(encode(docs, model_path, verify=True), model_path))
    texts = [row["text"] or "" for row in rows]
    assert [row["token_ids"] for row in rows] == SentencePieceProcessor(
        model_path
    ).encode(texts)
    assert [row["decoded"] for row in rows] == [
        text.replace("▁", " ") for text in texts
    ]
    assert [(row["parity"], row["round_trip"]) for row in rows] == [
        (True, "▁" not in text) for text in texts
    ]


@pytest.mark.parametrize("normaliser", ["identity", "without prefix", "nmt_nfkc"])
def test_unigram_models_match_sentencepiece(spark, random, tmp_path, normaliser):
    identity_specs = {"identity": b"\x20\x00", "without prefix": b"\x18\x00\x20\x00"}
    spec = identity_specs.get(normaliser) or build_nfkc_normalizer_spec()
    (path := tmp_path / "unigram.model").write_bytes(
        build_unigram_model(random) + field(3, spec)
    )
    texts = [
        text
        for text in generate_random_texts(random)
        if normaliser in identity_specs or "▁" not in text
    ]
    rows = rows_of(check_parity(documents(spark, texts), str(path)))
    assert [
        row["text"] for row in rows if not (row["same_ids"] and row["same_text"])
    ] == []


@pytest.mark.parametrize("normalised", [False, True])
@pytest.mark.parametrize("kind", ["bpe", "unigram"])
def test_user_defined_pieces_are_not_split(spark, random, tmp_path, kind, normalised):
    symbols = ["[tool]", "[tool]:", "▁<turn>", "(Ｂ)", "\n\t"]
    model_bytes = (
        Path(default_model_path()).read_bytes()
        if kind == "bpe"
        else build_unigram_model(random)
    )
    first_id = len(PieceModel.parse(model_bytes).pieces)
    model_bytes += b"".join(
        serialize_piece(symbol, kind=USER_DEFINED) for symbol in symbols
    )
    (path := tmp_path / "symbols.model").write_bytes(
        model_bytes + field(3, build_nfkc_normalizer_spec()) * normalised
    )

    texts = [
        text
        for text in generate_random_texts(
            random, *symbols, " <turn>", "<turn>", "[to", "Ｂ"
        )
        if "▁" not in text
    ]
    docs = documents(spark, ["[tool][tool]: <turn>(Ｂ)\n\t", *texts])
    rows = rows_of(encode(check_parity(docs, str(path)), str(path)))
    assert rows[0]["token_ids"][1:] == list(range(first_id, first_id + len(symbols)))
    assert [
        row["text"] for row in rows if not (row["same_ids"] and row["same_text"])
    ] == []


def test_decode_skips_null_control_and_out_of_range_ids(spark):
    valid_ids = SentencePieceProcessor(default_model_path()).encode("hello you")
    sequences = [None, [], [1, *valid_ids, 2], [-1, None, *valid_ids, 10**6]]
    decoded_df = decode(
        spark.createDataFrame(enumerate(sequences), "id long, token_ids array<int>"),
        default_model_path(),
    )
    assert [row["decoded"] for row in rows_of(decoded_df)] == [
        "",
        "",
        "hello you",
        "hello you",
    ]


def test_parse_rejects_truncated_and_unsupported_models():
    model_bytes = Path(default_model_path()).read_bytes()
    with pytest.raises(ValueError, match="not a SentencePiece model"):
        PieceModel.parse(model_bytes[:-3])
    with pytest.raises(ValueError, match="unused pieces"):
        PieceModel.parse(model_bytes + serialize_piece("[tool]", kind=UNUSED))
