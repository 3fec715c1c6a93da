"""SentencePiece encoding and decoding using the `tokenizers` library."""

from subledger.llm.pieces.coding import (
    check_parity,
    count_tokens,
    decode,
    encode,
    encode_compactly,
)
from subledger.llm.pieces.model import default_model_path

__all__ = [
    "check_parity",
    "count_tokens",
    "decode",
    "default_model_path",
    "encode",
    "encode_compactly",
]
