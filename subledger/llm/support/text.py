"""Utilities for text cleaning, tokenization and shingling."""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from subledger.llm.support.arrays import (
    hash_strings,
    lengths_to_offsets,
    positions,
    to_binary,
    to_bytes,
)

WHITE_SPACE = " \t\n\v\f\r"

# An odd 63-bit multiplier that makes shingle hashes sensitive to word order.
_SHINGLE_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD in a text column."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        column
    )


def build_row_key(*content_columns: str) -> Column:
    """Build a document join key from `doc_id` and a content hash, so joins work even with null or duplicate IDs."""
    return F.struct("doc_id", F.xxhash64(*content_columns).alias("content"))


def masked(text: str, marks: Iterable[tuple[int, int, str]]) -> str:
    """Mask each (start, end, replacement) span in `text`. Overlapping spans merge and use the first replacement."""
    chunks, cursor = [], 0
    for start, end, replacement in sorted(marks, key=lambda span: span[0]):
        if start >= cursor:
            chunks += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*chunks, text[cursor:]])


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts. The words of text i are `vocabulary[ids[offsets[i] : offsets[i + 1]]]`.

    `edges` holds each word's start and end byte offsets; subtract `origins[i]` to make them relative to text i.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray
    edges: np.ndarray
    origins: np.ndarray


def ascii_except(word_chars: str) -> str:
    """Return all ASCII characters not in `word_chars`, for use as word separators."""
    return "".join(char for char in map(chr, range(128)) if char not in word_chars)


def split_words(texts: pa.Array, separators: str = WHITE_SPACE) -> TokenizedTexts:
    """Tokenize texts on runs of ASCII `separators`, which must include the space character."""
    data, text_offsets = to_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    translation_table = bytes(chr(byte) not in separators for byte in range(256))
    in_word = np.frombuffer(data.tobytes().translate(translation_table), bool)
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    words_and_separators = to_binary(data, np.append(boundaries, len(data)))
    words = words_and_separators.take(
        np.arange(0, len(boundaries), 2)
    ).dictionary_encode()
    return TokenizedTexts(
        vocabulary=words.dictionary.cast(pa.string()),
        ids=words.indices.to_numpy(),
        offsets=np.searchsorted(boundaries, text_offsets) // 2,
        edges=boundaries.reshape(-1, 2),
        origins=text_offsets,
    )


def hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's word shingles, along with their row offsets.

    Only A-Z is lowercased. A text with fewer than `shingle_size` words yields one shingle of all its words, and a text
    with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    lagged_hashes = hash_strings(words.vocabulary)[words.ids]
    window_hashes = lagged_hashes.copy()
    word_positions = positions(words.offsets)
    for lag in range(1, shingle_size):
        lagged_hashes = lagged_hashes[:-1] * _SHINGLE_HASH_MULTIPLIER
        window_hashes[lag:] += lagged_hashes * (word_positions[lag:] >= lag)
    is_shingle_end = word_positions >= shingle_size - 1
    is_shingle_end[words.offsets[words.offsets > 0] - 1] = True
    shingles = window_hashes[is_shingle_end]
    offsets = lengths_to_offsets(is_shingle_end)[words.offsets]

    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_distinct = np.diff(shingles, prepend=0) != 0
    is_distinct[offsets[offsets < len(shingles)]] = True
    return shingles[is_distinct], lengths_to_offsets(is_distinct)[offsets]
