"""Encode text columns to token ids and decode them back.

When the model allows it, texts are split into words so that each task tokenizes a distinct word only once.
The model file is read and parsed on the driver, then shipped to the executors.
"""

import os
from array import array
from collections.abc import Callable
from functools import cached_property, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from subledger.llm.pieces.model import CONTROL, METASPACE, PieceModel
from subledger.llm.support.arrays import (
    lengths_to_offsets,
    sum_rows,
    to_binary,
    to_bytes,
    to_lists,
)
from subledger.llm.support.slices import with_computed_columns
from subledger.llm.support.text import sanitize_text

# Per-task cache size limit, counting keys and values. Every batch is compared against all cached keys.
_MAX_CACHE_BYTES = 6 << 20
_LINE_WORDS = 64


def encode(
    docs: DataFrame, model_path: str, verify: bool = False, threads: int = 2
) -> DataFrame:
    """Add `token_ids` and `n_tokens` for each `text`, without BOS or EOS tokens. Null or empty text yields no tokens.

    With `verify`, the same task also adds `parity` (every word encodes the same as in SentencePiece) and `round_trip`
    (the ids decode back to the text). Each task uses `threads` threads. Rows are processed independently, regardless
    of their ids, and an empty input returns no rows.
    """
    tokenizer = _LazyTokenizer(docs, model_path, threads, verify)
    schema = (
        "token_ids array<int>, n_tokens long"
        + ", parity boolean, round_trip boolean" * verify
    )
    return with_computed_columns(docs, tokenizer.encode, schema, text=sanitize_text())


def encode_compactly(docs: DataFrame, model_path: str, threads: int = 2) -> DataFrame:
    """Like `encode`, but return `token_ids` as binary, which Spark stores and shuffles much faster than arrays.

    Ids are little-endian and take two bytes each if the vocabulary fits, otherwise four.
    """
    tokenizer = _LazyTokenizer(docs, model_path, threads)
    return with_computed_columns(
        docs,
        tokenizer.encode_compactly,
        "token_ids binary, n_tokens long",
        text=sanitize_text(),
    )


def count_tokens(docs: DataFrame, model_path: str, threads: int = 2) -> DataFrame:
    """Like `encode`, but add only the `n_tokens` column."""
    return with_computed_columns(
        docs,
        _LazyTokenizer(docs, model_path, threads).encode,
        "n_tokens long",
        text=sanitize_text(),
    )


def decode(rows: DataFrame, model_path: str, threads: int = 2) -> DataFrame:
    """Decode each row's `token_ids` into a `decoded` text column.

    Control pieces, null ids and out-of-vocabulary ids are skipped. A null array decodes to an empty string.
    """
    return with_computed_columns(
        rows,
        _LazyTokenizer(rows, model_path, threads).decode,
        "decoded string",
        token_ids=F.col("token_ids"),
    )


def check_parity(docs: DataFrame, model_path: str, threads: int = 2) -> DataFrame:
    """Add `same_ids` and `same_text`: whether encoding and decoding match SentencePiece run on the full text.

    This is several times slower than `encode` and is intended for validating a model file.
    """
    schema = "same_ids boolean, same_text boolean"
    return with_computed_columns(
        docs,
        _LazyTokenizer(docs, model_path, threads).compare,
        schema,
        text=sanitize_text(),
    )


class _BoundedCache:
    """Size-bounded memoization cache for a vectorized function over a binary column."""

    def __init__(self) -> None:
        self._known = self._answers = pa.array([], pa.large_binary())

    def apply(
        self, function: Callable[[pa.Array], pa.Array], values: pa.Array
    ) -> pa.Array:
        while self._known.nbytes + self._answers.nbytes > _MAX_CACHE_BYTES:
            # Evict the newest entries, since the values seen first tend to be the most frequent.
            self._known, self._answers = (
                cached[: 3 * len(cached) // 4]
                for cached in (self._known, self._answers)
            )
        values = values.dictionary_encode()
        # Cached keys that are absent from this column all map to a trailing sentinel slot.
        cache_indices = np.full(len(values.dictionary) + 1, -1)
        cache_indices[
            pc.index_in(self._known, values.dictionary).fill_null(-1).to_numpy()
        ] = np.arange(len(self._known))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        new_keys = values.dictionary.take(misses)
        self._answers = pa.concat_arrays([self._answers, function(new_keys)])
        self._known = pa.concat_arrays([self._known, new_keys])
        return self._answers.take(cache_indices[:-1]).take(values.indices)


class _LazyTokenizer:
    """Serializable model wrapper shipped to the executors. Each task builds its own tokenizer on first use."""

    def __init__(
        self, rows: DataFrame, model_path: str, threads: int, verify: bool = False
    ) -> None:
        model_bytes = Path(model_path).read_bytes()
        self._model = PieceModel.parse(model_bytes)
        self._by_word = self._model.splits_at_spaces
        self._content = rows.sparkSession.sparkContext.broadcast(model_bytes)
        self._threads, self._verify = threads, verify
        self._encoded = _BoundedCache()
        self._decoded = _BoundedCache()
        self._disputed: set[bytes] = set()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.update(
            TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(self._threads)
        )
        return self._model.tokenizer()

    @cached_property
    def _original(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content.value)

    @cached_property
    def _starts_word(self) -> np.ndarray:
        return np.array(
            [
                self._by_word and text.startswith(METASPACE)
                for text, _, _ in self._model.pieces
            ]
        )

    @cached_property
    def _printed(self) -> np.ndarray:
        return np.array(
            [piece_type != CONTROL for _, _, piece_type in self._model.pieces]
        )

    def encode(self, batch: pa.RecordBatch) -> dict:
        words, word_offsets = self._words(batch["text"])
        ids, id_offsets = to_bytes(self._encoded.apply(self._encode_words, words))
        offsets = id_offsets[word_offsets] // 4
        columns = {
            "token_ids": to_lists(ids.view(np.int32), offsets),
            "n_tokens": np.diff(offsets),
        }
        if self._verify:
            is_mismatch = pc.is_in(
                words, pa.array(self._disputed, words.type)
            ).to_numpy(zero_copy_only=False)
            decoded = self.decode(pa.record_batch(columns))["decoded"]
            columns |= {
                "parity": sum_rows(is_mismatch, word_offsets) == 0,
                "round_trip": pc.equal(decoded, batch["text"]),
            }
        return columns

    def encode_compactly(self, batch: pa.RecordBatch) -> dict:
        columns = self.encode(batch)
        ids = (
            columns["token_ids"]
            .flatten()
            .to_numpy()
            .astype("<u2" if len(self._model.pieces) <= 2**16 else "<u4")
        )
        return columns | {
            "token_ids": to_binary(ids, lengths_to_offsets(columns["n_tokens"]))
        }

    def decode(self, batch: pa.RecordBatch) -> dict:
        id_lists = batch["token_ids"]
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_decodable = (
            (ids >= 0)
            & (ids < len(self._printed))
            & self._printed.take(ids, mode="clip")
        )
        offsets = lengths_to_offsets(is_decodable)[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        ids = ids[is_decodable].astype(np.int32)
        is_boundary = np.append(self._starts_word[ids], True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = self._decoded.apply(self._decode_words, to_binary(ids, boundaries))
        return {
            "decoded": pc.binary_join(
                to_lists(words.cast(pa.string()), np.searchsorted(boundaries, offsets)),
                " ",
            )
        }

    def compare(self, batch: pa.RecordBatch) -> dict:
        ids = self.encode(batch)["token_ids"]
        texts = self.decode(pa.record_batch({"token_ids": ids}))["decoded"].to_pylist()
        reference_ids = self._original.encode(
            batch["text"].to_pylist(), num_threads=self._threads
        )
        return {
            "same_ids": [
                actual == expected
                for actual, expected in zip(ids.to_pylist(), reference_ids)
            ],
            "same_text": [
                actual == self._original.decode(expected)
                for actual, expected in zip(texts, reference_ids)
            ],
        }

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts before each run of spaces. Every word has a leading space that represents the dummy prefix."""
        data, offsets = to_bytes(
            pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            space = ord(" ")
            metaspace_end = METASPACE.encode()[-1]
            is_boundary[1:-1] = (
                (data[1:] == space)
                & (data[:-1] != space)
                & (data[:-1] != metaspace_end)
            )
            # An empty word would get no prefix, so keep a trailing space attached to the preceding word.
            is_boundary[offsets[1:] - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary(data, boundaries), np.searchsorted(boundaries, offsets)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        texts = pc.binary_replace_slice(words, 0, 1, b"").cast(pa.string())
        ids = self._ids_of_each(texts, self._encode_batch)
        if self._verify:
            reference_ids = self._ids_of_each(
                texts, partial(self._original.encode, num_threads=self._threads)
            )
            self._disputed.update(
                words.filter(pc.not_equal(ids, reference_ids)).to_pylist()
            )
        return ids

    def _encode_batch(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                self._model.prepared(texts)
            )
        ]

    def _ids_of_each(
        self, texts: pa.Array, encode_batch: Callable[[list[str]], list[list[int]]]
    ) -> pa.Array:
        """Encode each text. To reduce per-input overhead, join single-metaspace words into lines and split the ids."""
        is_standalone = pc.match_substring_regex(texts, f"^$|[ {METASPACE}]").to_numpy(
            zero_copy_only=False
        )
        is_standalone = is_standalone | (
            not self._by_word or bool(self._model.character_map)
        )
        joinable_words = texts.filter(~is_standalone)
        line_offsets = np.append(
            np.arange(0, len(joinable_words), _LINE_WORDS), len(joinable_words)
        )
        lines = pc.binary_join(to_lists(joinable_words, line_offsets), " ").to_pylist()
        inputs = lines + texts.filter(is_standalone).to_pylist()
        encoded = encode_batch(inputs) if inputs else []
        ids = np.fromiter(chain.from_iterable(encoded[: len(lines)]), np.int32)
        split_ids = to_binary(
            ids, np.flatnonzero(np.append(self._starts_word[ids], True))
        )
        standalone_ids = pa.array(
            [array("i", token_ids).tobytes() for token_ids in encoded[len(lines) :]],
            split_ids.type,
        )
        indices = (
            np.where(
                is_standalone,
                len(joinable_words) + np.cumsum(is_standalone),
                np.cumsum(~is_standalone),
            )
            - 1
        )
        return pa.concat_arrays([split_ids, standalone_ids]).take(indices)

    def _decode_words(self, words: pa.Array) -> pa.Array:
        ids = [
            array("i", word).tolist() for word in words.to_numpy(zero_copy_only=False)
        ]
        return pa.array(self._tokenizer.decode_batch(ids), pa.large_string()).cast(
            pa.large_binary()
        )
