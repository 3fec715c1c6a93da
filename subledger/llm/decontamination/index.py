"""Positional inverted index of a corpus, stored as a Parquet table. It is built once and reusable across benchmarks.

The corpus is split into segments of a few MB, each with one posting list per term. This bounds the size of posting
lists, even for frequent terms, and lets the index be built without a shuffle.
"""

from dataclasses import dataclass
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.llm.support.arrays import lengths_to_offsets, to_binary, to_lists
from subledger.llm.support.slices import map_slices
from subledger.llm.support.staging import materialize_parquet
from subledger.llm.support.text import (
    TokenizedTexts,
    ascii_except,
    build_row_key,
    split_words,
    sanitize_text,
)

# Sentinel term: its posting list holds the start positions of the segment's documents, and its row lists them.
DOCUMENT_STARTS_TERM = ""

_SEPARATORS = ascii_except(ascii_lowercase + digits)


@dataclass(frozen=True)
class PositionalIndex:
    """An index `table` with one row per `segment` and `term`, holding the occurrence count `n` and the `positions`.

    Positions are ascending 32-bit word offsets from the start of the segment. Documents are numbered consecutively
    within a segment, and the segment id is the number of its first document.
    """

    table: DataFrame

    def postings(self) -> DataFrame:
        """Return the posting lists, including the one for `DOCUMENT_STARTS_TERM`."""
        return self.table.select("segment", "term", "n", "positions")

    def documents(self) -> DataFrame:
        """Return the `number`, `n_words` and `doc` of every indexed row. `doc` holds the `doc_id` and a text hash."""
        exploded_df = self.table.select("segment", F.posexplode("documents"))
        return exploded_df.selectExpr("segment + pos AS number", "col.*")


def build_index(
    docs_df: DataFrame, path: str | None = None, segment_bytes: int = 8 << 20
) -> PositionalIndex:
    """Index every word of every `text`, into a new folder at `path` or else under `spark.checkpoint.dir`.

    Every row is a document, whatever its `doc_id`, and a null text has no words. A document is never cut, so one that
    is longer than `segment_bytes` makes a larger segment.
    """
    texts_df = docs_df.select(
        F.monotonically_increasing_id().alias("number"),
        build_row_key("text").alias("doc"),
        sanitize_text(),
    )
    documents_type = f"array<struct<doc: {texts_df.schema['doc'].dataType.simpleString()}, n_words: long>>"
    schema = f"segment long, term string, n int, positions binary, documents {documents_type}"
    return PositionalIndex(
        materialize_parquet(
            map_slices(texts_df, _build_posting_lists, schema, segment_bytes), path
        )
    )


def read_index(spark: SparkSession, path: str) -> PositionalIndex:
    """Read the index that `build_index` wrote to `path`."""
    return PositionalIndex(spark.read.parquet(path))


def tokenize_terms(texts: pa.Array) -> TokenizedTexts:
    """Lowercase A-Z and tokenize into runs of letters, digits and non-ASCII characters."""
    return split_words(pc.ascii_lower(texts), _SEPARATORS)


def _build_posting_lists(segment: pa.RecordBatch) -> dict:
    tokens = tokenize_terms(segment["text"])
    sorted_postings = np.sort(
        tokens.ids.astype(np.int64) << 32 | np.arange(len(tokens.ids))
    )
    posting_counts = np.append(np.bincount(tokens.ids), len(segment))
    documents = pa.record_batch(
        {"doc": segment["doc"], "n_words": np.diff(tokens.offsets)}
    ).to_struct_array()
    return {
        "segment": np.full(len(posting_counts), segment["number"][0].as_py()),
        "term": pa.concat_arrays([tokens.vocabulary, pa.array([DOCUMENT_STARTS_TERM])]),
        "n": posting_counts,
        "positions": to_binary(
            np.append(sorted_postings, tokens.offsets[:-1]).astype("<i4"),
            lengths_to_offsets(posting_counts),
        ),
        "documents": to_lists(
            documents, np.append(np.zeros_like(posting_counts), len(segment))
        ),
    }
