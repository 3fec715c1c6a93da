"""Detect boilerplate: lines a host repeats across distinct articles, as opposed to lines shared by near-duplicates."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.llm.support.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    sum_rows,
)
from subledger.llm.support.slices import with_computed_columns
from subledger.llm.support.staging import (
    with_join_hint,
    splittable,
    staged,
    checkpoint_with_metrics,
)

# Number of leading or trailing words used to match a line, regardless of edits in between.
_HEAD_TAIL_WORDS = 3
# Odd multiplier for combining hashes.
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D

_LINE = ["host", "line"]
_TEXT = ["host", "content"]


def hash_line_ends(
    word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict[str, np.ndarray]:
    """Hash the leading (`head`) and trailing (`tail`) words of each line. Lines must have at least one word."""
    n_words = np.minimum(ends - starts, _HEAD_TAIL_WORDS)
    hashes = {}
    for name, first_word in (("head", starts), ("tail", ends - n_words)):
        hashes[name] = n_words
        for offset in range(_HEAD_TAIL_WORDS):
            hashes[name] = (
                hashes[name] * _HASH_MULTIPLIER
                + word_hashes[first_word + np.minimum(offset, n_words - 1)]
            )
    return hashes


def find_boilerplate_lines(
    doc_stats_df: DataFrame, max_docs: int, max_share: float, min_overlap_percent: int
) -> DataFrame:
    """Return each `host` and `line` in over `max_docs` near-duplicate clusters and over `max_share` of the host's texts.

    `doc_stats_df` has the `doc`, `host`, `n_words` and `lines` of every document. Hashes are shuffled, never raw text.
    Distinct counts shuffle by content hash first, which mitigates skew from a hot host or line.
    """
    lines_df = doc_stats_df.select("doc.*", "host", "n_words", F.inline("lines"))
    repeated_df = (
        lines_df.groupBy(*_LINE)
        .agg(F.count_distinct("content").alias("n"))
        .filter(F.col("n") > max_docs)
    )
    if max_share:
        host_counts_df = doc_stats_df.groupBy("host").agg(
            F.count_distinct("doc.content").alias("n_texts")
        )
        repeated_df = repeated_df.join(splittable(host_counts_df), "host").filter(
            F.col("n") > F.col("n_texts") * max_share
        )
    repeated_df, n_bytes = checkpoint_with_metrics(
        repeated_df.select(*_LINE), "64 * count(*)"
    )
    if not n_bytes:
        return repeated_df
    occurrences_df = staged(
        lines_df.join(with_join_hint(repeated_df, n_bytes), _LINE, "left_semi")
        .groupBy(*_LINE, "content", "line_words", "n_words")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    return staged(
        occurrences_df.join(
            _find_near_duplicates(
                doc_stats_df, _find_reference_docs(occurrences_df), min_overlap_percent
            ),
            _TEXT,
            "left",
        )
        .groupBy(*_LINE)
        .agg(F.count_distinct(F.coalesce("model", "content")).alias("n_families"))
        .filter(F.col("n_families") > max_docs)
        .select(*_LINE)
    )


def _find_reference_docs(occurrences_df: DataFrame) -> DataFrame:
    """Find the reference document (`model`) that each text most likely duplicates.

    A repeated line's reference is the text containing it that has the most repeated words, with ties broken by lowest
    id. Each text's reference is then chosen by a vote of its repeated lines, weighted by word count.
    """
    rank_expr = F.expr(
        "struct(-sum(line_words) AS novelty, min(doc_id) AS doc_id, content, n_words) AS merit"
    )
    ranks_df = occurrences_df.groupBy(*_TEXT, "n_words").agg(rank_expr).drop("n_words")
    line_references_df = (
        occurrences_df.join(ranks_df, _TEXT)
        .groupBy(*_LINE)
        .agg(F.min("merit").alias("model"))
    )
    return (
        occurrences_df.join(splittable(line_references_df), _LINE)
        .groupBy(*_TEXT, "n_words", "model")
        .agg(F.sum("line_words").alias("votes"))
        .groupBy(*_TEXT, "n_words")
        .agg(F.expr("min_by(model, struct(-votes, model)) AS model"))
    )


def _find_near_duplicates(
    doc_stats_df: DataFrame, references_df: DataFrame, min_overlap_percent: int
) -> DataFrame:
    """Return texts with enough words in lines shared with their `model`. Much longer references are pruned first."""
    candidates_df = staged(
        references_df.filter(
            f"model.content != content AND 100 * n_words >= {min_overlap_percent} * model.n_words"
        ).selectExpr(
            *_TEXT,
            "model.content AS model",
            "greatest(n_words, model.n_words) AS longer",
        )
    )
    content_keys_df = (
        candidates_df.select("content").union(candidates_df.select("model")).distinct()
    )
    doc_lines_df = doc_stats_df.select("doc.content", "lines").join(
        splittable(content_keys_df), "content", "left_semi"
    )
    doc_lines_df = staged(doc_lines_df.dropDuplicates(["content"]))
    joined_df = candidates_df.join(doc_lines_df, "content").join(
        doc_lines_df.toDF("model", "model_lines"), "model"
    )
    overlap_df = with_computed_columns(
        joined_df,
        _count_shared_words,
        "n_shared long",
        own=F.col("lines"),
        other=F.col("model_lines"),
    )
    return overlap_df.filter(
        f"100 * n_shared >= {min_overlap_percent} * longer"
    ).select(*_TEXT, "model")


def _count_shared_words(pairs: pa.RecordBatch) -> dict:
    """Count, per pair, the words in `own` lines whose head or tail hash matches that of a line in `other`."""

    def get_head_tail_keys(side: str) -> tuple[np.ndarray, np.ndarray]:
        lines = pairs[side].flatten()
        offsets = lengths_to_offsets(pairs[side].value_lengths().to_numpy())
        return (
            np.stack(
                [lines.field(field_name).to_numpy() for field_name in ("head", "tail")]
            )
            * _HASH_MULTIPLIER
            + offsets_to_row_indices(offsets),
            offsets,
        )

    (own_keys, offsets), (other_keys, _) = get_head_tail_keys(
        "own"
    ), get_head_tail_keys("other")
    line_words = pairs["own"].flatten().field("line_words").to_numpy()
    return {
        "n_shared": sum_rows(
            line_words * np.isin(own_keys, other_keys).any(axis=0), offsets
        )
    }
