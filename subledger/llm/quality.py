"""Document quality filtering based on text statistics and per-host boilerplate detection."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.llm.boilerplate import find_boilerplate_lines, hash_line_ends
from subledger.llm.support.arrays import (
    factorize,
    hash_strings,
    lengths_to_offsets,
    offsets_to_row_indices,
    sum_rows,
    to_binary,
    to_lists,
)
from subledger.llm.support.slices import with_computed_columns, map_slices
from subledger.llm.support.staging import staged
from subledger.llm.support.text import build_row_key, split_words, sanitize_text

SYMBOL_PATTERN = "[#*$%&|<>]"

_STAT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A text fails the base rules if it has fewer than `min_words` words, or more than `max_repeat_percent` of them are
    in repeated trigrams. A line is boilerplate if it appears in more than `max_line_docs` of a host's documents,
    regardless of host size. Set `max_line_share` to exempt lines that appear in at most that fraction of them.

    A text and its near duplicates count as one document, regardless of host size. Two texts are near duplicates if
    lines sharing a prefix or suffix with a line in the other text cover `copy_percent` of the longer text's words.

    A document is also rejected if fewer than `min_words_left` words, or less than `min_percent_left` of its words,
    remain after boilerplate removal.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_docs: int = 5
    max_line_share: float = 0.0
    min_words_left: int = 25
    min_percent_left: int = 50
    copy_percent: int = 75


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Evaluate the quality rules for each row of `docs`.

    Returns `doc_id`; `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (non-blank lines that duplicate an earlier
    line) and `n_repeat_words` (words in repeated trigrams); the flags `base_failed` and `kept`; and the boilerplate
    columns `removed_lines` (zero-based line numbers) and `n_removed_words`.

    Lines are compared after lowercasing, collapsing whitespace and replacing every number with 0. Documents with
    identical text count once, so duplicates do not cause each other to be flagged as boilerplate. Rows with a null
    host are grouped as one host. Null or empty text has no words and fails, and an empty input returns no rows.
    """
    return (
        _apply_quality_rules(docs, rules, host_col)
        .select("doc.doc_id", "*")
        .drop("doc")
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with boilerplate lines removed from `text`."""
    passed_df = staged(
        _apply_quality_rules(docs, rules, host_col)
        .filter("kept")
        .select("doc", "removed_lines")
        .distinct()
    )
    joined_df = docs.join(
        passed_df, build_row_key(host_col, "text") == passed_df["doc"]
    )
    cleaned_df = with_computed_columns(
        joined_df,
        _remove_lines,
        "text string",
        text=sanitize_text(),
        removed=passed_df["removed_lines"],
    )
    return cleaned_df.drop(passed_df["doc"], passed_df["removed_lines"])


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, host_col: str
) -> DataFrame:
    texts_df = docs.select(
        build_row_key(host_col, "text").alias("doc"),
        F.xxhash64(host_col).alias("host"),
        sanitize_text(),
    )
    schema = ", ".join(
        [
            f"doc {texts_df.schema['doc'].dataType.simpleString()}, host long",
            *(f"{name} long" for name in _STAT_COLUMNS),
            "lines array<struct<line: long, number: int, line_words: int, head: long, tail: long>>",
        ]
    )
    stats_df = staged(map_slices(texts_df, _compute_text_stats, schema))
    lines_df = stats_df.select("doc", "host", F.inline("lines"))
    boilerplate_df = find_boilerplate_lines(
        stats_df, rules.max_line_docs, rules.max_line_share, rules.copy_percent
    )
    removed_df = (
        lines_df.join(boilerplate_df, ["host", "line"], "left_semi")
        .select("doc", "number", "line_words")
        .distinct()
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_list("number")).alias("numbers"),
            F.sum("line_words").alias("lost"),
        )
    )
    n_removed_words = F.coalesce("lost", F.lit(0))
    return stats_df.join(removed_df, "doc", "left").select(
        "doc",
        *_STAT_COLUMNS,
        _fails_base_rules(rules).alias("base_failed"),
        (
            ~_fails_base_rules(rules)
            & ~_has_too_few_words_left(F.col("n_words") - n_removed_words, rules)
        ).alias("kept"),
        F.coalesce("numbers", F.array()).alias("removed_lines"),
        n_removed_words.alias("n_removed_words"),
    )


def _fails_base_rules(rules: QualityRules) -> Column:
    n_words = F.col("n_words")
    return (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )


def _has_too_few_words_left(words_left: Column, rules: QualityRules) -> Column:
    return (words_left < rules.min_words_left) | (
        100 * words_left < rules.min_percent_left * F.col("n_words")
    )


def _compute_text_stats(batch: pa.RecordBatch) -> dict:
    lines_by_doc = pc.split_pattern(batch["text"], "\n")
    lines = lines_by_doc.flatten()
    line_offsets = lengths_to_offsets(lines_by_doc.value_lengths().to_numpy())
    words = split_words(lines)
    offsets = words.offsets[line_offsets]
    words_per_line = np.diff(words.offsets)
    nonblank_indices = np.flatnonzero(words_per_line)
    row_indices = offsets_to_row_indices(line_offsets)[nonblank_indices]
    distinct_lines = np.unique(
        row_indices << 32
        | lines.dictionary_encode().indices.to_numpy()[nonblank_indices]
    )

    word_hashes = hash_strings(
        pc.replace_substring_regex(pc.utf8_lower(words.vocabulary), "[0-9]+", "0")
    )[words.ids]
    line_fields = {
        "line": hash_strings(to_binary(word_hashes, words.offsets))[nonblank_indices],
        "number": (nonblank_indices - line_offsets[row_indices]).astype(np.int32),
        "line_words": words_per_line[nonblank_indices].astype(np.int32),
        **hash_line_ends(
            word_hashes,
            words.offsets[nonblank_indices],
            words.offsets[nonblank_indices + 1],
        ),
    }
    n_lines = np.bincount(row_indices, minlength=len(batch))
    return {
        "doc": batch["doc"],
        "host": batch["host"],
        "n_words": np.diff(offsets),
        "word_chars": sum_rows(
            pc.utf8_length(words.vocabulary).to_numpy()[words.ids], offsets
        ),
        "n_symbols": pc.count_substring_regex(batch["text"], SYMBOL_PATTERN),
        "n_dup_lines": n_lines
        - np.bincount(distinct_lines >> 32, minlength=len(batch)),
        "n_repeat_words": sum_rows(_repeated_window_mask(words.ids, offsets), offsets),
        "lines": to_lists(
            pa.record_batch(line_fields).to_struct_array(), lengths_to_offsets(n_lines)
        ),
    }


def _repeated_window_mask(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of words in trigrams that repeat within their text. N-gram ids are built one word at a time."""
    row_indices = offsets_to_row_indices(offsets)
    starts = np.flatnonzero(row_indices[:-2] == row_indices[2:])
    ngram_ids = row_indices[starts]
    for step in range(3):
        ngram_ids = factorize(
            ngram_ids.astype(np.int64) << 32 | word_ids[starts + step]
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    mask = np.zeros(len(word_ids), bool)
    mask[starts] = mask[starts + 1] = mask[starts + 2] = True
    return mask


def _remove_lines(batch: pa.RecordBatch) -> dict:
    texts = batch["text"].to_pylist()
    for row, removed_lines in enumerate(map(set, batch["removed"].to_pylist())):
        if removed_lines:
            texts[row] = "\n".join(
                line
                for i, line in enumerate(texts[row].split("\n"))
                if i not in removed_lines
            )
    return {"text": texts}
