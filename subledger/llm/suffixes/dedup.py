"""Find and remove duplicate substrings across a corpus."""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.llm.suffixes.refinement import compute_bucket_pointers
from subledger.llm.suffixes.stretches import cut_stretches
from subledger.llm.support.arrays import find_run_offsets, to_bytes
from subledger.llm.support.slices import with_computed_columns, map_groups, map_slices
from subledger.llm.support.staging import splittable, staged, checkpoint_with_metrics
from subledger.llm.support.text import build_row_key, sanitize_text

# Q-gram lengths for bucketing, as fractions of the window length. Skewed buckets are rebucketed with the next length.
# The last is the full window, whose buckets cannot be skewed because identical spans are sorted only once.
_GRAM_LENGTH_RATIOS = (0.25, 0.9, 1.0)
# Rebucketing multiplies the data volume, so a bucket only counts as skewed above this multiple of the target task size.
_BUCKET_SKEW_FACTOR = 8

# Covers a passage of over 50 words that average 3 bytes or more.
PASSAGE_BYTES = 200


def repeated_spans(
    docs: DataFrame, min_bytes: int = 400, task_bytes: int = 500_000
) -> DataFrame:
    """Return byte ranges (`doc`, `start`, `end`) covering every substring of `min_bytes` that occurs more than once.

    `doc` is the document's key from `build_row_key`. Ranges may overlap. `task_bytes` is the approximate amount of
    text a task sorts at once; it does not affect the result.

    Suffixes are partitioned into q-gram buckets as spans of text. Counting is enough to resolve buckets with a single
    span or with only duplicated spans, compared by 128-bit digest. The rest are sorted by bucket-pointer refinement.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    segments = docs.select(
        build_row_key("text").alias("doc"),
        F.lit(0).alias("origin"),
        sanitize_text().cast("binary").alias("data"),
    )
    doc_ddl = f"doc {segments.schema['doc'].dataType.simpleString()}"
    span_dfs = []
    for gram_ratio in _GRAM_LENGTH_RATIOS:
        candidates = _find_candidate_spans(
            segments, doc_ddl, min_bytes, max(1, int(gram_ratio * min_bytes))
        )
        first_occurrence = F.min(F.struct("doc", "origin", "start")).alias("first")
        distinct_spans = staged(
            candidates.groupBy("bucket", "digest", "n_bytes").agg(
                F.count("*").alias("copies"), first_occurrence
            )
        )
        duplicates = candidates.join(
            distinct_spans.filter("copies > 1"), "digest", "left_semi"
        )
        span_dfs.append(
            duplicates.selectExpr(
                "doc", "origin + start AS start", "origin + start + n_bytes AS end"
            )
        )

        unresolved = _get_unresolved_spans(
            segments,
            distinct_spans,
            _BUCKET_SKEW_FACTOR * task_bytes if gram_ratio < 1 else float("inf"),
        )
        unresolved, n_bytes, has_skew = checkpoint_with_metrics(
            unresolved, "sum(if(crowded, 0, length(data)))", "bool_or(crowded)"
        )
        batches = unresolved.filter("NOT crowded").withColumn(
            "batch",
            F.pmod(F.xxhash64("bucket"), F.lit(1 + (n_bytes or 0) // task_bytes)),
        )
        ranges = map_groups(
            batches,
            ["batch"],
            partial(_find_repeats_by_suffix_sort, min_bytes),
            f"{doc_ddl}, start int, end int",
        )
        span_dfs.append(staged(ranges))
        if not has_skew:
            break
        segments = unresolved.filter("crowded").select("doc", "origin", "data")
    return reduce(DataFrame.union, span_dfs)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    task_bytes: int = 500_000,
    passage_bytes: int | None = None,
) -> DataFrame:
    """Remove every substring of `min_bytes` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including those that overlap or share a document. Substrings are matched against the
    original input and never cross document boundaries. Adds `n_bytes`, `removed_spans` (maximal byte ranges, end
    exclusive) and `kept_bytes`, and replaces `text` with the remaining text, dropping partial UTF-8 characters.

    A 50-word passage is often shorter than 400 bytes. If `passage_bytes` is set, deduplication also runs at that
    length, with results in `n_passage_bytes` and `text_without_passages`.

    Each row is a separate document regardless of its ID, so duplicate rows match each other. Text shorter than
    `min_bytes` is unchanged, null text becomes empty, and empty input returns no rows.
    """
    spans = _find_duplicate_spans(docs, min_bytes, task_bytes)
    if passage_bytes:
        passages = _find_duplicate_spans(
            docs, passage_bytes, task_bytes
        ).withColumnRenamed("spans", "passages")
        spans = staged(spans.join(passages, "doc", "full"))
    joined = docs.join(spans, build_row_key("text") == spans["doc"], "left")
    schema = "n_bytes long, removed_spans array<struct<start: long, end: long>>, kept_bytes binary, text string"
    schema += (
        ", n_passage_bytes long, text_without_passages string" if passage_bytes else ""
    )
    span_columns = {name: spans[name] for name in spans.columns if name != "doc"}
    return with_computed_columns(
        joined, _remove_spans_from_batch, schema, text=sanitize_text(), **span_columns
    ).drop(spans["doc"], *span_columns.values())


def _find_duplicate_spans(
    docs: DataFrame, min_bytes: int, task_bytes: int
) -> DataFrame:
    spans = repeated_spans(docs, min_bytes, task_bytes)
    return staged(
        spans.groupBy("doc").agg(
            F.sort_array(F.collect_set(F.array("start", "end"))).alias("spans")
        )
    )


def _find_candidate_spans(
    segments: DataFrame, doc_ddl: str, length: int, gram_length: int
) -> DataFrame:
    """Return the spans in buckets that may contain duplicate windows."""
    schema = f"{doc_ddl}, origin int, start int, n_bytes int, bucket long, digest binary, periodic boolean"
    spans = staged(
        map_slices(segments, partial(cut_stretches, length, gram_length), schema)
    )
    candidate_buckets = (
        spans.groupBy("bucket")
        .agg(F.expr("count(*) > 1 OR bool_or(periodic) AS shared"))
        .filter("shared")
    )
    return staged(
        spans.drop("periodic").join(
            splittable(candidate_buckets), "bucket", "left_semi"
        )
    )


def _get_unresolved_spans(
    segments: DataFrame, distinct_spans: DataFrame, skew_threshold_bytes: float
) -> DataFrame:
    """Return the text of each distinct span in buckets where at least one span occurs only once."""
    buckets = (
        distinct_spans.groupBy("bucket")
        .agg(
            (F.sum("n_bytes") > skew_threshold_bytes).alias("crowded"),
            F.min("copies").alias("fewest"),
        )
        .filter("fewest = 1")
    )
    spans_by_segment = (
        distinct_spans.join(splittable(buckets), "bucket")
        .groupBy("first.doc", "first.origin")
        .agg(
            F.collect_list(
                F.struct("first.start", "n_bytes", "bucket", "crowded")
            ).alias("wanted")
        )
    )
    return (
        segments.join(spans_by_segment, ["doc", "origin"])
        .select("doc", "origin", "data", F.inline("wanted"))
        .selectExpr(
            "bucket",
            "crowded",
            "doc",
            "origin + start AS origin",
            "substr(data, start + 1, n_bytes) AS data",
        )
        .distinct()
    )


def _find_repeats_by_suffix_sort(length: int, stretches: pa.RecordBatch) -> dict:
    """Return the byte ranges covered by `length`-byte prefixes that are shared by multiple suffixes."""
    data, offsets = to_bytes(stretches["data"])
    suffixes, pointers = compute_bucket_pointers(data, offsets, length)
    repeated = suffixes[np.bincount(pointers)[pointers] > 1]
    row_indices = np.searchsorted(offsets, repeated, side="right") - 1
    run_offsets = find_run_offsets(repeated + row_indices - np.arange(len(repeated)))
    row_indices = row_indices[run_offsets[:-1]]
    starts = (
        stretches["origin"].to_numpy()[row_indices]
        + repeated[run_offsets[:-1]]
        - offsets[row_indices]
    )
    return {
        "doc": stretches["doc"].take(row_indices),
        "start": starts,
        "end": starts + np.diff(run_offsets) + length - 1,
    }


def _remove_spans_from_batch(batch: pa.RecordBatch) -> dict:
    columns = _remove_spans(batch["text"], batch["spans"])
    if "passages" in batch.schema.names:
        passage_columns = _remove_spans(batch["text"], batch["passages"])
        columns["n_passage_bytes"] = [
            size - len(retained)
            for size, retained in zip(
                passage_columns["n_bytes"], passage_columns["kept_bytes"]
            )
        ]
        columns["text_without_passages"] = passage_columns["text"]
    return columns


def _remove_spans(texts: pa.Array, span_lists: pa.Array) -> dict:
    columns = {"n_bytes": [], "removed_spans": [], "kept_bytes": [], "text": []}
    for data, spans in zip(
        texts.cast(pa.large_binary()).to_pylist(), span_lists.to_pylist()
    ):
        removed_spans, retained_chunks, cursor = [], [], 0
        for start, end in spans or ():
            if not removed_spans or start > cursor:
                retained_chunks.append(data[cursor:start])
                removed_spans.append({"start": start})
            removed_spans[-1]["end"] = cursor = max(cursor, end)
        retained_chunks.append(data[cursor:])
        columns["n_bytes"].append(len(data))
        columns["removed_spans"].append(removed_spans)
        columns["kept_bytes"].append(b"".join(retained_chunks))
        columns["text"].append(
            "".join(chunk.decode(errors="ignore") for chunk in retained_chunks)
        )
    return columns
