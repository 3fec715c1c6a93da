"""Search a corpus index for the sliding word windows (n-grams) of benchmark items."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.llm.decontamination.index import (
    DOCUMENT_STARTS_TERM,
    PositionalIndex,
    build_index,
    tokenize_terms,
)
from subledger.llm.decontamination.phrases import Segment
from subledger.llm.support.arrays import find_run_offsets, to_lists
from subledger.llm.support.slices import with_computed_columns, arrow_schema
from subledger.llm.support.staging import (
    BROADCAST_BYTES,
    with_join_hint,
    splittable,
    staged,
    checkpoint_with_metrics,
)
from subledger.llm.support.text import build_row_key, sanitize_text

# Number of words covered by at least one span. Spans must be sorted by start.
_N_COVERED_EXPR = """aggregate(
    spans,
    named_struct('n', 0L, 'reach', 0),
    (seen, span) -> named_struct(
        'n', seen.n + greatest(span.end - greatest(span.start, seen.reach), 0), 'reach', greatest(seen.reach, span.end)
    )
).n"""


@dataclass(frozen=True)
class PhraseRules:
    """Settings for matching benchmark passages.

    Each item is split into sliding windows of `window` words. A shorter item is one window, unless it has no words.
    A document is an exact match if it contains a window's words consecutively, and a proximity match if it contains
    them in order with up to `slop` other words in between.

    Benchmark terms and windows are broadcast up to `broadcast_bytes` and shuffled otherwise, with identical results.
    """

    window: int = 10
    slop: int = 2
    broadcast_bytes: int = BROADCAST_BYTES

    def __post_init__(self) -> None:
        if self.window < 1 or self.slop < 0:
            raise ValueError("window must be at least 1, and slop at least 0")


def find_matches(
    index: PositionalIndex, benchmark_df: DataFrame, rules: PhraseRules = PhraseRules()
) -> DataFrame:
    """Return one row per window match: `doc_id`, `item_id`, the window as `phrase`, `start`, `end` and an `exact` flag.

    `start` and the exclusive `end` are zero-based word offsets in the document. See `find_contamination` for edge cases.
    """
    matches_df = _find_matches(index, benchmark_df, rules).join(
        index.documents(), "number"
    )
    return matches_df.select(
        "doc.doc_id",
        "item_id",
        F.array_join("terms", " ").alias("phrase"),
        "start",
        "end",
        "exact",
    )


def find_contamination(
    index: PositionalIndex, benchmark_df: DataFrame, rules: PhraseRules = PhraseRules()
) -> DataFrame:
    """Return one row per indexed document, with its overlap with the benchmark `text` and the matching `item_id`s.

    Returns `doc_id`, `n_words`, `n_hit` (words covered by exact matches) and `contaminated` (whether `n_hit` > 0).
    `item_ids` lists items with an exact match and `near_item_ids` those with only proximity matches, both sorted.
    `n_matches` counts matches of either kind.

    Matches never span documents, and duplicate documents each get a row. Null or empty text has no words. Items that
    share an id count as one, and an item with a null id contributes to `n_hit` but is not listed. An empty benchmark
    matches nothing, and an empty corpus returns no rows. Extra columns are ignored.
    """
    return (
        _flag_contaminated_docs(index, benchmark_df, rules)
        .select("doc.doc_id", "*")
        .drop("doc")
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rules: PhraseRules = PhraseRules(),
    index: PositionalIndex | None = None,
) -> DataFrame:
    """Return the rows of `docs_df` with no exact or proximity match, unchanged. Pass their `index` if already built."""
    flagged_df = _flag_contaminated_docs(
        index or build_index(docs_df), benchmark_df, rules
    )
    matched_docs_df = staged(
        flagged_df.filter("n_matches > 0").select("doc").distinct()
    )
    return docs_df.join(
        matched_docs_df, build_row_key("text") == matched_docs_df["doc"], "left_anti"
    )


def _flag_contaminated_docs(
    index: PositionalIndex, benchmark_df: DataFrame, rules: PhraseRules
) -> DataFrame:
    match_stats_df = staged(
        _find_matches(index, benchmark_df, rules)
        .groupBy("number")
        .agg(
            F.expr(
                "sort_array(collect_set(struct(start, end)) FILTER (WHERE exact)) AS spans"
            ),
            F.expr(
                "sort_array(collect_set(item_id) FILTER (WHERE exact)) AS exact_items"
            ),
            F.expr("sort_array(collect_set(item_id)) AS items"),
            F.count("*").alias("n_matches"),
        )
        .selectExpr("* EXCEPT (spans)", f"{_N_COVERED_EXPR} AS n_covered")
    )
    return (
        index.documents()
        .join(match_stats_df, "number", "left")
        .selectExpr(
            "doc",
            "n_words",
            "coalesce(n_covered, 0) AS n_hit",
            "n_hit > 0 AS contaminated",
            "coalesce(exact_items, array()) AS item_ids",
            "coalesce(array_except(items, exact_items), array()) AS near_item_ids",
            "coalesce(n_matches, 0) AS n_matches",
        )
    )


def _find_matches(
    index: PositionalIndex, benchmark_df: DataFrame, rules: PhraseRules
) -> DataFrame:
    """Route each window to the segments containing its rarest term and match it against their benchmark-term postings.

    A task holds one segment's posting lists in memory and streams the windows, so the benchmark can be any size.
    """
    windows_df, window_bytes = checkpoint_with_metrics(
        _windows(benchmark_df, rules.window),
        "sum(64 + 16 * size(terms) + octet_length(concat_ws('', terms)))",
    )
    terms_df, term_bytes = checkpoint_with_metrics(
        windows_df.select(
            F.explode(F.array_append("terms", DOCUMENT_STARTS_TERM)).alias("term")
        ).distinct(),
        "sum(64 + octet_length(term))",
    )
    postings_df = index.postings().join(
        with_join_hint(terms_df, term_bytes, rules.broadcast_bytes), "term", "left_semi"
    )
    segment_terms_df = staged(postings_df.select("term", "segment", "n"))
    keyed_windows_df = with_join_hint(
        staged(_with_rarest_term(windows_df, segment_terms_df)),
        window_bytes,
        rules.broadcast_bytes,
    )
    routed_windows_df = segment_terms_df.join(keyed_windows_df, "term").selectExpr(
        "segment", "1 AS side", "item_id", "terms"
    )
    item_id_field = f"item_id {windows_df.schema['item_id'].dataType.simpleString()}"
    schema = f"number long, {item_id_field}, terms array<string>, start int, end int"
    return (
        postings_df.selectExpr("segment", "0 AS side", "term", "positions")
        .unionByName(routed_windows_df, allowMissingColumns=True)
        .repartition("segment")
        .sortWithinPartitions("segment", "side")
        .mapInArrow(partial(_search_segments, rules.slop, arrow_schema(schema)), schema)
        .withColumn("exact", F.expr("end - start = size(terms)"))
    )


def _windows(benchmark_df: DataFrame, window_size: int) -> DataFrame:
    tokenized_df = with_computed_columns(
        benchmark_df.select("item_id", "text"),
        _tokenize_batch,
        "words array<string>",
        text=sanitize_text(),
    )
    windows_expr = f"transform(sequence(1, greatest(size(words) - {window_size} + 1, 1)), first -> slice(words, first, {window_size}))"
    return (
        tokenized_df.selectExpr("item_id", f"explode({windows_expr}) AS terms")
        .filter("size(terms) > 0")
        .distinct()
    )


def _with_rarest_term(windows_df: DataFrame, segment_terms_df: DataFrame) -> DataFrame:
    """Add each window's rarest `term` by corpus frequency. A term missing from the corpus joins to no segment."""
    frequencies_df = segment_terms_df.groupBy("term").agg(F.sum("n").alias("n"))
    return (
        windows_df.withColumn("term", F.explode(F.array_distinct("terms")))
        .join(splittable(frequencies_df), "term", "left")
        .groupBy("item_id", "terms")
        .agg(F.expr("min_by(term, struct(coalesce(n, 0), term)) AS term"))
    )


def _tokenize_batch(batch: pa.RecordBatch) -> dict:
    tokens = tokenize_terms(batch["text"])
    return {"words": to_lists(tokens.vocabulary.take(tokens.ids), tokens.offsets)}


def _search_segments(
    slop: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the matches in each segment. Its posting lists (side 0) must arrive before its windows (side 1)."""

    def get_group_key(run: pa.RecordBatch) -> tuple[int, int]:
        return run["segment"][0].as_py(), run["side"][0].as_py()

    runs = (
        batch.slice(start, end - start)
        for batch in batches
        for start, end in pairwise(
            find_run_offsets(2 * batch["segment"].to_numpy() + batch["side"].to_numpy())
        )
    )
    for (first_doc_number, is_window_side), group_batches in groupby(
        runs, get_group_key
    ):
        if not is_window_side:
            postings = pa.concat_batches(list(group_batches))
            segment = Segment(postings["term"], postings["positions"])
            continue
        for windows in group_batches:
            for phrase, document, start, end in segment.matches(windows["terms"], slop):
                match_columns = {
                    name: windows[name].take(phrase) for name in ("item_id", "terms")
                }
                match_columns |= {
                    "number": first_doc_number + document,
                    "start": start,
                    "end": end,
                }
                yield pa.RecordBatch.from_pydict(match_columns, schema)
