"""Build a corpus vocabulary and map spelling variants to their canonical forms."""

from dataclasses import dataclass
from functools import partial
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.llm.spelling.neighbours import SearchLimits, summarise_neighbours
from subledger.llm.support.slices import map_slices
from subledger.llm.support.staging import splittable, checkpoint_with_metrics
from subledger.llm.support.text import ascii_except, split_words, sanitize_text

_NON_LATIN_PATTERN = r"[^\x00-\x7F\x{C0}-\x{FF}]+"
_SEPARATORS = ascii_except(ascii_letters)


@dataclass(frozen=True)
class VariantRules:
    """Thresholds for detecting spelling variants.

    A word needs at least `min_length` code points and `min_count` occurrences. Its preferred form must be at least
    `min_ratio` times as frequent.
    """

    min_length: int = 5
    min_count: int = 3
    min_ratio: float = 2

    def __post_init__(self) -> None:
        if self.min_length < 1 or self.min_count < 1 or self.min_ratio <= 1:
            raise ValueError(
                "min_length and min_count must be at least 1, and min_ratio above 1"
            )


def spelling_variants(
    docs: DataFrame,
    rules: VariantRules = VariantRules(),
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Find spelling variants in a corpus by applying `group_variants` to its `word_counts`."""
    return group_variants(word_counts(docs, rules.min_length), rules, limits)


def word_counts(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return each `word` of at least `min_length` code points with its corpus frequency `n`.

    Words are maximal runs of A-Z, a-z and U+00C0 to U+00FF; only A-Z is lowercased. Only the `text` column is read,
    and duplicate rows are counted. Null or empty text contributes no words, and empty input returns no rows.
    """
    counts = map_slices(
        docs.select(sanitize_text()),
        partial(_count_words, min_length),
        "word string, n long",
    )
    return counts.groupBy("word").agg(F.sum("n").alias("n"))


def group_variants(
    counts: DataFrame,
    rules: VariantRules = VariantRules(),
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Return `word`, `form`, `root`, `n`, `n_near` and `form_n` for each word in `counts` that satisfies `rules`.

    Two words are neighbours if they differ by exactly one inserted, deleted or substituted code point. `form` is the
    neighbour with the highest `n`, with ties broken by ascending code-point order. If no neighbour is frequent enough,
    `form` and `form_n` are null. `root` is the end of the chain of forms, or the word itself if it has no form.

    Counts for duplicate words are summed. Extra columns and rows with a null word or count are ignored. There is no
    maximum word length, and empty input returns no rows.
    """
    vocabulary, n_letters = checkpoint_with_metrics(
        counts.filter(F.length("word") >= rules.min_length)
        .groupBy("word")
        .agg(F.sum("n").cast("long").alias("n"))
        .filter(F.col("n") >= rules.min_count),
        "sum(length(word))",
    )
    best_neighbour = F.min(
        F.when(
            F.isnotnull("best"), F.struct((-F.col("best_n")).alias("rarity"), "best")
        )
    ).alias("top")
    preferred_form = F.when(
        -F.col("top.rarity") >= rules.min_ratio * F.col("n"), F.col("top")
    )
    words, n_variants = checkpoint_with_metrics(
        vocabulary.unionByName(
            summarise_neighbours(vocabulary, n_letters or 0, limits),
            allowMissingColumns=True,
        )
        .groupBy("word")
        .agg(
            F.max("n").alias("n"),
            F.zeroifnull(F.sum("n_near")).alias("n_near"),
            best_neighbour,
        )
        .withColumns(
            {"form": preferred_form["best"], "form_n": -preferred_form["rarity"]}
        )
        .drop("top"),
        "count(form)",
    )
    root = F.coalesce("root", "word").alias("root")
    return words.join(_resolve_roots(words, n_variants), "word", "left").select(
        "word", "form", root, "n", "n_near", "form_n"
    )


def _resolve_roots(words: DataFrame, n_unresolved: int | None) -> DataFrame:
    """Resolve the `root` of each `word` that has a form, using pointer jumping.

    Counts increase along a chain, so there are no cycles. Each iteration halves the remaining chain length.
    """
    pointers = words.filter("form IS NOT NULL").selectExpr(
        "word", "form AS root", "true AS moved"
    )
    while n_unresolved:
        next_hops = splittable(pointers.selectExpr("word AS root", "root AS onward"))
        updated = pointers.filter("moved").join(next_hops, "root", "left")
        updated = updated.selectExpr(
            "word", "coalesce(onward, root) AS root", "onward IS NOT NULL AS moved"
        )
        pointers, n_unresolved = checkpoint_with_metrics(
            updated.unionByName(pointers.filter("NOT moved")), "count_if(moved)"
        )
    return pointers.drop("moved")


def _count_words(min_length: int, batch: pa.RecordBatch) -> dict:
    texts = pc.replace_substring_regex(
        pc.ascii_lower(batch["text"]), _NON_LATIN_PATTERN, " "
    )
    words = split_words(texts, _SEPARATORS)
    eligible_ids = np.flatnonzero(
        pc.utf8_length(words.vocabulary).to_numpy() >= min_length
    )
    return {
        "word": words.vocabulary.take(eligible_ids),
        "n": np.bincount(words.ids)[eligible_ids],
    }
