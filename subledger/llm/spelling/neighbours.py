"""Find neighbours at edit distance 1 in a vocabulary too large for a single task.

Two words one edit apart match before and after their first mismatch. Pairs whose first mismatch falls in a given
window can therefore be found by using the text outside that window as a blocking key. Each word starts with two
windows, one per half, and is also added to the groups for words one letter shorter. Oversized groups are split by
bisecting their window again. Windows never overlap, so each pair is found in exactly one group.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.llm.spelling.bitsets import find_one_edit_pairs
from subledger.llm.support.arrays import find_run_offsets
from subledger.llm.support.slices import map_groups
from subledger.llm.support.staging import (
    with_join_hint,
    staged,
    checkpoint_with_metrics,
)

# `extra` is 1 if the word is one letter longer than its group's base length, else 0. The window is [`start`, `end`).
_BLOCKING_KEY_SQL = "concat_ws(' ', length(word) - extra, start, end, left(word, start) || substr(word, end + extra + 1))"
_INNER_SUBSTRING_SQL = "substr(word, start + 1, end - start + extra)"


@dataclass(frozen=True)
class SearchLimits:
    """Performance settings that do not affect results.

    Groups larger than `group_words` are split, and each task indexes about `task_letters` letters.
    """

    group_words: int = 4096
    task_letters: int = 400_000


def summarise_neighbours(
    vocabulary: DataFrame, n_letters: int, limits: SearchLimits
) -> DataFrame:
    """Return one row per `word` and group in which it has neighbours.

    `n_near` is the neighbour count. `best` is the neighbour with the highest `n`, with ties broken by ascending
    code-point order, and `best_n` is its count. `vocabulary` must be unique on `word` and contain `n_letters` letters
    in total. Pairs are aggregated within each task and never shuffled.
    """
    expanded_words = vocabulary.selectExpr(
        "word", "n", "explode(array(0, 1)) AS extra", "0 AS start"
    )
    members = _bisect_ranges(
        expanded_words.selectExpr("*", "length(word) - extra + 1 AS end")
    )
    bounded_dfs, total_letters = [], 4 * n_letters
    while True:
        # Groups with a single-position window are already bounded by the alphabet size.
        group_sizes = members.filter("end - start > 1").groupBy("outside").count()
        hot_keys, n_bytes = checkpoint_with_metrics(
            group_sizes.filter(F.col("count") > limits.group_words).select("outside"),
            "sum(64 + octet_length(outside))",
        )
        if not n_bytes:
            break
        hot_keys = with_join_hint(hot_keys, n_bytes)
        bounded_dfs.append(members.join(hot_keys, "outside", "left_anti"))
        skewed_members, added_letters = checkpoint_with_metrics(
            members.join(hot_keys, "outside", "left_semi"), "sum(length(word))"
        )
        members = _bisect_ranges(skewed_members)
        total_letters = total_letters + added_letters
    blocks = reduce(DataFrame.unionByName, [*bounded_dfs, members]).selectExpr(
        f"pmod(xxhash64(outside), {1 + total_letters // limits.task_letters}) AS block",
        *(
            "word",
            "n",
            "outside",
            f"{_INNER_SUBSTRING_SQL} AS inside",
            "end - start AS width",
            "extra",
        ),
    )
    return staged(
        map_groups(
            blocks,
            ["block"],
            _summarise_block,
            "word string, n_near long, best string, best_n long",
        )
    )


def _bisect_ranges(members: DataFrame) -> DataFrame:
    midpoint_sql = "int((start + end) div 2)"
    halves_sql = f"stack(2, start, {midpoint_sql}, {midpoint_sql}, end) AS (start, end)"
    return (
        members.selectExpr("word", "n", "extra", halves_sql)
        .filter("start < end")
        .withColumn("outside", F.expr(_BLOCKING_KEY_SQL))
    )


def _summarise_block(block: pa.RecordBatch) -> dict:
    group_ids = block["outside"].dictionary_encode().indices.to_numpy()
    order = np.argsort(group_ids)
    block = block.take(order)
    word_ids, neighbour_ids = find_one_edit_pairs(
        block["inside"],
        find_run_offsets(group_ids[order]),
        block["width"].to_numpy(),
        block["extra"].to_numpy() == 1,
    )
    n_neighbours = np.bincount(word_ids, minlength=len(block))
    matched_ids = np.flatnonzero(n_neighbours)
    matched = block.select(["word", "n"]).take(matched_ids)
    ranked_ids = matched_ids[
        pc.sort_indices(
            matched, [("n", "descending"), ("word", "ascending")]
        ).to_numpy()
    ]
    ranks = np.zeros(len(block), np.int64)
    best_ranks = np.full(len(block), len(block))
    ranks[ranked_ids] = np.arange(len(matched_ids))
    np.minimum.at(best_ranks, word_ids, ranks[neighbour_ids])
    best = block.take(ranked_ids[best_ranks[matched_ids]])
    return {
        "word": matched["word"],
        "n_near": n_neighbours[matched_ids],
        "best": best["word"],
        "best_n": best["n"],
    }
