"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from fractions import Fraction

import numpy as np
import pytest

from subledger.llm.jaccard import (
    drop_near_duplicates,
    jaccard_join,
    neighbourhoods,
    regions,
)
from subledger.llm.jaccard.space import JaccardSpace, find_similar_pairs
from subledger.llm.plans.queries import near_duplicate_documents
from subledger.llm.support.links import label_components
from tests.llm.brute_force import groups, find_jaccard_components
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    rows_of,
    read_sample_rows,
)


def collect_components(df) -> dict:
    return {
        row["doc_id"]: (row["n_shingles"], row["component_id"], row["n_links"])
        for row in rows_of(df)
    }


def generate_clustered_sets(random, n_sets: int) -> list[set[int]]:
    """Generate clustered integer intervals that cover all distances and put many sets near cell boundaries."""
    starts = (
        random.choice([random.randrange(400), 1000 + 100 * random.randrange(8)])
        for _ in range(n_sets)
    )
    return [set(range(start + random.randrange(5), start + 40)) for start in starts]


def similar(sets: list[set[int]]) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a, x in enumerate(sets)
        for b, y in enumerate(sets)
        if 4 * len(x & y) >= 3 * len(x | y)
    }


def test_sample_corpus_matches_brute_force(spark, corpus):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(corpus, "documents")
    }
    assert collect_components(
        near_duplicate_documents(spark, corpus)
    ) == find_jaccard_components(texts)


@pytest.mark.parametrize(
    ("percent", "size", "n_common"), [(75, 5, 200_000), (60, 2, 20)]
)
def test_handles_large_clusters_chains_and_shared_passages_with_small_tasks(
    spark, random, monkeypatch, percent, size, n_common
):
    monkeypatch.setattr(neighbourhoods, "COMMON_SHINGLES", n_common)
    original = generate_text(random, 120)
    passage = generate_text(random, 60)
    words = generate_text(random, 400).split()
    texts = [
        replace_random_words(random, original, random.randrange(6)) for _ in range(150)
    ]
    texts += [
        f"{passage} {generate_text(random, random.randrange(1, 30))}" for _ in range(80)
    ]
    texts += [" ".join(words[start : start + 60]) for start in range(0, 340, 2)]
    random.shuffle(texts)
    result = jaccard_join(
        documents(spark, texts), percent / 100, size, task_shingles=10_000
    )
    assert collect_components(result) == find_jaccard_components(
        dict(enumerate(texts)), percent, size
    )


def test_voronoi_partitioning_finds_each_pair_once_with_few_comparisons(random):
    sets = generate_clustered_sets(random, 900)
    space = JaccardSpace(
        [np.array(list(shingles)) for shingles in sets], np.array(list(map(len, sets)))
    )
    indices = np.arange(900)
    leaves = list(find_similar_pairs(space, indices, indices, Fraction(3, 4)))
    pairs = [
        (queries[a], candidates[b])
        for queries, candidates, mask in leaves
        for a, b in np.argwhere(mask)
    ]
    assert sorted(pairs) == sorted(similar(sets))
    assert sum(mask.size for _, _, mask in leaves) < 900**2 / 5


def test_oversized_region_is_split_recursively(spark, random, monkeypatch):
    split_row_counts = []
    original_split = regions._split
    monkeypatch.setattr(
        regions,
        "_split",
        lambda *args: split_row_counts.append(args[1].count()) or original_split(*args),
    )
    sets = generate_clustered_sets(random, 300)
    rows = [
        (node, 1, len(shingles), [0], np.array(sorted(shingles)).tobytes())
        for node, shingles in enumerate(sets)
    ]
    region_df = spark.createDataFrame(
        rows, "node long, copies long, size long, seeds array<long>, shingles binary"
    )
    links = regions.join_regions(region_df, Fraction(3, 4), task_shingles=25_000)
    result = rows_of(
        label_components(
            region_df.selectExpr("node AS id", "node", "copies"), links, "id"
        )
    )
    expected = groups(list(range(300)), [(a, b) for a, b in similar(sets) if a < b])
    assert {
        row["id"]: (row["component_id"], row["n_links"]) for row in result
    } == expected
    assert np.count_nonzero(split_row_counts) >= 2


def test_handles_edge_case_rows_and_inclusive_threshold(spark):
    a_to_h = "a b c d e f g h"
    other = "p q r s t u v w"
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        a_to_h,
        a_to_h[:-2],
        a_to_h[:-4],
        other,
        other[:-2],
    ]
    ids = [*range(-3, len(texts) - 3)]
    docs = documents(
        spark,
        [*texts, other, other],
        [*ids, ids[-2], None],
        node="x",
        kept="x",
        component_id="x",
    )
    result = collect_components(jaccard_join(docs))
    assert result == find_jaccard_components(dict(zip(ids, texts)))
    assert [result[doc_id] for doc_id in ids[-5:-2]] == [
        (4, ids[-5], 1),
        (3, ids[-5], 1),
        (2, ids[-3], 0),
    ]


def test_deduplication_keeps_one_row_per_component(spark):
    docs = documents(
        spark,
        ["a b", "A  b", "a b", "c", "c", None, None],
        [7, 3, 3, 5, None, 8, 9],
        kept="mine",
    )
    deduplicated = rows_of(drop_near_duplicates(docs))
    assert [(row["doc_id"], row["kept"]) for row in deduplicated] == [
        (3, "mine"),
        (5, "mine"),
        (8, "mine"),
        (9, "mine"),
    ]


def test_deduplication_keeps_compared_text_for_duplicate_ids(spark, random):
    texts = [generate_text(random, 20) for _ in range(40)]
    ids = [*range(20), *range(20), *range(100, 140)]
    deduplicated = rows_of(
        drop_near_duplicates(documents(spark, texts * 2, ids, row="x", draw="x"))
    )
    assert sorted(row["text"] for row in deduplicated) == sorted(texts)
