"""Test spelling variants against a brute-force pairwise comparison. The words and typos are synthetic."""

from collections import Counter
from itertools import product

import pytest

from subledger.llm.spelling import (
    SearchLimits,
    VariantRules,
    group_variants,
    spelling_variants,
    word_counts,
)
from subledger.llm.support.slices import map_groups
from tests.llm.brute_force import extract_letter_tokens, find_spelling_variants
from tests.llm.builders import EDGE_CASE_TEXTS, documents, rows_of, read_sample_rows


def listed(df) -> list[tuple]:
    return sorted(tuple(row.values()) for row in rows_of(df))


def vocabulary(spark, counts: dict[str, int]):
    return spark.createDataFrame(counts.items(), "word string, n long")


def test_resolves_canonical_forms_with_ties_and_chains(spark):
    counts = {
        "house": 40,
        "mouse": 20,
        "moose": 10,
        "mooses": 5,
        "hause": 21,
        "tiger": 3,
        "tigér": 6,
        "tigez": 6,
    }
    counts |= {"hous": 99, "horse": 2, "huose": 3}
    docs = documents(spark, [f"{word.title()}, " * n for word, n in counts.items()])
    assert listed(spelling_variants(docs)) == [
        ("hause", None, "hause", 21, 1, None),
        ("house", None, "house", 40, 2, None),
        ("huose", None, "huose", 3, 0, None),
        ("moose", "mouse", "house", 10, 2, 20),
        ("mooses", "moose", "house", 5, 1, 10),
        ("mouse", "house", "house", 20, 2, 40),
        ("tiger", "tigez", "tigez", 3, 2, 6),
        ("tigez", None, "tigez", 6, 1, None),
        ("tigér", None, "tigér", 6, 1, None),
    ]


def test_sample_corpus_matches_brute_force(spark, samples):
    data_dir = samples / "sf0.001"
    counts = Counter(
        token
        for row in read_sample_rows(data_dir, "documents")
        for token in extract_letter_tokens(row["text"])
    )
    assert listed(
        spelling_variants(spark.read.parquet(f"{data_dir}/documents.parquet"))
    ) == find_spelling_variants(counts)


def test_word_counts_handle_edge_case_texts_and_duplicate_rows(spark, random):
    texts = EDGE_CASE_TEXTS * 2 + [
        "".join(random.choices("aZ ÀÿÉé×¿Āĳ星1_'K", k=200)) for _ in range(50)
    ]
    docs = documents(spark, texts, [None, 1] * (len(texts) // 2), word="x", n="x")
    assert dict(listed(word_counts(docs))) == Counter(
        token for text in texts for token in extract_letter_tokens(text)
    )


@pytest.mark.parametrize(
    "limits", [SearchLimits(), SearchLimits(group_words=6, task_letters=900)]
)
def test_dense_vocabulary_with_repeated_letters_matches_brute_force(
    spark, random, limits
):
    words = [
        "".join(random.choices("aaabé\U0001f600", k=random.randint(1, 9)))
        for _ in range(2500)
    ]
    counts = {word: 2 ** random.randrange(9) for word in words}
    result = group_variants(
        vocabulary(spark, counts), VariantRules(min_length=1, min_count=1), limits
    )
    assert listed(result) == find_spelling_variants(counts, 1, 1)


def test_words_with_long_common_prefix_are_split_into_bounded_groups(
    spark, random, monkeypatch
):
    counts = {
        f"averylongsharedstem{''.join(suffix)}": random.randint(3, 30)
        for suffix in product("abcdefghij", repeat=3)
    }
    max_group_sizes = []

    def spy_map_groups(blocks, *args):
        max_group_sizes.append(
            blocks.groupBy("outside").count().selectExpr("max(count)").first()[0]
        )
        return map_groups(blocks, *args)

    monkeypatch.setattr("subledger.llm.spelling.neighbours.map_groups", spy_map_groups)
    assert listed(
        group_variants(vocabulary(spark, counts), limits=SearchLimits(100))
    ) == find_spelling_variants(counts)
    assert max_group_sizes[0] <= 100


def test_handles_nulls_duplicates_and_very_long_words(spark):
    long_word = "ab" * 10_000
    rows = [
        (long_word, 9),
        (long_word[1:], 3),
        (f"{long_word}c", 4),
        ("twice", 2),
        ("twice", 1),
        (None, 5),
    ]
    rows += [("never", None), ("", 7)]
    counts = spark.createDataFrame(
        [(*row, "x", "x") for row in rows],
        "word string, n int, root string, form string",
    )
    assert listed(group_variants(counts)) == find_spelling_variants(
        dict(rows[:3]) | {"twice": 3}
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_input_without_words_returns_no_rows(spark, texts):
    assert spelling_variants(documents(spark, texts)).collect() == []


def test_rejects_min_ratio_that_allows_cycles():
    with pytest.raises(ValueError, match="min_ratio"):
        VariantRules(min_ratio=1)
