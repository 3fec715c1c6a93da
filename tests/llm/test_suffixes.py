"""Test substring deduplication against a brute-force count of every sliding window."""

from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from subledger.llm.plans.queries import repeated_strings
from subledger.llm.suffixes import remove_repeats
from subledger.llm.suffixes.refinement import compute_bucket_pointers
from subledger.llm.support.arrays import lengths_to_offsets
from tests.llm.brute_force import remove_repeated_substrings
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    rows_of,
    read_sample_rows,
)


def collect_dedup_results(df, *order_by: str) -> list[tuple]:
    rows = rows_of(df, *order_by)
    return [
        ([tuple(span.values()) for span in row["removed_spans"]], row["kept_bytes"])
        for row in rows
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), max_size=60).map(bytes), max_size=6
    ),
    st.integers(1, 25),
)
def test_bucket_pointers_match_suffix_array_order(strings, depth):
    data = b"".join(strings := strings * 2)
    suffixes, pointers = compute_bucket_pointers(
        np.frombuffer(data, np.uint8),
        lengths_to_offsets(list(map(len, strings))),
        depth,
    )
    buckets = sorted(
        {
            (pointer, data[start : start + depth])
            for start, pointer in zip(suffixes, pointers)
        }
    )
    assert len(suffixes) == sum(max(0, len(string) - depth + 1) for string in strings)
    assert [prefix for _, prefix in buckets] == sorted(
        {prefix for _, prefix in buckets}
    )
    assert len(buckets) == len(set(pointers))


def test_sample_corpus_matches_brute_force(spark, samples):
    data_dir = str(samples / "sf0.001")
    texts = [row["text"] for row in read_sample_rows(data_dir, "documents")]
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for text, (spans, kept_bytes) in zip(texts, remove_repeated_substrings(texts))
    ]
    rows = rows_of(repeated_strings(spark, data_dir))
    assert [tuple(row.values())[1:5] for row in rows] == expected
    expected_passage_bytes = [
        sum(end - start for start, end in spans)
        for spans, _ in remove_repeated_substrings(texts, 200)
    ]
    assert [row["n_passage_bytes"] for row in rows] == expected_passage_bytes
    assert any(
        0 < removed_bytes < total_bytes for total_bytes, removed_bytes, _, _ in expected
    )


@pytest.mark.parametrize(("length", "task_bytes"), [(400, 500_000), (40, 60)])
def test_shared_passages_near_duplicates_and_periodic_text_match_brute_force(
    spark, random, length, task_bytes
):
    passage = generate_text(random, 200)[: length + 30]
    original = generate_text(random, 500)
    at_threshold = generate_text(random, 200)[:length]
    below_threshold = generate_text(random, 200)[: length - 1]
    texts = [
        f"{generate_text(random, random.randrange(40))}{passage}{generate_text(random, random.randrange(40))}"
        for _ in range(60)
    ]
    texts += [replace_random_words(random, original, 4) for _ in range(15)]
    texts += [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"5{below_threshold}6",
        f"7{below_threshold}8",
        at_threshold[:-9],
        at_threshold[-9:],
    ]
    texts += [
        "y" * length,
        "z" * (length + 1),
        "pq" * (length // 2 + 1),
        generate_text(random, 7) * 90,
        generate_text(random, 110) * 2,
    ]
    result = remove_repeats(documents(spark, texts), length, task_bytes)
    assert collect_dedup_results(result) == remove_repeated_substrings(texts, length)


def test_handles_edge_case_texts_ids_and_column_collisions(spark, random):
    texts = [
        *EDGE_CASE_TEXTS,
        "é" + "-" * 398 + "é",
        "ũ" + "-" * 398 + "è",
        *(generate_text(random, 100) for _ in range(3)),
    ]
    texts += [texts[-1], generate_text(random, 100)]
    ids = [*range(len(texts) - 5), None, 20, 21, 21, 21]
    sort_keys = [f"{index:02}" for index in range(len(texts))]
    result = remove_repeats(
        documents(spark, texts, ids, doc=sort_keys, spans="mine", n_bytes="old")
    ).checkpoint()
    assert collect_dedup_results(result, "doc") == remove_repeated_substrings(texts)
    assert result.columns == [
        "doc_id",
        "text",
        "source",
        "doc",
        "spans",
        "n_bytes",
        "removed_spans",
        "kept_bytes",
    ]
    assert [row["text"] for row in rows_of(result, "doc")][:10] == [
        "",
        *EDGE_CASE_TEXTS[1:-2],
        "",
        "",
        "",
        "",
    ]


def test_passage_below_removal_threshold_is_reported_separately(spark, random):
    passage = generate_text(random, 51)
    texts = [f"one({passage})", f"[{passage}]two", "three", None]
    rows = rows_of(
        remove_repeats(documents(spark, texts, passages="mine"), passage_bytes=200)
    )
    assert [row["text"] for row in rows] == [*texts[:3], ""]
    assert [row["text_without_passages"] for row in rows] == [
        "one()",
        "[]two",
        "three",
        "",
    ]
    assert [(row["n_passage_bytes"], row["passages"]) for row in rows[1:3]] == [
        (len(passage), "mine"),
        (0, "mine"),
    ]
