"""Tests for length bucketing, checked against exhaustive search, and for the resulting batches."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from subledger.llm.packing import (
    fill_batches,
    find_optimal_boundaries,
    pack_sequences,
    plan_batches,
)
from subledger.llm.pieces import default_model_path, encode
from subledger.llm.plans.queries import length_bucket_batches, read_table
from tests.llm.builders import rows_of


def count_padded_tokens(histogram: dict[int, int], boundaries) -> int:
    return sum(
        count * min(boundary for boundary in boundaries if boundary >= length)
        for length, count in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 10**12), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    candidates = [
        (*inner, max(histogram))
        for size in range(n_buckets)
        for inner in combinations(histogram, size)
    ]
    boundaries = find_optimal_boundaries(histogram, n_buckets)
    assert len(boundaries) <= n_buckets
    assert count_padded_tokens(histogram, boundaries) == min(
        count_padded_tokens(histogram, candidate) for candidate in candidates
    )


def test_batches_are_full_and_preserve_all_tokens(spark, corpus):
    plan = length_bucket_batches(spark, corpus).checkpoint()
    encoded_df = encode(
        read_table(spark, corpus, "documents"), default_model_path()
    ).checkpoint()
    sequences = rows_of(plan, "doc_id", "token_start")
    batches = rows_of(fill_batches(plan, encoded_df, pad_id=-1))
    assert [batch["batch_id"] for batch in batches] == list(range(len(batches)))

    tokens = defaultdict(list)
    for sequence in sequences:
        ids = batches[sequence["batch_id"]]["input_ids"][sequence["slot"]]
        assert ids[sequence["n_tokens"] :] == [-1] * (
            sequence["padded_length"] - sequence["n_tokens"]
        )
        tokens[sequence["doc_id"]] += ids[: sequence["n_tokens"]]
    assert tokens == {row["doc_id"]: row["token_ids"] for row in rows_of(encoded_df)}

    boundaries = find_optimal_boundaries(
        Counter(sequence["n_tokens"] for sequence in sequences), 16
    )
    for boundary in boundaries:
        *full_sizes, last_size = (
            len(batch["doc_ids"])
            for batch in batches
            if batch["padded_length"] == boundary
        )
        assert (
            set(full_sizes) <= {65_536 // boundary}
            and 0 < last_size <= 65_536 // boundary
        )


def test_batch_plan_for_edge_case_rows_is_independent_of_partitioning(spark):
    rows = [
        (1, None, "x"),
        (2, 0, "x"),
        (3, -4, "x"),
        (4, 8, "x"),
        (5, 17, "x"),
        (None, 2, "x"),
        *[(6, 2, "x")] * 20,
    ]
    lengths_df = spark.createDataFrame(rows, "doc_id long, n_tokens int, bucket string")
    plans = (
        plan_batches(
            lengths_df.repartition(n), max_length=8, n_buckets=2, batch_tokens=16
        )
        for n in (1, 5)
    )
    first, second = (rows_of(plan, "batch_id", "slot", "doc_id") for plan in plans)
    assert first == second
    assert Counter((row["padded_length"], row["batch_id"]) for row in first) == {
        (2, 0): 8,
        (2, 1): 8,
        (2, 2): 6,
        (8, 3): 2,
        (8, 4): 1,
        (None, None): 3,
    }
    longest_doc_chunks = sorted(
        (row["token_start"], row["n_tokens"]) for row in first if row["doc_id"] == 5
    )
    assert longest_doc_chunks == [(0, 8), (8, 8), (16, 1)]


def test_ties_break_toward_lower_boundaries():
    assert count_padded_tokens({1: 1, 2: 1, 3: 1}, [1, 3]) == count_padded_tokens(
        {1: 1, 2: 1, 3: 1}, [2, 3]
    )
    assert find_optimal_boundaries({1: 1, 2: 1, 3: 1}, 2) == [1, 3]


@pytest.mark.parametrize("id_type", [None, "<u2", "<u4"])
def test_packed_sequences_match_exhaustive_bucket_search(spark, random, id_type):
    tokens = [random.choices(range(1, 99), k=random.randrange(30)) for _ in range(80)]
    stored_ids = (
        [np.array(ids, id_type).tobytes() for ids in tokens] if id_type else tokens
    )
    columns = {
        "doc_id": range(80),
        "n_tokens": list(map(len, tokens)),
        "token_ids": stored_ids,
    }
    encoded_df = spark.createDataFrame(
        pa.table(columns | dict.fromkeys(["input_ids", "total", "draw"], ["x"] * 80))
    )
    rows = rows_of(
        pack_sequences(encoded_df, -1, 12, 3, 40).filter("n_tokens > 0"),
        "doc_id",
        "token_start",
    )

    chunks = [
        ids[start : start + 12] for ids in tokens for start in range(0, len(ids), 12)
    ]
    candidates = [(*inner, 12) for inner in combinations(range(1, 12), 2)]
    boundaries = min(
        candidates,
        key=lambda candidate: (
            count_padded_tokens(Counter(map(len, chunks)), candidate),
            candidate[::-1],
        ),
    )
    padded = [
        ids
        + [-1]
        * min(boundary - len(ids) for boundary in boundaries if boundary >= len(ids))
        for ids in chunks
    ]
    assert [row["input_ids"] for row in rows] == padded

    expected_slots, batch_id = [], 0
    for boundary in boundaries:
        capacity, n_sequences = 40 // boundary, sum(
            len(ids) == boundary for ids in padded
        )
        expected_slots += [
            (boundary, batch_id + i // capacity, i % capacity)
            for i in range(n_sequences)
        ]
        batch_id = expected_slots[-1][1] + 1
    assert (
        sorted((row["padded_length"], row["batch_id"], row["slot"]) for row in rows)
        == expected_slots
    )
